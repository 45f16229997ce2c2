"""Tests for file round trips and table state after a failed write."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from marketlens import schemas
from marketlens.dataflow import scratch, skew
from marketlens.sources import keyed_table
from marketlens.sources.download import list_files, unpack_archive
from marketlens.sources.keyed_table import KeyedTable
from marketlens.sources.outputs import save_csv
from marketlens.sources.tables import constant_table
from marketlens.streaming import runner
from tests.support import assert_same_rows

KEY_VALUE_SCHEMA = "key string, value int"


def test_csv_round_trip_preserves_edge_case_strings(spark, tmp_path):
    texts = [
        "",
        None,
        " padded ",
        'a "quote", a comma',
        "two\nlines",
        "back\\slash",
        "null",
        "#1",
        "É😀",
        "key",
    ]
    rows = [(text, i) for i, text in enumerate(texts)]
    assert_same_rows(
        save_csv(
            constant_table(spark, rows, KEY_VALUE_SCHEMA), f"{tmp_path}/odd [name]"
        ),
        rows,
    )


def test_unpack_archive_prevents_path_traversal(spark, tmp_path):
    paths = [
        "../outside.csv",
        "stocks/../../outside.csv",
        "stocks/.DJI.csv",
        "etfs/%2E.csv",
        "etfs/A:B.csv",
    ]
    archive = constant_table(
        spark, [(path, "") for path in paths], schemas.PRICE_FILES_SCHEMA
    )
    assert unpack_archive(archive, f"{tmp_path}/data") == len(paths)
    assert [entry.name for entry in tmp_path.iterdir()] == ["data"]
    assert_same_rows(list_files(spark, f"{tmp_path}/data"), [(path,) for path in paths])


@pytest.fixture
def pairs(spark):
    return lambda *rows: constant_table(spark, rows, KEY_VALUE_SCHEMA)


def test_keyed_table_writes_are_atomic(spark, tmp_path, pairs):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    table.overwrite(
        pairs(
            ("kept", 1),
            ("kept", 1),
            (None, 2),
            ("replaced", 3),
            ("replaced", 4),
            ("removed", 5),
        )
    )
    snapshot_df = table.read()

    failing_df = pairs(("kept", 9)).withColumn(
        "value", F.raise_error("stopped").cast("int")
    )
    with pytest.raises(Exception, match="stopped"):
        table.replace(pairs(("kept", 0)), failing_df)
    for _ in range(2):
        table.replace(
            pairs(("replaced", 0), ("removed", 0), ("new", 0)),
            pairs(("replaced", 6), ("new", 7)),
        )

    expected = [("kept", 1), ("kept", 1), (None, 2), ("replaced", 6), ("new", 7)]
    assert_same_rows(table.read(), expected)
    assert snapshot_df.count() == 6 and table.superseded_folders() == []

    table.overwrite(table.read())
    assert_same_rows(table.read(), expected)
    assert len(table.superseded_folders()) == 3


@pytest.mark.parametrize(
    ("share", "n_superseded"), [(1000, 2), (0, 3)], ids=["folded", "rewritten"]
)
def test_compaction_preserves_rows(
    spark, tmp_path, pairs, monkeypatch, share, n_superseded
):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    table.overwrite(pairs(("kept", 1), ("removed", 2), ("twice", 3), ("later", 4)))
    with monkeypatch.context() as patch:
        patch.setattr(keyed_table, "MAX_CHANGE_FOLDERS", 1)
        patch.setattr(keyed_table, "MAX_CHANGE_SHARE", share)
        table.replace(
            pairs(("removed", 0), ("twice", 0), ("later", 0)),
            pairs(("twice", 5), ("later", 6)),
        )
        table.replace(pairs(("twice", 0)), pairs(("twice", 7)))
    table.replace(pairs(("later", 0)), pairs(("later", 8)))
    assert_same_rows(table.read(), [("kept", 1), ("twice", 7), ("later", 8)])
    assert len(table.superseded_folders()) == n_superseded


def test_read_shuffles_only_the_heavily_updated_partition(spark, tmp_path, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.maxMetadataStringLength", 1000)
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 500)
    monkeypatch.setattr(skew, "HEAVY_GROUP_ROWS", 50)
    table = KeyedTable(
        session,
        str(tmp_path),
        KEY_VALUE_SCHEMA,
        ["key"],
        period=F.substring("key", 1, 3),
    )
    base_rows = [
        (f"{period}{n}", 0) for period in ["old", "mid", "new"] for n in range(60)
    ] + [("new0", 0)] * 100
    updated_rows = [("old7", 1), *((f"new{n}", 1) for n in range(50))]
    table.overwrite(constant_table(session, base_rows, KEY_VALUE_SCHEMA))
    table.replace(*[constant_table(session, updated_rows, KEY_VALUE_SCHEMA)] * 2)

    plan = table.read()._jdf.queryExecution().executedPlan().toString()
    unshuffled_plan, shuffled_plan = plan.split("SortMergeJoin")
    assert "Exchange hashpartitioning" not in unshuffled_plan
    assert re.search(r"PartitionFilters: \[.*NOT \(period#\d+ = new\)", unshuffled_plan)
    assert (
        re.search(r"PartitionFilters: \[.*, \(period#\d+ = new\)", shuffled_plan)
        and "salt" in shuffled_plan
    )
    assert_same_rows(table.read(), list((dict(base_rows) | dict(updated_rows)).items()))
    assert_same_rows(table.read(["old"]), [(f"old{n}", int(n == 7)) for n in range(60)])


def test_appended_batches_are_compacted_without_losing_or_duplicating_rows(
    spark, tmp_path, pairs, monkeypatch
):
    monkeypatch.setattr(runner, "BATCHES_PER_FOLD", 2)
    table = runner.AppendTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    for batch_id in [0, 1, 1, 2]:
        table.append(pairs(("batch", batch_id)), batch_id)
    assert_same_rows(table.read(), [("batch", 0), ("batch", 1), ("batch", 2)])
    assert len(table.read().inputFiles()) == len(table.superseded_folders()) == 2


def test_work_folders_are_unique_and_under_scratch_folder(spark):
    folders = {Path(scratch.new_work_folder(spark, "test")) for _ in range(2)}
    assert len(folders) == 2 and {folder.parent for folder in folders} == {
        Path(scratch.get_scratch_folder(spark))
    }


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=lambda folder: None,
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_folder(SimpleNamespace(sparkContext=context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert scratch.get_scratch_folder(configured_session) == "hdfs:///shared"
