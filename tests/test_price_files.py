"""Tests that price files yield the same lines whether read whole or split into blocks."""

import pytest

from marketlens.operators import file_checks
from marketlens.sources import download, price_files
from marketlens.sources.price_files import HEADER
from tests.small_market import DAYS, write_tables
from tests.support import assert_matches_sql, run_queries, get_query_sql

FILE_QUERIES = [
    "ingest_price_files",
    "price_file_audit",
    "price_line_quarantine",
    "price_file_column_types",
]
BLOCK_BYTES = 700


def long_files() -> list[tuple[str, str]]:
    """Build synthetic price files with deliberately malformed lines throughout."""
    bad_lines = ["", HEADER, "2012-13-01,1,1,1,1,1,1", "2012-01-02,é"]
    lines = [
        bad_lines[n // 5 % 4] if n % 5 == 0 else f"{day},1,2,1,{n}.5,1,{n}"
        for n, day in enumerate(DAYS[:120])
    ]
    return [
        ("stocks/LONG.csv", "\ufeff" + "\r\n".join([HEADER, *lines])),
        (
            "stocks/LATE.csv",
            "\n" * (2 * BLOCK_BYTES) + "\n".join([HEADER, *lines[:30]]),
        ),
        ("etfs/WRONG.csv", "\n".join(["Day,Price", *lines[:60]])),
        ("etfs/SHORT.csv", "\ufeff\r\n" + "\r\n".join([HEADER, *lines[:12]])),
    ]


@pytest.fixture(scope="module")
def tables_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("long-files"), {"price_files": long_files()}
    )


@pytest.fixture(scope="module")
def results(spark, tables_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", BLOCK_BYTES)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(price_files, "MAX_WHOLE_FILE_BYTES", BLOCK_BYTES)
        patch.setattr(price_files, "HEADERS_PER_RUN", 4)
        return run_queries(session, tables_dir, FILE_QUERIES)


@pytest.mark.parametrize("name", FILE_QUERIES)
def test_block_boundaries_do_not_affect_results(results, tables_dir, name):
    assert_matches_sql(results[name].result(), tables_dir, get_query_sql(name))


@pytest.mark.parametrize("block_bytes", [64, 1 << 20])
def test_loads_files_with_hidden_or_special_character_names(
    spark, tmp_path, monkeypatch, block_bytes
):
    monkeypatch.setattr(price_files, "MAX_WHOLE_FILE_BYTES", block_bytes)
    monkeypatch.setattr(download, "LISTING_BATCH", 2)
    files = [
        (path.replace("/", f"/{prefix}"), text)
        for path, text in long_files()
        for prefix in ["_", ".", "A%2E [x]"]
    ]
    files += [
        ("stocks/_EMPTY.csv", ""),
        ("stocks/.csv", HEADER),
        ("stocks/_old/A.csv", HEADER),
        ("etfs/_A.txt", ""),
    ]
    for path, text in files:
        (tmp_path / "data" / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "data" / path).write_bytes(text.encode())

    data_dir = f"{tmp_path}/data"
    tables_dir = write_tables(tmp_path, {"price_files": files})
    lines = price_files.read_lines(spark, data_dir)
    results = {
        "ingest_price_files": price_files.read_bars(spark, data_dir),
        "price_file_audit": file_checks.audit_files(
            download.list_files(spark, data_dir), lines
        ),
        "price_line_quarantine": file_checks.find_malformed_lines(lines),
    }
    for name, result in results.items():
        assert_matches_sql(result.toArrow(), tables_dir, get_query_sql(name))
