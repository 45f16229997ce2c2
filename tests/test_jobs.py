"""End-to-end tests for the batch jobs: output directories, reruns, failure recovery and the CLI."""

import shutil
from pathlib import Path

import pandas as pd
import pytest

from marketlens import cli
from marketlens.operators.returns import CleaningRules
from marketlens.plans import files_to_recommendations as both_jobs
from marketlens.plans.prepare_returns import load_returns, prepare_returns
from marketlens.plans.price_store import PriceStore
from marketlens.sources.download import unpack_archive
from marketlens.sources.price_files import HEADER
from marketlens.sources.tables import read_table
from tests.support import (
    QUERIES,
    assert_matches_sql,
    assert_same_rows,
    run_sql,
    run_concurrently,
    get_query_sql,
)

REPORTS = {
    *[
        "raw_overview",
        "null_profile",
        "ticker_statistics",
        "history_distribution",
        "cleaning_report",
    ],
    *[
        "return_distribution",
        "feature_overview",
        "silhouette_per_k",
        "cluster_composition",
        "matched_holdings",
    ],
}


class SimulatedFailure(Exception):
    pass


def stop(*_):
    raise SimulatedFailure


def read_csv_folder(folder: Path) -> pd.DataFrame:
    return pd.concat(
        pd.read_csv(part_file) for part_file in sorted(folder.glob("*.csv"))
    )


@pytest.fixture(scope="module")
def data_dir(spark, odd_tables_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("data"))
    unpack_archive(read_table(spark, odd_tables_dir, "price_files"), folder)
    return folder


@pytest.fixture(scope="module")
def output_dir(odd_tables_dir, data_dir, tmp_path_factory):
    """Return the output directory of a run that failed in stage two and resumed without rerunning stage one."""
    folder = tmp_path_factory.mktemp("output")
    command = ["run-all", "--data-dir", data_dir, "--output-dir", str(folder)]
    command += ["--holdings", f"{odd_tables_dir}/holdings.parquet"]
    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(both_jobs, "recommend_for_all_portfolios", stop)
        cli.main(command)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(both_jobs, "prepare_returns", stop)
        cli.main(command)
    return folder


def test_resumed_run_writes_all_outputs(output_dir):
    assert {folder.name for folder in (output_dir / "reports").iterdir()} == REPORTS
    clusters = read_csv_folder(output_dir / "ticker_clusters").query("source == 'ETF'")
    recommendations = read_csv_folder(output_dir / "recommendations")
    labels = set(zip(recommendations.etf_ticker, recommendations.etf_cluster))
    assert labels and labels <= set(zip(clusters.ticker, clusters.cluster))


def test_report_row_counts_match_saved_returns(spark, output_dir):
    cleaning_report = read_csv_folder(output_dir / "reports" / "cleaning_report").iloc[
        0
    ]
    assert cleaning_report.clean_rows == load_returns(spark, str(output_dir)).count()
    assert (
        cleaning_report.raw_rows
        == read_csv_folder(
            output_dir / "reports" / "ticker_statistics"
        ).trading_days.sum()
    )


def test_rerun_recomputes_returns_only_if_files_changed(
    spark, odd_tables_dir, data_dir, output_dir, monkeypatch
):
    monkeypatch.setattr(both_jobs, "prepare_returns", stop)
    monkeypatch.setattr(
        both_jobs, "recommend_for_all_portfolios", lambda holdings, *_: holdings
    )
    holdings = read_table(spark, odd_tables_dir, "holdings")
    both_jobs.files_to_recommendations(holdings, data_dir, str(output_dir))

    Path(data_dir, "stocks", "FRESH.csv").write_text(
        f"{HEADER}\n2012-01-03,1,1,1,1,1,1\n"
    )
    with pytest.raises(SimulatedFailure):
        both_jobs.files_to_recommendations(holdings, data_dir, str(output_dir))


def test_pipeline_does_not_resume_from_standalone_prepare_returns_output(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        both_jobs, "recommend_for_all_portfolios", lambda holdings, *_: holdings
    )
    job_dirs = (str(tmp_path), f"{tmp_path}/output")
    rules = CleaningRules(min_days=2)
    csv_text = f"{HEADER}\n2012-01-03,1,1,1,1,1,1\n2012-01-04,1,1,1,2,1,1\n"
    (tmp_path / "stocks").mkdir()
    (tmp_path / "stocks" / "OLD.csv").write_text(csv_text)
    prepare_returns(spark, *job_dirs, rules)
    (tmp_path / "stocks" / "FRESH.csv").write_text(csv_text)
    both_jobs.files_to_recommendations(spark.range(0), *job_dirs, rules)
    assert {row.ticker for row in load_returns(spark, job_dirs[1]).collect()} == {
        "OLD",
        "FRESH",
    }


def test_streaming_commands_process_all_available_input(
    spark, odd_tables_dir, output_dir, tmp_path
):
    unpack_archive(read_table(spark, odd_tables_dir, "price_files"), f"{tmp_path}/data")
    for name in ["etf_requests", "bar_updates"]:
        (tmp_path / name).mkdir()
        shutil.copy(f"{odd_tables_dir}/{name}.parquet", tmp_path / name)
    command_sequences = [
        (f"load-files --data-dir {tmp_path}/data",),
        (
            f"create-store --data-dir {tmp_path}/data",
            f"follow-updates {tmp_path}/bar_updates",
        ),
        (
            f"save-index --returns-dir {output_dir}/cleaned_stocks",
            f"answer-requests {tmp_path}/etf_requests",
        ),
    ]

    def run_commands(commands: tuple[str, ...]) -> None:
        for command in commands:
            cli.main([*command.split(), "--output-dir", str(tmp_path)])

    for future in run_concurrently(run_commands, command_sequences).values():
        future.result()
    load_profile = spark.read.parquet(f"{tmp_path}/loaded_files/profile/*")
    assert_matches_sql(
        load_profile.toArrow(), odd_tables_dir, get_query_sql("stream_price_files")
    )
    upserted_bars = (
        PriceStore(spark, f"{tmp_path}/price_store").bars().dropna(subset="update_id")
    )
    assert_matches_sql(
        upserted_bars.toArrow(), odd_tables_dir, get_query_sql("stream_bar_upserts")
    )
    answered_ids = spark.read.parquet(f"{tmp_path}/requests/answers/*").select(
        "request_id"
    )
    assert_same_rows(
        answered_ids,
        run_sql(odd_tables_dir, "SELECT DISTINCT request_id FROM etf_requests"),
    )


class TestOutputsBesideAResult:
    @pytest.fixture(scope="class")
    @classmethod
    def folder(cls, tmp_path_factory):
        return tmp_path_factory.mktemp("beside")

    @pytest.fixture(scope="class", autouse=True)
    @classmethod
    def results(cls, spark, odd_tables_dir, folder):
        names = [
            "recommend_requests",
            "merge_bar_updates",
            "predict_missing_sectors",
            "feature_matrix",
        ]
        futures = run_concurrently(
            lambda name: QUERIES[name](spark, odd_tables_dir, str(folder)).toPandas(),
            names,
        )
        return {name: future.result() for name, future in futures.items()}

    def test_invalid_requests_are_quarantined(self, spark, odd_tables_dir, folder):
        is_invalid = "top_n < 1 OR distance_threshold NOT BETWEEN 0 AND 1"
        expected = run_sql(
            odd_tables_dir,
            f"SELECT DISTINCT request_id FROM etf_requests WHERE {is_invalid}",
        )
        assert expected.num_rows
        assert_same_rows(
            spark.read.parquet(f"{folder}/rejected_requests").select("request_id"),
            expected,
        )

    def test_updates_with_null_trade_date_are_quarantined(
        self, spark, odd_tables_dir, folder
    ):
        expected = run_sql(
            odd_tables_dir,
            "SELECT DISTINCT * FROM bar_updates WHERE trade_date IS NULL",
        )
        assert expected.num_rows
        assert_same_rows(PriceStore(spark, str(folder)).undated_updates(), expected)

    def test_holdout_accuracy_is_reported(self, folder, results):
        labelled = results["predict_missing_sectors"].dropna(subset="listed_sector")
        reported_accuracy = read_csv_folder(
            folder / "reports" / "sector_accuracy"
        ).accuracy.item()
        assert reported_accuracy == pytest.approx(
            (labelled.listed_sector == labelled.predicted_sector).mean()
        )

    def test_feature_matrix_is_also_written_in_wide_format(self, folder, results):
        unpivoted = pd.read_parquet(folder / "wide_feature_matrix").melt(
            ["ticker", "source"]
        )
        expected = results["feature_matrix"].drop(columns="feature_index")
        assert sorted(unpivoted.values.tolist()) == sorted(expected.values.tolist())


def test_unmatched_portfolio_overwrites_previous_output(output_dir):
    (output_dir / "recommendations_unknown").mkdir()
    (output_dir / "recommendations_unknown" / "earlier.csv").write_text(
        "etf_ticker\nOLD\n"
    )
    portfolio_args = [
        "--portfolio",
        "mine=tkazqv,TKEZRW",
        "--portfolio",
        "unknown=NOSUCH",
    ]
    cli.main(
        [
            "recommend-etfs",
            "--output-dir",
            str(output_dir),
            "--top-n",
            "3",
            *portfolio_args,
        ]
    )

    matched, unmatched = (
        read_csv_folder(output_dir / f"recommendations_{name}")
        for name in ["mine", "unknown"]
    )
    assert len(matched) == 3 and matched.avg_distance.is_monotonic_increasing
    assert unmatched.empty and list(unmatched.columns) == [
        "etf_ticker",
        "etf_cluster",
        "avg_distance",
    ]


def test_ask_command_prints_matched_symbols(output_dir, capsys):
    cli.main(["save-index", "--output-dir", str(output_dir)])
    cli.main(["ask", "--output-dir", str(output_dir), "tkazqv", "NOSUCH"])
    assert "Symbols found: TKAZQV\n" in capsys.readouterr().out


@pytest.mark.usefixtures("spark")
@pytest.mark.parametrize(
    "folder", ["elsewhere", "cleaned_stocks"], ids=["missing", "half-written"]
)
def test_recommend_etfs_rejects_missing_or_incomplete_returns(tmp_path, folder):
    (tmp_path / folder).mkdir()
    with pytest.raises(SystemExit, match="missing or half-written"):
        cli.main(["recommend-etfs", "--output-dir", str(tmp_path)])


@pytest.mark.usefixtures("spark")
def test_prepare_returns_rejects_data_dir_without_price_files(tmp_path):
    with pytest.raises(SystemExit, match="has no folder named stocks or etfs"):
        cli.main(
            [
                "prepare-returns",
                "--data-dir",
                str(tmp_path),
                "--output-dir",
                str(tmp_path),
            ]
        )


@pytest.mark.parametrize(
    "option", ["--top-n=0", "--threshold=60", "--threshold=nan", "--portfolio=AAA"]
)
def test_cli_rejects_invalid_options(option, capsys):
    with pytest.raises(SystemExit):
        cli.main(["recommend-etfs", option])
    assert "expected" in capsys.readouterr().err
