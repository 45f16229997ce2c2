"""Command-line interface: ``python -m marketlens COMMAND``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from marketlens import schemas
from marketlens.operators.recommend import recommend_for_symbols
from marketlens.operators.returns import DEFAULT_RULES, CleaningRules
from marketlens.operators.similarity import Search
from marketlens.plans.files_to_recommendations import files_to_recommendations
from marketlens.plans.prepare_returns import (
    DEFAULT_DATA_DIR,
    DEFAULT_OUTPUT_DIR,
    RETURNS_FOLDER,
    prepare_returns,
)
from marketlens.plans.price_store import PriceStore
from marketlens.plans.recommend_etfs import (
    DEFAULT_SETTINGS,
    RecommendationSettings,
    recommend_for_named_portfolios,
)
from marketlens.plans.saved_models import INDEX_FOLDER, build_saved_index, load_index
from marketlens.queries.catalog import all_queries
from marketlens.queries.jobs import EXAMPLE_PORTFOLIOS
from marketlens.session import build_session
from marketlens.sources.outputs import read_folders
from marketlens.sources.price_files import read_bars
from marketlens.streaming.bar_feed import start_upsert_stream
from marketlens.streaming.file_loader import PriceFileLoader
from marketlens.streaming.request_desk import RequestProcessor
from marketlens.streaming.runner import FILES_PER_BATCH, Schedule, read_feed

STORE_FOLDER = "price_store"
LOADED_FILES_FOLDER = "loaded_files"
REQUESTS_FOLDER = "requests"
PROGRESS_FOLDER = "progress"

Command = Callable[[SparkSession, argparse.Namespace], None]


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s\n")
    logging.getLogger("marketlens").setLevel(logging.INFO)
    try:
        options.run(build_session(), options)
    except FileNotFoundError as error:
        raise SystemExit(f"marketlens: {error}") from error


def _prepare_returns(spark: SparkSession, options: argparse.Namespace) -> None:
    """Profile and clean the price files, and save their log returns."""
    prepare_returns(
        spark, options.data_dir, options.output_dir, _build_cleaning_rules(options)
    )


def _recommend_etfs(spark: SparkSession, options: argparse.Namespace) -> None:
    """Read the saved returns and write the clusters and each named portfolio's ETF recommendations."""
    portfolios = dict(options.portfolio or EXAMPLE_PORTFOLIOS)
    recommendations = recommend_for_named_portfolios(
        spark, portfolios, options.output_dir, _build_recommendation_settings(options)
    )
    recommendations.show(len(portfolios) * options.top_n, truncate=False)


def _run_pipeline(spark: SparkSession, options: argparse.Namespace) -> None:
    """Prepare returns and recommend ETFs for a table of portfolios, resuming any unfinished run."""
    holdings = read_folders(spark, [options.holdings], schemas.HOLDINGS_SCHEMA)
    files_to_recommendations(
        holdings,
        options.data_dir,
        options.output_dir,
        _build_cleaning_rules(options),
        _build_recommendation_settings(options),
    )


def _save_index(spark: SparkSession, options: argparse.Namespace) -> None:
    """Build the similarity index from the saved returns and save it for serving recommendations."""
    build_saved_index(
        spark,
        options.returns_dir or f"{options.output_dir}/{RETURNS_FOLDER}",
        _get_index_dir(options),
    )


def _print_recommendations(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print the ETFs most similar to the given holdings, using the saved index."""
    index = load_index(spark, _get_index_dir(options), options.search)
    result = recommend_for_symbols(
        options.symbols, index, options.top_n, options.threshold
    )
    print("Symbols found:", ", ".join(result.found) or "none")
    result.recommendations.show(options.top_n, truncate=False)


def _process_requests(spark: SparkSession, options: argparse.Namespace) -> None:
    """Process each request in the landing directory exactly once, using the saved index."""
    requests_dir = f"{options.output_dir}/{REQUESTS_FOLDER}"
    processor = RequestProcessor(
        load_index(spark, _get_index_dir(options)), requests_dir
    )
    requests = read_feed(
        spark, options.landing_dir, schemas.ETF_REQUESTS_SCHEMA, options.files_per_batch
    )
    processor.start(requests, _build_schedule(requests_dir, options)).awaitTermination()


def _load_files(spark: SparkSession, options: argparse.Namespace) -> None:
    """Incrementally load new price files, appending their bars and profiling their instruments."""
    target_dir = f"{options.output_dir}/{LOADED_FILES_FOLDER}"
    loader = PriceFileLoader(spark, target_dir, _build_cleaning_rules(options))
    loader.start(
        options.data_dir, _build_schedule(target_dir, options), options.files_per_batch
    ).awaitTermination()


def _create_store(spark: SparkSession, options: argparse.Namespace) -> None:
    """Initialise the price store from the price files and build its returns and monthly statistics."""
    store = PriceStore(spark, f"{options.output_dir}/{STORE_FOLDER}")
    if store.exists():
        print(
            "The store keeps the bars that it has; only its derived tables are built anew."
        )
    else:
        store.load_history(read_bars(spark, options.data_dir))
    store.build_returns()
    store.build_monthly_statistics()


def _stream_updates(spark: SparkSession, options: argparse.Namespace) -> None:
    """Stream bar updates from the landing directory and upsert them into the price store."""
    store_dir = f"{options.output_dir}/{STORE_FOLDER}"
    updates = read_feed(
        spark, options.landing_dir, schemas.BAR_UPDATES_SCHEMA, options.files_per_batch
    )
    start_upsert_stream(
        updates, PriceStore(spark, store_dir), _build_schedule(store_dir, options)
    ).awaitTermination()


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a predefined query on a directory of input tables."""
    query = all_queries()[options.name]
    query_kwargs = (
        {"output_dir": options.output_dir}
        if "output_dir" in inspect.signature(query).parameters
        else {}
    )
    result = query(spark, options.tables_dir, **query_kwargs)
    if options.save_to:
        result.write.parquet(options.save_to)
    else:
        result.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    data, output, index, cleaning, ranking, stream, feed = (
        argparse.ArgumentParser(add_help=False) for _ in range(7)
    )
    data.add_argument(
        "--data-dir",
        type=_parse_folder,
        default=DEFAULT_DATA_DIR,
        help="the folder of stocks/ and etfs/",
    )
    output.add_argument(
        "--output-dir",
        type=_parse_folder,
        default=DEFAULT_OUTPUT_DIR,
        help="where results are kept",
    )
    index.add_argument(
        "--index-dir",
        type=_parse_folder,
        help="where the index is kept, if not under the output folder",
    )
    cleaning.add_argument(
        "--min-date",
        type=date.fromisoformat,
        default=DEFAULT_RULES.min_date,
        help="first day kept",
    )
    cleaning.add_argument(
        "--min-days",
        type=int,
        default=DEFAULT_RULES.min_days,
        help="valid bars an instrument needs",
    )
    ranking.add_argument(
        "--top-n",
        type=_parse_positive_int,
        default=DEFAULT_SETTINGS.top_n,
        help="ETFs per portfolio",
    )
    ranking.add_argument(
        "--threshold",
        type=_parse_distance,
        default=DEFAULT_SETTINGS.threshold,
        help="matches lie below it",
    )
    ranking.add_argument(
        "--search", type=Search, choices=list(Search), default=DEFAULT_SETTINGS.search
    )
    stream.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running and look this often, such as '1 minute'",
    )
    stream.add_argument(
        "--files-per-batch", type=_parse_positive_int, default=FILES_PER_BATCH
    )
    feed.add_argument(
        "landing_dir",
        metavar="LANDING_DIR",
        help="the folder in which Parquet files arrive",
    )

    parser = argparse.ArgumentParser(prog="marketlens")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Command, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("prepare-returns", _prepare_returns, data, cleaning, output)
    add_command("recommend-etfs", _recommend_etfs, ranking, output).add_argument(
        "--portfolio",
        type=_parse_portfolio,
        action="append",
        metavar="NAME=SYMBOL,...",
        help="may be repeated",
    )
    add_command("run-all", _run_pipeline, data, cleaning, ranking, output).add_argument(
        "--holdings", required=True, help="a Parquet table of portfolio_id and symbol"
    )
    add_command("save-index", _save_index, output, index).add_argument(
        "--returns-dir",
        type=_parse_folder,
        help="where the returns are, if not under the output folder",
    )
    add_command("ask", _print_recommendations, ranking, output, index).add_argument(
        "symbols", nargs="+", metavar="SYMBOL"
    )
    add_command("answer-requests", _process_requests, feed, stream, output, index)
    add_command("load-files", _load_files, data, cleaning, stream, output)
    add_command("create-store", _create_store, data, output)
    add_command("follow-updates", _stream_updates, feed, stream, output)

    query_parser = add_command("query", _run_query)
    query_parser.add_argument("name", choices=all_queries(), metavar="NAME")
    query_parser.add_argument("tables_dir", metavar="TABLES_DIR")
    query_parser.add_argument(
        "--save-to",
        metavar="FOLDER",
        help="write the whole result to this new Parquet folder",
    )
    query_parser.add_argument(
        "--output-dir",
        type=_parse_folder,
        help="where a query keeps what it writes beside its result",
    )
    query_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    query_parser.epilog = "\n".join(
        f"{name}\n    {inspect.getdoc(query).splitlines()[0]}"
        for name, query in all_queries().items()
    )
    return parser


def _parse_folder(text: str) -> str:
    return text.removesuffix("/")


def _parse_positive_int(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise argparse.ArgumentTypeError("expected a whole number above 0")
    return int(text)


def _parse_distance(text: str) -> float:
    if not 0 <= float(text) <= 1:
        raise argparse.ArgumentTypeError("expected a distance between 0 and 1")
    return float(text)


def _parse_portfolio(text: str) -> tuple[str, list[str]]:
    name, separator, symbols = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("expected NAME=SYMBOL,...")
    return name, symbols.split(",")


def _get_index_dir(options: argparse.Namespace) -> str:
    return options.index_dir or f"{options.output_dir}/{INDEX_FOLDER}"


def _build_cleaning_rules(options: argparse.Namespace) -> CleaningRules:
    return CleaningRules(options.min_date, options.min_days)


def _build_recommendation_settings(
    options: argparse.Namespace,
) -> RecommendationSettings:
    return RecommendationSettings(options.top_n, options.threshold, options.search)


def _build_schedule(base_dir: str, options: argparse.Namespace) -> Schedule:
    return Schedule(f"{base_dir}/{PROGRESS_FOLDER}", options.every)
