"""End-to-end pipeline that prepares returns and then recommends ETFs, resumable between the two jobs."""

import logging

from pyspark.sql import DataFrame

from marketlens.operators.returns import DEFAULT_RULES, CleaningRules
from marketlens.plans.prepare_returns import (
    DEFAULT_DATA_DIR,
    DEFAULT_OUTPUT_DIR,
    RETURNS_FOLDER,
    prepare_returns,
    completion_marker_path,
)
from marketlens.plans.recommend_etfs import (
    DEFAULT_SETTINGS,
    RecommendationSettings,
    recommend_for_all_portfolios,
)
from marketlens.sources import filesystem
from marketlens.sources.price_files import download_fingerprint

log = logging.getLogger(__name__)


def files_to_recommendations(
    holdings: DataFrame,
    data_dir: str = DEFAULT_DATA_DIR,
    output_dir: str = DEFAULT_OUTPUT_DIR,
    rules: CleaningRules = DEFAULT_RULES,
    settings: RecommendationSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build recommendations for every portfolio from the price files in ``data_dir``, save them and read them back.

    A run interrupted after preparing its returns resumes from them, even if the price files have since
    changed. After a completed run, the files are only reprocessed if they have changed. Returns
    prepared outside this job are never treated as an interrupted run.
    """
    spark = holdings.sparkSession
    prepared_marker = completion_marker_path(spark, data_dir, output_dir, rules)
    started_marker = f"{prepared_marker}_TAKEN_UP"
    finished_marker = f"{prepared_marker}_USED"
    has_returns = filesystem.is_complete(
        spark, f"{output_dir}/{RETURNS_FOLDER}"
    ) and filesystem.exists(spark, prepared_marker)
    if (
        has_returns
        and filesystem.exists(spark, started_marker)
        and not filesystem.exists(spark, finished_marker)
    ):
        log.info("Resuming from the returns saved in %s", output_dir)
    else:
        fingerprint_marker = (
            f"{prepared_marker}_FROM_{download_fingerprint(spark, data_dir)}"
        )
        if has_returns and filesystem.exists(spark, fingerprint_marker):
            log.info(
                "The price files haven't changed since the returns in %s were saved",
                output_dir,
            )
        else:
            prepare_returns(spark, data_dir, output_dir, rules)
            filesystem.touch(spark, fingerprint_marker)
        filesystem.touch(spark, started_marker)
    recommendations = recommend_for_all_portfolios(holdings, output_dir, settings)
    filesystem.touch(spark, finished_marker)
    return recommendations
