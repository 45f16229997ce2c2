"""Write reports alongside a job's output."""

import logging
from functools import partial

from pyspark.sql import DataFrame

from marketlens.dataflow.concurrency import run_concurrently
from marketlens.sources.outputs import save_csv

REPORTS_FOLDER = "reports"
PREVIEW_ROWS = 50

log = logging.getLogger(__name__)


def publish_reports(output_dir: str, **reports: DataFrame) -> None:
    """Save each report in full as the CSV folder ``reports/NAME``, and log its first rows."""
    spark = next(iter(reports.values())).sparkSession
    write_tasks = [
        partial(save_csv, df, f"{output_dir}/{REPORTS_FOLDER}/{name}")
        for name, df in reports.items()
    ]
    for name, saved_df in zip(reports, run_concurrently(spark, *write_tasks)):
        if log.isEnabledFor(logging.INFO):
            log.info(
                "%s\n%s",
                name,
                saved_df.limit(PREVIEW_ROWS).toPandas().to_string(index=False),
            )
