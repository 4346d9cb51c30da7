"""Define the holdout split and report model evaluation metrics on it."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, substring

from milewright.sources.outputs import OverwriteTable
from milewright.sources.scratch import resolve_output_folder

logger = logging.getLogger(__name__)


def is_held_out() -> Column:
    """Flag members whose ``customer_id`` ends in 0 or 1, giving a deterministic 20% holdout split."""
    return coalesce(substring("customer_id", -1, 1).isin("0", "1"), lit(False))


def report_evaluation(metrics: DataFrame, job_name: str, folder: str | None) -> None:
    """Log a model's single row of metrics and write it to the table ``evaluation`` under ``folder``."""
    spark = metrics.sparkSession
    written = OverwriteTable(
        spark, f"{resolve_output_folder(spark, folder, job_name)}/evaluation"
    ).replace(metrics)
    logger.info("%s on held-out data: %s", job_name, written.first().asDict())
