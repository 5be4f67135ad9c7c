"""Time-based holdout splits and reporting of evaluation metrics."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mealspark.sources.tables import save_table

HELD_OUT_DAYS = 14

logger = logging.getLogger(__name__)


def last_training_day(
    df: DataFrame, date_column: str, held_out_days: int = HELD_OUT_DAYS
) -> Column:
    """Return the inclusive training cutoff: the latest date minus ``held_out_days`` calendar days."""
    return df.agg(F.date_sub(F.max(date_column), held_out_days)).scalar()


def report(metrics: DataFrame, target: str) -> dict:
    """Save and log one row of holdout metrics, and return it as a dict."""
    row = save_table(metrics, target).first().asDict()
    logger.info("Held-out figures at %s: %s", target, row)
    return row
