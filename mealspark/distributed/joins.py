"""Helpers for joining per-key aggregates back to their source rows and for filtering rows by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum number of keys to look up with predicate pushdown.
_MAX_PUSHED_KEYS = 1000


def skew_join(
    df: DataFrame, summary_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``summary_df`` to ``df`` on null-safe keys so that a hot key can be split across tasks.

    Adaptive query execution splits a skewed partition only if both sides of the join come straight from a shuffle.
    A summary that was grouped by ``keys`` is already partitioned by them, so a plain join would reuse that
    partitioning and leave all rows of a hot key in one task. Null-safe keys hash differently, which forces a
    separate shuffle of the summary and enables skew join handling.
    """
    key_aliases = {key: f"summary_{key}" for key in keys}
    condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(summary_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def filter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key occurs in ``keys_df``. Small key sets are pushed down for Parquet data skipping."""
    distinct_keys = keys_df.select(key).dropna().distinct()
    values = [value for (value,) in distinct_keys.take(_MAX_PUSHED_KEYS + 1)]
    if len(values) > _MAX_PUSHED_KEYS:
        return df.join(distinct_keys, key, "left_semi")
    return (
        df.filter(
            F.col(key).between(min(values), max(values)) & F.col(key).isin(values)
        )
        if values
        else df.limit(0)
    )
