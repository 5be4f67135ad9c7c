"""Row numbers and running totals over ordered data that is too large for one task.

A window function processes each group in a single task. Here the rows are instead range-partitioned into roughly
equal sizes, regardless of group boundaries. Each partition computes local results and adds an offset for the
preceding partitions. Range bounds are sampled, so the partitions are checkpointed to keep them stable on task retry.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mealspark.distributed.joins import skew_join
from mealspark.distributed.workspace import checkpoint

# Number of low bits in which monotonically_increasing_id() stores the row index within a partition.
_POSITION_BITS = 33


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add ``output_col`` with a global 1-based row number in the given order."""
    index_cols = {
        "range_no": F.spark_partition_id(),
        output_col: F.monotonically_increasing_id() % 2**_POSITION_BITS,
    }
    ranged_df = checkpoint(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(index_cols)
    )
    # Only one count per shuffle partition is collected to the driver.
    row_counts = dict(ranged_df.groupBy("range_no").count().collect())
    offsets = accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=1
    )
    offset = F.lit(list(offsets))[F.col("range_no")]
    return ranged_df.withColumn(output_col, offset + F.col(output_col)).drop("range_no")


def add_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    measures: dict[str, Column],
) -> DataFrame:
    """Add two columns per measure: the group's running total, ``<name>``, and its overall total, ``<name>_total``.

    ``order_by`` must not have ties within a group, and the measures must not be null.
    """
    ranged_df = checkpoint(
        df.repartitionByRange(*group_cols, *order_by).withColumns(
            {"range_no": F.spark_partition_id(), **measures}
        )
    )
    partition_cols = [*group_cols, "range_no"]
    partition_window = Window.partitionBy(*partition_cols)
    running_window = partition_window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, 0
    )
    sums = {}
    for name in measures:
        sums[name] = F.sum(name).over(running_window) + F.coalesce(
            f"{name}_earlier", F.lit(0)
        )
        sums[f"{name}_total"] = F.sum(name).over(partition_window) + F.coalesce(
            f"{name}_elsewhere", F.lit(0)
        )
    # Only a partition's first and last group can cross its bounds, so at most two rows per partition are broadcast.
    offsets_df = F.broadcast(
        _compute_range_offsets(ranged_df, group_cols, list(measures))
    )
    return (
        skew_join(ranged_df, offsets_df, partition_cols)
        .withColumns(sums)
        .select(*df.columns, *sums)
    )


def _compute_range_offsets(
    ranged_df: DataFrame, group_cols: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """For each partition of a multi-partition group, sum the group over the preceding and over all other partitions."""
    group_window = Window.partitionBy(*group_cols)
    sums = {}
    for name in measures:
        sums[f"{name}_earlier"] = F.sum(name).over(
            group_window.orderBy("range_no")
        ) - F.col(name)
        sums[f"{name}_elsewhere"] = F.sum(name).over(group_window) - F.col(name)
    return (
        ranged_df.groupBy(*group_cols, "range_no")
        .agg(*(F.sum(name).alias(name) for name in measures))
        .withColumns({"n_pieces": F.count("*").over(group_window), **sums})
        .filter(F.col("n_pieces") > 1)
        .select(*group_cols, "range_no", *sums)
    )
