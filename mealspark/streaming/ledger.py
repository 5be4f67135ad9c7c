"""Persistent stream state for joining rows from previous micro-batches with arbitrarily late data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from mealspark.distributed.joins import filter_by_keys
from mealspark.schemas import STRING
from mealspark.sources.loads import LoadTable


class BatchLog:
    """Rows partitioned by micro-batch and clustered by one key. Writes are idempotent when a batch is replayed."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, key: str
    ) -> None:
        self.table = LoadTable(
            spark, path, StructType([*schema, StructField("change_id", STRING)])
        )
        self.key = key

    def record(self, rows: DataFrame, change_id: str) -> None:
        """Append a micro-batch's rows to the log."""
        if not rows.isEmpty():
            self.table.append(
                rows.withColumn("change_id", F.lit(change_id)).sortWithinPartitions(
                    self.key
                ),
                change_id,
            )

    def earlier(self, lookup_keys: DataFrame, change_id: str) -> DataFrame:
        """Return the rows from batches other than ``change_id`` whose key appears in ``lookup_keys``."""
        rows = (
            self.table.read().filter(F.col("change_id") != change_id).drop("change_id")
        )
        return (
            filter_by_keys(rows, lookup_keys, self.key) if self.table.exists() else rows
        )
