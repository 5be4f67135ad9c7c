"""Shared streaming utilities: deduplication, checkpointing, triggers and stable micro-batch IDs."""

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mealspark.distributed.python_tasks import map_batches
from mealspark.distributed.workspace import scratch_scope, session_defaults
from mealspark.sources import folders

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
# Use RocksDB because the state can outgrow the JVM heap.
_ROCKSDB_STATE_CONF = {
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}


def deduplicate_stream(
    stream_df: DataFrame, key_cols: list[str], state_ttl: str | None = None
) -> DataFrame:
    """Deduplicate a stream, keeping the first row to arrive for each key.

    By default, keys stay in the state store indefinitely. With a ``state_ttl`` such as "30 days", a key may be
    evicted that long after it arrived, after which a duplicate is treated as new. The TTL uses processing time
    rather than event time, so late rows are never dropped. Do not change this setting for an existing checkpoint.

    The state store has no map-side combine, so all duplicates of a hot key would be shuffled to one task. To limit
    skew, rows are first deduplicated within each Arrow batch.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = pa.table(batch.select(key_cols)).append_column(
                "position", pa.array(np.arange(len(batch)))
            )
            first_positions = keys.group_by(key_cols, use_threads=False).aggregate(
                [("position", "min")]
            )
            yield batch.take(first_positions["position_min"].combine_chunks())

    pre_deduped_df = map_batches(stream_df, deduplicate_batches, stream_df.schema)
    if state_ttl is None:
        return pre_deduped_df.dropDuplicates(key_cols)
    watermarked_df = pre_deduped_df.withColumn(
        "arrived_at", F.current_timestamp()
    ).withWatermark("arrived_at", state_ttl)
    return watermarked_df.dropDuplicatesWithinWatermark(key_cols).drop("arrived_at")


def with_heartbeat(stream_df: DataFrame) -> DataFrame:
    """Force a micro-batch on every trigger and query start, even without new data. No rows are added."""
    heartbeat_df = stream_df.sparkSession.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    return stream_df.unionByName(
        heartbeat_df.filter(F.col("value") < 0).select(), allowMissingColumns=True
    )


def start_stream(
    stream_df: DataFrame,
    state_folder: str,
    process_batch: Callable[[DataFrame, str], None],
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``process_batch(df, change_id)`` for each micro-batch; a replayed batch has the same ``change_id``.

    Without a trigger ``interval`` such as "1 minute", the query processes all available data and stops. Each batch
    is materialized to Parquet, so ``process_batch`` can reuse it without recomputation and its joins benefit from
    adaptive query execution, including skew handling. Intermediate tables are deleted after each batch.
    """
    spark = stream_df.sparkSession
    stream_id = _get_or_create_stream_id(spark, state_folder)

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark) as tmp_dir:
            batch_df.write.parquet(f"{tmp_dir}/batch")
            process_batch(
                spark.read.schema(batch_df.schema).parquet(f"{tmp_dir}/batch"),
                f"{stream_id}-{batch_id}",
            )

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .trigger(**trigger)
        .foreachBatch(handle_batch)
    )
    with session_defaults(spark, _ROCKSDB_STATE_CONF):
        return writer.option("checkpointLocation", f"{state_folder}/progress").start()


def parse_stream_id(change_id: str) -> str:
    """Extract the stream ID from a micro-batch's change ID."""
    return change_id.rpartition("-")[0]


def _get_or_create_stream_id(spark: SparkSession, state_folder: str) -> str:
    """Return the ID stored with the checkpoint. It namespaces batch IDs, which reset with each new checkpoint."""
    path = f"{state_folder}/stream_id"
    if not folders.read_bytes(spark, path):
        folders.write_bytes(spark, path, uuid.uuid4().hex.encode())
    return folders.read_bytes(spark, path).decode()
