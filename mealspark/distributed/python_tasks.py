"""Helpers for running this package's NumPy code on the executors."""

import io
import weakref
import zipfile
from collections.abc import Callable, Collection, Iterable, Iterator
from contextlib import AbstractContextManager
from pathlib import Path

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mealspark.distributed.workspace import materialize, new_temp_path, session_defaults
from mealspark.sources import folders

# Flush an output batch to Spark once it holds this many rows or about this many bytes of Python objects.
_BATCH_ROWS = 2048
_BATCH_BYTES = 2 * 2**20
# Approximate overhead of a Python object and its list or dict entry, excluding string or binary content.
_BYTES_PER_VALUE = 80
# Convert input rows to Python objects in chunks of about this many bytes of Arrow data.
_CHUNK_BYTES = 2**18

_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2 * 2**20)}
_contexts_with_package: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, unless it was already submitted as a ``--py-files`` archive."""
    package_dir = Path(__file__).parents[1]
    if spark.sparkContext in _contexts_with_package or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = f"{new_temp_path(spark, package_dir.name)}.zip"
    folders.write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(folders.qualify_path(spark, path))
    _contexts_with_package.add(spark.sparkContext)


def core_count(df: DataFrame) -> int:
    """Return the number of tasks the cluster can run concurrently."""
    return df.sparkSession.sparkContext.defaultParallelism


def estimate_task_count(scan_df: DataFrame) -> int:
    """Return the task count for expensive work on a scan: one per input split, and at least one per core."""
    return max(core_count(scan_df), scan_df.rdd.getNumPartitions())


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores before expensive per-row work, if it would use fewer than half of them.

    This shuffles at most a few megabytes per core. A larger scan has enough splits and is returned unchanged.
    """
    return (
        df
        if 2 * df.rdd.getNumPartitions() >= core_count(df)
        else df.repartition(core_count(df))
    )


def join_photos(photos: DataFrame, df: DataFrame, how: str = "inner") -> DataFrame:
    """Join each photo's ``content`` with at most one row before image processing; ``how`` is "inner" or "left".

    ``df`` is materialized first so that Spark knows its size. Photos are not shuffled if ``df`` is small enough to
    broadcast, or if the photos were packed by this library, which buckets them by path.
    """
    return repartition_if_small(photos.select("image_path", "content")).join(
        materialize(df, "per-photo"), "image_path", how
    )


def map_batches(
    df: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: StructType,
) -> DataFrame:
    """Ship this package to the executors and apply ``transform`` with ``mapInArrow``."""
    ship_package(df.sparkSession)
    return df.mapInArrow(transform, schema)


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit Arrow input batches to a few megabytes for jobs run within the block, unless the session has a limit."""
    return session_defaults(spark, _SMALL_BATCH_CONF)


def _iter_records(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        rows_per_chunk = max(
            1, len(batch) * _CHUNK_BYTES // max(1, batch.get_total_buffer_size())
        )
        for offset in range(0, len(batch), rows_per_chunk):
            yield from batch.slice(offset, rows_per_chunk).to_pylist()


def _estimate_size_bytes(values: Collection) -> int:
    """Estimate the memory usage of the values, including nested collections."""
    total_bytes = _BYTES_PER_VALUE * len(values)
    for value in values:
        if isinstance(value, (bytes, str)):
            total_bytes += len(value)
        elif isinstance(value, dict):
            total_bytes += _estimate_size_bytes(value.values())
        elif isinstance(value, (list, tuple)):
            total_bytes += _estimate_size_bytes(value)
    return total_bytes


def map_records(
    df: DataFrame,
    transform: Callable[[Iterator[dict]], Iterable[dict]],
    schema: StructType,
) -> DataFrame:
    """Stream each partition through ``transform`` as dicts, for processing one photo at a time.

    Rows are transferred in Arrow batches of bounded size in both directions. Fields not in ``schema`` are dropped,
    and fields missing from a dict are set to null.
    """
    arrow_schema = to_arrow_schema(schema)
    field_names = schema.names

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending, pending_bytes = [], 0
        for record in transform(_iter_records(batches)):
            pending.append({name: record.get(name) for name in field_names})
            pending_bytes += _estimate_size_bytes(pending[-1].values())
            if len(pending) >= _BATCH_ROWS or pending_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(pending, arrow_schema)
                pending, pending_bytes = [], 0
        if pending:
            yield pa.RecordBatch.from_pylist(pending, arrow_schema)

    return map_batches(df, process_partition, schema)
