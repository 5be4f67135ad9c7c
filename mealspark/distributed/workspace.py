"""Intermediate data, kept in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, Row, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_scratch_dir: ContextVar[str | None] = ContextVar("scratch", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It may be left unset only in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="mealspark-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def session_defaults(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Apply settings within the block, without overriding values already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[str]:
    """Redirect :func:`materialize` output within the block to a new scratch directory that is deleted on exit."""
    scratch_dir = new_temp_path(spark, "scratch")
    token = _scratch_dir.set(scratch_dir)
    try:
        yield scratch_dir
    finally:
        _scratch_dir.reset(token)
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(scratch_dir)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, preserving its partitions."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def _table_path(spark: SparkSession, purpose: str) -> str:
    return (
        f"{scratch}/{purpose}-{uuid.uuid4().hex}"
        if (scratch := _scratch_dir.get())
        else new_temp_path(spark, purpose)
    )


def materialize(
    rows: DataFrame, purpose: str, options: dict[str, str] | None = None
) -> DataFrame:
    """Write ``rows`` to the shared directory as Parquet with the given writer ``options``, and read them back.

    Unlike a checkpoint, this allows column pruning downstream and gives Spark accurate size statistics:
    it broadcasts the table in a join if it is under the broadcast threshold, and shuffles it otherwise.
    """
    path = _table_path(rows.sparkSession, purpose)
    rows.write.options(**options or {}).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame], purpose: str
) -> DataFrame:
    """Materialize the result of a multi-step job and delete its intermediate data.

    Shuffle files are deleted as each step ends, and intermediate tables once the result is written.
    """
    path = _table_path(spark, purpose)
    with scratch_scope(spark), session_defaults(spark, _SHUFFLE_CLEANUP_CONF):
        rows = compute()
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def collect_bounded(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small table to the driver. Raise ``ValueError`` instead of truncating if it exceeds ``limit`` rows."""
    collected = rows.take(limit + 1)
    if len(collected) > limit:
        raise ValueError(f"Expected at most {limit:,} {description}")
    return collected
