"""Small-file I/O and directory listing on any file system that Spark is configured for.

These helpers are for metadata such as markers and model files. Bulk data goes through Spark's readers.
"""

import re
import string
from collections.abc import Iterator
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import SparkSession


def validate_folder_name(name: str) -> str:
    """Check that a model or load name is safe to use as a directory name."""
    if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", name, re.ASCII):
        raise ValueError(
            f"{name!r} must start with a letter or digit and hold only those, '_', '.' and '-'"
        )
    return name


def _get_hadoop_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, so that executors resolve it as Spark does."""
    file_system, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    return quote(
        file_system.makeQualified(hadoop_path).toUri().toString(),
        safe=string.punctuation,
    )


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified URI to a PyArrow file system and path, for Python tasks that do their own I/O."""
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file."""
    file_system, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    return file_system.isFile(hadoop_path)


def iter_child_names(
    spark: SparkSession, folder: str, prefix: str = ""
) -> Iterator[str]:
    """If ``folder`` exists, yield its entry names that start with ``prefix``, fetching each lazily from the JVM."""
    file_system, hadoop_path = _get_hadoop_fs_and_path(spark, folder)
    if file_system.exists(hadoop_path):
        for status in file_system.listStatus(
            hadoop_path, spark._jvm.org.apache.hadoop.fs.GlobFilter(f"{prefix}*")
        ):
            yield status.getPath().getName()


def list_partition_values(spark: SparkSession, folder: str, column: str) -> set[str]:
    """Return the partition values of the ``column=value`` subdirectories of ``folder``."""
    prefix = f"{column}="
    return {
        name.removeprefix(prefix) for name in iter_child_names(spark, folder, prefix)
    }


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, creating parent directories as needed. ``target`` must not exist."""
    (file_system, source_path), (_, target_path) = _get_hadoop_fs_and_path(
        spark, source
    ), _get_hadoop_fs_and_path(spark, target)
    if file_system.exists(target_path) or not (
        file_system.mkdirs(target_path.getParent())
        and file_system.rename(source_path, target_path)
    ):
        raise OSError(f"Cannot move {source} to {target}")


def read_bytes(spark: SparkSession, path: str) -> bytes | None:
    """Return the contents of a small file, or None if it does not exist."""
    file_system, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create or overwrite a small file."""
    file_system, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()
