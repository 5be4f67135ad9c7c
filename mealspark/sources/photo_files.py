"""List, read and write photo files on the executors, under a root directory on shared storage.

Spark's ``binaryFile`` source is read-only, and it skips empty files and names that start with ``_``, both of
which occur in uploads. It also has to list an entire directory, whereas a run needs only the photos in its log.
"""

import errno
import os
import posixpath
import uuid
from collections.abc import Iterator
from datetime import UTC

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mealspark.constants import IMAGE_FOLDER
from mealspark.distributed.python_tasks import core_count, map_records
from mealspark.distributed.workspace import materialize
from mealspark.functions.paths import has_photo_extension
from mealspark.schemas import BOOLEAN, PHOTOS, STRING, record
from mealspark.sources import folders

_FILES_PER_TASK = 2000
# To avoid duplicate writes, each task caches up to this many of the file and directory paths it has created.
_PATH_CACHE_SIZE = 4096
# File system limit on name length. Longer names are split into nested directories with the continuation suffix.
_MAX_NAME_BYTES = 255
_CONTINUATION_SUFFIX = ".name-continues"
_CHARACTERS_PER_PART = (_MAX_NAME_BYTES - len(_CONTINUATION_SUFFIX)) // 4


def _open_root(root_uri: str) -> fs.SubTreeFileSystem:
    file_system, base_path = folders.resolve_filesystem(root_uri)
    return fs.SubTreeFileSystem(base_path, file_system)


def _is_inside_root(path: str | None) -> bool:
    """Check that ``path`` is within the root. Paths come from the log, so reject absolute paths and path traversal."""
    return (
        bool(path) and "\0" not in path and not {"", ".", ".."} & set(path.split("/"))
    )


def _to_storage_path(path: str) -> str:
    def split_long_name(name: str) -> str:
        if len(name.encode()) <= _MAX_NAME_BYTES:
            return name
        return f"{name[:_CHARACTERS_PER_PART]}{_CONTINUATION_SUFFIX}/{split_long_name(name[_CHARACTERS_PER_PART:])}"

    return "/".join(map(split_long_name, path.split("/")))


def _iter_entries(
    storage: fs.SubTreeFileSystem, folder: str
) -> Iterator[tuple[str, bool]]:
    """Yield ``(path, is_file)`` for each entry in ``folder``. Locally mounted directories are listed lazily."""
    if not isinstance(storage.base_fs, fs.LocalFileSystem):
        listing = storage.get_file_info(fs.FileSelector(folder, allow_not_found=True))
        yield from ((entry.path, entry.is_file) for entry in listing)
    elif os.path.isdir(local_path := os.path.join(storage.base_path, folder)):
        with os.scandir(local_path) as listing:
            yield from (
                (posixpath.join(folder, entry.name), entry.is_file())
                for entry in listing
            )


def _iter_children(storage: fs.SubTreeFileSystem, folder: str) -> Iterator[dict]:
    for path, is_file in _iter_entries(storage, folder):
        if path.endswith(_CONTINUATION_SUFFIX) and not is_file:
            yield from _iter_children(storage, path)
        else:
            yield {
                "image_path": path.replace(f"{_CONTINUATION_SUFFIX}/", ""),
                "is_file": is_file,
            }


def list_files(
    spark: SparkSession, root: str, folder: str, recursive: bool = False
) -> DataFrame:
    """Return the ``image_path`` of each file in ``folder``, relative to ``root``. A missing directory yields no rows.

    With ``recursive``, the subdirectories at each level are listed in parallel.
    """
    root_uri = folders.qualify_path(spark, root)

    def list_children(parents: Iterator[dict]) -> Iterator[dict]:
        storage = _open_root(root_uri)
        for parent in parents:
            yield from _iter_children(storage, _to_storage_path(parent["image_path"]))

    def list_next_level(parents: DataFrame) -> DataFrame:
        return materialize(
            map_records(
                parents, list_children, record(image_path=STRING, is_file=BOOLEAN)
            ),
            "listing",
        )

    entries = level = list_next_level(
        spark.range(1, numPartitions=1).select(
            F.lit(folder.strip("/")).alias("image_path")
        )
    )
    while recursive and not (subfolders := level.filter("NOT is_file")).isEmpty():
        level = list_next_level(subfolders.repartition(core_count(level)))
        entries = entries.union(level)
    return entries.filter("is_file").select("image_path")


def count_read_tasks(paths: DataFrame) -> int:
    """Return the number of read tasks needed to keep the file count per task bounded."""
    return max(core_count(paths), paths.count() // _FILES_PER_TASK)


def read_files(paths: DataFrame, root: str) -> DataFrame:
    """Add ``modified_at`` (UTC) and ``content`` for each ``image_path``; both are null if the file is missing.

    The paths should be distinct. They are counted and then hash-partitioned across tasks.
    """
    spark = paths.sparkSession
    root_uri = folders.qualify_path(spark, root)

    def read_partition(rows: Iterator[dict]) -> Iterator[dict]:
        storage = _open_root(root_uri)
        for row in rows:
            if (info := _find_file(storage, row["image_path"])) is not None:
                with storage.open_input_file(info.path) as file:
                    row["content"] = file.read()
                row["modified_at"] = info.mtime.astimezone(UTC).replace(
                    tzinfo=None, microsecond=0
                )
            yield row

    schema = StructType([*paths.schema, PHOTOS["modified_at"], PHOTOS["content"]])
    return map_records(
        paths.repartition(count_read_tasks(paths), "image_path"), read_partition, schema
    )


def _find_file(storage: fs.FileSystem, path: str | None) -> fs.FileInfo | None:
    """Return info for the file at ``path``, if any. Storage errors propagate so that Spark retries the task."""
    if not _is_inside_root(path):
        return None
    try:
        info = storage.get_file_info(_to_storage_path(path))
    except OSError as error:
        if error.errno == errno.ENAMETOOLONG:
            return None
        raise
    return info if info.is_file else None


def read_photo_folder(
    spark: SparkSession, root: str, folder: str = IMAGE_FOLDER
) -> DataFrame:
    """Read the files in ``folder`` that have a photo extension, excluding subdirectories."""
    return read_files(
        list_files(spark, root, folder).filter(
            has_photo_extension(F.col("image_path"))
        ),
        root,
    )


def store_files(df: DataFrame, root: str) -> DataFrame:
    """Write each row's ``content`` to its ``image_path``, then emit the row without that column.

    Each file is written atomically, so task retries are idempotent. Rows with the same path must be duplicates:
    a task skips them while the path is in its cache, and otherwise writes and emits them again.
    Rows with null content pass through without a write.
    """
    root_uri = folders.qualify_path(df.sparkSession, root)

    def write_partition(records: Iterator[dict]) -> Iterator[dict]:
        storage = _open_root(root_uri)
        temp_path = f"_incoming/{uuid.uuid4().hex}"
        created_folders, written_paths = set(), set()
        for row in records:
            path = row["image_path"]
            content = row.pop("content")
            if path in written_paths:
                continue
            if content is not None:
                if not _is_inside_root(path):
                    raise ValueError(f"{path!r} does not lie inside the photo root")
                if len(written_paths) == _PATH_CACHE_SIZE:
                    created_folders, written_paths = set(), set()
                target_path = _to_storage_path(path)
                for folder in (
                    {"_incoming", target_path.rpartition("/")[0]}
                    - created_folders
                    - {""}
                ):
                    storage.create_dir(folder)
                    created_folders.add(folder)
                with storage.open_output_stream(temp_path, compression=None) as file:
                    file.write(content)
                storage.move(temp_path, target_path)
                written_paths.add(path)
            yield row

    return map_records(df, write_partition, df.drop("content").schema)
