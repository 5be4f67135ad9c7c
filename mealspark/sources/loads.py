"""A Parquet table partitioned by load, with atomic file replacement so reads never see missing or duplicate rows.

Each load is written to a staging directory and then renamed into place. A load that replaces older files lists them
in a manifest committed with it, and subsequent reads skip those files. They are moved to ``_retired`` rather than
deleted, so a bad rebuild can be rolled back manually; set a retention policy on that directory.
"""

import json
import uuid
from collections import defaultdict
from collections.abc import Collection, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from mealspark.distributed.workspace import collect_bounded
from mealspark.schemas import STRING
from mealspark.sources import folders
from mealspark.sources.tables import (
    RETIRED_FOLDER,
    PartitionedTable,
    create_empty_df,
    new_staging_path,
)

LOAD_COLUMN = "load_id"

_SWAP_PREFIX = "swap-"
# Swap manifests: the replaced files still to be retired, and the loads whose rows were merged into the swap.
_REPLACED_FILES = "_replaced_files"
_ABSORBED_LOADS = "_absorbed_loads"
_MAX_FILES = 2_000_000


def load_of(file: str) -> str:
    """Extract the load ID from a data file path relative to the table root."""
    return file.partition("/")[0].removeprefix(f"{LOAD_COLUMN}=")


def _relative_path(path: Column | str) -> Column:
    return F.substring_index(path, "/", -2).alias("file")


class LoadTable(PartitionedTable):
    """A table with one atomically committed partition per load. Appends may run concurrently with one other write."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        super().__init__(
            spark,
            path,
            StructType([*schema, StructField(LOAD_COLUMN, STRING)]),
            LOAD_COLUMN,
        )
        self.row_schema = schema

    def append(self, df: DataFrame, load_id: str | None = None) -> None:
        """Append all rows, creating the table if needed.

        Reusing a ``load_id`` overwrites that load, or is a no-op if its rows have been merged into another load.
        """
        self._finish_swaps()
        if load_id is None or load_id not in self._noted(_ABSORBED_LOADS):
            load_id = folders.validate_folder_name(load_id or uuid.uuid4().hex)
            staging_path = self._stage(df)
            self._retire(f"{LOAD_COLUMN}={load_id}", uuid.uuid4().hex)
            folders.move(self.spark, staging_path, self._folder(load_id))

    def append_missing(self, df: DataFrame, key_columns: Sequence[str]) -> None:
        """Append rows whose key is not yet in the table, so reruns are idempotent. Key matching is null-safe."""
        existing_df = self.read()
        self.append(
            df.join(
                existing_df,
                [df[name].eqNullSafe(existing_df[name]) for name in key_columns],
                "left_anti",
            )
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df`` as a single load. The old rows stay readable until the write completes."""
        self.refuse_foreign_files()
        self._commit(self._stage(df), "rebuilt", self.file_sizes(), absorbed=())

    def swap(
        self,
        files: Collection[str],
        df: DataFrame,
        operation: str,
        same_count: bool = False,
    ) -> None:
        """Replace the given data files with ``df``. With ``same_count``, raise if the row counts differ."""
        staging_path = self._stage(df)
        if same_count:
            old_count = self.read_files(files).count()
            new_count = self._read_paths([staging_path]).count()
            if old_count != new_count:
                raise RuntimeError(
                    f"{new_count:,} rows were written for {old_count:,}; {self.path} is left as it was"
                )
        if files and not self.file_sizes().keys() >= set(files):
            raise RuntimeError(
                f"Another job has replaced some of the files; {self.path} is left as that job left it"
            )
        self._commit(
            staging_path,
            operation,
            files,
            self._noted(_ABSORBED_LOADS) | set(map(load_of, files)),
        )

    def clear(self) -> bool:
        """Truncate the table, retiring its files and keeping its schema. If missing, do nothing and return False."""
        if not self.exists():
            return False
        # An empty load preserves the schema for readers that infer it.
        self.replace(create_empty_df(self.spark, self.row_schema))
        return True

    def file_sizes(self) -> dict[str, int]:
        """Return the size in bytes of each active data file."""
        if not self.exists():
            return {}
        files_df = (
            self.spark.read.format("binaryFile")
            .load(self.path)
            .select(_relative_path("path"), "length")
        )
        replaced_files = self._noted(_REPLACED_FILES)
        return {
            file: size
            for file, size in collect_bounded(files_df, _MAX_FILES, "files")
            if file not in replaced_files
        }

    def files_holding(self, keys_df: DataFrame) -> set[str]:
        """Return the data files containing a row that matches a key in ``keys_df``. Key matching is null-safe."""
        if not self.exists():
            return set()
        existing_df = self._all_rows().select(
            *keys_df.columns, _relative_path("_metadata.file_path")
        )
        matched_df = existing_df.join(
            keys_df,
            [existing_df[name].eqNullSafe(keys_df[name]) for name in keys_df.columns],
            "left_semi",
        )
        return {
            file
            for (file,) in collect_bounded(
                matched_df.select("file").distinct(), _MAX_FILES, "files"
            )
        }

    def read_files(self, files: Collection[str]) -> DataFrame:
        """Read the given data files, whose paths are relative to the table root."""
        return self._read_paths([f"{self.path}/{file}" for file in files])

    def made_for(self, load_id: str, operation: str) -> bool:
        """Return whether :meth:`swap` created this load for the given operation."""
        return load_id.startswith(f"{_SWAP_PREFIX}{operation}-")

    def _all_rows(self) -> DataFrame:
        df = super()._all_rows()
        replaced_files = self._noted(_REPLACED_FILES)
        return (
            df.filter(~_relative_path("_metadata.file_path").isin(replaced_files))
            if replaced_files
            else df
        )

    def _arrange(self, df: DataFrame) -> DataFrame:
        """Return ``df`` unchanged. Rows are read and written per load, so no shuffle is needed."""
        return df

    def _read_paths(self, paths: list[str]) -> DataFrame:
        if not paths:
            return create_empty_df(self.spark, self.row_schema)
        return (
            self.spark.read.schema(self.row_schema)
            .parquet(*paths)
            .select(*self.row_schema.names)
        )

    def _stage(self, df: DataFrame) -> str:
        staging_path = new_staging_path(self.path)
        df.to(self.row_schema).write.parquet(staging_path)
        return staging_path

    def _commit(
        self,
        staging_path: str,
        operation: str,
        replaced_files: Collection[str],
        absorbed: Collection[str],
    ) -> None:
        self._finish_swaps()
        for manifest_name, entries in (
            (_REPLACED_FILES, replaced_files),
            (_ABSORBED_LOADS, absorbed),
        ):
            folders.write_bytes(
                self.spark,
                f"{staging_path}/{manifest_name}",
                json.dumps(sorted(entries)).encode(),
            )
        folders.move(
            self.spark,
            staging_path,
            self._folder(f"{_SWAP_PREFIX}{operation}-{uuid.uuid4().hex}"),
        )
        self._finish_swaps()

    def _notes(self, manifest_name: str) -> dict[str, list[str]]:
        swap_dirs = folders.iter_child_names(
            self.spark, self.path, prefix=f"{LOAD_COLUMN}={_SWAP_PREFIX}"
        )
        manifest_paths = [
            f"{self.path}/{swap_dir}/{manifest_name}" for swap_dir in swap_dirs
        ]
        return {
            path: json.loads(folders.read_bytes(self.spark, path) or "[]")
            for path in manifest_paths
        }

    def _noted(self, manifest_name: str) -> set[str]:
        return set().union(*self._notes(manifest_name).values())

    def _finish_swaps(self) -> None:
        """Move replaced files to ``_retired``, so that plain Parquet readers no longer see them either."""
        for manifest_path, files in self._notes(_REPLACED_FILES).items():
            batch_id = uuid.uuid4().hex
            files_by_partition = defaultdict(set)
            for file in files:
                files_by_partition[file.partition("/")[0]].add(file)
            for partition_dir, replaced_files in files_by_partition.items():
                names = folders.iter_child_names(
                    self.spark, f"{self.path}/{partition_dir}"
                )
                is_fully_replaced = all(
                    name.startswith(("_", "."))
                    or f"{partition_dir}/{name}" in replaced_files
                    for name in names
                )
                for path in [partition_dir] if is_fully_replaced else replaced_files:
                    self._retire(path, batch_id)
            if files:
                folders.write_bytes(self.spark, manifest_path, b"")

    def _retire(self, path: str, batch_id: str) -> None:
        source = f"{self.path}/{path}"
        try:
            if folders.exists(self.spark, source):
                folders.move(
                    self.spark,
                    source,
                    f"{self.path}/{RETIRED_FOLDER}/{batch_id}/{path}",
                )
        except (OSError, Py4JJavaError):
            # A concurrent append also completes pending swaps and may have already moved this path.
            if folders.exists(self.spark, source):
                raise
