"""Parquet table storage: append, overwrite, truncate and partition-level rewrites.

Tables are plain partitioned directories that any Parquet reader can open. Overwrites are staged first,
and a directory that contains anything other than the table is never overwritten.
"""

import json
import uuid
from collections.abc import Callable, Collection, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mealspark.distributed.workspace import collect_bounded
from mealspark.sources import folders

# Table subdirectories for staging uncommitted files and archiving replaced ones.
STAGING_FOLDER = "_staging"
RETIRED_FOLDER = "_retired"

_SUCCESS_MARKER = "_SUCCESS"
# A committed rewrite that is not yet applied, its manifest, and the ID of the last applied change.
_PENDING_FOLDER = "_pending"
_CHANGE_NOTE = "_change"
_LAST_CHANGE = "_last_change"
_MAX_PARTITIONS_PER_CHANGE = 1_000_000


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given columns."""
    return (
        spark.range(1)
        .select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in schema))
        .limit(0)
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[dict], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from driver-side rows. Using Arrow embeds them in the plan and avoids a Python task."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def new_staging_path(path: str) -> str:
    """Return a unique staging path under ``path``. Readers skip it, and its files can be renamed into the table."""
    return f"{path}/{STAGING_FOLDER}/{uuid.uuid4().hex}"


def _list_managed_names(
    spark: SparkSession, path: str, is_managed: Callable[[str], bool]
) -> list[str]:
    names = [
        name
        for name in folders.iter_child_names(spark, path)
        if not name.startswith(("_", "."))
    ]
    unmanaged_names = [name for name in names if not is_managed(name)]
    if unmanaged_names:
        raise FileExistsError(
            f"Refusing to replace {path}: {unmanaged_names[0]!r} is not part of the table"
        )
    return names


def _is_part_file(name: str) -> bool:
    return name.startswith("part-")


def overwrite_directory(
    spark: SparkSession,
    path: str,
    write: Callable[[str], None],
    is_managed: Callable[[str], bool] = _is_part_file,
) -> None:
    """Overwrite ``path`` with the output of ``write``. Every non-hidden entry name must satisfy ``is_managed``.

    Existing data stays readable, including by ``write``, until the new data is fully staged, so a failed write changes
    nothing. The old data is then archived in ``_retired``. The ``_SUCCESS`` marker is absent while files are swapped.
    """
    if not folders.exists(spark, path):
        write(path)
        return
    existing_names = _list_managed_names(spark, path, is_managed)
    staging_path = new_staging_path(path)
    archive_path = f"{path}/{RETIRED_FOLDER}/{uuid.uuid4().hex}"
    write(staging_path)

    def list_success_markers(folder: str) -> list[str]:
        return list(folders.iter_child_names(spark, folder, prefix=_SUCCESS_MARKER))

    for name in list_success_markers(path) + existing_names:
        folders.move(spark, f"{path}/{name}", f"{archive_path}/{name}")
    for name in _list_managed_names(
        spark, staging_path, is_managed
    ) + list_success_markers(staging_path):
        folders.move(spark, f"{staging_path}/{name}", f"{path}/{name}")


def save_table(rows: DataFrame, path: str) -> DataFrame:
    """Save ``rows`` as an unpartitioned table, overwriting any previous output, and read it back."""
    overwrite_directory(rows.sparkSession, path, rows.write.parquet)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class PartitionedTable:
    """A Parquet table partitioned by a single column.

    :meth:`rewrite` stages new partitions and then swaps directories, archiving the old ones in ``_retired``. If
    the job fails during the swap, the next :meth:`begin` completes it. Concurrent rewrites are not supported.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, partition_column: str
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.partition_column = partition_column

    def exists(self) -> bool:
        """Return whether the table exists, even if it is empty."""
        return any(folders.iter_child_names(self.spark, self.path))

    def scan(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read all or selected partitions, including the partition column. A missing table yields no rows."""
        if not self.exists():
            return create_empty_df(self.spark, self.schema)
        rows = self._all_rows().select(*self.schema.names)
        return (
            rows if partitions is None else rows.where(self.in_partitions(partitions))
        )

    def read(self) -> DataFrame:
        """Read all rows, without the partition column."""
        return self.scan().drop(self.partition_column)

    def in_partitions(self, partitions: Collection[str]) -> Column:
        """Return a predicate that matches rows in any of ``partitions``."""
        return F.col(self.partition_column).cast("string").isin(list(partitions))

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Collect the distinct partition values of ``rows``."""
        values = rows.select(F.col(self.partition_column).cast("string")).distinct()
        return {
            value
            for (value,) in collect_bounded(
                values, _MAX_PARTITIONS_PER_CHANGE, "partitions"
            )
        }

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the entire table with ``rows``. A failed write changes nothing."""
        overwrite_directory(
            self.spark, self.path, self._writer(rows).parquet, self._is_partition
        )

    def refuse_foreign_files(self) -> None:
        """Raise ``FileExistsError`` if the table directory has non-hidden entries other than its partitions."""
        _list_managed_names(self.spark, self.path, self._is_partition)

    def begin(self, change_id: str) -> bool:
        """Complete any interrupted rewrite, and return whether ``change_id`` still needs to be applied."""
        self._finish_rewrite()
        return (
            folders.read_bytes(self.spark, f"{self.path}/{_LAST_CHANGE}")
            != change_id.encode()
        )

    def rewrite(
        self, change_id: str, partitions: Collection[str], rows: DataFrame
    ) -> None:
        """Overwrite ``partitions`` with ``rows``, which may be read from this table after :meth:`begin`.

        A failed write changes nothing. Raises ``ValueError`` if a row belongs to any other partition.
        """
        staging_path = new_staging_path(self.path)
        self._writer(rows).parquet(staging_path)
        if unexpected := self._partitions_in(staging_path) - set(partitions):
            raise ValueError(
                f"Partition {min(unexpected)} is not one of those to rewrite; {self.path} is left as it was"
            )
        manifest = {
            "change_id": change_id,
            "replaced": sorted(self._partitions_in(self.path) & set(partitions)),
        }
        folders.write_bytes(
            self.spark, f"{staging_path}/{_CHANGE_NOTE}", json.dumps(manifest).encode()
        )
        folders.move(self.spark, staging_path, f"{self.path}/{_PENDING_FOLDER}")
        self._finish_rewrite()

    def upsert(
        self, change_id: str, rows: DataFrame, key_columns: Sequence[str]
    ) -> None:
        """Insert ``rows``, replacing existing rows that match on ``key_columns``, which must determine the partition."""
        if self.begin(change_id) and (partitions := self.partitions_of(rows)):
            unchanged_rows = self.scan(partitions).join(
                rows, list(key_columns), "left_anti"
            )
            self.rewrite(change_id, partitions, unchanged_rows.unionByName(rows))

    def _all_rows(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path)

    def _is_partition(self, name: str) -> bool:
        return name.startswith(f"{self.partition_column}=")

    def _arrange(self, rows: DataFrame) -> DataFrame:
        """Rebalance by the partition column to avoid small files. Partitions too large for one task are split."""
        return rows.hint("rebalance", self.partition_column)

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        return self._arrange(rows.to(self.schema)).write.partitionBy(
            self.partition_column
        )

    def _finish_rewrite(self) -> None:
        """Move the pending partitions into the table. Every step is idempotent."""
        pending_path = f"{self.path}/{_PENDING_FOLDER}"
        if not folders.exists(self.spark, pending_path):
            return
        manifest = json.loads(
            folders.read_bytes(self.spark, f"{pending_path}/{_CHANGE_NOTE}")
        )
        archive_path = f"{pending_path}/replaced"
        self._move_partitions(
            set(manifest["replaced"]) - self._partitions_in(archive_path),
            self.path,
            archive_path,
        )
        self._move_partitions(
            self._partitions_in(pending_path), pending_path, self.path
        )
        folders.write_bytes(
            self.spark, f"{self.path}/{_LAST_CHANGE}", manifest["change_id"].encode()
        )
        folders.move(
            self.spark, pending_path, f"{self.path}/{RETIRED_FOLDER}/{uuid.uuid4().hex}"
        )

    def _move_partitions(
        self, partitions: Collection[str], source: str, target: str
    ) -> None:
        for name in (
            f"{self.partition_column}={value}" for value in sorted(partitions)
        ):
            folders.move(self.spark, f"{source}/{name}", f"{target}/{name}")

    def _folder(self, value: str) -> str:
        return f"{self.path}/{self.partition_column}={value}"

    def _partitions_in(self, folder: str) -> set[str]:
        return folders.list_partition_values(self.spark, folder, self.partition_column)
