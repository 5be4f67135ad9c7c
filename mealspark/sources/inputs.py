"""Input table I/O. Each table is a file or directory named ``<name>.parquet`` under the data directory."""

import json
import re
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from mealspark import schemas
from mealspark.sources import folders
from mealspark.sources.tables import overwrite_directory

# Maximum micro-batch size when processing a backlog.
MAX_BYTES_PER_BATCH = 64 * 2**30
_BUCKET_METADATA_FILE = "_buckets.json"

INPUT_SCHEMAS = {
    "camera_photos": schemas.CAMERA_PHOTOS,
    "catalogue_changes": schemas.CATALOGUE_CHANGES,
    "class_names": schemas.CLASS_NAMES,
    "detections": schemas.DETECTIONS,
    "food_catalogue": schemas.FOOD_CATALOGUE,
    "hand_labels": schemas.HAND_LABELS,
    "item_payloads": schemas.ITEM_PAYLOADS,
    "meal_log": schemas.MEAL_LOG,
    "meal_log_lines": schemas.MEAL_LOG_LINES,
    "model_outputs": schemas.MODEL_OUTPUTS,
    "networks": schemas.NETWORKS,
    "nutrition_history": schemas.HISTORY,
    "photos": schemas.PHOTOS,
    "uploads": schemas.UPLOADS,
}


def input_path(data_dir: str, name: str) -> str:
    """Return the path of the input table ``name``."""
    return f"{data_dir}/{name}.parquet"


def save_bucketed(df: DataFrame, path: str, bucket_column: str, n_buckets: int) -> None:
    """Create or overwrite a bucketed input table, so that joins on ``bucket_column`` do not shuffle it.

    Each task writes one file per bucket it holds, so ``df`` should already be partitioned by that column.
    """
    spark = df.sparkSession
    table_name = f"bucketed_{uuid.uuid4().hex}"

    def write_buckets(output_dir: str) -> None:
        df.write.bucketBy(n_buckets, bucket_column).saveAsTable(
            table_name, path=unquote(folders.qualify_path(spark, output_dir))
        )
        # The table is external, so dropping it keeps the data files.
        spark.sql(f"DROP TABLE {table_name}")

    overwrite_directory(spark, path, write_buckets)
    folders.write_bytes(
        spark,
        f"{path}/{_BUCKET_METADATA_FILE}",
        json.dumps([bucket_column, n_buckets]).encode(),
    )


def _bucketed_table_name(location: str, n_buckets: int) -> str:
    """Return the external table name for a bucketed directory. Spark only reads bucket specs from its catalog."""
    return f"bucketed_{uuid.uuid5(uuid.NAMESPACE_URL, location).hex}_{n_buckets}"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, preserving bucketing if :func:`save_bucketed` wrote it."""
    path = input_path(data_dir, name)
    schema = INPUT_SCHEMAS[name]
    bucket_metadata = (
        None
        if folders.is_file(spark, path)
        else folders.read_bytes(spark, f"{path}/{_BUCKET_METADATA_FILE}")
    )
    if bucket_metadata is None:
        return spark.read.schema(schema).parquet(path)
    (bucket_column, n_buckets), location = json.loads(
        bucket_metadata
    ), folders.qualify_path(spark, path)
    table_name = _bucketed_table_name(location, int(n_buckets))
    table_ddl = f"({schema.toDDL()}) USING parquet CLUSTERED BY ({schema[bucket_column].name}) INTO {int(n_buckets)} BUCKETS"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table_name} {table_ddl} LOCATION {{location}}",
        location=unquote(location),
    )
    spark.catalog.refreshTable(table_name)
    return spark.table(table_name)


def read_inputs(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables in the given order."""
    return [read_input(spark, data_dir, name) for name in names]


def stream_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table as a stream that processes each file once."""
    if folders.is_file(spark, path):
        # The file source requires a directory or a glob, so use a glob that matches only this file.
        path = re.sub(r"(.)\Z", r"[\1]", path)
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH)
        .parquet(path)
    )


def stream_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a stream with its declared schema."""
    return stream_table(spark, input_path(data_dir, name), INPUT_SCHEMAS[name])
