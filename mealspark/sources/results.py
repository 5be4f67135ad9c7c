"""The result table: one row per meal and detected food, partitioned by model."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from mealspark.constants import DEFAULT_MODEL
from mealspark.schemas import ITEMS, MEAL_LOG
from mealspark.sources import folders
from mealspark.sources.loads import LoadTable
from mealspark.sources.tables import create_empty_df


class ResultTable:
    """Items partitioned as ``model=<name>/load_id=<id>``, with a marker file that names the active model.

    Reports read only the active model, so rows from different models never mix. Switching models writes the new rows
    first and updates the marker last: if the write fails, reports continue to read the previous model.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        # Default quarantine path for malformed log records, used by the jobs that write to this table.
        self.quarantine = f"{self.path}/_quarantine/meal_log"

    def models(self) -> set[str]:
        """Return the names of the models that have been written."""
        return folders.list_partition_values(self.spark, self.path, "model")

    def of_model(self, model_name: str) -> LoadTable:
        """Return one model's partition as a table."""
        return LoadTable(
            self.spark,
            f"{self.path}/model={folders.validate_folder_name(model_name)}",
            ITEMS,
        )

    def merged_versions(self, model_name: str) -> LoadTable:
        """Return the table of corrected log rows that have been merged into one model's items."""
        return LoadTable(
            self.spark, f"{self.of_model(model_name).path}/_merged/versions", MEAL_LOG
        )

    def active_model(self) -> str | None:
        """Return the name of the model that reports read, or None before the first write."""
        marker = folders.read_bytes(self.spark, f"{self.path}/_active_model")
        return marker.decode() if marker else None

    def activate(self, model_name: str) -> None:
        """Set the active model that reports read."""
        folders.write_bytes(
            self.spark,
            f"{self.path}/_active_model",
            folders.validate_folder_name(model_name).encode(),
        )

    def activate_if_first(self, model_name: str) -> None:
        """Activate this model if no model is active yet."""
        if self.active_model() is None:
            self.activate(model_name)

    def read(self) -> DataFrame:
        """Return the active model's items, or an empty DataFrame if the table does not exist."""
        return self.of_model(self.active_model() or DEFAULT_MODEL).read()

    def append(
        self, items: DataFrame, model_name: str, load_id: str | None = None
    ) -> None:
        """Append a model's items, creating the table if needed. The first model written becomes active."""
        self.of_model(model_name).append(items, load_id)
        self.activate_if_first(model_name)

    def replace(self, items: DataFrame, model_name: str) -> None:
        """Overwrite a model's rows with ``items``, even if empty, and activate it. A failed write changes nothing."""
        self.of_model(model_name).replace(items)
        self.merged_versions(model_name).clear()
        self.activate(model_name)

    def clear(self) -> bool:
        """Truncate every model's items and corrections, keeping the schema. Return False if there is no table."""
        models = self.models()
        for model_name in models:
            self.of_model(model_name).clear()
            self.merged_versions(model_name).clear()
        return bool(models)


def read_results(spark: SparkSession, path: str) -> DataFrame:
    """Read the items at ``path`` for reporting, from a :class:`ResultTable` or a Parquet table with its stored schema.

    A missing or empty table yields an empty DataFrame rather than an error.
    """
    table = ResultTable(spark, path)
    if table.active_model():
        return table.read()
    try:
        return spark.read.option("mergeSchema", True).parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return create_empty_df(spark, ITEMS)
