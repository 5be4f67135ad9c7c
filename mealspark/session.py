"""SparkSession builder with the recommended configuration for these jobs."""

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    # Stock photos, the default user and staple foods are hot keys; AQE splits their skewed join partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let Spark delete its checkpoint files once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "mealspark", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``settings`` override the recommended ones; spark-submit sets the master."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()
