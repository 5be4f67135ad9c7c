"""Builders for small test rows, tables and images. All data defined here is synthetic."""

import uuid
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from mealspark.sources.inputs import INPUT_SCHEMAS, input_path
from mealspark.sources.tables import create_local_df

NAN = float("nan")
RICE = (200, 40, 40)
EGG = (40, 200, 40)
MYSTERY = (40, 40, 200)
CLASSES = [
    ("best_1", 0, "Rice", *RICE),
    ("best_1", 1, "egg", *EGG),
    ("best_1", 2, "mystery", *MYSTERY),
    ("best_2", 0, "egg", *EGG),
    ("best_2", 1, "rice", *RICE),
    ("best_3", 0, "RICE", *RICE),
]
CATALOGUE = [
    ("default", 0.5, 100.0, 2.0, 1.0, 15.0, 2.0, 0.0, 1.0, 50.0, ["unlisted"]),
    ("rice", 0.8, 125.0, 3.0, 0.5, 25.0, None, 0.0, 0.5, 70.0, ["rice", "water"]),
    ("egg", 0.6, 155.0, 12.0, 10.0, 1.0, 1.0, 370.0, 0.0, 88.0, None),
]


def at(iso_timestamp: str) -> datetime:
    """Parse an ISO 8601 string as a wall-clock datetime."""
    return datetime.fromisoformat(iso_timestamp)


def make_polygon(*points: tuple[float, float]) -> list[dict]:
    """Build a polygon from (x, y) points."""
    return [{"x": float(x), "y": float(y)} for x, y in points]


def make_rectangle(x: float, y: float, width: float, height: float) -> list[dict]:
    """Build an axis-aligned rectangle as a polygon."""
    return make_polygon(
        (x, y), (x + width, y), (x + width, y + height), (x, y + height)
    )


def _to_records(table_name: str, rows: Iterable[tuple | dict]) -> list[dict]:
    return [
        (
            row
            if isinstance(row, dict)
            else dict(zip(INPUT_SCHEMAS[table_name].names, row))
        )
        for row in rows
    ]


def table(
    spark: SparkSession, table_name: str, rows: Iterable[tuple | dict]
) -> DataFrame:
    """Create a DataFrame with the named input table's schema. Missing columns are null."""
    return create_local_df(
        spark, _to_records(table_name, rows), INPUT_SCHEMAS[table_name]
    )


def create_lookup_tables(spark: SparkSession) -> tuple[DataFrame, DataFrame]:
    """Create the ``class_names`` and ``food_catalogue`` lookup tables."""
    return table(spark, "class_names", CLASSES), table(
        spark, "food_catalogue", CATALOGUE
    )


def add_file(
    data_dir: Path | str, table_name: str, rows: Iterable[tuple | dict]
) -> None:
    """Append rows to an input table as a new Parquet file."""
    table_dir = Path(input_path(str(data_dir), table_name))
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(
        _to_records(table_name, rows), to_arrow_schema(INPUT_SCHEMAS[table_name])
    )
    # Write to a hidden file and rename it, so a running stream never reads a partial file.
    pq.write_table(arrow_table, table_dir / ".unfinished")
    (table_dir / ".unfinished").rename(table_dir / f"{uuid.uuid4().hex}.parquet")


def read_sample_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read all rows of a sample table."""
    return pq.read_table(input_path(data_dir, table_name)).to_pylist()


def write_files(root: Path, files: dict[str, bytes]) -> str:
    """Write files under ``root``."""
    for path, content in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content)
    return str(root)
