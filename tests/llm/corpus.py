"""Helpers for building small test corpora. All texts are synthetic."""

import re
from collections.abc import Hashable, Iterable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mealspark.llm.queries import CORPUS_SCHEMAS

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "same same",
    "same same",
    "\0nul\x1c and\xa0no-break\u2003spaces\x85",
    "İstanbul ǅ ß 昼食 🥣👩‍👩‍👧 e\u0301",
    "a" * 70_000,
    "7" * 70_000,
    "very long text " * 90_000,
]


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from rows, given a corpus table name or DDL schema. Missing columns are null."""
    spark_schema = StructType.fromDDL(CORPUS_SCHEMAS.get(schema, schema))
    table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(table, spark_schema).coalesce(3)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return create_df(spark, "documents", enumerate(texts))


def with_clashing_columns(df: DataFrame, *col_names: str) -> DataFrame:
    """Add string columns whose names collide with an operator's internal columns."""
    return df.withColumns(
        {name: F.lit("untouched") for name in (*col_names, "with.dot")}
    )


def generate_words(rng: Random, n_words: int) -> list[str]:
    """Generate random nonsense words with few duplicates."""
    syllables = ["ba", "de", "ki", "lo", "mu", "na", "pe", "ra", "so", "tu", "vi", "zé"]
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for node, neighbour in edges:
        if components[node] is not components[neighbour]:
            components[node] |= components[neighbour]
            components.update(dict.fromkeys(components[neighbour], components[node]))
    return {node: min(component) for node, component in components.items()}


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
