"""Find each user's nearest neighbours by cosine similarity of their per-food counts.

This is an inverted file (IVF) search. Each user is indexed in the cell of the nearest centroid, and each query
probes only its few nearest cells. The number of probes is tuned on a sample whose true neighbours are found by
exact search. Similarities are always exact; the only approximation is that a neighbour may be missed.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from mealspark.distributed.joins import skew_join
from mealspark.distributed.python_tasks import core_count, map_batches
from mealspark.distributed.workspace import collect_bounded, materialize
from mealspark.learning.diet_cells import flatten_diets, fit_cells
from mealspark.operators.history import filter_labelled_rows
from mealspark.schemas import DOUBLE, INT, STRING, record
from mealspark.sources.tables import create_empty_df

# Approximate upper bound on the average cell size, regardless of the number of users.
USERS_PER_CELL = 4096
# Approximate maximum number of users on each side (query and indexed) of a comparison block.
BLOCK_USERS = 2048
_BLOCKS_PER_TASK = 200
_MIN_CELLS = 8
_RECALL_SAMPLE_USERS = 256
_PAIRS_SCHEMA = record(user_id=STRING, neighbour_id=STRING, similarity=DOUBLE, cell=INT)
_NEIGHBOURS_SCHEMA = record(
    user_id=STRING, neighbour_rank=INT, neighbour_id=STRING, similarity=DOUBLE
)


def find_similar_users(
    items: DataFrame,
    k: int = 5,
    recall: float = 0.93,
    block_users: int = BLOCK_USERS,
    users_per_cell: int = USERS_PER_CELL,
) -> DataFrame:
    """Return up to ``k`` approximate nearest neighbours per user, targeting the given ``recall``."""
    spark = items.sparkSession
    diets = materialize(_build_diet_vectors(items), "diets")
    if not (n_users := diets.count()):
        return create_empty_df(spark, _NEIGHBOURS_SCHEMA)
    n_cells = max(_MIN_CELLS, math.isqrt(n_users) // 2, n_users // users_per_cell)
    cells = spark.sparkContext.broadcast(fit_cells(diets, n_users, n_cells))
    recall_sample = (
        diets.orderBy(F.xxhash64("user_id")).limit(_RECALL_SAMPLE_USERS).toArrow()
    )
    n_groups, n_probes = _estimate_probe_counts(diets, recall_sample, cells, k, recall)

    @F.arrow_udf(INT)
    def assign_cell(diet: pa.Array) -> pa.Array:
        return pa.array(cells.value.homes(diet))

    @F.arrow_udf(ArrayType(INT))
    def find_probe_cells(diet: pa.Array) -> pa.Array:
        return pa.array(
            [ids[ids >= 0] for ids in cells.value.nearest(diet, n_groups, n_probes)],
            pa.list_(pa.int32()),
        )

    assignments = materialize(
        diets.withColumns(
            {"home": assign_cell("diet"), "cells": find_probe_cells("diet")}
        ),
        "routes",
    )
    return _top_k_neighbours(_search_cells(assignments, k, block_users), k).select(
        *_NEIGHBOURS_SCHEMA.names
    )


def _build_diet_vectors(items: DataFrame) -> DataFrame:
    """Aggregate each user's rows into a sparse ``diet`` vector with one entry per distinct food."""
    counts = (
        filter_labelled_rows(items)
        .filter(F.col("user_id").isNotNull())
        .groupBy("user_id", "food_key")
        .count()
    )
    entry = F.struct(F.xxhash64("food_key").alias("food"), "count")
    return counts.groupBy("user_id").agg(
        F.sort_array(F.collect_list(entry)).alias("diet")
    )


def _top_k_neighbours(pairs: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("user_id").orderBy(F.desc("similarity"), "neighbour_id")
    )
    return pairs.withColumn("neighbour_rank", rank).filter(F.col("neighbour_rank") <= k)


def _estimate_probe_counts(
    diets: DataFrame, sample: pa.Table, cells: Broadcast, k: int, recall: float
) -> tuple[int, int]:
    """Estimate how many groups and cells must be probed to reach ``recall`` on the sampled users."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            candidates = pa.table(batch).append_column(
                "cell", [cells.value.homes(batch["diet"])]
            )
            yield from _top_k_pairs(sample, candidates, k).to_batches()

    true_pairs = collect_bounded(
        _top_k_neighbours(map_batches(diets, search, _PAIRS_SCHEMA), k),
        k * len(sample),
        "true neighbours",
    )
    if not true_pairs:
        return 1, 1
    query_idx = pc.index_in(
        [pair.user_id for pair in true_pairs], sample["user_id"]
    ).to_numpy()
    neighbour_cells = np.array([pair.cell for pair in true_pairs])
    group_of_cell = cells.value.group_of_cell
    # Allow group selection a quarter of the miss budget (1 - recall).
    group_ranks = cells.value.group_ranks(sample["diet"])[
        query_idx, group_of_cell[neighbour_cells]
    ]
    n_groups = 1 + int(np.quantile(group_ranks, 1 - (1 - recall) / 4, method="higher"))
    n_reachable = np.sort(np.bincount(group_of_cell))[-n_groups:].sum()
    probe_hits = (
        cells.value.nearest(sample["diet"], n_groups, n_reachable)[query_idx]
        == neighbour_cells[:, None]
    )
    probes_needed = np.where(
        probe_hits.any(axis=1), probe_hits.argmax(axis=1) + 1, n_reachable
    )
    return n_groups, int(np.quantile(probes_needed, recall, method="higher"))


def _search_cells(assignments: DataFrame, k: int, block_users: int) -> DataFrame:
    """Return each user's top pairs in every probed cell. Large cells are split into blocks on both sides.

    Only ``k`` + 1 users with identical diets are indexed, since that is enough to fill any top-k list.
    """
    duplicate_rank = F.row_number().over(Window.partitionBy("diet").orderBy("user_id"))
    indexed_users = assignments.withColumn("twin_no", duplicate_rank).filter(
        F.col("twin_no") <= k + 1
    )
    candidates = indexed_users.select("user_id", "diet", F.col("home").alias("cell"))
    queries = assignments.select("user_id", "diet", F.explode("cells").alias("cell"))

    def count_buckets(df: DataFrame, bucket_col: str) -> DataFrame:
        return df.groupBy("cell").agg(
            F.ceil(F.count("*") / block_users).alias(f"n_{bucket_col}s")
        )

    bucket_counts = materialize(
        count_buckets(queries, "seeker_part").join(
            count_buckets(candidates, "member_part"), "cell"
        ),
        "parts",
    )
    n_blocks = (
        bucket_counts.agg(
            F.sum(F.col("n_seeker_parts") * F.col("n_member_parts"))
        ).first()[0]
        or 0
    )
    n_tasks = max(core_count(assignments), n_blocks // _BLOCKS_PER_TASK)
    block_keys = ("cell", "seeker_part", "member_part")

    def group_by_block(
        df: DataFrame, bucket_col: str, other_bucket_col: str
    ) -> GroupedData:
        """Hash each user to one bucket on its own side and replicate it across all buckets of the other side."""
        df = skew_join(df, bucket_counts, ["cell"], "inner").withColumn(
            bucket_col, F.pmod(F.hash("user_id"), F.col(f"n_{bucket_col}s"))
        )
        df = df.withColumn(
            other_bucket_col,
            F.explode(F.sequence(F.lit(0), F.col(f"n_{other_bucket_col}s") - 1)),
        )
        # Both sides share a source table. Without re-aliasing, Spark prunes one side's columns as duplicates.
        return (
            df.toDF(*df.columns).repartition(n_tasks, *block_keys).groupBy(*block_keys)
        )

    cogrouped = group_by_block(queries, "seeker_part", "member_part").cogroup(
        group_by_block(candidates, "member_part", "seeker_part")
    )
    return cogrouped.applyInArrow(
        lambda query_block, candidate_block: _top_k_pairs(
            query_block, candidate_block, k
        ),
        _PAIRS_SCHEMA,
    )


def _top_k_pairs(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Return each query's ``k`` most similar candidates, excluding self-matches and pairs with no food in common."""
    user_idx, foods, weights = flatten_diets(
        pa.chunked_array([*queries["diet"].chunks, *candidates["diet"].chunks])
    )
    foods = foods.dictionary_encode()
    vectors = np.zeros((len(queries) + len(candidates), len(foods.dictionary)))
    vectors[user_idx, foods.indices.to_numpy()] = weights
    cosines = vectors[: len(queries)] @ vectors[len(queries) :].T
    self_idx = (
        pc.index_in(queries["user_id"], candidates["user_id"]).fill_null(-1).to_numpy()
    )
    cosines[self_idx >= 0, self_idx[self_idx >= 0]] = 0

    query_idx = np.empty(0, int)
    candidate_idx = np.empty(0, int)
    similarity = np.empty(0)
    for _ in range(min(k, len(candidates))):
        best_idx = np.arange(len(queries)), cosines.argmax(axis=1)
        query_idx, candidate_idx, similarity = map(
            np.append,
            (query_idx, candidate_idx, similarity),
            (*best_idx, cosines[best_idx]),
        )
        cosines[best_idx] = 0
    neighbours = candidates.select(["user_id", "cell"]).take(candidate_idx)
    columns = [
        queries["user_id"].take(query_idx),
        neighbours["user_id"],
        similarity.clip(max=1),
        neighbours["cell"],
    ]
    return pa.table(columns, _PAIRS_SCHEMA.names).filter(similarity > 0)
