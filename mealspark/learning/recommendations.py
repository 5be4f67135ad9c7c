"""Recommend foods that a user has not logged yet, using collaborative filtering.

The model is a matrix factorisation for implicit feedback (Hu, Koren and Volinsky, 2008), fitted to all users and
all foods by MLlib's alternating least squares.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mealspark.distributed.ordering import add_row_numbers
from mealspark.distributed.python_tasks import map_batches
from mealspark.distributed.workspace import materialize
from mealspark.learning.holdout import HELD_OUT_DAYS, last_training_day
from mealspark.operators.history import filter_diary_rows, filter_labelled_rows
from mealspark.schemas import DOUBLE, LONG, STRING, record
from mealspark.sources.tables import create_empty_df

# Number of foods whose factors are broadcast and scored in one pass. Larger catalogues take multiple passes.
FOODS_PER_PASS = 2**16
_USER_BATCH_SIZE = 128
_USERS_PER_BLOCK = 200_000
_ALS_PARAMS = {"rank": 8, "regParam": 0.1, "alpha": 1.0, "maxIter": 8}
_SCORES_SCHEMA = record(user_id=STRING, food_no=LONG, score=DOUBLE)


class Recommender:
    """ALS food recommender trained on all but the last ``held_out_days`` of an items table."""

    def __init__(self, items: DataFrame, held_out_days: int = HELD_OUT_DAYS) -> None:
        rows = filter_labelled_rows(filter_diary_rows(items))
        rows = rows.withColumn(
            "earlier",
            F.col("meal_date") <= last_training_day(rows, "meal_date", held_out_days),
        )
        interactions = rows.groupBy("user_id", "food_key").agg(
            F.count_if("earlier").alias("n_earlier")
        )
        self._eaten = materialize(interactions, "eaten-foods")
        train_df = self._eaten.filter(F.col("n_earlier") > 0)
        popularity = train_df.groupBy("food_key").agg(
            F.sum("n_earlier").alias("n_rows")
        )
        foods = add_row_numbers(
            popularity, [F.desc("n_rows"), "food_key"], "food_no"
        ).drop("n_rows")
        self._foods = materialize(foods, "foods-by-popularity")
        users = (
            train_df.join(self._foods, "food_key")
            .groupBy("user_id")
            .agg(F.collect_list("food_no").alias("logged"))
        )
        self._users = materialize(
            add_row_numbers(users, ["user_id"], "id"), "logged-foods"
        )
        self._n_foods = self._foods.count()

    def suggestions(
        self, count: int = 5, foods_per_pass: int = FOODS_PER_PASS
    ) -> DataFrame:
        """Return each user's top ``count`` unlogged foods, or all of them if there are fewer."""
        scored_dfs = [create_empty_df(self._users.sparkSession, _SCORES_SCHEMA)]
        if self._n_foods:
            users, foods = self._fit()
            for first_id in range(1, self._n_foods + 1, foods_per_pass):
                in_pass = F.col("id").between(first_id, first_id + foods_per_pass - 1)
                scored_dfs.append(_top_k_foods(users, foods.filter(in_pass), count))
        return self._ranked(reduce(DataFrame.union, scored_dfs), count)

    def hits(self, suggestions: DataFrame, count: int = 5) -> DataFrame:
        """Return one row counting the model's and the popularity baseline's suggestions eaten in the held-out days."""
        join_keys = ["user_id", "food_key"]
        baseline = (
            self._most_logged(count)
            .join(self._foods, "food_no")
            .select(*join_keys, F.lit(False).alias("learned"))
        )
        hits_df = (
            suggestions.select(*join_keys, F.lit(True).alias("learned"))
            .union(baseline)
            .join(self._eaten, join_keys)
        )
        is_model = F.col("learned")
        return hits_df.agg(
            F.count_if(is_model).alias("model_hits"),
            F.count_if(~is_model).alias("baseline_hits"),
        )

    def _fit(self) -> tuple[DataFrame, DataFrame]:
        """Fit ALS and return the user and food DataFrames, with their latent factors in ``features``."""
        n_blocks = 1 + self._users.count() // _USERS_PER_BLOCK
        interactions = self._users.select(
            F.col("id").alias("user"), F.explode("logged").alias("item")
        )
        als = ALS(
            implicitPrefs=True,
            numUserBlocks=n_blocks,
            numItemBlocks=n_blocks,
            seed=0,
            **_ALS_PARAMS,
        )
        model = als.fit(interactions.withColumn("rating", F.lit(1)))
        return self._users.join(model.userFactors, "id"), model.itemFactors

    def _most_logged(self, count: int) -> DataFrame:
        """Return the most popular foods that each user has not logged."""
        candidates = F.sequence(
            F.lit(1).cast("long"),
            F.least(F.size("logged") + count, F.lit(self._n_foods)),
        )
        unlogged = F.slice(F.array_except(candidates, "logged"), 1, count)
        return self._users.select("user_id", F.explode(unlogged).alias("food_no"))

    def _ranked(self, scored_df: DataFrame, count: int) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy("user_id").orderBy(F.desc("score"), "food_no")
        )
        top_foods = scored_df.withColumn("food_rank", rank).filter(
            F.col("food_rank") <= count
        )
        return top_foods.join(self._foods, "food_no").select(
            "user_id", "food_rank", "food_key", "score"
        )


def _factor_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return (
        pc.list_flatten(rows["features"])
        .to_numpy()
        .astype(float)
        .reshape(len(rows), -1)
    )


def _top_k_foods(users: DataFrame, foods: DataFrame, count: int) -> DataFrame:
    """Return each user's top ``count`` unlogged foods from ``foods``, whose ids must be consecutive."""
    sorted_foods = foods.toArrow().sort_by("id")
    first_id = sorted_foods["id"][0].as_py()
    food_factors = users.sparkSession.sparkContext.broadcast(
        _factor_matrix(sorted_foods)
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[i : i + _USER_BATCH_SIZE]
            for batch in batches
            for i in range(0, len(batch), _USER_BATCH_SIZE)
        ):
            scores = _factor_matrix(rows) @ food_factors.value.T
            user_idx = pc.list_parent_indices(rows["logged"]).to_numpy()
            food_idx = rows["logged"].flatten().to_numpy() - first_id
            in_range = (food_idx >= 0) & (food_idx < scores.shape[1])
            scores[user_idx[in_range], food_idx[in_range]] = -np.inf
            top_idx = np.argpartition(-scores, min(count, scores.shape[1]) - 1, axis=1)[
                :, :count
            ]
            user_idx, top_pos = np.nonzero(
                np.isfinite(np.take_along_axis(scores, top_idx, axis=1))
            )
            food_idx = top_idx[user_idx, top_pos]
            yield pa.record_batch(
                [
                    rows["user_id"].take(user_idx),
                    food_idx + first_id,
                    scores[user_idx, food_idx],
                ],
                _SCORES_SCHEMA.names,
            )

    return map_batches(users, score_batches, _SCORES_SCHEMA)
