"""Per-model confidence calibration: maps a detection's confidence score to the probability that it is correct."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from mealspark.distributed.python_tasks import ship_package
from mealspark.distributed.workspace import materialize
from mealspark.operators.detections import DETECTION_KEY, filter_scored
from mealspark.operators.model_evaluation import match_regions
from mealspark.schemas import DOUBLE, STRING, record

_NUM_BINS = 50


def _confidence_bin() -> Column:
    return F.floor(
        F.least(
            F.greatest(F.col("confidence") * _NUM_BINS, F.lit(0)), F.lit(_NUM_BINS - 1)
        )
    ).cast("int")


def mark_correct(
    detections: DataFrame, class_names: DataFrame, hand_labels: DataFrame
) -> DataFrame:
    """Return the detections on hand-labelled photos, with their ``fold`` and an ``is_correct`` flag."""
    is_correct = F.array_contains("matches.food_item", F.col("food_key")).alias(
        "is_correct"
    )
    with_matches = match_regions(filter_scored(detections), class_names, hand_labels)
    return with_matches.select(*DETECTION_KEY, "confidence", is_correct, "fold")


def fit_isotonic_rates(n_correct: np.ndarray, n_total: np.ndarray) -> np.ndarray:
    """Fit non-decreasing rates to ``n_correct / n_total`` using the min-max formula for isotonic regression."""
    cum_correct = np.append(0, n_correct.cumsum())
    cum_total = np.append(0, n_total.cumsum())
    pooled_rates = (cum_correct[1:] - cum_correct[:-1, None]) / np.maximum(
        cum_total[1:] - cum_total[:-1, None], 1
    )
    return np.array(
        [pooled_rates[: i + 1, i:].min(axis=1).max() for i in range(len(n_total))]
    )


def _fit_curve(bins: pa.Table) -> pa.Table:
    bins = bins.sort_by("bin")
    rates = fit_isotonic_rates(bins["correct"].to_numpy(), bins["seen"].to_numpy())
    curve = np.maximum.accumulate(
        np.interp(np.arange(_NUM_BINS), bins["bin"].to_numpy(), rates)
    )
    return pa.table({"model_name": bins["model_name"][:1], "curve": [curve]})


def fit_calibration(labelled_detections: DataFrame) -> DataFrame:
    """Fit a non-decreasing probability ``curve`` per model.

    Bins are aggregated in Spark, so each fit receives only one model's counts.
    """
    ship_package(labelled_detections.sparkSession)
    bins = labelled_detections.groupBy(
        "model_name", _confidence_bin().alias("bin")
    ).agg(F.count("*").alias("seen"), F.count_if("is_correct").alias("correct"))
    return bins.groupBy("model_name").applyInArrow(
        _fit_curve, record(model_name=STRING, curve=ArrayType(DOUBLE))
    )


def apply_calibration(detections: DataFrame, curves: DataFrame) -> DataFrame:
    """Add the calibrated ``probability``. Models without a curve fall back to the confidence bin's midpoint."""
    probability = F.coalesce(
        F.get("curve", _confidence_bin()), (_confidence_bin() + 0.5) / _NUM_BINS
    ).alias("probability")
    return detections.join(curves, "model_name", "left").select(
        *detections.columns, probability
    )


def calibrate_held_out(
    detections: DataFrame, class_names: DataFrame, hand_labels: DataFrame
) -> DataFrame:
    """Fit the calibration curves on the 'train' fold and apply them to the 'valid' fold."""
    training, held_out = (
        mark_correct(
            detections, class_names, hand_labels.filter(F.col("fold") == fold)
        ).drop("fold")
        for fold in ("train", "valid")
    )
    return apply_calibration(
        held_out, materialize(fit_calibration(training), "calibration")
    )
