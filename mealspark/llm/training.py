"""Shared classifier training utilities: bounded sampling, binning and the logistic link."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealspark.llm.text_arrays import sanitize_text


def hash_sample(df: DataFrame, max_rows: int, *keys: str) -> DataFrame:
    """Sample up to ``max_rows`` rows with the smallest key hashes, adding the normalised hash as ``draw``.

    Rows with a hash well above the expected cutoff are filtered map-side, so the sort does not grow with the table.
    """
    fraction = (1.2 * max_rows + 100) / max(df.count(), 1)
    hashed = df.withColumn("draw", F.xxhash64(*keys) / 2.0**64 + 0.5)
    return hashed.filter(F.col("draw") <= fraction).orderBy("draw").limit(max_rows)


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return the distinct (``text``, ``label``) pairs for a hash sample of up to ``max_rows`` labelled ids.

    ``labels`` has ``doc_id`` and ``label``; rows with a null id, or a label other than 0 or 1, are ignored.
    Only the sampled labels are broadcast, so the corpus is scanned once and only the sample is shuffled.
    The sample is deduplicated so that a heavily duplicated document cannot dominate a model.
    """
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("label").isin(0, 1)
    )
    sampled_labels = hash_sample(
        valid_labels.select("doc_id", F.col("label").cast("int")),
        max_rows,
        "doc_id",
        "label",
    )
    labelled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return labelled_docs.select(sanitize_text("text").alias("text"), "label").distinct()


def collect_examples(
    examples: DataFrame, n_features: int, max_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect up to ``max_rows`` rows, ordered by ``draw``, as a ``features`` matrix and a ``label`` vector."""
    table = examples.orderBy("draw", "label").limit(max_rows).toArrow()
    features = (
        table["features"].combine_chunks().flatten().to_numpy().reshape(-1, n_features)
    )
    return features, table["label"].to_numpy().astype(np.float64)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


def prior_log_odds(n_positive: float, n_rows: float) -> float:
    """Return the smoothed log-odds of label 1. With no rows, this corresponds to a probability of 1/3."""
    return float(np.log((n_positive + 0.5) / (n_rows - n_positive + 1)))


def compute_bin_edges(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Compute quantile bin edges for ``np.searchsorted``. Each edge is the midpoint of two adjacent distinct values."""
    distinct = np.unique(values)
    midpoints = (distinct[1:] + distinct[:-1]) / 2
    if len(distinct) <= max_bins:
        return midpoints
    quantiles = np.quantile(values, np.arange(1, max_bins) / max_bins, method="lower")
    return midpoints[
        np.unique(np.searchsorted(distinct, quantiles).clip(max=len(midpoints) - 1))
    ]
