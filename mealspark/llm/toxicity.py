"""Toxicity scoring with a linear classifier over character n-grams scaled by naive Bayes log-count ratios.

Follows Wang and Manning, "Baselines and Bigrams" (2012), with a logistic loss. An n-gram's feature value is its
log-count ratio times 1 + log(occurrences), or 0 if it is absent. There is no length normalisation, so an insult has the
same weight in short and long texts; term frequency distinguishes a recurring stem from an incidental match.
N-grams lie within one lower-cased word and may include the word boundary on either side.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mealspark.distributed.python_tasks import core_count, map_batches
from mealspark.distributed.workspace import materialize, new_temp_path
from mealspark.llm import text_arrays
from mealspark.llm.training import sample_labelled_docs, prior_log_odds, sigmoid

_HASH_BITS = 40
_PREFILTER_BITS = 22
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BOUNDARY_CODE_POINT = ord(" ")
# Number of characters hashed per chunk, regardless of text length.
_CHUNK_SIZE = 2**16
# A task flushes its partial counts to Spark once it has buffered this many.
_MAX_BUFFERED_COUNTS = 2**21


@dataclass(frozen=True)
class ToxicitySettings:
    """Training hyperparameters for the toxicity classifier.

    ``max_training_rows`` caps the labelled sample. An n-gram is a candidate feature if its absolute log-count ratio is
    at least ``min_ratio`` and its G statistic at least ``min_evidence``; the top ``max_features`` by G are used.
    """

    ngram_sizes: tuple[int, ...] = (3, 4, 5, 6, 8, 10)
    max_training_rows: int = 40_000
    max_features: int = 2**17
    smoothing: float = 1.0
    min_ratio: float = 1.0
    min_evidence: float = 10.83
    penalty: float = 1.0


def _iter_ngram_hashes(
    texts: pa.Array, sizes: tuple[int, ...]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of (row indices, hashes) for every n-gram in the texts, including duplicates."""
    space = pa.scalar(" ", texts.type)
    separator = pa.scalar("", texts.type)
    code_points, offsets = text_arrays.code_points(
        pc.binary_join_element_wise(space, pc.utf8_lower(texts), space, separator)
    )
    is_word_char = text_arrays.character_classes(("L", "M", "N", "So")).view(bool)
    for chunk_start in range(0, len(code_points), _CHUNK_SIZE):
        chunk = code_points[chunk_start : chunk_start + _CHUNK_SIZE + max(sizes) - 1]
        rows = text_arrays.parent_indices((offsets - chunk_start).clip(0, len(chunk)))
        in_word = is_word_char[chunk]
        characters = np.where(in_word, chunk, _BOUNDARY_CODE_POINT).astype(np.uint64)
        starts = np.flatnonzero(in_word[1 : _CHUNK_SIZE + 1])
        hashes = characters[starts] * _MULTIPLIER
        for size in range(2, max(sizes) + 1):
            ends = starts + (size - 1)
            hashes = (hashes + characters[ends]) * _MULTIPLIER
            if size in sizes:
                yield rows[starts], (hashes >> (64 - _HASH_BITS)).view(np.int64)
            extendable = np.flatnonzero(in_word[ends])
            starts = starts[extendable]
            hashes = hashes[extendable]


def _deduplicate_per_row(
    chunks: Iterator[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (row index, value) pairs in sorted order."""
    pairs = [
        text_arrays.sorted_distinct(rows << _HASH_BITS | values)
        for rows, values in chunks
    ]
    distinct = text_arrays.sorted_distinct(
        np.concatenate([np.empty(0, np.int64), *pairs])
    )
    return distinct >> _HASH_BITS, distinct & (2**_HASH_BITS - 1)


@dataclass(frozen=True)
class NgramFeatures:
    """A model's n-gram vocabulary: hashes in ascending order and their log-count ratios."""

    sizes: tuple[int, ...]
    hashes: np.ndarray
    ratios: np.ndarray

    @cached_property
    def _sieve(self) -> np.ndarray:
        """Prefilter on the leading hash bits that lets nearly all out-of-vocabulary n-grams skip the binary search."""
        prefilter = np.zeros(2**_PREFILTER_BITS, bool)
        prefilter[self.hashes >> (_HASH_BITS - _PREFILTER_BITS)] = True
        return prefilter

    def _look_up(
        self, rows: np.ndarray, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        candidates = np.flatnonzero(
            self._sieve[hashes >> (_HASH_BITS - _PREFILTER_BITS)]
        )
        feature_ids = np.searchsorted(self.hashes[:-1], hashes[candidates])
        in_vocab = self.hashes[feature_ids] == hashes[candidates]
        return rows[candidates[in_vocab]], feature_ids[in_vocab]

    def measure(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Vectorise the texts into a sparse COO matrix of sorted (row index, feature index, value) triples."""
        matches = (
            self._look_up(*chunk) for chunk in _iter_ngram_hashes(texts, self.sizes)
        )
        chunk_counts = [
            np.unique(rows << _HASH_BITS | feature_ids, return_counts=True)
            for rows, feature_ids in matches
        ]
        pairs, counts = np.hstack([np.empty((2, 0), np.int64), *chunk_counts])
        pairs, inverse = np.unique(pairs, return_inverse=True)
        rows, feature_ids = np.divmod(pairs, 2**_HASH_BITS)
        return (
            rows,
            feature_ids,
            self.ratios[feature_ids] * (1 + np.log(np.bincount(inverse, counts))),
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier. Its size is bounded by ``max_features``."""

    features: NgramFeatures
    weights: np.ndarray
    intercept: float

    def _probabilities(self, texts: pa.Array) -> pa.Array:
        rows, feature_ids, values = self.features.measure(texts)
        weighted_sums = np.bincount(
            rows, self.weights[feature_ids] * values, len(texts)
        )
        return pa.array(sigmoid(self.intercept + weighted_sums))

    def score(self, text: Column | str) -> Column:
        """Return the full text's toxicity probability, without a shuffle. Null and empty texts use only the intercept."""
        return text_arrays.map_texts(text, self._probabilities, "double")


def _update_counts(
    keys: np.ndarray, counts: np.ndarray, incoming_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge the occurrences in ``incoming_keys`` into the sorted ``keys`` and their ``counts``."""
    new_keys, new_counts = np.unique(incoming_keys, return_counts=True)
    indices = np.searchsorted(keys, new_keys)
    exists = np.append(keys, -1)[indices] == new_keys
    counts[indices[exists]] += new_counts[exists]
    return np.insert(keys, indices[~exists], new_keys[~exists]), np.insert(
        counts, indices[~exists], new_counts[~exists]
    )


def _count_ngrams(sample: DataFrame, sizes: tuple[int, ...]) -> DataFrame:
    """Compute each n-gram's total and toxic document frequency. Tasks pack the n-gram and label into a single key."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = empty_buffer = np.empty((2, 0), np.int64)
        for batch in batches:
            for block in (
                batch[block_slice]
                for block_slice in text_arrays.iter_block_slices(batch["text"])
            ):
                rows, hashes = _deduplicate_per_row(
                    _iter_ngram_hashes(block["text"], sizes)
                )
                buffer = _update_counts(
                    *buffer, 2 * hashes + block["label"].to_numpy()[rows]
                )
                if len(buffer[0]) >= _MAX_BUFFERED_COUNTS:
                    yield from pa.table([*buffer], ["key", "n"]).to_batches(2**16)
                    buffer = empty_buffer
        yield from pa.table([*buffer], ["key", "n"]).to_batches(2**16)

    text_arrays.prepare_session(sample.sparkSession)
    counts = map_batches(
        sample, count_partition, StructType.fromDDL("key long, n long")
    )
    by_ngram = counts.groupBy(F.shiftright("key", 1).alias("ngram"))
    return by_ngram.agg(
        F.sum("n").alias("n_texts"),
        F.sum(F.col("key") % 2 * F.col("n")).alias("n_toxic"),
    )


def _select_features(
    sample: DataFrame, n_toxic: int, n_clean: int, settings: ToxicitySettings
) -> NgramFeatures:
    toxic_prior = n_toxic / (n_toxic + n_clean)
    n_present = F.col("n_texts")
    n_absent = n_toxic + n_clean - F.col("n_texts")
    toxic_freq = F.col("n_toxic")
    clean_freq = F.col("n_texts") - F.col("n_toxic")
    # Weight the smoothing by class prior so that ratios shrink towards 0 rather than towards the minority class.
    toxic_rate = (toxic_freq + settings.smoothing * toxic_prior) / n_toxic
    clean_rate = (clean_freq + settings.smoothing * (1 - toxic_prior)) / n_clean
    observed_and_expected = [
        (toxic_freq, n_present * toxic_prior),
        (clean_freq, n_present * (1 - toxic_prior)),
        (n_toxic - toxic_freq, n_absent * toxic_prior),
        (n_clean - clean_freq, n_absent * (1 - toxic_prior)),
    ]
    g_statistic = 2 * sum(
        F.when(obs > 0, obs * F.log(obs / exp)).otherwise(0)
        for obs, exp in observed_and_expected
    )
    selected = (
        _count_ngrams(sample, settings.ngram_sizes)
        .select(
            "ngram",
            F.log(toxic_rate / clean_rate).alias("ratio"),
            g_statistic.alias("evidence"),
        )
        .filter(
            (F.abs("ratio") >= settings.min_ratio)
            & (F.col("evidence") >= settings.min_evidence)
        )
        .orderBy(F.desc("evidence"), "ngram")
        .limit(settings.max_features)
        .toArrow()
        .sort_by("ngram")
    )
    return NgramFeatures(
        settings.ngram_sizes, selected["ngram"].to_numpy(), selected["ratio"].to_numpy()
    )


def _build_training_vectors(sample: DataFrame, features: NgramFeatures) -> DataFrame:
    """Convert the sample to MLlib sparse vectors, written to Parquet in VectorUDT layout since training rereads them."""

    def extract_features(texts: pa.Array) -> pa.Array:
        rows, feature_ids, values = features.measure(texts)
        offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
        fields = [
            text_arrays.as_lists(offsets, array)
            for array in (feature_ids.astype(np.int32), values)
        ]
        return pa.StructArray.from_arrays(fields, ["indices", "values"])

    entries = text_arrays.map_texts(
        "text", extract_features, "struct<indices: array<int>, values: array<double>>"
    )
    vector = F.struct(
        F.lit(0).cast("byte").alias("type"),
        F.lit(len(features.hashes)).alias("size"),
        "entries.*",
    )
    path = new_temp_path(sample.sparkSession, "ngram-vectors")
    sample.select("label", entries.alias("entries")).select(
        "label", vector.alias("features")
    ).write.parquet(path)
    schema = StructType().add("label", "integer").add("features", VectorUDT())
    return sample.sparkSession.read.schema(schema).parquet(path)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit the classifier on ``docs`` (``doc_id``, ``text``) joined with ``labels`` (``doc_id``, ``label``).

    Counting and fitting both run on the executors. Null texts are treated as empty, null ids and labels are ignored,
    and duplicate texts count once. With no labels, a single class, or no informative n-gram, the model predicts the
    smoothed toxic class prior for every text, which is below 0.5 when there are no labels.
    """
    sample = sample_labelled_docs(docs, labels, settings.max_training_rows)
    sample = materialize(sample.repartition(core_count(docs)), "toxicity-sample")
    n_rows, n_toxic = sample.agg(F.count("*"), F.count_if(F.col("label") == 1)).first()
    features = NgramFeatures(settings.ngram_sizes, np.empty(0, np.int64), np.empty(0))
    if 0 < n_toxic < n_rows:
        features = _select_features(sample, n_toxic, n_rows - n_toxic, settings)
    if not len(features.hashes):
        return ToxicityModel(features, np.empty(0), prior_log_odds(n_toxic, n_rows))
    # Standardising the features would undo the log-count ratio scaling.
    estimator = LogisticRegression(
        regParam=settings.penalty / n_rows, standardization=False, maxIter=60, tol=1e-4
    )
    lr_model = estimator.fit(
        _build_training_vectors(sample, features).coalesce(core_count(docs))
    )
    return ToxicityModel(features, lr_model.coefficients.toArray(), lr_model.intercept)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep rows whose ``text`` scores below the threshold, with all columns. Duplicates are all kept or all dropped."""
    return docs.filter(model.score("text") < threshold)
