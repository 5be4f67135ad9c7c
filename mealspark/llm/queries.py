"""Predefined ``(spark, data_dir)`` queries that run each operator on a full table with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mealspark.distributed.workspace import new_temp_path
from mealspark.llm.bpe import Tokenizer
from mealspark.llm.embedding_dedup import embedding_groups
from mealspark.llm.jaccard_join import jaccard_groups
from mealspark.llm.mixing import cyclic_weights, plan_mix
from mealspark.llm.pii import fit_pii_detector
from mealspark.llm.pii_examples import generate_synthetic_examples
from mealspark.llm.pii_spans import BASE_KINDS
from mealspark.llm.quality import fit_quality
from mealspark.llm.shingles import Similarity
from mealspark.llm.token_shards import read_token_shards, write_token_shards
from mealspark.llm.toxicity import ToxicityModel, fit_toxicity
from mealspark.llm.url_filter import (
    ALLOW,
    BLOCK,
    ListRule,
    classify_urls,
    mine_url_rules,
    url_path,
)
from mealspark.sources.inputs import input_path

CORPUS_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
}

SOURCE_WEIGHT_CYCLE = (5, 2, 1)

URL_LIST = (
    ListRule(ALLOW, "org", "/"),
    ListRule(BLOCK, "example.org", "/es/"),
    ListRule(BLOCK, "example.org", "/en/1"),
    ListRule(ALLOW, "com", "/fr/"),
    ListRule(BLOCK, "com", "/de/"),
)


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table. It has at least the columns listed in ``CORPUS_SCHEMAS``."""
    return spark.read.parquet(input_path(data_dir, table_name))


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether a document belongs to the given fold. Documents with a null id belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def _toxicity_holdout() -> Column:
    return _in_fold(0, 5)


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str, is_holdout: Column
) -> DataFrame:
    return (
        read_corpus(spark, data_dir, "labels")
        .filter(~is_holdout)
        .select("doc_id", F.col(label_col).alias("label"))
    )


def _predict_holdout(
    docs: DataFrame, is_holdout: Column, score: Column, threshold: float
) -> DataFrame:
    scored = docs.select("doc_id", is_holdout.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def corpus_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the toxicity classifier on the corpus labels, with a 20% holdout."""
    labels = _read_training_labels(spark, data_dir, "toxic", _toxicity_holdout())
    return fit_toxicity(read_corpus(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of being toxic and flag the holdout set."""
    score = corpus_toxicity_model(spark, data_dir).score("text")
    return _predict_holdout(
        read_corpus(spark, data_dir, "documents"),
        _toxicity_holdout(),
        score,
        threshold=0.5,
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of being high quality and flag the 25% holdout set."""
    docs = read_corpus(spark, data_dir, "documents")
    is_holdout = _in_fold(2, 4)
    model = fit_quality(
        docs, _read_training_labels(spark, data_dir, "quality", is_holdout)
    )
    return _predict_holdout(docs, is_holdout, model.score("text"), threshold=0.7)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's matches at cosine similarity >= 0.9, its duplicate group, and whether to keep it."""
    return embedding_groups(read_corpus(spark, data_dir, "embeddings"))


def shingle_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking those with Jaccard similarity >= 0.85 on four-word shingles."""
    return jaccard_groups(
        read_corpus(spark, data_dir, "documents"), Similarity(words=4, percent=85)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the words to take from each document for a corpus-sized data mix, capped at three epochs."""
    docs = read_corpus(spark, data_dir, "documents")
    return plan_mix(docs, cyclic_weights(docs, SOURCE_WEIGHT_CYCLE))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked using ``URL_LIST``, falling back to mined rules.

    Pages are joined to labels using the last number in the URL path as ``doc_id``. For rule mining, a page counts as
    blocked if its document is labelled toxic or low quality.
    """
    pages = read_corpus(spark, data_dir, "pages").select("page_id", "url")
    doc_id = F.regexp_extract(
        url_path("url"), r"(?<![0-9])([0-9]++)[^0-9]*+$", 1
    ).try_cast("long")
    is_blocked = ((F.col("toxic") == 1) | (F.col("quality") == 0)).alias("blocked")
    labels = read_corpus(spark, data_dir, "labels").select("doc_id", is_blocked)
    mined_rules = mine_url_rules(
        pages.withColumn("doc_id", doc_id).join(labels, "doc_id")
    )
    return classify_urls(pages, URL_LIST, mined_rules).drop("url")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII in each document. Return counts and a digest of the base spans, plus all spans as a string."""
    docs = read_corpus(spark, data_dir, "documents")
    detections = docs.select(
        "doc_id",
        fit_pii_detector(generate_synthetic_examples(docs)).find("text").alias("found"),
    )
    base_spans = F.filter("found", lambda span: span["base"])

    def count_base_spans(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return detections.select(
        "doc_id",
        *map(count_base_spans, BASE_KINDS),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("found")).alias("spans"),
        (F.size("found") - F.size(base_spans)).cast("long").alias("n_added"),
    )


def round_trip_digests(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return each row's token count, SHA-256 digests of its token ids and decoded text, and its ``token_ids``."""
    encoded = docs.select("doc_id", tokenizer.round_trip("text").alias("trip")).select(
        "doc_id", "trip.*"
    )
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = read_corpus(spark, data_dir, "documents")
    return round_trip_digests(docs, Tokenizer(spark, tokenizer_path)).drop("token_ids")


def training_shards(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Write all documents as shuffled token shards, then read them back and return one row per sequence.

    ``target`` defaults to a new temporary folder in the shared workspace.
    """
    target = target or new_temp_path(spark, "token-shards")
    docs = read_corpus(spark, data_dir, "documents")
    layout = write_token_shards(
        docs, Tokenizer(spark, tokenizer_path), target, key="epoch-0"
    )
    remaining_tokens = layout.n_tokens - F.col("sequence_no") * layout.sequence_length
    return read_token_shards(spark, target).select(
        "slot",
        F.floor(F.col("slot") / layout.sequences_per_shard).alias("shard"),
        (F.col("slot") % layout.sequences_per_shard * layout.stride).alias(
            "byte_offset"
        ),
        "sequence_no",
        F.least(remaining_tokens, F.lit(layout.sequence_length)).alias("n_tokens"),
        F.xxhash64("token_ids").alias("ids_hash"),
    )
