"""Convert raw documents to token ids: filter toxic texts, deduplicate, redact PII, mix sources, and tokenize.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. ``sf_dir`` is the
directory of the corpus tables; only the toxicity stage reads it, for its labelled examples.

Every stage processes texts without truncation and returns empty output for empty input. All but the last pass
extra columns through unchanged, regardless of their names.
"""

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mealspark.distributed.workspace import materialize
from mealspark.llm.bpe import Tokenizer
from mealspark.llm.jaccard_join import drop_near_duplicates
from mealspark.llm.mixing import cyclic_weights, mix_sources
from mealspark.llm.pii import fit_pii_detector
from mealspark.llm.pii_examples import generate_synthetic_examples
from mealspark.llm.queries import (
    SOURCE_WEIGHT_CYCLE,
    corpus_toxicity_model,
    read_corpus,
    round_trip_digests,
)
from mealspark.llm.shingles import Similarity
from mealspark.llm.toxicity import drop_toxic
from mealspark.session import build_session


def _with_text(docs: DataFrame, text: Column) -> DataFrame:
    return docs.withColumn("text", text).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity probability of at least 0.5. Null text is scored as an empty string."""
    return drop_toxic(docs, corpus_toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster texts by five-word shingles at a Jaccard threshold of 0.8, and keep the lowest id per cluster.

    Exact duplicate rows are reduced to one copy, null ids rank last, and all rows without words are kept.
    """
    return drop_near_duplicates(docs, Similarity(words=5, percent=80))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholder tags. No rows are dropped, and null text stays null."""
    detector = fit_pii_detector(generate_synthetic_examples(docs))
    return _with_text(docs, F.when(F.col("text").isNotNull(), detector.redact("text")))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of the word count.

    Upsampled rows keep their id, null is treated as its own source, and rows without words are dropped.
    """
    return _with_text(
        mix_sources(docs, cyclic_weights(docs, SOURCE_WEIGHT_CYCLE)), F.col("text")
    )


def encode_and_decode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``token_ids``, token count, and digests of the token ids and the decoded text.

    Duplicate rows are all encoded, and null text is treated as an empty string.
    """
    return round_trip_digests(docs, Tokenizer(spark))


STAGES = [
    ("toxicity", remove_toxic),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("pii", redact_personal_data),
    ("mix_sources", mix_to_weights),
    ("bpe", encode_and_decode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, materializing each stage's output in the shared directory."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token ids for training."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the Parquet table of token ids")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
