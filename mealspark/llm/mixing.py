"""Mix sources according to target weights, using only DataFrame functions.

Each document gets a pseudo-random hash key. Each source is cycled through in key order until its word budget is
reached: some full epochs, then the documents before a cutoff, then the leading words of the document at the cutoff.
Cutoffs are computed with distributed prefix sums over keys and sizes. Texts are never sorted, and are only joined to
a table with one row per source.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mealspark.distributed.joins import skew_join
from mealspark.distributed.ordering import add_row_numbers, add_running_totals
from mealspark.distributed.workspace import materialize

_SPACE = r"\x20\x09-\x0D"
_WORD = f"[^{_SPACE}]+"
_WORD_END = f"(?<=[^{_SPACE}])(?=[{_SPACE}])"


def word_count(text: Column | str) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for a null text."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(_WORD)).cast("long")


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return (``source``, ``weight``) rows by repeating ``cycle`` over the sources in code point order, nulls last."""
    sources = add_row_numbers(
        docs.select("source").distinct(),
        [F.col("source").asc_nulls_last()],
        "source_no",
    )
    weight = F.lit([float(weight) for weight in cycle])[
        ((F.col("source_no") - 1) % len(cycle)).cast("int")
    ]
    return sources.select("source", weight.alias("weight"))


def _random_key(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "doc_id", "text").alias("key")


def _compute_doc_sizes(docs: DataFrame, seed: int) -> DataFrame:
    return materialize(
        docs.select(
            "doc_id", "source", _random_key(seed), word_count("text").alias("size")
        ),
        "sizes",
    )


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, total_share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's ``source_size`` and ``target``: its weight times a common rate, limited to its cap.

    Each iteration redistributes the budget left by capped sources among the others, so the rate and the set of
    capped sources can only grow.
    """
    valid_weights = (
        weights.filter(~F.isnan("weight") & (F.col("weight") > 0))
        .groupBy("source")
        .agg(F.max("weight").alias("w"))
    )
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = materialize(skew_join(source_sizes, valid_weights, ["source"]), "sources")
    weight = F.coalesce(F.col("w").cast("double"), F.lit(0.0))
    cap = F.col("source_size") * max_epochs
    rate = 0.0
    while True:
        is_capped = cap < weight * rate
        remaining_budget = F.sum("source_size") * total_share - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        next_rate = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_rate is None or next_rate <= rate:
            return sources.select(
                "source",
                "source_size",
                F.least(cap.cast("double"), weight * rate).alias("target"),
            )
        rate = next_rate


def _compute_epoch_cutoffs(doc_sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Add the number of full ``epochs`` and the cutoff of the final partial epoch to each target.

    ``cut_key`` is the key of the document at the cutoff, and ``cut_words`` is the number of words taken from it.
    """
    budget = F.round("target").cast("long")
    budgets = targets.withColumns(
        {
            "epochs": F.call_function(
                "div", budget, F.greatest("source_size", F.lit(1))
            ),
            "remainder": budget % F.greatest("source_size", F.lit(1)),
        }
    )
    key_sizes = doc_sizes.groupBy("source", "key").agg(
        F.sum("size").alias("size"), F.count("*").alias("copies")
    )
    running_totals = add_running_totals(
        key_sizes, ["source"], ["key"], {"so_far": F.col("size")}
    )
    remaining_budget = F.col("remainder") - (F.col("so_far") - F.col("size"))
    cutoff_rows = skew_join(running_totals, budgets, ["source"]).filter(
        (remaining_budget >= 0) & (remaining_budget < F.col("size"))
    )
    cutoff_words = F.floor(remaining_budget / F.col("copies")).alias("cut_words")
    cutoffs = cutoff_rows.select("source", F.col("key").alias("cut_key"), cutoff_words)
    return materialize(skew_join(budgets, cutoffs, ["source"]), "cuts")


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    total_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and ``source`` for each row of ``docs``.

    A budget of ``total_share`` times the total word count is allocated by ``weights`` (``source``, ``weight``). Each
    target is capped at ``max_epochs`` times the source's size, and the excess is redistributed among the other
    sources. The words ``taken`` from a source sum to its rounded target.

    A null source is treated like any other, a null text has size 0, and null ids are allowed. A source without a
    positive weight contributes nothing; one with multiple weights uses the largest. Duplicate rows are all counted.
    If the cutoff falls on them, they split the remaining budget equally, leaving up to one word per copy unused.
    Empty input gives empty output, and other columns are ignored.
    """
    doc_sizes = _compute_doc_sizes(docs, seed)
    cutoffs = _compute_epoch_cutoffs(
        doc_sizes, _compute_source_targets(doc_sizes, weights, total_share, max_epochs)
    )
    key, size = F.col("key"), F.col("size")
    partial_epoch_words = (
        F.when(key < F.col("cut_key"), size)
        .when(key == F.col("cut_key"), F.col("cut_words"))
        .otherwise(0)
    )
    words_taken = (F.col("epochs") * size + partial_epoch_words).alias("taken")
    return skew_join(doc_sizes, cutoffs, ["source"]).select(
        "doc_id", "size", "source_size", "target", words_taken, "source"
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    total_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Build the mix described by ``plan_mix``, emitting each row with all its columns once per epoch that includes it.

    In a source's final epoch, the ``text`` at the cutoff is truncated to its word budget. Rows without words are dropped.
    """
    doc_sizes = _compute_doc_sizes(docs, seed)
    cutoffs = _compute_epoch_cutoffs(
        doc_sizes, _compute_source_targets(doc_sizes, weights, total_share, max_epochs)
    )
    keyed_docs = docs.filter(F.col("text").rlike(_WORD)).select(
        F.struct("*").alias("row"), "source", _random_key(seed)
    )
    is_truncated = (F.col("key") == F.col("cut_key")) & (F.col("cut_words") > 0)
    n_repeats = F.col("epochs") + (
        (F.col("key") < F.col("cut_key")) | is_truncated
    ).cast("int")
    repeated_docs = (
        skew_join(keyed_docs, cutoffs, ["source"])
        .filter(n_repeats > 0)
        .withColumn("use", F.explode(F.sequence(F.lit(1), n_repeats)))
    )
    truncated_text = F.array_join(
        F.slice(F.split("row.text", _WORD_END), 1, F.col("cut_words").cast("int")), ""
    )
    text = F.when(
        is_truncated & (F.col("use") > F.col("epochs")), truncated_text
    ).otherwise(F.col("row.text"))
    return repeated_docs.select(
        F.col("row").withField("text", text).alias("row")
    ).select("row.*")
