"""An exact Jaccard self-join on word shingles, using prefix filtering under multiple global orderings.

Similar sets share prefix shingles under every ordering, so each ordering acts as a filter and only pairs that pass
them all are verified (Rong et al., "Efficient and Scalable Processing of String Similarity Join", 2013).

1. Deduplicate identical sets into a single node.
2. Under the hash ordering, which needs no statistics, prune nodes with too few shared prefix shingles.
3. Under the rarest-first ordering, generate candidate pairs from the remaining nodes that share a prefix shingle.
4. Filter the candidates under additional pseudo-random orderings, then verify the rest on their full sets.

The output is the connected components of the similarity graph, so pairs that are already connected can be skipped.
For frequent shingles, members are first compared with one pivot per shingle, which connects a cluster of near
duplicates in linear time. The remaining cross-group pairs are then compared exhaustively, in blocks.
"""

import operator
from functools import reduce
from math import inf

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mealspark.distributed.joins import skew_join
from mealspark.distributed.workspace import materialize, materialize_with_cleanup
from mealspark.llm.groups import compute_components, with_group_minimum
from mealspark.llm.shingles import Similarity

EXTRA_ORDERS = 2

# Use pivots while there are more than this many pairs per prefix entry and each pass removes this fraction of them.
_PAIRS_PER_ENTRY = 4
_MIN_PROGRESS = 0.25
# Nodes that share a shingle are compared in blocks of roughly this size.
_BLOCK_SIZE = 256
# Broadcast up to this many row keys (about 30 MB) when joining to the texts. Larger tables use a shuffle join.
_MAX_BROADCAST_ROWS = 500_000


def _row_key() -> Column:
    """Build a key that distinguishes rows even with null or duplicate ids, and sorts by id with nulls last."""
    return F.struct(
        F.col("doc_id").isNull().alias("no_id"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    )


def _broadcast_if_small(materialized_df: DataFrame) -> DataFrame:
    return (
        F.broadcast(materialized_df)
        if materialized_df.count() <= _MAX_BROADCAST_ROWS
        else materialized_df
    )


def _with_other_prefix(df: DataFrame, *join_keys: str) -> DataFrame:
    return df.withColumnsRenamed(
        {name: f"other_{name}" for name in df.columns if name not in join_keys}
    )


def _filter_candidate_nodes(
    nodes: DataFrame, node_shingles: DataFrame, spare: Column
) -> DataFrame:
    """Keep the nodes that have at most ``spare`` unshared shingles in ``node_shingles``.

    This only needs counts, so frequent shingles add no extra cost.
    """
    unshared_counts = (
        node_shingles.groupBy("shingle")
        .agg(F.count("*").alias("n_holders"), F.min("node").alias("node"))
        .filter(F.col("n_holders") == 1)
        .groupBy("node")
        .agg(F.count("*").alias("n_unshared"))
    )
    return (
        nodes.join(unshared_counts, "node", "left")
        .filter(F.coalesce("n_unshared", F.lit(0)) <= spare)
        .drop("n_unshared")
    )


def _rarest_first_prefixes(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Return one row per shared shingle in each node's prefix. ``rest`` is the suffix length, including that shingle."""
    node_shingles = sets.select("node", "size", F.explode("shingles").alias("shingle"))
    shared_shingles = (
        node_shingles.groupBy("shingle")
        .agg(F.count("*").alias("n_sets"))
        .filter(F.col("n_sets") > 1)
    )
    suffix_length = F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("n_sets"), F.desc("shingle"))
    )
    entries = skew_join(node_shingles, shared_shingles, ["shingle"], "inner").select(
        "shingle", "node", "size", suffix_length.alias("rest")
    )
    return entries.filter(
        similarity.reached_by(F.col("rest"), F.col("size"), F.col("rest"))
    )


def _filter_cross_group_entries(
    entries: DataFrame, components: DataFrame, similarity: Similarity
) -> DataFrame:
    """Keep entries whose shingle spans multiple groups. ``outsider`` flags those outside the shingle's largest group."""
    grouped = entries.join(components, "node", "left").select(
        "shingle",
        "node",
        "size",
        "rest",
        F.coalesce("component", "node").alias("group"),
    )
    shingle_stats = (
        grouped.groupBy("shingle", "group")
        .agg(F.count("*").alias("n"), F.min("size").alias("size"))
        .groupBy("shingle")
        .agg(
            F.count("*").alias("n_groups"),
            F.sum("n").alias("n_members"),
            F.min("size").alias("least_size"),
            F.max(F.struct("n", "group"))["group"].alias("largest_group"),
        )
        .filter(F.col("n_groups") > 1)
    )
    return (
        skew_join(grouped, shingle_stats, ["shingle"], "inner")
        .filter(
            similarity.reached_by(F.col("rest"), F.col("size"), F.col("least_size"))
        )
        .select(
            *grouped.columns,
            "n_members",
            (F.col("group") != F.col("largest_group")).alias("outsider"),
        )
    )


def _pair_with_pivots(entries: DataFrame) -> DataFrame:
    """Pair each entry with its shingle's pivot.

    The pivot is the ``outsider`` entry with the fewest rarer shingles, since it is the most likely original.
    """
    pivot = F.min_by(
        F.struct("node", "size", "rest", "group"),
        F.struct(F.col("size") - F.col("rest"), "node"),
    )
    pivots = (
        entries.filter("outsider")
        .groupBy("shingle")
        .agg(pivot.alias("pivot"))
        .select("shingle", "pivot.*")
    )
    return skew_join(
        entries, _with_other_prefix(pivots, "shingle"), ["shingle"], "inner"
    )


def _pair_across_groups(entries: DataFrame) -> DataFrame:
    """Pair each entry with its shingle's ``outsider`` entries, replicating those to every block in a salted join."""
    n_blocks = F.ceil(F.col("n_members") / _BLOCK_SIZE)
    salted = entries.withColumn("block", F.pmod(F.xxhash64("node"), n_blocks))
    replicated = entries.filter("outsider").withColumn(
        "block", F.explode(F.sequence(F.lit(0), n_blocks - 1))
    )
    pairs = salted.join(
        _with_other_prefix(replicated, "shingle", "block"), ["shingle", "block"]
    )
    return pairs.filter(~F.col("outsider") | (F.col("group") < F.col("other_group")))


def _verified_links(
    meetings: DataFrame, sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the cross-group candidate pairs that pass every prefix filter and meet the similarity threshold."""
    sizes = F.col("size"), F.col("other_size")

    def filter_pairs(
        pairs: DataFrame, columns: list[str], condition: Column
    ) -> DataFrame:
        lookup = sets.select("node", "size", *columns)
        return (
            pairs.join(lookup, "node")
            .join(_with_other_prefix(lookup), "other_node")
            .filter(condition)
            .select(*pairs.columns)
        )

    # The overlap of two sets is bounded by their suffixes from the first shared shingle. They are also paired on
    # that shingle, so this positional filter loses no matches.
    can_reach_threshold = similarity.reached_by(F.least("rest", "other_rest"), *sizes)
    pairs = meetings.filter(
        (F.col("group") != F.col("other_group")) & can_reach_threshold
    ).select("node", "other_node")
    prefix_cols = [name for name in sets.columns if name.startswith("prefix_")]
    prefix_filters = [
        similarity.prefixes_agree(F.col(name), F.col(f"other_{name}"), F.least(*sizes))
        for name in prefix_cols
    ]
    candidates = filter_pairs(
        pairs.distinct(),
        prefix_cols,
        reduce(operator.and_, prefix_filters, F.lit(True)),
    )
    n_shared = F.size(F.array_intersect("shingles", "other_shingles"))
    return filter_pairs(
        candidates, ["shingles"], similarity.reached_by(n_shared, *sizes)
    )


def _find_components(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the ``component`` of every ``node`` with at least one edge in the similarity graph."""
    entries = materialize(_rarest_first_prefixes(sets, similarity), "prefixes")
    components = sets.select("node", F.col("node").alias("component")).limit(0)
    prev_n_pairs = inf
    while True:
        entries = materialize(
            _filter_cross_group_entries(entries, components, similarity), "contested"
        )
        n_entries, n_pairs = entries.agg(
            F.count("*"), F.sum(F.when(F.col("outsider"), F.col("n_members")))
        ).first()
        if not n_pairs:
            return components
        use_pivots = (
            _PAIRS_PER_ENTRY * n_entries < n_pairs < (1 - _MIN_PROGRESS) * prev_n_pairs
        )
        candidate_pairs = (
            _pair_with_pivots(entries) if use_pivots else _pair_across_groups(entries)
        )
        edges = materialize(
            _verified_links(candidate_pairs, sets, similarity), "similar-sets"
        )
        if not edges.isEmpty():
            components = compute_components(
                edges.union(components).toDF("node", "other")
            )
        if not use_pivots:
            return components
        prev_n_pairs = n_pairs


def _build_full_shingle_sets(
    texts: DataFrame, nodes: DataFrame, similarity: Similarity, extra_orders: int
) -> DataFrame:
    """Return the full shingle sets and extra prefixes of nodes with a shared shingle in their rarest-first prefix."""
    node_texts = texts.join(_broadcast_if_small(nodes), "identity").dropDuplicates(
        ["node"]
    )
    sets = node_texts.select(
        "node", "size", similarity.details("text", extra_orders).alias("set")
    )
    sets = materialize(sets.select("node", "size", "set.*"), "sets")
    node_shingles = sets.select("node", F.explode("shingles").alias("shingle"))
    size = F.col("size")
    candidates = _filter_candidate_nodes(
        sets.select("node", "size"),
        node_shingles,
        size - F.ceil(size * similarity.percent / 100),
    )
    return sets.join(
        _broadcast_if_small(materialize(candidates.select("node"), "linkable")),
        "node",
        "left_semi",
    )


def _assign_components(
    docs: DataFrame, similarity: Similarity, extra_orders: int
) -> DataFrame:
    """Return each row's key (``identity``), its shingle set ``size``, and the smallest key in its group (``first``)."""
    texts = docs.select(_row_key().alias("identity"), "text")
    summaries = texts.select(
        "identity", similarity.summary("text").alias("set")
    ).select("identity", "set.*")
    summaries = materialize(
        summaries.withColumn("row_no", F.monotonically_increasing_id()), "set-summaries"
    )
    grouped_by_set = summaries.filter(F.col("size") > 0).groupBy(
        "digest", "size", "spare"
    )
    nodes = grouped_by_set.agg(
        F.min(F.struct("identity", F.col("row_no").alias("node"))).alias("row")
    )
    nodes = materialize(
        nodes.select("digest", "size", "spare", "row.*"), "distinct-sets"
    )

    prefix_shingles = summaries.select(
        F.col("row_no").alias("node"), F.explode("prefix").alias("shingle")
    )
    candidates = materialize(
        _filter_candidate_nodes(nodes, prefix_shingles, F.col("spare")).select(
            "identity", "node", "size"
        ),
        "linkable",
    )
    components = _find_components(
        _build_full_shingle_sets(texts, candidates, similarity, extra_orders),
        similarity,
    )

    representatives = with_group_minimum(nodes, components, "identity", "first").select(
        "digest", "first"
    )
    assignments = skew_join(summaries, representatives, ["digest"])
    return assignments.select(
        "identity", "size", F.coalesce("first", "identity").alias("first")
    )


def jaccard_groups(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    extra_orders: int = EXTRA_ORDERS,
) -> DataFrame:
    """Group near-duplicate texts, returning ``doc_id``, ``n_shingles`` and ``component_id`` for each row.

    ``component_id`` is the smallest id in the row's connected component, and is null only if all its ids are null.
    Null texts and texts without words match nothing. The similarity threshold is inclusive. Duplicate rows and rows
    with a null id are treated like any other. Empty input gives empty output, and other columns are ignored.
    ``extra_orders`` affects performance but never the result.
    """
    assignments = materialize_with_cleanup(
        docs.sparkSession,
        lambda: _assign_components(docs, similarity, extra_orders),
        "text-groups",
    )
    component_id = F.col("first.doc_id").alias("component_id")
    return assignments.select(
        "identity.doc_id", F.col("size").alias("n_shingles"), component_id
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    extra_orders: int = EXTRA_ORDERS,
) -> DataFrame:
    """Keep the row with the smallest id in each group found by ``jaccard_groups``, preserving all columns.

    If that row has exact duplicates, one copy is kept. Rows without words belong to no group and are all kept.
    """

    def find_duplicate_keys() -> DataFrame:
        assignments = _assign_components(docs, similarity, extra_orders).filter(
            F.col("size") > 0
        )
        key_counts = assignments.groupBy(
            "identity", (F.col("identity") == F.col("first")).alias("is_first")
        ).count()
        return key_counts.filter(~F.col("is_first") | (F.col("count") > 1))

    duplicate_keys = materialize_with_cleanup(
        docs.sparkSession, find_duplicate_keys, "surplus"
    )
    keyed_docs = docs.select(_row_key().alias("identity"), F.struct("*").alias("row"))
    deduplicated = keyed_docs.join(
        _broadcast_if_small(duplicate_keys), "identity", "left_anti"
    )
    duplicated_representatives = duplicate_keys.filter("is_first")
    if not duplicated_representatives.isEmpty():
        copies = keyed_docs.join(
            _broadcast_if_small(duplicated_representatives), "identity", "left_semi"
        )
        deduplicated = deduplicated.union(copies.dropDuplicates(["identity"]))
    return deduplicated.select("row.*")
