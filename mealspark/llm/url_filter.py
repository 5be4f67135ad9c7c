"""URL filtering with a manual allowlist/blocklist, falling back to association rules mined from labels.

FP-growth finds sets of URL tokens that frequently co-occur with a verdict. Those with enough support and
confidence become rules, and the highest-confidence matching rule sets the verdict (Liu, Hsu and Ma, "Integrating
Classification and Association Rule Mining", 1998). Classification requires no shuffle.
"""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import pyarrow as pa
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from mealspark.distributed.python_tasks import ship_package
from mealspark.distributed.workspace import collect_bounded, materialize

ALLOW, BLOCK = "allow", "block"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_MATCH_TYPE = pa.struct(
    {"tokens": pa.string(), "verdict": pa.string(), "confidence": pa.float64()}
)


class ListRule(NamedTuple):
    """An allowlist or blocklist entry matching a host and all its subdomains when the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


class MinedRule(NamedTuple):
    """An association rule from ``tokens`` to ``verdict``, with its confidence and support (a count of labelled URLs)."""

    tokens: frozenset[str]
    verdict: str
    confidence: float
    support: int

    def precedence(self) -> tuple:
        """Return a sort key: highest confidence first, then highest support, then fewest tokens."""
        return (
            -self.confidence,
            -self.support,
            len(self.tokens),
            sorted(self.tokens),
            self.verdict,
        )


@dataclass(frozen=True)
class MiningSettings:
    """Mining thresholds. Rules must meet ``min_support`` (fraction of labelled URLs), ``min_count`` and ``min_confidence``.

    Mining considers every frequent token of every labelled URL. FP-growth enumerates all subsets of a frequent itemset,
    which can blow up: exceeding ``max_itemsets`` itemsets, or ``max_rules`` collected rules or frequent tokens, is an error.
    """

    min_support: float = 0.002
    min_count: int = 10
    min_confidence: float = 0.8
    max_itemsets: int = 50_000_000
    max_rules: int = 500_000


def _extract_url_part(url: Column | str, group_index: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_PATTERN, group_index)


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``. Empty if there is none."""
    return F.translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def url_tokens(url: Column | str) -> Column:
    """Split a URL into distinct lowercase runs of letters or digits, prefixed by URL part, e.g. ``host:casino``."""

    def tokenize_part(prefix: str, group_index: int) -> Column:
        tokens = F.regexp_extract_all(
            F.lower(_extract_url_part(url, group_index)), F.lit(r"\p{L}+|\p{N}+"), 0
        )
        return F.transform(tokens, lambda token: F.concat(F.lit(f"{prefix}:"), token))

    return F.array_distinct(
        F.concat(
            tokenize_part("host", 1),
            tokenize_part("path", 2),
            tokenize_part("query", 3),
        )
    )


class RuleIndex:
    """Rules sorted by precedence, with an inverted index keyed on each rule's rarest token.

    A rule is pruned if a higher-precedence rule uses a subset of its tokens, since it could never win. ``stand_ins``
    maps tokens to the canonical token used in the rules, so that one rule covers all equivalent tokens.
    """

    def __init__(
        self,
        rules: Iterable[MinedRule] = (),
        token_counts: dict[str, int] | None = None,
        canonical_tokens: dict[str, str] | None = None,
    ):
        self.rules: list[MinedRule] = []
        self.stand_ins = canonical_tokens or {}
        self._postings: dict[str, list[int]] = defaultdict(list)
        indexed_itemsets = set()
        for rule in sorted(rules, key=MinedRule.precedence):
            subsets = (
                frozenset(subset)
                for n in range(len(rule.tokens))
                for subset in combinations(rule.tokens, n + 1)
            )
            if indexed_itemsets.isdisjoint(subsets):
                rarest_token = min(
                    sorted(rule.tokens),
                    key=lambda token: (token_counts or {}).get(token, 0),
                )
                self._postings[rarest_token].append(len(self.rules))
                self.rules.append(rule)
                indexed_itemsets.add(rule.tokens)

    def best_rule(self, tokens: Iterable[str]) -> MinedRule | None:
        """Return the highest-precedence matching rule, if any, with canonical tokens mapped back to the input tokens."""
        original_tokens = {
            self.stand_ins.get(token, token): token
            for token in sorted(tokens, reverse=True)
        }
        canonical_set = frozenset(original_tokens)
        best = None
        for token in canonical_set:
            for rule_id in self._postings.get(token, ()):
                rule = self.rules[rule_id]
                if best and (rule.confidence, rule.support) < (
                    best.confidence,
                    best.support,
                ):
                    break
                if rule.tokens <= canonical_set:
                    candidate = rule._replace(
                        tokens=frozenset(map(original_tokens.get, rule.tokens))
                    )
                    best = (
                        min(best, candidate, key=MinedRule.precedence)
                        if best
                        else candidate
                    )
        return best


def _group_frequent_tokens(
    examples: DataFrame, min_count: float, max_tokens: int
) -> list[list[Row]]:
    """Group frequent tokens that occur in the same examples, as sorted (``token``, ``n_urls``, ``n_blocked``) rows.

    Example sets are compared by their counts and a 128-bit fingerprint, to avoid collecting a token's URLs in one task.
    """
    hashes = {
        f"hash{salt}": F.xxhash64(F.lit(salt), "url", "verdict") for salt in range(2)
    }
    exploded = examples.withColumns(hashes).withColumn(
        "token", F.explode(url_tokens("url"))
    )
    counts = F.count("*").alias("n_urls"), F.count_if(F.col("verdict") == BLOCK).alias(
        "n_blocked"
    )
    frequent = (
        exploded.groupBy("token")
        .agg(*counts, *map(F.bit_xor, hashes))
        .filter(F.col("n_urls") >= min_count)
    )
    groups = defaultdict(list)
    for row in sorted(collect_bounded(frequent, max_tokens, "frequent tokens")):
        groups[row[1:]].append(row)
    return list(groups.values())


def _mine_single_token_rules(
    token_stats: Iterable[Row], min_count: float, min_confidence: float
) -> list[MinedRule]:
    return [
        MinedRule(frozenset([row.token]), verdict, support / row.n_urls, support)
        for row in token_stats
        for verdict, support in (
            (BLOCK, row.n_blocked),
            (ALLOW, row.n_urls - row.n_blocked),
        )
        if support >= min_count and support / row.n_urls >= min_confidence
    ]


def _mine_multi_token_rules(
    baskets: DataFrame, min_support: float, settings: MiningSettings
) -> list[MinedRule]:
    """Mine multi-token rules, pruning any whose confidence does not exceed that of a rule with one token removed."""
    freq_itemsets = FPGrowth(minSupport=min_support).fit(baskets).freqItemsets
    if freq_itemsets.limit(settings.max_itemsets + 1).count() > settings.max_itemsets:
        raise ValueError(
            f"Expected at most {settings.max_itemsets:,} frequent sets of URL tokens"
        )
    verdicts = F.lit([ALLOW, BLOCK])
    tokens = F.sort_array(F.array_except("items", verdicts)).alias("tokens")
    verdict = F.get(F.array_intersect("items", verdicts), 0).alias("verdict")
    itemsets = materialize(
        freq_itemsets.select(tokens, verdict, "freq").filter(F.size("tokens") > 0),
        "url-itemsets",
    )
    antecedent_counts = itemsets.filter(F.col("verdict").isNull()).select(
        "tokens", F.col("freq").alias("n_urls")
    )
    rules = (
        itemsets.filter(F.col("verdict").isNotNull())
        .join(antecedent_counts, "tokens")
        .select(
            "tokens",
            "verdict",
            (F.col("freq") / F.col("n_urls")).alias("confidence"),
            "freq",
        )
        .filter(F.col("confidence") >= settings.min_confidence)
    )
    subsets = F.explode(
        F.transform("tokens", lambda token: F.array_remove("tokens", token))
    )
    non_redundant_rules = (
        rules.filter(F.size("tokens") > 1)
        .withColumn("part", subsets)
        .join(
            rules.select(
                F.col("tokens").alias("part"), F.col("confidence").alias("to_beat")
            ),
            "part",
            "left",
        )
        .groupBy(*rules.columns)
        .agg(F.max("to_beat").alias("to_beat"))
        .filter(F.col("to_beat").isNull() | (F.col("confidence") > F.col("to_beat")))
    )
    rule_rows = collect_bounded(
        non_redundant_rules.drop("to_beat"), settings.max_rules, "URL rules"
    )
    return [
        MinedRule(frozenset(row.tokens), row.verdict, row.confidence, row.freq)
        for row in rule_rows
    ]


def mine_url_rules(
    labelled_urls: DataFrame, settings: MiningSettings = MiningSettings()
) -> RuleIndex:
    """Mine association rules from all (``url``, ``blocked``) rows.

    Rows with a null in either column are ignored, and duplicates count once. The index is empty if there are too few rows.
    """
    verdict = F.when(F.col("blocked"), BLOCK).otherwise(ALLOW).alias("verdict")
    examples = materialize(
        labelled_urls.select("url", "blocked")
        .dropna()
        .select("url", verdict)
        .distinct(),
        "url-labels",
    )
    n_urls, n_blocked = examples.agg(
        F.count("*"), F.count_if(F.col("verdict") == BLOCK)
    ).first()
    min_count = max(settings.min_count, settings.min_support * n_urls, 1)
    if n_urls < min_count:
        return RuleIndex()
    groups = _group_frequent_tokens(examples, min_count, settings.max_rules)
    canonical_rows = [group[0] for group in groups]
    rules = _mine_single_token_rules(canonical_rows, min_count, settings.min_confidence)
    # A token present in every URL adds no information, and one with a single verdict already has confidence 1.
    candidate_tokens = [
        row.token for row in canonical_rows if 0 < row.n_blocked < row.n_urls < n_urls
    ]
    if len(candidate_tokens) > 1:
        items = F.array_append(
            F.filter(url_tokens("url"), lambda token: token.isin(candidate_tokens)),
            F.col("verdict"),
        )
        baskets = materialize(examples.select(items.alias("items")), "url-baskets")
        # FP-growth rounds the minimum support up to a count, so pass a value slightly below the exact fraction.
        rules += _mine_multi_token_rules(
            baskets, min_count / n_urls * (1 - 1e-12), settings
        )
    canonical_tokens = {
        row.token: canonical.token
        for canonical, *equivalents in groups
        for row in equivalents
    }
    return RuleIndex(
        rules, {row.token: row.n_urls for row in canonical_rows}, canonical_tokens
    )


def _find_longest_match(
    host: Column, path: Column, rules: Sequence[ListRule]
) -> Column:
    matches = [
        F.when(
            F.concat(F.lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK)
        )
    ]
    return F.coalesce(
        *matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )


def classify_urls(
    pages: DataFrame,
    list_rules: Sequence[ListRule],
    mined_rules: RuleIndex,
    default: str = ALLOW,
) -> DataFrame:
    """Add the ``host`` and ``path`` of each row's ``url``, the matching list ``rule``, and the ``verdict``.

    The longest matching list rule takes precedence, and block wins ties. The verdict falls back to the best mined rule,
    reported in ``mined_rule`` and ``confidence``, and then to ``default``. A URL that is null or lacks ``://`` has an
    empty host and path and gets the default. Each row is classified independently, including duplicates.
    Existing columns with these names are overwritten; all others are preserved.
    """
    ship_package(pages.sparkSession)
    broadcast_index = pages.sparkSession.sparkContext.broadcast(mined_rules)

    def find_best_rules(token_lists: pa.Array) -> pa.Array:
        matches = map(broadcast_index.value.best_rule, token_lists.to_pylist())
        return pa.array(
            [
                r and (" ".join(sorted(r.tokens)), r.verdict, r.confidence)
                for r in matches
            ],
            _MATCH_TYPE,
        )

    mined_match = F.arrow_udf(
        find_best_rules, "struct<tokens: string, verdict: string, confidence: double>"
    )(url_tokens("url"))
    list_match = _find_longest_match(F.col("host"), F.col("path"), list_rules)
    return pages.withColumns(
        {"host": url_host("url"), "path": url_path("url")}
    ).withColumns(
        {
            "rule": list_match["rule"],
            "verdict": F.coalesce(
                list_match["verdict"], mined_match["verdict"], F.lit(default)
            ),
            "mined_rule": mined_match["tokens"],
            "confidence": mined_match["confidence"],
        }
    )
