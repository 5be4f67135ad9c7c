"""Test URL classification and rule mining. All URLs are synthetic."""

from collections import Counter
from itertools import combinations
from random import Random

import pytest

from mealspark.llm.queries import URL_LIST, url_verdicts
from mealspark.llm.url_filter import (
    MiningSettings,
    RuleIndex,
    classify_urls,
    mine_url_rules,
    url_tokens,
)
from tests.builders import read_sample_rows
from tests.comparison import assert_rows_equal
from tests.llm.corpus import create_df, get_physical_plan, with_clashing_columns

LABELLED_SCHEMA = "url string, blocked boolean"


def generate_labelled_urls(rng: Random, count: int) -> list[tuple[str, bool]]:
    """Generate URLs labelled as blocked if they contain 'casino', or both 'free' and 'pills'."""
    rows = []
    for i in range(count):
        host = rng.choice(["free", "news", "shop", "casino"])
        segment = rng.choice(["pills", "books", "maps"])
        url = f"https://{host}.example.{rng.choice(['net', 'io'])}/{segment}/{i}"
        rows.append((url, host == "casino" or (host, segment) == ("free", "pills")))
    return rows


def assert_matches_brute_force_rules(
    spark, rows: list[tuple[str, bool]], unseen_urls: list[str]
) -> RuleIndex:
    """Mine rules from ``rows`` and check each URL's rule, verdict and confidence against brute-force itemset counts."""

    def get_itemsets(tokens: list[str]) -> list[tuple[str, ...]]:
        return [
            itemset
            for n in range(len(tokens))
            for itemset in combinations(sorted(tokens), n + 1)
        ]

    examples_df = create_df(spark, LABELLED_SCHEMA, rows)
    counts = {"allow": Counter(), "block": Counter()}
    for tokens, blocked in examples_df.select(url_tokens("url"), "blocked").collect():
        counts["block" if blocked else "allow"].update(get_itemsets(tokens))
    rules = {
        itemset: (-confidence, -support, len(itemset), itemset, verdict)
        for verdict, supports in counts.items()
        for itemset, support in supports.items()
        if support >= 10
        and (
            confidence := support
            / (counts["allow"][itemset] + counts["block"][itemset])
        )
        >= 0.8
    }
    rule_index = mine_url_rules(examples_df)
    pages_df = create_df(
        spark, LABELLED_SCHEMA, rows + [(url, None) for url in unseen_urls]
    ).withColumn("tokens", url_tokens("url"))
    for row in classify_urls(pages_df, [], rule_index).collect():
        best_rule = min(
            (
                rules[itemset]
                for itemset in get_itemsets(row.tokens)
                if itemset in rules
            ),
            default=None,
        )
        expected = (
            (" ".join(best_rule[3]), best_rule[4], -best_rule[0])
            if best_rule
            else (None, "allow", None)
        )
        assert (row.mined_rule, row.verdict, row.confidence) == expected, row.url
    return rule_index


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = {
        "http://Example.ORG/es/x?y#z": (
            "example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        "http://a.b.example.org/en/17": (
            "a.b.example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "x://org/": ("org", "/", "org/", "allow"),
        "http://example.org": ("example.org", "", None, "allow"),
        "http://example.org?to=/es/": ("example.org", "", None, "allow"),
        "http://example.com:80/de/": ("example.com:80", "/de/", None, "allow"),
        "http://telecom/de/": ("telecom", "/de/", None, "allow"),
        "http://É.com/de/a\nb://c": ("É.com", "/de/a\nb://c", "com/de/", "block"),
        f"://{'a.' * 50_000}com/fr/": (
            "a." * 50_000 + "com",
            "/fr/",
            "com/fr/",
            "allow",
        ),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = create_df(spark, "url string", [(url,) for url in cases] * 2)
    pages_df = with_clashing_columns(pages_df, "host", "verdict", "tokens")
    classified_df = classify_urls(pages_df, URL_LIST, RuleIndex())
    expected = [(url, *fields, "untouched") for url, fields in cases.items()] * 2
    assert_rows_equal(
        classified_df.select("url", "host", "path", "rule", "verdict", "tokens"),
        expected,
    )
    assert "Exchange" not in get_physical_plan(classified_df)


def test_mined_rules_match_brute_force_and_generalize_to_unseen_urls(spark):
    rng = Random(0)
    training_rows = [
        (url, blocked != (rng.random() < 0.03))
        for url, blocked in generate_labelled_urls(rng, 900)
    ]
    examples_df = create_df(spark, LABELLED_SCHEMA, training_rows)
    rule_index = mine_url_rules(
        examples_df.union(
            create_df(
                spark,
                LABELLED_SCHEMA,
                [(None, True), ("http://x/", None), training_rows[0]],
            )
        )
    )

    counts = Counter()
    for tokens, blocked in examples_df.select(url_tokens("url"), "blocked").collect():
        counts.update(
            (frozenset(itemset), blocked)
            for n in range(len(tokens))
            for itemset in combinations(tokens, n + 1)
        )
    confidences = {
        itemset: support / (support + counts[itemset, not blocked])
        for (itemset, blocked), support in counts.items()
        if support >= max(10, 4 * counts[itemset, not blocked])
    }
    classified_df = classify_urls(
        create_df(spark, LABELLED_SCHEMA, generate_labelled_urls(Random(1), 200)),
        [],
        rule_index,
    )
    for row in classified_df.withColumn("tokens", url_tokens("url")).collect():
        assert row.confidence == pytest.approx(
            max(c for itemset, c in confidences.items() if itemset <= set(row.tokens))
        )
        assert row.verdict == ("block" if row.blocked else "allow")


def test_site_with_many_shared_tokens_produces_few_rules(spark):
    deep_path = "/".join(f"{a}{b}" for a in "abcdefgh" for b in "abcdefgh")
    rows = [(f"http://spam.example/{deep_path}/{i}", True) for i in range(40)]
    rows += [(f"http://good.example/{i}", False) for i in range(40)]
    rule_index = mine_url_rules(create_df(spark, LABELLED_SCHEMA, rows))
    assert len(rule_index.rules) <= 9 and rule_index.best_rule(["host:example"]) is None
    classified_df = classify_urls(
        create_df(spark, LABELLED_SCHEMA, rows), [], rule_index
    )
    assert_rows_equal(
        classified_df.select("blocked", "verdict").distinct(),
        [(True, "block"), (False, "allow")],
    )


@pytest.mark.parametrize("also_elsewhere", ["", "abcdefghi"])
def test_frequent_url_prefix_does_not_mask_discriminative_token(spark, also_elsewhere):
    url_prefix = "http://hot/a/b/c/d/e/f/g/h/i"
    rows = [(f"{url_prefix}/casino#{i}", True) for i in range(12)] + [
        (f"{url_prefix}#{i}", i < 3) for i in range(288)
    ]
    rows += [(f"http://other/#{i}", i < 450) for i in range(600)]
    rows += [(f"http://other/{segment}", False) for segment in also_elsewhere]
    rule_index = assert_matches_brute_force_rules(
        spark, rows, ["http://new/casino", "http://new/a", "http://new/i/h"]
    )
    assert rule_index.best_rule(["host:hot", "path:casino"]) == (
        {"path:casino"},
        "block",
        1.0,
        12,
    )


def test_tokens_that_always_cooccur_are_interchangeable_in_rules(spark):
    rng, rows = Random(2), []
    for page_index in range(400):
        segments = [
            segment for segment in ("a/z", "b/y", "c/m", "d", "e") if rng.random() < 0.5
        ]
        blocked = ({"a/z", "b/y"} <= set(segments)) != (rng.random() < 0.1)
        rows.append((f"http://site/{'/'.join(segments)}#{page_index}", blocked))
    rows += [
        (f"http://site/{blocked_path}#{i}", True)
        for blocked_path in ("f/x", "g/w")
        for i in range(60)
    ]
    unseen_urls = [
        f"http://new/{'/'.join(segments)}"
        for segments in combinations("abcdefgmwxyz", 3)
    ]
    assert_matches_brute_force_rules(spark, rows, unseen_urls)


@pytest.mark.parametrize("limit", [{"max_itemsets": 20}, {"max_rules": 5}])
def test_raises_when_model_exceeds_size_limit(spark, limit):
    with pytest.raises(ValueError, match="Expected at most"):
        mine_url_rules(
            create_df(spark, LABELLED_SCHEMA, generate_labelled_urls(Random(0), 300)),
            MiningSettings(**limit),
        )


def test_too_few_labels_produce_no_rules(spark):
    assert (
        mine_url_rules(
            create_df(spark, LABELLED_SCHEMA, [("http://casino.example/", True)])
        ).rules
        == []
    )


def test_every_sample_page_gets_a_verdict(spark, data_dir):
    rows = url_verdicts(spark, data_dir).collect()
    assert sorted(row.page_id for row in rows) == sorted(
        page["page_id"] for page in read_sample_rows(data_dir, "pages")
    )
    verdicts_by_rule = {rule.host + rule.path: rule.verdict for rule in URL_LIST}
    assert {row.verdict for row in rows} == {"allow", "block"}
    assert all(row.verdict == verdicts_by_rule[row.rule] for row in rows if row.rule)
