"""URL filter tests. All hosts and URLs are synthetic test data."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from salescast.llm.jobs import SITE_RULES
from salescast.llm.url_filter import (
    ALLOW,
    BLOCK,
    SiteRule,
    apply_site_rules,
    classify_urls,
    mine_rules,
    url_tokens,
)
from salescast.runtime import create_literal_df
from tests.llm.corpus import prose, uses_python_udf, with_clashing_columns
from tests.support import collect_sorted_rows

WORDS = ["free", "prize", "news", "docs", "casino", "blog"]
LABELLED_SCHEMA = "url string, verdict string"


def pages(spark, urls):
    return with_clashing_columns(
        create_literal_df(spark, enumerate(urls), "page_id bigint, url string")
    )


def true_verdict(words):
    return BLOCK if "casino" in words or {"free", "prize"} <= set(words) else ALLOW


def tokens(words):
    return sorted(["host:test", "path:0", *(f"path:{word}" for word in words)])


@pytest.fixture(scope="module")
def examples():
    rng = random.Random(0)
    return [rng.sample(WORDS, rng.randint(1, 3)) for _ in range(500)]


@pytest.fixture(scope="module")
def mined(spark, examples):
    rows = [
        (f"http://test/{'-'.join(words)}/{n}", true_verdict(words))
        for n, words in enumerate(examples)
    ]
    return mine_rules(
        create_literal_df(
            spark,
            [*rows, *rows[:9], (None, BLOCK), ("http://x/", None)],
            LABELLED_SCHEMA,
        ),
        0.02,
    )


def test_longest_matching_site_rule_takes_precedence(spark):
    expected = {
        "HTTP://WWW.Example.ORG/es/x?q=1": (
            "www.example.org",
            "/es/x",
            "example.org/es/",
            BLOCK,
        ),
        "http://example.org/en/12#top": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            BLOCK,
        ),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", ALLOW),
        "x://É.com/de/a://b.org/": ("É.com", "/de/a://b.org/", "com/de/", BLOCK),
        "http://a.com/DE/": ("a.com", "/DE/", None, None),
        "http://a.org?x=/es/": ("a.org", "", None, None),
        "http://a.org:80/\n": ("a.org:80", "/\n", None, None),
        "example.org/es/": ("", "", None, None),
        None: ("", "", None, None),
    }
    result_df = apply_site_rules(pages(spark, expected), SITE_RULES)
    conflicting_rules = [SiteRule(BLOCK, "org", "/"), SiteRule(ALLOW, "org", "/")]

    assert [row[1:] for row in collect_sorted_rows(result_df.drop("url"))] == list(
        expected.values()
    )
    assert (
        apply_site_rules(pages(spark, ["http://org/"]), conflicting_rules)
        .first()
        .verdict
        == BLOCK
    )


def test_tokens_are_prefixed_with_url_component(spark):
    actual = (
        spark.range(1)
        .select(url_tokens(F.lit("https://A-b.org/b/v12/34?b=é#c")))
        .first()[0]
    )

    assert actual == [
        "host:a",
        "host:b",
        "host:org",
        "path:b",
        "path:v",
        "path:0",
        "query:b",
        "query:é",
    ]


def test_mined_rules_match_brute_force(examples, mined):
    counts = Counter(
        (c, true_verdict(w))
        for w in examples
        for n in (1, 2, 3)
        for c in combinations(tokens(w), n)
    )
    confidences = {
        (c, verdict): n / (counts[c, ALLOW] + counts[c, BLOCK])
        for (c, verdict), n in counts.items()
        if n >= 10
    }
    expected = {
        (itemset, verdict, counts[itemset, verdict] / 500, confidence)
        for (itemset, verdict), confidence in confidences.items()
        if confidence >= 0.9
        and all(
            confidences[c, verdict] < confidence
            for n in range(1, len(itemset))
            for c in combinations(itemset, n)
        )
    }

    assert {
        (tuple(row.tokens), row.verdict, row.support, row.confidence)
        for row in mined.collect()
    } == expected
    assert ("path:free", "path:prize") in {itemset for itemset, *_ in expected}


def test_index_lookup_returns_best_matching_rule(spark, mined):
    word_sets = [words for count in range(5) for words in combinations(WORDS, count)]
    classified_df = classify_urls(
        pages(spark, [f"http://test/{'_'.join(words)}/7" for words in word_sets]), mined
    )
    rules = [
        (row.confidence, row.support, row.verdict, row.tokens)
        for row in mined.collect()
    ]

    for words, (_, verdict, mined_rule) in zip(
        word_sets,
        collect_sorted_rows(classified_df, "page_id", "verdict", "mined_rule"),
        strict=True,
    ):
        best_rule = max(
            (rule for rule in rules if set(rule[3]) <= set(tokens(words))), default=None
        )
        assert (verdict, mined_rule) == (
            (best_rule[2], " ".join(best_rule[3])) if best_rule else (ALLOW, None)
        )
        assert len(words) > 3 or verdict == true_verdict(words)
    assert not uses_python_udf(classified_df)


def test_site_rules_take_precedence_and_edge_case_urls_are_classified(spark, mined):
    long_url = f"http://test/{prose(random.Random(1), 20_000).replace(' ', '/')}/casino"
    edge_cases_df = pages(spark, ["http://a.org/casino", long_url, None, "casino"])

    assert collect_sorted_rows(
        classify_urls(edge_cases_df.union(edge_cases_df), mined, SITE_RULES),
        "page_id",
        "verdict",
    ) == list(enumerate([ALLOW, BLOCK, ALLOW, ALLOW]))
    assert classify_urls(edge_cases_df.limit(0), mined).isEmpty()


def test_mines_long_template_without_enumerating_all_subsets(spark):
    template = prose(random.Random(2), 40).replace(" ", "/")
    rules_df = mine_rules(
        create_literal_df(
            spark,
            [(f"http://test/{template}/{n}", BLOCK) for n in range(10)],
            LABELLED_SCHEMA,
        )
    )

    assert (
        rules_df.count()
        == rules_df.filter(F.size("tokens") == 1).count()
        == len(tokens(set(template.split("/"))))
    )


def test_allows_all_urls_without_labels(spark):
    classified_df = classify_urls(
        pages(spark, ["http://test/casino"]),
        mine_rules(create_literal_df(spark, [], LABELLED_SCHEMA)),
    )

    assert collect_sorted_rows(classified_df, "verdict", "mined_rule") == [
        (ALLOW, None)
    ]
