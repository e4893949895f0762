"""Tests for URL rules, the blocklist and its Bloom filter."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from graphwake.llm import bloom
from graphwake.llm.bloom import BlockedBloomFilter
from graphwake.llm.urls import ALLOW, BLOCK, UrlRule, canonical_url, classify_urls
from tests.llm.corpus import with_conflicting_columns
from tests.support import row_multiset, evaluate_expression, make_df, collect_rows

RULES = [
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(ALLOW, "org", "/fr/"),
]


def make_urls_df(spark, *urls):
    return make_df(spark, [(url,) for url in urls], "url string")


def make_numbered_urls_df(spark, count: int):
    return spark.range(count).select(
        "id", F.format_string("http://site.example/%d", "id").alias("url")
    )


def test_equivalent_urls_have_the_same_canonical_form(spark):
    expected = {
        "http://a.example/x?b=2&a=1": "a.example/x?a=1&b=2",
        "HTTPS://me@WWW.A.Example.:443//x/index.html?a=1&utm_source=s&&b=2#top": "a.example/x?a=1&b=2",
        "http://a.example": "a.example",
        "http://a.example/#x?y": "a.example",
        "http://a.example:8080/X/": "a.example:8080/X",
        "http://awww.example/?refresh=1": "awww.example?refresh=1",
        "a.example/x": None,
        "file:///x": None,
        None: None,
    }
    assert evaluate_expression(spark, canonical_url, list(expected)) == list(
        expected.values()
    )


def test_longest_matching_rule_takes_precedence_over_blocklist(spark):
    expected = {
        "http://Shop.Example.NET/en/1?x#y": (
            "shop.example.net",
            "/en/1",
            "example.net/en/",
            ALLOW,
        ),
        "http://badexample.net/en/1": ("badexample.net", "/en/1", "net/", BLOCK),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
        "http://net/": ("net", "/", "net/", BLOCK),
        "http://example.net?to=http://x.net/": ("example.net", "", None, ALLOW),
        "http://\xc4.planet/": ("\xc4.planet", "/", None, ALLOW),
        "http://a.org/fr/listed": ("a.org", "/fr/listed", "org/fr/", ALLOW),
        "http://a.org/de/listed": ("a.org", "/de/listed", None, BLOCK),
        "example.net/x": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    blocklist_df = make_urls_df(
        spark,
        "https://www.a.org/de/listed/",
        "ftp://a.org/de/listed",
        "http://a.org/fr/listed",
        None,
        "",
    )
    classified_df = classify_urls(
        make_urls_df(spark, *expected, *expected), blocklist_df, RULES
    )
    actual = row_multiset(
        classified_df.select("url", "host", "path", "rule", "verdict")
    )
    assert actual == {(url, *rest): 2 for url, rest in expected.items()}


def test_block_rule_wins_tie_between_equal_length_rules(spark):
    rules = [UrlRule(ALLOW, "a.b", "/"), UrlRule(BLOCK, "b", "/xy")]
    assert [
        row.verdict
        for row in collect_rows(
            classify_urls(
                make_urls_df(spark, "http://a.b/xy"), make_urls_df(spark), rules
            )
        )
    ] == [BLOCK]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    pages_df = make_numbered_urls_df(spark, 60_000)
    probed_df = BlockedBloomFilter.of(
        pages_df.filter("id < 10000"), F.col("url")
    ).probed(pages_df, F.col("url"), "passes")
    hit_counts = dict(
        collect_rows(probed_df.filter("passes").groupBy(F.col("id") < 10_000).count())
    )
    assert hit_counts[True] == 10_000 and 0 < hit_counts[False] < 150


@pytest.mark.parametrize("broadcast_blocks", [2, 1000])
def test_exact_join_removes_false_positives_without_python_udfs(
    spark, monkeypatch, many_partitions, broadcast_blocks
):
    monkeypatch.setattr(bloom, "_BROADCAST_BLOCKS", broadcast_blocks)
    pages_df = make_numbered_urls_df(spark, 3000)
    classified_df = classify_urls(
        pages_df, pages_df.filter("id % 3 = 0"), bits_per_url=2
    )
    assert row_multiset(
        classified_df.filter(F.col("verdict") == BLOCK).select("id")
    ) == Counter((n,) for n in range(0, 3000, 3))
    plan = classified_df._jdf.queryExecution().executedPlan().toString()
    assert (
        classified_df.count() == 3000
        and "ShuffledHashJoin" in plan
        and "Python" not in plan
    )
    assert (
        plan.count("Exchange hashpartitioning") == 2
    ), "only the list and the possible hits are shuffled"


def test_handles_conflicting_columns_long_urls_and_empty_inputs(spark):
    long_url = "http://a.example/" + "x/" * 100_000
    pages_df = with_conflicting_columns(
        make_urls_df(spark, long_url), "key", "found", "is_possible", "host", "verdict"
    )
    (row,) = collect_rows(classify_urls(pages_df, make_urls_df(spark, long_url)))
    assert (row.key, row.found, row.is_possible) == ("key", "found", "is_possible")
    assert (row.host, row.verdict) == ("a.example", BLOCK)
    assert classify_urls(pages_df.limit(0), make_urls_df(spark), RULES).count() == 0
