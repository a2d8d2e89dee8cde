"""Tests for URL rules, URL canonicalization and the Bloom filter. All URLs are synthetic."""

import pytest
from pyspark.sql.functions import col, lit

from stillwell.llm.bloom import BloomLookup
from stillwell.llm.queries import URL_RULES
from stillwell.llm.url_filter import UrlRule, canonical_url, classify_urls
from tests.support.compare import assert_same_rows
from tests.support.frames import make_df, get_physical_plan


def pages(spark, urls):
    df = make_df(
        spark,
        [(page_id or None, url) for page_id, url in enumerate(urls)],
        "page_id long, url string",
    )
    return df.withColumns(
        {
            name: lit(1)
            for name in ("host", "rule", "listed", "canonical_url", "bloom_hash")
        }
    )


def test_longest_matching_rule_takes_precedence_over_blocklist(spark):
    cases = [
        (
            "http://A.Example.ORG/es/1?x#y",
            "a.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/12",
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://example.org/listed", "example.org", "/listed", "org/", "allow"),
        (
            "http://example.org?u=ftp://example.com/de/",
            "example.org",
            "",
            None,
            "allow",
        ),
        ("://É.example.com/de/\n", "É.example.com", "/de/\n", "com/de/", "block"),
        ("http://example.com:81/de/", "example.com:81", "/de/", None, "allow"),
        (
            "http://example.com/DE/" + "x" * 100_000,
            "example.com",
            "/DE/" + "x" * 100_000,
            None,
            "allow",
        ),
        *[
            (
                "https://www.example.net/listed/#top",
                "www.example.net",
                "/listed/",
                None,
                "block",
            )
        ]
        * 2,
        *[(url, "", "", None, "allow") for url in ("example.com/de/", "", None)],
    ]
    blocklist_df = pages(
        spark,
        ["example.org/listed", "example.net/listed", "example.net/listed", "", None],
    )
    classified_df = classify_urls(
        pages(spark, [case[0] for case in cases]), blocklist_df, URL_RULES
    )
    assert "Python" not in get_physical_plan(classified_df)
    assert_same_rows(
        classified_df.select("host", "path", "rule", "verdict"),
        [case[1:] for case in cases],
    )


def test_block_rule_wins_tie_between_equal_length_rules(spark):
    rules = [UrlRule("allow", "a.example", "/"), UrlRule("block", "example", "/ab")]
    assert (
        classify_urls(pages(spark, ["http://a.example/abc"]), pages(spark, []), rules)
        .first()
        .verdict
        == "block"
    )


def test_empty_input(spark):
    assert classify_urls(pages(spark, []), pages(spark, ["a.example"])).isEmpty()


def test_equivalent_urls_have_same_canonical_url(spark):
    cases = {
        " HTTPS://me@WWW.A.Example.:443//x/./Y/?b=2&utm_source=feed&a=1&#top": "a.example/x/Y?a=1&b=2",
        "a.example/x/Y?a=1&b=2": "a.example/x/Y?a=1&b=2",
        "http://a.example:8080/.well?gclid=1": "a.example:8080/.well",
        "http://a.example/": "a.example",
        "/x": None,
    }
    assert_same_rows(
        pages(spark, cases).select("url", canonical_url(col("url"))), cases.items()
    )


@pytest.mark.parametrize("max_blocks", [1, 1_000])
def test_bloom_filter_false_positives_are_not_blocked(spark_in_many_tasks, max_blocks):
    urls = [f"http://a.example/{i}" for i in range(2_000)]
    pages_df = pages(spark_in_many_tasks, urls + urls[:1] * 1_000)
    classified_df = classify_urls(
        pages_df, pages(spark_in_many_tasks, urls[::2]), max_blocks=max_blocks
    )
    expected = [
        (f"/{i}", "allow" if i % 2 else "block") for i in [*range(2_000), *[0] * 1_000]
    ]
    assert_same_rows(classified_df.select("path", "verdict"), expected)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    candidate_df, unmatched_df = BloomLookup(spark.range(20_000), ["id"]).split(
        spark.range(120_000)
    )
    assert unmatched_df.filter("id < 20000").isEmpty()
    assert (
        20_000 <= candidate_df.count() < 20_500
        and candidate_df.count() + unmatched_df.count() == 120_000
    )
