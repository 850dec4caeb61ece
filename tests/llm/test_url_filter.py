"""Test URL filtering with a Bloom filter cascade on synthetic URLs."""

import re

import pytest
from pyspark.sql import functions as F

from landfall.llm.bloom_cascade import BloomCascade
from landfall.llm.queries import URL_RULES
from landfall.llm.url_filter import build_keyword_blocklist, evaluate_urls
from landfall.operators.lookup import BROADCAST_LIMIT_SETTING
from tests.compare import assert_rows, to_sorted_tuples
from tests.made_up import frame
from tests.test_query_plans import explain_plan

RULE_SCHEMA = "host string, path string, verdict string"


def test_cascade_eliminates_first_level_false_positives(spark):
    universe_df = spark.range(5000).selectExpr("id", "string(id) AS key")
    cascade = BloomCascade.of(universe_df.where("id % 5 = 0"), universe_df, probes=1)
    assert len(cascade.levels) > 2
    assert universe_df.where(
        cascade.contains(F.col("key")) != (F.col("id") % 5 == 0)
    ).isEmpty()


def test_cascade_raises_when_size_limit_is_exceeded(spark):
    keys_df = spark.range(1000).selectExpr("string(id) AS key")
    with pytest.raises(ValueError, match="over 100 bytes"):
        BloomCascade.of(keys_df, keys_df, max_bytes=100)


def test_applies_longest_matching_rule_and_falls_back_to_blocklist(spark):
    long_host = "a." * 20_000 + "net"
    cases = [
        ("http://x.NET/a?b#c", "x.net", "/a", "net/", "block"),
        ("http://x.net?/a", "x.net", "", None, "allow"),
        ("http://internet/", "internet", "/", None, "allow"),
        (
            "https://w.example.net/en/1",
            "w.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        ("https://myexample.net/en/1", "myexample.net", "/en/1", "net/", "block"),
        ("https://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        (
            "x://example.com/de/?u=a://b",
            "example.com",
            "/de/",
            "example.com/de/",
            "block",
        ),
        ("x://É.example.com/de", "É.example.com", "/de", None, "allow"),
        ("x://m.listed.org/fr/", "m.listed.org", "/fr/", "org/fr/", "allow"),
        ("x://m.listed.org/es/", "m.listed.org", "/es/", None, "block"),
        ("x://unlisted.org/es/", "unlisted.org", "/es/", None, "allow"),
        ("x://tied.test", "tied.test", "", "tied.test", "block"),
        (f"x://{long_host}/\n", long_host, "/\n", "net/", "block"),
        ("x.net/a", "", "", None, "allow"),
        *[(url, "", "", None, "allow") for url in ("", None, None)],
    ]
    edge_case_rules = [
        ("Tied.test", None, "allow"),
        ("tied.test", "", "block"),
        (None, "", "block"),
    ]
    pages_df = frame(spark, "url string", cases).withColumns(
        {"best": F.lit(1), "rule": F.lit(2)}
    )
    blocklist_df = frame(
        spark, "domain string", [("listed.org",), ("listed.org",), (None,)]
    )
    verdicts_df = evaluate_urls(
        pages_df, frame(spark, RULE_SCHEMA, URL_RULES + edge_case_rules), blocklist_df
    )
    assert_rows(
        verdicts_df.where("best = 1").select("url", "host", "path", "rule", "verdict"),
        cases,
    )


def test_query_plan_has_no_joins_shuffles_or_python_udfs(spark, small_dir):
    pages_df = spark.read.parquet(f"{small_dir}/pages.parquet")
    verdicts_df = evaluate_urls(
        pages_df,
        frame(spark, RULE_SCHEMA, URL_RULES),
        build_keyword_blocklist(pages_df),
    )
    assert not re.search("Join|Exchange|Python|Arrow", explain_plan(verdicts_df))


@pytest.mark.parametrize("limit", ["100000000", "-1"])
def test_oversized_blocklist_fallback_matches_cascade(
    spark, small_dir, settings, limit
):
    pages_df = spark.read.parquet(f"{small_dir}/pages.parquet").select("url")
    edge_case_urls = [
        None,
        "",
        "x://ads.org/fr/",
        "x://m.ads.org/es/",
        "x://m.ads.org/es/",
    ]
    pages_df = pages_df.union(
        frame(spark, "url string", [(url,) for url in edge_case_urls])
    )
    inputs = (
        pages_df,
        frame(spark, RULE_SCHEMA, URL_RULES),
        build_keyword_blocklist(pages_df),
    )
    expected = to_sorted_tuples(evaluate_urls(*inputs))
    settings({BROADCAST_LIMIT_SETTING: limit})
    assert_rows(evaluate_urls(*inputs, max_filter_bytes=1), expected)


def test_empty_rules_and_blocklist_allow_all_urls(spark):
    pages_df = frame(spark, "url string", [("http://x.net/",)])
    verdicts_df = evaluate_urls(
        pages_df, frame(spark, RULE_SCHEMA, []), frame(spark, "domain string", [])
    )
    assert_rows(verdicts_df.select("rule", "verdict"), [(None, "allow")])


def test_keyword_blocklist_matches_only_whole_words_in_domain(spark):
    hosts = [
        "m.casino-win.example",
        "ads.example",
        "downloads.example",
        "a.xxx",
        "adsl.example",
    ]
    pages_df = frame(
        spark, "url string", [(f"http://{host}/casino.html",) for host in hosts]
    )
    assert_rows(
        build_keyword_blocklist(pages_df), [("casino-win.example",), ("ads.example",)]
    )
