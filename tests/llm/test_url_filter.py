"""All URLs in this module are synthetic test data."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, concat, lit

from tagtally.llm.bloom import BloomCascade
from tagtally.llm.queries import URL_RULES, url_verdicts
from tagtally.llm.sql import URL_VERDICTS_SQL
from tagtally.llm.url_filter import RULES_PER_PASS, apply_url_rules, create_rule_table
from tests.llm.corpus import assert_matches_sql, assert_no_python_udfs, table
from tests.support import assert_rows, get_final_plan


def test_bloom_cascade_is_exact_over_key_universe(spark):
    universe = spark.range(60_000).select("id", concat(lit("k"), "id").alias("key"))
    cascade = BloomCascade(universe.filter("id % 10 = 0"), universe)
    assert cascade.levels >= 3
    assert cascade.bytes < 6_000 * 2
    assert (
        universe.filter(cascade.contains(col("key")) != (col("id") % 10 == 0)).count()
        == 0
    )


def test_verdict_filter_does_not_duplicate_bitset_literals_in_plan(spark):
    sites = spark.range(60_000).select("id", concat("id", lit(".test")).alias("host"))
    pages = sites.select(
        "id", concat(lit("http://www."), "host", lit("/a")).alias("url")
    )
    rules = sites.filter("id % 3 = 0").selectExpr(
        "host", "'/' AS path", "if(id % 2 = 0, 'block', 'allow') AS verdict"
    )
    blocked_df = apply_url_rules(pages, rules).filter("verdict = 'block'").select("id")
    assert_rows(blocked_df, [(page_id,) for page_id in range(0, 60_000, 6)])

    literal_counts = Counter(
        re.findall(
            r"\d{15,}", blocked_df._jdf.queryExecution().optimizedPlan().toString()
        )
    )
    assert len(literal_counts) > 1000 and set(literal_counts.values()) == {1}


def test_rejects_bloom_cascade_exceeding_max_bytes(spark):
    keys = spark.range(1000).toDF("key")
    with pytest.raises(ValueError, match="split the list"):
        BloomCascade(keys, keys, max_bytes=100)


@pytest.mark.parametrize("rules_per_pass", [RULES_PER_PASS, 3])
def test_applies_longest_matching_rule_without_join(spark, rules_per_pass):
    extra_rules = [
        ("Ads.Test", None, "block"),
        ("t.org", "/", "allow"),
        ("t.org", "/", "block"),
    ]
    extra_rules += [("a.b", "/", "allow"), ("b", "/cd", "block"), (None, "/", "block")]
    long_host = "a." * 20_000 + "net"
    expected = [
        (
            "ftp://WWW.Example.com/en/?x",
            "www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        (
            "http://m.example.com/en/#/",
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        ("http://badexample.com/en/", "badexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com/en", "example.com", "/en", "com/", "allow"),
        ("http://example.com?/en/", "example.com", "", None, "allow"),
        ("x://net/es/://com/", "net", "/es/://com/", "net/es/", "block"),
        ("http://É.net/fr/\n", "É.net", "/fr/\n", "net/fr/", "block"),
        ("http://planet/fr/", "planet", "/fr/", None, "allow"),
        ("http://x.ads.test", "x.ads.test", "", "ads.test", "block"),
        ("http://t.org/", "t.org", "/", "t.org/", "block"),
        ("http://t.org/", "t.org", "/", "t.org/", "block"),
        ("http://a.b/cd", "a.b", "/cd", "a.b/", "allow"),
        (f"http://{long_host}/es/", long_host, "/es/", "net/es/", "block"),
        ("example.com/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    urls = [(row[0], "clash", "clash") for row in expected]
    pages = table(spark, urls, "url string, host string, rule string")
    rules = create_rule_table(spark, [*URL_RULES, *extra_rules])
    verdicts = apply_url_rules(pages, rules, rules_per_pass=rules_per_pass)
    assert_rows(verdicts.select("url", "host", "path", "rule", "verdict"), expected)
    assert_no_python_udfs(verdicts)
    assert "Join" not in get_final_plan(verdicts) and "Exchange" not in get_final_plan(
        verdicts
    )


def test_empty_rules_use_default_verdict_and_empty_input_produces_no_rows(spark):
    pages = table(spark, [("http://a.com/",)], "url string")
    verdicts = apply_url_rules(pages, create_rule_table(spark, []), otherwise="block")
    assert_rows(verdicts.select("rule", "verdict"), [(None, "block")])
    assert (
        apply_url_rules(pages.limit(0), create_rule_table(spark, URL_RULES)).count()
        == 0
    )


@pytest.mark.parametrize(
    "rule", [("a/b", "/", "block"), ("a", "b", "block"), ("a", "/", None)]
)
def test_rejects_malformed_rule(spark, rule):
    with pytest.raises(ValueError, match="a rule needs"):
        apply_url_rules(
            table(spark, [], "url string"), create_rule_table(spark, [rule])
        )


def test_url_verdicts_query_matches_sql(spark, medium_dir):
    assert_matches_sql(url_verdicts(spark, medium_dir), URL_VERDICTS_SQL, medium_dir)
