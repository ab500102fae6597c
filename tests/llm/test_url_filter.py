"""Tests for URL filtering on hand-written cases, and indexed versus brute-force rule matching."""

import random
import re

from pyspark.sql import functions as F

from tests.comparison import assert_matches_sql
from tests.llm.texts import to_multiset, table, with_conflicting_columns
from varve.llm.queries import PAGE_VERDICTS_SQL, page_verdicts
from varve.llm.url_filter import (
    index_rules,
    apply_url_rules,
    compile_pattern_rules,
    build_standard_rules,
)


def make_block_rules(spark, patterns):
    rows = [("block", pattern, False) for pattern in patterns]
    return compile_pattern_rules(
        table(spark, rows, "verdict string, pattern string, in_host boolean")
    )


def test_longest_matching_site_rule_takes_precedence(spark, tmp_path):
    long_path = "/en/" + "a/" * 200_000
    cases = [
        (
            "http://A.Example.NET/en/x?q#f",
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        ("http://net/", "net", "/", "net/", "block"),
        ("http://a.net", "a.net", "", None, "allow"),
        ("http://a.net?/", "a.net", "", None, "allow"),
        ("http://a.net:80/", "a.net:80", "/", None, "allow"),
        ("http://planet/x.net/", "planet", "/x.net/", None, "allow"),
        (
            "x://É\n.example.com/de/\n",
            "É\n.example.com",
            "/de/\n",
            "example.com/de/",
            "block",
        ),
        ("x://a.org/?u=y://a.net/", "a.org", "/", None, "allow"),
        ("http://casino.org/fr/", "casino.org", "/fr/", "org/fr/", "allow"),
        ("http://big-casino.org/en/", "big-casino.org", "/en/", None, "block"),
        ("http://casinos.org/casino", "casinos.org", "/casino", None, "allow"),
        (
            f"http://example.net{long_path}",
            "example.net",
            long_path,
            "example.net/en/",
            "allow",
        ),
        ("a.net/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    cases_with_ids = [*enumerate(cases), (0, cases[0]), (None, cases[1])]
    pages = table(
        spark, [(n, case[0]) for n, case in cases_with_ids], "page_id long, url string"
    )
    pages.write.parquet(str(tmp_path / "pages.parquet"))
    result = page_verdicts(spark, str(tmp_path)).drop("pattern")
    assert to_multiset(result) == to_multiset(
        (n, *case[1:]) for n, case in cases_with_ids
    )


def test_indexed_lookup_matches_brute_force(spark):
    rng = random.Random(1)
    parts = ["ad", "AD", "b", "track", "7", "/", ".", "-", "?", "+"]
    targets = {"".join(rng.choices(parts, k=9)) for _ in range(400)}
    patterns = {
        "".join(rng.choices([*parts, "*"], k=rng.randint(4, 6))) for _ in range(300)
    }

    def find_longest_match(target):
        def matches(pattern):
            return re.search(
                ".*".join(map(re.escape, pattern.split("*"))), target, re.IGNORECASE
            )

        return max(filter(matches, patterns), key=lambda p: (len(p), p), default=None)

    pages = with_conflicting_columns(
        table(spark, [(f"x://{t}", 0) for t in targets], "url string, rule long")
    )
    result = apply_url_rules(pages, make_block_rules(spark, [*patterns, None]))
    assert result.columns == [*pages.columns, "priority", "verdict"]
    assert to_multiset(result.select("url", "rule")) == to_multiset(
        (f"x://{t}", find_longest_match(t)) for t in targets
    )


def test_rule_is_indexed_by_rarest_complete_token(spark):
    tokens = table(spark, [("com",), ("com",), ("pixel",)], "token string")
    index = index_rules(
        make_block_rules(spark, ["x.com/pixel^", "^com/gif*", "ads"]), tokens
    )
    expected = [("x.com/pixel^", "pixel"), ("^com/gif*", "com"), ("ads", "")]
    assert to_multiset(index.select("rule", "token")) == to_multiset(expected)


def test_page_verdicts_matches_reference_sql(spark, medium_dir):
    assert_matches_sql(
        page_verdicts(spark, medium_dir), PAGE_VERDICTS_SQL.read_text(), medium_dir
    )


def test_empty_tables(spark):
    pages = spark.range(1).select(F.lit("http://a.net/").alias("url"))
    rules = build_standard_rules(spark)
    assert apply_url_rules(pages.limit(0), rules).isEmpty()
    assert apply_url_rules(pages, rules.limit(0)).first().verdict == "allow"
