"""Filter URLs using allowlists and blocklists of any size.

Each rule compiles to a regex and the tokens (alphanumeric runs) that a matching URL must contain.
Rules are indexed by the token that occurs in the fewest URLs. URLs are joined to this index on
their own tokens, so only the regexes of candidate rules are evaluated.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.llm.columns import create_literal_df, null_to_empty, unique_column_name
from varve.operators.skew import salted_join
from varve.sources.scratch import materialize

# Site rules as (verdict, host, path).
SITES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)
# Host keywords that indicate gambling, adult, pharmacy, spam and advertising sites.
BLOCKED_HOST_WORDS = (
    "bets betting casino lottery poker adult escort porn xxx pills viagra spam warez ads adserver"
).split()

SITE_PRIORITY, PATTERN_PRIORITY = 2, 1
# Added to every URL's tokens and used as the index key for rules that have no tokens.
MATCH_ALL_TOKEN = ""

_HOST_OR_SUBDOMAIN = r"\A(?:[^/?]*\.)?"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def extract_host(url: Column) -> Column:
    """Extract the host, from the first `://` up to `/`, `?` or `#`, lowercasing ASCII letters."""
    return _ascii_lower(F.regexp_extract(url, "://([^/?#]*)", 1))


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to `?` or `#`."""
    return F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1)


def compile_site_rules(sites: DataFrame) -> DataFrame:
    """Compile site rules from rows of `verdict`, `host` and `path`, all treated as literals.

    A rule matches its host and all subdomains when its path is a prefix of the URL's path.
    """
    host = _ascii_lower(F.col("host"))
    path = null_to_empty("path")
    regex = F.concat(
        F.lit(_HOST_OR_SUBDOMAIN),
        _escape_regex(host),
        F.lit(r"(?![^/?])"),
        _escape_regex(path),
    )
    tokens = _extract_whole_tokens(F.concat(F.lit("^"), host, F.lit("^"), path))
    return _select_compiled_rules(
        sites, F.concat(host, path), SITE_PRIORITY, regex, tokens
    )


def compile_pattern_rules(patterns: DataFrame) -> DataFrame:
    """Compile pattern rules from rows of `verdict`, `pattern` and `in_host`.

    Patterns match case-insensitively against the host, path and query. `*` matches any text, and
    `^` matches either end of the string or any character other than an ASCII letter or digit. If
    `in_host` is true, the match must start in the host.
    """
    pattern = F.col("pattern")
    in_host = F.coalesce("in_host", F.lit(False))
    body = F.replace(_escape_regex(pattern), F.lit(r"\*"), F.lit(".*"))
    body = F.regexp_replace(body, r"^\\\^", "(?<![a-z0-9])")
    body = F.replace(body, F.lit(r"\^"), F.lit(r"(?:[^a-z0-9]|\z)"))
    regex = F.concat(F.when(in_host, r"(?is)\A[^/?]*?").otherwise("(?is)"), body)
    return _select_compiled_rules(
        patterns, pattern, PATTERN_PRIORITY, regex, _extract_whole_tokens(pattern)
    )


def build_standard_rules(spark: SparkSession) -> DataFrame:
    """Compile the standard rule set from `SITES` and `BLOCKED_HOST_WORDS`."""
    sites = create_literal_df(spark, SITES, ["verdict", "host", "path"])
    keyword_rules = [("block", f"^{word}^", True) for word in BLOCKED_HOST_WORDS]
    patterns = create_literal_df(
        spark, keyword_rules, ["verdict", "pattern", "in_host"]
    )
    return compile_site_rules(sites).unionByName(compile_pattern_rules(patterns))


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    url_col: str = "url",
    default_verdict: str = "allow",
) -> DataFrame:
    """Add the `rule`, `priority` and `verdict` of the best-matching compiled rule to each page.

    Site rules take precedence over patterns. Ties go to the longest rule, then to `block`, then to
    the lexicographically greatest rule. If no rule matches, `rule` and `priority` are null and
    `verdict` is `default_verdict`. A null URL, or one without `://`, has an empty host and path.
    Rules with a null host, pattern or verdict are ignored. Returns one row per input row, including
    duplicates, and overwrites the three output columns if they already exist.
    """
    url = null_to_empty(url_col)
    target = F.concat(extract_host(url), F.regexp_extract(url, "://[^/?#]*([^#]*)", 1))
    targets = materialize(pages.select(target.alias("target")).distinct())
    token_array = F.array_union(
        _extract_tokens(F.col("target"), "[a-z0-9]+"), F.lit([MATCH_ALL_TOKEN])
    )
    url_tokens = targets.withColumn("token", F.explode(token_array))
    rule_index = materialize(index_rules(rules, url_tokens))

    precedence = F.struct(
        "priority", F.length("rule").alias("length"), "verdict", "rule"
    )
    best_matches = (
        salted_join(url_tokens, rule_index, ["token"], spread_by=F.col("target"))
        .filter(F.regexp_like("target", "regex"))
        .groupBy("target")
        .agg(F.max(precedence).alias("winner"))
    )
    join_key = unique_column_name(pages, "target")
    match_col = unique_column_name(pages, "winner")
    joined = pages.join(
        materialize(best_matches).toDF(join_key, match_col),
        target == F.col(join_key),
        "left",
    )
    columns = {name: F.col(match_col)[name] for name in ("rule", "priority", "verdict")}
    columns["verdict"] = F.coalesce(columns["verdict"], F.lit(default_verdict))
    return joined.withColumns(columns).drop(join_key, match_col)


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Index each compiled rule by its least frequent `token`, as counted in `url_tokens`."""
    rule_cols = ["rule", "verdict", "priority", "regex"]
    frequencies = url_tokens.groupBy("token").count()
    sort_key = F.struct(F.coalesce("count", F.lit(0)), -F.length("token"), "token")
    return (
        rules.select(*rule_cols, F.explode_outer("tokens").alias("token"))
        .fillna(MATCH_ALL_TOKEN, subset="token")
        .join(frequencies, "token", "left")
        .groupBy(*rule_cols)
        .agg(F.min_by("token", sort_key).alias("token"))
    )


def _select_compiled_rules(
    df: DataFrame, rule: Column, priority: int, regex: Column, tokens: Column
) -> DataFrame:
    columns = {
        "rule": rule,
        "priority": F.lit(priority),
        "regex": regex,
        "tokens": tokens,
    }
    return df.select(
        "verdict", *(value.alias(name) for name, value in columns.items())
    ).dropna()


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, _UPPER, _LOWER)


def _escape_regex(text: Column) -> Column:
    return F.regexp_replace(text, r"\p{Punct}", r"\\$0")


def _extract_tokens(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(_ascii_lower(text), F.lit(pattern), 0)


def _extract_whole_tokens(pattern: Column) -> Column:
    """Extract tokens delimited on both sides. Others may be substrings of longer URL tokens."""
    return _extract_tokens(pattern, "(?<=[^a-z0-9*])[a-z0-9]++(?=[^*])")
