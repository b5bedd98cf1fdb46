"""Match URLs against large allowlists and blocklists without a cross join.

Each rule is a regular expression indexed by one token that every matching URL must contain,
choosing the token that is rarest in the input URLs. URLs are joined to this inverted index on their
tokens, and only the candidate rules are evaluated. Rules are a DataFrame, so there may be millions.

A rule has a ``name``, a ``verdict``, a ``regex`` over the URL's ``target``, its ``tokens`` and a
``rank``. Matching rules take precedence by highest rank, then longest name, then allow over block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortloom.operators.joins import join_lookup, semi_join
from cohortloom.scratch import materialize

ALLOW, BLOCK = "allow", "block"
PATTERN_RANK, EXCEPTION_RANK, SITE_RANK = 0, 1, 2

_URL_PARTS_PATTERN = "(?s)://([^/?#]*)([^?#]*)([^#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_SUBDOMAIN_PATTERN = r"\A(?:[^/?]*\.)?"
# Rules with no required token are indexed under the empty token, which is added to every URL.
_CATCH_ALL_TOKEN = ""


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def _extract_url_part(url: Column, group_index: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL_PARTS_PATTERN, group_index), F.lit(""))


def extract_host(url: Column) -> Column:
    """Extract the lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``.

    Returns an empty string if the URL is null or has no ``://``.
    """
    return _ascii_lower(_extract_url_part(url, 1))


def extract_path(url: Column) -> Column:
    """Extract the path up to ``?`` or ``#``; empty if the URL is null or has no ``://``."""
    return _extract_url_part(url, 2)


def _escape_regex(text: Column) -> Column:
    return F.regexp_replace(text, r"\p{Punct}", r"\\$0")


def _extract_tokens(text: Column, pattern: str = "[a-z0-9]+") -> Column:
    return F.array_distinct(F.regexp_extract_all(_ascii_lower(text), F.lit(pattern), 0))


def _required_tokens(glob: Column) -> Column:
    """Extract a glob's complete tokens, skipping any that an adjacent ``*`` could extend."""
    return _extract_tokens(glob, r"(?<![a-z0-9*])[a-z0-9]++(?!\*)")


def site_rules(sites: DataFrame) -> DataFrame:
    """Build rules from the ``host``, ``path`` and ``verdict`` columns.

    A rule matches its host and all subdomains when its path is a case-sensitive prefix of the URL
    path. A null path is treated as empty; rows with a null host or verdict are dropped.
    """
    host = _ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    regex = F.concat(
        F.lit(_SUBDOMAIN_PATTERN),
        _escape_regex(host),
        F.lit("(?![^/?])"),
        _escape_regex(path),
    )
    return sites.dropna(subset=["host", "verdict"]).select(
        F.concat(host, path).alias("name"),
        "verdict",
        regex.alias("regex"),
        F.array_union(
            _extract_tokens(host), _required_tokens(F.concat(path, F.lit("*")))
        ).alias("tokens"),
        F.lit(SITE_RANK).alias("rank"),
    )


def pattern_rules(patterns: DataFrame) -> DataFrame:
    """Build rules from a ``pattern`` column of Adblock-style filters.

    A pattern blocks URLs whose combined host, path and query contain it, ignoring ASCII case.
    ``*`` is a wildcard and ``^`` matches a separator or the end. A leading ``||`` anchors the
    pattern to the start of the host or one of its labels; a trailing ``|`` anchors it to the end.
    An ``@@`` prefix, before any anchor, marks an exception that allows the URL. Nulls, blank lines
    and comments (starting with ``!``) are ignored.
    """
    name = F.trim("pattern")
    is_exception = name.startswith("@@")
    has_host_anchor = name.rlike(r"\A(@@)?\|\|")
    has_end_anchor = name.endswith("|")
    body = F.regexp_replace(name, r"\A(@@)?(\|\|)?|\|\z", "")

    def segment_to_regex(segment: Column) -> Column:
        return F.replace(
            _escape_regex(segment), F.lit(r"\^"), F.lit(r"(?:[^\w.%-]|\z)")
        )

    # Atomic groups commit to the first match of each segment between wildcards, which prevents
    # catastrophic backtracking on patterns with many wildcards.
    glob = F.concat(
        F.when(has_host_anchor, "").otherwise("*"),
        body,
        F.when(has_end_anchor, "").otherwise("*"),
    )
    segments = F.transform(F.split(glob, r"\*+"), segment_to_regex)
    regex_parts = F.transform(
        segments,
        lambda segment, i: F.when(i == 0, segment)
        .when(i == F.size(segments) - 1, F.concat(F.lit(".*"), segment))
        .otherwise(F.concat(F.lit("(?>.*?"), segment, F.lit(")"))),
    )
    prefix = F.when(has_host_anchor, _SUBDOMAIN_PATTERN).otherwise(r"\A")
    return patterns.filter((body != "") & ~name.startswith("!")).select(
        name.alias("name"),
        F.when(is_exception, ALLOW).otherwise(BLOCK).alias("verdict"),
        F.concat(
            F.lit("(?is)"), prefix, F.array_join(regex_parts, ""), F.lit(r"\z")
        ).alias("regex"),
        _required_tokens(glob).alias("tokens"),
        F.when(is_exception, EXCEPTION_RANK).otherwise(PATTERN_RANK).alias("rank"),
    )


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Index each distinct rule by its least frequent ``token`` in ``url_tokens``."""
    rule_columns = [name for name in rules.columns if name != "tokens"]
    rule_tokens = rules.select(
        *rule_columns, F.explode_outer("tokens").alias("token")
    ).fillna(_CATCH_ALL_TOKEN, "token")
    token_counts = (
        semi_join(url_tokens, rule_tokens.select("token").distinct())
        .groupBy("token")
        .count()
    )
    candidates = join_lookup(
        rule_tokens, materialize(token_counts, "token-counts"), ["token"], "left"
    )
    sort_key = F.struct(F.coalesce("count", F.lit(0)), -F.length("token"), "token")
    return candidates.groupBy(rule_columns).agg(
        F.min_by("token", sort_key).alias("token")
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, key: str = "page_id", default: str = ALLOW
) -> DataFrame:
    """Apply the highest-precedence matching rule to each page's URL.

    Returns the ``key`` column, ``host``, ``path``, ``rule``, ``rank`` and ``verdict``. The verdict
    falls back to ``default`` if no rule matches. A ``url`` that is null or has no ``://`` is
    treated as empty. Duplicate rows are preserved.
    """
    url = F.col("url").cast("string")
    target = F.concat(extract_host(url), extract_path(url), _extract_url_part(url, 3))
    urls = pages.select(
        F.col(key).alias("key"),
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
        target.alias("target"),
    )
    targets = materialize(urls.select("target").distinct(), "url-targets")
    tokens = F.array_append(_extract_tokens(F.col("target")), _CATCH_ALL_TOKEN)
    url_tokens = targets.withColumn("token", F.explode(tokens))
    rule_index = materialize(
        index_rules(rules, url_tokens.select("token")), "rule-index"
    )
    matches = join_lookup(url_tokens, rule_index, ["token"]).filter(
        F.regexp_like("target", F.col("regex"))
    )
    precedence = F.struct(
        "rank", F.length("name"), F.col("verdict") == ALLOW, "name", "verdict"
    )
    best_matches = matches.groupBy("target").agg(F.max(precedence).alias("best"))
    best_matches = best_matches.select(
        "target", "best.name", "best.rank", "best.verdict"
    )
    return urls.join(
        materialize(best_matches, "url-verdicts"), "target", "left"
    ).select(
        F.col("key").alias(key),
        "host",
        "path",
        F.col("name").alias("rule"),
        "rank",
        F.coalesce("verdict", F.lit(default)).alias("verdict"),
    )
