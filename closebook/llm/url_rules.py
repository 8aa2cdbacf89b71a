"""Allow and block rules for URLs, looked up by hashed expressions.

A rule names a host and a path prefix and fits that host with all its
subdomains. Every URL is expanded into the host suffixes and path prefixes
that some rule could name, each expression is hashed, and the hashes meet the
rules in an equi-join on a short prefix of the digest; the full digest then
confirms the match and the longest rule decides.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Hex digits of the digest that the join compares first.
SHORT_DIGITS = 8
_PARTS = "(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column | str) -> Column:
    """From after the first `://` up to `/`, `?`, `#` or the end, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(F.coalesce(url if isinstance(url, Column) else F.col(url), F.lit("")), _PARTS, 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column | str) -> Column:
    """What follows the host up to `?`, `#` or the end; empty without a host."""
    return F.regexp_extract(F.coalesce(url if isinstance(url, Column) else F.col(url), F.lit("")), _PARTS, 2)


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Add host, path, rule and verdict to every row of `pages`.

    `rules` has host, path and verdict (`allow` or `block`). The longest rule
    that fits wins; of equally long ones the more specific host, then `block`.
    Where none fits, `rule` is null and the verdict is `default`; so it is for
    null URLs and those without `://`. Repeated URLs are judged once. Columns
    of `pages` named like the added ones are replaced.
    """
    rules = (
        rules.where("host != ''")
        .groupBy("host", F.coalesce("path", F.lit("")).alias("path"))
        .agg(F.max("verdict").alias("verdict"))
        .withColumns({"rule": F.concat("host", "path"), "depth": F.size(F.split("host", r"\.")), "reach": F.length("path")})
    )
    # One row for each host depth and path length in use, not for each rule.
    shapes = [(r.depth, r.reach) for r in rules.select("depth", "reach").distinct().collect()]
    parts = pages.select(F.col(url).alias("_url")).where("_url is not null").distinct()
    parts = parts.withColumns({"_host": url_host("_url"), "_path": url_path("_url")})
    labels = F.size(F.split("_host", r"\."))
    named = [
        F.when((labels >= depth) & (F.length("_path") >= reach) & (F.col("_host") != ""), F.concat(F.substring_index("_host", ".", -depth), F.substring("_path", 1, reach)))
        for depth, reach in shapes
    ]
    expressions = parts.select("_url", F.explode(F.array_compact(F.array(*named)) if named else F.array().cast("array<string>")).alias("expression"))
    expressions = expressions.select("_url", F.sha2("expression", 256).alias("digest"))
    hashed = rules.select("rule", "verdict", F.length("rule").alias("size"), F.length("host").alias("host_size"), F.sha2("rule", 256).alias("rule_digest"))
    short = lambda digest: F.substring(digest, 1, SHORT_DIGITS)
    best = (
        expressions.join(hashed, (short("digest") == short("rule_digest")) & (F.col("digest") == F.col("rule_digest")))
        .groupBy("_url")
        .agg(F.max(F.struct("size", "host_size", "verdict", "rule")).alias("_best"))
    )
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    judged = pages.withColumn("_url", F.col(url)).join(best, "_url", "left")
    return judged.select(
        *kept,
        url_host("_url").alias("host"),
        url_path("_url").alias("path"),
        F.col("_best.rule").alias("rule"),
        F.coalesce("_best.verdict", F.lit(default)).alias("verdict"),
    )
