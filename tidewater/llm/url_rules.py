"""Allow and block rules for URLs, found by their rarest literal token.

Running every rule's regular expression on every URL costs rules times URLs.
Instead each rule is filed under the literal token that fewest URLs contain; a
URL's own tokens then fetch the few rules that can match, and only those run.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
RULE_SCHEMA = "rule string, verdict string, pattern string, tokens array<string>, rank int"


def site_rule(rule: str, verdict: str) -> tuple:
    """A rule such as ``example.net/en/``: that host and its subdomains, paths that begin so."""
    host, _, path = rule.partition("/")
    pattern = rf"^(?:[^/]*\.)?{re.escape(host)}/{re.escape(path)}"
    # The path's last piece may go on in the URL, so it is no whole token.
    tokens = re.findall(r"[a-z0-9]+", host) + re.findall(r"[a-z0-9]+(?=[^A-Za-z0-9])", path)
    return rule, verdict, pattern, tokens, 1_000_000 + len(rule)


def word_rule(words: str, verdict: str = "block") -> tuple:
    """A rule for a host with these words next to each other, such as ``cheap-pills``; it names no site."""
    parts = words.split("-")
    return None, verdict, r"^[^/]*(?<![a-z0-9])" + "-".join(map(re.escape, parts)) + r"(?![a-z0-9])", parts, len(words)


#: Words by which the hosts of gambling, pill and advertising sites name themselves.
SPAM_WORDS = ("casino-win", "free-bets", "cheap-pills", "ads-track")


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for a null or a URL without ``://``."""
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), r"^[^?#]*", 0)
    return F.translate(host, _UPPER, _LOWER), path


def judge_urls(pages: DataFrame, rules: list[tuple], url: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` (replacing columns of these names).

    ``rules`` come from ``site_rule`` and ``word_rule``.  Of the rules that fit,
    the longest site rule wins, then the longest word rule; with none, the
    verdict is ``default``.  Every row is kept, repeated ones too.
    """
    spark = pages.sparkSession
    host, path = split_url(F.col(url))
    rows = pages.drop(*({"host", "path", "rule", "verdict", "_site"} - {url})).withColumns({"_host": host, "_path": path})
    rows = rows.withColumn("_site", F.concat("_host", "_path"))
    sites = rows.select("_site").distinct()
    # The empty token stands for rules without a literal one: every URL has it.
    words = F.array_distinct(F.concat(F.split(F.translate("_site", _UPPER, _LOWER), "[^a-z0-9]+"), F.array(F.lit(""))))
    tokens = sites.select("_site", F.explode(words).alias("token"))

    table = spark.createDataFrame(rules, RULE_SCHEMA)
    entries = table.select("*", F.explode(F.when(F.size("tokens") > 0, F.col("tokens")).otherwise(F.array(F.lit("")))).alias("token"))
    counts = tokens.join(entries.select("token").distinct(), "token").groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    index = entries.join(counts, "token", "left").groupBy("pattern").agg(
        F.min_by("token", F.struct(F.coalesce("n", F.lit(0)), "token")).alias("token"),
        F.first("rule").alias("rule"), F.first("verdict").alias("verdict"), F.first("rank").alias("rank"))
    best = tokens.join(index, "token").where(F.expr("_site RLIKE pattern")).groupBy("_site").agg(
        F.max(F.struct("rank", "pattern", "rule", "verdict")).alias("best"))
    found = rows.join(best, "_site", "left").withColumns(
        {"rule": F.col("best.rule"), "verdict": F.coalesce("best.verdict", F.lit(default))})
    return found.drop("best", "_site").withColumnsRenamed({"_host": "host", "_path": "path"})
