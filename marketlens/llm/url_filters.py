"""URL filtering by allow and block lists held in one trie.

A rule names a host and a path, like ``example.org/es/``. It fits the host and
all its subdomains when the page's path starts with the rule's path. The trie's
upper levels are the host's labels from right to left and its lower levels the
path's segments, so one walk finds every rule that fits. Of those, the one with
the most host labels wins, and among them the one with the longest path; its
list, allow or block, is the verdict. A page without any fitting rule gets the
default verdict.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MAX_TRIE_RULES = 200_000
MAX_TRIE_CHARS = 20_000_000

Rule = tuple[str, str]

DEFAULT_RULES: list[Rule] = [
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
]


def url_host(url: Column) -> Column:
    """What stands after the first ``://`` up to a slash, question mark or hash, in lower case; else empty."""
    rest = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(rest, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to a question mark or hash; empty without a host part."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def split_rule(rule: str) -> tuple[str, str]:
    host, slash, path = rule.partition("/")
    return host.translate(str.maketrans(UPPER, LOWER)), slash + path


class UrlTrie:
    """Rules by reversed host labels, then by whole path segments, then by the start of the next segment."""

    def __init__(self, rules: list[Rule]):
        self.root: dict = {}
        for verdict, rule in rules:
            host, path = split_rule(rule)
            node = self.root
            for label in reversed(host.split(".")):
                node = node.setdefault(label, {})
            *whole, last = path.split("/")
            node = node.setdefault("/", {})  # no label contains a slash
            for segment in whole:
                node = node.setdefault(segment, {})
            starts = node.setdefault("/", {})
            # The same rule in both lists blocks.
            if starts.get(last, ("", ""))[1] != "block":
                starts[last] = (rule, verdict)

    def find(self, host: str, path: str) -> tuple[str, str] | None:
        """The winning rule and its verdict."""
        best, node = None, self.root
        for label in reversed(host.split(".")):
            node = node.get(label)
            if node is None:
                break
            if "/" in node:
                best = self.longest(node["/"], path.split("/")) or best
        return best

    @staticmethod
    def longest(node: dict, segments: list[str]) -> tuple[str, str] | None:
        best = None
        for segment in segments:
            starts = node.get("/")
            if starts:
                fits = [s for s in starts if segment.startswith(s)] if len(starts) < len(segment) else [segment[:n] for n in range(len(segment) + 1) if segment[:n] in starts]
                best = starts[max(fits, key=len)] if fits else best
            node = node.get(segment)
            if node is None:
                break
        return best


def url_verdicts(pages: DataFrame, rules: list[Rule], url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every page.

    Columns of ``pages`` with those names are replaced. A URL that is null or
    has no ``://`` has an empty host and path, which no rule fits. A rule given
    twice counts once; given in both lists, it blocks. Up to ``MAX_TRIE_RULES``
    rules with ``MAX_TRIE_CHARS`` characters are broadcast as a trie; a longer
    list is joined as a table, with the same result.
    """
    parts = pages.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})
    if len(rules) > MAX_TRIE_RULES or sum(len(r) for _, r in rules) > MAX_TRIE_CHARS:
        return joined_verdicts(parts, rules, default)
    trie = pages.sparkSession.sparkContext.broadcast(UrlTrie(rules))

    @F.pandas_udf("rule string, verdict string")
    def judge(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for hosts, paths in batches:
            found = [trie.value.find(h, p) or (None, default) for h, p in zip(hosts, paths)]
            yield pd.DataFrame(found, columns=["rule", "verdict"])

    judged = parts.withColumn("__judged", judge("host", "path"))
    return judged.withColumns({"rule": F.col("__judged.rule"), "verdict": F.col("__judged.verdict")}).drop("__judged")


def joined_verdicts(parts: DataFrame, rules: list[Rule], default: str) -> DataFrame:
    """The same verdicts for rule lists too long to broadcast.

    Each distinct host and path looks up its host suffixes among the rules.
    """
    rows = [(*split_rule(rule), rule, verdict) for verdict, rule in rules]
    table = parts.sparkSession.createDataFrame(rows, "rule_host string, rule_path string, rule string, verdict string")
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    urls = parts.select("host", "path").distinct().withColumn("rule_host", F.explode(suffixes))
    rank = F.struct(F.length("rule_host"), F.length("rule_path"), F.col("verdict") == "block")
    best = (
        urls.join(table, "rule_host")
        .where(F.col("path").startswith(F.col("rule_path")))
        .groupBy("host", "path")
        .agg(F.max_by(F.struct("rule", "verdict"), rank).alias("__judged"))
    )
    return (
        parts.drop("rule", "verdict")
        .join(best, ["host", "path"], "left")
        .withColumns({"rule": F.col("__judged.rule"), "verdict": F.coalesce("__judged.verdict", F.lit(default))})
        .drop("__judged")
    )


def page_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Judge the URL of every page of the ``pages`` table by the default rules."""
    pages = spark.read.parquet(f"{source}/pages.parquet").select("page_id", "url")
    return url_verdicts(pages, DEFAULT_RULES).select("page_id", "host", "path", "rule", "verdict")
