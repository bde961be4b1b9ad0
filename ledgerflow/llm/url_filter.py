"""URL filters: allow and block rules held in one trie.

The trie's path goes through a host's labels from the last to the first, then
through the segments of the url's path. A rule ``host/path`` fits its host and
all subdomains if the url's path starts with the rule's path. Of the rules that
fit, the longest decides; of two equally long ones, the allow rule.

Defined cases: a null url or one without ``://`` has an empty host and path,
which no rule fits. Urls that no rule fits get the default verdict.
"""

from __future__ import annotations

from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.sources.tables import read_table

#: The trie is broadcast, so the number of rules is bounded.
MOST_RULES = 1_000_000

URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Verdict and rule: host, then the start of the path.
DEFAULT_RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))


def url_host(url: Column) -> Column:
    host = F.regexp_extract(F.coalesce(url, F.lit("")), URL_PARTS, 1)
    return F.translate(host, LETTERS, LETTERS.lower())


def url_path(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), URL_PARTS, 2)


def build_trie(rules: Iterable[tuple[str, str]]) -> dict:
    """Nested dicts: host labels from the right, then under "/" whole path
    segments; under "" the rules that end there, as (start of the next segment,
    length, verdict, rule)."""
    root: dict = {}
    for n, (verdict, rule) in enumerate(rules):
        if n >= MOST_RULES:
            raise ValueError(f"more than {MOST_RULES} url rules")
        host, slash, path = rule.partition("/")
        node = root
        for label in reversed(host.split(".")) if host else ():
            node = node.setdefault(label, {})
        *segments, rest = (slash + path).split("/")
        node = node.setdefault("/", {})
        for segment in segments:
            node = node.setdefault("/" + segment, {})
        node.setdefault("", []).append((rest, len(rule), verdict == "allow", rule))
    return root


def longest_rule(trie: dict, host: str, path: str) -> tuple[int, bool, str] | None:
    """Length, whether it allows, and text of the rule that decides, if any."""
    if not host:
        return None
    best, node = None, trie
    segments = path.split("/")
    labels = iter(reversed(host.split(".")))
    while node is not None:
        below = node.get("/")
        for segment in segments:
            if below is None:
                break
            for rest, *found in below.get("", ()):
                if segment.startswith(rest) and (best is None or tuple(found) > best):
                    best = tuple(found)
            below = below.get("/" + segment)
        label = next(labels, None)
        node = node.get(label) if label is not None else None
    return best


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str]] = DEFAULT_RULES, url: str = "url",
               default: str = "allow") -> DataFrame:
    """``row`` (all columns of ``pages``) with the url's ``host`` and ``path``,
    the ``rule`` that decides (or null) and the ``verdict``."""
    trie = pages.sparkSession.sparkContext.broadcast(build_trie(rules))

    @F.pandas_udf("rule string, verdict string")
    def judged(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        found = [longest_rule(trie.value, h, p) for h, p in zip(hosts, paths)]
        return pd.DataFrame({"rule": [f and f[2] for f in found],
                             "verdict": [default if f is None else "allow" if f[1] else "block" for f in found]},
                            dtype="object")

    link = F.col(f"`{url}`")
    parts = pages.select(F.struct("*").alias("row"), url_host(link).alias("host"), url_path(link).alias("path"))
    return parts.withColumn("found", judged("host", "path")).select("row", "host", "path", "found.rule", "found.verdict")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict for the url of every page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages).select("row.page_id", "host", "path", "rule", "verdict")
