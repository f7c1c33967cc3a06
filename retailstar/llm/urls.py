"""Allow and block pages by url rules, the longest matching rule first."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_RULE_BYTES = 64 << 20

LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}

JUDGED = "host string, path string, rule string, verdict string"


def build_trie(rules: list[tuple[str, str]]) -> dict:
    """A trie over reversed host labels, then path segments, from ``(rule, verdict)`` pairs.

    A rule is a host and a path prefix, like ``example.com/en/``; one without a slash holds for
    every path. An edge is ``("h", label)`` or ``("p", segment)``. A node's ``"ends"`` lists the
    rules that end there with the start of the next segment that they still ask for. If a rule
    is given twice, block wins.
    """
    if sum(len(rule.encode()) for rule, _ in rules) > MAX_RULE_BYTES:
        raise ValueError(f"the rules take more than {MAX_RULE_BYTES} bytes, too much to send to every task")
    root: dict = {}
    for rule, verdict in sorted(rules, key=lambda r: r[1] == "block"):
        host, slash, path = rule.partition("/")
        segments = (slash + path).split("/")
        node = root
        for edge in [("h", x) for x in reversed(host.lower().split("."))] + [("p", x) for x in segments[:-1]]:
            node = node.setdefault(edge, {})
        node.setdefault("ends", {})[segments[-1]] = (rule, verdict)
    return root


def host_and_path(url: str | None) -> tuple[str, str]:
    """The lower-cased host and the path of a url; both empty without ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    rest = rest.partition("#")[0].partition("?")[0]
    host, slash, path = rest.partition("/")
    return host.translate(LOWER), slash + path


def longest_match(trie: dict, host: str, path: str) -> tuple[str, str] | None:
    """The matching rule with the most host labels, and of those the longest path."""
    best, node = None, trie
    segments = path.split("/")
    for label in reversed(host.split(".")):
        node = node.get(("h", label))
        if node is None:
            break
        under = node
        for segment in segments:
            fits = [end for end in under.get("ends", ()) if segment.startswith(end)]
            if fits:
                best = under["ends"][max(fits, key=len)]
            under = under.get(("p", segment))
            if under is None:
                break
    return best


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], default: str = "allow") -> DataFrame:
    """Add ``host, path, rule, verdict`` to rows that have a ``url``.

    The rules are an argument of bounded size, so the trie goes to every task. A url that no
    rule fits, a null one included, gets a null rule and the ``default`` verdict. Input columns
    of the four names are replaced.
    """
    trie = pages.sparkSession.sparkContext.broadcast(build_trie(rules))

    @F.pandas_udf(JUDGED)
    def judged(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for urls in batches:
            rows = []
            for url in urls:
                host, path = host_and_path(url)
                rule, verdict = longest_match(trie.value, host, path) or (None, default)
                rows.append((host, path, rule, verdict))
            yield pd.DataFrame(rows, columns=["host", "path", "rule", "verdict"])

    kept = [F.col(f"`{c}`") for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    return pages.select(*kept, judged("url").alias("_judged")).select(*kept, "_judged.*")
