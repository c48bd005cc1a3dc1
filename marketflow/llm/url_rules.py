"""Allow and block rules for URLs, looked up in a trie of reversed host labels and path segments."""

from __future__ import annotations

import re
import string
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from marketflow.llm.common import map_text, table

URL = re.compile(r"://([^/?#]*)([^?#]*)", re.S)
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


@dataclass
class Node:
    """Children by host label or by path segment with its slash, and the rules that end here.

    A rule ends here with the start of a further segment that it still asks for, often empty.
    """

    labels: dict[str, Node] = field(default_factory=dict)
    segments: dict[str, Node] = field(default_factory=dict)
    rules: list[tuple[str, str, str]] = field(default_factory=list)


def build_trie(rules: list[tuple[str, str]]) -> Node:
    """A trie of (verdict, rule) pairs such as ``("block", "example.com/de/")``."""
    root = Node()
    for verdict, rule in rules:
        host, slash, path = rule.partition("/")
        node = root
        for label in reversed(host.translate(LOWER).split(".")):
            node = node.labels.setdefault(label, Node())
        *whole, rest = (slash + path).split("/")
        for segment in whole:
            node = node.segments.setdefault(segment, Node())
        node.rules.append((rest, rule, verdict))
    return root


def split_url(url: str | None) -> tuple[str, str]:
    """Host with A-Z lowered, and path; both empty for a null or for text without ``://``."""
    found = URL.search(url or "")
    return (found[1].translate(LOWER), found[2]) if found else ("", "")


def longest_rule(trie: Node, host: str, path: str) -> tuple[str, str] | None:
    """(rule, verdict) of the longest fitting rule; of equally long ones a blocking rule wins."""
    segments, best = path.split("/"), None
    for label in reversed(host.split(".")):
        trie = trie.labels.get(label)
        if trie is None:
            break
        node, depth = trie, 0
        while node is not None:
            left = segments[depth] if depth < len(segments) else None
            for rest, rule, verdict in node.rules:
                if left is not None and left.startswith(rest) or left is None and not rest:
                    best = max(best or (0, False, "", ""), (len(rule), verdict == "block", rule, verdict))
            node = node.segments.get(left) if depth < len(segments) - 1 else None
            depth += 1
    return best and best[2:]


def judge_urls(pages: DataFrame, url: str, keep: list[str], rules: list[tuple[str, str]], default: str = "allow") -> DataFrame:
    """Append ``host``, ``path``, ``rule`` and ``verdict``; where no rule fits, rule is null and verdict ``default``.

    The rules are broadcast as one trie: they are an argument, so their number doesn't follow the data.
    """
    shared = pages.sparkSession.sparkContext.broadcast(build_trie(rules))

    def results(urls: pa.Array) -> list[pa.Array]:
        trie = shared.value
        parts = [split_url(x) for x in urls.to_pylist()]
        found = [longest_rule(trie, *x) or (None, default) for x in parts]
        return [pa.array(list(x), pa.string()) for pair in (parts, found) for x in zip(*pair, strict=True)]

    return map_text(pages, url, keep, "host string, path string, rule string, verdict string", results)


#: Rules of the registered job.
PAGE_RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's URL judged by ``PAGE_RULES``."""
    return judge_urls(table(spark, folder, "pages"), "url", ["page_id"], PAGE_RULES)
