"""Allowing and blocking URLs by many pattern rules.

A rule is a regular expression over `host + path` with the literal tokens that
every matching URL must contain. Each rule is filed under the one of its tokens
that occurs in the fewest URLs of the table. A URL looks up its own tokens and runs
only the expressions filed there, so its cost does not grow with the rule list.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(r"[a-z0-9]+")
_URL = re.compile(r"[^/?#]*")
_UPPER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


@dataclass(frozen=True)
class UrlRule:
    """name: what a judged URL reports (null for patterns that report nothing);
    pattern: regular expression matched at the start of host + path;
    tokens: runs of a-z and 0-9 that stand alone in every matching URL once A-Z
    are lower-cased; rank: among matching rules the highest wins, then the smallest
    name."""

    name: str | None
    pattern: str
    tokens: tuple[str, ...]
    verdict: str
    rank: int = 0


def prefix_rule(prefix: str, verdict: str) -> UrlRule:
    """Rule for a host, its subdomains and the paths that start as given, such as
    `example.org/news/`. Longer prefixes outrank shorter ones."""
    # The last token of a path may go on in the URL, so it is no literal.
    whole = prefix[:re.search(r"[A-Za-z0-9]*$", prefix).start()]
    return UrlRule(prefix, r"(?:[^/]*\.)?" + re.escape(prefix),
                   tuple(TOKEN.findall(whole.translate(_UPPER))), verdict, len(prefix))


def host_word_rule(word: str, verdict: str = "block") -> UrlRule:
    """Rule for hosts with a label that is `word`; any prefix rule outranks it."""
    return UrlRule(None, rf"(?:[^/]*\.)?{re.escape(word)}(?:\.|/|$)", tuple(TOKEN.findall(word)),
                   verdict, -1)


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path; both empty without `://`."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    host = _URL.match(rest)[0]
    return host.translate(_UPPER), re.split(r"[?#]", rest[len(host):], maxsplit=1)[0]


def token_counts(pages: DataFrame, tokens: set[str]) -> dict[str, int]:
    """In how many URLs each of the given tokens occurs, over the whole table."""
    wanted = pages.sparkSession.createDataFrame([(t,) for t in sorted(tokens)], "token string")
    found = pages.select(F.explode(F.array_distinct(
        F.split(F.lower("url"), "[^a-z0-9]+"))).alias("token"))
    return {r.token: r["count"] for r in
            found.join(F.broadcast(wanted), "token").groupBy("token").count().collect()}


def judge_urls(pages: DataFrame, rules: list[UrlRule], default: str = "allow") -> DataFrame:
    """Judge every row's `url`: page_id, host, path, rule and verdict.

    The matching rule of the highest rank decides; without one the verdict is
    `default` and the rule null. A null url, or one without `://`, has an empty host
    and path, which no rule matches. Repeated rows are each judged, other columns are
    ignored, and no pages give no rows. The rule list is configuration: it is sent to
    every task, so it must fit in a worker's memory.
    """
    if bare := [r.pattern for r in rules if not r.tokens]:
        raise ValueError(f"rules without a literal token can't be indexed: {bare[:3]}")
    counts = token_counts(pages, {t for r in rules for t in r.tokens})
    filed = defaultdict(list)
    for rule in sorted(rules, key=lambda r: (-r.rank, r.name or "")):
        filed[min(rule.tokens, key=lambda t: (counts.get(t, 0), t))].append(rule)
    filed = dict(filed)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = {t: [(re.compile(r.pattern), r) for r in held] for t, held in filed.items()}
        for batch in batches:
            rows = []
            for url in batch.column(1).to_pylist():
                host, path = split_url(url)
                site, best = host + path, None
                for token in index.keys() & set(TOKEN.findall(site.translate(_UPPER))):
                    hit = next((r for pattern, r in index[token] if pattern.match(site)), None)
                    if hit and (best is None or (-hit.rank, hit.name or "") < (-best.rank, best.name or "")):
                        best = hit
                rows.append((host, path, best and best.name, best.verdict if best else default))
            columns = zip(*rows) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.int64()), *[pa.array(c, pa.string()) for c in columns]],
                ["page_id", "host", "path", "rule", "verdict"])

    return pages.select("page_id", "url").mapInArrow(
        run, "page_id long, host string, path string, rule string, verdict string")
