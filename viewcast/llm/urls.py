"""Allow or block verdicts for urls, by rules and by a learned filter.

Rules name a host and a path prefix. Urls that no rule covers are judged by a learned
filter: names like ``cheappills`` are split into words by a Viterbi search over word
frequencies, and multinomial naive Bayes scores the words of host and path. It is trained on
all urls, with those that hold one of a few given words as examples to block, and so
learns the words that go with them. Word frequencies come from the pages' own text.

Both tables of counts keep entries that hold at least one in ``ENTRIES`` of the total, so
they have at most that many; rarer words are scored as unseen.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from math import log

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewcast.plans.common import table

ENTRIES = 100_000
LONGEST_WORD = 24
_CACHED_NAMES = 200_000
_NAMES = re.compile(r"[^\W\d_]+")

PAGE_RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/"))

#: Words that mark an url as an example of what to block.
BLOCK_WORDS = frozenset({"ads", "bets", "betting", "casino", "escort", "gambling", "pills", "poker", "porn", "slots", "viagra", "xxx"})


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path; both empty without ``://``."""
    _, mark, rest = (url or "").partition("://")
    if not mark:
        return "", ""
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host) :])[0]
    return re.sub("[A-Z]+", lambda m: m[0].lower(), host), path


class Rules:
    """Looks up the longest rule for a url by the host's suffixes."""

    def __init__(self, rules: tuple[tuple[str, str], ...]):
        self.by_host: dict[str, list[tuple[str, str, str]]] = {}
        for verdict, rule in rules:
            host, slash, path = rule.partition("/")
            self.by_host.setdefault(host, []).append((slash + path, rule, verdict))

    def find(self, host: str, path: str) -> tuple[str | None, str | None]:
        """The rule and its verdict; it fits its host and all subdomains if the path starts with the rule's."""
        labels = host.split(".")
        fits = [
            (len(rule), rule, verdict)
            for n in range(len(labels))
            for start, rule, verdict in self.by_host.get(".".join(labels[n:]), ())
            if path.startswith(start)
        ]
        return max(fits)[1:] if fits else (None, None)


@dataclass
class Segmenter:
    """Splits joined words at the likeliest places, by unigram frequencies."""

    counts: dict[str, int]
    _known: dict[str, list[str]] = field(default_factory=dict)

    def __post_init__(self):
        self.total = sum(self.counts.values()) + 1

    def _cost(self, word: str) -> float:
        count = self.counts.get(word)
        return log(self.total / count) if count else log(self.total) + 2.5 * len(word)

    def split(self, name: str) -> list[str]:
        if name not in self._known:
            if len(self._known) >= _CACHED_NAMES:
                self._known.clear()
            best = [(0.0, 0)]
            for end in range(1, len(name) + 1):
                best.append(min((best[start][0] + self._cost(name[start:end]), start) for start in range(max(0, end - LONGEST_WORD), end)))
            words, end = [], len(name)
            while end:
                words.append(name[best[end][1] : end])
                end = best[end][1]
            self._known[name] = words[::-1]
        return self._known[name]

    def tokens(self, host: str, path: str) -> list[str]:
        """Words of a url, those of the host marked; the last label of the host is left out."""
        names = _NAMES.findall(host.rpartition(".")[0])
        return [f"host:{w}" for n in names for w in self.split(n)] + [w for n in _NAMES.findall(path.lower()) for w in self.split(n)]


@dataclass
class Filter:
    """Multinomial naive Bayes over url words; an even score, as of a url without words in an untrained filter, allows."""

    priors: dict[str, int]
    counts: dict[str, dict[str, int]]
    totals: dict[str, int]
    words: int

    def verdict(self, tokens: list[str]) -> str:
        if not self.priors:
            return "allow"
        rows = sum(self.priors.values())
        scores = {
            v: log(self.priors[v] / rows) + sum(log((self.counts[v].get(t, 0) + 1) / (self.totals[v] + self.words + 1)) for t in tokens)
            for v in self.priors
        }
        return max(sorted(scores), key=scores.get)


def word_counts(pages: DataFrame, html_column: str = "html") -> dict[str, int]:
    """Frequent words of the pages' visible text."""
    plain = F.regexp_replace(F.lower(F.col(html_column).cast("string")), r"(?s)<(script|style).*?</\1>|<[^>]*>|&\w+;", " ")
    words = pages.select(F.explode(F.split(plain, r"[^\p{L}]+")).alias("word")).where("word <> ''").groupBy("word").count()
    total = words.agg(F.sum("count")).first()[0] or 0
    return {r.word: r["count"] for r in words.where(F.col("count") >= max(2, total / ENTRIES)).collect()}


def train(urls: DataFrame, segmenter: Segmenter, block_words: frozenset[str] = BLOCK_WORDS, url_column: str = "url") -> Filter:
    """Learns from all urls with a host; those that hold a word of ``block_words`` are the examples to block."""

    @F.pandas_udf("struct<verdict string, tokens array<string>>")
    def labelled(batch: pd.Series) -> pd.DataFrame:
        tokens = [segmenter.tokens(*split_url(u)) for u in batch]
        block = [not block_words.isdisjoint(t.removeprefix("host:") for t in found) for found in tokens]
        return pd.DataFrame({"verdict": [("block" if b else "allow") if t else None for b, t in zip(block, tokens)], "tokens": tokens})

    rows = urls.select(labelled.asNondeterministic()(F.col(url_column).cast("string")).alias("u")).where("u.verdict is not null")
    tokens = rows.select("u.verdict", F.explode(F.concat(F.array(F.lit("")), "u.tokens")).alias("token")).groupBy("verdict", "token").count().cache()
    totals = {r.verdict: r for r in tokens.groupBy("verdict").agg(F.sum("count").alias("n"), F.sum(F.when(F.col("token") == "", F.col("count"))).alias("rows")).collect()}
    least = sum(r.n for r in totals.values()) / ENTRIES
    counts = {v: {} for v in totals}
    for r in tokens.where((F.col("count") >= least) & (F.col("token") != "")).collect():
        counts[r.verdict][r.token] = r["count"]
    words = tokens.where("token <> ''").select("token").distinct().count()
    tokens.unpersist()
    return Filter({v: r.rows for v, r in totals.items()}, counts, {v: r.n - r.rows for v, r in totals.items()}, words)


def judged(rules: Rules, segmenter: Segmenter, learned: Filter, url: Column) -> Column:
    """Struct ``host, path, rule, verdict`` of a url column."""

    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for urls in batches:
            rows = []
            for u in urls:
                host, path = split_url(u)
                rule, verdict = rules.find(host, path)
                rows.append((host, path, rule, verdict or learned.verdict(segmenter.tokens(host, path))))
            yield pd.DataFrame(rows, columns=["host", "path", "rule", "verdict"], dtype=object)

    judge.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    return F.pandas_udf(judge, "host string, path string, rule string, verdict string").asNondeterministic()(url.cast("string"))


def judge_pages(
    pages: DataFrame, rules: tuple[tuple[str, str], ...] = PAGE_RULES, block_words: frozenset[str] = BLOCK_WORDS, url_column: str = "url", html_column: str = "html"
) -> DataFrame:
    """Adds struct ``judged`` (``host, path, rule, verdict``) to every page.

    A missing url, or one without ``://``, has empty host and path, no rule, and the more
    frequent verdict. Repeated rows are judged alike. A column named ``judged`` is replaced.
    """
    known, segmenter = Rules(tuple(rules)), Segmenter(dict.fromkeys(block_words, 1) | word_counts(pages, html_column))
    learned = train(pages, segmenter, block_words, url_column)
    return pages.withColumn("judged", judged(known, segmenter, learned, F.col(url_column)))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on every page's url."""
    return judge_pages(table(spark, data_dir, "pages")).select("page_id", "judged.*")
