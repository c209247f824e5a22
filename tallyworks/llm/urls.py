"""URL filtering: list rules first, then a naive Bayes verdict on segmented names.

Hosts run words together (``freebetsonline``).  A unigram model finds the most likely words
in each name by Viterbi search, and a multinomial naive Bayes model scores the words of host
and path.  Both models are counted over all pages: the unigram model from the words of their
texts, the naive Bayes model from all URLs, where a URL counts as unwanted while training if
its host has a word of a short seed list.  What the model adds are the words and paths that
such hosts use besides.  Every word of a URL counts: the weights of frequent words are sent to
the workers, those of all others are joined to the URLs that hold them.

NULL URLs and those without ``://`` have an empty host and path and are allowed.  Repeated
rows are judged alike; an empty table gives an empty result.
"""

from __future__ import annotations

import functools
import math
import re
import string
from collections.abc import Iterator

import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, StringType

from tallyworks.plans.storage import Workspace


# (host, start of path, verdict)
RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]

SEED_WORDS = frozenset(
    "adult porn porno sex xxx escort casino poker jackpot betting bets gambling slots "
    "viagra cialis pills spam warez crack keygen torrent ads adserver popup tracker".split()
)
# Words that make up this share of all words are sent to the workers, so at most 200,000.
WORD_SHARE = 1 / 200_000
LONGEST_WORD = 24
# Characters of a name that are searched together; longer names are cut.
LONGEST_NAME = 256
CACHED_NAMES = 200_000

NAME = re.compile(r"[a-z]+|[0-9]+")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host in lower case (A-Z only), and the path up to ``?`` or ``#``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, i), F.lit("")) for i in (1, 2))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str, str]] = RULES) -> Column:
    """``rule`` and ``verdict`` of the longest rule for the host or a parent domain; else NULL."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for domain, start, verdict in sorted(rules, key=lambda rule: len(rule[0] + rule[1])):
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(domain + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


class Segmenter:
    """Cuts names into words by Viterbi search under a unigram model."""

    def __init__(self, counts: dict[str, int]):
        total = sum(counts.values()) + 1
        self.costs = {word: math.log(total / n) for word, n in counts.items()}
        # An unknown word costs more than any known one, and more with every letter.
        self.unknown, self.letter = math.log(total), math.log(len(string.ascii_lowercase))
        self.segment = functools.lru_cache(CACHED_NAMES)(self._segment)

    def _segment(self, name: str) -> tuple[str, ...]:
        best = [(0.0, 0)]
        for end in range(1, len(name) + 1):
            best.append(
                min(
                    (best[start][0] + self.costs.get(name[start:end], self.unknown + self.letter * (end - start)), start)
                    for start in range(max(0, end - LONGEST_WORD), end)
                )
            )
        words, end = [], len(name)
        while end:
            start = best[end][1]
            words.append(name[start:end])
            end = start
        return tuple(reversed(words))

    def words(self, text: str) -> list[str]:
        """The words of a host or path; every number counts as the word ``0``."""
        found: list[str] = []
        for name in NAME.findall(text.lower()):
            if name.isdigit():
                found.append("0")
            else:
                for start in range(0, len(name), LONGEST_NAME):
                    found += self.segment(name[start : start + LONGEST_NAME])
        return found


@functools.lru_cache(1)
def _segmenter(counts: Broadcast) -> Segmenter:
    return Segmenter(counts.value)


def frequent_words(counted: DataFrame, share: float = WORD_SHARE) -> list[tuple]:
    """Rows of ``counted`` (``word, n`` and others) whose ``n`` is at least ``share`` of the sum."""
    total = counted.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    return [tuple(row) for row in counted.where(F.col("n") >= share * total).collect()]


def page_words(html: Column) -> Column:
    """The words (of letters a-z) in the text of a page."""
    text = F.regexp_replace(F.coalesce(html, F.lit("")), r"(?s)<(script|style).*?</\1>|<[^>]*>", " ")
    words = F.split(F.lower(text), "[^a-z]+")
    return F.filter(words, lambda w: F.char_length(w).between(1, LONGEST_WORD))


def unigram_counts(pages: DataFrame, tables: Workspace) -> dict[str, int]:
    """Frequent words of all page texts, and the seed words, with their counts."""
    words = pages.select(F.explode(page_words(F.col("html"))).alias("word"))
    counted = tables.keep(words.groupBy("word").agg(F.count("*").alias("n")), "page-words")
    return dict.fromkeys(SEED_WORDS, 1) | dict(frequent_words(counted))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]] = RULES) -> DataFrame:
    """``page_id, host, path, rule, verdict, score`` of all ``pages`` (``page_id, url, html``).

    ``rule`` is the rule that decided, or NULL; ``score`` is the model's log-odds for an
    unwanted page, which decides where no rule does.
    """
    context = pages.sparkSession.sparkContext
    tables = Workspace(pages.sparkSession, "urls")
    unigrams = context.broadcast(unigram_counts(pages, tables))

    @pandas_udf(ArrayType(StringType()))
    def words(hosts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        segmenter = _segmenter(unigrams)
        for batch in hosts:
            yield batch.map(segmenter.words)

    host, path = host_and_path(F.col("url"))
    parsed = pages.select("page_id", host.alias("host"), path.alias("path"))
    tokens = parsed.select(words("host").alias("host_words"), words("path").alias("path_words"))
    seeded = F.arrays_overlap("host_words", F.array(*map(F.lit, sorted(SEED_WORDS)))).cast("long")
    # A word counts once in a URL; the empty word counts the URLs themselves.
    used = F.array_append(F.array_union("host_words", "path_words"), "")
    counted = (
        tokens.select(F.explode(used).alias("word"), seeded.alias("unwanted"))
        .groupBy("word")
        .agg(F.count("*").alias("n"), F.sum("unwanted").alias("unwanted"))
    )
    prior, weights = naive_bayes(tables.keep(counted, "url-words"))
    model = context.broadcast({word: weight for word, _, weight in frequent_words(weights)})

    @pandas_udf("score double, others array<string>")
    def score(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        """The score by frequent words, and the other words."""
        segmenter = _segmenter(unigrams)
        for hosts, paths in batches:
            used = [{*segmenter.words(h), *segmenter.words(p)} for h, p in zip(hosts, paths)]
            yield pd.DataFrame(
                {
                    "score": [prior + sum(model.value.get(w, 0.0) for w in words) for words in used],
                    "others": [[w for w in words if w not in model.value] for words in used],
                }
            )

    row = ["row", "page_id", "host", "path", "score"]
    numbered = parsed.withColumns({"row": F.monotonically_increasing_id(), "scored": score("host", "path")})
    scored = tables.keep(numbered.select(*row[:-1], "scored.score", "scored.others"), "scored")
    others = scored.select(*row, F.explode("others").alias("word")).join(weights.select("word", "weight"), "word")
    completed = others.groupBy(*row).agg(F.sum("weight").alias("more")).withColumn("score", F.col("score") + F.col("more"))
    judged = scored.where(F.size("others") == 0).select(*row).unionByName(completed.select(*row))
    judged = judged.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    by_score = F.when((F.col("score") > 0) & (F.col("host") != ""), "block").otherwise("allow")
    return judged.select(
        "page_id", "host", "path", "found.rule", F.coalesce("found.verdict", by_score).alias("verdict"), "score"
    )


def naive_bayes(counted: DataFrame) -> tuple[float, DataFrame]:
    """Log-odds for "unwanted": of any URL, and of each word (``word, n, weight``).

    ``counted`` has ``word, n, unwanted``; its row of the empty word counts URLs.
    """
    words = counted.where(F.col("word") != "")
    size, n, bad = words.agg(F.count("*"), *(F.coalesce(F.sum(c), F.lit(0)) for c in ("n", "unwanted"))).first()
    _, urls, unwanted = counted.where(F.col("word") == "").first() or ("", 0, 0)
    rest = math.log((n - bad + size + 1) / (bad + size + 1))
    weight = F.log((F.col("unwanted") + 1) / (F.col("n") - F.col("unwanted") + 1)) + F.lit(rest)
    return math.log((unwanted + 1) / (urls - unwanted + 1)), words.select("word", "n", weight.alias("weight"))
