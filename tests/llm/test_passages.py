"""Removal of told passages, and its word index, against brute force."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyworks.llm import passages
from tallyworks.llm.word_index import WordIndex


def test_index_finds_where_words_start_first():
    rng = np.random.default_rng(1)
    for _ in range(150):
        width, variety = int(rng.integers(2, 9)), int(rng.integers(2, 6))
        texts = [rng.integers(1, variety, rng.integers(1, 15)) for _ in range(rng.integers(1, 12))]
        words = np.concatenate([np.append(text, 0) for text in texts])
        ends = np.flatnonzero(words == 0)
        starts = np.append(0, ends[:-1] + 1)
        first, want = {}, {}
        for start, end in zip(starts.tolist(), ends.tolist()):
            for place in range(start, end - width + 1):
                want[place] = first.setdefault(tuple(words[place : place + width]), place)
        matches = WordIndex(words, width).matches(words, starts, ends)
        assert want == {place: other for places, others in matches for place, other in zip(places.tolist(), others.tolist())}


def plain_removal(rows):
    """``(doc_id, words, removed, kept)`` by looking up each window in the order of the documents."""
    told, result = set(), []
    for doc_id, text in rows:
        words = re.findall("[^\t-\r ]+", text or "")
        gone = [False] * len(words)
        for start in range(len(words) - 19):
            window = tuple(words[start : start + 20])
            if window in told:
                gone[start : start + 20] = [True] * 20
            told.add(window)
        kept = " ".join(word for word, removed in zip(words, gone) if not removed)
        result.append((doc_id, len(words), sum(gone), kept))
    return result


@pytest.mark.parametrize("shard", [passages.SHARD_WORDS, 200])
def test_told_passages_are_removed(make_docs, odd_rows, shard, monkeypatch):
    monkeypatch.setattr(passages, "SHARD_WORDS", shard)
    rng = random.Random(7)
    vocabulary = [f"w{i}" for i in range(300)] + ["é", "漢字\xa0", "x" * 300]
    common = [" ".join(rng.choices(vocabulary, k=rng.randint(15, 60))) for _ in range(6)]
    rows = []
    for doc_id in range(100, 160):
        parts = [rng.choice(common) if rng.random() < 0.5 else " ".join(rng.choices(vocabulary, k=rng.randint(0, 30))) for _ in range(5)]
        rows.append((doc_id, rng.choice([" ", "\n", "\t\v "]).join(parts)))
    rows += [(200, rows[0][1]), (201, "la la la " * 500), (202, " ".join(vocabulary[:3] * 8))]
    # Rows with the same id have no order that a reader could know, so they are left out of this comparison.
    ids = [doc_id for doc_id, _ in odd_rows]
    rows = sorted(rows + [row for row in odd_rows if ids.count(row[0]) == 1], key=lambda row: row[0])
    docs = make_docs(rows).withColumns({name: F.lit("clash") for name in ("id", "key", "marked", "n_words")})
    got = passages.remove_told_passages(docs).select("doc_id", "n_words", "n_removed", "kept")
    assert sorted(map(tuple, got.collect())) == plain_removal(rows)


def test_repeated_rows_and_empty_tables(make_docs):
    text = " ".join(map(str, range(40)))
    rows = make_docs([(1, text), (1, text), (None, text), (2, text), (2, text + " end")])
    told = sorted((row.doc_id or 0, row.n_removed) for row in passages.remove_told_passages(rows).collect())
    assert told == [(0, 0), (1, 40), (1, 40), (2, 40), (2, 40)]
    alone = make_docs([(1, text), (1, text)])
    assert [row.n_removed for row in passages.remove_told_passages(alone).collect()] == [0, 0]
    assert passages.remove_told_passages(rows.limit(0)).count() == 0


def test_common_anchors_of_different_passages_remove_nothing(make_docs):
    # Each text has the same 15 words, but no window that another one has.
    common = [f"same{k}" for k in range(15)]
    rows = make_docs([(i, " ".join([*(f"{i}-{k}" for k in range(4)), *common, *(f"{k}-{i}" for k in range(4))])) for i in range(40)])
    assert {row.n_removed for row in passages.remove_told_passages(rows).collect()} == {0}
