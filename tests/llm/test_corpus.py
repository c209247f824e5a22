"""Operators that compare or pack documents, and the pipeline."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tallyworks.llm import binary, packing, repeats, run_index, simhash
from tallyworks.llm.components import connected_components
from tallyworks.plans.storage import Workspace


def prose(rng, words):
    """Made-up text of made-up words."""
    return " ".join("".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 9))) for _ in range(words))


def smallest_reachable(nodes, links):
    """The smallest node of each component, by union and find."""
    root = {node: node for node in nodes}

    def find(node):
        while root[node] != node:
            node = root[node]
        return node

    for a, b in links:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    return {node: find(node) for node in nodes}


# --- packing ---------------------------------------------------------------------------

@pytest.fixture(scope="module")
def token_ids(vocabulary):
    library = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    return lambda text: [*library.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.fixture(scope="module")
def packed_rows(odd_rows):
    rng = random.Random(8)
    return odd_rows + [(i, prose(rng, rng.choice([1, 20, 100, 400, 2_000]))) for i in range(100, 300)]


def test_online_packing_places_every_id_once(make_docs, packed_rows, vocabulary, token_ids):
    docs, size = make_docs(packed_rows), 512
    pieces = packing.pack(docs, vocabulary("word_bpe_49k.json"), size=size, slots=4).collect()
    got, sequences = Counter(), defaultdict(list)
    for p in pieces:
        got[p.doc_id, p.start, p.length, p.ids_crc32, p.doc_tokens] += 1
        sequences[p.sequence_id].append((p.offset, p.length))
    spans = defaultdict(set)
    for doc_id, start, length, _, tokens in got:
        spans[doc_id, tokens].add((start, length))
    want = Counter()
    for doc_id, text in packed_rows:
        ids = token_ids(text)
        end = 0
        for start, length in sorted(spans[doc_id, len(ids)]):
            assert start == end
            end += length
            want[doc_id, start, length, zlib.crc32(np.array(ids[start:end], "<u4").tobytes()), len(ids)] += 1
        assert end == len(ids)
    assert got == want
    for placed in sequences.values():
        ends = np.cumsum([0, *[length for _, length in sorted(placed)]])
        assert [offset for offset, _ in sorted(placed)] == ends[:-1].tolist() and ends[-1] <= size
    filled = sum(length for placed in sequences.values() for _, length in placed)
    assert filled > 0.97 * size * len(sequences)
    assert packing.pack(docs.limit(0), vocabulary("word_bpe_49k.json")).count() == 0


def test_matrices_hold_every_document(make_docs, packed_rows, vocabulary, token_ids):
    docs, size = make_docs(packed_rows), 512
    rows = binary.packed_matrices(docs, vocabulary("word_bpe_49k.json"), size, block_tokens=20_000).collect()
    found = defaultdict(list)
    for row in rows:
        ids, positions = (np.frombuffer(m, "<u2") for m in (row.input_ids, row.position_ids))
        assert len(ids) == len(positions) == size and not ids[row.n_tokens :].any()
        for doc_id, start, low, high in zip(row.doc_ids, row.starts, row.cu_seqlens, row.cu_seqlens[1:]):
            assert positions[low:high].tolist() == list(range(high - low))
            found[doc_id].append((start, ids[low:high].tolist()))
    want = defaultdict(list)
    for doc_id, text in packed_rows:
        ids = token_ids(text)
        want[doc_id] += [(start, ids[start : start + size]) for start in range(0, len(ids), size)]
    assert {k: sorted(v) for k, v in found.items()} == {k: sorted(v) for k, v in want.items()}
    assert binary.packed_matrices(docs.limit(0), vocabulary("word_bpe_49k.json")).count() == 0


def test_room_tree_finds_the_tightest_fit():
    rng, tree, rooms = random.Random(9), binary.RoomTree(100), []
    for number in range(500):
        if rooms and rng.random() < 0.5:
            length = rng.randint(1, 100)
            best = min((room for room, _ in rooms if room >= length), default=None)
            taken = tree.take(length)
            assert (taken and taken[0]) == best
            if taken:
                rooms.remove(taken)
        else:
            rooms.append((rng.randint(1, 100), number))
            tree.put(*rooms[-1])


# --- near-duplicates -------------------------------------------------------------------

@pytest.mark.parametrize("exact_blocks", [1, 2])
def test_close_fingerprints_share_a_key(exact_blocks):
    rng = np.random.default_rng(10)
    prints = rng.integers(0, 1 << 64, 3_000, np.uint64)
    flips = [rng.choice(64, rng.integers(0, 5), replace=False) for _ in prints]
    close = prints ^ np.array([sum(1 << int(bit) for bit in bits) for bits in flips], np.uint64)
    for a, b in zip(simhash.fuzzy_keys(prints, exact_blocks), simhash.fuzzy_keys(close, exact_blocks)):
        assert set(a.tolist()) & set(b.tolist())


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in range(max(1, len(words) - 3))] if words else []
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_brute_force(make_docs, odd_rows):
    rng = random.Random(11)
    rows = [row for row in odd_rows if row[0] is not None]
    for group in range(12):
        words = prose(rng, 300).split()
        for _ in range(8):
            words[rng.randrange(300)] = "changed"
            rows.append((100 + len(rows), " ".join(words)))
    docs = make_docs(rows).withColumns({c: F.lit("clash") for c in ("name", "row", "fingerprint", "u")})
    prints = [(i, plain_fingerprint(text)) for i, text in rows]
    links = [(a, b) for a, p in prints for b, q in prints if (p ^ q).bit_count() <= 4]
    root = smallest_reachable({i for i, _ in rows}, links)
    got = simhash.near_duplicates(docs).select("doc_id", "fingerprint", "component_id").collect()
    assert Counter((i, p % (1 << 64), c) for i, p, c in got) == Counter((i, p, root[i]) for i, p in prints)
    kept = simhash.keep_first(docs)
    assert kept.columns == docs.columns
    groups = smallest_reachable({p for _, p in prints}, [(p, q) for _, p in prints for _, q in prints if (p ^ q).bit_count() <= 4])
    first = [min(i for i, p in prints if groups[p] == group) for group in set(groups.values())]
    assert sorted(r.doc_id for r in kept.collect()) == sorted(first)
    assert simhash.keep_first(docs.limit(0)).count() == 0


def test_rows_without_ids_are_kept_once_per_group(make_docs, odd_rows):
    docs = make_docs([row for row in odd_rows if row[0] is None])
    assert [r.doc_id for r in simhash.keep_first(docs).collect()] == [None]


def test_keys_of_fingerprints_are_not_broadcast(spark):
    prints = spark.range(100).withColumnRenamed("id", "fingerprint")
    assert "Broadcast" not in simhash.links(prints)._jdf.queryExecution().executedPlan().toString()


def test_names_of_kept_documents_are_not_broadcast(make_docs):
    plan = simhash.keep_first(make_docs(["one text", "another text"]))._jdf.queryExecution().executedPlan().toString()
    assert [line for line in plan.splitlines() if "LeftSemi" in line and "SortMergeJoin" in line]


def test_components_of_chains_and_stars(spark):
    rng = random.Random(12)
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)]
    links += [(rng.randint(300, 400), rng.randint(300, 400)) for _ in range(60)] + [(5, 5)]
    rng.shuffle(links)
    stars = connected_components(spark.createDataFrame(links, "u long, v long"), Workspace(spark, "test-components"))
    root = smallest_reachable({node for link in links for node in link}, links)
    assert {tuple(r) for r in stars.collect()} == {(node, least) for node, least in root.items() if node != least}


# --- repeated strings ------------------------------------------------------------------

def test_index_finds_recurring_strings():
    rng = random.Random(13)
    for _ in range(500):
        alphabet, length = rng.choice([b"a", b"ab", b"abcd"]), rng.randint(1, 9)
        texts = [bytes(rng.choices(alphabet, k=rng.randint(0, 30))) for _ in range(rng.randint(1, 6))]
        counts = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
        want = [[i for i in range(len(t) - length + 1) if counts[t[i : i + length]] > 1] for t in texts]
        assert [found.tolist() for found in run_index.recurring(texts, length)] == want


def test_spans_end_with_their_text():
    # The second text's starts go on where those of the first one end.
    starts = pd.DataFrame({"id": [1, 1, 2, 2, 2], "start": [5, 6, 7, 8, 20]}, index=[0, 0, 1, 1, 1])
    size = repeats.REPEAT
    assert repeats.spans(starts).values.tolist() == [[1, 5, 6 + size], [2, 7, 8 + size], [2, 20, 20 + size]]
    assert repeats.spans(starts.iloc[:0]).empty


@pytest.mark.parametrize("group_bytes", [1 << 20, 3_000])
def test_repeats_equal_brute_force(make_docs, odd_rows, monkeypatch, group_bytes):
    monkeypatch.setattr(repeats, "GROUP_BYTES", group_bytes)  # the small bound sends most groups to the counted path
    rng = random.Random(14)
    passages = [prose(rng, 90) for _ in range(4)]
    rows = [row for row in odd_rows if len(row[1] or "") < 80_000]
    rows += [(100 + i, prose(rng, 60) + rng.choice(passages) + prose(rng, 50)) for i in range(30)]
    rows += [(200, passages[0][:399]), (201, "é" * 199 + "x" + passages[1]), (202, prose(rng, 100) + " 12345 " * 90)]
    size = repeats.REPEAT
    texts = [(i, (text or "").encode()) for i, text in rows]
    counts = Counter(t[i : i + size] for _, t in texts for i in range(len(t) - size + 1))
    want = Counter()
    for doc_id, text in texts:
        covered = np.zeros(len(text) + 1, bool)
        for i in range(len(text) - size + 1):
            if counts[text[i : i + size]] > 1:
                covered[i : i + size] = True
        runs = int((np.diff(np.append(False, covered).astype(int)) == 1).sum())
        want[doc_id, len(text), runs, np.frombuffer(text, np.uint8)[~covered[:-1]].tobytes()] += 1
    docs = make_docs(rows).withColumns({c: F.lit("clash") for c in ("id", "marked", "start")})
    assert Counter((r.doc_id, r.n_bytes, r.n_spans, bytes(r.kept)) for r in repeats.remove_repeats(docs).collect()) == want
    assert repeats.remove_repeats(docs.limit(0)).count() == 0


# --- decontamination -------------------------------------------------------------------

def longest_common(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        before = row
        row = [0]
        for j, y in enumerate(b):
            row.append(before[j] + 1 if x == y else max(row[j], before[j + 1]))
    return row[-1]


# --- pipeline --------------------------------------------------------------------------

def test_pipeline_stages_keep_the_columns_of_documents(spark, make_docs, odd_rows, data_root):
    tables_dir = f"{data_root}/sf0.001"
    for docs in (make_docs(odd_rows), make_docs(odd_rows).limit(0)):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            assert stage(spark, docs, tables_dir).columns == docs.columns
    pieces = corpus_pipeline.run(spark, tables_dir)
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    kept = pieces.select("doc_id").distinct().count()
    assert documents.count() / 2 < kept < documents.count()
