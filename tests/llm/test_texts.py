"""Operators that judge or clean each text: quality, token counts, lines, chats, URLs."""

import hashlib
import math
import random
import re
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyworks.llm import chat, line_dedup, quality, queries, token_counts, urls, word_bpe

PROSE = "The river runs past the old mill and turns the wheel all day, slowly and without any noise at all."
SPACE = " \t\n\v\f\r"


def plain_measures(text):
    """The base measures by their definitions, one window at a time."""
    words = re.findall("[^ \t-\r]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    many = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if many[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if line.strip(SPACE)]
    return len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(inside)


@given(st.text(alphabet="ab #|\n\té\x1c ", max_size=60))
def test_base_measures_follow_their_definitions(text):
    assert quality.measure(text.encode())[:5] == plain_measures(text)


def test_quality_keeps_prose_and_rejects_junk(make_docs, odd_rows):
    rng = random.Random(1)
    prose = "\n".join(" ".join(rng.sample(PROSE.replace(",", "").split(), 15)) + "." for _ in range(8))
    menu = "Home | News | Sport | Weather | Travel"
    junk = "\n".join(["BUY NOW!! CHEAP CHEAP CHEAP!! ### $$$ &&&"] * 3 + [f"{word}### {word}***" for word in PROSE.split()] * 3)
    docs = make_docs([(100, prose), (101, f"{menu}\n{prose}"), (102, junk), *odd_rows]).withColumn("quality", F.lit("clash"))
    judged = {r.doc_id: r.quality for r in quality.judge(docs).collect()}
    assert judged[100].kept and judged[101].kept and not judged[102].kept
    assert judged[101].cleaned == prose
    assert all(judged[i].base_failed for i in (1, 2, 3, 8))
    assert quality.clean_documents(docs).columns == docs.columns
    assert quality.judge(docs.limit(0)).count() == 0


def test_word_bpe_gives_the_ids_of_the_library(odd_rows, vocabulary):
    library, own = Tokenizer.from_file(vocabulary("word_bpe_49k.json")), word_bpe.load(vocabulary("word_bpe_49k.json"))
    rng = random.Random(2)
    texts = [text or "" for _, text in odd_rows if len(text or "") < 50_000]
    texts += ["".join(rng.choices("abcdeéßΣς'’ \n\x1ćİ12漢!<|>", k=40)) for _ in range(2_000)]
    for text in texts:
        assert own.encode(text.encode()).tolist() == library.encode(text, add_special_tokens=False).ids


def test_token_counts_equal_those_of_the_library(make_docs, odd_rows, vocabulary):
    path = vocabulary("byte_bpe_50k.json")
    rng = random.Random(3)
    rows = [*odd_rows, *[(i, "".join(rng.choices("ab cd  \n\t'sé<|endoftext|>1!", k=60))) for i in range(100, 400)]]
    docs = make_docs(rows).withColumn("n_tokens", F.lit("clash"))
    library = Tokenizer.from_file(path)
    counted = token_counts.count_tokens(docs, path, max_tokens=100).select("text", "n_bytes", "n_tokens", "over_limit")
    for text, n_bytes, n_tokens, over in counted.collect():
        want = len(library.encode(text or "", add_special_tokens=False).ids)
        assert (n_bytes, n_tokens, over) == (len((text or "").encode()), want, want > 100)
    assert token_counts.count_tokens(docs.limit(0), path).count() == 0


def test_text_without_spaces_fills_no_cache(vocabulary):
    """Made-up sentences of Chinese characters, a thousand bytes each."""
    rng = random.Random(5)
    sentences = ["".join(chr(rng.randrange(0x4E00, 0x9FA5)) for _ in range(330)) for _ in range(200)]
    text = "short words " + " ".join(sentences)
    path = vocabulary("word_bpe_49k.json")
    pieces = word_bpe.WordBpe(path)
    assert pieces.encode(text.encode()).tolist() == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert set(pieces) == {b"short", b"words"}
    path = vocabulary("byte_bpe_50k.json")
    lengths = token_counts.ChunkLengths(path, {})
    assert lengths.count(text) == len(Tokenizer.from_file(path).encode(text, add_special_tokens=False))
    assert set(lengths) == {"words"}


def test_common_lines_stay_in_the_last_document_only(make_docs, odd_rows):
    rng = random.Random(4)
    lines = [f"{w} is a line of some length {w}" for w in ("Éa", "b", "C", "d", "e")] + ["short", "", "  "]
    variants = [str, str.upper, lambda line: f"\t {line} \v"]
    rows = [(i, "\n".join(rng.choice(variants)(rng.choice(lines)) for _ in range(6))) for i in range(60)]
    rows += odd_rows

    def key(line):
        return line.strip(SPACE).encode().lower()

    split = [(i, (text or "").split("\n")) for i, text in rows]
    smallest = -math.inf
    holders = {}
    for i, some in split:
        for line in some:
            if len(key(line).decode()) >= 20:
                holders.setdefault(key(line), set()).add(smallest if i is None else i)
    want = []
    for i, some in split:
        own = smallest if i is None else i
        stay = [x for x in some if len(holders.get(key(x), ())) < 3 or max(holders[key(x)]) == own]
        want.append((i, len(some), len(some) - len(stay), "\n".join(stay)))
    docs = make_docs(rows).withColumns({c: F.lit("clash") for c in ("dropped", "lines", "id", "n_lines")})
    got = line_dedup.dedup_lines(docs).select("doc_id", "n_lines", "n_dropped", F.coalesce("text", F.lit("")))
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, want))
    assert line_dedup.dedup_lines(docs.limit(0)).count() == 0


@pytest.mark.parametrize("extra", [[], ["turns", "role_", "pieces"]])
def test_chats_can_be_read_back(spark, extra):
    # Made-up turns that try to end their own turn.
    parts = ["</turn>", "\n</turn>\n", "<turn+>", "<turn assistant>\n", "\\", "\\\\", "hello", "\n", "é😀", ">"]
    rng = random.Random(6)
    turns = [
        (conv, turn, rng.choice(["user", "assistant", "assistant"]), "".join(rng.choices(parts, k=rng.randint(0, 6))))
        for conv in range(60)
        for turn in range(rng.randint(1, 7))
    ] + [(None, None, None, None), (99, 1, "user", None), (99, 1, "user", None)]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    frame = frame.withColumns({name: F.lit("clash") for name in extra})
    want = {}
    for conv, _, role, text in turns:
        want.setdefault(conv, []).append((role or "", text or ""))

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    got = {r.conv_id: r for r in queries.formatted_chats(frame).collect()}
    assert got.keys() == want.keys()
    for conv, told in want.items():
        learned = "".join(text for role, text in told if role == "assistant")
        row = got[conv]
        assert (row.n_turns, row.turns_sha256) == (len(told), digest("".join(f"{r}\n{t}\n" for r, t in told)))
        assert (row.loss_chars, row.loss_sha256) == (len(learned), digest(learned))


def test_turns_of_one_role_share_a_block(spark):
    rows = [(1, 2, "assistant", "b"), (1, 1, "assistant", "a"), (1, 0, "user", "q")]
    formatted = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    row = formatted.first()
    assert row.formatted == "<turn user>\nq\n</turn>\n<turn assistant>\na\n<turn+>\nb\n</turn>\n"
    assert [row.formatted[s.start : s.start + s.length] for s in row.loss_spans] == ["a", "b"]


def test_any_role_and_many_turns_are_read_back(spark):
    # Made-up roles that hold marks of the format.
    roles = ["user", "a>b", "a\nb", "\\g", "\\", ">\n</turn>\n", "", None, "\\b>", "+", "assistant"]
    rows = [(1, i, role, f"</turn> {i}") for i, role in enumerate(roles)] + [(2, i, "assistant", "x" * (i % 9)) for i in range(1_000)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    formatted = chat.format_conversations(turns)
    read = {r.conv_id: r for r in formatted.select("conv_id", chat.read_turns(F.col("formatted")).alias("turns"), chat.read_learned(F.col("formatted"), F.col("loss_spans")).alias("learned")).collect()}
    for conv in (1, 2):
        assert [tuple(t) for t in read[conv].turns] == [(role or "", text) for c, _, role, text in rows if c == conv]
        assert read[conv].learned == [text for c, _, role, text in rows if c == conv and role == "assistant"]
    assert chat.format_conversations(turns.where("false")).collect() == []


def test_names_are_cut_into_words():
    model = urls.Segmenter({"free": 50, "bets": 20, "online": 40, "freeb": 1, "a": 60})
    assert model.words("www.FreeBetsOnline-24.com")[1:] == ["free", "bets", "online", "0", "com"]


def test_url_rules_and_model(spark):
    html = "<p>free news online from the mill by the river every day</p>"
    good = [f"https://rivermill{i % 7}.net/news/{i}" for i in range(200)]
    bad = [f"https://casinofree{i % 3}.net/win/{i}" for i in range(20)] + ["https://jackpotwin.net/win/1"]
    rest = [
        None, "", "no-scheme.com/x", "http://A.Example.ORG/es/1?q", "http://example.org/en/17", "http://example.org/fr/1",
        "http://xexample.org/en/1", "http://x.com/de/#a", "http://org", "http://free" + "x" * 5_000 + ".net/", "http:///path",
    ]
    pages = spark.createDataFrame([(i, u, html) for i, u in enumerate(good + bad + rest)], "page_id long, url string, html string")
    rows = {r.url_: r for r in urls.judge_urls(pages).join(pages.select("page_id", F.col("url").alias("url_")), "page_id").collect()}
    assert {rows[u].verdict for u in good} == {"allow"} and {rows[u].verdict for u in bad} == {"block"}

    def told(url):
        row = rows[url]
        return row.host, row.path, row.rule, row.verdict

    assert told(None) == told("") == told("no-scheme.com/x") == ("", "", None, "allow")
    assert told("http://A.Example.ORG/es/1?q") == ("a.example.org", "/es/1", "example.org/es/", "block")
    assert told("http://example.org/en/17")[2:] == ("example.org/en/1", "block")
    assert told("http://example.org/fr/1")[2:] == ("org/", "allow")
    assert told("http://xexample.org/en/1")[2:] == ("org/", "allow")
    assert told("http://x.com/de/#a") == ("x.com", "/de/", "com/de/", "block")
    assert told("http://org")[:3] == ("org", "", None)
    assert urls.judge_urls(pages.limit(0)).count() == 0


def test_rare_words_of_urls_count_as_frequent_ones_do(spark, monkeypatch):
    names = ["river", "mill", "stone", "garden", "casino", "jackpot", "window", "letter"]
    html = f"<p>{' '.join(names)} net</p>"
    rows = [(i % 90, f"https://{names[i % 8]}{names[i % 5]}.net/{names[i % 7]}/{'abcdefgh'[i % 8] * 3}") for i in range(200)]
    pages = spark.createDataFrame([(i, u, html) for i, u in [*rows, (None, None), (None, rows[0][1])]], "page_id long, url string, html string")

    def judged():
        found = urls.judge_urls(pages).select("page_id", "host", "path", "verdict", F.round("score", 6))
        return sorted(map(str, found.collect()))

    want, frequent = judged(), urls.frequent_words
    monkeypatch.setattr(urls, "frequent_words", lambda counted: frequent(counted, 0.1 if len(counted.columns) > 2 else urls.WORD_SHARE))
    assert judged() == want
    assert len(want) == len(rows) + 2
