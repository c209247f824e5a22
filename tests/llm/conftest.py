import os
import random

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from texts or ``(doc_id, text)`` pairs."""

    def make(rows):
        pairs = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
        full = [(i, text, "en", None, None if text is None else len(text)) for i, text in pairs]
        return spark.createDataFrame(full, DOCS).repartition(3)

    return make


@pytest.fixture(scope="session")
def odd_rows():
    """Made-up rows: missing values, empty and very long texts, repeated rows and ids, odd characters."""
    rng = random.Random(5)
    long = " ".join("".join(rng.choices("abcdefgh", k=rng.randint(1, 9))) for _ in range(30_000))
    return [
        (1, None), (2, ""), (3, " \n\n\t"), (None, "a text without an id, twice"), (None, "a text without an id, twice"),
        (4, long), (4, long), (5, long[:9_000]), (5, "another text of document five"), (-6, "x" * 70_000),
        (7, "Ünïcödé ΣΑΣ straße İ ́e \x1c\x85　漢字 😀 ''s don't <|endoftext|> \0 end"), (8, "De " * 3_000), ((1 << 62) + 1, "a text with a very large id"),
    ]


@pytest.fixture(scope="session")
def vocabulary():
    return lambda name: os.path.join(os.environ["TOKENIZER_DIR"], name)
