"""Tokenising text lines and counting words.

Tokens follow the JVM ``String.split(" ")`` rule (see :mod:`tallyworks.functions.tokens`):
only the space separates, punctuation and tabs stay inside tokens, case is kept and
leading or doubled spaces produce empty tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.formatting import format_pair
from tallyworks.functions.tokens import split_tokens


def tokenize_lines(lines: DataFrame, line: str = "line", key: str = "line_no", sep: str = " ") -> DataFrame:
    """``(line_no, token_pos, token)``: one row per token, 0-based position in its line."""
    return lines.select(
        F.col(key).alias("line_no"),
        F.posexplode(split_tokens(F.col(line), sep)).alias("token_pos", "token"),
    )


def word_count(tokens: DataFrame, token: str = "token") -> DataFrame:
    """``(word, occurrences)``: a partial-then-final hash aggregation over the tokens."""
    return tokens.groupBy(F.col(token).alias("word")).agg(F.count("*").alias("occurrences"))


def line_word_count(lines: DataFrame, line: str = "line", sep: str = " ") -> DataFrame:
    """Word counts straight from text lines (tokens never materialise positions)."""
    tokens = lines.select(F.explode(split_tokens(F.col(line), sep)).alias("token"))
    return word_count(tokens)


def formatted_word_counts(counts: DataFrame) -> DataFrame:
    """``(word, line)`` where ``line`` is ``(word,n)`` with the word unescaped."""
    return counts.select("word", format_pair(F.col("word"), F.col("occurrences")).alias("line"))


def _duck_tokens(expr: str) -> str:
    # DuckDB: empty -> [''], only spaces -> [], else split of the right-trimmed text.
    return (
        f"CASE WHEN {expr} = '' THEN [''] WHEN rtrim({expr}, ' ') = '' THEN []::VARCHAR[] "
        f"ELSE string_split(rtrim({expr}, ' '), ' ') END"
    )


# Equivalent SQL (DuckDB dialect), used by the tests, over a view named ``product_text``.
TOKENIZE_LINES_SQL = f"""
SELECT line_no, CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS token_pos, unnest(toks) AS token
FROM (SELECT line_no, {_duck_tokens('line')} AS toks FROM product_text)
"""

WORD_COUNT_SQL = f"""
SELECT w AS word, count(*) AS occurrences
FROM (SELECT unnest({_duck_tokens('line')}) AS w FROM product_text)
GROUP BY 1
"""

FORMATTED_WORD_COUNTS_SQL = f"""
SELECT word, '(' || word || ',' || occurrences || ')' AS line FROM ({WORD_COUNT_SQL})
"""

ACTIVITY_BODY_WORD_COUNT_SQL = f"""
SELECT w AS word, count(*) AS occurrences
FROM (SELECT unnest({_duck_tokens('body')}) AS w
      FROM (SELECT id, any_value(body) AS body FROM activities GROUP BY id)
      WHERE body IS NOT NULL)
GROUP BY 1
"""

DESCRIPTION_WORD_COUNT_SQL = f"""
SELECT w AS word, count(*) AS occurrences
FROM (SELECT unnest({_duck_tokens('description')}) AS w
      FROM (SELECT DISTINCT stock_code, description FROM retail_lines
            WHERE stock_code IS NOT NULL AND description IS NOT NULL))
GROUP BY 1
"""
