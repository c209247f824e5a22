"""Rendering results as the text lines the batch jobs write."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_pair(key: Column, value: Column) -> Column:
    """``(word,3)``: the word-count line format; the key is inserted unescaped."""
    return F.concat(F.lit("("), key, F.lit(","), value.cast("string"), F.lit(")"))


def bracket_list(items: Column) -> Column:
    """``[a,b]``: array elements joined by commas inside brackets, no spaces added."""
    return F.concat(F.lit("["), F.array_join(items, ","), F.lit("]"))


def double_text(value: Column) -> Column:
    """Shortest decimal text that reads back as the same double, e.g. ``0.5`` or ``1.0``."""
    return value.cast("double").cast("string")


def format_itemset(items: Column, freq: Column) -> Column:
    """``[a,b], 3``: an itemset line as the mining job prints it."""
    return F.concat(bracket_list(items), F.lit(", "), freq.cast("string"))


def format_rule(antecedent_names: Column, consequent_name: Column, confidence: Column) -> Column:
    """``[a,b] => [c], 0.5``: a named rule line as the mining job prints it."""
    return F.concat(
        bracket_list(antecedent_names),
        F.lit(" => ["),
        consequent_name,
        F.lit("], "),
        double_text(confidence),
    )
