"""Property tests: generated inputs against plain-Python statements of the same rules,
and results that must not depend on how the data is partitioned."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyworks import catalog
from tallyworks.functions.tokens import split_tokens

# Characters that exercise separators, blanks, tabs, signs, digits and non-ASCII text.
ALPHABET = [" ", ";", "a", "B", "1", "0", "9", "-", "+", "\t", ".", "٣", "é", "\r", "\n", "\u2028"]


def jvm_split(text, sep):
    """java.lang.String.split for a literal one-character separator."""
    if text == "":
        return [""]
    parts = text.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def strict_int32(token):
    if not re.fullmatch(r"-?[0-9]+", token):
        return None
    value = int(token)
    return value if -(2**31) <= value <= 2**31 - 1 else None


@settings(max_examples=15, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=25), min_size=1, max_size=150))
def test_split_tokens_matches_jvm_split(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "i int, s string")
    rows = df.select("i", split_tokens(F.col("s"), " ").alias("sp"), split_tokens(F.col("s"), ";").alias("sc")).collect()
    for r in rows:
        assert r["sp"] == jvm_split(texts[r["i"]], " ")
        assert r["sc"] == jvm_split(texts[r["i"]], ";")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_results_do_not_depend_on_partitioning(spark, sf001):
    queries = [catalog.word_count, catalog.row_statistics, catalog.item_dictionary,
               catalog.user_activity_counts, catalog.keyed_split, catalog.customer_item_reach]
    results = {}
    for parts in ("3", "17"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        try:
            results[parts] = [_rows(q(spark, sf001)) for q in queries]
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
            spark.conf.unset("spark.sql.adaptive.enabled")
    assert results["3"] == results["17"]


def test_row_sums_add_up_to_the_total(spark, sf001):
    stats = catalog.row_statistics(spark, sf001)
    total = catalog.number_totals(spark, sf001).first()
    assert stats.agg(F.sum("row_sum")).first()[0] == total["total"]
    assert stats.agg(F.sum("row_sum_multiples")).first()[0] == total["total_multiples"]
    valid = catalog.int_rows(spark, sf001).count()
    assert valid + catalog.invalid_number_lines(spark, sf001).count() == catalog.text_table(spark, sf001, "number_lines").count()


def test_keyed_split_is_disjoint_exhaustive_and_near_sixty_percent(spark, sf001):
    split = catalog.keyed_split(spark, sf001)
    n = catalog.patients(spark, sf001).count()
    assert split.select("patient_id").distinct().count() == split.count() == n
    share = split.where("is_train").count() / n
    assert 0.55 < share < 0.65
