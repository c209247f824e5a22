"""Searches for sets, sequences and near-equal things, against brute force over small random rows."""

import math
import random
from decimal import Decimal
from fractions import Fraction
from itertools import chain, combinations

import pytest
from pyspark.sql import functions as F

from tallyworks.functions import decimals
from tallyworks.operators import closed_itemsets, customers, similarity


def test_closed_itemsets_of_each_group(spark):
    rng = random.Random(1)
    baskets = {(group, n): set(rng.choices("abcdefg", [5, 4, 3, 2, 2, 1, 1], k=rng.randint(1, 6))) for group, size in (("x", 60), ("y", 9), ("z", 1)) for n in range(size)}
    rows = [(group, n, item) for (group, n), items in baskets.items() for item in items]
    rows += rows[:20] + [(None, 1, "a"), ("x", None, "a"), ("x", 1, None)]
    frame = spark.createDataFrame(rows, "group string, basket long, item string").repartition(3)
    got = closed_itemsets.closed_itemsets(frame, "group", "basket", "item", 0.1).collect()

    want = set()
    for group in "xyz":
        some = [items for (g, _), items in baskets.items() if g == group]
        subsets = set(chain.from_iterable(combinations(sorted(items), n) for items in some for n in range(1, len(items) + 1)))
        support = {subset: sum(items.issuperset(subset) for items in some) for subset in subsets}
        frequent = {subset: n for subset, n in support.items() if n >= math.ceil(0.1 * len(some))}
        want |= {
            (group, subset, len(subset), n)
            for subset, n in frequent.items()
            if not any(n == more and set(subset) < set(larger) for larger, more in frequent.items())
        }
    assert len(got) == len(want) and {(row.group, tuple(row.items), row["size"], row.freq) for row in got} == want


@pytest.mark.parametrize("limit", ["10m", "-1"])
def test_closed_itemsets_drop_rare_items_before_the_shuffle_if_common_ones_are_few(spark, limit):
    lines = [("x", n // 3, f"item {n % 7}") for n in range(300)] * 2 + [("x", n, f"rare {n}") for n in range(100)]
    frame = spark.createDataFrame(spark.sparkContext.parallelize(lines, 3), "group string, basket long, item string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    try:
        found = closed_itemsets.closed_itemsets(frame, "group", "basket", "item", 0.1)
        plan = found._jdf.queryExecution().executedPlan().toString()
        single = {row["items"][0]: row.freq for row in found.collect() if row["size"] == 1}
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert ("SortMergeJoin" in plan) == (limit == "-1")
    assert single == {f"item {i}": len({n // 3 for n in range(300) if n % 7 == i}) for i in range(7)}


def test_closed_itemsets_of_nothing_and_of_incomplete_rows(spark):
    rows = [(None, 1, "a"), ("x", None, "a"), ("y", 1, None), ("z", 1, ""), ("z", 1, ""), ("", 2, "a")]
    frame = spark.createDataFrame(rows, "group string, basket long, item string")
    found = closed_itemsets.closed_itemsets(frame, "group", "basket", "item", 0.5)
    assert sorted(map(tuple, found.collect())) == [("", ["a"], 1, 1), ("z", [""], 1, 1)]
    assert closed_itemsets.closed_itemsets(frame.limit(0), "group", "basket", "item", 0.5).collect() == []


def test_purchase_sequences_equal_a_direct_count(spark):
    rng = random.Random(2)
    rows = [(c, f"2024-01-{rng.randint(1, 6):02d}", rng.choice("aaabbcde")) for c in range(12) for _ in range(rng.randint(1, 12))]
    frame = spark.createDataFrame(rows + rows[:15], "customer_id int, day string, stock_code string")
    sales = frame.select("customer_id", "stock_code", F.to_timestamp("day").alias("invoice_ts"))
    got = {tuple(row["items"]): (row.steps, row.customers) for row in customers.purchase_sequences(sales, 0.25).collect()}

    followed = {}
    for customer in range(12):
        days = sorted({day for c, day, _ in rows if c == customer})
        known = {()}
        for day in days:
            codes = {code for c, d, code in rows if c == customer and d == day}
            known |= {(*sequence, code) for sequence in known for code in codes}
        for sequence in known:
            followed[sequence] = followed.get(sequence, 0) + 1
    assert got == {s: (len(s), n) for s, n in followed.items() if len(s) > 1 and n >= 3}
    assert customers.purchase_sequences(sales.limit(0)).count() == 0


def test_similar_sets_equal_a_full_comparison(spark):
    rng = random.Random(3)
    weights = [1 / (i + 1) for i in range(60)]
    sets = {owner: set(rng.choices(range(60), weights, k=rng.randint(2, 40))) for owner in range(70)}
    frame = spark.createDataFrame([(owner, item) for owner, items in sets.items() for item in items], "owner long, item long")
    for share in (Fraction(3, 10), Fraction(1, 2), Fraction(9, 10)):
        got = {tuple(row) for row in similarity.similar_sets(frame, "owner", "item", share, 5).collect()}
        pairs = [(a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b])) for a, b in combinations(sets, 2) if min(len(sets[a]), len(sets[b])) >= 5]
        assert got == {pair for pair in pairs if pair[2] >= share * pair[3]}


def test_similar_sets_meet_in_parts_and_never_as_joined_pairs(spark, monkeypatch):
    monkeypatch.setattr(similarity, "SETS_IN_PART", 4)
    sets = {f"owner {n}": {f"item {i}" for i in range(n % 3, n % 3 + 5 + n % 4)} for n in range(50)}
    frame = spark.createDataFrame([(owner, item) for owner, items in sets.items() for item in items], "owner string, item string")
    found = similarity.similar_sets(frame, "owner", "item")
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()
    pairs = [(*sorted((a, b)), len(sets[a] & sets[b]), len(sets[a] | sets[b])) for a, b in combinations(sets, 2)]
    assert sorted(tuple(row) for row in found.collect()) == sorted(pair for pair in pairs if 10 * pair[2] >= 3 * pair[3])
    assert similarity.similar_sets(frame.limit(0), "owner", "item").count() == 0


def edits_between(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_near_texts_equal_a_full_comparison(spark):
    rng = random.Random(4)
    texts = {"".join(rng.choices("abé😀 ", k=rng.randint(0, 9))) for _ in range(150)}
    frame = spark.createDataFrame([(text,) for text in texts], "text string")
    got = {(frozenset((row.a, row.b)), row.edits) for row in similarity.near_texts(frame).collect()}
    distances = {(frozenset((a, b)), edits_between(a, b)) for a, b in combinations(texts, 2)}
    assert got == {pair for pair in distances if pair[1] <= 2}


def test_amounts_are_summed_exactly(spark):
    prices = [0.1, 2.675, 1e-9, 1.1e15, 0.0, 1e22, 5e-324]
    split = spark.createDataFrame([(price,) for price in prices], "p double").select("p", decimals.shortest_decimal("p").alias("s"))
    assert {row.p: Decimal(row.s.digits).scaleb(row.s.exponent) for row in split.collect()} == {p: Decimal(repr(p)) for p in prices}
    assert decimals.rounded_sum([{"exponent": -3, "total": Decimal(2675)}]) == Decimal("2.68")
    assert decimals.rounded_sum([{"exponent": -3, "total": Decimal(-15)}, {"exponent": 20, "total": Decimal(1)}]) == Decimal(10) ** 20 - Decimal("0.01")
    assert decimals.rounded_sum([{"exponent": 36, "total": Decimal(1)}]) is None


def test_spend_is_exact_for_tiny_and_huge_prices(spark):
    rows = [
        (1, "a", False, 3, 1e-13), (1, "a", False, 1, 0.005), (1, "C1", True, -1, 1e13),
        (2, "b", False, 2, 1e15), (2, "b", False, 1, 0.1), (2, "b", False, 1, 0.2),
        (3, "c", False, 1, 1e300), (4, "C2", True, -1, 5.0), (5, "d", False, 1, float("nan")), (None, "e", False, 1, 1.0),
    ]
    sales = spark.createDataFrame(rows, "customer_id int, invoice_no string, is_cancellation boolean, quantity int, unit_price double")
    found = customers.customer_segments(sales.withColumn("invoice_ts", F.timestamp_seconds(F.lit(1_700_000_000)))).collect()
    assert {r.customer_id: (r.spend, r.r_score, r.m_score) for r in found} == {
        1: (Decimal("-9999999999999.99"), 1, 2), 2: (Decimal("2000000000000000.30"), 1, 4), 3: (None, 1, 1),
    }
