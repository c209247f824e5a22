"""Frequent itemsets and rules: golden transactions, brute force, laws and formatting."""

import itertools
import math
import os

from pyspark.sql import functions as F

from tallyworks import catalog
from tallyworks.operators import mining

# Made-up transactions, few enough to count by hand.
FIVE = ["a b c", "a b", "b c d", "a c", "e b b"]


def _lines(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "line_no long, line string")


def brute_force(baskets, min_support):
    n = len(baskets)
    need = math.ceil(min_support * n)
    sets = [frozenset(b) for b in baskets]
    found = {}
    level = {frozenset([i]) for b in sets for i in b}
    while level:
        counted = {c: sum(1 for b in sets if c <= b) for c in level}
        keep = {c: k for c, k in counted.items() if k >= need}
        found.update(keep)
        nxt = set()
        for a, b in itertools.combinations(keep, 2):
            u = a | b
            if len(u) == len(a) + 1:
                nxt.add(u)
        level = nxt
    return {tuple(sorted(k)): v for k, v in found.items()}


def test_five_transactions_golden(spark):
    mined = mining.mine(mining.text_transactions(_lines(spark, FIVE)), 0.4, 0.6)
    got = {tuple(r["items"]): r["freq"] for r in mined.itemsets.collect()}
    assert got == {("a",): 3, ("b",): 4, ("c",): 3, ("a", "b"): 2, ("a", "c"): 2, ("b", "c"): 2}
    rules = {(tuple(r["antecedent"]), r["consequent"]): r["confidence"] for r in mined.rules.collect()}
    assert rules == {(("a",), "b"): 2 / 3, (("a",), "c"): 2 / 3, (("c",), "a"): 2 / 3, (("c",), "b"): 2 / 3}


def test_empty_lines_count_in_n(spark):
    # Four empty transactions make N = 10, so support 0.2 needs 2 of 10 baskets.
    tx = mining.text_transactions(_lines(spark, ["a b", "a", "", " ", "", "  ", "b c", "c", "c", "x"]))
    got = {tuple(r["items"]): r["freq"] for r in mining.frequent_itemsets(tx, 0.2).collect()}
    assert got == {("a",): 2, ("b",): 2, ("c",): 3}


def test_retail_itemsets_equal_brute_force(spark, sf0001):
    baskets = [r["items"] for r in catalog.invoice_baskets(spark, sf0001).collect()]
    want = brute_force(baskets, 0.02)
    got = {tuple(r["items"]): r["freq"] for r in catalog.retail_frequent_itemsets(spark, sf0001).collect()}
    assert got == want and len(got) > 0


def test_rules_follow_definition(spark, sf0001):
    baskets = [r["items"] for r in catalog.invoice_baskets(spark, sf0001).collect()]
    n = len(baskets)
    sets = brute_force(baskets, 0.02)
    want = {}
    for items, freq in sets.items():
        if len(items) < 2:
            continue
        for y in items:
            ante = tuple(i for i in items if i != y)
            conf = freq / sets[ante]
            if conf >= 0.01:
                want[(ante, y)] = (conf, freq / n, conf / (sets[(y,)] / n))
    got = {
        (tuple(r["antecedent"]), r["consequent"]): (r["confidence"], r["support"], r["lift"])
        for r in catalog.retail_association_rules(spark, sf0001).collect()
    }
    assert set(got) == set(want) and len(got) > 0
    for k, v in want.items():
        assert all(math.isclose(a, b, rel_tol=1e-12) for a, b in zip(got[k], v))


def test_maximal_itemsets_law(spark, sf0001):
    all_sets = {frozenset(r["items"]) for r in catalog.retail_frequent_itemsets(spark, sf0001).collect()}
    maximal = {frozenset(r["items"]) for r in catalog.maximal_frequent_itemsets(spark, sf0001).collect()}
    want = {s for s in all_sets if not any(s < t for t in all_sets)}
    assert maximal == want
    assert all(any(s <= m for m in maximal) for s in all_sets)


def test_ranked_rules_dense_and_ordered(spark, sf0001):
    spark.conf.set("spark.sql.shuffle.partitions", "5")
    try:
        ranked = catalog.ranked_rules(spark, sf0001).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    ranked.sort(key=lambda r: r["rank"])
    assert [r["rank"] for r in ranked] == list(range(1, len(ranked) + 1))
    keys = [(-r["confidence"], r["antecedent"], r["consequent"]) for r in ranked]
    assert keys == sorted(keys)


def test_named_rules_one_row_per_rule(spark, sf0001):
    rules = catalog.retail_association_rules(spark, sf0001)
    named = catalog.named_rules(spark, sf0001)
    assert named.count() == rules.count()
    dictionary = {r["stock_code"]: r["description"] for r in catalog.item_dictionary(spark, sf0001).collect()}
    for r in named.collect():
        assert r["antecedent_names"] == [dictionary.get(c, c) for c in r["antecedent"]]
        assert r["consequent_name"] == dictionary.get(r["consequent"], r["consequent"])


def test_named_rules_missing_code_named_by_itself(spark):
    # A made-up rule and dictionary; code "b" has no description.
    rules = spark.createDataFrame(
        [(["a", "b"], "c", 0.5)], "antecedent array<string>, consequent string, confidence double"
    )
    dictionary = spark.createDataFrame([("a", "Alpha"), ("c", "Gamma, Ltd")], "stock_code string, description string")
    row = mining.named_rules(rules, dictionary).first()
    assert row["antecedent_names"] == ["Alpha", "b"] and row["consequent_name"] == "Gamma, Ltd"
    line = mining.formatted_rules(mining.named_rules(rules, dictionary)).first()["line"]
    assert line == "[Alpha,b] => [Gamma, Ltd], 0.5"


def test_formatted_itemsets(spark):
    df = spark.createDataFrame([(["123AB", "POST"], 2, 41)], "items array<string>, size int, freq long")
    assert mining.formatted_itemsets(df).first()["line"] == "[123AB,POST], 41"


def test_hashtag_itemsets_count_every_distinct_activity(spark, sf0001):
    from tallyworks.operators.activities import HASHTAGS_PATH

    acts = catalog.activities(spark, sf0001).dropDuplicates(["id"])
    baskets = [
        sorted({h["text"] for h in (r["h"] or []) if h["text"] is not None})
        for r in acts.select(F.col(HASHTAGS_PATH).alias("h")).collect()
    ]
    want = brute_force(baskets, 0.01)
    got = {tuple(r["items"]): r["freq"] for r in catalog.hashtag_itemsets(spark, sf0001).collect()}
    assert got == want and len(got) > 0


def test_text_rules(spark, sf0001):
    lines = [r["line"] for r in catalog.text_table(spark, sf0001, "basket_text").collect()]
    baskets = [sorted({t for t in l.split(" ") if t}) for l in lines]
    sets = brute_force(baskets, 0.2)
    n = len(baskets)
    got = {(tuple(r["antecedent"]), r["consequent"]): r["lift"] for r in catalog.text_association_rules(spark, sf0001).collect()}
    for (ante, y), lift in got.items():
        conf = sets[tuple(sorted(ante + (y,)))] / sets[ante]
        assert math.isclose(lift, conf * n / sets[(y,)], rel_tol=1e-12)
    assert len(got) == sum(len(k) for k in sets if len(k) >= 2)


def test_hashtag_rules_against_brute_force(spark, sf0001):
    tx = [r["items"] for r in catalog.hashtag_transactions(spark, sf0001).collect()]
    sets = brute_force(tx, 0.01)
    n = len(tx)
    want = {}
    for items, freq in sets.items():
        for y in items if len(items) > 1 else []:
            ante = tuple(i for i in items if i != y)
            conf = freq / sets[ante]
            if conf >= 0.01:
                want[(ante, y)] = (conf, conf * n / sets[(y,)])
    got = {(tuple(r["antecedent"]), r["consequent"]): (r["confidence"], r["lift"])
           for r in catalog.hashtag_association_rules(spark, sf0001).collect()}
    assert set(got) == set(want)
    for k, (c, l) in want.items():
        assert math.isclose(got[k][0], c, rel_tol=1e-12) and math.isclose(got[k][1], l, rel_tol=1e-12)


def test_sales_only_itemsets_equal_brute_force(spark, sf0001):
    retail = catalog.retail_lines(spark, sf0001)
    sales = retail.where("invoice_no IS NOT NULL AND stock_code IS NOT NULL AND NOT startswith(invoice_no, 'C')")
    baskets = {}
    for r in sales.select("invoice_no", "stock_code").collect():
        baskets.setdefault(r[0], set()).add(r[1])
    want = brute_force([sorted(b) for b in baskets.values()], 0.02)
    got = {tuple(r["items"]): r["freq"] for r in catalog.sales_only_frequent_itemsets(spark, sf0001).collect()}
    assert got == want and len(got) > 0


def test_text_itemsets_job_equals_brute_force(spark, sf001, scratch):
    from tallyworks.plans import jobs

    lines = catalog.text_table(spark, sf001, "basket_text")
    baskets = [sorted({t for t in r["line"].split(" ") if t}) for r in lines.collect()]
    want = brute_force(baskets, 0.2)
    got = {tuple(r["items"]): (r["size"], r["freq"]) for r in jobs.text_itemsets_job(lines, scratch).collect()}
    assert got == {k: (len(k), v) for k, v in want.items()} and len(got) > 0
    text = spark.read.text(os.path.join(scratch, "itemsets_text")).collect()
    assert sorted(r["value"] for r in text) == sorted(f"[{','.join(k)}], {v}" for k, v in want.items())


def test_formatted_rules_lines(spark, sf0001):
    named = {(tuple(r["antecedent"]), r["consequent"]): r for r in catalog.named_rules(spark, sf0001).collect()}
    lines = catalog.formatted_rules(spark, sf0001).collect()
    assert len(lines) == len(named) > 0
    for r in lines:
        n = named[(tuple(r["antecedent"]), r["consequent"])]
        want = f"[{','.join(n['antecedent_names'])}] => [{n['consequent_name']}], {n['confidence']!r}"
        assert r["line"] == want
