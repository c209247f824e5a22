"""Estimates stay within their stated error of the exact answers."""

import math

from pyspark.sql import functions as F

from tallyworks import catalog
from tallyworks.operators.activities import hashtag_texts


def test_distinct_customers(spark, sf001):
    retail = catalog.retail_lines(spark, sf001).where(F.col("customer_id").isNotNull())
    exact = {r[0]: r[1] for r in retail.groupBy("country").agg(F.countDistinct("customer_id")).collect()}
    est = {r["country"]: r["customers"] for r in catalog.approx_distinct_customers(spark, sf001).collect()}
    assert set(est) == set(exact)
    for k, v in exact.items():
        assert est[k] == v if v < 100 else abs(est[k] - v) <= 0.05 * v


def test_distinct_words(spark, sf001):
    tokens = catalog.tokenize_lines(spark, sf001)
    exact = tokens.select("token").distinct().count()
    row = catalog.approx_distinct_words(spark, sf001).first()
    assert abs(row["distinct_words"] - exact) <= 0.05 * exact
    assert row["tokens"] == tokens.count()


def test_distinct_mentioned_per_day(spark, sf001):
    est = {r["day"]: r["names"] for r in catalog.approx_distinct_mentioned(spark, sf001).collect()}
    acts = catalog.activities(spark, sf001)
    names = acts.select(F.to_date("postedTime").alias("day"), F.explode("object.twitter_entities.user_mentions.name").alias("n"))
    exact = {r[0]: r[1] for r in names.where("n IS NOT NULL").groupBy("day").agg(F.countDistinct("n")).collect()}
    assert set(est) == set(exact)
    for d, v in exact.items():
        assert est[d] == v if v < 100 else abs(est[d] - v) <= 0.05 * v


def _rank_ok(values, p, v):
    values = sorted(values)
    lo = sum(1 for x in values if x < v) / len(values)
    hi = sum(1 for x in values if x <= v) / len(values)
    return v in values and lo - 0.01 <= p <= hi + 0.01


def test_number_quantiles(spark, sf001):
    vals = [x for r in catalog.int_rows(spark, sf001).collect() for x in r["values"]]
    for r in catalog.approx_number_quantiles(spark, sf001).collect():
        assert _rank_ok(vals, r["p"], r["value"])


def test_unit_price_quantiles(spark, sf001):
    retail = catalog.retail_lines(spark, sf001).where("stock_code IS NOT NULL AND unit_price IS NOT NULL")
    prices = {}
    for r in retail.select("stock_code", "unit_price").collect():
        prices.setdefault(r[0], []).append(r[1])
    got = catalog.approx_unit_price_quantiles(spark, sf001).collect()
    assert len(got) == len(prices)
    for r in got:
        vals = prices[r["stock_code"]]
        assert r["lines"] == len(vals)
        for p, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _rank_ok(vals, p, r[col])


def test_heavy_hashtags(spark, sf001):
    counts = {r[0]: r[1] for r in hashtag_texts(catalog.activities(spark, sf001)).groupBy("tag").count().collect()}
    uses = sum(counts.values())
    got = {r["tag"]: r["occurrences"] for r in catalog.approx_heavy_hashtags(spark, sf001).collect()}
    assert {t for t, c in counts.items() if c >= 0.005 * uses} <= set(got)
    assert all(counts[t] >= 0.004 * uses and abs(c - counts[t]) <= 0.0005 * uses for t, c in got.items())


def test_frequent_itemsets_bounds(spark, sf0001):
    exact = {tuple(r["items"]): r["freq"] for r in catalog.retail_frequent_itemsets(spark, sf0001).collect()}
    n = catalog.invoice_baskets(spark, sf0001).count()
    got = {tuple(r["items"]): r["support"] for r in catalog.approx_frequent_itemsets(spark, sf0001).collect()}
    for items, f in exact.items():
        if f / n >= 0.025:
            assert items in got
    for items, s in got.items():
        assert items in exact and abs(s - exact[items] / n) <= 0.005
    assert math.isclose(sum(got.values()), sum(exact[k] / n for k in got))
