"""What known customers bought, bought next, returned, and came back for.

``sales`` inputs are the valid rows of the retail ingest (see
:func:`tallyworks.plans.jobs.retail_ingest_job`); codes are compared exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.functions.decimals import exact_amounts
from tallyworks.functions.timeparse import utc_day
from tallyworks.operators.ranking import ranked_all
from tallyworks.plans.storage import Workspace

RECOMMENDED_ITEMS = 5
NEXT_PURCHASE_SUPPORT = 0.02
SEQUENCE_SUPPORT = 0.1


def sales_of_known_customers(ingested: DataFrame) -> DataFrame:
    """Ingested rows with a customer that aren't cancellations."""
    return ingested.where(F.col("customer_id").isNotNull() & ~F.col("is_cancellation"))


def item_recommendations(retail: DataFrame, rules: DataFrame, k: int = RECOMMENDED_ITEMS) -> DataFrame:
    """``(customer_id, rank, stock_code, confidence)``: the items that rules suggest most strongly.

    A rule applies to customers who have every item of its antecedent but not its
    consequent.  Customers meet the distinct antecedents item by item and are counted, so no
    customer is compared with every rule.
    """
    owned = retail.where("customer_id IS NOT NULL AND stock_code IS NOT NULL").select("customer_id", "stock_code").distinct()
    wanted = rules.select("antecedent").distinct().select("antecedent", F.explode("antecedent").alias("stock_code"))
    complete = (
        owned.join(wanted, "stock_code")
        .groupBy("customer_id", "antecedent")
        .agg(F.count("*").alias("items"))
        .where(F.col("items") == F.size("antecedent"))
    )
    suggested = (
        complete.join(rules.select("antecedent", F.col("consequent").alias("stock_code"), "confidence"), "antecedent")
        .groupBy("customer_id", "stock_code")
        .agg(F.max("confidence").alias("confidence"))
        .join(owned, ["customer_id", "stock_code"], "left_anti")
    )
    rank = F.row_number().over(Window.partitionBy("customer_id").orderBy(F.desc("confidence"), "stock_code"))
    ranked = suggested.withColumn("rank", rank).where(F.col("rank") <= k)
    return ranked.select("customer_id", "rank", "stock_code", "confidence")


def next_purchases(sales: DataFrame, min_support: float = NEXT_PURCHASE_SUPPORT) -> DataFrame:
    """``(first_code, next_code, customers, share)``: what is bought after what, by enough customers.

    A customer bought ``b`` after ``a`` exactly if their last ``b`` is later than their first
    ``a``, so two times for each customer and code are enough.  A pair can't have more
    customers than either code, so rarer codes are left out before codes are paired.
    """
    bought = sales.groupBy("customer_id", "stock_code").agg(
        F.min("invoice_ts").alias("first"), F.max("invoice_ts").alias("last")
    )
    needed = F.ceil(F.lit(min_support) * bought.select(F.count_distinct("customer_id")).scalar())
    buyers = bought.groupBy("stock_code").agg(F.count("*").alias("buyers")).where(F.col("buyers") >= needed)
    common = bought.join(buyers, "stock_code")
    earlier = common.select("customer_id", F.col("stock_code").alias("first_code"), "first", "buyers")
    later = common.select("customer_id", F.col("stock_code").alias("next_code"), "last")
    pairs = earlier.join(later, "customer_id").where(F.col("last") > F.col("first")).groupBy("first_code", "next_code")
    return (
        pairs.agg(F.count("*").alias("customers"), F.first("buyers").alias("buyers"))
        .where(F.col("customers") >= needed)
        .select("first_code", "next_code", "customers", (F.col("customers") / F.col("buyers")).alias("share"))
    )


def purchase_sequences(sales: DataFrame, min_support: float = SEQUENCE_SUPPORT) -> DataFrame:
    """``(items, steps, customers)``: codes that enough customers bought one after another.

    Sequences grow by one code at a time.  For each customer who follows a sequence, the earliest time
    at which they can have completed it decides what may come next, so one row for each customer
    and sequence is enough, whatever they bought in between.  A sequence is only tried if it
    is frequent without its first code as well.  Customers are counted before anything is gathered.
    """
    tables = Workspace(sales.sparkSession, "purchase-sequences")
    bought = sales.select("customer_id", "stock_code", "invoice_ts").distinct()
    needed = max(1, bought.select(F.ceil(F.lit(min_support) * F.count_distinct("customer_id"))).first()[0])
    buyers = bought.groupBy("stock_code").agg(F.count_distinct("customer_id").alias("customers")).where(F.col("customers") >= needed)
    bought = tables.keep(bought.join(buyers.select("stock_code"), "stock_code", "left_semi"), "bought")

    begun = bought.groupBy("customer_id", "stock_code").agg(F.min("invoice_ts").alias("done"))
    begun = begun.select("customer_id", F.array("stock_code").alias("items"), "done")
    tails = buyers.select(F.array().cast("array<string>").alias("tail"), F.col("stock_code").alias("next"))
    found, steps = None, 1
    while True:
        tried = begun.withColumn("tail", F.slice("items", 2, F.greatest(F.size("items") - 1, F.lit(0)))).join(tails, "tail")
        later = (
            tried.join(bought.withColumnRenamed("stock_code", "next"), ["customer_id", "next"])
            .where(F.col("invoice_ts") > F.col("done"))
            .groupBy("customer_id", F.concat("items", F.array("next")).alias("items"))
            .agg(F.min("invoice_ts").alias("done"))
        )
        steps += 1
        later = tables.keep(later, f"followed-{steps}")
        frequent = later.groupBy("items").agg(F.count("*").alias("customers")).where(F.col("customers") >= needed)
        frequent = tables.keep(frequent.select("items", F.lit(steps).alias("steps"), "customers"), f"frequent-{steps}")
        found = frequent if found is None else found.unionByName(frequent)
        if frequent.isEmpty():
            return found
        begun = later.join(frequent.select("items"), "items", "left_semi")
        tails = frequent.select(F.slice("items", 1, steps - 1).alias("tail"), F.element_at("items", -1).alias("next"))


def matched_returns(ingested: DataFrame) -> DataFrame:
    """Each returned item of an invoice with the customer's latest earlier sale of it.

    ``(invoice_no, customer_id, stock_code, returned_at, units, sale_invoice, sold_at)``.
    Sales and returns of one customer and code are put in order of time, where each return
    takes the last sale before it.  Returns without a customer have no sale.
    """
    returns = (
        ingested.where("is_cancellation")
        .groupBy("invoice_no", "customer_id", "stock_code")
        .agg(F.min("invoice_ts").alias("returned_at"), (-F.sum(F.col("quantity").cast("long"))).alias("units"))
    )
    sold = (
        sales_of_known_customers(ingested)
        .select("customer_id", "stock_code", F.struct("invoice_ts", "invoice_no").alias("sale"))
        .distinct()
    )
    item = ["customer_id", "stock_code"]
    events = sold.select(*item, "sale", F.col("sale.invoice_ts").alias("at"), F.lit(0).alias("kind")).unionByName(
        returns.where("customer_id IS NOT NULL").withColumns({"at": F.col("returned_at"), "kind": F.lit(1)}),
        allowMissingColumns=True,
    )
    before = Window.partitionBy(item).orderBy("at", "kind", "sale.invoice_no").rowsBetween(Window.unboundedPreceding, 0)
    matched = events.withColumn("sale", F.last("sale", ignorenulls=True).over(before)).where("kind = 1")
    columns = ["invoice_no", *item, "returned_at", "units"]
    return matched.select(
        *columns, F.col("sale.invoice_no").alias("sale_invoice"), F.col("sale.invoice_ts").alias("sold_at")
    ).unionByName(returns.where("customer_id IS NULL").select(columns), allowMissingColumns=True)


def _fifths(customers: DataFrame, value: str, better: Column, score: str) -> DataFrame:
    """``value`` with its score from 1 to 5: 1 + floor(5 x worse / all), where ``better`` ascends."""
    ranked = ranked_all(customers.select(value), [better])
    worse = ranked.groupBy(value).agg((F.min("rank") - 1).alias("worse"))
    everyone = customers.select(F.count("*")).scalar()
    return worse.select(F.col(value).alias("scored"), (1 + F.floor(5 * F.col("worse") / everyone)).cast("int").alias(score))


def customer_segments(ingested: DataFrame) -> DataFrame:
    """Recency, frequency and spend of every customer with a sale, each scored from 1 to 5.

    Prices are the decimals they are written as, and sums are exact.  A spend of more than 36 digits
    is NULL and counts as the least.
    """
    finite = ~F.isnan("unit_price") & (F.abs("unit_price") < float("inf"))
    known = ingested.where(F.col("customer_id").isNotNull() & finite)
    orders = sales_of_known_customers(known).groupBy("customer_id").agg(
        F.max(utc_day(F.col("invoice_ts"))).alias("last_day"), F.count_distinct("invoice_no").alias("orders")
    )
    spend = exact_amounts(known, "customer_id", "quantity", "unit_price", "spend")
    tables = Workspace(ingested.sparkSession, "customer-segments")
    customers = tables.keep(orders.join(spend, "customer_id"), "customers")
    newest = customers.select(F.max("last_day")).scalar()
    customers = customers.select("customer_id", F.date_diff(newest, "last_day").alias("recency_days"), "orders", "spend")
    scored = customers
    for value, better, score in (
        ("recency_days", F.desc("recency_days"), "r_score"),
        ("orders", F.asc("orders"), "f_score"),
        ("spend", F.asc("spend"), "m_score"),
    ):
        fifths = _fifths(customers, value, better, score)
        scored = scored.join(fifths, F.col(value).eqNullSafe(F.col("scored"))).drop("scored")
    return scored.select(*customers.columns, "r_score", "f_score", "m_score")


def customer_retention(sales: DataFrame) -> DataFrame:
    """``(cohort_month, months_after, cohort_size, active, retention)`` of customers by first month."""
    month = F.trunc(utc_day(F.col("invoice_ts")), "month")
    months = sales.groupBy("customer_id").agg(F.collect_set(month).alias("months"))
    joined = months.select(F.array_min("months").alias("cohort_month"), "months")
    sizes = joined.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_size"), F.max(F.array_max("months")).alias("last")
    )
    newest = sizes.select(F.max("last")).scalar()
    later = F.sequence("cohort_month", newest, F.expr("INTERVAL 1 MONTH"))
    grid = sizes.select("cohort_month", "cohort_size", F.explode(later).alias("month"))
    returned = joined.select("cohort_month", F.explode("months").alias("month"))
    active = returned.groupBy("cohort_month", "month").agg(F.count("*").alias("active"))
    return grid.join(active, ["cohort_month", "month"], "left").select(
        "cohort_month",
        F.months_between("month", "cohort_month").cast("int").alias("months_after"),
        "cohort_size",
        F.coalesce("active", F.lit(0)).cast("long").alias("active"),
        (F.coalesce("active", F.lit(0)) / F.col("cohort_size")).alias("retention"),
    )


# Equivalent SQL (DuckDB dialect), used by the tests, over the views ``ingested`` (valid retail
# rows) and ``rules`` (association rules).
ITEM_RECOMMENDATIONS_SQL = """
WITH owned AS (SELECT DISTINCT customer_id, stock_code FROM retail_lines
               WHERE customer_id IS NOT NULL AND stock_code IS NOT NULL),
     baskets AS (SELECT customer_id, list(stock_code) AS items FROM owned GROUP BY 1),
     suggested AS (SELECT customer_id, consequent AS stock_code, max(confidence) AS confidence
                   FROM baskets, rules
                   WHERE list_has_all(items, antecedent) AND NOT list_contains(items, consequent) GROUP BY 1, 2)
SELECT customer_id,
       CAST(row_number() OVER (PARTITION BY customer_id ORDER BY confidence DESC, stock_code) AS INTEGER) AS rank,
       stock_code, confidence
FROM suggested QUALIFY rank <= 5
"""

NEXT_PURCHASES_SQL = """
WITH sales AS (SELECT DISTINCT customer_id, stock_code, invoice_ts FROM ingested
               WHERE customer_id IS NOT NULL AND NOT is_cancellation),
     buyers AS (SELECT stock_code, count(DISTINCT customer_id) AS buyers FROM sales GROUP BY 1)
SELECT a.stock_code AS first_code, b.stock_code AS next_code, count(DISTINCT a.customer_id) AS customers,
       count(DISTINCT a.customer_id) / any_value(buyers) AS share
FROM sales a JOIN sales b ON a.customer_id = b.customer_id AND b.invoice_ts > a.invoice_ts
JOIN buyers ON buyers.stock_code = a.stock_code
GROUP BY 1, 2
HAVING count(DISTINCT a.customer_id) >= ceil(CAST(0.02 AS DOUBLE) * (SELECT count(DISTINCT customer_id) FROM sales))
"""

MATCHED_RETURNS_SQL = """
WITH returns AS (SELECT invoice_no, customer_id, stock_code, min(invoice_ts) AS returned_at,
                        CAST(-sum(quantity) AS BIGINT) AS units
                 FROM ingested WHERE is_cancellation GROUP BY 1, 2, 3)
SELECT r.invoice_no, r.customer_id, r.stock_code, returned_at, any_value(units) AS units,
       first(s.invoice_no ORDER BY s.invoice_ts DESC, s.invoice_no DESC) AS sale_invoice, max(s.invoice_ts) AS sold_at
FROM returns r LEFT JOIN ingested s
  ON NOT s.is_cancellation AND s.customer_id = r.customer_id AND s.stock_code = r.stock_code AND s.invoice_ts <= returned_at
GROUP BY 1, 2, 3, 4
"""

CUSTOMER_SEGMENTS_SQL = """
WITH known AS (SELECT *, NOT is_cancellation AS sale FROM ingested WHERE customer_id IS NOT NULL AND isfinite(unit_price)),
     priced AS (SELECT *, quantity * CAST(CAST(unit_price AS VARCHAR) AS DECIMAL(24,12)) AS amount FROM known),
     customers AS (SELECT customer_id, max(CAST(invoice_ts AS DATE)) FILTER (WHERE sale) AS last_day,
                          count(DISTINCT invoice_no) FILTER (WHERE sale) AS orders,
                          CAST(round(sum(amount), 2) AS DECIMAL(38,2)) AS spend
                   FROM priced GROUP BY 1 HAVING last_day IS NOT NULL),
     scored AS (SELECT customer_id, CAST((SELECT max(last_day) FROM customers) - last_day AS INTEGER) AS recency_days,
                       orders, spend, count(*) OVER () AS n FROM customers)
SELECT * EXCLUDE (n),
       CAST(1 + floor(5 * (rank() OVER (ORDER BY recency_days DESC) - 1) / n) AS INTEGER) AS r_score,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY orders) - 1) / n) AS INTEGER) AS f_score,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY spend) - 1) / n) AS INTEGER) AS m_score
FROM scored
"""

CUSTOMER_RETENTION_SQL = """
WITH months AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', invoice_ts) AS DATE) AS month FROM ingested
                WHERE customer_id IS NOT NULL AND NOT is_cancellation),
     firsts AS (SELECT customer_id, min(month) AS cohort_month FROM months GROUP BY 1),
     sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM firsts GROUP BY 1),
     ends AS (SELECT *, (SELECT max(month) FROM months) AS newest FROM sizes),
     grid AS (SELECT cohort_month, cohort_size,
                     CAST(unnest(generate_series(cohort_month, newest, INTERVAL 1 MONTH)) AS DATE) AS month FROM ends)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_after,
       any_value(cohort_size) AS cohort_size, count(customer_id) AS active, count(customer_id) / any_value(cohort_size) AS retention
FROM grid LEFT JOIN (months JOIN firsts USING (customer_id)) USING (cohort_month, month) GROUP BY cohort_month, month
"""
