"""Sales per country and month with all their subtotals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.decimals import exact_total, shortest_decimal
from tallyworks.functions.timeparse import utc_day

LEVELS = ["country_month", "country", "month", "total"]


def _level() -> Column:
    """The name of a grouping set of (country, month): each bit tells a column that is left out."""
    return F.element_at(F.array(*map(F.lit, LEVELS)), (F.grouping_id() + 1).cast("int")).alias("level")


def sales_subtotals(ingested: DataFrame) -> DataFrame:
    """``(level, country, month, invoices, customers, units, revenue)`` over ingested retail lines.

    Lines are first summed per invoice and customer, so that the grouping sets multiply those and
    not the lines.  Revenue is summed per price, exactly.
    """
    finite = ~F.isnan("unit_price") & (F.abs("unit_price") < float("inf"))
    month = F.trunc(utc_day(F.col("invoice_ts")), "month").alias("month")
    lines = ingested.where(finite).select("country", month, "invoice_no", "customer_id", F.col("quantity").cast("long").alias("units"), "unit_price")
    orders = lines.groupBy("country", "month", "invoice_no", "customer_id").agg(F.sum("units").alias("units"))
    counts = orders.cube("country", "month").agg(
        _level(),
        F.count_distinct("invoice_no").alias("invoices"),
        F.count_distinct("customer_id").alias("customers"),
        F.sum("units").alias("units"),
    )

    priced = lines.groupBy("country", "month", "unit_price").agg(F.sum("units").alias("units"))
    priced = priced.withColumn("price", shortest_decimal("unit_price"))
    amount = F.col("units").cast("decimal(19,0)") * F.col("price.digits").cast("decimal(18,0)")
    amounts = priced.groupBy("country", "month", F.col("price.exponent").alias("exponent")).agg(F.try_sum(amount).alias("total"))
    parts = F.collect_list(F.struct("exponent", "total"))
    revenue = (
        amounts.groupingSets([["country", "month", "exponent"], ["country", "exponent"], ["month", "exponent"], ["exponent"]],
                             "country", "month", "exponent")
        .agg(F.grouping("country").alias("no_country"), F.grouping("month").alias("no_month"), F.try_sum("total").alias("total"))
        .withColumn("level", F.element_at(F.array(*map(F.lit, LEVELS)), (2 * F.col("no_country") + F.col("no_month") + 1).cast("int")))
        .groupBy("level", "country", "month")
        .agg(parts.alias("parts"))
        .select(F.struct("level", "country", "month").alias("group"), exact_total("parts").alias("revenue"))
    )
    same_group = F.struct("level", "country", "month").eqNullSafe(F.col("group"))
    return counts.join(revenue, same_group).select(
        "level", "country", "month", "invoices", "customers", "units", "revenue"
    )


# Equivalent SQL (DuckDB dialect), used by the tests, over a view ``ingested`` of valid retail lines
# whose prices have no more than 12 decimal places.
SALES_SUBTOTALS_SQL = """
SELECT CASE grouping(country, month) WHEN 0 THEN 'country_month' WHEN 1 THEN 'country' WHEN 2 THEN 'month' ELSE 'total' END AS level,
       country, month, count(DISTINCT invoice_no) AS invoices, count(DISTINCT customer_id) AS customers,
       CAST(sum(quantity) AS BIGINT) AS units,
       CAST(round(sum(quantity * CAST(CAST(unit_price AS VARCHAR) AS DECIMAL(24,12))), 2) AS DECIMAL(38,2)) AS revenue
FROM (SELECT *, CAST(date_trunc('month', invoice_ts) AS DATE) AS month FROM ingested WHERE isfinite(unit_price))
GROUP BY CUBE (country, month)
"""
