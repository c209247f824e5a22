"""Retail invoice lines: items, baskets, the item dictionary and per-key summaries.

Keys are compared exactly as written (case, inner and trailing blanks matter).  The
one stock code that dominates the export (about a tenth of all lines) only ever meets
partial aggregations -- counts, sums, ``max`` of a struct, sketch merges -- which
collapse it on the map side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.timeparse import parse_invoice_ts, utc_day


def invoice_items(retail: DataFrame) -> DataFrame:
    """``(invoice_no, stock_code)`` of every line where both are present; repeats stay."""
    return retail.select("invoice_no", "stock_code").where(
        F.col("invoice_no").isNotNull() & F.col("stock_code").isNotNull()
    )


def item_descriptions(retail: DataFrame) -> DataFrame:
    """Distinct non-NULL ``(stock_code, description)`` pairs."""
    return (
        retail.select("stock_code", "description")
        .where(F.col("stock_code").isNotNull() & F.col("description").isNotNull())
        .distinct()
    )


def item_dictionary(retail: DataFrame) -> DataFrame:
    """``(stock_code, description)``: the latest description per code.

    Latest means greatest ``(invoice_ts, invoice_no, description)`` with unparseable
    dates first; a code with no description is named by itself.  ``max`` over a struct
    is a partial aggregate, so every task ships at most one candidate per code.
    """
    ranked = retail.where(F.col("stock_code").isNotNull()).select(
        "stock_code",
        F.when(
            F.col("description").isNotNull(),
            F.struct(
                parse_invoice_ts(F.col("invoice_date")).alias("ts"),
                F.col("invoice_no").alias("inv"),
                F.col("description").alias("desc"),
            ),
        ).alias("cand"),
    )
    best = ranked.groupBy("stock_code").agg(F.max("cand").alias("best"))
    return best.select(
        "stock_code", F.coalesce(F.col("best.desc"), F.col("stock_code")).alias("description")
    )


def invoice_baskets(retail: DataFrame, basket: str = "invoice_no", item: str = "stock_code") -> DataFrame:
    """``(invoice_no, items, n_items)``: distinct items per basket, sorted ascending.

    ``collect_set`` runs as an object hash aggregate with a partial phase, so repeated
    lines and items are dropped before the shuffle.
    """
    pairs = retail.select(F.col(basket).alias("invoice_no"), F.col(item).alias("item")).where(
        F.col("invoice_no").isNotNull() & F.col("item").isNotNull()
    )
    baskets = pairs.groupBy("invoice_no").agg(F.array_sort(F.collect_set("item")).alias("items"))
    return baskets.withColumn("n_items", F.size("items"))


def is_cancellation(invoice_no) -> F.Column:
    """True for invoice numbers starting with ``C``; NULL invoice numbers are sales."""
    return F.coalesce(F.col(invoice_no).startswith("C"), F.lit(False))


def quantity_by_stock_code(retail: DataFrame) -> DataFrame:
    """``(stock_code, lines, units, invoices)``; returns (negative quantities) are netted."""
    return (
        retail.where(F.col("stock_code").isNotNull())
        .groupBy("stock_code")
        .agg(
            F.count("*").alias("lines"),
            F.coalesce(F.sum(F.col("quantity").cast("bigint")), F.lit(0)).cast("bigint").alias("units"),
            F.count_distinct("invoice_no").alias("invoices"),
        )
    )


def lines_per_country(retail: DataFrame) -> DataFrame:
    """``(country, lines, invoices, customers)``; NULL country is one group."""
    # Distinct counts read every row once more for each counted column, so the rows are
    # counted by country, invoice and customer first.
    groups = retail.groupBy("country", "invoice_no", "customer_id").agg(F.count("*").alias("lines"))
    return groups.groupBy("country").agg(
        F.sum("lines").alias("lines"),
        F.count_distinct("invoice_no").alias("invoices"),
        F.count_distinct("customer_id").alias("customers"),
    )


def customer_item_reach(retail: DataFrame) -> DataFrame:
    """``(stock_code, buyers, cancellers)``: distinct customers on sales and on cancellations."""
    known = retail.where(F.col("stock_code").isNotNull() & F.col("customer_id").isNotNull()).select(
        "stock_code", "customer_id", is_cancellation("invoice_no").alias("cancel")
    )
    # Deduplicate (code, customer, kind) first: one shuffle of compact keys, then a
    # cheap count per code.  Exact, and a hot code never holds raw lines in one task.
    pairs = known.distinct()
    return pairs.groupBy("stock_code").agg(
        F.count_if(~F.col("cancel")).alias("buyers"),
        F.count_if(F.col("cancel")).alias("cancellers"),
    )


# Equivalent SQL (DuckDB dialect), used by the tests, over a view named ``retail_lines``.
INVOICE_ITEMS_SQL = """
SELECT invoice_no, stock_code FROM retail_lines WHERE invoice_no IS NOT NULL AND stock_code IS NOT NULL
"""

ITEM_DESCRIPTIONS_SQL = """
SELECT DISTINCT stock_code, description FROM retail_lines
WHERE stock_code IS NOT NULL AND description IS NOT NULL
"""

_DUCK_TS = (
    "CASE WHEN regexp_full_match(invoice_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}') "
    "THEN try_strptime(invoice_date, '%m/%d/%Y %H:%M') END"
)

ITEM_DICTIONARY_SQL = f"""
SELECT stock_code,
       coalesce(first(description ORDER BY {_DUCK_TS} DESC NULLS LAST, invoice_no DESC NULLS LAST, description DESC)
                  FILTER (WHERE description IS NOT NULL),
                stock_code) AS description
FROM retail_lines WHERE stock_code IS NOT NULL GROUP BY stock_code
"""

INVOICE_BASKETS_SQL = """
SELECT invoice_no, list_sort(list_distinct(list(stock_code))) AS items,
       CAST(count(DISTINCT stock_code) AS INTEGER) AS n_items
FROM retail_lines WHERE invoice_no IS NOT NULL AND stock_code IS NOT NULL GROUP BY 1
"""

QUANTITY_BY_STOCK_CODE_SQL = """
SELECT stock_code, count(*) AS lines, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
       count(DISTINCT invoice_no) AS invoices
FROM retail_lines WHERE stock_code IS NOT NULL GROUP BY 1
"""

LINES_PER_COUNTRY_SQL = """
SELECT country, count(*) AS lines, count(DISTINCT invoice_no) AS invoices,
       count(DISTINCT customer_id) AS customers
FROM retail_lines GROUP BY 1
"""

CUSTOMER_ITEM_REACH_SQL = """
SELECT stock_code,
       count(DISTINCT CASE WHEN NOT coalesce(starts_with(invoice_no, 'C'), false) THEN customer_id END) AS buyers,
       count(DISTINCT CASE WHEN coalesce(starts_with(invoice_no, 'C'), false) THEN customer_id END) AS cancellers
FROM retail_lines WHERE stock_code IS NOT NULL AND customer_id IS NOT NULL GROUP BY 1
"""

BASKET_TABLE_SQL = """
SELECT invoice_no, coalesce(list_sort(list_distinct(list(stock_code) FILTER (WHERE stock_code IS NOT NULL))), []) AS items,
       count(stock_code) AS lines
FROM retail_lines WHERE invoice_no IS NOT NULL GROUP BY 1
"""

RETAIL_INGEST_SQL = f"""
SELECT invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country,
       ts AS invoice_ts, starts_with(invoice_no, 'C') AS is_cancellation
FROM (SELECT *, {_DUCK_TS} AS ts FROM retail_lines)
WHERE invoice_no IS NOT NULL AND stock_code IS NOT NULL AND quantity IS NOT NULL
  AND unit_price IS NOT NULL AND ts IS NOT NULL
"""


def revenue_by_country(retail: DataFrame) -> DataFrame:
    """``(country, invoices, units, revenue)`` over lines with quantity and price present.

    Cancellations carry negative quantities, so revenue is net of returns.  Revenue is
    summed as a decimal so the total does not depend on the order of addition.
    """
    priced = retail.where(F.col("quantity").isNotNull() & F.col("unit_price").isNotNull())
    amount = (F.col("quantity").cast("decimal(20,0)") * F.col("unit_price").cast("decimal(20,4)"))
    return priced.groupBy("country").agg(
        F.count_distinct("invoice_no").alias("invoices"),
        F.sum(F.col("quantity").cast("bigint")).alias("units"),
        F.sum(amount).cast("decimal(38,4)").alias("revenue"),
    )


def monthly_sales(retail: DataFrame) -> DataFrame:
    """``(month, invoices, lines, units, revenue)`` per UTC calendar month of the invoice date.

    Lines whose date does not parse are left out; revenue is net of cancellations.
    """
    ts = parse_invoice_ts(F.col("invoice_date"))
    dated = retail.select(
        "invoice_no", "quantity", "unit_price", F.trunc(utc_day(ts), "month").alias("month")
    ).where(F.col("month").isNotNull())
    amount = F.col("quantity").cast("decimal(20,0)") * F.col("unit_price").cast("decimal(20,4)")
    return dated.groupBy("month").agg(
        F.count_distinct("invoice_no").alias("invoices"),
        F.count("*").alias("lines"),
        F.sum(F.col("quantity").cast("bigint")).alias("units"),
        F.sum(amount).cast("decimal(38,4)").alias("revenue"),
    )


REVENUE_BY_COUNTRY_SQL = """
SELECT country, count(DISTINCT invoice_no) AS invoices, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(CAST(quantity AS DECIMAL(20,0)) * CAST(unit_price AS DECIMAL(20,4))) AS DECIMAL(38,4)) AS revenue
FROM retail_lines WHERE quantity IS NOT NULL AND unit_price IS NOT NULL GROUP BY 1
"""

MONTHLY_SALES_SQL = f"""
SELECT CAST(date_trunc('month', ts) AS DATE) AS month, count(DISTINCT invoice_no) AS invoices, count(*) AS lines,
       CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(CAST(quantity AS DECIMAL(20,0)) * CAST(unit_price AS DECIMAL(20,4))) AS DECIMAL(38,4)) AS revenue
FROM (SELECT *, {_DUCK_TS} AS ts FROM retail_lines) WHERE ts IS NOT NULL GROUP BY 1
"""
