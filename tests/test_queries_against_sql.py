"""Every exact query against its equivalent SQL, run by DuckDB over the same parquet tables.

Runs on the sf0.01 tables and on the odd tables (NULLs, repeated rows and keys).
"""

import glob
import os

import duckdb
import pytest

from tallyworks import catalog
from tallyworks.operators import activities as A
from tallyworks.operators import customers as U
from tallyworks.operators import imputation, sales, similarity
from tallyworks.operators import tally as T

# The hourly stream trusts the promised six-hour lateness, which holds for the tables in
# posting order but not for the shuffled odd copy.
ORDERED_ONLY = {
    "hourly_hashtag_counts_stream": (catalog.hourly_hashtag_counts_stream, A.HOURLY_HASHTAG_COUNTS_SQL),
}


def duck(tables_dir):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
    return con


def norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def rows(it):
    return sorted((norm(tuple(r)) for r in it), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    path = os.path.join(data_root, request.param)
    return path, duck(path)


@pytest.mark.parametrize("name", sorted(ORDERED_ONLY))
def test_ordered_stream_matches_sql(spark, data_root, name):
    tables_dir = os.path.join(data_root, "sf0.01")
    fn, sql = ORDERED_ONLY[name]
    got = rows(fn(spark, tables_dir).collect())
    want = rows(duck(tables_dir).sql(sql).fetchall())
    assert len(got) > 0 and got == want


def test_posts_by_display_name_matches_sql(spark, tables):
    tables_dir, con = tables
    name = "Turo Bravo"
    got = catalog.posts_by_display_name(spark, tables_dir, name).select("id").collect()
    want = con.execute("SELECT id FROM activities WHERE actor.displayName = ?", [name]).fetchall()
    assert sorted(r[0] for r in got) == sorted(r[0] for r in want)
    assert len(want) > 0


# Over the views ``ingested``, ``rules`` and ``split`` besides the tables.
CUSTOMER_CASES = {
    "item_recommendations_job": (catalog.item_recommendations_job, U.ITEM_RECOMMENDATIONS_SQL),
    "next_purchase_job": (catalog.next_purchase_job, U.NEXT_PURCHASES_SQL),
    "return_matching_job": (catalog.return_matching_job, U.MATCHED_RETURNS_SQL),
    "customer_segments_job": (catalog.customer_segments_job, U.CUSTOMER_SEGMENTS_SQL),
    "customer_retention_job": (catalog.customer_retention_job, U.CUSTOMER_RETENTION_SQL),
    "sales_subtotals_job": (catalog.sales_subtotals_job, sales.SALES_SUBTOTALS_SQL),
    "similar_customers_job": (catalog.similar_customers_job, similarity.SIMILAR_CUSTOMERS_SQL),
    "patients_imputation_job": (catalog.patients_imputation_job, imputation.FILLED_PATIENTS_SQL),
}


def test_customer_jobs_match_sql(spark, tables, scratch):
    tables_dir, con = tables
    for name, df in (
        ("ingested", catalog.retail_ingest_job(spark, tables_dir)),
        ("rules", catalog.retail_association_rules(spark, tables_dir)),
        ("split", catalog.keyed_split(spark, tables_dir)),
    ):
        df.write.parquet(os.path.join(scratch, name))
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM '{scratch}/{name}/*.parquet'")
    for name, (fn, sql) in CUSTOMER_CASES.items():
        got, want = rows(fn(spark, tables_dir).collect()), rows(con.sql(sql).fetchall())
        assert len(got) > 0 and got == want, name
