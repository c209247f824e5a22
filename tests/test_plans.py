"""Physical plans keep the properties that matter at scale.

* every shuffle after an aggregation is preceded by a partial (map-side) aggregate, so a
  key holding a large share of the rows is combined before it reaches one task;
* no cartesian or nested-loop joins and no row-at-a-time Python evaluation;
* scans read only the nested fields a query uses, and filters reach the scan.
"""

import pytest

from tallyworks import catalog

AGGREGATING = [
    "mention_counts", "hashtag_counts", "language_counts", "user_activity_counts",
    "hashtag_counts_by_language", "mention_pairs", "activity_body_word_count",
    "distinct_numbers", "number_totals", "word_count", "count_by_name", "sum_by_name",
    "invoice_baskets", "item_descriptions", "item_dictionary", "quantity_by_stock_code",
    "lines_per_country", "customer_item_reach", "description_word_count",
    "approx_distinct_customers", "approx_unit_price_quantiles", "approx_distinct_words",
    "approx_distinct_mentioned", "approx_number_quantiles",
]

ALL_PLANNED = AGGREGATING + [
    "top_mentions", "rarest_hashtags", "top_hashtags", "top_languages", "top_users",
    "posts_by_display_name", "int_rows", "invalid_number_lines", "lenient_int_rows",
    "row_statistics", "row_distinct_values", "line_concatenation", "filtered_char_concatenation",
    "token_char_stats", "tokenize_lines", "formatted_word_counts", "split_tally_fields",
    "text_transactions", "invoice_items", "assemble_features", "keyed_split", "index_labels",
]


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", AGGREGATING)
def test_aggregations_combine_before_shuffle(spark, sf001, name):
    text = plan(getattr(catalog, name)(spark, sf001))
    shuffles = text.count("Exchange hashpartitioning") + text.count("Exchange SinglePartition")
    assert shuffles >= 1
    # A partial aggregate (with partial_ functions, or keys only for a distinct) sits
    # below each exchange, and the final one above it.
    assert text.count("Aggregate(") >= 2 * shuffles
    assert "SortMergeJoin" not in text


@pytest.mark.parametrize("name", ALL_PLANNED)
def test_no_cross_products_or_python_rows(spark, sf001, name):
    text = plan(getattr(catalog, name)(spark, sf001))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in text


def test_nested_column_pruning(spark, sf001):
    text = plan(catalog.hashtag_counts(spark, sf001))
    assert "ReadSchema: struct<twitter_entities:struct<hashtags:array<struct<text:string>>>>" in text
    text = plan(catalog.mention_counts(spark, sf001))
    assert "ReadSchema: struct<object:struct<twitter_entities:struct<user_mentions:array<struct<name:string>>>>>" in text


def test_filters_reach_the_scan(spark, sf001):
    text = plan(catalog.posts_by_display_name(spark, sf001, "Turo Bravo"))
    assert "PushedFilters: [IsNotNull(actor.displayName), EqualTo(actor.displayName,Turo Bravo)]" in text
    text = plan(catalog.invoice_items(spark, sf001))
    assert "IsNotNull(invoice_no)" in text and "IsNotNull(stock_code)" in text
    assert "ReadSchema: struct<invoice_no:string,stock_code:string>" in text


def test_rules_are_named_without_a_self_join(spark, sf001):
    text = plan(catalog.named_rules(spark, sf001))
    joined = catalog.retail_association_rules(spark, sf001)
    assert text.count("Join") <= plan(joined).count("Join") * 2 + 2


def test_rows_are_counted_before_they_are_expanded(spark, sf001):
    text = plan(catalog.lines_per_country(spark, sf001))
    above, below = text.split("Expand", 1)
    assert "count(1)" not in above and "partial_count(1)" in below
