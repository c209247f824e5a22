"""Named queries: one function per query, each taking ``(spark, tables_dir)``.

``tables_dir`` is a folder holding one parquet table per input (``retail_lines``,
``activities``, ``patients``, ``number_lines``, ``tally_lines``, ``product_text``,
``basket_text``).  Each function reads what it needs with the declared schema.
Plain queries return lazy DataFrames; those that mine itemsets, rank all rows or train a
model run jobs when called.  Jobs and streams (the ``*_job``, ``*_stream``, ``*_upsert`` and
``*_merge`` functions) run when called, write into the session's ``spark.checkpoint.dir``
and return their result read back from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.operators import activities as act
from tallyworks.operators import classifier as clf
from tallyworks.operators import closed_itemsets, customers, influence
from tallyworks.operators import mining
from tallyworks.operators import numbers as num
from tallyworks.operators import retail as ret
from tallyworks.operators import sales, similarity, sketches
from tallyworks.operators import tally
from tallyworks.operators import words
from tallyworks.plans import jobs
from tallyworks.plans.storage import job_folder, run_folder
from tallyworks.sources.io import read_table, table_path, write_table
from tallyworks.sources.schemas import ACTIVITY_SCHEMA, LINES_SCHEMA, PATIENT_SCHEMA, RETAIL_SCHEMA
from tallyworks.streaming import activity_streams, conversation_streams, retail_streams, text_streams
from tallyworks.streaming.common import file_stream, only

RETAIL_MIN_SUPPORT = 0.02
RETAIL_MIN_CONFIDENCE = 0.01
TEXT_MIN_SUPPORT = 0.2
TEXT_MIN_CONFIDENCE = 0.01
HASHTAG_MIN_SUPPORT = 0.01


def activities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The activity stream with its declared nested schema."""
    return read_table(spark, tables_dir, "activities", ACTIVITY_SCHEMA)


def retail_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retail invoice lines with their declared schema."""
    return read_table(spark, tables_dir, "retail_lines", RETAIL_SCHEMA)


def patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Screening records with their declared schema."""
    return read_table(spark, tables_dir, "patients", PATIENT_SCHEMA)


def text_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A ``(line_no, line)`` text table."""
    return read_table(spark, tables_dir, name, LINES_SCHEMA)


# --- activity stream ---------------------------------------------------------------

def mention_counts(spark, tables_dir):
    """Mentions per exact display name in the shared objects of activities."""
    return act.mention_counts(activities(spark, tables_dir))


def hashtag_counts(spark, tables_dir):
    """Uses per case-sensitive hashtag text."""
    return act.hashtag_counts(activities(spark, tables_dir))


def language_counts(spark, tables_dir):
    """Activities per whole account language list."""
    return act.language_counts(activities(spark, tables_dir))


def user_activity_counts(spark, tables_dir):
    """Activities per account, with the name on its earliest named activity."""
    return act.user_activity_counts(activities(spark, tables_dir))


def top_mentions(spark, tables_dir):
    """The ten most mentioned names."""
    return act.top_mentions(activities(spark, tables_dir))


def rarest_hashtags(spark, tables_dir):
    """The twenty least used hashtags."""
    return act.rarest_hashtags(activities(spark, tables_dir))


def top_hashtags(spark, tables_dir):
    """The ten most used hashtags."""
    return act.top_hashtags(activities(spark, tables_dir))


def top_languages(spark, tables_dir):
    """The ten most common language lists."""
    return act.top_languages(activities(spark, tables_dir))


def top_users(spark, tables_dir):
    """The twenty most active accounts."""
    return act.top_users(activities(spark, tables_dir))


def posts_by_display_name(spark, tables_dir, display_name: str | None = None):
    """Activities under one display name; by default the name of the busiest account."""
    df = activities(spark, tables_dir)
    if display_name is None:
        top = act.top_users(df, 1).select("user_name").first()
        display_name = top["user_name"] if top else ""
    return act.posts_by_display_name(df, display_name)


def hashtag_counts_by_language(spark, tables_dir):
    """Hashtag uses per (language list, tag)."""
    return act.hashtag_counts_by_language(activities(spark, tables_dir))


def mention_pairs(spark, tables_dir):
    """How often each account mentions each name, over distinct activities."""
    return act.mention_pairs(activities(spark, tables_dir))


def activity_body_word_count(spark, tables_dir):
    """Word counts over the bodies of distinct activities."""
    return act.body_word_count(activities(spark, tables_dir))


def hashtag_itemsets(spark, tables_dir):
    """Frequent sets of hashtags used together, one transaction per distinct activity."""
    return mining.frequent_itemsets(hashtag_transactions(spark, tables_dir), HASHTAG_MIN_SUPPORT)


def hashtag_transactions(spark, tables_dir):
    """One duplicate-free, sorted hashtag set per distinct activity (empty when none)."""
    df = activities(spark, tables_dir)
    once = df.select("id", F.col(act.HASHTAGS_PATH).alias("_h")).distinct()
    return once.select(
        "id",
        F.coalesce(
            F.array_sort(F.array_distinct(F.filter(F.transform("_h", lambda h: h.getField("text")),
                                                   lambda t: t.isNotNull()))),
            F.array().cast("array<string>"),
        ).alias("items"),
    )


def hashtag_association_rules(spark, tables_dir):
    """Rules between hashtags used together, at 1% support and 1% confidence."""
    rules = mining.association_rules(hashtag_transactions(spark, tables_dir), HASHTAG_MIN_SUPPORT, 0.01)
    return rules.select("antecedent", "consequent", "confidence", "lift")


# --- number rows -------------------------------------------------------------------

def _parsed_numbers(spark, tables_dir):
    return num.parse_number_lines(text_table(spark, tables_dir, "number_lines"))


def int_rows(spark, tables_dir):
    """Valid integer rows of the number lines."""
    return num.int_rows(_parsed_numbers(spark, tables_dir))


def invalid_number_lines(spark, tables_dir):
    """Number lines that fail to parse, with the first bad token."""
    return num.invalid_number_lines(_parsed_numbers(spark, tables_dir))


def lenient_int_rows(spark, tables_dir):
    """Every number line with its valid integers kept and the rest counted."""
    return num.lenient_int_rows(_parsed_numbers(spark, tables_dir))


def row_statistics(spark, tables_dir):
    """Sum, sum of multiples of five, max and min per integer row."""
    return num.row_statistics(int_rows(spark, tables_dir))


def row_distinct_values(spark, tables_dir):
    """Distinct values of each integer row in first-seen order."""
    return num.row_distinct_values(int_rows(spark, tables_dir))


def number_totals(spark, tables_dir):
    """Whole-file sum, sum of multiples of five, max and min."""
    return num.number_totals(row_statistics(spark, tables_dir))


def distinct_numbers(spark, tables_dir):
    """Every distinct integer with its number of occurrences."""
    return num.distinct_numbers(int_rows(spark, tables_dir))


def line_concatenation(spark, tables_dir):
    """Each number line's tokens glued together."""
    return num.line_concatenation(_parsed_numbers(spark, tables_dir))


def filtered_char_concatenation(spark, tables_dir):
    """Per number line, the characters whose code point is a multiple of five."""
    return num.filtered_char_concatenation(_parsed_numbers(spark, tables_dir))


def token_char_stats(spark, tables_dir):
    """Greatest, least and de-duplicated characters of every token."""
    return num.token_char_stats(_parsed_numbers(spark, tables_dir))


def approx_number_quantiles(spark, tables_dir):
    """Approximate quantiles of all integers of the valid rows."""
    return sketches.approx_number_quantiles(int_rows(spark, tables_dir))


# --- product text and tallies ------------------------------------------------------

def tokenize_lines(spark, tables_dir):
    """Every token of the product text with its position."""
    return words.tokenize_lines(text_table(spark, tables_dir, "product_text"))


def word_count(spark, tables_dir):
    """Token counts over the product text."""
    return words.line_word_count(text_table(spark, tables_dir, "product_text"))


def formatted_word_counts(spark, tables_dir):
    """Word counts rendered as ``(word,n)`` lines."""
    return words.formatted_word_counts(word_count(spark, tables_dir))


def approx_distinct_words(spark, tables_dir):
    """Estimated distinct tokens and the exact token count of the product text."""
    return sketches.approx_distinct_words(text_table(spark, tables_dir, "product_text"))


def split_tally_fields(spark, tables_dir):
    """Typed fields of every tally record, bad values as NULL."""
    return tally.split_tally_fields(text_table(spark, tables_dir, "tally_lines"))


def count_by_name(spark, tables_dir):
    """Records per name among tally lines with three fields."""
    return tally.count_by_name(text_table(spark, tables_dir, "tally_lines"))


def sum_by_name(spark, tables_dir):
    """Total kills per name over valid tally records."""
    return tally.sum_by_name(split_tally_fields(spark, tables_dir))


# --- text transactions -------------------------------------------------------------

def text_transactions(spark, tables_dir):
    """Each basket text line as a sorted set of distinct items."""
    return mining.text_transactions(text_table(spark, tables_dir, "basket_text"))


def text_association_rules(spark, tables_dir):
    """Rules between items of the text transactions at support 0.2."""
    rules = mining.association_rules(text_transactions(spark, tables_dir), TEXT_MIN_SUPPORT, TEXT_MIN_CONFIDENCE)
    return rules.select("antecedent", "consequent", "confidence", "lift")


# --- retail ------------------------------------------------------------------------

def invoice_items(spark, tables_dir):
    """Invoice and stock code of every line that has both."""
    return ret.invoice_items(retail_lines(spark, tables_dir))


def item_descriptions(spark, tables_dir):
    """Distinct (stock code, description) pairs."""
    return ret.item_descriptions(retail_lines(spark, tables_dir))


def item_dictionary(spark, tables_dir):
    """The latest description per stock code."""
    return ret.item_dictionary(retail_lines(spark, tables_dir))


def invoice_baskets(spark, tables_dir):
    """The sorted set of distinct stock codes per invoice."""
    return ret.invoice_baskets(retail_lines(spark, tables_dir))


def quantity_by_stock_code(spark, tables_dir):
    """Lines, net units and invoices per stock code."""
    return ret.quantity_by_stock_code(retail_lines(spark, tables_dir))


def lines_per_country(spark, tables_dir):
    """Lines, invoices and known customers per country."""
    return ret.lines_per_country(retail_lines(spark, tables_dir))


def customer_item_reach(spark, tables_dir):
    """Distinct buying and cancelling customers per stock code."""
    return ret.customer_item_reach(retail_lines(spark, tables_dir))


def description_word_count(spark, tables_dir):
    """Word counts over the distinct item descriptions."""
    descs = ret.item_descriptions(retail_lines(spark, tables_dir))
    return words.line_word_count(descs, line="description")


def retail_frequent_itemsets(spark, tables_dir):
    """Stock-code itemsets in at least 2% of invoices."""
    return mining.frequent_itemsets(invoice_baskets(spark, tables_dir), RETAIL_MIN_SUPPORT)


def sales_only_frequent_itemsets(spark, tables_dir):
    """Frequent itemsets over sale invoices only."""
    sales = retail_lines(spark, tables_dir).where(~F.col("invoice_no").startswith("C"))
    return mining.frequent_itemsets(ret.invoice_baskets(sales), RETAIL_MIN_SUPPORT)


def maximal_frequent_itemsets(spark, tables_dir):
    """Frequent itemsets with no frequent superset."""
    return mining.maximal_itemsets(retail_frequent_itemsets(spark, tables_dir))


def country_frequent_itemsets(spark, tables_dir):
    """Closed itemsets in at least 2% of the invoices of each country."""
    return closed_itemsets.closed_itemsets(retail_lines(spark, tables_dir), "country", "invoice_no", "stock_code", RETAIL_MIN_SUPPORT)


def retail_association_rules(spark, tables_dir):
    """Single-consequent rules between stock codes."""
    return mining.association_rules(invoice_baskets(spark, tables_dir), RETAIL_MIN_SUPPORT, RETAIL_MIN_CONFIDENCE)


def ranked_rules(spark, tables_dir):
    """All retail rules with their rank by confidence."""
    return mining.ranked_rules(retail_association_rules(spark, tables_dir))


def named_rules(spark, tables_dir):
    """Retail rules with every code named by its current description."""
    retail = retail_lines(spark, tables_dir)
    rules = mining.association_rules(ret.invoice_baskets(retail), RETAIL_MIN_SUPPORT, RETAIL_MIN_CONFIDENCE)
    # Only codes that occur in a rule need a name: a semi-join against that small set
    # shrinks the dictionary aggregation before its shuffle.
    wanted = retail.join(mining.rule_item_codes(rules), "stock_code", "left_semi")
    return mining.named_rules(rules, ret.item_dictionary(wanted))


def formatted_itemsets(spark, tables_dir):
    """Retail itemsets rendered as printed lines."""
    return mining.formatted_itemsets(retail_frequent_itemsets(spark, tables_dir))


def formatted_rules(spark, tables_dir):
    """Named retail rules rendered as printed lines."""
    return mining.formatted_rules(named_rules(spark, tables_dir))


def revenue_by_country(spark, tables_dir):
    """Invoices, units and net revenue per country."""
    return ret.revenue_by_country(retail_lines(spark, tables_dir))


def monthly_sales(spark, tables_dir):
    """Invoices, lines, units and net revenue per calendar month."""
    return ret.monthly_sales(retail_lines(spark, tables_dir))


def approx_distinct_customers(spark, tables_dir):
    """Estimated distinct known customers per country."""
    return sketches.approx_distinct_customers(retail_lines(spark, tables_dir))


def approx_unit_price_quantiles(spark, tables_dir):
    """Approximate median, 90th and 99th percentile price per stock code."""
    return sketches.approx_unit_price_quantiles(retail_lines(spark, tables_dir))


def approx_frequent_itemsets(spark, tables_dir):
    """Retail itemsets with their support, within a bounded error."""
    return sketches.approx_frequent_itemsets(invoice_baskets(spark, tables_dir), RETAIL_MIN_SUPPORT)


def approx_heavy_hashtags(spark, tables_dir):
    """Hashtags with at least 0.5% of all uses."""
    return sketches.heavy_hashtags(activities(spark, tables_dir))


def approx_distinct_mentioned(spark, tables_dir):
    """Estimated distinct mentioned names per UTC day."""
    return sketches.approx_distinct_mentioned(activities(spark, tables_dir))


# --- classifier --------------------------------------------------------------------

def assemble_features(spark, tables_dir):
    """Feature arrays of complete rows; the others are written to ``skipped`` in the job's folder."""
    rows = patients(spark, tables_dir)
    write_table(clf.skipped_feature_rows(rows), f"{job_folder(spark, 'assemble_features')}/skipped")
    return clf.assemble_features(rows)


def index_labels(spark, tables_dir):
    """Class values mapped to label indexes, most frequent first."""
    return clf.index_labels(patients(spark, tables_dir))


def keyed_split(spark, tables_dir):
    """Stable 60/40 train/test assignment from a hash of the patient id."""
    return clf.keyed_split(patients(spark, tables_dir))


def random_split(spark, tables_dir):
    """Seeded random 60/40 train/test assignment."""
    return clf.random_split(patients(spark, tables_dir))


def logistic_coefficients(spark, tables_dir):
    """Intercept and coefficients of the elastic-net logistic model."""
    return clf.coefficients(clf.train_classifier(patients(spark, tables_dir)))


def holdout_predictions(spark, tables_dir):
    """Probability and predicted class of every test patient."""
    return clf.holdout_predictions(clf.train_classifier(patients(spark, tables_dir)))


def accuracy_counts(spark, tables_dir):
    """Correct and total predictions on the test split."""
    return clf.accuracy_counts(holdout_predictions(spark, tables_dir))


def precision_recall(spark, tables_dir):
    """Precision and recall per class on the test split."""
    return clf.precision_recall(holdout_predictions(spark, tables_dir))


# --- batch jobs --------------------------------------------------------------------
# Each job keeps its output in its own folder under the session's shared checkpoint folder,
# replaces there what an earlier run wrote, and returns its main result read back.

def word_count_job(spark, tables_dir):
    """Word counts of the product text, written as counts and ``(word,n)`` lines."""
    return jobs.word_count_job(text_table(spark, tables_dir, "product_text"), job_folder(spark, "word_count_job"))


def keyed_tally_job(spark, tables_dir):
    """Per-name tallies of valid records; invalid lines to a rejected output."""
    return jobs.keyed_tally_job(text_table(spark, tables_dir, "tally_lines"), job_folder(spark, "keyed_tally_job"))


def numbers_report_job(spark, tables_dir):
    """The ten-section integer report, written as ordered text; bad lines rejected."""
    return jobs.numbers_report_job(text_table(spark, tables_dir, "number_lines"), job_folder(spark, "numbers_report_job"))


def activity_report_job(spark, tables_dir):
    """The four ranked activity sections in one written table."""
    return jobs.activity_report_job(activities(spark, tables_dir), job_folder(spark, "activity_report_job"))


def market_basket_rules_job(spark, tables_dir):
    """Baskets, itemsets and named rules, written as tables and printed lines."""
    return jobs.market_basket_rules_job(retail_lines(spark, tables_dir), job_folder(spark, "market_basket_rules_job"))


def text_itemsets_job(spark, tables_dir):
    """Frequent itemsets of the basket text, written as a table and printed lines."""
    return jobs.text_itemsets_job(text_table(spark, tables_dir, "basket_text"), job_folder(spark, "text_itemsets_job"))


def diabetes_classifier_job(spark, tables_dir):
    """Train, evaluate and report the classifier; one summary row."""
    return jobs.diabetes_classifier_job(patients(spark, tables_dir), job_folder(spark, "diabetes_classifier_job"))


def retail_ingest_job(spark, tables_dir):
    """Validated retail lines; invalid ones quarantined with a reason."""
    return jobs.retail_ingest_job(retail_lines(spark, tables_dir), job_folder(spark, "retail_ingest_job"))


def activity_ingest_job(spark, tables_dir):
    """One row per activity id, written as a table."""
    return jobs.activity_ingest_job(activities(spark, tables_dir), job_folder(spark, "activity_ingest_job"))


def _ingested(spark, tables_dir):
    """The valid retail lines, as the ingest job keeps them."""
    return jobs.split_valid(jobs.validate_retail(retail_lines(spark, tables_dir)))[0]


def item_recommendations_job(spark, tables_dir):
    """Up to five items for each known customer that the association rules suggest most strongly."""
    result = customers.item_recommendations(retail_lines(spark, tables_dir), retail_association_rules(spark, tables_dir))
    return write_table(result, f"{job_folder(spark, 'item_recommendations_job')}/result")


def next_purchase_job(spark, tables_dir):
    """Which items customers buy after which others."""
    result = customers.next_purchases(customers.sales_of_known_customers(_ingested(spark, tables_dir)))
    return write_table(result, f"{job_folder(spark, 'next_purchase_job')}/result")


def return_matching_job(spark, tables_dir):
    """Every returned item with the customer's latest earlier purchase of it."""
    result = customers.matched_returns(_ingested(spark, tables_dir))
    return write_table(result, f"{job_folder(spark, 'return_matching_job')}/result")


def customer_segments_job(spark, tables_dir):
    """Recency, frequency and spend scores of every customer."""
    result = customers.customer_segments(_ingested(spark, tables_dir))
    return write_table(result, f"{job_folder(spark, 'customer_segments_job')}/result")


def customer_retention_job(spark, tables_dir):
    """How many customers of each first month buy again in later months."""
    result = customers.customer_retention(customers.sales_of_known_customers(_ingested(spark, tables_dir)))
    return write_table(result, f"{job_folder(spark, 'customer_retention_job')}/result")


def mention_rank_job(spark, tables_dir):
    """People ranked by influence in the network of mentions."""
    result = influence.mention_rank(activities(spark, tables_dir))
    return write_table(result, f"{job_folder(spark, 'mention_rank_job')}/result")


def trending_hashtags_job(spark, tables_dir):
    """The ten hashtags of each day that rose most above the week before."""
    result = act.trending_hashtags(activities(spark, tables_dir))
    return write_table(result, f"{job_folder(spark, 'trending_hashtags_job')}/result")


def sales_subtotals_job(spark, tables_dir):
    """Sales per country and month, with subtotals for each and in total."""
    result = sales.sales_subtotals(_ingested(spark, tables_dir))
    return write_table(result, f"{job_folder(spark, 'sales_subtotals_job')}/result")


def similar_customers_job(spark, tables_dir):
    """All pairs of customers who buy largely the same items."""
    result = similarity.similar_customers(customers.sales_of_known_customers(_ingested(spark, tables_dir)))
    return write_table(result, f"{job_folder(spark, 'similar_customers_job')}/result")


def description_spelling_job(spark, tables_dir):
    """Pairs of item descriptions within two changed characters of each other."""
    result = similarity.description_variants(retail_lines(spark, tables_dir))
    return write_table(result, f"{job_folder(spark, 'description_spelling_job')}/result")


def purchase_sequences_job(spark, tables_dir):
    """Items that many customers buy one after another, over two invoices or more."""
    result = customers.purchase_sequences(customers.sales_of_known_customers(_ingested(spark, tables_dir)))
    return write_table(result, f"{job_folder(spark, 'purchase_sequences_job')}/result")


def mention_circles_job(spark, tables_dir):
    """How many of each person's contacts are in contact with each other."""
    result = influence.mention_circles(activities(spark, tables_dir))
    return write_table(result, f"{job_folder(spark, 'mention_circles_job')}/result")


def patients_imputation_job(spark, tables_dir):
    """Patients with missing measurements filled in by the median of the training rows."""
    return jobs.patients_imputation_job(patients(spark, tables_dir), job_folder(spark, "patients_imputation_job"))


def classifier_tuning_job(spark, tables_dir):
    """Penalty settings of the classifier compared by five-fold cross-validation."""
    return jobs.classifier_tuning_job(patients(spark, tables_dir), job_folder(spark, "classifier_tuning_job"))


# --- streaming jobs ----------------------------------------------------------------
# The table itself is the stream source; each run keeps its checkpoint and tables in a fresh run folder.

def _stream(spark, tables_dir, name, schema):
    return file_stream(spark, only(table_path(tables_dir, name)), schema)


def hashtag_counts_stream(spark, tables_dir):
    """Running hashtag counts from the activity stream, each activity once."""
    out = run_folder(spark, "hashtag_counts_stream")
    source = _stream(spark, tables_dir, "activities", ACTIVITY_SCHEMA)
    activity_streams.hashtag_counts_stream(source, f"{out}/table", f"{out}/checkpoint")
    return activity_streams.read_hashtag_counts(spark, f"{out}/table")


def mention_counts_stream(spark, tables_dir):
    """Running mention counts from the activity stream, each activity once."""
    out = run_folder(spark, "mention_counts_stream")
    source = _stream(spark, tables_dir, "activities", ACTIVITY_SCHEMA)
    activity_streams.mention_counts_stream(source, f"{out}/table", f"{out}/checkpoint")
    return activity_streams.read_mention_counts(spark, f"{out}/table")


def hourly_hashtag_counts_stream(spark, tables_dir):
    """Hashtag counts per UTC hour from the stream, late activities included.

    Hours that can no longer change also go to a table of their own.
    """
    out = run_folder(spark, "hourly_hashtag_counts_stream")
    source = _stream(spark, tables_dir, "activities", ACTIVITY_SCHEMA)
    activity_streams.hourly_hashtag_counts_stream(source, f"{out}/table", f"{out}/checkpoint")
    activity_streams.final_hashtag_hours_stream(source, f"{out}/final", f"{out}/final-checkpoint")
    return activity_streams.read_hourly_counts(spark, f"{out}/table")


def account_activity_upsert(spark, tables_dir):
    """Per-account summaries upserted from the activity stream."""
    out = run_folder(spark, "account_activity_upsert")
    source = _stream(spark, tables_dir, "activities", ACTIVITY_SCHEMA)
    activity_streams.account_activity_upsert(source, f"{out}/table", f"{out}/checkpoint")
    return activity_streams.read_account_table(spark, f"{out}/table")


def activity_dedupe_stream(spark, tables_dir):
    """Each activity of the stream written once."""
    out = run_folder(spark, "activity_dedupe_stream")
    source = _stream(spark, tables_dir, "activities", ACTIVITY_SCHEMA)
    activity_streams.activity_dedupe_stream(source, f"{out}/table", f"{out}/checkpoint")
    return spark.read.schema(ACTIVITY_SCHEMA).parquet(f"{out}/table")


def retail_ingest_stream(spark, tables_dir):
    """Retail lines validated as they arrive; bad rows quarantined."""
    out = run_folder(spark, "retail_ingest_stream")
    source = _stream(spark, tables_dir, "retail_lines", RETAIL_SCHEMA)
    retail_streams.retail_ingest_stream(source, f"{out}/rows", f"{out}/checkpoint")
    return jobs.read_clean(spark, f"{out}/rows")


def item_dictionary_merge(spark, tables_dir):
    """The stock-code dictionary merged batch by batch."""
    out = run_folder(spark, "item_dictionary_merge")
    source = _stream(spark, tables_dir, "retail_lines", RETAIL_SCHEMA)
    retail_streams.item_dictionary_merge(source, f"{out}/table", f"{out}/checkpoint")
    return retail_streams.read_dictionary(spark, f"{out}/table")


def retail_baskets_upsert_job(spark, tables_dir):
    """Invoice baskets merged batch by batch from streamed lines."""
    out = run_folder(spark, "retail_baskets_upsert_job")
    source = _stream(spark, tables_dir, "retail_lines", RETAIL_SCHEMA)
    retail_streams.retail_baskets_upsert(source, f"{out}/table", f"{out}/checkpoint")
    return retail_streams.read_baskets(spark, f"{out}/table")


def word_count_stream(spark, tables_dir):
    """Running token counts from the product text stream."""
    out = run_folder(spark, "word_count_stream")
    source = _stream(spark, tables_dir, "product_text", LINES_SCHEMA)
    text_streams.word_count_stream(source, f"{out}/table", f"{out}/checkpoint")
    return text_streams.read_word_counts(spark, f"{out}/table")


def mention_replies_stream(spark, tables_dir):
    """Mentions that were answered within a day, with the first answer."""
    out = run_folder(spark, "mention_replies_stream")
    source = _stream(spark, tables_dir, "activities", ACTIVITY_SCHEMA)
    conversation_streams.mention_replies_stream(source, f"{out}/table", f"{out}/checkpoint")
    return conversation_streams.read_replies(spark, f"{out}/table")


def account_sessions_stream(spark, tables_dir):
    """Each account's posts in sessions with gaps of at most half an hour."""
    out = run_folder(spark, "account_sessions_stream")
    source = _stream(spark, tables_dir, "activities", ACTIVITY_SCHEMA)
    conversation_streams.account_posts_stream(source, f"{out}/table", f"{out}/checkpoint")
    return conversation_streams.read_sessions(spark, f"{out}/table")
