"""Batch jobs.

Each job takes an input DataFrame and an output folder, writes its results there and
returns the main result read back from what it wrote, so callers never recompute the
job's plan.  A rerun replaces the job's own subfolders; anything else in the output folder
stays.  The input must not be read from there.

Outputs are written once as parquet and, where a text rendering is part of the job,
the text is produced from the written parquet rather than from the source again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyworks.functions.formatting import format_itemset, format_pair, format_rule
from tallyworks.functions.timeparse import parse_invoice_ts
from tallyworks.operators import activities as act
from tallyworks.operators import classifier as clf
from tallyworks.operators import imputation, mining
from tallyworks.operators import numbers as num
from tallyworks.operators import retail as ret
from tallyworks.operators import tally
from tallyworks.operators import words
from tallyworks.sources.io import (
    profile_columns,
    read_csv,
    read_json_in_order,
    read_numbered_lines,
    read_patients_csv,
    read_tsv_texts,
    with_types,
    write_csv,
    write_lines,
    write_table,
)
from tallyworks.sources.schemas import RETAIL_HEADER, RETAIL_SCHEMA


def word_count_job(lines: DataFrame, out: str) -> DataFrame:
    """Count tokens of ``lines.line``; write ``counts`` (parquet) and ``lines`` of ``(word,n)``."""
    counts = write_table(words.line_word_count(lines), f"{out}/counts")
    write_lines(counts, f"{out}/lines", format_pair(F.col("word"), F.col("occurrences")))
    return counts


def keyed_tally_job(lines: DataFrame, out: str) -> DataFrame:
    """Per-name record counts and kill sums; invalid lines go to ``rejected``.

    Parsing is a cheap projection, so each output re-parses its own scan instead of
    materialising a full parsed copy: two reads, and only the small outputs are written.
    """
    write_table(tally.rejected_tally_lines(tally.parse_tally_lines(lines)), f"{out}/rejected")
    return write_table(tally.keyed_tally(tally.parse_tally_lines(lines)), f"{out}/totals")


def numbers_report_job(lines: DataFrame, out: str) -> DataFrame:
    """The ten-section report; rejected lines to ``rejected``, report text to ``report``.

    Parsing is a cheap projection, so each output parses its own scan.  The report rows are
    written once; the text is produced from them, globally sorted by ``(section, is_data,
    pos)``, so its part files read in order.
    """
    write_table(num.invalid_number_lines(num.parse_number_lines(lines)), f"{out}/rejected")
    report = write_table(num.numbers_report(num.int_rows(num.parse_number_lines(lines))), f"{out}/report_rows")
    write_lines(report, f"{out}/report", "line", order_by=[F.col("section"), F.col("is_data"), F.col("pos")])
    return report


def activity_report_job(activities: DataFrame, out: str) -> DataFrame:
    """Top mentions, rarest hashtags, top language lists and most active accounts.

    Each section's scan reads only the nested fields it needs, so the four sections
    together read about one copy of the data.
    """
    return write_table(act.activity_report(activities), f"{out}/report")


def market_basket_rules_job(retail: DataFrame, out: str, min_support: float = 0.02,
                            min_confidence: float = 0.01, num_partitions: int | None = None) -> DataFrame:
    """Baskets -> frequent itemsets and rules -> rules named by item description.

    Writes ``itemsets`` and ``rules`` (parquet) plus their printed text lines; returns
    the named rules in output order (confidence desc, antecedent, consequent).
    """
    baskets = write_table(ret.invoice_baskets(retail), f"{out}/baskets")
    mined = mining.mine(
        baskets, min_support, min_confidence, num_partitions=num_partitions, location=f"{out}/itemsets"
    )
    write_lines(mined.itemsets, f"{out}/itemsets_text", format_itemset(F.col("items"), F.col("freq")))
    rules = write_table(mined.rules, f"{out}/rules_raw")
    wanted = retail.join(mining.rule_item_codes(rules), "stock_code", "left_semi")
    named = write_table(mining.named_rules(rules, ret.item_dictionary(wanted)), f"{out}/rules")
    order = [F.desc("confidence"), F.asc("antecedent"), F.asc("consequent")]
    write_lines(
        named,
        f"{out}/rules_text",
        format_rule(F.col("antecedent_names"), F.col("consequent_name"), F.col("confidence")),
        order_by=order,
    )
    return named.orderBy(*order)


def text_itemsets_job(lines: DataFrame, out: str, min_support: float = 0.2) -> DataFrame:
    """Frequent itemsets of space-separated transactions; text lines to ``itemsets_text``."""
    tx = mining.text_transactions(lines)
    itemsets = mining.mine(tx, min_support, 1.0, location=f"{out}/itemsets").itemsets
    write_lines(itemsets, f"{out}/itemsets_text", format_itemset(F.col("items"), F.col("freq")))
    return itemsets


def diabetes_classifier_job(patients: DataFrame, out: str, max_iter: int = 100) -> DataFrame:
    """Train on the keyed 60% split and count correct test predictions.

    Writes the coefficients (``coefficients``) and the label mapping (``labels``);
    returns one row ``(train_rows, test_rows, dropped_rows, correct)``.
    """
    trained = clf.train_classifier(patients, max_iter=max_iter)
    write_table(clf.coefficients(trained), f"{out}/coefficients")
    write_table(trained.labels, f"{out}/labels")
    preds = write_table(clf.holdout_predictions(trained), f"{out}/predictions")
    usable = clf.complete_rows(patients) & F.col("diabet").isNotNull()
    in_train = clf.split_bucket(F.col("patient_id")) < clf.TRAIN_PERCENT
    counts = patients.agg(
        F.count_if(usable & in_train).alias("train_rows"),
        F.count_if(~usable).alias("dropped_rows"),
    )
    scored = preds.agg(
        F.count("*").alias("test_rows"),
        F.count_if(F.col("label") == F.col("prediction")).alias("correct"),
    )
    # Two one-row aggregates side by side: a join on a constant key of one row each.
    summary = counts.withColumn("_k", F.lit(1)).join(scored.withColumn("_k", F.lit(1)), "_k").select(
        "train_rows", "test_rows", "dropped_rows", "correct"
    )
    return write_table(summary, f"{out}/summary")


def validate_retail(retail: DataFrame) -> DataFrame:
    """Retail rows with ``invoice_ts``, ``is_cancellation`` and a NULL-or-text ``reason``."""
    ts = parse_invoice_ts(F.col("invoice_date"))
    reason = (
        F.when(F.col("invoice_no").isNull(), F.lit("missing invoice_no"))
        .when(F.col("stock_code").isNull(), F.lit("missing stock_code"))
        .when(F.col("quantity").isNull(), F.lit("missing quantity"))
        .when(F.col("unit_price").isNull(), F.lit("missing unit_price"))
        .when(ts.isNull(), F.lit("bad invoice_date"))
    )
    return retail.select(
        "*",
        ts.alias("invoice_ts"),
        ret.is_cancellation("invoice_no").alias("is_cancellation"),
        reason.alias("reason"),
    )


RETAIL_OUTPUT_COLUMNS = [
    "invoice_no", "stock_code", "description", "quantity", "invoice_date",
    "unit_price", "customer_id", "country", "invoice_ts", "is_cancellation",
]

INGESTED_SCHEMA = T.StructType(
    [
        *RETAIL_SCHEMA.fields,
        T.StructField("invoice_ts", T.TimestampType()),
        T.StructField("is_cancellation", T.BooleanType()),
        T.StructField("reason", T.StringType()),
        T.StructField("status", T.StringType()),
    ]
)


def split_valid(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows with the output columns, quarantined rows with their ``reason``)."""
    good = checked.where(F.col("reason").isNull()).select(*RETAIL_OUTPUT_COLUMNS)
    bad = checked.where(F.col("reason").isNotNull()).drop("invoice_ts", "is_cancellation")
    return good, bad


def with_status(checked: DataFrame) -> DataFrame:
    """Validated rows with ``status`` = ``clean`` or ``quarantine``."""
    return checked.withColumn(
        "status", F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    )


def write_by_status(checked: DataFrame, path: str, mode: str) -> None:
    """Write validated rows into the folders ``status=clean`` and ``status=quarantine`` of ``path``.

    A task keeps a file open in both folders.  Otherwise Spark would first sort all its
    rows by status, in memory that grows with the input file's row groups.
    """
    conf, key = checked.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    previous = conf.get(key)
    conf.set(key, "2")
    try:
        with_status(checked).write.mode(mode).partitionBy("status").parquet(path)
    finally:
        conf.set(key, previous)


def retail_ingest_job(retail: DataFrame, out: str) -> DataFrame:
    """Validate typed retail lines; valid rows are the clean table, the rest quarantined.

    One pass: every row is validated once and written once into ``rows``, partitioned
    by ``status`` -- ``rows/status=clean`` holds the typed valid rows and
    ``rows/status=quarantine`` the invalid ones with their ``reason``.  Each side is read
    back by partition pruning.
    """
    write_by_status(validate_retail(retail), f"{out}/rows", "overwrite")
    return read_clean(retail.sparkSession, f"{out}/rows")


def read_clean(spark: SparkSession, rows: str) -> DataFrame:
    """The valid rows of an ingest output, with the ten output columns."""
    return spark.read.schema(INGESTED_SCHEMA).parquet(rows).where(F.col("status") == "clean").select(*RETAIL_OUTPUT_COLUMNS)


def read_quarantine(spark: SparkSession, rows: str) -> DataFrame:
    """The quarantined rows of an ingest output: the eight input columns and ``reason``."""
    cols = [c for c in RETAIL_OUTPUT_COLUMNS if c not in ("invoice_ts", "is_cancellation")]
    return spark.read.schema(INGESTED_SCHEMA).parquet(rows).where(F.col("status") == "quarantine").select(*cols, "reason")


def activity_ingest_job(activities: DataFrame, out: str) -> DataFrame:
    """One row per activity id (redelivered copies dropped), written to ``activities``."""
    return write_table(act.distinct_activities(activities), f"{out}/activities")



def text_file_load_job(spark: SparkSession, path: str, out: str) -> DataFrame:
    """Lines of all text files at ``path``, numbered in file order, written to ``lines``."""
    return write_table(read_numbered_lines(spark, path, "file_line"), f"{out}/lines")


def patients_csv_load_job(spark: SparkSession, path: str, out: str) -> DataFrame:
    """Records of the screening CSV at ``path``, numbered in file order, written to ``records``."""
    return write_table(read_patients_csv(spark, path, "record_no"), f"{out}/records")


def retail_csv_export_job(retail: DataFrame, out: str) -> DataFrame:
    """Retail lines as semicolon-separated text in ``export``, loaded back with the declared schema."""
    write_csv(retail.select(RETAIL_SCHEMA.names), f"{out}/export", RETAIL_HEADER, sep=";")
    return read_csv(retail.sparkSession, f"{out}/export", RETAIL_SCHEMA, sep=";", multi_line=True)


def activities_json_load_job(spark: SparkSession, path: str, out: str, view: str = "tweets") -> DataFrame:
    """Nested JSON Lines at ``path``, with the schema found in them, written to ``activities``.

    The session's SQL queries see the loaded table under the name ``view``.
    """
    loaded = write_table(read_json_in_order(spark, path), f"{out}/activities")
    loaded.createOrReplaceTempView(view)
    return loaded


def headerless_tsv_load_job(spark: SparkSession, path: str, out: str) -> DataFrame:
    """What each column of tab-separated text at ``path`` holds, written to ``columns``.

    The records are written to ``records``, with the types that were found.
    """
    texts = read_tsv_texts(spark, path)
    columns = write_table(profile_columns(texts), f"{out}/columns")
    write_table(with_types(texts, columns), f"{out}/records")
    return columns


def patients_imputation_job(patients: DataFrame, out: str) -> DataFrame:
    """Patients with their missing measurements filled in; medians and missing values to ``medians``."""
    medians = write_table(imputation.feature_medians(patients), f"{out}/medians")
    usual = {row.feature: row.median for row in medians.collect()}
    filled = imputation.filled_patients(patients, {feature: usual.get(feature) for feature in clf.PATIENT_FEATURES})
    return write_table(filled, f"{out}/patients")


def classifier_tuning_job(patients: DataFrame, out: str) -> DataFrame:
    """Cross-validated log-loss of each penalty setting: ``(reg, mix, scored, log_loss)``.

    The best setting is written to ``best``, its model of all rows to ``coefficients``.
    """
    spark = patients.sparkSession
    penalties, model = clf.compare_penalties(patients)
    compared = spark.createDataFrame([vars(p) for p in penalties], "reg double, mix double, scored long, log_loss double")
    compared = write_table(compared, f"{out}/penalties")
    write_table(compared.orderBy("log_loss", "reg", "mix").limit(1), f"{out}/best")
    write_table(clf.model_terms(spark, model), f"{out}/coefficients")
    return compared
