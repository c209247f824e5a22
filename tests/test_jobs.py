"""Batch jobs: outputs written, replaced on re-run, and consistent with the queries."""

import glob
import os

from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tallyworks import catalog
from tallyworks.plans import jobs


def _text(path):
    out = []
    for part in sorted(glob.glob(os.path.join(path, "part-*"))):
        with open(part, encoding="utf-8") as fh:
            out.extend(fh.read().splitlines())
    return out


def test_jobs_replace_their_output_and_nothing_else(spark, sf0001, scratch):
    runs = [
        (jobs.word_count_job, catalog.text_table(spark, sf0001, "product_text"), "lines"),
        (jobs.numbers_report_job, catalog.text_table(spark, sf0001, "number_lines"), "report"),
    ]
    for job, lines, text in runs:
        out = os.path.join(scratch, job.__name__)
        os.makedirs(out)
        with open(os.path.join(out, "notes.txt"), "w", encoding="utf-8") as fh:
            fh.write("someone else's file")
        job(lines, out)
        few = job(lines.where("line_no % 3 = 0"), out)
        assert few.count() == len(_text(os.path.join(out, text)))
        assert set(few.collect()) == set(job(lines.where("line_no % 3 = 0"), os.path.join(scratch, "fresh")).collect())
        assert os.path.exists(os.path.join(out, "notes.txt"))
    retail = catalog.retail_lines(spark, sf0001)
    jobs.retail_ingest_job(retail, os.path.join(scratch, "retail"))
    assert jobs.retail_ingest_job(retail.limit(0), os.path.join(scratch, "retail")).count() == 0


def test_ingested_rows_are_written_without_sorting_them(spark, sf0001, scratch, monkeypatch):
    key, seen, write = "spark.sql.maxConcurrentOutputFileWriters", [], DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, *args: (seen.append(spark.conf.get(key)), write(self, *args)))
    before, retail = spark.conf.get(key), catalog.retail_lines(spark, sf0001)
    good = jobs.retail_ingest_job(retail, os.path.join(scratch, "retail"))
    assert seen == ["2"] and spark.conf.get(key) == before
    assert good.count() + jobs.read_quarantine(spark, os.path.join(scratch, "retail", "rows")).count() == retail.count()


def test_word_count_job_writes_one_line_per_word(spark, sf0001, scratch):
    counts = jobs.word_count_job(catalog.text_table(spark, sf0001, "product_text"), scratch)
    text = _text(os.path.join(scratch, "lines"))
    assert sorted(text) == sorted(f"({r['word']},{r['occurrences']})" for r in counts.collect())


def test_numbers_report_job_text_order(spark, sf0001, scratch):
    lines = catalog.text_table(spark, sf0001, "number_lines")
    report = jobs.numbers_report_job(lines, scratch)
    text = _text(os.path.join(scratch, "report"))
    ordered = [r["line"] for r in report.orderBy("section", "is_data", "pos").collect()]
    assert text == ordered
    rejected = spark.read.parquet(os.path.join(scratch, "rejected")).count()
    valid = catalog.int_rows(spark, sf0001).count()
    assert rejected + valid == lines.count()


def test_keyed_tally_job_law(spark, sf0001, scratch):
    lines = catalog.text_table(spark, sf0001, "tally_lines")
    totals = jobs.keyed_tally_job(lines, scratch)
    rejected = spark.read.parquet(os.path.join(scratch, "rejected")).count()
    assert totals.agg(F.sum("records")).first()[0] + rejected == lines.count()


def test_market_basket_job_outputs(spark, sf0001, scratch):
    retail = catalog.retail_lines(spark, sf0001)
    named = jobs.market_basket_rules_job(retail, scratch)
    rows = named.collect()
    keys = [(-r["confidence"], r["antecedent"], r["consequent"]) for r in rows]
    assert keys == sorted(keys) and len(rows) > 0
    rule_lines = _text(os.path.join(scratch, "rules_text"))
    assert len(rule_lines) == len(rows)
    assert rule_lines[0].startswith("[") and " => [" in rule_lines[0]
    itemset_lines = _text(os.path.join(scratch, "itemsets_text"))
    assert len(itemset_lines) == catalog.retail_frequent_itemsets(spark, sf0001).count()


def test_diabetes_job(spark, sf001, scratch):
    patients = catalog.patients(spark, sf001)
    row = jobs.diabetes_classifier_job(patients, scratch).first()
    assert row["train_rows"] + row["test_rows"] + row["dropped_rows"] == patients.count()
    coefs = spark.read.parquet(os.path.join(scratch, "coefficients")).count()
    assert coefs == 9
    assert spark.read.parquet(os.path.join(scratch, "labels")).count() == 2


def test_retail_ingest_job_partitions_rows(spark, data_root, scratch):
    retail = catalog.retail_lines(spark, os.path.join(data_root, "odd"))
    clean = jobs.retail_ingest_job(retail, scratch)
    quarantine = jobs.read_quarantine(spark, os.path.join(scratch, "rows"))
    assert clean.count() + quarantine.count() == retail.count()
    assert quarantine.where("reason IS NULL").count() == 0
    assert clean.where("invoice_ts IS NULL OR quantity IS NULL").count() == 0
    assert set(clean.columns) == set(jobs.RETAIL_OUTPUT_COLUMNS)


def test_activity_ingest_job_is_idempotent(spark, data_root, scratch):
    acts = catalog.activities(spark, os.path.join(data_root, "odd"))
    once = jobs.activity_ingest_job(acts, os.path.join(scratch, "a"))
    twice = jobs.activity_ingest_job(once, os.path.join(scratch, "b"))
    n = acts.select("id").distinct().count()
    assert once.count() == n == twice.count()
    assert once.exceptAll(twice).count() == 0


def test_activity_report_job_sections(spark, sf001, scratch):
    acts = catalog.activities(spark, sf001)
    report = jobs.activity_report_job(acts, scratch)
    sizes = {r["section"]: r["n"] for r in report.groupBy("section").agg(F.count("*").alias("n")).collect()}
    assert sizes == {"top_mentions": 10, "rarest_hashtags": 20, "top_languages": 10, "top_users": 20}
    langs = [r["item"] for r in report.where("section = 'top_languages'").collect()]
    assert all(x.startswith("[") and x.endswith("]") for x in langs)
