"""Streaming jobs: any batching, redelivery across batches, and restarts from a checkpoint."""

import os
from datetime import datetime
import shutil

from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tallyworks import catalog
from tallyworks.operators import activities as A
from tallyworks.operators import retail as R
from tallyworks.operators import words as W
from tallyworks.plans import jobs
from tallyworks.sources import io
from tallyworks.sources.schemas import ACTIVITY_SCHEMA, LINES_SCHEMA, RETAIL_SCHEMA
from tallyworks.streaming import activity_streams as S
from tallyworks.streaming import retail_streams as RS
from tallyworks.streaming import text_streams as TS
from tallyworks.streaming.common import file_stream


def _split_into_files(df, folder, parts, redeliver=None):
    """Write ``df`` as ``parts`` files, plus one more file re-sending ``redeliver`` rows."""
    (df.repartition(parts) if parts else df).write.parquet(folder + "_all")
    files = sorted(f for f in os.listdir(folder + "_all") if f.endswith(".parquet"))
    if redeliver is not None:
        redeliver.coalesce(1).write.parquet(folder + "_again")
        again = [f for f in os.listdir(folder + "_again") if f.endswith(".parquet")][0]
        files.append(("again", again))
    return files


def _stage(folder, files, upto):
    os.makedirs(folder, exist_ok=True)
    for i, f in enumerate(files[:upto]):
        src = os.path.join(folder + "_again", f[1]) if isinstance(f, tuple) else os.path.join(folder + "_all", f)
        dst = os.path.join(folder, f"part-{i:04d}.parquet")
        if not os.path.exists(dst):
            shutil.copyfile(src, dst)
            # Files arrive in order: the stream source takes the oldest file first.
            os.utime(dst, (1_700_000_000 + i, 1_700_000_000 + i))


def _run_in_two_stops(spark, scratch, df, schema, start, redeliver=None, parts=4):
    src = os.path.join(scratch, "src")
    files = _split_into_files(df, src, parts, redeliver)
    half = len(files) // 2
    for upto in (half, len(files)):
        _stage(src, files, upto)
        start(file_stream(spark, src, schema, max_files_per_trigger=1))


def test_hashtag_counts_stream_counts_each_activity_once(spark, sf001, scratch):
    acts = catalog.activities(spark, sf001)
    table, ck = os.path.join(scratch, "t"), os.path.join(scratch, "ck")
    _run_in_two_stops(spark, scratch, acts, ACTIVITY_SCHEMA,
                      lambda s: S.hashtag_counts_stream(s, table, ck), redeliver=acts.limit(300))
    got = {r["tag"]: r["occurrences"] for r in S.read_hashtag_counts(spark, table).collect()}
    want = {r["tag"]: r["occurrences"] for r in A.hashtag_counts(A.distinct_activities(acts)).collect()}
    assert got == want


def test_mention_counts_and_accounts_stream(spark, sf001, scratch):
    acts = catalog.activities(spark, sf001)
    t1, t2 = os.path.join(scratch, "m"), os.path.join(scratch, "a")

    def start(s):
        S.mention_counts_stream(s, t1, os.path.join(scratch, "ck1"))

    _run_in_two_stops(spark, scratch, acts, ACTIVITY_SCHEMA, start, redeliver=acts.limit(200))
    got = {r["user_name"]: r["occurrences"] for r in S.read_mention_counts(spark, t1).collect()}
    want = {r["user_name"]: r["occurrences"] for r in A.mention_counts(A.distinct_activities(acts)).collect()}
    assert got == want

    src = os.path.join(scratch, "src")
    S.account_activity_upsert(file_stream(spark, src, ACTIVITY_SCHEMA, 1), t2, os.path.join(scratch, "ck2"))
    table = {r["actor_id"]: tuple(r)[1:] for r in S.read_account_table(spark, t2).collect()}
    once = A.distinct_activities(acts).where(F.col("actor.id").isNotNull())
    named = once.where(F.col("actor.displayName").isNotNull())
    latest = {r[0]: r[1] for r in named.groupBy(F.col("actor.id")).agg(
        F.max(F.struct("postedTime", "id", F.col("actor.displayName").alias("n"))).getField("n")).collect()}
    expect = once.groupBy(F.col("actor.id").alias("a")).agg(F.count("*"), F.min("postedTime"), F.max("postedTime")).collect()
    assert len(table) == len(expect)
    for r in expect:
        assert table[r[0]] == (r[1], r[2], r[3], latest.get(r[0]))


def test_hourly_counts_include_late_rows(spark, sf001, scratch):
    acts = io.read_table(spark, sf001, "activities", ACTIVITY_SCHEMA)
    table, ck = os.path.join(scratch, "t"), os.path.join(scratch, "ck")
    # Files cut in the table's own row order, which carries its late deliveries.
    ordered = acts.withColumn("_row", F.col("_metadata.row_index"))
    in_order = ordered.repartitionByRange(6, "_row").sortWithinPartitions("_row").drop("_row")
    final = os.path.join(scratch, "final")

    def start(s):
        S.hourly_hashtag_counts_stream(s, table, ck)
        S.final_hashtag_hours_stream(s, final, os.path.join(scratch, "ck-final"))

    _run_in_two_stops(spark, scratch, in_order, ACTIVITY_SCHEMA, start, parts=None)
    got = {(r[0], r[1]): r[2] for r in S.read_hourly_counts(spark, table).collect()}
    uses = A.hashtag_texts(A.distinct_activities(acts), keep=["postedTime"])
    want = {(r[0], r[1]): r[2] for r in uses.groupBy(F.date_trunc("hour", "postedTime"), "tag").count().collect()}
    assert got == want
    published = [(r[0], r[1], r[2]) for r in spark.read.parquet(final).collect()]
    assert len(published) == len({(h, t) for h, t, _ in published}) > 0
    assert all(want[(h, t)] == c for h, t, c in published)
    newest = max(h for h, _ in want)
    assert all(h < newest for h, _, _ in published)


def test_dedupe_stream_writes_each_activity_once(spark, data_root, scratch):
    acts = catalog.activities(spark, os.path.join(data_root, "odd"))
    table, ck = os.path.join(scratch, "t"), os.path.join(scratch, "ck")
    _run_in_two_stops(spark, scratch, acts, ACTIVITY_SCHEMA,
                      lambda s: S.activity_dedupe_stream(s, table, ck), redeliver=acts.limit(100))
    out = spark.read.schema(ACTIVITY_SCHEMA).parquet(table)
    assert out.count() == out.select("id").distinct().count() == acts.select("id").distinct().count()


def test_retail_streams(spark, data_root, scratch):
    retail = catalog.retail_lines(spark, os.path.join(data_root, "odd"))
    rows = os.path.join(scratch, "rows")
    dic, baskets = os.path.join(scratch, "dict"), os.path.join(scratch, "baskets")

    def start(s):
        RS.retail_ingest_stream(s, rows, os.path.join(scratch, "ck1"))
        RS.item_dictionary_merge(s, dic, os.path.join(scratch, "ck2"))
        RS.retail_baskets_upsert(s, baskets, os.path.join(scratch, "ck3"))

    _run_in_two_stops(spark, scratch, retail, RETAIL_SCHEMA, start, parts=5)
    good = jobs.read_clean(spark, rows)
    bad = jobs.read_quarantine(spark, rows)
    assert good.count() + bad.count() == retail.count()
    want_good, _ = jobs.split_valid(jobs.validate_retail(retail))
    assert good.exceptAll(want_good).count() == 0 and want_good.exceptAll(good).count() == 0
    got_dict = {tuple(r) for r in RS.read_dictionary(spark, dic).collect()}
    assert got_dict == {tuple(r) for r in R.item_dictionary(retail).collect()}
    got_b = {r["invoice_no"]: (r["items"], r["lines"]) for r in RS.read_baskets(spark, baskets).collect()}
    want = {}
    for invoice, code in retail.select("invoice_no", "stock_code").collect():
        if invoice is not None:
            want.setdefault(invoice, []).extend([code] if code is not None else [])
    assert got_b == {invoice: (sorted(set(codes)), len(codes)) for invoice, codes in want.items()}


def test_word_count_stream(spark, sf0001, scratch):
    lines = catalog.text_table(spark, sf0001, "product_text")
    table, ck = os.path.join(scratch, "t"), os.path.join(scratch, "ck")
    _run_in_two_stops(spark, scratch, lines, LINES_SCHEMA, lambda s: TS.word_count_stream(s, table, ck))
    got = {r["word"]: r["occurrences"] for r in TS.read_word_counts(spark, table).collect()}
    want = {r["word"]: r["occurrences"] for r in W.line_word_count(lines).collect()}
    assert got == want


def test_a_batch_run_again_after_a_crash_counts_once(spark, scratch):
    lines = spark.createDataFrame([(i, f"made up line {i % 7}") for i in range(90)], "line_no long, line string")
    table, ck = os.path.join(scratch, "t"), os.path.join(scratch, "ck")

    def start(s):
        TS.word_count_stream(s, table, ck)

    _run_in_two_stops(spark, scratch, lines, LINES_SCHEMA, start, parts=3)
    # The last batch wrote its rows, but the crash came before it was noted as done.
    for name in ("2", ".2.crc"):
        os.remove(os.path.join(ck, "commits", name))
    rows = spark.read.parquet(table).where("batch = 2").count()
    start(file_stream(spark, os.path.join(scratch, "src"), LINES_SCHEMA, 1))
    assert spark.read.parquet(table).where("batch = 2").count() == 2 * rows > 0
    got = {r["word"]: r["occurrences"] for r in TS.read_word_counts(spark, table).collect()}
    assert got == {r["word"]: r["occurrences"] for r in W.line_word_count(lines).collect()}


def test_running_tables_can_be_read_before_any_data(spark, scratch):
    os.makedirs(f"{scratch}/src")
    lines = file_stream(spark, f"{scratch}/src", LINES_SCHEMA)
    TS.word_count_stream(lines, f"{scratch}/t", f"{scratch}/ck")
    counts = TS.read_word_counts(spark, f"{scratch}/t")
    assert counts.columns == ["word", "occurrences"] and counts.count() == 0


def test_streams_read_their_own_table_only(spark, sf0001, scratch):
    lines = spark.createDataFrame([(i, f"made up line {i}") for i in range(50)], "line_no long, line string")
    lines.repartition(2).write.parquet(f"{scratch}/folder/product_text.parquet")
    lines.write.parquet(f"{scratch}/folder/product_text.parquet_old")
    os.makedirs(f"{scratch}/file")
    part = next(f for f in os.listdir(f"{scratch}/folder/product_text.parquet_old") if f.endswith(".parquet"))
    for name in ("product_text.parquet", "product_text.parquet_old"):
        shutil.copyfile(f"{scratch}/folder/product_text.parquet_old/{part}", f"{scratch}/file/{name}")
    one = spark.read.parquet(f"{scratch}/file/product_text.parquet").count()
    for tables_dir, rows in ((f"{scratch}/folder", 50), (f"{scratch}/file", one)):
        counts = {r["word"]: r["occurrences"] for r in catalog.word_count_stream(spark, tables_dir).collect()}
        assert counts["made"] == rows


def test_streamed_retail_rows_are_written_without_sorting_them(spark, sf0001, scratch, monkeypatch):
    key, seen, write = "spark.sql.maxConcurrentOutputFileWriters", [], DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, *args: (seen.append(self._spark.conf.get(key)), write(self, *args)))
    source = file_stream(spark, catalog.only(catalog.table_path(sf0001, "retail_lines")), RETAIL_SCHEMA)
    RS.retail_ingest_stream(source, f"{scratch}/rows", f"{scratch}/ck")
    assert seen == ["2"]
