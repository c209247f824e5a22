"""Readers and writers: round trips through CSV, TSV, JSON and text files."""

import os

import pytest
from pyspark.sql import functions as F

from tallyworks import catalog
from tallyworks.operators import activities as A
from tallyworks.operators.ranking import ranked_all
from tallyworks.plans import jobs
from tallyworks.sources import io
from tallyworks.sources.schemas import ACTIVITY_SCHEMA, RETAIL_SCHEMA


def test_csv_round_trip_keeps_nulls_and_quoted_separators(spark, data_root, scratch):
    retail = catalog.retail_lines(spark, os.path.join(data_root, "odd"))
    path = os.path.join(scratch, "retail_csv")
    (retail.write.option("header", True).option("sep", ";")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    back = io.read_csv(spark, path, RETAIL_SCHEMA, sep=";")
    assert back.count() == retail.count()
    # Empty strings cannot survive CSV (they read back as NULL); everything else does.
    clean = retail.select([F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) if t == "string" else F.col(c)
                           for c, t in retail.dtypes])
    assert back.exceptAll(clean).count() == 0
    assert back.where(F.col("description").contains(",")).count() > 0


def test_inferred_csv_and_headerless_tsv(spark, scratch):
    path = os.path.join(scratch, "t.tsv")
    with open(path, "w", encoding="utf-8") as fh:
        # Made-up passenger-like rows: a comma inside a field, empty fields, a quoted field.
        fh.write("1\tAllen, Mr\t22.5\n2\t\t\n3\t\"Quoted\"\t7\n")
    df = io.read_tsv_headerless(spark, path)
    assert df.columns == ["_c0", "_c1", "_c2"]
    rows = df.orderBy("_c0").collect()
    assert rows[0]["_c1"] == "Allen, Mr" and rows[1]["_c1"] is None and rows[2]["_c1"] == "Quoted"
    assert dict(df.dtypes)["_c2"] == "double"


def test_columns_of_unknown_text_get_the_types_that_fit(spark):
    texts = spark.createDataFrame(
        [("010", "3000000000", "1e5", "NaN", "1", None, "٣"), ("-2147483648", "-1", ".5", "-Infinity", "1x", None, "3"), (None, "1", "2", "7", "2", None, "3")],
        "a string, b string, c string, d string, e string, f string, g string",
    )
    found = {row.column_name: tuple(row)[1:] for row in io.profile_columns(texts).collect()}
    assert [found[name][0] for name in "abcdefg"] == ["int", "bigint", "double", "double", "string", "string", "string"]
    assert found["a"][1:] == (2, 1, 2) and found["f"][1:] == (0, 3, 0) and found["g"][1:] == (3, 0, 2)


def test_json_without_a_declared_schema(spark, sf0001, scratch):
    acts = catalog.activities(spark, sf0001)
    path = os.path.join(scratch, "json")
    acts.repartition(3).write.options(ignoreNullFields=False, timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(path)
    loaded = jobs.activities_json_load_job(spark, path, os.path.join(scratch, "out"))
    assert loaded.schema == ACTIVITY_SCHEMA
    assert loaded.exceptAll(acts).count() == acts.exceptAll(loaded).count() == 0
    assert spark.sql("SELECT count(*) FROM tweets").first()[0] == acts.count()


def test_key_order_is_taken_from_the_first_lines(spark):
    # Made-up lines; those after the first partition can't be read.
    line = F.when(F.col("id") < 2000, F.lit('{"b": {"z": 1, "y": [{"d": 1, "c": 2}]}, "a": null}')).otherwise(F.raise_error(F.lit("read too far")))
    lines = spark.range(0, 4000, 1, 2).select(line.alias("value"))
    found = io.first_keys(lines, ["$", "$['b']", "$['b']['y'][0]"])
    assert found == {"$": ["b", "a"], "$['b']": ["z", "y"], "$['b']['y'][0]": ["d", "c"]}


def test_json_fields_keep_their_order_where_objects_come_late_or_never(spark, scratch):
    # Made-up lines, blank and repeated ones among them: one object after thousands of nulls, one not first in its array.
    path = os.path.join(scratch, "late.json")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('{"n": 1, "late": null, "hidden": null}\n\n' * 3000)
        fh.write('{"n": 2, "late": {"z": "x", "a": null}, "hidden": [null, {"q": 1, "p": 2}]}\n{"n": 3, "late": {"a": 1, "z": "y"}}\n')
    loaded = io.read_json_in_order(spark, path)
    assert loaded.schema.simpleString() == "struct<n:bigint,late:struct<z:string,a:bigint>,hidden:array<struct<p:bigint,q:bigint>>>"
    assert loaded.count() == 3002
    assert [tuple(row.late) for row in loaded.where("n > 1").orderBy("n").collect()] == [("x", None), ("y", 1)]


def test_headerless_text_survives_as_a_table(spark, scratch):
    rows = [("a\tb", 1, 0.5), ('say "hi"\nthere ', None, 1e300), (None, 3, None), (" x", 3, 2.0)]
    frame = spark.createDataFrame(rows, "t string, n int, d double")
    options = {"sep": "\t", "escape": '"', "nullValue": "", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    frame.write.options(**options).csv(os.path.join(scratch, "tsv"))
    jobs.headerless_tsv_load_job(spark, os.path.join(scratch, "tsv"), os.path.join(scratch, "out"))
    loaded = spark.read.parquet(os.path.join(scratch, "out", "records"))
    assert [kind for _, kind in loaded.dtypes] == ["string", "int", "double"]
    assert sorted(map(tuple, loaded.collect()), key=repr) == sorted(rows, key=repr)


def test_json_round_trip_with_declared_schema(spark, sf0001, scratch):
    acts = catalog.activities(spark, sf0001)
    path = os.path.join(scratch, "acts_json")
    acts.write.json(path)
    back = io.read_json(spark, path, ACTIVITY_SCHEMA)
    assert back.schema == ACTIVITY_SCHEMA
    a = {tuple(r) for r in A.mention_counts(back).collect()}
    b = {tuple(r) for r in A.mention_counts(acts).collect()}
    assert a == b and len(a) > 0


def test_read_lines_keeps_file_order(spark, scratch):
    path = os.path.join(scratch, "lines.txt")
    texts = [f"line {i}" for i in range(5000)] + ["", "  last"]
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(texts))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = [r["line"] for r in io.read_lines(spark, path).orderBy("pos").collect()]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == texts


def test_write_lines_in_order_and_over_earlier_output(spark, scratch):
    path = os.path.join(scratch, "out")
    df = spark.createDataFrame([(i, f"v{i}") for i in range(20)], "k int, line string")
    io.write_lines(df, path, order_by=[F.col("k")])
    parts = sorted(f for f in os.listdir(path) if f.startswith("part-"))
    lines = []
    for part in parts:
        with open(os.path.join(path, part), encoding="utf-8") as fh:
            lines.extend(fh.read().splitlines())
    assert lines == [f"v{i}" for i in range(20)]
    io.write_lines(df.where("k < 3"), path)
    assert spark.read.text(path).count() == 3


def test_sql_over_views(spark, sf0001):
    acts = catalog.activities(spark, sf0001)
    df = io.sql_over_views(spark, "SELECT count(*) AS n FROM {a} WHERE actor.displayName IS NOT NULL", a=acts)
    assert df.first()["n"] == acts.where(F.col("actor.displayName").isNotNull()).count()
    assert io.preview(acts, 5, [F.col("id")]).count() == 5


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_numbers_are_dense_and_in_file_order(spark, scratch, adaptive):
    # Made-up lines and screening records, in three files each.
    files, lines, records = 3, [f"{i} {'x' * (i % 40)}" for i in range(300_000)], 300_000
    header = "pregnancy,glucose,arterial pressure,thickness of TC,insulin,body mass index,heredity,age,diabet\n"
    for kind in ("text", "csv"):
        os.makedirs(os.path.join(scratch, kind))
        for part in range(files):
            with open(os.path.join(scratch, kind, f"part-{part}"), "w", encoding="utf-8") as fh:
                if kind == "text":
                    fh.write("".join(f"{line}\n" for line in lines[part * 100_000 : (part + 1) * 100_000]))
                else:
                    fh.write(header + "".join(f"{i},,,,,,,,\n" for i in range(part * 100_000, (part + 1) * 100_000)))
    settings = {"spark.sql.files.maxPartitionBytes": "200000", "spark.sql.adaptive.enabled": adaptive, "spark.sql.exchange.reuse": adaptive}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        numbered = io.read_numbered_lines(spark, os.path.join(scratch, "text")).collect()
        patients = io.read_patients_csv(spark, os.path.join(scratch, "csv")).select("patient_id", "pregnancy").collect()
        ranked = ranked_all(spark.range(200_000).select((-F.col("id")).alias("v")).repartition(9), [F.col("v")]).collect()
    finally:
        for name in settings:
            spark.conf.unset(name)
    assert sorted(map(tuple, numbered)) == [(i + 1, line) for i, line in enumerate(lines)]
    assert sorted(map(tuple, patients)) == [(i + 1, i) for i in range(records)]
    assert sorted(map(tuple, ranked)) == [(i + 1, i - 199_999) for i in range(200_000)]


def test_from_rows(spark):
    assert io.from_rows(spark, [(1, "a"), (2, None)], "n int, s string").collect() == [(1, "a"), (2, None)]


def test_patients_csv(spark, scratch):
    path = os.path.join(scratch, "patients.csv")
    # Made-up screening rows in the CSV layout with spaced header names; one empty field.
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("pregnancy,glucose,arterial pressure,thickness of TC,insulin,body mass index,heredity,age,diabet\n")
        fh.write("6,148,72,35,0,33.6,0.627,50,1\n1,85,66,29,0,26.6,0.351,31,0\n8,183,64,,0,23.3,0.672,32,1\n")
    df = io.read_patients_csv(spark, path)
    rows = df.orderBy("patient_id").collect()
    assert [r["patient_id"] for r in rows] == [1, 2, 3]
    assert rows[0]["arterial_pressure"] == 72 and rows[2]["thickness_of_tc"] is None
    assert rows[1]["body_mass_index"] == 26.6 and rows[1]["diabet"] == 0
