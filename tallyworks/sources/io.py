"""Readers and writers.

Readers accept a declared schema, so that no inference pass runs over the data; writers
replace the folder of their own output, so that batch jobs can be run again.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from tallyworks.operators.ranking import numbered
from tallyworks.plans.storage import Workspace
from tallyworks.sources.schemas import PATIENT_SCHEMA


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named parquet table inside a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read the parquet table ``name`` from ``tables_dir``.

    With ``schema`` the declared columns are selected and cast, so later operators can
    rely on names and types even if the file carries extra columns.
    """
    df = spark.read.parquet(table_path(tables_dir, name))
    if schema is None:
        return df
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per text line: ``(pos, line)``.

    ``pos`` is sortable in file order -- (file, split start, row id within the split) --
    but it is not a dense line number; ``read.text`` is splittable, so large files are
    read in parallel.
    """
    df = spark.read.text(path)
    pos = F.struct(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"),
    )
    return df.select(pos.alias("pos"), F.col("value").alias("line"))


def from_rows(spark: SparkSession, rows: list[tuple], schema: StructType | str) -> DataFrame:
    """A small literal table (report titles, sample transactions) with an explicit schema."""
    return spark.createDataFrame(rows, schema)


def _numbered_rows(rows: DataFrame, columns: list[str], number: str) -> DataFrame:
    """``columns`` of rows read from files, with a dense 1-based ``number`` in file order.

    Files are read in parallel splits.  The rows are written once with their file, split and
    place in it, so the numbers can't differ from one pass to the next.
    """
    placed = rows.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),
        *columns,
    )
    stored = Workspace(rows.sparkSession, "numbered-rows").keep(placed, "rows")
    return numbered(stored, ["file", "block"], columns, number)


def read_numbered_lines(spark: SparkSession, path: str, number: str = "line_no") -> DataFrame:
    """``(line_no, line)``: text lines with dense 1-based numbers, over all files in name order."""
    return _numbered_rows(spark.read.text(path).withColumnRenamed("value", "line"), ["line"], number)


def read_patients_csv(spark: SparkSession, path: str, number: str = "patient_id") -> DataFrame:
    """The screening CSV (eight measurements and the class, header names with spaces).

    Columns are taken by position under the snake-case names the classifier uses, and
    each row gets ``patient_id``, its dense 1-based position over all files in name order.
    """
    csv_schema = StructType([f for f in PATIENT_SCHEMA.fields if f.name != "patient_id"])
    return _numbered_rows(read_csv(spark, path, csv_schema), csv_schema.names, number)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    sep: str = ",",
    header: bool = True,
    multi_line: bool = False,
) -> DataFrame:
    """CSV with a declared schema; empty fields are NULL and quoted separators are kept.

    With ``multi_line``, quoted values may hold line breaks and doubled quotes.
    """
    reader = spark.read.options(multiLine=True, escape='"') if multi_line else spark.read
    return (
        reader.option("header", header)
        .option("sep", sep)
        .option("nullValue", "")
        .option("mode", "PERMISSIVE")
        .schema(schema)
        .csv(path)
    )


def read_csv_inferred(spark: SparkSession, path: str, sep: str = ",", header: bool = True) -> DataFrame:
    """CSV with inferred column types (one extra pass over the data); empty fields are NULL.

    Inference turns codes such as ``010`` into numbers, so production readers should
    prefer :func:`read_csv` with a declared schema.
    """
    return (
        spark.read.option("header", header)
        .option("sep", sep)
        .option("inferSchema", True)
        .option("nullValue", "")
        .csv(path)
    )


def read_tsv_texts(spark: SparkSession, path: str) -> DataFrame:
    """Tab-separated text without a header, as text columns ``_c0``, ``_c1``, ...; empty fields are NULL.

    Quoted values may hold tabs, line breaks and doubled quotes, and keep their blanks.
    """
    return (
        spark.read.options(sep="\t", header=False, multiLine=True, escape='"', nullValue="", emptyValue="")
        .options(ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
        .csv(path)
    )


def read_tsv_headerless(spark: SparkSession, path: str) -> DataFrame:
    """As :func:`read_tsv_texts`, with the types that fit all fields of each column."""
    texts = read_tsv_texts(spark, path)
    return with_types(texts, profile_columns(texts))


def read_json(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """JSON Lines; with a declared (possibly nested) schema no inference pass runs."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.json(path)


def read_json_in_order(spark: SparkSession, path: str) -> DataFrame:
    """JSON Lines whose nested schema is found in the files, with fields in the order they have there.

    ISO 8601 texts become timestamps.  Fields without a value anywhere are kept, as text.
    """
    inferred = spark.read.option("inferTimestamp", True).json(path).schema
    order = first_keys(spark.read.text(path), [where for where, _ in _structs(inferred)])
    return spark.read.schema(_ordered(inferred, "$", order)).json(path)


def first_keys(lines: DataFrame, paths: list[str]) -> dict[str, list[str] | None]:
    """The keys of the first object at each JSON path, in the order they have there.

    Most paths have an object within the first lines.  All lines are read only for paths without one there.
    """
    keys = {path: F.json_object_keys(F.get_json_object("value", path)) for path in paths}
    head = lines.select(*[column.alias(f"k{i}") for i, column in enumerate(keys.values())]).head(1000)
    found = {path: next((row[i] for row in head if row[i] is not None), None) for i, path in enumerate(paths)}
    if missing := [path for path in paths if found[path] is None]:
        found |= zip(missing, lines.agg(*[F.first(keys[path], ignorenulls=True) for path in missing]).first())
    return found


def _structs(kind: DataType, where: str = "$") -> Iterator[tuple[str, StructType]]:
    """Each struct in a type with its JSON path; for structs in arrays, that of the first one."""
    if isinstance(kind, ArrayType):
        yield from _structs(kind.elementType, f"{where}[0]")
    elif isinstance(kind, StructType):
        yield where, kind
        for field in kind.fields:
            yield from _structs(field.dataType, f"{where}['{field.name}']")


def _ordered(kind: DataType, where: str, order: dict[str, list[str] | None]) -> DataType:
    """``kind`` with the fields of each struct in the order that ``order`` has for its path."""
    if isinstance(kind, ArrayType):
        return ArrayType(_ordered(kind.elementType, f"{where}[0]", order))
    if not isinstance(kind, StructType):
        return kind
    known = {name: place for place, name in enumerate(order.get(where) or [])}
    fields = sorted(kind.fields, key=lambda field: known.get(field.name, len(known)))
    return StructType([StructField(f.name, _ordered(f.dataType, f"{where}['{f.name}']", order)) for f in fields])


# What a field must look like to be of a type; the first type that fits all fields of a column is its own.
FIELD_TYPES = {
    "int": r"\A-?[0-9]+\z",
    "bigint": r"\A-?[0-9]+\z",
    "double": r"\A(NaN|-?Infinity|-?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?)\z",
}


def profile_columns(texts: DataFrame) -> DataFrame:
    """``(column_name, type, filled, empty, distinct_values)`` of each text column.

    Equal fields of a column are counted together before they are looked at.
    """
    fields = F.array(*[F.struct(F.lit(name).alias("column_name"), F.col(name).alias("field")) for name in texts.columns])
    counted = texts.select(F.explode(fields).alias("f")).groupBy("f.column_name", "f.field").agg(F.count("*").alias("rows"))
    misfits = [
        F.count_if(F.col("field").isNotNull() & ~(F.col("field").rlike(shape) & F.col("field").try_cast(name).isNotNull())).alias(f"not_{name}")
        for name, shape in FIELD_TYPES.items()
    ]
    filled = F.col("field").isNotNull()
    columns = counted.groupBy("column_name").agg(
        F.coalesce(F.sum(F.when(filled, F.col("rows"))), F.lit(0)).alias("filled"),
        F.coalesce(F.sum(F.when(~filled, F.col("rows"))), F.lit(0)).alias("empty"),
        F.count("field").alias("distinct_values"),
        *misfits,
    )
    fitting = F.coalesce(*[F.when((F.col("filled") > 0) & (F.col(f"not_{name}") == 0), F.lit(name)) for name in FIELD_TYPES], F.lit("string"))
    return columns.select("column_name", fitting.alias("type"), "filled", "empty", "distinct_values")


def with_types(texts: DataFrame, columns: DataFrame) -> DataFrame:
    """``texts`` with its columns cast to the types that :func:`profile_columns` found."""
    types = {row.column_name: row.type for row in columns.select("column_name", "type").collect()}
    return texts.select([F.col(name).cast(types.get(name, "string")).alias(name) for name in texts.columns])


def sql_over_views(spark: SparkSession, query: str, **frames: DataFrame) -> DataFrame:
    """Run ``query`` with each keyword frame visible under its keyword name.

    Uses ``spark.sql`` with DataFrame arguments, so the frames stay scoped to this one
    query instead of being registered in the session catalog.
    """
    return spark.sql(query, **frames)


def preview(df: DataFrame, n: int = 10, order_by: list[Column] | None = None) -> DataFrame:
    """The first ``n`` rows; with ``order_by`` the choice is repeatable (a top-n)."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def write_lines(df: DataFrame, path: str, line: Column | str = "line", order_by: list[Column] | None = None) -> None:
    """Write text part files holding one line per row, replacing what ``path`` held.

    With ``order_by`` the rows are range-partitioned and sorted, so reading the part
    files in name order yields the lines in that order.  ``path`` must be a folder that only
    this output uses, and ``df`` must not read from it.
    """
    col = F.col(line) if isinstance(line, str) else line
    out = df
    if order_by:
        out = out.orderBy(*order_by)
    out.select(col.alias("value")).write.mode("overwrite").text(path)


def write_csv(df: DataFrame, path: str, header: list[str], sep: str = ",", rows_per_file: int = 1_000_000) -> None:
    """Write CSV files with a header, replacing what ``path`` held; read them with ``multi_line``.

    Quotes are doubled and blanks kept; NULL and empty text are empty fields.  A file whose
    values may hold line breaks is read by one task, so files are kept to a number of rows.
    """
    (
        df.toDF(*header)
        .write.mode("overwrite")
        .options(header=True, sep=sep, escape='"', nullValue="", emptyValue="", maxRecordsPerFile=rows_per_file)
        .options(ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
        .csv(path)
    )


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write a parquet table, replacing what ``path`` held, and return it read back.

    As with :func:`write_lines`, the folder belongs to this output alone.
    """
    df.write.mode("overwrite").partitionBy(*(partition_by or [])).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write into ``path`` finished (its ``_SUCCESS`` marker exists)."""
    try:
        spark.read.text(f"{path.rstrip('/')}/_SUCCESS")
        return True
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err):
            return False
        raise
