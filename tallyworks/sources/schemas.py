"""Declared schemas of the inputs, so readers never run an inference pass."""

from __future__ import annotations

from pyspark.sql import types as T

# The retail export's eight declared columns, in file order; every field is nullable.
RETAIL_SCHEMA = T.StructType(
    [
        T.StructField("invoice_no", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("invoice_date", T.StringType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("customer_id", T.IntegerType()),
        T.StructField("country", T.StringType()),
    ]
)

# The column names in the retail export's own files, in the same order.
RETAIL_HEADER = ["InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID", "Country"]

_NAMES = T.ArrayType(T.StructType([T.StructField("name", T.StringType())]))

# One activity of the social stream, with the nested source field names kept.
ACTIVITY_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("postedTime", T.TimestampType()),
        T.StructField("body", T.StringType()),
        T.StructField(
            "actor",
            T.StructType(
                [
                    T.StructField("id", T.StringType()),
                    T.StructField("displayName", T.StringType()),
                    T.StructField("languages", T.ArrayType(T.StringType())),
                ]
            ),
        ),
        T.StructField(
            "twitter_entities",
            T.StructType(
                [
                    T.StructField(
                        "hashtags",
                        T.ArrayType(T.StructType([T.StructField("text", T.StringType())])),
                    ),
                    T.StructField("user_mentions", _NAMES),
                ]
            ),
        ),
        T.StructField(
            "object",
            T.StructType(
                [
                    T.StructField(
                        "twitter_entities",
                        T.StructType([T.StructField("user_mentions", _NAMES)]),
                    )
                ]
            ),
        ),
    ]
)

# The eight screening measurements, in the order the classifier packs them.
PATIENT_FEATURES = [
    "pregnancy",
    "glucose",
    "arterial_pressure",
    "thickness_of_tc",
    "insulin",
    "body_mass_index",
    "heredity",
    "age",
]

PATIENT_SCHEMA = T.StructType(
    [T.StructField("patient_id", T.LongType())]
    + [
        T.StructField(
            name,
            T.DoubleType() if name in ("body_mass_index", "heredity") else T.IntegerType(),
        )
        for name in PATIENT_FEATURES
    ]
    + [T.StructField("diabet", T.IntegerType())]
)

# A text table: one line per row with its position in the source file.
LINES_SCHEMA = T.StructType(
    [T.StructField("line_no", T.LongType()), T.StructField("line", T.StringType())]
)
