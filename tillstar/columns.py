"""Column lists and declared schemas of the sales tables and the star schema.

Every table the library reads or writes has a declared schema here, so no job depends on
schema inference.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The eleven business columns of a sales line, in table order.
SALES_COLUMNS = [
    "transaction_id",
    "transaction_date",
    "transaction_time",
    "transaction_qty",
    "store_id",
    "store_location",
    "product_id",
    "unit_price",
    "product_category",
    "product_type",
    "product_detail",
]

# The ten columns a sales row carries besides its key.
SALES_VALUE_COLUMNS = [c for c in SALES_COLUMNS if c != "transaction_id"]

# Position of a line in the raw feed; decides "first" and "last" between repeated ids.
SEQ = "src_seq"

# A raw export line as text, the way it is declared when reading ';' files.
RAW_TEXT_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in SALES_COLUMNS]
    + [T.StructField(SEQ, T.StringType(), True)]
)

# Cleaned sales rows, as in the processed file and the operational table.
CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.StringType(), True),
        T.StructField("transaction_date", T.DateType(), True),
        T.StructField("transaction_time", T.StringType(), True),
        T.StructField("transaction_qty", T.IntegerType(), True),
        T.StructField("store_id", T.StringType(), True),
        T.StructField("store_location", T.StringType(), True),
        T.StructField("product_id", T.StringType(), True),
        T.StructField("unit_price", T.DoubleType(), True),
        T.StructField("product_category", T.StringType(), True),
        T.StructField("product_type", T.StringType(), True),
        T.StructField("product_detail", T.StringType(), True),
    ]
)

# Star schema. Column order is the order the warehouse tables declare.
DIM_DATE_COLUMNS = ["date_id", "transaction_date", "day", "month", "year", "weekday"]
DIM_TIME_COLUMNS = ["time_id", "transaction_time", "hour", "minute", "second"]
DIM_STORE_COLUMNS = ["store_id", "store_location"]
DIM_PRODUCT_COLUMNS = ["product_id", "unit_price", "product_category", "product_type", "product_detail"]
FACT_COLUMNS = ["transaction_id", "date_id", "time_id", "store_id", "product_id", "transaction_qty", "total_amount"]

# Natural keys of the persistent star's dimensions (source store and product ids are not kept).
NATURAL_KEYS = {
    "dim_date": ["transaction_date"],
    "dim_time": ["transaction_time"],
    "dim_store": ["store_location"],
    "dim_product": ["product_category", "product_type", "product_detail"],
}

# Surrogate key column of each dimension and the fact column that refers to it.
SURROGATE_KEYS = {"dim_date": "date_id", "dim_time": "time_id", "dim_store": "store_id", "dim_product": "product_id"}


def _schema(fields):
    return T.StructType([T.StructField(n, t, nullable) for n, t, nullable in fields])


# Declared warehouse types; `nullable=False` marks a REQUIRED column.
STAR_SCHEMAS = {
    "dim_date": _schema(
        [
            ("date_id", T.LongType(), False),
            ("transaction_date", T.DateType(), False),
            ("day", T.IntegerType(), True),
            ("month", T.IntegerType(), True),
            ("year", T.IntegerType(), True),
            ("weekday", T.StringType(), True),
        ]
    ),
    "dim_time": _schema(
        [
            ("time_id", T.LongType(), False),
            ("transaction_time", T.StringType(), False),
            ("hour", T.IntegerType(), True),
            ("minute", T.IntegerType(), True),
            ("second", T.IntegerType(), True),
        ]
    ),
    "dim_store": _schema([("store_id", T.LongType(), False), ("store_location", T.StringType(), False)]),
    "dim_product": _schema(
        [
            ("product_id", T.LongType(), False),
            ("unit_price", T.DoubleType(), False),
            ("product_category", T.StringType(), True),
            ("product_type", T.StringType(), True),
            ("product_detail", T.StringType(), True),
        ]
    ),
    "fact_sales": _schema(
        [
            ("transaction_id", T.StringType(), False),
            ("date_id", T.LongType(), False),
            ("time_id", T.LongType(), False),
            ("store_id", T.LongType(), False),
            ("product_id", T.LongType(), False),
            ("transaction_qty", T.IntegerType(), False),
            ("total_amount", T.DoubleType(), True),
        ]
    ),
}

# The snapshot star keeps the quantity as a floating-point number.
SNAPSHOT_FACT_SCHEMA = T.StructType(
    [
        f if f.name != "transaction_qty" else T.StructField("transaction_qty", T.DoubleType(), False)
        for f in STAR_SCHEMAS["fact_sales"].fields
    ]
)

# Load order of the five star tables: dimensions first, facts last.
STAR_TABLES = ["dim_date", "dim_time", "dim_store", "dim_product", "fact_sales"]
