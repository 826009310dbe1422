"""Cleaning of raw sales lines and the row filters around it.

`clean_sales` is one filter and one projection over the scan: every rewrite is a built-in
expression, so Spark fuses the whole step into a single code-generated stage with no shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.columns import CLEAN_SCHEMA, SEQ
from tillstar.functions import (
    LOCATION_RENAMES,
    RAND_PER_DOLLAR,
    composite_id,
    convert_currency,
    loose_time,
    normalize_id,
    parse_date,
    remap_values,
    strict_time,
)

DateLike = str | dt.date | None


def _date_lit(d: DateLike) -> Column | None:
    if d is None:
        return None
    return F.lit(d if isinstance(d, dt.date) else dt.date.fromisoformat(d))


def in_date_range(date_col: str | Column, start: DateLike, end: DateLike) -> Column:
    """`start <= date <= end` (either bound may be open); NULL dates are not in range."""
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    lo, hi = _date_lit(start), _date_lit(end)
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (d >= lo)
    if hi is not None:
        cond = cond & (d <= hi)
    return cond & d.isNotNull()


def filter_date_range(df: DataFrame, start: DateLike, end: DateLike, date_col: str = "transaction_date") -> DataFrame:
    """Rows dated inside the inclusive range; rows without a date fall out."""
    return df.where(in_date_range(date_col, start, end))


def filter_day(df: DataFrame, day: DateLike, date_col: str = "transaction_date") -> DataFrame:
    """Rows of one date."""
    return df.where(F.col(date_col) == _date_lit(day))


def exclude_date_range(df: DataFrame, start: DateLike, end: DateLike, date_col: str = "transaction_date") -> DataFrame:
    """Rows outside the inclusive range, including rows that have no date."""
    return df.where(~in_date_range(date_col, start, end))


def drop_unparsed(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows where none of `cols` is NULL."""
    return df.dropna(subset=cols)


def conform_columns(df: DataFrame, schema=CLEAN_SCHEMA) -> DataFrame:
    """The table's columns in order and type: absent ones become NULL, extras are dropped."""
    present = set(df.columns)
    return df.select(
        *[
            (F.col(f.name).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in schema.fields
        ]
    )


def cleaned_columns(time_rule: str = "strict", renames: dict[str, str] | None = None, rate: float = RAND_PER_DOLLAR) -> list[Column]:
    """The columns of a clean sale and its feed position, from those of a raw line (see `clean_sales`)."""
    parsed_date = parse_date(F.col("transaction_date"))
    time_expr = strict_time if time_rule == "strict" else loose_time
    ids = normalize_id(F.col("transaction_id"))
    return [
        composite_id(ids, parsed_date).alias("transaction_id"),
        parsed_date.alias("transaction_date"),
        time_expr(F.col("transaction_time")).alias("transaction_time"),
        F.col("transaction_qty").cast("string").try_cast("int").alias("transaction_qty"),
        normalize_id(F.col("store_id")).alias("store_id"),
        remap_values(F.col("store_location"), LOCATION_RENAMES if renames is None else renames).alias("store_location"),
        normalize_id(F.col("product_id")).alias("product_id"),
        convert_currency(F.col("unit_price").cast("string").try_cast("double"), rate).alias("unit_price"),
        F.col("product_category").cast("string").alias("product_category"),
        F.col("product_type").cast("string").alias("product_type"),
        F.col("product_detail").cast("string").alias("product_detail"),
        F.col(SEQ).cast("string").try_cast("bigint").alias(SEQ),
    ]


def clean_sales(
    raw: DataFrame,
    start: DateLike = None,
    end: DateLike = None,
    time_rule: str = "strict",
    renames: dict[str, str] | None = None,
    rate: float = RAND_PER_DOLLAR,
) -> DataFrame:
    """Clean raw feed lines of an inclusive date range.

    Dates are parsed under the accepted formats and rows that do not parse or fall outside
    the range are dropped; times become padded `HH:mm:ss` (NULL when unreadable, the row
    stays); three store names are renamed; dollars become rand; ids become integer text and
    the transaction id becomes `<id>_<yyyyMMdd>`. Repeated lines and ids are kept, and the
    feed position `src_seq` is carried along for later last-row-wins steps.

    `raw` may hold typed columns (a table scan) or text only (a ';' export read with a text
    schema); quantities and prices are cast leniently either way.
    """
    return filter_date_range(raw.select(*cleaned_columns(time_rule, renames, rate)), start, end)
