"""Keyed merges of a cleaned feed batch into the operational table, as pure DataFrames (no
write), so the result of a load can be inspected or checked before it is written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstar.columns import SALES_COLUMNS, SEQ
from tillstar.operators.cleaning import DateLike, clean_sales
from tillstar.operators.merge import replace_date_range, upsert_by_key
from tillstar.plans.feed import CLEANED_LINES_SQL
from tillstar.sources.folder import feed, operational

WINDOW = ("2025-03-10", "2025-03-25")


def _batch(spark: SparkSession, tables_dir: str, start: DateLike, end: DateLike) -> DataFrame:
    return clean_sales(feed(spark, tables_dir), start, end).select(*SALES_COLUMNS, SEQ)


def range_replaced(spark: SparkSession, tables_dir: str, start: DateLike = WINDOW[0], end: DateLike = WINDOW[1]) -> DataFrame:
    """The operational table with a date range replaced by the cleaned feed of that range."""
    return replace_date_range(operational(spark, tables_dir), _batch(spark, tables_dir, start, end), start, end)


def upserted(spark: SparkSession, tables_dir: str, start: DateLike = WINDOW[0], end: DateLike = WINDOW[1]) -> DataFrame:
    """The operational table after upserting the cleaned feed of a date range by id."""
    return upsert_by_key(operational(spark, tables_dir), _batch(spark, tables_dir, start, end))


# Expected-result SQL (DuckDB dialect, over views named as the tables) stating what each returns.

_LAST_BATCH_ROWS_SQL = f"""
SELECT * EXCLUDE (src_seq) FROM ({CLEANED_LINES_SQL})
WHERE transaction_date BETWEEN DATE '2025-03-10' AND DATE '2025-03-25' AND transaction_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY src_seq DESC) = 1
"""

RANGE_REPLACED_SQL = f"""
WITH batch AS ({_LAST_BATCH_ROWS_SQL})
SELECT * FROM sales_ops
WHERE (transaction_date IS NULL OR transaction_date NOT BETWEEN DATE '2025-03-10' AND DATE '2025-03-25')
  AND transaction_id NOT IN (SELECT transaction_id FROM batch)
UNION ALL SELECT * FROM batch
"""

UPSERTED_SQL = f"""
WITH batch AS ({_LAST_BATCH_ROWS_SQL})
SELECT * FROM sales_ops WHERE transaction_id NOT IN (SELECT transaction_id FROM batch)
UNION ALL SELECT * FROM batch
"""
