"""Reports and checks over the raw point-of-sale feed (`pos_feed`).

Each function takes a Spark session and a folder of sales tables and returns a DataFrame;
date windows are parameters whose defaults are the reporting windows the team uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.columns import SEQ
from tillstar.functions import (
    LOCATION_RENAMES,
    convert_currency,
    loose_time,
    normalize_id,
    parse_date,
    remap_values,
    strict_time,
)
from tillstar.operators import quality, reports
from tillstar.operators.cleaning import DateLike, conform_columns, exclude_date_range
from tillstar.operators.cleaning import clean_sales as clean
from tillstar.operators.merge import dedupe_keep_last, in_small_parts
from tillstar.operators.star import star_snapshot
from tillstar.sources import tables as store
from tillstar.sources.folder import feed

WINDOW = ("2025-03-10", "2025-03-25")


def parse_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each feed line's position and its date parsed under the accepted formats (NULL when
    the text is not a date)."""
    return feed(spark, tables_dir).select(SEQ, parse_date("transaction_date").alias("parsed_date"))


def normalize_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each feed line's time as padded `HH:mm:ss` under the strict and the loose rule."""
    return feed(spark, tables_dir).select(
        SEQ, strict_time("transaction_time").alias("strict_time"), loose_time("transaction_time").alias("loose_time")
    )


def normalize_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each feed line's transaction, store and product ids as integer text."""
    return feed(spark, tables_dir).select(
        SEQ, *[normalize_id(c).alias(c) for c in ("transaction_id", "store_id", "product_id")]
    )


def remap_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every store name of the feed with the name the cleaning rename gives it."""
    names = feed(spark, tables_dir).select("store_location").distinct()
    return names.select("store_location", remap_values("store_location", LOCATION_RENAMES).alias("renamed"))


def convert_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct dollar price of the feed with its rand price."""
    prices = feed(spark, tables_dir).select("unit_price").where(F.col("unit_price").isNotNull()).distinct()
    return prices.select("unit_price", convert_currency("unit_price").alias("price_rand"))


def clean_sales(spark: SparkSession, tables_dir: str, start: DateLike = WINDOW[0], end: DateLike = WINDOW[1]) -> DataFrame:
    """Cleaned feed lines of an inclusive date range (see `operators.cleaning.clean_sales`)."""
    return clean(feed(spark, tables_dir), start, end)


def conform_clean_sales(spark: SparkSession, tables_dir: str, start: DateLike = WINDOW[0], end: DateLike = WINDOW[1]) -> DataFrame:
    """Cleaned lines of a range put into the eleven table columns, feed position dropped."""
    return conform_columns(clean(feed(spark, tables_dir), start, end))


def last_line_per_id(spark: SparkSession, tables_dir: str, start: DateLike = None, end: DateLike = None) -> DataFrame:
    """The last line (in feed order) per cleaned transaction id over the whole feed."""
    return dedupe_keep_last(in_small_parts(clean(feed(spark, tables_dir), start, end)))


def lines_outside_range(spark: SparkSession, tables_dir: str, start: DateLike = "2025-02-01", end: DateLike = "2025-02-28") -> DataFrame:
    """Feed lines whose parsed date is outside a range or missing: position and parsed date."""
    parsed = feed(spark, tables_dir).select(SEQ, parse_date("transaction_date").alias("parsed_date"))
    return exclude_date_range(parsed, start, end, "parsed_date")


def feed_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data-quality counts per landing file."""
    return quality.feed_quality_report(feed(spark, tables_dir))


def quarantine_bad_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feed line with the first reason it cannot be loaded (NULL when it can)."""
    return quality.with_quarantine_reason(feed(spark, tables_dir)).select(SEQ, "reason")


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that landed after their transaction day."""
    return quality.late_arrivals(feed(spark, tables_dir))


def conflicting_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned transaction ids held by lines with different values."""
    return quality.conflicting_repeats(in_small_parts(clean(feed(spark, tables_dir))))


def product_id_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source product ids used by more than one product."""
    return quality.product_id_conflicts(feed(spark, tables_dir))


def unmapped_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store names the rename leaves unchanged, flagging near misses of the known names."""
    return quality.unmapped_locations(feed(spark, tables_dir))


def price_change_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price periods of every product in the raw feed."""
    return quality.price_change_history(feed(spark, tables_dir))


def mis_keyed_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed lines priced far below their product's typical price (mis-keyed prices)."""
    return quality.mis_keyed_prices(feed(spark, tables_dir))


def missing_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar days inside the feed's span without a single line."""
    parsed = feed(spark, tables_dir).select(parse_date("transaction_date").alias("d"))
    return quality.calendar_gaps(parsed, "d")


def missing_sales_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of till numbers that no line of the feed has: sales that never reached the export."""
    return quality.missing_numbers(feed(spark, tables_dir))


def approx_daily_distinct_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct transaction ids per day and store over the whole feed."""
    return reports.approx_daily_distinct_ids(clean(feed(spark, tables_dir)))


def snapshot_fact_window(spark: SparkSession, tables_dir: str, start: DateLike = "2025-01-08", end: DateLike = "2025-01-21") -> DataFrame:
    """Snapshot fact rows of a date window, straight from raw lines: clean, keep the last
    line per id, drop lines without a time, then build the snapshot star's facts.

    The kept lines feed three branches (facts, distinct dates, distinct times), so they are
    checkpointed once instead of scanning and deduplicating the feed three times."""
    store.work_root(spark)
    rows = dedupe_keep_last(clean(feed(spark, tables_dir), start, end)).where(F.col("transaction_time").isNotNull())
    return star_snapshot(rows.checkpoint(eager=True), strict=False).fact_sales


# Expected-result SQL (DuckDB dialect, over a `pos_feed` view) stating what each report returns.
# Tests run them against the Spark plans above.

PARSED_DATE_SQL = r"""
COALESCE(
  CASE WHEN regexp_full_match(transaction_date, '\d{4}-\d{1,2}-\d{1,2}')
       THEN CAST(try_strptime(transaction_date, '%Y-%m-%d') AS DATE) END,
  CASE WHEN regexp_full_match(transaction_date, '\d{4}/\d{1,2}/\d{1,2}')
       THEN CAST(try_strptime(transaction_date, '%Y/%m/%d') AS DATE) END,
  CASE WHEN regexp_full_match(transaction_date, '\d{1,2}/\d{1,2}/\d{4}')
       THEN CAST(try_strptime(transaction_date, '%m/%d/%Y') AS DATE) END,
  CASE WHEN regexp_full_match(transaction_date, '\d{4}-\d{1,2}-\d{1,2}[ T]\d{1,2}:\d{1,2}:\d{1,2}')
       THEN CAST(try_strptime(replace(transaction_date, 'T', ' '), '%Y-%m-%d %H:%M:%S') AS DATE) END)
"""

STRICT_TIME_SQL = r"""
CASE WHEN regexp_full_match(transaction_time, '\d{1,2}:\d{1,2}:\d{1,2}')
      AND CAST(split_part(transaction_time, ':', 1) AS INT) <= 23
      AND CAST(split_part(transaction_time, ':', 2) AS INT) <= 59
      AND CAST(split_part(transaction_time, ':', 3) AS INT) <= 59
     THEN printf('%02d:%02d:%02d', CAST(split_part(transaction_time, ':', 1) AS INT),
                 CAST(split_part(transaction_time, ':', 2) AS INT), CAST(split_part(transaction_time, ':', 3) AS INT))
END
"""


def _id_sql(c: str) -> str:
    return f"CAST(CAST(TRUNC(TRY_CAST(trim(CAST({c} AS VARCHAR)) AS DECIMAL(38, 9))) AS BIGINT) AS VARCHAR)"


RENAMED_LOCATION_SQL = """
CASE store_location WHEN 'Lower Manhattan' THEN 'Main Campus' WHEN 'Astoria' THEN 'West Campus'
                    WHEN 'Hell''s Kitchen' THEN 'East Campus' ELSE store_location END
"""

CLEANED_LINES_SQL = f"""
SELECT {_id_sql('transaction_id')} || '_' || strftime(d, '%Y%m%d') AS transaction_id,
       d AS transaction_date, t AS transaction_time, transaction_qty,
       {_id_sql('store_id')} AS store_id, {RENAMED_LOCATION_SQL} AS store_location,
       {_id_sql('product_id')} AS product_id, round_even(unit_price * 15 * 100, 0) / 100 AS unit_price,
       product_category, product_type, product_detail, src_seq
FROM (SELECT *, {PARSED_DATE_SQL} AS d, {STRICT_TIME_SQL} AS t FROM pos_feed)
WHERE d IS NOT NULL
"""

CLEAN_SALES_SQL = f"""
SELECT * FROM ({CLEANED_LINES_SQL}) WHERE transaction_date BETWEEN DATE '2025-03-10' AND DATE '2025-03-25'
"""

CONFORMED_CLEAN_SALES_SQL = f"""
SELECT * EXCLUDE (src_seq) FROM ({CLEAN_SALES_SQL})
"""

LAST_LINE_PER_ID_SQL = f"""
SELECT * FROM ({CLEANED_LINES_SQL}) WHERE transaction_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY src_seq DESC) = 1
"""

PARSED_DATES_SQL = f"SELECT src_seq, {PARSED_DATE_SQL} AS parsed_date FROM pos_feed"

LINES_OUTSIDE_RANGE_SQL = f"""
SELECT * FROM ({PARSED_DATES_SQL})
WHERE parsed_date IS NULL OR parsed_date < DATE '2025-02-01' OR parsed_date > DATE '2025-02-28'
"""

NORMALIZED_IDS_SQL = f"""
SELECT src_seq, {_id_sql('transaction_id')} AS transaction_id, {_id_sql('store_id')} AS store_id,
       {_id_sql('product_id')} AS product_id
FROM pos_feed
"""

REMAPPED_LOCATIONS_SQL = f"SELECT DISTINCT store_location, {RENAMED_LOCATION_SQL} AS renamed FROM pos_feed"

CONVERTED_PRICES_SQL = """
SELECT DISTINCT unit_price, round_even(unit_price * 15 * 100, 0) / 100 AS price_rand
FROM pos_feed WHERE unit_price IS NOT NULL
"""

QUARANTINE_REASONS_SQL = f"""
SELECT src_seq,
       CASE WHEN {PARSED_DATE_SQL} IS NULL THEN 'no_date'
            WHEN {_id_sql('transaction_id')} IS NULL THEN 'no_id'
            WHEN {STRICT_TIME_SQL} IS NULL THEN 'no_time'
            WHEN unit_price IS NULL THEN 'no_price' END AS reason
FROM pos_feed
"""

FEED_QUALITY_REPORT_SQL = f"""
SELECT landing_file, count(*) AS lines, count(*) - count(DISTINCT src_seq) AS retried,
       count(*) FILTER (WHERE d IS NULL) AS bad_date, count(*) FILTER (WHERE t IS NULL) AS bad_time,
       count(*) FILTER (WHERE i IS NULL) AS no_id,
       count(*) FILTER (WHERE d < CAST(regexp_extract(landing_file, 'sales_(\\d{{4}}-\\d{{2}}-\\d{{2}})', 1) AS DATE)) AS late
FROM (SELECT *, {PARSED_DATE_SQL} AS d, {STRICT_TIME_SQL} AS t, {_id_sql('transaction_id')} AS i FROM pos_feed)
GROUP BY landing_file
"""

LATE_ARRIVALS_SQL = f"""
SELECT src_seq, parsed_date, landed_date, CAST(landed_date - parsed_date AS INT) AS days_late
FROM (SELECT src_seq, {PARSED_DATE_SQL} AS parsed_date, CAST(landed_at AS DATE) AS landed_date FROM pos_feed)
WHERE parsed_date < landed_date
"""

CONFLICTING_REPEATS_SQL = f"""
SELECT transaction_id, sum(n) AS lines, count(*) AS versions
FROM (SELECT transaction_id, count(*) AS n FROM ({CLEANED_LINES_SQL}) WHERE transaction_id IS NOT NULL
      GROUP BY transaction_id, transaction_date, transaction_time, transaction_qty, store_id, store_location,
               product_id, unit_price, product_category, product_type, product_detail)
GROUP BY transaction_id HAVING count(*) >= 2
"""

PRODUCT_ID_CONFLICTS_SQL = f"""
SELECT product_id, count(*) AS products
FROM (SELECT DISTINCT {_id_sql('product_id')} AS product_id, product_category, product_type, product_detail FROM pos_feed)
WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) >= 2
"""

UNMAPPED_LOCATIONS_SQL = """
SELECT store_location, count(*) AS lines,
       lower(trim(replace(store_location, '’', ''''))) IN ('lower manhattan', 'astoria', 'hell''s kitchen') AS near_known
FROM pos_feed
WHERE store_location IS NOT NULL AND store_location NOT IN ('Lower Manhattan', 'Astoria', 'Hell''s Kitchen')
GROUP BY store_location
"""

PRICE_CHANGE_HISTORY_SQL = f"""
SELECT product_category, product_type, product_detail, unit_price,
       min(d) AS first_date, max(d) AS last_date, count(*) AS lines
FROM (SELECT *, {PARSED_DATE_SQL} AS d FROM pos_feed)
WHERE d IS NOT NULL AND unit_price IS NOT NULL
GROUP BY product_category, product_type, product_detail, unit_price
"""

MISSING_DAYS_SQL = f"""
WITH days AS (SELECT DISTINCT {PARSED_DATE_SQL} AS d FROM pos_feed),
     span AS (SELECT min(d) AS lo, max(d) AS hi FROM days)
SELECT CAST(g.day AS DATE) AS day
FROM span, generate_series(span.lo, span.hi, INTERVAL 1 DAY) AS g(day)
WHERE CAST(g.day AS DATE) NOT IN (SELECT d FROM days WHERE d IS NOT NULL)
"""

MISSING_SALES_NUMBERS_SQL = f"""
WITH numbers AS (SELECT CAST(i AS BIGINT) AS n, min(d) AS d
                 FROM (SELECT {_id_sql('transaction_id')} AS i, {PARSED_DATE_SQL} AS d FROM pos_feed)
                 WHERE i IS NOT NULL GROUP BY n),
pairs AS (SELECT n, d, lead(n) OVER (ORDER BY n) AS next, lead(d) OVER (ORDER BY n) AS date_after FROM numbers)
SELECT n + 1 AS first_missing, next - 1 AS last_missing, next - n - 1 AS missing, d AS date_before, date_after
FROM pairs WHERE next > n + 1
"""

SNAPSHOT_FACT_WINDOW_SQL = f"""
WITH rows AS (
  SELECT * FROM ({CLEANED_LINES_SQL})
  WHERE transaction_date BETWEEN DATE '2025-01-08' AND DATE '2025-01-21' AND transaction_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY src_seq DESC) = 1),
kept AS (SELECT * FROM rows WHERE transaction_time IS NOT NULL),
dates AS (SELECT transaction_date, CAST(row_number() OVER (ORDER BY transaction_date) - 1 AS BIGINT) AS date_id
          FROM (SELECT DISTINCT transaction_date FROM kept)),
times AS (SELECT transaction_time, CAST(row_number() OVER (ORDER BY transaction_time) - 1 AS BIGINT) AS time_id
          FROM (SELECT DISTINCT transaction_time FROM kept))
SELECT transaction_id, date_id, time_id, CAST(store_id AS BIGINT) AS store_id, CAST(product_id AS BIGINT) AS product_id,
       CAST(transaction_qty AS DOUBLE) AS transaction_qty, transaction_qty * unit_price AS total_amount
FROM kept JOIN dates USING (transaction_date) JOIN times USING (transaction_time)
"""

LOOSE_TIME_SQL = r"""
COALESCE(
  """ + STRICT_TIME_SQL + r""",
  CASE WHEN regexp_full_match(transaction_time, '\d{1,2}:\d{1,2}:\d{1,2} ?[AaPp][Mm]')
        AND CAST(regexp_extract(transaction_time, '^(\d+)', 1) AS INT) BETWEEN 1 AND 12
        AND CAST(regexp_extract(transaction_time, '^\d+:(\d+)', 1) AS INT) <= 59
        AND CAST(regexp_extract(transaction_time, '^\d+:\d+:(\d+)', 1) AS INT) <= 59
       THEN printf('%02d:%02d:%02d',
                   CAST(regexp_extract(transaction_time, '^(\d+)', 1) AS INT) % 12
                     + CASE WHEN upper(transaction_time) LIKE '%PM' THEN 12 ELSE 0 END,
                   CAST(regexp_extract(transaction_time, '^\d+:(\d+)', 1) AS INT),
                   CAST(regexp_extract(transaction_time, '^\d+:\d+:(\d+)', 1) AS INT)) END,
  CASE WHEN regexp_full_match(transaction_time, '\d{1,2}:\d{1,2}')
        AND CAST(split_part(transaction_time, ':', 1) AS INT) <= 23
        AND CAST(split_part(transaction_time, ':', 2) AS INT) <= 59
       THEN printf('%02d:%02d:00', CAST(split_part(transaction_time, ':', 1) AS INT),
                   CAST(split_part(transaction_time, ':', 2) AS INT)) END)
"""

NORMALIZED_TIMES_SQL = f"SELECT src_seq, {STRICT_TIME_SQL} AS strict_time, {LOOSE_TIME_SQL} AS loose_time FROM pos_feed"
