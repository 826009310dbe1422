"""Reports, dimension builds and key maintenance over the operational sales table
(`sales_ops`), some of them against the warehouse star.

Each function takes a Spark session and a folder of sales tables and returns a DataFrame;
date windows are parameters whose defaults are the windows the team loads and reports on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions import parse_date
from tillstar.plans.feed import PARSED_DATE_SQL
from tillstar.operators import dimensions, reports
from tillstar.operators.cleaning import DateLike, filter_date_range
from tillstar.operators.keys import sorted_keys
from tillstar.operators.merge import business_order, insert_if_absent, new_rows
from tillstar.operators.quality import star_reconciliation
from tillstar.operators.star import star_natural, star_smart_keys
from tillstar.plans.marks import next_load_dates
from tillstar.sources.folder import feed, operational, small_dimensions, warehouse

BATCH = ("2025-03-01", "2025-03-20")
LATE_WINDOW = ("2025-02-20", "2025-03-05")


def _batch(spark: SparkSession, tables_dir: str, start: DateLike, end: DateLike) -> DataFrame:
    return filter_date_range(operational(spark, tables_dir), start, end)


def batch_dim_date(spark: SparkSession, tables_dir: str, start: DateLike = BATCH[0], end: DateLike = BATCH[1]) -> DataFrame:
    """Dates of a batch with calendar parts."""
    return dimensions.dim_date(_batch(spark, tables_dir, start, end))


def batch_dim_time(spark: SparkSession, tables_dir: str, start: DateLike = BATCH[0], end: DateLike = BATCH[1]) -> DataFrame:
    """Times of day of a batch with hour, minute and second."""
    return dimensions.dim_time(_batch(spark, tables_dir, start, end))


def batch_dim_store(spark: SparkSession, tables_dir: str, start: DateLike = BATCH[0], end: DateLike = BATCH[1]) -> DataFrame:
    """Distinct (store id, location) pairs of a batch."""
    return dimensions.dim_store(_batch(spark, tables_dir, start, end))


def batch_dim_product(spark: SparkSession, tables_dir: str, start: DateLike = BATCH[0], end: DateLike = BATCH[1]) -> DataFrame:
    """Distinct products of a batch, one row per id and price."""
    return dimensions.dim_product(_batch(spark, tables_dir, start, end))


def batch_star_natural(spark: SparkSession, tables_dir: str, start: DateLike = BATCH[0], end: DateLike = BATCH[1]) -> DataFrame:
    """The natural-key fact table of a batch (rows without date or time dropped)."""
    return star_natural(_batch(spark, tables_dir, start, end)).fact_sales


def smart_key_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts of the smart-key star over the whole operational table."""
    return star_smart_keys(operational(spark, tables_dir)).fact_sales


def time_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct times of day numbered from 0 in ascending order (a day has at most 86,400)."""
    return sorted_keys(operational(spark, tables_dir), "transaction_time", 0, "time_id", bounded=True)


def daily_row_counts(spark: SparkSession, tables_dir: str, start: DateLike = "2025-01-01", end: DateLike = "2025-03-31") -> DataFrame:
    """Every calendar day of a range with its number of operational rows."""
    return reports.day_counts(operational(spark, tables_dir), start, end)


def ticket_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of line amounts per store."""
    return reports.approx_ticket_quantiles(operational(spark, tables_dir))


def revenue_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Straight-line daily revenue trend per store."""
    return reports.revenue_trend_per_store(operational(spark, tables_dir))


def revenue_forecast(spark: SparkSession, tables_dir: str, horizon_days: int = 28) -> DataFrame:
    """Daily revenue forecast per store for the next `horizon_days` days."""
    return reports.forecast_store_revenue(operational(spark, tables_dir), horizon_days)


def rolling_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven-day trailing revenue per store and day."""
    return reports.rolling_revenue_7d(operational(spark, tables_dir))


def unusual_store_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which a store has far fewer or far more sales than usual, as when a till stops sending."""
    return reports.unusual_store_days(operational(spark, tables_dir))


def product_members_known(spark: SparkSession, tables_dir: str, start: DateLike = BATCH[0], end: DateLike = BATCH[1]) -> DataFrame:
    """A batch's product members, each flagged as known to the warehouse or new."""
    nk = ["product_category", "product_type", "product_detail"]
    members = dimensions.batch_members(_batch(spark, tables_dir, start, end), nk)
    return dimensions.split_known_members(members, warehouse(spark, tables_dir)["dim_product"], nk)


def product_dimension_extended(spark: SparkSession, tables_dir: str, start: DateLike = BATCH[0], end: DateLike = BATCH[1]) -> DataFrame:
    """The warehouse product dimension after adding a batch's new products."""
    batch = _batch(spark, tables_dir, start, end)
    return dimensions.get_or_create_dimension(batch, warehouse(spark, tables_dir)["dim_product"], "dim_product")


def product_dimension_type1(spark: SparkSession, tables_dir: str, start: DateLike = BATCH[0], end: DateLike = BATCH[1]) -> DataFrame:
    """The warehouse product dimension after a type 1 update from a batch."""
    batch = _batch(spark, tables_dir, start, end)
    return dimensions.upsert_dimension(batch, warehouse(spark, tables_dir)["dim_product"])


def resolved_fact_keys(spark: SparkSession, tables_dir: str, start: DateLike = LATE_WINDOW[0], end: DateLike = LATE_WINDOW[1]) -> DataFrame:
    """Operational rows of a window with their warehouse keys; unresolved rows are flagged
    as rejects. NULL natural values never match here."""
    rows = _batch(spark, tables_dir, start, end)
    small = small_dimensions(spark, tables_dir)
    resolved = dimensions.resolve_keys(rows, warehouse(spark, tables_dir), null_safe=False, broadcast=small)
    return resolved.select(
        "transaction_id", "date_id", "time_id", "store_id", "product_id", dimensions.unresolved(resolved).alias("rejected")
    )


def unloaded_rows(spark: SparkSession, tables_dir: str, start: DateLike = LATE_WINDOW[0], end: DateLike = LATE_WINDOW[1]) -> DataFrame:
    """Operational rows of a window whose transaction id has no warehouse fact yet."""
    return new_rows(_batch(spark, tables_dir, start, end), warehouse(spark, tables_dir)["fact_sales"])


def facts_insert_if_absent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warehouse facts (id, quantity, amount) plus operational rows whose id is not stored;
    within the operational rows the first per id in (date, time, id) order wins."""
    stored = warehouse(spark, tables_dir)["fact_sales"].select("transaction_id", "transaction_qty", "total_amount")
    ops = operational(spark, tables_dir)
    batch = ops.select(
        "transaction_id",
        "transaction_qty",
        (F.col("transaction_qty") * F.col("unit_price")).alias("total_amount"),
        "transaction_date",
        "transaction_time",
    )
    merged = insert_if_absent(stored, batch, "transaction_id", business_order())
    return merged.select("transaction_id", "transaction_qty", "total_amount")


def reconcile_star(spark: SparkSession, tables_dir: str, up_to: DateLike = "2025-02-28") -> DataFrame:
    """Disagreements between warehouse facts and operational rows dated up to `up_to`."""
    import datetime as dt

    limit = up_to if isinstance(up_to, dt.date) or up_to is None else dt.date.fromisoformat(up_to)
    return star_reconciliation(operational(spark, tables_dir), warehouse(spark, tables_dir)["fact_sales"], limit)


def next_load_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The operational table's mark and the next day to load from the raw feed under the
    calendar, default-date and next-available rules, and whether loading is caught up."""
    target_dates = operational(spark, tables_dir).select("transaction_date")
    source_dates = feed(spark, tables_dir).select(parse_date("transaction_date").alias("transaction_date"))
    return next_load_dates(target_dates, source_dates)


# Expected-result SQL (DuckDB dialect, over views named as the tables) stating what each returns.

BATCH_SQL = "SELECT * FROM sales_ops WHERE transaction_date BETWEEN DATE '2025-03-01' AND DATE '2025-03-20'"

BATCH_DIM_DATE_SQL = f"""
SELECT DISTINCT transaction_date, CAST(day(transaction_date) AS INT) AS day, CAST(month(transaction_date) AS INT) AS month,
       CAST(year(transaction_date) AS INT) AS year, dayname(transaction_date) AS weekday
FROM ({BATCH_SQL}) WHERE transaction_date IS NOT NULL
"""

BATCH_DIM_TIME_SQL = f"""
SELECT DISTINCT transaction_time, CAST(substr(transaction_time, 1, 2) AS INT) AS hour,
       CAST(substr(transaction_time, 4, 2) AS INT) AS minute, CAST(substr(transaction_time, 7, 2) AS INT) AS second
FROM ({BATCH_SQL}) WHERE transaction_time IS NOT NULL
"""

BATCH_DIM_STORE_SQL = f"SELECT DISTINCT store_id, store_location FROM ({BATCH_SQL})"

BATCH_DIM_PRODUCT_SQL = f"""
SELECT DISTINCT product_id, unit_price, product_category, product_type, product_detail FROM ({BATCH_SQL})
"""

BATCH_STAR_NATURAL_SQL = f"""
SELECT transaction_id, transaction_date, transaction_time, store_location, product_category, product_type,
       product_detail, transaction_qty, transaction_qty * unit_price AS total_amount
FROM ({BATCH_SQL}) WHERE transaction_date IS NOT NULL AND transaction_time IS NOT NULL
"""

SMART_KEY_FACTS_SQL = """
WITH rows AS (SELECT * FROM sales_ops WHERE transaction_time IS NOT NULL),
stores AS (
  SELECT store_id, store_location, row_number() OVER (ORDER BY fd, ft, fi, store_id, store_location) AS store_key
  FROM (SELECT store_id, store_location,
               arg_min(transaction_date, (transaction_date, transaction_time, transaction_id)) AS fd,
               arg_min(transaction_time, (transaction_date, transaction_time, transaction_id)) AS ft,
               arg_min(transaction_id, (transaction_date, transaction_time, transaction_id)) AS fi
        FROM rows GROUP BY ALL)),
products AS (
  SELECT product_id, product_category, product_type, product_detail, unit_price,
         row_number() OVER (ORDER BY fd, ft, fi, product_id, product_category, product_type, product_detail, unit_price)
           AS product_key
  FROM (SELECT product_id, product_category, product_type, product_detail, unit_price,
               arg_min(transaction_date, (transaction_date, transaction_time, transaction_id)) AS fd,
               arg_min(transaction_time, (transaction_date, transaction_time, transaction_id)) AS ft,
               arg_min(transaction_id, (transaction_date, transaction_time, transaction_id)) AS fi
        FROM rows GROUP BY ALL))
SELECT r.transaction_id, CAST(strftime(r.transaction_date, '%Y%m%d') AS INT) AS date_key,
       CAST(substr(r.transaction_time, 1, 2) AS INT) * 10000 + CAST(substr(r.transaction_time, 4, 2) AS INT) * 100
         + CAST(substr(r.transaction_time, 7, 2) AS INT) AS time_key,
       s.store_key, p.product_key, r.transaction_qty, r.transaction_qty * r.unit_price AS total_amount
FROM rows r
JOIN stores s ON r.store_id IS NOT DISTINCT FROM s.store_id AND r.store_location IS NOT DISTINCT FROM s.store_location
JOIN products p ON r.product_id IS NOT DISTINCT FROM p.product_id
  AND r.product_category IS NOT DISTINCT FROM p.product_category AND r.product_type IS NOT DISTINCT FROM p.product_type
  AND r.product_detail IS NOT DISTINCT FROM p.product_detail AND r.unit_price IS NOT DISTINCT FROM p.unit_price
"""

TIME_KEYS_SQL = """
SELECT transaction_time, CAST(row_number() OVER (ORDER BY transaction_time) - 1 AS BIGINT) AS time_id
FROM (SELECT DISTINCT transaction_time FROM sales_ops WHERE transaction_time IS NOT NULL)
"""

DAILY_ROW_COUNTS_SQL = """
SELECT CAST(g.day AS DATE) AS day, count(s.transaction_id) AS rows
FROM generate_series(DATE '2025-01-01', DATE '2025-03-31', INTERVAL 1 DAY) AS g(day)
LEFT JOIN sales_ops s ON s.transaction_date = CAST(g.day AS DATE)
GROUP BY 1
"""

REVENUE_TRENDS_SQL = """
SELECT store_location, regr_slope(revenue, x) AS slope, regr_intercept(revenue, x) AS intercept, count(*) AS days
FROM (SELECT store_location, transaction_date, sum(transaction_qty * unit_price) AS revenue,
             CAST(transaction_date - DATE '2025-01-01' AS DOUBLE) AS x
      FROM sales_ops WHERE transaction_date IS NOT NULL GROUP BY store_location, transaction_date)
GROUP BY store_location HAVING count(*) >= 2
"""

UNUSUAL_STORE_DAYS_SQL = """
WITH span AS (SELECT min(transaction_date) AS lo, max(transaction_date) AS hi FROM sales_ops),
stores AS (SELECT DISTINCT store_location FROM sales_ops WHERE store_location IS NOT NULL),
filled AS (SELECT s.store_location, CAST(g.day AS DATE) AS day,
                  (SELECT count(*) FROM sales_ops o
                   WHERE o.store_location = s.store_location AND o.transaction_date = CAST(g.day AS DATE)) AS sales
           FROM stores s, span, generate_series(span.lo, span.hi, INTERVAL 1 DAY) AS g(day)),
judged AS (SELECT f.store_location, f.day, f.sales, median(e.sales) AS usual
           FROM filled f JOIN filled e ON e.store_location = f.store_location AND f.day - e.day IN (7, 14, 21, 28), span
           WHERE f.day - span.lo >= 28 GROUP BY ALL)
SELECT *, CASE WHEN sales < usual / 2 THEN 'low' ELSE 'high' END AS alert FROM judged WHERE sales < usual / 2 OR sales > usual * 2
"""

ROLLING_REVENUE_SQL = """
WITH daily AS (SELECT store_location, transaction_date AS day, sum(transaction_qty * unit_price) AS revenue
               FROM sales_ops WHERE transaction_date IS NOT NULL GROUP BY ALL),
spans AS (SELECT store_location, min(day) AS lo, max(day) AS hi FROM daily GROUP BY ALL),
spine AS (SELECT s.store_location, CAST(g.day AS DATE) AS day
          FROM spans s, generate_series(s.lo, s.hi, INTERVAL 1 DAY) AS g(day)),
filled AS (SELECT sp.store_location, sp.day, coalesce(d.revenue, 0.0) AS revenue
           FROM spine sp LEFT JOIN daily d
             ON sp.store_location IS NOT DISTINCT FROM d.store_location AND sp.day = d.day)
SELECT store_location, day, revenue,
       sum(revenue) OVER (PARTITION BY store_location ORDER BY day RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
         AS revenue_7d
FROM filled
"""

PRODUCT_MEMBERS_KNOWN_SQL = f"""
SELECT b.product_category, b.product_type, b.product_detail,
       EXISTS (SELECT 1 FROM wh_dim_product p WHERE p.product_category IS NOT DISTINCT FROM b.product_category
               AND p.product_type IS NOT DISTINCT FROM b.product_type
               AND p.product_detail IS NOT DISTINCT FROM b.product_detail) AS known
FROM (SELECT DISTINCT product_category, product_type, product_detail FROM ({BATCH_SQL})) b
"""

_FIRST_ROW_PER_PRODUCT_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY product_category, product_type, product_detail
                             ORDER BY transaction_date, transaction_time NULLS LAST, transaction_id) AS rn_first,
          row_number() OVER (PARTITION BY product_category, product_type, product_detail
                             ORDER BY transaction_date DESC, transaction_time DESC NULLS FIRST, transaction_id DESC)
            AS rn_last
FROM ({BATCH_SQL})
"""

PRODUCT_DIMENSION_EXTENDED_SQL = f"""
WITH firsts AS (SELECT * FROM ({_FIRST_ROW_PER_PRODUCT_SQL}) WHERE rn_first = 1),
new AS (SELECT * FROM firsts f WHERE NOT EXISTS (
          SELECT 1 FROM wh_dim_product p WHERE p.product_category IS NOT DISTINCT FROM f.product_category
          AND p.product_type IS NOT DISTINCT FROM f.product_type AND p.product_detail IS NOT DISTINCT FROM f.product_detail))
SELECT product_id, unit_price, product_category, product_type, product_detail FROM wh_dim_product
UNION ALL
SELECT (SELECT max(product_id) FROM wh_dim_product)
         + row_number() OVER (ORDER BY transaction_date, transaction_time NULLS LAST, transaction_id),
       unit_price, product_category, product_type, product_detail
FROM new
"""

PRODUCT_DIMENSION_TYPE1_SQL = f"""
WITH firsts AS (SELECT * FROM ({_FIRST_ROW_PER_PRODUCT_SQL}) WHERE rn_first = 1),
lasts AS (SELECT * FROM ({_FIRST_ROW_PER_PRODUCT_SQL}) WHERE rn_last = 1),
new AS (SELECT f.*, l.unit_price AS last_price FROM firsts f
        JOIN lasts l ON f.product_category IS NOT DISTINCT FROM l.product_category
          AND f.product_type IS NOT DISTINCT FROM l.product_type AND f.product_detail IS NOT DISTINCT FROM l.product_detail
        WHERE NOT EXISTS (
          SELECT 1 FROM wh_dim_product p WHERE p.product_category IS NOT DISTINCT FROM f.product_category
          AND p.product_type IS NOT DISTINCT FROM f.product_type AND p.product_detail IS NOT DISTINCT FROM f.product_detail))
SELECT p.product_id, CASE WHEN l.transaction_id IS NOT NULL THEN l.unit_price ELSE p.unit_price END AS unit_price,
       p.product_category, p.product_type, p.product_detail
FROM wh_dim_product p LEFT JOIN lasts l
  ON p.product_category IS NOT DISTINCT FROM l.product_category AND p.product_type IS NOT DISTINCT FROM l.product_type
 AND p.product_detail IS NOT DISTINCT FROM l.product_detail
UNION ALL
SELECT (SELECT max(product_id) FROM wh_dim_product)
         + row_number() OVER (ORDER BY transaction_date, transaction_time NULLS LAST, transaction_id),
       last_price, product_category, product_type, product_detail
FROM new
"""

RESOLVED_FACT_KEYS_SQL = """
WITH rows AS (SELECT * FROM sales_ops WHERE transaction_date BETWEEN DATE '2025-02-20' AND DATE '2025-03-05'),
p AS (SELECT product_category, product_type, product_detail, min(product_id) AS product_id FROM wh_dim_product GROUP BY ALL),
d AS (SELECT transaction_date, min(date_id) AS date_id FROM wh_dim_date GROUP BY ALL),
t AS (SELECT transaction_time, min(time_id) AS time_id FROM wh_dim_time GROUP BY ALL),
s AS (SELECT store_location, min(store_id) AS store_id FROM wh_dim_store GROUP BY ALL)
SELECT r.transaction_id, d.date_id, t.time_id, s.store_id, p.product_id,
       d.date_id IS NULL OR t.time_id IS NULL OR s.store_id IS NULL OR p.product_id IS NULL AS rejected
FROM rows r
LEFT JOIN d ON r.transaction_date = d.transaction_date
LEFT JOIN t ON r.transaction_time = t.transaction_time
LEFT JOIN s ON r.store_location = s.store_location
LEFT JOIN p ON r.product_category = p.product_category AND r.product_type = p.product_type
           AND r.product_detail = p.product_detail
"""

UNLOADED_ROWS_SQL = """
SELECT * FROM sales_ops WHERE transaction_date BETWEEN DATE '2025-02-20' AND DATE '2025-03-05'
  AND transaction_id NOT IN (SELECT transaction_id FROM wh_fact_sales)
"""

FACTS_INSERT_IF_ABSENT_SQL = """
SELECT transaction_id, transaction_qty, total_amount FROM wh_fact_sales
UNION ALL
SELECT transaction_id, transaction_qty, total_amount FROM (
  SELECT transaction_id, transaction_qty, transaction_qty * unit_price AS total_amount,
         row_number() OVER (PARTITION BY transaction_id
                            ORDER BY transaction_date, transaction_time NULLS LAST) AS rn
  FROM sales_ops WHERE transaction_id IS NOT NULL)
WHERE rn = 1 AND transaction_id NOT IN (SELECT transaction_id FROM wh_fact_sales)
"""

RECONCILE_STAR_SQL = """
SELECT coalesce(o.transaction_id, f.transaction_id) AS transaction_id,
       CASE WHEN f.transaction_id IS NULL THEN 'missing_fact' WHEN o.transaction_id IS NULL THEN 'orphan_fact'
            ELSE 'qty_differs' END AS issue,
       o.transaction_qty AS ops_qty, f.transaction_qty AS fact_qty
FROM (SELECT * FROM sales_ops WHERE transaction_date <= DATE '2025-02-28') o
FULL OUTER JOIN wh_fact_sales f ON o.transaction_id = f.transaction_id
WHERE f.transaction_id IS NULL OR o.transaction_id IS NULL OR o.transaction_qty IS DISTINCT FROM f.transaction_qty
"""

NEXT_LOAD_DATE_SQL = f"""
WITH m AS (SELECT max(transaction_date) AS mark FROM sales_ops),
src AS (SELECT {PARSED_DATE_SQL} AS d FROM pos_feed)
SELECT m.mark,
       CASE WHEN m.mark IS NULL THEN (SELECT min(d) FROM src) ELSE CAST(m.mark + INTERVAL 1 DAY AS DATE) END AS calendar_next,
       CASE WHEN m.mark IS NULL THEN DATE '2025-01-01' ELSE CAST(m.mark + INTERVAL 1 DAY AS DATE) END AS default_next,
       (SELECT min(d) FROM src WHERE m.mark IS NULL OR d > m.mark) AS available_next,
       CASE WHEN m.mark IS NULL THEN (SELECT min(d) FROM src) ELSE CAST(m.mark + INTERVAL 1 DAY AS DATE) END
         > (SELECT max(d) FROM src) AS caught_up
FROM m
"""
