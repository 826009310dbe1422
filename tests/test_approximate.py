"""Approximate reports against their exact counterparts, and the forecast's shape."""

from __future__ import annotations

from pyspark.sql import functions as F

from tillstar.operators.reports import approx_daily_distinct_ids, approx_ticket_quantiles, forecast_store_revenue
from tillstar.plans import feed, operational
from tillstar.sources.folder import operational as ops_table


def test_distinct_ids_within_five_percent(spark, data_root):
    clean = feed.clean_sales(spark, f"{data_root}/sf0.01", None, None)
    approx = approx_daily_distinct_ids(clean)
    exact = (
        clean.where(F.col("transaction_id").isNotNull())
        .groupBy("transaction_date", "store_location")
        .agg(F.count_distinct("transaction_id").alias("exact"))
    )
    both = approx.join(exact, [approx.transaction_date == exact.transaction_date,
                               approx.store_location.eqNullSafe(exact.store_location)])
    err = F.abs(F.col("approx_ids") - F.col("exact")) / F.col("exact")
    share_off, mean_err = both.agg(F.avg((err > 0.05).cast("double")), F.avg(err)).first()
    # Each row within 5% with 95% confidence: at most 5% of the rows may miss.
    assert both.count() == exact.count() and share_off <= 0.05 and mean_err <= 0.01


def test_ticket_quantiles_rank_within_one_percent(spark, data_root):
    sales = ops_table(spark, f"{data_root}/sf0.01")
    q = approx_ticket_quantiles(sales)
    amounts = sales.where("transaction_qty is not null and unit_price is not null").select(
        "store_location", (F.col("transaction_qty") * F.col("unit_price")).alias("amount")
    )
    for row in q.collect():
        mine = amounts.where(F.col("store_location").eqNullSafe(F.lit(row.store_location)))
        n = mine.count()
        for value, target in ((row.p50, 0.5), (row.p90, 0.9)):
            below = mine.where(F.col("amount") < value).count()
            at_or_below = mine.where(F.col("amount") <= value).count()
            goal = target * n
            assert below - 0.01 * n <= goal <= at_or_below + 0.01 * n


def test_forecast_covers_the_horizon_for_each_store(spark, tables):
    out = operational.revenue_forecast(spark, tables, 14)
    per_store = out.groupBy("store_location").agg(F.count(F.lit(1)).alias("n"), F.min("forecast_revenue").alias("lo"))
    rows = per_store.collect()
    assert rows and all(r.n == 14 and r.lo >= 0 for r in rows)


def test_forecast_follows_a_steady_trend(spark):
    # Made-up sales for the test: revenue grows by 10 a day, with no weekday pattern.
    import datetime as dt

    start = dt.date(2025, 1, 1)
    rows = [("S", start + dt.timedelta(days=i), 1, 100.0 + 10 * i) for i in range(56)]
    sales = spark.createDataFrame(rows, "store_location string, transaction_date date, transaction_qty int, unit_price double")
    out = forecast_store_revenue(sales, 7).orderBy("day").collect()
    assert [round(r.forecast_revenue, 6) for r in out] == [100.0 + 10 * i for i in range(56, 63)]


def test_mis_keyed_prices_against_brute_force(spark):
    from tillstar.operators.quality import mis_keyed_prices

    # Made-up feed lines for the test: two products, one with two mis-keyed prices, and a
    # product with no type (NULL is a product of its own).
    rows = []
    seq = 0
    for detail, ptype, price in (("Latte Rg", "Espresso", 3.5), ("Crumb", None, 2.0)):
        for i in range(40):
            seq += 1
            rows.append((seq, "f", "Coffee", ptype, detail, price + (i % 3) * 0.1, "2025-01-02"))
    rows.append((1000, "f", "Coffee", "Espresso", "Latte Rg", 0.35, "2025-01-03"))
    rows.append((1001, "f", "Coffee", None, "Crumb", 0.2, "1/4/2025"))
    rows.append((1002, "f", "Coffee", None, "Crumb", 0.2, "not a date"))
    raw = spark.createDataFrame(
        rows, "src_seq long, landing_file string, product_category string, product_type string, product_detail string, "
        "unit_price double, transaction_date string",
    )
    got = sorted(r.src_seq for r in mis_keyed_prices(raw).collect())
    assert got == [1000, 1001]
