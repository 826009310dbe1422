"""Dashboard reports over the warehouse star and the operational table.

Facts are large and dimensions small: each report aggregates facts partially on the map side
and joins the (size-checked, broadcast) dimensions, so a store holding a third of all sales
never concentrates in one task. Windows only run over already-aggregated daily series, whose
length per store is bounded by the calendar.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions import total_amount
from tillstar.operators.keys import checked_broadcast

# Origin of the day axis of revenue trends and forecasts.
TREND_ORIGIN = dt.date(2025, 1, 1)


def _dim(df: DataFrame, name: str, small: dict[str, bool] | None) -> DataFrame:
    """A dimension side of a join: broadcast when its size is known to be small (`small`,
    from bytes on disk), else after a row-count check; beyond the bound, shuffled."""
    if small is None or name not in small:
        return checked_broadcast(df)
    return F.broadcast(df) if small[name] else df


def daily_store_kpis(facts: DataFrame, dim_date: DataFrame, dim_store: DataFrame, small: dict[str, bool] | None = None) -> DataFrame:
    """Per (date, store location) with facts: revenue, transactions, items, average ticket."""
    per_key = facts.groupBy("date_id", "store_id").agg(
        F.sum("total_amount").alias("revenue"),
        F.count(F.lit(1)).alias("transactions"),
        F.sum("transaction_qty").alias("items"),
    )
    joined = per_key.join(_dim(dim_date.select("date_id", "transaction_date"), "dim_date", small), "date_id").join(
        _dim(dim_store.select("store_id", "store_location"), "dim_store", small), "store_id"
    )
    out = joined.groupBy("transaction_date", "store_location").agg(
        F.sum("revenue").alias("revenue"), F.sum("transactions").alias("transactions"), F.sum("items").alias("items")
    )
    return out.withColumn("avg_ticket", F.col("revenue") / F.col("transactions")).select(
        "transaction_date", "store_location", "revenue", "transactions", F.col("items").cast("bigint"), "avg_ticket"
    )


def category_month_revenue(
    facts: DataFrame, dim_date: DataFrame, dim_product: DataFrame, small: dict[str, bool] | None = None
) -> DataFrame:
    """Revenue and items per (year, month, category) and the category's share of the month."""
    per_key = facts.groupBy("date_id", "product_id").agg(
        F.sum("total_amount").alias("revenue"), F.sum("transaction_qty").alias("items")
    )
    joined = per_key.join(_dim(dim_date.select("date_id", "year", "month"), "dim_date", small), "date_id").join(
        _dim(dim_product.select("product_id", "product_category"), "dim_product", small), "product_id"
    )
    per_cat = joined.groupBy("year", "month", "product_category").agg(
        F.sum("revenue").alias("revenue"), F.sum("items").cast("bigint").alias("items")
    )
    month_total = F.sum("revenue").over(Window.partitionBy("year", "month"))
    return per_cat.withColumn("share", F.col("revenue") / month_total).select(
        F.col("year").cast("int"), F.col("month").cast("int"), "product_category", "revenue", "items", "share"
    )


def hourly_traffic(facts: DataFrame, dim_time: DataFrame, dim_date: DataFrame, small: dict[str, bool] | None = None) -> DataFrame:
    """Transactions and revenue per (weekday, hour), and transactions per day of that weekday."""
    per_key = facts.groupBy("date_id", "time_id").agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("total_amount").alias("revenue")
    )
    dates = _dim(dim_date.select("date_id", "transaction_date", "weekday"), "dim_date", small)
    joined = per_key.join(_dim(dim_time.select("time_id", "hour"), "dim_time", small), "time_id").join(dates, "date_id")
    per_cell = joined.groupBy("weekday", "hour").agg(F.sum("transactions").alias("transactions"), F.sum("revenue").alias("revenue"))
    days = (
        facts.select("date_id")
        .distinct()
        .join(dates, "date_id")
        .groupBy("weekday")
        .agg(F.count_distinct("transaction_date").alias("days"))
    )
    return per_cell.join(days, "weekday").select(
        "weekday",
        F.col("hour").cast("int"),
        F.col("transactions").cast("bigint"),
        "revenue",
        (F.col("transactions") / F.col("days")).alias("avg_per_day"),
    )


def top_products_per_store(
    facts: DataFrame, dim_store: DataFrame, dim_product: DataFrame, k: int = 5, small: dict[str, bool] | None = None
) -> DataFrame:
    """The `k` products (by product id) with the highest revenue in each store location; ties
    go to the smaller id."""
    per_key = facts.groupBy("store_id", "product_id").agg(F.sum("total_amount").alias("revenue"))
    per_store = (
        per_key.join(_dim(dim_store.select("store_id", "store_location"), "dim_store", small), "store_id")
        .groupBy("store_location", "product_id")
        .agg(F.sum("revenue").alias("revenue"))
    )
    w = Window.partitionBy("store_location").orderBy(F.col("revenue").desc_nulls_last(), F.col("product_id"))
    ranked = per_store.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    details = dim_product.groupBy("product_id").agg(F.min("product_detail").alias("product_detail"))
    return ranked.join(_dim(details, "dim_product", small), "product_id", "left").select(
        "store_location", F.col("rank").cast("int"), "product_id", "product_detail", "revenue"
    )


def daily_revenue(sales: DataFrame, store_col: str = "store_location") -> DataFrame:
    """Revenue (quantity times price) per store and day over operational rows."""
    return sales.groupBy(store_col, F.col("transaction_date").alias("day")).agg(F.sum(total_amount()).alias("revenue"))


def rolling_revenue_7d(sales: DataFrame) -> DataFrame:
    """Per store and every calendar day from its first to its last day with sales: the day's
    revenue (0 without sales) and the sum over that day and the six before."""
    daily = daily_revenue(sales).where(F.col("day").isNotNull())
    spans = daily.groupBy("store_location").agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    spine = spans.select("store_location", F.explode(F.sequence("lo", "hi")).alias("day"))
    filled = join_on_store_day(spine, daily).withColumn("revenue", F.coalesce("revenue", F.lit(0.0)))
    w = Window.partitionBy("store_location").orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    return filled.withColumn("revenue_7d", F.sum("revenue").over(w)).select("store_location", "day", "revenue", "revenue_7d")


def sales_by_store_hour(sales: DataFrame) -> DataFrame:
    """Sales, items and revenue per date, store and hour of the day (NULL for sales without a time)."""
    hour = F.substring("transaction_time", 1, 2).cast("int")
    return sales.groupBy(F.col("transaction_date").alias("sale_date"), "store_location", hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("sales"), F.coalesce(F.sum("transaction_qty"), F.lit(0)).alias("items"),
        F.coalesce(F.sum(total_amount()), F.lit(0.0)).alias("revenue"),
    )


def unusual_store_days(sales: DataFrame) -> DataFrame:
    """Days on which a store has less than half (`low`) or more than twice (`high`) its usual sales: the
    median of the same weekday in the four weeks before. Every store counts on every day of the
    table's span, so one that falls silent is noticed."""
    span = sales.agg(F.min("transaction_date"), F.max("transaction_date")).first()
    known = sales.where(F.col("store_location").isNotNull() & F.col("transaction_date").isNotNull())
    counts = known.groupBy("store_location", F.col("transaction_date").alias("day")).agg(F.count(F.lit(1)).alias("sales"))
    days = F.explode(F.sequence(*[F.lit(d).cast("date") for d in span])).alias("day")
    filled = counts.select("store_location").distinct().select("store_location", days).join(counts, ["store_location", "day"], "left")
    filled = filled.withColumn("sales", F.coalesce("sales", F.lit(0)))
    by_day = Window.partitionBy("store_location").orderBy("day")
    weeks = F.array_sort(F.array(*[F.lag("sales", 7 * n).over(by_day) for n in (1, 2, 3, 4)]))
    judged = filled.select("*", weeks.alias("weeks"), F.lag("sales", 28).over(by_day).isNotNull().alias("judged")).where("judged")
    usual = (F.col("weeks")[1] + F.col("weeks")[2]) / 2
    alert = F.when(F.col("sales") * 2 < F.col("usual"), "low").when(F.col("sales") > F.col("usual") * 2, "high")
    return judged.withColumn("usual", usual).select("store_location", "day", "sales", "usual", alert.alias("alert")).where(F.col("alert").isNotNull())


def join_on_store_day(spine: DataFrame, daily: DataFrame) -> DataFrame:
    """Left join on (store location, day) with NULL locations matching each other."""
    d = daily.select(F.col("store_location").alias("__s"), F.col("day").alias("__d"), "revenue")
    cond = spine["store_location"].eqNullSafe(d["__s"]) & (spine["day"] == d["__d"])
    return spine.join(d, cond, "left").drop("__s", "__d")


def revenue_trend_per_store(sales: DataFrame, origin: dt.date = TREND_ORIGIN) -> DataFrame:
    """Ordinary least squares of daily revenue on days since `origin`, per store with at least
    two days of sales (days without sales are left out)."""
    daily = daily_revenue(sales).where(F.col("day").isNotNull())
    x = F.datediff("day", F.lit(origin)).cast("double")
    fit = daily.groupBy("store_location").agg(
        F.regr_slope("revenue", x).alias("slope"),
        F.regr_intercept("revenue", x).alias("intercept"),
        F.regr_count("revenue", x).alias("days"),
    )
    return fit.where(F.col("days") >= 2)


def forecast_store_revenue(
    sales: DataFrame, horizon_days: int = 28, origin: dt.date = TREND_ORIGIN, min_days: int = 14
) -> DataFrame:
    """Daily revenue forecast per store for the `horizon_days` after its last day of sales.

    Model: a straight-line trend (least squares on days since `origin`) times a day-of-week
    factor, the store's mean ratio of actual to trend revenue on that weekday. Closed days
    count as zero revenue, so the weekday factors carry regular closures. A store with fewer
    than `min_days` days of sales is forecast at its mean daily revenue instead; `model` names
    which of the two a row used. All fitting is aggregation over the daily series (one row per
    store and day)."""
    daily = daily_revenue(sales).where(F.col("day").isNotNull())
    spans = daily.groupBy("store_location").agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    spine = spans.select("store_location", F.explode(F.sequence("lo", "hi")).alias("day"))
    joined = join_on_store_day(spine, daily).withColumn("sold", F.col("revenue").isNotNull())
    filled = joined.withColumn("revenue", F.coalesce("revenue", F.lit(0.0)))
    x = F.datediff("day", F.lit(origin)).cast("double")
    enough = F.count_if("sold") >= min_days
    fit = filled.groupBy("store_location").agg(
        F.when(enough, "weekday trend").otherwise("mean").alias("model"),
        F.when(enough, F.regr_slope("revenue", x)).otherwise(0.0).alias("slope"),
        F.when(enough, F.regr_intercept("revenue", x)).otherwise(F.avg("revenue")).alias("intercept"),
        F.max("day").alias("last_day"),
        F.count(F.lit(1)).alias("history_days"),
    )
    with_trend = join_store(filled, fit).withColumn("trend", F.col("intercept") + F.col("slope") * x)
    factors = (
        with_trend.withColumn("dow", F.dayofweek("day"))
        .groupBy("store_location", "dow")
        .agg(F.when(F.first("model") == "mean", 1.0).otherwise(F.try_divide(F.sum("revenue"), F.sum("trend"))).alias("factor"))
    )
    future = fit.select(
        "store_location", "model", "slope", "intercept", "history_days",
        F.explode(F.sequence(F.date_add("last_day", 1), F.date_add("last_day", horizon_days))).alias("day"),
    ).withColumn("dow", F.dayofweek("day"))
    fx = F.datediff("day", F.lit(origin)).cast("double")
    out = join_store(future, factors, extra=["dow"])
    trend = F.col("intercept") + F.col("slope") * fx
    return out.select(
        "store_location",
        "day",
        F.greatest(F.lit(0.0), trend * F.coalesce("factor", F.lit(1.0))).alias("forecast_revenue"),
        trend.alias("trend_revenue"),
        F.coalesce("factor", F.lit(1.0)).alias("weekday_factor"),
        F.col("history_days").cast("bigint"),
        "model",
    )


def join_store(left: DataFrame, right: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Left join on store location (NULL matching NULL) and optional further columns."""
    extra = extra or []
    r = right.select(*[F.col(c).alias(f"__r_{c}") for c in ["store_location", *extra]], *[c for c in right.columns if c not in ["store_location", *extra]])
    cond = left["store_location"].eqNullSafe(r["__r_store_location"])
    for c in extra:
        cond = cond & (left[c] == r[f"__r_{c}"])
    return left.join(r, cond, "left").drop(*[f"__r_{c}" for c in ["store_location", *extra]])


def approx_daily_distinct_ids(clean: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct transaction ids per (date, store location).

    With relative standard deviation `rsd` = 2%, 95% of estimates fall within about 4% of
    the exact count, from a 3 KB sketch per group. Sketches merge map-side, so a hot store
    costs no more than any other."""
    return (
        clean.where(F.col("transaction_id").isNotNull())
        .groupBy("transaction_date", "store_location")
        .agg(F.approx_count_distinct("transaction_id", rsd).alias("approx_ids"))
    )


def approx_ticket_quantiles(sales: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of line amounts (quantity times price) per
    store location; rank error is at most 1/`accuracy` of the store's row count."""
    amounts = sales.where(F.col("transaction_qty").isNotNull() & F.col("unit_price").isNotNull()).select(
        "store_location", total_amount().alias("amount")
    )
    q = amounts.groupBy("store_location").agg(F.percentile_approx("amount", [0.5, 0.9], accuracy).alias("q"))
    return q.select("store_location", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def day_counts(sales: DataFrame, start, end) -> DataFrame:
    """Every calendar day of an inclusive range with its number of rows (0 when none)."""
    spark = sales.sparkSession
    lo = start if isinstance(start, dt.date) else dt.date.fromisoformat(start)
    hi = end if isinstance(end, dt.date) else dt.date.fromisoformat(end)
    n_days = (hi - lo).days + 1
    spine = spark.range(n_days).select(F.date_add(F.lit(lo), F.col("id").cast("int")).alias("day"))
    counts = (
        sales.where((F.col("transaction_date") >= F.lit(lo)) & (F.col("transaction_date") <= F.lit(hi)))
        .groupBy(F.col("transaction_date").alias("day"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return spine.join(counts, "day", "left").select("day", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))


def latest_star_date(facts: DataFrame, dim_date: DataFrame) -> DataFrame:
    """The latest date that has at least one fact (one row, NULL when there are no facts)."""
    dated = dim_date.select("date_id", "transaction_date").join(facts.select("date_id").distinct(), "date_id", "left_semi")
    return dated.agg(F.max("transaction_date").alias("latest_date"))
