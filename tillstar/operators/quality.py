"""Data-quality checks on the raw feed, the operational table and the warehouse star.

All of them are aggregations with map-side partial aggregation, so a hot key (one store with
a third of the lines, one landing file resent many times) is reduced inside each input
partition before anything is shuffled. Distinct counts are computed as two grouping levels
rather than `count(DISTINCT ...)`, which also treats NULL as an ordinary value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.columns import NATURAL_KEYS, SALES_VALUE_COLUMNS, SEQ, SURROGATE_KEYS
from tillstar.functions import LOCATION_RENAMES, normalize_id, parse_date, strict_time
from tillstar.operators.keys import checked_broadcast, number_in_order

# Quarantine reasons, in the order lines are tested.
QUARANTINE_REASONS = ["no_date", "no_id", "no_time", "no_price"]


# Columns of the stage balance that count missing sales, with the stage that lacks them.
_GAPS = {"not_in_table": "table", "not_in_feed": "feed", "not_in_star": "star"}


def quarantine_reason(day: Column, sale_id: Column, time: Column, price: Column) -> Column:
    """First failing test of a line, given its parsed values (NULL where unreadable), or NULL when the
    line is loadable."""
    tests = zip(QUARANTINE_REASONS, (day, sale_id, time, price))
    return F.coalesce(*[F.when(value.isNull(), F.lit(reason)) for reason, value in tests])


def with_quarantine_reason(raw: DataFrame) -> DataFrame:
    parsed = parse_date("transaction_date"), normalize_id("transaction_id"), strict_time("transaction_time")
    return raw.withColumn("reason", quarantine_reason(*parsed, F.col("unit_price")))


def file_day(landing_file: Column) -> Column:
    """The `yyyy-MM-dd` day in a landing file name such as `pos/<day>/sales_<day>.csv`."""
    return F.try_to_date(F.regexp_extract(landing_file, r"sales_(\d{4}-\d{2}-\d{2})", 1), "yyyy-MM-dd")


def feed_quality_report(raw: DataFrame) -> DataFrame:
    """Per landing file: lines, retried copies, unparseable dates and times, lines without
    an id, and late lines (dated before the day in the file name)."""
    parsed = raw.select(
        "landing_file",
        SEQ,
        parse_date("transaction_date").alias("d"),
        strict_time("transaction_time").alias("t"),
        normalize_id("transaction_id").alias("i"),
    )
    per_seq = parsed.groupBy("landing_file", SEQ).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("d").isNull().cast("long")).alias("bad_date"),
        F.sum(F.col("t").isNull().cast("long")).alias("bad_time"),
        F.sum(F.col("i").isNull().cast("long")).alias("no_id"),
        F.sum((F.col("d") < file_day(F.col("landing_file"))).cast("long")).alias("late"),
    )
    return per_seq.groupBy("landing_file").agg(
        F.sum("n").alias("lines"),
        (F.sum("n") - F.count(F.lit(1))).alias("retried"),
        F.sum("bad_date").alias("bad_date"),
        F.sum("bad_time").alias("bad_time"),
        F.sum("no_id").alias("no_id"),
        F.coalesce(F.sum("late"), F.lit(0)).cast("long").alias("late"),
    )


def late_arrivals(raw: DataFrame) -> DataFrame:
    """Lines whose parsed date is before the calendar day they landed on."""
    rows = raw.select(SEQ, parse_date("transaction_date").alias("parsed_date"), F.to_date("landed_at").alias("landed_date"))
    return rows.where(F.col("parsed_date") < F.col("landed_date")).select(
        SEQ, "parsed_date", "landed_date", F.datediff("landed_date", "parsed_date").alias("days_late")
    )


def conflicting_repeats(clean: DataFrame, key: str = "transaction_id", values: list[str] | None = None) -> DataFrame:
    """Keys held by lines that differ in at least one value column (NULL equal to NULL), with
    the number of lines and of distinct versions."""
    values = values or SALES_VALUE_COLUMNS
    versions = clean.where(F.col(key).isNotNull()).groupBy(key, F.struct(*values).alias("__v")).agg(F.count(F.lit(1)).alias("n"))
    per_key = versions.groupBy(key).agg(F.sum("n").alias("lines"), F.count(F.lit(1)).alias("versions"))
    return per_key.where(F.col("versions") >= 2)


def product_id_conflicts(raw: DataFrame) -> DataFrame:
    """Normalised source product ids used by two or more products (category, type, detail)."""
    pairs = raw.select(normalize_id("product_id").alias("product_id"), *NATURAL_KEYS["dim_product"]).where(
        F.col("product_id").isNotNull()
    )
    per_id = pairs.distinct().groupBy("product_id").agg(F.count(F.lit(1)).alias("products"))
    return per_id.where(F.col("products") >= 2)


def unmapped_locations(raw: DataFrame, renames: dict[str, str] | None = None) -> DataFrame:
    """Store names the exact rename leaves unchanged, with their line counts; `near_known`
    flags spelling variants of a renamed name (other case, outer spaces, typographic
    apostrophe)."""
    known = list((renames or LOCATION_RENAMES).keys())
    names = raw.where(F.col("store_location").isNotNull() & ~F.col("store_location").isin(known))
    counted = names.groupBy("store_location").agg(F.count(F.lit(1)).alias("lines"))
    folded = F.lower(F.trim(F.regexp_replace("store_location", "’", "'")))
    return counted.withColumn("near_known", folded.isin([k.lower() for k in known]))


def price_change_history(raw: DataFrame) -> DataFrame:
    """Per product (category, type, detail; NULL equal to NULL) and raw price: the first and
    last date it was seen and its line count."""
    rows = raw.select(*NATURAL_KEYS["dim_product"], "unit_price", parse_date("transaction_date").alias("d")).where(
        F.col("d").isNotNull() & F.col("unit_price").isNotNull()
    )
    return rows.groupBy(*NATURAL_KEYS["dim_product"], "unit_price").agg(
        F.min("d").alias("first_date"), F.max("d").alias("last_date"), F.count(F.lit(1)).alias("lines")
    )


def calendar_gaps(dates: DataFrame, date_col: str) -> DataFrame:
    """Calendar days between the earliest and latest date with no row at all.

    The day spine is bounded by the calendar span, so it is built from one row by
    `sequence` and anti-joined with the distinct days present."""
    present = dates.select(F.col(date_col).alias("day")).where(F.col("day").isNotNull()).distinct()
    span = present.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).where(F.col("lo").isNotNull())
    spine = span.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    return spine.join(present, "day", "left_anti")


def missing_numbers(raw: DataFrame) -> DataFrame:
    """Runs of till numbers that no line has, between the smallest and the largest of the feed, with the
    earliest dates of the numbers beside each run: sales that never reached the export.

    The distinct numbers are numbered in order, so each one meets the next in an ordinary join, however
    many there are."""
    lines = raw.select(normalize_id("transaction_id").try_cast("bigint").alias("number"), parse_date("transaction_date").alias("day"))
    numbers = lines.where(F.col("number").isNotNull()).groupBy("number").agg(F.min("day").alias("day"))
    placed = number_in_order(numbers, [F.col("number")], name="place")
    following = placed.select((F.col("place") - 1).alias("place"), F.col("number").alias("next"), F.col("day").alias("date_after"))
    # The one before `next` can't leave the 64 bits: a smaller number exists.
    gaps = placed.join(following, "place").where(F.col("number") < F.col("next") - 1)
    return gaps.select(
        (F.col("number") + 1).alias("first_missing"), (F.col("next") - 1).alias("last_missing"),
        (F.try_subtract("next", "number") - 1).alias("missing"), F.col("day").alias("date_before"), "date_after",
    )


def star_reconciliation(ops: DataFrame, facts: DataFrame, up_to=None) -> DataFrame:
    """Operational rows (dated up to `up_to`) against warehouse facts, matched on transaction
    id: rows without a fact, facts without a row, and quantity disagreements."""
    rows = ops if up_to is None else ops.where(F.col("transaction_date") <= F.lit(up_to))
    left = rows.select("transaction_id", F.col("transaction_qty").alias("ops_qty"), F.lit(True).alias("__o"))
    right = facts.select("transaction_id", F.col("transaction_qty").alias("fact_qty"), F.lit(True).alias("__f"))
    both = left.join(right, "transaction_id", "full_outer")
    issue = (
        F.when(F.col("__f").isNull(), F.lit("missing_fact"))
        .when(F.col("__o").isNull(), F.lit("orphan_fact"))
        .when(~F.col("ops_qty").eqNullSafe(F.col("fact_qty")), F.lit("qty_differs"))
    )
    return both.select("transaction_id", issue.alias("issue"), "ops_qty", "fact_qty").where(F.col("issue").isNotNull())


def fact_integrity_check(dims: dict[str, DataFrame], facts: DataFrame, small: dict[str, bool] | None = None) -> DataFrame:
    """Facts whose keys miss their dimension (`dangling_<key>`, detail = transaction id) and
    natural keys held by more than one dimension row (`repeated_member`, detail = table name
    and the keys joined by '|', ascending). `small` gives dimension sizes already checked
    (from bytes on disk); others are counted before being broadcast."""
    checked, dangling, repeated = facts.select("transaction_id", *SURROGATE_KEYS.values()), [], []
    for dim, key in SURROGATE_KEYS.items():
        keys = dims[dim].select(key).distinct()
        if small is None or dim not in small:
            keys = checked_broadcast(keys)
        elif small[dim]:
            keys = F.broadcast(keys)
        known = f"__{dim}"
        checked = checked.join(keys.withColumn(known, F.lit(True)), key, "left")
        dangling.append(F.when(F.col(known).isNull(), F.lit(f"dangling_{key}")))
        members = dims[dim].groupBy(*NATURAL_KEYS[dim]).agg(F.array_sort(F.collect_list(F.col(key))).alias("ks"), F.count(F.lit(1)).alias("n"))
        names = F.array_join(F.transform("ks", lambda k: k.cast("string")), "|")
        repeated.append(members.where(F.col("n") > 1).select(F.lit("repeated_member").alias("kind"), F.concat(F.lit(f"wh_{dim}|"), names).alias("detail")))
    # The facts are read once, whatever the number of dimensions.
    out = checked.select(F.explode(F.array_compact(F.array(*dangling))).alias("kind"), F.col("transaction_id").alias("detail"))
    for found in repeated:
        out = out.unionByName(found)
    return out


def stage_balance(feed_sales: DataFrame, table_sales: DataFrame, facts: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Sales and revenue per day in the feed, the operational table and the star, and how many of
    a day's sales the next stage lacks, so that losses between stages show.

    `feed_sales` are cleaned lines, of which the last per id counts; the other two hold an id once.
    All three meet in one shuffle on the id, reduced to one row per id and input partition first."""
    amount = F.col("transaction_qty") * F.col("unit_price")

    def sales(df: DataFrame, stage: str, order, date, value) -> DataFrame:
        sale = F.struct(order.cast("bigint").alias("seq"), date.alias("day"), value.cast("double").alias("amount"))
        empty = F.lit(None).cast("struct<seq:bigint,day:date,amount:double>")
        return df.select("transaction_id", *[(sale if s == stage else empty).alias(s) for s in ("feed", "table", "star")])

    dated = facts.join(checked_broadcast(dim_date.select("date_id", "transaction_date")), "date_id", "left")
    day, one = F.col("transaction_date"), F.lit(1)
    stages = (
        sales(feed_sales.where(F.col("transaction_id").isNotNull()), "feed", F.col(SEQ), day, amount)
        .unionByName(sales(table_sales, "table", one, day, amount))
        .unionByName(sales(dated, "star", one, day, F.col("total_amount")))
    )
    by_id = stages.groupBy("transaction_id").agg(*[F.max(s).alias(s) for s in ("feed", "table", "star")])

    def entry(stage: str, *gaps: str):
        found = F.col(stage)
        lacks = [(F.col(other).isNull() if column in gaps else F.lit(False)).alias(column) for column, other in _GAPS.items()]
        return F.when(found.isNotNull(), F.struct(F.lit(stage).alias("stage"), found["day"].alias("sale_date"), found["amount"].alias("amount"), *lacks))

    each = F.array(entry("feed", "not_in_table"), entry("table", "not_in_feed", "not_in_star"), entry("star"))
    rows = by_id.select(F.explode(F.filter(each, lambda e: e.isNotNull())).alias("e")).select("e.*")
    names = ("feed", "table", "star")
    return rows.groupBy("sale_date").agg(
        *[F.count_if(F.col("stage") == s).alias(f"{s}_sales") for s in names],
        *[F.coalesce(F.sum(F.when(F.col("stage") == s, F.col("amount"))), F.lit(0.0)).alias(f"{s}_revenue") for s in names],
        *[F.count_if(F.col(c)).alias(c) for c in _GAPS],
    )


def mis_keyed_prices(raw: DataFrame, ratio: float = 0.25, accuracy: int = 10_000) -> DataFrame:
    """Feed lines whose dollar price is below `ratio` times their product's typical price
    (its approximate median over all lines with a parsed date), the signature of a price
    keyed with a misplaced decimal point. The medians are sketches merged map-side, so a
    product sold a million times costs no more than a rare one."""
    nk = NATURAL_KEYS["dim_product"]
    lines = raw.select(SEQ, "landing_file", *nk, "unit_price", parse_date("transaction_date").alias("parsed_date")).where(
        F.col("parsed_date").isNotNull() & F.col("unit_price").isNotNull()
    )
    typical = lines.groupBy(*nk).agg(F.percentile_approx("unit_price", 0.5, accuracy).alias("typical_price"))
    joined = lines.join(checked_broadcast(typical.select([F.col(c).alias(f"__t_{c}") for c in nk] + ["typical_price"])),
                        [lines[c].eqNullSafe(F.col(f"__t_{c}")) for c in nk])
    return joined.where(F.col("unit_price") < F.lit(ratio) * F.col("typical_price")).select(
        SEQ, "landing_file", *nk, "parsed_date", "unit_price", "typical_price"
    )
