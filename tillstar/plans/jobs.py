"""End-to-end load jobs: range backfills, daily increments and star loads.

Sales tables (the processed file and the operational table) are date-partitioned tables (see
`sources.tables`): a load rewrites only the dates it touches, staged and then published, so
a rerun after a failure neither duplicates nor loses rows. Cleaned transaction ids carry
their own date (`<id>_<yyyyMMdd>`), so a batch row can only ever replace a stored row of its
own date, and only the batch's dates take part in the keyed merge. Each stored row keeps the feed
position of its line (`src_seq`), so whatever the order in which loads come, the newest line wins.

The persistent star keeps its four dimensions as replaceable tables and its facts as an
append-only table. Dimensions are written first and read back before facts are resolved; the
facts of a load are appended last, all of them or none. The load mark comes from the facts, so
a crash in between is repaired by a rerun, which loses nothing and adds nothing twice.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstar.columns import (
    CLEAN_SCHEMA, FACT_COLUMNS, NATURAL_KEYS, SALES_COLUMNS, SEQ, SNAPSHOT_FACT_SCHEMA, STAR_SCHEMAS, STAR_TABLES, SURROGATE_KEYS,
)
from tillstar.functions import parse_date
from tillstar.operators.cleaning import DateLike, clean_sales, cleaned_columns, conform_columns, filter_day
from tillstar.operators.dimensions import member_keys, number_members, unseen_members
from tillstar.operators.merge import last_by_day
from tillstar.operators.quality import quarantine_reason, with_quarantine_reason
from tillstar.operators.reports import daily_store_kpis
from tillstar.operators.star import DIMENSION_COLUMNS, facts_for_batch, star_batch_rows, star_snapshot
from tillstar.plans.marks import DEFAULT_FIRST_DAY, max_date, min_date, next_available_date
from tillstar.schemas import SchemaError, cast_to_schema, required_columns
from tillstar.sources import tables as store
from tillstar.sources.export import CSV_DAY, READ_OPTIONS, TEXT_OPTIONS, read_sniffed_export, replace_csv_days
from tillstar.sources.landing import Landing

log = logging.getLogger(__name__)

DATE = "transaction_date"
# Order of rows inside each date partition of a sales table.
ROW_ORDER = ["transaction_time", "transaction_id"]


# A sales table's columns: the eleven of a sale, and the feed position of the line it comes from
# (NULL for rows that didn't come from the feed).
STORED_SCHEMA = T.StructType([*CLEAN_SCHEMA.fields, T.StructField(SEQ, T.LongType(), True)])


def _as_date(d: DateLike) -> dt.date | None:
    if d is None or isinstance(d, dt.date):
        return d
    return dt.date.fromisoformat(d)


@dataclass
class LoadReport:
    """What a load did: counts of rows extracted, cleaned and loaded, the day it loaded (for
    daily runs) and its status."""

    status: str
    day: dt.date | None = None
    rows_extracted: int | None = None
    rows_cleaned: int | None = None
    rows_loaded: int | None = None
    extra: dict = field(default_factory=dict)


# Sales tables --------------------------------------------------------------------------


def read_sales(spark: SparkSession, path: str, start: DateLike = None, end: DateLike = None) -> DataFrame:
    """Current rows of a sales table, reading only the date partitions inside [start, end]
    (rows without a date are read only when no bound is given)."""
    lo, hi = _as_date(start), _as_date(end)

    def keep(value: str) -> bool:
        if value == store.NULL_PARTITION:
            return lo is None and hi is None
        d = dt.date.fromisoformat(value)
        return (lo is None or d >= lo) and (hi is None or d <= hi)

    return store.read_partitioned(spark, path, CLEAN_SCHEMA, DATE, keep)


def write_sales(df: DataFrame, path: str) -> None:
    """Replace the whole content of a sales table with `df`, one row per id (used to create one)."""
    dates = [r[0] for r in df.select(DATE).distinct().collect()]
    existing = store.current_partitions(df.sparkSession, path, DATE)
    replaced = sorted({str(d) if d is not None else None for d in dates} | set(existing), key=lambda v: v or "")
    store.replace_partitions(conform_columns(df, STORED_SCHEMA), path, DATE, [None if v == store.NULL_PARTITION else v for v in replaced], ROW_ORDER)


def _batch_dates(batch: DataFrame) -> dict[dt.date, int]:
    """Rows per date of a batch whose ids carry their date. One row per distinct date reaches
    the driver, bounded by the calendar span of the load. Refuses a batch with an id of another
    date: its stored row would lie in a partition that the load doesn't read, and stay there."""
    dated = F.endswith("transaction_id", F.concat(F.lit("_"), F.date_format(DATE, "yyyyMMdd")))
    counts = batch.groupBy(DATE).agg(F.count(F.lit(1)).alias("n"), F.count_if(~dated).alias("foreign")).collect()
    foreign = sum(r["foreign"] for r in counts)
    if foreign:
        raise ValueError(f"load refused: {foreign} transaction id(s) don't end in their own date (_yyyyMMdd)")
    return {r[0]: r["n"] for r in counts if r[0] is not None}


def _keyed_batch(batch: DataFrame) -> tuple[DataFrame, dict[dt.date, int]]:
    """The batch without id-less rows, one row per id (last in feed order), dealt out by date and staged by a
    reliable checkpoint so the raw input is parsed once; and its rows per date."""
    store.work_root(batch.sparkSession)
    last = conform_columns(last_by_day(batch), STORED_SCHEMA).checkpoint(eager=True)
    return last, _batch_dates(last)


def replace_sales_range(
    spark: SparkSession, target: str, batch: DataFrame, start: DateLike, end: DateLike
) -> LoadReport:
    """Replace the dates [start, end] of a sales table with a cleaned batch.

    Batch rows without an id are rejected and the last row per id (feed order) wins. Every
    stored date inside the range is replaced, even one the batch has no rows for (it becomes
    empty); dates outside it are not touched. A batch without any row changes nothing; one
    whose rows all lack an id empties the range."""
    return _replace_range(spark, target, batch, start, end, DATE, lambda rows, days: store.replace_partitions(rows, target, DATE, days, ROW_ORDER, dealt=True))


def _replace_range(
    spark: SparkSession, target: str, batch: DataFrame, start: DateLike, end: DateLike, column: str,
    replace_days: Callable[[DataFrame, list[str]], None],
) -> LoadReport:
    """`replace_sales_range` for any table partitioned by the date in `column`."""
    lo, hi = _as_date(start), _as_date(end)
    last, batch_dates = _keyed_batch(batch)
    if not batch_dates and batch.isEmpty():
        return LoadReport("empty batch", rows_loaded=0)
    stored_in_range = [
        v
        for v in store.current_partitions(spark, target, column)
        if v != store.NULL_PARTITION and lo <= dt.date.fromisoformat(v) <= hi
    ]
    replace_days(last, sorted(set(stored_in_range) | {d.isoformat() for d in batch_dates}))
    return LoadReport("loaded", rows_loaded=sum(batch_dates.values()))


def upsert_sales(spark: SparkSession, target: str, batch: DataFrame, max_records_per_file: int | None = None) -> LoadReport:
    """Upsert a cleaned batch into a sales table by transaction id, in one merge.

    Batch rows without an id are rejected; the last batch row per id wins and replaces all
    ten other columns of a stored row, NULLs included, unless the stored row comes from a later
    line of the feed. So batches may come late, twice or in any order. Other stored rows are
    unchanged. Only the batch's dates are read and rewritten. An empty batch changes nothing.
    `max_records_per_file` caps the rows written per file (the write's batch size)."""
    last, dates = _keyed_batch(batch)
    if not dates:
        return LoadReport("empty batch", rows_loaded=0)
    day_set = {d.isoformat() for d in dates}
    stored = store.read_partitioned(spark, target, STORED_SCHEMA, DATE, lambda v: v in day_set)
    held = stored.where(F.col(SEQ).isNotNull()).select("transaction_id", F.col(SEQ).alias("held_seq"))
    stale = 0
    if not held.isEmpty():
        # Mostly none: lines that were overtaken by a later one before this load.
        outdated = store.staged(last.join(held, "transaction_id").where(F.col("held_seq") > F.coalesce(SEQ, F.lit(-1))).select("transaction_id"), "outdated")
        stale = outdated.count()
        if stale:
            last = last.join(outdated, "transaction_id", "left_anti").repartitionByRange(DATE, *ROW_ORDER)
    kept = stored.join(last.select("transaction_id"), "transaction_id", "left_anti")
    rows = kept.repartitionByRange(DATE, *ROW_ORDER).unionByName(last)
    store.replace_partitions(rows, target, DATE, sorted(day_set), ROW_ORDER, max_records_per_file, dealt=True)
    return LoadReport("loaded", rows_loaded=sum(dates.values()) - stale, extra={"days": sorted(day_set)})


def count_ids(spark: SparkSession, path: str) -> DataFrame:
    """One row: the table's row count and its count of distinct non-NULL transaction ids."""
    return read_sales(spark, path).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("transaction_id").alias("distinct_ids")
    )


def distinct_ids(spark: SparkSession, path: str) -> int:
    """The number of transaction ids in a sales table, added up from the counts kept with its dates
    (an id is stored once and carries its date), so no row is read."""
    return sum(store.partition_rows(spark, path, DATE).values())


def backfill_files(spark: SparkSession, raw: DataFrame, target: str, start: DateLike, end: DateLike) -> LoadReport:
    """Raw export lines to the processed sales file for a date range: clean the range and
    replace it in the file (see `replace_sales_range`). The report has the rows read and cleaned,
    and in `extra` the file's number of distinct ids after the load."""
    cleaned, counts = _counted(raw, start, end)
    report = replace_sales_range(spark, target, cleaned, start, end)
    report.extra["distinct_ids"] = distinct_ids(spark, target)
    return counts(report)


def _counted(raw: DataFrame, start: DateLike, end: DateLike) -> tuple[DataFrame, Callable[[LoadReport], LoadReport]]:
    """The cleaned lines of a date range, and a function that enters how many lines were read and
    cleaned into the report of the load that used them."""
    read, cleaned = Observation("read"), Observation("cleaned")
    rows = F.count(F.lit(1)).alias("rows")
    lines = clean_sales(raw.observe(read, rows), start, end).observe(cleaned, rows)

    def enter(report: LoadReport) -> LoadReport:
        if report.status == "loaded":
            report.rows_extracted, report.rows_cleaned = read.get["rows"], cleaned.get["rows"]
        return report

    return lines, enter


def backfill_table(spark: SparkSession, raw: DataFrame, table: str, start: DateLike, end: DateLike) -> LoadReport:
    """Raw export lines to the operational table for a date range: clean, conform to the
    eleven columns (keeping the feed position for ordering) and upsert by transaction id."""
    cleaned, counts = _counted(raw, start, end)
    return counts(upsert_sales(spark, table, cleaned.select(*SALES_COLUMNS, SEQ)))


def sales_mark(spark: SparkSession, path: str) -> dt.date | None:
    """A sales table's mark, its latest date, read from the partition listing alone."""
    dates = [v for v in store.current_partitions(spark, path, DATE) if v != store.NULL_PARTITION]
    return dt.date.fromisoformat(max(dates)) if dates else None


def pending_lines(raw: DataFrame, mark: dt.date | None) -> DataFrame:
    """Cleaned feed lines dated after `mark` (all dated lines without one): what daily runs
    still have to load. Late lines at or before the mark are left to a backfill."""
    return clean_sales(raw, None if mark is None else mark + dt.timedelta(days=1), None)


def load_days(spark: SparkSession, target: str, pending: DataFrame, max_days: int | None = None) -> list[LoadReport]:
    """Daily runs over pending cleaned lines: each day, in date order, replaces exactly its
    own date partition with that day's lines (last line per id, lines without an id
    rejected). All days are staged by one Spark job and then published one day at a time,
    each publish being that day's atomic replace, so a stop between days leaves a file whose
    mark is the last day published. `max_days` stops after that many days."""
    last, counts = _keyed_batch(pending)
    days = sorted(counts)[:max_days] if max_days is not None else sorted(counts)
    if not days:
        return []
    rows = last
    if max_days is not None:
        rows = rows.where(F.col(DATE) <= F.lit(days[-1]))
    staging = store.stage_partitions(rows, target, DATE, ROW_ORDER, dealt=True)
    reports = []
    for day in days:
        store.publish_partitions(spark, target, staging, DATE, [day.isoformat()], {day.isoformat(): counts[day]})
        reports.append(LoadReport("loaded", day=day, rows_loaded=counts[day]))
    return reports


def incremental_files(spark: SparkSession, landing: Landing, target: str) -> LoadReport:
    """Daily run: find the file's mark (latest date), take the earliest feed date after it
    (days without lines are skipped) and replace that one day through a staged write. Only the
    landing files that hold the day are opened. Lines dated at or before the mark are never loaded;
    with no later day the run reports caught up and changes nothing."""
    landing.refresh()
    mark = sales_mark(spark, target)
    found = landing.next_day(mark)
    if found is None:
        return LoadReport("caught up", extra={"mark": mark})
    day, lines = found
    cleaned, counts = _counted(lines, day, day)
    report = load_days(spark, target, cleaned)[0]
    report.extra["mark"] = mark
    return counts(report)


def catch_up_files(spark: SparkSession, raw: DataFrame, target: str, max_runs: int | None = None) -> list[LoadReport]:
    """Repeat the daily file run until it is caught up: every feed day after the file's mark
    is loaded as its own daily replace, in date order. The mark is read from the file, so a
    stopped catch-up (see `max_runs`) resumes where it left off."""
    mark = sales_mark(spark, target)
    reports = load_days(spark, target, pending_lines(raw, mark), max_runs)
    if max_runs is None or len(reports) < max_runs:
        reports.append(LoadReport("caught up", extra={"mark": sales_mark(spark, target)}))
    return reports


def incremental_table(spark: SparkSession, landing: Landing, table: str, first_day: dt.date = DEFAULT_FIRST_DAY) -> LoadReport:
    """Daily run into the operational table: mark = the table's latest date, next day = the earliest
    feed date after the mark that has a line with an id (for an empty table: from `first_day` on),
    whose lines are upserted by id in one merge. Only the landing files that hold the day are
    opened. Late lines at or before the mark are not loaded; with no later day the table is
    unchanged."""
    landing.refresh()
    mark = sales_mark(spark, table)
    found = landing.next_day(mark, first_day)
    if found is None:
        return LoadReport("caught up", extra={"mark": mark})
    day, lines = found
    report = backfill_table(spark, lines, table, day, day)
    report.day = day
    return report


def load_with_quarantine(spark: SparkSession, raw: DataFrame, table: str, quarantine: str) -> LoadReport:
    """Upsert the loadable lines of a raw batch into the operational table and add the others,
    as they arrived and with the first reason each fails (no date, no id, no time, no price), to
    the quarantine table. A line (feed position) is quarantined once, however often it is
    delivered or the job is run."""
    # Every line is parsed once; its clean form is kept beside it.
    both = store.staged(raw.select(F.struct(*raw.columns).alias("line"), F.struct(*cleaned_columns()).alias("sale")), "parsed-lines")
    parsed = (F.col(f"sale.{c}") for c in ("transaction_date", "transaction_id", "transaction_time"))
    reason = quarantine_reason(*parsed, F.col("line.unit_price"))
    tagged = both.select("line.*", reason.alias("reason"))
    rejected = tagged.where(F.col("reason").isNotNull()).dropDuplicates([SEQ])
    held = store.read_appended(spark, quarantine, tagged.schema).select(SEQ)
    added = store.staged(rejected.join(held, SEQ, "left_anti").select(*tagged.columns), "new-rejects")
    quarantined = added.count()
    if quarantined:
        store.append_rows(added, quarantine)
    passing = both.where(reason.isNull()).select("sale.*")
    report = upsert_sales(spark, table, passing.select(*SALES_COLUMNS, SEQ))
    report.rows_extracted, report.extra["quarantined"] = tagged.count(), quarantined
    return report


def read_quarantine(spark: SparkSession, quarantine: str, raw: DataFrame) -> DataFrame:
    """Quarantined lines with their reasons; `raw` gives the columns of the lines."""
    return store.read_appended(spark, quarantine, with_quarantine_reason(raw).schema)


def backfill_processed_csv(spark: SparkSession, raw: DataFrame, target: str, start: DateLike, end: DateLike) -> LoadReport:
    """`backfill_files` for a processed file kept as comma CSV: only the part files of the dates in
    the range are written anew, beside the old ones, which stay in force until all are complete. An
    empty batch leaves the file as it is."""
    cleaned, counts = _counted(raw, start, end)
    report = _replace_range(spark, target, cleaned, start, end, CSV_DAY, lambda rows, days: replace_csv_days(rows, target, days))
    report.extra["distinct_ids"] = sum(store.partition_rows(spark, target, CSV_DAY).values())
    return counts(report)


# A raw copy keeps the lines of each date in a folder of their own.
RAW_COPY = store.Format("csv", {**TEXT_OPTIONS, "sep": ","})
RAW_COPY_DATE = "parsed_date"
RAW_COPY_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in SALES_COLUMNS])


def append_raw_lines(lines: DataFrame, copy_path: str) -> None:
    """Add raw lines, unchanged, to a raw copy: all of them or none. Lines without a readable date
    are left out. They are dealt out by date first, a busy one to several tasks: the write sorts what
    each task holds."""
    dated = lines.select(*SALES_COLUMNS, parse_date(DATE).alias(RAW_COPY_DATE)).where(F.col(RAW_COPY_DATE).isNotNull())
    store.append_rows(dated.hint("rebalance", F.col(RAW_COPY_DATE)), copy_path, RAW_COPY, [RAW_COPY_DATE])


def read_raw_copy(spark: SparkSession, copy_path: str) -> DataFrame:
    """All lines of a raw copy, every value as text."""
    return store.read_appended(spark, copy_path, RAW_COPY_SCHEMA, fmt=store.Format("csv", {**READ_OPTIONS, "sep": ","}))


def incremental_raw_append(spark: SparkSession, export_path: str, copy_path: str, mark: dt.date | None) -> LoadReport:
    """Daily run that copies raw lines without cleaning them: the export (separator sniffed
    from its first line, header names stripped, refused without a `transaction_date`
    column) is filtered to the earliest parsed date after `mark`, and those lines are
    appended unchanged (repeats stay repeated) to a raw copy. No later day, or one that the copy
    already has: nothing is appended."""
    lines = read_sniffed_export(spark, export_path)
    day = next_available_date(lines.select(parse_date(DATE).alias(DATE)), mark)
    if day is None:
        return LoadReport("caught up", extra={"mark": mark})
    if day.isoformat() in store.appended_partitions(spark, copy_path, RAW_COPY_DATE):
        return LoadReport("nothing new", day=day, extra={"mark": mark})
    append_raw_lines(lines.where(parse_date(DATE) == F.lit(day)), copy_path)
    return LoadReport("loaded", day=day, extra={"mark": mark})


def catch_up_raw_copy(spark: SparkSession, landing: Landing, copy_path: str) -> LoadReport:
    """Bring a raw copy up to date from its own latest date: all lines of later dates are appended
    at once, as daily runs until caught up would. Lines of earlier dates are not, even if the copy
    lacks them. Only landing files that hold later dates are opened."""
    landing.refresh()
    held = store.appended_partitions(spark, copy_path, RAW_COPY_DATE)
    mark = dt.date.fromisoformat(max(held)) if held else None
    lines = landing.lines(None if mark is None else mark + dt.timedelta(days=1))
    later = lines if mark is None else lines.where(parse_date(DATE) > F.lit(mark))
    if later.isEmpty():
        return LoadReport("caught up", extra={"mark": mark})
    append_raw_lines(later, copy_path)
    return LoadReport("loaded", extra={"mark": mark})


def seed_table(
    spark: SparkSession,
    table: str,
    stores: DataFrame,
    products: DataFrame,
    start: DateLike,
    end: DateLike,
    rows_per_day: int = 500,
    seed: int = 42,
    batch_rows: int = 5000,
) -> LoadReport:
    """Generate reproducible sales for a date range (see `sources.generate`), clean them as
    raw lines are cleaned and upsert them into the operational table, written in files of
    at most `batch_rows` rows."""
    from tillstar.sources.generate import generate_sales

    raw = generate_sales(spark, start, end, stores, products, rows_per_day, seed)
    cleaned = clean_sales(raw, start, end).select(*SALES_COLUMNS, SEQ)
    return upsert_sales(spark, table, cleaned, max_records_per_file=batch_rows)


# Persistent star -------------------------------------------------------------------------

DIMENSIONS = ["dim_date", "dim_time", "dim_store", "dim_product"]
# Dimensions up to this many bytes on disk are broadcast to the fact joins (Parquet, so the
# rows in memory are a small multiple of it).
DIM_BROADCAST_BYTES = 32 * 1024 * 1024
FACT_PARTITION = "date_id"


def read_dimensions(spark: SparkSession, warehouse: str) -> dict[str, DataFrame]:
    """The persistent star's current dimensions (empty where one does not exist yet)."""
    return {d: store.read_current(spark, f"{warehouse}/{d}", STAR_SCHEMAS[d]) for d in DIMENSIONS}


def read_facts(spark: SparkSession, warehouse: str, date_ids: list[int] | None = None) -> DataFrame:
    """The persistent star's facts; with `date_ids`, only those date partitions are read."""
    path = f"{warehouse}/fact_sales"
    present = store.appended_partitions(spark, path, FACT_PARTITION)
    wanted = sorted(present) if date_ids is None else [str(i) for i in sorted(set(date_ids))]
    folders = [f for i in wanted for f in present.get(i, [])]
    return store.read_appended(spark, path, STAR_SCHEMAS["fact_sales"], folders)


def dimension_fits_broadcast(spark: SparkSession, warehouse: str) -> dict[str, bool]:
    """Per dimension, whether its bytes on disk are within `DIM_BROADCAST_BYTES`."""
    sizes = {d: store.current_bytes(spark, f"{warehouse}/{d}") for d in DIMENSIONS}
    return {d: (n or 0) <= DIM_BROADCAST_BYTES for d, n in sizes.items()}


def append_facts(facts: DataFrame, warehouse: str, replaced_days: list | None = None) -> None:
    """Add a load's facts, all of them or none; with `replaced_days`, date keys (or NULL), they take
    the place of these days' facts. Range partitions keep the files of a day few and spread a busy
    day over several tasks."""
    rows = facts.repartitionByRange(FACT_PARTITION, "transaction_id")
    replaced = replaced_days and [f"{FACT_PARTITION}={store.NULL_PARTITION if i is None else i}" for i in replaced_days]
    store.append_rows(rows, f"{warehouse}/fact_sales", partition_by=[FACT_PARTITION], replaced=replaced)


def write_star(spark: SparkSession, warehouse: str, tables: dict[str, DataFrame]) -> None:
    """Create a persistent star from given tables (dimensions first, then the facts)."""
    for d in DIMENSIONS:
        store.write_version(tables[d].select(*DIMENSION_COLUMNS[d]), f"{warehouse}/{d}")
    append_facts(tables["fact_sales"], warehouse)


def star_mark(spark: SparkSession, warehouse: str) -> dt.date | None:
    """The latest date that has a fact, from the fact table's partitions and the date dimension."""
    ids = [int(v) for v in store.appended_partitions(spark, f"{warehouse}/fact_sales", FACT_PARTITION) if v.lstrip("-").isdigit()]
    return max_date(read_dimensions(spark, warehouse)["dim_date"].where(F.col("date_id").isin(ids)))


@dataclass
class StarReport:
    """What a star load did: the facts it added (staged, so they stay readable), the rows it
    rejected, and each dimension's new members with the date of their first row, `first_date`."""

    facts_added: DataFrame
    rejects: DataFrame
    new_members: dict[str, DataFrame]


def add_members(spark: SparkSession, rows: DataFrame, warehouse: str) -> dict[str, DataFrame]:
    """Give each dimension the members that `rows` bring (natural keys, NULL equal to NULL), with
    keys max+1, +2, ... in order of their first row by (date, time, transaction id). Stored
    members never change. Returns the new members of the dimensions that gained some."""
    dims, small = read_dimensions(spark, warehouse), dimension_fits_broadcast(spark, warehouse)
    added = {}
    for d in DIMENSIONS:
        unseen = store.staged(unseen_members(rows, dims[d], d, broadcast=small[d]), f"unseen-{d}")
        if unseen.isEmpty():
            continue
        added[d] = number_members(unseen, dims[d], d, first_date="first_date")
        store.write_version(dims[d].select(*DIMENSION_COLUMNS[d]).unionByName(added[d].drop("first_date")), f"{warehouse}/{d}")
    return added


def load_star(spark: SparkSession, sales: DataFrame, warehouse: str) -> StarReport:
    """Load operational rows into the persistent star in one pass.

    Rows without a date or time are dropped. The dimensions gain the batch's new members (see
    `add_members`) and are read back; then facts resolve their keys (the smallest key where a
    member repeats), rows that do not resolve are returned as rejects, and facts whose id is
    already stored are skipped. Ids carry their date, so only the batch's date partitions of the
    facts are read for that. New facts are appended last, all at once.

    Loading several days in one pass gives the star that loading them one by one does: members
    are numbered in date order, and a row refers only to members seen on or before its day."""
    rows = store.staged(star_batch_rows(sales).select(*SALES_COLUMNS), "star-batch")
    added = add_members(spark, rows, warehouse)
    dims, small = read_dimensions(spark, warehouse), dimension_fits_broadcast(spark, warehouse)
    # The batch's date keys: one row per day of the batch reaches the driver.
    day_ids = [r[0] for r in dims["dim_date"].join(rows.select(DATE).distinct(), DATE, "left_semi").select("date_id").collect()]
    stored_ids = read_facts(spark, warehouse, day_ids).select("transaction_id")
    load = facts_for_batch(rows, dims, stored_ids, broadcast=small)
    facts = store.staged(load.facts_added, "new-facts")
    if not facts.isEmpty():
        append_facts(facts, warehouse)
    return StarReport(facts, load.rejects, added)


def backfill_star_bulk(spark: SparkSession, ops: DataFrame, warehouse: str, start: DateLike, end: DateLike) -> StarReport:
    """Load the operational rows of a date range into the persistent star in one pass."""
    lo, hi = _as_date(start), _as_date(end)
    return load_star(spark, ops.where(F.col(DATE).between(F.lit(lo), F.lit(hi))), warehouse)


def _facts_per_day(spark: SparkSession, facts: DataFrame, warehouse: str) -> dict[dt.date, int]:
    # One row per day of a load reaches the driver.
    counts = facts.groupBy("date_id").agg(F.count(F.lit(1)).alias("n"))
    dated = counts.join(read_dimensions(spark, warehouse)["dim_date"], "date_id")
    return {r[DATE]: int(r["n"]) for r in dated.select(DATE, "n").collect()}


def _load_by_halves(spark: SparkSession, ops: DataFrame, warehouse: str, days: list[dt.date]) -> tuple[list[DataFrame], set[dt.date]]:
    """Load `days` in one pass, or, if that fails, each half of them in the same way, down to the
    days that fail alone. Returns the facts added and the days that failed."""
    try:
        return [backfill_star_bulk(spark, ops, warehouse, days[0], days[-1]).facts_added], set()
    except Exception as exc:  # one bad day must not keep the others out
        log.warning("star load of %s to %s failed: %s", days[0], days[-1], exc)
        if len(days) == 1:
            return [], set(days)
    middle = len(days) // 2
    (first, failed), (second, failed_too) = (_load_by_halves(spark, ops, warehouse, half) for half in (days[:middle], days[middle:]))
    return first + second, failed | failed_too


def backfill_star_daily(spark: SparkSession, ops: DataFrame, warehouse: str, start: DateLike, end: DateLike) -> DataFrame:
    """Load the star over a range and report on each calendar day: rows read, rows rejected for
    a missing time, facts added and the status ('empty', 'loaded', 'nothing new' or 'failed').

    The days are loaded in one pass (see `load_star`), which adds all their facts or none. Should
    it fail, the range is halved until the bad days are found: they are reported, and all others
    loaded, in a number of passes that grows with the logarithm of the range."""
    lo, hi = _as_date(start), _as_date(end)
    # One row per day of the range reaches the driver.
    stats = {
        r[DATE]: (int(r["n"]), int(r["bad"]))
        for r in ops.where(F.col(DATE).between(F.lit(lo), F.lit(hi))).groupBy(DATE).agg(
            F.count(F.lit(1)).alias("n"), F.count_if(F.col("transaction_time").isNull()).alias("bad")
        ).collect()
    }
    loads, failed = _load_by_halves(spark, ops, warehouse, sorted(stats)) if stats else ([], set())
    added = {day: n for facts in loads for day, n in _facts_per_day(spark, facts, warehouse).items()}
    report = []
    for day in (lo + dt.timedelta(days=i) for i in range((hi - lo).days + 1)):
        read, rejected = stats.get(day, (0, 0))
        n = added.get(day, 0)
        status = "empty" if not read else "failed" if day in failed else "loaded" if n else "nothing new"
        report.append((day, read, rejected, n, status))
    schema = "load_date date, rows_read bigint, rows_rejected bigint, facts_added bigint, status string"
    return spark.createDataFrame(report, schema)


def outstanding_rows(spark: SparkSession, ops: DataFrame, warehouse: str, first_day: dt.date | None = None) -> DataFrame:
    """Operational rows dated after the star's latest date with facts (for a star without facts:
    from `first_day` on, or all)."""
    mark = star_mark(spark, warehouse)
    if mark is None:
        return ops if first_day is None else ops.where(F.col(DATE) >= F.lit(first_day))
    return ops.where(F.col(DATE) > F.lit(mark))


def incremental_star(spark: SparkSession, ops: DataFrame, warehouse: str, first_day: dt.date = DEFAULT_FIRST_DAY) -> StarReport | None:
    """Daily run: the earliest operational date after the latest one that has a fact (no facts:
    from `first_day` on), so a closed day never stalls the run, is loaded as a one-day bulk load.
    None when caught up."""
    day = min_date(outstanding_rows(spark, ops, warehouse, first_day).select(DATE))
    return None if day is None else load_star(spark, filter_day(ops, day), warehouse)


def catch_up_star(spark: SparkSession, ops: DataFrame, warehouse: str, max_runs: int | None = None) -> DataFrame:
    """Bring the star up to date with the operational table, as daily runs repeated until caught
    up would (closed days are skipped, not stalled on). Returns every fact added. `max_runs`
    stops after that many days; the mark is read from the warehouse, so the next call goes on
    from there."""
    after = outstanding_rows(spark, ops, warehouse, DEFAULT_FIRST_DAY)
    if max_runs is not None:
        days = after.select(DATE).distinct().orderBy(DATE).limit(max_runs)
        after = after.where(F.col(DATE) <= F.lit(max_date(days)))
    return load_star(spark, after, warehouse).facts_added


# How a new member reads in a report: its natural key as text.
MEMBER_SEPARATOR = "|"


def star_load_report(spark: SparkSession, ops: DataFrame, warehouse: str) -> DataFrame:
    """Load the outstanding days into the star and report, per day, the members each dimension
    gained (with their keys) and the rows rejected for a missing time."""
    after = outstanding_rows(spark, ops, warehouse)
    members = load_star(spark, after, warehouse).new_members
    out = after.where(F.col("transaction_time").isNull()).select(
        F.col(DATE).alias("load_date"), F.lit("rejected").alias("kind"), F.lit(None).cast("bigint").alias("member_id"),
        F.col("transaction_id").alias("detail"), F.lit("no_time").alias("reason"),
    )
    for d, added in members.items():
        key_text = [F.coalesce(F.col(c).cast("string"), F.lit("NULL")) for c in NATURAL_KEYS[d]]
        out = out.unionByName(added.select(
            F.col("first_date").alias("load_date"), F.lit(d).alias("kind"), F.col(SURROGATE_KEYS[d]).alias("member_id"),
            F.concat_ws(MEMBER_SEPARATOR, *key_text).alias("detail"), F.lit(None).cast("string").alias("reason"),
        ))
    return out


def day_digests(facts: DataFrame, name: str) -> DataFrame:
    """For each date key the number of facts and the sum of their hashes, in a struct called `name`.
    Both are the same in whatever order or files the facts lie."""
    hashed = F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in FACT_COLUMNS])
    return facts.groupBy(FACT_PARTITION).agg(F.struct(F.count(F.lit(1)).alias("n"), F.sum(hashed.cast("decimal(20,0)")).alias("sum")).alias(name))


def repair_star(spark: SparkSession, ops: DataFrame, warehouse: str) -> DataFrame:
    """Bring the star's loaded days (up to its latest date with facts) back in line with the
    corrected operational table, and return its facts.

    The facts that the operational rows with a time give are compared with the stored ones, a
    digest for each day. Only days that differ are written anew, so stale, missing and orphaned
    facts go. Of dimension rows that share a natural key the smallest key stays. Members come
    first, then the facts of all these days at once, and repeated members go last: whenever the job
    stops, every stored fact resolves, and running it again completes the repair."""
    rows = star_batch_rows(ops.where(F.col(DATE) <= F.lit(star_mark(spark, warehouse)).cast("date"))).select(*SALES_COLUMNS)
    add_members(spark, rows, warehouse)
    dims = read_dimensions(spark, warehouse)
    none_stored = spark.createDataFrame([], STAR_SCHEMAS["fact_sales"])
    facts = facts_for_batch(rows, dims, none_stored, broadcast=dimension_fits_broadcast(spark, warehouse)).facts_added
    digests = day_digests(facts, "d").withColumn("side", F.lit("wanted")).union(day_digests(read_facts(spark, warehouse), "d").withColumn("side", F.lit("held")))
    both = digests.groupBy(FACT_PARTITION).pivot("side", ["wanted", "held"]).agg(F.first("d"))
    days = [r[0] for r in both.where(~F.col("wanted").eqNullSafe(F.col("held"))).select(FACT_PARTITION).collect()]  # days at most
    if days:
        append_facts(facts.where(F.col(FACT_PARTITION).isin([d for d in days if d is not None])), warehouse, days)
    for d in DIMENSIONS:
        single = dims[d].join(member_keys(dims[d], d).select(SURROGATE_KEYS[d]), SURROGATE_KEYS[d], "left_semi")
        if single.count() < dims[d].count():
            store.write_version(single.select(*DIMENSION_COLUMNS[d]), f"{warehouse}/{d}")
    return read_facts(spark, warehouse)


def settle_late_sales(spark: SparkSession, raw: DataFrame, table: str, warehouse: str) -> DataFrame:
    """Bring late and corrected feed lines of days already loaded into the operational table and
    then into the star, and return what changed: for each date, the facts `added`, `removed` and
    `corrected` (another quantity or amount), and its revenue before and after. Running it again
    returns nothing."""
    backfill_table(spark, raw, table, None, sales_mark(spark, table))
    before = _dated_facts(spark, warehouse)
    repair_star(spark, read_sales(spark, table), warehouse)
    tagged = before.withColumn("side", F.lit(0)).unionByName(_dated_facts(spark, warehouse).withColumn("side", F.lit(1)))
    value = F.struct("transaction_qty", "total_amount")
    old, new = (F.max(F.when(F.col("side") == side, value)) for side in (0, 1))
    amount = F.coalesce("total_amount", F.lit(0.0))
    sides = [F.sum(F.when(F.col("side") == side, amount).otherwise(0.0)) for side in (0, 1)]
    sales = tagged.groupBy("sale_date", "transaction_id").agg(old.alias("old"), new.alias("new"), sides[0].alias("before"), sides[1].alias("after"))
    added, removed = F.col("old").isNull(), F.col("new").isNull()
    days = sales.groupBy("sale_date").agg(
        F.count_if(added).alias("added"), F.count_if(removed).alias("removed"),
        F.count_if(~added & ~removed & ~F.col("old").eqNullSafe(F.col("new"))).alias("corrected"),
        F.sum("before").alias("revenue_before"), F.sum("after").alias("revenue_after"),
    )
    return days.where("added + removed + corrected > 0")


def _dated_facts(spark: SparkSession, warehouse: str) -> DataFrame:
    dates = read_dimensions(spark, warehouse)["dim_date"].select("date_id", F.col(DATE).alias("sale_date"))
    return read_facts(spark, warehouse).join(dates, "date_id", "left").select("transaction_id", "sale_date", "transaction_qty", "total_amount")


def nightly_refresh(spark: SparkSession, raw: DataFrame, table: str, warehouse: str) -> DataFrame:
    """One nightly run from raw feed to dashboard: load the feed days after the operational
    table's latest date, extend the star with the days after its own, and return the daily store
    KPIs of the whole star. Both marks come from what is stored, so a run that stopped is
    completed by the next and a second run changes nothing."""
    upsert_sales(spark, table, pending_lines(raw, sales_mark(spark, table)))
    load_star(spark, outstanding_rows(spark, read_sales(spark, table), warehouse), warehouse)
    dims = read_dimensions(spark, warehouse)
    return daily_store_kpis(read_facts(spark, warehouse), dims["dim_date"], dims["dim_store"], dimension_fits_broadcast(spark, warehouse))


# Snapshot star -----------------------------------------------------------------------------


def truncate_load(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    warehouse: str,
    names: dict[str, str] | None = None,
    required: dict[str, T.StructType] | None = None,
) -> DataFrame:
    """Replace the five star tables, dimensions first and facts last, creating missing targets
    first; returns rows loaded per table. `tables` is keyed by star role (`dim_date`, ...,
    `fact_sales`); `names` gives each role's target table name (default: the role).

    All five are staged, and one marker puts them in force together, so no reader sees tables of
    two loads. While they are written, the NULLs in the columns that `required` (schemas by role)
    declares as such are counted; if there are any, the load is refused and the old tables stay."""
    names, required = names or {}, required or {}
    store.ensure_together(spark, warehouse, {names.get(r, r): tables[r].schema for r in STAR_TABLES})
    seen, staged = {}, {}
    for role in STAR_TABLES:
        table = tables[role] if role == "fact_sales" else tables[role].orderBy(tables[role].columns[0])  # dimensions are stored in key order
        seen[role] = Observation(role)
        nulls = [F.count_if(F.col(c).isNull()).alias(c) for c in required_columns(required.get(role, T.StructType()))]
        staged[names.get(role, role)] = table.observe(seen[role], F.count(F.lit(1)).alias("rows_loaded"), *nulls)

    def approve() -> None:
        bad = [f"{role}.{c}={n}" for role in STAR_TABLES for c, n in seen[role].get.items() if c != "rows_loaded" and n]
        if bad:
            raise SchemaError(f"load refused, NULLs in required columns: {', '.join(bad)}")

    store.write_together(spark, warehouse, staged, approve)
    return spark.createDataFrame([(names.get(r, r), seen[r].get["rows_loaded"]) for r in STAR_TABLES], "table_name string, rows_loaded bigint")


SNAPSHOT_SCHEMAS = dict(STAR_SCHEMAS, fact_sales=SNAPSHOT_FACT_SCHEMA)


def refresh_snapshot(spark: SparkSession, processed: DataFrame, warehouse: str) -> DataFrame:
    """Rebuild the whole snapshot star from one processed sales file and replace it.

    Every table is cast to its declared schema. Dates and times are parsed strictly. A missing or
    unreadable date, time or id, or a NULL in any other REQUIRED column, refuses the whole file,
    and the old star stays in force. Returns rows loaded per table."""
    shared = processed.persist()
    try:
        star = star_snapshot(shared, strict=True).tables()
        typed = {n: cast_to_schema(df, SNAPSHOT_SCHEMAS[n]) for n, df in star.items()}
        return truncate_load(spark, typed, warehouse, required=SNAPSHOT_SCHEMAS)
    finally:
        shared.unpersist()


def read_snapshot(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    """A current table of a snapshot star."""
    return store.read_together(spark, warehouse, name, SNAPSHOT_SCHEMAS[name])
