"""Exports, JDBC, generated data and file streams."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tillstar.columns import SALES_COLUMNS
from tillstar.operators.cleaning import clean_sales
from tillstar.plans import jobs
from tillstar.sources import export
from tillstar.sources.export import read_sniffed_export
from tillstar.sources.tables import write_text
from tillstar.sources.folder import operational, warehouse
from tillstar.sources.generate import generate_sales


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


# Made-up export lines for the test, with a quoted value holding the separator and a
# doubled quote, a padded id and an empty field.
SEMI = (
    ' transaction_id ;transaction_date ; transaction_time;transaction_qty;store_id;store_location;product_id;'
    "unit_price;product_category;product_type;product_detail\n"
    ' 7 ;2025-02-03;9:01:02;2;5;"Hell\'s ""Kitchen""; annex";32;3.0;Tea;;Sencha Rg\n'
)
COMMA = (
    "transaction_id,transaction_date,transaction_time,transaction_qty,store_id,store_location,product_id,"
    "unit_price,product_category,product_type,product_detail\n"
    ' 7 ,2025-02-03,9:01:02,2,5,"Hell\'s ""Kitchen""; annex",32,3.0,Tea,,Sencha Rg\n'
)


def test_sniffed_exports_read_alike(spark, scratch):
    _write(f"{scratch}/a/export.csv", SEMI)
    _write(f"{scratch}/b/export.csv", COMMA)
    a = read_sniffed_export(spark, f"{scratch}/a")
    b = read_sniffed_export(spark, f"{scratch}/b")
    assert a.columns == SALES_COLUMNS
    ra, rb = a.collect(), b.collect()
    assert ra == rb
    assert ra[0].transaction_id == " 7 " and ra[0].store_location == "Hell's \"Kitchen\"; annex" and ra[0].product_type is None


DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def test_generated_sales_are_reproducible_and_in_range(spark, tables):
    wh = warehouse(spark, tables)
    a = generate_sales(spark, "2025-05-01", "2025-05-07", wh["dim_store"], wh["dim_product"], 50, seed=7)
    b = generate_sales(spark, "2025-05-01", "2025-05-07", wh["dim_store"].repartition(5), wh["dim_product"].repartition(3), 50, seed=7)
    rows_a = sorted(map(tuple, a.collect()))
    assert rows_a == sorted(map(tuple, b.collect()))
    clean = clean_sales(a, "2025-05-01", "2025-05-07")
    stats = clean.agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("transaction_id").alias("ids"),
        F.min("transaction_qty").alias("qmin"), F.max("transaction_qty").alias("qmax"),
        F.min(F.col("product_id").cast("int")).alias("pmin"), F.max(F.col("product_id").cast("int")).alias("pmax"),
        F.count_if(F.col("transaction_time").isNull()).alias("bad_time"),
    ).first()
    assert stats.n == stats.ids == len(rows_a) and 7 * 25 <= stats.n <= 7 * 100
    assert 1 <= stats.qmin and stats.qmax <= 3 and 1 <= stats.pmin and stats.pmax <= 100 and stats.bad_time == 0
    per_day = a.groupBy("transaction_date").count().collect()
    assert all(25 <= r["count"] <= 100 for r in per_day)
    ids = sorted(int(r.transaction_id) for r in a.select("transaction_id").collect())
    assert ids == list(range(1, len(ids) + 1))
    bands = a.select("product_detail", "unit_price").collect()
    for r in bands:
        detail = r.product_detail or ""
        lo, hi = (2.0, 3.0) if "Sm" in detail else (2.5, 4.0) if "Rg" in detail else (3.0, 5.0) if "Lg" in detail else (2.0, 5.0)
        assert lo <= r.unit_price <= hi


def _land(spark, df, folder):
    df.coalesce(1).write.option("header", "true").option("sep", ";").csv(folder)


def test_processed_csv_round_trip(spark, tables, scratch):
    from tillstar.sources.export import read_processed_csv, write_processed_csv

    ops = operational(spark, tables)
    write_processed_csv(ops, f"{scratch}/processed")
    back = read_processed_csv(spark, f"{scratch}/processed").drop("line_no")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, ops.collect()), key=repr)


def test_processed_csv_keeps_odd_text_and_order(spark, tables, scratch):
    from tillstar.sources.export import read_processed_csv, write_processed_csv

    # Made-up texts that a careless CSV would change.
    texts = ['a,b', 'say "hi"', '"', 'back\\slash\\', '\\"', 'two\nlines', 'dos\r\nlines', 'old\rmac', '  padded  ', 'Café ☕', '#note', 'NULL', None]
    one = operational(spark, tables).where("transaction_time is not null").limit(1)
    given = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    rows = one.crossJoin(given).withColumn("transaction_id", F.col("i").cast("string")).withColumn("product_detail", F.col("t"))
    rows = rows.withColumn("transaction_time", F.format_string("08:00:%02d", F.lit(59) - F.col("i"))).select(*SALES_COLUMNS)
    for _ in range(2):  # the second write replaces the first
        write_processed_csv(rows, f"{scratch}/processed")
    back = read_processed_csv(spark, f"{scratch}/processed").orderBy("line_no").collect()
    assert [r.line_no for r in back] == list(range(1, len(texts) + 1))
    assert [r.product_detail for r in back] == texts[::-1]


def test_processed_csv_lines_are_numbered_across_part_files(spark, tables, scratch, monkeypatch):
    monkeypatch.setattr(export, "PART_FILE_ROWS", 7)  # several part files for each day
    ops = operational(spark, tables).where("transaction_date < '2025-01-05'")
    undated = ops.limit(9).withColumns({"transaction_date": F.lit(None).cast("date"), "transaction_id": F.concat("transaction_id", F.lit("x"))})
    export.write_processed_csv(ops.unionByName(undated), f"{scratch}/processed")
    back = export.read_processed_csv(spark, f"{scratch}/processed").orderBy("line_no").collect()
    assert [r.line_no for r in back] == list(range(1, ops.count() + 10))
    order = [(r.transaction_date is None, r.transaction_date, r.transaction_time is None, r.transaction_time or "") for r in back]
    assert order[:-9] == sorted(order[:-9]) and all(o[0] for o in order[-9:])
    assert "Window" not in export.read_processed_csv(spark, f"{scratch}/processed")._jdf.queryExecution().toString()


def test_a_range_update_of_the_processed_csv_leaves_other_days_files(spark, tables, scratch):
    from tillstar.sources.folder import feed

    target = f"{scratch}/processed"
    ops = operational(spark, tables)
    export.write_processed_csv(ops, target)

    def files():
        return {os.path.join(d, n): os.stat(os.path.join(d, n)).st_mtime_ns for d, _, names in os.walk(target) for n in names if n.startswith("part-")}

    before = files()
    report = jobs.backfill_processed_csv(spark, feed(spark, tables), target, "2025-03-10", "2025-03-11")
    added = {os.path.relpath(f, target).split("/")[0] for f in files().keys() - before.keys()}
    assert added == {"sale_day=2025-03-10", "sale_day=2025-03-11"}
    assert before.items() <= files().items()
    back = export.read_processed_csv(spark, target)
    assert back.count() == report.extra["distinct_ids"] == back.select("transaction_id").distinct().count()
    same = jobs.backfill_processed_csv(spark, feed(spark, tables).limit(0), target, "2025-03-10", "2025-03-11")
    assert same.status == "empty batch" and export.read_processed_csv(spark, target).count() == report.extra["distinct_ids"]


def _land_single(spark, rows, folder):
    """A processed file that lands as one `transformed.csv`."""
    lines = [",".join(SALES_COLUMNS), *(",".join(f'"{v}"' for v in r) for r in rows.select(*SALES_COLUMNS).collect())]
    write_text(spark, f"{folder}/transformed.csv", "\n".join(lines))
