"""Point-of-sale exports and processed files as delimited text.

Raw exports are `;` files with a header. They are read with a declared all-text schema, so no
value is lost to type inference (an integer schema would turn `5.0` into NULL); cleaning then
parses each column leniently. Quoted values may contain doubled quotes, as spreadsheet tools
write them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstar.columns import CLEAN_SCHEMA, RAW_TEXT_SCHEMA, SALES_COLUMNS
from tillstar.operators.keys import checked_broadcast
from tillstar.schemas import require_columns, strip_column_names
from tillstar.sources.tables import (
    NULL_PARTITION, Format, current_partitions, list_children, partition_rows, replace_partitions,
)

# Options shared by every export, for reading and writing: header line, doubled-quote
# escaping, values kept verbatim (Spark's CSV writer trims spaces unless told not to),
# unquoted empty fields read as NULL.
TEXT_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# For reading: an unquoted empty field is NULL, a quoted one is empty text. (Spark would take both
# for NULL unless the text that stands for NULL is one that doesn't occur.)
READ_OPTIONS = {**TEXT_OPTIONS, "nullValue": "\u0000", "emptyValue": ""}


def read_raw_export(spark: SparkSession, path: str | list[str], sep: str = ";") -> DataFrame:
    """Raw export lines with the declared text schema: the eleven sales columns and the
    feed position `src_seq`, all as text. A folder is read with the folders in it."""
    reader = spark.read.options(**READ_OPTIONS).option("sep", sep).option("recursiveFileLookup", "true")
    return reader.schema(RAW_TEXT_SCHEMA).csv(path)


def sniff_separator(spark: SparkSession, path: str) -> str:
    """`;` if the first line of the export has one, otherwise `,`."""
    first = spark.read.text(path).first()
    return ";" if first is not None and ";" in first[0] else ","


def read_sniffed_export(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """An export whose separator and header spacing vary.

    The separator comes from the first line; header names are stripped of surrounding
    spaces; every value stays text; input without a `transaction_date` column is refused
    before any job reads the rows. Returns `columns` (default: the eleven sales columns),
    NULL where the export lacks one."""
    sep = sniff_separator(spark, path)
    df = strip_column_names(spark.read.options(**TEXT_OPTIONS).option("sep", sep).option("inferSchema", "false").csv(path))
    require_columns(df, ["transaction_date"])
    present = set(df.columns)
    return df.select(
        *[(F.col(c) if c in present else F.lit(None)).cast("string").alias(c) for c in (columns or SALES_COLUMNS)]
    )


def write_export(df: DataFrame, path: str, sep: str = ";", mode: str = "errorifexists") -> None:
    """Write rows as a delimited export with a header (one file per task)."""
    df.write.options(**TEXT_OPTIONS).option("sep", sep).mode(mode).csv(path)


# The processed sales file as comma CSV with a header, as spreadsheet tools read it. Quoted text
# may hold line breaks; empty text is written as an empty field, as NULL is.
PROCESSED_CSV = Format("csv", {**TEXT_OPTIONS, "sep": ",", "emptyValue": "", "lineSep": "\n", "multiLine": "true"})
# Records of one part file: a file with line breaks in its text is read by a single task.
PART_FILE_ROWS = 1_000_000
# The file is cut by date into part files, each in a folder named by its day.
CSV_DAY = "sale_day"


def _csv_records(spark: SparkSession, folders: list[str]) -> DataFrame:
    """The records in some days' folders, and `part`, the part file of each (day and name)."""
    part = F.regexp_replace("_metadata.file_path", rf"^.*/{CSV_DAY}=([^/]+)/version=\d+/", "$1/")
    return spark.read.options(**PROCESSED_CSV.options).schema(CLEAN_SCHEMA).csv(folders).select("*", part.alias("part"))


def _place_of_part(name: str) -> tuple[int, int]:
    """Spark numbers part files by task, then by file of the task: `part-00012-<id>.c003.csv`."""
    task, file = re.match(r"part-(\d+)-.*\.c(\d+)\.", name).groups()
    return int(task), int(file)


def _records_before_parts(spark: SparkSession, path: str, folders: dict[str, str]) -> list[tuple[str, int]]:
    """Each part file with the number of records that come before it in the whole file. The counts
    kept with the days give it; only days of several part files are read to count each of them."""
    names = {
        day: sorted((n for n in list_children(spark, folder) if not n.startswith(("_", "."))), key=_place_of_part)
        for day, folder in folders.items()
    }
    divided = [folders[day] for day in names if len(names[day]) > 1]
    counts = {r[0]: r[1] for r in _csv_records(spark, divided).groupBy("part").count().collect()} if divided else {}
    sizes = partition_rows(spark, path, CSV_DAY)
    out, before = [], 0
    for day in sorted(names, key=lambda d: (d == NULL_PARTITION, d)):
        for name in names[day]:
            out.append((f"{day}/{name}", before))
            before += counts[f"{day}/{name}"] if len(names[day]) > 1 else sizes[day]
    return out


def _with_place_in_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds `place`, each record's number within its part file. A task reads a part file whole and
    in order, before or after other ones."""
    part, seen = None, 0
    for batch in batches:
        names = batch.column("part").to_numpy(zero_copy_only=False)
        places = np.empty(len(names), dtype=np.int64)
        starts = [0, *(np.flatnonzero(names[1:] != names[:-1]) + 1), len(names)] if len(names) else []
        for lo, hi in zip(starts, starts[1:]):
            seen = seen if names[lo] == part else 0
            places[lo:hi] = np.arange(seen + 1, seen + 1 + hi - lo)
            part, seen = names[lo], seen + int(hi - lo)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(places)], [*batch.schema.names, "place"])


def read_processed_csv(spark: SparkSession, path: str) -> DataFrame:
    """The processed sales file with the declared clean schema, and `line_no`, each record's
    place in the file from 1 (headers not counted). Numbering neither sorts nor shuffles the records:
    it adds their place in their part file to the number of records before it."""
    folders = current_partitions(spark, path, CSV_DAY)
    if not folders:
        return spark.createDataFrame([], CLEAN_SCHEMA).withColumn("line_no", F.lit(None).cast("bigint"))
    before = spark.createDataFrame(_records_before_parts(spark, path, folders), "part string, before long")
    records = _csv_records(spark, list(folders.values()))
    placed = records.mapInArrow(_with_place_in_part, T.StructType([*records.schema.fields, T.StructField("place", T.LongType())]))
    return placed.join(checked_broadcast(before), "part").select(*SALES_COLUMNS, (F.col("before") + F.col("place")).alias("line_no"))


def replace_csv_days(df: DataFrame, path: str, days: list[str | None]) -> None:
    """Make cleaned sales the new content of some days of the processed file (None: sales without a
    date), ordered by time, missing ones last. Part files of other days aren't touched, and the old
    ones stay in force until all new ones are complete."""
    dated = df.select(*SALES_COLUMNS, F.col("transaction_date").alias(CSV_DAY))
    order = [F.col("transaction_time").asc_nulls_last(), F.col("transaction_id")]
    replace_partitions(dated, path, CSV_DAY, days, order, PART_FILE_ROWS, PROCESSED_CSV)


def write_processed_csv(df: DataFrame, path: str) -> None:
    """Make cleaned sales the whole content of the processed file, ordered by date then time
    (missing values last)."""
    held = {None if day == NULL_PARTITION else day for day in current_partitions(df.sparkSession, path, CSV_DAY)}
    new = {r[0] and r[0].isoformat() for r in df.select("transaction_date").distinct().collect()}
    replace_csv_days(df, path, list(held | new))
