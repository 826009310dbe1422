"""Table storage on any Hadoop file system: replaceable tables, date-partitioned tables and
append-only tables. Nothing is ever deleted in place: replaced content stays in older
versions (for audit and time travel) until an operator expires it.

A *replaceable* table (dimensions, the snapshot star) is a folder of numbered versions,
`v000001`, `v000002`, ... Each load writes the whole new content into the next version folder
through Spark's job commit, which drops a `_SUCCESS` marker only once every task has
finished. Readers take the newest version that carries the marker, so a failed or
half-written load leaves the previous content in force and a rerun writes the next version.
Tables that must change together, such as those of the snapshot star, share a version: each is a
folder within it, and one marker puts all of them in force.

A *partitioned* table (the processed sales file, the operational table) versions each date
partition on its own: `transaction_date=2025-03-10/version=000003/part-*`, where the version is
the number of the load that wrote it. A load writes all the partitions it replaces in one Spark
job into a staging folder of its own, moves each one to its place, and then commits them all by
one marker, `_loads/000003.done`. Only the replaced dates are rewritten, so a daily run costs one
day of data however large the table grows, and readers see a load either whole or not at all. A
partition replaced by nothing gets an empty version.

An *append-only* table (warehouse facts, quarantined lines) gains the rows of each load all at
once: a load writes a folder of its own, `load=000001`, and readers take the folders that carry
the `_SUCCESS` marker, so a load that stops halfway adds nothing. A repair writes the partitions
that it replaces into a load of its own, `load=000007-anew`, which stands for them from then on.

A single writer per table is assumed, as for the backfill, daily and streaming jobs.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T

_VERSION = re.compile(r"^v(\d{6})$")
_LOAD = re.compile(r"^load=(\d{6})(-anew)?$")
_ROWS = re.compile(r"^_rows-(\d+)$")
_PART_VERSION = re.compile(r"^version=(\d+)$")
_PART_LOADS = "_loads"
_PART_LOAD = re.compile(r"^(\d+)\.(begun|done)$")
_STAGING = "_staging"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_SUCCESS = "_SUCCESS"


@dataclass(frozen=True)
class Format:
    """File format and reader/writer options of a table."""

    name: str = "parquet"
    options: dict = field(default_factory=dict)


PARQUET = Format()
# Comma CSV with a header; doubled quotes inside quoted values, as spreadsheet tools write them.
CSV = Format("csv", {"header": "true", "sep": ",", "quote": '"', "escape": '"'})


def _hadoop(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return jvm, fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    _, fs, jpath = _hadoop(spark, path)
    return bool(fs.exists(jpath))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under `path` (empty if it does not exist)."""
    _, fs, jpath = _hadoop(spark, path)
    if not fs.exists(jpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(jpath)]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """A small text file, which appears only once it is complete."""
    jvm, fs, target = _hadoop(spark, path)
    partial = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.partial")
    out = fs.create(partial, False)
    out.write(bytearray(text.encode()))
    out.close()
    if not fs.rename(partial, target):
        raise OSError(f"could not write {path}")


def committed_versions(spark: SparkSession, path: str) -> list[int]:
    """Version numbers of a replaceable table whose write finished, ascending."""
    found = []
    for name in list_children(spark, path):
        m = _VERSION.match(name)
        if m and path_exists(spark, f"{path.rstrip('/')}/{name}/{_SUCCESS}"):
            found.append(int(m.group(1)))
    return sorted(found)


def _version_dir(path: str, n: int) -> str:
    return f"{path.rstrip('/')}/v{n:06d}"


def current_version_path(spark: SparkSession, path: str) -> str | None:
    versions = committed_versions(spark, path)
    return _version_dir(path, versions[-1]) if versions else None


def _next_version_path(spark: SparkSession, path: str) -> str:
    taken = [int(m.group(1)) for m in (_VERSION.match(n) for n in list_children(spark, path)) if m]
    return _version_dir(path, (max(taken) if taken else 0) + 1)


def _writer(df: DataFrame, fmt: Format, partition_by: list[str] | None):
    w = df.write.format(fmt.name).options(**fmt.options)
    if partition_by:
        w = w.partitionBy(*partition_by)
    return w


def write_version(
    df: DataFrame, path: str, fmt: Format = PARQUET, partition_by: list[str] | None = None
) -> str:
    """Write `df` as the next version of a replaceable table; returns the version folder.

    The new content becomes current only when Spark commits the job."""
    target = _next_version_path(df.sparkSession, path)
    _writer(df, fmt, partition_by).mode("errorifexists").save(target)
    return target


def write_together(
    spark: SparkSession, path: str, tables: dict[str, DataFrame], approve: Callable[[], None] = lambda: None
) -> None:
    """Replace a set of tables at once: all are written into the next version, in the given order,
    and become current together after `approve`, which raises to leave the old ones in force."""
    target = _next_version_path(spark, path)
    for name, df in tables.items():
        df.write.parquet(f"{target}/{name}")
    approve()
    _, fs, marker = _hadoop(spark, f"{target}/{_SUCCESS}")
    fs.create(marker, False).close()


def read_together(spark: SparkSession, path: str, name: str, schema: T.StructType) -> DataFrame:
    """The current content of one table of a set; an empty frame of `schema` if there is none."""
    current = current_version_path(spark, path)
    if current is None or not path_exists(spark, f"{current}/{name}"):
        return no_rows(spark, schema)
    return _read(spark, f"{current}/{name}", schema, PARQUET)


def ensure_together(spark: SparkSession, path: str, schemas: dict[str, T.StructType]) -> bool:
    """Create the tables of a set, empty and with their declared schemas, if there are none yet.
    Returns True when it created them."""
    if committed_versions(spark, path):
        return False
    write_together(spark, path, {name: spark.createDataFrame([], schema) for name, schema in schemas.items()})
    return True


def no_rows(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """An empty frame that is known to be empty when a query is planned, so that joining it moves no row
    of the other side."""
    return spark.createDataFrame([], schema).limit(0)


def _read(spark: SparkSession, where: str | list[str], schema: T.StructType, fmt: Format) -> DataFrame:
    reader = spark.read.format(fmt.name).options(**fmt.options).schema(schema)
    df = reader.load(where) if isinstance(where, str) else reader.load(list(where)) if where else None
    if df is None:
        return no_rows(spark, schema)
    return df.select(*[f.name for f in schema.fields])


def read_current(spark: SparkSession, path: str, schema: T.StructType, fmt: Format = PARQUET) -> DataFrame:
    """Current content of a replaceable table; an empty frame of `schema` if it has none."""
    current = current_version_path(spark, path)
    if current is None:
        return no_rows(spark, schema)
    return _read(spark, current, schema, fmt)


def append_rows(
    df: DataFrame, path: str, fmt: Format = PARQUET, partition_by: list[str] | None = None, replaced: list[str] | None = None
) -> str:
    """Add the rows of `df` to an append-only table as one load, visible only once it is whole.
    With `replaced`, names of partition folders such as `date_id=7`, they take the place of all
    earlier rows of these partitions. Returns the load's folder."""
    taken = [int(m.group(1)) for m in (_LOAD.match(n) for n in list_children(df.sparkSession, path)) if m]
    target = f"{path.rstrip('/')}/load={max(taken, default=0) + 1:06d}{'' if replaced is None else '-anew'}"
    for name in replaced or []:  # a partition may end up without rows
        _, fs, empty = _hadoop(df.sparkSession, f"{target}/{name}/_REPLACED")
        fs.create(empty, False).close()
    _writer(df, fmt, partition_by).mode("append" if replaced else "errorifexists").save(target)
    return target


def committed_loads(spark: SparkSession, path: str) -> list[str]:
    """Folders of an append-only table's finished loads, oldest first."""
    names = sorted(n for n in list_children(spark, path) if _LOAD.match(n))
    return [f"{path.rstrip('/')}/{n}" for n in names if path_exists(spark, f"{path.rstrip('/')}/{n}/{_SUCCESS}")]


def appended_partitions(spark: SparkSession, path: str, column: str) -> dict[str, list[str]]:
    """Partition value (as text) -> its folders, one for each load that holds current rows of it."""
    out: dict[str, list[str]] = {}
    for load in committed_loads(spark, path):
        for name in list_children(spark, load):
            if name.startswith(f"{column}="):
                value = name[len(column) + 1:]
                held = [f"{load}/{name}"] if _has_data(spark, f"{load}/{name}") else []
                out[value] = held if load.endswith("-anew") else out.get(value, []) + held
    return {value: folders for value, folders in out.items() if folders}


def read_appended(
    spark: SparkSession, path: str, schema: T.StructType, folders: list[str] | None = None, fmt: Format = PARQUET
) -> DataFrame:
    """All rows of an append-only table whose partitions are never replaced, or those in `folders`
    (see `appended_partitions`); an empty frame of `schema` if there are none."""
    chosen = committed_loads(spark, path) if folders is None else folders
    if not chosen:
        return no_rows(spark, schema)
    with_load = T.StructType([*schema.fields, T.StructField("load", T.StringType(), True)])
    reader = spark.read.format(fmt.name).options(**fmt.options).option("basePath", path).schema(with_load)
    return reader.load(chosen).select(*schema.fieldNames())


def staged(df: DataFrame, name: str) -> DataFrame:
    """`df` written once under the work root and read back, so that steps which share it neither
    repeat its work nor read more columns than they use."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def work_root(spark: SparkSession) -> str:
    """Shared folder for intermediate tables and streaming checkpoints.

    It is the session's checkpoint folder, which a cluster sets to shared storage through
    `spark.checkpoint.dir`. Only a local session without one gets a private folder, created
    here; on a cluster a missing setting is an error, because an executor-local folder would
    lose data when an executor goes away."""
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return sc.getCheckpointDir().rstrip("/")
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        sc.setCheckpointDir(root)  # the setting given to the session, applied to its context
        return (sc.getCheckpointDir() or root).rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    import tempfile

    root = tempfile.mkdtemp(prefix="tillstar-")
    sc.setCheckpointDir(root)
    return (sc.getCheckpointDir() or root).rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder name under the work root for one run of one job."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


# Partitioned tables ---------------------------------------------------------------------


def _partition_value_name(value) -> str:
    return NULL_PARTITION if value is None else str(value)


def _part_loads(spark: SparkSession, path: str) -> dict[int, set[str]]:
    """Number of each load of a partitioned table -> its markers (`begun`, `done`)."""
    loads: dict[int, set[str]] = {}
    for m in map(_PART_LOAD.match, list_children(spark, f"{path.rstrip('/')}/{_PART_LOADS}")):
        if m:
            loads.setdefault(int(m.group(1)), set()).add(m.group(2))
    return loads


def _mark_load(spark: SparkSession, path: str, number: int, marker: str) -> None:
    _, fs, jpath = _hadoop(spark, f"{path.rstrip('/')}/{_PART_LOADS}/{number:06d}.{marker}")
    fs.create(jpath, False).close()


def _has_data(spark: SparkSession, version_dir: str) -> bool:
    return any(not n.startswith(("_", ".")) for n in list_children(spark, version_dir))


def current_partitions(spark: SparkSession, path: str, column: str, keep=None) -> dict[str, str]:
    """Partition value (as text) -> folder of its current committed version, for partitions
    whose current version holds rows. Only values that pass `keep` are looked into."""
    out = {}
    prefix = f"{column}="
    loads = _part_loads(spark, path)
    done = {number for number, markers in loads.items() if "done" in markers}
    for name in list_children(spark, path):
        if not name.startswith(prefix) or (keep is not None and not keep(name[len(prefix):])):
            continue
        folder = f"{path.rstrip('/')}/{name}"
        versions = {int(m.group(1)): m.group(0) for m in map(_PART_VERSION.match, list_children(spark, folder)) if m}
        if versions and not loads:
            raise RuntimeError(f"{path} has versions but no record of its loads ({_PART_LOADS}); write it anew to another folder")
        newest = max(versions.keys() & done, default=None)
        if newest is not None and _has_data(spark, f"{folder}/{versions[newest]}"):
            out[name[len(prefix):]] = f"{folder}/{versions[newest]}"
    return out


def read_partitioned(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    column: str,
    keep=None,
) -> DataFrame:
    """Current content of a partitioned table, reading only the partitions whose value (as
    text) passes `keep`; an empty frame of `schema` when there are none."""
    chosen = [p for _, p in sorted(current_partitions(spark, path, column, keep).items())]
    if not chosen:
        return no_rows(spark, schema)
    with_version = T.StructType([*schema.fields, T.StructField("version", T.IntegerType(), True)])
    df = (
        spark.read.option("basePath", path).schema(with_version).parquet(*chosen)
    )
    return df.select(*[f.name for f in schema.fields])


def stage_partitions(
    df: DataFrame,
    path: str,
    column: str,
    order: list[str | Column] | None = None,
    max_records_per_file: int | None = None,
    fmt: Format = PARQUET,
    dealt: bool = False,
) -> str:
    """Write `df` partitioned by `column` into a new staging folder of this table, in one
    Spark job; returns the folder. Nothing is visible to readers until published.

    Rows are range-partitioned on (`column`, *`order`) before the write, so a partition
    value holding a third of all rows is spread over many tasks while small ones share a
    task, and each partition gets few, sorted files. `max_records_per_file` caps the rows
    of each written file. Rows that are `dealt` out by `column` already stay in their tasks."""
    staging = f"{path.rstrip('/')}/{_STAGING}/{uuid.uuid4().hex}"
    (
        (df if dealt else df.repartitionByRange(column, *(order or [])))
        .sortWithinPartitions(column, *(order or []))
        .write.format(fmt.name)
        .options(**fmt.options, **({"maxRecordsPerFile": max_records_per_file} if max_records_per_file else {}))
        .partitionBy(column)
        .mode("errorifexists")
        .save(staging)
    )
    return staging


def _place_partition(spark: SparkSession, path: str, staging: str, name: str, number: int, rows_in: int) -> None:
    """Move the staged rows of the partition folder `name` to their version of load `number`, and
    note how many they are."""
    jvm, fs, folder = _hadoop(spark, f"{path.rstrip('/')}/{name}")
    target = jvm.org.apache.hadoop.fs.Path(folder, f"version={number:06d}")
    rows = jvm.org.apache.hadoop.fs.Path(f"{staging}/{name}")
    fs.mkdirs(folder)
    if not fs.exists(rows):
        fs.create(jvm.org.apache.hadoop.fs.Path(target, "_EMPTY"), False).close()
    elif not fs.rename(rows, target):
        raise OSError(f"could not publish {target}")
    fs.create(jvm.org.apache.hadoop.fs.Path(target, f"_rows-{rows_in}"), True).close()


def _staged_rows(spark: SparkSession, staging: str, column: str, fmt: Format) -> dict[str, int]:
    """Rows of each staged partition. Parquet answers this from its footers alone."""
    if not any(n.startswith(f"{column}=") for n in list_children(spark, staging)):
        return {}
    rows = spark.read.format(fmt.name).options(**fmt.options).schema(f"{column} string").load(staging).groupBy(column).count()
    return {_partition_value_name(r[0]): r[1] for r in rows.collect()}


def partition_rows(spark: SparkSession, path: str, column: str) -> dict[str, int]:
    """Partition value (as text) -> number of its current rows, as noted when they were written."""
    out = {}
    for value, folder in current_partitions(spark, path, column).items():
        noted = [int(m.group(1)) for m in map(_ROWS.match, list_children(spark, folder)) if m]
        out[value] = noted[0] if noted else spark.read.parquet(folder).count()
    return out


def publish_partitions(
    spark: SparkSession, path: str, staging: str, column: str, values: list, sizes: dict[str, int] | None = None, fmt: Format = PARQUET
) -> None:
    """Make the staged rows of the partition `values` their current versions, all at once (an
    empty version where the staging folder has no rows, which empties the partition). A load
    that stops before its end changes nothing for readers, and its number isn't used again.
    `sizes` gives the rows of each staged partition, if known."""
    sizes = _staged_rows(spark, staging, column, fmt) if sizes is None else sizes
    number = max(_part_loads(spark, path), default=0) + 1
    _mark_load(spark, path, number, "begun")
    for value in values:
        name = _partition_value_name(value)
        _place_partition(spark, path, staging, f"{column}={name}", number, sizes.get(name, 0))
    _mark_load(spark, path, number, "done")


def replace_partitions(
    df: DataFrame,
    path: str,
    column: str,
    replaced: list,
    order: list[str | Column] | None = None,
    max_records_per_file: int | None = None,
    fmt: Format = PARQUET,
    dealt: bool = False,
) -> None:
    """Make `df` the new content of the partitions `replaced` (values of `column`); every row
    of `df` must fall in one of them. All are staged by one Spark job, then published together."""
    staging = stage_partitions(df, path, column, order, max_records_per_file, fmt, dealt)
    publish_partitions(df.sparkSession, path, staging, column, sorted(set(replaced), key=lambda v: (v is None, str(v))), fmt=fmt)


def current_bytes(spark: SparkSession, path: str) -> int | None:
    """Bytes on disk of a replaceable table's current version (None without one): a size
    bound known from the file listing alone, without running a job."""
    current = current_version_path(spark, path)
    if current is None:
        return None
    _, fs, jpath = _hadoop(spark, current)
    return int(fs.getContentSummary(jpath).getLength())
