"""A folder of Parquet tables, one `<name>.parquet` per table: the raw feed (`pos_feed`), the
operational table (`sales_ops`) and the warehouse star (`wh_dim_date`, `wh_dim_time`,
`wh_dim_store`, `wh_dim_product`, `wh_fact_sales`)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table `name` of the folder; Parquet scans push filters and column pruning down."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "pos_feed")


def operational(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sales_ops")


# Dimensions up to this many bytes on disk are broadcast to fact joins (Parquet, so the rows
# in memory are a small multiple of it); larger ones are joined by shuffling both sides.
DIMENSION_BROADCAST_BYTES = 32 * 1024 * 1024


def table_bytes(spark: SparkSession, tables_dir: str, name: str) -> int:
    """Bytes on disk of a table, from the file listing alone (no job runs)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{tables_dir.rstrip('/')}/{name}.parquet")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(path).getLength())


def small_dimensions(spark: SparkSession, tables_dir: str, limit: int = DIMENSION_BROADCAST_BYTES) -> dict[str, bool]:
    """Per warehouse dimension, whether it is small enough on disk to broadcast."""
    names = ["dim_date", "dim_time", "dim_store", "dim_product"]
    return {n: table_bytes(spark, tables_dir, f"wh_{n}") <= limit for n in names}


def warehouse(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The five warehouse tables under their star names (`dim_date`, ..., `fact_sales`)."""
    names = ["dim_date", "dim_time", "dim_store", "dim_product", "fact_sales"]
    return {n: read_table(spark, tables_dir, f"wh_{n}") for n in names}
