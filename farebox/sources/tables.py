"""Reading the landed feed tables with their fixed all-text schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox import schemas

RIDERSHIP_RECORDS = "ridership_records"
WIFI_RECORDS = "wifi_records"
FEED_PAGES = "feed_pages"
RIDERSHIP_CORRECTIONS = "ridership_corrections"
COVERAGE_SNAPSHOTS = "coverage_snapshots"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A landed table of ``data_dir`` as Parquet, schema as stored."""
    return spark.read.parquet(table_path(data_dir, name))


def read_ridership_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw hourly ridership records, every wire field as text plus ``src_seq``."""
    return spark.read.schema(schemas.RAW_RIDERSHIP).parquet(table_path(data_dir, RIDERSHIP_RECORDS))


def read_wifi_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw station coverage records, every wire field as text plus ``src_seq``."""
    return spark.read.schema(schemas.RAW_WIFI).parquet(table_path(data_dir, WIFI_RECORDS))


def read_feed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed fetches of the paged ridership feed, one row per page fetch."""
    return read_table(spark, data_dir, FEED_PAGES)


def read_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batches of revised ridership values."""
    return read_table(spark, data_dir, RIDERSHIP_CORRECTIONS)


def read_coverage_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated captures of the whole coverage list: raw coverage records with their ``captured_at``."""
    return read_table(spark, data_dir, COVERAGE_SNAPSHOTS).withColumn("captured_at", F.col("captured_at").cast("timestamp_ntz"))
