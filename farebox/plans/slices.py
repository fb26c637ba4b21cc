"""Raw slices of the feeds: page windows, flattened pages, ordered slices, newest rows, first per key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox import functions as fx
from farebox import schemas
from farebox.operators.dedup import first_per_key
from farebox.operators.slicing import filter_since, newest_rows, ordered_slice
from farebox.plans.base import RIDERSHIP_CUTOFF
from farebox.sources.pages import check_query_params, latest_fetches, page_record_texts, page_records, page_window
from farebox.sources.tables import read_feed_pages, read_ridership_records

# Rows of one page by default, as the paged reader requests them.
DEFAULT_PAGE_ROWS = 1000
# The loads' row cap: the newest 200,000 records since the cutoff.
DEFAULT_NEWEST_ROWS = 200_000

RAW_COLUMNS = ["src_seq", *schemas.RIDERSHIP_FIELDS]


def page_window_records(
    spark: SparkSession,
    data_dir: str,
    resource_id: str | None = None,
    start: int = 0,
    max_pages: int | None = None,
    query_params: dict | None = None,
) -> DataFrame:
    """Records one paged read of a feed would return, from ``start`` up to the page bound.

    ``resource_id`` picks one feed; without it every landed feed is read on
    its own.  ``query_params`` may not override the paging parameters.
    """
    check_query_params(query_params)
    pages = read_feed_pages(spark, data_dir)
    if resource_id is not None:
        pages = pages.where(F.col("resource_id") == resource_id)
    window = page_window(latest_fetches(pages), start, max_pages).select("page_id")
    chosen = pages.join(window, "page_id", "left_semi")
    return page_record_texts(chosen).select(
        "page_offset",
        "position",
        (F.col("page_offset") + F.col("position")).alias("src_seq"),
        "record",
    )


def feed_records_from_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of every landed page fetch as raw all-text ridership fields."""
    return page_records(read_feed_pages(spark, data_dir))


def ordered_row_slice(spark: SparkSession, data_dir: str, offset: int = 0, limit: int = DEFAULT_PAGE_ROWS) -> DataFrame:
    """Ridership records at arrival positions ``offset`` .. ``offset + limit - 1``, as text."""
    return ordered_slice(read_ridership_records(spark, data_dir), offset, limit, ("src_seq",))


def newest_raw_rows(raw: DataFrame, n: int, cutoff: str | None) -> DataFrame:
    """The newest ``n`` raw records at or after ``cutoff`` (parsed wall-clock time), ranked."""
    ts = raw.withColumn("_ts", fx.to_timestamp_ntz("transit_timestamp"))
    if cutoff is not None:
        ts = filter_since(ts, "_ts", cutoff)
    return newest_rows(ts, n, "_ts", "src_seq", "rank").drop("_ts")


def newest_rows_since_cutoff(
    spark: SparkSession, data_dir: str, cutoff: str = RIDERSHIP_CUTOFF, n: int = DEFAULT_NEWEST_ROWS
) -> DataFrame:
    """The newest ``n`` raw ridership records since ``cutoff``, ties by arrival, ranked 1..n."""
    ranked = newest_raw_rows(read_ridership_records(spark, data_dir), n, cutoff)
    return ranked.select(F.col("rank").cast("bigint").alias("rank"), *RAW_COLUMNS)


def first_row_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The earliest-arriving raw record of every natural key (exact text, NULLs equal)."""
    return first_per_key(read_ridership_records(spark, data_dir), schemas.RIDERSHIP_KEY).select(*RAW_COLUMNS)


# Reference SQL (DuckDB, raw tables registered as views under their names).

ORDERED_ROW_SLICE_SQL = f"SELECT * FROM ridership_records ORDER BY src_seq LIMIT {DEFAULT_PAGE_ROWS}"

NEWEST_ROWS_SINCE_CUTOFF_SQL = f"""
SELECT row_number() OVER (ORDER BY try_cast(trim(transit_timestamp) AS TIMESTAMP) DESC, src_seq) AS rank, *
FROM ridership_records
WHERE try_cast(trim(transit_timestamp) AS TIMESTAMP) >= TIMESTAMP '2024-01-01 00:00:00'
ORDER BY rank LIMIT {DEFAULT_NEWEST_ROWS}
"""

FIRST_ROW_PER_KEY_SQL = """
SELECT * FROM ridership_records
QUALIFY row_number() OVER (
  PARTITION BY transit_timestamp, station_complex, payment_method, fare_class_category ORDER BY src_seq) = 1
"""

FEED_RECORDS_FROM_PAGES_SQL = """
WITH recs AS (
  SELECT page_id, resource_id, page_offset, unnest(range(CAST(json_array_length(body) AS BIGINT))) AS i, body FROM feed_pages)
SELECT page_id, resource_id, page_offset, CAST(i AS INTEGER) AS position,
  json_extract_string(body, '$[' || i || '].transit_timestamp') AS transit_timestamp,
  json_extract_string(body, '$[' || i || '].transit_mode') AS transit_mode,
  json_extract_string(body, '$[' || i || '].station_complex_id') AS station_complex_id,
  json_extract_string(body, '$[' || i || '].station_complex') AS station_complex,
  json_extract_string(body, '$[' || i || '].borough') AS borough,
  json_extract_string(body, '$[' || i || '].payment_method') AS payment_method,
  json_extract_string(body, '$[' || i || '].fare_class_category') AS fare_class_category,
  json_extract_string(body, '$[' || i || '].ridership') AS ridership,
  json_extract_string(body, '$[' || i || '].transfers') AS transfers,
  json_extract_string(body, '$[' || i || '].latitude') AS latitude,
  json_extract_string(body, '$[' || i || '].longitude') AS longitude,
  nullif(CAST(json_extract(body, '$[' || i || '].georeference') AS VARCHAR), 'null') AS georeference
FROM recs
"""
