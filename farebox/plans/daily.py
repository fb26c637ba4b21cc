"""Ridership aggregates by day, month, complex, borough and status.

The flagship, ``daily_ridership_historical_provider``, is total ridership per
day by whether a complex is historical and whether any of its stations has a
cellular carrier.  Its plan joins the validated records to the per-complex
profile *before* deduplication: the complex name is part of the natural key,
so dropping unmatched complexes first leaves every winner unchanged while
keeping their rows out of the key shuffle.  The profile has one row per
complex and is broadcast behind a row-count check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox import functions as fx
from farebox import schemas
from farebox.operators.cleaning import valid_rows
from farebox.operators.joins import broadcast_if_small
from farebox.operators.slicing import filter_since
from farebox.plans.base import (
    CLEAN_RIDERSHIP_SQL,
    RIDERSHIP_CUTOFF,
    STATION_COMPLEX_PROFILE_SQL,
    load_clean_ridership,
    load_profile,
    profile_for_join,
    typed_ridership,
)
from farebox.sources.tables import read_ridership_records

STATUS = ["historical", "provider_available"]


def daily_by_status(ridership: DataFrame, profile: DataFrame) -> DataFrame:
    """Sum of ridership per day and status flags over complexes in the profile."""
    flags = broadcast_if_small(profile.select("station_complex", *STATUS))
    return (
        ridership.select(fx.day_start("transit_timestamp").alias("transit_date"), "station_complex", "ridership")
        .join(flags, "station_complex")
        .groupBy("transit_date", *STATUS)
        .agg(F.sum("ridership").alias("ridership"))
    )


def matched_daily_rows(spark: SparkSession, data_dir: str, cutoff: str = RIDERSHIP_CUTOFF) -> DataFrame:
    """Clean ridership joined to the profile: one row per kept key of a known complex.

    Columns: transit_date, transit_timestamp, station_complex, historical,
    provider_available, ridership.
    """
    valid = valid_rows(filter_since(typed_ridership(read_ridership_records(spark, data_dir)), "transit_timestamp", cutoff))
    flags = profile_for_join(spark, data_dir, *STATUS)
    matched = valid.select("src_seq", *schemas.RIDERSHIP_KEY, "ridership").join(flags, "station_complex")
    # Flags depend on the complex alone, so grouping by them beside the key
    # keeps the same groups; min_by picks the earliest arrival's count.
    winners = matched.groupBy(*schemas.RIDERSHIP_KEY, *STATUS).agg(
        F.min_by("ridership", "src_seq").alias("ridership")
    )
    return winners.select(
        fx.day_start("transit_timestamp").alias("transit_date"),
        "transit_timestamp",
        "station_complex",
        *STATUS,
        "ridership",
    )


def daily_ridership_historical_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total ridership per day by complex historical status and provider availability."""
    return (
        matched_daily_rows(spark, data_dir)
        .groupBy("transit_date", *STATUS)
        .agg(F.sum("ridership").alias("ridership"))
    )


def unmatched_ridership_complexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridership complexes with no coverage record, and the ridership the aggregate drops."""
    names = profile_for_join(spark, data_dir)
    return (
        load_clean_ridership(spark, data_dir)
        .join(names, "station_complex", "left_anti")
        .groupBy("station_complex")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum("ridership").alias("ridership"),
            F.min("transit_timestamp").alias("first_hour"),
            F.max("transit_timestamp").alias("last_hour"),
        )
    )


def daily_totals_by_complex(ridership: DataFrame) -> DataFrame:
    """Per (day, complex): ridership and transfer sums and distinct hours."""
    return (
        ridership.withColumn("transit_date", fx.day_start("transit_timestamp"))
        .groupBy("transit_date", "station_complex")
        .agg(
            F.sum("ridership").alias("ridership"),
            F.sum("transfers").alias("transfers"),
            # Keys repeat an hour once per payment and fare class.
            F.count_distinct("transit_timestamp").alias("hours"),
        )
    )


def daily_ridership_by_complex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily ridership and transfers per station complex."""
    return daily_totals_by_complex(load_clean_ridership(spark, data_dir))


def daily_ridership_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily ridership per borough and transit mode; NULLs form their own groups."""
    return (
        load_clean_ridership(spark, data_dir)
        .withColumn("transit_date", fx.day_start("transit_timestamp"))
        .groupBy("transit_date", "borough", "transit_mode")
        .agg(F.sum("ridership").alias("ridership"))
    )


def hourly_complex_sums(ridership: DataFrame) -> DataFrame:
    """Per (complex, hour): the sum of non-NULL ridership; hours with none are left out."""
    return (
        ridership.where(F.col("ridership").isNotNull())
        .groupBy("station_complex", "transit_timestamp")
        .agg(F.sum("ridership").alias("ridership"))
    )


def hourly_ridership_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean hourly ridership per complex for each weekday (1 = Monday) and hour of day."""
    hourly = hourly_complex_sums(load_clean_ridership(spark, data_dir))
    return (
        hourly.select(
            "station_complex",
            fx.iso_day_of_week("transit_timestamp").alias("day_of_week"),
            F.hour("transit_timestamp").cast("int").alias("hour"),
            "ridership",
        )
        .groupBy("station_complex", "day_of_week", "hour")
        .agg(F.avg("ridership").alias("avg_ridership"), F.count(F.lit(1)).alias("hours"))
    )


def payment_method_daily_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each payment method's share of the day's ridership."""
    daily = (
        load_clean_ridership(spark, data_dir)
        .where(F.col("ridership").isNotNull())
        .withColumn("transit_date", fx.day_start("transit_timestamp"))
        .groupBy("transit_date", "payment_method")
        .agg(F.sum("ridership").alias("ridership"))
    )
    totals = daily.groupBy("transit_date").agg(F.sum("ridership").alias("_day"))
    return daily.join(totals, "transit_date").select(
        "transit_date",
        "payment_method",
        "ridership",
        F.when(F.col("_day") != 0, F.col("ridership") / F.col("_day")).alias("share"),
    )


def fare_class_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly ridership, transfers and row count per fare class."""
    return (
        load_clean_ridership(spark, data_dir)
        .withColumn("month", fx.month_start("transit_timestamp"))
        .groupBy("month", "fare_class_category")
        .agg(
            F.sum("ridership").alias("ridership"),
            F.sum("transfers").alias("transfers"),
            F.count(F.lit(1)).alias("rows"),
        )
    )


def monthly_ridership_status_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly ridership by status flags, with per-month subtotals and a grand total.

    The joined rows are first summed per day and flags (nine rows a day at
    most), so the grouping-sets expansion works on a small input.
    """
    daily = (
        matched_daily_rows(spark, data_dir)
        .groupBy("transit_date", *STATUS)
        .agg(F.sum("ridership").alias("ridership"))
        .withColumn("month", fx.month_start("transit_date"))
    )
    detail = ["month", *STATUS]
    rolled = daily.groupingSets([detail, ["month"], []], *detail).agg(
        F.sum("ridership").alias("ridership"), F.grouping_id(*detail).alias("_gid")
    )
    level = F.when(F.col("_gid") == 0, F.lit("detail")).when(F.col("_gid") == 3, F.lit("month")).otherwise(F.lit("total"))
    return rolled.select(level.alias("level"), *detail, "ridership")


def transfer_rate_by_complex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transfers per rider per complex over rows where both counts are present."""
    sums = (
        load_clean_ridership(spark, data_dir)
        .where(F.col("ridership").isNotNull() & F.col("transfers").isNotNull())
        .groupBy("station_complex")
        .agg(F.sum("ridership").alias("ridership"), F.sum("transfers").alias("transfers"))
    )
    return sums.withColumn(
        "transfer_rate", F.when(F.col("ridership") != 0, F.col("transfers") / F.col("ridership"))
    )


def historical_share_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each month's matched ridership at historical complexes."""
    monthly = (
        matched_daily_rows(spark, data_dir)
        .withColumn("month", fx.month_start("transit_date"))
        .groupBy("month")
        .agg(
            F.sum("ridership").alias("total"),
            F.sum(F.when(F.col("historical"), F.col("ridership"))).alias("historical"),
        )
    )
    return monthly.withColumn(
        "share", F.when(F.col("total") != 0, F.col("historical") / F.col("total"))
    )


# Reference SQL (DuckDB, raw tables registered as views under their names).

_WITH_CLEAN = f"WITH clean AS ({CLEAN_RIDERSHIP_SQL}), profile AS ({STATION_COMPLEX_PROFILE_SQL})"

DAILY_RIDERSHIP_HISTORICAL_PROVIDER_SQL = f"""{_WITH_CLEAN}
SELECT CAST(CAST(c.transit_timestamp AS DATE) AS TIMESTAMP) AS transit_date,
       p.historical, p.provider_available, sum(c.ridership) AS ridership
FROM clean c JOIN profile p ON c.station_complex = p.station_complex
GROUP BY 1, 2, 3
"""

UNMATCHED_RIDERSHIP_COMPLEXES_SQL = f"""{_WITH_CLEAN}
SELECT station_complex, count(*) AS rows, sum(ridership) AS ridership,
       min(transit_timestamp) AS first_hour, max(transit_timestamp) AS last_hour
FROM clean WHERE station_complex NOT IN (SELECT station_complex FROM profile)
GROUP BY 1
"""

DAILY_RIDERSHIP_BY_COMPLEX_SQL = f"""{_WITH_CLEAN}
SELECT CAST(CAST(transit_timestamp AS DATE) AS TIMESTAMP) AS transit_date, station_complex,
       sum(ridership) AS ridership, sum(transfers) AS transfers,
       count(DISTINCT transit_timestamp) AS hours
FROM clean GROUP BY 1, 2
"""

DAILY_RIDERSHIP_BY_BOROUGH_SQL = f"""{_WITH_CLEAN}
SELECT CAST(CAST(transit_timestamp AS DATE) AS TIMESTAMP) AS transit_date, borough, transit_mode,
       sum(ridership) AS ridership
FROM clean GROUP BY 1, 2, 3
"""

HOURLY_RIDERSHIP_PROFILE_SQL = f"""{_WITH_CLEAN}
, hourly AS (
  SELECT station_complex, transit_timestamp, sum(ridership) AS r
  FROM clean WHERE ridership IS NOT NULL GROUP BY 1, 2)
SELECT station_complex, CAST(isodow(transit_timestamp) AS INTEGER) AS day_of_week,
       CAST(hour(transit_timestamp) AS INTEGER) AS hour, avg(r) AS avg_ridership, count(*) AS hours
FROM hourly GROUP BY 1, 2, 3
"""

PAYMENT_METHOD_DAILY_SHARE_SQL = f"""{_WITH_CLEAN}
, daily AS (
  SELECT CAST(CAST(transit_timestamp AS DATE) AS TIMESTAMP) AS transit_date, payment_method,
         sum(ridership) AS ridership
  FROM clean WHERE ridership IS NOT NULL GROUP BY 1, 2)
SELECT transit_date, payment_method, ridership,
       CASE WHEN sum(ridership) OVER (PARTITION BY transit_date) <> 0
            THEN ridership / sum(ridership) OVER (PARTITION BY transit_date) END AS share
FROM daily
"""

FARE_CLASS_MONTHLY_TOTALS_SQL = f"""{_WITH_CLEAN}
SELECT CAST(date_trunc('month', transit_timestamp) AS TIMESTAMP) AS month, fare_class_category,
       sum(ridership) AS ridership, sum(transfers) AS transfers, count(*) AS rows
FROM clean GROUP BY 1, 2
"""

_JOINED = f"""{_WITH_CLEAN}
, joined AS (
  SELECT CAST(CAST(c.transit_timestamp AS DATE) AS TIMESTAMP) AS transit_date,
         CAST(date_trunc('month', c.transit_timestamp) AS TIMESTAMP) AS month,
         p.historical, p.provider_available, c.ridership
  FROM clean c JOIN profile p ON c.station_complex = p.station_complex)
"""

MONTHLY_RIDERSHIP_STATUS_ROLLUP_SQL = f"""{_JOINED}
SELECT 'detail' AS level, month, historical, provider_available, sum(ridership) AS ridership
FROM joined GROUP BY 2, 3, 4
UNION ALL
SELECT 'month', month, NULL, NULL, sum(ridership) FROM joined GROUP BY 2
UNION ALL
SELECT 'total', NULL, NULL, NULL, sum(ridership) FROM joined
"""

TRANSFER_RATE_BY_COMPLEX_SQL = f"""{_WITH_CLEAN}
SELECT station_complex, sum(ridership) AS ridership, sum(transfers) AS transfers,
       CASE WHEN sum(ridership) <> 0 THEN sum(transfers) / sum(ridership) END AS transfer_rate
FROM clean WHERE ridership IS NOT NULL AND transfers IS NOT NULL GROUP BY 1
"""

HISTORICAL_SHARE_MONTHLY_SQL = f"""{_JOINED}
SELECT month, sum(ridership) AS total,
       sum(CASE WHEN historical THEN ridership END) AS historical,
       CASE WHEN sum(ridership) <> 0
            THEN sum(CASE WHEN historical THEN ridership END) / sum(ridership) END AS share
FROM joined GROUP BY 1
"""
