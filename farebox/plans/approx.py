"""Approximate and sampled ridership analyses.

* Distinct complexes per day: HyperLogLog++ (``approx_count_distinct``), whose
  per-group sketch is a fixed few kilobytes however many rows a day has.
* Hourly quantiles: ``percentile_approx`` with accuracy 10,000, so the rank
  error stays below n / 10,000; every answer is one of the actual values.
* Heavy complexes: per-complex totals are exact.  Complexes are few (one
  group each), so the exact hash aggregate with map-side partial sums is as
  cheap as any sketch and has no error at all.
* Sampling: each row is kept when a 64-bit hash of the seed and its key falls
  below the sampling rate.  The choice depends only on the row, not on
  partitioning or task order, so the same seed gives the same sample and a
  recomputed task after an executor loss draws the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox import functions as fx
from farebox import schemas
from farebox.plans.base import CLEAN_RIDERSHIP_SQL, load_clean_ridership
from farebox.plans.daily import hourly_complex_sums

QUANTILE_ACCURACY = 10_000
HASH_BUCKETS = 1 << 30


def approx_distinct_complexes_per_day(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct complexes with ridership rows per day."""
    return (
        load_clean_ridership(spark, data_dir)
        .groupBy(fx.day_start("transit_timestamp").alias("transit_date"))
        .agg(F.approx_count_distinct("station_complex", rsd).alias("complexes"))
    )


def approx_hourly_quantiles_per_complex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per complex: exact hour count and approximate median and 90th percentile of hourly totals."""
    hourly = hourly_complex_sums(load_clean_ridership(spark, data_dir))
    q = F.percentile_approx("ridership", [0.5, 0.9], QUANTILE_ACCURACY)
    return hourly.groupBy("station_complex").agg(F.count(F.lit(1)).alias("hours"), q.alias("_q")).select(
        "station_complex", "hours", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )


def approx_heavy_complexes(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Complexes carrying at least ``share`` of all non-NULL ridership, with their totals and shares."""
    totals = (
        load_clean_ridership(spark, data_dir)
        .where(F.col("ridership").isNotNull())
        .groupBy("station_complex")
        .agg(F.sum("ridership").alias("ridership"))
    )
    grand = totals.agg(F.sum("ridership").alias("t")).first().t
    if not grand:
        return totals.select("station_complex", "ridership", F.lit(None).cast("double").alias("share")).limit(0)
    return totals.where(F.col("ridership") >= F.lit(share * grand)).select(
        "station_complex", "ridership", (F.col("ridership") / F.lit(grand)).alias("share")
    )


def hash_sample(df: DataFrame, fraction: float, seed: int, by: list[str]) -> DataFrame:
    """Rows kept independently with probability ``fraction``, decided by a hash of ``seed`` and ``by``."""
    h = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in by]), F.lit(HASH_BUCKETS))
    return df.where(h < F.lit(int(round(fraction * HASH_BUCKETS))))


def sampled_monthly_ridership(
    spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 42
) -> DataFrame:
    """Monthly ridership estimated from a ``fraction`` random sample of the clean rows."""
    sample = hash_sample(load_clean_ridership(spark, data_dir), fraction, seed, schemas.RIDERSHIP_KEY)
    return sample.groupBy(fx.month_start("transit_timestamp").alias("month")).agg(
        F.count(F.lit(1)).alias("sampled_rows"),
        (F.coalesce(F.sum("ridership"), F.lit(0.0)) / F.lit(fraction)).alias("estimate"),
    )


# Reference SQL (DuckDB, raw tables registered as views under their names);
# the heavy-complex totals are exact, so SQL states them.

APPROX_HEAVY_COMPLEXES_SQL = f"""
WITH clean AS ({CLEAN_RIDERSHIP_SQL}),
t AS (SELECT station_complex, sum(ridership) AS ridership FROM clean
      WHERE ridership IS NOT NULL GROUP BY 1)
SELECT station_complex, ridership, ridership / (SELECT sum(ridership) FROM t) AS share
FROM t WHERE ridership >= 0.01 * (SELECT sum(ridership) FROM t)
"""
