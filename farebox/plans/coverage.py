"""Station coverage analyses: carriers, Wi-Fi and the complexes they serve."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox import schemas
from farebox.plans.base import (
    CLEAN_RIDERSHIP_SQL,
    COVERAGE_ROWS_SQL,
    STATION_COMPLEX_PROFILE_SQL,
    load_clean_ridership,
    load_coverage_rows,
    load_profile,
)


def _count_true(c: str) -> F.Column:
    return F.count(F.when(F.col(c), F.lit(1))).alias(c)


def carrier_coverage_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per borough: stations, and how many have Wi-Fi and each carrier, and unknown carrier data."""
    coverage = load_coverage_rows(spark, data_dir)
    unknown = F.count(
        F.when(F.greatest(*[F.col(c).isNull() for c in schemas.CARRIERS]), F.lit(1))
    ).alias("unknown")
    return coverage.groupBy("borough").agg(
        F.count(F.lit(1)).alias("stations"),
        F.count(F.when(F.col("wifi_available"), F.lit(1))).alias("wifi"),
        *[_count_true(c) for c in schemas.CARRIERS],
        unknown,
    )


def complex_ridership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total clean ridership per complex (NULL when every row is NULL)."""
    return load_clean_ridership(spark, data_dir).groupBy("station_complex").agg(
        F.sum("ridership").alias("ridership")
    )


def complexes_without_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complexes with no carrier at any station (false or unknown), with their ridership."""
    lacking = load_profile(spark, data_dir).where(~F.coalesce(F.col("provider_available"), F.lit(False)))
    # Aggregate ridership per complex first; the left side is one row per complex.
    totals = complex_ridership(spark, data_dir)
    return lacking.select("station_complex", "provider_available").join(totals, "station_complex", "left")


def wifi_without_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations with Wi-Fi but every carrier flag false."""
    coverage = load_coverage_rows(spark, data_dir)
    no_carrier = F.lit(True)
    for c in schemas.CARRIERS:
        no_carrier = no_carrier & (F.col(c) == F.lit(False))
    return coverage.where(F.col("wifi_available") & no_carrier).select(
        "station_complex", "station_name", "lines", "borough"
    )


def ridership_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per carrier: complexes it serves and their total clean ridership."""
    coverage = load_coverage_rows(spark, data_dir)
    served = coverage.groupBy("station_complex").agg(
        *[F.bool_or(c).alias(c) for c in schemas.CARRIERS]
    )
    stacked = served.select(
        "station_complex",
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("carrier"), F.col(c).alias("served")) for c in schemas.CARRIERS])
        ).alias("s"),
    ).where(F.col("s.served")).select("station_complex", F.col("s.carrier").alias("carrier"))
    # One total per complex: adaptive execution broadcasts it once its size
    # is measured; counting it first would run the ridership plan twice.
    totals = complex_ridership(spark, data_dir)
    joined = stacked.join(totals, "station_complex", "left")
    per_carrier = joined.groupBy("carrier").agg(
        F.count(F.lit(1)).alias("complexes"), F.sum("ridership").alias("ridership")
    )
    # A carrier that serves no complex still has its row.
    carriers = spark.createDataFrame([(c,) for c in schemas.CARRIERS], "carrier string")
    return carriers.join(per_carrier, "carrier", "left").select(
        "carrier", F.coalesce("complexes", F.lit(0)).cast("bigint").alias("complexes"), "ridership"
    )


# Reference SQL (DuckDB, raw tables registered as views under their names).

CARRIER_COVERAGE_BY_BOROUGH_SQL = f"""
SELECT borough, count(*) AS stations,
       count(*) FILTER (WHERE wifi_available) AS wifi,
       count(*) FILTER (WHERE att) AS att, count(*) FILTER (WHERE sprint) AS sprint,
       count(*) FILTER (WHERE t_mobile) AS t_mobile, count(*) FILTER (WHERE verizon) AS verizon,
       count(*) FILTER (WHERE att IS NULL OR sprint IS NULL OR t_mobile IS NULL OR verizon IS NULL)
         AS unknown
FROM ({COVERAGE_ROWS_SQL}) c GROUP BY borough
"""

COMPLEXES_WITHOUT_PROVIDER_SQL = f"""
WITH clean AS ({CLEAN_RIDERSHIP_SQL}), profile AS ({STATION_COMPLEX_PROFILE_SQL})
SELECT p.station_complex, p.provider_available,
       (SELECT sum(ridership) FROM clean c WHERE c.station_complex = p.station_complex) AS ridership
FROM profile p WHERE p.provider_available IS NOT TRUE
"""

WIFI_WITHOUT_CARRIER_SQL = f"""
SELECT station_complex, station_name, lines, borough
FROM ({COVERAGE_ROWS_SQL}) c
WHERE wifi_available AND att = false AND sprint = false AND t_mobile = false AND verizon = false
"""

RIDERSHIP_BY_CARRIER_SQL = f"""
WITH clean AS ({CLEAN_RIDERSHIP_SQL}), coverage AS ({COVERAGE_ROWS_SQL}),
served AS (
  SELECT station_complex, bool_or(att) AS att, bool_or(sprint) AS sprint,
         bool_or(t_mobile) AS t_mobile, bool_or(verizon) AS verizon
  FROM coverage GROUP BY 1),
pairs AS (
  SELECT station_complex, 'att' AS carrier FROM served WHERE att
  UNION ALL SELECT station_complex, 'sprint' FROM served WHERE sprint
  UNION ALL SELECT station_complex, 't_mobile' FROM served WHERE t_mobile
  UNION ALL SELECT station_complex, 'verizon' FROM served WHERE verizon),
totals AS (SELECT station_complex, sum(ridership) AS ridership FROM clean GROUP BY 1)
SELECT carrier, count(p.station_complex) AS complexes, sum(t.ridership) AS ridership
FROM (VALUES ('att'), ('sprint'), ('t_mobile'), ('verizon')) c(carrier)
LEFT JOIN pairs p USING (carrier) LEFT JOIN totals t USING (station_complex) GROUP BY carrier
"""
