"""Rankings, peaks, trailing windows and period-over-period changes.

Every window here runs over totals that are already aggregated (one row per
complex and day, week, month or hour), so a window partition holds at most
one row per period, however many raw records a busy complex has.  Arg-max
questions (peak hour, busiest day) are answered with ``min(struct(-total,
time))`` aggregates, which combine map-side, rather than with windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox import functions as fx
from farebox.plans.base import CLEAN_RIDERSHIP_SQL, load_clean_ridership
from farebox.plans.daily import daily_totals_by_complex, hourly_complex_sums


def _daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_totals_by_complex(load_clean_ridership(spark, data_dir)).select(
        "station_complex", "transit_date", "ridership"
    )


def top_complexes_per_month(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` busiest complexes per month, competition-ranked (ties share a rank)."""
    monthly = (
        load_clean_ridership(spark, data_dir)
        .where(F.col("ridership").isNotNull())
        .withColumn("month", fx.month_start("transit_timestamp"))
        .groupBy("month", "station_complex")
        .agg(F.sum("ridership").alias("ridership"))
    )
    w = Window.partitionBy("month").orderBy(F.col("ridership").desc())
    return monthly.withColumn("rank", F.rank().over(w).cast("int")).where(F.col("rank") <= top)


def _arg_max(df: DataFrame, group: str, value: str, at: str, at_name: str) -> DataFrame:
    # Largest value, earliest time on ties: the smallest (-value, time) pair.
    best = F.min(F.struct((-F.col(value)).alias("neg"), F.col(at).alias("at"))).alias("best")
    return df.where(F.col(value).isNotNull()).groupBy(group).agg(best).select(
        group, F.col("best.at").alias(at_name), (-F.col("best.neg")).alias(value)
    )


def peak_hour_per_complex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each complex's hour with the largest ridership, the earliest on ties."""
    hourly = hourly_complex_sums(load_clean_ridership(spark, data_dir))
    return _arg_max(hourly, "station_complex", "ridership", "transit_timestamp", "peak_hour")


def busiest_day_per_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each borough's day with the largest ridership, the earliest on ties."""
    daily = (
        load_clean_ridership(spark, data_dir)
        .where(F.col("ridership").isNotNull())
        .withColumn("transit_date", fx.day_start("transit_timestamp"))
        .groupBy("borough", "transit_date")
        .agg(F.sum("ridership").alias("ridership"))
    )
    return _arg_max(daily, "borough", "ridership", "transit_date", "busiest_date")


def daily_complex_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense rank of every complex within each day by ridership."""
    daily = _daily(spark, data_dir).where(F.col("ridership").isNotNull())
    w = Window.partitionBy("transit_date").orderBy(F.col("ridership").desc())
    return daily.select(
        "transit_date", "station_complex", "ridership", F.dense_rank().over(w).cast("int").alias("dense_rank")
    )


def week_over_week_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly ridership per complex against the calendar week just before."""
    weekly = (
        load_clean_ridership(spark, data_dir)
        .where(F.col("ridership").isNotNull())
        .withColumn("week_start", fx.week_start("transit_timestamp"))
        .groupBy("station_complex", "week_start")
        .agg(F.sum("ridership").alias("ridership"))
    )
    # The previous calendar week is an equi-join on week_start + 7 days, so a
    # missing week yields NULL rather than the last week that had data.
    prev = weekly.select(
        "station_complex",
        F.date_add(F.col("week_start").cast("date"), 7).cast("timestamp_ntz").alias("week_start"),
        F.col("ridership").alias("prev_ridership"),
    )
    out = weekly.join(prev, ["station_complex", "week_start"], "left")
    change = F.col("ridership") - F.col("prev_ridership")
    return out.select(
        "station_complex",
        "week_start",
        "ridership",
        "prev_ridership",
        change.alias("change"),
        F.when(F.col("prev_ridership") != 0, change / F.col("prev_ridership")).alias("pct_change"),
    )


def rolling_7day_ridership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing seven-calendar-day ridership per complex for each day with data."""
    daily = _daily(spark, data_dir).withColumn("_day", F.unix_date(F.col("transit_date").cast("date")))
    w = Window.partitionBy("station_complex").orderBy("_day").rangeBetween(-6, 0)
    return daily.select(
        "station_complex",
        "transit_date",
        F.sum("ridership").over(w).alias("rolling_7d"),
        F.count("ridership").over(w).cast("int").alias("days_present"),
    )


def cumulative_ridership_since_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running ridership total per complex through each day since the cutoff."""
    daily = _daily(spark, data_dir)
    w = Window.partitionBy("station_complex").orderBy("transit_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select(
        "station_complex",
        "transit_date",
        F.coalesce(F.sum("ridership").over(w), F.lit(0.0)).alias("cumulative"),
    )


def weekday_weekend_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean weekday and weekend daily totals per complex, and weekend / weekday."""
    daily = _daily(spark, data_dir).where(F.col("ridership").isNotNull())
    weekend = fx.iso_day_of_week("transit_date") >= 6
    out = daily.groupBy("station_complex").agg(
        F.avg(F.when(~weekend, F.col("ridership"))).alias("weekday_avg"),
        F.avg(F.when(weekend, F.col("ridership"))).alias("weekend_avg"),
    )
    return out.withColumn(
        "ratio", F.when(F.col("weekday_avg") != 0, F.col("weekend_avg") / F.col("weekday_avg"))
    )


def payment_pivot_per_complex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridership per complex split by payment method: contactless, magstripe, other, total."""
    pm, r = F.col("payment_method"), F.col("ridership")
    return load_clean_ridership(spark, data_dir).groupBy("station_complex").agg(
        F.sum(F.when(pm == "contactless", r)).alias("contactless"),
        F.sum(F.when(pm == "magstripe", r)).alias("magstripe"),
        F.sum(F.when(~pm.isin("contactless", "magstripe"), r)).alias("other"),
        F.sum(r).alias("total"),
    )


def ridership_outliers_iqr(spark: SparkSession, data_dir: str, k: float = 3.0) -> DataFrame:
    """Hourly complex totals beyond ``k`` interquartile ranges outside the quartiles.

    Quartiles are exact with linear interpolation (Spark's ``percentile``).  Its
    buffer holds one count per distinct hourly total, so a busy complex costs
    memory by its distinct values, not by its rows.
    """
    hourly = hourly_complex_sums(load_clean_ridership(spark, data_dir))
    quartiles = hourly.groupBy("station_complex").agg(
        F.percentile("ridership", [0.25, 0.75]).alias("_q")
    ).select("station_complex", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    return (
        hourly.join(quartiles, "station_complex")
        .where((F.col("ridership") < F.col("q1") - k * iqr) | (F.col("ridership") > F.col("q3") + k * iqr))
        .select("station_complex", "transit_timestamp", "ridership", "q1", "q3")
    )


# Reference SQL (DuckDB, raw tables registered as views under their names).

_CLEAN = f"WITH clean AS ({CLEAN_RIDERSHIP_SQL})"
_DAILY = f"""{_CLEAN}, daily AS (
  SELECT station_complex, CAST(CAST(transit_timestamp AS DATE) AS TIMESTAMP) AS transit_date,
         sum(ridership) AS ridership
  FROM clean GROUP BY 1, 2)"""
_HOURLY = f"""{_CLEAN}, hourly AS (
  SELECT station_complex, transit_timestamp, sum(ridership) AS ridership
  FROM clean WHERE ridership IS NOT NULL GROUP BY 1, 2)"""

TOP_COMPLEXES_PER_MONTH_SQL = f"""{_CLEAN}, monthly AS (
  SELECT CAST(date_trunc('month', transit_timestamp) AS TIMESTAMP) AS month, station_complex,
         sum(ridership) AS ridership
  FROM clean WHERE ridership IS NOT NULL GROUP BY 1, 2)
SELECT * FROM (
  SELECT month, station_complex, ridership,
         CAST(rank() OVER (PARTITION BY month ORDER BY ridership DESC) AS INTEGER) AS rank
  FROM monthly) WHERE rank <= 10
"""

PEAK_HOUR_PER_COMPLEX_SQL = f"""{_HOURLY}
SELECT station_complex, transit_timestamp AS peak_hour, ridership FROM hourly
QUALIFY row_number() OVER (PARTITION BY station_complex ORDER BY ridership DESC, transit_timestamp) = 1
"""

BUSIEST_DAY_PER_BOROUGH_SQL = f"""{_CLEAN}, daily AS (
  SELECT borough, CAST(CAST(transit_timestamp AS DATE) AS TIMESTAMP) AS transit_date,
         sum(ridership) AS ridership
  FROM clean WHERE ridership IS NOT NULL GROUP BY 1, 2)
SELECT borough, transit_date AS busiest_date, ridership FROM daily
QUALIFY row_number() OVER (PARTITION BY borough ORDER BY ridership DESC, transit_date) = 1
"""

DAILY_COMPLEX_RANK_SQL = f"""{_DAILY}
SELECT transit_date, station_complex, ridership,
       CAST(dense_rank() OVER (PARTITION BY transit_date ORDER BY ridership DESC) AS INTEGER) AS dense_rank
FROM daily WHERE ridership IS NOT NULL
"""

WEEK_OVER_WEEK_CHANGE_SQL = f"""{_CLEAN}, weekly AS (
  SELECT station_complex, CAST(date_trunc('week', transit_timestamp) AS TIMESTAMP) AS week_start,
         sum(ridership) AS ridership
  FROM clean WHERE ridership IS NOT NULL GROUP BY 1, 2)
SELECT w.station_complex, w.week_start, w.ridership, p.ridership AS prev_ridership,
       w.ridership - p.ridership AS change,
       CASE WHEN p.ridership <> 0 THEN (w.ridership - p.ridership) / p.ridership END AS pct_change
FROM weekly w LEFT JOIN weekly p
  ON p.station_complex = w.station_complex AND p.week_start = w.week_start - INTERVAL 7 DAY
"""

ROLLING_7DAY_RIDERSHIP_SQL = f"""{_DAILY}
SELECT a.station_complex, a.transit_date, sum(b.ridership) AS rolling_7d,
       CAST(count(b.ridership) AS INTEGER) AS days_present
FROM daily a JOIN daily b
  ON a.station_complex = b.station_complex
 AND b.transit_date BETWEEN a.transit_date - INTERVAL 6 DAY AND a.transit_date
GROUP BY 1, 2
"""

CUMULATIVE_RIDERSHIP_SINCE_CUTOFF_SQL = f"""{_DAILY}
SELECT station_complex, transit_date,
       coalesce(sum(ridership) OVER (PARTITION BY station_complex ORDER BY transit_date
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS cumulative
FROM daily
"""

WEEKDAY_WEEKEND_RATIO_SQL = f"""{_DAILY}
SELECT station_complex,
       avg(ridership) FILTER (WHERE isodow(transit_date) < 6) AS weekday_avg,
       avg(ridership) FILTER (WHERE isodow(transit_date) >= 6) AS weekend_avg,
       CASE WHEN avg(ridership) FILTER (WHERE isodow(transit_date) < 6) <> 0
            THEN avg(ridership) FILTER (WHERE isodow(transit_date) >= 6)
               / avg(ridership) FILTER (WHERE isodow(transit_date) < 6) END AS ratio
FROM daily WHERE ridership IS NOT NULL GROUP BY 1
"""

PAYMENT_PIVOT_PER_COMPLEX_SQL = f"""{_CLEAN}
SELECT station_complex,
       sum(ridership) FILTER (WHERE payment_method = 'contactless') AS contactless,
       sum(ridership) FILTER (WHERE payment_method = 'magstripe') AS magstripe,
       sum(ridership) FILTER (WHERE payment_method NOT IN ('contactless', 'magstripe')) AS other,
       sum(ridership) AS total
FROM clean GROUP BY 1
"""

RIDERSHIP_OUTLIERS_IQR_SQL = f"""{_HOURLY}, q AS (
  SELECT station_complex, quantile_cont(ridership, 0.25) AS q1, quantile_cont(ridership, 0.75) AS q3
  FROM hourly GROUP BY 1)
SELECT h.station_complex, h.transit_timestamp, h.ridership, q.q1, q.q3
FROM hourly h JOIN q USING (station_complex)
WHERE h.ridership < q.q1 - 3 * (q.q3 - q.q1) OR h.ridership > q.q3 + 3 * (q.q3 - q.q1)
"""
