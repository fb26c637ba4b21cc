"""Approximate, sampled and model-based analyses: error bounds and held-out accuracy."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from farebox.plans import approx, base
from tests.compare import assert_same_rows
from tests.conftest import duck_for


def _clean_sql(con, sql):
    return con.execute(f"WITH clean AS ({base.CLEAN_RIDERSHIP_SQL}) {sql}").fetchall()


def test_distinct_complexes_within_five_percent(spark, data_dir):
    exact = dict(_clean_sql(duck_for(data_dir),
                            "SELECT CAST(CAST(transit_timestamp AS DATE) AS TIMESTAMP), count(DISTINCT station_complex) "
                            "FROM clean GROUP BY 1"))
    got = {r.transit_date: r.complexes for r in approx.approx_distinct_complexes_per_day(spark, data_dir).collect()}
    assert got.keys() == exact.keys()
    for d, n in exact.items():
        assert abs(got[d] - n) <= 0.05 * n


def test_hourly_quantiles_rank_bounds(spark, data_dir):
    rows = _clean_sql(duck_for(data_dir),
                      "SELECT station_complex, sum(ridership) FROM clean WHERE ridership IS NOT NULL "
                      "GROUP BY station_complex, transit_timestamp")
    sums = {}
    for c, v in rows:
        sums.setdefault(c, []).append(v)
    got = {r.station_complex: r for r in approx.approx_hourly_quantiles_per_complex(spark, data_dir).collect()}
    assert got.keys() == sums.keys()
    for c, vals in sums.items():
        vals.sort()
        n = len(vals)
        assert got[c].hours == n
        for q, v in ((0.5, got[c].p50), (0.9, got[c].p90)):
            assert v in vals
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            # Some rank of v lies within 0.01 n (plus one for the discrete rank) of q n.
            assert lo - 1 <= q * n + 0.01 * n + 1 and hi + 1 >= q * n - 0.01 * n - 1


def test_heavy_complexes_match_exact_sql(spark, data_dir):
    assert_same_rows(approx.approx_heavy_complexes(spark, data_dir), duck_for(data_dir), approx.APPROX_HEAVY_COMPLEXES_SQL)


def test_sample_is_stable_and_within_four_standard_errors(spark, odd_dir):
    got = approx.sampled_monthly_ridership(spark, odd_dir)
    again = approx.sampled_monthly_ridership(spark, odd_dir)
    assert sorted(got.collect()) == sorted(again.collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        other_layout = approx.sampled_monthly_ridership(spark, odd_dir).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert sorted(other_layout) == sorted(got.collect())
    exact = _clean_sql(duck_for(odd_dir),
                       "SELECT CAST(date_trunc('month', transit_timestamp) AS TIMESTAMP), "
                       "coalesce(sum(ridership), 0), coalesce(sum(ridership * ridership), 0) FROM clean GROUP BY 1")
    est = {r.month: r.estimate for r in got.collect()}
    p = 0.01
    for month, total, squares in exact:
        se = math.sqrt(squares * (1 - p) / p)
        assert abs(est.get(month, 0.0) - total) <= 4 * se + 1e-9


def _daily(spark, values):
    return spark.createDataFrame(values, "station_complex string, transit_date timestamp_ntz, ridership double")
