"""Coverage analyses and ranking/window analyses against their reference SQL."""

from __future__ import annotations

import pytest

from farebox.plans import coverage, rankings
from tests.compare import assert_same_rows
from tests.conftest import duck_for

CASES = [
    (coverage.carrier_coverage_by_borough, coverage.CARRIER_COVERAGE_BY_BOROUGH_SQL),
    (coverage.complexes_without_provider, coverage.COMPLEXES_WITHOUT_PROVIDER_SQL),
    (coverage.wifi_without_carrier, coverage.WIFI_WITHOUT_CARRIER_SQL),
    (coverage.ridership_by_carrier, coverage.RIDERSHIP_BY_CARRIER_SQL),
    (rankings.top_complexes_per_month, rankings.TOP_COMPLEXES_PER_MONTH_SQL),
    (rankings.peak_hour_per_complex, rankings.PEAK_HOUR_PER_COMPLEX_SQL),
    (rankings.busiest_day_per_borough, rankings.BUSIEST_DAY_PER_BOROUGH_SQL),
    (rankings.daily_complex_rank, rankings.DAILY_COMPLEX_RANK_SQL),
    (rankings.week_over_week_change, rankings.WEEK_OVER_WEEK_CHANGE_SQL),
    (rankings.rolling_7day_ridership, rankings.ROLLING_7DAY_RIDERSHIP_SQL),
    (rankings.cumulative_ridership_since_cutoff, rankings.CUMULATIVE_RIDERSHIP_SINCE_CUTOFF_SQL),
    (rankings.weekday_weekend_ratio, rankings.WEEKDAY_WEEKEND_RATIO_SQL),
    (rankings.payment_pivot_per_complex, rankings.PAYMENT_PIVOT_PER_COMPLEX_SQL),
    (rankings.ridership_outliers_iqr, rankings.RIDERSHIP_OUTLIERS_IQR_SQL),
]


@pytest.mark.parametrize("plan,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, plan, sql):
    assert_same_rows(plan(spark, data_dir), duck_for(data_dir), sql)
