"""Daily and monthly ridership aggregates against their reference SQL."""

from __future__ import annotations

import pytest

from farebox.plans import base, daily
from tests.compare import assert_same_rows
from tests.conftest import duck_for

CASES = [
    (base.clean_ridership_rows, base.CLEAN_RIDERSHIP_SQL),
    (base.station_complex_profile_of, base.STATION_COMPLEX_PROFILE_SQL),
    (daily.daily_ridership_historical_provider, daily.DAILY_RIDERSHIP_HISTORICAL_PROVIDER_SQL),
    (daily.unmatched_ridership_complexes, daily.UNMATCHED_RIDERSHIP_COMPLEXES_SQL),
    (daily.daily_ridership_by_complex, daily.DAILY_RIDERSHIP_BY_COMPLEX_SQL),
    (daily.daily_ridership_by_borough, daily.DAILY_RIDERSHIP_BY_BOROUGH_SQL),
    (daily.hourly_ridership_profile, daily.HOURLY_RIDERSHIP_PROFILE_SQL),
    (daily.payment_method_daily_share, daily.PAYMENT_METHOD_DAILY_SHARE_SQL),
    (daily.fare_class_monthly_totals, daily.FARE_CLASS_MONTHLY_TOTALS_SQL),
    (daily.monthly_ridership_status_rollup, daily.MONTHLY_RIDERSHIP_STATUS_ROLLUP_SQL),
    (daily.transfer_rate_by_complex, daily.TRANSFER_RATE_BY_COMPLEX_SQL),
    (daily.historical_share_monthly, daily.HISTORICAL_SHARE_MONTHLY_SQL),
]


@pytest.mark.parametrize("plan,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, plan, sql):
    n = assert_same_rows(plan(spark, data_dir), duck_for(data_dir), sql)
    assert n > 0


def test_flagship_total_equals_matched_clean_total(spark, odd_dir):
    from pyspark.sql import functions as F

    agg = daily.daily_ridership_historical_provider(spark, odd_dir).agg(F.sum("ridership")).first()[0]
    names = base.station_complex_profile_of(spark, odd_dir).select("station_complex")
    matched = (
        base.clean_ridership_rows(spark, odd_dir).join(names, "station_complex").agg(F.sum("ridership")).first()[0]
    )
    assert agg == pytest.approx(matched)
