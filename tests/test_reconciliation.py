"""Outcomes of records, completeness of months, and one name per complex."""

from __future__ import annotations

import pytest

from farebox.plans import base, daily, loads
from farebox.sinks.store import SUBWAY_RIDERSHIP, TransitStore
from tests.compare import normalized, spark_rows


def test_nightly_update_equals_a_full_computation_and_can_be_repeated(spark, odd_dir):
    store = TransitStore.scratch(spark)
    first = normalized(spark_rows(loads.nightly_ridership_update(spark, odd_dir, store))[0])
    fresh = daily.daily_by_status(store.table(SUBWAY_RIDERSHIP), base.station_complex_profile_of(spark, odd_dir))
    assert first == normalized(spark_rows(fresh)[0])
    rejects = store.rejects(SUBWAY_RIDERSHIP).count()
    assert normalized(spark_rows(loads.nightly_ridership_update(spark, odd_dir, store))[0]) == first
    assert store.rejects(SUBWAY_RIDERSHIP).count() == rejects
    assert store.rejects(SUBWAY_RIDERSHIP).where("source = 'correction batch' AND reason IS NOT NULL").count() > 0
