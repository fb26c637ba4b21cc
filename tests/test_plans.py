"""Plan shapes the jobs rely on for scale: broadcasts, pruned scans, no Python stages."""

from __future__ import annotations

from farebox.plans import daily, slices

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_broadcasts_the_profile_and_stays_in_the_jvm(spark, small_dir):
    plan = plan_text(daily.daily_ridership_historical_provider(spark, small_dir))
    assert "BroadcastHashJoin" in plan
    assert not any(node in plan for node in PYTHON_NODES)


def test_flagship_combines_map_side_before_the_key_shuffle(spark, small_dir):
    plan = plan_text(daily.daily_ridership_historical_provider(spark, small_dir))
    assert "partial_min_by" in plan
    assert "partial_sum" in plan


def test_newest_rows_histogram_reads_two_columns(spark, small_dir):
    plan = plan_text(slices.newest_rows_since_cutoff(spark, small_dir))
    assert "ReadSchema: struct<src_seq:bigint,transit_timestamp:string>" in plan
    assert not any(node in plan for node in PYTHON_NODES)
