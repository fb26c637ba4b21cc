"""Dated tables: which files a write touches, and what readers see; all rows are made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from farebox.plans import loads
from farebox.sinks.store import SUBWAY_RIDERSHIP, TransitStore


@pytest.fixture
def store(spark):
    by_day = TransitStore.scratch(spark, period="day")
    by_day.ensure_tables()
    return by_day


def rows(spark, values: list[tuple[str, str, float | None]]):
    df = spark.createDataFrame(values, "at string, station_complex string, ridership double")
    key = [F.col("at").cast("timestamp_ntz").alias("transit_timestamp"), "station_complex"]
    return df.select(*key, F.lit("card").alias("payment_method"), F.lit("full").alias("fare_class_category"), "ridership")


def contents(store) -> set[tuple]:
    return {(str(r.transit_timestamp.date()), r.station_complex, r.ridership) for r in store.table(SUBWAY_RIDERSHIP).collect()}


def files(store) -> dict[str, set[str]]:
    found = {}
    for path in store.table(SUBWAY_RIDERSHIP).inputFiles():
        found.setdefault(path.split("piece=")[1][:10], set()).add(path)
    return found


def test_an_upsert_reads_and_writes_its_days_only(spark, store):
    first = [("2024-01-01 05:00", "A", 1.0), ("2024-01-02 05:00", "A", 2.0), ("2024-01-03 05:00", "A", 3.0)]
    store.append_by_name(SUBWAY_RIDERSHIP, rows(spark, first))
    before, earlier_reader = files(store), store.table(SUBWAY_RIDERSHIP)
    assert len(store.table(SUBWAY_RIDERSHIP, {"2024-01-02"}).inputFiles()) == 1
    plan = store.table(SUBWAY_RIDERSHIP, {"2024-01-02"})._jdf.queryExecution().executedPlan().toString()
    assert "2024-01-02_" in plan and "2024-01-03_" not in plan

    store.upsert(SUBWAY_RIDERSHIP, rows(spark, [("2024-01-02 05:00", "A", None), ("2024-01-02 06:00", "B", 7.0)]))
    after = files(store)
    assert {day for day in before if before[day] != after[day]} == {"2024-01-02"}
    now = {("2024-01-01", "A", 1.0), ("2024-01-02", "A", None), ("2024-01-02", "B", 7.0), ("2024-01-03", "A", 3.0)}
    assert contents(store) == now
    assert spark.table(store.qualified(SUBWAY_RIDERSHIP)).count() == 4
    # A reader that began before the upsert still reads what it began with.
    assert {r.ridership for r in earlier_reader.collect()} == {1.0, 2.0, 3.0}

    store.insert_skip_conflicts(SUBWAY_RIDERSHIP, rows(spark, [("2024-01-03 05:00", "A", 9.0), ("2024-01-04 05:00", "A", 4.0)]))
    assert contents(store) == now | {("2024-01-04", "A", 4.0)}
    with pytest.raises(ValueError):
        store.replace_periods(SUBWAY_RIDERSHIP, rows(spark, [("2024-01-05 05:00", "A", 1.0)]), {"2024-01-01"})
    assert contents(store) == now | {("2024-01-04", "A", 4.0)}


def test_the_aggregate_follows_changed_days(spark, store):
    profile = spark.createDataFrame([("A", True, False), ("B", None, True)], "station_complex string, historical boolean, provider_available boolean")

    def totals() -> set[tuple]:
        return {(str(r.transit_date.date()), r.historical, r.ridership) for r in loads.update_stored_aggregate(store, profile).collect()}

    store.append_by_name(SUBWAY_RIDERSHIP, rows(spark, [("2024-01-01 05:00", "A", 1.0), ("2024-01-02 05:00", "A", 2.0)]))
    assert totals() == {("2024-01-01", True, 1.0), ("2024-01-02", True, 2.0)}
    store.upsert(SUBWAY_RIDERSHIP, rows(spark, [("2024-01-02 05:00", "A", 5.0), ("2024-01-02 05:00", "B", 6.0)]))
    pieces = store.pieces(SUBWAY_RIDERSHIP) | {loads.coverage_version(profile)}
    assert store.changed_periods("daily_ridership_historical_provider", pieces) == {"2024-01-02"}
    wanted = {("2024-01-01", True, 1.0), ("2024-01-02", True, 5.0), ("2024-01-02", None, 6.0)}
    assert totals() == wanted == totals()
    # Other flags change every day.
    profile = profile.where("station_complex = 'A'")
    assert totals() == {("2024-01-01", True, 1.0), ("2024-01-02", True, 5.0)}


def test_a_history_that_was_not_filled_is_filled_by_the_next_run(spark, odd_dir, monkeypatch):
    store = TransitStore.scratch(spark)

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as broken:
        broken.setattr(TransitStore, "_write_pieces", stop)
        with pytest.raises(InterruptedError):
            loads.seed_history(spark, odd_dir, store)
    assert not store.exists(SUBWAY_RIDERSHIP)
    loads.seed_history(spark, odd_dir, store)
    assert store.table(SUBWAY_RIDERSHIP).count() > 1000


def test_served_days_hold_the_feed_and_other_days_stay(spark, store):
    store.append_by_name(SUBWAY_RIDERSHIP, rows(spark, [("2024-01-01 05:00", "A", 1.0), ("2024-01-02 05:00", "A", 2.0), ("2024-01-02 05:00", "B", 2.0)]))
    record = '{"transit_timestamp":"%s","station_complex":"%s","payment_method":"card","fare_class_category":"full","ridership":"%s"}'
    revised = record % ("2024-01-02T05:00:00.000", "A", "8"), record % ("2024-01-02T05:00:00.000", "A", "9")
    rejected = record % ("2024-01-01T05:00:00.000", "A", "many")
    body = f"[{','.join((*revised, rejected))}]"
    pages = spark.createDataFrame([(1, "feed", 0, 1000, body)], "page_id long, resource_id string, page_offset long, page_size int, body string")
    pages = pages.withColumn("fetched_at", F.current_timestamp())
    wanted = {("2024-01-01", "A", 1.0), ("2024-01-02", "A", 8.0)}
    for _ in range(2):
        loads.replace_served_days(store, pages)
        assert contents(store) == wanted
    assert store.rejects(SUBWAY_RIDERSHIP).count() == 1
