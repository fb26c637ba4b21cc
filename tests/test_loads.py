"""Keyed loads, the stored aggregate, feed ingest and corrections.

Loads are compared with reference SQL where SQL can state the result; the
batch-ordered corrections are compared with a brute-force replay in Python
that applies one batch after another to a dictionary.
"""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from farebox.plans import base, loads
from farebox.plans.daily import daily_by_status
from farebox.sinks.store import DAILY_AGGREGATE, SUBWAY_RIDERSHIP, WIFI_LOCATIONS, KeyViolation, TransitStore
from tests.compare import assert_same_rows, normalized, spark_rows
from tests.conftest import duck_for

KEY = ["transit_timestamp", "station_complex", "payment_method", "fare_class_category"]


@pytest.mark.parametrize(
    "plan,sql",
    [
        (loads.load_wifi_locations, loads.LOAD_WIFI_LOCATIONS_SQL),
        (loads.load_subway_ridership, loads.LOAD_SUBWAY_RIDERSHIP_SQL),
        (loads.full_reload_and_refresh, loads.FULL_RELOAD_AND_REFRESH_SQL),
        (loads.refresh_daily_ridership_view, loads.REFRESH_DAILY_RIDERSHIP_VIEW_SQL),
    ],
    ids=["load_wifi_locations", "load_subway_ridership", "full_reload_and_refresh", "refresh_view"],
)
def test_loads_match_reference_sql(spark, data_dir, plan, sql):
    assert_same_rows(plan(spark, data_dir), duck_for(data_dir), sql)


def test_rerun_adds_nothing_and_full_reload_reruns(spark, odd_dir):
    store = TransitStore.scratch(spark)
    first = normalized(spark_rows(loads.full_reload_and_refresh(spark, odd_dir, store))[0])
    wifi_rows = store.table(WIFI_LOCATIONS).count()
    rejects = store.rejects(SUBWAY_RIDERSHIP).count(), store.rejects(WIFI_LOCATIONS).count()
    loads.load_wifi_locations(spark, odd_dir, store)
    loads.load_subway_ridership(spark, odd_dir, store)
    assert store.table(WIFI_LOCATIONS).count() == wifi_rows
    assert (store.rejects(SUBWAY_RIDERSHIP).count(), store.rejects(WIFI_LOCATIONS).count()) == rejects
    again = normalized(spark_rows(loads.full_reload_and_refresh(spark, odd_dir, store))[0])
    assert first == again
    assert store.rejects(SUBWAY_RIDERSHIP).count() > 0


def _seed(con):
    rows = con.execute(f"SELECT * FROM ({base.CLEAN_RIDERSHIP_SQL})").fetchall()
    cols = [d[0] for d in con.description]
    return {tuple(r[cols.index(k)] for k in KEY): dict(zip(cols, r)) for r in rows}


def _corrections(con):
    return con.execute(
        """SELECT correction_id, batch_id, transit_timestamp AS ts_raw,
                  try_cast(trim(transit_timestamp) AS TIMESTAMP) AS ts,
                  station_complex, payment_method, fare_class_category,
                  ridership AS r_raw, try_cast(trim(ridership) AS DOUBLE) AS r,
                  transfers AS t_raw, try_cast(trim(transfers) AS DOUBLE) AS t
           FROM ridership_corrections ORDER BY correction_id"""
    ).fetchall()


def _row_ok(c):
    _, _, ts_raw, ts, sc, pm, fc, r_raw, r, t_raw, t = c
    return (
        ts_raw is not None and ts is not None and sc is not None and pm is not None and fc is not None
        and (r_raw is None or r is not None) and (t_raw is None or t is not None)
    )


def _new_row(key, r, t):
    row = {c: None for c in base.schemas.RIDERSHIP_COLUMNS}
    row.update(dict(zip(KEY, key)))
    row["ridership"], row["transfers"] = r, t
    return row


def _as_rows(table):
    out = []
    for row in table.values():
        g = row["georeference"]
        g = (None, None, None) if g is None else (g["x"], g["y"], g["srid"])
        out.append(tuple(row[c] for c in base.schemas.RIDERSHIP_COLUMNS if c != "georeference") + g)
    return normalized(out)


def test_upsert_matches_batch_replay(spark, data_dir):
    con = duck_for(data_dir)
    table = _seed(con)
    batches = {}
    for c in _corrections(con):
        batches.setdefault(c[1], []).append(c)
    for b in sorted(batches):
        rows = batches[b]
        keys = [(c[3], c[4], c[5], c[6]) for c in rows]
        if not all(_row_ok(c) for c in rows) or len(set(keys)) != len(keys):
            continue
        for c, k in zip(rows, keys):
            if k in table:
                table[k]["ridership"], table[k]["transfers"] = c[8], c[10]
            else:
                table[k] = _new_row(k, c[8], c[10])
    got = loads.upsert_ridership_corrections(spark, data_dir)
    assert normalized(spark_rows(got)[0]) == _as_rows(table)


def test_append_skip_conflicts_matches_replay(spark, data_dir):
    con = duck_for(data_dir)
    table = _seed(con)
    for c in _corrections(con):
        k = (c[3], c[4], c[5], c[6])
        if _row_ok(c) and None not in (c[8], c[10]) and k not in table:
            table[k] = _new_row(k, c[8], c[10])
    got = loads.append_corrections_skip_conflicts(spark, data_dir)
    assert normalized(spark_rows(got)[0]) == _as_rows(table)


def test_corrections_audit_matches_replay(spark, data_dir):
    con = duck_for(data_dir)
    table = _seed(con)
    batches, want = {}, []
    for c in _corrections(con):
        batches.setdefault(c[1], []).append(c)
    for b in sorted(batches):
        rows = batches[b]
        keys = [(c[3], c[4], c[5], c[6]) for c in rows]
        if not all(_row_ok(c) for c in rows) or len(set(keys)) != len(keys):
            want += [(c[0], b, "rejected", None, None, None, None) for c in rows]
            continue
        for c, k in zip(rows, keys):
            old = table.get(k)
            want.append((c[0], b, "update" if old else "insert",
                         old["ridership"] if old else None, old["transfers"] if old else None, c[8], c[10]))
        for c, k in zip(rows, keys):
            if k in table:
                table[k]["ridership"], table[k]["transfers"] = c[8], c[10]
            else:
                table[k] = _new_row(k, c[8], c[10])
    got = loads.corrections_audit(spark, data_dir)
    assert normalized(spark_rows(got)[0]) == normalized(want)


def test_ingest_feed_pages_matches_replay(spark, data_dir):
    con = duck_for(data_dir)
    table = _seed(con)
    pages = con.execute("SELECT page_id, resource_id, page_offset, body FROM feed_pages ORDER BY page_id").fetchall()
    latest = {}
    for pid, res, off, body in pages:
        latest[(res, off)] = (pid, body)
    stop = {}
    for (res, off), (_, body) in latest.items():
        if json.loads(body) == []:
            stop[res] = min(stop.get(res, off), off)
    recs = []
    for (res, off), (_, body) in sorted(latest.items(), key=lambda kv: (kv[0][1], kv[0][0])):
        if res in stop and off >= stop[res]:
            continue
        recs += json.loads(body)
    # Validate and type each record with DuckDB's casts, then replay first-wins.
    import pandas as pd

    fields = base.schemas.RIDERSHIP_FIELDS
    pdf = pd.DataFrame(
        [{f: (json.dumps(r.get(f), separators=(",", ":")) if f == "georeference" and r.get(f) is not None
              else r.get(f)) for f in fields} for r in recs]
    )
    pdf.insert(0, "src_seq", range(len(pdf)))
    con.register("feed_records", pdf)
    typed = con.execute(base.CLEAN_RIDERSHIP_SQL.replace("FROM ridership_records", "FROM feed_records")
                        .replace("AND ts >= TIMESTAMP '2024-01-01 00:00:00'", "")).fetchall()
    cols = [d[0] for d in con.description]
    for r in typed:
        row = dict(zip(cols, r))
        k = tuple(row[c] for c in KEY)
        if k not in table:
            table[k] = row
    got = loads.ingest_feed_pages(spark, data_dir)
    assert normalized(spark_rows(got)[0]) == _as_rows(table)


def test_upsert_semantics_on_a_small_table(spark):
    store = TransitStore.scratch(spark)
    store.ensure_tables()
    ts = F.lit("2024-01-01 00:00:00").cast("timestamp_ntz")

    def rows(pairs):
        df = spark.createDataFrame(pairs, "station_complex string, ridership double")
        return df.select(ts.alias("transit_timestamp"), "station_complex", F.lit("pm").alias("payment_method"),
                         F.lit("fc").alias("fare_class_category"), "ridership")

    store.append_by_name(SUBWAY_RIDERSHIP, rows([("1", 1.0), ("2", 2.0)]))
    store.upsert(SUBWAY_RIDERSHIP, rows([("2", None), ("3", 3.0)]))
    got = {r.station_complex: r.ridership for r in store.table(SUBWAY_RIDERSHIP).collect()}
    assert got == {"1": 1.0, "2": None, "3": 3.0}
    with pytest.raises(KeyViolation):
        store.upsert(SUBWAY_RIDERSHIP, rows([("3", 4.0), ("3", 5.0)]))
    with pytest.raises(KeyViolation):
        store.insert_skip_conflicts(SUBWAY_RIDERSHIP, rows([(None, 4.0)]))
    assert {r.station_complex: r.ridership for r in store.table(SUBWAY_RIDERSHIP).collect()} == got
    # A column absent from the batch keeps its stored value.
    store.upsert(SUBWAY_RIDERSHIP, rows([("1", 9.0)]).drop("ridership").withColumn("transfers", F.lit(7.0)))
    one = store.table(SUBWAY_RIDERSHIP).where("station_complex = '1'").first()
    assert (one.ridership, one.transfers) == (1.0, 7.0)


def test_correction_impact_adds_up_to_the_corrected_aggregate(spark, data_dir):
    from farebox.plans import daily

    before = {(r.transit_date, r.historical, r.provider_available): r.ridership or 0.0
              for r in daily.daily_ridership_historical_provider(spark, data_dir).collect()}
    for r in loads.correction_impact_daily(spark, data_dir).collect():
        k = (r.transit_date, r.historical, r.provider_available)
        before[k] = before.get(k, 0.0) + r.ridership_change
    store = TransitStore.scratch(spark)
    corrected = loads.upsert_ridership_corrections(spark, data_dir, store)
    after = {(r.transit_date, r.historical, r.provider_available): r.ridership or 0.0
             for r in daily.daily_by_status(corrected, base.station_complex_profile_of(spark, data_dir)).collect()}
    assert before.keys() == after.keys()
    for k in after:
        assert before[k] == pytest.approx(after[k])


def test_stored_values_are_those_of_the_callers_transform(spark, small_dir):
    def shout(pdf):
        # The point default has been applied by now, and typing has not.
        assert pdf["georeference"].notna().all()
        return pdf.assign(borough=pdf["borough"].str.upper(), verizon="Yes")

    got = loads.custom_transform_load(spark, small_dir, shout)
    plain = base.load_coverage_rows(spark, small_dir)
    want = plain.withColumn("borough", F.upper("borough")).withColumn("verizon", F.lit(True))
    rows = normalized(spark_rows(got.drop("verizon"))[0])
    # A record whose own flag cannot be read is valid once the transform has set it.
    assert set(normalized(spark_rows(want.drop("verizon"))[0])) <= set(rows) and rows
    assert got.where("not verizon or verizon is null").count() == 0


def test_all_api_feeds_are_stored_in_one_write(spark, tmp_path):
    # Made-up pages: both feeds serve one key, and each has a record of its own.
    def record(hour, ridership):
        return (f'{{"transit_timestamp":"2024-01-01T0{hour}:00:00.000","station_complex":"A","payment_method":"p",'
                f'"fare_class_category":"f","ridership":"{ridership}"}}')

    pages = [(0, "a", 0, 10, f"[{record(1, 1)},{record(2, 2)}]"), (1, "b", 0, 10, f"[{record(1, 9)},{record(3, 3)}]")]
    frame = spark.createDataFrame(pages, "page_id long, resource_id string, page_offset long, page_size int, body string")
    frame.withColumn("fetched_at", F.lit("2024-01-02").cast("timestamp_ntz")).write.parquet(f"{tmp_path}/feed_pages.parquet")
    spark.createDataFrame([], loads.schemas.RAW_WIFI).coalesce(1).write.parquet(f"{tmp_path}/wifi_records.parquet")
    store = TransitStore.scratch(spark)
    loads.api_reload_and_refresh(spark, str(tmp_path), store)
    assert sorted(r.ridership for r in store.table("subway_ridership").collect()) == [1, 2, 3]
    assert len(store.pieces("subway_ridership")) == 1
