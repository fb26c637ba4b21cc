"""Raw slices, landed-page flattening and the paged-window rules."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from farebox.plans import slices
from tests.compare import assert_same_rows
from tests.conftest import duck_for

CASES = [
    (slices.ordered_row_slice, slices.ORDERED_ROW_SLICE_SQL),
    (slices.newest_rows_since_cutoff, slices.NEWEST_ROWS_SINCE_CUTOFF_SQL),
    (slices.first_row_per_key, slices.FIRST_ROW_PER_KEY_SQL),
]


@pytest.mark.parametrize("plan,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, plan, sql):
    assert_same_rows(plan(spark, data_dir), duck_for(data_dir), sql)


def _canonical_geo(df):
    # Nested GeoJSON may be re-serialised with other spacing; compare parsed.
    return df.withColumn("georeference", F.to_json(F.from_json("georeference", "type string, coordinates array<double>")))


def test_feed_records_from_pages(spark, data_dir):
    con = duck_for(data_dir)
    got = _canonical_geo(slices.feed_records_from_pages(spark, data_dir))
    rows = con.execute(slices.FEED_RECORDS_FROM_PAGES_SQL).fetchall()
    exp = []
    for r in rows:
        g = r[-1]
        if g is not None:
            d = json.loads(g)
            g = json.dumps({"type": d.get("type"), "coordinates": [float(x) for x in d.get("coordinates", [])]},
                           separators=(",", ":"))
        exp.append(tuple(r[:-1]) + (g,))
    got_rows = []
    for r in got.collect():
        g = r[-1]
        if g is not None:
            d = json.loads(g)
            g = json.dumps({"type": d.get("type"), "coordinates": [float(x) for x in d.get("coordinates") or []]},
                           separators=(",", ":"))
        got_rows.append(tuple(r[:-1]) + (g,))
    def key(t):
        return (t[0], t[3])
    assert sorted(got_rows, key=key) == sorted(exp, key=key)


def _pages(spark, offsets_rows, size=10, empty_at=(), refetch=()):
    base = dt.datetime(2025, 1, 1)
    rows, pid = [], 0
    for off, n in offsets_rows:
        body = json.dumps([{"transit_timestamp": f"r{off + i}"} for i in range(n)])
        rows.append((pid, "res", off, size, base + dt.timedelta(seconds=pid), body))
        pid += 1
    for off in empty_at:
        rows.append((pid, "res", off, size, base + dt.timedelta(seconds=pid), "[]"))
        pid += 1
    for off, n in refetch:
        body = json.dumps([{"transit_timestamp": f"late{off + i}"} for i in range(n)])
        rows.append((pid, "res", off, size, base + dt.timedelta(seconds=pid), body))
        pid += 1
    return spark.createDataFrame(
        rows, "page_id long, resource_id string, page_offset long, page_size int, fetched_at timestamp_ntz, body string"
    )


# Page bodies made up for the tests: broken neighbours, a cut-off record, numbers in unusual spellings.
BROKEN_BODIES = [
    '[{"ridership":12.50,"transfers":1e3,"borough":"a, \\"{5}\\": 7"},5,{"ridership":-0.10,"georeference":{"type":"Point","coordinates":[1.50,2]}}]',
    '[{"ridership":"1"}, {"ridership":2},{"ridership":3,"bor',
    '[{"ridership":1 2},{"ridership":"7"}, null]',
    '{"error":true',
    " [ ] ",
]


@pytest.mark.parametrize("n", [0, 1, 5, 17, 40, 1000])
@pytest.mark.parametrize("block", [1, 3, 1 << 20])
def test_newest_rows_matches_a_full_sort(spark, n, block):
    from farebox.operators.slicing import newest_rows

    # One hot hour holds most rows; sequence numbers have gaps; two rows lack a timestamp.
    hot = [(seq, "2024-01-02 05:00:00") for seq in range(0, 60, 2)]
    rest = [(100 + i, f"2024-01-0{1 + i % 3} 0{i % 4}:00:00") for i in range(12)]
    nulls = [(200, None), (201, None)]
    data = hot + rest + nulls
    df = spark.createDataFrame(data, "src_seq long, ts string").withColumn("ts", F.col("ts").cast("timestamp_ntz"))
    got = [(r.src_seq, r["rank"]) for r in newest_rows(df, n, "ts", seq_block=block).orderBy("rank").collect()]
    ordered = sorted((r for r in data if r[1] is not None), key=lambda r: (-int(r[1].replace("-", "").replace(":", "").replace(" ", "")), r[0]))
    want = [(seq, i + 1) for i, (seq, _) in enumerate(ordered[:n])]
    assert got == want


def test_first_per_key_sorts_only_after_the_shuffle(spark):
    from farebox.operators.dedup import first_per_key

    df = spark.createDataFrame([(1, "a", 3), (2, "a", 1), (3, None, 2), (4, None, 5)], "v int, k string, seq long")
    first = first_per_key(df, ["k"], ("seq",))
    assert sorted(r.v for r in first.collect()) == [2, 3]
    plan = first._jdf.queryExecution().sparkPlan().toString()
    assert "RepartitionBy" in plan or "Exchange" in plan
    before_shuffle = plan.split("Exchange")[-1]
    assert "Sort" not in before_shuffle and "WindowGroupLimit" not in before_shuffle
