"""Column parsers against a brute-force Python reading of the same text."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from farebox import functions as fx

GEOMETRY_TEXTS = [
    '{"type":"Point","coordinates":[-73.936156,40.841503]}',
    '{"type":"Point","coordinates":[0,-0.5]}',
    '{"type":"Point","coordinates":[1e2,-2.5E-1]}',
    '{"type": "Point", "coordinates": [-73.9, 40.7]}',
    '{"coordinates":[1.5,2],"type":"Point"}',
    '{"type":"Point","coordinates":[]}',
    '{"type":"Point"}',
    '{"type":"Point","coordinates":[01,2]}',
    '{"type":"Point","coordinates":[1,2,3]}',
    '{"type":"Point","coordinates":[1]}',
    '{"type":"LineString","coordinates":[[1,2],[3,4]]}',
    '{"type":"Point","coordinates":[1,2]',
    '{"type":"Point","coordinates":null}',
    '{"type":"Point","coordinates":"oops"}',
    '{"type":"Point","coordinates":["1","2"]}',
    '{"type":"Point","coordinates":[[1,2],[3,4]]}',
    '{"type":"Point","coordinates":[null,null]}',
    '{"type":"Point","coordinates":[1,2]} and more',
    ' { "type" : "Point" , "coordinates" : [ 1.50 , 2 ] } ',
    "not json",
    "",
    "null",
    " null ",
    None,
]


def expected_point(text):
    """(kind, x, y) as a plain JSON reading gives it."""
    if text is None or text.strip() == "null":
        return "missing", None, None
    try:
        doc = json.loads(text)
    except ValueError:
        return "bad", None, None
    if not isinstance(doc, dict) or doc.get("type") != "Point":
        return "bad", None, None
    coords = doc.get("coordinates")
    if coords is None or coords == []:
        return "point", None, None
    if not isinstance(coords, list) or len(coords) != 2 or not all(type(x) in (int, float) for x in coords):
        return "bad", None, None
    return "point", float(coords[0]), float(coords[1])


@pytest.fixture(scope="module")
def geometry(spark):
    return spark.createDataFrame([(i, t) for i, t in enumerate(GEOMETRY_TEXTS)], "i int, g string")


def test_geojson_point_matches_plain_json_reading(geometry):
    rows = geometry.select(
        "i",
        fx.geojson_point("g").alias("p"),
        fx.geojson_point("g", empty_when_missing=True).alias("q"),
        fx.geojson_point_bad("g").alias("bad"),
    ).collect()
    assert len(rows) == len(GEOMETRY_TEXTS)
    for r in rows:
        text = GEOMETRY_TEXTS[r["i"]]
        kind, x, y = expected_point(text)
        assert r["bad"] == (kind == "bad"), text
        if kind == "point":
            assert (r["p"]["x"], r["p"]["y"], r["p"]["srid"]) == (x, y, 4326), text
            assert r["q"] == r["p"], text
        elif kind == "missing":
            assert r["p"] is None, text
            assert (r["q"]["x"], r["q"]["y"], r["q"]["srid"]) == (None, None, 4326), text
        else:
            assert r["p"] is None and r["q"] is None, text


def test_compact_and_json_routes_give_the_same_doubles(spark):
    texts = ["-73.936156", "40.841503", "0.1", "-0", "123456789.123456789", "1e-7"]
    rows = [(f'{{"type":"Point","coordinates":[{t},{t}]}}', f'{{"type": "Point", "coordinates": [{t}, {t}]}}') for t in texts]
    df = spark.createDataFrame(rows, "compact string, spaced string")
    out = df.select(fx.geojson_point("compact").alias("a"), fx.geojson_point("spaced").alias("b")).collect()
    for r, t in zip(out, texts):
        assert r["a"] == r["b"]
        assert r["a"]["x"] == float(t)


def test_yes_no_and_numbers(spark):
    cases = [(" Yes ", True, False), ("n", False, False), ("TRUE", True, False), ("off", False, False),
             ("maybe", None, True), ("", None, True), (None, None, False)]
    df = spark.createDataFrame([(t,) for t, _, _ in cases], "t string")
    got = df.select(fx.yes_no("t").alias("v"), fx.yes_no_bad("t").alias("bad")).collect()
    assert [(r["v"], r["bad"]) for r in got] == [(v, b) for _, v, b in cases]

    nums = [(" 12.5 ", 12.5, False), ("1e3", 1000.0, False), ("abc", None, True), (None, None, False)]
    df = spark.createDataFrame([(t,) for t, _, _ in nums], "t string")
    got = df.select(fx.to_double("t").alias("v"), fx.to_double_bad("t").alias("bad")).collect()
    assert [(r["v"], r["bad"]) for r in got] == [(v, b) for _, v, b in nums]


def test_day_start_keeps_wall_clock(spark):
    df = spark.createDataFrame([("2024-03-10T02:30:00",)], "t string").select(
        fx.day_start(fx.to_timestamp_ntz("t")).alias("d")
    )
    assert str(df.collect()[0]["d"]) == "2024-03-10 00:00:00"
    assert dict(df.dtypes)["d"] == "timestamp_ntz"


def test_any_true_is_three_valued(spark):
    df = spark.createDataFrame([(True, None), (False, None), (False, False), (None, None)], "a boolean, b boolean")
    assert [r[0] for r in df.select(fx.any_true("a", "b")).collect()] == [True, None, False, None]
