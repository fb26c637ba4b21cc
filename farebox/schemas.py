"""Wire and table schemas of the two transit feeds, and their natural keys.

Every feed arrives as text.  Each dataset therefore has two schemas: the raw
schema, all nullable strings plus ``src_seq`` (the arrival position that decides
which copy of a key wins), and the typed schema of the stored table.
"""

from __future__ import annotations

from pyspark.sql import types as T

POINT = T.StructType(
    [
        T.StructField("x", T.DoubleType()),
        T.StructField("y", T.DoubleType()),
        T.StructField("srid", T.IntegerType()),
    ]
)

# Ridership wire fields, in feed order.
RIDERSHIP_FIELDS = [
    "transit_timestamp",
    "transit_mode",
    "station_complex_id",
    "station_complex",
    "borough",
    "payment_method",
    "fare_class_category",
    "ridership",
    "transfers",
    "latitude",
    "longitude",
    "georeference",
]
RIDERSHIP_KEY = ["transit_timestamp", "station_complex", "payment_method", "fare_class_category"]

# Station coverage wire fields, in feed order; ``at_t`` is stored as ``att``.
WIFI_FIELDS = [
    "station_complex",
    "station_name",
    "lines",
    "historical",
    "borough",
    "county",
    "latitude",
    "longitude",
    "wifi_available",
    "at_t",
    "sprint",
    "t_mobile",
    "verizon",
    "location",
    "georeference",
]
WIFI_KEY = ["station_complex", "station_name", "lines"]
WIFI_FLAGS = ["historical", "wifi_available", "at_t", "sprint", "t_mobile", "verizon"]
CARRIERS = ["att", "sprint", "t_mobile", "verizon"]


def raw_schema(fields: list[str]) -> T.StructType:
    """All-text schema of a feed, led by the arrival position."""
    return T.StructType(
        [T.StructField("src_seq", T.LongType())]
        + [T.StructField(f, T.StringType()) for f in fields]
    )


RAW_RIDERSHIP = raw_schema(RIDERSHIP_FIELDS)
RAW_WIFI = raw_schema(WIFI_FIELDS)

# A landed page record: the wire fields as text, no arrival position yet.
PAGE_RECORD = T.StructType([T.StructField(f, T.StringType()) for f in RIDERSHIP_FIELDS])

RIDERSHIP_TABLE = T.StructType(
    [
        T.StructField("transit_timestamp", T.TimestampNTZType()),
        T.StructField("transit_mode", T.StringType()),
        T.StructField("station_complex_id", T.StringType()),
        T.StructField("station_complex", T.StringType()),
        T.StructField("borough", T.StringType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("fare_class_category", T.StringType()),
        T.StructField("ridership", T.DoubleType()),
        T.StructField("transfers", T.DoubleType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("georeference", POINT),
    ]
)

WIFI_TABLE = T.StructType(
    [
        T.StructField("station_complex", T.StringType()),
        T.StructField("station_name", T.StringType()),
        T.StructField("lines", T.StringType()),
        T.StructField("historical", T.BooleanType()),
        T.StructField("borough", T.StringType()),
        T.StructField("county", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("wifi_available", T.BooleanType()),
        T.StructField("att", T.BooleanType()),
        T.StructField("sprint", T.BooleanType()),
        T.StructField("t_mobile", T.BooleanType()),
        T.StructField("verizon", T.BooleanType()),
        T.StructField("location", T.StringType()),
        T.StructField("georeference", POINT),
    ]
)

DAILY_AGGREGATE = T.StructType(
    [
        T.StructField("transit_date", T.TimestampNTZType()),
        T.StructField("historical", T.BooleanType()),
        T.StructField("provider_available", T.BooleanType()),
        T.StructField("ridership", T.DoubleType()),
    ]
)

RIDERSHIP_COLUMNS = [f.name for f in RIDERSHIP_TABLE.fields]
WIFI_COLUMNS = [f.name for f in WIFI_TABLE.fields]

# Rejected records, one row each, with the first failing column.
QUARANTINE = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("src_seq", T.LongType()),
        T.StructField("column", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("raw_value", T.StringType()),
    ]
)
