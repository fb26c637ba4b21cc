"""The cleaned datasets most analyses start from.

* ``clean_ridership``: typed, validated ridership at or after the cutoff, one
  row per natural key (earliest arrival wins).  No row cap.
* ``coverage_rows``: station coverage records as the Wi-Fi load stores them
  (name filled, ``at_t`` renamed, empty-point default, flags parsed, rejects
  dropped, earliest arrival per key).
* ``station_complex_profile``: per complex, whether any station is historical
  and whether any station has a cellular carrier.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox import functions as fx
from farebox import schemas
from farebox.operators.cleaning import (
    RIDERSHIP_SPEC,
    WIFI_SPEC,
    cast_with_rejects,
    default_empty_point,
    quarantine,
    valid_rows,
    wifi_wire_fixes,
)
from farebox.operators.dedup import first_per_key
from farebox.operators.joins import broadcast_if_small
from farebox.operators.slicing import filter_since
from farebox.sinks.store import TransitStore
from farebox.sources.tables import read_ridership_records, read_wifi_records

# Both pipelines load ridership from the first hour of 2024 onwards.
RIDERSHIP_CUTOFF = "2024-01-01T00:00:00"
# The clean rows are a result, not a stored table; only their rejected records are stored under this name.
CLEAN_RIDERSHIP = "clean_ridership"


def typed_ridership(raw: DataFrame) -> DataFrame:
    """Ridership records typed, with ``src_seq`` and the ``_reject`` tag."""
    return cast_with_rejects(raw, RIDERSHIP_SPEC)


def clean_ridership_with_seq(raw: DataFrame, cutoff: str | None = RIDERSHIP_CUTOFF) -> DataFrame:
    """Valid ridership since ``cutoff``, earliest arrival per key, ``src_seq`` kept."""
    typed = typed_ridership(raw)
    if cutoff is not None:
        # Rows before the cutoff are out of scope: drop them before the
        # validity checks run on them.
        typed = filter_since(typed, "transit_timestamp", cutoff)
    return first_per_key(valid_rows(typed), schemas.RIDERSHIP_KEY)


def clean_ridership(raw: DataFrame, cutoff: str | None = RIDERSHIP_CUTOFF) -> DataFrame:
    """Clean ridership rows in the stored table's columns."""
    return clean_ridership_with_seq(raw, cutoff).select(*schemas.RIDERSHIP_COLUMNS)


def ridership_quarantine(raw: DataFrame, cutoff: str | None = RIDERSHIP_CUTOFF) -> DataFrame:
    """Rejected ridership records; rows before the cutoff are out of scope, not rejected."""
    typed = typed_ridership(raw)
    if cutoff is not None:
        ts = F.col("transit_timestamp")
        typed = typed.where(ts.isNull() | (ts >= F.lit(cutoff).cast("timestamp_ntz")))
    return quarantine(typed, "ridership")


def typed_coverage(raw: DataFrame, keep: tuple[str, ...] = ("src_seq",)) -> DataFrame:
    """Coverage records through the wire fixes and typing, with ``_reject`` and the ``keep`` columns."""
    fixed = default_empty_point(wifi_wire_fixes(raw), "georeference")
    return cast_with_rejects(fixed, WIFI_SPEC, keep)


def coverage_rows_with_seq(raw: DataFrame) -> DataFrame:
    return first_per_key(valid_rows(typed_coverage(raw)), schemas.WIFI_KEY)


def coverage_rows(raw: DataFrame) -> DataFrame:
    """Coverage rows as stored in the Wi-Fi locations table."""
    return coverage_rows_with_seq(raw).select(*schemas.WIFI_COLUMNS)


def station_complex_profile(coverage: DataFrame) -> DataFrame:
    """Per complex: historical, provider_available (three-valued ORs) and station count."""
    return coverage.groupBy("station_complex").agg(
        F.bool_or("historical").alias("historical"),
        F.bool_or(fx.any_true(*schemas.CARRIERS)).alias("provider_available"),
        F.count(F.lit(1)).alias("stations"),
    )


def load_clean_ridership(spark: SparkSession, data_dir: str, cutoff: str | None = RIDERSHIP_CUTOFF) -> DataFrame:
    return clean_ridership(read_ridership_records(spark, data_dir), cutoff)


def load_coverage_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage_rows(read_wifi_records(spark, data_dir))


def load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_complex_profile(load_coverage_rows(spark, data_dir))


def profile_for_join(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """The profile's ``station_complex`` and ``columns``, broadcast when small.

    A profile has at most one row per coverage record, so the raw coverage
    table's footer row count bounds its size.
    """
    profile = load_profile(spark, data_dir).select("station_complex", *columns)
    return broadcast_if_small(profile, bound=read_wifi_records(spark, data_dir))


def clean_ridership_rows(spark: SparkSession, data_dir: str, store: TransitStore | None = None) -> DataFrame:
    """Typed, validated, deduplicated ridership since 2024-01-01, without a row cap.

    The store's ``clean_ridership_rejects`` gets every rejected record with its reason.
    """
    store = store or TransitStore.scratch(spark)
    store.create_namespaces()
    store.write_rejects(CLEAN_RIDERSHIP, ridership_quarantine(read_ridership_records(spark, data_dir)))
    return load_clean_ridership(spark, data_dir)


def station_complex_profile_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station complex: historical and provider flags, and its kept station count."""
    return load_profile(spark, data_dir)


# Reference SQL (DuckDB, raw tables registered as views under their names)
# stating the same results; tests compare the plans above with it.

_FLAG_TRUE = "('y','ye','yes','t','tr','tru','true','on','1')"
_FLAG_FALSE = "('n','no','f','fa','fal','fals','false','of','off','0')"


def _sql_flag(c: str) -> str:
    return (
        f"CASE WHEN lower(trim({c})) IN {_FLAG_TRUE} THEN true "
        f"WHEN lower(trim({c})) IN {_FLAG_FALSE} THEN false END"
    )


def _sql_flag_ok(c: str) -> str:
    return f"({c} IS NULL OR lower(trim({c})) IN {_FLAG_TRUE} OR lower(trim({c})) IN {_FLAG_FALSE})"


def _sql_num_ok(c: str) -> str:
    return f"({c} IS NULL OR try_cast(trim({c}) AS DOUBLE) IS NOT NULL)"


def _sql_geo_kind(c: str) -> str:
    numbers = "('UBIGINT', 'BIGINT', 'DOUBLE')"
    return (
        f"CASE WHEN {c} IS NULL OR trim({c}) = 'null' THEN 'missing' "
        f"WHEN NOT json_valid({c}) THEN 'bad' "
        f"WHEN json_extract_string({c}, '$.type') IS DISTINCT FROM 'Point' THEN 'bad' "
        f"WHEN coalesce(json_type({c}, '$.coordinates'), 'NULL') = 'NULL' THEN 'point' "
        f"WHEN json_type({c}, '$.coordinates') <> 'ARRAY' THEN 'bad' "
        f"WHEN json_array_length({c}, '$.coordinates') = 0 THEN 'point' "
        f"WHEN json_array_length({c}, '$.coordinates') = 2 AND json_type({c}, '$.coordinates[0]') IN {numbers} "
        f"AND json_type({c}, '$.coordinates[1]') IN {numbers} THEN 'point' "
        "ELSE 'bad' END"
    )


def _sql_point(c: str) -> str:
    return (
        f"struct_pack(x := CAST(json_extract({c}, '$.coordinates[0]') AS DOUBLE), "
        f"y := CAST(json_extract({c}, '$.coordinates[1]') AS DOUBLE), srid := 4326)"
    )


CLEAN_RIDERSHIP_SQL = f"""
WITH typed AS (
  SELECT *, try_cast(trim(transit_timestamp) AS TIMESTAMP) AS ts, {_sql_geo_kind('georeference')} AS geo_kind
  FROM ridership_records
)
SELECT ts AS transit_timestamp, transit_mode, station_complex_id, station_complex, borough,
       payment_method, fare_class_category,
       try_cast(trim(ridership) AS DOUBLE) AS ridership,
       try_cast(trim(transfers) AS DOUBLE) AS transfers,
       try_cast(trim(latitude) AS DOUBLE) AS latitude,
       try_cast(trim(longitude) AS DOUBLE) AS longitude,
       CASE WHEN geo_kind = 'point' THEN {_sql_point('georeference')} END AS georeference
FROM typed
WHERE ts IS NOT NULL AND station_complex IS NOT NULL AND payment_method IS NOT NULL
  AND fare_class_category IS NOT NULL
  AND {_sql_num_ok('ridership')} AND {_sql_num_ok('transfers')}
  AND {_sql_num_ok('latitude')} AND {_sql_num_ok('longitude')} AND geo_kind <> 'bad'
  AND ts >= TIMESTAMP '2024-01-01 00:00:00'
QUALIFY row_number() OVER (
  PARTITION BY ts, station_complex, payment_method, fare_class_category ORDER BY src_seq) = 1
"""


def coverage_rows_sql(table: str, apart: str = "") -> str:
    """The coverage rows of ``table``; rows that differ in the ``apart`` columns (each with a comma) load apart."""
    return f"""
WITH filled AS (
  SELECT *, coalesce(station_name, station_complex) AS station_name_filled,
         {_sql_geo_kind('georeference')} AS geo_kind
  FROM {table}
)
SELECT {apart} station_complex, station_name_filled AS station_name, lines,
       {_sql_flag('historical')} AS historical, borough, county,
       try_cast(trim(latitude) AS DOUBLE) AS latitude,
       try_cast(trim(longitude) AS DOUBLE) AS longitude,
       {_sql_flag('wifi_available')} AS wifi_available, {_sql_flag('at_t')} AS att,
       {_sql_flag('sprint')} AS sprint, {_sql_flag('t_mobile')} AS t_mobile,
       {_sql_flag('verizon')} AS verizon, location,
       CASE WHEN geo_kind = 'point' THEN {_sql_point('georeference')}
            ELSE struct_pack(x := CAST(NULL AS DOUBLE), y := CAST(NULL AS DOUBLE), srid := 4326) END
         AS georeference
FROM filled
WHERE station_complex IS NOT NULL AND station_name_filled IS NOT NULL AND lines IS NOT NULL
  AND {_sql_flag_ok('historical')} AND {_sql_flag_ok('wifi_available')} AND {_sql_flag_ok('at_t')}
  AND {_sql_flag_ok('sprint')} AND {_sql_flag_ok('t_mobile')} AND {_sql_flag_ok('verizon')}
  AND {_sql_num_ok('latitude')} AND {_sql_num_ok('longitude')} AND geo_kind <> 'bad'
QUALIFY row_number() OVER (PARTITION BY {apart} station_complex, station_name_filled, lines ORDER BY src_seq) = 1
"""


COVERAGE_ROWS_SQL = coverage_rows_sql("wifi_records")

STATION_COMPLEX_PROFILE_SQL = f"""
SELECT station_complex, bool_or(historical) AS historical,
       bool_or(att OR sprint OR t_mobile OR verizon) AS provider_available,
       count(*) AS stations
FROM ({COVERAGE_ROWS_SQL}) coverage
GROUP BY station_complex
"""
