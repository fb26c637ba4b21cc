"""Typing and validating feed records.

A ``TableSpec`` lists a stored table's columns in order with the kind of text
each one carries.  ``cast_with_rejects`` turns raw text into those types in one
projection and tags every record with its first failure, so a load can split
valid rows from a quarantine in the same pass instead of failing the job:

* a NULL key part (checked in key order) is ``null_key``;
* otherwise the first column, in table order, whose text does not parse is
  ``bad_timestamp``, ``bad_number``, ``bad_boolean`` or ``bad_geometry``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox import functions as fx
from farebox import schemas

EMPTY_POINT_TEXT = '{"type":"Point","coordinates":[]}'

_KIND_TYPE = {
    "text": "string",
    "boolean": "boolean",
    "double": "double",
    "timestamp": "timestamp_ntz",
    "point": "struct<x:double,y:double,srid:int>",
}
_REASON = {
    "boolean": "bad_boolean",
    "double": "bad_number",
    "timestamp": "bad_timestamp",
    "point": "bad_geometry",
}


@dataclass(frozen=True)
class TableSpec:
    """A keyed table: column kinds in table order, key, and wire names."""

    name: str
    columns: tuple[tuple[str, str], ...]
    key: tuple[str, ...]
    wire_names: dict[str, str] = field(default_factory=dict)

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    def wire_name(self, column: str) -> str:
        return self.wire_names.get(column, column)


RIDERSHIP_SPEC = TableSpec(
    name="subway_ridership",
    columns=(
        ("transit_timestamp", "timestamp"),
        ("transit_mode", "text"),
        ("station_complex_id", "text"),
        ("station_complex", "text"),
        ("borough", "text"),
        ("payment_method", "text"),
        ("fare_class_category", "text"),
        ("ridership", "double"),
        ("transfers", "double"),
        ("latitude", "double"),
        ("longitude", "double"),
        ("georeference", "point"),
    ),
    key=tuple(schemas.RIDERSHIP_KEY),
)

WIFI_SPEC = TableSpec(
    name="wifi_locations",
    columns=(
        ("station_complex", "text"),
        ("station_name", "text"),
        ("lines", "text"),
        ("historical", "boolean"),
        ("borough", "text"),
        ("county", "text"),
        ("latitude", "double"),
        ("longitude", "double"),
        ("wifi_available", "boolean"),
        ("att", "boolean"),
        ("sprint", "boolean"),
        ("t_mobile", "boolean"),
        ("verizon", "boolean"),
        ("location", "text"),
        ("georeference", "point"),
    ),
    key=tuple(schemas.WIFI_KEY),
    wire_names={"att": "at_t"},
)


def typed_value(kind: str, c: Column) -> Column:
    if kind == "text":
        return c
    if kind == "boolean":
        return fx.yes_no(c)
    if kind == "double":
        return fx.to_double(c)
    if kind == "timestamp":
        return fx.to_timestamp_ntz(c)
    if kind == "point":
        return fx.geojson_point(c)
    raise ValueError(f"unknown column kind {kind!r}")


def _failure(column: str, reason: str, raw: Column) -> Column:
    return F.struct(
        F.lit(column).alias("column"),
        F.lit(reason).alias("reason"),
        raw.cast("string").alias("raw_value"),
    )


def _raw(name: str) -> str:
    return f"__raw_{name}"


def cast_with_rejects(df: DataFrame, spec: TableSpec, keep: tuple[str, ...] = ("src_seq",)) -> DataFrame:
    """Typed table columns plus ``_reject`` (NULL for a valid record).

    Columns absent from the input become NULL of their type, as when a page
    lacks a field.  Columns named in ``keep`` pass through untouched.

    Each text is parsed once: a first projection holds the parsed values (for
    geometry, how the text reads) next to their raw text, and a second derives
    the typed columns and the first failure from them (a parsed value that is
    NULL for present text failed).
    """
    present = set(df.columns)
    kept = [k for k in keep if k in present]
    parsed = [F.col(k) for k in kept]
    for name, kind in spec.columns:
        if name not in present:
            continue
        c = F.col(name)
        if kind == "text":
            parsed.append(c)
            continue
        parsed.append(c.alias(_raw(name)))
        parsed.append((fx.geojson_kind(c) if kind == "point" else typed_value(kind, c)).alias(name))
    staged = df.select(*parsed)

    kinds = dict(spec.columns)
    branches = [
        F.when(F.col(k if kinds[k] == "text" else _raw(k)).isNull(), _failure(spec.wire_name(k), "null_key", F.lit(None)))
        for k in spec.key
        if k in present
    ]
    out = [F.col(k) for k in kept]
    for name, kind in spec.columns:
        if name not in present:
            out.append(F.lit(None).cast(_KIND_TYPE[kind]).alias(name))
            continue
        if kind == "text":
            out.append(F.col(name))
            continue
        raw = F.col(_raw(name))
        if kind == "point":
            out.append(fx.point_of_kind(raw, F.col(name)).alias(name))
            bad = F.col(name) == "bad"
        else:
            out.append(F.col(name))
            bad = raw.isNotNull() & F.col(name).isNull()
        branches.append(F.when(bad, _failure(spec.wire_name(name), _REASON[kind], raw)))
    reject = F.coalesce(*branches) if branches else F.lit(None).cast("struct<column:string,reason:string,raw_value:string>")
    return staged.select(*out, reject.alias("_reject"))


def valid_rows(typed: DataFrame) -> DataFrame:
    return typed.where(F.col("_reject").isNull()).drop("_reject")


def quarantine(typed: DataFrame, source: Column | str, seq: str = "src_seq") -> DataFrame:
    """Rejected records: source, arrival position, first failing column, reason, raw text."""
    return typed.where(F.col("_reject").isNotNull()).select(
        (F.lit(source) if isinstance(source, str) else source).alias("source"),
        F.col(seq).cast("bigint").alias("src_seq"),
        F.col("_reject.column").alias("column"),
        F.col("_reject.reason").alias("reason"),
        F.col("_reject.raw_value").alias("raw_value"),
    )


def fill_from_column(df: DataFrame, target: str, source: str) -> DataFrame:
    """A NULL ``target`` takes ``source``; empty text stays as it is."""
    return df.withColumn(target, F.coalesce(F.col(target), F.col(source)))


def rename_column(df: DataFrame, old: str, new: str) -> DataFrame:
    """Move ``old`` to ``new``, replacing any existing ``new``."""
    if old not in df.columns:
        return df
    if new in df.columns:
        df = df.drop(new)
    return df.withColumnRenamed(old, new)


def default_empty_point(df: DataFrame, column: str) -> DataFrame:
    """Missing geometry (NULL or the text ``null``) becomes the empty-point text."""
    c = F.col(column)
    return df.withColumn(
        column, F.when(c.isNull() | (F.trim(c) == "null"), F.lit(EMPTY_POINT_TEXT)).otherwise(c)
    )


def wifi_wire_fixes(df: DataFrame) -> DataFrame:
    """The coverage feed's own record fixes: fill a missing station name, rename ``at_t``."""
    return rename_column(fill_from_column(df, "station_name", "station_complex"), "at_t", "att")


def null_key_parts(key: list[str] | tuple[str, ...], names: dict[str, str] | None = None) -> Column:
    """Comma-joined names of NULL key parts in key order, NULL when none is NULL."""
    names = names or {}
    parts = [F.when(F.col(k).isNull(), F.lit(names.get(k, k))) for k in key]
    joined = F.concat_ws(",", *parts)
    return F.when(joined != "", joined)
