"""Column expressions that type the feeds' text.

Every parser comes in two parts: the typed value, and a ``*_bad`` predicate that
is true when non-null text fails to parse.  Keeping the two apart lets a load
quarantine a record with its reason instead of failing the job, while staying a
plain JVM expression inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from farebox.functions.json_text import is_whole

# Accepted Yes/No spellings after trimming and lower-casing: the prefixes of
# "yes" and "true", "on" and "1" are true; the prefixes of "no" and "false",
# "of", "off" and "0" are false.
TRUE_TOKENS = ["y", "ye", "yes", "t", "tr", "tru", "true", "on", "1"]
FALSE_TOKENS = ["n", "no", "f", "fa", "fal", "fals", "false", "of", "off", "0"]

SRID_WGS84 = 4326

# GeoJSON geometry as far as a point needs it.
_GEOJSON = "type string, coordinates array<double>"

# Compact GeoJSON Point text as feeds send it, '{"type":"Point","coordinates":[x,y]}'
# with JSON numbers x and y.  Such text is recognised by one anchored regular
# expression and its numbers are cut out with string functions; any other
# spelling (spaces, key order, other types) goes through the JSON parser.  Both
# routes give the same doubles for the same digits.
_JSON_NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
_POINT_PREFIX = '{"type":"Point","coordinates":['
_POINT_SUFFIX = "]}"
_COMPACT_POINT = r'^\{"type":"Point","coordinates":\[' + _JSON_NUMBER + "," + _JSON_NUMBER + r"\]\}$"
_COMPACT_EMPTY_POINT = '{"type":"Point","coordinates":[]}'
# The same geometry with its coordinates left as text, to tell none from unreadable ones.
_GEOJSON_TEXT = "type string, coordinates string"
_NO_OR_TWO_NUMBERS = r"^\[(?:" + _JSON_NUMBER + "," + _JSON_NUMBER + r")?\]$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _flag_token(c: Column | str) -> Column:
    return F.lower(F.trim(_col(c)))


def yes_no(c: Column | str) -> Column:
    """Yes/No text as a boolean, ignoring case and outer spaces; NULL stays NULL.

    Text outside the accepted spellings also gives NULL; ``yes_no_bad`` tells
    the two apart.
    """
    token = _flag_token(c)
    return F.when(token.isin(TRUE_TOKENS), F.lit(True)).when(
        token.isin(FALSE_TOKENS), F.lit(False)
    )


def yes_no_bad(c: Column | str) -> Column:
    """True when the text is present but is not an accepted Yes/No spelling."""
    return _col(c).isNotNull() & ~_flag_token(c).isin(TRUE_TOKENS + FALSE_TOKENS)


def to_double(c: Column | str) -> Column:
    """Decimal text as a double, ignoring outer spaces; unparsable text gives NULL."""
    return F.trim(_col(c)).try_cast("double")


def to_double_bad(c: Column | str) -> Column:
    return _col(c).isNotNull() & to_double(c).isNull()


def to_timestamp_ntz(c: Column | str) -> Column:
    """ISO wall-clock text as a timestamp without zone, ignoring outer spaces."""
    return F.trim(_col(c)).try_cast("timestamp_ntz")


def to_timestamp_bad(c: Column | str) -> Column:
    return _col(c).isNotNull() & to_timestamp_ntz(c).isNull()


def _geo_missing(c: Column) -> Column:
    # SQL NULL, or the JSON literal null sent as text.
    return c.isNull() | (F.trim(c) == "null")


def geojson_kind(c: Column | str) -> Column:
    """How geometry text reads: ``compact``, ``json``, ``empty``, ``missing`` or ``bad``.

    ``compact`` is the feeds' own Point spelling with two coordinates, ``json``
    any other Point with none or two coordinates, ``empty`` the compact Point
    without coordinates, ``missing`` SQL NULL or the text ``null``; anything
    else is ``bad``.  Only a text that is neither compact, missing nor empty
    reaches the JSON parser.
    """
    c = _col(c)
    parsed = F.from_json(c, _GEOJSON_TEXT)
    coords = parsed["coordinates"]
    is_point = (parsed["type"] == "Point") & (coords.isNull() | coords.rlike(_NO_OR_TWO_NUMBERS)) & is_whole(c)
    return (
        F.when(c.rlike(_COMPACT_POINT), F.lit("compact"))
        .when(_geo_missing(c), F.lit("missing"))
        .when(c == _COMPACT_EMPTY_POINT, F.lit("empty"))
        .when(F.coalesce(is_point, F.lit(False)), F.lit("json"))
        .otherwise(F.lit("bad"))
    )


def point_of_kind(c: Column | str, kind: Column, empty_when_missing: bool = False) -> Column:
    """The typed ``struct<x, y, srid>`` of geometry text whose ``geojson_kind`` is ``kind``."""
    c = _col(c)
    inner = c.substr(F.lit(len(_POINT_PREFIX) + 1), F.length(c) - len(_POINT_PREFIX) - len(_POINT_SUFFIX))
    coords = F.from_json(c, _GEOJSON)["coordinates"]

    def point(x: Column, y: Column) -> Column:
        return F.struct(x.cast("double").alias("x"), y.cast("double").alias("y"), F.lit(SRID_WGS84).alias("srid"))

    none = F.lit(None)
    out = (
        F.when(kind == "compact", point(F.substring_index(inner, ",", 1), F.substring_index(inner, ",", -1)))
        .when(kind == "empty", point(none, none))
        .when(kind == "json", point(F.get(coords, 0), F.get(coords, 1)))
    )
    if empty_when_missing:
        out = out.when(kind == "missing", point(none, none))
    return out


def geojson_point(c: Column | str, empty_when_missing: bool = False) -> Column:
    """GeoJSON Point text as ``struct<x, y, srid>`` with x the longitude.

    A Point without coordinates is the empty point (NULL x and y, SRID 4326).
    Missing geometry (NULL or the text ``null``) gives the empty point when
    ``empty_when_missing`` is set and NULL otherwise.  Other geometry types and
    unparsable text give NULL; ``geojson_point_bad`` flags them.
    """
    return point_of_kind(c, geojson_kind(c), empty_when_missing)


def geojson_point_bad(c: Column | str) -> Column:
    """True when geometry text is present but is not a GeoJSON Point."""
    return geojson_kind(c) == "bad"


def day_start(ts: Column | str) -> Column:
    """Midnight of a wall-clock timestamp's day, still without zone.

    Casting through DATE never consults the session time zone, so a day whose
    local midnight is skipped by daylight saving still starts at 00:00.
    """
    return _col(ts).cast("date").cast("timestamp_ntz")


def month_start(ts: Column | str) -> Column:
    """First day of the calendar month at midnight, without zone."""
    return F.trunc(_col(ts).cast("date"), "month").cast("timestamp_ntz")


def week_start(ts: Column | str) -> Column:
    """Monday 00:00 of the calendar week, without zone."""
    return F.trunc(_col(ts).cast("date"), "week").cast("timestamp_ntz")


def iso_day_of_week(ts: Column | str) -> Column:
    """1 for Monday through 7 for Sunday."""
    return (F.weekday(_col(ts).cast("date")) + 1).cast("int")


def any_true(*cols: Column | str) -> Column:
    """Three-valued OR: true if any is true, NULL if none is true and one is NULL."""
    out = _col(cols[0])
    for c in cols[1:]:
        out = out | _col(c)
    return out
