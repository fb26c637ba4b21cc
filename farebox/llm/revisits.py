"""Resolves not-modified revisits of a web archive to the responses they stand for.

A crawler that gets "304 Not Modified" stores a revisit record without a body.
The page it means is the latest earlier full response of the same canonical URL,
if the validators (entity tag, or else modification date) agree.  The resolved
record has that response's body and headers, updated by the headers that a 304
may change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Headers that describe the body or the connection: a 304 never changes the stored ones.
FIXED_HEADERS = [
    "connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive",
    "proxy-authenticate", "proxy-connection", "te", "trailer", "transfer-encoding", "upgrade",
]


def canonical_url(url: Column) -> Column:
    """Host in lower case without ``www.`` and default port, path, and sorted query.

    The scheme, the fragment, ``utm_`` parameters and a final slash go.  A null stays null.
    """
    bare = F.regexp_replace(F.regexp_replace(F.trim(url), "#.*$", ""), "^[A-Za-z][A-Za-z0-9+.-]*://", "")
    host = F.lower(F.regexp_extract(bare, "^[^/?]*", 0))
    host = F.regexp_replace(F.regexp_replace(host, "^www\\.", ""), ":(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(bare, "^[^/?]*([^?]*)", 1), "/+$", "")
    query = F.split(F.regexp_extract(bare, "\\?(.*)$", 1), "&")
    kept = F.array_join(F.array_sort(F.filter(query, lambda p: (p != "") & ~p.startswith("utm_"))), "&")
    return F.concat(host, path, F.when(kept != "", F.concat(F.lit("?"), kept)).otherwise(""))


def _header(headers: Column, name: str) -> Column:
    # The value of the first header of that name, or null.
    return F.nullif(F.regexp_extract(headers, f"(?im)^{name}:[ \\t]*(?:W/)?(.*?)[ \\t]*\\r?$", 1), F.lit(""))


def _lines(headers: Column) -> Column:
    return F.filter(F.split(F.coalesce(headers, F.lit("")), "\r?\n"), lambda line: line.contains(":"))


def _name(line: Column) -> Column:
    return F.lower(F.trim(F.substring_index(line, ":", 1)))


def merged_headers(stored: Column, update: Column) -> Column:
    """The stored header lines, with those that a 304 may change replaced by its own."""
    new = F.filter(_lines(update), lambda line: ~_name(line).isin(FIXED_HEADERS))
    names = F.transform(new, _name)
    old = F.filter(_lines(stored), lambda line: ~F.array_contains(names, _name(line)))
    return F.array_join(F.concat(old, new), "\r\n")


def resolve_revisits(records: DataFrame) -> DataFrame:
    """One row per revisit: ``record_id, target_uri, captured_at, outcome, response_id, headers, payload``.

    ``records`` has ``record_id, record_type, target_uri, captured_at, status,
    headers, payload``; types other than ``response`` and ``revisit`` are passed
    over, and only responses of status 200 count as full.  ``outcome`` is
    ``resolved``, ``changed`` if the validators disagree, or ``unknown`` without an
    earlier response; then headers are the revisit's own and payload is null.  A
    response captured at the same moment is not earlier; of two captured together
    the one with the greater id counts.  Revisits without URL or time stay unknown.
    """
    event = records.where(F.col("record_type").isin("response", "revisit")).select(
        "record_id",
        (F.col("record_type") == "revisit").alias("is_revisit"),
        canonical_url(F.col("target_uri")).alias("url"),
        F.col("captured_at").alias("at"),
        F.date_trunc("day", "captured_at").alias("day"),
        _header(F.col("headers"), "etag").alias("etag"),
        _header(F.col("headers"), "last-modified").alias("modified"),
        F.coalesce((F.col("record_type") == "response") & (F.col("status") == 200), F.lit(False)).alias("full"),
    )
    dated = event.where("url is not null and at is not null and (full or is_revisit)")
    dated = dated.withColumn("response", F.when(F.col("full"), F.struct("at", "record_id", "etag", "modified")))
    # A busy URL is searched day by day; a day without an earlier response takes over the last one of the days before.
    days = dated.where("full").groupBy("url", "day").agg(F.max("response").alias("latest"))
    revisited = dated.where("is_revisit").select("url", "day").distinct()
    before = Window.partitionBy("url").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.join(revisited, ["url", "day"], "full").select(
        "url", "day", F.last("latest", ignorenulls=True).over(before).alias("carried")
    )
    so_far = Window.partitionBy("url", "day").orderBy("at", "full", "record_id").rowsBetween(Window.unboundedPreceding, 0)
    same_day = dated.withColumn("earlier", F.last("response", ignorenulls=True).over(so_far)).where("is_revisit")
    found = same_day.join(carried, ["url", "day"], "left").withColumn("earlier", F.coalesce("earlier", "carried"))
    agrees = F.when(
        F.col("etag").isNotNull() & F.col("earlier.etag").isNotNull(), F.col("etag") == F.col("earlier.etag")
    ).otherwise(F.coalesce(F.col("modified") == F.col("earlier.modified"), F.lit(True)))
    outcome = F.when(F.col("earlier").isNull(), "unknown").when(agrees, "resolved").otherwise("changed")
    matches = found.select("record_id", outcome.alias("outcome"), F.col("earlier.record_id").alias("response_id")).distinct()
    # Bodies move once, to the revisits that need them.
    revisits = records.where("record_type = 'revisit'").select("record_id", "target_uri", "captured_at", F.col("headers").alias("own"))
    revisits = revisits.join(matches, "record_id", "left").withColumn("outcome", F.coalesce("outcome", F.lit("unknown")))
    bodies = records.where("record_type = 'response' and status = 200").select(
        F.col("record_id").alias("_body_id"), F.col("headers").alias("stored"), "payload"
    )
    wanted = F.when(F.col("outcome") == "resolved", F.col("response_id"))
    headers = F.when(F.col("outcome") == "resolved", merged_headers(F.col("stored"), F.col("own"))).otherwise(F.col("own"))
    return revisits.join(bodies, wanted == F.col("_body_id"), "left").select(
        "record_id", "target_uri", "captured_at", "outcome", "response_id", headers.alias("headers"), "payload"
    )
