"""Loading the feeds into keyed tables and maintaining the stored aggregate.

``load_dataset`` is the generic load: optional empty-point default, optional
caller transform, typing, validation with a quarantine, earliest arrival per
key, then a skip-on-conflict insert (or an upsert).  The two feeds are
configurations of it.  ``full_reload_and_refresh`` is the end-to-end job:
recreate both tables, load both feeds (concurrently), define and refresh the
stored daily aggregate.

Every registered query of this module writes into a store of its own (see
``TransitStore.scratch``) unless a store is passed in, and returns what it
reads back from the stored table.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox import functions as fx
from farebox import schemas
from farebox.operators.cleaning import (
    RIDERSHIP_SPEC,
    WIFI_SPEC,
    TableSpec,
    cast_with_rejects,
    default_empty_point,
    quarantine,
    valid_rows,
    wifi_wire_fixes,
)
from farebox.operators.dedup import first_per_key
from farebox.plans.base import (
    CLEAN_RIDERSHIP_SQL,
    COVERAGE_ROWS_SQL,
    RIDERSHIP_CUTOFF,
    STATION_COMPLEX_PROFILE_SQL,
    clean_ridership,
    load_profile,
    station_complex_profile,
)
from farebox.plans.daily import daily_by_status
from farebox.plans.slices import DEFAULT_NEWEST_ROWS, newest_raw_rows
from farebox.session import cut_lineage
from farebox.sinks.store import DAILY_AGGREGATE, SUBWAY_RIDERSHIP, WIFI_LOCATIONS, TransitStore
from farebox.sources.http import coverage_api_scan, ridership_api_scan
from farebox.sources.pages import (
    latest_fetches,
    page_elements,
    page_source,
    pages_before_first_empty,
    record_fields,
    unreadable_elements,
)
from farebox.sources.tables import read_corrections, read_feed_pages, read_ridership_records, read_wifi_records

Transform = Callable[[DataFrame], DataFrame]


def pandas_row_transform(fn: Callable[[pd.DataFrame], pd.DataFrame]) -> Transform:
    """Wrap a row-local pandas frame function as a DataFrame transform (Arrow batches).

    Arrow batches are not feed pages, so ``fn`` must treat rows independently
    and keep the columns and their types.
    """

    def apply(df: DataFrame) -> DataFrame:
        def batches(it):
            for pdf in it:
                yield fn(pdf)

        return df.mapInPandas(batches, schema=df.schema)

    return apply


def load_dataset(
    store: TransitStore,
    raw: DataFrame,
    spec: TableSpec,
    table: str,
    transform: Transform | None = None,
    point_column: str | None = None,
    skip_on_conflict: bool = True,
    source: Column | str | None = None,
    order: tuple[str, ...] = ("src_seq",),
) -> DataFrame:
    """Load raw feed records into ``table``; returns the stored table.

    Order of steps: empty-point default on ``point_column``, the caller's
    ``transform``, typing and validation (rejects go to the quarantine table),
    earliest arrival per key, by ``order``, then skip-on-conflict insert or
    upsert.  ``source`` names the feed in the quarantine.
    """
    df = raw
    if point_column:
        df = default_empty_point(df, point_column)
    if transform is not None:
        df = df.transform(transform)
    # The quarantine and the insert both read the typed records: type them once.
    typed = cut_lineage(cast_with_rejects(df, spec, keep=order))
    store.write_rejects(table, quarantine(typed, table if source is None else source))
    batch = first_per_key(valid_rows(typed), list(spec.key), order).drop(*order)
    if skip_on_conflict:
        store.insert_skip_conflicts(table, batch, validated=True)
    else:
        store.upsert(table, batch)
    return store.table(table)


def load_wifi(store: TransitStore, raw: DataFrame, transform: Transform | None = None) -> DataFrame:
    """Station coverage: empty-point default, name fill and ``at_t`` rename, then the generic load."""
    hook = wifi_wire_fixes if transform is None else (lambda df: transform(wifi_wire_fixes(df)))
    return load_dataset(store, raw, WIFI_SPEC, WIFI_LOCATIONS, hook, "georeference", source="wifi")


def load_ridership(
    store: TransitStore,
    raw: DataFrame,
    cutoff: str | None = RIDERSHIP_CUTOFF,
    cap: int | None = DEFAULT_NEWEST_ROWS,
    source: Column | str = "ridership",
    order: tuple[str, ...] = ("src_seq",),
) -> DataFrame:
    """Ridership: records since ``cutoff``, the newest ``cap`` of them, then the generic load.

    The cutoff filters before the cap and the cap counts fetched records,
    before validation and deduplication, as a capped fetch of the feed would.
    """
    if cap is not None:
        raw = newest_raw_rows(raw, cap, cutoff).drop("rank")
    elif cutoff is not None:
        # Records without a readable timestamp go on to the quarantine.
        at = fx.to_timestamp_ntz("transit_timestamp")
        raw = raw.where(at.isNull() | (at >= F.lit(cutoff).cast("timestamp_ntz")))
    return load_dataset(store, raw, RIDERSHIP_SPEC, SUBWAY_RIDERSHIP, source=source, order=order)


def refresh_stored_aggregate(store: TransitStore) -> DataFrame:
    """Define the stored aggregate if absent and replace its contents in full."""
    pieces = store.pieces(SUBWAY_RIDERSHIP)
    profile = station_complex_profile(store.table(WIFI_LOCATIONS))
    store.refresh_aggregate(daily_by_status(store.table(SUBWAY_RIDERSHIP), profile))
    store.note_read(DAILY_AGGREGATE, pieces | {coverage_version(profile)})
    return store.table(DAILY_AGGREGATE)


def coverage_version(profile: DataFrame) -> tuple[str, str]:
    """A digest of the complexes' flags: with other flags, all of the aggregate is another one."""
    row = F.xxhash64("station_complex", "historical", "provider_available", F.col("historical").isNull(), F.col("provider_available").isNull())
    digest = profile.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.bit_xor(row), F.lit(0)).alias("x")).first()
    return "coverage", f"{digest.n}:{digest.x}"


def update_stored_aggregate(
    store: TransitStore, profile: DataFrame | None = None, source: str = SUBWAY_RIDERSHIP
) -> DataFrame:
    """Recompute the periods of the stored aggregate whose rows in ``source`` have changed since it was last brought up to date.

    The aggregate notes which partitions of the ridership table it was made of,
    so a run that stopped halfway leaves nothing out.  Other coverage flags
    change every period.  The result equals a full refresh.
    """
    profile = station_complex_profile(store.table(WIFI_LOCATIONS)) if profile is None else profile
    pieces = store.pieces(source)
    version = coverage_version(profile)
    store.define_aggregate()
    changed = store.changed_periods(DAILY_AGGREGATE, pieces | {version})
    if version[0] in changed:
        store.refresh_aggregate(daily_by_status(store.table(source), profile))
    elif changed:
        stored = store.table(DAILY_AGGREGATE)
        kept = stored.where(~store.period("transit_date").isin(changed))
        store.refresh_aggregate(kept.unionByName(daily_by_status(store.table(source, changed), profile)))
    if changed:
        store.note_read(DAILY_AGGREGATE, pieces | {version})
    return store.table(DAILY_AGGREGATE)


def reload_tables(
    store: TransitStore,
    coverage: DataFrame,
    feeds: dict[str, DataFrame],
    cutoff: str = RIDERSHIP_CUTOFF,
    cap: int | None = DEFAULT_NEWEST_ROWS,
    parallel: bool = True,
) -> DataFrame:
    """Recreate both tables, load coverage and ridership, define and refresh the aggregate.

    ``feeds`` holds the ridership records by feed name, from landed tables or
    from ``paged_scan``.  Feeds load in turn, so the first one with a key wins.
    """

    def load_feeds() -> None:
        for name, records in feeds.items():
            load_ridership(store, records, cutoff, cap, name)

    return reload_with(store, coverage, load_feeds, parallel)


def reload_with(store: TransitStore, coverage: DataFrame, load_feeds: Callable[[], object], parallel: bool = True) -> DataFrame:
    """``reload_tables`` with ridership loaded by ``load_feeds``."""
    store.reset_tables()
    jobs = [lambda: load_wifi(store, coverage), load_feeds]
    if parallel:
        # The two loads touch different tables; Spark runs their jobs side by side.
        with ThreadPoolExecutor(max_workers=2) as pool:
            for f in [pool.submit(j) for j in jobs]:
                f.result()
    else:
        for j in jobs:
            j()
    return refresh_stored_aggregate(store)


def run_full_reload(
    spark: SparkSession,
    data_dir: str,
    store: TransitStore,
    cutoff: str = RIDERSHIP_CUTOFF,
    cap: int | None = DEFAULT_NEWEST_ROWS,
    parallel: bool = True,
) -> DataFrame:
    """``reload_tables`` from the landed tables of ``data_dir``."""
    feeds = {"ridership": read_ridership_records(spark, data_dir)}
    return reload_tables(store, read_wifi_records(spark, data_dir), feeds, cutoff, cap, parallel)


# -- registered loads ------------------------------------------------------------


def load_wifi_locations(spark: SparkSession, data_dir: str, store: TransitStore | None = None) -> DataFrame:
    """Load raw coverage records into the keyed Wi-Fi locations table, skipping conflicting keys."""
    store = store or TransitStore.scratch(spark)
    store.ensure_tables()
    return load_wifi(store, read_wifi_records(spark, data_dir))


def load_subway_ridership(spark: SparkSession, data_dir: str, store: TransitStore | None = None) -> DataFrame:
    """Load the newest 200,000 ridership records since 2024-01-01 into the keyed ridership table."""
    store = store or TransitStore.scratch(spark)
    store.ensure_tables()
    return load_ridership(store, read_ridership_records(spark, data_dir))


def full_reload_and_refresh(spark: SparkSession, data_dir: str, store: TransitStore | None = None) -> DataFrame:
    """End-to-end run; returns the stored daily aggregate."""
    return run_full_reload(spark, data_dir, store or TransitStore.scratch(spark))


def api_reload_and_refresh(spark: SparkSession, data_dir: str, store: TransitStore | None = None) -> DataFrame:
    """Full reload through the paged API reader, without a row cap; returns the stored daily aggregate.

    Both reads end before a table is touched, so a failed request leaves the store as it was.
    All feeds load at once; of records with one key, the first by feed and place there is kept.
    """
    store = store or TransitStore.scratch(spark)
    coverage, records = coverage_api_scan(spark, data_dir), ridership_api_scan(spark, data_dir)
    feed, order = F.col("resource_id"), ("resource_id", "src_seq")
    return reload_with(store, coverage, lambda: load_ridership(store, records, cap=None, source=feed, order=order))


def refresh_daily_ridership_view(spark: SparkSession, data_dir: str, store: TransitStore | None = None) -> DataFrame:
    """Recompute the stored aggregate from the stored tables and swap it in; loads them first if absent."""
    store = store or TransitStore.scratch(spark)
    if not (store.exists(WIFI_LOCATIONS) and store.exists(SUBWAY_RIDERSHIP)):
        store.ensure_tables()
        load_wifi(store, read_wifi_records(spark, data_dir))
        load_ridership(store, read_ridership_records(spark, data_dir))
    return refresh_stored_aggregate(store)


def seed_history(spark: SparkSession, data_dir: str, store: TransitStore) -> None:
    """Start the ridership history as the clean, uncapped ridership, unless there is one.

    The table appears with its rows in it, so a run that stops here leaves none behind.
    """
    store.create_namespaces()
    if not store.exists(SUBWAY_RIDERSHIP):
        store.replace_contents(SUBWAY_RIDERSHIP, clean_ridership(read_ridership_records(spark, data_dir)))
    store.ensure_tables()


# Record order of a batch of pages: page offset, then position in the page.
FEED_ORDER = ("page_offset", "position", "resource_id")


def batch_pages(pages: DataFrame) -> DataFrame:
    """The landed pages a batch load reads.

    Per (resource, offset) the latest fetch counts; each resource is read in
    offset order up to, not including, its first empty page.
    """
    chosen = pages_before_first_empty(latest_fetches(pages)).select("page_id")
    return pages.join(chosen, "page_id", "left_semi")


def typed_feed(records: DataFrame) -> DataFrame:
    """Page records typed as the ridership table, with their place in the feed."""
    return cast_with_rejects(records, RIDERSHIP_SPEC, keep=("page_id", *FEED_ORDER))


def first_feed_records(typed: DataFrame) -> DataFrame:
    """Per key the first valid record in ``FEED_ORDER``, in the table's columns."""
    return first_per_key(valid_rows(typed), schemas.RIDERSHIP_KEY, FEED_ORDER).select(*schemas.RIDERSHIP_COLUMNS)


def typed_pages(store: TransitStore, pages: DataFrame) -> DataFrame:
    """The typed records of the pages that a batch load reads; what cannot be stored goes to the quarantine."""
    elements = cut_lineage(page_elements(batch_pages(pages)))
    typed = cut_lineage(typed_feed(record_fields(elements)))
    rejects = quarantine(typed, page_source(), "position").unionByName(unreadable_elements(elements))
    store.write_rejects(SUBWAY_RIDERSHIP, rejects)
    return typed


def ingest_pages(store: TransitStore, pages: DataFrame) -> DataFrame:
    """Append the landed pages' records whose key is new; rejects go to the quarantine."""
    store.insert_skip_conflicts(SUBWAY_RIDERSHIP, first_feed_records(typed_pages(store, pages)), validated=True)
    return store.table(SUBWAY_RIDERSHIP)


def replace_served_days(store: TransitStore, pages: DataFrame) -> DataFrame:
    """Every day for which the landed pages hold a valid record takes the pages' records, and no others.

    Revised and withdrawn records take effect that way.  All days change in one
    step; days that the pages do not serve keep their rows.
    """
    order = ("resource_id", "page_offset", "position")
    feed = first_per_key(valid_rows(typed_pages(store, pages)), schemas.RIDERSHIP_KEY, order)
    feed = cut_lineage(feed.select(*schemas.RIDERSHIP_COLUMNS))
    day = fx.day_start("transit_timestamp")
    periods = store.periods_in(SUBWAY_RIDERSHIP, feed)
    stored = store.table(SUBWAY_RIDERSHIP, periods).withColumn("_day", day)
    kept = stored.join(feed.select(day.alias("_day")).distinct(), "_day", "left_anti").drop("_day")
    if periods:
        store.replace_periods(SUBWAY_RIDERSHIP, kept.unionByName(feed), periods)
    return store.table(SUBWAY_RIDERSHIP)


def replace_feed_days(spark: SparkSession, data_dir: str, store: TransitStore | None = None) -> DataFrame:
    """Bring the ridership history into line with the landed feed, day by day."""
    store = store or TransitStore.scratch(spark)
    seed_history(spark, data_dir, store)
    return replace_served_days(store, read_feed_pages(spark, data_dir))


def ingest_feed_pages(spark: SparkSession, data_dir: str, store: TransitStore | None = None) -> DataFrame:
    """Batch load of the landed feed pages into the ridership history, skipping stored keys."""
    store = store or TransitStore.scratch(spark)
    seed_history(spark, data_dir, store)
    return ingest_pages(store, read_feed_pages(spark, data_dir))


def custom_transform_load(
    spark: SparkSession,
    data_dir: str,
    transform: Callable[[pd.DataFrame], pd.DataFrame] | None = None,
    store: TransitStore | None = None,
) -> DataFrame:
    """Load coverage through a caller's row-local pandas transform, after the point default.

    The default transform tidies the free-text place columns: outer spaces
    trimmed and borough and county names title-cased.
    """
    store = store or TransitStore.scratch(spark)
    store.ensure_tables()
    fn = transform or tidy_place_names
    return load_wifi(store, read_wifi_records(spark, data_dir), pandas_row_transform(fn))


def tidy_place_names(pdf: pd.DataFrame) -> pd.DataFrame:
    """Trim and title-case borough and county text, row by row."""
    out = pdf.copy()
    for c in ("borough", "county"):
        if c in out.columns:
            out[c] = out[c].map(lambda v: v.strip().title() if isinstance(v, str) else v)
    return out


# -- corrections -------------------------------------------------------------------


def typed_corrections(corrections: DataFrame) -> DataFrame:
    """Corrections with the key and values typed, and a per-row validity flag."""
    ts = fx.to_timestamp_ntz("transit_timestamp")
    bad = (
        F.col("transit_timestamp").isNull()
        | ts.isNull()
        | F.col("station_complex").isNull()
        | F.col("payment_method").isNull()
        | F.col("fare_class_category").isNull()
        | fx.to_double_bad("ridership")
        | fx.to_double_bad("transfers")
    )
    return corrections.select(
        "correction_id",
        "batch_id",
        ts.alias("transit_timestamp"),
        "station_complex",
        "payment_method",
        "fare_class_category",
        fx.to_double("ridership").alias("ridership"),
        fx.to_double("transfers").alias("transfers"),
        (~bad).alias("_valid"),
    )


def batch_verdicts(typed: DataFrame) -> DataFrame:
    """Per batch: accepted, or rejected with the reason (bad row or repeated key)."""
    key = schemas.RIDERSHIP_KEY
    per_key = typed.groupBy("batch_id", *key).agg(F.count(F.lit(1)).alias("_n"))
    repeats = per_key.where("_n > 1").groupBy("batch_id").agg(F.lit(True).alias("_repeat"))
    invalid = typed.groupBy("batch_id").agg(F.bool_or(~F.col("_valid")).alias("_invalid"))
    return invalid.join(repeats, "batch_id", "left").select(
        "batch_id",
        F.when(F.col("_invalid"), F.lit("bad_row"))
        .when(F.coalesce(F.col("_repeat"), F.lit(False)), F.lit("repeated_key"))
        .alias("reject_reason"),
    )


def accepted_corrections(typed: DataFrame) -> DataFrame:
    verdicts = batch_verdicts(typed)
    return typed.join(verdicts.where(F.col("reject_reason").isNull()), "batch_id", "left_semi")


def final_corrections(typed: DataFrame) -> DataFrame:
    """Per key, the values of the last accepted batch that touched it.

    Accepting a batch depends only on its own rows, so applying batches in
    increasing order leaves each key with its last accepted batch's values.
    """
    latest = F.max_by(F.struct("ridership", "transfers"), "batch_id")
    return (
        accepted_corrections(typed)
        .groupBy(*schemas.RIDERSHIP_KEY)
        .agg(latest.alias("_v"))
        .select(*schemas.RIDERSHIP_KEY, "_v.ridership", "_v.transfers")
    )


def rejected_batches(verdicts: DataFrame) -> DataFrame:
    """The rejected ones of ``batch_verdicts``, as quarantine rows."""
    return verdicts.where(F.col("reject_reason").isNotNull()).select(
        F.lit("correction batch").alias("source"),
        F.col("batch_id").alias("src_seq"),
        F.col("reject_reason").alias("reason"),
    )


def upsert_corrections(store: TransitStore, corrections: DataFrame) -> DataFrame:
    """Merge correction batches in batch order; failing batches change nothing and are quarantined with the reason."""
    typed = typed_corrections(corrections)
    store.write_rejects(SUBWAY_RIDERSHIP, rejected_batches(batch_verdicts(typed)))
    store.upsert(SUBWAY_RIDERSHIP, final_corrections(typed), ["ridership", "transfers"])
    return store.table(SUBWAY_RIDERSHIP)


def upsert_ridership_corrections(spark: SparkSession, data_dir: str, store: TransitStore | None = None) -> DataFrame:
    """Merge correction batches into the ridership history: new keys inserted, stored keys overwritten."""
    store = store or TransitStore.scratch(spark)
    seed_history(spark, data_dir, store)
    return upsert_corrections(store, read_corrections(spark, data_dir))


def nightly_ridership_update(spark: SparkSession, data_dir: str, store: TransitStore | None = None) -> DataFrame:
    """Take newly landed pages, then correction batches, into the ridership history and its daily aggregate.

    Only the periods that they touch are read, written and aggregated.  Running it
    again on the same input changes nothing; readers see the old aggregate or
    the new one.
    """
    store = store or TransitStore.scratch(spark)
    seed_history(spark, data_dir, store)
    load_wifi(store, read_wifi_records(spark, data_dir))
    ingest_pages(store, read_feed_pages(spark, data_dir))
    upsert_corrections(store, read_corrections(spark, data_dir))
    return update_stored_aggregate(store)


def append_corrections(store: TransitStore, corrections: DataFrame) -> DataFrame:
    """Append valid correction rows whose key is new; the first by correction id wins.

    A null or unparsable key or value rejects the row, with its first such column and the text sent.
    """
    columns = [*schemas.RIDERSHIP_KEY, "ridership", "transfers"]
    typed = typed_corrections(corrections)
    first_bad = F.coalesce(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns])
    typed = typed.withColumn("_valid", F.col("_valid") & first_bad.isNull())
    bad = typed.where(~F.col("_valid")).select("correction_id", first_bad.alias("column"))
    sent = corrections.select("correction_id", *columns).join(bad, "correction_id")
    rejects = sent.select(
        F.lit("corrections").alias("source"),
        F.col("correction_id").alias("src_seq"),
        "column",
        F.lit("bad_correction").alias("reason"),
        F.coalesce(*[F.when(F.col("column") == c, F.col(c)) for c in columns]).alias("raw_value"),
    )
    store.write_rejects(SUBWAY_RIDERSHIP, rejects)
    valid = typed.where("_valid").drop("_valid", "batch_id")
    batch = first_per_key(valid, schemas.RIDERSHIP_KEY, ("correction_id",)).drop("correction_id")
    store.insert_skip_conflicts(SUBWAY_RIDERSHIP, batch, validated=True)
    return store.table(SUBWAY_RIDERSHIP)


def append_corrections_skip_conflicts(spark: SparkSession, data_dir: str, store: TransitStore | None = None) -> DataFrame:
    """Append correction rows with new keys to the ridership history; stored keys keep their values."""
    store = store or TransitStore.scratch(spark)
    seed_history(spark, data_dir, store)
    return append_corrections(store, read_corrections(spark, data_dir))


def corrections_audit_of(target: DataFrame, corrections: DataFrame) -> DataFrame:
    """What each correction row changed, applying batches as the upsert does."""
    key = schemas.RIDERSHIP_KEY
    typed = typed_corrections(corrections)
    verdicts = batch_verdicts(typed)
    rows = typed.join(verdicts, "batch_id")
    accepted = rows.where(F.col("reject_reason").isNull())
    # The value before a batch is the previous accepted batch's value for the
    # key, else the stored value.
    w = Window.partitionBy(*key).orderBy("batch_id")
    accepted = accepted.select(
        "*",
        F.lag("ridership").over(w).alias("_prev_r"),
        F.lag("transfers").over(w).alias("_prev_t"),
        (F.row_number().over(w) > 1).alias("_seen"),
    )
    stored = target.select(*key, F.col("ridership").alias("_old_r"), F.col("transfers").alias("_old_t"), F.lit(True).alias("_stored"))
    joined = accepted.join(stored, key, "left")
    existed = F.col("_seen") | F.coalesce(F.col("_stored"), F.lit(False))
    done = joined.select(
        "correction_id",
        "batch_id",
        F.when(existed, F.lit("update")).otherwise(F.lit("insert")).alias("action"),
        F.when(F.col("_seen"), F.col("_prev_r")).otherwise(F.col("_old_r")).alias("old_ridership"),
        F.when(F.col("_seen"), F.col("_prev_t")).otherwise(F.col("_old_t")).alias("old_transfers"),
        F.col("ridership").alias("new_ridership"),
        F.col("transfers").alias("new_transfers"),
    )
    rejected = rows.where(F.col("reject_reason").isNotNull()).select(
        "correction_id",
        "batch_id",
        F.lit("rejected").alias("action"),
        *[F.lit(None).cast("double").alias(c) for c in ("old_ridership", "old_transfers", "new_ridership", "new_transfers")],
    )
    return done.unionByName(rejected)


def corrections_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per correction row: insert, update or rejected, with old and new values."""
    target = clean_ridership(read_ridership_records(spark, data_dir))
    return corrections_audit_of(target, read_corrections(spark, data_dir))


# Reference SQL (DuckDB, raw tables registered as views under their names).

LOAD_WIFI_LOCATIONS_SQL = COVERAGE_ROWS_SQL

LOAD_SUBWAY_RIDERSHIP_SQL = CLEAN_RIDERSHIP_SQL.replace(
    "FROM ridership_records",
    f"""FROM (SELECT * FROM ridership_records
      WHERE try_cast(trim(transit_timestamp) AS TIMESTAMP) >= TIMESTAMP '2024-01-01 00:00:00'
      ORDER BY try_cast(trim(transit_timestamp) AS TIMESTAMP) DESC, src_seq
      LIMIT {DEFAULT_NEWEST_ROWS})""",
)

FULL_RELOAD_AND_REFRESH_SQL = f"""
WITH clean AS ({LOAD_SUBWAY_RIDERSHIP_SQL}), profile AS ({STATION_COMPLEX_PROFILE_SQL})
SELECT CAST(CAST(c.transit_timestamp AS DATE) AS TIMESTAMP) AS transit_date,
       p.historical, p.provider_available, sum(c.ridership) AS ridership
FROM clean c JOIN profile p ON c.station_complex = p.station_complex
GROUP BY 1, 2, 3
"""

REFRESH_DAILY_RIDERSHIP_VIEW_SQL = FULL_RELOAD_AND_REFRESH_SQL


def correction_impact_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each accepted correction batch moves the daily aggregate's rows.

    Per (batch, day, historical, provider_available) over complexes in the
    profile: ridership_change, the sum of new minus old ridership with NULL
    counted as zero, and rows_changed, the correction rows involved.
    """
    target = clean_ridership(read_ridership_records(spark, data_dir))
    audit = corrections_audit_of(target, read_corrections(spark, data_dir)).where(F.col("action") != "rejected")
    keys = typed_corrections(read_corrections(spark, data_dir)).select("correction_id", "transit_timestamp", "station_complex")
    flags = load_profile(spark, data_dir).select("station_complex", "historical", "provider_available")
    delta = F.coalesce(F.col("new_ridership"), F.lit(0.0)) - F.coalesce(F.col("old_ridership"), F.lit(0.0))
    return (
        audit.join(keys, "correction_id")
        .join(flags, "station_complex")
        .groupBy(
            "batch_id",
            fx.day_start("transit_timestamp").alias("transit_date"),
            "historical",
            "provider_available",
        )
        .agg(F.sum(delta).alias("ridership_change"), F.count(F.lit(1)).alias("rows_changed"))
    )
