"""Following a growing paged feed: each run fetches and stores what was added since the last.

The store keeps, beside the ridership table, how far each feed has been read.  A run
reads all feeds from there to their first empty page, stores the records whose key
is new, and only then moves the offsets.  A run that stops anywhere is simply repeated:
records stored already are skipped, and a failed request leaves rows and offsets
as they were.  Run it on a schedule, or in a loop, for a live feed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox import schemas
from farebox.operators.cleaning import RIDERSHIP_SPEC, cast_with_rejects, quarantine, valid_rows
from farebox.operators.dedup import first_per_key
from farebox.session import cut_lineage
from farebox.sinks.store import SUBWAY_RIDERSHIP, TransitStore
from farebox.sources.http import DEFAULT_PAGE_SIZE, read_pages
from farebox.sources.pages import page_elements, page_metadata, page_window
from farebox.sources.tables import read_feed_pages

FEED_OFFSETS = "feed_offsets"

#: Reads feeds, each from an offset on: their records (``resource_id``, ``page_offset``, ``position``, text fields)
#: and where to go on with each next time.
FeedReader = Callable[[dict[str, int]], tuple[DataFrame, dict[str, int]]]


def reached_offsets(store: TransitStore) -> dict[str, int]:
    """How far each feed has been read; one entry for each feed."""
    return {r.resource_id: r.page_offset for r in store.table(FEED_OFFSETS).collect()} if store.exists(FEED_OFFSETS) else {}


def follow_feeds(store: TransitStore, feeds: Iterable[str], read: FeedReader) -> DataFrame:
    """One run over ``feeds``; returns the stored ridership.

    Stored records stay; of new ones with one key, the first by the order of ``feeds`` and its place there is stored.
    """
    store.ensure_tables()
    feeds = list(feeds)
    if not feeds:
        return store.table(SUBWAY_RIDERSHIP)
    reached = reached_offsets(store)
    records, going_on = read({feed: reached.get(feed, 0) for feed in feeds})
    typed = cut_lineage(cast_with_rejects(records, RIDERSHIP_SPEC, keep=("resource_id", "page_offset", "position")))
    place = typed.withColumn("src_seq", F.col("page_offset") + F.col("position"))
    store.write_rejects(SUBWAY_RIDERSHIP, quarantine(place, F.concat(F.lit("feed "), "resource_id")))
    in_turn = valid_rows(typed).withColumn("_turn", F.array_position(F.array(*[F.lit(f) for f in feeds]), F.col("resource_id")))
    batch = first_per_key(in_turn, schemas.RIDERSHIP_KEY, ("_turn", "page_offset", "position"))
    store.insert_skip_conflicts(SUBWAY_RIDERSHIP, batch.select(*schemas.RIDERSHIP_COLUMNS), validated=True)
    if reached | going_on != reached:
        offsets = store.spark.createDataFrame(sorted((reached | going_on).items()), "resource_id string, page_offset bigint")
        store.replace_contents(FEED_OFFSETS, offsets.coalesce(1))
    return store.table(SUBWAY_RIDERSHIP)


def api_feed(spark: SparkSession, base_url: str, page_size: int = DEFAULT_PAGE_SIZE, **options) -> FeedReader:
    """Reads feeds of a live API; ``options`` are those of ``read_pages``.

    If the last page was not full, the next run starts with it, since new records fill it up first.
    """

    def read(starts: dict[str, int]) -> tuple[DataFrame, dict[str, int]]:
        rows = read_pages(spark, base_url, {feed: (start, page_size) for feed, start in starts.items()}, **options)
        last = rows.groupBy("resource_id").agg(F.max(F.struct("page_offset", "position")).alias("at")).collect()
        full = {r.resource_id: r["at"].position + 1 >= page_size for r in last}
        return rows, starts | {r.resource_id: r["at"].page_offset + page_size * full[r.resource_id] for r in last}

    return read


def landed_feed(pages: DataFrame, latest: bool) -> FeedReader:
    """Reads landed pages as the API served them: the first or the ``latest`` fetch of an offset answers.

    The next run starts at the first empty or missing page.
    """
    chosen = (F.max if latest else F.min)("page_id").alias("page_id")

    def read(starts: dict[str, int]) -> tuple[DataFrame, dict[str, int]]:
        begin = pages.sparkSession.createDataFrame(list(starts.items()), "resource_id string, _start bigint")
        answers = pages.groupBy("resource_id", "page_offset").agg(chosen)
        served = page_metadata(pages).join(answers.select("page_id"), "page_id", "left_semi").join(F.broadcast(begin), "resource_id")
        # A fetch without a body serves nothing.
        served = served.withColumn("empty", F.coalesce("empty", F.lit(True))).withColumn("page_size", F.lit(DEFAULT_PAGE_SIZE))
        window = cut_lineage(page_window(served, F.col("_start")).select("page_id", "resource_id", "page_offset"))
        last = window.groupBy("resource_id").agg(F.max("page_offset").alias("at")).collect()
        elements = page_elements(pages.join(window.select("page_id"), "page_id", "left_semi"))
        # An element that is no record has no fields; it is rejected for its missing key.
        fields = [F.col(f"fields.{f}").alias(f) for f in schemas.RIDERSHIP_FIELDS]
        records = elements.select("resource_id", "page_offset", "position", *fields)
        return records, starts | {r.resource_id: r["at"] + DEFAULT_PAGE_SIZE for r in last}

    return read


def stream_live_feed(spark: SparkSession, data_dir: str, store: TransitStore | None = None) -> DataFrame:
    """The stored ridership after two runs over the landed feeds: one when they were first fetched, one now."""
    store = store or TransitStore.scratch(spark)
    pages = read_feed_pages(spark, data_dir)
    feeds = [r.resource_id for r in pages.select("resource_id").where("resource_id is not null").distinct().orderBy("resource_id").collect()]
    follow_feeds(store, feeds, landed_feed(pages, latest=False))
    return follow_feeds(store, feeds, landed_feed(pages, latest=True))
