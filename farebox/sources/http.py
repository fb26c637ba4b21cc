"""Reading a paged JSON API in parallel with a Python data source.

``paged_json`` requests ``{base_url}/{resource_id}.json`` with ``$limit``,
``$offset`` and ``$order`` and turns each record into a row of text fields.
Partition ``i`` of the ``n`` of a resource requests its pages ``i, i + n, i + 2n,
...`` until an empty page or the page bound.  Each partition also emits an
end-of-data marker for the empty page it stopped at; ``read_pages`` lands the rows
once in the checkpoint folder and drops everything at or beyond the first empty
page, which is exactly what a sequential reader would have returned.  Any number
of resources are read in one scan.

Semantics kept from the sequential reader: only an empty page ends the scan
(a short page does not), and ``max_pages`` bounds the absolute offset
(``offset / page_size < max_pages``), not the number of requests.  Rows are
ordered by ``:id`` by default; a caller's ``$order`` gets ``:id`` appended as a
tie-breaker so pages neither repeat nor miss tied rows; callers may not set
``$limit`` or ``$offset``.  Requests time out, any status but 200 fails the
scan, and credentials are sent only when given.

The fetch function is replaceable (``transport`` option, ``module:function``),
which serves both tests without a network and replays of landed pages.
"""

from __future__ import annotations

import base64
import hashlib
import importlib
import json
import os
import urllib.parse
import urllib.request

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from farebox import schemas
from farebox.functions.json_text import split_records
from farebox.session import fresh_dir
from farebox.sources.pages import check_query_params, latest_fetches

DEFAULT_PAGE_SIZE = 1000


def http_fetch(url: str, params: dict, headers: dict, auth: tuple[str, str] | None, timeout: float) -> list:
    """GET one page and return the records of its JSON array; any status but 200 raises."""
    full = f"{url}?{urllib.parse.urlencode(params)}"
    req = urllib.request.Request(full, headers=dict(headers))
    if auth is not None:
        token = base64.b64encode(f"{auth[0]}:{auth[1]}".encode()).decode()
        req.add_header("Authorization", f"Basic {token}")
    with urllib.request.urlopen(req, timeout=timeout) as resp:
        if resp.status != 200:
            raise RuntimeError(f"{full} returned HTTP {resp.status}")
        return read_records(resp.read().decode("utf-8"))


def read_records(body: str) -> list:
    """The records of a JSON array, each read on its own, numbers as the text sent; a broken one is its own text."""
    return [_record(text, quoted) for text, quoted in split_records(body)]


def _record(text: str, quoted: str | None) -> dict | str:
    try:
        return text if quoted is None else json.loads(quoted)
    except json.JSONDecodeError:
        return text


def _resolve(transport: str | None):
    if not transport:
        return http_fetch
    module, _, name = transport.partition(":")
    return getattr(importlib.import_module(module), name)


def _text(v) -> str | None:
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (dict, list)):
        return json.dumps(v, separators=(",", ":"))
    return str(v)


class PageStripe(InputPartition):
    """Every ``count``-th page of a resource, beginning with page ``index`` after row ``start``."""

    def __init__(self, resource_id: str, start: int, page_size: int, index: int, count: int):
        self.resource_id = resource_id
        self.start = start
        self.page_size = page_size
        self.index = index
        self.count = count


class PagedJsonReader(DataSourceReader):
    def __init__(self, schema, options: dict):
        self.fields = [f.name for f in schema.fields][5:]
        o = {k.lower(): v for k, v in options.items()}
        self.base_url = o["base_url"].rstrip("/")
        # Of each resource: its id, the row to start from and the page size.
        self.resources = json.loads(o["resources"])
        self.max_pages = int(o["max_pages"]) if o.get("max_pages") not in (None, "") else None
        self.stripes = max(1, int(o.get("partitions", 4)))
        self.params = check_query_params(json.loads(o.get("query_params", "{}")))
        order = self.params.pop("$order", None)
        self.order = ":id" if not order else (order if ":id" in order else f"{order}, :id")
        self.headers = json.loads(o.get("headers", "{}"))
        user, password = o.get("username"), o.get("password")
        self.auth = (user, password) if user and password else None
        self.timeout = float(o.get("timeout", 60))
        self.transport = o.get("transport")
        self.transport_options = json.loads(o.get("transport_options", "{}"))

    def values(self, record) -> list[str | None]:
        """The record's fields as text; an element that is no object has none of them."""
        known = record if isinstance(record, dict) else {}
        return [_text(known.get(f)) for f in self.fields]

    def partitions(self):
        return [PageStripe(*resource, i, self.stripes) for resource in self.resources for i in range(self.stripes)]

    def read(self, partition: PageStripe):
        fetch = _resolve(self.transport)
        resource, page_size = partition.resource_id, partition.page_size
        url = f"{self.base_url}/{resource}.json"
        k = partition.index
        while True:
            offset = partition.start + k * page_size
            if self.max_pages is not None and not (offset / page_size < self.max_pages):
                return
            params = {"$limit": page_size, "$offset": offset, "$order": self.order, **self.params}
            if self.transport:
                records = fetch(url, params, self.headers, self.auth, self.timeout, **self.transport_options)
            else:
                records = fetch(url, params, self.headers, self.auth, self.timeout)
            if not records:
                yield (resource, offset, None, None, True, *([None] * len(self.fields)))
                return
            for pos, rec in enumerate(records):
                yield (resource, offset, pos, offset + pos, False, *self.values(rec))
            k += partition.count


class PagedJsonSource(DataSource):
    """``spark.read.format("paged_json")``: a paged JSON API read in parallel stripes of pages."""

    @classmethod
    def name(cls) -> str:
        return "paged_json"

    def schema(self) -> str:
        fields = self.options.get("fields") or ",".join(schemas.RIDERSHIP_FIELDS)
        cols = ", ".join(f"`{f.strip()}` string" for f in fields.split(","))
        return f"resource_id string, page_offset bigint, position int, src_seq bigint, end_of_data boolean, {cols}"

    def reader(self, schema) -> PagedJsonReader:
        return PagedJsonReader(schema, self.options)


def register(spark: SparkSession) -> None:
    spark.dataSource.register(PagedJsonSource)


def read_pages(
    spark: SparkSession,
    base_url: str,
    resources: dict[str, tuple[int, int]],
    fields: list[str] | None = None,
    max_pages: int | None = None,
    query_params: dict | None = None,
    headers: dict | None = None,
    credentials: tuple[str, str] | None = None,
    partitions: int = 4,
    timeout: float = 60.0,
    transport: str | None = None,
    transport_options: dict | None = None,
) -> DataFrame:
    """The records that sequential reads of ``resources`` return, with their resource, page and position.

    ``resources`` gives for each resource id the row to start from and the page
    size.  ``partitions`` requests at a time go to each.  Pages are fetched once
    and landed under the checkpoint folder before any further processing, so
    later actions never refetch.
    """
    check_query_params(query_params)
    register(spark)
    reader = (
        spark.read.format("paged_json")
        .option("base_url", base_url)
        .option("resources", json.dumps([[resource, *place] for resource, place in resources.items()]))
        .option("fields", ",".join(fields or schemas.RIDERSHIP_FIELDS))
        .option("partitions", partitions)
        .option("query_params", json.dumps(query_params or {}))
        .option("headers", json.dumps(headers or {}))
        .option("timeout", timeout)
    )
    if max_pages is not None:
        reader = reader.option("max_pages", max_pages)
    if credentials is not None:
        reader = reader.option("username", credentials[0]).option("password", credentials[1])
    if transport:
        reader = reader.option("transport", transport).option("transport_options", json.dumps(transport_options or {}))
    landing = f"{fresh_dir(spark, 'pages')}/rows"
    reader.load().write.parquet(landing)
    landed = spark.read.parquet(landing)
    # The first empty page of each resource: a row for each.
    ends = landed.where("end_of_data").groupBy("resource_id").agg(F.min("page_offset").alias("_end"))
    rows = landed.where(~F.col("end_of_data")).join(F.broadcast(ends), "resource_id", "left")
    return rows.where(F.col("_end").isNull() | (F.col("page_offset") < F.col("_end"))).drop("end_of_data", "_end")


def paged_scan(
    spark: SparkSession,
    base_url: str,
    resource_id: str,
    fields: list[str] | None = None,
    page_size: int = DEFAULT_PAGE_SIZE,
    page_offset: int = 0,
    **options,
) -> DataFrame:
    """Records of a paged API resource as ``src_seq`` plus text fields, as a sequential read returns them.

    ``options`` are those of ``read_pages``.
    """
    fields = fields or list(schemas.RIDERSHIP_FIELDS)
    rows = read_pages(spark, base_url, {resource_id: (page_offset, page_size)}, fields, **options)
    return rows.select("src_seq", *fields)


def _page_name(resource_id: str, offset: int) -> str:
    return hashlib.md5(f"{resource_id}/{offset}".encode()).hexdigest()


def land_answers(spark: SparkSession, pages: DataFrame) -> str:
    """Writes the latest landed fetch of every offset to a folder of its own, for ``landed_pages_transport``; returns where."""
    latest = pages.join(latest_fetches(pages).select("page_id"), "page_id", "left_semi")
    name = F.md5(F.concat_ws("/", "resource_id", F.col("page_offset").cast("string")).cast("binary"))
    folder = f"{fresh_dir(spark, 'answers')}/pages"
    latest.select("body", name.alias("page")).repartition("page").write.partitionBy("page").parquet(folder)
    return folder.removeprefix("file:")


def landed_pages_transport(
    url: str, params: dict, headers: dict, auth, timeout: float, landed_pages: str = ""
) -> list:
    """Serve a page from landed fetches (see ``land_answers``): the latest fetch of the requested offset.

    Lets the paged reader replay an archive of landed pages exactly as the
    API served them; a never-landed offset reads as an empty page.
    """
    import pyarrow.parquet as pq

    resource = url.rstrip("/").rsplit("/", 1)[-1].removesuffix(".json")
    folder = f"{landed_pages}/page={_page_name(resource, int(params['$offset']))}"
    if not os.path.isdir(folder):
        return []
    return read_records(pq.read_table(folder, columns=["body"])["body"][0].as_py())


def landed_rows_transport(
    url: str, params: dict, headers: dict, auth, timeout: float, landed_rows: str = ""
) -> list:
    """Serve a page of a small landed table in arrival order, as the API that it came from does."""
    import pyarrow.parquet as pq

    rows = pq.read_table(landed_rows).sort_by("src_seq")
    return rows.drop_columns("src_seq").slice(int(params["$offset"]), int(params["$limit"])).to_pylist()


def coverage_api_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed coverage records replayed through the paged reader."""
    from farebox.sources.tables import WIFI_RECORDS, table_path

    return paged_scan(
        spark,
        "landed://coverage",
        WIFI_RECORDS,
        fields=list(schemas.WIFI_FIELDS),
        transport="farebox.sources.http:landed_rows_transport",
        transport_options={"landed_rows": table_path(data_dir, WIFI_RECORDS)},
    )


def ridership_api_scan(spark: SparkSession, data_dir: str, partitions: int = 4) -> DataFrame:
    """The records of every landed ridership feed, replayed from offset 0 to its first empty page.

    The landed fetches of ``data_dir`` stand in for the live API: each request
    is answered with the latest landed fetch of that offset, so the paging
    rules, the parallel stripes and the landing step all run as against the
    live service.
    """
    from farebox.sources.tables import read_feed_pages

    pages = read_feed_pages(spark, data_dir)
    feeds = pages.groupBy("resource_id").agg(F.max("page_size").alias("page_size")).orderBy("resource_id").collect()
    return read_pages(
        spark,
        "landed://feed",
        {feed.resource_id: (0, feed.page_size) for feed in feeds},
        partitions=partitions,
        transport="farebox.sources.http:landed_pages_transport",
        transport_options={"landed_pages": land_answers(spark, pages)},
    )


def paged_api_scan(spark: SparkSession, data_dir: str, partitions: int = 4) -> DataFrame:
    """The records of every landed ridership feed as the parallel paged reader returns them."""
    return ridership_api_scan(spark, data_dir, partitions).select("src_seq", *schemas.RIDERSHIP_FIELDS, "resource_id")
