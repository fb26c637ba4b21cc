"""Keyed tables, quarantines and the stored aggregate in catalog namespaces.

Storage layout, chosen for loads that repeat against a large stored table:

* Tables whose key holds a timestamp are kept by period: by day, or by month where
  days are small.  A write adds Parquet files in partitions of their own, one for
  each period it touches, and then publishes which partitions make up the table
  now (the ``<table>_pieces`` table, a few rows for each period).  Conflict checks
  and upserts read and write only the periods of their batch.
* Other tables live at a versioned location; replacing their contents writes a
  complete new version and repoints the catalog entry with ``ALTER TABLE ...
  SET LOCATION``.  ``<table>_pieces`` is such a table, so a write to any number of
  periods takes effect in one step.
* Readers get the old contents or the new ones, never a mix, and a failed write
  leaves the old ones in place.  Files that no table refers to any more are left
  for a maintenance job; nothing is deleted here.
* Keys are this module's job: Parquet tables enforce neither primary keys
  nor NOT NULL, so batches are validated (``require_keys``), deduplicated and
  anti-joined before any write.  One process at a time writes to a table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox import schemas
from farebox.session import cut_lineage, fresh_dir

WIFI_LOCATIONS = "wifi_locations"
SUBWAY_RIDERSHIP = "subway_ridership"
DAILY_AGGREGATE = "daily_ridership_historical_provider"

# The partitions that make up a dated table, and those that a table derived from it was made of.
PIECES = T.StructType([T.StructField("period", T.StringType()), T.StructField("piece", T.StringType())])


class KeyViolation(ValueError):
    """A batch holds a NULL key part or repeats a key where that is an error."""


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def align_by_name(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Columns of ``schema`` in order: absent columns become NULL, unknown columns fail."""
    wanted = {f.name for f in schema.fields}
    unknown = [c for c in df.columns if c not in wanted]
    if unknown:
        raise ValueError(f"columns {unknown} are not in the table")
    present = set(df.columns)
    return df.select(
        *[
            (F.col(f"`{f.name}`").cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in schema.fields
        ]
    )


def require_keys(batch: DataFrame, keys: list[str] | tuple[str, ...]) -> None:
    """Fail when any key part of the batch is NULL, before anything is written."""
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    if batch.where(null_key).limit(1).count():
        raise KeyViolation(f"batch holds a NULL in key {list(keys)}")


class TransitStore:
    """Namespaces, keyed tables and the stored aggregate under one root folder."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        namespace: str = "open_data",
        aggregate_namespace: str = "derived_aggs",
        period: str = "day",
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.namespace = namespace
        self.aggregate_namespace = aggregate_namespace
        self.period_format = {"day": "yyyy-MM-dd", "month": "yyyy-MM"}[period]
        self.tables = {
            WIFI_LOCATIONS: (schemas.WIFI_TABLE, list(schemas.WIFI_KEY)),
            SUBWAY_RIDERSHIP: (schemas.RIDERSHIP_TABLE, list(schemas.RIDERSHIP_KEY)),
        }
        # Tables kept by period, with the key column that gives a row's period.
        self.dated = {SUBWAY_RIDERSHIP: "transit_timestamp"}

    @classmethod
    def scratch(cls, spark: SparkSession, **kwargs) -> TransitStore:
        """A store of its own under the checkpoint folder, with namespaces no other run uses.

        Such a store is filled once and seldom written again, so it has few, large periods.
        """
        kwargs.setdefault("period", "month")
        tag = uuid.uuid4().hex[:10]
        return cls(
            spark,
            fresh_dir(spark, "store"),
            namespace=f"open_data_{tag}",
            aggregate_namespace=f"derived_aggs_{tag}",
            **kwargs,
        )

    # -- names and locations ---------------------------------------------------

    def qualified(self, table: str) -> str:
        ns = self.aggregate_namespace if table == DAILY_AGGREGATE else self.namespace
        return f"{ns}.{table}"

    def _new_location(self, table: str) -> str:
        ns = self.aggregate_namespace if table == DAILY_AGGREGATE else self.namespace
        return f"{self.root}/{ns}/{table}/v-{uuid.uuid4().hex[:12]}"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.qualified(f"{table}_pieces" if table in self.dated else table))

    def _read(self, table: str) -> DataFrame:
        # Writes may come from another session (a streaming micro-batch runs in
        # a child session), so cached file listings are dropped before reading.
        name = self.qualified(table)
        self.spark.catalog.refreshTable(name)
        return self.spark.table(name)

    def table(self, table: str, periods: set[str] | None = None) -> DataFrame:
        """A stored table by name as it is now; of a dated table, optionally some ``periods`` only."""
        if table not in self.dated:
            return self._read(table)
        pieces = [piece for period, piece in self.pieces(table) if periods is None or period in periods]
        return self._read(f"{table}_files").where(F.col("piece").isin(pieces)).drop("piece")

    # -- dated tables ------------------------------------------------------------

    def pieces(self, table: str) -> set[tuple[str, str]]:
        """The partitions that hold each period of ``table`` now: a few for every period in the table."""
        return {tuple(row) for row in self._read(f"{table}_pieces").collect()}

    def period(self, column: str) -> Column:
        """The period that a timestamp belongs to."""
        return F.date_format(column, self.period_format)

    def periods_in(self, table: str, rows: DataFrame) -> set[str]:
        """The periods that ``rows`` belong to: at most as many as the calendar has in their time span."""
        return {r.period for r in rows.select(self.period(self.dated[table]).alias("period")).distinct().collect()}

    def _write_pieces(self, table: str, rows: DataFrame) -> set[tuple[str, str]]:
        """Writes ``rows`` as partitions that are not part of the table yet."""
        tag = uuid.uuid4().hex[:12]
        piece = F.concat_ws("_", self.period(self.dated[table]), F.lit(tag))
        # Large periods are split over several tasks and small ones share a task.
        aligned = align_by_name(rows, self.tables[table][0]).withColumn("piece", piece).hint("rebalance", "piece")
        aligned.write.insertInto(self.qualified(f"{table}_files"))
        written = self._read(f"{table}_files").where(F.col("piece").endswith(tag)).select("piece").distinct().collect()
        return {(r.piece.removesuffix(f"_{tag}"), r.piece) for r in written}

    def _publish(self, table: str, pieces: set[tuple[str, str]]) -> None:
        current = f"{table}_pieces"
        self.replace_contents(current, self.spark.createDataFrame(sorted(pieces), PIECES).coalesce(1))
        # Readers that go by the table's name get the partitions in use.
        columns = ", ".join(f"`{f.name}`" for f in self.tables[table][0].fields)
        self.spark.sql(
            f"CREATE VIEW IF NOT EXISTS {self.qualified(table)} AS SELECT {columns} "
            f"FROM {self.qualified(f'{table}_files')} JOIN {self.qualified(current)} USING (piece)"
        )

    def replace_periods(self, table: str, rows: DataFrame, periods: set[str]) -> None:
        """Replaces all rows of ``periods`` with ``rows``, in one step; other periods are neither read nor written.

        A period without new rows ends up empty.
        """
        added = self._write_pieces(table, rows)
        if not {period for period, _ in added} <= periods:
            raise ValueError("rows belong to periods that are not replaced")
        self._publish(table, {(period, piece) for period, piece in self.pieces(table) if period not in periods} | added)

    def changed_periods(self, reader: str, pieces: set[tuple[str, str]]) -> set[str]:
        """The periods whose ``pieces`` differ from those that the table ``reader`` was last made of (see ``note_read``)."""
        noted = f"{reader}_read"
        before = {tuple(r) for r in self._read(noted).collect()} if self.spark.catalog.tableExists(self.qualified(noted)) else set()
        return {period for period, _ in before ^ pieces}

    def note_read(self, reader: str, pieces: set[tuple[str, str]]) -> None:
        """Notes that the table ``reader`` is made of these partitions of the table it is derived from."""
        self.replace_contents(f"{reader}_read", self.spark.createDataFrame(sorted(pieces), PIECES).coalesce(1))

    # -- namespaces and table definitions --------------------------------------

    def create_namespaces(self) -> None:
        for ns in (self.namespace, self.aggregate_namespace):
            self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {ns} LOCATION '{self.root}/{ns}'")

    def _create(self, name: str, schema: T.StructType, location: str, partition: str = "") -> None:
        self.spark.sql(f"CREATE TABLE {name} ({_ddl(schema)}) USING parquet{partition} LOCATION '{location}'")

    def _create_files(self, table: str) -> None:
        name = self.qualified(f"{table}_files")
        if not self.spark.catalog.tableExists(name):
            columns = T.StructType([*self.tables[table][0].fields, T.StructField("piece", T.StringType())])
            self._create(name, columns, self._new_location(table), " PARTITIONED BY (piece)")

    def create_table(self, table: str, replace: bool = False) -> None:
        """Define a keyed table at a fresh location; with ``replace``, drop the old definition first."""
        by_period = table in self.dated
        if replace:
            if by_period:
                self.spark.sql(f"DROP VIEW IF EXISTS {self.qualified(table)}")
            for name in (f"{table}_pieces", f"{table}_files") if by_period else (table,):
                self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name)}")
        elif self.exists(table):
            return
        if by_period:
            self._create_files(table)
            self._publish(table, set())
        else:
            self._create(self.qualified(table), self.tables[table][0], self._new_location(table))

    def reset_tables(self) -> None:
        """Create the namespaces if absent and recreate the keyed tables and their quarantines empty."""
        self.create_namespaces()
        for t in self.tables:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(f'{t}_rejects')}")
            self.create_table(t, replace=True)

    def ensure_tables(self) -> None:
        self.create_namespaces()
        for t in self.tables:
            self.create_table(t)

    # -- writes ------------------------------------------------------------------

    def append_by_name(self, table: str, df: DataFrame) -> None:
        """Append rows matched to the table's columns by name."""
        if table in self.dated:
            added = self._write_pieces(table, df)
            if added:
                self._publish(table, self.pieces(table) | added)
            return
        schema = self.tables[table][0] if table in self.tables else self.table(table).schema
        align_by_name(df, schema).write.insertInto(self.qualified(table))

    def insert_skip_conflicts(self, table: str, batch: DataFrame, validated: bool = False) -> None:
        """Insert batch rows whose key is not stored yet; stored rows win.

        The batch must already hold one row per key (earliest arrival kept).
        ``validated`` says that rows without a whole key are gone already,
        which saves running the batch once more to look for them.
        """
        _, keys = self.tables[table]
        if not validated:
            require_keys(batch, keys)
        if table not in self.dated:
            stored = self.table(table)
        elif self.pieces(table):
            batch = cut_lineage(batch)
            stored = self.table(table, self.periods_in(table, batch))
        else:
            return self.append_by_name(table, batch)
        # Stored texts repeat, so files are far smaller than their rows: going by file
        # sizes, Spark would send millions of keys through the driver to every executor.
        self.append_by_name(table, batch.join(stored.select(*keys).hint("merge"), keys, "left_anti"))

    def replace_contents(self, table: str, df: DataFrame) -> None:
        """Write ``df`` as the complete new contents of ``table``; a table that is not there yet appears filled."""
        name = self.qualified(table)
        if table in self.dated:
            self._create_files(table)
            return self._publish(table, self._write_pieces(table, df))
        schema = self.tables[table][0] if table in self.tables else df.schema
        location = self._new_location(table)
        align_by_name(df, schema).write.parquet(location)
        if self.spark.catalog.tableExists(name):
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
            self.spark.catalog.refreshTable(name)
        else:
            self._create(name, schema, location)

    def upsert(self, table: str, batch: DataFrame, columns: list[str] | None = None) -> None:
        """Insert new keys and overwrite ``columns`` of stored keys with the batch's values.

        Incoming NULLs overwrite stored values; columns the batch lacks keep
        their stored values; a key repeated in the batch is an error.  Of a dated
        table, only the batch's periods are read and written.
        """
        schema, keys = self.tables[table]
        batch = cut_lineage(batch)
        require_keys(batch, keys)
        if batch.groupBy(*keys).count().where("count > 1").limit(1).count():
            raise KeyViolation("batch repeats a key")
        columns = columns or [c for c in batch.columns if c not in keys]
        names = [f.name for f in schema.fields]
        if table not in self.dated:
            return self.replace_contents(table, merge_rows(self.table(table), batch, keys, columns, names))
        periods = self.periods_in(table, batch)
        if periods:
            self.replace_periods(table, merge_rows(self.table(table, periods), batch, keys, columns, names), periods)

    def write_rejects(self, table: str, rejects: DataFrame) -> None:
        """Append rejected records to ``<table>_rejects`` beside the table.

        A record, known by its source and place there, is held once however often it is loaded.
        """
        name = self.qualified(f"{table}_rejects")
        if self.spark.catalog.tableExists(name):
            held = self.rejects(table).select("source", "src_seq")
            rejects = rejects.join(held, ["source", "src_seq"], "left_anti")
        else:
            self._create(name, schemas.QUARANTINE, self._new_location(f"{table}_rejects"))
        align_by_name(rejects, schemas.QUARANTINE).write.insertInto(name)

    def rejects(self, table: str) -> DataFrame:
        return self.table(f"{table}_rejects")

    # -- the stored aggregate -----------------------------------------------------

    def define_aggregate(self, schema: T.StructType = schemas.DAILY_AGGREGATE) -> None:
        """Define the stored aggregate if absent, without filling it; a definition is kept."""
        self.create_namespaces()
        if not self.exists(DAILY_AGGREGATE):
            self._create(self.qualified(DAILY_AGGREGATE), schema, self._new_location(DAILY_AGGREGATE))

    def refresh_aggregate(self, df: DataFrame) -> None:
        """Recompute the stored aggregate in full and swap it in atomically."""
        self.define_aggregate(df.schema)
        self.replace_contents(DAILY_AGGREGATE, df)


def merge_rows(
    stored: DataFrame, batch: DataFrame, keys: list[str], columns: list[str], order: list[str]
) -> DataFrame:
    """Full outer merge: batch values replace ``columns`` of matching keys, new keys are added."""
    b = batch.select(*keys, *columns, F.lit(True).alias("_in_batch"))
    s = stored.select(*keys, *[F.col(c).alias(f"_old_{c}") for c in stored.columns if c not in keys], F.lit(True).alias("_in_store"))
    joined = s.join(b, keys, "full_outer")
    out = []
    for c in order:
        if c in keys:
            out.append(F.col(c))
        elif c in columns:
            out.append(F.when(F.col("_in_batch"), F.col(c)).otherwise(F.col(f"_old_{c}")).alias(c))
        else:
            out.append(F.col(f"_old_{c}").alias(c))
    return joined.select(*out)
