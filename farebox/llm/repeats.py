"""Removes long byte strings that documents repeat, with suffix order and earlier-match arrays.

Every 200-byte string holds an anchor: the 64-byte string in it with the
smallest hash.  Equal strings have equal anchors at equal places, so only
stretches whose anchor occurs again are compared, anchor by anchor.  There the
200-byte strings are put in suffix order.  For each, the previous and the next
place in that order with a smaller text position give its earlier matches: with
one, it is a later copy.

Texts are UTF-8 bytes; a null text is empty.  Matches never run across two
documents, but may overlap within one.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from hashlib import blake2b
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from farebox.llm.common import documents, texts_of, written

LENGTH = 200
GRAM = 64
#: String starts looked at together in one text.
BLOCK = 1 << 20
#: Fixed random numbers, one for each byte value.
BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)


def anchor_runs(text: bytes, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``anchor, start, n, lead`` of the runs of string starts that share one anchor.

    The anchor is the leftmost gram with the smallest hash inside a string, and
    ``lead`` the bytes from the run's first start to it.
    """
    parts = []
    for at in range(0, max(len(text) - length + 1, 0), BLOCK):
        raw = np.frombuffer(text, np.uint8, min(BLOCK + length - 1, len(text) - at), at)
        h, step = BYTE_CODES[raw], 1
        while step < GRAM:
            h = h[:-step] * np.uint64(0x9E3779B97F4A7C15 + 2 * step) + h[step:]
            step *= 2
        h = (h ^ h >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
        # Hash above, position below: the least is the leftmost of the smallest hash.
        least = h >> np.uint64(24) << np.uint64(24) | np.arange(len(h), dtype=np.uint64)
        width, step = length - GRAM + 1, 1
        while 2 * step <= width:
            least = np.minimum(least[:-step], least[step:])
            step *= 2
        if step < width:
            least = np.minimum(least[: step - width], least[width - step :])
        starts = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
        counts = np.diff(starts, append=len(least))
        place = least[starts].astype(np.int64) & 0xFFFFFF
        parts.append((h[place].view(np.int64), starts + at, counts, place - starts))
    if not parts:
        return (np.empty(0, np.int64),) * 4
    return tuple(np.concatenate(p) for p in zip(*parts, strict=True))


def _text_key(raw: bytes) -> int:
    # 32 bits suffice: the key only tells apart rows that repeat a doc_id.
    return zlib.crc32(raw)


def _runs(docs: DataFrame, length: int) -> DataFrame:
    # doc_id, text_key, anchor, start, n, lead, content (a digest of the bytes of all strings of the run).
    # Equal digests count as equal bytes, hence 128 bits; the bytes also settle n and lead.
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row, text in enumerate(texts_of(batch, "text")):
                raw = text.encode()
                if len(raw) >= length:
                    anchor, start, n, lead = anchor_runs(raw, length)
                    ends = (start + n + length - 1).tolist()
                    content = [blake2b(raw[a:b], digest_size=16).digest() for a, b in zip(start.tolist(), ends, strict=True)]
                    out.append((np.full(len(n), row), np.full(len(n), _text_key(raw)), anchor, start, n, lead, np.array(content, object)))
            if out:
                row, *rest = (np.concatenate(c) for c in zip(*out, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(row)), *map(pa.array, rest)],
                    ["doc_id", "text_key", "anchor", "start", "n", "lead", "content"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, text_key long, anchor long, start long, n long, lead long, content binary"
    return docs.select("doc_id", "text").mapInArrow(find, schema)


def _packed(docs: DataFrame) -> DataFrame:
    # doc_id, text_key and the compressed text, which shuffles at a third of its size.
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd", 1)
        for batch in batches:
            raw = [t.encode() for t in texts_of(batch, "text")]
            columns = [[_text_key(r) for r in raw], [len(r) for r in raw], [codec.compress(r, asbytes=True) for r in raw]]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, columns)], ["doc_id", "text_key", "size", "packed"]
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(pack, f"doc_id {kind}, text_key long, size long, packed binary")


def _unpack(packed: bytes, size: int) -> bytes:
    return pa.Codec("zstd").decompress(packed, size, asbytes=True) if size else b""


def copies(strings: list[bytes], keep_first: bool) -> list[bool]:
    """Which of the strings, given in text order, equal an earlier one (or any other).

    In suffix order, the nearest smaller positions before and after a place hold
    the longest earlier matches; the string is a copy if either equals it.
    """
    order = sorted(range(len(strings)), key=strings.__getitem__)
    copy = [False] * len(strings)
    if not keep_first:
        for a, b in zip(order, order[1:], strict=False):
            if strings[a] == strings[b]:
                copy[a] = copy[b] = True
        return copy
    smaller: list[int] = []
    for place in order:
        while smaller and smaller[-1] > place:
            later = smaller.pop()
            copy[later] = copy[later] or strings[later] == strings[place]
        if smaller:
            copy[place] = strings[smaller[-1]] == strings[place]
        smaller.append(place)
    return copy


def _merged(spans: list[tuple]) -> list[list]:
    # Sorted (..., start, stop) with overlapping and touching spans of one document joined.
    merged: list[list] = []
    for *doc, a, b in sorted(spans, key=lambda s: tuple((v is None, v) for v in s)):
        if merged and merged[-1][:-2] == doc and a <= merged[-1][-1]:
            merged[-1][-1] = max(b, merged[-1][-1])
        else:
            merged.append([*doc, a, b])
    return merged


def _compared(segments: DataFrame, length: int, keep_first: bool) -> DataFrame:
    # The strings around each anchor that are copies, as (doc_id, text_key, start, stop) in bytes.
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for b in batches for r in zip(*(b.column(c).to_pylist() for c in names), strict=True))
        found: list[tuple] = []
        for _, group in groupby(rows, key=itemgetter(0)):
            members = list(group)
            # Equal strings have their anchor at the same place, so places can be taken in turn.
            places = range(-length, length, max(1, 2 * length * 256 // (len(members) + 256)))
            for low in places:
                at = [
                    (m, i)
                    for m, (_, _, _, _, n, lead, _) in enumerate(members)
                    for i in range(max(0, lead - low - places.step + 1), min(n, lead - low + 1))
                ]
                if len(at) > 1:
                    same = copies([members[m][6][i : i + length] for m, i in at], keep_first)
                    found += [
                        (*members[m][1:3], members[m][3] + i, members[m][3] + i + length)
                        for (m, i), copy in zip(at, same, strict=True)
                        if copy
                    ]
            if len(found) > 50_000:
                yield as_batch(found)
                found = []
        if found:
            yield as_batch(found)

    def as_batch(found: list[tuple]) -> pa.RecordBatch:
        columns = zip(zip(*_merged(found), strict=True), (id_type, *[pa.int64()] * 3), strict=True)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in columns], ["doc_id", "text_key", "start", "stop"])

    names = ["anchor", "doc_id", "text_key", "start", "n", "lead", "bytes"]
    kind = segments.schema["doc_id"].dataType
    id_type = to_arrow_type(kind)
    ordered = segments.repartition("anchor").sortWithinPartitions("anchor", "doc_id", "text_key", "start")
    return ordered.mapInArrow(compare, f"doc_id {kind.simpleString()}, text_key long, start long, stop long")


def _same_document(left: DataFrame, right: DataFrame) -> DataFrame:
    # Left join by document; ids may be null or repeat, texts tell them apart.
    right = right.withColumnsRenamed({"doc_id": "_doc", "text_key": "_key"})
    same = left["doc_id"].eqNullSafe(right["_doc"]) & (left["text_key"] == right["_key"])
    return left.join(right, same, "left").drop("_doc", "_key")


def repeated_spans(docs: DataFrame, length: int = LENGTH, keep_first: bool = True) -> DataFrame:
    """``doc_id, text_key, start, stop``: bytes covered by a ``length``-byte string that occurs elsewhere.

    With ``keep_first`` the first occurrence, by ``doc_id`` and then position, is
    not reported; otherwise every occurrence is.  Spans may overlap.
    """
    runs = _runs(docs, length)
    # Written first, so that the join reads two plain shuffles and Spark can split a frequent anchor.
    often = written(runs.groupBy("anchor").count().where("count > 1").select("anchor"), "shared-anchors")
    shared = written(runs.join(often, "anchor"), "shared-runs")
    # Runs with the same bytes make one class; only its first run is compared with other classes.
    place = F.struct("doc_id", "text_key", "start")
    classes = written(
        shared.groupBy("anchor", "content").agg(
            F.count("*").alias("runs"), F.min(F.struct("doc_id", "text_key", "start", "n", "lead")).alias("first")
        ),
        "run-classes",
    )
    first = F.struct("first.doc_id", "first.text_key", "first.start")
    repeated = shared.join(classes.where("runs > 1").select("anchor", "content", first.alias("first")), ["anchor", "content"])
    if keep_first:
        repeated = repeated.where(~place.eqNullSafe(F.col("first")))
    repeated = repeated.select("doc_id", "text_key", "start", (F.col("start") + F.col("n") + (length - 1)).alias("stop"))
    several = classes.groupBy("anchor").count().where("count > 1").select("anchor")
    wanted = classes.join(several, "anchor").select("anchor", "first.*").groupBy("doc_id", "text_key").agg(
        F.collect_list(F.struct("anchor", "start", "n", "lead")).alias("runs")
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = (batch.column(c).to_pylist() for c in ("text_key", "size", "packed", "runs"))
            out = []
            for row, (key, size, packed, runs) in enumerate(zip(*columns, strict=True)):
                raw = _unpack(packed, size)
                for r in runs:
                    start, stop = r["start"], r["start"] + r["n"] + length - 1
                    out.append((r["anchor"], row, key, start, r["n"], r["lead"], raw[start:stop]))
            if out:
                anchor, row, *rest = zip(*out, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor), batch.column("doc_id").take(pa.array(row)), *map(pa.array, rest)],
                    ["anchor", "doc_id", "text_key", "start", "n", "lead", "bytes"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"anchor long, doc_id {kind}, text_key long, start long, n long, lead long, bytes binary"
    segments = _same_document(_packed(docs), wanted).where("runs is not null").mapInArrow(cut, schema)
    return repeated.union(_compared(segments, length, keep_first))


def without_repeats(docs: DataFrame, length: int = LENGTH, keep_first: bool = True) -> DataFrame:
    """``doc_id, size, spans, kept`` of every row: the removed spans, merged, and the bytes that stay."""
    spans = repeated_spans(docs, length, keep_first).groupBy("doc_id", "text_key").agg(
        F.collect_set(F.struct("start", "stop")).alias("found")
    )

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, kept = [], []
            columns = (batch.column(c).to_pylist() for c in ("size", "packed", "found"))
            for size, packed, found in zip(*columns, strict=True):
                raw, merged = _unpack(packed, size), _merged([(s["start"], s["stop"]) for s in found or []])
                edges = [0, *(e for s in merged for e in s), size]
                spans.append([{"start": a, "stop": b} for a, b in merged])
                kept.append(b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("size"), pa.array(spans, span_type), pa.array(kept, pa.binary())],
                ["doc_id", "size", "spans", "kept"],
            )

    span_type = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return _same_document(_packed(docs), spans).mapInArrow(
        remove, f"doc_id {kind}, size long, spans array<struct<start long, stop long>>, kept binary"
    )


def drop_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` with later copies of repeated strings cut out of ``text``; the first copy stays.

    A character cut in half goes as a whole.  ``n_chars``, where present, is
    counted anew for changed texts.  A text of which nothing is left drops its row.
    """
    spans = repeated_spans(docs, length).groupBy("doc_id", "text_key").agg(
        F.collect_set(F.struct("start", "stop")).alias("_found")
    )
    columns = docs.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, keep = batch.column(columns.index("text")).to_pylist(), []
            for i, found in enumerate(batch.column(len(columns)).to_pylist()):
                if found:
                    raw = texts[i].encode()
                    edges = [0, *(e for s in _merged([(s["start"], s["stop"]) for s in found]) for e in s), len(raw)]
                    texts[i] = b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)).decode("utf-8", "ignore")
                keep.append(not found or bool(texts[i].strip()))
            arrays = [batch.column(i) for i in range(len(columns))]
            arrays[columns.index("text")] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(arrays, columns).filter(pa.array(keep, pa.bool_()))

    keyed = docs.withColumn("_text_key", F.crc32(F.coalesce("text", F.lit(""))))
    spans = spans.withColumnsRenamed({"doc_id": "_doc", "text_key": "_key"})
    same = keyed["doc_id"].eqNullSafe(spans["_doc"]) & (keyed["_text_key"] == spans["_key"])
    joined = keyed.join(spans, same, "left").select(*(keyed[c] for c in columns), "_found")
    cleaned = joined.mapInArrow(cut, docs.schema)
    if "n_chars" in columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned


def unrepeated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, what is left after removing every byte that a repeated 200-byte string covers."""
    return without_repeats(documents(spark, data_dir), keep_first=False).select(
        "doc_id",
        F.col("size").alias("n_bytes"),
        F.expr("aggregate(spans, 0L, (n, s) -> n + s.stop - s.start)").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
