"""Near-duplicate documents by SimHash, with candidates pruned along a ring of segments.

A 64-bit fingerprint holds, bit by bit, the majority of the hashes of a text's
word shingles.  Two fingerprints within ``max_bits`` of each other are linked.
Cut into eight segments laid in a ring, such a pair has a segment from which
every run of consecutive segments stays within its share of the allowed bits:
with 3 bits, the first two segments agree and the first five differ in one bit
at most.  Pairs are looked up by the segments that must agree, pruned by the
whole chain of budgets, and only then compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.common import documents, texts_of, written
from farebox.operators.components import component_labels

SEGMENTS = 8
#: Segments in the run that a lookup key covers.
RUN = 5
#: Shingles hashed at a time, so that a very long text needs little memory.
BLOCK = 50_000


def fingerprint(text: str, shingle: int = 3) -> int:
    """The majority bits of the XXH64 hashes (seed 42) of all word shingles.

    A-Z are lower-cased and words end at ASCII white space.  Fewer words than a
    shingle make one shingle; no words give 0.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate((len(w) + 1 for w in words), initial=-1))[1:]
    starts = [0, *(e + 1 for e in ends[:-1])]
    ends = ends[shingle - 1 :] or ends[-1:]
    hash_of, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(ends), BLOCK):
        spans = zip(starts[at : at + BLOCK], ends[at : at + BLOCK], strict=False)
        hashes = np.fromiter((hash_of(joined[a:b], 42) for a, b in spans), np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(ends), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``bits`` (the fingerprint as a signed long) of every row; null text counts as empty."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t, shingle) for t in texts_of(batch, "text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(bits.view(np.int64))], ["doc_id", "bits"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(compute, f"doc_id {kind}, bits long")


def _agreeing(max_bits: int) -> list[tuple[int, ...]]:
    """For each start on the ring, the sets of segments of the run of which one set must agree in full."""
    budget = RUN * max_bits // SEGMENTS
    free = SEGMENTS // max_bits if max_bits else RUN  # segments at the start whose budget is still 0
    exact = min(RUN, free if free * max_bits < SEGMENTS else free - 1)
    return [
        tuple((start + s) % SEGMENTS for s in range(RUN) if s not in off)
        for start in range(SEGMENTS)
        for off in combinations(range(exact, RUN), min(budget, RUN - exact))
    ]


def within_ring_budget(difference: np.ndarray, max_bits: int) -> np.ndarray:
    """Which XORs of two fingerprints have a start from which all runs keep their share of ``max_bits``."""
    bits = np.bitwise_count(np.ascontiguousarray(difference).view(np.uint8).reshape(-1, SEGMENTS)).astype(np.int64)
    ring = np.concatenate([bits, bits[:, :-1]], axis=1).cumsum(1)
    ring = np.concatenate([np.zeros((len(ring), 1), np.int64), ring], axis=1)
    budgets = np.arange(1, SEGMENTS + 1) * max_bits // SEGMENTS
    ok = np.zeros(len(bits), bool)
    for start in range(SEGMENTS):
        ok |= (ring[:, start + 1 : start + 1 + SEGMENTS] - ring[:, start : start + 1] <= budgets).all(1)
    return ok


def _spanning_links(values: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    # Walks from value to value, so that n connected values give n - 1 links and not all pairs.
    rest = values.view(np.uint64)  # bit counts of negative numbers would differ
    while len(rest):
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            here = queue.pop()
            xor = rest ^ here
            near = within_ring_budget(xor, max_bits)
            near[near] = np.bitwise_count(xor[near]) <= max_bits
            for other in rest[near]:
                yield int(here), int(other)
                queue.append(other)
            rest = rest[~near]


def fingerprint_links(distinct: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links ``a, b`` that connect all of the distinct ``bits`` within ``max_bits`` of each other.

    Not every close pair gets a link, but every close pair is connected.
    """
    sets = _agreeing(max_bits)

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = batch.column("bits").to_numpy()
            segments = bits.view(np.uint8).reshape(-1, SEGMENTS).astype(np.int64)
            for number, members in enumerate(sets):
                key = np.full(len(bits), number, np.int64)
                for s in members:
                    key = key << 8 | segments[:, s]
                yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(bits)], ["key", "bits"])

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_key, held = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in _then_none(batches):
            if batch is not None:
                held_key = np.concatenate([held_key, batch.column("key").to_numpy()])
                held = np.concatenate([held, batch.column("bits").to_numpy()])
            if not len(held):
                continue
            # The last key may go on in the next batch.
            done = len(held) if batch is None else int(np.searchsorted(held_key, held_key[-1]))
            edges = np.flatnonzero(np.diff(held_key[:done], prepend=-1, append=-1)) if done else np.empty(0, np.int64)
            found: list[tuple[int, int]] = []
            for a, b in zip(edges[:-1], edges[1:], strict=True):
                if b - a > 1:
                    found += _spanning_links(held[a:b], max_bits)
            held_key, held = held_key[done:], held[done:]
            if found:
                pairs = np.array(found, np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    keyed = distinct.select("bits").mapInArrow(keys, "key long, bits long")
    return keyed.repartition("key").sortWithinPartitions("key").mapInArrow(links, "a long, b long")


def _then_none(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """``doc_id, bits, component_id`` of every row: its group's smallest ``doc_id`` names the group.

    Rows of equal fingerprints count once in the search, so copies cost nothing
    there.  Texts without words share the fingerprint 0.  A null ``doc_id`` never
    names a group that has another id.
    """
    marked = written(fingerprints(docs, shingle), "fingerprints")
    distinct = marked.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    groups = component_labels(fingerprint_links(distinct, max_bits)).withColumnRenamed("node", "bits")
    named = distinct.join(groups, "bits", "left").withColumn("component", F.coalesce("component", "bits"))
    first = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    names = named.select("bits", "component").join(first, "component").select("bits", "component_id")
    return marked.join(names, "bits").select("doc_id", "bits", "component_id")


def keep_one_per_group(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """One row of each near-duplicate group, all columns unchanged: the one with the smallest ``doc_id``.

    Of rows that repeat that id, one stays.  Rows without an id stay, since
    nothing tells them apart.
    """
    groups = near_duplicates(docs, shingle, max_bits)
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias("_kept")).distinct()
    chosen = docs.join(kept, docs["doc_id"] == kept["_kept"])
    once = chosen.withColumn("_n", F.expr("row_number() over (partition by _kept order by _kept)")).where("_n = 1")
    return once.select(*docs.columns).unionByName(docs.where(F.col("doc_id").isNull()))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and near-duplicate group: three-word shingles, at most 3 bits apart."""
    groups = near_duplicates(documents(spark, data_dir))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
