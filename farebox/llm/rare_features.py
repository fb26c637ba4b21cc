"""Similarity digests of texts from their improbable features.

Every 16-byte window of a text has an entropy.  Windows whose entropy is rare in
the corpus rank first; a window that ranks first in enough of its neighbourhoods
becomes a feature.  Features go into 256-byte Bloom filters, a new one whenever
the last is full, and two digests are compared by the bits their filters share
beyond what chance explains.

All lengths have features of this one kind, so a part of a text is like the whole.  A text
with fewer windows than compete in a neighbourhood has its rarest as only feature.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.common import documents, in_chunks, texts_of

WINDOW = 16
#: Entropy classes between no and most entropy of a window.
CLASSES = 1024
#: Neighbouring windows that compete, and how many neighbourhoods a feature must win.
NEIGHBOURS, WINS = 32, 8
#: Bytes of a filter, features it takes, and bits each feature sets.
FILTER, FEATURES, BITS = 256, 160, 5
CHUNK = 1 << 20
#: Bytes of text that a task compares, as long as that takes no more than ``MOST_BLOCKS`` tasks; then tasks grow.
BLOCK, MOST_BLOCKS = 64 << 20, 4096
NOTHING = np.empty(0, np.uint64)
BYTE_CODES = np.random.default_rng(23).integers(1, 1 << 63, 256, np.uint64)
#: What the n-th equal byte of a window adds to n log n, in millionths.
STEPS = np.round(np.diff([0.0, *(n * np.log2(n) for n in range(1, WINDOW + 1))]) * 1e6).astype(np.int64)


def entropy_classes(raw: np.ndarray) -> np.ndarray:
    """The entropy class of every window of the bytes, updated from one window to the next."""
    if len(raw) < WINDOW:
        return np.empty(0, np.int64)
    # How often each byte stands in the places before it that share a window with it, and in those after.
    before, after = np.zeros(len(raw), np.uint8), np.zeros(len(raw), np.uint8)
    for shift in range(1, WINDOW):
        same = (raw[shift:] == raw[:-shift]).view(np.uint8)
        before[shift:] += same
        after[:-shift] += same
    # A window gains the byte that enters and loses the one that leaves.
    gained, lost = np.cumsum(STEPS[before]), np.cumsum(STEPS[after])
    repeated = gained[WINDOW - 1 :] - np.concatenate([[0], lost[: len(raw) - WINDOW]])
    most = int(WINDOW * np.log2(WINDOW) * 1e6)
    return np.clip((most - repeated) * (CLASSES - 1) // most, 0, CLASSES - 1)


def _window_hashes(raw: np.ndarray) -> np.ndarray:
    h, step = BYTE_CODES[raw], 1
    while step < WINDOW:
        h = h[:-step] * np.uint64(0x9E3779B97F4A7C15 + 2 * step) + h[step:]
        step *= 2
    return (h ^ h >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)


def features_of(text: bytes, rank: np.ndarray) -> np.ndarray:
    """The hashes of a text's features, in order; ``rank`` orders entropy classes by rarity.

    A text shorter than a window is one feature; an empty one has none.
    """
    if not text:
        return NOTHING
    found = []
    for at in range(0, max(len(text) - WINDOW + 1, 1), CHUNK):
        raw = np.frombuffer(text[at : at + CHUNK + WINDOW + NEIGHBOURS - 2].ljust(WINDOW, b"\0"), np.uint8)
        hashes = _window_hashes(raw)
        # Rarity decides, then the hash, so that equal stretches choose alike anywhere.
        best = key = rank[entropy_classes(raw)].astype(np.uint64) << np.uint64(54) | hashes >> np.uint64(10)
        if len(key) < NEIGHBOURS:
            found.append(hashes[[int(key.argmin())]])
            continue
        step = 1
        while step < NEIGHBOURS:
            best = np.minimum(best[:-step], best[step:])
            step *= 2
        start = np.flatnonzero(np.concatenate([[True], best[1:] != best[:-1]]))
        wins = np.diff(start, append=len(best))
        chosen = best[start[wins >= min(WINS, wins.max())]]
        # The key holds all but ten bits of the hash, enough to set the filter's bits.
        found.append(chosen << np.uint64(10))
    return np.concatenate([f >> np.uint64(10) << np.uint64(10) for f in found])


def filters_of(features: np.ndarray) -> np.ndarray:
    """The chained filters, one row each, of distinct features in order of appearance."""
    _, first = np.unique(features, return_index=True)
    features = features[np.sort(first)]
    bits = np.zeros((-(-len(features) // FEATURES), FILTER * 8), np.uint8)
    row = np.arange(len(features)) // FEATURES
    for i in range(BITS):
        bits[row, (features >> np.uint64(10 + 11 * i) & np.uint64(FILTER * 8 - 1)).astype(np.int64)] = 1
    return np.packbits(bits, axis=1)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """0 to 1: how well the filters of the shorter digest are found in the other.

    For each, the best overlap counts, measured from what chance gives to full
    containment.  Two empty digests are alike, an empty and another are not.
    """
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    if a.shape == b.shape and (a == b).all():
        return 1.0
    few, many = (a, b) if len(a) <= len(b) else (b, a)
    set_few, set_many = np.bitwise_count(few).sum(1, dtype=np.int64), np.bitwise_count(many).sum(1, dtype=np.int64)
    total = 0.0
    for own, n in zip(few, set_few, strict=True):
        shared = np.bitwise_count(many & own).sum(1, dtype=np.int64)
        chance = n * set_many / (FILTER * 8)
        total += float(np.clip((shared - chance) / np.maximum(np.minimum(n, set_many) - chance, 1), 0, 1).max()) * n
    return total / float(set_few.sum())


def window_counts(docs: DataFrame) -> np.ndarray:
    """How many windows of all texts fall into each entropy class."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES, np.int64)
        for batch in batches:
            texts = [t.encode() for t in texts_of(batch, "text")]
            for a, b in in_chunks([len(t) for t in texts], CHUNK):
                joined, ends = b"".join(texts[a:b]), np.cumsum([len(t) for t in texts[a:b]])
                for at in range(0, len(joined), CHUNK):
                    classes = entropy_classes(np.frombuffer(joined[at : at + CHUNK + WINDOW - 1], np.uint8))
                    # Windows that run into the next text belong to none.
                    start = np.arange(at, at + len(classes))
                    inside = start + WINDOW <= ends[np.searchsorted(ends, start, side="right")]
                    total += np.bincount(classes[inside], minlength=CLASSES)
        kept = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"class": kept, "n": total[kept]})

    counts = np.zeros(CLASSES, np.int64)
    for r in docs.select("text").mapInArrow(count, "class long, n long").groupBy("class").agg(F.sum("n").alias("n")).collect():
        counts[r["class"]] = r.n
    return counts


def rarity_ranks(counts: np.ndarray) -> np.ndarray:
    """The rank of each entropy class by its share of all windows, rarest first."""
    counts = counts.copy()
    # Windows of hardly any entropy are padding and rules: they come last however rare they are.
    counts[: CLASSES // 6] = counts.max() + 1
    rank = np.empty(CLASSES, np.int64)
    rank[np.argsort(counts, kind="stable")] = np.arange(CLASSES)
    return rank


def digest(text: str, rank: np.ndarray) -> np.ndarray:
    """The filters of one text."""
    return filters_of(features_of(text.encode(), rank))


def with_next(docs: DataFrame, n_bytes: int = 0) -> DataFrame:
    """Rows in blocks, sorted so that each document's successor by descending ``doc_id`` follows it.

    Blocks are ranges of ids, as many as ``n_bytes`` of text call for, and at least as
    many as the session's shuffle partitions.  The first row of a block also closes the block
    before it, marked ``extra``, and the very first one closes the last block.
    """
    ids = docs.select("doc_id").where("doc_id is not null")
    blocks = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), min(n_bytes // BLOCK, MOST_BLOCKS))
    edges = ids.agg(
        F.percentile_approx("doc_id", [i / blocks for i in range(1, blocks + 1)], 10_000).alias("edges"),
        F.max("doc_id").alias("top"),
    ).first()
    heads = sorted({*(edges.edges or []), edges.top} - {None}, reverse=True)  # ids that open a block
    opening = F.array(*[F.lit(h).cast(docs.schema["doc_id"].dataType) for h in heads])
    block = F.size(F.filter(opening, lambda h: h >= F.col("doc_id"))) - 1 if heads else F.lit(0)
    rows = docs.select("doc_id", "text", F.coalesce(block, F.lit(len(heads) - 1)).cast("int").alias("block"))
    before = (F.col("block") + (len(heads) - 1)) % max(len(heads), 1)
    places = F.array(F.struct("block", F.lit(False).alias("extra")))
    copies = F.array(F.struct("block", F.lit(False).alias("extra")), F.struct(before.cast("int").alias("block"), F.lit(True).alias("extra")))
    is_head = F.coalesce(F.array_contains(opening, F.col("doc_id")), F.lit(False)) if heads else F.lit(False)
    spread = rows.select("doc_id", "text", F.explode(F.when(is_head, copies).otherwise(places)).alias("at"))
    spread = spread.select("at.block", "at.extra", "doc_id", "text")
    return spread.repartition(blocks, "block").sortWithinPartitions("block", "extra", F.desc("doc_id"), F.xxhash64("text"))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Digests every text and its edited form, and compares both and the next document's text.

    In the edited text, the last third of the characters gives way to the first
    as many of the next document, by descending ``doc_id``; the last document is
    followed by the first.  Null texts are empty; rows without an id come last.
    Returns ``doc_id, text_chars, edited, fingerprint, edited_fingerprint,
    near_edited, near_next``.
    """
    counts = window_counts(docs)
    shared = docs.sparkSession.sparkContext.broadcast(rarity_ranks(counts))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rank, last, out, size = shared.value, None, [], 0
        for row in _rows(batches):
            mine = digest(row[3], rank) if row else None
            if last and not last[1]:
                # Only ids that are all null leave the last row of a block without a successor.
                follows = row and row[0] == last[0]
                out.append(compared(last, kept, row[3] if follows else "", mine if follows else digest("", rank), rank))
                size += len(last[3])
            if out and (row is None or size > CHUNK):
                yield pa.RecordBatch.from_pylist(out, schema)
                out, size = [], 0
            last, kept = row, mine

    def compared(row: tuple, mine: np.ndarray, following: str, theirs: np.ndarray, rank: np.ndarray) -> dict:
        text, cut = row[3], len(row[3]) // 3
        edited = text[: len(text) - cut] + following[:cut]
        changed = digest(edited, rank)
        codes = (base64.b64encode(d.tobytes()).decode() for d in (mine, changed))
        values = row[2], len(text), edited, *codes, likeness(mine, changed), likeness(mine, theirs)
        return dict(zip(schema.names, values, strict=True))

    schema = pa.schema([
        ("doc_id", pa.string() if kind == "string" else pa.int64()), ("text_chars", pa.int64()), ("edited", pa.string()),
        ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64()),
    ])
    result = f"doc_id {kind}, text_chars long, edited string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return with_next(docs, int(counts.sum())).mapInArrow(compare, result)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple | None]:
    for batch in batches:
        columns = (batch.column(i).to_pylist() for i in range(3))
        yield from zip(*columns, texts_of(batch, "text"), strict=True)
    yield None


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's digest, that of its edited text, and their likeness."""
    return compare_with_edits(documents(spark, data_dir)).select(
        "doc_id",
        F.col("text_chars").alias("n_chars"),
        F.sha2(F.encode("edited", "UTF-8"), 256).alias("edited_sha256"),
        "fingerprint",
        "edited_fingerprint",
        "near_edited",
        "near_next",
    )
