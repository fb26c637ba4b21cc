"""Finds benchmark items inside documents, copied or paraphrased, by latent semantic retrieval.

Benchmark items and document passages become TF-IDF vectors over the items'
words, weighted by how few documents hold a word.  Randomised singular value
decompositions, summed over partitions, give small latent spaces, each for so few
items that every item keeps enough of its length.  Passages that point the same
way as an item there are candidates; a candidate counts as a leak if most of the
item's words follow in order in the document and the answer is there too.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, chain, repeat
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.common import documents, in_chunks, texts_of
from farebox.sources.tables import read_table

#: Dimensions of a latent space, and extra random directions while fitting it.
RANK, SPARE = 64, 16
#: Most items in a latent space, and the least share of its length that each keeps there.  Copies of
#: items that keep under a tenth drown in the words around them.
ITEMS_PER_SPACE, KEPT = 4 * RANK, 0.2
#: Words in a block; a passage is three blocks, and passages start at every block.
BLOCK, BLOCKS = 16, 3
#: Least cosine of a candidate of at least two blocks, least share of the item's words in order, and of the answer's words.
COSINE, IN_ORDER, ANSWER = 0.5, 0.6, 0.5
#: Words in over this share of documents weigh nothing.
COMMON = 0.1
#: Items looked for in one pass over the documents; more take more passes.
ITEMS_PER_PASS = 20_000
#: Characters of text searched together.
CHUNK = 1_000_000
SEPARATORS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Lower-case words of a text, without ASCII punctuation."""
    return (text or "").lower().encode().translate(SEPARATORS).split()


@dataclass
class Item:
    """One benchmark item: its words, and those of its answer (by default the last third)."""

    item_id: object
    words: list[bytes]
    answer: set[bytes]

    def in_order(self, window: list[bytes]) -> float:
        """The longest common subsequence with a stretch of words, as a share of the item."""
        where: dict[bytes, int] = {}
        for i, w in enumerate(self.words):
            where[w] = where.get(w, 0) | 1 << i
        full = (1 << len(self.words)) - 1
        row = full  # a cleared bit is a step of the subsequence
        for w in window:
            if hit := where.get(w, 0) & row:
                row = (row + hit | row & ~where[w]) & full
        return (len(self.words) - row.bit_count()) / len(self.words)

    def leaks_into(self, window: list[bytes]) -> float:
        """The share of words in order if the item counts as leaked there, else 0."""
        present = set(window)
        # Words in order are at most the words present, which are quicker to count.
        if sum(map(present.__contains__, self.words)) < IN_ORDER * len(self.words):
            return 0.0
        if len(self.answer & present) < ANSWER * len(self.answer):
            return 0.0
        share = self.in_order(window)
        return share if share >= IN_ORDER else 0.0


@dataclass
class LatentSpace:
    """Some items of a pass and the vectors that find them."""

    members: np.ndarray  # places of the items in the pass
    terms: np.ndarray  # numbers of their terms
    projection: np.ndarray  # terms x rank, with the terms' weights in it
    vectors: np.ndarray  # items x rank, of length 1


@dataclass
class LatentIndex:
    """The items of one pass and the latent spaces that find them."""

    items: list[Item]
    terms: dict[bytes, int]
    spaces: list[LatentSpace]

    def __post_init__(self) -> None:
        self.sizes = np.array([len(i.words) for i in self.items])
        self.own = [{self.terms[w] for w in i.words if w in self.terms} for i in self.items]
        # An item with fewer of its terms around cannot have enough words in order.
        self.least = [len(own) + ceil(IN_ORDER * len(i.words)) - len(i.words) for own, i in zip(self.own, self.items, strict=True)]

    def search(self, texts: list[str]) -> Iterator[tuple[int, int, float, float]]:
        """``text, item, cosine, share in order`` for every item found in every text."""
        split = [words_of(t) for t in texts]
        sizes = np.array([len(ws) for ws in split])
        # Empty blocks between texts keep passages inside one text.
        first = np.concatenate([[0], np.cumsum(-(-sizes // BLOCK) + BLOCKS)])
        term = np.fromiter(map(self.terms.get, chain.from_iterable(split), repeat(-1)), np.int64, sizes.sum())
        place = np.arange(len(term)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        block = np.repeat(first[:-1], sizes) + place // BLOCK
        term, block = term[hit := term >= 0], block[hit]
        if not len(term):
            return
        before = np.searchsorted(block, np.arange(first[-1] + BLOCKS + 1))  # terms before each block
        terms, done = term.tolist(), set()
        for at, item, cosine in self._candidates(term, block, first[-1] + BLOCKS):
            text = np.searchsorted(first, at, side="right") - 1
            reach = -(-self.sizes[item] // BLOCK)
            low, high = before[np.maximum(at - reach, 0)], before[np.minimum(at + BLOCKS + reach, len(before) - 1)]
            for t, a, i, c, lo, hi in zip(*(x.tolist() for x in (text, at, item, cosine, low, high)), strict=True):
                if len(self.own[i].intersection(terms[lo:hi])) >= self.least[i] and (t, i) not in done:
                    start, around = (a - int(first[t])) * BLOCK, len(self.items[i].words)
                    window = split[t][max(0, start - around) : start + BLOCKS * BLOCK + around]
                    if share := self.items[i].leaks_into(window):
                        done.add((t, i))
                        yield t, i, c, share

    def _candidates(self, term: np.ndarray, block: np.ndarray, blocks: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        # First block, item and cosine of the passages near an item, for each latent space.
        for space in self.spaces:
            row = np.full(max(self.terms.values()) + 1, -1)
            row[space.terms] = np.arange(len(space.terms))
            known = row[term]
            own, where = known[hit := known >= 0], block[hit]
            if not len(own):
                continue
            starts = np.flatnonzero(np.diff(where, prepend=-1))
            sums = np.zeros((blocks, space.projection.shape[1]), np.float32)
            sums[where[starts]] = np.add.reduceat(space.projection[own], starts, axis=0)
            passages = sum(sums[i : len(sums) - BLOCKS + 1 + i] for i in range(BLOCKS))
            cosines = passages @ space.vectors.T
            cosines /= np.maximum(np.linalg.norm(passages, axis=1, keepdims=True), 1e-6)
            # A short item fills less of a passage, which lowers the cosine by the root of its share.
            share_of_passage = np.minimum(1, self.sizes[space.members] / (2 * BLOCK))
            at, item = np.nonzero(cosines >= COSINE * np.sqrt(share_of_passage))
            yield at, space.members[item], cosines[at, item]


def latent_space(vectors: DataFrame, width: int, rank: int = RANK) -> np.ndarray:
    """The leading right singular vectors (``width`` x ``rank``) of the rows ``terms, weights``.

    A random sketch is multiplied by the matrix and its transpose, twice; every
    partition returns one sum of ``width`` x (``rank`` + 16), whatever its rows.
    """
    basis = np.random.default_rng(11).standard_normal((width, min(width, rank + SPARE)))
    for _ in range(2):
        basis, _ = np.linalg.qr(basis)
        shared = vectors.sparkSession.sparkContext.broadcast(basis)

        def partial(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            total = np.zeros_like(shared.value)
            for batch in batches:
                for terms, weights in zip(batch.column("terms").to_pylist(), batch.column("weights").to_pylist(), strict=True):
                    total[terms] += np.outer(weights, np.array(weights) @ shared.value[terms])
            yield pa.RecordBatch.from_pydict({"total": [total.tobytes()]})

        parts = vectors.mapInArrow(partial, "total binary").toLocalIterator()
        basis = sum(np.frombuffer(p.total).reshape(basis.shape) for p in parts)
    left, _, _ = np.linalg.svd(basis, full_matrices=False)
    return left[:, :rank]


def _term_counts(docs: DataFrame, terms: dict[bytes, int]) -> tuple[np.ndarray, int]:
    # In how many documents each term stands, and the number of documents.
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, seen, rows = shared.value, Counter(), 0
        for batch in batches:
            for text in texts_of(batch, "text"):
                seen.update(own.keys() & set(words_of(text)))
                rows += 1
        yield pa.RecordBatch.from_pydict({"term": [-1, *(own[w] for w in seen)], "n": [rows, *seen.values()]})

    counts = np.zeros(len(terms) + 1)
    for r in docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        counts[r.term] = r.n
    return counts[:-1], int(counts[-1])


def build_index(docs: DataFrame, items: list[Item]) -> LatentIndex:
    """Weights the items' words by the documents that hold them, and fits the latent spaces."""
    terms = {w: i for i, w in enumerate(sorted({w for item in items for w in item.words}))}
    counts, total = _term_counts(docs, terms)
    weight = np.log((total + 1) / (counts + 0.5)).clip(0.05)
    common = counts > COMMON * total
    rare_in = [sum(not common[terms[w]] for w in set(item.words)) for item in items]
    # Items made of common words alone keep them, or nothing could find these items.
    needed = {terms[w] for item, n in zip(items, rare_in, strict=True) if n < 5 for w in item.words}
    weight[[i for i in np.flatnonzero(common) if i not in needed]] = 0
    rows = []
    for item in items:
        tf = Counter(terms[w] for w in item.words if weight[terms[w]])
        row = np.array([n * weight[t] for t, n in tf.items()])
        rows.append((np.array(list(tf)), row / np.linalg.norm(row)))
    spaces, groups = [], np.array_split(np.arange(len(items)), ceil(len(items) / ITEMS_PER_SPACE))
    while groups:
        members = groups.pop()
        own = np.unique(np.concatenate([rows[i][0] for i in members]))
        part = [(np.searchsorted(own, rows[i][0]).tolist(), rows[i][1].tolist()) for i in members]
        space = latent_space(docs.sparkSession.createDataFrame(part, "terms array<int>, weights array<double>"), len(own))
        vectors = np.stack([np.array(w) @ space[t] for t, w in part])
        kept = np.linalg.norm(vectors, axis=1, keepdims=True)
        # As many dimensions as items keep every item whole, so halving ends.
        if kept.min() < KEPT and len(members) > RANK:
            groups += np.array_split(members, 2)
            continue
        vectors /= np.maximum(kept, 1e-9)
        projection = space * weight[own, None]
        spaces.append(LatentSpace(members, own, projection.astype(np.float32), vectors.astype(np.float32)))
    return LatentIndex(items, {w: i for w, i in terms.items() if weight[i]}, spaces)


def _indexes(docs: DataFrame, benchmark: DataFrame) -> Iterator[LatentIndex]:
    answers = "answer" in benchmark.columns
    rows = benchmark.select("item_id", "text", *(["answer"] if answers else [])).toLocalIterator()
    for part in batched(rows, ITEMS_PER_PASS):
        items = []
        for r in part:
            if words := words_of(r.text):
                answer = words_of(r.answer) if answers else None
                items.append(Item(r.item_id, words, set(answer or words[-max(1, len(words) // 3) :])))
        if items:
            yield build_index(docs, items)


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, cosine, in_order`` for every benchmark item found in every document.

    Texts that are null or have no words hold nothing; such items are never found.
    Repeated rows are reported each.
    """
    id_kind, item_kind = (t.schema[c].dataType.simpleString() for t, c in ((docs, "doc_id"), (benchmark, "item_id")))
    schema = f"doc_id {id_kind}, item_id {item_kind}, cosine double, in_order double"
    found = docs.sparkSession.createDataFrame([], schema)
    for index in _indexes(docs, benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts, ids = texts_of(batch, "text"), batch.column("doc_id")
                for a, b in in_chunks([len(t) for t in texts], CHUNK):
                    if hits := list(shared.value.search(texts[a:b])):
                        row, item, cosine, share = zip(*hits, strict=True)
                        items = [shared.value.items[i].item_id for i in item]
                        yield pa.RecordBatch.from_arrays(
                            [ids[a:b].take(pa.array(row)), *map(pa.array, (items, cosine, share))],
                            ["doc_id", "item_id", "cosine", "in_order"],
                        )

        found = found.union(docs.select("doc_id", "text").mapInArrow(search, schema))
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows, all columns unchanged, that hold no benchmark item."""
    kept = docs
    for index in _indexes(docs, benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def keep(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = texts_of(batch, "text")
                clean = np.ones(len(texts), bool)
                for a, b in in_chunks([len(t) for t in texts], CHUNK):
                    clean[[a + hit[0] for hit in shared.value.search(texts[a:b])]] = False
                yield batch.filter(pa.array(clean))

        kept = kept.mapInArrow(keep, docs.schema)
    return kept


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold which benchmark items."""
    return find_leaks(documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))
