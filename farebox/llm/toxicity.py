"""Toxicity scores from boosted trees over a few dense text features.

A lexicon of abusive words and word beginnings is mined from labelled
documents.  Each text becomes a short vector: how dense lexicon words are, how
often one stands near a second-person word, capitals, punctuation and
obfuscated spellings.  Gradient-boosted trees score the vector and isotonic
regression turns the score into a probability.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm import boosted_trees
from farebox.llm.common import documents, id_remainder, texts_of
from farebox.sources.tables import read_table

THRESHOLD = 0.7
#: Most labelled documents that the lexicon and the trees are fitted on.
LABELLED_ROWS = 20_000
#: Most lexicon entries.
LEXICON_SIZE = 400
#: Lengths of the word beginnings that may enter the lexicon beside whole words.
STEMS = (4, 5)

WORD = re.compile(r"\w+")
#: Letters with digits or masking symbols between them, as in "st*pid" or "l0ser".
OBFUSCATED = re.compile(r"[^\W\d_]+[*@$!0-9]+[^\W\d_]")
#: Second-person words of English, German, French and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself ya u du dich dir dein deine ihr euch tu te toi ton ta vous votre tú ti tus usted ustedes".split()
)
CAPITALS = bytes(range(65, 91))
PUNCTUATION = bytes(b for b in range(33, 127) if not chr(b).isalnum())


def _terms(text: str) -> set[str]:
    words = set(WORD.findall(text.lower()))
    return words | {f"{w[:n]}*" for n in STEMS for w in words if len(w) >= n}


def lexicon_of(labelled: DataFrame, size: int = LEXICON_SIZE) -> frozenset[str]:
    """Words, and beginnings marked ``*``, that toxic documents hold far more often than others.

    ``labelled`` has ``text`` and ``toxic``.  A term needs four toxic documents
    and twenty times the odds of a clean one.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        toxic, clean = Counter(), Counter()
        for batch in batches:
            for text, label in zip(texts_of(batch, "text"), batch.column("toxic").to_pylist(), strict=True):
                (toxic if label else clean).update(_terms(text))
        terms = [*(toxic.keys() | clean.keys())]
        yield pa.RecordBatch.from_pydict(
            {"term": terms, "toxic": [toxic[t] for t in terms], "clean": [clean[t] for t in terms]}
        )

    counts = (
        labelled.select("text", "toxic").mapInArrow(count, "term string, toxic long, clean long")
        .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    )
    totals = labelled.agg(F.count_if(F.col("toxic") > 0).alias("toxic"), F.count_if(F.col("toxic") == 0).alias("clean")).first()
    ratio = (F.col("toxic") + 0.5) / (totals.toxic + 1) * (totals.clean + 1) / (F.col("clean") + 0.5)
    top = counts.where((F.col("toxic") >= 4) & (ratio >= 20)).orderBy(F.desc("toxic"), "term").limit(size)
    return frozenset(r.term for r in top.collect())


def features_of(text: str, lexicon: frozenset[str]) -> list[float]:
    """The dense vector of one text; an empty text gives zeros."""
    words = WORD.findall(text.lower())
    n, size = max(len(words), 1), max(len(text), 1)
    stem_a, stem_b = STEMS
    listed = {w for w in set(words) if w in lexicon or f"{w[:stem_b]}*" in lexicon or f"{w[:stem_a]}*" in lexicon}
    hits = [i for i, w in enumerate(words) if w in listed] if listed else []
    near = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - 3) : i + 4]) for i in hits)
    raw = text.encode("utf-8", "replace")
    return [
        float(len(hits)),
        100 * len(hits) / n,
        float(near),
        len(set(words[i] for i in hits)),
        100 * (len(raw) - len(raw.translate(None, CAPITALS))) / size,
        100 * (len(raw) - len(raw.translate(None, PUNCTUATION))) / size,
        100 * text.count("!") / size,
        100 * len(OBFUSCATED.findall(text)) / n,
        float(np.log1p(len(words))),
    ]


@dataclass
class ToxicityModel:
    """What scoring needs: the lexicon and the calibrated trees (or a constant without labels)."""

    lexicon: frozenset[str]
    trees: boosted_trees.BoostedTrees | None
    constant: float = 0.0

    def score(self, texts: list[str]) -> np.ndarray:
        if self.trees is None or not texts:
            return np.full(len(texts), self.constant)
        return self.trees.probability(np.array([features_of(t, self.lexicon) for t in texts], float))


def fit_model(docs: DataFrame, labels: DataFrame, labelled_rows: int = LABELLED_ROWS) -> ToxicityModel:
    """Fits the lexicon and the trees on at most ``labelled_rows`` labelled documents.

    The sample takes the ids with the smallest hashes.  Labels without an id or
    a value are left out; an id labelled twice is toxic if either label says so.
    With labels of one class only, every text scores that class's smoothed rate.
    """
    chosen = (
        labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(labelled_rows)
    )
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").persist()
    try:
        lexicon = lexicon_of(sample)

        def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                x = [features_of(t, lexicon) for t in texts_of(batch, "text")]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(x, pa.list_(pa.float64())), batch.column("toxic")], ["doc_id", "x", "toxic"]
                )

        schema = f"doc_id {sample.schema['doc_id'].dataType.simpleString()}, x array<double>, toxic int"
        rows = sample.withColumn("toxic", F.col("toxic").cast("int")).mapInArrow(vectors, schema).toPandas()
    finally:
        sample.unpersist()
    rows = rows.sort_values("doc_id", ignore_index=True)
    y = (rows.toxic.to_numpy() > 0).astype(int)
    if len(y) < 20 or y.min() == y.max():
        return ToxicityModel(lexicon, None, float(y.sum() + 0.5) / (len(y) + 1) if len(y) else 0.5)
    return ToxicityModel(lexicon, boosted_trees.fit(np.stack(rows.x.to_numpy()), y))


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` of every row; a null text scores as an empty one."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(shared.value.score(texts_of(batch, "text")))], ["doc_id", "score"]
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The rows, all columns unchanged, whose text scores below ``threshold``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(shared.value.score(texts_of(batch, "text")) < threshold))

    return docs.mapInArrow(keep, docs.schema)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity, learned from the labels outside the held-out fold."""
    docs = documents(spark, data_dir)
    labels = read_table(spark, data_dir, "labels").where(id_remainder("doc_id", 3) != 1)
    scored = score_documents(docs, fit_model(docs, labels))
    return scored.select(
        "doc_id",
        (id_remainder("doc_id", 3) == 1).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
