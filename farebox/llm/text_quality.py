"""Document quality by co-training a text view and a metadata view.

One classifier sees the text only, the other only what is recorded about the
document: source, language and length.  Both start from the labelled rows.  In
each round, each labels the unlabelled rows it is surest of for the other.  In
the end both are calibrated on labelled rows that neither has learned from, and
their odds are combined.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm import boosted_trees
from farebox.llm.common import documents, texts_of
from farebox.sources.tables import read_table

#: Most labelled and unlabelled rows that the classifiers are fitted on.
LABELLED_ROWS, UNLABELLED_ROWS = 15_000, 15_000
ROUNDS, PER_ROUND, SURE = 4, 500, 0.95
WORD = re.compile(r"\w+")
GOOD = 0.5


def text_features(text: str) -> list[float]:
    """What the text view sees: symbols, case, repetition and shape.  An empty text gives zeros."""
    if not text:
        return [0.0] * 10
    words, lines, size = text.split(), text.splitlines(), len(text)
    raw = text.encode()

    def count(chars: bytes) -> float:
        return 100 * (len(raw) - len(raw.translate(None, chars))) / size

    return [
        count(b"*#$%&@^~|<>{}[]\\_=+"), count(b"!?"), count(b".,;:"), count(b"0123456789"), count(bytes(range(65, 91))),
        len(set(words)) / max(len(words), 1), len(set(lines)) / max(len(lines), 1), size / max(len(words), 1),
        float(np.log1p(len(words))), len(WORD.findall(text)) / max(len(words), 1),
    ]


@dataclass
class QualityModel:
    """Two calibrated views and the rates of good rows by source and by language."""

    text: boosted_trees.BoostedTrees | None
    metadata: boosted_trees.BoostedTrees | None
    rates: dict[tuple[str, str | None], float]
    prior: float

    def metadata_features(self, source: str | None, lang: str | None, n_chars: int | None) -> list[float]:
        rates = [self.rates.get(k, self.prior) for k in (("source", source), ("lang", lang))]
        return [*rates, float(np.log1p(max(n_chars or 0, 0)))]

    def score(self, text_rows: np.ndarray, metadata_rows: np.ndarray) -> np.ndarray:
        """text, metadata and combined probability of each row."""
        if self.text is None or self.metadata is None or not len(text_rows):
            return np.full((3, len(text_rows)), self.prior)
        views = np.stack([self.text.probability(text_rows), self.metadata.probability(metadata_rows)]).clip(0.005, 0.995)
        odds = np.log(views / (1 - views)).sum(0) - np.log(self.prior / (1 - self.prior))
        return np.vstack([views, 1 / (1 + np.exp(-odds))])


def co_train(views: list[np.ndarray], labels: np.ndarray) -> list[boosted_trees.BoostedTrees]:
    """Fits a classifier per view; ``labels`` is -1 where unknown."""
    known = np.random.default_rng(2).permutation(np.flatnonzero(labels >= 0))
    held, start = known[::5], np.setdiff1d(known, known[::5])
    own = [labels.copy() for _ in views]
    for y in own:
        y[held] = -1
    for round_ in range(ROUNDS + 1):
        models = [boosted_trees.fit(x[y >= 0], y[y >= 0], trees=40) for x, y in zip(views, own, strict=True)]
        if round_ == ROUNDS:
            break
        for model, x, theirs in zip(models, views, reversed(own), strict=True):
            free = np.flatnonzero((theirs < 0) & (labels < 0))
            p = model.probability(x[free])
            for label, sure in ((1, p), (0, 1 - p)):
                # Each class grows by its share of the labelled rows.
                most = round(PER_ROUND * np.mean(labels[start] == label))
                best = np.argsort(-sure, kind="stable")[:most]
                theirs[free[best[sure[best] >= SURE]]] = label
    for model, x in zip(models, views, strict=True):
        model.knots = boosted_trees.fit_isotonic(model.margin(x[held]), labels[held].astype(float))
    return models


def fit_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fits both views on bounded samples of labelled and unlabelled rows, those with the smallest id hashes.

    Without labels of both classes every document scores the labelled rate of good rows.
    """
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    order = F.xxhash64("doc_id")
    chosen = known.orderBy(order, "doc_id").limit(LABELLED_ROWS)
    others = docs.select("doc_id").join(known, "doc_id", "left_anti").distinct().orderBy(order, "doc_id").limit(UNLABELLED_ROWS)
    sample = chosen.union(others.select("doc_id", F.lit(-1)))
    columns = ["doc_id", "quality", "source", "lang", "n_chars", "text"]

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = pa.array([text_features(t) for t in texts_of(batch, "text")], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns[:-1]), x], [*columns[:-1], "x"])

    joined = docs.join(F.broadcast(sample), "doc_id").select(
        F.col("doc_id").cast("string"), F.col("quality").cast("int"), "source", "lang", F.col("n_chars").cast("long"), "text"
    )
    schema = "doc_id string, quality int, source string, lang string, n_chars long, x array<double>"
    rows = joined.mapInArrow(vectors, schema).toPandas().sort_values("doc_id", ignore_index=True)
    y = rows.quality.to_numpy(int)
    seen = rows[y >= 0]
    prior = float((seen.quality.sum() + 0.5) / (len(seen) + 1))
    model = QualityModel(None, None, {}, prior)
    for kind in ("source", "lang"):
        groups = seen.groupby(kind, dropna=False).quality.agg(["sum", "count"])
        model.rates |= {(kind, k if isinstance(k, str) else None): (r["sum"] + 20 * prior) / (r["count"] + 20) for k, r in groups.iterrows()}
    if len(seen) >= 50 and seen.quality.nunique() == 2:
        about = [
            model.metadata_features(*(v if v == v else None for v in r)) for r in zip(rows.source, rows.lang, rows.n_chars, strict=True)
        ]
        model.text, model.metadata = co_train([np.stack(rows.x.to_numpy()), np.array(about)], y)
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id, text_score, metadata_score, score`` of every row; higher is better."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            about = zip(*(batch.column(c).to_pylist() for c in ("source", "lang", "n_chars")), strict=True)
            scores = own.score(
                np.array([text_features(t) for t in texts_of(batch, "text")]), np.array([own.metadata_features(*a) for a in about])
            )
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, scores)], ["doc_id", "text_score", "metadata_score", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", "source", "lang", "n_chars").mapInArrow(
        score, f"doc_id {kind}, text_score double, metadata_score double, score double"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality from both views, and whether it is good enough to keep."""
    docs = documents(spark, data_dir)
    scored = score_quality(docs, fit_model(docs, read_table(spark, data_dir, "labels")))
    return scored.withColumn("keep", F.col("score") >= GOOD)
