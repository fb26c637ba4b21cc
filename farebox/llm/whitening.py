"""Embeddings on their principal components, each scaled to variance one.

Entries are first rounded to integers, so equal vectors are found exactly and
sums do not depend on their order.  Every distinct vector counts once.

1. Each task keeps a spectrum of its vectors and updates it vector by vector.
2. A few spectra at a time are combined, until one is left.
3. Its eigenvectors are the basis of a Rayleigh-Ritz step over all vectors,
   which removes the rounding that the updates have piled up.

Only sums leave the tasks, a few partitions' at a time, so the driver receives
matrices of a size set by the number of dimensions.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.common import written
from farebox.llm.spectra import Spectrum
from farebox.sources.tables import read_table

#: Vectors that one task adds to its spectrum.
TASK_VECTORS = 4096
#: Partial results that are combined in one task.
FAN_IN = 8
#: Rows of output in one batch.
OUT_ROWS = 1 << 16

OUTPUT = "component int, n long, deviation long, whitened double, explained double, identity_error double"


def rounded(embedding: Column, scale: int) -> Column:
    """Entries times ``scale``, rounded down to integers; null if one of them is null or not finite."""
    usable = F.forall(embedding, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)) & ~F.isnan(c))
    return F.when(usable, F.transform(embedding, lambda c: F.floor(c.cast("double") * scale)))


def _vectors(batch: pa.RecordBatch, size: int) -> np.ndarray:
    return batch.column("vector").flatten().to_numpy().reshape(-1, size)


def combined(vectors: DataFrame, size: int, start: Callable[[Iterator[np.ndarray]], object], merge: Callable[[object, object], object]):
    """Every partition's vectors taken in by ``start``, and the results merged, ``FAN_IN`` of them at a time."""

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = start(_vectors(b, size) for b in batches)
        yield pa.RecordBatch.from_pydict({"part": [TaskContext.get().partitionId()], "state": [pickle.dumps(state)]})

    def further(group: pd.DataFrame) -> pd.DataFrame:
        states = map(pickle.loads, group.sort_values("part")["state"])
        return pd.DataFrame({"part": [group["part"].iloc[0]], "state": [pickle.dumps(reduce(merge, states))]})

    partitions = vectors.rdd.getNumPartitions()
    parts = vectors.mapInArrow(first, "part long, state binary")
    while partitions > 1:
        partitions = -(-partitions // FAN_IN)
        group = F.floor(F.col("part") / FAN_IN)
        parts = parts.groupBy(group.alias("group")).applyInPandas(further, "part long, state binary")
        parts = parts.withColumn("part", group)
    return pickle.loads(parts.first().state)


class Whitening(NamedTuple):
    """Distinct vectors, their sums, and per component its direction over its deviation and its share of the variance."""

    n: int
    total: np.ndarray
    axes: np.ndarray
    explained: np.ndarray
    identity_error: float


def _spectrum(vectors: DataFrame, size: int) -> Spectrum:
    def start(batches: Iterator[np.ndarray]) -> Spectrum:
        spectrum = Spectrum.empty(size)
        for batch in batches:
            for vector in batch:
                spectrum.add(vector)
        return spectrum

    def merge(a: Spectrum, b: Spectrum) -> Spectrum:
        a.merge(b)
        return a

    return combined(vectors, size, start, merge)


def _covariance(vectors: DataFrame, size: int, mean: np.ndarray, n: int, basis: np.ndarray) -> np.ndarray:
    """The covariance of the centred vectors' coordinates in ``basis``."""

    def start(batches: Iterator[np.ndarray]) -> np.ndarray:
        total = np.zeros((basis.shape[1],) * 2)
        for batch in batches:
            at = (batch - mean) @ basis
            total += at.T @ at
        return total

    return combined(vectors, size, start, np.add) / n


def fit(vectors: DataFrame, components: int) -> Whitening | None:
    """The whitening of distinct integer vectors (column ``vector``, stored); None if there are none.

    The vectors have the most frequent number of entries, the larger one in a
    tie.  A direction in which they do not vary has no component.
    """
    sizes = vectors.groupBy(F.size("vector").alias("size")).count().where("size > 0")
    most = sizes.orderBy(F.desc("count"), F.desc("size")).first()
    if most is None:
        return None
    size, n = most["size"], most["count"]
    vectors = vectors.where(F.size("vector") == size)
    spectrum = _spectrum(vectors.repartition(-(-n // TASK_VECTORS)), size)
    mean = spectrum.total / n
    within = _covariance(vectors, size, mean, n, spectrum.vectors)
    values, turn = np.linalg.eigh((within + within.T) / 2)
    values, directions = values[::-1], (spectrum.vectors @ turn)[:, ::-1]
    kept = min(components, int((values > size * np.finfo(float).eps * max(values[0], 0)).sum()))
    axes = directions[:, :kept] / np.sqrt(values[:kept])
    error = np.abs(_covariance(vectors, size, mean, n, axes) - np.eye(kept)).max() if kept else 0.0
    return Whitening(n, spectrum.total, axes, values[:kept] / values.sum() if kept else values[:0], float(error))


def _deviation(vectors: np.ndarray, model: Whitening) -> np.ndarray:
    """Sum of ``(n * x - S) ** 2`` over the dimensions, exactly."""
    largest = model.n * float(np.abs(vectors).max(initial=0)) + float(np.abs(model.total).max())
    if largest * largest * vectors.shape[1] < 2**62:
        return ((model.n * vectors - model.total) ** 2).sum(1)
    exact = ((model.n * vectors.astype(object) - model.total.astype(object)) ** 2).sum(1)
    if max(exact) >= 2**63:
        raise OverflowError("the deviation of a vector does not fit a long")
    return exact.astype(np.int64)


def whiten(embeddings: DataFrame, components: int = 16, scale: int = 64) -> DataFrame:
    """One row per row of ``embeddings`` (``vec_id``, ``embedding``) and component.

    ``whitened`` is the vector's coordinate on the component, from the mean, over
    the component's standard deviation; ``explained`` the component's share of the
    variance; ``n`` the number of distinct vectors; ``deviation`` the sum of
    ``(n * x - S) ** 2`` over the dimensions, with ``S`` the sums of the distinct
    vectors; ``identity_error`` how far the covariance of all whitened vectors is
    from the identity at most.  Adding a constant to all entries changes none of these.

    Rows whose vector is null, has a null or non-finite entry, or has not the most
    frequent number of entries give no rows; neither does a table with fewer than two
    distinct vectors.  Repeated rows stay repeated.  Other columns are left out.
    """
    kind = embeddings.schema["vec_id"].dataType.simpleString()
    whole = embeddings.select("vec_id", rounded(F.col("embedding"), scale).alias("vector")).where("vector is not null")
    model = fit(written(whole.select("vector").distinct(), "vectors"), components)
    if model is None or not len(model.explained):
        return embeddings.sparkSession.createDataFrame([], f"vec_id {kind}, {OUTPUT}")
    size, kept = model.axes.shape
    mean = model.total / model.n
    names = ["vec_id", *(c.split()[0] for c in OUTPUT.split(", "))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = max(1, OUT_ROWS // kept)
        for whole_batch in batches:
            for at in range(0, whole_batch.num_rows, step):
                batch = whole_batch.slice(at, step)
                vectors, rows = _vectors(batch, size), batch.num_rows
                once = np.repeat(np.arange(rows), kept)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("vec_id").take(pa.array(once)),
                        pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), rows)),
                        pa.array(np.full(rows * kept, model.n)),
                        pa.array(_deviation(vectors, model)[once]),
                        pa.array(((vectors - mean) @ model.axes).ravel()),
                        pa.array(np.tile(model.explained, rows)),
                        pa.array(np.full(rows * kept, model.identity_error)),
                    ],
                    names,
                )

    return whole.where(F.size("vector") == size).mapInArrow(run, f"vec_id {kind}, {OUTPUT}")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 16 whitened components of every row of the ``embeddings`` table."""
    return whiten(read_table(spark, data_dir, "embeddings"))
