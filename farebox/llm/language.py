"""Language identification with a recurrent network over bytes.

The network gives every byte of a text a probability for each language; a
document's probabilities are their mean over all its bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.byte_tagger import ByteTagger, windows_of
from farebox.llm.common import documents, id_remainder, in_chunks, texts_of

#: Most labelled documents that the network is fitted on, and windows taken from each.
LABELLED_ROWS, WINDOWS_EACH = 4_000, 8
#: Bytes labelled together.
CHUNK = 1 << 18
UNDETERMINED = "und"


@dataclass
class LanguageModel:
    """The network and the languages it tells apart."""

    languages: list[str]
    tagger: ByteTagger | None

    def predict(self, texts: list[str]) -> tuple[list[str], list[float]]:
        """Language and pooled probability of each text; ``und`` and 0 without a letter."""
        names, scores = [UNDETERMINED] * len(texts), [0.0] * len(texts)
        known = [i for i, t in enumerate(texts) if self.languages and any(map(str.isalpha, t))]
        raw = [texts[i].encode() for i in known]
        for a, b in in_chunks([len(r) for r in raw], CHUNK):
            pooled = self.pooled(raw[a:b])
            for i, p in zip(known[a:b], pooled, strict=True):
                names[i], scores[i] = self.languages[int(p.argmax())], float(min(p.max(), 1.0))
        return names, scores

    def pooled(self, raw: list[bytes]) -> np.ndarray:
        """The mean label probabilities over all bytes of each text."""
        if self.tagger is None:
            return np.ones((len(raw), 1))
        codes, inside, owner = windows_of(raw)
        sums = np.zeros((len(raw), len(self.languages)))
        for at in range(0, codes.shape[1], 4096):
            part = slice(at, at + 4096)
            p = self.tagger.probabilities(codes[:, part], inside[:, part])
            p *= inside[:, None, part]
            for label, column in enumerate(p.sum(0)):
                sums[:, label] += np.bincount(owner[part], column, len(raw))
        return sums / np.array([[len(r)] for r in raw])


def fit_model(docs: DataFrame, labelled_rows: int = LABELLED_ROWS) -> LanguageModel:
    """Fits the network on ``text`` and ``lang`` of at most ``labelled_rows`` rows with both.

    The sample takes the ids with the smallest hashes; of each text it uses
    windows spread over its whole length.  With one language, that language is
    always the answer; with none, every text is undetermined.
    """
    usable = docs.where("lang is not null and text is not null").select("doc_id", "lang", "text")
    chosen = usable.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(labelled_rows).distinct()

    def excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for lang, text in zip(batch.column("lang").to_pylist(), texts_of(batch, "text"), strict=True):
                codes, _, _ = windows_of([text.encode()])
                size, n = len(text.encode()), codes.shape[1]
                for w in sorted({k * n // WINDOWS_EACH for k in range(WINDOWS_EACH)} if n else ()):
                    out.append((lang, codes[: size - w * len(codes), w].tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], t) for i, t in ((0, pa.string()), (1, pa.binary()))], ["lang", "bytes"])

    rows = usable.join(F.broadcast(chosen), "doc_id").mapInArrow(excerpts, "lang string, bytes binary").collect()
    rows.sort()
    languages = sorted({r.lang for r in rows})
    if len(languages) < 2:
        return LanguageModel(languages, None)
    codes, inside, _ = windows_of([bytes(r.bytes) for r in rows])
    labels = np.array([languages.index(r.lang) for r in rows])
    return LanguageModel(languages, ByteTagger.new(len(languages)).fit(codes, inside, labels))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score`` of every row."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = shared.value.predict(texts_of(batch, "text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"]
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language, learned from the documents outside the held-out fold."""
    docs = documents(spark, data_dir)
    model = fit_model(docs.where(id_remainder("doc_id", 4) != 2))
    held_out = (id_remainder("doc_id", 4) == 2).alias("held_out")
    return identify(docs, model).select("doc_id", held_out, "lang_pred", "score")
