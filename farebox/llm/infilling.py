"""Fill-in-the-middle examples: a text is cut in three and its middle moved to the end.

A text of whole lines becomes prefix, middle and suffix.  Sentinels are inserted
at the cuts of one byte buffer, and neighbouring segments change places there by
three reversals, so no second copy of the text is put together.  The same
rotations in reverse order give the text back exactly.

Two orders exist: ``psm`` (prefix, suffix, middle) and ``spm`` (suffix, prefix,
middle).  A text stays ``plain`` if it is empty, holds a sentinel itself, or is
not drawn.  All draws come from a digest of the row's id, so a task that runs
again gives the same rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.llm.common import documents, in_chunks

#: Bytes of text in one batch of results.
CHUNK = 8 << 20


@dataclass(frozen=True)
class Infilling:
    """How texts are drawn and marked.

    ``percent`` of the texts are rearranged, ``spm_percent`` of those with the
    suffix first.  A sentinel must not end as another one begins: the first
    place where it stands is then always its own.
    """

    seed: int = 7
    percent: int = 100
    spm_percent: int = 50
    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self) -> None:
        marks = (self.prefix, self.suffix, self.middle)
        if not all(marks) or len(set(marks)) < 3:
            raise ValueError("the three sentinels must differ and not be empty")
        overlaps = any(a[-k:] == b[:k] for a in marks for b in marks for k in range(1, min(len(a), len(b)) + (a != b)))
        if overlaps or any(a in b for a in marks for b in marks if a != b):
            raise ValueError("a sentinel overlaps with itself or another one")

    @property
    def marks(self) -> tuple[bytes, bytes, bytes]:
        return self.prefix.encode(), self.suffix.encode(), self.middle.encode()

    def draws(self, row_id: object) -> list[int]:
        """Four 32-bit integers that depend on the seed and the row's id alone."""
        digest = sha256(f"{self.seed}:{row_id}".encode()).digest()
        return [int.from_bytes(digest[i : i + 4], "big") for i in range(0, 16, 4)]


def swap(text: bytearray, start: int, cut: int, end: int) -> None:
    """Exchanges ``text[start:cut]`` and ``text[cut:end]`` in place, by reversing both and then the whole."""
    for a, b in ((start, cut), (cut, end), (start, end)):
        text[a:b] = text[a:b][::-1]


def line_ends(text: bytes) -> list[int]:
    """Where the lines of a text end; a last line without a newline counts."""
    ends, at = [], text.find(b"\n")
    while at >= 0:
        ends.append(at + 1)
        at = text.find(b"\n", at + 1)
    if text and not text.endswith(b"\n"):
        ends.append(len(text))
    return ends


def characters(text: bytes) -> int:
    return len(text.decode("utf-8", "replace"))


def rearranged(text: bytes, row_id: object, plan: Infilling) -> tuple[int, str, int | None, int | None, bytes]:
    """Number of lines, form, characters of prefix and middle (None if plain), and the text to train on."""
    ends = line_ends(text)
    first, second, drawn, order = plan.draws(row_id)
    prefix, suffix, middle = plan.marks
    if not text or drawn % 100 >= plan.percent or any(m in text for m in plan.marks):
        return len(ends), "plain", None, None, text
    start, stop = sorted([0, *ends][draw % (len(ends) + 1)] for draw in (first, second))
    buffer = bytearray(text)
    for at, mark in ((stop, suffix), (start, middle), (0, prefix)):
        buffer[at:at] = mark
    head, moved = len(prefix) + start, len(middle) + stop - start
    swap(buffer, head, head + moved, len(buffer))
    form = "psm"
    if order % 100 < plan.spm_percent:
        swap(buffer, 0, head, len(buffer) - moved)
        form = "spm"
    return len(ends), form, characters(text[:start]), characters(text[start:stop]), bytes(buffer)


def restored(output: bytes, form: str, plan: Infilling) -> bytes:
    """The text that ``rearranged`` was given, from its output and form."""
    if form == "plain":
        return output
    prefix, suffix, middle = plan.marks
    buffer = bytearray(output)
    last = buffer.find(middle)
    if form == "spm":
        swap(buffer, 0, buffer.find(prefix), last)
    cut = buffer.find(suffix)
    swap(buffer, cut, last, len(buffer))
    for mark in (suffix, middle, prefix):
        at = buffer.find(mark)
        del buffer[at : at + len(mark)]
    return bytes(buffer)


def _bytes(column: pa.Array) -> list[bytes]:
    # Spark's strings need not be valid UTF-8, so texts go in and out as they are.
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def _strings(texts: list[bytes]) -> pa.Array:
    return pa.array(texts, pa.binary()).view(pa.string())


def infill(docs: DataFrame, plan: Infilling = Infilling()) -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars, output`` of every row of ``docs``.

    ``n`` counts the text's lines and ``output`` is the text to train on.  A null
    text counts as empty and stays plain, as does a text that holds a sentinel;
    rows with the same id and text give the same result, a null id included.
    Other columns of ``docs`` are left out.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, ids = _bytes(batch.column("text")), batch.column("doc_id").to_pylist()
            for a, b in in_chunks([len(t) for t in texts], CHUNK):
                rows = [rearranged(text, row_id, plan) for text, row_id in zip(texts[a:b], ids[a:b], strict=True)]
                n, form, before, inside, output = zip(*rows, strict=True)
                counts = (pa.array(c, pa.int64()) for c in (before, inside))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[a:b], pa.array(n, pa.int64()), pa.array(form), *counts, _strings(output)], names
                )

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, output string"
    )


def restore(examples: DataFrame, plan: Infilling = Infilling()) -> DataFrame:
    """Rows with ``form`` and ``output``, as ``infill`` gives them, with the original text added as ``restored``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            outputs, forms = _bytes(batch.column("output")), batch.column("form").to_pylist()
            for a, b in in_chunks([len(t) for t in outputs], CHUNK):
                texts = [restored(output, form, plan) for output, form in zip(outputs[a:b], forms[a:b], strict=True)]
                part = batch.slice(a, b - a)
                yield pa.RecordBatch.from_arrays([*part.columns, _strings(texts)], [*part.schema.names, "restored"])

    examples = examples.drop("restored")
    return examples.mapInArrow(run, T.StructType([*examples.schema.fields, T.StructField("restored", T.StringType())]))


def infilled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form, cut sizes and digests of every document's training text, and of the text restored from it."""
    return restore(infill(documents(spark, data_dir))).select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2("restored", 256).alias("restored_sha256"),
    )
