"""Byte-pair encoding with word ends, and decoding, driven by segment trees.

Each word keeps a segment tree over the ranks of its adjacent symbol pairs.
The root is the lowest rank, leftmost first; that pair is merged, and only the
leaves beside it change, so a merge costs a walk up the tree.  Short words are
encoded together, one merge of every word per step; long ones one by one.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.common import documents, in_chunks, texts_of

TOKENIZER_FILE = "word_bpe_49k.json"
NONE = np.iinfo(np.int64).max
#: Words of more symbols are encoded one at a time.
SHORT = 64
#: Encoded pieces of text that a worker remembers, and characters of text it handles at a time.
REMEMBERED, CHUNK = 500_000, 1_000_000


def _byte_letters() -> list[str]:
    # Printable Latin-1 bytes stand for themselves, the others for the letters from U+0100 on.
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(others)) for b in range(256)]


@dataclass
class WordTokenizer:
    """A tokenizer file's vocabulary, merges and split rule."""

    tokens: list[str]
    pairs: np.ndarray  # sorted: left id * len(tokens) + right id
    ranks: np.ndarray  # of pairs
    merged: np.ndarray  # by rank: the id of the joined symbol
    inner: np.ndarray  # by byte: the symbol inside a word
    last: np.ndarray  # by byte: the symbol that ends a word
    special: dict[str, int]
    pattern: regex.Pattern
    _known: dict[str, bytes] = field(default_factory=dict)

    @classmethod
    def load(cls, path: str) -> WordTokenizer:
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        vocab, end = model["vocab"], model["end_of_word_suffix"]
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        tokens = [""] * (max([*vocab.values(), *special.values()]) + 1)
        for token, i in [*vocab.items(), *special.items()]:
            tokens[i] = token
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        keys = np.array([vocab[a] * len(tokens) + vocab[b] for a, b in merges])
        order = np.argsort(keys)
        letters = _byte_letters()
        return cls(
            tokens, keys[order], order, np.array([vocab[a + b] for a, b in merges]),
            np.array([vocab[c] for c in letters]), np.array([vocab[c + end] for c in letters]), special,
            regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]),
        )

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "rank_by_pair"} | {"_known": {}}

    @cached_property
    def rank_by_pair(self) -> dict[int, int]:
        """The ranks as a dictionary, which is faster for one pair at a time."""
        return dict(zip(self.pairs.tolist(), self.ranks.tolist(), strict=True))

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The ranks of symbol pairs, ``NONE`` where they do not merge."""
        key = left * len(self.tokens) + right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.ranks[at], NONE)

    def pieces(self, text: str) -> list[str]:
        """The white-space-separated pieces of a normalised text, special tokens apart, in order."""
        special = "|".join(map(regex.escape, self.special))
        out = []
        for part in regex.split(f"({special})", text) if "<|" in text and special else [text]:
            if part in self.special:
                out.append(f" {part}")  # no other piece has white space
            elif part:
                # Sigma is lower-cased letter by letter, not by its place in the word.
                part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                # str.split() also cuts at these separators, which are no white space to the tokenizer.
                separators = any(c in part for c in "\x1c\x1d\x1e\x1f")
                out += regex.split(r"\s+", part) if separators else part.split()
        return out

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        split = [self.pieces(t) for t in texts]
        present = {p for ps in split for p in ps}
        if len(self._known) + len(present) > REMEMBERED:
            self._known = {p: self._known[p] for p in present if p in self._known}
        known = self._known
        known.update((f" {t}", np.uint32(i).tobytes()) for t, i in self.special.items())
        new = {p: self.pattern.findall(p) for p in present if p not in known}
        words = self._encode_words(list({w for ws in new.values() for w in ws}))
        known.update((p, b"".join([words[w] for w in ws])) for p, ws in new.items())
        ids = [b"".join(map(known.__getitem__, ps)) for ps in split]
        for piece in new:
            # Long pieces seldom come back, and would fill the memory.
            if len(piece) > SHORT:
                del known[piece]
        return ids

    def _encode_words(self, words: list[str]) -> dict[str, bytes]:
        raw = [w.encode() for w in words]
        size = np.array([len(r) for r in raw], np.int64)
        found: dict[str, bytes] = {words[i]: self._alone(raw[i]) for i in np.flatnonzero(size > SHORT)}
        width = 2
        while width <= SHORT:
            rows = np.flatnonzero((size <= width) & (size > (width // 2 if width > 2 else 0)))
            for a in range(0, len(rows), 2048):
                part = rows[a : a + 2048]
                found.update(zip([words[i] for i in part], self._together([raw[i] for i in part], width), strict=True))
            width *= 2
        return found

    def _together(self, words: list[bytes], width: int) -> list[bytes]:
        # One row per word, all rows in flat arrays: symbols, links between the living ones, and a tree.
        # A row has a spare place at its end that stands for "no neighbour" on either side.
        n, many, step = np.array([len(w) for w in words]), len(words), width + 1
        symbol = np.full((many, step), -1)
        symbol[np.arange(step) < n[:, None]] = self.inner[np.frombuffer(b"".join(words), np.uint8)]
        symbol[np.arange(many), n - 1] = self.last[[w[-1] for w in words]]
        rank = np.where((symbol[:, 1:] >= 0), self.rank_of(symbol[:, :-1], symbol[:, 1:]), NONE)
        # A rank and its place in one number: the least is the leftmost of the lowest rank.
        tree = np.full((many, 2 * width), NONE)
        tree[:, width:] = np.where(rank != NONE, rank * width + np.arange(width), NONE)
        level = width
        while level > 1:
            tree[:, level // 2 : level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
            level //= 2
        symbol, tree = symbol.ravel(), tree.ravel()
        place = np.arange(many * step).reshape(many, step)
        after, before = np.roll(place, -1, 1), np.roll(place, 1, 1)
        after[:, width] = before[:, 0] = place[:, width]
        after, before = after.ravel(), before.ravel()

        def update(root: np.ndarray, at: np.ndarray, value: np.ndarray | int) -> None:
            node, root = at + width, root - 1
            tree[root + node] = value
            for _ in range(width.bit_length() - 1):
                pair = root + (node & -2)
                node = node >> 1
                tree[root + node] = np.minimum(tree[pair], tree[pair + 1])

        def leaf(left: np.ndarray, right: np.ndarray, at: np.ndarray) -> np.ndarray:
            a, b = symbol[left], symbol[right]
            rank = self.rank_of(a, b)
            return np.where((a >= 0) & (b >= 0) & (rank != NONE), rank * width + at, NONE)

        row = np.arange(many)
        while len(row := row[tree[row * 2 * width + 1] != NONE]):
            root, start = row * 2 * width + 1, row * step
            rank, at = np.divmod(tree[root], width)
            here = start + at
            right = after[here]
            beyond, left = after[right], before[here]
            symbol[here], symbol[right] = self.merged[rank], -1
            after[here], before[beyond] = beyond, here
            update(root, right - start, NONE)
            update(root, at, leaf(here, beyond, at))
            inside = left - start < width
            root, left, here, start = root[inside], left[inside], here[inside], start[inside]
            update(root, left - start, leaf(left, here, left - start))
        kept = symbol.reshape(many, step) >= 0
        ends = np.cumsum(kept.sum(1)) * 4
        ids = symbol[kept.ravel()].astype("<u4").tobytes()
        return [ids[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)]

    def _alone(self, word: bytes) -> bytes:
        symbol = self.inner[np.frombuffer(word, np.uint8)].tolist()
        symbol[-1] = int(self.last[word[-1]])
        n, many = len(symbol), len(self.tokens)
        width = 1 << (n - 1).bit_length()
        first = self.rank_of(np.array(symbol[:-1]), np.array(symbol[1:])).tolist()
        tree: list[tuple[int, int]] = [(NONE, 0)] * width + [(r, i) for i, r in enumerate(first)]
        tree += [(NONE, 0)] * (2 * width - len(tree))
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        ranks = self.rank_by_pair
        after, before = [*range(1, n + 1)], [*range(-1, n - 1)]

        def update(at: int, right: int) -> None:
            rank = ranks.get(symbol[at] * many + symbol[right], NONE) if right < n else NONE
            node = at + width
            tree[node] = (rank, at)
            while node > 1:
                node >>= 1
                tree[node] = min(tree[2 * node], tree[2 * node + 1])

        while tree[1][0] != NONE:
            rank, at = tree[1]
            right = after[at]
            after[at] = after[right]
            if after[at] < n:
                before[after[at]] = at
            symbol[at], symbol[right] = int(self.merged[rank]), -1
            update(right, n)
            update(at, after[at])
            if before[at] >= 0:
                update(before[at], at)
        return np.array([s for s in symbol if s >= 0], "<u4").tobytes()

    def decode(self, ids: bytes) -> str:
        """The tokens of the ids, special ones too, with a space between them."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encode_documents(docs: DataFrame, tokenizer: WordTokenizer) -> DataFrame:
    """``doc_id, ids, decoded`` of every row; a null text counts as empty and gives no ids.

    ``ids`` holds little-endian unsigned 32-bit integers; ``decoded`` is the text
    that the ids decode to.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            texts = texts_of(batch, "text")
            for a, b in in_chunks([len(t) for t in texts], CHUNK):
                ids = own.encode(texts[a:b])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[a:b], pa.array(ids, pa.binary()), pa.array([own.decode(i) for i in ids], pa.string())],
                    ["doc_id", "ids", "decoded"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, ids binary, decoded string")


def token_digests(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, for every row of ``docs``."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return encode_documents(docs, WordTokenizer.load(path)).select(
        "doc_id",
        F.expr("cast(octet_length(ids) div 4 as long)").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"),
    )


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document, with the tokenizer in ``TOKENIZER_DIR``."""
    return token_digests(documents(spark, data_dir))
