from __future__ import annotations

import zlib
from collections import defaultdict

import pytest

from farebox.llm.repeats import drop_repeats, without_repeats
from tests.llm.conftest import prose

LENGTH = 200


def by_hand(rows, keep_first):
    """Every string of every text in a dictionary; the bytes that stay, per document."""
    places = defaultdict(list)
    texts = [(t or "").encode() for _, t in rows]
    for k in sorted(range(len(rows)), key=lambda k: rows[k][0]):
        for p in range(len(texts[k]) - LENGTH + 1):
            places[texts[k][p : p + LENGTH]].append((k, p))
    gone = [bytearray(len(t)) for t in texts]
    for found in places.values():
        for k, p in (found[1:] if keep_first else found) if len(found) > 1 else ():
            gone[k][p : p + LENGTH] = b"\1" * LENGTH
    return {i: bytes(b for b, g in zip(t, mask, strict=True) if not g) for (i, _), t, mask in zip(rows, texts, gone, strict=True)}


@pytest.mark.parametrize("keep_first", [True, False])
def test_matches_dictionary_of_all_strings(frame, keep_first):
    shared = [prose(s, 60) for s in range(3)]
    rows = [
        (1, None), (2, ""), (3, "a" * 900), (4, "ab" * 300 + prose(9, 40)), (5, shared[0]), (6, shared[0]),
        (7, prose(7, 30) + shared[1] + prose(8, 30)), (8, shared[1][13:] + prose(10, 20)),
        (9, shared[2][:199]), (10, shared[2][:199]), (11, shared[2][:200]), (12, shared[2][:201]),
        (13, shared[0] + "é" + shared[0]), *((20 + i, prose(i + 50, 4) + shared[0]) for i in range(12)),
    ]
    got = {r.doc_id: bytes(r.kept) for r in without_repeats(frame(rows), keep_first=keep_first).collect()}
    assert got == by_hand(rows, keep_first)


def test_different_texts_with_equal_checksums_stay(frame):
    shared = prose(1, 80)[:188]
    texts = ["ezlydttmodth" + shared, "ffrejfwtpwrj" + shared]  # made up to have the same CRC-32
    assert len({zlib.crc32(t.encode()) for t in texts}) == 1
    rows = without_repeats(frame(list(enumerate(texts))), keep_first=False).collect()
    assert {r.doc_id: r.kept.decode() for r in rows} == dict(enumerate(texts))


def test_first_copy_stays_and_other_columns_too(frame):
    passage = prose(1, 80)
    rows = drop_repeats(frame([(1, passage), (2, "before " + passage), (3, passage), (None, "short"), (4, "short")]))
    got = {(r.doc_id, r.text, r.score) for r in rows.collect()}
    assert got == {(1, passage, "x"), (2, "before ", "x"), (None, "short", "x"), (4, "short", "x")}
    assert drop_repeats(frame([])).count() == 0
