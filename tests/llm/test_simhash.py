from __future__ import annotations

import random

import numpy as np

from farebox.llm import simhash
from tests.llm.conftest import ODD, prose


def test_links_match_all_pairs(spark):
    r = random.Random(4)
    seeds = [r.getrandbits(64) for _ in range(40)]
    values = {0, *seeds, *(s ^ sum(1 << b for b in r.sample(range(64), r.randint(1, 4))) for s in seeds for _ in range(12))}
    signed = np.array(sorted(values), np.uint64).view(np.int64).tolist()
    links = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in signed], "bits long")).collect()
    mask = (1 << 64) - 1
    assert all(((a ^ b) & mask).bit_count() <= 3 for a, b in links)

    def groups(pairs):
        top = {v: v for v in signed}

        def find(v):
            while top[v] != v:
                v = top[v]
            return v

        for a, b in pairs:
            top[find(a)] = find(b)
        found = {}
        for v in signed:
            found.setdefault(find(v), set()).add(v)
        return sorted(map(sorted, found.values()))

    close = [(a, b) for i, a in enumerate(signed) for b in signed[:i] if ((a ^ b) & mask).bit_count() <= 3]
    assert groups(links) == groups(close)


def test_groups_and_kept_rows(frame):
    text = prose(1, 400)
    rows = [*ODD, (10, text), (11, text.upper()), (12, text + " end"), (13, prose(2, 400))]
    groups = {(r.doc_id, r.component_id) for r in simhash.near_duplicates(frame(rows)).collect()}
    assert {(10, 10), (11, 10), (12, 10), (13, 13), (1, 1), (2, 1), (3, 1), (5, 5)} <= groups
    kept = sorted(r.doc_id or 0 for r in simhash.keep_one_per_group(frame(rows)).collect())
    assert kept == [0, 1, 5, 6, 10, 13]
    assert simhash.near_duplicates(frame([])).count() == 0
