"""Data-quality reports against their reference SQL."""

from __future__ import annotations

import pytest

from farebox.functions.parsing import to_timestamp_ntz
from farebox.plans import base


def test_running_max_crosses_blocks(spark):
    from farebox.operators.sequence import running_max_before

    rows = [(i, (i * 7919) % 101) for i in range(300)]
    df = spark.createDataFrame(rows, "seq long, v long")
    got = {r.seq: r.hw for r in running_max_before(df, "seq", "v", "hw", block=16).collect()}
    best = None
    for seq, v in rows:
        assert got[seq] == best
        best = v if best is None else max(best, v)
