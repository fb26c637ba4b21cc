"""The shared checkpoint folder and lineage cuts."""

from __future__ import annotations

from farebox.session import checkpoint_root, cut_lineage, fresh_dir


def test_checkpoint_root_is_stable(spark):
    first = checkpoint_root(spark)
    assert first
    assert checkpoint_root(spark) == first
    a, b = fresh_dir(spark, "t"), fresh_dir(spark, "t")
    assert a != b and a.startswith(first) and b.startswith(first)


def test_cut_lineage_keeps_rows(spark):
    df = spark.range(0, 1000, numPartitions=4).selectExpr("id", "id % 7 AS k")
    cut = cut_lineage(df.groupBy("k").count())
    assert sorted((r.k, r["count"]) for r in cut.collect()) == sorted(
        (k, sum(1 for i in range(1000) if i % 7 == k)) for k in range(7)
    )
