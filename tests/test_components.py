from __future__ import annotations

from farebox.operators.components import component_labels


def test_long_chain_and_ring_get_their_smallest_node(spark):
    chain = [(i, i + 1) for i in range(10, 90)]
    links = [*chain, (3, 5), (5, 4), (4, 3), (7, 7), (10, 11), (None, 3)]
    got = {r.node: r.component for r in component_labels(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 10 for i in range(10, 91)} | {3: 3, 4: 3, 5: 3}
