"""Connected components against components known from how the graph was built."""

from __future__ import annotations

import pytest

from logtally.llm.components import connected_components

CHAIN = [(i, i + 1) for i in range(0, 40)]
ZIGZAG = [(100, 119), (119, 101), (101, 118), (118, 102), (102, 117)]
CYCLE = [(201, 202), (202, 203), (203, 201), (203, 201)]


@pytest.mark.parametrize(
    ("edges", "expected"),
    [
        (
            [*CHAIN, *ZIGZAG, *CYCLE, (300, 300), (None, 5), (6, None)],
            {i: 0 for i in range(41)}
            | {i: 100 for i in (100, 101, 102, 117, 118, 119)}
            | {i: 201 for i in (201, 202, 203)},
        ),
        ([], {}),
    ],
)
def test_every_node_gets_its_smallest_reachable_node(spark, edges, expected):
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert len(found) == len(expected)
    assert {r["node"]: r["component"] for r in found} == expected
