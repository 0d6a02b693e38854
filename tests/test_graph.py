"""Connected components against a plain search over the links."""

from __future__ import annotations

import random

import pytest

from eventlens.operators.graph import connected_components


def _components(links: list[tuple[int | None, int | None]]) -> dict[int, int]:
    root: dict[int, int] = {}

    def find(node: int) -> int:
        while root.setdefault(node, node) != node:
            node = root[node]
        return node

    for a, b in links:
        if a is not None and b is not None and a != b:
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return {node: find(node) for node in root}


CHAIN = [(i, i + 1) for i in range(40)]
HUB = [(7, i) for i in range(100, 160)]
_random = random.Random(5)
MIXED = [(_random.randrange(90), _random.randrange(90)) for _ in range(60)]


@pytest.mark.parametrize("links", [CHAIN, HUB, MIXED + MIXED, [(None, 1), (2, None), (3, 3)], []])
@pytest.mark.parametrize("at_once", [3, 1_000_000])
def test_components_match_a_search(spark, links, at_once):
    """``at_once`` 3 forces passes over the whole table, the default ends in one task."""
    table = spark.createDataFrame(links, "a long, b long").repartition(4)
    found = [tuple(r) for r in connected_components(table, "a", "b", at_once).collect()]
    assert len(found) == len(set(found))
    assert dict(found) == _components(links)
