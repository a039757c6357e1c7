"""Cluster choice on small component trees, and grid clustering of planted hubs."""

from __future__ import annotations

import random

from cabmeter.geohub.density import GridParams, cell_clusters, select_clusters


def _node(level, label, size, parent):
    return ("pickup", level, label, size, parent)


def _select(spark, nodes, levels):
    rows = spark.createDataFrame(nodes, "side string, level int, label bigint, size bigint, parent bigint")
    return sorted((r.side, r.level, r.label) for r in select_clusters(rows, levels).collect())


def _plainly(nodes, levels):
    """The same choice by walking each tree node by node."""
    found = []
    for side in sorted({n[0] for n in nodes}):
        tree = [n for n in nodes if n[0] == side]

        def kids(node, tree=tree):
            return [n for n in tree if n[1] == node[1] - 1 and n[4] == node[2]]

        def solve(node, alone):
            own, below = node[3] * 2 ** (levels - node[1]), kids(node)
            end = node
            while len(below) == 1:
                end = below[0]
                own, below = own + end[3] * 2 ** (levels - end[1]), kids(end)
            parts = [solve(k, False) for k in below]
            kept = sum(mass for mass, _ in parts)
            if not alone and own >= kept:
                return own, [node[:3]]
            return kept, [p for _, chosen in parts for p in chosen]

        tops = [n for n in tree if n[1] == levels - 1]
        found += [p for top in tops for p in solve(top, len(tops) == 1)[1]]
    return sorted(found)


def test_choice_equals_a_walk_over_random_trees(spark):
    rng, nodes, levels = random.Random(5), [], 4
    for tree in range(60):
        above = [(None, 4000)] * rng.choice([1, 1, 2, 3])
        for level in reversed(range(levels)):
            here = []
            for parent, room in above:
                for _ in range(1 if parent is None else rng.choice([0, 1, 1, 2, 3])):
                    size = rng.randint(1, max(1, room // rng.choice([1, 2, 3])))
                    nodes.append((f"tree {tree}", level, len(nodes), size, parent))
                    here.append((len(nodes) - 1, size))
            above = here
    expected = _plainly(nodes, levels)
    assert len({level for _, level, _ in expected}) == levels
    assert _select(spark, nodes, levels) == expected


def test_lone_top_component_is_never_chosen(spark):
    # One top component that splits into two equally dense children one level down.
    nodes = [_node(1, 100, 1000, None), _node(0, 1, 480, 100), _node(0, 2, 500, 100)]
    assert _select(spark, nodes, 2) == [("pickup", 0, 1), ("pickup", 0, 2)]


def test_parent_kept_when_children_lose_most_mass(spark):
    # Two top components; the first splits into two small, sparse children.
    nodes = [
        _node(2, 10, 5000, None),
        _node(2, 20, 900, None),
        _node(1, 11, 600, 10),
        _node(1, 12, 600, 10),
    ]
    assert _select(spark, nodes, 3) == [("pickup", 2, 10), ("pickup", 2, 20)]


def test_single_child_continues_its_parent(spark):
    nodes = [_node(1, 7, 900, None), _node(0, 3, 850, 7), _node(1, 9, 700, None)]
    assert _select(spark, nodes, 2) == [("pickup", 1, 7), ("pickup", 1, 9)]


def test_planted_hubs_and_noise(spark):
    # Two dense squares of points and a few isolated points, in base-cell units.
    rows = [(x, y) for x in range(0, 4) for y in range(0, 4) for _ in range(10)]
    rows += [(x, y) for x in range(20, 23) for y in range(20, 23) for _ in range(10)]
    rows += [(50, 50), (70, 10), (-30, 40)]
    points = spark.createDataFrame([("pickup", x, y) for x, y in rows], "side string, cx bigint, cy bigint")
    params = GridParams(cell=1.0, min_samples=30, min_cluster_size=50, levels=2)
    cells = {(r.cx, r.cy): r.cluster for r in cell_clusters(points, params).collect()}
    assert cells[(0, 0)] == 0 and cells[(21, 21)] == 1
    assert cells[(50, 50)] == -1 and cells[(70, 10)] == -1 and cells[(-30, 40)] == -1


def test_hubs_stay_apart_at_any_number_of_trips(spark):
    # Thin traffic over the whole area between two hubs would join them under fixed limits.
    spots = [(x, y, 2) for x in range(30) for y in range(12)]
    spots += [(x, y, 40) for x in (4, 5, 6) for y in (4, 5, 6)] + [(x, y, 30) for x in (20, 21, 22) for y in (4, 5, 6)]
    params = GridParams(cell=1.0, min_samples=50, min_cluster_size=100, levels=2, sample_share=0.04, cluster_share=0.08)
    found = []
    for times in (1, 20):
        rows = [("pickup", x, y, n * times) for x, y, n in spots]
        points = spark.createDataFrame(rows, "side string, cx bigint, cy bigint, n int").selectExpr("side", "cx", "cy", "explode(sequence(1, n))")
        found.append({(r.cx, r.cy): r.cluster for r in cell_clusters(points, params).collect()})
    assert found[0] == found[1]
    assert (found[0][5, 5], found[0][21, 5], found[0][13, 5]) == (0, 1, -1)
