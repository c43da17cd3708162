"""Compare the graph operators with brute-force implementations on edge-case topologies."""

import random
from itertools import pairwise
from pathlib import Path

import pytest

from martwright.operators import graph
from martwright.staging import Workspace, materialize, get_staging_root
from tests.builders import collect_by_key


def cycle_edges(*nodes: int) -> list[tuple[int, int]]:
    return list(pairwise([*nodes, nodes[0]]))


def random_edges(seed: int, nodes: int, count: int) -> list[tuple[int, int]]:
    rng = random.Random(seed)
    return sorted({tuple(rng.sample(range(nodes), 2)) for _ in range(count)})


def materialize_edges(spark, edges):
    return materialize(
        spark.createDataFrame(edges, "source int, target int").coalesce(1)
    )


def reference_components(edges) -> dict[int, tuple[int, int]]:
    reachable = {node: {node} for edge in edges for node in edge}
    for _ in reachable:
        for source, target in edges:
            reachable[source] |= reachable[target]
    components = {
        node: {other for other in reachable[node] if node in reachable[other]}
        for node in reachable
    }
    return {
        node: (min(members), len(members))
        for node, members in components.items()
        if len(members) > 1
    }


def test_connected_components_of_long_chain_star_and_pair(spark):
    chain = random.Random(1).sample(range(150), 150)
    edges = [
        *pairwise(chain),
        *((300, leaf) for leaf in range(200, 260)),
        (401, 400),
        (400, 401),
    ]
    components_df = graph.connected_components(materialize_edges(spark, edges))
    undirected_edges = edges + [(target, source) for source, target in edges]
    assert collect_by_key(
        components_df, "node", "component", "size"
    ) == reference_components(undirected_edges)


@pytest.mark.parametrize(
    "edges",
    [
        cycle_edges(1, 2, 3)
        + cycle_edges(4, 5)
        + cycle_edges(9, 8, 7, 6)
        + [(3, 20), (20, 4), (5, 6), (0, 1), (9, 30)],
        random_edges(2, nodes=30, count=50),
        [(1, 2), (2, 3), (1, 3)],
    ],
    ids=["rings in a row", "random", "acyclic"],
)
def test_strongly_connected_components(spark, edges):
    components_df = graph.strongly_connected_components(materialize_edges(spark, edges))
    assert collect_by_key(
        components_df, "node", "component", "size"
    ) == reference_components(edges)


def test_long_cycle_and_chain_converge_quickly_and_clean_up_staging_tables(
    spark, monkeypatch
):
    iterations = []
    original_improvements = graph._improvements
    monkeypatch.setattr(
        graph,
        "_improvements",
        lambda *args: iterations.append(1) or original_improvements(*args),
    )
    nodes = random.Random(5).sample(range(1000), 1000)
    edges_df = materialize_edges(spark, cycle_edges(*nodes))
    staging_root = Path(get_staging_root(spark))
    initial_paths = set(staging_root.iterdir())
    components = collect_by_key(
        graph.strongly_connected_components(edges_df), "node", "component", "size"
    )
    assert components == dict.fromkeys(nodes, (0, 1000))

    chain_df = edges_df.filter(f"target <> {nodes[0]}")
    seeds_df = spark.createDataFrame(
        [(nodes[0], 0), (nodes[300], 0)], "node int, label bigint"
    )
    with Workspace(spark) as workspace:
        distances_df = graph.propagate_min_label(
            chain_df, seeds_df, workspace, lambda label, hops: label + hops
        )
        assert collect_by_key(distances_df, "node", "label") == dict(
            zip(nodes, [*range(300), *range(700)])
        )
    assert (
        len(iterations) <= 24 and len(set(staging_root.iterdir()) - initial_paths) == 1
    )


def test_bidirectional_chain_converges_quickly(spark, monkeypatch):
    iterations = []
    original_improvements = graph._improvements
    monkeypatch.setattr(
        graph,
        "_improvements",
        lambda *args: iterations.append(1) or original_improvements(*args),
    )
    nodes = random.Random(6).sample(range(1000), 1000)
    edges_df = materialize_edges(spark, [*pairwise(nodes), *pairwise(reversed(nodes))])
    seeds_df = spark.createDataFrame([(nodes[400], 0)], "node int, label bigint")
    with Workspace(spark) as workspace:
        distances_df = graph.propagate_min_label(
            edges_df, seeds_df, workspace, lambda label, hops: label + hops
        )
        expected = {node: abs(index - 400) for index, node in enumerate(nodes)}
        assert collect_by_key(distances_df, "node", "label") == expected
    assert len(iterations) <= 11


def test_page_rank_matches_power_iteration(spark):
    edges = random_edges(4, nodes=15, count=22)
    weights = {(source, target): 1 + target % 3 for source, target in edges}
    nodes = {node for edge in edges for node in edge}
    out_weights = {
        node: sum(w for (source, _), w in weights.items() if source == node)
        for node in nodes
    }
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(7):
        dangling_mass = sum(scores[node] for node in nodes if not out_weights[node])
        next_scores = dict.fromkeys(nodes, (0.15 + 0.85 * dangling_mass) / len(nodes))
        for (source, target), weight in weights.items():
            next_scores[target] += 0.85 * scores[source] * weight / out_weights[source]
        scores = next_scores
    weighted_df = materialize_edges(spark, edges).selectExpr(
        "*", "1 + target % 3 AS weight"
    )
    assert collect_by_key(
        graph.page_rank(weighted_df, 7, 0.85), "node", "score"
    ) == pytest.approx(scores)


def test_empty_graph_has_no_components_or_ranks(spark):
    empty_df = materialize_edges(spark, []).selectExpr("*", "1 AS weight")
    assert graph.connected_components(empty_df).count() == 0
    assert graph.page_rank(empty_df, 3, 0.85).count() == 0
