"""Graph algorithms on DataFrames of edges from `source` to `target`.

Each step is a join and an aggregation, so a node's adjacency list is never collected in one place.
Iterative algorithms checkpoint their state to the shared directory. The edges are read more than
once, so materialize them first.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    posexplode,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from martwright.operators.joins import prefix_columns, lookup
from martwright.operators.skew import fan_out
from martwright.staging import Workspace, materialize, materialize_with_metric

EDGE_COLUMNS = ("source", "target")

# Pruning stops once an iteration retains more than this fraction of the edges.
PRUNING_RATIO_THRESHOLD = 0.75
# Broadcast the frontier when at most this many labels changed, to avoid shuffling the edges.
MAX_BROADCAST_SENDERS = 100_000
# Each iteration's label updates are stored separately, then compacted at this many tables.
LABEL_MERGE_THRESHOLD = 8
PAGERANK_CHECKPOINT_INTERVAL = 5


def join_node_attributes(edges: DataFrame, attributes: DataFrame) -> DataFrame:
    """Inner join node `attributes` to both edge endpoints as `source_...` and `target_...`."""
    for endpoint in EDGE_COLUMNS:
        edges = lookup(
            edges,
            prefix_columns(attributes, endpoint, node=endpoint),
            endpoint,
            "inner",
        )
    return edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions as (node, neighbour, outgoing)."""
    return edges.selectExpr(
        "stack(2, source, target, true, target, source, false) AS (node, neighbour, outgoing)"
    )


def _compute_degrees(edges: DataFrame) -> DataFrame:
    is_outgoing = col("outgoing")
    return (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(
            count_if(is_outgoing).alias("out_degree"),
            count_if(~is_outgoing).alias("in_degree"),
        )
    )


def _find_cycle_candidates(edges: DataFrame) -> DataFrame:
    """Return (node, degree) for nodes with incoming and outgoing edges, as a cycle requires."""
    candidates = _compute_degrees(edges).filter("in_degree > 0 AND out_degree > 0")
    return candidates.selectExpr("node", "in_degree + out_degree AS degree")


def _label_by_min_node(members: DataFrame) -> DataFrame:
    """Map (node, group) to (node, component, size), using the smallest node as component id."""
    groups = members.groupBy("group").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return lookup(members, groups, "group").drop("group")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component, size) for each node, treating `edges` as undirected.

    Uses randomized contraction: each iteration maps every node to the node with the lowest hash
    among itself and its neighbours. The graph shrinks by a constant factor each time, so even a
    long chain takes a logarithmic number of iterations
    (Boegeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020).
    """
    with Workspace(edges.sparkSession) as workspace:
        mappings, edges_remaining = [], True
        while edges_remaining:
            priorities = [
                struct(
                    xxhash64(endpoint, lit(len(mappings))).alias("lot"),
                    col(endpoint).alias("id"),
                )
                for endpoint in ("node", "neighbour")
            ]
            representative = F.min(least(*priorities))["id"].alias("group")
            mappings.append(
                workspace.store(
                    _symmetrize_edges(edges).groupBy("node").agg(representative)
                )
            )
            cross_group_edges = (
                join_node_attributes(edges, mappings[-1])
                .filter("source_group <> target_group")
                .select(
                    least("source_group", "target_group").alias("source"),
                    greatest("source_group", "target_group").alias("target"),
                )
            )
            contracted, edges_remaining = workspace.store_counted(
                cross_group_edges.distinct()
            )
            workspace.release(edges)
            edges = contracted

        members = mappings.pop()
        for mapping in reversed(mappings):
            members = lookup(
                mapping, members.toDF("group", "merged_into"), "group"
            ).select("node", coalesce("merged_into", "group").alias("group"))
        return _label_by_min_node(
            workspace.keep(workspace.store(members) if mappings else members)
        )


def _min_label_per_node(labels: DataFrame) -> DataFrame:
    return labels.groupBy("node").agg(F.min("label").alias("label"))


def _improvements(offers: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each node's minimum candidate in `offers` if it is below all its current `labels`."""
    min_candidates = _min_label_per_node(offers)
    current_labels = labels.join(min_candidates, "node", "left_semi").toDF(
        "holder", "held"
    )
    return min_candidates.join(
        current_labels, expr("node = holder AND held <= label"), "left_anti"
    )


def _init_chain_paths(edges: DataFrame) -> DataFrame:
    """Create a one-hop path for each edge whose target has at most two predecessors.

    `onward` is the node after the path's source and `entry` is the node before its target. `rival`
    is the target's other predecessor, or equals `entry` if there is only one.
    """
    sources = array_distinct(array(F.min("source"), F.max("source"))).alias("sources")
    predecessors = edges.groupBy("target").agg(
        sources, F.count("source").alias("entering")
    )
    return (
        predecessors.filter("entering = size(sources)")
        .select("target", "sources", posexplode("sources").alias("place", "source"))
        .selectExpr(
            *EDGE_COLUMNS,
            "1L AS hops",
            "target AS onward",
            "source AS entry",
            "element_at(sources, -1 - place) AS rival",
        )
    )


def _double_paths(paths: DataFrame) -> DataFrame:
    """Prepend a single non-backtracking path to each path, so the path count never grows."""
    joined = lookup(
        paths, prefix_columns(paths, "before", target="source"), "source", "inner"
    )
    return joined.filter(
        "before_entry <> onward AND (before_entry <= before_rival OR before_rival = onward)"
    ).selectExpr(
        "before_source AS source",
        "target",
        "before_hops + hops AS hops",
        "before_onward AS onward",
        "entry",
        "rival",
    )


def propagate_min_label(
    edges: DataFrame,
    seeds: DataFrame,
    workspace: Workspace,
    update_label: Callable[[Column, Column], Column] = lambda label, hops: label,
) -> DataFrame:
    """Materialize (node, label) with the minimum label that reaches each node from `seeds`.

    `update_label` adjusts a label for the number of hops traversed. Each iteration writes only the
    labels that changed, and only those are propagated along the edges again. Pointer jumping
    doubles the distance covered along chains in each iteration, so a chain or cycle converges in a
    logarithmic number of iterations, even if it is bidirectional.
    """

    def build_messages(paths: DataFrame, senders: DataFrame, hops: Column) -> DataFrame:
        joined = lookup(paths, senders.toDF("source", "label"), "source", "inner")
        return joined.select(
            col("target").alias("node"), update_label(col("label"), hops).alias("label")
        )

    frontier, num_changes = workspace.store_counted(seeds.select("node", "label"))
    shortcuts, num_chain_edges = workspace.store_counted(_init_chain_paths(edges))
    deltas = [frontier]
    num_shortcuts = num_chain_edges
    while num_changes:
        labels = reduce(DataFrame.union, deltas)
        senders = (
            broadcast(frontier) if num_changes <= MAX_BROADCAST_SENDERS else frontier
        )
        messages = build_messages(edges, senders, lit(1))
        stale_dfs = []
        if num_shortcuts:
            messages = messages.union(build_messages(shortcuts, labels, col("hops")))
            stale_dfs = [shortcuts]
            shortcuts, num_shortcuts = workspace.store_counted(
                _double_paths(shortcuts).filter(col("hops") <= num_chain_edges)
            )
        frontier, num_changes = workspace.store_counted(_improvements(messages, labels))
        if num_changes and len(deltas) >= LABEL_MERGE_THRESHOLD:
            deltas, stale_dfs = [
                workspace.store(_min_label_per_node(labels))
            ], stale_dfs + deltas
        deltas.append(frontier)
        workspace.release(*stale_dfs)
    min_labels = workspace.store(_min_label_per_node(reduce(DataFrame.union, deltas)))
    workspace.release(shortcuts, *deltas)
    return min_labels


def _prune_acyclic_edges(
    edges: DataFrame, workspace: Workspace
) -> tuple[DataFrame, int]:
    """Prune edges that can't be part of a cycle and return the remaining edges and their count."""
    previous_count = None
    while True:
        candidate_edges = join_node_attributes(
            edges, _find_cycle_candidates(edges)
        ).select(*EDGE_COLUMNS)
        pruned, count = workspace.store_counted(candidate_edges)
        workspace.release(edges)
        if count == 0 or (
            previous_count is not None
            and count > PRUNING_RATIO_THRESHOLD * previous_count
        ):
            return pruned, count
        edges, previous_count = pruned, count


def _highest_degree_reachable_nodes(
    edges: DataFrame, workspace: Workspace
) -> DataFrame:
    """Materialize each node's highest-degree `upstream` and `downstream` node, itself included.

    Nodes are ranked by the smaller of their in-degree and out-degree.
    """

    def tag_node(name: str, is_forward: bool) -> Column:
        return struct(col(name).alias("id"), lit(is_forward).alias("forward"))

    # Traverse the graph and its reverse in the same iterations.
    forward_edges = edges.select(tag_node("source", True), tag_node("target", True))
    reverse_edges = edges.select(tag_node("target", False), tag_node("source", False))
    priority = struct(
        (-least("in_degree", "out_degree")).alias("reach"),
        F.hash("node").alias("lot"),
        "node",
    )
    seeds = _compute_degrees(edges).select(
        explode(array(tag_node("node", True), tag_node("node", False))), priority
    )
    all_edges = forward_edges.union(reverse_edges).toDF(*EDGE_COLUMNS)
    labels = propagate_min_label(all_edges, seeds.toDF("node", "label"), workspace)
    is_forward = col("node.forward")
    pivot = col("label.node")
    pivots = workspace.store(
        labels.groupBy(col("node.id").alias("node")).agg(
            F.max(when(is_forward, pivot)).alias("upstream"),
            F.max(when(~is_forward, pivot)).alias("downstream"),
        )
    )
    workspace.release(labels)
    return pivots


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Materialize (node, component, size) for strongly connected components of two or more nodes.

    A node's pivots are its highest-degree upstream and downstream nodes. If they are the same, the
    node belongs to that pivot's component. Nodes that differ in either pivot can't share a
    component, so the edges between them are dropped and the search repeats on the remaining graph.
    """
    assignments = [edges.select(*EDGE_COLUMNS).toDF("node", "group").limit(0)]
    with Workspace(edges.sparkSession) as workspace:
        edges, num_edges = _prune_acyclic_edges(edges, workspace)
        while num_edges:
            pivots = _highest_degree_reachable_nodes(edges, workspace)
            is_resolved = col("upstream") == col("downstream")
            assignments.append(pivots.filter(is_resolved).select("node", "upstream"))
            unresolved = join_node_attributes(
                edges, pivots.filter(~is_resolved)
            ).filter(
                "source_upstream = target_upstream AND source_downstream = target_downstream"
            )
            remaining_edges, num_edges = workspace.store_counted(
                unresolved.select(*EDGE_COLUMNS)
            )
            workspace.release(edges)
            if num_edges:
                edges, num_edges = _prune_acyclic_edges(remaining_edges, workspace)
        components = _label_by_min_node(reduce(DataFrame.union, assignments))
        return materialize(components.filter(col("size") > 1))


def find_directed_triangles(edges: DataFrame) -> DataFrame:
    """Return each cycle of three distinct `edges` once, as the ordered array `legs` of edge rows.

    Each cycle is enumerated only from its lowest-degree node. That node pairs only its
    higher-degree neighbours, of which a hub has very few. Nodes with many pairs are split across
    tasks.
    """
    is_ascending = struct("source_degree", "source") < struct("target_degree", "target")
    candidates = materialize(
        join_node_attributes(edges, _find_cycle_candidates(edges))
        .filter("source <> target")
        .select(
            *EDGE_COLUMNS,
            struct(*edges.columns).alias("leg"),
            is_ascending.alias("rising"),
        )
    )
    out_edges = (
        candidates.filter("rising").drop("rising").toDF("corner", "second", "first_leg")
    )
    closing_edges = candidates.drop("rising").toDF("second", "third", "second_leg")
    in_edges = (
        candidates.filter("NOT rising")
        .drop("rising")
        .toDF("third", "corner", "third_leg")
    )
    paths = fan_out(out_edges, in_edges, "corner", "inner")
    return lookup(paths, closing_edges, ["second", "third"], "inner").select(
        array("first_leg", "second_leg", "third_leg").alias("legs")
    )


def _build_transition_matrix(
    edges: DataFrame, nodes: DataFrame, size: int, damping: float
) -> DataFrame:
    """Build the PageRank transition matrix as (source, target, share) over a reduced graph.

    Each score is a base score common to all nodes plus the contributions from incoming edges. The
    base score is modelled as a virtual null node, which represents all nodes with no incoming edge.
    """
    edge_transitions = lookup(
        edges, nodes.withColumnRenamed("node", "source"), "source"
    ).select(
        *EDGE_COLUMNS, "entered", (damping * col("weight") / col("sent")).alias("share")
    )
    teleport_prob = when(col("sent").isNull(), 1 / size).otherwise((1 - damping) / size)
    teleport_transitions = nodes.select("node", lit(None), "entered", teleport_prob)
    transitions = edge_transitions.union(teleport_transitions)
    base_transitions = transitions.groupBy("target").agg(F.sum("share").alias("share"))
    return (
        transitions.filter("entered")
        .drop("entered")
        .unionByName(base_transitions, allowMissingColumns=True)
    )


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Return (node, score) after `iterations` steps of weighted PageRank.

    Edges must be distinct and have a positive `weight`. Scores are initialized uniformly, and
    dangling nodes (no outgoing edges) distribute their score evenly across all nodes.
    """
    endpoints = edges.selectExpr(
        "stack(2, source, weight, false, target, NULL, true) AS (node, weight, entered)"
    )
    nodes, num_nodes = materialize_with_metric(
        endpoints.groupBy("node").agg(
            F.sum("weight").alias("sent"), F.max("entered").alias("entered")
        ),
        F.count("*"),
    )
    if not num_nodes:
        return nodes.select("node", lit(0.0).alias("score"))
    transitions = materialize(
        _build_transition_matrix(edges, nodes, num_nodes, damping)
    )
    base_self_loop = transitions.filter("source IS NULL AND target IS NULL")
    scores = base_self_loop.select("source", lit(1 / num_nodes).alias("value"))
    for iterations_left in reversed(range(iterations)):
        scores = (
            lookup(transitions, scores, "source", "inner", match_nulls=True)
            .groupBy(col("target").alias("source"))
            .agg(F.sum(col("share") * col("value")).alias("value"))
        )
        if iterations_left % PAGERANK_CHECKPOINT_INTERVAL == 0:
            scores = materialize(scores)
    base_score = scores.filter("source IS NULL").first()["value"]
    return nodes.join(
        scores.withColumnRenamed("source", "node"), "node", "left"
    ).select("node", (base_score + zeroifnull("value")).alias("score"))
