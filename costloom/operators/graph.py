"""Graph algorithms over an edge list of `source` and `target`, whose nodes may be of any orderable type.

Each iteration is materialized to a scratch table to truncate lineage, so query plans stay small and losing
an executor recomputes at most one iteration.
"""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costloom.files import materialize, materialize_with_metrics
from costloom.operators.lookup import Lookup

_ORDERED_PASSES = 2
_PASSES_BETWEEN_SHORTCUTS = 12
_DOUBLINGS_PER_SHORTCUT = 6


def build_star_edges(
    members: DataFrame, group_cols: Sequence[str], node_col: str
) -> DataFrame:
    """Connect each member of a group to the group's minimum node, which avoids one edge per pair."""
    groups = members.groupBy(*group_cols).agg(
        F.min(node_col).alias("target"), F.max(node_col).alias("greatest")
    )
    hubs = Lookup(
        groups.where(F.col("target") != F.col("greatest")).drop("greatest"), group_cols
    )
    return (
        hubs.attach(members, spread_by=node_col)
        .select(F.col(node_col).alias("source"), "target")
        .dropna()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the `component` of every `node` with an edge to another node. The component id is one of its nodes.

    Each iteration contracts every node into the lowest-ranked of itself and its neighbours. Ranks are hashes
    that change every iteration, so even a long chain shrinks by a constant factor (Bögeholz, Brand and
    Todor, "In-database connected component analysis", 2020). The first iterations rank by node id, which
    immediately collapses the usual input: star graphs centred on their minimum node.
    """
    components = None
    for iteration in count():
        low = F.least("source", "target")
        high = F.greatest("source", "target")
        distinct_edges = (
            edges.where(low != high)
            .select(low.alias("source"), high.alias("target"))
            .distinct()
        )
        edges, n_edges = materialize_with_metrics(distinct_edges, F.count("*"))
        if not n_edges:
            break
        ranked = [
            F.struct(_rank(column, iteration), F.col(column).alias("id"))
            for column in ("source", "target")
        ]
        endpoints = edges.select(
            F.explode(F.array("source", "target")).alias("node"),
            F.least(*ranked).alias("best"),
        )
        leaders = Lookup(
            endpoints.groupBy("node").agg(F.min("best")["id"].alias("leader")), ["node"]
        )
        edges = _map_to_leaders(
            _map_to_leaders(edges, "source", leaders, "target"),
            "target",
            leaders,
            "source",
        )
        if components is None:
            components = leaders.table.toDF("member", "component")
        else:
            components = _map_to_leaders(components, "component", leaders, "member")
            # Broadcast joins can stay lazy and run together at the end; shuffle joins must not accumulate in the plan.
            components = components if leaders.is_small else materialize(components)
    return (edges if components is None else components).toDF("node", "component")


def _rank(node_col: str, iteration: int) -> Column:
    return (
        F.lit(0)
        if iteration < _ORDERED_PASSES
        else F.xxhash64(F.lit(iteration), node_col)
    )


def _map_to_leaders(
    df: DataFrame, column: str, leaders: Lookup, spread_by: str
) -> DataFrame:
    """Replace each node in `column` with its leader, if it has one."""
    joined = leaders.attach(df.withColumn("node", F.col(column)), spread_by=spread_by)
    return joined.withColumn(column, F.coalesce("leader", column)).select(*df.columns)


def shortest_hops(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return the minimum `hops` and nearest `origin` of each reachable `node`. Ties go to the smallest origin.

    Uses a breadth-first search that expands only the nodes whose path improved in the previous iteration.
    In deep graphs, shortcut edges are added so that a chain does not need one iteration per edge.
    """
    edges = edges.where(F.col("source") != F.col("target"))
    edges = materialize(
        edges.select(F.col("source").alias("node"), "target", F.lit(1).alias("length"))
    )
    initial_path = F.struct(F.lit(0).alias("hops"), F.col("node").alias("origin"))
    extended_path = F.col("path").withField(
        "hops", F.col("path.hops") + F.col("length")
    )
    frontier = Lookup(origins.select("node", initial_path.alias("path")), ["node"])
    origins = visited = frontier.table
    shortcuts = edges.limit(0)
    walks = _build_initial_walks(edges)
    for iteration in count(1):
        frontier_edges = frontier.attach(
            edges.union(shortcuts), spread_by="target"
        ).where(F.isnotnull("path"))
        candidates = _best_paths(
            frontier_edges.select(
                F.col("target").alias("node"), extended_path.alias("path")
            )
        )
        is_known = [
            F.col("known_node") == F.col("node"),
            F.col("known_path") <= F.col("path"),
        ]
        frontier = Lookup(
            candidates.join(
                visited.toDF("known_node", "known_path"), is_known, "left_anti"
            ),
            ["node"],
        )
        if frontier.is_empty:
            break
        visited = visited.unionByName(frontier.table)
        if iteration % _PASSES_BETWEEN_SHORTCUTS == 0:
            # Rewritten edges may start at any visited node, so all visited nodes rejoin the frontier.
            edges = _shortcut_chains(edges, origins)
            frontier = Lookup(_best_paths(visited), ["node"])
            visited = frontier.table
            for _ in range(_DOUBLINGS_PER_SHORTCUT):
                walks = _double_walks(walks)
                shortcuts = shortcuts.union(walks.select(edges.columns))
            shortcuts = materialize(shortcuts)
    return _best_paths(visited).select("node", "path.*")


def _best_paths(paths: DataFrame) -> DataFrame:
    return paths.groupBy("node").agg(F.min("path").alias("path"))


def _build_initial_walks(edges: DataFrame) -> DataFrame:
    """Build one-edge walks from nodes of out-degree at most two, tracking their `second` and `last_but_one` nodes."""
    targets = F.array(F.min("target"), F.max("target"))
    out_degrees = edges.groupBy("node").agg(
        F.count("*").alias("ways"), targets.alias("ends")
    )
    walks = out_degrees.where(F.col("ways") <= 2).select(
        "node", F.explode(F.array_distinct("ends")).alias("target")
    )
    return walks.withColumns(
        {"length": F.lit(1), "last_but_one": F.col("node"), "second": F.col("target")}
    )


def _double_walks(spans: DataFrame) -> DataFrame:
    """Extend each walk with one that does not backtrack. The results act as shortcuts across bidirectional chains."""
    next_walks = Lookup(
        spans.select(F.col("node").alias("target"), F.struct("*").alias("next")),
        ["target"],
    )
    joined = next_walks.attach(spans, spread_by="node").where(
        F.col("next.second") != F.col("last_but_one")
    )
    extended = joined.groupBy("node", "second", "length").agg(
        F.min("next").alias("next")
    )
    length = F.try_add("length", "next.length").alias("length")
    return materialize(
        extended.select(
            "node", "next.target", length, "next.last_but_one", "second"
        ).dropna()
    )


def _shortcut_chains(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Move the outgoing edges of each node of in-degree one to its predecessor, preserving distances.

    Edges from `origins` are left unchanged, because paths also start there.
    """
    for _ in range(_DOUBLINGS_PER_SHORTCUT):
        in_degrees = edges.groupBy("target").agg(
            F.count("*").alias("ways"), F.min("node"), F.min("length")
        )
        chain_nodes = (
            in_degrees.where(F.col("ways") == 1)
            .drop("ways")
            .toDF("node", "before", "lead_in")
        )
        predecessors = Lookup(chain_nodes.join(origins, "node", "left_anti"), ["node"])
        extended = predecessors.attach(edges, spread_by="target").select(
            F.coalesce("before", "node").alias("node"),
            "target",
            F.try_add("length", F.coalesce("lead_in", F.lit(0))).alias("length"),
        )
        # Lengths can overflow only around a cycle with no entry point. Those edges are unreachable and safe to drop.
        edges = materialize(extended.where(F.isnotnull("length")))
    return edges
