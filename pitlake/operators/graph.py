"""Graph algorithms over nodes that are connected when they share a group.

A graph is represented as distinct memberships: rows of ``group`` and ``node``. Unlike an edge list, this
stores a group of n nodes in n rows rather than n squared. Every iteration is materialized, so a lost executor
costs at most one iteration and query plans do not grow. Superseded intermediate results are deleted.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlake.operators.joins import lookup, union_all
from pitlake.operators.sieve import split_by_bloom_filter
from pitlake.operators.top import get_first_per_group
from pitlake.scratch import Scratch, materialize

# Consolidate BFS levels into one table at this interval to keep the final union small.
_LEVELS_PER_TABLE = 32


def connected_components(nodes: DataFrame, memberships: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component`` (the component's minimum node) and the component's ``size``.

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020): each node merges into the neighbour with
    the minimum hash, which shrinks the graph by a constant factor per iteration regardless of its diameter.
    """
    group_min_nodes = memberships.groupBy("group").agg(F.min("node").alias("other"))
    label_mappings, scratch = [], Scratch()
    edges = scratch.replace(
        _to_undirected(lookup(memberships, group_min_nodes, ["group"]))
    )
    while not edges.isEmpty():
        mapping = _label_by_min_neighbour(edges, seed=len(label_mappings))
        contracted = _relabel(
            _relabel(edges.filter("node < other"), "node", mapping), "other", mapping
        )
        edges = scratch.replace(_to_undirected(contracted))
        label_mappings.append(mapping)
    scratch.clear()

    # Compose the mappings in reverse, starting with the smallest, so that each is processed only once.
    roots = nodes.selectExpr("node", "node AS label").limit(0)
    for mapping in reversed(label_mappings):
        roots = _relabel(mapping, "label", roots)
    labelled = materialize(
        _relabel(nodes.selectExpr("node", "node AS label"), "label", roots)
    )
    components = labelled.groupBy("label").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return lookup(labelled, components, ["label"]).drop("label")


def compute_bfs_distances(source_nodes: DataFrame, memberships: DataFrame) -> DataFrame:
    """Return each ``node`` reachable from ``source_nodes`` with its breadth-first ``distance`` in hops.

    ``via`` is the minimum neighbour one hop closer to the source. The search runs until the frontier is empty.
    Each group is visited once and then dropped, so each level reads fewer memberships than the previous one.
    Only memberships that may be adjacent to the frontier are shuffled.
    """
    frontier = materialize(
        source_nodes.selectExpr("node", "0 AS distance", "nullif(node, node) AS via")
    )
    levels, scratch = [frontier], Scratch()
    for distance in count(1):
        frontier_candidates, _ = split_by_bloom_filter(
            memberships, frontier.select("node")
        )
        frontier_memberships = lookup(
            frontier_candidates, frontier.select("node"), ["node"], "left_semi"
        )
        visited_groups = frontier_memberships.groupBy("group").agg(
            F.min("node").alias("via")
        )
        candidates, non_candidates = split_by_bloom_filter(
            memberships, frontier_candidates.select("group")
        )
        marked = scratch.replace(
            union_all(
                [lookup(candidates, visited_groups, ["group"], "left"), non_candidates]
            )
        )
        reached = (
            marked.filter("via IS NOT NULL")
            .groupBy("node")
            .agg(F.min("via").alias("via"))
        )
        # The groups of earlier levels have been dropped, so only the current frontier can be revisited.
        new_nodes = reached.join(frontier, "node", "left_anti")
        frontier = materialize(
            new_nodes.selectExpr("node", f"{distance} AS distance", "via")
        )
        memberships = marked.filter("via IS NULL").drop("via")
        if frontier.isEmpty():
            break
        levels.append(frontier)
        if len(levels) == _LEVELS_PER_TABLE:
            levels = [materialize(union_all(levels))]
    scratch.clear()
    return union_all(levels)


def count_neighbours(
    memberships: DataFrame, large_group_threshold: int = 32
) -> DataFrame:
    """Return each ``node`` with its exact number of distinct ``neighbours``.

    A node's largest group (``home``) is counted by its size and never expanded. Nodes in the same set of groups
    with more than ``large_group_threshold`` members share a representative (``twin``), and those groups are
    expanded only for that representative. Only smaller groups are expanded for every member.
    """
    sizes = memberships.groupBy("group").agg(F.count("*").alias("size"))
    sized = materialize(lookup(memberships, sizes, ["group"])).withColumn(
        "is_large", F.col("size") > large_group_threshold
    )
    largest = get_first_per_group(
        sized, ["node"], [F.desc("size"), "group"]
    ).selectExpr("node", "group AS home", "size")
    primary = materialize(
        largest.join(_find_equivalent_nodes(sized.filter("is_large")), "node", "left")
    )

    secondary = lookup(sized, primary.drop("size"), ["node"]).filter(
        "group != home AND (node = twin OR NOT is_large)"
    )
    pairs = lookup(
        secondary, memberships.selectExpr("group", "node AS other"), ["group"]
    )
    pairs = pairs.groupBy("node", "twin", "home", "other").agg(
        F.max("is_large").alias("is_large")
    )
    primary_members = memberships.selectExpr("group AS home", "node AS other")
    external_pairs = materialize(
        lookup(pairs, primary_members, ["home", "other"], "left_anti")
    )
    shared_pairs = external_pairs.filter("is_large").select("twin", "other")
    node_pairs = lookup(
        external_pairs.filter("NOT is_large"),
        shared_pairs,
        ["twin", "other"],
        "left_anti",
    )

    counts = lookup(
        primary,
        shared_pairs.groupBy("twin").agg(F.count("*").alias("shared")),
        ["twin"],
        "left",
    )
    neighbours_expr = "size - 1 + zeroifnull(shared) + zeroifnull(count) AS neighbours"
    return counts.join(node_pairs.groupBy("node").count(), "node", "left").selectExpr(
        "node", neighbours_expr
    )


def _find_equivalent_nodes(memberships: DataFrame) -> DataFrame:
    """Map each ``node`` to the minimum node with the same set of groups, compared by a 128-bit digest."""
    digest = F.array(
        *(F.bit_xor(F.xxhash64(F.lit(salt), "group")) for salt in range(2))
    )
    digests = memberships.groupBy("node").agg(digest.alias("groups"))
    return lookup(
        digests, digests.groupBy("groups").agg(F.min("node").alias("twin")), ["groups"]
    ).drop("groups")


def _to_undirected(edges: DataFrame) -> DataFrame:
    """Return the distinct edges in both directions, excluding self-loops."""
    both_directions = (
        "inline(array(struct(node, other), struct(other AS node, node AS other)))"
    )
    return edges.filter("node != other").selectExpr(both_directions).distinct()


def _label_by_min_neighbour(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = [
        F.struct(F.xxhash64(name, F.lit(seed)).alias("hash"), F.col(name).alias("id"))
        for name in edges.columns
    ]
    return materialize(
        edges.groupBy("node").agg(F.min(F.least(*endpoints))["id"].alias("label"))
    )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their labels, leaving unlabelled nodes unchanged."""
    joined = lookup(
        df, labels.select("node", "label").toDF(column, "_new"), [column], "left"
    )
    return joined.withColumn(column, F.coalesce("_new", column)).drop("_new")
