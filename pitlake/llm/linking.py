"""Find connected components among the members of groups without enumerating candidate pairs.

Each task searches a tile of bounded size and emits at most one edge per member. A group too large for one tile is split
into blocks, with a few members replicated to every block, which connects a large cluster of near-duplicates in linear
work. Each node is assigned to a block in only one such group. The largest component of each oversized group then
becomes its core. Only members outside the core are compared against all other blocks, so no link is missed. Small
groups are processed last so that they do not emit the edges already found in oversized groups.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pitlake.llm.frames import broadcast_if_small, prepare_join_side
from pitlake.operators.joins import lookup
from pitlake.scratch import Scratch, materialize

# Takes a member's index in its tile and an array of candidate indices, and returns a mask of the linked candidates.
LinkPredicate = Callable[[int, np.ndarray], np.ndarray]
# Builds a LinkPredicate from the payloads of a tile.
LinkPredicateFactory = Callable[[Sequence], LinkPredicate]

_NUM_REPLICATED_NODES = 8
_BATCH_ROWS = 100_000
_EDGE_SCHEMA = pa.schema([("node", pa.int64()), ("component", pa.int64())])


class OversizedGroups(NamedTuple):
    """The members of the groups that are too large for one tile.

    ``nodes`` is a materialized DataFrame with one row per ``node``, its positive ``weight``, and its primary group in
    ``home``. ``with_groups`` expands such rows to one per ``group`` of the node, so memberships are never materialized.
    """

    nodes: DataFrame
    with_groups: Callable[[DataFrame], DataFrame]


def find_components_in_disjoint_groups(
    members: DataFrame,
    payloads: DataFrame,
    comparer: LinkPredicateFactory,
    block_weight: int,
) -> DataFrame:
    """Run ``find_linked_components`` on materialized ``members`` with one ``group`` and ``weight`` per ``node``."""
    large_groups = prepare_join_side(
        members.groupBy("group")
        .sum("weight")
        .where(F.col("sum(weight)") > block_weight)
    )
    regular_members, oversized_members = (
        members.join(large_groups, "group", how) for how in ("left_anti", "left_semi")
    )
    oversized_groups = (
        None
        if large_groups.isEmpty()
        else OversizedGroups(
            oversized_members.withColumn("home", F.col("group")), lambda nodes: nodes
        )
    )
    return find_linked_components(
        regular_members, oversized_groups, payloads, comparer, block_weight
    )


def find_linked_components(
    members: DataFrame,
    oversized_groups: OversizedGroups | None,
    payloads: DataFrame,
    comparer: LinkPredicateFactory,
    block_weight: int,
) -> DataFrame:
    """Return each ``node`` that is linked within one of its groups, with its smallest reachable node as ``component``.

    ``members`` contains ``group`` and ``node`` pairs for the groups that fit in one tile, which holds about twice
    ``block_weight``. ``payloads`` is a materialized DataFrame of ``node`` and ``payload``.
    """

    def search_tiles(tiles: DataFrame, nodes: DataFrame) -> DataFrame:
        tile_payloads = tiles.join(nodes, "node").select(
            "group", "tile", "component", "payload"
        )
        sorted_tiles = tile_payloads.repartition("group", "tile").sortWithinPartitions(
            "group", "tile", "component"
        )
        return _contract_to_stars(
            sorted_tiles.mapInArrow(
                partial(_find_edges_in_tiles, comparer=comparer),
                from_arrow_schema(_EDGE_SCHEMA),
            )
        )

    tiles, singleton_nodes = members.selectExpr(
        "group", "node", "0 AS tile"
    ), payloads.withColumn("component", F.col("node"))
    if oversized_groups is None:
        return _with_root_self_loops(search_tiles(tiles, singleton_nodes))

    initial_components = search_tiles(
        _assign_blocks(oversized_groups, block_weight), singleton_nodes
    )
    component_lookup = broadcast_if_small(initial_components)
    memberships = oversized_groups.with_groups(
        materialize(_with_component(oversized_groups.nodes, component_lookup))
    )
    cores = prepare_join_side(
        _find_group_cores(memberships, block_weight).where("outside > 0")
    )
    if not cores.isEmpty():
        tiles = tiles.union(
            _build_non_core_tiles(memberships.join(cores, "group")).select(
                tiles.columns
            )
        )
    labelled_nodes = payloads.join(component_lookup, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    component_merges = search_tiles(tiles, labelled_nodes)
    relabelled_nodes = _with_component(
        initial_components.toDF("member", "node"), broadcast_if_small(component_merges)
    ).select("member", "component")
    return _with_root_self_loops(component_merges.union(relabelled_nodes))


def _assign_blocks(oversized_groups: OversizedGroups, block_weight: int) -> DataFrame:
    """Assign each node to one block of its primary group.

    A few nodes from each primary group are also replicated to every block of every group they belong to.
    """
    block_counts = prepare_join_side(
        oversized_groups.nodes.groupBy("home").agg(
            F.ceil(F.sum("weight") / block_weight).alias("blocks")
        )
    )
    primary_blocks = oversized_groups.nodes.join(block_counts, "home").selectExpr(
        "home", "node", "pmod(xxhash64(node, home), blocks)"
    )
    hash_buckets = oversized_groups.nodes.groupBy(
        "home", F.pmod(F.xxhash64("node"), _NUM_REPLICATED_NODES)
    )
    replicated_nodes = hash_buckets.agg(
        F.min_by(F.struct(*oversized_groups.nodes.columns), "node").alias("first")
    ).select("first.*")
    replicated_memberships = oversized_groups.with_groups(replicated_nodes).join(
        block_counts.toDF("group", "blocks"), "group"
    )
    return replicated_memberships.selectExpr(
        "group", "node", "explode(sequence(0, blocks - 1)) AS tile"
    ).union(primary_blocks)


def _find_group_cores(memberships: DataFrame, block_weight: int) -> DataFrame:
    """Return each group's largest component as ``core``, with the block counts ``inside`` and ``outside`` it."""
    component_weights = memberships.groupBy("group", "component").agg(
        F.sum("weight").alias("weight")
    )
    return component_weights.groupBy("group").agg(
        F.max_by("component", "weight").alias("core"),
        F.ceil(F.max("weight") / block_weight).alias("inside"),
        F.ceil((F.sum("weight") - F.max("weight")) / block_weight).alias("outside"),
    )


def _build_non_core_tiles(memberships: DataFrame) -> DataFrame:
    """Build one tile for each pair of blocks that are not both in the core. Non-core blocks are numbered first."""
    hash_sql = "xxhash64(group, node)"
    return memberships.selectExpr(
        "*",
        f"if(component = core, outside + pmod({hash_sql}, inside), pmod({hash_sql}, outside)) AS block",
        "explode(sequence(0, if(component = core, outside, outside + inside) - 1)) AS partner",
    ).withColumn(
        "tile",
        F.expr("shiftleft(least(block, partner), 32) + greatest(block, partner)"),
    )


def _with_component(df: DataFrame, star_edges: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's ``node``, defaulting to the node itself if it has no edge."""
    return lookup(df, star_edges, ["node"], "left").withColumn(
        "component", F.coalesce("component", "node")
    )


def _with_root_self_loops(star_edges: DataFrame) -> DataFrame:
    return star_edges.union(
        star_edges.select("component").distinct().select("component", "component")
    )


def _contract_to_stars(edges: DataFrame) -> DataFrame:
    """Rewire edges until each non-root node has a single edge, pointing to the smallest node in its component.

    Uses the large-star and small-star operations of Kiveris et al. (2014), which converge in a few iterations even on
    long chains. Most tiles already emit stars.
    """
    scratch = Scratch()
    edges = scratch.replace(edges.distinct())
    while True:
        neighbours = edges.union(edges.select("component", "node"))
        degrees = neighbours.groupBy("node").agg(
            F.count("*").alias("degree"), F.min("component").alias("least")
        )
        if not degrees.where("degree > 1 AND least < node").count():
            return edges
        min_neighbours = edges.groupBy("node").agg(
            F.min("component").alias("component")
        )
        large_star_edges = _with_component(
            edges.toDF("member", "node"), min_neighbours
        ).selectExpr("member AS node", "component")
        edges_with_min = lookup(
            large_star_edges,
            large_star_edges.groupBy("node").agg(F.min("component").alias("least")),
            ["node"],
        )
        small_star_edges = edges_with_min.selectExpr(
            "if(component = least, node, component) AS node", "least AS component"
        )
        edges = scratch.replace(small_star_edges.distinct())


def _find_edges_in_tiles(
    batches: Iterator[pa.RecordBatch], comparer: LinkPredicateFactory
) -> Iterator[pa.RecordBatch]:
    def iter_edges() -> Iterator[tuple[int, int]]:
        rows = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        for _, tile in groupby(rows, itemgetter(0, 1)):
            _, _, labels, payloads = zip(*tile)
            if labels[0] != labels[-1]:
                roots = _find_component_roots(len(labels), comparer(payloads))
                yield from (
                    (label, labels[root])
                    for label, root in zip(labels, roots)
                    if label != labels[root]
                )

    edges = iter_edges()
    while forest := list(_iter_spanning_forest(islice(edges, _BATCH_ROWS))):
        yield pa.record_batch(list(zip(*forest)), _EDGE_SCHEMA)


def _iter_spanning_forest(
    edges: Iterator[tuple[int, int]],
) -> Iterator[tuple[int, int]]:
    """Yield the edges whose endpoints are not already connected, using union-find.

    Tiles from the same large cluster mostly find the same connections, so many of their edges are redundant.
    """
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while (parent := parents.get(node, node)) != node:
            parents[node] = parents.get(parent, parent)
            node = parent
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        if min_root != max_root:
            parents[max_root] = min_root
            yield edge


def _find_component_roots(num_members: int, is_linked: LinkPredicate) -> list[int]:
    """Return the smallest index in each member's component. Visited members are never tested as candidates again."""
    roots = np.arange(num_members)
    unvisited = np.arange(num_members)
    while len(unvisited) > 1:
        root, unvisited = unvisited[0], unvisited[1:]
        frontier = [root]
        while frontier and len(unvisited):
            linked_mask = is_linked(frontier.pop(), unvisited)
            if linked_mask.any():
                roots[unvisited[linked_mask]] = root
                frontier += unvisited[linked_mask].tolist()
                unvisited = unvisited[~linked_mask]
    return roots.tolist()
