"""Teammate reports. Teammates are drivers with facts for the same team in the same race."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlake.functions.results import null_if_unclassified, place, points_or_zero
from pitlake.operators.graph import (
    connected_components,
    compute_bfs_distances,
    count_neighbours,
)
from pitlake.operators.joins import lookup
from pitlake.operators.pairs import generate_pairs_within_groups
from pitlake.operators.sieve import split_by_bloom_filter
from pitlake.scratch import materialize


def compute_head_to_head(facts: DataFrame) -> DataFrame:
    """Compare teammates race by race within each season and team.

    A classified car ranks ahead of an unclassified one. Ties count for neither driver.
    """
    group_keys = ["race_id", "season_year", "team_id"]
    entries = facts.dropna(subset=group_keys).select(
        *group_keys,
        "driver_id",
        null_if_unclassified(place()).alias("place"),
        points_or_zero().alias("points")
    )
    pairs = generate_pairs_within_groups(entries, group_keys, "driver_id").selectExpr(
        "*", "a.driver_id AS driver_a", "b.driver_id AS driver_b"
    )
    return pairs.groupBy("season_year", "team_id", "driver_a", "driver_b").agg(
        F.count("*").alias("races_together"),
        F.expr("count_if(coalesce(a.place < b.place, a.place IS NOT NULL)) AS a_ahead"),
        F.expr("count_if(coalesce(b.place < a.place, b.place IS NOT NULL)) AS b_ahead"),
        F.sum("a.points").alias("a_points"),
        F.sum("b.points").alias("b_points"),
    )


def find_teammate_components(facts: DataFrame) -> DataFrame:
    """Assign each driver to a connected component of the teammate graph."""
    entries = materialize(facts.selectExpr("race_id", "team_id", "driver_id AS node"))
    memberships = _build_teammate_groups(entries)
    components = connected_components(entries.select("node").distinct(), memberships)
    return components.join(count_neighbours(memberships), "node", "left").selectExpr(
        "node AS driver_id",
        "component AS component_id",
        "size AS component_size",
        "zeroifnull(neighbours) AS teammate_count",
    )


def compute_teammate_distances(facts: DataFrame) -> DataFrame:
    """Compute each driver's BFS distance in the teammate graph from the driver with the most races."""
    entries = materialize(facts.selectExpr("race_id", "team_id", "driver_id AS node"))
    race_counts = entries.groupBy("node").count()
    distances = compute_bfs_distances(
        race_counts.orderBy(F.desc("count"), "node").limit(1),
        _build_teammate_groups(entries),
    )
    origin = distances.filter("distance = 0").agg(F.min("node")).scalar()
    return race_counts.join(distances, "node", "left").select(
        F.col("node").alias("driver_id"),
        origin.alias("origin_driver_id"),
        "distance",
        F.col("via").alias("via_driver_id"),
    )


def _build_teammate_groups(entries: DataFrame) -> DataFrame:
    """Return ``(group, node)`` memberships for team lineups of two or more drivers.

    Nearly all lineups are the same two drivers in every race. Keying those by driver pair instead of
    by race deduplicates them losslessly and makes the graph far smaller than the fact table.
    """
    lineups = (
        entries.filter("team_id IS NOT NULL")
        .groupBy("race_id", "team_id")
        .agg(
            F.min("node").alias("first"),
            F.max("node").alias("last"),
            F.count("*").alias("cars"),
        )
        .filter("cars > 1")
    )
    lineup_keys = lineups.selectExpr(
        "IF(cars = 2, array(first, last), NULL) AS pair",
        "IF(cars > 2, race_id, NULL) AS race_id",
        "IF(cars > 2, team_id, NULL) AS team_id",
    )
    groups = materialize(
        lineup_keys.distinct().withColumn("group", F.monotonically_increasing_id())
    )
    large_groups = groups.filter("pair IS NULL").drop("pair")
    large_group_members = lookup(
        split_by_bloom_filter(entries, large_groups.drop("group"))[0],
        large_groups,
        ["race_id", "team_id"],
    ).select("group", "node")
    return materialize(
        large_group_members.union(groups.select("group", F.explode("pair"))).distinct()
    )
