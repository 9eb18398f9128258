"""Rate drivers across series using PageRank on head-to-head results."""

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitlake.functions.results import null_if_unclassified, place
from pitlake.operators.fixed_point import solve_fixed_point
from pitlake.operators.joins import lookup, union_all
from pitlake.operators.running import OrderedGroups, ordered_groups, sum_preceding
from pitlake.scratch import materialize

DAMPING_FACTOR = 0.85


def compute_strength_ratings(facts: DataFrame, tolerance: float = 1e-8) -> DataFrame:
    """Compute weighted PageRank with mean 1, where each head-to-head loss is an edge from loser to winner.

    The edges are never materialized. Each car's incoming contribution is a running sum from the back of
    the field, so an iteration is linear in the number of facts regardless of race size. The facts keep
    their partitioning between iterations; only the per-driver contributions are shuffled.

    Drivers without losses are dangling nodes whose rating is redistributed uniformly. This only scales the
    solution, so it is skipped during iteration and recovered by normalising to mean 1 at the end.
    """
    results = materialize(
        facts.select(
            "race_id", "driver_id", null_if_unclassified(place()).alias("place")
        )
    )
    by_place_asc = ordered_groups(
        results.filter("place IS NOT NULL"), ["race_id"], ["place", "driver_id"]
    )
    by_place_desc = by_place_asc.reversed()
    preceding_count = sum_preceding(F.lit(1), F.col("place"))
    win_loss_counts = (
        union_all(
            [
                results,
                by_place_desc.scan(victories=preceding_count),
                by_place_asc.scan(losses=preceding_count),
            ]
        )
        .groupBy("driver_id")
        .agg(
            *[F.zeroifnull(F.sum(name)).alias(name) for name in ("victories", "losses")]
        )
    )
    # Driver IDs are shuffled in every iteration, so replace them with compact surrogate keys.
    drivers = materialize(
        win_loss_counts.withColumn(
            "number", F.monotonically_increasing_id().cast("decimal(18, 0)")
        )
    )
    surrogate_keys = drivers.select("driver_id", "number")
    entries = (
        lookup(by_place_desc.rows, surrogate_keys, ["driver_id"])
        .drop("driver_id")
        .withColumnRenamed("number", "driver_id")
    )
    initial_df = drivers.selectExpr("number AS driver_id", "losses", "1D AS value")
    with replace(by_place_desc, rows=entries).pinned("driver_id") as join_to_entries:
        converged_df = solve_fixed_point(
            initial_df,
            partial(_propagate_ratings, join_to_entries),
            _max_relative_residual,
            tolerance,
        )
    mean_rating = converged_df.agg(F.avg("value")).scalar()
    ratings = drivers.join(
        converged_df.selectExpr("driver_id AS number", "value"), "number"
    )
    return ratings.select(
        "driver_id",
        "victories",
        "losses",
        (F.col("value") / mean_rating).alias("rating"),
    )


def _propagate_ratings(
    join_to_entries: Callable[[DataFrame], OrderedGroups], drivers: DataFrame
) -> DataFrame:
    contributions = drivers.selectExpr(
        "driver_id", "value / greatest(losses, 1) AS share"
    )
    entries = join_to_entries(contributions).scan(
        received=sum_preceding(F.col("share"), F.col("place"))
    )
    incoming_totals = entries.groupBy("driver_id").agg(
        F.expr("sum(received) AS received")
    )
    next_value_sql = f"{1 - DAMPING_FACTOR}D + {DAMPING_FACTOR}D * zeroifnull(received) AS next_value"
    return drivers.join(incoming_totals, "driver_id", "left").selectExpr(
        "*", next_value_sql
    )


def _max_relative_residual(residual: Column) -> Column:
    return F.max(F.abs(residual) / (1 + F.abs("value")))
