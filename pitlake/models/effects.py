"""Estimate separate driver and team effects on points scored."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitlake.functions.results import POINTS_COL
from pitlake.operators.fixed_point import solve_fixed_point
from pitlake.operators.joins import lookup, union_all
from pitlake.scratch import materialize


def fit_driver_and_team_effects(
    facts: DataFrame, reg_param: float = 10.0, rel_tolerance: float = 5e-4
) -> DataFrame:
    """Fit a ridge regression of points on the overall mean plus one effect per driver and one per team.

    There is one coefficient per driver and per team, so they are kept in DataFrames; MLlib would hold them
    in a single vector. Facts are aggregated to one row per driver-team pair, then fitted by alternating least
    squares until the loss is provably within a fraction ``rel_tolerance`` of its minimum.
    """
    points = F.col(POINTS_COL).cast("double")
    pair_stats = materialize(
        facts.filter(F.isnotnull("team_id") & (F.abs(points) < float("inf")))
        .groupBy("driver_id", "team_id")
        .agg(
            F.count("*").alias("results"),
            F.sum(points).alias("points"),
            (F.var_pop(points) * F.count("*")).alias("scatter"),
        )
    )
    result_count, total_points, sum_squares, within_pair_ss = pair_stats.selectExpr(
        *[
            f"zeroifnull(sum({term}))"
            for term in ("results", "points", "points * points / results", "scatter")
        ]
    ).first()
    mean = total_points / max(result_count, 1)
    # The effects cannot explain within-pair variance, and regularisation leaves part of the rest unexplained.
    loss_lower_bound = within_pair_ss + max(
        sum_squares - total_points * mean, 0
    ) * reg_param / (reg_param + 2 * result_count)

    def solve_effects(key: str, fixed_key: str, fixed_effects: DataFrame) -> DataFrame:
        """Return the effects per ``key`` that minimise the loss with ``fixed_effects`` held constant."""
        residual_sum_sql = f"sum(points - results * ({mean}D + value))"
        return (
            lookup(pair_stats, fixed_effects.select(fixed_key, "value"), [fixed_key])
            .groupBy(key)
            .agg(
                F.expr("sum(results) AS result_count"),
                F.expr(f"{residual_sum_sql} / (sum(results) + {reg_param}D) AS value"),
            )
        )

    def update_team_effects(team_effects: DataFrame) -> DataFrame:
        updated_effects = solve_effects(
            "team_id", "driver_id", solve_effects("driver_id", "team_id", team_effects)
        )
        return team_effects.join(
            updated_effects.selectExpr("team_id", "value AS next_value"), "team_id"
        )

    def bound_excess_loss(residual: Column) -> Column:
        """Return a gradient-based upper bound on excess loss, valid because the L2 penalty makes it strongly convex."""
        return F.sum(((F.col("result_count") + reg_param) * residual) ** 2) / reg_param

    initial_df = pair_stats.groupBy("team_id").agg(
        F.sum("results").alias("result_count"), F.lit(0.0).alias("value")
    )
    team_effects = solve_fixed_point(
        initial_df,
        update_team_effects,
        bound_excess_loss,
        max(rel_tolerance * loss_lower_bound, 1e-18),
    )
    effects = {
        "driver": solve_effects("driver_id", "team_id", team_effects),
        "team": team_effects,
    }
    return union_all(
        df.selectExpr(
            f"'{entity}' AS entity_type",
            f"{entity}_id AS entity_id",
            "result_count",
            "value AS effect",
        )
        for entity, df in effects.items()
    )
