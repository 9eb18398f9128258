"""Point-in-time queries over slowly changing dimensions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlake.functions.conversions import utc_year
from pitlake.operators.change_capture import (
    END_AT,
    START_AT,
    get_valid_changes,
    join_as_of,
)
from pitlake.operators.top import get_first_per_group
from pitlake.plans.star import TEAMS, StarTable
from pitlake.scratch import materialize


def get_current_with_version_stats(feed: DataFrame, dimension: StarTable) -> DataFrame:
    """Return the current version of each key, with ``current_since``, ``first_seen`` and ``version_count``."""
    keys = list(dimension.order.keys)
    current = (
        dimension.latest(feed)
        .drop("load_date_time")
        .withColumnRenamed("race_date", "current_since")
    )
    version_stats = (
        get_valid_changes(feed, dimension.order)
        .groupBy(*keys)
        .agg(
            F.min("race_date").alias("first_seen"),
            F.count_distinct("race_date").alias("version_count"),
        )
    )
    return current.join(version_stats, keys)


def join_dimensions_as_of_race(
    facts: DataFrame, drivers: DataFrame, teams: DataFrame, circuits: DataFrame
) -> DataFrame:
    """Join each fact to the driver, team and circuit versions in effect on the race date."""
    dimensions = {
        "driver": (drivers, {"surname": "driver_surname", "number": "driver_number"}),
        "team": (teams, {"name": "team_name"}),
        "circuit": (circuits, {"name": "circuit_name", "lap_record": "lap_record"}),
    }
    enriched = facts
    for entity, (history, aliases) in dimensions.items():
        join_key = f"{entity}_id"
        left_df = enriched if enriched is facts else materialize(enriched)
        joined = join_as_of(
            left_df,
            history.select(join_key, *aliases, START_AT, END_AT),
            join_key,
            "race_date",
        )
        enriched = joined.drop(END_AT).withColumnsRenamed(
            {**aliases, START_AT: f"{entity}_since"}
        )
    return enriched.select(
        "race_id",
        "driver_id",
        "race_date",
        "team_id",
        "circuit_id",
        *[alias for _, aliases in dimensions.values() for alias in aliases.values()],
        *[f"{entity}_since" for entity in dimensions],
    )


def build_year_end_snapshots(team_feed: DataFrame) -> DataFrame:
    """Build bitemporal year-end snapshots of each team: as known today and as known at the time.

    The feed is first reduced to one row per team, race year and year in which the row became known,
    so the size of each team's collected array is bounded by the number of year combinations.
    """
    order_cols = TEAMS.order.ranking(team_feed.columns)
    changes = get_valid_changes(team_feed, TEAMS.order).withColumns(
        {
            "race_year": F.year("race_date"),
            "known_year": F.greatest(
                F.year("race_date"), utc_year(F.col("load_date_time"))
            ),
        }
    )
    candidates = get_first_per_group(
        changes,
        ["team_id", "race_year", "known_year"],
        [F.desc(name) for name in order_cols],
    )
    team_states = candidates.groupBy("team_id").agg(
        F.collect_list(F.struct(*order_cols, "race_year", "known_year")).alias(
            "states"
        ),
        F.sequence(F.min("race_year"), F.max("race_year")).alias("years"),
    )
    snapshots = team_states.selectExpr(
        "team_id", "states", "explode(years) AS snapshot_year"
    ).selectExpr(
        "team_id",
        "snapshot_year",
        "array_max(filter(states, state -> state.race_year <= snapshot_year)) AS restated",
        "array_max(filter(states, state -> state.known_year <= snapshot_year)) AS known",
    )
    return snapshots.selectExpr(
        "team_id",
        "snapshot_year",
        "restated.name",
        "restated.constructors_championships",
        "restated.race_date AS version_date",
        "known.name AS known_name",
        "known.constructors_championships AS known_constructors_championships",
        "known.race_date AS known_version_date",
        """NOT (restated.name <=> known.name AND restated.race_date <=> known.race_date
                AND restated.constructors_championships <=> known.constructors_championships) AS is_restated""",
    )
