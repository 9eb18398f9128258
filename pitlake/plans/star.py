"""The star schema: three SCD Type 2 dimensions and a fact table that holds only the latest state."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from pitlake.operators.change_capture import (
    END_AT,
    START_AT,
    ChangeOrdering,
    get_latest_state,
)
from pitlake.plans.schemas import CIRCUIT_FEED, DRIVER_FEED, RESULT_FEED, TEAM_FEED
from pitlake.sources.tables import TableSpec


@dataclass(frozen=True)
class StarTable:
    """A curated table, its source change feed, and the keys and sequencing used to merge that feed."""

    table: TableSpec
    feed: TableSpec
    order: ChangeOrdering
    keeps_history: bool
    loaded_at: str = "load_date_time"

    @property
    def rejects(self) -> TableSpec:
        return TableSpec(
            f"{self.table.name}_rejects",
            f"Rows of {self.feed.name} that lack a key or sequence, with the reason",
            f"{self.feed.columns}, reason string",
        )

    def changes(self, feed_df: DataFrame) -> DataFrame:
        """Rename the load timestamp column of a batch or streaming feed to match the target table."""
        return feed_df.withColumnRenamed("load_date_time", self.loaded_at)

    def latest(
        self, feed_df: DataFrame, *columns: str, gather: bool = False
    ) -> DataFrame:
        """Compute the current fact or dimension rows directly from the feed, without writing a table.

        Pass the non-key ``columns`` you need to prune the rest before the shuffle. For ``gather``, see
        ``get_latest_state``.
        """
        return get_latest_state(
            self.changes(feed_df), self.order, columns or None, gather
        )


def _define_dimension(
    name: str, comment: str, feed: TableSpec, key: str, is_clustered: bool = True
) -> StarTable:
    # Sort current versions first so that current-state reads can skip the row groups of expired versions.
    cluster_by = (END_AT, key) if is_clustered else ()
    table = TableSpec(
        name,
        comment,
        f"{feed.columns}, {START_AT} date, {END_AT} date",
        "race_date",
        cluster_by,
    )
    return StarTable(
        table,
        feed,
        ChangeOrdering((key,), "race_date", ("load_date_time",)),
        keeps_history=True,
    )


DRIVERS = _define_dimension(
    "dim_drivers", "Every version of each driver", DRIVER_FEED, "driver_id"
)
TEAMS = _define_dimension(
    "dim_teams", "Every version of each team", TEAM_FEED, "team_id"
)
CIRCUITS = _define_dimension(
    "dim_circuits",
    "Every version of each circuit",
    CIRCUIT_FEED,
    "circuit_id",
    is_clustered=False,
)
RESULTS = StarTable(
    TableSpec(
        "fact_race_results",
        "The latest result of each race and driver",
        RESULT_FEED.columns.replace("load_date_time", "refreshed_at"),
        period_of="race_date",
        cluster_by=("season_year", "team_id", "race_date"),
    ),
    RESULT_FEED,
    ChangeOrdering(
        ("race_id", "driver_id"), "refreshed_at", ("source_file_load_date",)
    ),
    keeps_history=False,
    loaded_at="refreshed_at",
)

DIMENSIONS = (DRIVERS, TEAMS, CIRCUITS)
STAR_TABLES = (RESULTS, *DIMENSIONS)
