"""Column expressions for the result fact table, shared by all reports.

Positions are stored as strings because the source mixes numbers with status codes such as ``NC`` and ``DQ``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pitlake.functions.conversions import text_to_int

GRID_COL = "driver_race_grid_position"
POSITION_COL = "driver_race_final_position"
POINTS_COL = "driver_race_points"
FAST_LAP_COL = "driver_race_fast_lap"
GAP_COL = "driver_race_gap_with_win_time"

PODIUM_PLACES = 3


def place() -> Column:
    """Parse the final position as an integer; null for a status code."""
    return text_to_int(F.col(POSITION_COL))


def grid_place() -> Column:
    """Parse the starting position as an integer; null for a status code such as ``PL`` (pit lane)."""
    return text_to_int(F.col(GRID_COL))


def null_if_unclassified(position: Column) -> Column:
    """Return the position if it is classified (1 or greater), otherwise null."""
    return F.when(position >= 1, position)


def points_or_zero() -> Column:
    return F.coalesce(F.col(POINTS_COL).cast("double"), F.lit(0.0))


def build_result_aggregates() -> list[Column]:
    """Build the ``wins``, ``podiums`` and ``total_points`` aggregates for fact rows with a ``place`` column.

    Counts are per car, so a one-two finish is two podiums. The podium condition has no lower bound on ``place``.
    """
    return [
        F.count_if(F.col("place") == 1).alias("wins"),
        F.count_if(F.col("place") <= PODIUM_PLACES).alias("podiums"),
        F.sum(POINTS_COL).alias("total_points"),
    ]
