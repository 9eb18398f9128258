"""Circuit and lap time reports. Input facts have one row per race and driver."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitlake.functions.race_times import (
    parse_duration_ms,
    lap_ms,
    parse_laps_behind,
    classify_result_time,
)
from pitlake.functions.results import (
    FAST_LAP_COL,
    GAP_COL,
    null_if_unclassified,
    grid_place,
    place,
)
from pitlake.operators.joins import lookup
from pitlake.operators.top import get_first_per_group

_LAP_TIME_PERCENTILES = (10, 50, 90)
# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000


def compute_grid_conversion(facts: DataFrame) -> DataFrame:
    """Compute the pole win rate and grid-to-finish position changes for each circuit."""
    starts = facts.select(
        "circuit_id",
        grid_place().alias("grid"),
        null_if_unclassified(place()).alias("place"),
    )
    agg_exprs = [
        "count(*) AS start_count",
        "count_if(grid = 1) AS pole_starts",
        "count_if(grid = 1 AND place = 1) AS pole_wins",
        "try_divide(count_if(grid = 1 AND place = 1), count_if(grid = 1)) AS pole_win_rate",
        "count(place) AS finish_count",
        "avg(abs(grid - place)) AS avg_places_moved",
        "max(grid - place) AS best_gain",
    ]
    return (
        starts.filter("circuit_id IS NOT NULL AND grid >= 1")
        .groupBy("circuit_id")
        .agg(*map(F.expr, agg_exprs))
    )


def result_times(facts: DataFrame) -> DataFrame:
    """Parse lap, gap and race times into milliseconds. Gaps are added to the race's minimum total time."""
    raw_time = F.col(GAP_COL)
    parsed = facts.select(
        "race_id",
        "driver_id",
        lap_ms(F.col(FAST_LAP_COL)).alias("lap_ms"),
        classify_result_time(raw_time).alias("time_kind"),
        parse_duration_ms(raw_time).alias("stated_ms"),
        parse_laps_behind(raw_time).alias("laps_behind"),
    )
    winning_times = (
        parsed.filter("time_kind = 'total'")
        .groupBy("race_id")
        .agg(F.min("stated_ms").alias("winner_ms"))
    )
    return lookup(parsed, winning_times, ["race_id"], "left").selectExpr(
        "race_id",
        "driver_id",
        "lap_ms",
        "time_kind",
        "CASE time_kind WHEN 'gap' THEN stated_ms WHEN 'total' THEN 0 END AS gap_ms",
        "laps_behind",
        "CASE time_kind WHEN 'gap' THEN winner_ms + stated_ms WHEN 'total' THEN stated_ms END AS race_ms",
    )


def check_lap_records(facts: DataFrame, circuits: DataFrame) -> DataFrame:
    """Compare the lap record of each current version in ``circuits`` with the fastest lap in the facts."""
    order_by = ["lap_ms", F.asc_nulls_last("race_date"), "race_id", "driver_id"]
    fastest_laps = get_first_per_group(
        _get_valid_laps(facts), ["circuit_id"], order_by
    ).selectExpr(
        "circuit_id",
        "lap_ms AS observed_ms",
        "race_id AS observed_race_id",
        "driver_id AS observed_driver_id",
    )
    stated_records = circuits.select(
        "circuit_id", lap_ms(F.col("lap_record")).alias("stated_ms")
    )
    verdict = """CASE WHEN observed_ms < stated_ms THEN 'beaten' WHEN observed_ms = stated_ms THEN 'matched'
                      WHEN observed_ms > stated_ms THEN 'standing' ELSE 'unknown' END AS verdict"""
    return stated_records.join(fastest_laps, "circuit_id", "left").selectExpr(
        "*", verdict
    )


def compute_lap_record_progression(facts: DataFrame) -> DataFrame:
    """Return each circuit's successive lap records. Laps are reduced to one per circuit and day before windowing."""
    dated_laps = _get_valid_laps(facts).filter("race_date IS NOT NULL")
    daily_best = get_first_per_group(
        dated_laps, ["circuit_id", "race_date"], ["lap_ms", "race_id", "driver_id"]
    )
    circuit_window = Window.partitionBy("circuit_id").orderBy("race_date")
    previous_record = F.min("lap_ms").over(
        circuit_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        daily_best.select("circuit_id", "race_date", "lap_ms", "race_id", "driver_id")
        .withColumn("improvement_ms", previous_record - F.col("lap_ms"))
        .filter("improvement_ms IS NULL OR improvement_ms > 0")
        .withColumn("beaten_on", F.lead("race_date").over(circuit_window))
    )


def compute_lap_time_quantiles(facts: DataFrame) -> DataFrame:
    """Compute approximate fastest-lap quantiles per circuit and season, using bounded-size sketches."""
    probabilities = [percent / 100 for percent in _LAP_TIME_PERCENTILES]
    quantiles = F.percentile_approx("lap_ms", probabilities, _QUANTILE_ACCURACY)
    return (
        _get_valid_laps(facts)
        .filter("season_year IS NOT NULL")
        .groupBy("circuit_id", "season_year")
        .agg(
            F.count("*").alias("lap_count"),
            F.min("lap_ms").alias("best_ms"),
            *[
                quantiles[index].alias(f"p{percent}_ms")
                for index, percent in enumerate(_LAP_TIME_PERCENTILES)
            ],
        )
    )


def _get_valid_laps(facts: DataFrame) -> DataFrame:
    laps = facts.withColumn("lap_ms", lap_ms(F.col(FAST_LAP_COL)))
    return laps.filter("circuit_id IS NOT NULL AND lap_ms IS NOT NULL")
