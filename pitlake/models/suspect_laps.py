"""Detect outlier lap times that pass schema validation but are likely data errors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitlake.functions.conversions import parse_length_metres
from pitlake.functions.race_times import lap_ms
from pitlake.functions.results import FAST_LAP_COL
from pitlake.operators.joins import lookup, null_safe_lookup
from pitlake.scratch import materialize

# Scales a median absolute deviation to the standard deviation of a normal distribution.
_MAD_TO_SIGMA = 1.4826
# Lower bound on the estimated standard deviation, as a fraction of lap time.
_MIN_SPREAD = 0.01
# The average speed of any racing lap lies in this range.
_PLAUSIBLE_SPEED_RANGE_KMH = (30, 400)


def detect_lap_outliers(
    facts: DataFrame,
    circuits: DataFrame,
    threshold: float = 8.0,
    min_race_laps: int = 5,
) -> DataFrame:
    """Return laps whose absolute robust z-score exceeds ``threshold`` or whose average speed is implausible.

    The expected pace is the race's median lap time, which accounts for weather and car class. Races with fewer
    than ``min_race_laps`` laps are too small for a robust median and use the circuit's median instead. The median
    absolute deviation is estimated per circuit. All medians are approximate, using bounded-size sketches.

    The output includes ``expected_ms``, the signed z-score ``score``, ``speed_kmh`` and a ``reason``:
    ``too_fast``, ``too_slow`` or ``impossible_speed``.
    """
    race_keys = ["circuit_id", "race_id"]
    parsed_df = facts.select(
        *race_keys, "driver_id", lap_ms(F.col(FAST_LAP_COL)).alias("lap_ms")
    )
    laps = materialize(parsed_df.filter("lap_ms IS NOT NULL"))
    race_medians = laps.groupBy(*race_keys).agg(
        _approx_median(F.col("lap_ms")).alias("race_pace"), F.count("*").alias("laps")
    )
    circuit_medians = laps.groupBy("circuit_id").agg(
        _approx_median(F.col("lap_ms")).alias("circuit_pace")
    )
    expected_paces = lookup(
        race_medians, circuit_medians, ["circuit_id"], "left"
    ).selectExpr(
        *race_keys,
        f"IF(laps >= {min_race_laps}, race_pace, coalesce(circuit_pace, race_pace)) AS expected_ms",
    )
    # Use a log scale so that half and double the expected time deviate equally.
    deviations = materialize(
        null_safe_lookup(laps, expected_paces, race_keys).selectExpr(
            "*", "ln(lap_ms + 1) - ln(expected_ms + 1) AS deviation"
        )
    )
    robust_stddev = F.greatest(
        _approx_median(F.abs("deviation")) * _MAD_TO_SIGMA, F.lit(_MIN_SPREAD)
    )
    circuit_lengths = circuits.select(
        "circuit_id", parse_length_metres(F.col("length")).alias("length_m")
    )
    circuit_stats = (
        deviations.groupBy("circuit_id")
        .agg(robust_stddev.alias("spread"))
        .join(circuit_lengths, "circuit_id", "left")
    )

    scored_df = null_safe_lookup(deviations, circuit_stats, ["circuit_id"]).selectExpr(
        "race_id",
        "driver_id",
        "circuit_id",
        "lap_ms",
        "expected_ms",
        "deviation / spread AS score",
        "try_divide(length_m * 3600D, lap_ms) AS speed_kmh",
    )
    reason = (
        F.when(F.col("score") < -threshold, "too_fast")
        .when(F.col("score") > threshold, "too_slow")
        .when(
            ~F.col("speed_kmh").between(*_PLAUSIBLE_SPEED_RANGE_KMH), "impossible_speed"
        )
    )
    return scored_df.withColumn("reason", reason).filter("reason IS NOT NULL")


def _approx_median(column: Column) -> Column:
    return F.percentile_approx(column, 0.5, 1_000)
