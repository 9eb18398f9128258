"""Data quality reports. Each runs against a lakehouse or an export as ``report(spark, data_dir)``."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlake.analytics.history import get_current_with_version_stats
from pitlake.functions.results import POINTS_COL, POSITION_COL
from pitlake.operators.joins import union_all
from pitlake.operators.json_census import profile_json_paths
from pitlake.operators.profile import find_heavy_hitters, profile_columns
from pitlake.plans.inputs import EXPORT_NAMES, Inputs, open_inputs
from pitlake.plans.schemas import (
    CIRCUIT_FEED,
    DRIVER_FEED,
    RAW_RACE,
    RESULT_FEED,
    TEAM_FEED,
)
from pitlake.plans.star import DIMENSIONS, DRIVERS, STAR_TABLES, StarTable
from pitlake.quality import documents, feeds, files
from pitlake.session import map_concurrently


def rescued_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every schema violation in the landed documents."""
    return files.extract_rescued_values(open_inputs(spark, data_dir).landed_documents())


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the schema violations that quarantine documents, with their frequency and first occurrence."""
    return files.summarize_schema_drift(open_inputs(spark, data_dir).landed_documents())


def document_schema_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the observed schema of the landed documents, as a basis for updating the declared schema."""
    return profile_json_paths(
        open_inputs(spark, data_dir).landed_documents(), "content"
    )


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinguish duplicate deliveries of a race from actual corrections."""
    return files.compare_redeliveries(open_inputs(spark, data_dir).landed_documents())


def cast_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that pass the quarantine checks but become null when cast."""
    return documents.count_cast_losses(open_inputs(spark, data_dir).read(RAW_RACE))


def missing_rounds_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the races that need a backfill, per series and season."""
    return documents.find_missing_rounds(open_inputs(spark, data_dir).read(RAW_RACE))


def result_count_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accepted documents whose result count does not match their declared total."""
    return documents.find_count_mismatches(open_inputs(spark, data_dir).read(RAW_RACE))


def change_feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed rows rejected before the merge, per load and reason."""
    inputs = open_inputs(spark, data_dir)
    rejects = dict(
        zip(STAR_TABLES, map_concurrently(spark, inputs.rejects, STAR_TABLES))
    )
    return _union_feed_reports(
        inputs,
        STAR_TABLES,
        lambda feed, target: feeds.count_rejects_per_load(feed, rejects[target]),
    )


def sequence_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the keys in all four feeds whose merge result is decided only by a tie-breaker."""

    def find_entity_conflicts(feed: DataFrame, target: StarTable) -> DataFrame:
        return feeds.find_sequence_conflicts(feed, target).withColumnRenamed(
            target.order.keys[-1], "entity_id"
        )

    return _union_feed_reports(
        open_inputs(spark, data_dir), STAR_TABLES, find_entity_conflicts
    ).select(
        "feed_name",
        "entity_id",
        "race_id",
        "race_date",
        "load_date_time",
        "row_count",
        "variant_count",
    )


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the dimension versions that arrive out of order, per load."""
    return _union_feed_reports(
        open_inputs(spark, data_dir), DIMENSIONS, feeds.late_arrivals
    )


def dimension_flickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find driver, team and circuit attributes that changed for a single race date and then reverted."""
    return _union_feed_reports(open_inputs(spark, data_dir), DIMENSIONS, feeds.flickers)


def race_load_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the latency between races and their arrival in the result feed, per year."""
    return feeds.compute_load_latency(open_inputs(spark, data_dir).read(RESULT_FEED))


def fact_correction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the old and new values of every result that a later load changed."""
    return feeds.find_corrections(open_inputs(spark, data_dir).read(RESULT_FEED))


def merge_load_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each fact table load with its source rows."""
    return feeds.compute_load_metrics(open_inputs(spark, data_dir).read(RESULT_FEED))


def result_feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the result feed for nulls, cardinality and text formatting issues."""
    return profile_columns(open_inputs(spark, data_dir).read(RESULT_FEED))


def approx_hot_keys(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find the hot keys among the race, driver, team and circuit IDs of the result feed."""
    key_cols = ["race_id", "driver_id", "team_id", "circuit_id"]
    return find_heavy_hitters(
        open_inputs(spark, data_dir).read(RESULT_FEED), key_cols, share
    )


def _union_feed_reports(
    inputs: Inputs,
    targets: Sequence[StarTable],
    report_fn: Callable[[DataFrame, StarTable], DataFrame],
) -> DataFrame:
    return union_all(
        report_fn(inputs.read(target.feed), target).select(
            F.lit(EXPORT_NAMES[target.feed]).alias("feed_name"), "*"
        )
        for target in targets
    )
