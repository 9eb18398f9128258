"""Entry points that run the jobs of the three zones on a folder of exported tables.

Each function takes ``(spark, data_dir)``, runs its job against an empty temporary lakehouse and
returns the job's output. This allows a dry run without modifying real zones.
"""

from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlake.functions.results import POINTS_COL, POSITION_COL
from pitlake.operators.change_capture import (
    END_AT,
    START_AT,
    ChangeOrdering,
    build_scd2_history,
)
from pitlake.plans.compaction import compact_files, read_archive
from pitlake.plans.curated_zone import merge_feed_batch, load_curated_zone
from pitlake.plans.documents import (
    get_quarantined_documents,
    parse_raw_documents,
    get_valid_documents,
)
from pitlake.plans.feeds import circuit_rows, driver_rows, result_rows, team_rows
from pitlake.plans.fetch import fetch_and_land
from pitlake.plans.inputs import Exports
from pitlake.plans.schemas import (
    CIRCUIT_FEED,
    DRIVER_FEED,
    QUARANTINE,
    RAW_RACE,
    RECOVERED,
    RESULT_FEED,
    TEAM_FEED,
    VALID,
    build_document_schema,
)
from pitlake.plans.star import CIRCUITS, DRIVERS, RESULTS, STAR_TABLES, TEAMS, StarTable
from pitlake.scratch import materialize
from pitlake.session import map_concurrently, get_shuffle_partitions
from pitlake.sources.tables import TableSpec
from pitlake.sources.zones import Lakehouse

# Default load timestamp for splitting a feed into two batches, for jobs that compare them or apply them in order.
DEFAULT_CUTOFF = datetime(2024, 1, 1, tzinfo=UTC)

TEAM_ATTRIBUTES = (
    "name",
    "nationality",
    "first_appearance",
    "constructors_championships",
    "drivers_championships",
)
EVENT_ORDER = ChangeOrdering(("user_id",), "ts", ("event_id", "event_type", "value"))


def landing_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact schema-conforming files into a JSON Lines archive per season and summarize each archived record."""
    files_df = Exports(spark, data_dir).landed_documents()
    archive = Lakehouse.temporary(spark).root / "archive"
    compact_files(
        files_df,
        lambda paths_df: files_df.join(paths_df, "file_path", "left_semi"),
        archive,
    )
    points_col = "document.races.results.points"
    return read_archive(spark, archive).selectExpr(
        "file_path",
        "modified_at",
        "season",
        "document.races.raceId AS race_id",
        f"array_size({points_col}) AS result_count",
        f"""IF(array_max({points_col}) IS NULL, NULL,
               reduce(array_compact({points_col}), 0L, (total, each) -> try_add(total, each))) AS total_points""",
    )


def quarantine_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append raw documents that have rescued data to the quarantine table."""
    quarantined_df = _append_and_read(
        get_quarantined_documents(Exports(spark, data_dir).read(RAW_RACE)), QUARANTINE
    )
    return quarantined_df.selectExpr(
        "source_file_name",
        "api",
        "url",
        "season",
        "total",
        "races.raceId AS race_id",
        "array_size(races.results.points) AS result_count",
        "rescued_data",
        "source_file_load_date",
        "load_date_time",
    )


def valid_race_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append schema-conforming documents to the valid table and return them with arrays replaced by their sizes."""
    valid_df = _append_and_read(_read_valid_documents(spark, data_dir), VALID)
    size_cols = {
        "circuit_nested": F.array_size("circuit_nested.corners").alias("circuit_count"),
        "results_nested": F.array_size("results_nested.points").alias("result_count"),
    }
    return valid_df.select(*[size_cols.get(name, name) for name in valid_df.columns])


def flatten_race_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append one row per car in each valid document to the result feed."""
    return _append_and_read(
        result_rows(_read_valid_documents(spark, data_dir)), RESULT_FEED
    )


def flatten_race_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each driver's attributes as of each race to the driver feed."""
    return _append_and_read(
        driver_rows(_read_valid_documents(spark, data_dir)), DRIVER_FEED
    )


def flatten_race_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each team's attributes as of each race to the team feed, deduplicated across its cars."""
    return _append_and_read(
        team_rows(_read_valid_documents(spark, data_dir)).distinct(), TEAM_FEED
    )


def flatten_race_circuits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each valid document's first circuit to the circuit feed."""
    return _append_and_read(
        circuit_rows(_read_valid_documents(spark, data_dir)), CIRCUIT_FEED
    )


def dim_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 driver dimension, sequenced by race date."""
    return _merged(spark, data_dir, DRIVERS)


def dim_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 team dimension, sequenced by race date."""
    return _merged(spark, data_dir, TEAMS)


def dim_circuits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 circuit dimension, sequenced by race date."""
    return _merged(spark, data_dir, CIRCUITS)


def fact_race_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest result per race and driver into the fact table."""
    return _merged(spark, data_dir, RESULTS)


def team_change_history(
    spark: SparkSession,
    data_dir: str,
    tracked_columns: tuple[str, ...] = TEAM_ATTRIBUTES,
) -> DataFrame:
    """Build an SCD Type 2 team history that adds a version only when a tracked column changes."""
    history_df = build_scd2_history(
        Exports(spark, data_dir).read(TEAM_FEED),
        TEAMS.order,
        tracked_columns,
        "race_dates",
    )
    return history_df.select(
        "team_id", *tracked_columns, START_AT, END_AT, "race_dates"
    )


def events_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of user events, with one version per run of consecutive events of the same type."""
    history_df = build_scd2_history(
        Exports(spark, data_dir).table("events").drop("props"),
        EVENT_ORDER,
        ["event_type"],
    )
    return history_df.select(
        "user_id", START_AT, END_AT, "event_type", "event_id", "value"
    )


def clustered_fact_write(
    spark: SparkSession,
    data_dir: str,
    cluster_by: tuple[str, ...] = ("team_id", "race_date"),
) -> DataFrame:
    """Write the fact table to files with non-overlapping ``cluster_by`` ranges and return each row with its file."""
    table = Lakehouse.temporary(spark).curated.table(
        replace(RESULTS.table, period_of=None, cluster_by=cluster_by)
    )
    table.replace(
        Exports(spark, data_dir).facts(), files=max(2, get_shuffle_partitions(spark))
    )
    return table.read().selectExpr(
        "race_id",
        "driver_id",
        "team_id",
        "race_date",
        "circuit_id",
        POSITION_COL,
        POINTS_COL,
        "_metadata.file_name AS data_file",
    )


def _read_valid_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_valid_documents(Exports(spark, data_dir).read(RAW_RACE))


def _append_and_read(rows: DataFrame, spec: TableSpec) -> DataFrame:
    table = Lakehouse.temporary(rows.sparkSession).raw.table(spec)
    table.append(rows)
    return table.read()


def _merged(spark: SparkSession, data_dir: str, target: StarTable) -> DataFrame:
    curated_zone = Lakehouse.temporary(spark).curated
    merge_feed_batch(Exports(spark, data_dir).read(target.feed), curated_zone, target)
    return curated_zone.read(target.table)


def _build_cutoff_filters(cutoff: datetime) -> list[Column]:
    is_before_cutoff = F.col("load_date_time") < F.lit(cutoff)
    return [is_before_cutoff, ~is_before_cutoff]
