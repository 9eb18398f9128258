"""Data sources for reports: a lakehouse, or a folder of tables exported from one."""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from datetime import datetime
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlake.locations import Location
from pitlake.plans.curated_zone import read_current, set_aside_rejects
from pitlake.plans.fetch import REQUEST_COLUMNS
from pitlake.plans.schemas import (
    CIRCUIT_FEED,
    DRIVER_FEED,
    RAW_RACE,
    RESULT_FEED,
    TEAM_FEED,
)
from pitlake.plans.star import RESULTS, StarTable
from pitlake.session import ensure_min_parallelism
from pitlake.sources.landing import is_document_path, read_landing
from pitlake.sources.tables import TableSpec
from pitlake.sources.zones import Lakehouse, Zone

# Spark config key for the landing folder used by reports, when it is outside the lakehouse root.
LANDING_SETTING = "spark.pitlake.landing"

# Maps each raw zone table to its name in an export.
EXPORT_NAMES = {
    RAW_RACE: "race_documents",
    RESULT_FEED: "result_feed",
    DRIVER_FEED: "driver_feed",
    TEAM_FEED: "team_feed",
    CIRCUIT_FEED: "circuit_feed",
}
_FILE_COLUMNS = (
    "file_path string, modified_at timestamp, run_time timestamp, content string"
)
_EXPORTED_COLUMNS = {
    "fetch_requests": REQUEST_COLUMNS,
    "api_responses": "url string, http_status int, body string",
    "landed_files": _FILE_COLUMNS,
    "history_files": _FILE_COLUMNS,
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, props string",
    **{name: spec.columns for spec, name in EXPORT_NAMES.items()},
}


class Inputs(ABC):
    """Interface for reading landed files, raw zone tables and the current state of the star schema."""

    @abstractmethod
    def landed_documents(self) -> DataFrame:
        """Return the files eligible for ingestion, with ``file_path``, ``modified_at`` and ``content``."""

    @abstractmethod
    def read(self, spec: TableSpec) -> DataFrame:
        """Read the raw table or one of the four change feeds."""

    @abstractmethod
    def current(self, target: StarTable, *columns: str) -> DataFrame:
        """Return the current rows of ``target``, with the key and ``columns``, or all columns if none are given."""

    @abstractmethod
    def rejects(self, target: StarTable) -> DataFrame:
        """Return the stored rows of the target's feed that cannot be merged, with their ``reason``."""

    @abstractmethod
    def output_zone(self) -> Zone:
        """Return the zone where a report stores intermediate artifacts, such as a trained model."""

    def facts(self, *columns: str) -> DataFrame:
        """Return the latest result per race and driver, with the key and ``columns``, or all columns by default."""
        return self.current(RESULTS, *columns)

    def facts_by_race(self, *columns: str) -> DataFrame:
        """Return the same rows as ``facts``, partitioned by race if they have to be merged on read."""
        return self.facts(*columns)


@dataclass(frozen=True)
class LakehouseInputs(Inputs):
    """Reads stored lakehouse tables, where facts and dimensions are already merged."""

    lake: Lakehouse

    def landed_documents(self) -> DataFrame:
        return read_landing(self.lake.spark, self.lake.landing)

    def read(self, spec: TableSpec) -> DataFrame:
        return self.lake.raw.read(spec)

    def current(self, target: StarTable, *columns: str) -> DataFrame:
        current_df = read_current(self.lake.curated, target)
        return (
            current_df.select(*target.order.keys, *columns) if columns else current_df
        )

    def rejects(self, target: StarTable) -> DataFrame:
        return self.lake.curated.read(target.rejects)

    def output_zone(self) -> Zone:
        return self.lake.analytics


@dataclass(frozen=True)
class Exports(Inputs):
    """Reads tables exported as ``NAME.parquet`` (a file or a directory) and merges the change feeds on read.

    If ``loaded_before`` is set, raw zone tables are read as of that timestamp.
    """

    spark: SparkSession
    folder: str
    loaded_before: datetime | None = None

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(_EXPORTED_COLUMNS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def landed_documents(self) -> DataFrame:
        files_df = self.table("landed_files")
        return ensure_min_parallelism(
            files_df.filter(
                is_document_path(F.col("file_path")) & (F.col("content") != "")
            )
        )

    def read(self, spec: TableSpec) -> DataFrame:
        return self._as_of(self.table(EXPORT_NAMES[spec]))

    def stream(self, spec: TableSpec) -> DataFrame:
        # The streaming file source rejects a path to a single file, but accepts a glob that matches one.
        pattern = f"{self.folder}/{EXPORT_NAMES[spec]}[.]parquet"
        return self._as_of(self.spark.readStream.schema(spec.columns).parquet(pattern))

    def current(self, target: StarTable, *columns: str) -> DataFrame:
        return target.latest(self.read(target.feed), *columns)

    def facts_by_race(self, *columns: str) -> DataFrame:
        return RESULTS.latest(self.read(RESULT_FEED), *columns, gather=True)

    def rejects(self, target: StarTable) -> DataFrame:
        curated_zone = Lakehouse.temporary(self.spark).curated
        set_aside_rejects(self.read(target.feed), curated_zone, target)
        return curated_zone.read(target.rejects)

    def output_zone(self) -> Zone:
        return Lakehouse.temporary(self.spark).analytics

    def _as_of(self, df: DataFrame) -> DataFrame:
        return (
            df.filter(F.col("load_date_time") < self.loaded_before)
            if self.loaded_before
            else df
        )


def open_inputs(spark: SparkSession, folder: str) -> Inputs:
    """Open ``folder`` as a lakehouse if it has a curated zone, otherwise as an export."""
    if (Location(spark, folder) / "curated" / RESULTS.table.name).exists():
        # Prefix schema names with a hash of the folder path to avoid collisions with other lakehouses.
        prefix = f"pitlake_{sha256(str(folder).encode()).hexdigest()[:12]}_"
        return LakehouseInputs(
            Lakehouse.at(
                spark, folder, prefix, landing=spark.conf.get(LANDING_SETTING, None)
            )
        )
    return Exports(spark, folder)
