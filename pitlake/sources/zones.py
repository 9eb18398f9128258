"""Lakehouse zones: catalog schemas whose tables are stored under a single folder."""

from __future__ import annotations

import atexit
import os
import threading
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from pitlake.locations import Location
from pitlake.scratch import create_scratch_folder
from pitlake.sources.tables import PERIODS, Table, TableSpec

DEFAULT_PERIOD = "year"

_CREATE_SCHEMA_SQL = "CREATE SCHEMA IF NOT EXISTS IDENTIFIER(:name) LOCATION :folder"


class StreamSource(Protocol):
    """A source that can read a table as a stream, such as a zone or a folder of exported tables."""

    def stream(self, spec: TableSpec) -> DataFrame: ...


class Zone:
    """A catalog schema, named ``schema`` or ``catalog.schema``, and the folder that stores its tables.

    Without ``folder``, the schema must already exist in the catalog. With it, the files are the source of
    truth: a session with an empty catalog re-registers them on first use. ``period``, one of ``PERIODS``,
    sets the date partition granularity for tables that are still empty.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        folder: str | os.PathLike | Location | None = None,
        period: str = DEFAULT_PERIOD,
    ):
        if period not in PERIODS:
            raise ValueError(f"a period is one of {', '.join(PERIODS)}")
        self.spark = spark
        self.name = name
        self.folder = Location(
            spark, folder or spark.catalog.getDatabase(name).locationUri
        ).qualified()
        self.period = period
        self._tables: dict[TableSpec, Table] = {}
        self._lock = threading.Lock()

    def table(self, spec: TableSpec) -> Table:
        """Return the table for ``spec``, creating it with its table comment if it does not exist."""
        with self._lock:
            if not self._tables:
                self.spark.sql(
                    _CREATE_SCHEMA_SQL, {"name": self.name, "folder": str(self.folder)}
                )
            if spec not in self._tables:
                table = Table(
                    self.spark,
                    spec,
                    f"{self.name}.{spec.name}",
                    self.folder / spec.name,
                    self.period,
                )
                table.create_if_missing()
                self._tables[spec] = table
            return self._tables[spec]

    def has(self, spec: TableSpec) -> bool:
        return (self.folder / spec.name).exists()

    def read(self, spec: TableSpec) -> DataFrame:
        return self.table(spec).read()

    def stream(self, spec: TableSpec) -> DataFrame:
        return self.table(spec).stream()


@dataclass(frozen=True)
class Lakehouse:
    """The landing folders (one document per file, or bulk JSON Lines) and the raw, curated and analytics zones."""

    root: Location
    landing: Location
    bulk_landing: Location
    raw: Zone
    curated: Zone
    analytics: Zone

    @property
    def spark(self) -> SparkSession:
        return self.root.spark

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        root: str | os.PathLike | Location,
        prefix: str = "",
        period: str = DEFAULT_PERIOD,
        landing: str | os.PathLike | Location | None = None,
        bulk_landing: str | os.PathLike | Location | None = None,
    ) -> Lakehouse:
        """Build a lakehouse with the default layout under ``root``, optionally overriding the landing folders.

        ``prefix``, such as ``dev_``, is prepended to the schema names.
        """
        root = Location(spark, root).qualified()
        landing_dirs = (
            landing or root / "landing",
            bulk_landing or root / "bulk_landing",
        )
        zones = [
            Zone(spark, prefix + name, root / name, period)
            for name in ("raw", "curated", "analytics")
        ]
        return cls(
            root, *(Location(spark, path).qualified() for path in landing_dirs), *zones
        )

    @classmethod
    def temporary(cls, spark: SparkSession) -> Lakehouse:
        """Create an empty lakehouse in the shared scratch folder. Its files and schemas are removed on exit."""
        root = create_scratch_folder(spark, "lake")
        lake = cls.at(spark, root, prefix=root.name.replace("-", "_") + "_")
        sc = spark.sparkContext

        def drop_schemas() -> None:
            if sc._jsc:
                for zone in (lake.raw, lake.curated, lake.analytics):
                    spark.sql(
                        "DROP SCHEMA IF EXISTS IDENTIFIER(:name) CASCADE",
                        {"name": zone.name},
                    )

        if spark.conf.get("spark.sql.catalogImplementation") != "in-memory":
            atexit.register(drop_schemas)
        return lake
