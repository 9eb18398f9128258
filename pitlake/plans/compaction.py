"""Compaction of many small, pretty-printed landing files into a few large JSON Lines files per season.

Unlike one document per file, JSON Lines files are cheap to list and can be split across tasks. A Parquet
manifest records the files in each run, so later runs do not need to open those files or the archive.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitlake.functions.json_fit import parse_conforming_document
from pitlake.locations import Location
from pitlake.plans.schemas import build_document_schema
from pitlake.session import ensure_min_parallelism
from pitlake.sources.landing import read_files, read_landing

_JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
_LINEAGE_COLUMNS = "file_path string, modified_at timestamp"
_ARCHIVED_MARKER = "_ARCHIVED"


def compact_landing(landing: Location, archive: str | Location) -> None:
    """Archive each new, schema-conforming landing file as one line, with its path and modification time."""
    landing.make_folder()
    compact_files(
        read_landing(landing.spark, landing), partial(read_files, root=landing), archive
    )


def compact_files(
    listing: DataFrame,
    read_content: Callable[[DataFrame], DataFrame],
    archive: str | Location,
) -> None:
    """Archive the new files in ``listing``, using ``read_content`` to add ``content`` to the file metadata rows.

    Each run first commits its file list to the manifest and then overwrites its own partition in each season.
    The write is idempotent, so the next run can complete an interrupted one without creating duplicates.
    """
    spark = listing.sparkSession
    manifest_dir = Location(spark, archive) / "_manifest"
    runs_dir = manifest_dir / "runs"
    staged_run = manifest_dir.new_child("run")
    runs_dir.make_folder()
    known_files = spark.read.schema(_LINEAGE_COLUMNS).parquet(
        str(runs_dir), recursiveFileLookup=True
    )
    listing.select("file_path", "modified_at").join(
        known_files, "file_path", "left_anti"
    ).write.parquet(str(staged_run))
    staged_run.move_to(runs_dir / staged_run.name)

    # Complete interrupted runs first, in file system listing order.
    for run in sorted(
        runs_dir.children(), key=lambda run_dir: run_dir.name == staged_run.name
    ):
        if not (run / _ARCHIVED_MARKER).exists():
            files = read_content(
                ensure_min_parallelism(
                    spark.read.schema(_LINEAGE_COLUMNS).parquet(str(run))
                )
            )
            document = parse_conforming_document(
                "content", build_document_schema()
            ).alias("document")
            records = files.select(
                "file_path", "modified_at", document, F.lit(run.name).alias("run")
            )
            # Rebalancing coalesces small seasons and splits large ones into files of the advisory partition size.
            rebalanced = records.select("*", "document.season").hint(
                "rebalance", "season"
            )
            writer = rebalanced.write.options(
                **_JSON_OPTIONS, partitionOverwriteMode="dynamic"
            )
            writer.partitionBy("season", "run").json(str(archive), mode="overwrite")
            (run / _ARCHIVED_MARKER).touch()


def read_archive(spark: SparkSession, archive: str | Location) -> DataFrame:
    """Return one row per archived file: ``file_path``, ``modified_at``, the parsed ``document`` and ``season``."""
    schema = (
        StructType.fromDDL(_LINEAGE_COLUMNS)
        .add("document", build_document_schema())
        .add("season", "long")
    )
    return (
        spark.read.options(**_JSON_OPTIONS)
        .schema(schema)
        .json(str(archive))
        .drop("run")
    )
