"""Parsing landing files into raw documents and splitting them into valid and quarantined sets."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitlake.functions.conversions import text_to_date, text_to_int
from pitlake.functions.json_fit import parse_document, rescued_data
from pitlake.plans.schemas import build_document_schema
from pitlake.sources.landing import base_name


def resolve_run_timestamp(run_timestamp: Column | None) -> Column:
    """Return ``run_timestamp`` if provided, for example by a backfill, or else the current time.

    The default is a literal, so all batches and stages that receive it share the same timestamp.
    """
    return F.lit(datetime.now(UTC)) if run_timestamp is None else run_timestamp


def parse_raw_documents(
    files: DataFrame,
    run_timestamp: Column | None = None,
    schema: StructType | None = None,
) -> DataFrame:
    """Parse each file, or each line with a ``line_number``, using the document schema. Never fails on bad content.

    ``rescued_data`` is null if and only if the file conforms to the schema. Otherwise it maps each mismatched
    path to its value, and ``rescued_text`` retains the full content for later reprocessing.
    """
    document, mismatches = parse_document("content", schema or build_document_schema())
    parsed = files.select(
        "file_path",
        (
            "line_number"
            if "line_number" in files.columns
            else F.lit(None).cast("bigint").alias("line_number")
        ),
        "modified_at",
        "content",
        document.alias("document"),
        mismatches.alias("misfits"),
        resolve_run_timestamp(run_timestamp).alias("load_date_time"),
    )
    return parsed.select(
        "file_path",
        "line_number",
        base_name(F.col("file_path")).alias("source_file_name"),
        "document.api",
        F.col("document.limit").alias("page_limit"),
        F.col("document.offset").alias("page_offset"),
        "document.races",
        "document.season",
        "document.total",
        "document.url",
        rescued_data("misfits").alias("rescued_data"),
        F.size("misfits").cast("bigint").alias("rescued_count"),
        F.when(F.size("misfits") > 0, F.col("content")).alias("rescued_text"),
        F.col("modified_at").alias("source_file_load_date"),
        "load_date_time",
    )


def get_quarantined_documents(
    raw_df: DataFrame, run_timestamp: Column | None = None
) -> DataFrame:
    """Return the full documents that have rescued data, with ``load_date_time`` set to the quarantine time."""
    return raw_df.filter("rescued_data IS NOT NULL").withColumn(
        "load_date_time", resolve_run_timestamp(run_timestamp)
    )


def get_valid_documents(raw_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the documents without rescued data, with ``extra_columns`` followed by the typed race header.

    An unparseable date or round becomes null and does not invalidate the document.
    """
    return raw_df.filter("rescued_data IS NULL").select(
        *extra_columns,
        F.col("url").alias("api_url"),
        F.col("season").alias("season_year"),
        text_to_int(F.col("races.round")).alias("race_round"),
        text_to_date(F.col("races.date")).alias("race_date"),
        F.col("races.time").alias("race_time"),
        F.col("races.raceId").alias("race_id"),
        F.col("races.raceName").alias("race_name"),
        F.col("races.circuit").alias("circuit_nested"),
        F.col("races.results").alias("results_nested"),
        "source_file_name",
        "source_file_load_date",
        "load_date_time",
    )
