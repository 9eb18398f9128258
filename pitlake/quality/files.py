"""Data quality checks on landed files, given as rows of ``file_path``, ``modified_at`` and ``content``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitlake.functions.json_fit import parse_conforming_document, find_schema_mismatches
from pitlake.operators.running import ordered_groups, previous_value
from pitlake.plans.schemas import build_document_schema
from pitlake.scratch import materialize

_CLASSIFICATION_SCHEMA = """races struct<raceId string,
    results array<struct<driver struct<driverId string>, position string, points bigint>>>"""


def extract_rescued_values(files_df: DataFrame) -> DataFrame:
    """Return one row per schema mismatch in each file, with the offending value."""
    mismatches = F.inline(find_schema_mismatches("content", build_document_schema()))
    return files_df.select("file_path", mismatches).drop("path_pattern")


def summarize_schema_drift(files_df: DataFrame) -> DataFrame:
    """Summarize the schema mismatches that quarantine files, with their frequency and first and last occurrence.

    ``sole_cause_files`` counts files with no other kind of mismatch, which a single fix would release from quarantine.
    """
    mismatches = F.transform(
        find_schema_mismatches("content", build_document_schema()),
        lambda mismatch: F.struct(
            mismatch.path_pattern.alias("path_pattern"), mismatch.reason.alias("reason")
        ),
    )
    # Keep files without mismatches so that a single parsing pass also yields the total file count.
    parsed_df = materialize(
        files_df.select("file_path", "modified_at", mismatches.alias("faults"))
    )
    per_file_df = (
        parsed_df.selectExpr(
            "*", "array_min(faults) = array_max(faults) AS is_sole_cause"
        )
        .select("file_path", "modified_at", "is_sole_cause", F.inline("faults"))
        .groupBy("path_pattern", "reason", "file_path", "modified_at", "is_sole_cause")
        .count()
    )
    report_df = per_file_df.groupBy("path_pattern", "reason").agg(
        F.sum("count").alias("occurrences"),
        F.count("*").alias("file_count"),
        F.count_if("is_sole_cause").alias("sole_cause_files"),
        F.min("modified_at").alias("first_seen"),
        F.max("modified_at").alias("last_seen"),
    )
    return report_df.withColumn(
        "file_share", F.try_divide("file_count", F.lit(parsed_df.count()))
    )


def compare_redeliveries(files_df: DataFrame) -> DataFrame:
    """Compare each schema-conforming file with the previous file for the same race.

    Only a content hash and the race classification are shuffled. Each result is serialized to a string
    so that Spark's array set operations use hashing instead of pairwise comparison.
    """
    document = parse_conforming_document(
        "content", build_document_schema(), StructType.fromDDL(_CLASSIFICATION_SCHEMA)
    )
    parsed_df = files_df.withColumn("document", document).selectExpr(
        "file_path", "modified_at", "sha2(content, 256) AS digest", "document.races.*"
    )
    deliveries_df = parsed_df.filter("raceId IS NOT NULL").selectExpr(
        "file_path",
        "modified_at",
        "raceId AS race_id",
        "digest",
        "array_distinct(array_compact(coalesce(results.driver.driverId, array()))) AS drivers",
        """coalesce(transform(filter(results, car -> car.driver.driverId IS NOT NULL), car -> to_json(car)),
                    array()) AS entries""",
    )
    with_previous_df = ordered_groups(
        deliveries_df, ["race_id"], ["modified_at", "file_path"]
    ).scan(before=previous_value(F.struct("file_path", "digest", "drivers", "entries")))
    diff_entries_expr = "concat(array_except(entries, before.entries), array_except(before.entries, entries))"
    diff_drivers_expr = f"transform({diff_entries_expr}, entry -> get_json_object(entry, '$.driver.driverId'))"
    return with_previous_df.filter("before IS NOT NULL").selectExpr(
        "file_path",
        "race_id",
        "before.file_path AS previous_file_path",
        "digest = before.digest AS is_identical",
        "bigint(size(array_except(drivers, before.drivers))) AS drivers_added",
        "bigint(size(array_except(before.drivers, drivers))) AS drivers_removed",
        f"""bigint(size(array_intersect(array_intersect(drivers, before.drivers), {diff_drivers_expr})))
            AS drivers_changed""",
    )
