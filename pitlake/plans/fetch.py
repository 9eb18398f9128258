"""Stage one: fetch the requested races and write each API response to the landing zone as a JSON file."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitlake.functions.addresses import race_file_name, race_url, storable_file_name
from pitlake.functions.json_fit import is_valid_json, extract_json_text
from pitlake.locations import Location
from pitlake.operators.joins import lookup
from pitlake.operators.top import get_first_per_group
from pitlake.scratch import materialize
from pitlake.sources.landing import land_files, read_files
from pitlake.sources.service import Service
from pitlake.sources.tables import TableSpec
from pitlake.sources.zones import Zone

REQUEST_COLUMNS = """request_id bigint, base_url string, season_year string, season_round string,
    file_prefix string, requested_at timestamp"""

# Defaults for omitted job parameters.
DEFAULT_SEASON = "2024"
DEFAULT_ROUND = "1"
DEFAULT_FILE_PREFIX = "race_results_export"
DEFAULT_SUBFOLDER = "race_results_dumps"

LANDED_RESPONSES = TableSpec(
    "landed_answers",
    "Every new or changed answer of each address, with its SHA-256 digest and its file",
    "url string, revision int, digest string, stored_path string, requested_at timestamp",
)


def fetch_and_land(
    requests_df: DataFrame,
    service: Service,
    landing_root: str | Location,
    subfolder: str = DEFAULT_SUBFOLDER,
) -> DataFrame:
    """Call ``service`` once per URL, land the JSON responses by file name and return one status row per request.

    ``outcome`` is ``no_answer``, ``not_json``, ``landed``, or ``overwritten`` when a later request has
    the same file name. JSON error bodies are also landed, so they show up in the quarantine. Each file's
    modification time is set to its request time, ``stored_path`` is its name within the subfolder, and
    ``race_id`` is read back from the written file.

    Ingestion reads each path only once, so use ``fetch_and_land_changes`` for races that may have been corrected.
    """
    root = Location(requests_df.sparkSession, landing_root)
    planned_df = _plan_requests(requests_df)
    responses_df = _fetch_responses(service, planned_df)
    fetched_df = lookup(planned_df, responses_df.drop("body"), ["url"], "left")
    to_land_df = get_first_per_group(
        fetched_df.filter("is_json"), ["file_name"], _latest_request_order()
    )
    to_land_df = to_land_df.withColumn(
        "stored_path", storable_file_name(F.col("file_name"))
    )
    _land_responses(responses_df, to_land_df, root, subfolder)

    written_df = read_files(
        to_land_df.selectExpr("request_id", "stored_path AS file_path"),
        root / subfolder,
    )
    race_id = extract_json_text("content", "races", "raceId")
    landed_df = written_df.select(
        "request_id", F.col("file_path").alias("stored_path"), race_id.alias("race_id")
    )
    outcome = _build_outcome_expr("IF(stored_path IS NULL, 'overwritten', 'landed')")
    return fetched_df.join(landed_df, "request_id", "left").selectExpr(
        "request_id",
        "url",
        "http_status",
        "file_name",
        outcome,
        "race_id",
        "stored_path",
        "error",
    )


def fetch_and_land_changes(
    requests_df: DataFrame,
    service: Service,
    landing_root: str | Location,
    raw_zone: Zone,
    subfolder: str = DEFAULT_SUBFOLDER,
) -> DataFrame:
    """Call ``service`` once per URL and land only the JSON responses that are new or changed for that URL.

    ``outcome`` is ``no_answer``, ``not_json``, ``new``, ``changed`` or ``unchanged``. Each ``revision`` of a
    URL gets its own ``stored_path``, so ingestion picks it up and earlier revisions are retained. The path is
    derived from the URL and the response, so retrying an interrupted fetch is idempotent.
    """
    planned_df = _plan_requests(requests_df)
    log_table = raw_zone.table(LANDED_RESPONSES)
    responses_df = _fetch_responses(service, planned_df)
    previous = F.max(F.struct("revision", "digest", "stored_path")).alias("previous")
    digests_df = responses_df.filter("is_json").select(
        "url",
        F.sha2("body", 256).alias("digest"),
        extract_json_text("body", "races", "raceId").alias("race_id"),
    )
    is_unchanged = F.col("digest") == F.col("previous.digest")
    revision = F.zeroifnull("previous.revision") + F.when(is_unchanged, 0).otherwise(1)
    name = storable_file_name(
        F.concat_ws(
            "_", F.sha2(F.concat("url", "digest"), 256).substr(1, 32), "file_name"
        )
    )
    path = F.when(is_unchanged, F.col("previous.stored_path")).otherwise(
        F.format_string("revision_%d/%s", revision, name)
    )
    change_type = (
        F.when(is_unchanged, "unchanged")
        .when(revision == 1, "new")
        .otherwise("changed")
    )
    classified_df = materialize(
        digests_df.join(
            get_first_per_group(planned_df, ["url"], _latest_request_order()), "url"
        )
        .join(log_table.read().groupBy("url").agg(previous), "url", "left")
        .withColumns({"revision": revision, "stored_path": path, "change": change_type})
        .select(*LANDED_RESPONSES.schema.names, "race_id", "change")
    )
    to_land_df = classified_df.filter("change != 'unchanged'").drop("race_id", "change")
    if not to_land_df.isEmpty():
        _land_responses(
            responses_df,
            to_land_df,
            Location(requests_df.sparkSession, landing_root),
            subfolder,
        )
        log_table.append(to_land_df)

    url_status_df = responses_df.drop("body").join(
        classified_df.drop("requested_at"), "url", "left"
    )
    return lookup(planned_df, url_status_df, ["url"], "left").selectExpr(
        "request_id",
        "url",
        "http_status",
        _build_outcome_expr("change"),
        "revision",
        "race_id",
        "stored_path",
        "error",
    )


def _fetch_responses(service: Service, planned_df: DataFrame) -> DataFrame:
    """Fetch each distinct URL and materialize the responses, since recomputing them would call the service again."""
    return materialize(
        service(planned_df.select("url").distinct()).withColumn(
            "is_json", is_valid_json("body")
        )
    )


def _land_responses(
    responses_df: DataFrame, to_land_df: DataFrame, root: Location, subfolder: str
) -> None:
    (root / subfolder).make_folder()
    path = F.concat(F.lit(f"{subfolder.strip('/')}/".lstrip("/")), "stored_path")
    files_df = to_land_df.select(
        "url", path.alias("file_path"), F.col("requested_at").alias("modified_at")
    )
    land_files(
        lookup(responses_df.selectExpr("url", "body AS content"), files_df, ["url"]),
        root,
    )


def _latest_request_order() -> list[Column]:
    return [F.desc("requested_at"), F.desc("request_id")]


def _build_outcome_expr(json_outcome: str) -> str:
    return f"CASE WHEN http_status IS NULL THEN 'no_answer' WHEN is_json THEN {json_outcome} ELSE 'not_json' END AS outcome"


def _plan_requests(requests_df: DataFrame) -> DataFrame:
    season = F.coalesce(F.col("season_year").cast("string"), F.lit(DEFAULT_SEASON))
    race_round = F.coalesce(F.col("season_round").cast("string"), F.lit(DEFAULT_ROUND))
    prefix = F.coalesce("file_prefix", F.lit(DEFAULT_FILE_PREFIX))
    return requests_df.select(
        "request_id",
        "requested_at",
        race_url(F.col("base_url"), season, race_round).alias("url"),
        race_file_name(prefix, season, race_round).alias("file_name"),
    )
