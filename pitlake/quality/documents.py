"""Data quality checks on raw documents that passed schema validation."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitlake.functions.addresses import race_url
from pitlake.functions.conversions import text_to_date, text_to_int
from pitlake.operators.running import ordered_groups, previous_value


def _try_cast_int(number: Column) -> Column:
    return number.try_cast("int")


# Maps each field that is cast during flattening to (SQL expression for its values in a document, cast function).
_CONVERTED_FIELDS: dict[str, tuple[str, Callable[[Column], Column]]] = {
    "season": ("array(season)", _try_cast_int),
    "round": ("array(races.round)", text_to_int),
    "date": ("array(races.date)", text_to_date),
    "corners": ("slice(races.circuit.corners, 1, 1)", _try_cast_int),
    "firstParticipationYear": (
        "slice(races.circuit.firstParticipationYear, 1, 1)",
        _try_cast_int,
    ),
    "fastestLapYear": ("slice(races.circuit.fastestLapYear, 1, 1)", _try_cast_int),
    "birthday": ("races.results.driver.birthday", text_to_date),
    "number": ("races.results.driver.number", _try_cast_int),
    "firstAppareance": ("races.results.team.firstAppareance", _try_cast_int),
    "constructorsChampionships": (
        "races.results.team.constructorsChampionships",
        _try_cast_int,
    ),
    "driversChampionships": ("races.results.team.driversChampionships", _try_cast_int),
}


def count_cast_losses(raw_df: DataFrame) -> DataFrame:
    """Count, per field, the values that match the schema but are silently cast to null in the flattened tables.

    Runs as a single scan with a global aggregation: no source arrays are exploded and only the totals are shuffled.
    """
    value_cols = {}
    failed_cast_cols = {}
    agg_exprs = []
    for name, (source_expr, cast_fn) in _CONVERTED_FIELDS.items():
        value_cols[f"values_{name}"] = F.expr(f"array_compact({source_expr})")
        failed_cast_cols[f"lost_{name}"] = _get_failed_casts(f"values_{name}", cast_fn)
        agg_exprs.append(f"""struct('{name}' AS field_name,
                       coalesce(sum(array_size(values_{name})), 0) AS present_values,
                       coalesce(sum(array_size(lost_{name})), 0) AS lost_values,
                       count_if(array_size(lost_{name}) > 0) AS documents_affected,
                       min(array_min(lost_{name})) AS least_lost_value)""")
    documents_df = (
        raw_df.filter("rescued_data IS NULL")
        .withColumns(value_cols)
        .withColumns(failed_cast_cols)
    )
    return documents_df.selectExpr(f"array({', '.join(agg_exprs)}) AS fields").select(
        F.inline("fields")
    )


def find_missing_rounds(raw_df: DataFrame) -> DataFrame:
    """Return the ranges of rounds with no valid document, per series and season, up to the last loaded round.

    Gaps are detected by comparing consecutive loaded rounds, so an outlier round number adds only one row.
    """
    loaded_rounds_df = (
        raw_df.filter("rescued_data IS NULL AND api IS NOT NULL AND season IS NOT NULL")
        .select("api", "season", text_to_int(F.col("races.round")).alias("race_round"))
        .filter("race_round >= 1")
        .distinct()
    )
    with_previous_df = ordered_groups(
        loaded_rounds_df, ["api", "season"], ["race_round"]
    ).scan(round_before=previous_value(F.col("race_round")))
    gaps_df = with_previous_df.selectExpr(
        "api",
        "season",
        "coalesce(round_before, 0) + 1 AS first_round",
        "race_round - 1 AS last_round",
    )
    return gaps_df.filter("first_round <= last_round").select(
        "*",
        F.expr("last_round - first_round + 1 AS missing_rounds"),
        race_url(F.col("api"), F.col("season"), F.col("first_round")).alias(
            "first_url"
        ),
    )


def find_count_mismatches(raw_df: DataFrame) -> DataFrame:
    """Return valid documents whose result count differs from their ``total`` field.

    The API is paginated and only the first page is fetched, so a race with many entries can be silently
    truncated. ``finding`` is ``page_cut`` for a full page with results remaining, otherwise ``fewer`` or ``more``.
    """
    documents_df = raw_df.filter("rescued_data IS NULL").selectExpr(
        "source_file_name",
        "load_date_time",
        "url",
        "races.raceId AS race_id",
        "page_limit",
        "total AS stated_total",
        "zeroifnull(array_size(races.results.points)) AS result_count",
    )
    finding_expr = """CASE WHEN result_count > stated_total THEN 'more'
                      WHEN result_count = page_limit THEN 'page_cut' ELSE 'fewer' END AS finding"""
    return documents_df.filter("result_count != stated_total").selectExpr(
        "*", finding_expr
    )


def _get_failed_casts(array_col: str, cast_fn: Callable[[Column], Column]) -> Column:
    return F.filter(array_col, lambda value: cast_fn(value).isNull()).cast(
        "array<string>"
    )
