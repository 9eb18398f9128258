"""The race document schema and the raw zone table definitions."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from pitlake.sources.tables import TableSpec


def build_document_schema(fractional_points: bool = False) -> StructType:
    """Return the race document schema, with ``points`` widened to double if ``fractional_points`` is set."""
    string_type, long_type = StringType(), LongType()
    # Field names match the results API exactly, including the misspelled "firstAppareance".
    return _struct_type(
        api=string_type,
        limit=long_type,
        offset=long_type,
        races=_struct_type(
            circuit=_struct_array_type(
                circuitId=string_type,
                circuitLength=string_type,
                circuitName=string_type,
                city=string_type,
                corners=long_type,
                country=string_type,
                fastestLapDriverId=string_type,
                fastestLapTeamId=string_type,
                fastestLapYear=long_type,
                firstParticipationYear=long_type,
                lapRecord=string_type,
                url=string_type,
            ),
            date=string_type,
            raceId=string_type,
            raceName=string_type,
            results=_struct_array_type(
                driver=_struct_type(
                    birthday=string_type,
                    driverId=string_type,
                    name=string_type,
                    nationality=string_type,
                    number=long_type,
                    shortName=string_type,
                    surname=string_type,
                    url=string_type,
                ),
                fastLap=string_type,
                grid=string_type,
                points=DoubleType() if fractional_points else long_type,
                position=string_type,
                retired=string_type,
                team=_struct_type(
                    constructorsChampionships=long_type,
                    driversChampionships=long_type,
                    firstAppareance=long_type,
                    nationality=string_type,
                    teamId=string_type,
                    teamName=string_type,
                    url=string_type,
                ),
                time=string_type,
            ),
            round=string_type,
            time=string_type,
            url=string_type,
        ),
        season=long_type,
        total=long_type,
        url=string_type,
    )


def _struct_type(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def _struct_array_type(**fields: DataType) -> ArrayType:
    return ArrayType(_struct_type(**fields))


def _build_valid_columns_ddl(schema: StructType) -> str:
    races_type = schema["races"].dataType
    return f"""api_url string, season_year bigint, race_round int, race_date date, race_time string,
        race_id string, race_name string,
        circuit_nested {races_type["circuit"].dataType.simpleString()},
        results_nested {races_type["results"].dataType.simpleString()},
        source_file_name string, source_file_load_date timestamp, load_date_time timestamp"""


RAW_RACE = TableSpec(
    "raw_race",
    "Every landed document, typed, with its lineage and whatever did not fit the schema",
    f"""file_path string, line_number bigint, source_file_name string,
        api string, page_limit bigint, page_offset bigint,
        races {build_document_schema()["races"].dataType.simpleString()}, season bigint, total bigint, url string,
        rescued_data string, rescued_count bigint, rescued_text string,
        source_file_load_date timestamp, load_date_time timestamp""",
)
QUARANTINE = TableSpec(
    "race_raw_quarantined",
    "Whole documents that do not fit the schema, with their text",
    RAW_RACE.columns,
)
VALID = TableSpec(
    "race_results_valid",
    "Documents that fit the schema, with a typed race header",
    _build_valid_columns_ddl(build_document_schema()),
)
RECOVERED = TableSpec(
    "race_results_recovered",
    "Quarantined documents that were accepted under a widened schema",
    f"file_path string, line_number bigint, {_build_valid_columns_ddl(build_document_schema(fractional_points=True))}",
)
RESULT_FEED = TableSpec(
    "race_results_unnested",
    "Change feed of results: one row per car and document",
    """season_year int, race_id string, driver_id string, team_id string, circuit_id string,
       race_name string, race_round int, race_date date, race_time string,
       driver_race_grid_position string, driver_race_final_position string, driver_race_points float,
       driver_race_fast_lap string, driver_race_gap_with_win_time string,
       source_file_load_date timestamp, load_date_time timestamp""",
)
DRIVER_FEED = TableSpec(
    "race_drivers",
    "Change feed of drivers: their attributes as of each race",
    """driver_id string, name string, surname string, shortname string, nationality string,
       birthday date, number int, race_date date, load_date_time timestamp""",
)
TEAM_FEED = TableSpec(
    "race_teams",
    "Change feed of teams: their distinct attributes as of each race date",
    """team_id string, name string, nationality string, first_appearance int,
       constructors_championships int, drivers_championships int, race_date date, load_date_time timestamp""",
)
CIRCUIT_FEED = TableSpec(
    "race_circuits",
    "Change feed of circuits: their attributes as of each race",
    """circuit_id string, name string, city string, country string, length string, corners int,
       first_participation_year int, lap_record string, fastest_lap_driver_id string,
       fastest_lap_team_id string, fastest_lap_year int, race_date date, load_date_time timestamp""",
)
