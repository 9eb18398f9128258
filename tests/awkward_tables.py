"""Generators for small exported tables in which nearly every row is an edge case. All data is synthetic.

Values are sampled from short lists to produce many combinations of nulls, ties, duplicates and near-identical IDs.
"""

import json
import random
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

UTC_TIMESTAMP_TYPE = pa.timestamp("us", tz="UTC")
INT32_OVERFLOW = 2**31

# Load times straddle a UTC year boundary, so some fall in a different year in Auckland.
LOAD_TIMES = [
    datetime(2021, 6, 1, tzinfo=UTC),
    datetime(2022, 12, 31, 23, 59, 59, 999_999, tzinfo=UTC),
    datetime(2023, 12, 31, 18, tzinfo=UTC),
    datetime(2024, 1, 1, tzinfo=UTC),
    datetime(2025, 4, 5, 14, 30, tzinfo=UTC),
]
FILE_TIMES = [
    datetime(2001, 1, 1, tzinfo=UTC),
    *[datetime(2025, 4, day, 23, tzinfo=UTC) for day in (1, 5, 6)],
]
DATES = [
    None,
    date(2019, 12, 31),
    *[date(year, month, 1) for year in (2022, 2023, 2024) for month in (1, 5, 9)],
]
RACE_IDS = [None, "", *[f"r{number}" for number in range(40)], "R1", "r1 "]
DRIVER_IDS = [
    None,
    "",
    "ann",
    "Ann",
    " ann",
    "bo",
    "cy",
    "dé",
    "\U0001f3ce",
    "\uff5e",
    *[f"d{n}" for n in range(14)],
]
TEAM_IDS = [
    None,
    "",
    "red",
    "red",
    "red",
    "Red",
    "red ",
    "blue",
    *[f"t{number}" for number in range(8)],
]
CIRCUIT_IDS = [None, "c1", "c1", "C1", "c2", "c3", "c4", "c5"]
NAMES = [None, "", " ", "Éva", " éVA ", "Eva", "Eva"]
POSITIONS = [
    None,
    "",
    "1",
    "1",
    "01",
    " 2",
    "2\t",
    "3",
    "+3",
    "3=",
    "3.0",
    "4",
    "10",
    "0",
    "-1",
    "NC",
    "\u0663",
    "9" * 11,
]
LAP_TIMES = [
    None,
    "",
    "1:25.366",
    "1:25:366",
    "1:24.001",
    "01:99.000",
    "0:00.000",
    "1:25.366\n",
    "100:00.000",
    "1:2.3",
]
GAPS = [
    None,
    "1:07:23.177",
    "58:02.410",
    "9.000",
    "+4.920",
    "+1:2.123",
    "+1 lap",
    "+12 laps",
    "+1234 laps",
    " +4.920",
]
DATE_STRINGS = [
    *[
        None,
        "",
        "TBC",
        "2024",
        "2024-3",
        "2024-03-02",
        "2024-03-02",
        " 2024-3-9 ",
        "2023-11-05T14:00:00Z",
    ],
    *[
        "2023-11-05 noon",
        "2024-02-30",
        "07/04/2024",
        "12024-01-01",
        "+2024-01-01",
        "2024-03T10",
        "2024-03-02x",
    ],
]
ROUND_STRINGS = [
    None,
    "",
    "1",
    "2",
    "05",
    " 7",
    "+9",
    "R5",
    "0",
    "-3",
    "2147483647",
    "2147483648",
]
SMALL_INTS = [None, 0, 1, 2]
BIGINT_VALUES = [None, 0, 7, 7, INT32_OVERFLOW, -INT32_OVERFLOW - 1]

# Replacements applied to a document's JSON text. Some violate the schema; others look invalid but still conform.
JSON_MUTATIONS = [
    ('"season"', '"Season"'),
    ('"api"', '"a.b\\"[0]\\\\": null, "": [1], "api"'),
    ('"total": 2', '"total": 2, "total": 2'),
    ('"total": 2', '"total": "2"'),
    ('"total": 2', '"total": 2.0'),
    ('"total": 2', '"total": 2e0'),
    ('"total": 2', '"total": true'),
    ('"total": 2', '"total": NaN'),
    ('"total": 2', '"total": [2,]'),
    ('"total": 2', '"total": 9223372036854775807'),
    ('"total": 2', '"total": 9223372036854775808'),
    ('"total": 2', '"\\u0074otal": 2'),
    ('"points": 25', '"points": 12.5'),
    ('"points": 25', '"points": 0.1'),
    ('"points": 25', '"points": 12.5, "Points": 1'),
    ('"position": "1"', '"position": 1'),
    ('"retired": null', '"retired": {"lap": [1, {"any key": 2.5}]}'),
    ('"results": [', '"results": [7, [], "x", '),
    ('"driver": {', '"driver": {"licence": {"class": "B"}, '),
]
# Deliberately malformed or unusual document contents.
EDGE_CASE_CONTENTS = [
    "",
    " ",
    "{}",
    "null",
    "[]",
    "7",
    "{} {}",
    "{}]",
    "{'api': 'x'}",
    '{"api": "x"',
    "<html>502</html>",
]
FOLDERS = [
    "",
    "",
    "a/",
    "a/b c/",
    "100%/",
    "k=v/",
    "x+é/",
    "[*]{?}#/",
    "_hidden/",
    "_k=v/",
    "a/.git/",
    "d.json/",
]
FILE_NAMES = ["f{}.json"] * 8 + [
    "f {}%20.json",
    "f10:{}.json",
    "_f{}.json",
    ".f{}.json",
    "f{}.JSON",
    "f{}.json.tmp",
]

FEED_COLUMN_SPECS = {
    "result_feed": {
        "season_year": (pa.int32(), [None, 2022, 2023, 2023]),
        "race_id": (pa.string(), RACE_IDS + ["r1"] * 15),
        "driver_id": (pa.string(), DRIVER_IDS + ["ann"] * 8 + ["unknown"]),
        "team_id": (pa.string(), [*TEAM_IDS, "unknown"]),
        "circuit_id": (pa.string(), [*CIRCUIT_IDS, "unknown"]),
        "race_name": (pa.string(), [None, "Trophy", "x" * 3000]),
        "race_round": (pa.int32(), SMALL_INTS),
        "race_date": (pa.date32(), DATES),
        "race_time": (pa.string(), [None]),
        "driver_race_grid_position": (pa.string(), [*POSITIONS, "2147483647"]),
        "driver_race_final_position": (pa.string(), [*POSITIONS, "-2147483648"]),
        "driver_race_points": (pa.float32(), [None, 0.0, 0.0, 0.5, 18.0, 25.0, -1.0]),
        "driver_race_fast_lap": (pa.string(), LAP_TIMES),
        "driver_race_gap_with_win_time": (pa.string(), GAPS),
        "source_file_load_date": (UTC_TIMESTAMP_TYPE, FILE_TIMES[:2]),
        "load_date_time": (UTC_TIMESTAMP_TYPE, LOAD_TIMES),
    },
    "driver_feed": {
        "driver_id": (
            pa.string(),
            DRIVER_IDS + [f"extra{number}" for number in range(60)],
        ),
        "name": (pa.string(), NAMES),
        "surname": (pa.string(), [None, "Ito", "Ito", "ITO "]),
        "shortname": (pa.string(), ["ITO"]),
        "nationality": (pa.string(), [None]),
        "birthday": (
            pa.date32(),
            [None, date(1990, 1, 1), date(1990, 1, 1), date(1500, 1, 1)],
        ),
        "number": (pa.int32(), [None, 7, 7, 7]),
        "race_date": (pa.date32(), DATES),
        "load_date_time": (UTC_TIMESTAMP_TYPE, LOAD_TIMES),
    },
    "team_feed": {
        "team_id": (pa.string(), TEAM_IDS + [f"extra{number}" for number in range(30)]),
        "name": (pa.string(), [None, "Red", "Red", "Red", "red"]),
        "nationality": (pa.string(), [None]),
        "first_appearance": (pa.int32(), [None]),
        "constructors_championships": (pa.int32(), [None, 1, 1, 1]),
        "drivers_championships": (pa.int32(), [None, None, 2]),
        "race_date": (pa.date32(), DATES),
        "load_date_time": (UTC_TIMESTAMP_TYPE, LOAD_TIMES),
    },
    "circuit_feed": {
        "circuit_id": (
            pa.string(),
            CIRCUIT_IDS + [f"extra{number}" for number in range(60)],
        ),
        "name": (pa.string(), NAMES),
        "city": (pa.string(), [None, "Port"]),
        "country": (pa.string(), [None, "Eskavia"]),
        "length": (
            pa.string(),
            [None, "4.620 km", "2835m", "12.000 km", "900m", "4.62 km"],
        ),
        "corners": (pa.int32(), [None, 9, 12, 14, 20]),
        "first_participation_year": (pa.int32(), SMALL_INTS),
        "lap_record": (pa.string(), LAP_TIMES),
        "fastest_lap_driver_id": (pa.string(), DRIVER_IDS),
        "fastest_lap_team_id": (pa.string(), TEAM_IDS),
        "fastest_lap_year": (pa.int32(), SMALL_INTS),
        "race_date": (pa.date32(), DATES),
        "load_date_time": (UTC_TIMESTAMP_TYPE, LOAD_TIMES),
    },
    "events": {
        "event_id": (pa.int64(), [1, 2, 3]),
        "ts": (
            pa.timestamp("us"),
            [None, *[datetime(2024, 9, 29, 2, minute) for minute in range(40)]],
        ),
        "user_id": (pa.int64(), [None, 1, 1, 1, 1, 2, 3, 4, 5]),
        "event_type": (pa.string(), [None, None, "view", "view", "view", "View"]),
        "value": (pa.float64(), [None, float("nan"), float("inf"), 1.5]),
        "props": (pa.string(), [None, "{}"]),
    },
}


def write_edge_case_tables(folder: Path, seed: int = 1) -> str:
    for name, table in _tables(random.Random(seed)).items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def write_empty_tables(folder: Path) -> str:
    for name, table in _tables(random.Random(0)).items():
        pq.write_table(table.slice(0, 0), folder / f"{name}.parquet")
    return str(folder)


def _tables(rng: random.Random) -> dict[str, pa.Table]:
    tables = {
        name: _generate_feed(rng, column_specs)
        for name, column_specs in FEED_COLUMN_SPECS.items()
    }
    tables["race_documents"] = _with_duplicates(
        pa.Table.from_pylist([_generate_raw_row(rng) for _ in range(120)])
    )
    tables["landed_files"] = pa.Table.from_pylist(
        [_generate_landed_file(rng, index) for index in range(260)]
    )
    tables["fetch_requests"] = pa.Table.from_pylist(
        [_generate_request(rng, index) for index in range(150)]
    )
    urls = [
        f"https://{host}.example/{year}/{n}/race"
        for host in "ab"
        for year in (2023, 2024)
        for n in range(1, 15)
    ]
    responses = {
        "url": urls,
        "http_status": pa.array([rng.choice([200, 404]) for _ in urls], pa.int32()),
    }
    tables["api_responses"] = pa.table(
        {**responses, "body": [None] + [_text(rng) for _ in urls[1:]]}
    )
    tables["history_files"] = pa.Table.from_pylist(
        [_generate_history_file(rng, index) for index in range(40)]
    )
    return tables


def _generate_history_file(rng: random.Random, file_index: int) -> dict:
    lines = [
        _text(rng).replace("\n", rng.choice([" "] * 9 + ["\r"]))
        for _ in range(rng.randrange(6))
    ]
    content = rng.choice(["", "\ufeff"]) + "".join(
        line + rng.choice(["\n", "\r\n", "\n\t\n", ""]) for line in lines
    )
    return _generate_landed_file(rng, file_index) | {"content": content}


def _generate_feed(rng: random.Random, column_specs: dict) -> pa.Table:
    arrays = {
        name: pa.array(rng.choices(values, k=700), data_type)
        for name, (data_type, values) in column_specs.items()
    }
    return _with_duplicates(pa.table(arrays))


def _with_duplicates(table: pa.Table) -> pa.Table:
    return pa.concat_tables([table, table.slice(0, table.num_rows // 10)])


def _generate_document(rng: random.Random) -> dict:
    choice = rng.choice

    def maybe_null(value: object) -> object:
        return None if rng.random() < 0.1 else value

    def generate_circuit() -> dict:
        string_keys = (
            "circuitLength",
            "circuitName",
            "city",
            "country",
            "fastestLapDriverId",
            "fastestLapTeamId",
            "url",
        )
        numeric_keys = ("corners", "fastestLapYear", "firstParticipationYear")
        base_fields = {"circuitId": choice(CIRCUIT_IDS), "lapRecord": choice(LAP_TIMES)}
        return (
            base_fields
            | {key: choice(NAMES) for key in string_keys}
            | {key: choice(BIGINT_VALUES) for key in numeric_keys}
        )

    def generate_result() -> dict:
        driver = {
            "driverId": choice(DRIVER_IDS[:8]),
            "birthday": choice(DATE_STRINGS),
            "number": choice(BIGINT_VALUES),
        }
        driver |= {
            key: choice(NAMES)
            for key in ("name", "surname", "shortName", "nationality", "url")
        }
        team = {
            "teamId": choice(TEAM_IDS[:8]),
            "teamName": choice(["Red", None]),
            "nationality": "X",
            "url": choice(NAMES),
        }
        team |= {
            "firstAppareance": choice(BIGINT_VALUES),
            "constructorsChampionships": 1,
            "driversChampionships": 2,
        }
        return {
            "driver": maybe_null(driver),
            "team": maybe_null(team),
            "position": choice(POSITIONS[:8]),
            "grid": choice(POSITIONS),
            "points": choice([None, 0, 25, 25]),
            "fastLap": choice(LAP_TIMES),
            "time": choice(GAPS),
            "retired": choice(
                [
                    None,
                    None,
                    "",
                    "  ",
                    "Engine",
                    " ENGINE ",
                    "\tengine",
                    "Öl\nleak " * 300,
                ]
            ),
        }

    race = {
        "raceId": choice(RACE_IDS[:12] + ["r1"] * 6),
        "raceName": choice(
            [None, 'a "quoted": name\\', "two\nlines \u2028 \U0001f3c1"]
        ),
        "date": choice(DATE_STRINGS),
        "round": choice(ROUND_STRINGS),
        "time": choice([None, "14:00"]),
        "url": choice([None, "u"]),
        "circuit": maybe_null(
            [maybe_null(generate_circuit()) for _ in range(choice([0, 1, 1, 2]))]
        ),
        "results": maybe_null(
            [maybe_null(generate_result()) for _ in range(rng.randrange(7))]
        ),
    }
    return {
        "api": choice([None, "https://a.example", "https://a.example/"]),
        "url": choice(
            [
                None,
                "u",
                *(f"https://a.example/2024/{number}/race" for number in range(6)),
            ]
        ),
        "limit": 30,
        "offset": 0,
        "season": choice([None, 2023, 2024, 2024, INT32_OVERFLOW]),
        "total": 2,
        "races": maybe_null(race),
    }


def _generate_raw_row(rng: random.Random) -> dict:
    document = _generate_document(rng)
    return {
        "source_file_name": f"f{rng.randrange(60)}.json",
        "page_limit": document.pop("limit"),
        "page_offset": document.pop("offset"),
        **document,
        "rescued_data": rng.choice([None] * 8 + ["", '{"$.weather":"dry"}']),
        "source_file_load_date": rng.choice(FILE_TIMES),
        "load_date_time": rng.choice(LOAD_TIMES[-2:]),
    }


def _text(rng: random.Random) -> str:
    if rng.random() < 0.15:
        return rng.choice(EDGE_CASE_CONTENTS)
    text = json.dumps(
        _generate_document(rng),
        indent=rng.choice([None, 2]),
        ensure_ascii=rng.random() < 0.5,
    )
    for old, new in rng.sample(JSON_MUTATIONS, rng.choice([0, 0, 1, 2])):
        text = text.replace(old, new)
    return text


def _generate_landed_file(rng: random.Random, file_index: int) -> dict:
    return {
        "file_path": rng.choice(FOLDERS) + rng.choice(FILE_NAMES).format(file_index),
        "modified_at": rng.choice(FILE_TIMES),
        "run_time": rng.choice(LOAD_TIMES[-3:]),
        # Draw the seed from a small range so that some files have duplicate content.
        "content": _text(random.Random(rng.randrange(200))),
    }


def _generate_request(rng: random.Random, request_id: int) -> dict:
    return {
        "request_id": request_id,
        "base_url": rng.choice(
            ["https://a.example", "https://a.example/", "https://b.example"]
        ),
        "season_year": rng.choice([None, "2023", "2024", "last", ""]),
        "season_round": rng.choice([None, "01", *map(str, range(1, 15))]),
        "file_prefix": rng.choice(
            [None, "a", "a", "b c%", "", "_hidden", "a/b", "c:d", "x" * 300]
        ),
        "requested_at": rng.choice(FILE_TIMES),
    }
