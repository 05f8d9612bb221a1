"""Builders for small test input tables. All data, including the corrupted text, is synthetic."""

import random
from collections.abc import Mapping
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.brute_force import MISSING_TOKENS

_DEFAULT_TRIP = {
    "src_row_id": 0,
    "vendorid": "1",
    "tpep_pickup_datetime": "2024-01-01 08:00:00",
    "tpep_dropoff_datetime": "2024-01-01 08:15:00",
    "passenger_count": "1",
    "trip_distance": "2",
    "ratecodeid": "1",
    "store_and_fwd_flag": "N",
    "pulocationid": 1,
    "dolocationid": 2,
    "payment_type": "1",
    "fare_amount": "10",
    "extra": "0",
    "mta_tax": "0.5",
    "tip_amount": "2",
    "tolls_amount": "0",
    "improvement_surcharge": "0.3",
    "total_amount": "12.8",
    "congestion_surcharge": "0",
    "received_at": datetime(2024, 1, 1, 9),
}
_NEW_LAYOUT_COLUMNS = (
    "pulocationid",
    "dolocationid",
    "congestion_surcharge",
    "received_at",
)
_DEFAULT_DAILY_REPORT = {
    "location": "Aland",
    "date": "2021-01-01",
    "total_cases": "100",
    "new_cases": "10",
    "total_deaths": "2",
    "new_deaths": "1",
    "population": "50000",
}
_DEFAULT_FACTORS = dict.fromkeys(
    (
        "social_support",
        "healthy_life_expectancy",
        "freedom",
        "generosity",
        "corruption",
    ),
    "0.5",
)

# Default row for each table, also used to infer the table's schema.
DEFAULT_ROWS = {
    "taxi_trips": _DEFAULT_TRIP,
    "taxi_trips_geo": {
        name: value
        for name, value in _DEFAULT_TRIP.items()
        if name not in _NEW_LAYOUT_COLUMNS
    }
    | {
        "pickup_longitude": "-73.9",
        "pickup_latitude": "40.7",
        "dropoff_longitude": "-73.8",
        "dropoff_latitude": "40.8",
    },
    "taxi_corrections": {
        "change_id": 0,
        "src_row_id": 1,
        "changed_at": datetime(2024, 2, 1),
        "change_type": "update",
        "fare_amount": "",
        "trip_distance": "",
        "payment_type": "",
        "reason": "",
    },
    "taxi_zones": {
        "location_id": 0,
        "district": "Harbour",
        "zone_name": "Quay",
        "service_zone": "core",
        "center_latitude": 40.7,
        "center_longitude": -73.9,
    },
    "epidemic_daily": {
        "src_row_id": 0,
        "iso_code": "AAA",
        "continent": "North",
        **_DEFAULT_DAILY_REPORT,
        "notes": "",
        "received_at": datetime(2021, 1, 2),
    },
    "epidemic_revisions": {
        "revision_id": 0,
        "revised_at": datetime(2021, 3, 1),
        "change_type": "upsert",
        "iso_code": "AAA",
        **_DEFAULT_DAILY_REPORT,
    },
    "happiness_raw_2019": {
        "src_row_id": 0,
        "country": "Aland",
        "score": "5",
        "gdp_per_capita": "1",
        **_DEFAULT_FACTORS,
    },
    "happiness_raw_2020": {
        "src_row_id": 0,
        "country_name": "Aland",
        "regional_indicator": "North",
        "ladder_score": "5",
        "standard_error": "0.1",
        "logged_gdp_per_capita": "9",
        **_DEFAULT_FACTORS,
    },
    "feed_files": {
        "file_id": 0,
        "feed": "trips",
        "report_year": 2019,
        "url": "none",
        "body": "",
    },
    "fetch_responses": {
        "response_id": 0,
        "file_id": 1,
        "attempt": 1,
        "http_status": 200,
        "wait_seconds": 1.0,
    },
}
_ARROW_TYPES = {
    int: pa.int64(),
    float: pa.float64(),
    str: pa.string(),
    datetime: pa.timestamp("us"),
}
_SHORT_INTEGER_COLUMNS = ("report_year", "attempt", "http_status")

EDGE_CASE_VALUES = (
    *(
        None,
        *MISSING_TOKENS[:4],
        "-1.#IND",
        " ",
        " nan ",
        "abc",
        "1d",
        "0x1p3",
        "Infinity",
        "1e999",
    ),
    *(
        "0",
        "-0",
        "-3",
        "500",
        "100",
        " 7 ",
        "\t2\n",
        ".5",
        "5.",
        "+9.5",
        "1.25e1",
        "01",
        "٣",
        "1e19",
    ),
    *(
        "2024",
        "2024-02-30",
        "0000-01-01",
        "2024-01-01 24:00:00",
        "2024-01-01T08:00:00Z",
    ),
    *('say "hi"', "a,b", "two\nlines", "cr\r\nlf", "back\\", "#1", "修正", "🚕"),
)


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table from overrides of the default row. IDs start at 1 unless overridden."""
    defaults = DEFAULT_ROWS[name]
    types = {
        column: (
            pa.int32()
            if column in _SHORT_INTEGER_COLUMNS
            else _ARROW_TYPES[type(value)]
        )
        for column, value in defaults.items()
    }
    id_column = next(iter(defaults))
    records = [
        {**defaults, id_column: row_id, **row}
        for row_id, row in enumerate(rows, start=1)
    ]
    return pa.Table.from_pylist(records, pa.schema(types))


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Return the result of `make_arrow_table` as a Spark DataFrame."""
    arrow_table = make_arrow_table(name, rows)
    spark_types = {"int32": "int", "int64": "bigint", "timestamp[us]": "timestamp_ntz"}
    schema = ", ".join(
        f"{f.name} {spark_types.get(str(f.type), f.type)}" for f in arrow_table.schema
    )
    return spark.createDataFrame(arrow_table, schema)


def write_tables(folder: Path, tables: Mapping[str, list[dict]]) -> str:
    """Write tables as Parquet files in the layout the jobs expect and return the folder path."""
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(name, rows), folder / f"{name}.parquet", row_group_size=100
        )
    return str(folder)


def trip(pickup: datetime, minutes: float = 15, **cells) -> dict:
    """Build a trip row from a pickup time and duration, received an hour after pickup by default."""
    return {
        "tpep_pickup_datetime": str(pickup),
        "tpep_dropoff_datetime": (pickup + timedelta(minutes=minutes)).isoformat(),
        "received_at": pickup + timedelta(hours=1),
        **cells,
    }


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate all ten tables, shuffled, with edge-case values, sparse IDs, duplicates and hot keys."""
    rng = random.Random(seed)
    countries = [
        f"{a}{b}land" for a in "abcdefghijklmn" for b in ("", "a", "eo", "uri", "ystr")
    ]
    countries += [f"Isle {number * 37}" for number in range(70)]
    countries += [
        "Åland",
        "A\u030aland",
        " aland ",
        "ALAND",
        "New  Aland",
        "new\taland",
        "x" * 300,
    ]
    trips = _add_noise_and_ids(
        rng, "taxi_trips", [_random_trip(rng) for _ in range(700)]
    )
    return {
        "taxi_trips": trips,
        "taxi_trips_geo": _add_noise_and_ids(
            rng, "taxi_trips_geo", [_random_trip(rng) for _ in range(200)]
        ),
        "taxi_corrections": _random_corrections(
            rng, [row["src_row_id"] for row in trips[:40]]
        ),
        "taxi_zones": _random_zones(rng),
        "epidemic_daily": _add_noise_and_ids(
            rng,
            "epidemic_daily",
            [_random_daily_report(rng, countries) for _ in range(900)],
        ),
        "epidemic_revisions": _random_revisions(rng, countries),
        **{
            name: _add_noise_and_ids(
                rng, name, [_random_score(rng, name, countries) for _ in range(220)]
            )
            for name in ("happiness_raw_2019", "happiness_raw_2020")
        },
        "feed_files": _random_files(rng, countries),
        "fetch_responses": _random_responses(rng),
    }


def _corrupt_row(rng: random.Random, name: str, row: dict) -> dict:
    string_columns = [
        column for column, value in DEFAULT_ROWS[name].items() if isinstance(value, str)
    ]
    return row | {
        column: rng.choice(EDGE_CASE_VALUES)
        for column in string_columns
        if rng.random() < 0.06
    }


def _add_noise_and_ids(rng: random.Random, name: str, rows: list[dict]) -> list[dict]:
    """Corrupt some values, duplicate some rows and assign unique IDs spanning the bigint range."""
    rows = [_corrupt_row(rng, name, row) for row in rows]
    rows += rng.sample(rows, 20) + 10 * rows[:1]
    ids = {-(2**63), 2**63 - 1}
    while len(ids) < len(rows):
        ids.add(rng.choice((-1, 1, 1)) * rng.getrandbits(rng.choice((10, 20, 44, 62))))
    return [
        row | {"src_row_id": id}
        for row, id in zip(rows, rng.sample(sorted(ids), len(ids)))
    ]


def _random_trip(rng: random.Random) -> dict:
    # In the test session's time zone, the DST transition skips an hour early on 10 March 2024.
    days = [(3, 9), (3, 10), (3, 10), (3, 31), (4, 1), (5, 30), (6, 1), (6, 4)]
    pickup = datetime(
        2024, *rng.choice(days), rng.choice((1, 2, 23)), rng.randrange(0, 60, 10)
    )
    minutes = rng.choice((-5, 0, 240, 240.001, 900, 0.00005, 10, 10, 20, *range(3, 30)))
    zones = (1, 1, 1, 1, 2, 3, 4, 5, 6, 999, None)
    return trip(
        pickup.replace(year=2061) if rng.random() < 0.01 else pickup,
        minutes,
        received_at=pickup + timedelta(hours=rng.choice((-1, 0, 1, 1, 1, 72, 73, 800))),
        vendorid=rng.choice("12"),
        ratecodeid=rng.choice(("1", "1.0", "1", "2")),
        pulocationid=rng.choice(zones),
        dolocationid=rng.choice(zones),
        payment_type=rng.choice(
            ("1", "1", "1.0", "2", " 2 ", "4.9", "cash", "Cash", ".5")
        ),
        fare_amount=str(
            rng.choice((10, 10, 10, 11.5, 52, round(rng.uniform(3, 30), 2)))
        ),
        trip_distance=str(round(rng.uniform(0.1, 9), 1)),
        pickup_latitude=rng.choice(
            ("40.4", "41.0", "0", *[f"{rng.uniform(40.4, 41):.5f}"] * 9)
        ),
        pickup_longitude=rng.choice(
            ("-74.3", "-73.5", *[f"{rng.uniform(-74.3, -73.5):.5f}"] * 9)
        ),
    )


def _random_corrections(rng: random.Random, trip_ids: list[int]) -> list[dict]:
    changes = [
        {
            "change_id": change_id,
            "src_row_id": (
                trip_ids[0] if change_id % 3 == 0 else rng.choice([*trip_ids, 5**20])
            ),
            "changed_at": datetime(2024, 7, rng.randint(1, 3)),
            "change_type": rng.choice(("update",) * 12 + ("void", "VOID", None)),
            "fare_amount": rng.choice((None, "NA", "12", "0", "abc", "33.5")),
            "trip_distance": rng.choice((None, "", "4", "100")),
            "payment_type": rng.choice((None, "2.0", ".5")),
        }
        for change_id in range(90)
    ]
    return changes + changes[:10]


def _random_zones(rng: random.Random) -> list[dict]:
    centres = [(rng.uniform(40.3, 41.1), rng.uniform(-74.4, -73.4)) for _ in range(30)]
    centres += [
        (40.79, -73.8),
        (40.81, -73.8),
        centres[0],
        (None, -73.9),
        (float("nan"), -73.9),
    ]
    districts = ("Harbour", "Hills", "NA", None, "Unknown")
    return [
        {
            "district": rng.choice(districts),
            "center_latitude": lat,
            "center_longitude": lon,
        }
        for lat, lon in centres
    ]


def _random_daily_report(rng: random.Random, countries: list[str]) -> dict:
    country_index = rng.choice((0, 0, 0, 0, *range(8)))
    offset = rng.randrange(70)
    day = date(2020, 12, 20) + timedelta(offset)
    return {
        "iso_code": ("AAA", "aaa", "AAA ", "ÅÅ", "BBB", "🏝", "\uff21", "DDD")[
            country_index
        ],
        "continent": rng.choice(("North", "North", "South")),
        "location": countries[-1 - country_index - (offset in range(30, 40))],
        "date": rng.choice((str(day), str(day), f" {day}\t")),
        "new_cases": str(rng.randint(-1, 3) + 9 * (offset // (16 + country_index) % 2)),
        "total_cases": str(10 * offset + rng.choice((0, 0, -25))),
        "total_deaths": str(offset // 9 * (country_index % 3)),
        "received_at": datetime(
            2021, 3, rng.randint(12, 15), 2, 30, 0, rng.choice((0, 123456))
        ),
    }


def _random_revisions(rng: random.Random, countries: list[str]) -> list[dict]:
    revisions = [
        _corrupt_row(rng, "epidemic_revisions", _random_daily_report(rng, countries))
        | {
            "revision_id": revision_id,
            "revised_at": datetime(2021, 3, rng.randint(1, 2)),
            "change_type": rng.choice(
                ("upsert", "upsert", "upsert", "delete", "DELETE", None)
            ),
        }
        for revision_id in range(200)
    ]
    return revisions + revisions[:10]


def _random_score(rng: random.Random, name: str, countries: list[str]) -> dict:
    metrics = {column: f"{rng.gauss(5, 1):.1f}" for column in DEFAULT_ROWS[name]}
    country = rng.choice(countries + countries[-7:] * 2)
    return metrics | {"country": country, "country_name": country, "generosity": "0.1"}


def _random_files(rng: random.Random, countries: list[str]) -> list[dict]:
    def make_csv(name: str, make_row, num_rows: int, format_header=str) -> str:
        columns = [
            c for c, value in DEFAULT_ROWS[name].items() if isinstance(value, str)
        ]
        columns = [c for c in rng.sample(columns, len(columns)) if rng.random() > 0.04]
        columns += columns[:1] * (rng.random() < 0.3)
        quote_all = rng.random() < 0.3
        line_ending = rng.choice(("\n", "\r\n", "\n\n"))

        def format_line(values: list) -> str:
            texts = [value or "" for value in values]
            quoted = ['"' + text.replace('"', '""') + '"' for text in texts]
            skip_quoting = [
                not quote_all and not set(text) & set(',"\r\n') for text in texts
            ]
            return ",".join(
                t if skip else q for t, q, skip in zip(texts, quoted, skip_quoting)
            )

        rows = [
            DEFAULT_ROWS[name] | _corrupt_row(rng, name, make_row())
            for _ in range(num_rows)
        ]
        field_counts = [len(columns) + rng.choice((0,) * 18 + (-2, 1)) for _ in rows]
        lines = [
            format_line([*(row[c] for c in columns), "more"][:n])
            for row, n in zip(rows, field_counts)
        ]
        return rng.choice(("", "\ufeff")) + line_ending.join(
            [format_line(list(map(format_header, columns))), *lines]
        )

    def to_display_name(column: str) -> str:
        return column.replace("_", " ").capitalize()

    files = []
    for num_rows in (0, 3, 99, 100, 101, 130):
        files.append(
            {
                "feed": "trips",
                "body": make_csv("taxi_trips", lambda: _random_trip(rng), num_rows),
            }
        )
        epidemic_csv = make_csv(
            "epidemic_daily", lambda: _random_daily_report(rng, countries), num_rows
        )
        files.append({"feed": "epidemic", "body": epidemic_csv})
        for year in (2019, 2020):
            name = f"happiness_raw_{year}"
            text = make_csv(
                name,
                lambda: _random_score(rng, name, countries),
                num_rows,
                to_display_name,
            )
            files.append({"feed": "happiness", "report_year": year, "body": text})
    files += [file | {"report_year": None} for file in files[-4:]]
    malformed_bodies = (
        None,
        "",
        "\n\r\n",
        "<html>\nTry later\n</html>",
        'a,b\n1,"open\n2,3',
        "n\n1\n-2",
    )
    feeds = ("trips", "epidemic", "happiness", "weather")
    files += [
        {"feed": feed, "body": text} for feed in feeds for text in malformed_bodies
    ]
    return [
        file | {"file_id": 7 * n}
        for n, file in enumerate(rng.sample(files, len(files)))
    ]


def _random_responses(rng: random.Random) -> list[dict]:
    responses = [
        {
            "response_id": response_id,
            "file_id": 7 * rng.randrange(60),
            "attempt": rng.randint(1, 4),
            "http_status": rng.choice((200, 200, 304, 399, 400, 503, None)),
            "wait_seconds": rng.choice((1.0, 30.0, 30.5, 120.0, 121.0, None)),
        }
        for response_id in range(300)
    ]
    return responses + responses[:10]
