"""The jobs over published files, against a CSV reader that goes one character at a time."""

import json
from collections import Counter, defaultdict
from statistics import mean, median

import pyarrow.parquet as pq
import pytest
from starloom.feeds import etl, intake, jobs
from starloom.feeds.trip_report import transform_files
from starloom.operators.gates import GateError
from starloom.streaming.jobs import stream_feed_file_intake
from tests import brute_force, made_up
from tests.support import assert_same_rows, collect_rows

# The headers that the feeds require, rename and cast.
PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
CORE_COLUMNS = (
    PICKUP,
    DROPOFF,
    "passenger_count",
    "trip_distance",
    "payment_type",
    "fare_amount",
)
PUBLISHED_RENAMES = (
    PICKUP,
    DROPOFF,
    "PULocationID",
    "DOLocationID",
    "RatecodeID",
    "VendorID",
)
MEASURES = (
    "fare_amount",
    "trip_distance",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
)
REQUIRED_COLUMNS = (
    "iso_code",
    "location",
    "date",
    "total_cases",
    "new_cases",
    "total_deaths",
    "new_deaths",
    "population",
)
REQUIRED_HEADERS = {
    "trips": {name: [name] for name in CORE_COLUMNS if name != DROPOFF},
    "epidemic": {name: [name] for name in REQUIRED_COLUMNS},
    "happiness": {
        "country": ["Country", "Country name"],
        "score": ["Score", "Ladder score"],
    },
}


class FeedFile:
    def __init__(self, row: dict):
        self.id = row["file_id"]
        self.feed = row["feed"]
        self.year = row["report_year"]
        self.body = row["body"] or ""
        self.header, *self.lines = brute_force.parse_csv_lines(self.body) or [[]]
        self.records = brute_force.parse_csv_dicts(self.body)
        self.missing = [name for name in REQUIRED_COLUMNS if name not in self.header]
        large = self.feed in ("trips", "happiness") and len(self.records) >= 100
        self.accepted = large or (self.feed == "epidemic" and not self.missing)


@pytest.fixture(scope="module")
def files(data_dir):
    rows = (
        pq.read_table(f"{data_dir}/feed_files.parquet").sort_by("file_id").to_pylist()
    )
    return [FeedFile(row) for row in rows]


def accepted(files, feed):
    return [file for file in files if file.feed == feed and file.accepted]


def to_landed_rows(name: str, records: list[dict]) -> list[dict]:
    """Records as rows of a landed table, in which the cells that they lack are null."""
    text = [
        column
        for column, cell in made_up.DEFAULT_ROWS[name].items()
        if isinstance(cell, str)
    ]
    return [{column: record.get(column) for column in text} for record in records]


@pytest.mark.job("trips_ingest")
def test_trips_ingest(found, files):
    expected = [
        (file.id, number, *map(record.get, CORE_COLUMNS))
        for file in accepted(files, "trips")
        for number, record in enumerate(file.records, start=1)
    ]
    assert_same_rows(found, expected)


@pytest.mark.job("trip_files_run_report")
def test_trip_files_run_report(found, files):
    def is_trip(record):
        fare, miles = (
            brute_force.number(record.get(name)) or 0 for name in MEASURES[:2]
        )
        return record.get(PICKUP) and 0 < fare < 500 and 0 < miles < 100

    def elapsed(trip):
        start, end = (brute_force.time(trip.get(name)) for name in (PICKUP, DROPOFF))
        return (end - start).total_seconds() / 60 if start and end else None

    def report(file_id, covered):
        trips = [
            record for file in covered for record in file.records if is_trip(record)
        ]
        known = [minutes for minutes in map(elapsed, trips) if minutes is not None]
        repaired = [
            round(min(max(elapsed(trip) or 0, 0), 240) * 1e4) / 1e4 for trip in trips
        ]
        figures = {
            "records": sum(len(file.records) for file in covered),
            "trips": len(trips),
            "null_durations": len(trips) - len(known),
            "negative_durations": sum(minutes < 0 for minutes in known),
            "excessive_durations": sum(minutes > 240 for minutes in known),
        }
        for figure in (min, max, mean, median):
            figures[f"{figure.__name__}_minutes"] = figure(repaired) if trips else None
        expected = (*PUBLISHED_RENAMES, *MEASURES)
        items = Counter(
            ("payment", brute_force.code(trip.get("payment_type"))) for trip in trips
        )
        items.update(
            ("skipped", c) for file in covered for c in expected if c not in file.header
        )
        values = {
            **{(figure, None): value for figure, value in figures.items()},
            **items,
        }
        return [(file_id, *key, value) for key, value in values.items()]

    passing = accepted(files, "trips")
    by_file = [row for file in passing for row in report(file.id, [file])]
    assert_same_rows(found, by_file + report(None, passing))


def test_without_a_passing_file_the_run_report_still_has_its_totals(spark, tmp_path):
    tables = transform_files(
        made_up.table(spark, "feed_files", [{}]), str(tmp_path)
    ).tables
    report = dict(
        collect_rows(tables["run_report"].read(spark).select("figure", "value"))
    )
    assert (len(report), report["records"], report["median_minutes"]) == (9, 0, None)
    assert tables["rejected"].rows == 1


def test_one_bad_year_fails_the_happiness_star_and_leaves_the_old_one(spark, tmp_path):
    def load(*bodies):
        years = zip((2019, 2020, 2020), bodies)
        rows = [
            {"feed": "happiness", "report_year": year, "body": body}
            for year, body in years
        ]
        return etl.build_happiness_star(
            made_up.table(spark, "feed_files", rows), str(tmp_path)
        )

    records = "".join(f"\nC{number},{number}" for number in range(100))
    good = f"Country,Score{records}"
    renamed = f"Country,Points{records}"
    loaded = load(good, good, renamed)
    assert collect_rows(loaded.tables["rejected"].read(spark).select("file_id")) == [
        (3,)
    ]
    for bad in (renamed, "<html>Try later</html>"):
        with pytest.raises(GateError, match="usable happiness file"):
            load(good, bad)
    assert loaded.tables["fact_happiness"].read(spark).count() == 200
    assert json.loads((tmp_path / "happiness_years.json").read_text()) == {}


@pytest.mark.parametrize(
    ("load", "facts"),
    [(etl.trip_star, "fact_trips"), (etl.epidemic_star, "fact_epidemic")],
)
def test_a_star_is_not_emptied_when_no_file_passes(spark, tmp_path, load, facts):
    (tmp_path / facts).mkdir()
    with pytest.raises(GateError, match="No file passed"):
        load(
            made_up.table(spark, "feed_files", [{}, {"feed": "epidemic"}]),
            str(tmp_path),
        )


@pytest.mark.job("epidemic_ingest")
def test_epidemic_ingest(found, files):
    def profile(file):
        if file.missing:
            return False, ",".join(file.missing), None, None, None, None
        codes = {record["iso_code"] for record in file.records} - {None}
        days = {brute_force.day(record["date"]) for record in file.records} - {None}
        return (
            True,
            "",
            len(file.records),
            len(codes),
            min(days or [None]),
            max(days or [None]),
        )

    expected = [(file.id, *profile(file)) for file in files if file.feed == "epidemic"]
    assert_same_rows(found, expected)


def test_happiness_ingest(spark, data_dir, files, tmp_path):
    expected = [
        (
            f.id,
            f.year,
            "|".join(f.header) or None,
            len(f.header),
            len(f.records),
            f.accepted,
        )
        for f in files
        if f.feed == "happiness"
    ]
    assert_same_rows(jobs.happiness_ingest(spark, data_dir, str(tmp_path)), expected)
    published = json.loads((tmp_path / "happiness_years.json").read_text())
    bodies = [
        (file.body,) for file in accepted(files, "happiness") if file.year == 2020
    ]
    assert_same_rows(spark.read.parquet(published["2020"]).select("body"), bodies)


def test_no_year_is_published_while_one_lacks_a_passing_file(spark, tmp_path):
    only_2019 = [{"feed": "happiness", "body": "Country\n" + "Aland\n" * 100}]
    result = intake.land_files_by_year(
        made_up.table(spark, "feed_files", only_2019), str(tmp_path)
    )
    assert (result.report["landed"], result.report["years"]) == (1, {})
    assert not (tmp_path / "happiness_years.json").exists()


@pytest.mark.job("remote_csv_fetch")
def test_remote_csv_fetch(found, data_dir, files):
    answers = {}
    responses = pq.read_table(f"{data_dir}/fetch_responses.parquet")
    for row in responses.sort_by("response_id").to_pylist():
        answers.setdefault(
            (row["file_id"], row["attempt"]), (row["http_status"], row["wait_seconds"])
        )

    def outcome(file):
        for attempt in (1, 2, 3):
            status, wait = answers.get((file.id, attempt), (None, None))
            in_time = (wait or 0) <= (30 if file.feed == "happiness" else 120)
            if status is not None and status < 400 and in_time:
                return attempt, True, status, len(file.records)
        return 3, False, status, None

    expected = [(file.id, file.feed, *outcome(file)) for file in files]
    assert_same_rows(found, expected)


@pytest.mark.job("file_row_gate")
def test_file_row_gate(found, files):
    expected = [
        (
            file.id,
            check,
            file.feed,
            len(file.records),
            least,
            len(file.records) >= least,
        )
        for file in files
        for check, least in (("non_empty", 1), ("min_rows", 100))
        if check == "non_empty" or file.feed in ("trips", "happiness")
    ]
    assert_same_rows(found, expected)


@pytest.mark.job("file_column_gate")
def test_file_column_gate(found, files):
    def match(file, names):
        found = (
            (name, place, True)
            for place, name in enumerate(file.header, 1)
            if name in names
        )
        return next(found, (None, None, False))

    expected = [
        (file.id, column, file.feed, *match(file, names))
        for file in files
        for column, names in REQUIRED_HEADERS.get(file.feed, {}).items()
    ]
    assert_same_rows(found, expected)


@pytest.mark.job("csv_type_inference")
def test_csv_type_inference(found, files):
    def describe(file, place):
        cells = [line[place] for line in file.lines if place < len(line)]
        cells = list(filter(brute_force.present, cells))
        missing = len(file.lines) - len(cells)
        if not file.lines or None in map(brute_force.number, cells):
            return "string", len(cells), missing
        is_whole = not missing and None not in map(brute_force.integer, cells)
        return "bigint" if is_whole else "double", len(cells), missing

    expected = [
        (file.id, place + 1, name, *describe(file, place))
        for file in files
        for place, name in enumerate(file.header)
    ]
    assert_same_rows(found, expected)


@pytest.mark.job("csv_header_drift")
def test_csv_header_drift(found, files):
    sightings = defaultdict(dict)
    for file in files:
        for name in file.header:
            sightings[file.feed, name][file.id] = file.header.index(name) + 1
    expected = []
    for (feed, name), seen in sightings.items():
        share = len(seen) / sum(file.feed == feed for file in files if file.header)
        expected.append(
            (
                feed,
                name,
                len(seen),
                share,
                min(seen.values()),
                max(seen.values()),
                min(seen),
            )
        )
    assert_same_rows(found, expected)


@pytest.mark.job("trip_header_mapping")
def test_trip_header_mapping(found, files):
    def coverage(file, names):
        absent = sorted(set(names) - set(file.header))
        return len(names) - len(absent), ",".join(absent)

    expected = [
        (
            f.id,
            *coverage(f, PUBLISHED_RENAMES),
            *coverage(f, MEASURES),
            {PICKUP, DROPOFF} <= {*f.header},
        )
        for f in files
        if f.feed == "trips"
    ]
    assert_same_rows(found, expected)


def test_streamed_files_are_landed_once(spark, data_dir, files, tmp_path):
    deliveries = defaultdict(list)
    for file in files:
        deliveries[file.feed, file.body].append(file)
    expected = [
        (first.id, first.feed, 1 + len(copies), len(first.records), first.accepted)
        for first, *copies in deliveries.values()
    ]
    assert_same_rows(stream_feed_file_intake(spark, data_dir, str(tmp_path)), expected)
    stored = spark.read.parquet(str(tmp_path / "files"))
    places = collect_rows(stored.selectExpr("file_id", "feed", "verdict = 'accepted'"))
    assert_same_rows(places, [(row[0], row[1], row[4]) for row in expected])
