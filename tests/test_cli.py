"""End-to-end CLI tests, from CSV input files to output tables."""

import csv
import json

import pytest

from starloom.cli import main
from starloom.epidemic.panel import REQUIRED_COLUMNS
from starloom.sources.database import SETTING_PREFIX, Database
from tests.support import data_folder, snapshot_parquet_files

SINGLE_REPORT_CSV = (
    ",".join(REQUIRED_COLUMNS) + "\nAAA,Aland,2021-01-01,50,5,1,0,1000\n"
)


def read_csv_output(output_dir):
    parts = output_dir.glob("part-*.csv")
    return [
        row for part in parts for row in csv.DictReader(part.read_text().splitlines())
    ]


def test_trips_command_writes_to_csv_and_database(spark, tmp_path, capsys):
    header = "VendorID,tpep_pickup_datetime,tpep_dropoff_datetime,passenger_count,trip_distance"
    lines = [
        f"1,2024-01-01T08:00:00.000,2024-01-01T08:30:00.000,1,5,1,{n}"
        for n in range(150)
    ]
    (tmp_path / "trips.csv").write_text(
        "\n".join([f"{header},payment_type,fare_amount", *lines])
    )
    database = Database.embedded(spark, str(tmp_path))
    spark.conf.set(f"{SETTING_PREFIX}url", database.options["url"])
    try:
        options = ["--out", f"{tmp_path}/out", "--row-limit", "120", "--to-database"]
        main(["trips", f"{tmp_path}/trips.csv", *options], spark)
    finally:
        spark.conf.unset(f"{SETTING_PREFIX}url")

    report = json.loads(capsys.readouterr().out)
    assert report["transform"]["columns_renamed"]["VendorID"] == "vendor_id"
    assert (
        report["load"]["fact_trips"]["rows"]
        == database.count(spark, "fact_trips")
        == 119
    )
    facts = read_csv_output(tmp_path / "out" / "fact_trips")
    assert sorted(int(row["trip_id"]) for row in facts) == list(range(1, 120))
    assert all(float(row["fare_amount"]) == int(row["trip_id"]) for row in facts)


def test_alternate_time_format_and_mixed_line_endings_drop_no_trips(
    spark, tmp_path, capsys
):
    header = (
        "tpep_pickup_datetime,tpep_dropoff_datetime,fare_amount,Extra,extra,fare_amount"
    )
    line = "01/02/2018 12:50:00 PM,01/02/2018 01:10:00 PM,9,1,2,NA"
    (tmp_path / "trips.csv").write_bytes(
        (f"{header}\r\n" + f"{line}\n{line}\r\n" * 60).encode()
    )
    command = [
        "trips",
        f"{tmp_path}/trips.csv",
        "--out",
        f"{tmp_path}/out",
        "--until",
        "transform",
    ]
    for options, minutes in (([], 0), (["--resume", "--time-format", "infer"], 20)):
        main([*command, *options], spark)
        report = json.loads(capsys.readouterr().out)["transform"]
        assert (report["final_rows"], report["median_minutes"]) == (120, minutes)


def test_each_feed_loads_into_separate_database_tables(spark, tmp_path, monkeypatch):
    class RecordingDatabase:
        def replace_table(self, name, df):
            return row_counts.setdefault(name, df.count())

        def read_table(self, spark, name, id_column, ids):
            id_ranges[name] = (id_column, ids)

    row_counts, id_ranges, sources = {}, {}, []
    monkeypatch.setattr(Database, "configured", lambda _: RecordingDatabase())
    for year, header in ((2019, "Country,Score"), (2020, "Country name,Ladder score")):
        (tmp_path / f"{year}.csv").write_text(
            header + "".join(f"\nC{n},{n}" for n in range(100))
        )
        sources.append(f"{year}={tmp_path}/{year}.csv")
    main(["happiness", *sources, "--out", f"{tmp_path}/out", "--to-database"], spark)
    assert len(read_csv_output(tmp_path / "out" / "fact_happiness")) == 200
    (tmp_path / "daily.csv").write_text(SINGLE_REPORT_CSV)
    main(
        [
            "epidemic",
            f"{tmp_path}/daily.csv",
            "--out",
            f"{tmp_path}/days",
            "--to-database",
        ],
        spark,
    )

    assert len(row_counts) == 6
    assert (
        row_counts["happiness_dim_country"],
        row_counts["epidemic_dim_country"],
    ) == (100, 1)
    assert id_ranges["happiness_fact_happiness"] == ("country_id", 100)


def test_resume_skips_completed_stages_unless_source_changes(spark, tmp_path):
    source = tmp_path / "daily.csv"
    output_dir = tmp_path / "out"
    command = ["epidemic", str(source), "--out", str(output_dir), "--resume"]
    source.write_text(SINGLE_REPORT_CSV.replace(",50,", ",500,"))
    main([*command, "--until", "ingest"], spark)
    source.write_text(SINGLE_REPORT_CSV)
    main([*command, "--until", "clean"], spark)
    assert not (output_dir / "transformed").exists()
    cleaned_files = snapshot_parquet_files(output_dir / "cleaned")
    main(command, spark)
    assert (
        cleaned_files
        and snapshot_parquet_files(output_dir / "cleaned") == cleaned_files
    )
    assert [
        row["case_fatality_rate"]
        for row in read_csv_output(output_dir / "fact_epidemic")
    ] == ["2.0"]


def test_job_accepts_only_supported_options(spark, odd_dir, tmp_path):
    options = [
        "--data",
        odd_dir,
        "--out",
        str(tmp_path),
        "--attempts",
        "1",
        "--timeout",
        "5",
    ]
    main(["job", "remote_csv_fetch", *options, "--pause", "0"], spark)
    assert {row["attempts"] for row in read_csv_output(tmp_path / "result")} == {"1"}
    with pytest.raises(SystemExit, match="no option attempts"):
        main(["job", "epidemic_profile", *options], spark)


def test_any_job_can_be_listed_and_run(spark, tmp_path, capsys):
    main(["list"])
    assert "epidemic_profile" in capsys.readouterr().out
    main(
        [
            "job",
            "epidemic_profile",
            "--data",
            data_folder("sf0.001"),
            "--out",
            str(tmp_path),
        ],
        spark,
    )
    assert len(read_csv_output(tmp_path / "result")) == 1
