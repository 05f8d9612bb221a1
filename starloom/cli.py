"""The command line: run a feed from CSV to its star schema, or any job over landed tables."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starloom.countries import jobs as country_jobs
from starloom.epidemic import etl as epidemic
from starloom.epidemic import jobs as epidemic_jobs
from starloom.feeds import jobs as feed_jobs
from starloom.feeds.intake import TIMEOUT_SECONDS
from starloom.happiness import etl as happiness
from starloom.happiness import jobs as happiness_jobs
from starloom.plans import warehouse
from starloom.plans.database_load import replace_star, table_prefix
from starloom.plans.stages import RunOptions, StageResult
from starloom.session import build_session
from starloom.sources.csv_files import fingerprint_files, read_ordered_csv
from starloom.sources.database import SETTING_PREFIX, Database
from starloom.sources.remote import DEFAULT_TIMEOUT_SECONDS, FetchOptions
from starloom.sources.remote_csv import PAGE_ROWS, fetch_pages, fetch_file, read_records
from starloom.sources.stored import write_table
from starloom.streaming import jobs as streaming_jobs
from starloom.trips import etl as trips
from starloom.trips import jobs as trip_jobs
from starloom.trips.cleaning import CITY_BOUNDS, Limits
from starloom.trips.extract import RETRY_DELAY_SECONDS
from starloom.trips.time_formats import FORMATS, INFER
from starloom.trips.transform import STRATEGIES

_JOB_MODULES = (
    trip_jobs,
    epidemic_jobs,
    happiness_jobs,
    country_jobs,
    feed_jobs,
    streaming_jobs,
    warehouse,
)
_JOB_OPTIONS = (
    "attempts",
    "timeout_seconds",
    "pause_seconds",
    "open_from",
    "file_bytes",
    "feeds",
)
_REMOTE_SCHEMES = ("http://", "https://")


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job modules' public functions that accept `data_dir`, keyed by name."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command and print its report as JSON, creating a session if `spark` is None."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, job in discover_jobs().items():
            print(f"{name:34}{inspect.getdoc(job).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("starloom").setLevel(logging.INFO)
    spark = spark or build_session()
    report = _run_job(spark, args) if args.command == "job" else _run_feed(spark, args)
    print(json.dumps(report, indent=2, default=str))


def _run_job(spark: SparkSession, args: argparse.Namespace) -> dict:
    job = discover_jobs()[args.name]
    job_params = inspect.signature(job).parameters
    job_kwargs = {
        name: vars(args)[name] for name in _JOB_OPTIONS if vars(args)[name] is not None
    }
    if unknown_options := job_kwargs.keys() - job_params.keys():
        raise SystemExit(
            f"{args.name} has no option {', '.join(sorted(unknown_options))}"
        )
    if "out_dir" in job_params:
        job_kwargs["out_dir"] = args.out
    table = write_table(
        job(spark, args.data, **job_kwargs), f"{args.out}/result", args.format
    )
    return {"path": table.path, "rows": table.rows}


def _run_feed(spark: SparkSession, args: argparse.Namespace) -> dict:
    database = Database.configured(spark)
    if args.to_database and not database:
        raise SystemExit(f"--to-database needs the setting {SETTING_PREFIX}url")
    results = _run_stages(spark, args)
    if args.to_database and "load" in results:
        star_tables = {
            name: table.read(spark) for name, table in results["load"].tables.items()
        }
        prefix = (
            table_prefix(args.command)
            if args.table_prefix is None
            else args.table_prefix
        )
        replace_star(star_tables, database, prefix)
    return {stage: result.report for stage, result in results.items()}


def _run_stages(
    spark: SparkSession, args: argparse.Namespace
) -> dict[str, StageResult]:
    if args.command == "happiness":
        locations = dict(source.split("=", 1) for source in args.sources)
    else:
        locations = {"source": args.source}
    versions = {
        name: _get_source_version(spark, location)
        for name, location in locations.items()
    }
    options = RunOptions(
        resume=args.resume,
        source_version=json.dumps(
            {**versions, "splittable": args.splittable}, sort_keys=True
        ),
        last_stage=args.until,
        retries=args.retries,
        retry_pause_seconds=args.retry_pause,
        raw_format=args.stage_format,
        stage_format=args.stage_format,
        star_format=args.format,
    )

    def extract(name: str = "source") -> DataFrame:
        if not locations[name].startswith(_REMOTE_SCHEMES):
            return read_ordered_csv(
                spark, locations[name], multiline=not args.splittable
            )
        fetch_args = (
            spark,
            locations[name],
            f"{args.out}/downloads/{name}",
            _build_fetch_options(args),
        )
        if args.command == "trips" and args.page_rows:
            parts_df = fetch_pages(
                *fetch_args, page_rows=args.page_rows, row_limit=args.row_limit
            )
        else:
            parts_df = fetch_file(*fetch_args)
        return read_records(parts_df.repartition("file_id", "part"))

    if args.command == "happiness":
        return happiness.run(
            spark, lambda: {int(y): extract(y) for y in locations}, args.out, options
        )
    if args.command == "epidemic":
        return epidemic.run(spark, extract, args.out, options)
    return trips.run(
        spark,
        extract,
        args.out,
        options,
        limits=Limits(area=CITY_BOUNDS if args.within_city else None),
        strategy=args.duration_strategy,
        row_limit=args.row_limit,
        time_format=args.time_format,
    )


def _get_source_version(spark: SparkSession, location: str) -> str:
    return (
        location
        if location.startswith(_REMOTE_SCHEMES)
        else fingerprint_files(spark, location)
    )


def _build_fetch_options(args: argparse.Namespace) -> FetchOptions:
    defaults = FetchOptions(
        timeout_seconds=TIMEOUT_SECONDS.get(args.command, DEFAULT_TIMEOUT_SECONDS),
        pause_seconds=RETRY_DELAY_SECONDS if args.command == "trips" else 0,
    )
    overrides = {
        name: vars(args)[name]
        for name in vars(defaults)
        if vars(args)[name] is not None
    }
    return replace(defaults, **overrides)


def _build_parser() -> argparse.ArgumentParser:
    formats = ("csv", "parquet")
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--out", required=True, help="folder for everything that is written"
    )
    common_parser.add_argument(
        "--format", choices=formats, default="csv", help="of the final tables"
    )
    download_group = common_parser.add_argument_group("downloads")
    download_group.add_argument(
        "--attempts", type=int, help="requests for one file or page"
    )
    download_group.add_argument(
        "--timeout", type=float, dest="timeout_seconds", metavar="SECONDS"
    )
    download_group.add_argument(
        "--pause", type=float, dest="pause_seconds", metavar="SECONDS"
    )

    feed_parser = argparse.ArgumentParser(add_help=False, parents=[common_parser])
    feed_parser.add_argument("--stage-format", choices=formats, default="parquet")
    feed_parser.add_argument(
        "--splittable", action="store_true", help="no cell holds a line break"
    )
    feed_parser.add_argument(
        "--resume", action="store_true", help="go on with the same, unfinished run"
    )
    feed_parser.add_argument(
        "--until", choices=("ingest", "clean", "transform"), help="last stage to run"
    )
    feed_parser.add_argument(
        "--retries", type=int, default=1, help="further tries of a failed stage"
    )
    feed_parser.add_argument("--retry-pause", type=float, default=0, metavar="SECONDS")
    feed_parser.add_argument(
        "--to-database", action="store_true", help="also load the star over JDBC"
    )
    feed_parser.add_argument(
        "--table-prefix", help="in the database; by default the stars stay apart"
    )

    parser = argparse.ArgumentParser(prog="starloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    source_help = "a CSV file, a folder of them or an HTTP address"

    subparser = subparsers.add_parser(
        "trips", parents=[feed_parser], help="run the taxi trip feed"
    )
    subparser.add_argument("source", help=source_help)
    subparser.add_argument("--duration-strategy", choices=STRATEGIES, default="zero")
    subparser.add_argument("--row-limit", type=int, help="take only the first rows")
    subparser.add_argument(
        "--page-rows", type=int, default=PAGE_ROWS, help="0: one plain request"
    )
    time_help = f"{', '.join(FORMATS)}, {INFER} or a Spark datetime pattern"
    subparser.add_argument("--time-format", default="iso", help=time_help)
    subparser.add_argument(
        "--within-city", action="store_true", help="apply the bounding box"
    )

    subparser = subparsers.add_parser(
        "epidemic", parents=[feed_parser], help="run the epidemic feed"
    )
    subparser.add_argument("source", help=source_help)

    subparser = subparsers.add_parser(
        "happiness", parents=[feed_parser], help="run the happiness feed"
    )
    subparser.add_argument(
        "sources", nargs="+", metavar="YEAR=SOURCE", help=source_help
    )

    subparser = subparsers.add_parser(
        "job", parents=[common_parser], help="run a job over landed tables"
    )
    subparser.add_argument("name", choices=discover_jobs(), metavar="NAME")
    subparser.add_argument(
        "--data", required=True, help="folder that holds the Parquet tables"
    )
    subparser.add_argument(
        "--open-from", type=date.fromisoformat, help="first month to hold back"
    )
    subparser.add_argument(
        "--file-bytes", type=int, help="file size that a compaction aims at"
    )
    subparser.add_argument(
        "--feeds", nargs="+", choices=warehouse.RUNS, help="the feeds to load"
    )

    subparsers.add_parser("list", help="list the jobs")
    return parser
