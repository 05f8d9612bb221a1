"""Run one corpus job over a folder of Parquet tables, and write its result to `<out>/result`."""

import argparse
import inspect
import json
from collections.abc import Sequence

from pyspark.sql import SparkSession

from starloom.llm import jobs
from starloom.session import build_session
from starloom.sources.stored import write_table

JOBS = {
    name: function
    for name, function in inspect.getmembers(jobs, inspect.isfunction)
    if function.__module__ == jobs.__name__
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the job named in `argv`, building a Spark session if `spark` is not provided."""
    job_help_lines = (f"  {name:22}{inspect.getdoc(job)}" for name, job in JOBS.items())
    parser = argparse.ArgumentParser(
        prog="python -m starloom.llm",
        description=__doc__,
        epilog="\n".join(["jobs:", *job_help_lines]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("name", choices=JOBS, metavar="JOB")
    parser.add_argument(
        "--data", required=True, help="folder that holds the Parquet tables"
    )
    parser.add_argument(
        "--out", required=True, help="folder for everything that is written"
    )
    args = parser.parse_args(argv)

    job = JOBS[args.name]
    options = (
        {"out_dir": args.out} if "out_dir" in inspect.signature(job).parameters else {}
    )
    table = write_table(
        job(spark or build_session(), args.data, **options), f"{args.out}/result"
    )
    print(json.dumps({"path": table.path, "rows": table.rows}, indent=2))


if __name__ == "__main__":
    main()
