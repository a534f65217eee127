"""Command-line interface for running a single job."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields, replace

from tripweave.errors import SurveyError
from tripweave.plans.catalog import all_jobs
from tripweave.session import build_session
from tripweave.settings import Settings


def _build_parser(jobs: dict[str, Callable]) -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False, argument_default=argparse.SUPPRESS)
    common.add_argument(
        "data_dir",
        help="folder with the raw tables or the delivered files, or the file to load",
    )
    common.add_argument(
        "--output", dest="output_dir", help="folder for the tables that the job keeps"
    )
    common.add_argument(
        "--regions", type=int, nargs="*", help="regions of the study area (default: 11)"
    )
    common.add_argument(
        "--departments", nargs="*", help="departments of the study area (default: all)"
    )
    common.add_argument(
        "--edition", type=int, help="year of the zone registry (default: 2017)"
    )
    common.add_argument(
        "--workbook-name", help="file name of the delivered 2018 workbooks"
    )
    common.add_argument(
        "--strict", action="store_true", help="stop at rejected rows and failed checks"
    )
    common.add_argument(
        "--sampling-rate", type=float, help="share of households in a sample"
    )
    common.add_argument(
        "--seed", type=int, help="seed of sampling, resampling and clustering"
    )
    common.add_argument(
        "--save",
        metavar="PATH",
        default=None,
        help="also write the result to a new Parquet folder",
    )
    common.add_argument(
        "--show",
        metavar="ROWS",
        type=int,
        default=30,
        help="rows of the result to print",
    )

    parser = argparse.ArgumentParser(
        prog="tripweave", description="Household travel survey analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparsers.add_parser(
            name, parents=[common], help=summary, description=description
        )
    return parser


def _settings(job: Callable, args: dict) -> Settings:
    """Return the job's default settings with command-line overrides applied."""
    provided = {
        field.name: args[field.name] for field in fields(Settings) if field.name in args
    }
    overrides = {
        name: tuple(value) if isinstance(value, list) else value
        for name, value in provided.items()
    }
    return replace(inspect.signature(job).parameters["settings"].default, **overrides)


def main(argv: Sequence[str] | None = None) -> int:
    """Run the selected job and return the exit code: 0 on success, 1 on a source, data quality or setup error."""
    jobs = all_jobs()
    args = _build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tripweave").setLevel(logging.INFO)

    spark, job = build_session(), jobs[args.job]
    spark.sparkContext.setLogLevel("ERROR")
    try:
        result = job(spark, args.data_dir, _settings(job, vars(args)))
    except SurveyError as error:
        print(f"{args.job} stopped: {error}", file=sys.stderr)
        return 1
    if args.save:
        result.write.parquet(args.save)
        result = spark.read.parquet(args.save)
    if args.show:
        result.show(args.show, truncate=60)
    return 0
