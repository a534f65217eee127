"""Command-line interface for running a single corpus job."""

import argparse
import inspect
from collections.abc import Sequence

from tripweave.llm.jobs import JOBS
from tripweave.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m tripweave.llm", description="Preparing training text on Spark."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for job in JOBS:
        job_parser = subparsers.add_parser(
            job.__name__, help=inspect.getdoc(job), description=inspect.getdoc(job)
        )
        job_parser.add_argument("folder", help="folder with the input tables")
        job_parser.add_argument("output", help="new Parquet folder for the result")
        job_parser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(build_session(), args.folder).write.parquet(args.output)


if __name__ == "__main__":
    main()
