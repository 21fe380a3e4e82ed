"""Command-line entry point for the corpus jobs: `python -m cardwatch.llm --help`."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from cardwatch.llm.jobs import JOBS
from cardwatch.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m cardwatch.llm", description="Run a ready-made corpus job."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "--data",
            required=True,
            help="folder that holds the input tables as NAME.parquet",
        )
        subparser.add_argument(
            "--output", required=True, help="new folder for the result, as Parquet"
        )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
    args = parser.parse_args(argv)
    spark = build_session(
        f"corpus {args.job}", dict(setting.split("=", 1) for setting in args.conf)
    )
    JOBS[args.job](spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
