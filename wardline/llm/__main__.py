"""Command-line entry point: `python -m wardline.llm <job> <data_dir> [--save PATH]`."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from wardline.llm import queries
from wardline.session import build_session
from wardline.sources.results import ResultTable

JOBS = {
    name: job
    for name, job in inspect.getmembers(queries, inspect.isfunction)
    if inspect.getfullargspec(job).args == ["spark", "sf_dir"]
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a corpus job and print the first rows of its result."""
    parser = argparse.ArgumentParser(
        prog="wardline.llm", description="Prepare text corpora for training on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument("data_dir", help="folder with the input tables")
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="save the job's result as Parquet at this path",
        )
    args = parser.parse_args(argv)
    result = JOBS[args.job](build_session(), args.data_dir)
    if args.save:
        result = ResultTable(result.sparkSession, args.save).replace(result).read()
    result.show(truncate=40)


if __name__ == "__main__":
    main()
