"""Command-line entry point: `python -m wardline <job> <data_dir> [options]`."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from wardline.catalog import JOBS
from wardline.session import build_session
from wardline.sources.results import ResultTable
from wardline.sources.warehouse import BUILT_IN_WEIGHTS_KEY

_HELP = {
    "output_dir": "folder for the tables that the job saves (default: a new one under spark.checkpoint.dir)",
    "patient_table": "start from the patient table saved at this path instead of building it",
    "dictionary": "JSON disease dictionary to use",
    "diseases": "disease columns to report on",
    "cardiovascular": "disease columns that make a cardiovascular history",
    "drugs": "drug columns to report on",
    "variables": "columns of the patient table to compare by, one at a time",
    "populations": "study populations to extract",
    "max_age_gap": "most years by which the ages in a pair may differ",
    "min_patients": "fewest patients who must share a combination",
    "one_in": "at least one in so many patients must share a combination",
    "k": "fewest patients who must be alike in what is released of their identity",
    "subcodes": "let a disease's codes match as prefixes too",
    "before_index": "keep only history that was admitted before the index",
    "where": "SQL condition on the patient table's columns",
    "group": "column of the patient table to compare by",
    "patient_id": "patient to look up",
    "rows": "number of patients to preview",
    "resamples": "number of bootstrap resamples",
    "seed": "seed of the resampling",
    "test_from": "first day of the admissions that are held out",
    "files_per_batch": "most new files to take into one micro-batch",
    "every": "keep running, looking for new files at this interval, such as '5 minutes'",
}
_ARGPARSE_KWARGS_BY_TYPE = {
    "bool": {"action": "store_true"},
    "int": {"type": int},
    "str": {},
    "Sequence[str]": {"nargs": "+"},
}


def _get_job_options(job: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    return [
        option
        for option in inspect.signature(job).parameters.values()
        if option.kind is option.KEYWORD_ONLY
    ]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wardline", description="Hospital cohort and survival analysis on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )
        subparser.add_argument(
            "data_dir",
            nargs="?",
            help="folder with the input tables, unless a saved table is enough",
        )
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="save the job's result as the table at this path",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows to print (default: 20)",
        )
        subparser.add_argument(
            "--built-in-weights",
            action="store_true",
            help="score without the two score tables",
        )
        for option in _get_job_options(job):
            flag = "--" + option.name.replace("_", "-")
            type_name = option.annotation.split(" | ")[0]
            help_text = _HELP[option.name] + (
                " (default: %(default)s)" if option.default else ""
            )
            subparser.add_argument(
                flag,
                default=option.default,
                help=help_text,
                **_ARGPARSE_KWARGS_BY_TYPE[type_name],
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and print the first rows of its result."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("wardline").setLevel(logging.INFO)
    spark, job = build_session(), JOBS[args.job]
    if args.built_in_weights:
        spark.conf.set(BUILT_IN_WEIGHTS_KEY, True)
    options = {
        option.name: getattr(args, option.name) for option in _get_job_options(job)
    }
    result = job(spark, args.data_dir, **options)
    if args.save:
        result = ResultTable(spark, args.save).replace(result).read()
    result.show(args.show, truncate=40)
