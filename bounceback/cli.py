"""Command-line interface with one subcommand per job and job parameters exposed as options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from typing import Any

from bounceback.plans.catalog import JOBS
from bounceback.session import build_session
from bounceback.sources.formats import FORMATS
from bounceback.sources.reports import publish

_PREVIEW_ROWS = 40


def main(argv: Sequence[str] | None = None, jobs: Sequence[Callable] = JOBS) -> None:
    """Run the selected job, then publish its result or print a preview."""
    options = vars(build_parser(jobs).parse_args(argv))
    job, result_dir, result_format = map(
        options.pop, ("job", "result_dir", "result_format")
    )
    logging.basicConfig(format="%(message)s")
    logging.getLogger("bounceback").setLevel(logging.INFO)

    result_df = job(build_session(), **options)
    if result_dir:
        publish({job.__name__: result_df}, result_dir, result_format)
    else:
        result_df.show(_PREVIEW_ROWS, truncate=False)


def build_parser(jobs: Sequence[Callable] = JOBS) -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        "bounceback", description="Run one job on Apache Spark."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for job in jobs:
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="folder that holds the input tables")
        subparser.add_argument(
            "--result-dir", help="publish the whole result here, not a preview"
        )
        subparser.add_argument("--result-format", choices=FORMATS, default="parquet")
        for name, parameter in inspect.signature(job).parameters.items():
            if parameter.default is not parameter.empty:
                subparser.add_argument(
                    f"--{name.replace('_', '-')}", **_option(parameter.default)
                )
    return parser


def _option(default: Any) -> dict[str, Any]:
    """Infer the ``add_argument`` keyword arguments from an option's default value."""
    kwargs = {"default": default, "help": "default: %(default)s"}
    if isinstance(default, tuple):
        return {**kwargs, "type": _get_type_converter(default[0]), "nargs": "+"}
    return {**kwargs, "type": _get_type_converter(default)}


def _get_type_converter(value: Any) -> Callable[[str], Any]:
    if isinstance(value, datetime):
        return datetime.fromisoformat
    return str if value is None else type(value)
