"""Run a crashlake job."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from typing import get_args

from crashlake.jobs import COMMANDS
from crashlake.scratch import scratch_scope
from crashlake.session import build_session


def _add_job_subparser(subparsers, job: Callable) -> None:
    """Register ``job`` as a subcommand, deriving its options from the function signature."""
    description = inspect.getdoc(job)
    subparser = subparsers.add_parser(
        job.__name__, help=description.splitlines()[0], description=description
    )
    _spark, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        value_type = next(iter(get_args(parameter.annotation)), parameter.annotation)
        option = f"--{parameter.name.replace('_', '-')}"
        if value_type is bool:
            subparser.add_argument(
                option, action=argparse.BooleanOptionalAction, default=parameter.default
            )
        elif parameter.default is parameter.empty:
            subparser.add_argument(option, type=value_type, required=True)
        else:
            subparser.add_argument(
                option,
                type=value_type,
                default=parameter.default,
                help="default: %(default)s",
            )
    subparser.add_argument(
        "--save",
        metavar="NEW_FOLDER",
        help="write the result as Parquet instead of showing it",
    )
    subparser.add_argument(
        "--master", help="the Spark master, if spark-submit does not set it"
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="crashlake", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for job in COMMANDS.values():
        _add_job_subparser(subparsers, job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job = COMMANDS[options.pop("job")]
    save_path = options.pop("save")
    master = options.pop("master")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("crashlake").setLevel(logging.INFO)

    spark = build_session(master)
    with scratch_scope():
        result = job(spark, **options)
        if save_path:
            result.write.parquet(save_path)
        else:
            result.show(truncate=60)
