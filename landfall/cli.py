"""Command-line interface: ``landfall <job> <arguments>`` runs a job; ``landfall list`` lists jobs.

Required job parameters become positional arguments, and the rest become options.
"""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from types import NoneType, UnionType

from landfall.jobs import JOBS, JOBS_BY_AREA
from landfall.operators.checks import DataQualityError
from landfall.session import session_builder

log = logging.getLogger(__name__)

_ARGUMENT_PARSERS = {str: str, int: int, float: float, date: date.fromisoformat}


class _AddPair(argparse.Action):
    """Collect repeated ``--option NAME=VALUE`` arguments into a dict."""

    def __call__(self, parser, namespace, text, option_string=None) -> None:
        name, separator, value = text.partition("=")
        if not separator:
            parser.error(f"{option_string} takes NAME=VALUE, not {text}")
        setattr(
            namespace, self.dest, {**(getattr(namespace, self.dest) or {}), name: value}
        )


def summary(job: Callable) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(job).splitlines()[0]


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="landfall", description=__doc__.replace("``", "'")
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    subparsers.add_parser("list", description="Name all jobs and say what they do.")
    for name, job in JOBS.items():
        command = subparsers.add_parser(
            name, description=inspect.getdoc(job).replace("``", "'")
        )
        for parameter in _get_job_parameters(job):
            _add_argument(command, parameter)
        command.add_argument(
            "--save", metavar="FOLDER", help="store the result there as Parquet"
        )
        command.add_argument(
            "--show", metavar="ROWS", type=int, default=20, help="default: 20"
        )
    return parser


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    """Return a job's parameters, excluding the leading ``SparkSession``."""
    return list(inspect.signature(job).parameters.values())[1:]


def _add_argument(
    command: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    arg_type = parameter.annotation
    if isinstance(arg_type, UnionType):
        (arg_type,) = set(typing.get_args(arg_type)) - {NoneType}
    option = "--" + parameter.name.replace("_", "-")
    if parameter.default is parameter.empty:
        command.add_argument(parameter.name, type=_ARGUMENT_PARSERS[arg_type])
    elif arg_type is bool:
        command.add_argument(option, action="store_true")
    elif typing.get_origin(arg_type) is Mapping:
        command.add_argument(
            option, action=_AddPair, metavar="NAME=VALUE", help="may be repeated"
        )
    else:
        help_text = None if parameter.default is None else "default: %(default)s"
        command.add_argument(
            option,
            type=_ARGUMENT_PARSERS[arg_type],
            default=parameter.default,
            help=help_text,
        )


def _print_jobs() -> None:
    for area, jobs in JOBS_BY_AREA.items():
        print(area)
        for job in jobs:
            print(f"  {job.__name__:34}{summary(job)}")


def main(argv: Sequence[str] | None = None) -> int:
    """Run the job specified in ``argv``. Return exit code 1 if a data quality check fails."""
    args = build_parser().parse_args(argv)
    if args.job == "list":
        _print_jobs()
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("landfall").setLevel(logging.INFO)
    job = JOBS[args.job]
    spark = session_builder(f"landfall {args.job}").getOrCreate()
    try:
        result_df = job(
            spark, **{p.name: getattr(args, p.name) for p in _get_job_parameters(job)}
        )
    except DataQualityError as exc:
        log.error("%s", exc)
        return 1
    if args.save:
        result_df.write.parquet(args.save)
        result_df = spark.read.schema(result_df.schema).parquet(args.save)
    if args.show:
        result_df.show(args.show, truncate=40)
    return 0
