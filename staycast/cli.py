"""Command-line interface: ``staycast <job> <input folder> [options]``."""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from types import NoneType
from typing import Literal, get_args, get_origin

from pyspark.sql import DataFrame

from staycast.jobs import JOBS
from staycast.session import build_session


@dataclass(frozen=True)
class JobCli:
    """A CLI with one subcommand per job. Each job takes a session, an input directory and any options."""

    program: str
    description: str
    jobs: Mapping[str, Callable[..., DataFrame]]

    def run(self, argv: Sequence[str] | None = None) -> None:
        """Run one job and print the first rows of its result."""
        options = vars(self.parser().parse_args(argv))
        job_name, data_dir, result_path, num_rows = map(
            options.pop, ("job", "data_dir", "result", "show")
        )

        spark = build_session()
        result_df = self.jobs[job_name](spark, data_dir, **options)
        if result_path:
            result_df.write.parquet(result_path)
            result_df = spark.read.parquet(result_path)
        result_df.show(num_rows, truncate=40)

    def parser(self) -> argparse.ArgumentParser:
        """Build a parser with a subcommand per job and an option for each job parameter after the first two."""
        parser = argparse.ArgumentParser(
            prog=self.program, description=self.description
        )
        subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
        for job_name, job in self.jobs.items():
            description = inspect.getdoc(job).replace("``", "")
            subparser = subparsers.add_parser(
                job_name,
                help=description.splitlines()[0],
                description=description,
                formatter_class=argparse.RawDescriptionHelpFormatter,
            )
            subparser.add_argument("data_dir", help="the folder with the input tables")
            for parameter in list(inspect.signature(job).parameters.values())[2:]:
                _add_option(subparser, parameter)
            subparser.add_argument(
                "--result", help="a new folder to write the whole result to, as Parquet"
            )
            subparser.add_argument(
                "--show", type=int, default=20, help="how many result rows to print"
            )
        return parser


CLI = JobCli("staycast", "Hospital stay cohorts and forecasts.", JOBS)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one of the hospital jobs."""
    CLI.run(argv)


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    is_required = parameter.default is parameter.empty
    param_type = parameter.annotation
    if NoneType in get_args(param_type):
        param_type = get_args(param_type)[0]
    is_choice = get_origin(param_type) is Literal
    parser.add_argument(
        "--" + parameter.name.replace("_", "-"),
        type=str if is_choice else param_type,
        choices=get_args(param_type) if is_choice else None,
        required=is_required,
        default=argparse.SUPPRESS,
        help=None if is_required else f"default: {parameter.default!r}",
    )
