"""Command-line interface: ``trovemart JOB ARGUMENTS``. Each job in :mod:`trovemart.plans` is a subcommand."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from trovemart.plans import (
    documents,
    geography,
    graph,
    increments,
    models,
    operations,
    published,
    reports,
    streams,
    warehouse,
)
from trovemart.session import build_session

Job = Callable[..., DataFrame]


class _Pairs(argparse.Action):
    """Parse ``NAME=VALUE`` arguments into a dictionary."""

    def __call__(self, parser, namespace, values, option_string=None):
        if not all("=" in pair for pair in values):
            parser.error(f"{option_string} takes NAME=VALUE pairs")
        setattr(namespace, self.dest, dict(pair.split("=", 1) for pair in values))


# argparse options for each parameter type annotation. All other types are parsed as strings.
_ARGUMENT_KINDS = {
    "bool": {"action": argparse.BooleanOptionalAction},
    "int": {"type": int},
    "float": {"type": float},
    "Mapping[str, str]": {"action": _Pairs, "nargs": "+", "metavar": "NAME=VALUE"},
}


def get_all_jobs() -> dict[str, Job]:
    """Return all jobs, keyed by name."""
    return discover_jobs(
        operations,
        warehouse,
        increments,
        published,
        reports,
        graph,
        documents,
        geography,
        streams,
        models,
    )


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving its arguments from the job's signature."""
    parser = argparse.ArgumentParser(
        prog="trovemart", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in (jobs or get_all_jobs()).items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            arg_options = _ARGUMENT_KINDS.get(parameter.annotation, {})
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name, **arg_options)
            else:
                flag = f"--{parameter.name.replace('_', '-')}"
                subparser.add_argument(
                    flag,
                    default=parameter.default,
                    help="default: %(default)s",
                    **arg_options,
                )
        run_options = subparser.add_argument_group("running")
        run_options.add_argument(
            "--master", help="the Spark master, unless spark-submit gives one"
        )
        run_options.add_argument(
            "--output",
            help="write the result to this new folder instead of showing its start",
        )
        run_options.add_argument(
            "--output-format", choices=("parquet", "csv", "json"), default="parquet"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run the job specified on the command line and show or write its result."""
    jobs = jobs or get_all_jobs()
    args = vars(build_parser(jobs).parse_args(argv))
    job_name, master, output_path, output_format = map(
        args.pop, ("job", "master", "output", "output_format")
    )
    logging.basicConfig(format="%(message)s")
    logging.getLogger("trovemart").setLevel(logging.INFO)
    result = jobs[job_name](build_session(master), **args)
    if output_path:
        result.write.save(output_path, output_format, header=True, escape='"')
    else:
        result.show(truncate=40)
