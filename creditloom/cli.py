"""Command-line interface: ``python -m creditloom <job> --input FOLDER [--output FOLDER]``."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from datetime import datetime
from types import ModuleType

from pyspark.sql import DataFrame

from creditloom import plans, streaming
from creditloom.session import get_session
from creditloom.settings import DEFAULTS, load_settings
from creditloom.sources.output import OutputFolder

Job = Callable[..., DataFrame]


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return a module's public functions whose required parameters are ``(spark, data_dir)``, excluding readers."""
    jobs = {}
    for name, function in inspect.getmembers(module, inspect.isfunction):
        parameters = inspect.signature(function).parameters.values()
        required = [
            parameter.name
            for parameter in parameters
            if parameter.default is parameter.empty
        ]
        if required == ["spark", "data_dir"] and not name.startswith(("_", "read_")):
            jobs[name] = function
    return jobs


def find_jobs() -> dict[str, Job]:
    """Discover all jobs in the ``plans`` and ``streaming`` packages."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= get_module_jobs(importlib.import_module(module_info.name))
    return dict(sorted(jobs.items()))


def build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(
        prog="creditloom", description="Run a job on Apache Spark."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("%", "%%")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--input",
            required=True,
            help="folder that holds the input tables as <name>.parquet",
        )
        subparser.add_argument(
            "--output", help="folder for the job's outputs; without it, nothing is kept"
        )
        subparser.add_argument(
            "--settings", help="TOML file of settings that differ from the defaults"
        )
        subparser.add_argument(
            "--run-time", type=datetime.fromisoformat, help="such as 2025-12-31T18:00"
        )
        subparser.set_defaults(job=job)
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run one of ``jobs`` (the credit-risk jobs by default) and show the first rows of its result.

    ``--output`` is passed to jobs that accept ``output_dir``. For other jobs, the result is written to
    ``results/<job>`` under that directory.
    """
    args = build_parser(jobs or find_jobs()).parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    settings = load_settings(args.settings) if args.settings else DEFAULTS
    if args.run_time:
        settings = replace(settings, run_time=args.run_time)

    spark, job = get_session(), args.job
    job_params = inspect.signature(job).parameters
    options = {"output_dir": args.output, "settings": settings}
    result_df = job(
        spark,
        args.input,
        **{name: value for name, value in options.items() if name in job_params},
    )
    if args.output and "output_dir" not in job_params:
        result_df = OutputFolder(spark, args.output).store(
            f"results/{job.__name__}", result_df
        )
    result_df.show()
