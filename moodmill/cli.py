"""Command-line interface with one subcommand per job and an option per numeric or string parameter."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from moodmill.plans import (
    cleaning,
    experiments,
    exploration,
    features,
    ingestion,
    quality,
    rebalancing,
    serving,
    streams,
    tracking,
    training,
)
from moodmill.session import start_session

_JOB_MODULES = (
    ingestion,
    quality,
    cleaning,
    exploration,
    features,
    rebalancing,
    training,
    experiments,
    serving,
    tracking,
    streams,
)
_OPTION_TYPES = {"int": int, "float": float, "str": str, "str | None": str}


def discover_jobs(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public job functions defined in ``modules``, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _JOB_MODULES
) -> None:
    """Run the requested job and show its result or write it to Parquet."""
    options = vars(_build_parser(modules).parse_args(argv))
    job = discover_jobs(modules)[options.pop("job")]
    result_path = options.pop("result")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    result_df = job(start_session(), **options)
    if result_path:
        result_df.write.parquet(result_path)
    else:
        result_df.show(truncate=60)


def _build_parser(modules: Sequence[ModuleType]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="moodmill", description="Text analytics jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument("data_dir", help="the folder of the input tables")
        subparser.add_argument(
            "--result", help="write the result to this new path instead of showing it"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            if parameter.annotation in _OPTION_TYPES:
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    type=_OPTION_TYPES[parameter.annotation],
                    default=parameter.default,
                    help="default: %(default)s",
                )
    return parser
