"""Command-line interface: ``python -m halfstar <job> <data_dir> [options]``."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from halfstar.plans import (
    analysis,
    context,
    deployment,
    diagnostics,
    effects,
    evaluation,
    factor_variants,
    factors,
    neighbours,
    preparation,
    profiling,
    recommendations,
    studies,
    tuning,
    uncertainty,
    updates,
)
from halfstar.session import build_session
from halfstar.streaming import ingest, monitoring, serving, shifts

EXPORT_FORMATS = ("parquet", "csv", "json", "orc")

_JOB_MODULES = (
    analysis,
    preparation,
    profiling,
    effects,
    tuning,
    factors,
    factor_variants,
    evaluation,
    studies,
    deployment,
    diagnostics,
    uncertainty,
    context,
    neighbours,
    recommendations,
    updates,
    ingest,
    monitoring,
    shifts,
    serving,
)


def discover_jobs(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return jobs by name: the modules' public functions whose first parameter is ``spark``."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(member).parameters)) == "spark"
    }


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _JOB_MODULES
) -> None:
    """Run the selected job and show or export its result."""
    options = vars(_build_parser(modules).parse_args(argv))
    job, master, export_dir, file_format = map(
        options.pop, ("job", "master", "export", "format")
    )
    spark_conf = dict(setting.split("=", 1) for setting in options.pop("conf"))
    result = discover_jobs(modules)[job](build_session(master, spark_conf), **options)
    if export_dir:
        result.write.format(file_format).options(header=True, escape='"').save(
            export_dir
        )
    else:
        result.show(truncate=60)


def _build_parser(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("halfstar", description="Analytics jobs on Spark.")
    commands = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        command = commands.add_parser(name, help=summary, description=description)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            if parameter.default is parameter.empty:
                command.add_argument(parameter.name)
            else:
                flag = "--" + parameter.name.replace("_", "-")
                default = parameter.default
                value, nargs = (
                    (default[0], "+") if isinstance(default, tuple) else (default, None)
                )
                arg_type = str if value is None else type(value)
                command.add_argument(flag, type=arg_type, nargs=nargs, default=default)
        command.add_argument(
            "--master", help="the Spark master, unless spark-submit names it"
        )
        command.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE")
        command.add_argument("--export", help="write the result to this new folder")
        command.add_argument(
            "--format", choices=EXPORT_FORMATS, default=EXPORT_FORMATS[0]
        )
    return parser
