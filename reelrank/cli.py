"""CLI that exposes each ``reelrank.plans`` job as a subcommand with its parameters as options."""

import argparse
import dataclasses
import inspect
import logging
import typing
from collections.abc import Callable, Iterator, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from reelrank.plans import (
    auditing,
    candidates,
    embedding,
    enrichment,
    evaluation,
    exchange,
    exploration,
    features,
    feed,
    ingestion,
    recommendation,
    serving,
    sketching,
    splitting,
)
from reelrank.session import build_session
from reelrank.sources.filesystem import exists
from reelrank.sources.scratch import scratch_scope

JOB_MODULES = (
    ingestion,
    exchange,
    auditing,
    exploration,
    sketching,
    feed,
    enrichment,
    embedding,
    splitting,
    features,
    recommendation,
    serving,
    candidates,
    evaluation,
)


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> Iterator[Callable[..., DataFrame]]:
    """Yield the public functions defined in the job modules."""
    for module in modules:
        for name, member in vars(module).items():
            is_module_function = (
                inspect.isfunction(member) and member.__module__ == module.__name__
            )
            if is_module_function and not name.startswith("_"):
                yield member


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(
        prog="reelrank", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for job in discover_jobs(modules):
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        _add_options(subparser, job)
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="write the result there as Parquet instead of showing it",
        )
    return parser


def _get_cli_parameters(target: Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(target).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.annotation is not SparkSession
    ]


def _add_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    """Add one option per job parameter, expanding dataclasses into one option per field."""
    for parameter in _get_cli_parameters(job):
        param_type = parameter.annotation
        if dataclasses.is_dataclass(param_type):
            group = parser.add_argument_group(
                parameter.name, inspect.getdoc(param_type)
            )
            defaults = dataclasses.asdict(parameter.default)
            options = [
                field.replace(default=defaults[field.name])
                for field in _get_cli_parameters(param_type)
            ]
        else:
            group, options = parser, [parameter]
        for option in options:
            group.add_argument(
                f"--{option.name.replace('_', '-')}", **_build_option_kwargs(option)
            )


def _build_option_kwargs(parameter: inspect.Parameter) -> dict:
    value_type, *_ = typing.get_args(parameter.annotation) or [parameter.annotation]
    if value_type is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif typing.get_origin(parameter.annotation) is Sequence:
        kwargs = {"type": value_type, "nargs": "+"}
    else:
        kwargs = {"type": value_type}
    # Require output_dir: without it a job writes to scratch space, which is deleted on exit.
    if parameter.default is parameter.empty or parameter.name == "output_dir":
        return kwargs | {"required": True}
    return kwargs | {"default": parameter.default, "help": "default: %(default)s"}


def _build_call_kwargs(target: Callable, args: argparse.Namespace) -> dict:
    """Convert parsed options to keyword arguments for a job or a settings dataclass."""
    kwargs = {}
    for parameter in _get_cli_parameters(target):
        param_type = parameter.annotation
        if dataclasses.is_dataclass(param_type):
            kwargs[parameter.name] = param_type(**_build_call_kwargs(param_type, args))
        else:
            kwargs[parameter.name] = getattr(args, parameter.name)
    return kwargs


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the selected job, save or show its result, and clean up its intermediate tables."""
    if args.save and exists(spark, args.save):
        raise FileExistsError(f"cannot save to {args.save}, which exists already")
    with scratch_scope(spark):
        result = args.job(spark, **_build_call_kwargs(args.job, args))
        if args.save:
            result.write.parquet(args.save)
        else:
            result.show(truncate=60)


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    """Parse arguments, configure logging and run one job in its own Spark session."""
    args = build_parser(modules).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("reelrank").setLevel(logging.INFO)
    with build_session(f"reelrank {args.job.__name__}") as spark:
        run(spark, args)
