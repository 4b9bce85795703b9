"""Command-line interface: ``python -m spendcast <job> <data_dir> [options]``.

Each job in ``spendcast.plans`` is exposed as a subcommand, with its keyword parameters as options.
"""

import argparse
import dataclasses
import inspect
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from spendcast.models.targets import NotEnoughDataError
from spendcast.models.trees import MAX_NODES_SETTING, ModelsTooLargeError
from spendcast.plans import (
    customers,
    end_to_end,
    explanation,
    features,
    ingestion,
    ledger,
    monitoring,
    scoring,
    streams,
    training,
)
from spendcast.session import build_session
from spendcast.sources.purchase_log import MalformedLogError

_MODULES = (
    end_to_end,
    ingestion,
    ledger,
    customers,
    features,
    training,
    scoring,
    explanation,
    monitoring,
    streams,
)


def discover_jobs(
    modules: Sequence[ModuleType] = _MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    """Return the job's parameters, excluding the leading SparkSession."""
    return list(inspect.signature(job).parameters.values())[1:]


def _add_option(parser: argparse.ArgumentParser, name: str, default: object) -> None:
    flag = f"--{name.replace('_', '-')}"
    if default is inspect.Parameter.empty:
        parser.add_argument(name)
    elif default is None:
        parser.add_argument(flag)
    elif default is False:
        parser.add_argument(flag, action="store_true")
    elif dataclasses.is_dataclass(default):
        for field, value in dataclasses.asdict(default).items():
            _add_option(parser, field, value)
    elif isinstance(default, tuple):
        parser.add_argument(
            flag,
            type=type(default[0]),
            nargs="+",
            default=default,
            help="default: %(default)s",
        )
    else:
        parser.add_argument(
            flag, type=type(default), default=default, help="default: %(default)s"
        )


def parse_arguments(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _MODULES
) -> argparse.Namespace:
    parser = argparse.ArgumentParser(
        prog="spendcast", description="Customer-value analytics on purchase logs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        for parameter in _get_job_parameters(job):
            _add_option(subparser, parameter.name, parameter.default)
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result as a new Parquet table"
        )
        subparser.add_argument(
            "--local-cores", type=int, help="run on this many cores of this machine"
        )
        subparser.add_argument(
            "--max-model-nodes",
            type=int,
            help="the most tree nodes that the job may hold at once",
        )
    return parser.parse_args(argv)


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the selected job, then save its result or show the first rows."""

    def resolve_argument(parameter: inspect.Parameter) -> object:
        if dataclasses.is_dataclass(parameter.default):
            fields = dataclasses.asdict(parameter.default)
            return dataclasses.replace(
                parameter.default, **{name: getattr(args, name) for name in fields}
            )
        return getattr(args, parameter.name)

    if args.max_model_nodes is not None:
        spark.conf.set(MAX_NODES_SETTING, args.max_model_nodes)
    result_df = args.job(spark, *map(resolve_argument, _get_job_parameters(args.job)))
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(truncate=False)


def main(modules: Sequence[ModuleType] = _MODULES) -> None:
    args = parse_arguments(modules=modules)
    with build_session(args.local_cores) as spark:
        try:
            run(spark, args)
        except (
            FileNotFoundError,
            MalformedLogError,
            ModelsTooLargeError,
            NotEnoughDataError,
        ) as error:
            raise SystemExit(f"spendcast: {error}") from error
