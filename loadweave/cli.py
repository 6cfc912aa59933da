"""Command-line interface: ``python -m loadweave <job> <folder> [options]``.

Each job's options are derived from its function's keyword parameters, and its help text from the docstring.
"""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from loadweave.errors import DataError
from loadweave.plans import (
    backtest,
    decisions,
    deliveries,
    districts,
    evaluation,
    exports,
    extension,
    gcn,
    gcn_grid,
    graph_inputs,
    interchange,
    label_schemes,
    load_models,
    loads,
    mirror,
    network,
    preparation,
    repair,
    run_logs,
    similarity,
    study,
    tabular,
    topology,
    trees,
)
from loadweave.session import build_session
from loadweave.streaming import closed_hours, forecasts, predictions
from loadweave.streaming import exports as live_exports
from loadweave.streaming import loads as live_loads

_MODULES = (
    *(
        exports,
        preparation,
        label_schemes,
        extension,
        mirror,
        interchange,
        loads,
        repair,
        network,
        deliveries,
    ),
    *(
        similarity,
        topology,
        graph_inputs,
        tabular,
        trees,
        load_models,
        backtest,
        gcn,
        gcn_grid,
        districts,
    ),
    *(
        evaluation,
        decisions,
        run_logs,
        study,
        live_exports,
        live_loads,
        closed_hours,
        forecasts,
        predictions,
    ),
)


def discover_jobs(
    modules: Sequence[ModuleType] = _MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions that take a SparkSession and return a DataFrame, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and "spark" in function.__annotations__
        and function.__annotations__.get("return") is DataFrame
    }


def _add_parameter(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    required = parameter.default is parameter.empty
    flag = "--" + parameter.name.replace("_", "-")
    if required and parameter.kind is not parameter.KEYWORD_ONLY:
        subparser.add_argument(parameter.name)
    elif parameter.annotation is bool:
        subparser.add_argument(flag, action="store_true")
    else:
        subparser.add_argument(
            flag,
            type=(typing.get_args(parameter.annotation) or [parameter.annotation])[0],
            nargs="+" if typing.get_origin(parameter.annotation) is Sequence else None,
            required=required,
            default=None if required else parameter.default,
            help=None if required else "default: %(default)s",
        )


def build_parser(modules: Sequence[ModuleType] = _MODULES) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="loadweave", description="Run one job on the tables of a folder."
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="N",
        help="result rows to print (default: 20)",
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, function in discover_jobs(modules).items():
        doc = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            _add_parameter(subparser, parameter)
        subparser.add_argument(
            "--save-result", metavar="PATH", help="write the result to this new folder"
        )
        subparser.add_argument(
            "--result-format", choices=["parquet", "csv", "json"], default="parquet"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _MODULES
) -> None:
    """Run one job, optionally save its result, and print the first rows."""
    options = vars(build_parser(modules).parse_args(argv))
    job, n_rows, path, file_format = (
        options.pop(name) for name in ("job", "show", "save_result", "result_format")
    )
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("loadweave").setLevel(logging.INFO)
    try:
        result = discover_jobs(modules)[job](build_session(), **options)
    except (DataError, FileNotFoundError) as error:
        raise SystemExit(f"{job}: {error}") from error
    if path:
        result.write.save(path, file_format, header=True)
        result = result.sparkSession.read.load(
            path, file_format, result.schema, header=True
        )
    result.show(n_rows)
