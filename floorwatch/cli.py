"""Command-line interface: one subcommand per job, and `query NAME` for each predefined query."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from types import ModuleType

from pyspark.errors import AnalysisException

from floorwatch import commands
from floorwatch.models.store import ModelNotFoundError
from floorwatch.queries import (
    dashboard,
    drift,
    messages,
    outliers,
    readings,
    scoring,
    series,
    streams,
    tables,
    training,
)
from floorwatch.session import build_session

QUERY_MODULES = (
    messages,
    readings,
    outliers,
    tables,
    training,
    scoring,
    drift,
    series,
    dashboard,
    streams,
)
CONVERTERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}


def get_public_functions(module: ModuleType) -> dict[str, Callable]:
    """Return the public functions defined in the module, keyed by name."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser from the command and query signatures and docstrings."""
    parser = argparse.ArgumentParser(prog="floorwatch", description=commands.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, function in get_public_functions(commands).items():
        _add_command(subparsers.add_parser, name.replace("_", "-"), function)
    query_parser = subparsers.add_parser(
        "query", help="Run a ready-made query on a folder of tables."
    )
    query_subparsers = query_parser.add_subparsers(required=True, metavar="NAME")
    for module in QUERY_MODULES:
        for name, function in get_public_functions(module).items():
            _add_command(query_subparsers.add_parser, name, function)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and show or save the resulting DataFrame, if any."""
    parser = build_parser()
    args = vars(parser.parse_args(argv))
    function, save_to, num_rows = (
        args.pop(name) for name in ("function", "save_to", "show")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("floorwatch").setLevel(logging.INFO)
    try:
        result = function(build_session(), **args)
    except (AnalysisException, ModelNotFoundError, ValueError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
    if result is not None and save_to:
        result.write.parquet(save_to)
    elif result is not None:
        result.show(num_rows, truncate=False)


def _add_command(add_parser: Callable, name: str, function: Callable) -> None:
    description = inspect.getdoc(function)
    summary = description.splitlines()[0].replace("%", "%%")
    subparser = add_parser(name, help=summary, description=description)
    subparser.set_defaults(function=function)
    for parameter in list(inspect.signature(function).parameters.values())[1:]:
        flag = f"--{parameter.name.replace('_', '-')}"
        annotation = parameter.annotation
        converter = CONVERTERS.get(annotation, annotation)
        if annotation is bool:
            subparser.add_argument(flag, action="store_true")
        elif annotation == Sequence[str]:
            subparser.add_argument(flag, nargs="*", default=(), metavar="KEY=VALUE")
        elif parameter.default is parameter.empty:
            subparser.add_argument(flag, type=converter, required=True)
        else:
            help_text = "default: %(default)s" if parameter.default else None
            subparser.add_argument(
                flag, type=converter, default=parameter.default, help=help_text
            )
    subparser.add_argument(
        "--save-to", help="new folder for the resulting table, as Parquet"
    )
    subparser.add_argument(
        "--show", type=int, default=20, help="rows to print when not saving"
    )
