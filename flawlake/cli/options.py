"""Shared CLI options and argument parsing helpers."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Iterator
from datetime import date
from functools import partial
from typing import Any

from flawlake.run_date import RunDate
from flawlake.schema import REQUIRED_KEYS, SOURCES


class Option:
    """The arguments of one call to ``add_argument``."""

    def __init__(self, *names: str, **settings: Any) -> None:
        self.names, self.settings = names, settings


class _ParseDateAction(argparse.Action):
    def __call__(
        self,
        parser: argparse.ArgumentParser,
        namespace: argparse.Namespace,
        date_parts: Any,
        *_: object,
    ) -> None:
        try:
            setattr(
                namespace,
                self.dest,
                (
                    RunDate.parse("-".join(date_parts))
                    if date_parts
                    else RunDate.yesterday()
                ),
            )
        except ValueError:
            parser.error(f"{' '.join(date_parts)} is not a date")


def name_list(text: str) -> list[str]:
    """Parse a comma-separated list such as ``a,b,c``."""
    return [name for name in text.split(",") if name]


def assignment(text: str) -> tuple[str, str]:
    """Parse a ``key=value`` pair."""
    key, value = text.split("=", 1)
    return key, value


def get_parameter_defaults(func: Callable[..., object]) -> dict[str, Any]:
    """Return a function's default values, keyed by parameter name."""
    parameters = inspect.signature(func).parameters.values()
    return {
        parameter.name: parameter.default
        for parameter in parameters
        if parameter.default is not parameter.empty
    }


def options_from_signature(func: Callable[..., object]) -> Iterator[Option]:
    """Yield a CLI option for each optional parameter of a function, inferring its type from the default."""
    for name, default in get_parameter_defaults(func).items():
        flag = f"--{name.replace('_', '-')}"
        if not any(flag in option.names for option in COMMON):
            yield Option(
                flag,
                type=partial(_parse_as_type_of, default),
                default=default,
                help="by default %(default)s",
            )


def _parse_as_type_of(example: Any, text: str) -> Any:
    if isinstance(example, RunDate):
        return RunDate.parse(text)
    if isinstance(example, date):
        return type(example).fromisoformat(text)
    if isinstance(example, tuple):
        return tuple(_parse_as_type_of(example[0], part) for part in name_list(text))
    return type(example)(text)


_LAYOUT_HELP = "laid out as SOURCE/YYYY/MM/DD/FILE"

COMMON = (
    Option(
        "--lake",
        "--data",
        required=True,
        metavar="ROOT",
        help="the folder that holds the tables",
    ),
    Option(
        "--table-format",
        default="",
        help="the file format of the published tables; by default parquet",
    ),
    Option("--master", help="the Spark master, unless spark-submit names it"),
    Option(
        "--conf",
        type=assignment,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    ),
)
DATE = Option(
    "date",
    nargs="*",
    action=_ParseDateAction,
    help="YEAR MONTH DAY or YYYY-MM-DD; by default yesterday, in UTC",
)
DATE_RANGE = (
    Option(
        "--first-day",
        type=date.fromisoformat,
        default=date.min,
        help="leave the earlier days unread",
    ),
    Option(
        "--last-day",
        type=date.fromisoformat,
        default=date.max,
        help="leave the later days unread",
    ),
)
ALL_DAYS = Option(
    "--all-days", action="store_true", help="take every day instead of one"
)
ARCHIVES = Option(
    "--archives", required=True, metavar="FOLDER", help=f"the ZIP files, {_LAYOUT_HELP}"
)
FILES = Option(
    "--files",
    metavar="FOLDER",
    help=f"read loose JSON files, {_LAYOUT_HELP}, instead of the lake's zone",
)
LOOSE_FILES = Option(
    "--files", required=True, metavar="FOLDER", help=f"the JSON files, {_LAYOUT_HELP}"
)
ZONE_FILES = Option(
    "--files",
    required=True,
    metavar="FOLDER",
    help=f"the ZIP and JSON files, {_LAYOUT_HELP}",
)
FEEDS = Option(
    "--sources",
    type=name_list,
    default=SOURCES,
    help=f"the feeds to load; by default {','.join(SOURCES)}",
)
REQUIRED = Option(
    "--required",
    type=name_list,
    default=REQUIRED_KEYS,
    help=f"keys to demand; by default {','.join(REQUIRED_KEYS)}",
)
FORMAT = Option(
    "--format",
    default="parquet",
    help="any format that the session supports; by default parquet",
)
RESULT_OUTPUT = (
    Option("--rows", type=int, default=100, help="how many rows to print"),
    Option(
        "--output",
        metavar="FOLDER",
        help="write all rows to this new folder instead of printing",
    ),
    FORMAT,
)
