"""The ``flawlake`` CLI, with one subcommand per job. This is the only entry point a scheduler needs."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from flawlake.cli import options
from flawlake.cli.commands import COMMANDS, Command, query
from flawlake.plans.catalog import QUERIES
from flawlake.session import build_session, scoped_settings
from flawlake.sources.lake import TABLE_FORMAT_SETTING, Lake
from flawlake.sources.scratch import tidy_scratch

log = logging.getLogger("flawlake")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code. On failure, log the exception and return 1."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        spark = build_session(args.master, dict(args.conf))
        format_settings = (
            {TABLE_FORMAT_SETTING: args.table_format} if args.table_format else {}
        )
        with tidy_scratch(), scoped_settings(spark, format_settings):
            args.run(Lake(spark, args.lake), args)
    except Exception:
        log.exception("%s failed", args.command)
        return 1
    log.info("%s finished", args.command)
    return 0


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="flawlake",
        description="Load and query vulnerability advisories with Spark.",
    )
    subcommands = parser.add_subparsers(
        dest="command", required=True, metavar="COMMAND"
    )
    for command, command_options in COMMANDS.items():
        _configure_subparser(
            subcommands.add_parser(**_subcommand_metadata(command)),
            command,
            command_options,
        )
    query_subcommands = subcommands.add_parser(
        **_subcommand_metadata(query)
    ).add_subparsers(dest="query", required=True, metavar="NAME")
    for query_func in QUERIES.values():
        _configure_subparser(
            query_subcommands.add_parser(**_subcommand_metadata(query_func)),
            query,
            [*options.options_from_signature(query_func), *options.RESULT_OUTPUT],
        )
    return parser


def _subcommand_metadata(func: Callable[..., object]) -> dict[str, str]:
    docstring = (inspect.getdoc(func) or "").replace("``", "")
    return {
        "name": func.__name__,
        "help": docstring.partition("\n")[0],
        "description": docstring,
    }


def _configure_subparser(
    parser: argparse.ArgumentParser,
    command: Command,
    command_options: Sequence[options.Option],
) -> None:
    parser.set_defaults(run=command)
    for option in (*command_options, *options.COMMON):
        parser.add_argument(*option.names, **option.settings)
