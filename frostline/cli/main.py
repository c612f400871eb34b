"""CLI argument parsing. Each command function's docstring is its help text; keyword-only parameters become options."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from frostline.cli import relational, shared, stores
from frostline.cli.config import Run, load_config
from frostline.errors import ArchiveError
from frostline.plans.entity import DocumentSchema, Entity, ItemSchema
from frostline.plans.windows import parse_instant
from frostline.session import get_session
from frostline.sources.storage import write_files

log = logging.getLogger("frostline")

COMMANDS = {
    Entity: relational.COMMANDS,
    ItemSchema: stores.ITEM_COMMANDS,
    DocumentSchema: stores.DOCUMENT_COMMANDS,
}
OPTION_PARSERS = {datetime: parse_instant, date: date.fromisoformat}
MAX_DISPLAY_ROWS = 50


def _build_feed_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "frostline", description="Archive, verify, purge and report on one feed."
    )
    parser.add_argument(
        "--run-time",
        type=parse_instant,
        help="the time to count retention from; by default now",
    )
    parser.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of showing its top",
    )
    parser.add_argument("feed", help="the feed's TOML file")
    parser.add_argument(
        "command",
        nargs=argparse.REMAINDER,
        help="a command and its options; --help lists them",
    )
    return parser


def _add_options(parser: argparse.ArgumentParser, command: Callable) -> None:
    for param in inspect.signature(command, eval_str=True).parameters.values():
        flag = "--" + param.name.replace("_", "-")
        param_type = (*get_args(param.annotation), param.annotation)[0]
        if param_type is bool:
            parser.add_argument(flag, action="store_true")
        elif param.kind is param.KEYWORD_ONLY:
            required = param.default is param.empty
            parser.add_argument(
                flag,
                type=OPTION_PARSERS.get(param_type, param_type),
                required=required,
                default=param.default,
            )


def _build_command_parser(
    config_path: str, commands: Sequence[Callable]
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(f"frostline {config_path}")
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)
    for command in commands:
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__
        )
        subparser.set_defaults(command=command)
        _add_options(subparser, command)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command. The exit code is 1 for an ``ArchiveError`` and 2 for invalid arguments or feed config."""
    parser = _build_feed_parser()
    args = parser.parse_args(argv)
    try:
        config = load_config(args.feed)
    except (OSError, ValueError) as error:
        parser.error(str(error))
    commands = [*COMMANDS[type(config.declaration)], *shared.COMMANDS]
    options = vars(_build_command_parser(args.feed, commands).parse_args(args.command))
    command = options.pop("command")

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        result = command(
            Run(spark or get_session(), config, args.run_time or datetime.now(UTC)),
            **options,
        )
    except ArchiveError as error:
        log.error("%s", error)
        return 1
    if not isinstance(result, DataFrame):
        print(result)
    elif args.output:
        write_files(result, args.output)
    else:
        result.show(MAX_DISPLAY_ROWS, truncate=False)
    return 0
