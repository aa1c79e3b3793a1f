"""The ``pulseloom`` CLI, with one subcommand per job."""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence

import pulseloom
from pulseloom.cli.commands import COMMANDS
from pulseloom.session import build_session
from pulseloom.sources.namespaces import SourceError


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, using each handler's docstring as its subcommand's help text."""
    parser = argparse.ArgumentParser(prog="pulseloom", description=pulseloom.__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, *argument_groups) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for add_arguments in argument_groups:
            add_arguments(subparser)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code."""
    args = build_parser().parse_args(argv)
    try:
        args.run(build_session(f"pulseloom-{args.command}"), args)
    except SourceError as error:
        print(f"pulseloom: {error}", file=sys.stderr)
        return 1
    return 0
