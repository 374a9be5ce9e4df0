"""Command-line interface with one subcommand per job. Results are printed as JSON lines."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from talkdex.cli import answers, jobs, streams
from talkdex.session import get_session


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands registered."""
    parser = argparse.ArgumentParser(
        "talkdex", description="Make audio shows searchable."
    )
    subcommands = parser.add_subparsers(required=True, metavar="command")
    for module in (jobs, streams, answers):
        module.command.add_to(subcommands)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand in a session configured by ``spark-submit`` or Spark's defaults."""
    args = build_parser().parse_args(argv)
    args.run(get_session(), args)
