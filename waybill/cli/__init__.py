"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence

from waybill.cli import analysis, service, store, warehouse
from waybill.cli.arguments import add_argument
from waybill.session import build_session

COMMANDS = (*store.COMMANDS, *warehouse.COMMANDS, *service.COMMANDS, *analysis.COMMANDS)


def build_parser() -> argparse.ArgumentParser:
    """Build the parser from command signatures, skipping ``spark``. Keyword-only parameters become options."""
    parser = argparse.ArgumentParser(
        prog="waybill", description="Spark jobs for the data of a delivery fleet."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        summary = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        _, *parameters = inspect.signature(command).parameters.values()
        for parameter in parameters:
            add_argument(
                subparser,
                parameter.name,
                is_option=parameter.kind is parameter.KEYWORD_ONLY,
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the selected command and return its exit code."""
    args = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("waybill").setLevel(logging.INFO)
    return args.pop("command")(build_session(), **args) or 0
