"""Command-line interface with one subcommand per job, intended to be called by a scheduler."""

import argparse
import logging
from collections.abc import Sequence

from shelfline.cli.commands import COMMANDS
from shelfline.plans.load import EmptyBatchError
from shelfline.session import build_session
from shelfline.sources.paging import ExtractError
from shelfline.workspace import job_scope

logger = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job. Return exit code 1 if an extract failed or there was nothing to load."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shelfline").setLevel(logging.INFO)
    try:
        with job_scope():
            COMMANDS[args.command].run(build_session(f"shelfline {args.command}"), args)
    except (EmptyBatchError, ExtractError) as error:
        logger.error("%s", error)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shelfline", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, command in COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=command.run.__doc__,
            description=command.run.__doc__,
            epilog=command.epilog,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        for option, settings in command.options.items():
            subparser.add_argument(option, **settings)
    return parser
