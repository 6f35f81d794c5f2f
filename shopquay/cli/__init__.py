"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from shopquay.cli import analyzing, checking, landing, streams
from shopquay.cli.options import UsageError, key_and_value
from shopquay.quality.validation import QualityError
from shopquay.session import build_session

logger = logging.getLogger(__name__)


def build_parser() -> argparse.ArgumentParser:
    """Build the parser for all subcommands, reading defaults from the environment at call time."""
    parser = argparse.ArgumentParser(
        prog="shopquay",
        description="Land, check and analyse a web shop's data with Spark.",
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=key_and_value,
        metavar="KEY=VALUE",
        help="a Spark setting; may be repeated",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for module in (landing, analyzing, checking, streams):
        module.register(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job. The exit status is 0 on success, 1 if data failed a check, 2 for bad usage."""
    parser = build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("shopquay").setLevel(logging.INFO)
    spark = build_session(f"shopquay {options.command}", dict(options.conf))
    try:
        return options.run(spark, options) or 0
    except UsageError as error:
        parser.error(str(error))
    except QualityError as error:
        logger.error("%s", error)
        return 1
