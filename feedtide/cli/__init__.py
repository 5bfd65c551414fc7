"""Command-line interface with one subcommand per job."""

import logging
from collections.abc import Sequence

from feedtide.cli.arguments import build_parser
from feedtide.cli.context import Context
from feedtide.session import build_session
from feedtide.storage.scratch import clear_scratch
from feedtide.streaming.progress import ProgressListener


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job. Exceptions propagate, so a failed job exits with a non-zero status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("feedtide").setLevel(logging.INFO)
    with build_session(f"feedtide {args.command}", dict(args.conf)) as spark:
        spark.streams.addListener(ProgressListener())
        try:
            args.run(Context(spark, args))
        finally:
            clear_scratch()
