"""Argument parsing for the CLI subcommands."""

from argparse import ArgumentParser, ArgumentTypeError, RawDescriptionHelpFormatter
from collections.abc import Callable
from datetime import date

from feedtide.cli import commands
from feedtide.jobs.expiry import RETENTION_DAYS
from feedtide.ml.selection import L2_STRENGTHS
from feedtide.ml.tweets import SEED
from feedtide.operators.messages import ENGLISH
from feedtide.streaming.windows import WATERMARK_DELAY, WINDOW_DURATION

# Input and output location options that a subcommand can require.
_LOCATION_OPTIONS = {
    "--log": "message log: a folder, or kafka://HOST:PORT/TOPIC",
    "--warehouse": "where tables are kept: a folder, or a JDBC address",
    "--checkpoints": "folder in which the job keeps its progress",
    "--model": "folder of the saved sentiment model",
    "--events": "Parquet files of status events",
    "--posts": "Parquet files of posts",
    "--messages": "Parquet files of log entries",
    "--history": "Parquet files of stored counts, in the column toots or count",
    "--lengths": "Parquet files of length windows",
    "--tweets": "Parquet files of labelled tweets",
    "--csv": "CSV files of labelled tweets",
    "--data": "dataset folder that holds each table as NAME.parquet",
    "--output": "folder to write to",
}

AddCommand = Callable[..., ArgumentParser]


def build_parser() -> ArgumentParser:
    """Build the top-level argument parser with all subcommands."""
    parser = ArgumentParser(
        prog="feedtide", description="Analytics for a public social feed, on Spark."
    )
    parser.add_argument("--conf", **_key_value_option("a Spark setting"))
    parser.set_defaults(
        from_newest=False, skip_expired=False, max_batch=None, every=None
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *location_options: str
    ) -> ArgumentParser:
        command = subparsers.add_parser(
            name,
            help=_docstring_summary(handler),
            description=_docstring_summary(handler),
            formatter_class=RawDescriptionHelpFormatter,
        )
        command.set_defaults(run=handler)
        for option in location_options:
            command.add_argument(option, required=True, help=_LOCATION_OPTIONS[option])
        if "--log" in location_options:
            command.add_argument(
                "--kafka-option",
                **_key_value_option("an option of Spark's Kafka connector"),
            )
        return command

    _add_stream_commands(add_command)
    _add_table_commands(add_command)
    _add_model_commands(add_command)
    _add_query_command(add_command)
    return parser


def _add_stream_commands(add_command: AddCommand) -> None:
    common_options = ("--log", "--warehouse", "--checkpoints")
    _add_trigger_options(
        add_command("publish", commands.publish, "--events", *common_options)
    )
    _add_read_options(add_command("archive", commands.archive_log, *common_options))
    _add_trigger_options(
        add_command(
            "replies", commands.match_replies, "--posts", "--warehouse", "--checkpoints"
        )
    )
    add_command("catch-up", commands.catch_up, "--events", *common_options)
    add_command("backfill", commands.backfill, "--history", *common_options)

    replay = add_command("replay", commands.replay, "--posts", "--log")
    replay.add_argument(
        "--load-id",
        required=True,
        help="names this replay; a folder log takes it only once",
    )

    tail = _add_read_options(add_command("tail", commands.tail, "--log"))
    tail.add_argument("--checkpoints", help=_LOCATION_OPTIONS["--checkpoints"])
    tail.add_argument(
        "--partitioned",
        action="store_true",
        help="the folder holds a log with partitions and offsets",
    )

    stream = _add_read_options(add_command("stream", commands.stream, *common_options))
    stream.add_argument(
        "--lang", default=ENGLISH, help="language to keep (default: %(default)s)"
    )
    stream.add_argument(
        "--all-languages",
        dest="lang",
        action="store_const",
        const=None,
        help="keep every language",
    )
    stream.add_argument(
        "--window",
        default=WINDOW_DURATION,
        help="length of a window (default: %(default)s)",
    )
    stream.add_argument(
        "--delay",
        default=WATERMARK_DELAY,
        help="wait for late messages (default: %(default)s)",
    )
    stream.add_argument(
        "--max-lead",
        type=int,
        metavar="SECONDS",
        help="ignore messages dated further in the future",
    )

    live = _add_read_options(add_command("live", commands.keep_views, *common_options))
    live.add_argument(
        "--view",
        action="append",
        default=[],
        choices=commands.LOG_VIEWS,
        help="may be repeated",
    )
    live.add_argument(
        "--new-users",
        action="store_true",
        help="list the users missing from the length table",
    )
    live.add_argument(
        "--model", help="follow the feed's mood with the sentiment model in this folder"
    )


def _add_table_commands(add_command: AddCommand) -> None:
    add_command("report", commands.report, "--warehouse")
    add_command("export", commands.export, "--warehouse", "--output")
    add_command("compact", commands.compact, "--warehouse")
    add_command("volume", commands.report_volume, "--warehouse")
    add_command(
        "rebuild-lengths", commands.rebuild_lengths, "--messages", "--warehouse"
    )
    expire = add_command("expire", commands.expire, "--warehouse")
    expire.add_argument(
        "--days",
        type=int,
        default=RETENTION_DAYS,
        help="days to keep (default: %(default)s)",
    )
    add_command("count-users", commands.count_users, "--posts", "--warehouse")
    add_command(
        "merge-counts", commands.merge_counts, "--history", "--messages", "--warehouse"
    )
    add_command(
        "merge-posts", commands.merge_posts, "--posts", "--events", "--warehouse"
    )
    totals = add_command("add-totals", commands.add_totals, "--lengths", "--warehouse")
    totals.add_argument(
        "--load-id", required=True, help="names this load, so that it counts only once"
    )


def _add_model_commands(add_command: AddCommand) -> None:
    train = add_command("train", commands.train, "--csv", "--model", "--warehouse")
    train.add_argument(
        "--sentence",
        action="append",
        default=[],
        help="a sentence to score; may be repeated",
    )
    train.add_argument(
        "--seed",
        type=int,
        default=SEED,
        help="seed of sample and split (default: %(default)s)",
    )
    train.add_argument(
        "--quick",
        action="store_true",
        help="use a sixteenth of the rows, 100,000 at most",
    )

    tune = add_command("tune", commands.tune, "--tweets", "--model")
    tune.add_argument(
        "--strengths",
        type=float,
        nargs="+",
        default=L2_STRENGTHS,
        help="default: %(default)s",
    )

    refresh = add_command(
        "refresh", commands.refresh, "--tweets", "--csv", "--model", "--warehouse"
    )
    refresh.add_argument(
        "--test-from",
        required=True,
        type=date.fromisoformat,
        help="first date to test on",
    )

    for command in (train, tune, refresh):
        command.add_argument(
            "--stop-words",
            help="Parquet file of words to ignore (default: Spark's list)",
        )

    inputs = add_command(
        "score", commands.score, "--model", "--warehouse"
    ).add_mutually_exclusive_group(required=True)
    inputs.add_argument("--posts", help=_LOCATION_OPTIONS["--posts"])
    inputs.add_argument(
        "--sentence", action="append", help="a sentence to score; may be repeated"
    )


def _add_query_command(add_command: AddCommand) -> None:
    query = add_command("query", commands.run_plan, "--data")
    query.epilog = "queries:\n" + "\n".join(
        f"  {name}: {_docstring_summary(plan)}" for name, plan in commands.PLANS.items()
    )
    query.add_argument(
        "name", choices=commands.PLANS, metavar="NAME", help="one of the queries below"
    )
    query.add_argument(
        "--output", help="new folder for the result, which is otherwise printed"
    )
    query.add_argument(
        "--rows", type=int, default=20, help="rows to print (default: %(default)s)"
    )


def _add_trigger_options(command: ArgumentParser) -> ArgumentParser:
    command.add_argument(
        "--max-batch", type=int, help="most files, or Kafka messages, in one batch"
    )
    command.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, with a batch every '1 minute' or so; else end when idle",
    )
    return command


def _add_read_options(command: ArgumentParser) -> ArgumentParser:
    command.add_argument(
        "--from-newest",
        action="store_true",
        help="on the first start, skip what is there",
    )
    command.add_argument(
        "--skip-expired",
        action="store_true",
        help="carry on if unread messages have expired",
    )
    return _add_trigger_options(command)


def _key_value_option(help_text: str) -> dict:
    return {
        "action": "append",
        "default": [],
        "type": _parse_key_value,
        "metavar": "KEY=VALUE",
        "help": help_text,
    }


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError("expected KEY=VALUE")
    return key, value


def _docstring_summary(function: Callable) -> str:
    return function.__doc__.splitlines()[0]
