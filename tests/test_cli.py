"""End-to-end CLI tests, from argument parsing to output tables."""

import subprocess
import sys
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

import feedtide
from feedtide.cli.arguments import build_parser
from feedtide.cli.context import Context
from feedtide.plans import sql
from feedtide.sources.dataset import table_path
from tests.support import (
    assert_matches_sql,
    make_message_body,
    get_dataset_path,
    append_messages,
    collect_sorted_rows,
)


@pytest.fixture
def run(spark, tmp_path, warehouse):
    """Return a CLI runner that expands `{NAME}` to a path in the smallest dataset or the test's temp directory."""

    class PathPlaceholders(dict):
        def __missing__(self, name: str) -> str:
            return table_path(get_dataset_path("sf0.001"), name)

    paths = PathPlaceholders(
        here=tmp_path, tables=warehouse.folder.path, data=get_dataset_path("sf0.001")
    )

    def run_command(command: str) -> None:
        args = build_parser().parse_args(
            [arg.format_map(paths) for arg in command.split()]
        )
        args.run(Context(spark, args))

    return run_command


def test_pipeline_commands_load_feed_into_database(
    run, spark, database, tmp_path, capsys
):
    common_args = (
        f"--log {{here}}/log --warehouse {database.url} --checkpoints {{here}}/progress"
    )
    run(f"publish --events {{status_events}} {common_args}")
    run(f"stream {common_args}")
    run(f"report --warehouse {database.url}")
    run(f"export --warehouse {database.url} --output {{here}}/export")
    run(f"compact --warehouse {database.url}")
    run(f"catch-up --events {{status_events}} {common_args}")

    assert "Most active users" in capsys.readouterr().out
    stored_rows = collect_sorted_rows(database.table("avg_toot_length").read())
    assert stored_rows and stored_rows == collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "export")).drop("date")
    )
    assert stored_rows == collect_sorted_rows(
        database.table("compact_lengths").read().drop("copies")
    )


def test_replayed_posts_populate_archive_and_live_views(run, warehouse):
    common_args = "--warehouse {tables} --checkpoints {here}/progress"
    run("replay --posts {posts} --log {here}/log --load-id all")
    run(f"archive --log {{here}}/log {common_args}")
    run(
        f"live --log {{here}}/log {common_args} --view language_hours --view unique_posts --new-users"
    )
    run(f"replies --posts {{posts}} {common_args}")
    expected_tables = {
        "message_archive",
        "rejected_messages",
        "language_hours",
        "unique_posts",
        "new_users",
        "quick_replies",
    }
    assert set(warehouse.folder.names()) == expected_tables


def test_rejects_input_with_missing_column(run):
    with pytest.raises(AnalysisException, match="username"):
        run("add-totals --lengths {count_history} --warehouse {tables} --load-id all")


def test_counts_users_from_stored_sketches(run, warehouse, capsys):
    run("count-users --posts {posts} --warehouse {tables}")
    assert warehouse.folder.names() == ["daily_user_summaries"]
    assert "|month|" in capsys.readouterr().out


def test_trains_tunes_refreshes_and_applies_model(run, tmp_path, warehouse, capsys):
    # The tweets are synthetic test data.
    csv_text = "0,1,Mon Jul 22 08:00:00 UTC 2024,,ann,bad day\n4,2,,,bo,good day\n" * 10
    (tmp_path / "tweets.csv").write_text(csv_text)
    common_args = "--model {here}/model --warehouse {tables}"
    run(f"train --csv {{here}}/tweets.csv {common_args} --sentence good")
    run(f"score {common_args} --sentence bad")
    assert collect_sorted_rows(warehouse.table("sentiment_predictions").read()) == [
        ("bad", 0.0, "negative")
    ]

    run(
        "tune --tweets {labelled_tweets} --model {here}/model --strengths 0.1 --stop-words {stop_words}"
    )
    run(
        f"refresh --tweets {{labelled_tweets}} --csv {{here}}/tweets.csv {common_args} --test-from 2024-07-22"
    )
    run(f"score {common_args} --posts {{posts}}")
    assert (
        "serving" in capsys.readouterr().out
        and warehouse.table("post_sentiments").read().count()
    )


def test_named_query_writes_to_output_path(run, spark, tmp_path):
    run("query link_hosts --data {data} --output {here}/hosts")
    hosts_df = spark.read.parquet(str(tmp_path / "hosts"))
    assert_matches_sql(
        hosts_df, sql.load_statement("link_hosts"), get_dataset_path("sf0.001")
    )


def test_tail_subprocess_prints_messages_and_removes_only_its_own_checkpoint_dir(
    log, tmp_path
):
    append_messages(
        log, make_message_body(username="newcomer", favourites=7), b"not json"
    )
    other_run_dir = tmp_path / "scratch" / "feedtide-of-another-run"
    other_run_dir.mkdir(parents=True)
    conf_args = [
        "--conf",
        "spark.ui.enabled=false",
        "--conf",
        f"spark.checkpoint.dir={other_run_dir.parent}",
    ]
    command = [
        sys.executable,
        "-m",
        "feedtide",
        *conf_args,
        "tail",
        "--log",
        log.folder.path,
    ]
    result = subprocess.run(
        command,
        cwd=Path(feedtide.__file__).parents[1],
        capture_output=True,
        text=True,
        check=True,
        timeout=120,
    )
    assert "|newcomer|hi" in result.stdout
    assert list(other_run_dir.parent.glob("feedtide-*")) == [other_run_dir]
