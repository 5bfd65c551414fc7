"""Check that the Parquet and JDBC warehouses provide the same guarantees, including on partial write failures."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error, spark_partition_id, when

from feedtide import schemas
from feedtide.session import default_settings
from feedtide.sources.literals import create_arrow_dataframe
from feedtide.storage.database import DatabaseTable, get_jdbc_database
from feedtide.storage.folders import VersionStore
from feedtide.storage.loads import CompactingLoadStore
from feedtide.storage.parquet import KeyedParquetTable
from feedtide.storage.scratch import CHECKPOINT_DIR_KEY, save
from tests.support import assert_rows_equal, at, collect_sorted_rows

NAME_COUNT_SCHEMA = schemas.build_struct(name=schemas.TEXT, count=schemas.LONG)


@pytest.fixture
def pairs(spark):
    return lambda **counts: create_arrow_dataframe(
        spark, counts.items(), NAME_COUNT_SCHEMA
    )


@pytest.fixture
def failing_rows(spark):
    """Return a DataFrame whose last partition fails after the others have been written."""
    count_col = when(col("id") < 30, col("id")).otherwise(
        raise_error("lost midway").cast("long")
    )
    return spark.range(32, numPartitions=16).select(
        col("id").cast("string").alias("name"), count_col.alias("count")
    )


def test_overwrite_replaces_all_rows(any_warehouse, pairs):
    table = any_warehouse.table("totals")
    assert_rows_equal(table.read(NAME_COUNT_SCHEMA), [])
    table.overwrite(pairs(ann=1, bo=2))
    table.overwrite(pairs(cy=None))
    assert_rows_equal(table.read(), [("cy", None)])


def test_append_is_idempotent_per_load_id(any_warehouse, pairs):
    table = any_warehouse.table("totals")
    assert table.append(pairs(ann=1), "2025/03/05 12:00")
    assert table.append(pairs(ann=1, bo=2), "second")
    assert not table.append(pairs(ann=1), "2025/03/05 12:00")
    assert_rows_equal(table.read(), [("ann", 1), ("ann", 1), ("bo", 2)])


def test_failed_append_is_atomic_and_retryable(any_warehouse, pairs, failing_rows):
    table = any_warehouse.table("totals")
    table.append(pairs(ann=1), "first")
    with pytest.raises(Exception, match="lost midway"):
        table.append(failing_rows, "second")
    assert_rows_equal(table.read(), [("ann", 1)])
    assert table.append(pairs(bo=2), "second")
    assert_rows_equal(table.read(), [("ann", 1), ("bo", 2)])


def test_upsert_replaces_by_key_and_ignores_replayed_loads(any_warehouse, pairs):
    table = any_warehouse.keyed_table("totals", ["name"])
    assert not table.exists()
    table.upsert(pairs(ann=1, Ann=2, bo=3), "first")
    table.upsert(pairs(ann=4, cy=5), "second")
    table.upsert(pairs(cy=6), "third")
    assert not table.upsert(pairs(ann=1, Ann=2, bo=3), "first")
    assert_rows_equal(table.read(), [("ann", 4), ("Ann", 2), ("bo", 3), ("cy", 6)])


def test_failed_writes_leave_keyed_table_unchanged(any_warehouse, pairs, failing_rows):
    table = any_warehouse.keyed_table("totals", ["name"])
    table.overwrite(pairs(ann=1))
    with pytest.raises(Exception, match="lost midway"):
        table.overwrite(failing_rows)
    with pytest.raises(Exception, match="lost midway"):
        table.upsert(failing_rows, "load")
    assert_rows_equal(table.read(), [("ann", 1)])
    table.overwrite(pairs(bo=2))
    assert_rows_equal(table.read(), [("bo", 2)])


def test_compaction_preserves_rows_and_load_ids(folder, pairs):
    table = KeyedParquetTable(folder, ["name"], compact_after=2)
    for i in range(4):
        table.upsert(pairs(ann=i, **{f"user{i}": i}), str(i))
    assert [version.label for version in VersionStore(folder).all()][-2:] == [
        "snapshot",
        "load-3",
    ]
    assert not table.upsert(pairs(ann=0), "0")
    assert_rows_equal(table.read(), [("ann", 3), *((f"user{i}", i) for i in range(4))])


def test_small_loads_do_not_rewrite_large_table(spark, folder, pairs):
    table = KeyedParquetTable(folder, ["name"], compact_after=2)
    table.overwrite(
        spark.range(10_000)
        .select(col("id").cast("string"), "id")
        .toDF(*NAME_COUNT_SCHEMA.names)
    )
    for i in range(2):
        table.upsert(pairs(ann=i), f"2025/03/05 12:0{i}")
    assert len(VersionStore(folder).all()) == 3
    assert_rows_equal(
        table.read().filter("name IN ('7', 'ann')"), [("7", 7), ("ann", 1)]
    )


def test_compaction_merges_small_loads_and_keeps_latest_row_per_key(
    spark, folder, pairs
):
    table = KeyedParquetTable(folder, ["name"], compact_after=2)
    table.overwrite(
        spark.range(10_000, numPartitions=1)
        .select(col("id").cast("string"), "id")
        .toDF(*NAME_COUNT_SCHEMA.names)
    )
    for i in range(7):
        table.upsert(pairs(ann=i, **{str(i): -1}).coalesce(1), str(i))
    assert len(table.read().inputFiles()) <= 3
    assert_rows_equal(
        table.read().filter("count < 7"),
        [("ann", 6), *((str(i), -1) for i in range(7))],
    )


def test_compaction_bounds_version_count_and_retains_all_load_ids(folder):
    def make_writer(text: str):
        return lambda path: Path(path).mkdir() or Path(path, "rows").write_text(text)

    def read_content(versions) -> str:
        return "".join(Path(version.path, "rows").read_text() for version in versions)

    store = CompactingLoadStore(
        folder, lambda versions: make_writer(read_content(versions)), fold_after=4
    )
    expected = "x" * 250
    store.replace(make_writer(expected))
    for i in range(100):
        assert store.add(str(i), make_writer(f"{i},"))
        expected += f"{i},"
        assert read_content(store.live()) == expected
        # At most five live versions, plus up to six superseded by the last compaction.
        assert len(store.live()) <= 5 and len(folder.names()) <= 5 + 6
    assert not any(store.add(str(i), make_writer("again")) for i in range(100))


def test_upsert_writes_only_changed_rows(spark, folder, pairs):
    table = KeyedParquetTable(folder, ["name"])
    table.overwrite(pairs(ann=1, bo=2))
    table.upsert(pairs(bo=3), "load")
    assert_rows_equal(
        spark.read.parquet(VersionStore(folder).all()[-1].path), [("bo", 3)]
    )


@pytest.mark.parametrize("split_by", ["window_start", "avg_len"])
def test_partitioned_jdbc_read_returns_all_rows_unchanged(spark, database, split_by):
    rows = [
        (at(days=4, minutes=-7 * n, seconds=1e-6), at(n), f"Zoë 😀 {n % 3} ", n / 3)
        for n in range(100)
    ]
    rows += [rows[0], (None, at(), None, None)]
    table = database.table("lengths")
    table.overwrite(create_arrow_dataframe(spark, rows, schemas.LENGTH_WINDOW))
    stored_df = table.read(schemas.LENGTH_WINDOW, split_by)
    assert stored_df.rdd.getNumPartitions() == database.connections
    assert_rows_equal(stored_df, rows)


def test_outlier_timestamp_does_not_skew_jdbc_partitions(spark, database):
    rows = [
        (start, at(), "ann", 1.0) for start in (at(days=-20_000), *map(at, range(799)))
    ]
    database.table("lengths").overwrite(
        create_arrow_dataframe(spark, rows, schemas.LENGTH_WINDOW)
    )
    stored_df = database.table("lengths").read(split_by="window_start")
    assert (
        collect_sorted_rows(stored_df.groupBy(spark_partition_id()).count(), "count")
        == [(100,)] * database.connections
    )


def test_database_key_columns_are_indexed(database, pairs):
    database.keyed_table("totals", ["name"]).upsert(pairs(ann=1), "load")
    with database.transaction() as transaction:
        assert (
            transaction.count(
                "SYS.SYSCONGLOMERATES WHERE CONGLOMERATENAME = 'TOTALS_KEYS'"
            )
            == 1
        )


def test_rows_with_unsupported_nul_characters_go_to_rejects_table(database, pairs):
    replace(database, refuses_nul=True).table("totals").append(
        pairs(ann=1, **{"b\0": 2}), "load"
    )
    assert_rows_equal(database.table("totals").read(), [("ann", 1)])
    assert_rows_equal(
        database.table("totals_rejects").read(), [('{"name":"b\\u0000","count":2}',)]
    )


def test_load_is_rewritten_when_task_retry_duplicates_rows(
    database, pairs, monkeypatch
):
    original_write = DatabaseTable._write
    pending_duplicates = [pairs(ann=1)]

    def write_with_one_retry(self, table, df, mode):
        original_write(self, table, df, mode)
        if mode == "overwrite" and pending_duplicates:
            original_write(self, table, pending_duplicates.pop(), "append")

    monkeypatch.setattr(DatabaseTable, "_write", write_with_one_retry)
    database.table("totals").append(pairs(ann=1, bo=2), "load")
    assert not pending_duplicates
    assert_rows_equal(database.table("totals").read(), [("ann", 1), ("bo", 2)])


def test_rejects_sql_injection_in_table_name(database):
    with pytest.raises(ValueError, match="plain table name"):
        database.table("totals; DROP TABLE users")


def test_connection_properties_are_read_from_session_and_hidden_in_repr(spark):
    # The URL and password are dummy test values.
    settings = {
        "spark.feedtide.jdbc.password": "made-up",
        "spark.feedtide.jdbc.connections": "3",
    }
    with default_settings(spark, settings):
        database = get_jdbc_database(spark, "jdbc:postgresql://db.example/feed")
    assert database == replace(
        database, properties={"password": "made-up"}, connections=3
    )
    assert "made-up" not in repr(database)


def test_scratch_data_is_saved_under_session_checkpoint_dir(spark):
    saved = save(spark.range(4), "numbers", total=F.sum("id"))
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert saved.folder.path.startswith(checkpoint_dir)
    assert (saved.count, saved.figures["total"]) == (4, 6)
    saved.discard()
    assert not Path(saved.folder.path.removeprefix("file:")).exists()


def test_default_settings_preserves_explicit_config_and_reverts_on_exit(spark):
    explicit_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with default_settings(spark, {explicit_key: "3", unset_key: "5"}):
        assert (spark.conf.get(explicit_key), spark.conf.get(unset_key)) == ("8", "5")
    assert (spark.conf.get(explicit_key), spark.conf.get(unset_key, None)) == (
        "8",
        None,
    )
