"""Readers for a dataset, a folder that stores each input table as a file or folder named ``NAME.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedtide import schemas

TABLE_SCHEMAS = {
    "posts": schemas.POST,
    "status_events": schemas.STATUS_EVENT,
    "feed_messages": schemas.LOG_ENTRY,
    "partitioned_messages": schemas.PARTITIONED_ENTRY,
    "count_history": schemas.COUNT_HISTORY,
    "length_history": schemas.LENGTH_WINDOW,
    "labelled_tweets": schemas.LABELLED_TWEET,
    "labelled_csv": schemas.RAW_LINE,
    "stop_words": schemas.STOP_WORD,
    "probe_sentences": schemas.SENTENCE,
}

_TASKS_PER_SPLIT = 4


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in the dataset."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan that has fewer partitions than cores, ahead of expensive per-row processing.

    A table with enough partitions to use every core is returned unchanged.
    """
    num_partitions = df.rdd.getNumPartitions()
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(min(num_cores, num_partitions * _TASKS_PER_SPLIT))
        if 0 < num_partitions < num_cores
        else df
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset table as a stream: existing files first, then new files as they arrive."""
    return stream_parquet(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
    skip_missing: bool = False,
) -> DataFrame:
    """Read the Parquet files at or below ``path`` as a stream."""
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, ignoreMissingFiles=skip_missing
    )
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(path)
