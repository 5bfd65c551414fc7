"""Build job sources and sinks from parsed CLI arguments."""

from argparse import Namespace
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedtide import schemas
from feedtide.ml.features import default_stop_words, stop_word_list
from feedtide.ml.sentiment import ModelStore, Trainer
from feedtide.sources.dataset import stream_parquet
from feedtide.sources.message_log import FolderLog, KafkaLog, MessageLog
from feedtide.sources.partitioned_log import PartitionedLog
from feedtide.storage.database import get_jdbc_database
from feedtide.storage.folders import Folder
from feedtide.storage.parquet import ParquetWarehouse
from feedtide.storage.scratch import create_scratch_folder
from feedtide.storage.warehouse import Warehouse
from feedtide.streaming.runner import StreamRunner

_KAFKA_SCHEME = "kafka://"


@dataclass(frozen=True)
class Context:
    """The Spark session and parsed arguments for a subcommand."""

    spark: SparkSession
    args: Namespace

    def read(self, path: str, schema: StructType | None = None) -> DataFrame:
        """Read Parquet files from an existing path. If ``schema`` is given, require, select and cast its columns."""
        df = self.spark.read.option("recursiveFileLookup", True).parquet(path)
        return (
            df.select([df[field.name].cast(field.dataType) for field in schema])
            if schema
            else df
        )

    def stream(self, path: str, schema: StructType) -> DataFrame:
        """Read the Parquet files at ``path`` as a streaming DataFrame."""
        return stream_parquet(self.spark, path, schema, self.args.max_batch)

    def warehouse(self) -> Warehouse:
        """Return the JDBC or Parquet warehouse specified by ``--warehouse``."""
        if self.args.warehouse.startswith("jdbc:"):
            return get_jdbc_database(self.spark, self.args.warehouse)
        return ParquetWarehouse(Folder(self.spark, self.args.warehouse))

    def log(self) -> MessageLog:
        """Return the Kafka or folder message log specified by ``--log``."""
        args = self.args
        read_options = (args.from_newest, args.skip_expired, args.max_batch)
        if args.log.startswith(_KAFKA_SCHEME):
            servers, _, topic = args.log.removeprefix(_KAFKA_SCHEME).partition("/")
            return KafkaLog(
                self.spark, servers, topic, *read_options, dict(args.kafka_option)
            )
        return FolderLog(Folder(self.spark, args.log), *read_options)

    def partitioned_log(self) -> PartitionedLog:
        """Return the ``--log`` folder as a log with partitions and offsets."""
        return PartitionedLog(
            Folder(self.spark, self.args.log),
            self.args.from_newest,
            self.args.skip_expired,
        )

    def runner(self) -> StreamRunner:
        """Return a stream runner that checkpoints to ``--checkpoints``, or to a new scratch folder if unset."""
        path = self.args.checkpoints
        checkpoints = (
            Folder(self.spark, path)
            if path
            else create_scratch_folder(self.spark, "checkpoints")
        )
        return StreamRunner(checkpoints, self.args.every)

    def models(self) -> ModelStore:
        """Return the model store specified by ``--model``."""
        return ModelStore(Folder(self.spark, self.args.model))

    def trainer(self) -> Trainer:
        """Return a trainer configured with ``--stop-words``, defaulting to Spark's English stop words."""
        path = self.args.stop_words
        return Trainer(
            stop_word_list(self.read(path, schemas.STOP_WORD))
            if path
            else default_stop_words()
        )
