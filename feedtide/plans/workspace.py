"""Isolated scratch storage for the outputs of a single job run."""

from pyspark.sql import SparkSession

from feedtide.ml.sentiment import ModelStore
from feedtide.sources.dataset import table_path
from feedtide.sources.message_log import FolderLog
from feedtide.storage.folders import Folder
from feedtide.storage.parquet import ParquetWarehouse
from feedtide.storage.scratch import create_scratch_folder
from feedtide.streaming.runner import StreamRunner


class Workspace:
    """An empty warehouse, log, model store and checkpoint location in the session's scratch space."""

    def __init__(self, spark: SparkSession):
        self.folder = create_scratch_folder(spark, "workspace")
        self.warehouse = ParquetWarehouse(self.folder / "tables")
        self.log = FolderLog(self.folder / "log")
        self.models = ModelStore(self.folder / "sentiment_model")
        self.runner = StreamRunner(self.folder / "checkpoints")


def open_dataset_log(spark: SparkSession, data_dir: str) -> FolderLog:
    """Open the dataset's ``feed_messages`` table as a message log."""
    return FolderLog(Folder(spark, table_path(data_dir, "feed_messages")))
