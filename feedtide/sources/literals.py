"""Create DataFrames from small Python collections, such as input sentences or model parameters."""

from collections.abc import Iterable, Sequence

import pyarrow
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedtide import schemas


def create_arrow_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame via Arrow so that reading its rows does not start Python workers."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pyarrow.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_sentences_df(spark: SparkSession, sentences: Iterable[str]) -> DataFrame:
    """Create a DataFrame with columns ``sentence_id`` (starting at 1) and ``sentence``."""
    return create_arrow_dataframe(
        spark, enumerate(sentences, start=1), schemas.SENTENCE
    )
