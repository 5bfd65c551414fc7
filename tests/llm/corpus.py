"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from feedtide.sources.dataset import table_path
from feedtide.sources.literals import create_arrow_dataframe
from tests.support import get_dataset_path

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "ÉCOLE école İstanbul STRASSE straße",
    "no\u00a0break\u2003em\u0085next\x1cfile\u2028line\u180evowel",
    "nul\x00byte and 😀 emoji 👩‍👩‍👧 é́ 日本語のテキスト",
    "it's they'LL we've 1234567 3.14 ²½ <|endoftext|>",
    "trailing   spaces   \n\n\n  indented\r\n",
]

_SYLLABLES = "ka lo mi nu pe ra si tu vo we zha bri".split()
_FUNCTION_WORDS = "the of and to in is that with".split()


def prose(seed: int, length: int = 120) -> str:
    """Generate ``length`` words, mixing pseudo-words and function words. Deterministic for a given seed."""
    rng = random.Random(seed)

    def generate_word() -> str:
        return (
            rng.choice(_FUNCTION_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=3))
        )

    return " ".join(generate_word() for _ in range(length))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_arrow_dataframe(spark, rows, "doc_id long, text string")


def create_numbered_documents(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return create_documents_df(spark, enumerate(texts))


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add string columns whose names collide with an operator's intermediate or output columns."""
    return df.withColumns({name: lit("mine") for name in column_names})


def read_sample_table(name: str, scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(table_path(get_dataset_path(scale), name)).to_pylist()
