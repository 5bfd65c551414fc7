"""Corpus preprocessing: quality and toxicity filtering, near-deduplication, decontamination and tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage and ``sf_dir`` is the
dataset directory containing the ``labels`` and ``benchmark`` tables. The four filters preserve all input columns,
regardless of name; the last stage adds two. Empty input produces empty output.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from feedtide.llm import bpe, decontamination, plans, quality, simhash, toxicity
from feedtide.session import build_session
from feedtide.sources.dataset import ensure_min_parallelism
from feedtide.storage.scratch import clear_scratch, save


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule. Null and empty texts are too short; duplicates get the same result."""
    return quality.drop_low_quality(ensure_min_parallelism(docs))


def keep_non_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the dataset's labels. Null text counts as empty."""
    return toxicity.drop_toxic(
        ensure_min_parallelism(docs), plans.toxicity_model(spark, sf_dir)
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near duplicates, keeping the row with the smallest id per cluster. Texts with no words form one cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts never match."""
    leaks = decontamination.find_leaks(
        docs, plans.read_corpus_table(spark, sf_dir, "benchmark")
    )
    return decontamination.drop_contaminated(docs, leaks)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or replace ``token_ids`` and ``round_trip`` (true if the ids decode to the text). Null text counts as empty."""
    vocabulary = plans.load_multilingual_vocabulary(spark)
    round_trip = vocabulary.decode("token_ids") == coalesce("text", lit("")).cast(
        "binary"
    )
    return bpe.with_token_ids(ensure_min_parallelism(docs), vocabulary).withColumn(
        "round_trip", round_trip
    )


STAGES = [
    ("quality_rules", keep_good_quality),
    ("toxicity", keep_non_toxic),
    ("simhash_near_dedup", keep_one_per_group),
    ("benchmark_decontamination", keep_uncontaminated),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's documents, materializing each stage's output to shared storage."""
    docs = plans.read_corpus_table(spark, sf_dir, "documents")
    previous = None
    for name, stage in STAGES:
        saved = save(stage(spark, docs, sf_dir), name)
        if previous:
            previous.discard()
        docs, previous = saved.rows, saved
    return docs


def main() -> None:
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data",
        help="dataset folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "output", help="new folder for the documents that remain, with their token ids"
    )
    args = parser.parse_args()
    try:
        run(build_session("corpus pipeline"), args.data).write.parquet(args.output)
    finally:
        clear_scratch()


if __name__ == "__main__":
    main()
