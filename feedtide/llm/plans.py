"""Named queries over a corpus dataset directory. Each takes ``(spark, data_dir)`` and processes a full table.

The tables are ``documents`` (doc_id, text), ``labels`` (doc_id, toxic), ``benchmark`` (item_id, text) and
``pages`` (page_id, url, html).
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
)

from feedtide.llm import (
    bpe,
    decontamination,
    html_extraction,
    language_model,
    quality,
    sharding,
    simhash,
    toxicity,
)
from feedtide.llm.frames import or_empty
from feedtide.sources.dataset import ensure_min_parallelism, table_path

SHARDS = 16
TOXICITY_FOLDS = 5
LANGUAGE_MODEL_FOLDS = 10
RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# DuckDB equivalent of :func:`quality_verdicts`.
QUALITY_VERDICTS_SQL = f"""
WITH parts AS (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, '{quality.WORD}') AS words,
           [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, '{quality.WORD}')] AS lines
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(len(words))) AS start,
           [unnest(words), unnest(words[2:]), unnest(words[3:]), unnest(words[4:]), unnest(words[5:])] AS five
    FROM parts
), repeated_windows AS (
    SELECT doc_id, start FROM windows WHERE five[5] IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1
), repeats AS (
    SELECT doc_id, count(DISTINCT start + step) AS covered FROM repeated_windows, range(5) AS steps(step) GROUP BY ALL
), figures AS (
    SELECT *, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
           len(regexp_extract_all(whole, '{quality.SYMBOL}')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(covered, 0) AS n_repeat_words,
           len([word FOR word IN words IF lower(word) IN {tuple(sorted(quality.STOP_WORDS))}]) AS n_stop_words,
           len([line FOR line IN lines IF regexp_matches(line, '{quality.BULLET_LINE}')]) AS n_bullet_lines,
           len([line FOR line IN lines IF regexp_matches(line, '{quality.ELLIPSIS_LINE}')]) AS n_ellipsis_lines
    FROM parts LEFT JOIN repeats USING (doc_id)
), judged AS (
    SELECT *, concat_ws(',',
        if(n_words < 10, 'too_short', NULL),
        if(n_words >= 30 AND word_chars NOT BETWEEN 2.5 * n_words AND 12 * n_words, 'word_length', NULL),
        if(n_symbols > 0.15 * n_words, 'symbols', NULL),
        if(len(regexp_extract_all(whole, '{quality.NON_LETTER}')) > 0.5 * word_chars, 'non_letters', NULL),
        if(len(regexp_extract_all(whole, '{quality.CAPITAL}')) > 0.35 * word_chars, 'shouting', NULL),
        if(n_words >= 50 AND n_stop_words < 0.04 * n_words, 'few_stop_words', NULL),
        if(n_dup_lines > 0.5 * len(lines), 'duplicate_lines', NULL),
        if(n_bullet_lines > 0.9 * len(lines), 'bullet_lines', NULL),
        if(n_words >= 50 AND n_ellipsis_lines > 0.5 * len(lines), 'ellipsis_lines', NULL),
        if(n_repeat_words > 0.2 * n_words, 'repeated_words', NULL)) AS broken_rules
    FROM figures
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed, broken_rules = '' AS kept, broken_rules
FROM judged
"""


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def is_held_out(n_folds: int) -> Column:
    """Return whether a row is in the held-out fold, based on the CRC-32 of its ``doc_id`` cast to string."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(0)


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity classifier on the labelled documents, excluding the held-out fold."""
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(
        ~is_held_out(TOXICITY_FOLDS)
    )
    return toxicity.fit_toxicity(
        read_corpus_table(spark, data_dir, "documents"), train_labels
    )


def load_multilingual_vocabulary(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> bpe.Vocabulary:
    """Load the byte-level BPE vocabulary from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return bpe.Vocabulary.from_rank_file(
        spark, Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity by comparing how it compresses with two dictionaries."""
    return toxicity.with_toxicity(
        _read_documents(spark, data_dir), toxicity_model(spark, data_dir)
    ).select(
        "doc_id",
        is_held_out(TOXICITY_FOLDS).alias("held_out"),
        "score",
        (col("score") >= toxicity.TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "n_windows",
        "n_toxic_windows",
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a manifest that assigns documents to 16 shards whose row counts differ by at most one."""
    text_bytes = or_empty("text").cast("binary")
    manifest = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
    )
    return sharding.with_shards(manifest, "doc_id", sharding.Ring(SHARDS)).select(
        *manifest.columns,
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded bytes."""
    vocabulary = load_multilingual_vocabulary(spark)
    packed_ids = [
        token_id.to_bytes(4, "little") for token_id in range(len(vocabulary.tokens))
    ]
    return bpe.with_token_ids(_read_documents(spark, data_dir), vocabulary).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(bpe.concat_pieces(spark, "token_ids", packed_ids), 256).alias(
            "ids_sha256"
        ),
        sha2(vocabulary.decode("token_ids"), 256).alias("decoded_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return simhash.near_duplicate_groups(_read_documents(spark, data_dir)).select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark contamination, closest match location and number of short items quoted."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    occurrences = decontamination.find_occurrences(
        _read_documents(spark, data_dir), benchmark
    )
    return decontamination.contamination_report(
        read_corpus_table(spark, data_dir, "documents"), occurrences
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a maximum-entropy model trained on 90% of the corpus."""
    documents = _read_documents(spark, data_dir)
    held_out = is_held_out(LANGUAGE_MODEL_FOLDS)
    model = language_model.fit_language_model(documents.filter(~held_out))
    return language_model.score_texts(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main quality metrics, with flags for short or repetitive text and passing all rules."""
    n_words = col("figures.n_words")
    n_repeat_words = col("figures.n_repeat_words")
    base_failed = (n_words < 10) | (100 * n_repeat_words > 20 * n_words)
    return quality.with_quality(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            f"figures.{name}"
            for name in (
                "n_words",
                "word_chars",
                "n_symbols",
                "n_dup_lines",
                "n_repeat_words",
            )
        ),
        base_failed.alias("base_failed"),
        (~base_failed & col("kept")).alias("kept"),
        array_join("broken_rules", ",").alias("broken_rules"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = ensure_min_parallelism(read_corpus_table(spark, data_dir, "pages"))
    return html_extraction.with_main_text(pages).select(
        "page_id", "url", "text", "n_chars"
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_parallelism(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
