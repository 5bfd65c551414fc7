"""Tokenization, vocabulary building and TF-IDF feature extraction for ``text_clean``."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import (
    IDF,
    CountVectorizer,
    CountVectorizerModel,
    IDFModel,
    StopWordsRemover,
    Tokenizer,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_prepend,
    broadcast,
    col,
    concat,
    count_if,
    desc,
    explode_outer,
    inline,
    lit,
    log,
    posexplode_outer,
    try_divide,
    unwrap_udt,
    when,
)

from feedtide.functions.columns import sum_or_zero, value_counts
from feedtide.operators.posts import (
    filter_dated_posts,
    deduplicate_posts,
    clean_english_texts,
)
from feedtide.operators.ranking import top_overall
from feedtide.sources.literals import create_arrow_dataframe
from feedtide.storage.scratch import cached, save

VOCABULARY_SIZE = 10_000

# Both lists are sent to every task, so they have to stay small.
MAX_VOCABULARY_SIZE = 1_000_000
MAX_STOP_WORDS = 100_000


def stop_word_list(df: DataFrame) -> list[str]:
    """Collect the ``word`` column into a sorted list."""
    words = sorted(row["word"] for row in df.select("word").take(MAX_STOP_WORDS + 1))
    if len(words) > MAX_STOP_WORDS:
        raise ValueError(f"a stop word list may have at most {MAX_STOP_WORDS} words")
    return words


def default_stop_words() -> list[str]:
    """Return Spark's default English stop words."""
    return StopWordsRemover.loadDefaultStopWords("english")


def tokenizer(stop_words: Sequence[str]) -> PipelineModel:
    """Build a pipeline that tokenizes text into ``words`` and removes stop words to produce ``filtered_words``.

    Text is lowercased and split on every whitespace character. Leading and consecutive spaces therefore
    produce empty tokens, which the sentiment model treats as a regular term.
    """
    remover = StopWordsRemover(
        inputCol="words",
        outputCol="filtered_words",
        stopWords=list(stop_words),
        locale="en_US",
    )
    return PipelineModel([Tokenizer(inputCol="text_clean", outputCol="words"), remover])


def with_filtered_words(texts: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """Add ``filtered_words`` with empty tokens also removed, for human-readable output."""
    return tokenizer([*stop_words, ""]).transform(texts)


@dataclass(frozen=True)
class Vocabulary:
    """The most frequent terms in a labelled corpus.

    ``terms`` has one row per term with ``term_index``, ``occurrences``, ``doc_freq`` and ``idf``.
    ``positive_occurrences`` and ``positive_rows`` are the same two counts restricted to documents with label 1.
    """

    terms: DataFrame
    size: int
    texts: int
    positive_texts: int

    @classmethod
    def learn(cls, tokenized: DataFrame, size: int = VOCABULARY_SIZE) -> "Vocabulary":
        """Count terms in one pass. Ties are broken in code point order; ``CountVectorizer`` breaks them arbitrarily."""
        if not 0 < size <= MAX_VOCABULARY_SIZE:
            raise ValueError(
                f"the vocabulary size must be from 1 to {MAX_VOCABULARY_SIZE}"
            )
        is_total_row = col("term").isNull()
        top_terms = save(
            top_overall(
                _term_counts(tokenized),
                [is_total_row.desc(), desc("occurrences"), "term"],
                size + 1,
            ),
            "vocabulary",
            size=F.count("term"),
            texts=sum_or_zero(when(is_total_row, col("doc_freq"))),
            positive_texts=sum_or_zero(when(is_total_row, col("positive_rows"))),
        )
        num_docs = top_terms.figures["texts"]
        terms_df = top_terms.rows.filter(~is_total_row).withColumns(
            {
                "term_index": col("place") - 2,
                "idf": log((num_docs + 1) / (col("doc_freq") + 1)),
            }
        )
        return cls(
            terms_df.drop("place"),
            top_terms.figures["size"],
            num_docs,
            top_terms.figures["positive_texts"],
        )

    def counter(self) -> CountVectorizerModel:
        """Build a model that counts these terms into the sparse vector ``raw_features``.

        Vector indices are independent of ``term_index``. Fitting on the terms is ten times faster than
        ``from_vocabulary``, which sends them to the JVM one at a time.
        """
        # MLlib requires at least one term, so fall back to a space, which never matches a token.
        terms_df = (
            self.terms
            if self.size
            else create_arrow_dataframe(
                self.terms.sparkSession, [(" ",)], "term string"
            )
        )
        vectorizer = CountVectorizer(
            inputCol="filtered_words",
            outputCol="raw_features",
            vocabSize=max(self.size, 1),
        )
        return vectorizer.fit(terms_df.select(array("term").alias("filtered_words")))


@dataclass(frozen=True)
class TfIdf:
    """A vocabulary and the fitted count and IDF models that transform ``filtered_words`` into ``features``."""

    vocabulary: Vocabulary
    counter: CountVectorizerModel
    idf: IDFModel

    def labelled_features(self, tokenized: DataFrame) -> DataFrame:
        """Return the ``label`` and TF-IDF ``features`` of each row."""
        return self.idf.transform(self.counter.transform(tokenized)).select(
            "label", "features"
        )


@contextmanager
def training_features(
    tokenized: DataFrame, size: int = VOCABULARY_SIZE
) -> Iterator[tuple[TfIdf, DataFrame]]:
    """Fit a TF-IDF model and yield it with the training rows' ``label`` and ``features``.

    Term counts stay cached until the context exits, because each fit scans them twice.
    """
    vocabulary = Vocabulary.learn(tokenized, size)
    if not vocabulary.texts:
        raise ValueError("there are no texts to train on")
    vectorizer = vocabulary.counter()
    with cached(
        vectorizer.transform(tokenized).select("label", "raw_features")
    ) as counts_df:
        idf = IDF(inputCol="raw_features", outputCol="features").fit(counts_df)
        yield TfIdf(vocabulary, vectorizer, idf), idf.transform(counts_df).select(
            "label", "features"
        )


def tfidf(tokenized: DataFrame, vocabulary: Vocabulary, key_col: str) -> DataFrame:
    """Return each document's in-vocabulary terms with their frequency ``tf`` and unnormalised TF-IDF ``weight``.

    Terms are counted within each row and the vocabulary is broadcast, so no shuffle is needed.
    """
    return (
        tokenized.select(
            key_col, inline(value_counts("filtered_words")).alias("term", "tf")
        )
        .join(broadcast(vocabulary.terms), "term")
        .select(
            key_col,
            "term",
            "term_index",
            "tf",
            (col("tf") * col("idf")).alias("weight"),
        )
    )


def post_terms(
    posts: DataFrame, stop_words: Sequence[str], *keep_cols: str
) -> DataFrame:
    """Return deduplicated English posts with ``keep_cols`` and ``filtered_words`` (no stop words or empty tokens)."""
    return with_filtered_words(
        deduplicate_posts(clean_english_texts(posts), "text_clean", *keep_cols),
        stop_words,
    )


def term_occurrences(posts: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """Explode the filtered tokens of each English post into one ``term`` row per occurrence."""
    # An inner explode would make Spark tokenize each text two more times to check that it has tokens.
    terms_df = post_terms(posts, stop_words).select(
        explode_outer("filtered_words").alias("term")
    )
    return terms_df.filter(col("term").isNotNull())


def daily_coverage(
    posts: DataFrame, vocabulary: Vocabulary, stop_words: Sequence[str]
) -> DataFrame:
    """Compute the daily share of in-vocabulary tokens in English posts, and the number of posts that have none."""
    tokenized = with_filtered_words(
        clean_english_texts(filter_dated_posts(posts)), stop_words
    )
    in_vocab_count = aggregate(
        _sparse_counts()["values"], lit(0.0), lambda acc, count: acc + count
    )
    post_counts_df = deduplicate_posts(
        vocabulary.counter().transform(tokenized),
        "date",
        F.size("filtered_words").alias("tokens"),
        in_vocab_count.cast("long").alias("known"),
    )
    return post_counts_df.groupBy("date").agg(
        F.count("*").alias("posts"),
        F.sum("tokens").alias("tokens"),
        F.sum("known").alias("known_tokens"),
        try_divide(F.sum("known"), F.sum("tokens")).alias("coverage"),
        count_if(col("known") == 0).alias("blind_posts"),
    )


def _term_counts(tokenized: DataFrame) -> DataFrame:
    """Count occurrences and document frequency per term. The row with a null term holds the document totals.

    Each document is exploded into a null sentinel and its distinct terms (for document frequency), followed by all
    its terms (for occurrences). This needs only simple counts, so each task shuffles just one row per term. The
    outer explode stops Spark from tokenizing each text again just to check that the array is non-empty.
    """
    doc_freq_terms = array_prepend(
        array_distinct("filtered_words"), lit(None).cast("string")
    )
    term_arrays_df = tokenized.select(
        "label", "filtered_words", doc_freq_terms.alias("once_each")
    )
    exploded_df = term_arrays_df.select(
        "label",
        F.size("once_each").alias("row_entries"),
        concat("once_each", "filtered_words").alias("all"),
    ).select("label", "row_entries", posexplode_outer("all").alias("position", "term"))
    is_doc_freq_entry = col("position") < col("row_entries")
    is_positive = col("label") == 1
    return exploded_df.groupBy("term").agg(
        count_if(~is_doc_freq_entry).alias("occurrences"),
        count_if(is_doc_freq_entry).alias("doc_freq"),
        count_if(~is_doc_freq_entry & is_positive).alias("positive_occurrences"),
        count_if(is_doc_freq_entry & is_positive).alias("positive_rows"),
    )


def _sparse_counts() -> Column:
    return unwrap_udt("raw_features")
