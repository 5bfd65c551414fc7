"""The sentiment model: logistic regression on TF-IDF features, as a standard MLlib pipeline."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from feedtide.ml.features import (
    VOCABULARY_SIZE,
    Vocabulary,
    tokenizer,
    training_features,
)
from feedtide.sources.literals import create_arrow_dataframe
from feedtide.storage.folders import Folder, VersionStore
from feedtide.storage.scratch import cached

# Default hyperparameters: regularisation strength (L2 only) and iteration limit.
L2_STRENGTH = 0.01
MAX_ITERATIONS = 20

THRESHOLD = 0.5

# Iterations are so cheap per row that scheduling overhead would dominate smaller tasks.
_MIN_ROWS_PER_TASK = 50_000


def is_positive() -> Column:
    """Return a predicate that is true when a scored row's probability exceeds ``THRESHOLD``."""
    return col("probability") > THRESHOLD


def sentiment_label() -> Column:
    """Return a ``sentiment`` column labelling each scored row ``positive`` or ``negative``."""
    return when(is_positive(), "positive").otherwise("negative").alias("sentiment")


@dataclass(frozen=True)
class SentimentModel:
    """A fitted five-stage pipeline: tokenizer, stop word removal, term counts, IDF and logistic regression."""

    pipeline: PipelineModel

    @property
    def trained_on(self) -> int:
        """The number of training rows."""
        *_, idf, _ = self.pipeline.stages
        return idf.numDocs

    def score(self, texts: DataFrame) -> DataFrame:
        """Add the ``probability`` of label 1 and a ``prediction`` to a batch or streaming DataFrame.

        Scores the ``text_clean`` column and drops rows where it is null.
        """
        probability = vector_to_array(col("probability"))[1]
        return (
            self.pipeline.transform(texts.filter(col("text_clean").isNotNull()))
            .select(*texts.columns, probability.alias("probability"))
            .withColumn("prediction", is_positive().cast("double"))
        )

    def explain(self, vocabulary: Vocabulary) -> DataFrame:
        """Return each term's document frequency by class and its contribution to the log odds per occurrence."""
        *_, vectorizer, idf, classifier = self.pipeline.stages
        term_weights = (classifier.coefficients.toArray() * idf.idf.toArray()).tolist()
        weights_df = create_arrow_dataframe(
            vocabulary.terms.sparkSession,
            zip(vectorizer.vocabulary, term_weights, strict=True),
            "term string, weight double",
        )
        negative_rows = col("doc_freq") - col("positive_rows")
        return vocabulary.terms.join(weights_df, "term").select(
            "term", "positive_rows", negative_rows.alias("negative_rows"), "weight"
        )


@dataclass(frozen=True)
class Trainer:
    """Fits sentiment models to DataFrames with ``text_clean`` and ``label`` columns."""

    stop_words: Sequence[str]
    vocabulary_size: int = VOCABULARY_SIZE
    max_iterations: int = MAX_ITERATIONS

    def tokenize(self, texts: DataFrame) -> DataFrame:
        """Add ``words`` and ``filtered_words`` using the same stages as the fitted models."""
        return self._tokenizer.transform(texts)

    def vocabulary(self, texts: DataFrame) -> Vocabulary:
        """Build the vocabulary that a model fitted to ``texts`` would use."""
        return Vocabulary.learn(self.tokenize(texts), self.vocabulary_size)

    def fit(self, texts: DataFrame, strength: float = L2_STRENGTH) -> SentimentModel:
        """Fit a model to all rows of ``texts``."""
        model, _ = self.fit_with_vocabulary(texts, strength)
        return model

    def fit_with_vocabulary(
        self, texts: DataFrame, strength: float = L2_STRENGTH
    ) -> tuple[SentimentModel, Vocabulary]:
        """Fit a model and return it with its vocabulary counts. Texts are read, cleaned and tokenized only once."""
        tokenized_df = self.tokenize(texts).select("label", "filtered_words")
        with cached(tokenized_df), training_features(
            tokenized_df, self.vocabulary_size
        ) as (tfidf, features_df):
            classifier = self.regression(features_df, tfidf.vocabulary.texts, strength)
        pipeline = PipelineModel(
            [*self._tokenizer.stages, tfidf.counter, tfidf.idf, classifier]
        )
        return SentimentModel(pipeline), tfidf.vocabulary

    def regression(
        self, features_df: DataFrame, num_rows: int, strength: float
    ) -> LogisticRegressionModel:
        """Fit the logistic regression stage to ``label`` and ``features``. ``num_rows`` is used to size partitions."""
        estimator = LogisticRegression(
            family="binomial", regParam=strength, maxIter=self.max_iterations
        )
        classifier = estimator.fit(
            features_df.coalesce(math.ceil(num_rows / _MIN_ROWS_PER_TASK))
        )
        # Clear the training summary, which would be shipped with every scoring task. It references the session,
        # which Spark 4.1 cannot serialise once an Observation has been used in it.
        classifier._java_obj.setSummary(
            features_df.sparkSession._jvm.scala.Option.empty()
        )
        return classifier

    @cached_property
    def _tokenizer(self) -> PipelineModel:
        return tokenizer(self.stop_words)


@dataclass(frozen=True)
class ModelStore:
    """Versioned storage for the serving model. A new version becomes active only once it is fully written."""

    folder: Folder

    def save(self, model: SentimentModel) -> None:
        """Save ``model`` as the new serving version. Earlier versions are retained for rollback."""
        VersionStore(self.folder).add("model", model.pipeline.save)

    def load(self) -> SentimentModel:
        """Load the most recently saved model."""
        versions = VersionStore(self.folder).all()
        if not versions:
            raise FileNotFoundError(f"no model has been saved in {self.folder.path}")
        return SentimentModel(PipelineModel.load(versions[-1].path))
