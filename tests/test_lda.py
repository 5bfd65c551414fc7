"""Test the block-wise LDA topic model against the MLlib implementation."""

from random import Random

import numpy as np
import pytest
from pyspark.ml.clustering import LDA
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame

from feedtide.ml import lda
from feedtide.ml.lda import TopicModel
from feedtide.session import default_settings
from feedtide.storage.scratch import cached

TERMS, TOPICS, PASSES, PRIOR = 120, 3, 5, 0.5


def create_random_texts_df(spark, num_docs: int) -> DataFrame:
    """Create sparse document vectors of 1 to 40 terms, each document drawing on one third of the vocabulary."""
    rng, rows = Random(0), []
    for doc_id in range(num_docs):
        terms = rng.sample(range(doc_id % 3, TERMS, 3), rng.randint(1, 40))
        rows.append(
            (
                doc_id,
                Vectors.sparse(TERMS, {term: rng.uniform(0.2, 3) for term in terms}),
            )
        )
    return (
        spark.createDataFrame(rows, ["id", "features"])
        .repartition(4, "id")
        .sortWithinPartitions("id")
    )


@pytest.mark.parametrize(("count", "seed"), [(300, 42), (50, -7), (1, 42)])
def test_topics_and_distributions_match_mllib_for_same_seed(
    spark, monkeypatch, count, seed
):
    monkeypatch.setattr(lda, "_CHUNK_BYTES", 5_000)
    monkeypatch.setattr(lda, "_BLOCK_CELLS", 100)
    lda_params = {
        "subsamplingRate": 1.0,
        "learningOffset": 1.0,
        "optimizeDocConcentration": False,
    }
    small_batch_conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    with cached(create_random_texts_df(spark, count)) as documents, default_settings(
        spark, small_batch_conf
    ):
        mllib_model = LDA(
            k=TOPICS, seed=seed, maxIter=PASSES, docConcentration=[PRIOR], **lda_params
        ).fit(documents)
        expected = dict(
            mllib_model.transform(documents).select("id", "topicDistribution").collect()
        )
        model = TopicModel.fit(documents, TERMS, TOPICS, PASSES, PRIOR, seed)
        distributions = sorted(model.transform(documents, "id").collect())

    assert model.words == pytest.approx(mllib_model.topicsMatrix().toArray(), rel=1e-9)
    assert model.top_terms(5).tolist() == [
        row["termIndices"] for row in mllib_model.describeTopics(5).collect()
    ]
    assert distributions == [
        (doc_id, pytest.approx(expected[doc_id].toArray(), abs=1e-10))
        for doc_id in range(count)
    ]


def test_digamma_matches_breeze_to_ten_decimals_across_input_range(spark):
    breeze_digamma = getattr(
        getattr(spark._jvm, "breeze.numerics.package$digamma$digammaImplDouble$"),
        "MODULE$",
    )
    x = np.geomspace(0.01, 1e12, 200)
    assert np.log(lda._exp_digamma(x)) == pytest.approx(
        [breeze_digamma.apply(value) for value in x.tolist()], abs=1e-10
    )


@pytest.mark.parametrize(("topics", "passes"), [(1, 5), (2, -1)])
def test_fit_rejects_invalid_hyperparameters(spark, topics, passes):
    with pytest.raises(ValueError, match="at least 2 topics"):
        TopicModel.fit(
            create_random_texts_df(spark, 1), TERMS, topics, passes, PRIOR, 42
        )
