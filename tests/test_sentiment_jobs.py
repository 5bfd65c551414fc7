"""Tests for sampling, train/test splits and model evaluation, persistence and refresh. Inline tweets are synthetic."""

import io
import math
from collections import Counter
from datetime import date

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, desc

from feedtide import schemas
from feedtide.jobs import sentiment as jobs
from feedtide.ml import tweets
from feedtide.ml.evaluation import classification_metrics, threshold_curve
from feedtide.ml.features import default_stop_words
from feedtide.ml.selection import cross_validate
from feedtide.ml.sentiment import ModelStore, Trainer
from feedtide.plans import sentiment as plans
from feedtide.session import default_settings
from feedtide.sources.dataset import read_table
from feedtide.sources.literals import create_arrow_dataframe, create_sentences_df
from tests.support import assert_rows_equal, collect_sorted_rows

TRAINER = Trainer(["the"])


@pytest.fixture
def models(folder) -> ModelStore:
    return ModelStore(folder / "model")


def create_labelled_lines_df(
    spark, *examples: tuple[int, str], written: str | None = None
):
    return create_arrow_dataframe(
        spark,
        [(target, None, written, None, None, text) for target, text in examples],
        schemas.LABELLED_LINE,
    )


def is_within_four_stddevs(count: int, trials: int, probability: float) -> bool:
    return abs(count - trials * probability) <= 4 * math.sqrt(
        trials * probability * (1 - probability)
    )


def test_sample_is_deterministic_and_independent_of_split(spark):
    df = spark.range(50_000)
    sample = collect_sorted_rows(tweets.sample_with_cap(df, "id"))
    assert is_within_four_stddevs(len(sample), 50_000, 0.0625)
    assert (
        collect_sorted_rows(tweets.sample_with_cap(df.repartition(3), "id")) == sample
    )
    assert collect_sorted_rows(tweets.sample_with_cap(df, "id", seed=7)) != sample
    test_count = (
        tweets.with_split(tweets.sample_with_cap(df, "id"), "id")
        .filter("split = 'test'")
        .count()
    )
    assert is_within_four_stddevs(test_count, len(sample), 0.2)


def test_sample_cap_is_exact_and_has_no_position_bias(spark):
    df = spark.range(200_000)
    capped = collect_sorted_rows(tweets.sample_with_cap(df, "id", cap=1000))
    assert len(capped) == 1000
    assert set(capped) < set(collect_sorted_rows(tweets.sample_with_cap(df, "id")))
    assert is_within_four_stddevs(
        sum(row_id < 100_000 for (row_id,) in capped), 1000, 0.5
    )


def test_split_is_independent_of_row_order_and_partitioning(spark):
    df = spark.range(5000)
    split_rows = collect_sorted_rows(tweets.with_split(df, "id"))
    assert (
        collect_sorted_rows(
            tweets.with_split(df.orderBy(desc("id")).repartition(3), "id")
        )
        == split_rows
    )
    assert is_within_four_stddevs(
        sum(split == "test" for _, split in split_rows), 5000, 0.2
    )


@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
def test_sample_and_split_have_no_label_bias(spark, datasets, data):
    cleaned = collect_sorted_rows(plans.clean_tweets(spark, datasets[data]))
    sample = collect_sorted_rows(plans.sample_training_rows(spark, datasets[data]))
    split_rows = collect_sorted_rows(plans.split_train_test(spark, datasets[data]))
    assert Counter(sample) <= Counter(cleaned)
    assert [row[:2] for row in split_rows] == [row[:2] for row in cleaned]
    for label, label_count in Counter(row[1] for row in cleaned).items():
        assert is_within_four_stddevs(
            sum(row[1] == label for row in sample), label_count, 0.0625
        )
        assert is_within_four_stddevs(
            sum(row[1:] == (label, "test") for row in split_rows), label_count, 0.2
        )


@pytest.mark.parametrize("highest", [1.0, 0.5])
def test_metrics_match_mllib(spark, highest):
    rows = [(int(i % 3 == 0), highest * (i % 11) / 10) for i in range(100)]
    scored_df = create_arrow_dataframe(spark, rows, "label int, probability double")
    predictions_df = scored_df.select(
        "label", (col("probability") > 0.5).cast("double").alias("prediction")
    )
    for metric in ("accuracy", "f1"):
        expected = MulticlassClassificationEvaluator(metricName=metric).evaluate(
            predictions_df
        )
        assert classification_metrics(scored_df).first()[metric] == pytest.approx(
            expected
        )


def test_metrics_are_null_for_empty_input(spark):
    empty_df = create_arrow_dataframe(spark, [], "label int, probability double")
    assert_rows_equal(
        classification_metrics(empty_df), [(0, 0, 0, 0, 0, 0, None, None)]
    )
    assert_rows_equal(
        threshold_curve(empty_df),
        [(percent, 0, 0, 0, None, None) for percent in range(5, 100, 5)],
    )


@pytest.mark.parametrize(
    ("examples", "probability"), [([(4, "good")], 1.0), ([(0, "the"), (4, " ")], 0.5)]
)
def test_single_class_or_empty_vocabulary_yields_constant_model(
    spark, examples, probability
):
    texts_df = tweets.label_and_clean_tweets(create_labelled_lines_df(spark, *examples))
    assert_rows_equal(
        TRAINER.fit(texts_df).score(texts_df).select("probability").distinct(),
        [(probability,)],
    )


def test_score_drops_rows_with_null_text(spark):
    model = TRAINER.fit(
        tweets.label_and_clean_tweets(
            create_labelled_lines_df(spark, (0, "bad"), (4, "good"))
        )
    )
    scored_df = model.score(
        create_arrow_dataframe(spark, [("good",), (None,)], "text_clean string")
    )
    assert_rows_equal(scored_df.drop("probability"), [("good", 1.0)])


def test_fit_raises_on_empty_training_set(spark):
    with pytest.raises(ValueError, match="no texts"):
        TRAINER.fit(
            tweets.label_and_clean_tweets(create_labelled_lines_df(spark, (4, "@ann")))
        )


def test_newly_fitted_model_scores_after_session_uses_observation(spark):
    session = spark.newSession()
    session.range(1).observe(Observation(), F.count("*")).count()
    texts_df = tweets.label_and_clean_tweets(
        create_labelled_lines_df(session, (0, "bad"), (4, "good"))
    )
    assert collect_sorted_rows(
        TRAINER.fit(texts_df).score(texts_df), "label", "prediction"
    ) == [(0, 0.0), (1, 1.0)]


def test_cross_validation_prefers_stronger_regularization_on_tie(spark):
    rows = [
        (row_id, row_id % 2, ["bad", "good"][row_id % 2]) for row_id in range(-6, 6)
    ]
    texts_df = create_arrow_dataframe(
        spark, rows, "row_id long, label int, text_clean string"
    )
    selection = cross_validate(texts_df, "row_id", TRAINER, [0.1, 0.01])
    assert selection.strength == 0.1
    assert set(collect_sorted_rows(selection.results, "tested", "accuracy")) == {
        (4, 1.0)
    }


def test_interrupted_save_preserves_previous_model(spark, models, monkeypatch):
    texts_df = tweets.label_and_clean_tweets(
        create_labelled_lines_df(spark, (0, "bad  day"), (4, "the good day"))
    )
    model = TRAINER.fit(texts_df)
    models.save(model)

    def failing_save(pipeline: PipelineModel, path: str) -> None:
        pipeline.stages[0].save(path)
        raise OSError("stopped")

    monkeypatch.setattr(PipelineModel, "save", failing_save)
    with pytest.raises(OSError, match="stopped"):
        models.save(model)
    assert collect_sorted_rows(models.load().score(texts_df)) == collect_sorted_rows(
        model.score(texts_df)
    )


@pytest.mark.parametrize(
    ("latest", "serving"),
    [([(4, "sick")], "candidate"), ([(0, "sick")], "current"), ([], "current")],
)
def test_candidate_is_promoted_only_if_at_least_as_accurate(
    spark, models, latest, serving
):
    historical_df = create_labelled_lines_df(
        spark, (0, "sick"), (0, "bad"), (4, "good")
    )
    models.save(TRAINER.fit(tweets.label_and_clean_tweets(historical_df)))
    incoming_df = (
        create_labelled_lines_df(
            spark, (4, "sick"), (4, "sick"), written="Sun Jul 21 23:59:59 UTC 2024"
        )
        .union(create_labelled_lines_df(spark, (4, "sick"), written="some day"))
        .union(
            create_labelled_lines_df(
                spark, *latest, written="Mon Jul 22 00:00:00 UTC 2024"
            )
        )
    )
    result_df = jobs.refresh_model(
        historical_df, incoming_df, date(2024, 7, 22), TRAINER, models
    )

    train_counts = {"current": 3, "candidate": 6}
    expected = [
        (name, count, len(latest), name == serving)
        for name, count in train_counts.items()
    ]
    assert_rows_equal(result_df.drop("accuracy"), expected)
    assert models.load().trained_on == train_counts[serving]


@pytest.fixture
def delivery_file(spark, datasets, tmp_path) -> str:
    lines = (
        read_table(spark, datasets["sample"], "labelled_csv")
        .toArrow()
        .sort_by("line_id")["raw_line"]
    )
    (tmp_path / "tweets.csv").write_bytes(b"\n".join(lines.to_pylist()))
    return str(tmp_path / "tweets.csv")


def test_end_to_end_job_fits_on_training_split_only(
    spark, delivery_file, models, any_warehouse
):
    sentences_df = create_sentences_df(spark, ["I love this great day", "bad and sad"])
    trainer = Trainer(default_stop_words())
    report = jobs.run_sentiment_job(
        delivery_file, sentences_df, trainer, models, any_warehouse
    )

    metrics = report.figures
    rows = collect_sorted_rows(
        report.predictions, "held_out", "text_clean", "label", "prediction"
    )
    assert (
        metrics["loaded"]
        >= metrics["cleaned"]
        == metrics["trained"] + metrics["held_out"]
        == len(rows)
    )
    assert is_within_four_stddevs(metrics["held_out"], metrics["cleaned"], 0.2)
    correct_count = sum(
        held_out and label == prediction for held_out, _, label, prediction in rows
    )
    assert metrics["accuracy"] == correct_count / metrics["held_out"] >= 0.68

    train_words = {
        word
        for held_out, text, _, _ in rows
        if not held_out
        for word in text.lower().split()
    }
    assert set(models.load().pipeline.stages[2].vocabulary) <= train_words | {""}
    assert_rows_equal(
        any_warehouse.table(jobs.PREDICTIONS_TABLE).read(),
        [("I love this great day", 1.0, "positive"), ("bad and sad", 0.0, "negative")],
    )
    out = io.StringIO()
    report.show(out)
    assert "f1: 0." in out.getvalue() and "POSITIVE" in out.getvalue()


def test_holdout_set_is_independent_of_file_partitioning(
    spark, delivery_file, models, warehouse
):
    def get_split_rows(**settings: str) -> list[tuple]:
        with default_settings(spark, settings):
            report = jobs.run_sentiment_job(
                delivery_file,
                create_sentences_df(spark, []),
                TRAINER,
                models,
                warehouse,
            )
        return collect_sorted_rows(report.predictions, "ids", "text_clean", "held_out")

    assert get_split_rows() == get_split_rows(
        **{"spark.sql.files.maxPartitionBytes": "50k"}
    )


def test_duplicate_rows_get_unique_ids(spark):
    with_ids_df = tweets.with_content_ids(
        spark.range(70_001).select((col("id") > 0).alias("content"))
    )
    assert collect_sorted_rows(
        with_ids_df.groupBy("content").agg(count_distinct("row_id"))
    ) == [(False, 1), (True, 70_000)]


def test_show_predictions_prints_all_rows_in_order(spark):
    scored_df = spark.range(1500, 0, -1).selectExpr(
        "id sentence_id", "id tweet_text", "0.5 probability", "'no' sentiment"
    )
    out = io.StringIO()
    jobs.show_predictions(scored_df, out)
    assert out.getvalue().splitlines()[2:] == [
        f"|{sentence_id}|0.5|NO|" for sentence_id in range(1, 1501)
    ]


def test_quick_mode_trains_on_stored_sample(spark, delivery_file, models, warehouse):
    sentences_df = create_sentences_df(spark, [])
    metrics = jobs.run_sentiment_job(
        delivery_file, sentences_df, TRAINER, models, warehouse, quick=True
    ).figures
    sample_count = warehouse.table(jobs.TRAINING_SAMPLE).read().count()
    assert metrics["trained"] + metrics["held_out"] == sample_count
    assert is_within_four_stddevs(sample_count, metrics["cleaned"], 0.0625)
