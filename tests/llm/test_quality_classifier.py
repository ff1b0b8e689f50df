"""Test the label model against known accuracies and the classifier against held-out labels."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    corpus,
    junk,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import make_df
from vivier.llm import queries
from vivier.llm.quality_classifier import (
    QualityClassifier,
    filter_by_quality,
    score_quality,
    train_classifier,
)
from vivier.llm.weak_labels import fit_label_model


def test_label_model_recovers_accuracies_without_labels(spark):
    rng = np.random.default_rng(0)
    accuracy_on_good = np.array([0.97, 0.9, 0.75, 0.85, 0.6])
    accuracy_on_bad = np.array([0.5, 0.8, 0.9, 0.7, 0.45])
    is_good = rng.random((30_000, 1)) < 0.65
    is_correct = rng.random((30_000, 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct == is_good, 1, -1) * (rng.random((30_000, 5)) < 0.8)
    rows = [
        {"votes": row, "good": label}
        for row, (label,) in zip(votes.tolist(), is_good.tolist())
    ]
    votes_df = make_df(spark, "votes array<int>, good boolean", rows)

    model = fit_label_model(votes_df, 5)
    assert model.good_share == pytest.approx(0.65, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.02)
    assert model.accuracy_on_bad == pytest.approx(accuracy_on_bad, abs=0.02)
    n_correct = votes_df.filter(
        (model.posterior(F.col("votes")) > 0.5) == F.col("good")
    ).count()
    assert n_correct > ((votes.sum(axis=1) > 0) == is_good[:, 0]).sum()


@pytest.fixture(scope="module")
def classifier(spark):
    texts = [*map(prose, range(100, 300)), *map(junk, range(300, 360))]
    return train_classifier(
        with_conflicting_columns(corpus(spark, [*texts, *make_edge_case_rows()])),
        max_examples=200,
    )


def test_filter_keeps_unseen_prose_and_drops_unseen_junk(spark, classifier):
    texts = [*map(prose, range(30)), prose(30, 50_000), *map(junk, range(30))]
    docs = with_conflicting_columns(corpus(spark, texts))
    filtered_df = filter_by_quality(docs, classifier)

    assert sorted(row.doc_id for row in filtered_df.collect()) == list(range(31))
    assert filtered_df.columns == docs.columns
    assert_conflicting_columns_preserved(filtered_df)


def test_short_text_with_one_repeated_word_is_accepted(classifier):
    assert classifier.score(b"Baceli the the guhake.") > 0.5


def test_reloaded_classifier_filters_stream(spark, classifier, tmp_path):
    model_path, input_path, output_path, checkpoint_path = (
        str(tmp_path / name) for name in "abcd"
    )
    classifier.save(spark, model_path)
    docs = corpus(spark, [prose(0), junk(1), None])
    docs.write.parquet(input_path)

    stream_df = spark.readStream.schema(docs.schema).parquet(input_path)
    writer = filter_by_quality(
        stream_df, QualityClassifier.load(spark, model_path)
    ).writeStream
    writer.trigger(availableNow=True).start(
        output_path, checkpointLocation=checkpoint_path
    ).awaitTermination()
    assert [row.doc_id for row in spark.read.parquet(output_path).collect()] == [0]


def test_scores_every_edge_case_row(spark, classifier):
    scored_df = score_quality(
        with_conflicting_columns(corpus(spark, make_edge_case_rows())), classifier
    )
    rows = scored_df.collect()

    assert len(rows) == len(make_edge_case_rows()) and all(
        0 <= row.quality_score <= 1 for row in rows
    )
    assert all(
        (row.quality_score == 0) == (not (row.text or "").strip()) for row in rows
    )
    assert len({(row.text, row.quality_score) for row in rows}) == len(
        {row.text for row in rows}
    )
    assert_conflicting_columns_preserved(scored_df, "quality_score", "kept")


@pytest.mark.parametrize("n_examples", [0, 1, 80])
def test_accepts_prose_when_trained_without_negative_examples(spark, n_examples):
    model = train_classifier(corpus(spark, [prose(seed) for seed in range(n_examples)]))
    assert all(model.score(prose(seed).encode()) > 0.5 for seed in range(60, 100))


def test_predictions_match_human_labels(spark, sample_dir):
    labels = queries.read_corpus(spark, sample_dir, "labels")
    scored_df = queries.quality_scores(spark, sample_dir).join(labels, "doc_id")
    keep_rates = dict(
        scored_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] >= 0.99 and keep_rates[0] <= 0.05
