"""Tests for the quality classifier on held-out labels, and for its components against exact solutions."""

from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shoptrail.llm.quality import (
    STATISTICS,
    FourierFeatures,
    fit_quality_model,
    fit_isotonic_curve,
    compute_text_statistics,
)
from shoptrail.llm.queries import train_quality_model, quality_scores, read_table
from tests.llm.support import documents, read_parquet_rows, table
from tests.support.results import rows

LABEL_COLUMNS = {"doc_id": pa.int64(), "quality": pa.int32()}


def test_held_out_predictions_are_accurate_and_calibrated(spark, corpus):
    scored_rows = rows(quality_scores(spark, corpus))
    labels = dict(read_parquet_rows(corpus, "labels", "doc_id", "quality"))
    assert [row[:1] for row in scored_rows] == sorted(
        read_parquet_rows(corpus, "documents", "doc_id")
    )
    for doc_id, held_out, score, predicted in scored_rows:
        assert (
            held_out == (crc32(str(doc_id).encode()) % 5 == 0)
            and 0 <= score <= 1
            and predicted == (score >= 0.3)
        )
    y_true, y_score, y_pred = np.array(
        [
            (labels[i], *outputs)
            for i, held_out, *outputs in scored_rows
            if held_out and i in labels
        ]
    ).T
    assert (y_true == y_pred).mean() >= 0.95 and y_pred[y_true == 1].all()
    assert ((y_score - y_true) ** 2).mean() < 0.3 * y_true.var()


def test_distributed_fit_solves_ridge_regression_on_training_rows_only(spark, corpus):
    model = train_quality_model(
        read_table(spark, corpus, "documents").repartition(5), corpus
    )
    texts = dict(read_parquet_rows(corpus, "documents", "doc_id", "text"))
    train_labels = {
        i: label
        for i, label in read_parquet_rows(corpus, "labels", "doc_id", "quality")
        if crc32(str(i).encode()) % 5
    }
    features = model.features(
        compute_text_statistics(pa.array([texts[doc_id] for doc_id in train_labels]))
    )
    residuals = (
        np.array(list(train_labels.values())) - model.prior - features @ model.weights
    )
    assert features.T @ residuals == pytest.approx(0.1 * model.weights, abs=1e-8)


def test_fourier_features_approximate_the_gaussian_kernel():
    rng = np.random.default_rng(0)
    points = rng.standard_normal((6, 3))
    features = FourierFeatures(np.zeros(3), rng.standard_normal((3, 20_000)))(points)
    assert features @ features.T == pytest.approx(
        np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / 2), abs=0.02
    )


def test_isotonic_calibration_pools_adjacent_violators():
    knots, probabilities = fit_isotonic_curve(
        [(0, 0, 1), (1, 1, 1), (6, 0, 3), (3, 1, 1)]
    )
    assert (knots.tolist(), probabilities.tolist()) == ([0, 1.75, 3], [0, 0.25, 1])


def test_computes_statistics_for_short_text():
    stats = dict(
        zip(STATISTICS, compute_text_statistics(pa.array(["x", "Go go go! 7"]))[1])
    )
    assert (
        stats["distinct_word_share"],
        stats["doubled_word_share"],
        stats["digit_share"],
    ) == (0.75, 0.25, 1 / 11)


def test_handles_edge_cases(spark):
    high_quality_texts = [
        f"Sentence number {i} has plain words, and then it ends." for i in range(10)
    ]
    texts = [
        *enumerate(high_quality_texts + ["BUY!!! " * count for count in range(9, 19)]),
        (20, None),
        (21, " "),
        (None, high_quality_texts[0]),
    ]
    docs_df = documents(spark, [*texts, texts[0], (22, "very long " * 400_000)])
    labels = [(doc_id, int(doc_id < 10)) for doc_id in range(20)] + [
        (0, 1),
        (1, None),
        (None, 0),
        (20, 1),
        (99, 0),
    ]
    model = fit_quality_model(docs_df, table(spark, LABEL_COLUMNS, labels))
    scores = rows(docs_df.select("doc_id", F.round(model.score(col("text")))))
    assert [score for _, score in scores[:23]] == [1] * 11 + [0] * 12 and scores[
        24
    ] == (None, 1)
    assert 0 <= scores[23][1] <= 1


def test_non_empty_text_scores_one_half_without_labels(spark):
    docs_df = documents(spark, [(1, "some words"), (2, "")])
    model = fit_quality_model(docs_df, table(spark, LABEL_COLUMNS, []))
    assert rows(docs_df.select("doc_id", model.score(col("text")))) == [
        (1, 0.5),
        (2, 0.0),
    ]
