"""A quality classifier: kernel ridge regression on document statistics, calibrated to a probability.

Random Fourier features approximate a Gaussian kernel (Rahimi and Recht, "Random features for large-scale
kernel machines", 2007), so the model is linear and its normal equations are a sum over partitions. All
labelled rows are used. Only those equations and a histogram are collected, and both have a fixed size.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    coalesce,
    col,
    count,
    floor,
    lit,
    stddev_pop,
)

from shoptrail.llm.batches import (
    Batches,
    limit_arrow_batches,
    split_batches,
    unpack_array,
)
from shoptrail.llm.corpus import select_texts
from shoptrail.llm.ragged import Ragged, run_starts
from shoptrail.llm.words import (
    shingles,
    tokenize_whitespace_with_lengths,
    to_utf8_bytes,
)
from shoptrail.operators.skew import split_by_bitmap
from shoptrail.workspace import materialize, write_intermediate

MIN_SCORE = 0.3

_BYTE_CLASSES = {
    "upper_case_share": string.ascii_uppercase,
    "digit_share": string.digits,
    "sentence_mark_share": ".,;:?",
    "symbol_share": "".join(set(string.punctuation) - set(".,;:?")),
    "line_break_share": "\n",
}
STATISTICS = (
    "log_words",
    "log_word_length",
    "short_word_share",
    "single_byte_word_share",
    "distinct_word_share",
    "distinct_trigram_share",
    "doubled_word_share",
    "byte_entropy",
    *_BYTE_CLASSES,
)

# Resolution of the calibration histogram, which covers ridge scores from -1 to 2.
_BINS_PER_UNIT = 500


@dataclass(frozen=True)
class FourierFeatures:
    """Maps statistics to vectors whose dot products approximate a Gaussian kernel on the standardised statistics."""

    centre: np.ndarray
    frequencies: np.ndarray

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        angles = (statistics - self.centre) @ self.frequencies
        return np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(angles.shape[1])


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier. Far from the training data, its ridge score reverts to ``prior``, the positive label rate."""

    features: FourierFeatures
    weights: np.ndarray
    prior: float
    knots: np.ndarray
    probabilities: np.ndarray

    def score(self, text: Column) -> Column:
        """Return the probability that a whole text is high quality. A null text, or one without words, scores 0."""

        @arrow_udf("double")
        def probability(texts: pa.Array) -> pa.Array:
            statistics = compute_text_statistics(texts)
            ridge_scores = self.prior + self.features(statistics) @ self.weights
            calibrated = np.interp(ridge_scores, self.knots, self.probabilities)
            return pa.array(
                np.where(
                    statistics[:, STATISTICS.index("log_words")] > 0, calibrated, 0.0
                )
            )

        return probability(text)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    n_frequencies: int = 128,
    bandwidth: float = 8,
    reg_param: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Fit a model on the documents whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

    Features come from the text only. Null labels, null ids and texts without words are ignored. Multiple labels for
    one id are averaged. With no labelled text, every text with words scores 0.5. ``bandwidth`` is the kernel
    bandwidth, in standard deviations of the statistics.
    """
    limit_arrow_batches(docs.sparkSession)
    valid_labels = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)")
    targets = materialize(
        valid_labels.groupBy("doc_id").agg(avg("quality").alias("target")), "targets"
    )
    candidate_docs, _ = split_by_bitmap(select_texts(docs), targets.select("doc_id"))
    labelled = candidate_docs.mapInArrow(
        _compute_batch_statistics, "doc_id bigint, statistics array<double>"
    ).join(targets, "doc_id")
    stat_cols = [col("statistics")[i] for i in range(len(STATISTICS))]
    with_words = labelled.where(stat_cols[STATISTICS.index("log_words")] > 0)
    examples = write_intermediate(with_words.select("statistics", "target"), "examples")
    prior, means, stddevs = examples.rows.agg(
        coalesce(avg("target"), lit(0.5)),
        array(*[coalesce(avg(column), lit(0.0)) for column in stat_cols]),
        array(*[coalesce(stddev_pop(column), lit(0.0)) for column in stat_cols]),
    ).first()
    # Floor the standard deviation so that a near-constant training statistic cannot blow up distances for new documents.
    scale = bandwidth * np.maximum(stddevs, 0.02)
    directions = np.random.default_rng(seed).standard_normal(
        (len(STATISTICS), n_frequencies)
    )
    features = FourierFeatures(np.array(means), directions / scale[:, None])

    gram, moments = _normal_equations(examples.rows, features, prior)
    # Use eigendecomposition: the threaded LU solver of some OpenBLAS builds hangs in a process that has forked a JVM.
    inverse = np.linalg.pinv(gram + reg_param * np.eye(len(gram)), hermitian=True)
    weights = inverse @ moments
    histogram = _leave_one_out_histogram(
        examples.rows, features, prior, weights, inverse
    )
    examples.discard()
    return QualityModel(
        features, weights, prior, *fit_isotonic_curve(histogram or [(prior, prior, 1)])
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep the rows whose text scores at least ``min_score``. Rows are scored independently, with no shuffle."""
    return docs.where(model.score(docs["text"]) >= min_score)


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of ``STATISTICS`` per text. No language-specific word lists are used."""
    parts = [
        _compute_statistics(batch["text"])
        for batch in split_batches([pa.record_batch({"text": texts})])
    ]
    return np.vstack([np.empty((0, len(STATISTICS))), *parts])


def fit_isotonic_curve(
    bins: list[tuple[float, float, int]],
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic regression with the pool adjacent violators algorithm and return its knots.

    ``bins`` must be in ascending score order. Each holds a sum of scores, a sum of targets and a count.
    """
    pools: list[np.ndarray] = []
    for pool in np.array(bins, float):
        while pools and pools[-1][1] * pool[2] >= pool[1] * pools[-1][2]:
            pool = pool + pools.pop()
        pools.append(pool)
    score_sums, target_sums, counts = np.transpose(pools)
    return score_sums / counts, target_sums / counts


def _compute_statistics(texts: pa.Array) -> np.ndarray:
    words, lengths = tokenize_whitespace_with_lengths(texts)
    trigrams = shingles(words, 3)
    text_bytes = to_utf8_bytes(texts)
    per_word = 1 / np.maximum(words.sizes, 1)
    byte_counts = np.array(
        [np.bincount(text_bytes[row], minlength=256) for row in range(len(text_bytes))]
    )
    byte_shares = byte_counts / np.maximum(text_bytes.sizes, 1)[:, None]
    return np.column_stack(
        [
            np.log1p(words.sizes),
            np.log1p(words.reduce(lengths) * per_word),
            words.reduce(lengths <= 3) * per_word,
            words.reduce(lengths == 1) * per_word,
            words.as_sets().sizes * per_word,
            trigrams.as_sets().sizes / np.maximum(trigrams.sizes, 1),
            words.reduce(~run_starts(words.values) & (words.positions() > 0))
            * per_word,
            -(byte_shares * np.log2(np.where(byte_counts, byte_shares, 1))).sum(axis=1),
            *[
                byte_shares[:, sorted(chars.encode())].sum(axis=1)
                for chars in _BYTE_CLASSES.values()
            ],
        ]
    )


def _compute_batch_statistics(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "statistics": _to_list_array(compute_text_statistics(batch["text"])),
            }
        )


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return Ragged.of_sizes(
        matrix.ravel(), np.full(len(matrix), matrix.shape[1])
    ).to_arrow()


def _iter_examples(
    batches: Batches, features: FourierFeatures
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        yield features(
            unpack_array(batch, "statistics").reshape(-1, len(STATISTICS))
        ), batch["target"].to_numpy()


def _normal_equations(
    examples: DataFrame, features: FourierFeatures, prior: float
) -> tuple[np.ndarray, np.ndarray]:
    n_features = 2 * features.frequencies.shape[1]

    def sum_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_features, n_features + 1))
        for vectors, targets in _iter_examples(batches, features):
            sums += vectors.T @ np.column_stack([vectors, targets - prior])
        cells = np.flatnonzero(np.triu(sums))
        yield pa.record_batch({"cell": cells, "value": sums.flat[cells]})

    partial_sums = examples.mapInArrow(sum_partition, "cell bigint, value double")
    totals = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    upper = np.zeros((n_features, n_features + 1))
    upper.flat[totals["cell"].to_numpy()] = totals["value"].to_numpy()
    return (
        upper[:, :n_features] + np.triu(upper[:, :n_features], 1).T,
        upper[:, n_features],
    )


def _leave_one_out_histogram(
    examples: DataFrame,
    features: FourierFeatures,
    prior: float,
    weights: np.ndarray,
    inverse: np.ndarray,
) -> list[tuple[float, float, int]]:
    """Build a histogram of the examples' leave-one-out scores, which have a closed form in ridge regression."""

    def score_leave_one_out(batches: Batches) -> Iterator[pa.RecordBatch]:
        for vectors, targets in _iter_examples(batches, features):
            leverage = ((vectors @ inverse) * vectors).sum(axis=1)
            scores = targets - (targets - prior - vectors @ weights) / (1 - leverage)
            yield pa.record_batch({"score": scores.clip(-1, 2), "target": targets})

    bins = (
        examples.mapInArrow(score_leave_one_out, "score double, target double")
        .groupBy(floor(col("score") * _BINS_PER_UNIT))
        .agg(F.sum("score"), F.sum("target"), count("*"))
    )
    return [tuple(sums) for _, *sums in sorted(bins.collect())]
