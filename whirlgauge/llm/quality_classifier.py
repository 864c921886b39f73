"""A positive-unlabelled (PU) quality classifier, trained on trusted and unlabelled texts with no negative examples.

It minimises the non-negative unbiased risk of Kiryo et al. (2017). This requires the class prior (the fraction of good
texts in the corpus), which is estimated from all documents with the best-bin method of Garg et al. (2021).
"""

import string
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from whirlgauge.llm.batches import list_array, bounds_to_group_ids, iter_text_chunks
from whirlgauge.llm.corpus import bounded_sample, select_texts
from whirlgauge.llm.descent import minimise_with_adam, sigmoid
from whirlgauge.llm.words import (
    ALPHANUMERIC,
    GOLDEN_RATIO_64,
    find_words,
    hash_ngrams,
    hash_words,
)

MAX_TRAINING_ROWS = 20_000

# Character classes used for ratio features: uppercase letters, digits, punctuation, other symbols and newlines.
CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:?",
    "!#$%&*+<=>@[\\]^_`{|}~",
    "\n",
)
N_FEATURES = len(CHARACTER_CLASSES) + 7

_SCORE_BINS = 1000
_L2_PENALTY = 1e-5


@dataclass(frozen=True)
class QualityModel:
    """A linear model over the output of `extract_quality_features`, and the class prior it was fitted with."""

    weights: np.ndarray
    bias: float
    prior: float

    def score(self, features: Column) -> Column:
        """Return a quality score from 0 to 1, where higher is better. A text with no words scores 0."""
        logit = sum(
            (features[i] * float(weight) for i, weight in enumerate(self.weights)),
            F.lit(float(self.bias)),
        )
        return F.when(features[0] > 0, 0.5 + 0.5 * F.tanh(logit / 2)).otherwise(0.0)


def extract_quality_features(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and the `features` of each row's full text: length, character and word ratios, and repetition.

    Rows with a null or duplicate `doc_id` are included. A null or empty text gets an all-zero vector.
    """

    def featurise_partition(batches):
        for chunk in iter_text_chunks(batches):
            values = _compute_text_features(chunk["text"]).astype(np.float32).ravel()
            features = list_array(values, np.arange(chunk.num_rows + 1) * N_FEATURES)
            yield pa.record_batch([chunk["doc_id"], features], ["doc_id", "features"])

    return select_texts(docs).mapInArrow(
        featurise_partition, "doc_id long, features array<float>"
    )


def fit_quality_model(
    corpus: DataFrame, trusted: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> QualityModel:
    """Fit a model on the output of `extract_quality_features` for an unlabelled `corpus` and for `trusted` texts.

    Both inputs are scanned several times. The weights are fitted on at most `max_rows` rows of each, and the prior is
    estimated from all rows. If either input has no text with words, every text with words scores 0.5.
    """
    datasets = [df.filter(F.col("features")[0] > 0) for df in (trusted, corpus)]
    positive, unlabelled = (_sample_feature_matrix(df, max_rows) for df in datasets)
    if not len(positive) or not len(unlabelled):
        return QualityModel(np.zeros(N_FEATURES), 0.0, 0.5)
    mean = unlabelled.mean(axis=0)
    std = unlabelled.std(axis=0) + 1e-3
    positive, unlabelled = (
        np.c_[(matrix - mean) / std, np.ones(len(matrix))]
        for matrix in (positive, unlabelled)
    )

    def build_unscaled_model(weights: np.ndarray) -> QualityModel:
        return QualityModel(
            weights[:-1] / std, weights[-1] - weights[:-1] @ (mean / std), 0.5
        )

    ranking_weights = minimise_with_adam(
        lambda w: _logistic_gradient(w, positive, unlabelled),
        np.zeros(N_FEATURES + 1),
        200,
        0.1,
    )
    prior = estimate_prior(
        *(
            _score_histogram(df, build_unscaled_model(ranking_weights))
            for df in datasets
        )
    )
    weights = minimise_with_adam(
        lambda w: nnpu_risk_gradient(w, positive, unlabelled, prior),
        ranking_weights,
        400,
        0.1,
    )
    return replace(build_unscaled_model(weights), prior=prior)


def nnpu_risk_gradient(
    weights: np.ndarray, positive: np.ndarray, unlabelled: np.ndarray, prior: float
) -> np.ndarray:
    """Compute the gradient for the non-negative PU risk under the sigmoid loss.

    The negative-class risk is the risk on all texts minus the positive class's contribution. Its true value cannot be
    negative, so a negative estimate indicates overfitting, and the gradient is reversed to raise it again.
    """
    positive_scores = sigmoid(positive @ weights)
    unlabelled_scores = sigmoid(unlabelled @ weights)
    positive_grad = (
        prior * (positive_scores * (1 - positive_scores)) @ positive / len(positive)
    )
    negative_grad = (unlabelled_scores * (1 - unlabelled_scores)) @ unlabelled / len(
        unlabelled
    ) - positive_grad
    if unlabelled_scores.mean() < prior * positive_scores.mean():
        return -negative_grad
    return negative_grad - positive_grad + _L2_PENALTY * weights


def estimate_prior(trusted_hist: np.ndarray, corpus_hist: np.ndarray) -> float:
    """Estimate the fraction of good texts from the score histograms of the trusted texts and the corpus.

    Above a score that no bad text reaches, the corpus's tail fraction is `prior` times that of the trusted texts. Every
    threshold gives an upper bound, and the lowest after adding its sampling error is chosen. The result is biased
    slightly downwards, since overestimating the prior forces false positives, while underestimating does little harm.
    """
    trusted_tail, corpus_tail = (
        np.cumsum(counts[::-1]) / counts.sum() for counts in (trusted_hist, corpus_hist)
    )
    error = np.sqrt(2 / trusted_hist.sum()) + np.sqrt(2 / corpus_hist.sum())
    best_bin = np.argmin((corpus_tail + error) / trusted_tail.clip(1e-12))
    return float(
        np.clip(corpus_tail[best_bin] / trusted_tail[best_bin] - error / 4, 0.01, 1)
    )


def _logistic_gradient(
    weights: np.ndarray, positive: np.ndarray, unlabelled: np.ndarray
) -> np.ndarray:
    """Compute the gradient for logistic regression of trusted against unlabelled texts.

    That model ranks texts in the same order as the true classifier.
    """
    positive_term = sigmoid(-positive @ weights) @ positive / len(positive)
    return (
        sigmoid(unlabelled @ weights) @ unlabelled / len(unlabelled)
        - positive_term
        + 0.01 * weights
    )


def _sample_feature_matrix(df: DataFrame, max_rows: int) -> np.ndarray:
    features = bounded_sample(df, F.struct("doc_id", "features"), max_rows).toArrow()[
        "features"
    ]
    return (
        features.combine_chunks()
        .flatten()
        .to_numpy()
        .astype(float)
        .reshape(-1, N_FEATURES)
    )


def _score_histogram(df: DataFrame, model: QualityModel) -> np.ndarray:
    bins = (
        df.groupBy(F.floor(model.score(F.col("features")) * _SCORE_BINS))
        .count()
        .collect()
    )
    return np.bincount(*zip(*bins), minlength=_SCORE_BINS + 1)


def _compute_text_features(texts: pa.Array) -> np.ndarray:
    words = find_words(texts)
    hashes = hash_words(words)
    word_lengths = words.ends - words.starts
    text_idx = bounds_to_group_ids(words.bounds)
    n_words = np.diff(words.bounds)
    n_bytes = np.diff(words.offsets)

    def count_characters(characters: str) -> np.ndarray:
        byte_mask = np.isin(np.arange(256), list(characters.encode()))
        return np.diff(
            np.searchsorted(np.flatnonzero(byte_mask.take(words.data)), words.offsets)
        )

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(text_idx, values, len(texts))

    def count_duplicate_ngrams(n: int) -> np.ndarray:
        ngrams, bounds = hash_ngrams(hashes, words.bounds, n)
        keys = np.sort(bounds_to_group_ids(bounds).view(np.uint64) << 40 | ngrams >> 24)
        return np.bincount(
            (keys[1:][keys[1:] == keys[:-1]] >> 40).view(np.int64), minlength=len(texts)
        )

    salted_hashes = hashes + text_idx.view(np.uint64) * GOLDEN_RATIO_64
    word_counts = [
        sum_per_text(word_lengths <= 3),
        sum_per_text(~ALPHANUMERIC[words.data[words.starts]]),
        sum_per_text(np.diff(salted_hashes, prepend=np.uint64(0)) == 0),
        count_duplicate_ngrams(1),
        count_duplicate_ngrams(3),
    ]
    # Smooth the denominators so that very short texts do not get extreme ratios by chance.
    ratios = [count / (n_words + 5) for count in word_counts]
    ratios += [
        count_characters(char_class) / (n_bytes + 30)
        for char_class in CHARACTER_CLASSES
    ]
    return np.column_stack(
        [
            np.log1p(n_words),
            np.log1p(sum_per_text(word_lengths) / n_words.clip(1)),
            *ratios,
        ]
    )
