"""Toxicity severity scoring with cumulative-link ordinal regression (McCullagh, 1980).

A linear model over sparse word features assigns each text a score s, and ordered thresholds t map it to grades:
P(grade > k) = sigmoid(s - t[k]). The features are the words and word prefixes most strongly associated with toxicity
in the labelled sample, plus text length, since longer texts contain more of these terms by chance.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from whirlgauge.llm.batches import (
    columns,
    group_bounds,
    bounds_to_group_ids,
    iter_text_chunks,
)
from whirlgauge.llm.corpus import bounded_sample, select_texts
from whirlgauge.llm.descent import minimise_with_adam, sigmoid
from whirlgauge.llm.words import ALPHANUMERIC, find_words, hash_words
from whirlgauge.session import checkpoint

MAX_TRAINING_ROWS = 20_000
MAX_TERMS = 2000
MAX_GRADE = 15
STEM_BYTES = (5, 6, 7, 8)

_SHORT_TEXT_BYTES = 600
_PREFILTER_BITS = 20


@dataclass(frozen=True)
class Features:
    """A sparse matrix in COO format with one row per text, one column per term and a final column for text length."""

    row: np.ndarray
    column: np.ndarray
    value: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, self.value * weights[self.column])


@dataclass(frozen=True)
class TrainingExamples:
    """A labelled sample: sorted hashes of the selected terms, their evidence, and each text's features and grade."""

    terms: np.ndarray
    evidence: np.ndarray
    features: Features
    grades: np.ndarray


@dataclass(frozen=True)
class SeverityModel:
    terms: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def exceedance(self, features: Features) -> np.ndarray:
        """Return a matrix with one row per text and P(grade > k) in column k."""
        return sigmoid(features.times(self.weights)[:, None] - self.thresholds)


def score_severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Score the toxicity of each document.

    Returns `doc_id`, `severity` (the expected grade), `grade` (the median), `p_toxic` (P(grade > 0)) and `toxic`.

    Each row is scored independently on its full text, even if its `doc_id` is null or duplicated. Null or empty text
    is non-toxic. Empty input returns no rows.
    """

    def score_partition(batches):
        for chunk in iter_text_chunks(batches):
            exceedance = model.exceedance(_extract_features(chunk["text"], model.terms))
            exceedance[pc.binary_length(chunk["text"]).to_numpy() == 0] = 0
            grade = (exceedance >= 0.5).sum(axis=1, dtype=np.int32)
            yield pa.record_batch(
                [
                    chunk["doc_id"],
                    exceedance.sum(axis=1),
                    grade,
                    exceedance[:, 0].copy(),
                    grade > 0,
                ],
                ["doc_id", "severity", "grade", "p_toxic", "toxic"],
            )

    return select_texts(docs).mapInArrow(
        score_partition,
        "doc_id long, severity double, grade int, p_toxic double, toxic boolean",
    )


def collect_examples(
    docs: DataFrame, labels: DataFrame, grade: Column, max_rows: int = MAX_TRAINING_ROWS
) -> TrainingExamples:
    """Sample at most `max_rows` labelled texts, select terms, and collect the features to the driver.

    `grade` is a column of `labels` ranging from 0 (non-toxic) to `MAX_GRADE`; nulls and out-of-range values are
    ignored. Examples are deduplicated by id and by text, keeping the highest grade.
    """
    valid_labels = labels.select("doc_id", grade.cast("int").alias("grade")).filter(
        F.col("grade").between(0, MAX_GRADE)
    )
    sampled_labels = bounded_sample(
        valid_labels.groupBy("doc_id").agg(F.max("grade").alias("grade")),
        F.col("doc_id"),
        max_rows,
    )
    sample = (
        select_texts(docs)
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("text")
        .agg(F.max("grade").alias("grade"))
    )
    sample = checkpoint(sample)
    terms, evidence = _select_terms(sample)

    def extract_partition_features(batches):
        for chunk in iter_text_chunks(batches):
            features = _extract_features(chunk["text"], terms)
            entries = {
                "column": np.int16(features.column),
                "value": np.float32(features.value),
            }
            yield pa.record_batch(
                {name: chunk[name].take(features.row) for name in ("key", "grade")}
                | entries
            )

    schema = "key long, grade int, column short, value float"
    entries = (
        sample.withColumn("key", F.xxhash64("text"))
        .mapInArrow(extract_partition_features, schema)
        .toArrow()
    )
    key, grades, column, value = columns(entries.sort_by("key"), *entries.column_names)
    bounds = group_bounds(key)
    return TrainingExamples(
        terms,
        evidence,
        Features(bounds_to_group_ids(bounds), column, value),
        grades[bounds[:-1]],
    )


def binary_labels_to_grades(
    examples: TrainingExamples, n_grades: int = 3
) -> TrainingExamples:
    """Convert binary labels to ordinal grades by binning toxic examples into quantiles of a binary model's score."""
    is_toxic = examples.grades > 0
    if not is_toxic.any():
        return examples
    scores = examples.features.times(
        fit_severity(replace(examples, grades=is_toxic.astype(int))).weights
    )
    bin_edges = np.quantile(scores[is_toxic], np.arange(1, n_grades) / n_grades)
    return replace(examples, grades=is_toxic * (1 + np.searchsorted(bin_edges, scores)))


def fit_severity(examples: TrainingExamples) -> SeverityModel:
    """Fit the model by penalised maximum likelihood. With no toxic examples, it always predicts non-toxic.

    An L1 penalty, stronger for terms with weak evidence, keeps the weights sparse. Weights are constrained to be
    non-negative so that harmless words cannot offset toxic ones.
    """
    features = examples.features
    grades = examples.grades
    n_features = len(examples.terms) + 1
    if not grades.any():
        return SeverityModel(examples.terms, np.zeros(n_features), np.array([np.inf]))
    n_thresholds = grades.max()
    l1_penalty = np.append(5 * np.exp(-examples.evidence), 1)

    # The parameter vector holds the weights, the first threshold, then the threshold increments (kept positive).
    def compute_gradient(params: np.ndarray) -> np.ndarray:
        thresholds = np.concatenate(
            [[-np.inf], np.cumsum(params[n_features:]), [np.inf]]
        )
        scores = features.times(params)
        gap_term = 1 / np.expm1(np.diff(thresholds))[grades]
        grad_lower = sigmoid(thresholds[grades] - scores) + gap_term
        grad_upper = -sigmoid(scores - thresholds[grades + 1]) - gap_term
        grad_thresholds = (
            np.bincount(grades, grad_lower, n_thresholds + 2)
            + np.bincount(grades + 1, grad_upper, n_thresholds + 2)
        )[1:-1]
        grad_weights = np.bincount(
            features.column,
            -features.value * (grad_lower + grad_upper)[features.row],
            n_features,
        )
        return np.concatenate(
            [grad_weights + l1_penalty, np.cumsum(grad_thresholds[::-1])[::-1]]
        )

    lower_bounds = np.concatenate(
        [np.zeros(n_features), [-np.inf], np.full(n_thresholds - 1, 0.01)]
    )
    fitted = minimise_with_adam(
        compute_gradient,
        np.concatenate([np.zeros(n_features), np.ones(n_thresholds)]),
        500,
        0.3,
        lower_bounds,
    )
    return SeverityModel(
        examples.terms, fitted[:n_features], np.cumsum(fitted[n_features:])
    )


def _select_terms(sample: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return up to `MAX_TERMS` terms and their evidence, a lower confidence bound on the log odds ratio of toxicity."""

    def count_doc_frequencies(batches):
        for chunk in iter_text_chunks(batches, 2 << 20):
            rows, terms = _extract_terms(chunk["text"])
            is_toxic = columns(chunk, "grade")[0][rows] > 0
            occurrences = pa.table(
                {
                    "term": terms.view(np.int64),
                    "row": rows,
                    "toxic": is_toxic,
                    "clean": ~is_toxic,
                }
            )
            deduplicated = occurrences.group_by(
                occurrences.column_names, use_threads=False
            ).aggregate([])
            counts = deduplicated.group_by("term", use_threads=False).aggregate(
                [("toxic", "sum"), ("clean", "sum")]
            )
            yield from pa.table(
                [col.cast("int64") for col in counts.columns],
                ["term", "toxic", "clean"],
            ).to_batches()

    n_toxic, n_clean = sample.agg(
        F.count_if(F.col("grade") > 0), F.count_if(F.col("grade") == 0)
    ).first()
    toxic_freq = F.sum("toxic") + 0.5
    clean_freq = F.sum("clean") + 0.5
    log_odds_ratio = F.log(toxic_freq / (n_toxic + 1 - toxic_freq)) - F.log(
        clean_freq / (n_clean + 1 - clean_freq)
    )
    top_terms = (
        sample.mapInArrow(count_doc_frequencies, "term long, toxic long, clean long")
        .groupBy("term")
        .agg(
            (log_odds_ratio - 2 * F.sqrt(1 / toxic_freq + 1 / clean_freq)).alias(
                "evidence"
            )
        )
        .filter("evidence > 1")
        .orderBy(F.desc("evidence"), "term")
        .take(MAX_TERMS)
    )
    top_terms.sort(key=lambda row: row.term % 2**64)
    return np.array([row.term for row in top_terms], np.int64).view(
        np.uint64
    ), np.array([row.evidence for row in top_terms])


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of every word, and of its proper prefixes with lengths in `STEM_BYTES`."""
    words = find_words(pc.utf8_lower(texts), ALPHANUMERIC)
    word_rows = bounds_to_group_ids(words.bounds)
    rows, terms = [word_rows], [hash_words(words)]
    for size in STEM_BYTES:
        is_longer = words.ends - words.starts > size
        rows.append(word_rows[is_longer])
        terms.append(
            ~hash_words(
                words._replace(
                    starts=words.starts[is_longer], ends=words.ends[is_longer]
                ),
                size,
            )
        )
    return np.concatenate(rows), np.concatenate(terms)


def _extract_features(texts: pa.Array, selected_terms: np.ndarray) -> Features:
    """Build the feature matrix: the square root of each selected term's count, and the negated log-scaled length."""
    rows, terms = _extract_terms(texts)
    prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
    prefilter[selected_terms >> (64 - _PREFILTER_BITS)] = True
    is_candidate = prefilter[(terms >> (64 - _PREFILTER_BITS)).view(np.int64)]
    rows = rows[is_candidate]
    terms = terms[is_candidate]
    column = np.searchsorted(selected_terms, terms).clip(max=len(selected_terms) - 1)
    flat_indices, counts = np.unique(
        (rows * MAX_TERMS + column)[selected_terms[column] == terms], return_counts=True
    )
    return Features(
        np.append(flat_indices // MAX_TERMS, np.arange(len(texts))),
        np.append(flat_indices % MAX_TERMS, np.full(len(texts), len(selected_terms))),
        np.append(
            np.sqrt(counts),
            -np.log1p(pc.binary_length(texts).to_numpy() / _SHORT_TEXT_BYTES),
        ),
    )
