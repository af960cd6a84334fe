"""Text-based document quality scoring with an additive logistic model over whole-text statistics.

The features need no word list, so they work for any language with whitespace-delimited words. ``sites`` combines
this score with a prior based on the document's host and path.
"""

import math
import operator
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from staycast.llm.labelled import SAMPLE_ROWS, sample_labelled_documents
from staycast.llm.texts import split_passages, to_utf8_bytes

_BYTE_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "line_breaks": "\n",
    "full_stops": ".",
    "commas": ",",
    "symbols": string.punctuation.replace(".", "").replace(",", ""),
}

# Feature order: byte class ratios, word ratios, log word count, log bytes per word, and compressed-to-raw size ratio.
STATISTICS = (
    *_BYTE_CLASSES,
    "short_words",
    "distinct_words",
    "stutters",
    "word_count",
    "word_length",
    "compressed",
)

_BYTE_CLASS_MASKS = np.array(
    [
        [chr(byte) in members for byte in range(256)]
        for members in _BYTE_CLASSES.values()
    ],
    np.float64,
)
_SHORT_WORD_BYTES = 3

# Count distinct words per passage of this size so that the distinct-word ratio does not depend on text length.
_PASSAGE_BYTES = 4096

# Each feature's effect is piecewise linear between these sample quantiles, and constant outside them.
_KNOT_QUANTILES = (0.0, 0.05, 0.25, 0.5, 0.75, 0.95, 1.0)

_RIDGE_PENALTY = 1.0
_NEWTON_STEPS = 25


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted model: ``knots`` per feature, a coefficient per knot interval, and the sample's ``prior`` log-odds."""

    knots: np.ndarray
    coefficients: np.ndarray
    prior: float

    def evidence(self, text_col: str = "text") -> Column:
        """Return the text's log-likelihood ratio of good to bad quality, or null if it has no words."""

        @arrow_udf("double")
        def quality_evidence(texts: pa.Array) -> pa.Array:
            log_ratios = (
                _piecewise_linear_basis(text_statistics(texts), self.knots)
                * self.coefficients
            ).sum(axis=1)
            return pa.array(log_ratios, mask=np.isnan(log_ratios))

        return quality_evidence(to_utf8_bytes(text_col))


def fit_quality_classifier(
    documents: DataFrame,
    labels: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    seed: int = 42,
) -> QualityClassifier:
    """Fit a classifier for ``labels.quality`` on the ``text`` of up to ``sample_rows`` documents, joined on ``doc_id``.

    Only the sample's statistics are collected to the driver. With no labels, the model's evidence is always neutral.
    """

    @arrow_udf("array<double>")
    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.array(list(text_statistics(texts)), pa.list_(pa.float64()))

    sample_df = sample_labelled_documents(
        documents, labels, "quality", sample_rows, seed
    )
    training = (
        sample_df.select("doc_id", "label", extract_features("text").alias("values"))
        .toArrow()
        .sort_by("doc_id")
    )
    values = (
        training["values"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(STATISTICS))
    )
    has_words = ~np.isnan(values[:, 0])
    values = values[has_words]
    is_good = training["label"].to_numpy()[has_words]

    knots = np.quantile(
        values if len(values) else np.zeros((1, len(STATISTICS))),
        _KNOT_QUANTILES,
        axis=0,
    ).T
    prior = math.log((is_good.sum() + 1) / (len(is_good) - is_good.sum() + 1))
    return QualityClassifier(
        knots,
        _fit_logistic_regression(
            _piecewise_linear_basis(values, knots), is_good, prior
        ),
        prior,
    )


def text_statistics(texts: pa.Array) -> np.ndarray:
    """A row of ``STATISTICS`` per text in bytes; not a number for a text without words."""
    compressor = zstandard.ZstdCompressor(1)
    return np.array(
        [_compute_statistics(text.as_py(), compressor) for text in texts]
    ).reshape(-1, len(STATISTICS))


def _compute_statistics(
    text: bytes, compressor: zstandard.ZstdCompressor
) -> list[float]:
    byte_counts = np.zeros(256, np.int64)
    n_words = n_short = n_distinct = n_repeats = 0
    for passage in split_passages(text, _PASSAGE_BYTES):
        byte_counts += np.bincount(np.frombuffer(passage, np.uint8), minlength=256)
        words = passage.split()
        n_words += len(words)
        n_short += np.count_nonzero(
            np.fromiter(map(len, words), np.int64, len(words)) <= _SHORT_WORD_BYTES
        )
        n_distinct += len(set(words))
        n_repeats += sum(map(operator.eq, words, words[1:]))
    if not n_words:
        return [math.nan] * len(STATISTICS)
    sizes = (
        math.log(n_words),
        math.log(len(text) / n_words),
        min(len(compressor.compress(text)) / len(text), 1.0),
    )
    return [
        *_BYTE_CLASS_MASKS @ byte_counts / len(text),
        n_short / n_words,
        n_distinct / n_words,
        n_repeats / n_words,
        *sizes,
    ]


def _piecewise_linear_basis(values: np.ndarray, knots: np.ndarray) -> np.ndarray:
    """Build the design matrix: an intercept plus a ramp from 0 to 1 for each knot interval of each feature."""
    ramps = (
        (values[:, :, None] - knots[:, :-1]) / np.maximum(np.diff(knots), 1e-3)
    ).clip(0, 1)
    return np.column_stack(
        [np.ones(len(values)), ramps.reshape(len(values), knots.size - len(knots))]
    )


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, offset: float
) -> np.ndarray:
    """Fit ridge logistic regression with Newton's method, halving any step that would increase the loss."""

    def loss(coefficients: np.ndarray) -> float:
        log_odds = features @ coefficients + offset
        return (
            np.logaddexp(0, log_odds) - labels * log_odds
        ).sum() + _RIDGE_PENALTY * (coefficients @ coefficients) / 2

    coefficients = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = (1 + np.tanh((features @ coefficients + offset) / 2)) / 2
        hessian = (
            features.T * (probs * (1 - probs))
        ) @ features + _RIDGE_PENALTY * np.eye(len(coefficients))
        step = np.linalg.solve(
            hessian, features.T @ (probs - labels) + _RIDGE_PENALTY * coefficients
        )
        while loss(coefficients - step) > loss(coefficients) + 1e-9:
            step /= 2
        coefficients = coefficients - step
    return coefficients
