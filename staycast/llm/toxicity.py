"""A toxicity classifier: mean-pooled subword embeddings followed by a linear softmax layer.

This is the model of Joulin et al., "Bag of Tricks for Efficient Text Classification", 2016. A misspelled word keeps
most of its character n-grams, and therefore most of its embedding, even if it never appeared in training.

A few insults contribute little to a long text's mean and would be outweighed by thousands of spurious correlations.
Spark therefore first counts every subword in the sample by label, and only those that a likelihood-ratio test
associates with toxic texts get a trainable embedding. The rest have a zero vector but still count toward the mean.

The test counts a subword once per distinct word in a text. Repeated lines thus add no evidence, while a stem with
many inflections is selected even in a language that has only a handful of toxic examples.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, greatest, lit, log, when

from staycast.llm.labelled import (
    SAMPLE_ROWS,
    sample_labelled_documents,
    deduplicate_sample,
)
from staycast.llm.subwords import (
    SubwordBags,
    build_subword_bags,
    distinct_subwords,
    subword_counts,
)
from staycast.llm.texts import batch_texts, to_utf8_bytes
from staycast.sources.scratch import stage

THRESHOLD = 0.3
VOCABULARY_SIZE = 4096
DIMENSIONS = 16
TRAINING_STEPS = 400

# Critical value of the G statistic at p = 1e-5.
_MIN_EVIDENCE = 19.5

# The purity of a subword that is nine times as frequent in toxic texts. Training would barely update subwords below
# this, yet they occur in most texts and would make up nearly all bag entries.
_MIN_PURITY = 0.8

# A subword found in only one text, however often, may just reflect that text's topic.
_MIN_TOXIC_TEXTS = 2

# A word that never occurs in clean texts stays toxic when harmless text is added, so it is trained as if its text were
# up to this many times as long. The factor decays quickly with impurity: a word that sometimes occurs in clean texts
# only indicates toxicity at high frequency.
_DILUTION = 5
_DILUTION_POWER = 32

_LEARNING_RATE = 0.5
_PURITY_POWER = 8
_MOMENT_DECAYS = (0.9, 0.99)


@dataclass(frozen=True)
class ToxicityModel:
    """One ``embeddings`` row per hash in the sorted ``vocabulary``, plus the softmax ``weights`` and ``bias``."""

    vocabulary: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def score(self, text_col: str = "text") -> Column:
        """Return the toxicity probability of a text column. Nulls and texts with no words are scored on bias alone."""

        @arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            return pa.array(
                np.concatenate(
                    [
                        [],
                        *(self.probabilities(batch) for _, batch in batch_texts(texts)),
                    ]
                )
            )

        return toxicity(to_utf8_bytes(text_col))

    def probabilities(self, texts: list[str]) -> np.ndarray:
        """Return the toxicity probability of each text in an in-memory list."""
        bags = build_subword_bags(texts, self.vocabulary)
        mean_embeddings = np.zeros((len(texts), self.embeddings.shape[1]))
        np.add.at(
            mean_embeddings,
            bags.rows,
            bags.shares[:, None] * self.embeddings[bags.entries],
        )
        return _softmax(
            (mean_embeddings[:, :, None] * self.weights).sum(axis=1) + self.bias
        )[:, 1]

    def drop_toxic(
        self, documents: DataFrame, threshold: float = THRESHOLD
    ) -> DataFrame:
        """Keep rows whose ``text`` scores below the threshold, with duplicates and all columns. Does not shuffle."""
        return documents.filter(self.score() < threshold)


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    vocabulary_size: int = VOCABULARY_SIZE,
    seed: int = 42,
) -> ToxicityModel:
    """Fit ``labels.toxic`` from the ``text`` of at most ``sample_rows`` documents, joined on ``doc_id``.

    Near-duplicates count once. Only the sample's subword bags, each with at most ``vocabulary_size`` entries, are
    collected. Training needs both classes: otherwise every text scores about 1 if all labels are toxic, else about 0.
    """
    sample = deduplicate_sample(
        sample_labelled_documents(documents, labels, "toxic", sample_rows, seed)
    )
    sample_labels = sample.select("doc_id", "label").toArrow().sort_by("doc_id")
    is_toxic = sample_labels["label"].to_numpy()
    selected_subwords = _select_predictive_subwords(sample, vocabulary_size).sort_by(
        "subword"
    )
    vocabulary = selected_subwords["subword"].to_numpy()
    purity = selected_subwords["purity"].to_numpy()

    schema = f"doc_id {dict(sample.dtypes)['doc_id']}, entries array<int>, shares array<float>"
    features = (
        sample.mapInArrow(partial(_vectorize_batches, vocabulary=vocabulary), schema)
        .toArrow()
        .sort_by("doc_id")
    )
    entries, shares = (
        features[name].combine_chunks() for name in ("entries", "shares")
    )
    bags = SubwordBags(
        *(
            array.to_numpy()
            for array in (
                entries.value_parent_indices(),
                entries.flatten(),
                shares.flatten(),
            )
        )
    )
    dilution = _DILUTION ** (purity**_DILUTION_POWER)
    scaled_bags = bags._replace(
        shares=bags.shares / np.where(is_toxic[bags.rows], dilution[bags.entries], 1)
    )
    return ToxicityModel(vocabulary, *_train(scaled_bags, is_toxic, purity, seed))


def _select_predictive_subwords(sample: DataFrame, max_subwords: int) -> pa.Table:
    """Select the subwords most predictive of toxicity by G-test. ``purity`` is near 1 if absent from clean texts."""
    partials = sample.mapInArrow(
        _count_subwords, "subword long, clean long, toxic long, toxic_texts long"
    )
    counts = stage(
        partials.groupBy("subword").agg(
            *(F.sum(name).alias(name) for name in partials.columns[1:])
        )
    )
    totals_df = counts.agg(
        *(greatest(F.sum(label), lit(1)).alias(label) for label in ("clean", "toxic"))
    )
    totals = totals_df.first().asDict()
    grand_total = sum(totals.values())

    p_pooled = (col("clean") + col("toxic")) / grand_total
    cells = ((col(label), total * p_pooled) for label, total in totals.items())
    g_statistic = 2 * sum(
        when(count > 0, count * log(count / expected)).otherwise(0)
        for count, expected in cells
    )
    p_clean, p_toxic = (
        col(label) / total + 1 / grand_total for label, total in totals.items()
    )
    scored = counts.withColumns(
        {"evidence": g_statistic, "purity": (p_toxic - p_clean) / (p_toxic + p_clean)}
    )
    is_predictive = f"toxic_texts >= {_MIN_TOXIC_TEXTS} AND evidence >= {_MIN_EVIDENCE} AND purity >= {_MIN_PURITY}"
    return (
        scored.filter(is_predictive)
        .orderBy(desc("evidence"), "subword")
        .limit(max_subwords)
        .toArrow()
    )


def _count_subwords(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each subword's counts by label and toxic document frequency, pre-aggregated a few megabytes at a time."""
    for batch in batches:
        for label in (0, 1):
            for _, texts in batch_texts(
                batch["text"].filter(batch["label"].to_numpy() == label), 2**21
            ):
                subwords, counts = subword_counts(texts)
                toxic_doc_counts = np.zeros_like(counts)
                for text in texts if label else ():
                    toxic_doc_counts[
                        np.searchsorted(subwords, distinct_subwords(text))
                    ] += 1
                counts_by_label = {
                    "clean": counts * (1 - label),
                    "toxic": counts * label,
                }
                yield pa.record_batch(
                    {
                        "subword": subwords,
                        **counts_by_label,
                        "toxic_texts": toxic_doc_counts,
                    }
                )


def _vectorize_batches(
    batches: Iterator[pa.RecordBatch], vocabulary: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, texts in batch_texts(batch["text"]):
            rows, entries, shares = build_subword_bags(texts, vocabulary)
            offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
            arrays = (
                pa.ListArray.from_arrays(offsets, values)
                for values in (np.int32(entries), np.float32(shares))
            )
            yield pa.record_batch(
                [batch["doc_id"].slice(start, len(texts)), *arrays],
                ["doc_id", "entries", "shares"],
            )


def _train(
    bags: SubwordBags, labels: np.ndarray, purity: np.ndarray, seed: int
) -> list[np.ndarray]:
    """Jointly fit the embeddings, weights and bias by minimizing cross-entropy with Adam.

    A subword's learning rate decays quickly with its impurity, so fragments shared by insults and harmless words keep
    a low weight. Mean pooling and the output layer are both linear, so each step computes logits per subword first.
    """
    targets = np.eye(2)[labels]
    embeddings = np.zeros((len(purity), DIMENSIONS))
    weights = np.random.default_rng(seed).standard_normal((DIMENSIONS, 2))
    bias = np.log(targets.sum(axis=0) + [1, 1e-3])
    parameters = [embeddings, weights, bias]
    lr_scales = [purity[:, None] ** _PURITY_POWER, 1.0, 0.1]
    moments = [np.zeros((2, *param.shape)) for param in parameters]
    beta1, beta2 = _MOMENT_DECAYS
    for step in range(1, TRAINING_STEPS + 1):
        logits = (
            _summed(
                bags.rows,
                bags.shares[:, None] * (embeddings @ weights)[bags.entries],
                len(labels),
            )
            + bias
        )
        errors = _softmax(logits) - targets
        subword_errors = _summed(
            bags.entries, bags.shares[:, None] * errors[bags.rows], len(purity)
        )
        gradients = [
            subword_errors @ weights.T,
            embeddings.T @ subword_errors,
            errors.sum(axis=0),
        ]
        for param, gradient, (m, v), lr_scale in zip(
            parameters, gradients, moments, lr_scales, strict=True
        ):
            m += (1 - beta1) * (gradient - m)
            v += (1 - beta2) * (gradient**2 - v)
            param -= (
                _LEARNING_RATE
                * lr_scale
                * m
                / (1 - beta1**step)
                / (np.sqrt(v / (1 - beta2**step)) + 1e-8)
            )
    return parameters


def _summed(group_ids: np.ndarray, values: np.ndarray, num_groups: int) -> np.ndarray:
    return np.stack(
        [np.bincount(group_ids, column, num_groups) for column in values.T], axis=1
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
