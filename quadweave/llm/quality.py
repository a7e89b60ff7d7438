"""Text quality classifier using an SVM with naive Bayes features (NBSVM, Wang and Manning 2012).

Each text is represented by binary features: its hashed word and word-shape n-grams. Each feature is
scaled by its log-count ratio between the two classes, and a linear support vector machine is fitted
to the scaled vectors by dual coordinate descent (Hsieh et al. 2008).
"""

import warnings
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quadweave.llm.arrays import (
    from_list_array,
    splitmix64,
    offsets_to_segment_ids,
    segment_sums,
    distinct_per_segment,
)
from quadweave.llm.documents import select_texts
from quadweave.llm.tasks import Batches, map_batches
from quadweave.llm.texts import Words, as_bytes, slice_text_batches
from quadweave.llm.training import count_features, sample_labelled_texts

HASH_BITS = 20
WORD_GRAM_SIZE = 2
SHAPE_GRAM_SIZE = 4

# Sigmoid slope that maps a margin of 1, where the support vectors lie, to a score of 0.95.
_SCORE_SLOPE = 3.0


def _build_byte_class_table() -> np.ndarray:
    """Map letters and digits to their character class, and other ASCII characters to themselves."""
    byte_classes = np.arange(256, dtype=np.uint64)
    for first, last in ("az", "AZ", "09"):
        byte_classes[ord(first) : ord(last) + 1] = ord(first)
    byte_classes[128:] = ord("a")
    return byte_classes


def _word_shape_features(
    words: Words, hashes: np.ndarray, text_ids: np.ndarray
) -> np.ndarray:
    """Encode each word's first and last byte class, and whether it repeats the previous word."""
    byte_values = np.frombuffer(words.data, np.uint8)
    byte_classes = _build_byte_class_table()
    is_repeat = np.zeros_like(hashes)
    is_repeat[1:] = (hashes[1:] == hashes[:-1]) & (text_ids[1:] == text_ids[:-1])
    return (
        byte_classes[byte_values[words.starts]] << 9
        | byte_classes[byte_values[words.ends - 1]] << 1
        | is_repeat
    )


def extract_binary_features(texts: pa.Array) -> pa.ListArray:
    """Return the distinct hash buckets of each text's n-grams."""
    words = Words(as_bytes(texts))
    hashes = words.hashes()
    text_ids = offsets_to_segment_ids(words.offsets)
    streams = (hashes, WORD_GRAM_SIZE), (
        _word_shape_features(words, hashes, text_ids),
        SHAPE_GRAM_SIZE,
    )
    ngram_text_ids, buckets = [], []
    for tokens, max_ngram_size in streams:
        ngram_hashes = np.zeros_like(tokens)
        for offset in range(max_ngram_size):
            last_tokens = tokens[offset:]
            ngram_hashes = splitmix64(ngram_hashes[: len(last_tokens)] + last_tokens)
            in_same_text = text_ids[: len(last_tokens)] == text_ids[offset:]
            ngram_text_ids.append(text_ids[offset:][in_same_text])
            buckets.append(ngram_hashes[in_same_text] >> (64 - HASH_BITS))
    return distinct_per_segment(
        np.concatenate(ngram_text_ids), np.concatenate(buckets), len(texts)
    )


def log_count_ratios(counts: np.ndarray, smoothing: float = 1.0) -> np.ndarray:
    """Return each feature's smoothed log-count ratio of class 1 to class 0, or 0 if it is unseen."""
    is_seen = counts.any(axis=0)
    smoothed = counts[:, is_seen] + smoothing
    probabilities = smoothed / smoothed.sum(axis=1, keepdims=True)
    ratios = np.zeros(counts.shape[1])
    ratios[is_seen] = np.log(probabilities[1] / probabilities[0])
    return ratios


@dataclass(frozen=True)
class QualityModel:
    """A linear model: one weight per hash bucket, scaled by its log-count ratio, and an intercept."""

    weights: np.ndarray
    intercept: float


def fit_hinge_loss(
    examples: list[np.ndarray],
    signs: list[int],
    ratios: np.ndarray,
    cost: float,
    tolerance: float = 0.01,
    max_epochs: int = 1000,
) -> QualityModel:
    """Minimise the regularised hinge loss over binary features scaled by `ratios`, in the dual.

    Each step solves exactly for one example's dual variable. Examples at a bound are skipped until
    the active set converges (shrinking). Training stops when a full pass finds no projected
    gradient above `tolerance`, and warns if that does not happen within `max_epochs` passes.
    """
    squared_ratios = ratios**2
    hessian_diagonal = [squared_ratios[features].sum() + 1.0 for features in examples]
    duals = [0.0] * len(examples)
    weights = np.zeros(len(ratios))
    intercept = 0.0
    all_indices = range(len(examples))
    rng = np.random.default_rng(0)
    active = all_indices
    for _ in range(max_epochs):
        max_gradient, next_active = 0.0, []
        for index in rng.permutation(active).tolist():
            features, sign, dual = examples[index], signs[index], duals[index]
            gradient = sign * (weights.take(features).sum() + intercept) - 1.0
            if (dual == 0.0 and gradient >= 0.0) or (dual == cost and gradient <= 0.0):
                continue
            duals[index] = min(
                max(dual - gradient / hessian_diagonal[index], 0.0), cost
            )
            step = sign * (duals[index] - dual)
            weights[features] += step * squared_ratios.take(features)
            intercept += step
            max_gradient = max(max_gradient, abs(gradient))
            next_active.append(index)
        if max_gradient <= tolerance and active is all_indices:
            break
        active = all_indices if max_gradient <= tolerance else next_active
    else:
        warnings.warn(
            f"the quality model did not converge in {max_epochs} passes", stacklevel=2
        )
    return QualityModel(weights.astype(np.float32), intercept)


def learn_quality(
    docs: DataFrame,
    labels: DataFrame,
    cost: float = 0.01,
    max_training_rows: int = 10_000,
    max_training_bytes: int = 32 << 20,
) -> QualityModel:
    """Train the classifier on a sample of the documents labelled 0 or 1 in `labels` (doc_id, label).

    The sample is capped at `max_training_rows` untruncated texts and `max_training_bytes` in total;
    see `sample_labelled_texts` for how irregular labels are handled. Only the sample's features are
    collected to the driver.
    """
    sample = sample_labelled_texts(docs, labels, max_training_rows, max_training_bytes)
    counts = count_features(
        sample,
        lambda texts: [extract_binary_features(texts).values.to_numpy()],
        (2, 1 << HASH_BITS),
    )

    def featurise_batches(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            yield batch.drop_columns("text").append_column(
                "features", extract_binary_features(batch["text"])
            )

    features_df = map_batches(
        sample, featurise_batches, "draw bigint, label int, features array<int>"
    )
    rows = features_df.toArrow()
    order = np.argsort(rows["draw"].to_numpy()).tolist()
    examples = [rows["features"][index].values.to_numpy() for index in order]
    signs = (2 * rows["label"].to_numpy()[order] - 1).tolist()
    return fit_hinge_loss(examples, signs, log_count_ratios(counts), cost)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return (doc_id, margin, score), with scores in [0, 1] and 0.5 at the decision boundary.

    The margin of a text with no words is the intercept. A model trained on no labels scores every
    text 0.5. No shuffle is required.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batches(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            features, offsets = from_list_array(extract_binary_features(batch["text"]))
            margins = (
                segment_sums(broadcast_model.value.weights[features], offsets)
                + broadcast_model.value.intercept
            )
            scores = (1.0 + np.tanh(_SCORE_SLOPE * margins / 2.0)) / 2.0
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "margin": margins, "score": scores}
            )

    return map_batches(
        select_texts(docs), score_batches, "doc_id bigint, margin double, score double"
    )
