"""Toxicity scoring that is robust to obfuscated spelling.

Each text is normalized by `deobfuscation` and then scored by a noisy-OR model over binary features
(cues). Each cue has a probability of making a text toxic, which is zero for most. Presence cues
mark that a character n-gram occurs at all, so an insult is not diluted by a long text around it.
Recurrence cues mark that it repeats, which separates abuse from occasional benign use of a word.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadweave.llm.arrays import (
    from_list_array,
    offsets_to_segment_ids,
    segment_sums,
    distinct_per_segment,
    value_counts,
)
from quadweave.llm.deobfuscation import Deobfuscator, train_char_ngram_model
from quadweave.llm.documents import select_texts
from quadweave.llm.tasks import Batches, map_batches
from quadweave.llm.texts import Letters, as_strings, slice_text_batches
from quadweave.llm.training import count_features, sample_labelled_texts
from quadweave.plans.scratch import materialize_with_metrics

GRAM_SIZES = (4, 5, 6)
HASH_BITS = 21
# An n-gram is recurring if it occurs at least twice, and at least once per this many characters.
RECURRENCE_SPAN = 1000

# Two cues (presence and recurrence) per hash bucket, including the sentinel bucket.
_NUM_CUES = 2 * ((1 << HASH_BITS) + 1)
# Pseudocount of clean texts added to each cue, which keeps its probability below 1.
_CLEAN_PRIOR = 0.1
_EM_STEPS = 300
_MIN_PROBABILITY = 1e-7


@dataclass(frozen=True)
class ToxicityModel:
    """A character n-gram model, per-cue hazards, and a base hazard that applies to every text.

    A text is clean with probability exp(-h), where h is the sum of its hazards.
    """

    spelling: np.ndarray
    hazards: np.ndarray
    base_hazard: float


def _extract_cues(texts: list[str], cue_mask: np.ndarray) -> pa.ListArray:
    """Return each text's cues in `cue_mask`: 2 * bucket for presence, plus 1 for recurrence."""
    letters, packed_keys = Letters(texts), []
    bucket_mask = cue_mask.view(np.uint16)
    for buckets in letters.grams(GRAM_SIZES, HASH_BITS):
        positions = np.flatnonzero(
            (bucket_mask.take(buckets) > 0) & (buckets < 1 << HASH_BITS)
        )
        packed_keys.append(
            offsets_to_segment_ids(np.searchsorted(positions, letters.offsets)) << 32
            | buckets[positions]
        )
    keys, counts = value_counts(np.concatenate(packed_keys))
    text_ids = keys >> 32
    presence_cues = 2 * (keys & 0xFFFFFFFF)
    is_recurring = (counts > 1) & (
        counts * RECURRENCE_SPAN >= np.diff(letters.offsets)[text_ids]
    )
    text_ids = np.append(text_ids, text_ids[is_recurring])
    cues = np.append(presence_cues, presence_cues[is_recurring] + 1)
    return distinct_per_segment(
        text_ids[cue_mask[cues]], cues[cue_mask[cues]], len(texts)
    )


def _select_toxic_cues(
    clean_counts: np.ndarray, toxic_counts: np.ndarray, toxic_rate: float
) -> np.ndarray:
    """Return a mask of cues found in more toxic than clean texts that pass a significance test.

    Among n cues that occur in multiple texts, chance alone gives likelihood ratios up to about n.
    """
    is_selected = toxic_counts > clean_counts
    positives = toxic_counts[is_selected]
    negatives = clean_counts[is_selected]
    precision = positives / (positives + negatives)
    log_ratio = positives * np.log(precision / toxic_rate)
    log_ratio += negatives * np.log(
        np.where(negatives > 0, 1 - precision, 1) / (1 - toxic_rate)
    )
    is_selected[is_selected] = log_ratio > np.log1p(
        np.count_nonzero(clean_counts + toxic_counts > 1)
    )
    return is_selected


def _fit_noisy_or(
    toxic_cue_sets: pa.ListArray, doc_freqs: np.ndarray, n_texts: int
) -> tuple[np.ndarray, float]:
    """Fit the per-cue hazards and the base hazard by expectation maximisation.

    The E-step distributes responsibility for each toxic text among its cues. The M-step divides
    each cue's total by its document frequency. Cues that explain many texts explain away the rest.
    """
    cues, offsets = from_list_array(toxic_cue_sets)
    unique_cues, cue_indices = np.unique(cues, return_inverse=True)
    text_ids = offsets_to_segment_ids(offsets)
    trials = doc_freqs[unique_cues] + _CLEAN_PRIOR
    probs = np.full(len(unique_cues), 0.01)
    base_prob = 0.01
    for _ in range(_EM_STEPS):
        log_clean = np.bincount(
            text_ids, np.log1p(-probs)[cue_indices], len(toxic_cue_sets)
        )
        weights = -1.0 / np.expm1(log_clean + np.log1p(-base_prob))
        probs = (
            probs
            * np.bincount(cue_indices, weights[text_ids], len(unique_cues))
            / trials
        )
        base_prob = (base_prob * weights.sum() + 0.5) / (n_texts + 1.0)
        is_active = probs[cue_indices] > _MIN_PROBABILITY
        text_ids = text_ids[is_active]
        cue_indices = cue_indices[is_active]
    hazards = np.zeros(_NUM_CUES, np.float32)
    hazards[unique_cues] = -np.log1p(-probs)
    return hazards, -np.log1p(-base_prob)


def learn_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 20_000,
    max_training_bytes: int = 64 << 20,
) -> ToxicityModel:
    """Train the spelling model on all of `docs` and the toxicity model on a labelled sample.

    `labels` has `doc_id` and `label` (1 for toxic). The sample holds whole texts and is capped at
    `max_training_rows` and `max_training_bytes`; see `sample_labelled_texts` for how invalid labels
    are handled. Only cue counts and the selected cues of toxic texts are collected to the driver.
    """
    sc = docs.sparkSession.sparkContext
    spelling_model = train_char_ngram_model(docs)
    spelling_bc = sc.broadcast(spelling_model)

    def deobfuscate(batches: Batches) -> Batches:
        deobfuscator = Deobfuscator(spelling_bc.value)
        for batch in slice_text_batches(batches):
            restored = pa.array(deobfuscator.restore(as_strings(batch["text"])))
            yield batch.drop_columns("text").append_column("text", restored)

    def extract_all_cues(texts: pa.Array) -> list[np.ndarray]:
        return [
            _extract_cues(as_strings(texts), np.ones(_NUM_CUES, bool)).values.to_numpy()
        ]

    sample = sample_labelled_texts(docs, labels, max_training_rows, max_training_bytes)
    restored = map_batches(sample, deobfuscate, sample.schema)
    sample, metrics = materialize_with_metrics(
        restored, toxic=F.count_if(F.col("label") == 1)
    )
    clean_counts, toxic_counts = count_features(
        sample, extract_all_cues, (2, _NUM_CUES)
    )
    toxic_rate = (metrics["toxic"] + 0.5) / (metrics["rows"] + 1)
    cue_mask_bc = sc.broadcast(
        _select_toxic_cues(clean_counts, toxic_counts, toxic_rate)
    )

    def extract_selected_cues(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            cues = _extract_cues(as_strings(batch["text"]), cue_mask_bc.value)
            yield pa.record_batch({"draw": batch["draw"], "suspects": cues})

    schema = "draw bigint, suspects array<int>"
    toxic_rows = (
        map_batches(sample.where("label = 1"), extract_selected_cues, schema)
        .toArrow()
        .sort_by("draw")
    )
    params = _fit_noisy_or(
        toxic_rows["suspects"].combine_chunks(),
        clean_counts + toxic_counts,
        metrics["rows"],
    )
    return ToxicityModel(spelling_model, *params)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return (doc_id, restored, score): each deobfuscated text and its probability of being toxic.

    Null text becomes an empty string. A text without letters gets the base probability, which is
    0.5 for a model trained without labels. No shuffle is required.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)

    def score_batches(batches: Batches) -> Batches:
        model = model_bc.value
        deobfuscator = Deobfuscator(model.spelling)
        cue_mask = model.hazards > 0
        for batch in slice_text_batches(batches):
            restored = deobfuscator.restore(as_strings(batch["text"]))
            cues, offsets = from_list_array(_extract_cues(restored, cue_mask))
            hazards = segment_sums(model.hazards[cues], offsets) + model.base_hazard
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "restored": restored,
                    "score": -np.expm1(-hazards),
                }
            )

    return map_batches(
        select_texts(docs),
        score_batches,
        "doc_id bigint, restored string, score double",
    )
