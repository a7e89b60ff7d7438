"""Language identification by multinomial naive Bayes over hashed character n-grams.

N-gram counts for all languages are materialized in the shared folder. Log probabilities are
broadcast one bounded block of languages at a time, and each row keeps its best prediction across
blocks. This supports any number of languages without reducing the hash width.
"""

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadweave.llm.arrays import (
    from_list_array,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
    to_list_array,
)
from quadweave.llm.documents import doc_id, text
from quadweave.llm.tasks import Batches, map_batches
from quadweave.llm.texts import Letters, as_strings, slice_text_batches
from quadweave.llm.training import collect_count_matrix, feature_counts
from quadweave.plans.frames import spread
from quadweave.plans.scratch import LoopState, materialize

UNDETERMINED = "und"
NGRAM_SIZES = (1, 2, 3, 4)
CELLS_PER_BLOCK = 1 << 23
PASSAGE_LETTERS = 200
TOLERATED_LETTERS = 10

# Each character appears in this many n-grams. Log probabilities are divided by it to avoid
# overconfidence on even a single word. This changes the scores but never the language ranking.
_TEMPERATURE = sum(NGRAM_SIZES)


@dataclass(frozen=True)
class _LanguageBlock:
    """A block of languages with their unnormalised log priors and per-bucket log probabilities.

    `least_fits` is each language's fit threshold: the mean log probability of its training n-grams
    minus one standard deviation.
    """

    languages: list[str]
    log_weights: np.ndarray
    log_probabilities: np.ndarray
    least_fits: np.ndarray
    hash_bits: int

    @property
    def unknown_cost(self) -> float:
        """The most that an unseen n-gram's log probability can fall below `least_fits`."""
        return float(
            np.max(self.least_fits - self.log_probabilities.min(axis=1), initial=0)
        )

    def assess(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return joint log likelihoods, per-passage fit margins and each text's passage offsets.

        The log likelihoods form a temperature-scaled (language, text) matrix, based on the product
        of the log probability matrix and the sparse n-gram counts. A passage's margin is the amount
        by which it exceeds the `least_fits` threshold of its best-fitting language.
        """
        letters = Letters(texts)
        overflow_bucket = 1 << self.hash_bits
        passage_counts = -(-np.diff(letters.offsets) // PASSAGE_LETTERS)
        starts = np.repeat(
            letters.offsets[:-1], passage_counts
        ) + PASSAGE_LETTERS * concat_ranges(0, passage_counts)
        passage_bounds = np.append(starts, letters.offsets[-1])
        offsets = lengths_to_offsets(passage_counts)
        log_likelihoods = np.zeros((len(self.languages), len(starts)))
        ngram_counts = np.zeros(len(starts))
        for buckets in letters.grams(NGRAM_SIZES, self.hash_bits):
            ngram_counts += segment_sums(
                buckets != overflow_bucket, passage_bounds, np.int32
            )
            for lang_idx, log_probs in enumerate(self.log_probabilities):
                log_likelihoods[lang_idx] += segment_sums(
                    log_probs.take(buckets), passage_bounds
                )
        log_joint = self.log_weights[:, None] + np.add.reduceat(
            log_likelihoods, offsets[:-1], axis=1
        )
        margins = (log_likelihoods - np.outer(self.least_fits, ngram_counts)).max(
            axis=0
        )
        return log_joint / _TEMPERATURE, margins, offsets


def _compute_fit_threshold(log_probabilities: np.ndarray, counts: np.ndarray) -> float:
    mean = np.average(log_probabilities, weights=counts)
    return mean - np.sqrt(np.average((log_probabilities - mean) ** 2, weights=counts))


@dataclass(frozen=True)
class LanguageProfiles:
    """Blocks of languages sorted by name, each with a materialized table of n-gram counts."""

    counts: list[tuple[list[str], DataFrame]]
    hash_bits: int
    smoothing: float

    @property
    def languages(self) -> list[str]:
        """All languages seen in training."""
        return [name for names, _ in self.counts for name in names]

    def blocks(self) -> Iterator[_LanguageBlock]:
        """Yield the model for each block of languages, loading one at a time."""
        for languages, counts_df in self.counts:
            counts = collect_count_matrix(
                counts_df, (len(languages), (1 << self.hash_bits) + 1)
            )
            # N-grams that cross a text boundary go to the overflow bucket, so it counts documents.
            doc_counts = counts[:, -1]
            smoothed_counts = counts[:, :-1] + self.smoothing
            log_probs = np.zeros(counts.shape, np.float32)
            log_probs[:, :-1] = np.log(
                smoothed_counts / smoothed_counts.sum(axis=1, keepdims=True)
            )
            fit_thresholds = np.array(
                list(map(_compute_fit_threshold, log_probs[:, :-1], counts[:, :-1]))
            )
            yield _LanguageBlock(
                languages, np.log(doc_counts), log_probs, fit_thresholds, self.hash_bits
            )


def train_language_profiles(
    docs: DataFrame,
    hash_bits: int = 17,
    smoothing: float = 0.1,
    cells_per_block: int = CELLS_PER_BLOCK,
) -> LanguageProfiles:
    """Count the n-grams of every `text` whose `lang` is not null.

    The model has one cell per language and hash bucket, regardless of corpus size.
    `cells_per_block` limits how many cells a task counts or receives at a time (64 languages by
    default) and does not affect the result.
    """

    def hash_ngrams(texts: pa.Array) -> Iterator[np.ndarray]:
        return Letters(as_strings(texts)).grams(NGRAM_SIZES, hash_bits)

    labelled = docs.select(F.col("lang").cast("string"), text()).where(
        "lang IS NOT NULL"
    )
    block_size = max(cells_per_block >> hash_bits, 1)
    counts = []
    while (
        lang_rows := labelled.select("lang")
        .distinct()
        .orderBy("lang")
        .take(block_size + 1)
    ):
        languages = [row["lang"] for row in lang_rows[:block_size]]
        lang_idx = F.array_position(F.lit(languages), F.col("lang")) - 1
        block_docs = spread(labelled.where(F.col("lang") <= languages[-1])).withColumn(
            "label", lang_idx
        )
        counts.append(
            (
                languages,
                materialize(
                    feature_counts(block_docs, hash_ngrams, (1 << hash_bits) + 1)
                ),
            )
        )
        if len(lang_rows) <= block_size:
            break
        labelled = labelled.where(F.col("lang") > languages[-1])
    return LanguageProfiles(counts, hash_bits, smoothing)


def _score_language_block(shared: Broadcast, batches: Batches) -> Batches:
    """Update each text's prediction with one block of languages. Ties keep the earlier language."""
    block = shared.value
    languages = pa.array(block.languages)
    for batch in slice_text_batches(batches):
        log_joint, margins, offsets = block.assess(as_strings(batch["text"]))
        prev_best = batch["best"].to_numpy()
        prev_margins = from_list_array(batch["surplus"])[0]
        block_best = log_joint.max(axis=0)
        predictions = languages.take(log_joint.argmax(axis=0))
        updated_columns = {
            "lang_pred": pc.if_else(
                block_best > prev_best, predictions, batch["lang_pred"]
            ),
            "best": np.maximum(block_best, prev_best),
            "total": np.logaddexp(
                np.logaddexp.reduce(log_joint), batch["total"].to_numpy()
            ),
            "surplus": to_list_array(
                np.maximum(margins, prev_margins) if len(prev_margins) else margins,
                offsets,
            ),
        }
        yield pa.record_batch(
            {"others": batch["others"], "text": batch["text"], **updated_columns}
        )


def _with_predicted_language(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Return (others, text, lang_pred, score, fits), with the remaining columns nested in `others`.

    The score only compares the trained languages, so it is also near 1 for long gibberish. `fits`
    is true if a text's n-grams are about as likely as those of the training texts. Each passage is
    compared with its best-fitting language, so a text may mix languages. Up to `TOLERATED_LETTERS`
    letters may be entirely unseen, so a name or a code does not disqualify a short text.
    """
    spark = docs.sparkSession
    neg_inf = F.lit(float("-inf"))
    scored = spread(docs).select(
        F.struct("*").dropFields("text").alias("others"),
        text(),
        F.lit(UNDETERMINED).alias("lang_pred"),
        neg_inf.alias("best"),
        neg_inf.alias("total"),
        F.array().cast("array<double>").alias("surplus"),
    )
    loop_state, unknown_cost = LoopState(spark), 0.0
    for block_idx, block in enumerate(profiles.blocks()):
        scored = loop_state.save(scored)[0] if block_idx else scored
        score_block = functools.partial(
            _score_language_block, spark.sparkContext.broadcast(block)
        )
        scored = map_batches(scored, score_block, scored.schema.toNullable())
        unknown_cost = max(unknown_cost, block.unknown_cost)
    is_determined = F.col("text").rlike(r"\p{L}") & (F.col("best") > neg_inf)
    total_margin = F.aggregate("surplus", F.lit(0.0), lambda acc, margin: acc + margin)
    return scored.select(
        "others",
        "text",
        F.when(is_determined, F.col("lang_pred"))
        .otherwise(UNDETERMINED)
        .alias("lang_pred"),
        F.when(is_determined, F.expr("exp(best - total)"))
        .otherwise(0.0)
        .alias("score"),
        (total_margin >= -TOLERATED_LETTERS * len(NGRAM_SIZES) * unknown_cost).alias(
            "fits"
        ),
    )


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Return (doc_id, lang_pred, score) with the most likely language and its probability.

    A text that is null or has no letters gets `und` and a score of 0, as do all texts if the model
    has no languages. Ties are broken by language name. Requires no shuffle.
    """
    predictions = _with_predicted_language(docs.select(doc_id(), "text"), profiles)
    return predictions.select("others.doc_id", "lang_pred", "score")


def filter_by_language(
    docs: DataFrame,
    profiles: LanguageProfiles,
    languages: list[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Keep the rows of `docs` whose text is in one of `languages` (default: any trained language).

    Drops texts whose language is undetermined or scores below `min_score`. Also drops texts that
    are far less likely than the training texts, such as gibberish and unseen languages.
    """
    language = F.col("lang_pred")
    is_confident = (
        (language != UNDETERMINED) & (F.col("score") >= min_score) & F.col("fits")
    )
    filtered = _with_predicted_language(docs, profiles).where(is_confident)
    filtered = (
        filtered if languages is None else filtered.where(language.isin(languages))
    )
    return filtered.select("others.*", "text").to(
        docs.withColumn("text", text()).schema.toNullable()
    )
