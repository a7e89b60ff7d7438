"""A trigram language model estimated from a full corpus and stored in Elias-Fano tries.

The unigram level uses exact word counts with additive smoothing. The higher levels use exact bigram
and trigram counts.

The higher levels are smoothed by interpolated absolute discounting. Let `spare` be the count mass
freed by subtracting `DISCOUNT` from each continuation of a context, and backoff = spare / count:

    p(w | context) = backoff * ((count(context w) - DISCOUNT) / spare + p(w | shorter context))

The discount is below 1, so every n-gram is stored, including singletons. Probabilities and backoffs
are collapsed into one quantised gain per n-gram (Heafield et al. 2012). The log probability of a
text is then the sum, over its tokens, of the unigram's probability and backoff and the gain of the
longest stored n-gram ending at that token.

N-grams are shuffled twice: by prefix for counting, then by suffix for storage. N-grams that start
(or end) with the same rare word are co-located, so that word's counts are available locally.
"""

import functools
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadweave.files import HadoopDirectory
from quadweave.llm.arrays import offsets_to_segment_ids, run_offsets, segment_sums
from quadweave.llm.documents import select_texts
from quadweave.llm.elias_fano import PackedInts
from quadweave.llm.ngram_trie import ID_BITS, ID_MASK, Level, argsort_paths, write_trie
from quadweave.llm.parcels import (
    FAN_OUT,
    PACKED_BATCH_SCHEMA,
    WIDE_VALUE_THRESHOLD,
    RecordPartitioner,
    as_parcels,
    rebatch_arrays,
    unpack_records,
)
from quadweave.llm.tasks import Batches, map_batches, map_groups
from quadweave.llm.vocabulary import (
    END_TOKEN,
    MAX_FREQUENT_WORDS,
    Numbering,
    Vocabulary,
    learn_vocabulary,
    iter_token_chunks,
)
from quadweave.plans.frames import compute_task_count, union_all
from quadweave.plans.scratch import (
    materialize_with_metrics,
    new_intermediate_path,
    releasing_shuffles,
    scratch_scope,
)

SMOOTHING = 0.1
DISCOUNT = 0.75
QUANTIZATION_STEPS_PER_DECADE = 128
TOKENS_PER_SHARD = 1_000_000

# Shards are built in this many waves. Each wave's n-grams are deleted before the next one starts.
_NUM_WAVES = 3
# An extra wave that holds partial follower counts for the frequent words instead of n-grams.
_FOLLOWER_COUNTS_WAVE = _NUM_WAVES
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shard_of(paths: np.ndarray, shards: int) -> np.ndarray:
    """Hash each path to a shard by its first code if that word is rare, else by its first two."""
    first = paths[0].view(np.uint64)
    second = paths[1].view(np.uint64)
    hashed = (
        first * _HASH_MULTIPLIER + second * (paths[0] < WIDE_VALUE_THRESHOLD)
    ) * _HASH_MULTIPLIER
    return ((hashed >> 32) * np.uint64(shards) >> 32).view(np.int64)


def shard_location(folder: str, shard: int) -> str:
    """Return the path of a shard's trie file."""
    return f"{folder}/trie-{shard}.arrow"


def compute_word_backoffs(counts: np.ndarray, followers: np.ndarray) -> np.ndarray:
    """Return the backoff weight of each word as a context, or 1 for an unknown word."""
    return np.where(counts > 0, DISCOUNT * followers / np.maximum(counts, 1), 1)


class RareWords(NamedTuple):
    """The rare words of a shard, each with its count and number of distinct following words."""

    numbering: Numbering
    counts: PackedInts
    followers: PackedInts


class TrieShard(NamedTuple):
    """A reverse n-gram trie, keyed from the last token. Its first level only indexes the next."""

    rare: RareWords
    words: Level
    bigrams: Level
    trigrams: Level


@dataclass(frozen=True)
class Unigrams:
    """A vocabulary and the number of distinct followers of each frequent word, indexed by code."""

    vocabulary: Vocabulary
    followers: Broadcast

    @property
    def mass(self) -> float:
        """The smoothed token count, including one unknown word."""
        return self.vocabulary.tokens + SMOOTHING * (self.vocabulary.size + 1)

    def of(
        self, ids: np.ndarray, rare_words: RareWords
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up the count and follower count of each word id in a shard; 0 for unknown words."""
        rare_idx = np.flatnonzero(ids >= MAX_FREQUENT_WORDS)
        counts = self.vocabulary.table.value.counts.take(ids, mode="clip")
        followers = self.followers.value.take(ids, mode="clip")
        counts[rare_idx] = rare_words.counts.at(ids[rare_idx] - MAX_FREQUENT_WORDS)
        followers[rare_idx] = rare_words.followers.at(
            ids[rare_idx] - MAX_FREQUENT_WORDS
        )
        return counts, followers


@dataclass(frozen=True)
class LanguageModel:
    """Frequent-word statistics, and a folder of `shards` trie files with the rest of the model."""

    unigrams: Unigrams
    folder: str
    shards: int
    trie_bytes: int

    @property
    def train_tokens(self) -> int:
        """The number of tokens in the training corpus."""
        return self.unigrams.vocabulary.tokens


def _merged(paths: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum the counts by path and return sorted (first, second, third, count) records."""
    numbering, (firsts, seconds, thirds) = Numbering.of(paths)
    bigram_keys = firsts << ID_BITS | seconds
    order = argsort_paths(bigram_keys, thirds)
    bigram_keys = bigram_keys[order]
    thirds = thirds[order]
    starts = np.flatnonzero(
        np.diff(bigram_keys, prepend=-1) | np.diff(thirds, prepend=-1)
    )
    bigram_keys = bigram_keys[starts]
    paths = map(
        numbering.codes_of,
        (bigram_keys >> ID_BITS, bigram_keys & ID_MASK, thirds[starts]),
    )
    return np.array([*paths, np.add.reduceat(counts[order], starts)])


def _count_trigrams(
    table: Broadcast, route: RecordPartitioner, batches: Batches
) -> Batches:
    """Count the trigram starting at each token. An end token doubles as the next text's start."""
    for tokens in iter_token_chunks(batches):
        codes = table.value.codes_of(tokens)
        paths = np.array([np.roll(codes, -offset) for offset in range(3)])
        paths[2, paths[1] == END_TOKEN] = END_TOKEN
        yield route.send(_merged(paths, np.broadcast_to(1, len(codes))))


def _aggregate_ngrams(route: RecordPartitioner, batches: Batches) -> Batches:
    """Sum a partition's trigram counts and emit the derived n-gram records with reversed paths.

    A record is (last, middle, first, order, count, followers), where followers is the number of
    distinct words after its first two words, or after its only word. A rare word's record is sent
    to its own shard and to every shard that uses it as a context.
    """
    trigrams = np.zeros((4, 0), np.int64)
    for records in rebatch_arrays(unpack_records(batches)):
        trigrams = np.hstack([trigrams, records])
        trigrams = _merged(trigrams[:3], trigrams[3])
    firsts, seconds, thirds, counts = trigrams
    starts = np.flatnonzero(np.diff(trigrams[:2], prepend=-1).any(axis=0))
    bigrams = trigrams[:2, starts]
    followers = np.diff(starts, append=len(counts))
    bigram_counts = np.add.reduceat(counts, starts)
    word_offsets = run_offsets(bigrams[0])
    words = bigrams[0, word_offsets[:-1]]
    word_stats = np.array(
        [segment_sums(bigram_counts, word_offsets, np.int64), np.diff(word_offsets)]
    )

    def pack_records(selection: np.ndarray | slice, *fields) -> pa.RecordBatch:
        return route.send(
            np.array([field[selection] for field in np.broadcast_arrays(*fields)])
        )

    yield pack_records(
        seconds != END_TOKEN,
        thirds,
        seconds,
        firsts,
        3,
        counts,
        np.repeat(followers, followers),
    )
    yield pack_records(
        slice(None), *bigrams[::-1], END_TOKEN, 2, bigram_counts, followers
    )
    yield pack_records(
        bigrams[0] >= WIDE_VALUE_THRESHOLD,
        *bigrams[::-1],
        END_TOKEN,
        1,
        *word_stats[:, offsets_to_segment_ids(word_offsets)],
    )
    yield pack_records(
        words >= WIDE_VALUE_THRESHOLD, words, END_TOKEN, END_TOKEN, 0, *word_stats
    )
    frequent_records = np.array([words, word_stats[1]])[:, words < WIDE_VALUE_THRESHOLD]
    yield as_parcels(frequent_records, np.full(frequent_records.shape[1], route.parts))


def _count_frequent_word_followers(
    packed_df: DataFrame, n_frequent_words: int
) -> np.ndarray:
    def sum_partition(batches: Batches) -> Batches:
        totals = np.zeros(n_frequent_words, np.int64)
        for codes, followers in unpack_records(batches):
            totals[codes] += followers
        yield pa.record_batch(
            {"code": np.flatnonzero(totals), "followers": totals[totals > 0]}
        )

    partial_sums = map_batches(
        packed_df, sum_partition, "code bigint, followers bigint"
    )
    summed = (
        partial_sums.groupBy("code")
        .agg(F.sum("followers").alias("followers"))
        .toArrow()
    )
    followers_by_code = np.zeros(n_frequent_words, np.int64)
    followers_by_code[summed["code"].to_numpy()] = summed["followers"].to_numpy()
    return followers_by_code


def _build_rare_words(records: np.ndarray, numbering: Numbering) -> RareWords:
    """Build rare-word statistics from records of order 0 (keyed by last word) and 1 (by middle)."""
    lasts, middles, _, orders, *stats = records
    stats_by_rank = np.zeros((2, len(numbering.rare) + 1), np.int64)
    stats_by_rank[:, np.where(orders == 0, lasts, middles) - MAX_FREQUENT_WORDS] = stats
    return RareWords(numbering, *map(PackedInts.build, stats_by_rank))


def _build_shard(records: np.ndarray, unigrams: Unigrams) -> TrieShard:
    numbering, records[:3] = Numbering.of(records[:3])
    rare_words = _build_rare_words(records.compress(records[3] < 2, axis=1), numbering)

    def get_sorted_ngrams(order: int) -> list[np.ndarray]:
        indices = np.flatnonzero(records[3] == order)
        keys = records[0, indices] << ID_BITS | records[1, indices]
        sort_idx = (
            argsort_paths(keys, records[2, indices]) if order == 3 else np.argsort(keys)
        )
        return [
            keys[sort_idx],
            *(records[field].take(indices[sort_idx]) for field in (2, 4, 5)),
        ]

    bigram_keys, _, counts, followers = get_sorted_ngrams(2)
    parent_keys, firsts, trigram_counts, context_followers = get_sorted_ngrams(3)
    lasts = bigram_keys >> ID_BITS
    parents = np.searchsorted(bigram_keys, parent_keys)
    context_counts, word_followers = unigrams.of(bigram_keys & ID_MASK, rare_words)
    unigram_probs = (unigrams.of(lasts, rare_words)[0] + SMOOTHING) / unigrams.mass
    backoff_probs = (
        compute_word_backoffs(context_counts, word_followers) * unigram_probs
    )
    bigram_backoffs = np.where(lasts == END_TOKEN, 1, DISCOUNT * followers / counts)
    bigram_probs = (counts - DISCOUNT) / context_counts + backoff_probs
    scales = bigram_backoffs / backoff_probs
    trigram_terms = (trigram_counts - DISCOUNT) / (DISCOUNT * context_followers)

    def quantise_gains(gains: np.ndarray) -> np.ndarray:
        return np.rint(np.log10(gains) * QUANTIZATION_STEPS_PER_DECADE).astype(np.int64)

    words = lasts[run_offsets(lasts)[:-1]]
    trigram_gains = (bigram_probs[parents] + trigram_terms) * scales[parents]
    return TrieShard(
        rare_words,
        Level.build(np.zeros(1, np.int64), words, np.zeros_like(words)),
        Level.build(words, bigram_keys, quantise_gains(bigram_probs * scales)),
        Level.build(
            np.arange(len(bigram_keys)),
            parents << ID_BITS | firsts,
            quantise_gains(trigram_gains),
        ),
    )


def _write_wave(
    ngrams: DataFrame,
    wave: int,
    route: RecordPartitioner,
    unigrams: Unigrams,
    folder: str,
) -> int:
    """Build and write the shards of one wave, and return their total size in bytes."""

    def write_shard(batches: Batches) -> Batches:
        batches = list(batches)
        shard = _build_shard(
            np.hstack([np.zeros((6, 0), np.int64), *unpack_records(batches)]), unigrams
        )
        location = shard_location(folder, batches[0]["part"][0].as_py())
        yield pa.record_batch({"size": [write_trie([shard], location)]})

    # Add a placeholder row per shard so that empty shards also get a file.
    shard_ids = ngrams.sparkSession.range(route.parts, numPartitions=1).toDF("part")
    placeholders = shard_ids.where(
        f"(part DIV {route.strides[0]}) % {_NUM_WAVES} = {wave}"
    )
    sizes = map_groups(
        union_all(route.relayed(ngrams), placeholders),
        ["part"],
        write_shard,
        "size bigint",
    )
    return materialize_with_metrics(sizes, size=F.sum("size"))[1]["size"] or 0


def train_language_model(
    docs: DataFrame,
    tokens_per_shard: int = TOKENS_PER_SHARD,
    frequent_words: int = MAX_FREQUENT_WORDS,
    fan_out: int = FAN_OUT,
) -> LanguageModel:
    """Train the model on every text in `docs` and write it to the shared folder.

    A null text counts as a single end token, and duplicate rows are counted each time. Counts are
    pre-aggregated before the shuffle. At most `frequent_words` words are collected and broadcast,
    `tokens_per_shard` sets the size of the trie files, and `fan_out` is described in `parcels`.
    None of these settings affects the scores.
    """
    spark = docs.sparkSession
    folder = HadoopDirectory(spark, new_intermediate_path(spark)).location
    with releasing_shuffles(spark), scratch_scope(spark):
        vocabulary = learn_vocabulary(docs, frequent_words)
        n_shards = (
            compute_task_count(spark, vocabulary.tokens / tokens_per_shard / _NUM_WAVES)
            * _NUM_WAVES
        )
        partitioner = RecordPartitioner(
            n_shards, functools.partial(shard_of, shards=n_shards), fan_out
        )
        count_trigrams = functools.partial(
            _count_trigrams, vocabulary.table, partitioner
        )
        counts = partitioner.relayed(
            map_batches(
                select_texts(docs).select("text"), count_trigrams, PACKED_BATCH_SCHEMA
            )
        )
        ngrams = map_groups(
            counts,
            ["part"],
            functools.partial(_aggregate_ngrams, partitioner),
            PACKED_BATCH_SCHEMA,
        )
        staging_dir = HadoopDirectory(spark, new_intermediate_path(spark))
        wave_col = F.when(F.col("part") == n_shards, _FOLLOWER_COUNTS_WAVE).otherwise(
            F.col("part") % _NUM_WAVES
        )
        writer = ngrams.withColumn("wave", wave_col).write.partitionBy("wave")
        writer.parquet(staging_dir.location, compression="uncompressed")

        def read_wave(wave: int) -> DataFrame:
            packed_df = spark.read.schema(f"{PACKED_BATCH_SCHEMA}, wave int").parquet(
                staging_dir.location
            )
            return packed_df.where(F.col("wave") == wave).drop("wave")

        followers = _count_frequent_word_followers(
            read_wave(_FOLLOWER_COUNTS_WAVE), len(vocabulary.table.value.counts)
        )
        unigrams, trie_bytes = (
            Unigrams(vocabulary, spark.sparkContext.broadcast(followers)),
            0,
        )
        for wave in range(_NUM_WAVES):
            trie_bytes += _write_wave(
                read_wave(wave), wave, partitioner, unigrams, folder
            )
            staging_dir.remove(f"wave={wave}")
    return LanguageModel(unigrams, folder, n_shards, trie_bytes)
