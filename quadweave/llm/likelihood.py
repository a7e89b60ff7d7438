"""Distributed text scoring with a `LanguageModel` of any size.

Trie shards are combined into size-bounded shard groups. Each token is shuffled to its group along
with the two preceding tokens, and a task memory-maps at most one group at a time. Lookups return
partial sums per text and group. With many groups there are almost as many partial sums as tokens,
so they are also shuffled as packed batches.
"""

import functools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadweave.llm.arrays import run_offsets
from quadweave.llm.documents import doc_id, row_key_columns, select_texts
from quadweave.llm.language_model import (
    SMOOTHING,
    QUANTIZATION_STEPS_PER_DECADE,
    LanguageModel,
    TrieShard,
    Unigrams,
    shard_location,
    shard_of,
    compute_word_backoffs,
)
from quadweave.llm.ngram_trie import ID_BITS, find_longest_matches, open_trie
from quadweave.llm.parcels import (
    FAN_OUT,
    PACKED_BATCH_SCHEMA,
    WIDE_VALUE_THRESHOLD,
    RecordPartitioner,
    group_indices_by_partition,
    rebatch_arrays,
    unpack_by_partition,
    repartition_packed_records,
)
from quadweave.llm.tasks import Batches, map_batches
from quadweave.llm.texts import slice_text_batches
from quadweave.llm.vocabulary import END_TOKEN, WordTable, hash_tokens
from quadweave.plans.frames import get_shuffle_partitions
from quadweave.plans.joins import join

SHARD_GROUP_BYTES = 64 << 20

_TOKENS_PER_LOOKUP = 1 << 20
# Logarithms are summed as integer multiples of this unit, so scores don't depend on sum order.
_FIXED_POINT_UNIT = 2.0**-32
_SUM_COLUMNS = [
    "copies",
    "n_tokens",
    "n_known",
    "evidence",
    "backoff",
    "gains",
    "losses",
]


def _build_lookup_requests(batch: pa.RecordBatch, word_table: WordTable) -> np.ndarray:
    """Return a reversed trigram and text key, (last, middle, first, key), for each token.

    An end token also serves as the start token of the next text.
    """
    tokens, offsets = hash_tokens(batch["text"])
    codes = word_table.codes_of(tokens)
    text_keys = np.repeat(batch["key"].to_numpy(), np.diff(offsets))
    return np.array([codes, np.roll(codes, 1), np.roll(codes, 2), text_keys])


def _look_up_ngrams(
    paths: np.ndarray, shard: TrieShard, unigrams: Unigrams
) -> tuple[np.ndarray, ...]:
    """Return the count and follower count of each path's last word, and its longest n-gram's gain."""
    last_ids, middle_ids, first_ids = shard.rare.numbering.ids_of(paths)
    pairs = last_ids << ID_BITS | middle_ids
    order = np.argsort(pairs)
    gains = np.zeros_like(pairs)
    levels = shard.words, shard.bigrams, shard.trigrams
    gains[order] = find_longest_matches(levels, pairs[order], first_ids[order])
    return *unigrams.of(last_ids, shard.rare), gains


def _sum_per_text(records: np.ndarray) -> np.ndarray:
    """Sum consecutive (key, `_SUM_COLUMNS`) records that share a text key."""
    starts = run_offsets(records[0])[:-1]
    return np.vstack([records[0, starts], np.add.reduceat(records[1:], starts, axis=1)])


def _process_lookup_requests(
    model: LanguageModel, per_volume: int, way_back: RecordPartitioner, batches: Batches
) -> Batches:
    @functools.lru_cache(per_volume)
    def load_shard(shard_id: int) -> TrieShard:
        return open_trie(shard_location(model.folder, shard_id), TrieShard)[0]

    def to_fixed_point_log(factors: np.ndarray) -> np.ndarray:
        return np.rint(np.log10(factors) / _FIXED_POINT_UNIT).astype(np.int64)

    def compute_partial_sums(requests: np.ndarray) -> np.ndarray:
        counts, followers, gains = np.zeros((3, requests.shape[1]), np.int64)
        for shard_id, indices in group_indices_by_partition(
            shard_of(requests, model.shards)
        ):
            results = _look_up_ngrams(
                requests[:3].take(indices, axis=1), load_shard(shard_id), model.unigrams
            )
            counts[indices], followers[indices], gains[indices] = results
        counters = requests[0] == END_TOKEN, np.ones_like(counts), counts > 0
        log_terms = to_fixed_point_log(1 + counts / SMOOTHING), -to_fixed_point_log(
            compute_word_backoffs(counts, followers)
        )
        return _sum_per_text(
            np.array(
                [requests[3], *counters, *log_terms, gains.clip(0), (-gains).clip(0)]
            )
        )

    return map(
        way_back.send,
        rebatch_arrays(
            map(compute_partial_sums, unpack_by_partition(batches, _TOKENS_PER_LOOKUP))
        ),
    )


def _aggregate_scores(batches: Batches) -> Batches:
    for records in unpack_by_partition(batches, _TOKENS_PER_LOOKUP):
        sums = _sum_per_text(records.take(np.argsort(records[0]), axis=1))
        yield pa.record_batch(list(sums), ["key", *_SUM_COLUMNS])


def score_texts(
    docs: DataFrame,
    model: LanguageModel,
    shard_group_bytes: int = SHARD_GROUP_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Return (doc_id, n_tokens, n_known, unigram_score, score) with per-text log10 probabilities.

    `unigram_score` uses only unigrams, and `n_known` counts in-vocabulary tokens. A null or empty
    text is scored as a single end token. A model trained on no text scores every text as 0.
    `shard_group_bytes` limits the trie data that a task memory-maps. Neither it nor `fan_out`
    affects the scores.
    """
    shards_per_group = max(shard_group_bytes * model.shards // model.trie_bytes, 1)
    n_groups = math.ceil(model.shards / shards_per_group)
    word_table = model.unigrams.vocabulary.table
    request_partitioner = RecordPartitioner(
        n_groups,
        lambda paths: shard_of(paths, model.shards) // shards_per_group,
        fan_out,
    )

    def build_requests(batches: Batches) -> Batches:
        return map(
            request_partitioner.send,
            rebatch_arrays(
                _build_lookup_requests(b, word_table.value)
                for b in slice_text_batches(batches)
            ),
        )

    key = (
        F.shiftrightunsigned(F.xxhash64(*row_key_columns()), 2)
        .bitwiseOR(WIDE_VALUE_THRESHOLD)
        .alias("key")
    )
    requests_df = request_partitioner.relayed(
        map_batches(
            select_texts(docs, key).drop("doc_id"), build_requests, PACKED_BATCH_SCHEMA
        )
    )
    n_partitions = max(n_groups, get_shuffle_partitions(docs.sparkSession))
    response_partitioner = RecordPartitioner(
        n_partitions, lambda records: records[0] % n_partitions, fan_out
    )
    process_requests = functools.partial(
        _process_lookup_requests, model, shards_per_group, response_partitioner
    )
    responses_df = response_partitioner.relayed(
        map_batches(
            repartition_packed_records(requests_df, n_groups),
            process_requests,
            PACKED_BATCH_SCHEMA,
        )
    )
    schema = ", ".join(f"{name} bigint" for name in ["key", *_SUM_COLUMNS])
    sums_df = map_batches(
        repartition_packed_records(responses_df, n_partitions),
        _aggregate_scores,
        schema,
    )
    sum_exprs = [
        F.sum(F.col(name).cast("decimal(28, 0)")).alias(name) for name in _SUM_COLUMNS
    ]
    sums_df = sums_df.groupBy("key").agg(*sum_exprs)

    # Duplicate rows share a key and each adds one end token, so divide the sums by `copies`.
    oov_baseline = F.col("n_tokens") * math.log10(SMOOTHING / model.unigrams.mass)
    unigram_score = (oov_baseline + F.col("evidence") * _FIXED_POINT_UNIT) / F.col(
        "copies"
    )
    context_score = (
        F.expr("double(gains - losses)") / QUANTIZATION_STEPS_PER_DECADE
        - F.col("backoff") * _FIXED_POINT_UNIT
    )
    return join(docs.select(doc_id(), key), sums_df, "key").select(
        "doc_id",
        F.expr("n_tokens DIV copies AS n_tokens"),
        F.expr("n_known DIV copies AS n_known"),
        unigram_score.alias("unigram_score"),
        (unigram_score + context_score / F.col("copies")).alias("score"),
    )
