"""Tests for the language model and its compact data structures against reference implementations."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quadweave.llm.elias_fano import EliasFano, PackedInts
from quadweave.llm.language_model import (
    QUANTIZATION_STEPS_PER_DECADE,
    train_language_model,
)
from quadweave.llm.likelihood import score_texts
from quadweave.llm.ngram_trie import (
    ID_BITS,
    Level,
    find_longest_matches,
    open_trie,
    write_trie,
)
from quadweave.llm.parcels import (
    WIDE_VALUE_THRESHOLD,
    RecordPartitioner,
    pack_records,
    unpack,
)
from quadweave.llm.vocabulary import WordTable, hash_tokens
from tests.llm.corpora import (
    ascii_lower,
    make_docs_df,
    make_edge_case_rows,
    prose,
    split_on_whitespace,
)

END = ""
numbers = st.one_of(st.integers(0, 70), st.integers(0, 2**40))


@settings(deadline=None)
@given(st.lists(numbers, min_size=1, max_size=300), st.lists(numbers, max_size=30))
def test_elias_fano_random_access_and_successor_search(values, extra_targets):
    values, targets = np.sort(values), np.array([*values, *extra_targets])
    sequence = EliasFano.build(values)
    assert np.array_equal(sequence.at(np.arange(len(values))), values)
    positions, is_equal = sequence.successors(targets)
    assert np.array_equal(positions, np.searchsorted(values, targets))
    assert np.array_equal(is_equal, np.isin(targets, values))


@given(st.lists(st.integers(-(2**50), 2**50), max_size=50))
def test_packed_ints_round_trip(values):
    packed = PackedInts.build(np.array(values, np.int64))
    assert packed.at(np.arange(len(values))).tolist() == values


@given(
    st.lists(
        st.tuples(
            *[st.one_of(numbers, st.sampled_from([WIDE_VALUE_THRESHOLD, 2**63 - 1]))]
            * 3
        )
    )
)
def test_packed_records_round_trip(records):
    records = np.array(records, np.int64).reshape(-1, 3).T
    assert np.array_equal(unpack(pack_records(records)), records)


def test_batch_count_and_total_size_stay_bounded_as_partition_count_grows():
    records = np.random.default_rng(2).integers(0, 1 << 20, (3, 500_000))
    outputs = [
        RecordPartitioner(n_partitions, lambda r: r[0] % n_partitions).send(records)
        for n_partitions in (120, 100_000, 10**6)
    ]
    assert (
        max(map(len, outputs)) <= 512
        and max(output.nbytes for output in outputs) < 1.1 * outputs[0].nbytes
    )


def test_word_table_retains_every_frequent_word():
    hashes = hash_tokens(pa.array([" ".join(map(str, range(300_000)))]))[0]
    table = WordTable.build(hashes[:200_000], np.ones(200_000))
    assert table.codes_of(hashes).tolist() == [*range(200_000), *hashes[200_000:]]


def test_trie_is_compact_and_loads_zero_copy(tmp_path):
    generator = np.random.default_rng(4)
    sampled_pairs = generator.integers(0, 300, 40_000) << ID_BITS | generator.integers(
        0, 500, 40_000
    )
    pairs = np.unique(sampled_pairs)
    first_ids = np.unique(pairs >> ID_BITS)
    values = generator.integers(1, 256, len(pairs))
    levels = [
        Level.build(np.array([0]), first_ids, -first_ids),
        Level.build(first_ids, pairs, values),
    ]
    uri = f"file:{tmp_path}/a folder/trie"
    assert write_trie(levels, uri) < 2 * len(pairs)

    allocated_before = pa.total_allocated_bytes()
    mapped_trie = open_trie(uri)
    assert pa.total_allocated_bytes() == allocated_before
    queries = generator.integers(0, 320, 5000) << ID_BITS | generator.integers(
        0, 600, 5000
    )
    value_by_pair = dict(zip(pairs.tolist(), values.tolist()))
    backoff_values = np.where(queries >> ID_BITS < 300, -(queries >> ID_BITS), 0)
    assert find_longest_matches(mapped_trie, queries).tolist() == list(
        map(value_by_pair.get, queries.tolist(), backoff_values)
    )


def tokens(text):
    return [*split_on_whitespace(ascii_lower(text)), END]


def find_hash_colliding_words():
    """Return groups of words whose hashes share their leading bits and so map to the same slot."""
    words = [f"w{i}" for i in range(9000)]
    words_by_prefix = defaultdict(list)
    for word, word_hash in zip(
        words, hash_tokens(pa.array([" ".join(words)]))[0].tolist()
    ):
        words_by_prefix[word_hash >> 41].append(word)
    return [group for group in words_by_prefix.values() if len(group) > 1]


class ReferenceLanguageModel:
    """Textbook word-level trigram model with interpolated absolute discounting."""

    def __init__(self, texts):
        self.counts = Counter(token for text in texts for token in tokens(text))
        self.mass = self.counts.total() + 0.1 * (len(self.counts) + 1)
        self.followers = defaultdict(Counter)
        for text in texts:
            for word, contexts in self.events(text):
                for context in contexts:
                    self.followers[context][word] += 1
        self.totals = {
            context: next_counts.total()
            for context, next_counts in self.followers.items()
        }

    def events(self, text):
        history = (END,)
        for word in tokens(text):
            yield word, [history[-size:] for size in range(1, len(history) + 1)]
            history = (history[-1], word)

    def chance(self, word, contexts):
        prob = (self.counts[word] + 0.1) / self.mass
        for context in filter(self.totals.get, contexts):
            next_counts = self.followers[context]
            prob = (
                max(next_counts[word] - 0.75, 0) + 0.75 * len(next_counts) * prob
            ) / self.totals[context]
        return prob

    def row(self, text):
        words = tokens(text)
        unigram_score = sum(math.log10(self.chance(word, [])) for word in words)
        score = sum(math.log10(self.chance(*event)) for event in self.events(text))
        return (
            len(words),
            sum(word in self.counts for word in words),
            unigram_score,
            score,
        )


@pytest.fixture(scope="module")
def corpus():
    """Return training rows, all rows and the reference model, with deliberate hash collisions."""
    generator = random.Random(4)
    colliding_words = [word for words in find_hash_colliding_words() for word in words]
    phrases = [prose(generator, generator.choice([1, 2, 5])) for _ in range(40)]

    def random_text(fragments):
        return " ".join(generator.choices(fragments, k=generator.randrange(30)))

    train_rows = make_edge_case_rows(long_words=20_000) + [
        (n, random_text(phrases + colliding_words[:-1])) for n in range(200)
    ]
    rows = train_rows + [
        (n, f"{random_text(phrases + colliding_words)} NEW{n}") for n in range(200, 240)
    ]
    return train_rows, rows, ReferenceLanguageModel([text for _, text in train_rows])


def sort_rows(rows):
    return sorted(
        map(tuple, rows), key=lambda row: (str(row[0]), *row[1:3], round(row[3], 3))
    )


def test_scores_match_reference_model_regardless_of_sharding(spark, corpus):
    train_rows, rows, reference = corpus
    docs_df = make_docs_df(spark, rows)
    train_df = make_docs_df(spark, train_rows)
    default_model = train_language_model(train_df)
    sharded_model = train_language_model(train_df, 1000, 50, 5)
    assert (
        default_model.train_tokens == reference.counts.total()
        and sharded_model.shards > 4
    )
    actual = sort_rows(score_texts(docs_df, default_model).collect())
    actual_sharded = sort_rows(
        score_texts(
            docs_df, sharded_model, sharded_model.trie_bytes // 5, fan_out=2
        ).collect()
    )
    expected = sort_rows((doc_id, *reference.row(text)) for doc_id, text in rows)
    for row, sharded_row, expected_row in zip(
        actual, actual_sharded, expected, strict=True
    ):
        assert row[:3] == sharded_row[:3] == expected_row[:3]
        assert row[3:] == pytest.approx(sharded_row[3:], rel=1e-9)
        assert row[3] == pytest.approx(expected_row[3], rel=1e-9)
        assert row[4] == pytest.approx(
            expected_row[4], abs=row[1] * 0.51 / QUANTIZATION_STEPS_PER_DECADE
        )
    held_out = [row for row in actual if row[0] in range(200, 240)]
    assert sum(row[4] for row in held_out) > 0.7 * sum(row[3] for row in held_out)


def test_hash_colliding_words_do_not_share_contexts(spark):
    word_a, word_b = find_hash_colliding_words()[0][:2]
    train_texts = [f"a b {word_a} c"] * 20 + [f"d e {word_b} f"] * 20
    texts = [f"a b {word_a} c", f"a b {word_b} c"]
    reference = ReferenceLanguageModel(train_texts)
    model = train_language_model(make_docs_df(spark, list(enumerate(train_texts))))
    scored_df = score_texts(make_docs_df(spark, list(enumerate(texts))), model)
    scores = [row.score for row in sorted(scored_df.collect())]
    assert scores == pytest.approx([reference.row(text)[3] for text in texts], abs=0.02)
    assert scores[0] > scores[1] + 3


def test_singleton_ngrams_score_above_unigram_baseline(spark):
    model = train_language_model(make_docs_df(spark, [(0, "a b c"), (1, "d b e")]))
    texts = ["a b c", "a b e", "c b a"]
    scored = sorted(
        score_texts(make_docs_df(spark, list(enumerate(texts))), model).collect()
    )
    trigram_gain, bigram_gain, unseen_gain = (
        row.score - row.unigram_score for row in scored
    )
    assert trigram_gain > bigram_gain + 0.1 and bigram_gain > 0 > unseen_gain


def test_trie_distinguishes_trigrams_with_large_ids():
    ids = np.array([5, 5 + 2**20, 5 + 2**30])
    pairs = ids << ID_BITS | ids
    levels = [
        Level.build(np.array([0]), ids, np.zeros(3, np.int64)),
        Level.build(ids, pairs, np.array([1, 2, 3])),
        Level.build(np.arange(3), np.arange(3) << ID_BITS | ids, np.array([4, 5, 6])),
    ]
    assert find_longest_matches(levels, pairs, ids).tolist() == [4, 5, 6]
    assert find_longest_matches(levels, pairs, np.roll(ids, 1)).tolist() == [1, 2, 3]


def test_reference_model_probabilities_sum_to_one(corpus):
    _, rows, reference = corpus
    for _, contexts in list(reference.events(rows[-1][1]))[:6]:
        total = sum(
            reference.chance(word, contexts) for word in [*reference.counts, "new239"]
        )
        assert total == pytest.approx(1.0)


def test_empty_inputs(spark):
    model = train_language_model(make_docs_df(spark, []))
    assert score_texts(make_docs_df(spark, [(1, "a b")]), model).collect() == [
        (1, 3, 0, 0.0, 0.0)
    ]
    assert score_texts(make_docs_df(spark, []), model).collect() == []
