"""Tests for the array-based text representations against plain Python equivalents."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from quadweave.llm.tasks import map_small_groups
from quadweave.llm.texts import Letters, Words, as_strings, slice_text_batches

raw_texts = st.lists(st.text("ab \n\x00é", max_size=40).map(str.encode), max_size=6)


@given(raw_texts)
def test_words_match_split_and_hash_without_collisions(texts):
    words = Words(texts)
    expected = [word for text in texts for word in text.split()]
    indices = np.arange(len(expected))
    assert words.passages(indices, indices + 1) == expected
    assert np.diff(words.offsets).tolist() == [len(text.split()) for text in texts]
    hashes = words.hashes().tolist()
    assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))


@settings(deadline=None)
@given(st.lists(st.text("aBé 1.", max_size=8), min_size=1, max_size=5))
def test_ngrams_are_independent_of_adjacent_texts(texts):
    def compute_ngrams(texts):
        return np.stack(list(Letters(texts).grams((1, 3, 6), 12)))

    assert np.array_equal(
        compute_ngrams(texts), np.hstack([compute_ngrams([text]) for text in texts])
    )


def test_letters_are_lowercased_and_non_letters_collapse_to_one_space():
    assert "".join(map(chr, Letters(["Ça, 2 FOIS!", ""]).codes)) == " ça fois  "


def test_batch_slicing_preserves_rows_and_order():
    texts = [None, "a" * 50, "", "b" * 5, "c" * 5, None]
    slices = list(slice_text_batches([pa.record_batch({"text": texts})], slice_bytes=8))
    assert len(slices) > 1
    assert [text for batch in slices for text in batch["text"].to_pylist()] == texts


def test_invalid_utf8_bytes_are_replaced():
    # Synthetic text that is deliberately invalid UTF-8.
    invalid_utf8 = pa.array([b"a\xffb", None]).view(pa.string())
    assert as_strings(invalid_utf8) == ["a�b", ""]


def test_map_small_groups_keeps_groups_intact_across_batches(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    df = spark.range(400).selectExpr("bigint(sqrt(id)) AS root")

    def count_rows_per_group(batch):
        counts = batch["root"].value_counts()
        return pa.record_batch({"root": counts.field(0), "size": counts.field(1)})

    actual = map_small_groups(
        df, "root", count_rows_per_group, "root bigint, size bigint"
    ).collect()
    assert sorted(actual) == [(root, 2 * root + 1) for root in range(20)]
