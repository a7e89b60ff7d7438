"""Tests for language identification: reference naive Bayes, held-out accuracy and edge cases."""

import random
import string

import numpy as np
import pytest

from quadweave.llm.language_id import (
    identify_languages,
    filter_by_language,
    train_language_profiles,
)
from tests.llm.corpora import (
    SYLLABLES,
    make_docs_df,
    hash_char_ngrams,
    make_edge_case_rows,
    prose,
)
from tests.support.rows import to_multiset

SCHEMA = "doc_id bigint, text string, lang string"


def make_labelled_rows(seed, count):
    generator = random.Random(seed)
    languages = generator.choices(list(SYLLABLES), [6, 3, 1], k=count)
    return [
        (n, prose(generator, 3 + n % 40, lang), lang)
        for n, lang in enumerate(languages)
    ]


@pytest.fixture(scope="module")
def profiles(spark):
    edge_cases = [
        (1, None, "north"),
        (None, "sk ul", "north"),
        (2, prose(random.Random(0), 99), None),
    ]
    return train_language_profiles(
        make_docs_df(spark, make_labelled_rows(1, 150) + edge_cases, SCHEMA)
    )


def test_identifies_held_out_texts_case_insensitively(spark, profiles):
    rows = [
        (n, text.upper() if n % 2 else text, lang)
        for n, text, lang in make_labelled_rows(2, 200)
    ]
    predictions = identify_languages(
        make_docs_df(spark, rows, SCHEMA), profiles
    ).collect()
    assert profiles.languages == sorted(SYLLABLES)
    assert {row.doc_id: row.lang_pred for row in predictions} == {
        n: lang for n, _, lang in rows
    }
    assert all(0.9 < row.score <= 1 for row in predictions)


def test_texts_without_letters_are_undetermined(spark, profiles):
    rows = make_edge_case_rows()
    predictions = identify_languages(make_docs_df(spark, rows), profiles).collect()
    actual = [
        (row.doc_id, row.lang_pred == "und", row.score == 0) for row in predictions
    ]
    expected = [
        (doc_id, not any(map(str.isalpha, text or ""))) for doc_id, text in rows
    ]
    assert to_multiset(actual) == to_multiset(
        (doc_id, no_letters, no_letters) for doc_id, no_letters in expected
    )


def test_filter_keeps_only_requested_languages_and_preserves_columns(spark, profiles):
    rows = [
        *make_labelled_rows(3, 30),
        (None, "да ни", "east"),
        (40, None, None),
        (41, "1 2", None),
    ]
    docs_df = make_docs_df(spark, rows * 2, SCHEMA)
    filtered_df = filter_by_language(docs_df, profiles, ["east", "south"])
    assert to_multiset(filtered_df) == to_multiset(
        docs_df.where("lang IN ('east', 'south')")
    )


def test_filter_drops_junk_and_unseen_languages_but_keeps_clean_texts(spark):
    generator = random.Random(5)
    train_rows = [row for row in make_labelled_rows(1, 300) if row[2] != "south"]
    clean = [text for _, text, lang in make_labelled_rows(4, 200) if lang != "south"]
    clean += [
        f"{prose(generator, 300)} {prose(generator, 300, 'east')}",
        "skul Zaqiwa holek",
    ]
    # Synthetic junk made of random letters.
    junk = [
        "".join(generator.choices(f"{string.ascii_lowercase}    ", k=n))
        for n in (60, 3000)
    ]
    unseen_lang_texts = [prose(generator, n, "south") for n in (10, 500)]
    docs_df = make_docs_df(spark, list(enumerate(clean + junk + unseen_lang_texts)))
    filtered_df = filter_by_language(
        docs_df, train_language_profiles(make_docs_df(spark, train_rows, SCHEMA))
    )
    assert to_multiset(filtered_df.select("doc_id", "text")) == to_multiset(
        enumerate(clean)
    )


def test_ties_are_broken_alphabetically(spark):
    docs_df = make_docs_df(spark, [(1, "same", "b"), (2, "same", "a")], SCHEMA)
    predictions_df = identify_languages(docs_df, train_language_profiles(docs_df))
    assert to_multiset(predictions_df) == to_multiset([(1, "a", 0.5), (2, "a", 0.5)])


def test_empty_inputs(spark, profiles):
    docs_df = make_docs_df(spark, [(n, "text", f"lang{n}") for n in range(3)], SCHEMA)
    predictions_df = identify_languages(
        docs_df, train_language_profiles(docs_df.limit(0))
    )
    assert to_multiset(predictions_df) == to_multiset((n, "und", 0.0) for n in range(3))
    assert identify_languages(docs_df.limit(0), profiles).collect() == []


@pytest.mark.parametrize("languages_per_block", [1, 2, 64])
def test_scores_match_reference_naive_bayes_across_block_sizes(
    spark, languages_per_block
):
    def count_ngrams(text):
        return np.bincount(hash_char_ngrams(text, (1, 2, 3, 4), 10), minlength=1024)

    train_rows = make_labelled_rows(6, 60)
    languages = sorted(SYLLABLES)
    texts = [
        "a",
        "o",
        "r",
        "lo ul",
        "ек ek",
        *(text[:12] for _, text, _ in make_labelled_rows(7, 30)),
    ]
    log_joint = []
    for language in languages:
        doc_counts = [
            count_ngrams(text) for _, text, lang in train_rows if lang == language
        ]
        counts = np.sum(doc_counts, axis=0) + 0.1
        log_probs = np.log(counts / counts.sum())
        log_joint.append(
            [
                np.log(len(doc_counts) / len(train_rows))
                + count_ngrams(text) @ log_probs
                for text in texts
            ]
        )
    odds = np.exp((log_joint - np.max(log_joint, axis=0)) / 10)

    train_df = make_docs_df(spark, train_rows, SCHEMA)
    model = train_language_profiles(
        train_df, hash_bits=10, cells_per_block=languages_per_block << 10
    )
    predictions = sorted(
        identify_languages(make_docs_df(spark, list(enumerate(texts))), model).collect()
    )
    assert [row.lang_pred for row in predictions] == [
        languages[i] for i in odds.argmax(axis=0)
    ]
    assert [row.score for row in predictions] == pytest.approx(
        1 / odds.sum(axis=0), rel=1e-4
    )


def test_distinguishes_hundreds_of_languages(spark):
    generator = random.Random(10)
    # Each synthetic language has its own disjoint five-letter alphabet.
    alphabets = [
        [" ", *(chr(0x4E00 + 5 * n + i) for i in range(5))] for n in range(300)
    ]

    def make_corpus_df(length):
        texts = (
            "".join(generator.choices(alphabet, k=length)) for alphabet in alphabets
        )
        return make_docs_df(
            spark, [(n, text, f"lang{n}") for n, text in enumerate(texts)], SCHEMA
        )

    model = train_language_profiles(make_corpus_df(3000))
    docs_df = make_corpus_df(200)
    predictions_df = identify_languages(docs_df, model)
    assert to_multiset(predictions_df.drop("score")) == to_multiset(
        docs_df.select("doc_id", "lang")
    )
    assert filter_by_language(docs_df, model).count() == 300
