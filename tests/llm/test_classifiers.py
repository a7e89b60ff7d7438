"""Tests for the quality and toxicity classifiers: held-out accuracy, obfuscation and edge cases.

The insults, obfuscated spellings and junk texts are synthetic test data.
"""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from quadweave.llm.deobfuscation import Deobfuscator
from quadweave.llm.quality import (
    fit_hinge_loss,
    extract_binary_features,
    learn_quality,
    log_count_ratios,
    score_quality,
)
from quadweave.llm.toxicity import HASH_BITS, learn_toxicity, score_toxicity
from quadweave.llm.training import sample_labelled_texts
from tests.llm.corpora import (
    make_docs_df,
    hash_char_ngrams,
    normalize_letters,
    make_edge_case_rows,
    prose,
)
from tests.support.rows import to_multiset

LABEL_SCHEMA = "doc_id bigint, label int"
EDGE_CASE_LABELS = [
    (None, 1),
    (9000, 0),
    (9001, None),
    (9003, 7),
    (9004, 0),
    (9004, 1),
    (77_777, 1),
]
INSULTS = ["nitwit", "dimbat", "gasbag"]
OBFUSCATED_INSULTS = {
    "n1tw1t": "nitwit",
    "g@$b4g": "gasbag",
    "d!mba7": "dimbat",
    "n i t w i t": "nitwit",
    "g.a.s.b.a.g": "gasbag",
    "d 1 m b 4 t": "dimbat",
    "n. i. t. w. i. t": "nitwit",
    "g - a - s - b - a - g": "gasbag",
    "d  i  m  b  a  t": "dimbat",
    "n--1 t. w  -=-=-=-  i...t": "nitwit",
    "diiiimbaaat": "dimbat",
    "gassbag": "gasbag",
    "nit-wit": "nitwit",
    "n*tw*t": "nitwit",
    "diIiImbaAaAt": "dimbat",
    "g\ta\ts\tb\ta\tg": "gasbag",
    "n\ni\nt\nw\ni\nt": "nitwit",
    "d11111111mbat": "dimbat",
}


def make_toxic_text(generator, n_words, *insults):
    words = prose(generator, n_words).split()
    for insult in insults:
        words.insert(generator.randrange(n_words), insult)
    return " ".join(words)


def junk(generator, n_words):
    words = prose(generator, n_words).split()
    return generator.choice(
        [
            " ".join(f"{word.upper()}!!" for word in words),
            " | ".join(words),
            " ".join(word for word in words[:9] for _ in range(8)),
        ]
    )


def fit_model(spark, train_fn, texts):
    """Fit a model on texts with alternating 0/1 labels, plus edge-case rows and labels."""
    docs_df = make_docs_df(
        spark, [*enumerate(texts), *make_edge_case_rows(long_words=10)]
    )
    labels = [(n, n % 2) for n in range(len(texts))]
    return train_fn(
        docs_df,
        make_docs_df(spark, labels + labels[:5] + EDGE_CASE_LABELS, LABEL_SCHEMA),
    )


def score_texts(spark, score_fn, model, texts):
    scored_df = score_fn(make_docs_df(spark, list(enumerate(texts))), model)
    return np.array([row.score for row in scored_df.orderBy("doc_id").collect()])


@pytest.fixture(scope="module")
def quality(spark):
    generator = random.Random(6)
    texts = [(prose if n % 2 else junk)(generator, 10 + n) for n in range(200)]
    return fit_model(spark, learn_quality, texts)


@pytest.fixture(scope="module")
def toxicity(spark):
    generator = random.Random(3)
    texts = [
        make_toxic_text(generator, 60, *generator.choices(INSULTS, k=n % 2))
        for n in range(300)
    ]
    return fit_model(spark, learn_toxicity, texts)


def test_quality_model_separates_held_out_junk_from_prose(spark, quality):
    generator = random.Random(60)
    texts = [(prose if n % 2 else junk)(generator, 10 + 9 * n) for n in range(100)]
    scores = score_texts(spark, score_quality, quality, texts)
    assert np.mean((scores >= 0.5) == np.arange(100) % 2) >= 0.97


def plain_features(text):
    def char_class(char):
        return re.sub("[1-9]", "0", re.sub("[B-Z]", "A", re.sub("[b-z]", "a", char)))

    words = text.split()
    shapes = [
        (char_class(w[0]), char_class(w[-1]), w == prev)
        for prev, w in zip([None, *words], words)
    ]
    return {
        tuple(tokens[i : i + size])
        for tokens, max_size in ((words, 2), (shapes, 4))
        for size in range(1, max_size + 1)
        for i in range(len(tokens) - size + 1)
    }


def test_quality_margins_match_reference_svm_on_unhashed_features(spark):
    generator = random.Random(61)
    texts = [(prose if n % 2 else junk)(generator, 4) for n in range(24)]
    vocabulary = list(set().union(*map(plain_features, texts)))
    assert len(set(extract_binary_features(pa.array(texts)).values.to_pylist())) == len(
        vocabulary
    )

    features = np.array(
        [[ngram in plain_features(text) for ngram in vocabulary] for text in texts]
    )
    is_seen = features[:16].any(axis=0)
    signs = np.resize([-1, 1], 16)
    pos_counts, neg_counts = (
        features[:16][signs == sign][:, is_seen].sum(axis=0) + 1.0 for sign in (1, -1)
    )
    scaled = features[:, is_seen] * np.log(
        pos_counts / pos_counts.sum() * neg_counts.sum() / neg_counts
    )
    kernel = scaled @ scaled[:16].T + 1
    hessian = kernel[:16] * np.outer(signs, signs)
    duals = np.zeros(16)
    for _ in range(5000):
        duals = np.clip(duals - (hessian @ duals - 1) / np.trace(hessian), 0, 0.01)

    docs_df = make_docs_df(spark, list(enumerate(texts)))
    model = learn_quality(
        docs_df, make_docs_df(spark, [(n, n % 2) for n in range(16)], LABEL_SCHEMA)
    )
    margins = [row.margin for row in sorted(score_quality(docs_df, model).collect())]
    assert margins == pytest.approx(kernel @ (duals * signs), abs=0.02)


def test_log_count_ratios_match_hand_computed_values():
    ratios = log_count_ratios(np.array([[3.0, 0.0, 0.0], [1.0, 2.0, 0.0]]))
    assert ratios == pytest.approx([np.log(0.4 / 0.8), np.log(0.6 / 0.2), 0.0])


def test_coordinate_descent_minimizes_hinge_loss():
    generator, cost = np.random.default_rng(6), 0.5
    features = generator.random((80, 6)) < 0.5
    ratios = generator.uniform(0.5, 2.0, 6)
    signs = np.where(features[:, 0] ^ (generator.random(80) < 0.2), 1, -1)
    examples = list(map(np.flatnonzero, features))
    model = fit_hinge_loss(
        examples, signs.tolist(), ratios, cost, 1e-6, max_epochs=100_000
    )

    def loss(params):
        margins = signs * (features * ratios @ params[:-1] + params[-1])
        return params @ params / 2 + cost * np.maximum(1 - margins, 0).sum()

    fitted_params = np.append(model.weights / ratios, model.intercept)
    perturbed_params = fitted_params + generator.normal(0, 0.01, (500, 7))
    assert loss(fitted_params) < min(map(loss, perturbed_params)) + 1e-4
    with pytest.warns(UserWarning, match="did not converge"):
        fit_hinge_loss(examples, signs.tolist(), ratios, cost, max_epochs=1)


@pytest.mark.parametrize("written", OBFUSCATED_INSULTS)
def test_deobfuscator_restores_obfuscated_insults(toxicity, written):
    restored = Deobfuscator(toxicity.spelling).restore(
        [f"Skul, {written} holek!", written]
    )
    assert restored == [
        f"Skul, {OBFUSCATED_INSULTS[written]} holek!",
        OBFUSCATED_INSULTS[written],
    ]


def test_deobfuscator_leaves_ordinary_text_unchanged(toxicity):
    texts = [
        "",
        "Hol ek!  Sk (2024): $15,\n\n\tvy 100%.",
        prose(random.Random(0), 2000),
    ]
    assert Deobfuscator(toxicity.spelling).restore(texts) == texts


def test_deobfuscator_does_not_merge_number_lists_or_letters_across_texts(toxicity):
    texts = ["1, 2, 3 -- 4.  5", "n. i. ", "t. w. ", "i. t"]
    assert Deobfuscator(toxicity.spelling).restore(texts) == texts


def test_deobfuscator_handles_long_runs_of_digits_and_symbols(toxicity):
    digits = "".join(random.Random(0).choices("0123456789", k=200_000))
    texts = [f"{run} n1tw1t" for run in (digits, f"x{digits}", f"a{'*' * 200_000}b")]
    restored = Deobfuscator(toxicity.spelling).restore(
        [*texts, f"dim{'-' * 200_000}bat"]
    )
    assert [text.split()[-1] for text in restored] == ["nitwit"] * 3 + ["dimbat"]
    assert restored[0].startswith(digits)


def test_toxicity_score_matches_noisy_or_of_deobfuscated_text(spark, toxicity):
    generator = random.Random(31)
    texts = [
        make_toxic_text(generator, 5 + 40 * n, *list(OBFUSCATED_INSULTS)[n : n + n % 3])
        for n in range(15)
    ]
    for row in score_toxicity(
        make_docs_df(spark, list(enumerate(texts))), toxicity
    ).collect():
        counts = Counter(hash_char_ngrams(row.restored, (4, 5, 6), HASH_BITS))
        frequency_threshold = max(2, len(normalize_letters(row.restored)) / 1000)
        feature_ids = [2 * bucket for bucket in counts]
        feature_ids += [
            2 * bucket + 1
            for bucket, count in counts.items()
            if count >= frequency_threshold
        ]
        hazards = [toxicity.base_hazard, *toxicity.hazards[feature_ids].tolist()]
        assert row.score == pytest.approx(1 - np.prod(np.exp(np.negative(hazards))))


def test_detects_insults_in_obfuscated_and_long_texts(spark, toxicity):
    generator = random.Random(30)
    toxic = [
        make_toxic_text(generator, 80, insult)
        for insult in [*INSULTS, *OBFUSCATED_INSULTS]
    ]
    toxic.append(f"{prose(generator, 50_000)} NITWIT")
    clean = [prose(generator, 10 * n) for n in [*range(30), 5000]]
    scores = score_texts(spark, score_toxicity, toxicity, toxic + clean)
    assert scores[: len(toxic)].min() >= 0.7
    assert scores[len(toxic) :].max() < 0.7


@pytest.mark.parametrize(
    "name, score", [("quality", score_quality), ("toxicity", score_toxicity)]
)
def test_scores_every_edge_case_row(request, spark, name, score):
    rows = make_edge_case_rows()
    model = request.getfixturevalue(name)
    scored = score(make_docs_df(spark, rows), model).select("doc_id", "score").collect()
    assert to_multiset(row[:1] for row in scored) == to_multiset(
        row[:1] for row in rows
    )
    assert all(0 <= row.score <= 1 for row in scored)
    assert len({row.score for row in scored if row.doc_id in (9000, 9001, 9002)}) == 1
    assert score(make_docs_df(spark, []), model).collect() == []


@pytest.mark.parametrize(
    "learn, score", [(learn_quality, score_quality), (learn_toxicity, score_toxicity)]
)
def test_training_with_no_labels_or_single_class(spark, learn, score):
    docs_df = make_docs_df(spark, [(1, "some text")])
    labels_df = make_docs_df(spark, [(1, 0)], LABEL_SCHEMA)
    assert score(
        docs_df, learn(docs_df.limit(0), labels_df.limit(0))
    ).first().score == pytest.approx(0.5)
    assert score(docs_df, learn(docs_df, labels_df)).first().score < 0.5


def test_sampling_respects_limits_and_ignores_invalid_labels(spark):
    docs_df = make_docs_df(
        spark,
        [(n, f"{n:010}") for n in range(100)] * 2 + make_edge_case_rows(long_words=10),
    )
    labels_df = make_docs_df(
        spark, [(n, n % 2) for n in range(100)] + EDGE_CASE_LABELS, LABEL_SCHEMA
    )
    full_sample_df = sample_labelled_texts(docs_df, labels_df, 1000, 10**6).select(
        "label", "text"
    )
    assert to_multiset(full_sample_df) == to_multiset(
        [(0, None), *((n % 2, f"{n:010}") for n in range(100))]
    )
    assert sample_labelled_texts(docs_df, labels_df, 30, 10**6).count() == 30
    assert sample_labelled_texts(docs_df, labels_df, 30, 205).dropna().count() == 20
