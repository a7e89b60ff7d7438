"""Tests for license scanning: key phrases and voting against brute force, and edited notices."""

import random

import pytest

from quadweave.llm.license_templates import (
    KEY_PHRASE_TEMPLATES,
    NOTICE_TEMPLATES,
    LicenseTemplate,
)
from quadweave.llm.licenses import scan_licenses
from tests.llm.corpora import make_docs_df, make_edge_case_rows, plain_words, prose
from tests.support.rows import to_multiset


def find_phrase_matches(text):
    words = plain_words(text)
    return sorted(
        (start, start + len(phrase), template.name, template.label, 1.0)
        for template in KEY_PHRASE_TEMPLATES
        for phrase in [plain_words(template.text)]
        for start in range(len(words))
        if words[start : start + len(phrase)] == phrase
    )


def test_finds_key_phrases_at_exact_positions(spark):
    generator = random.Random(8)
    fragments = "CC by cc-BY all All\trights rights Reserved. general PUBLIC_license é ccby".split(
        " "
    )
    rows = [(n, " ".join(generator.choices(fragments, k=n % 30))) for n in range(120)]
    rows += [
        *make_edge_case_rows(),
        (-5, "cc by " * 300),
        (-6, f"{prose(generator, 30_000)} cc by"),
    ] * 2
    result_df = scan_licenses(make_docs_df(spark, rows), KEY_PHRASE_TEMPLATES)
    assert to_multiset(result_df) == to_multiset(
        (i, len(plain_words(text)), find_phrase_matches(text)) for i, text in rows
    )


def best_alignment_score(words, template_words):
    """Return the best score over all order-preserving alignments of shared word trigrams."""
    trigram_matches = [
        (pos, offset)
        for pos in range(len(words) - 2)
        for offset in range(len(template_words) - 2)
        if words[pos : pos + 3] == template_words[offset : offset + 3]
    ]
    pairs = sorted(
        {(pos + n, offset + n) for pos, offset in trigram_matches for n in range(3)}
    )
    best_score = 0
    for start_pair in pairs:
        chain_lengths = {start_pair: 1}
        for pos, offset in pairs:
            prev_lengths = [
                length
                for (p, o), length in chain_lengths.items()
                if p < pos and o < offset
            ]
            if prev_lengths:
                chain_lengths[pos, offset] = 1 + max(prev_lengths)
                best_score = max(
                    best_score,
                    chain_lengths[pos, offset]
                    / max(len(template_words), pos + 1 - start_pair[0]),
                )
    return best_score


def test_voting_finds_best_alignment_of_randomly_edited_copies(spark):
    generator = random.Random(9)
    template_words = [f"w{n}" for n in range(24)]
    texts = []
    for _ in range(150):
        words = list(template_words)
        for _ in range(generator.randrange(8)):
            pos = generator.randrange(len(words))
            source_pos = generator.randrange(20)
            inserted = generator.choice(
                [[], ["x"], ["x"] * 4, template_words[source_pos : source_pos + 4]]
            )
            words[pos : pos + generator.randrange(3)] = inserted
        texts.append(words)
    docs_df = make_docs_df(spark, list(enumerate(map(" ".join, texts))))
    scanned = sorted(
        scan_licenses(
            docs_df, [LicenseTemplate("t", "t", " ".join(template_words), 0.7)]
        ).collect()
    )
    actual = [max((match.score for match in row.matches), default=0) for row in scanned]
    reference_scores = [best_alignment_score(words, template_words) for words in texts]
    assert actual == pytest.approx(
        [score * (score >= 0.7) for score in reference_scores]
    )
    assert 20 < actual.count(0) < 130


def test_handles_long_texts_with_repeated_phrases_or_notices(spark):
    notice = next(notice for notice in NOTICE_TEMPLATES if notice.label == "mit")
    n_words = len(plain_words(notice.text))
    texts = [
        "of the software " * 100_000,
        f"{'of the software ' * 30_000}x {notice.text}",
    ]
    docs_df = make_docs_df(spark, list(enumerate([*texts, f"{notice.text} " * 2000])))
    scanned = sorted(scan_licenses(docs_df, [notice]).collect())
    starts = [[match.start for match in row.matches] for row in scanned]
    assert starts == [[], [90_001], list(range(0, 2000 * n_words, n_words))]


def test_matches_edited_notices_but_not_scattered_fragments(spark):
    generator = random.Random(8)
    words = plain_words(
        next(notice.text for notice in NOTICE_TEMPLATES if notice.label == "mit")
    )
    thirds = [" ".join(words[start : start + 24]) for start in (0, 24, 48)]
    edited = [
        *words[:20],
        "two",
        "more",
        *words[20:40],
        *words[43:60],
        "other",
        *words[61:],
    ]
    texts = {
        "verbatim": f"{prose(generator, 7)}\n{' '.join(words).upper()}",
        "edited": " ".join(edited),
        "twice": " ".join(words * 2),
        "half": " ".join(words[:35]),
        "reordered": " ".join(reversed(thirds)),
        "scattered": f" {prose(generator, 30)} ".join(thirds),
    }
    scanned = scan_licenses(
        make_docs_df(spark, list(enumerate(texts.values())))
    ).collect()
    actual = {
        list(texts)[row.doc_id]: [
            (m.label, m.start, m.end, m.score) for m in row.matches
        ]
        for row in scanned
    }
    n_words = len(words)
    assert actual == {
        "verbatim": [("mit", 7, 7 + n_words, 1.0)],
        "edited": [("mit", 0, n_words - 1, (n_words - 4) / n_words)],
        "twice": [("mit", 0, n_words, 1.0), ("mit", n_words, 2 * n_words, 1.0)],
        "half": [],
        "reordered": [],
        "scattered": [],
    }


def test_edits_are_limited_only_by_score_threshold_and_extra_fragments_are_ignored(
    spark,
):
    notice = next(notice for notice in NOTICE_TEMPLATES if notice.label == "mit")
    words = plain_words(notice.text)
    n_words = len(words)
    # Synthetic edits of the notice, each paired with its expected matches.
    cases = [
        (words[:29] + words[38:], [(0, n_words - 9, (n_words - 9) / n_words)]),
        (words[:24] + words[44:], [(0, n_words - 20, (n_words - 20) / n_words)]),
        (words[:24] + words[45:], []),
        (
            words[:33] + ["filler"] * 28 + words[33:],
            [(0, n_words + 28, n_words / (n_words + 28))],
        ),
        (words[:33] + ["filler"] * 29 + words[33:], []),
        (words[15:20] + words, [(5, 5 + n_words, 1.0)]),
        (words + ["filler"] * 10 + words[-5:], [(0, n_words, 1.0)]),
        (
            words[:50] + words[25:28] + words,
            [(0, 50, 50 / n_words), (53, 53 + n_words, 1.0)],
        ),
    ]
    docs_df = make_docs_df(
        spark, [(n, " ".join(text)) for n, (text, _) in enumerate(cases)]
    )
    scanned = sorted(scan_licenses(docs_df, [notice]).collect())
    actual = [[(m.start, m.end, m.score) for m in row.matches] for row in scanned]
    assert actual == [matches for _, matches in cases]


def test_every_notice_template_matches_its_own_text(spark):
    docs_df = make_docs_df(
        spark, [(n, notice.text) for n, notice in enumerate(NOTICE_TEMPLATES)]
    )
    for row in scan_licenses(docs_df).collect():
        notice = NOTICE_TEMPLATES[row.doc_id]
        assert (0, row.n_words, notice.name, notice.label, 1.0) in row.matches
        assert {match.label for match in row.matches} == {notice.label}


def test_empty_input_and_template_without_words(spark):
    assert scan_licenses(make_docs_df(spark, [])).collect() == []
    result_df = scan_licenses(
        make_docs_df(spark, [(1, "a b")]), [LicenseTemplate("blank", "none", "...")]
    )
    assert result_df.collect() == [(1, 2, [])]
