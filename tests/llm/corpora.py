"""Small synthetic corpora and text helpers for the tests."""

import functools
import random
import re

from pyspark.sql import functions as F

from tests.support.rows import make_df

SYLLABLES = {
    "north": "sk ul vy rn hol fj or dt ek".split(),
    "south": "ma ñi ca lo ció be ra zu".split(),
    "east": "да ни ко ве ша лю ми".split(),
}
# Column names that the operators use internally, added to test inputs to expose name collisions.
CONFLICTING_COLUMNS = (
    "row_id row_hash row others label score words size shingle position node component seed block "
    "shared matches n_words n_removed window start end count held_out lang_pred token_ids"
).split()


def prose(generator, n_words, language="north"):
    syllables = SYLLABLES[language]
    lengths = generator.choices([1, 2, 3, 4], k=n_words)
    return " ".join(
        "".join(generator.choices(syllables, k=length)) for length in lengths
    )


def make_edge_case_rows(first_id=9000, long_words=60_000):
    """Return (doc_id, text) rows with nulls, blanks, a very long text, and duplicate rows and IDs."""
    generator = random.Random(first_id)
    duplicate_text = prose(generator, 50)
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c ",
        "?! 42 --",
        "One",
        "ÉCOLE École İ\x00nul \U0001f642   ǅ",
        "x" * 5000,
        prose(generator, long_words),
    ]
    rows = list(enumerate(texts, first_id))
    rows += [(first_id + 20, duplicate_text)] * 2
    rows += [(doc_id, prose(generator, 40)) for doc_id in (-1, -1, None, None, 2**62)]
    return [*rows, (None, None)]


def with_conflicting_columns(df):
    existing = set(df.columns)
    return df.withColumns(
        {name: F.lit("other") for name in CONFLICTING_COLUMNS if name not in existing}
    )


def make_docs_df(spark, rows, schema="doc_id bigint, text string"):
    return with_conflicting_columns(make_df(spark, rows, schema))


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def normalize_letters(text):
    return " ".join(["", *re.findall(r"[^\W\d_]+", text.lower()), ""])


def hash_char_ngrams(text, sizes, hash_bits):
    """Return the hash bucket of each character n-gram in the normalized text."""

    def update_hash(acc, char):
        return (acc + ord(char)) * 0x9E3779B1 % 2**32

    letters = normalize_letters(text)
    ngrams = (
        letters[i : i + size] for size in sizes for i in range(len(letters) - size + 1)
    )
    return [
        functools.reduce(update_hash, ngram, 0) >> (32 - hash_bits) for ngram in ngrams
    ]


def positions_to_spans(positions):
    """Merge a set of positions into maximal contiguous (start, end) spans, with end exclusive."""
    starts = sorted(pos for pos in positions if pos - 1 not in positions)
    return tuple(
        zip(starts, sorted(pos + 1 for pos in positions if pos + 1 not in positions))
    )
