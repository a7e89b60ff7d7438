"""Normalize leetspeak, letter spacing and repeated characters with a noisy-channel model.

Each observed character has a few candidate decodings: keep it, substitute a letter, or delete it.
Each candidate has a channel cost, and together they form a lattice over the whole text. The Viterbi
algorithm finds the path that minimizes the channel cost plus the cost under a character language
model. Costs are negative natural log probabilities.
"""

import functools
import itertools
import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadweave.llm.arrays import lengths_to_offsets, concat_ranges
from quadweave.llm.documents import select_texts
from quadweave.llm.texts import SPACE, as_strings, code_points, folded_letters
from quadweave.llm.training import count_features
from quadweave.llm.viterbi import (
    EDGE,
    NO_SYMBOL,
    ORDER,
    STEPS_PER_NAT,
    SYMBOLS,
    ViterbiDecoder,
    Lattice,
    grams,
)

# Common leetspeak digits and symbols, mapped to the letters they can replace.
CHAR_SUBSTITUTIONS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "bg",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "il",
    "+": "t",
    "*": "aeiou",
}
# Leetspeak characters that are usually ordinary punctuation at the end of a word.
TRAILING_PUNCTUATION = "!|*"

SUBSTITUTION_COST = 2.0
# Cost of keeping a digit or symbol inside a word, or of decoding trailing punctuation as a letter.
UNEXPECTED_SYMBOL_COST = 6.0
SPACING_COST = 0.7
SPLIT_WORD_COST = 9.0
DOUBLED_CHAR_COST = 5.0
ELONGATION_COST = 0.3


@functools.cache
def _build_alphabet_table() -> np.ndarray:
    """Map each code point to a symbol: word boundary, a-z, or one of five other-letter buckets."""
    letters = folded_letters()
    n_ascii_letters = len(string.ascii_lowercase)
    buckets = n_ascii_letters + 1 + letters % (SYMBOLS - n_ascii_letters - 1)
    symbols = np.where(letters <= ord("z"), letters - (ord("a") - 1), buckets)
    return np.where(letters == SPACE, EDGE, symbols).astype(np.uint8)


@functools.cache
def _build_substitution_table() -> np.ndarray:
    """Map each ASCII code to the letters it can replace, padded with zeros."""
    table = np.zeros((129, max(map(len, CHAR_SUBSTITUTIONS.values()))), np.uint8)
    for char, letters in CHAR_SUBSTITUTIONS.items():
        table[ord(char), : len(letters)] = list(letters.encode())
    return table


def _extract_char_ngrams(texts: pa.Array) -> list[np.ndarray]:
    codes = code_points(" ".join([*as_strings(texts), ""]))
    return [grams(_build_alphabet_table().take(codes, mode="clip").astype(np.int32))]


def train_char_ngram_model(docs: DataFrame) -> np.ndarray:
    """Train a character n-gram model with Witten-Bell smoothing and return each n-gram's cost."""
    corpus = select_texts(docs, F.lit(0).alias("label"))
    counts = count_features(corpus, _extract_char_ngrams, (1, SYMBOLS**ORDER))[0]
    # Ignore consecutive word boundaries, since words can be any number of characters apart.
    counts[EDGE] = 0
    probs = np.full(SYMBOLS, 1 / SYMBOLS)
    for order in range(1, ORDER + 1):
        ngram_counts = counts.reshape(-1, *[SYMBOLS] * order).sum(axis=0)
        n_types = np.maximum(np.count_nonzero(ngram_counts, axis=-1, keepdims=True), 1)
        probs = (ngram_counts + n_types * probs) / (
            ngram_counts.sum(axis=-1, keepdims=True) + n_types
        )
    costs = -np.log(probs.ravel()).astype(np.float32)
    costs[EDGE] = 0
    return costs


def _quantize_cost(cost) -> np.ndarray:
    return np.rint(np.multiply(cost, STEPS_PER_NAT)).astype(np.int16)


def _detect_letter_spacing(
    is_word_char: np.ndarray, text_boundaries: np.ndarray
) -> np.ndarray:
    """Return a mask of the separators, of any kind, in runs of three or more single letters."""
    word_boundaries = np.flatnonzero(is_word_char[1:] != is_word_char[:-1]) + 1
    starts = word_boundaries[0::2]
    is_single_char = np.diff(word_boundaries)[0::2] == 1
    pairs = np.flatnonzero(is_single_char[:-1] & is_single_char[1:])
    pairs = pairs[
        np.equal(*np.searchsorted(text_boundaries, [starts[pairs], starts[pairs + 1]]))
    ]
    run_pairs = pairs[
        (np.roll(pairs, 1) == pairs - 1) | (np.roll(pairs, -1) == pairs + 1)
    ]
    mask = np.zeros(len(is_word_char), bool)
    mask[
        concat_ranges(
            starts[run_pairs] + 1, starts[run_pairs + 1] - starts[run_pairs] - 1
        )
    ] = True
    return mask


class NoisyChannel:
    """Candidate decodings for a batch of texts, concatenated with a delimiter around each text.

    Each position in `lattice` covers a single character, the entire separator between two spaced
    letters, or everything after the second character in a run of repeated characters.
    """

    def __init__(self, texts: list[str]):
        self._codes = codes = code_points("\n".join(["", *texts, ""]))
        self._borders = lengths_to_offsets([len(text) + 1 for text in texts])
        symbols = _build_alphabet_table().take(codes, mode="clip")
        n_substitutions = (
            np.count_nonzero(_build_substitution_table(), axis=1)
            .astype(np.uint8)
            .take(codes, mode="clip")
        )
        is_letter = symbols != EDGE
        is_leet = n_substitutions > 0
        is_word_char = is_letter | is_leet
        is_whitespace = codes <= SPACE
        is_spacing = _detect_letter_spacing(is_word_char, self._borders)

        folded = np.where(is_letter, folded_letters().take(codes, mode="clip"), codes)
        is_doubled = folded == np.roll(folded, 1)
        is_doubled[self._borders], is_doubled[self._borders[:-1] + 1] = False, False
        is_tripled = is_doubled & np.roll(is_doubled, 1)
        self._starts = np.flatnonzero(
            ~(is_tripled & np.roll(is_tripled, 1))
            & ~(is_spacing & np.roll(is_spacing, 1))
        )

        deletion_costs = np.zeros(len(codes), np.int16)
        for mask, cost in (
            (
                is_whitespace & np.roll(is_word_char, 1) & np.roll(is_word_char, -1),
                SPLIT_WORD_COST,
            ),
            (
                is_spacing
                | ~(
                    is_whitespace
                    | is_letter
                    | (codes >= ord("0")) & (codes <= ord("9"))
                ),
                SPACING_COST,
            ),
            (is_doubled & is_word_char, DOUBLED_CHAR_COST),
            ((is_tripled | np.roll(is_tripled, -1)) & is_word_char, ELONGATION_COST),
        ):
            np.putmask(deletion_costs, mask, _quantize_cost(cost))
        deletion_costs[self._borders] = 0
        per_position = (
            array.take(self._starts)
            for array in (symbols, n_substitutions, deletion_costs)
        )
        self.lattice = self._with_arcs(
            *per_position, (is_word_char | is_spacing).take(self._starts)
        )

    def _with_arcs(
        self,
        symbols: np.ndarray,
        n_substitutions: np.ndarray,
        deletion_costs: np.ndarray,
        in_word: np.ndarray,
    ) -> Lattice:
        """Build the lattice, ordering each position's arcs as identity, substitutions, deletion.

        Substitutions only apply in words that contain a letter, so numbers are preserved.
        """
        leet_positions = np.flatnonzero(n_substitutions)
        separators = np.flatnonzero(~in_word)
        letter_cumsum = np.cumsum(symbols != EDGE, dtype=np.int32)
        word_ends = np.searchsorted(separators, leet_positions)
        cumsum_at_end = letter_cumsum[separators[word_ends]]
        cumsum_at_start = letter_cumsum[separators[word_ends - 1]]
        leet_positions = leet_positions[cumsum_at_end > cumsum_at_start]
        cumsum_at_end = cumsum_at_end[cumsum_at_end > cumsum_at_start]
        leet_codes = self._codes[self._starts[leet_positions]]
        counts = n_substitutions[leet_positions]
        ends_word = cumsum_at_end == letter_cumsum[leet_positions]
        is_trailing_punct = (
            np.isin(leet_codes, code_points(TRAILING_PUNCTUATION)) & ends_word
        )

        n_arcs = (deletion_costs > 0) + np.uint8(1)
        n_arcs[leet_positions] += counts
        offsets = lengths_to_offsets(n_arcs)
        deletable_positions = np.flatnonzero(deletion_costs)
        arc_symbols = np.full(offsets[-1], NO_SYMBOL, np.uint8)
        arc_symbols[offsets[:-1]], costs = symbols, np.zeros(offsets[-1], np.int16)
        costs[offsets[deletable_positions + 1] - 1] = deletion_costs[
            deletable_positions
        ]
        costs[offsets[leet_positions]] = (
            _quantize_cost(UNEXPECTED_SYMBOL_COST) * ~is_trailing_punct
        )
        candidates = _build_substitution_table()[leet_codes]
        substitution_arcs = concat_ranges(offsets[leet_positions] + 1, counts)
        arc_symbols[substitution_arcs] = _build_alphabet_table().take(
            candidates[candidates > 0]
        )
        substitution_costs = np.where(
            is_trailing_punct,
            *_quantize_cost([UNEXPECTED_SYMBOL_COST, SUBSTITUTION_COST])
        )
        costs[substitution_arcs] = np.repeat(substitution_costs, counts)
        return Lattice(offsets, arc_symbols, costs)

    def read(self, arcs: np.ndarray) -> list[str]:
        """Reconstruct the texts from the arc selected at each lattice position."""
        changed = np.flatnonzero(arcs != self.lattice.offsets[:-1])
        symbols = self.lattice.symbols[arcs[changed]]
        starts = self._starts[changed]
        codes = self._codes.copy()
        is_letter = symbols != NO_SYMBOL
        codes[starts[is_letter]] = symbols[is_letter] + (ord("a") - 1)
        deleted = concat_ranges(
            starts + is_letter, self._starts[changed + 1] - starts - is_letter
        )
        decoded = np.delete(codes, deleted).tobytes().decode("utf-32-le")
        text_boundaries = (
            self._borders - np.searchsorted(deleted, self._borders)
        ).tolist()
        return [
            decoded[start + 1 : end]
            for start, end in itertools.pairwise(text_boundaries)
        ]


class Deobfuscator:
    """Restores obfuscated texts using the n-gram costs from `train_char_ngram_model`."""

    def __init__(self, ngram_costs: np.ndarray):
        self._decoder = ViterbiDecoder(_quantize_cost(ngram_costs))

    def restore(self, texts: list[str]) -> list[str]:
        """Return the most likely original of each full text.

        Runs in time linear in the text length, even for arbitrarily long runs of digits, symbols
        or spaced letters.
        """
        channel = NoisyChannel(texts)
        return channel.read(self._decoder.cheapest_arcs(channel.lattice))
