"""SentencePiece encoding and decoding of a corpus using the tokenizers library.

All output of the converted tokenizer is checked against SentencePiece itself. If the model is
guaranteed to encode words independently, each distinct word is encoded and verified once rather
than once per occurrence.
"""

import array
import functools
import itertools
import os
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from quadweave.llm.arrays import lengths_to_offsets, to_list_array
from quadweave.llm.documents import doc_id, select_texts
from quadweave.llm.piece_model import MARKER, PieceModel
from quadweave.llm.tasks import Batches, map_batches
from quadweave.llm.texts import as_bytes, as_strings, slice_text_batches

MODEL_FOLDER_VARIABLE = "TOKENIZER_DIR"
DEFAULT_MODEL = "piece_bpe_32k.model"
MAX_MODEL_BYTES = 64 << 20

_WORD_CACHE_SIZE = 400_000
_MAX_CACHED_WORD_LENGTH = 32
# Matches the single space between words that the next word's dummy prefix restores.
_WORD_BOUNDARY = re.compile(f" (?<=[^ {MARKER}] )(?=.)", re.DOTALL)
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "\ufffd")


class PieceCodec:
    """Batch encoder and decoder for a single SentencePiece model."""

    def __init__(self, model_bytes: bytes):
        model = PieceModel.parse(model_bytes)
        self._tokenizer = model.tokenizer()
        self._original = SentencePieceProcessor(model_proto=model_bytes)
        self._splits_words = model.encodes_words_apart()
        self._surfaces = pa.array(model.surfaces(), pa.binary())
        self._model = model
        self._unknown = model.unknown_id
        self._verified: dict[str, bytes] = {}

    def _segments(self, text: str) -> list[str]:
        if not self._splits_words:
            return [text]
        is_single_spaced = "  " not in f" {text} " and MARKER not in text
        return text.split(" ") if is_single_spaced else _WORD_BOUNDARY.split(text)

    def encode(self, texts: list[str], threads: int) -> tuple[pa.ListArray, list[bool]]:
        """Return the token ids of each text and whether they match SentencePiece's output."""
        cache = self._verified
        segmented = [self._segments(text) for text in texts]
        uncached = list(set(itertools.chain.from_iterable(segmented)).difference(cache))
        encodings = self._tokenizer.encode_batch_fast(
            uncached, add_special_tokens=False
        )
        mismatched = set()
        free_slots = _WORD_CACHE_SIZE - len(cache)
        for segment, encoding, expected in zip(
            uncached, encodings, self._original.encode(uncached, num_threads=threads)
        ):
            ids = encoding.ids
            cache[segment] = array.array("i", ids).tobytes()
            if ids != expected:
                mismatched.add(segment)
        packed = [b"".join(map(cache.__getitem__, segments)) for segments in segmented]
        parity = [
            not mismatched or mismatched.isdisjoint(segments) for segments in segmented
        ]

        for index, segment in enumerate(uncached):
            if (
                index >= free_slots
                or len(segment) > _MAX_CACHED_WORD_LENGTH
                or segment in mismatched
            ):
                del cache[segment]
        ids = np.frombuffer(b"".join(packed), np.int32)
        return (
            to_list_array(
                ids, lengths_to_offsets([len(part) // ids.itemsize for part in packed])
            ),
            parity,
        )

    def decode(self, token_ids: pa.ListArray) -> list[str]:
        """Decode each list of token ids to text."""
        ids = token_ids.flatten().fill_null(self._unknown).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown)
        offsets = lengths_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())
        joined = as_bytes(
            pc.binary_join(to_list_array(self._surfaces.take(ids), offsets), b"")
        )
        piece_texts = (self._model.without_prefix(_decode_utf8(raw)) for raw in joined)
        return [self._tokenizer.decoder.decode([text]) for text in piece_texts]


def _decode_utf8(raw: bytes) -> str:
    try:
        return raw.decode()
    except UnicodeDecodeError:
        return raw.decode(errors="surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )


# Each Python worker reuses its codec, including the cache of verified words, across tasks.
_cached_codec = functools.lru_cache(maxsize=1)(PieceCodec)


def _get_codec(model: Broadcast) -> PieceCodec:
    return _cached_codec(model.value)


def _broadcast_model(df: DataFrame, model_path: str | None) -> Broadcast:
    if model_path is None and MODEL_FOLDER_VARIABLE not in os.environ:
        raise ValueError(
            f"give a model_path, or name its folder in {MODEL_FOLDER_VARIABLE}"
        )
    path = Path(model_path or Path(os.environ[MODEL_FOLDER_VARIABLE], DEFAULT_MODEL))
    if path.stat().st_size > MAX_MODEL_BYTES:
        raise ValueError(f"{path} is too large for a SentencePiece model")
    return df.sparkSession.sparkContext.broadcast(path.read_bytes())


def encode_texts(
    docs: DataFrame, model_path: str | None = None, threads: int = 2
) -> DataFrame:
    """Tokenize documents into (doc_id, token_ids, parity, round_trip) without a shuffle.

    No BOS or EOS tokens are added. `parity` is true if SentencePiece produces the same ids, and
    `round_trip` is true if they decode to exactly the input text. Models that normalise fail the
    round trip for some texts, and every model treats U+2581 as a space. A null or empty text has
    no ids. Control piece names that appear in a text are encoded as ordinary text.

    `model_path` is read on the driver and defaults to `DEFAULT_MODEL` in the TOKENIZER_DIR
    directory. Each task encodes its batches using `threads` threads.
    """
    model = _broadcast_model(docs, model_path)

    def encode(batches: Batches) -> Batches:
        os.environ.update(TOKENIZERS_PARALLELISM="true", RAYON_NUM_THREADS=str(threads))
        for batch in slice_text_batches(batches):
            codec, texts = _get_codec(model), as_strings(batch["text"])
            token_ids, parity = codec.encode(texts, threads)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "token_ids": token_ids,
                    "parity": parity,
                    "round_trip": [
                        a == b for a, b in zip(codec.decode(token_ids), texts)
                    ],
                }
            )

    schema = "doc_id bigint, token_ids array<int>, parity boolean, round_trip boolean"
    return map_batches(select_texts(docs), encode, schema)


def decode_ids(encoded: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode (doc_id, token_ids) rows into (doc_id, text) without a shuffle.

    A null list decodes to an empty text, and control pieces are skipped. Null or out-of-vocabulary
    ids decode as the unknown piece. Each byte piece that is not part of a valid UTF-8 character
    becomes U+FFFD.
    """
    model = _broadcast_model(encoded, model_path)

    def decode(batches: Batches) -> Batches:
        for batch in batches:
            texts = pa.array(_get_codec(model).decode(batch["token_ids"]), pa.string())
            yield pa.record_batch({"doc_id": batch["doc_id"], "text": texts})

    rows = encoded.select(doc_id(), F.col("token_ids").cast("array<bigint>"))
    return map_batches(rows, decode, "doc_id bigint, text string")
