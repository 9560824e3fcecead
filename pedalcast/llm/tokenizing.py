"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import os
from collections.abc import Iterable, Sequence
from functools import cached_property
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from pedalcast.llm.arrays import lengths_to_offsets, concat_ranges
from pedalcast.llm.cluster import doc_id, map_texts, text_column
from pedalcast.llm.words import WordIndex

TOKEN_ID_DTYPE = np.dtype("<u4")
CACHE_SLOTS = 1 << 21
MAX_CACHED_IDS = 1 << 23

_WORDS_PER_CALL = 200
_WORD_DELIMITER = b" ^ "
_PROBE_TEXT = "One  two,\tthree's\n\n4.50 (five) é́ ΣΣ\r\nsix\x0b7\x0c! "


class _WordCache:
    """A direct-mapped cache from a word's 64-bit hash to the offset and length of its token ids in a shared pool."""

    def __init__(self):
        self.entries = np.zeros(
            CACHE_SLOTS,
            [("hash", np.uint64), ("start", np.int32), ("length", np.int32)],
        )
        self.pool = np.empty(2 * MAX_CACHED_IDS, TOKEN_ID_DTYPE)
        self._used = 0

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """Return the entry in each word's slot. It is a hit if the hashes match, and is valid until the next lookup."""
        if self._used > MAX_CACHED_IDS:
            self.entries[:], self._used = 0, 0
        return self.entries.take((hashes % CACHE_SLOTS).astype(np.intp))

    def add(
        self, hashes: np.ndarray, ids: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        new_entries = np.rec.fromarrays(
            [hashes, self._used + lengths_to_offsets(lengths)[:-1], lengths],
            self.entries.dtype,
        )
        if self._used + len(ids) > len(self.pool):
            self.pool = np.resize(self.pool, self._used + len(ids))
        self.pool[self._used : self._used + len(ids)] = ids
        self._used += len(ids)
        self.entries[hashes % CACHE_SLOTS] = new_entries
        return new_entries


class TokenEncoder:
    """Encodes texts as little-endian unsigned 32-bit token ids.

    Tokenizers that discard whitespace encode each word independently, so each process keeps a fixed-size cache of
    token ids per word. All other tokenizers encode whole texts.
    """

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        text_ids, *word_ids = self._encode_each(
            [_PROBE_TEXT.encode(), *_PROBE_TEXT.encode().split()]
        )
        self.by_word = np.array_equal(text_ids, np.concatenate(word_ids))

    @cached_property
    def _cache(self) -> _WordCache:
        return _WordCache()

    def encode(self, texts: list[bytes]) -> list[bytes]:
        if not self.by_word:
            return [ids.tobytes() for ids in self._encode_each(texts)]
        words = WordIndex(texts)
        entries = self._cache.look_up(words.hashes)
        misses = np.flatnonzero(entries["hash"] != words.hashes)
        if len(misses):
            hashes, first_indices, inverse = np.unique(
                words.hashes[misses], return_index=True, return_inverse=True
            )
            spans = zip(
                words.starts[misses[first_indices]].tolist(),
                words.ends[misses[first_indices]].tolist(),
            )
            uncached_words = (words.buffer[start:end] for start, end in spans)
            encoded_batches = map(
                self._encode_words, batched(uncached_words, _WORDS_PER_CALL)
            )
            entries[misses] = self._cache.add(
                hashes, *map(np.concatenate, zip(*encoded_batches))
            )[inverse]
        ids = self._cache.pool.take(concat_ranges(entries["start"], entries["length"]))
        return [
            ids[start:end].tobytes()
            for start, end in pairwise(
                lengths_to_offsets(entries["length"])[words.bounds]
            )
        ]

    def _encode_each(self, texts: Iterable[bytes]) -> list[np.ndarray]:
        decoded = [text.decode(errors="replace") for text in texts]
        encodings = self._tokenizer.encode_batch_fast(decoded, add_special_tokens=False)
        return [np.array(encoding.ids, TOKEN_ID_DTYPE) for encoding in encodings]

    def _encode_words(self, words: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count of each word.

        Encodes the words as one delimited string, falling back to per-word encoding if the delimiter is ambiguous.
        """
        delimiter_ids, ids = self._encode_each(
            [_WORD_DELIMITER, _WORD_DELIMITER.join(words)]
        )
        delimiter_positions = np.flatnonzero(np.isin(ids, delimiter_ids))
        if len(delimiter_positions) == len(words) - 1:
            return (
                np.delete(ids, delimiter_positions),
                np.diff(delimiter_positions, prepend=-1, append=len(ids)) - 1,
            )
        ids_per_word = self._encode_each(words)
        return np.concatenate(ids_per_word), np.array(
            [len(word_ids) for word_ids in ids_per_word]
        )


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in ``directory``, which defaults to the TOKENIZER_DIR environment variable."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"]) / name)


def split_into_token_pieces(
    docs: DataFrame, tokenizer_path: str, max_length: int, end_id: int
) -> DataFrame:
    """Tokenize documents into one row per piece: doc_id, piece (0-based), start, length and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit values. ``end_id`` is appended to every document, so a null or empty
    text yields one piece of length 1. Only documents longer than ``max_length`` are split, into pieces of that
    length plus a remainder. Every row is treated as a document, even if its id is null or duplicated. The tokenizer
    file only needs to exist on the driver.
    """
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(
        TokenEncoder(Tokenizer.from_file(tokenizer_path))
    )
    end_token_bytes = np.array([end_id], TOKEN_ID_DTYPE).tobytes()
    piece_bytes = max_length * TOKEN_ID_DTYPE.itemsize

    def tokenize_batch(texts: list[bytes], rows: pa.RecordBatch) -> pa.RecordBatch:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        row_indices, piece_indices, pieces = [], [], []
        for row_index, ids in enumerate(broadcast_encoder.value.encode(texts)):
            ids += end_token_bytes
            for piece_index, start in enumerate(range(0, len(ids), piece_bytes)):
                row_indices.append(row_index)
                piece_indices.append(piece_index)
                pieces.append(ids[start : start + piece_bytes])
        return pa.record_batch(
            {
                "doc_id": rows["doc_id"].take(row_indices),
                "piece": np.array(piece_indices, np.int32),
                "start": np.array(piece_indices, np.int64) * max_length,
                "length": np.array(
                    [len(piece) // TOKEN_ID_DTYPE.itemsize for piece in pieces],
                    np.int64,
                ),
                "ids": pa.array(pieces, pa.binary()),
            }
        )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_texts(docs.select(doc_id(), text_column()), tokenize_batch, schema)
