"""Vectorized word splitting for batches of texts, using byte offsets and hashes instead of Python strings."""

from functools import cached_property

import numpy as np
import xxhash

from pedalcast.llm.arrays import (
    hash_pair,
    lengths_to_offsets,
    concat_ranges,
    sliding_window_reduce,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_CHUNK_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)
_LONG_WORD_BYTES = 40


class WordIndex:
    """Byte offsets and hashes of the words in a batch of texts.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` contains words ``bounds[t]`` up to ``bounds[t+1]``.
    ``data`` holds the concatenated texts, each surrounded by newlines.
    """

    def __init__(self, texts: list[bytes]):
        self.buffer = b"\n".join([b"", *texts, b"\n" * 8])
        self.data = np.frombuffer(self.buffer, np.uint8)
        self.text_starts = lengths_to_offsets([len(text) + 1 for text in texts]) + 1
        self.blank = (self.data == 0x20) | ((self.data >= 0x09) & (self.data <= 0x0D))
        word_boundaries = np.flatnonzero(self.blank[1:] != self.blank[:-1]) + 1
        self.starts = word_boundaries[0::2]
        self.ends = word_boundaries[1::2]
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each full word, computed in 8-byte chunks."""
        chunks = np.ndarray(len(self.data) - 7, "<u8", self.buffer, strides=(1,))
        lengths = self.ends - self.starts
        hashes = hash_pair(
            lengths.astype(np.uint64),
            chunks[self.starts] & _CHUNK_MASKS[np.minimum(lengths, 8)],
        )
        pending_indices = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining_bytes = lengths[pending_indices] - offset
            chunk = (
                chunks[self.starts[pending_indices] + offset]
                & _CHUNK_MASKS[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending_indices] = hash_pair(hashes[pending_indices], chunk)
            pending_indices = pending_indices[remaining_bytes > 8]
        for word_index in pending_indices:
            hashes[word_index] = xxhash.xxh3_64_intdigest(
                self.buffer[self.starts[word_index] : self.ends[word_index]]
            )
        return hashes

    def window_counts(self, width: int) -> np.ndarray:
        """Return the number of sliding windows of ``width`` words in each text."""
        return np.maximum(self.counts - width + 1, 0)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the index of the first word of each window, in text order."""
        return concat_ranges(self.bounds[:-1], self.window_counts(width))

    def window_hashes(self, width: int) -> np.ndarray:
        return sliding_window_reduce(self.hashes, width)[self.window_starts(width)]
