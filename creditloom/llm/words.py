"""Vectorized word splitting and hashing that avoids creating a Python object per word."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from creditloom.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_bounds,
    from_binary,
    mix64,
    concat_ranges,
    to_binary,
)

# Lowercases A-Z and maps non-alphanumeric ASCII characters to zero.
_CASE_FOLD_TABLE = bytes(
    byte if byte > 127 else ord(chr(byte).lower()) * chr(byte).isalnum()
    for byte in range(256)
)
_PREFIX_MASKS = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)


class Words(NamedTuple):
    """The words in a batch of texts: runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.

    Word ``i`` is ``letters[starts[i]:starts[i] + lengths[i]]``. Text ``t`` has words ``bounds[t]:bounds[t + 1]``.
    """

    letters: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split non-null texts into words."""
        data, text_bounds = from_binary(pc.binary_join_element_wise("", texts, " "))
        letters = np.frombuffer(
            data.tobytes().translate(_CASE_FOLD_TABLE) + bytes(8), np.uint8
        )
        in_word = letters != 0
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        starts = boundaries[::2] + 1
        return cls(
            letters,
            starts,
            boundaries[1::2] - boundaries[::2],
            np.searchsorted(starts, text_bounds),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def spelled(self) -> pa.Array:
        """Return each word as UTF-8 bytes."""
        return to_binary(
            self.letters[self.letters != 0], lengths_to_bounds(self.lengths)
        )

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, processing eight bytes at a time."""
        windows = self._octets()
        hashes = mix64(
            windows[self.starts] & _PREFIX_MASKS[np.minimum(self.lengths, 8)]
        )
        long_word_indices = np.flatnonzero(self.lengths > 8)
        extra_chunk_counts = (self.lengths[long_word_indices] - 1) // 8
        word_indices = np.repeat(long_word_indices, extra_chunk_counts)
        offsets = 8 * concat_ranges(1, extra_chunk_counts)
        chunks = (
            windows[self.starts[word_indices] + offsets]
            & _PREFIX_MASKS[np.minimum(self.lengths[word_indices] - offsets, 8)]
        )
        np.add.at(
            hashes,
            word_indices,
            mix64(chunks + offsets.astype(np.uint64) * GOLDEN_RATIO_64),
        )
        return hashes

    def stems(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of words with at least ``length`` bytes (max 8) and a hash of each ``length``-byte prefix."""
        word_indices = np.flatnonzero(self.lengths >= length)
        return word_indices, mix64(
            ~(self._octets()[self.starts[word_indices]] & _PREFIX_MASKS[length])
        )

    def _octets(self) -> np.ndarray:
        """Return a sliding-window view of ``letters`` that reads the eight bytes at each offset as a uint64."""
        return np.ndarray(len(self.letters) - 7, "<u8", self.letters, strides=1)
