"""Wu-Manber (1994) multi-pattern search over sequences of integer symbols."""

import numpy as np

from creditloom.llm.arrays import GOLDEN_RATIO_64, mix64, concat_ranges

BLOCK_SIZE = 3
# The text is split into segments with one cursor each, so a single vectorized operation advances many cursors.
SEGMENT_LENGTH = 256

_PREFIX_BITS = 40


class WuManber:
    """Finds all occurrences of a set of equal-length patterns.

    Each cursor looks up the block of symbols ending at its position in the shift table, which gives the distance it
    can advance without missing a match. When the shift is zero, the block hash selects the bucket of patterns ending
    in that block. Candidates are filtered by prefix hash and then verified symbol by symbol.
    """

    def __init__(self, patterns: np.ndarray):
        num_patterns, self.length = patterns.shape
        self._patterns, self._block = patterns, min(BLOCK_SIZE, self.length)
        max_shift = self.length - self._block + 1
        self._bits = min(64 - _PREFIX_BITS, (num_patterns * max_shift).bit_length() + 4)

        symbols = patterns.ravel()
        ends = np.arange(1, num_patterns + 1) * self.length - 1
        self.shifts = np.full(2**self._bits, max_shift, np.min_scalar_type(max_shift))
        for shift in reversed(range(max_shift)):
            self.shifts[self._bucket(symbols, ends - shift)] = shift
        keys = self._key(symbols, ends)
        self._order = np.argsort(keys)
        self._keys = keys[self._order]

    def search(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and pattern index of every match, including overlapping matches."""
        ends = self.possible_ends(text)
        keys = self._key(text, ends)
        first_candidates = np.searchsorted(self._keys, keys)
        candidate_counts = (
            np.searchsorted(self._keys, keys, side="right") - first_candidates
        )
        starts = np.repeat(ends - self.length + 1, candidate_counts)
        pattern_ids = self._order[concat_ranges(first_candidates, candidate_counts)]
        is_match = np.ones(len(starts), bool)
        for offset in range(self.length):
            is_match &= text[starts + offset] == self._patterns[pattern_ids, offset]
        return starts[is_match], pattern_ids[is_match]

    def possible_ends(self, text: np.ndarray) -> np.ndarray:
        """Return the candidate match end positions that the shift table cannot rule out."""
        cursors = np.arange(self.length - 1, len(text), SEGMENT_LENGTH)
        stops = np.minimum(cursors + SEGMENT_LENGTH, len(text))
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[self._bucket(text, cursors)]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < stops
            cursors = cursors[is_active]
            stops = stops[is_active]
        return np.concatenate(candidates)

    def _bucket(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _hash(symbols, ends, self._block) >> (64 - self._bits)

    def _key(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        prefix_hashes = _hash(symbols, ends - self._block, self.length - self._block)
        return self._bucket(symbols, ends) << _PREFIX_BITS | prefix_hashes >> (
            64 - _PREFIX_BITS
        )


def _hash(symbols: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    hashes = np.zeros(len(ends), np.uint64)
    for offset in range(length):
        hashes = hashes * GOLDEN_RATIO_64 + symbols[ends - offset].astype(np.uint64)
    return mix64(hashes)
