"""Block compression of token ids using static range asymmetric numeral systems (rANS; Duda, 2013).

Token ``i`` of a block goes to coder ``i mod lanes``. The interleaved coders run in lockstep and share one word stream
(Giesen, 2014), so each step takes only a few array operations. Block layout, with all integers little-endian:

    header        magic, CRC-32 of the frequency table, token count, lane count, steps between checkpoints
    checkpoints   per segment of ``lanes * steps`` tokens: first word offset, CRC-32 of its ids, every lane's state
    words         32 bits each
    trailer       CRC-32 of all preceding bytes
"""

import struct
import zlib
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from creditloom.llm.arrays import lengths_to_bounds

PRECISION = 20
MAX_LANES = 1024
CHECKPOINT_STEPS = 512

_MAGIC = b"RAN1"
_HEADER = struct.Struct("<4sIQII")
_STATE_LOWER_BOUND = 2**31


class CorruptBlockError(ValueError):
    """A block was damaged, or was written with another frequency table."""


@dataclass(frozen=True)
class FrequencyTable:
    """Token id frequencies, quantised to a total of ``2 ** PRECISION`` slots."""

    frequencies: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "FrequencyTable":
        """Allocate slots in proportion to ``counts``, with at least one for every id that occurs."""
        spare_slots = 2**PRECISION - np.count_nonzero(counts)
        if spare_slots < 0:
            raise ValueError(f"more than {2**PRECISION} distinct ids")
        slots = (counts / max(counts.sum(), 1) * spare_slots).astype(np.int64) + (
            counts > 0
        )
        slots[counts.argmax()] += 2**PRECISION - slots.sum()
        return cls(slots.astype("<u4"))

    @cached_property
    def checksum(self) -> int:
        """CRC-32 of the frequencies, stored in each block to detect a mismatched table."""
        return zlib.crc32(self.frequencies)

    @cached_property
    def first_slots(self) -> np.ndarray:
        """The first slot of each id (its exclusive cumulative frequency)."""
        return lengths_to_bounds(self.frequencies)[:-1].astype(np.uint64)

    @cached_property
    def slot_ids(self) -> np.ndarray:
        """Lookup table from slot to token id."""
        ids = np.arange(
            len(self.frequencies), dtype=np.min_scalar_type(len(self.frequencies))
        )
        return np.repeat(ids, self.frequencies)


def encode_block(ids: np.ndarray, table: FrequencyTable) -> bytes:
    """Encode ``ids`` as a block that can be decoded with only ``table``."""
    lanes = min(MAX_LANES, len(ids) // CHECKPOINT_STEPS + 1)
    segment_starts = range(0, len(ids), lanes * CHECKPOINT_STEPS)
    checkpoints = np.zeros(len(segment_starts), _checkpoint_dtype(lanes))
    states = np.full(lanes, _STATE_LOWER_BOUND, np.uint64)
    words = []
    # rANS is last in, first out, so encode in reverse order.
    for index, start in reversed(list(enumerate(segment_starts))):
        segment = ids[start : start + segment_starts.step]
        words.insert(0, _encode_symbols(segment, states, table))
        checkpoints[index] = 0, zlib.crc32(segment.astype("<u4")), states
    checkpoints["word"] = lengths_to_bounds([len(part) for part in words])[:-1]
    header = _HEADER.pack(_MAGIC, table.checksum, len(ids), lanes, CHECKPOINT_STEPS)
    body = b"".join([header, checkpoints.tobytes(), *words])
    return body + zlib.crc32(body).to_bytes(4, "little")


def decode_block(
    block: bytes, table: FrequencyTable, start: int = 0, stop: int | None = None
) -> np.ndarray:
    """Decode ids ``start:stop`` of a block as uint32, starting from the nearest checkpoint and verifying checksums."""
    body = memoryview(block)[:-4]
    if block[:4] != _MAGIC or zlib.crc32(body).to_bytes(4, "little") != block[-4:]:
        raise CorruptBlockError("the block does not match its checksum")
    _, table_checksum, num_tokens, lanes, steps = _HEADER.unpack_from(body)
    if table_checksum != table.checksum:
        raise CorruptBlockError("the block was written with another frequency table")
    stop = num_tokens if stop is None else min(stop, num_tokens)
    segment_size = lanes * steps
    checkpoints = np.frombuffer(
        body, _checkpoint_dtype(lanes), -(-num_tokens // segment_size), _HEADER.size
    )
    words = np.frombuffer(body, "<u4", offset=_HEADER.size + checkpoints.nbytes)

    ids = np.empty(num_tokens, "<u4")
    for index in range(start // segment_size, -(-stop // segment_size)):
        word_offset, checksum, states = checkpoints[index]
        segment = ids[index * segment_size : (index + 1) * segment_size]
        _decode_symbols(segment, states.copy(), words[word_offset:], table)
        if zlib.crc32(segment) != checksum:
            raise CorruptBlockError(
                f"the ids after checkpoint {index} do not match their checksum"
            )
    return ids[start:stop]


def _checkpoint_dtype(lanes: int) -> np.dtype:
    return np.dtype([("word", "<u4"), ("checksum", "<u4"), ("states", "<u8", (lanes,))])


def _encode_symbols(
    ids: np.ndarray, states: np.ndarray, table: FrequencyTable
) -> np.ndarray:
    """Encode ``ids`` into ``states`` in place and return the words emitted by renormalisation, in decoding order."""
    frequencies = table.frequencies[ids].astype(np.uint64)
    first_slots = table.first_slots[ids]
    if not frequencies.all():
        raise ValueError("an id is missing from the frequency table")
    limits = frequencies << (63 - PRECISION)
    lanes = len(states)
    words = []
    for start in reversed(range(0, len(ids), lanes)):
        step = slice(start, start + lanes)
        state = states[: len(ids) - start]
        (overflow_lanes,) = (state >= limits[step]).nonzero()
        words.append(state[overflow_lanes])
        state[overflow_lanes] = words[-1] >> 32
        quotient, slot = np.divmod(state, frequencies[step])
        state[:] = (quotient << PRECISION) + slot + first_slots[step]
    return np.concatenate(words[::-1]).astype("<u4")


def _decode_symbols(
    ids: np.ndarray, states: np.ndarray, words: np.ndarray, table: FrequencyTable
) -> None:
    """Decode from ``states`` into ``ids`` in place, reading ``words`` to renormalise the states."""
    lanes, word_offset = len(states), 0
    for start in range(0, len(ids), lanes):
        state = states[: len(ids) - start]
        slot = state & (2**PRECISION - 1)
        ids[start : start + lanes] = symbols = table.slot_ids[
            slot.view(np.int64)
        ].astype(np.intp)
        state[:] = (
            table.frequencies[symbols] * (state >> PRECISION)
            + slot
            - table.first_slots[symbols]
        )
        (underflow_lanes,) = (state < _STATE_LOWER_BOUND).nonzero()
        state[underflow_lanes] = (
            state[underflow_lanes] << 32
            | words[word_offset : word_offset + len(underflow_lanes)]
        )
        word_offset += len(underflow_lanes)
