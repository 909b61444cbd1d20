"""Tokenize full texts using a tokenizer file from the ``tokenizers`` library."""

import os
from functools import lru_cache
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from creditloom.llm.arrays import (
    lengths_to_bounds,
    from_binary,
    concat_ranges,
    to_binary,
)
from creditloom.llm.batches import Columns, annotate

DEFAULT_TOKENIZER = "word_bpe_49k.json"
WORD_CACHE_BYTES = 64 * 2**20

_ID_LIST_TYPE = pa.list_(pa.uint32())
# Latin and Cyrillic letters that normalization only lowercases, and the trailing punctuation allowed after them.
_LETTERS, _MARKS = "[A-Za-zÀ-ÖØ-öø-ÿА-я]", '.,:;!?#$%&*)"'
_PROBE_TEXT = (
    "It's  One\tprobe,\n\nof 12 WÖRDS.!! (Да) . 's\x0b \u0301end\x0c中\xa0文\r\n"
)


def get_tokenizer_path(name: str = DEFAULT_TOKENIZER, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("give the tokenizer's folder, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def vocabulary_size(tokenizer_path: str) -> int:
    """Return the highest token id in a tokenizer file plus one."""
    return max(Tokenizer.from_file(tokenizer_path).get_vocab().values()) + 1


def with_token_ids(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    text: str = "text",
    id_bytes: int = 4,
) -> DataFrame:
    """Add ``token_ids`` (the full text's ids followed by ``end_id``, as little-endian integers) and ``n_tokens``.

    Null or empty text yields only ``end_id``. The tokenizer file only needs to exist on the driver.
    """
    broadcast_definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def encode(texts: pa.Array) -> Columns:
        ids, bounds = _get_encoder(broadcast_definition.value).encode(texts)
        # The cache is copied as it grows, and Arrow would otherwise retain the memory of every previous copy.
        pa.default_memory_pool().release_unused()
        terminated_bounds = bounds + np.arange(len(bounds))
        terminated_ids = np.insert(
            ids.astype(f"<u{id_bytes}", copy=False), bounds[1:], end_id
        )
        return to_binary(terminated_ids, terminated_bounds), np.diff(terminated_bounds)

    return annotate(
        docs, text, encode, "token_ids binary, n_tokens long", chunk_scale=6
    )


class CachingEncoder:
    """Produces the same ids as the wrapped tokenizer, several times faster, by caching each distinct word's ids.

    Caching works for tokenizers that fold case, drop whitespace and use an end-of-word suffix. Compatibility is
    checked on a probe text; incompatible tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._without_normalizer = Tokenizer(tokenizer.model)
        self._without_normalizer.pre_tokenizer = tokenizer.pre_tokenizer
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], _ID_LIST_TYPE)
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        self._word_ends = [
            token_id
            for token, token_id in tokenizer.get_vocab().items()
            if suffix and token.endswith(suffix)
        ]

        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self.by_word = (
            bool(self._word_ends)
            and all(
                token.split() == [token] and token.endswith((">", "]"))
                for token in added_tokens
            )
            and self._encode_by_word(pa.array([_PROBE_TEXT]))[0].tolist()
            == _tokenize_in_batches(tokenizer, [_PROBE_TEXT])[0].as_py()
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and the offsets that delimit each text."""
        if self.by_word:
            return self._encode_by_word(texts)
        ids = _tokenize_in_batches(self._tokenizer, texts.to_pylist())
        return ids.flatten().to_numpy(), ids.offsets.to_numpy()

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.flatten().dictionary_encode()
        parts = pa.concat_arrays(
            _split_trailing_punctuation(dict_encoded.dictionary)
        ).dictionary_encode()
        slots = self._slots_of(parts.dictionary)[parts.indices.to_numpy()]
        interleaved_ids = self._ids.take(slots.reshape(2, -1).T.ravel())
        ids = pa.ListArray.from_arrays(
            interleaved_ids.offsets.to_numpy()[::2], interleaved_ids.values
        ).take(dict_encoded.indices)
        return (
            ids.flatten().to_numpy(),
            ids.offsets.to_numpy()[words.offsets.to_numpy()],
        )

    def _slots_of(self, distinct_words: pa.Array) -> np.ndarray:
        """Return each word's cache index, tokenizing and inserting any cache misses."""
        if self._words.nbytes + self._ids.nbytes > WORD_CACHE_BYTES:
            # Evict the newer half, since frequent words tend to be cached first.
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        match_indices = pc.index_in(self._words, value_set=distinct_words)
        slots = np.full(len(distinct_words), -1)
        slots[match_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            match_indices.is_valid()
        ).to_numpy()

        misses = np.flatnonzero(slots < 0)
        is_alpha = np.asarray(
            pc.match_substring_regex(distinct_words.take(misses), f"^{_LETTERS}+$")
        )
        slots[np.concatenate([misses[is_alpha], misses[~is_alpha]])] = len(
            self._words
        ) + np.arange(len(misses))
        alpha_words = distinct_words.take(misses[is_alpha])
        other_words = distinct_words.take(misses[~is_alpha])
        new_ids = self._ask_joined(alpha_words.to_pylist()), _tokenize_in_batches(
            self._tokenizer, other_words.to_pylist()
        )
        self._words, self._ids = pa.concat_arrays(
            [self._words, alpha_words, other_words]
        ), pa.concat_arrays([self._ids, *new_ids])
        return slots

    def _ask_joined(self, alpha_words: list[str], words_per_line: int = 64) -> pa.Array:
        lines = [" ".join(batch) for batch in batched(alpha_words, words_per_line)]
        ids = _tokenize_in_batches(self._without_normalizer, lines).flatten()
        end_offsets = np.flatnonzero(np.isin(ids, self._word_ends)) + 1
        if len(end_offsets) != len(alpha_words):
            return _tokenize_in_batches(self._tokenizer, alpha_words)
        return pa.ListArray.from_arrays(np.append(0, end_offsets), ids)


def _split_trailing_punctuation(words: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Split alphabetic words into a lowercase stem and trailing punctuation. Other words map to ``(word, "")``."""
    is_alpha = pc.match_substring_regex(words, f"^{_LETTERS}+[{_MARKS}]*$")
    stems = pc.if_else(is_alpha, pc.utf8_lower(pc.ascii_rtrim(words, _MARKS)), words)
    data, bounds = from_binary(words)
    lengths = np.diff(bounds) - pc.binary_length(stems).to_numpy()
    return stems, to_binary(
        data[concat_ranges(bounds[1:] - lengths, lengths)], lengths_to_bounds(lengths)
    ).cast(pa.string())


def _tokenize_in_batches(
    tokenizer: Tokenizer, texts: list[str], at_once: int = 256
) -> pa.Array:
    encoded_batches = (
        tokenizer.encode_batch_fast(list(batch), add_special_tokens=False)
        for batch in batched(texts, at_once)
    )
    chunks = [
        pa.array([encoding.ids for encoding in batch], _ID_LIST_TYPE)
        for batch in encoded_batches
    ]
    return pa.chunked_array(chunks, _ID_LIST_TYPE).combine_chunks()


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> CachingEncoder:
    # Disable tokenizer parallelism by default, since each Spark task gets one core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return CachingEncoder(Tokenizer.from_str(definition))
