"""Test token IDs against the reference tokenizer, and check that token files round-trip exactly."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from creditloom.llm import rans, tokens
from creditloom.llm.rans import (
    CorruptBlockError,
    FrequencyTable,
    decode_block,
    encode_block,
)
from creditloom.llm.token_files import read_token_files, write_token_files
from creditloom.llm.tokens import CachingEncoder, get_tokenizer_path
from tests.helpers import list_parquet_files, create_df, rows
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, generate_text


def generate_zipf_ids(size):
    ids = np.minimum(np.random.default_rng(size).zipf(1.3, size), 70_000).astype(
        np.uint32
    )
    return ids, FrequencyTable.from_counts(np.bincount(ids, minlength=1))


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_cached_ids_match_tokenizer_when_cache_overflows(monkeypatch, name, by_word):
    monkeypatch.setattr(tokens, "WORD_CACHE_BYTES", 20_000)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    rng = random.Random(1)
    fragments = [
        *"aJÉÿßİΣЙя中😀1'.,!)\"(́̌क़\x00\x1c\x85\xa0 \t\n    ",
        "'s",
        "The",
        "<|endoftext|>",
    ]
    encoder = CachingEncoder(tokenizer)
    assert encoder.by_word == by_word
    for _ in range(5):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(1000)
        ]
        ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
        expected = [
            encoding.ids
            for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected


@pytest.mark.parametrize("size", [0, 1, 511, 512, 513, 70_001, 1_200_000])
def test_blocks_round_trip_in_full_and_from_checkpoint(size):
    ids, freq_table = generate_zipf_ids(size)
    block = encode_block(ids, freq_table)
    assert np.array_equal(decode_block(block, freq_table), ids)
    assert np.array_equal(
        decode_block(block, freq_table, size // 2, size - size // 9),
        ids[size // 2 : size - size // 9],
    )


def test_block_size_is_near_entropy_bound_even_for_constant_input():
    ids, freq_table = generate_zipf_ids(2**20)
    probs = np.unique(ids, return_counts=True)[1] / len(ids)
    assert (
        len(encode_block(ids, freq_table))
        < 1.04 * len(ids) * -(probs * np.log2(probs)).sum() / 8
    )
    constant_ids = np.full(50_000, 3)
    freq_table = FrequencyTable.from_counts(np.array([0, 0, 0, 9]))
    assert len(
        block := encode_block(constant_ids, freq_table)
    ) < 1000 and np.array_equal(decode_block(block, freq_table), constant_ids)


def test_detects_corruption_and_mismatched_frequency_tables():
    ids, freq_table = generate_zipf_ids(5000)
    block = bytearray(encode_block(ids, freq_table))
    with pytest.raises(CorruptBlockError, match="another frequency table"):
        decode_block(bytes(block), generate_zipf_ids(6000)[1])
    with pytest.raises(ValueError, match="missing from the frequency table"):
        encode_block(np.array([0]), freq_table)
    block[rans._HEADER.size + 4] ^= 1
    with pytest.raises(CorruptBlockError, match="block does not match"):
        decode_block(bytes(block), freq_table)
    with pytest.raises(CorruptBlockError, match="after checkpoint 0"):
        decode_block(
            bytes(block[:-4]) + zlib.crc32(block[:-4]).to_bytes(4, "little"), freq_table
        )


def test_edge_case_documents_round_trip_in_order_across_files(
    spark, odd_docs, tmp_path
):
    extra_docs = [(100 + n * 37 % 200, generate_text(n, n % 50)) for n in range(200)]
    docs_df = odd_docs.unionByName(
        create_df(spark, "doc_id long, text string", extra_docs), True
    )
    write_token_files(
        docs_df, str(tmp_path), get_tokenizer_path(), end_id=2, block_tokens=500
    )
    assert len(list_parquet_files(tmp_path / "blocks")) > 4

    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    expected = []
    start = 0
    for doc_id, text, *_ in sorted(
        EDGE_CASE_DOCUMENTS + extra_docs, key=lambda row: (row[0] is not None, row[0])
    ):
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        expected.append((doc_id, start, len(ids), ids.tobytes()))
        start += len(ids)
    assert rows(read_token_files(spark, str(tmp_path))) == expected
    assert rows(read_token_files(spark, str(tmp_path), (6, 150))) == [
        row for row in expected[1:] if 6 <= row[0] <= 150
    ]
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, str(tmp_path), get_tokenizer_path(), end_id=2)


def test_reads_empty_corpus_but_rejects_incomplete_corpus(spark, odd_docs, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_token_files(spark, str(tmp_path))
    write_token_files(odd_docs.limit(0), str(tmp_path), get_tokenizer_path(), end_id=2)
    assert rows(read_token_files(spark, str(tmp_path))) == []
