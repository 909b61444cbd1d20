"""Read and write a corpus as compressed token ids on shared storage, sorted by ascending ``doc_id``.

    frequencies.bin   corpus-wide frequency table: one little-endian 32-bit slot count per token id
    blocks/           Parquet files with one ``rans`` block of whole documents per row, plus their ids and lengths
    parts/            corpus offset of each file's first token
    _SUCCESS          completion marker, written last

Parquet is the container format so that Spark commits each file exactly once, splits files across readers and prunes
blocks by id. Each block can be decoded independently given the frequency table.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.llm.arrays import lengths_to_bounds, from_binary, to_binary
from creditloom.llm.batches import Columns, map_batches
from creditloom.llm.rans import FrequencyTable, decode_block, encode_block
from creditloom.llm.tokens import vocabulary_size, with_token_ids
from creditloom.operators.cumulative import running_totals
from creditloom.operators.joins import lookup_join
from creditloom.session import materialize, passing_folder
from creditloom.sources import files

_BLOCK_SCHEMA = "part int, place long, n_tokens long, doc_ids array<long>, lengths array<long>, block binary"
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 * 2**20),
    "parquet.page.size.row.check.min": "1",
}


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    block_tokens: int = 2**20,
    file_tokens: int = 2**25,
) -> None:
    """Tokenize each row's ``text`` once, append ``end_id`` and write the tokens to a new ``folder``.

    Null text is treated as empty. Null ids sort first, and rows with duplicate ids are all kept, ordered by a hash
    of their tokens. Documents are never split, so a very long one produces a block larger than ``block_tokens``.
    Empty input produces a corpus with no blocks. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    spark = docs.sparkSession
    if files.list_dir(spark, folder):
        raise FileExistsError(folder)
    vocab_size = max(vocabulary_size(tokenizer_path), end_id + 1)
    id_bytes = 2 if vocab_size <= 2**16 else 4
    tokenized_df = with_token_ids(
        docs.select(F.col("doc_id").cast("long"), "text"),
        tokenizer_path,
        end_id,
        id_bytes=id_bytes,
    )
    # The materialized row id lets range partitioning spread even exact duplicates across files.
    tiebreakers = {
        "tie": F.xxhash64("token_ids"),
        "row": F.monotonically_increasing_id(),
    }
    with passing_folder(spark) as temp_dir:
        tokenized_df = materialize(
            tokenized_df.drop("text").withColumns(tiebreakers), temp_dir
        )
        counts = _count_ids(tokenized_df, vocab_size, f"<u{id_bytes}")
        freq_table = FrequencyTable.from_counts(counts)
        total_tokens = int(counts.sum())
        shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        num_partitions = max(
            1,
            math.ceil(total_tokens / file_tokens),
            min(shuffle_partitions, total_tokens // block_tokens),
        )
        sorted_df = tokenized_df.repartitionByRange(
            num_partitions, "doc_id", *tiebreakers
        ).sortWithinPartitions("doc_id", *tiebreakers)
        _encode_partitions(
            sorted_df, f"<u{id_bytes}", freq_table, block_tokens
        ).write.options(**_PARQUET_OPTIONS).parquet(f"{folder}/blocks")

    part_sizes_df = (
        spark.read.parquet(f"{folder}/blocks")
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    part_ends_df = running_totals(part_sizes_df, [], ["part"], {"stop": "n_tokens"})
    part_ends_df.selectExpr("part", "stop - n_tokens AS part_start").write.parquet(
        f"{folder}/parts"
    )
    files.write_bytes(
        spark, f"{folder}/frequencies.bin", freq_table.frequencies.tobytes()
    )
    files.mark_complete(spark, folder)


def read_token_files(
    spark: SparkSession, folder: str, id_range: tuple[int, int] | None = None
) -> DataFrame:
    """Read each document's ``doc_id``, corpus offset ``start``, ``n_tokens`` and 32-bit ``token_ids``.

    Blocks are decoded in parallel, and a corrupt block fails the read. If an inclusive ``id_range`` is given, only
    blocks containing matching ids are read, each from the checkpoint preceding its first matching document.
    """
    if not files.is_complete(spark, folder):
        raise FileNotFoundError(f"{folder} holds no completely written token files")
    freq_table = FrequencyTable(
        np.frombuffer(files.read_bytes(spark, f"{folder}/frequencies.bin"), "<u4")
    )

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for row in (
            row.as_py() for batch in batches for row in batch.to_struct_array()
        ):
            doc_ids = row["doc_ids"]
            match_indices = [
                i for i, doc_id in enumerate(doc_ids) if _is_in_range(doc_id, id_range)
            ]
            if match_indices:
                bounds = lengths_to_bounds(row["lengths"])[
                    match_indices[0] : match_indices[-1] + 2
                ]
                token_ids = to_binary(
                    decode_block(row["block"], freq_table, bounds[0], bounds[-1]),
                    bounds - bounds[0],
                )
                yield [doc_ids[i] for i in match_indices], row["start"] + bounds[
                    :-1
                ], np.diff(bounds), token_ids

    blocks_df = spark.read.parquet(f"{folder}/blocks")
    if id_range:
        blocks_df = blocks_df.filter(
            (F.col("last_id") >= id_range[0]) & (F.col("first_id") <= id_range[1])
        )
    with_offsets_df = lookup_join(
        blocks_df, spark.read.parquet(f"{folder}/parts"), ["part"]
    )
    with_offsets_df = with_offsets_df.selectExpr(
        "part_start + place AS start", "doc_ids", "lengths", "block"
    )
    return map_batches(
        with_offsets_df,
        decode_partition,
        "doc_id long, start long, n_tokens long, token_ids binary",
    )


def _is_in_range(doc_id: int | None, id_range: tuple[int, int] | None) -> bool:
    return id_range is None or (
        doc_id is not None and id_range[0] <= doc_id <= id_range[1]
    )


def _count_ids(tokenized_df: DataFrame, vocab_size: int, dtype: str) -> np.ndarray:
    """Count the occurrences of each token id in the corpus. Each task emits one partial count per id."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        partial_counts = np.zeros(vocab_size, np.int64)
        for batch in batches:
            token_ids, _ = from_binary(batch["token_ids"], dtype)
            for start in range(0, len(token_ids), 2**20):
                partial_counts += np.bincount(
                    token_ids[start : start + 2**20], minlength=vocab_size
                )
        yield np.flatnonzero(partial_counts), partial_counts[partial_counts > 0]

    partial_counts_df = map_batches(
        tokenized_df.select("token_ids"), count_partition, "id long, n long"
    )
    totals = partial_counts_df.groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(vocab_size, np.int64)
    counts[totals["id"].to_numpy()] = totals["n"].to_numpy()
    return counts


def _encode_partitions(
    sorted_df: DataFrame, dtype: str, freq_table: FrequencyTable, block_tokens: int
) -> DataFrame:
    """Encode documents into blocks, recording each block's partition (``part``) and token offset in it (``place``)."""

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        partition_id = TaskContext.get().partitionId()
        offset = 0
        for block_docs in _group_into_blocks(batches, block_tokens):
            token_ids, bounds = from_binary(block_docs["token_ids"], dtype)
            row = (
                partition_id,
                offset,
                len(token_ids),
                block_docs["doc_id"].to_pylist(),
                np.diff(bounds),
                encode_block(token_ids, freq_table),
            )
            yield [[value] for value in row]
            offset += len(token_ids)

    blocks_df = map_batches(sorted_df, encode_partition, _BLOCK_SCHEMA)
    return blocks_df.withColumns(
        {"first_id": F.array_min("doc_ids"), "last_id": F.array_max("doc_ids")}
    )


def _group_into_blocks(
    batches: Iterable[pa.RecordBatch], block_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Group consecutive documents into blocks of up to ``block_tokens`` tokens. Longer documents get their own block."""
    pending, capacity = [], block_tokens
    for batch in batches:
        while batch.num_rows:
            cumulative_tokens = np.cumsum(batch["n_tokens"].to_numpy())
            if num_docs := max(
                int(np.searchsorted(cumulative_tokens, capacity, side="right")),
                0 if pending else 1,
            ):
                pending.append(batch[:num_docs])
                batch = batch[num_docs:]
                capacity = capacity - cumulative_tokens[num_docs - 1]
            if batch.num_rows:
                yield pa.concat_batches(pending)
                pending, capacity = [], block_tokens
    if pending:
        yield pa.concat_batches(pending)
