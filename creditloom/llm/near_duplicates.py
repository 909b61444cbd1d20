"""Near-duplicate text detection using the weighted Jaccard similarity of word shingles.

1. A single scan computes a digest and a DartMinHash sketch per text. Exact duplicates collapse to their lowest id.
2. Sketches are bucketed by LSH band, and pairs in a bucket that match on enough coordinates become candidates.
3. Text is fetched for candidates only. Exact similarity is computed within each connected component of candidates.
4. The duplicate groups are the connected components of the verified links and the exact duplicates.

A pair at similarity 0.8 shares no band with probability 0.0002, and one at 0.85 with probability 0.000001.
No pair below the threshold is ever linked.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.functions.sql import named, with_columns
from creditloom.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_bounds,
    from_binary,
    mix64,
    segment_ids,
    concat_ranges,
    run_bounds,
    to_binary,
)
from creditloom.llm.batches import (
    CHUNK_ROWS,
    Columns,
    annotate,
    temp_column_name,
    text_chunks,
    sanitized_text,
)
from creditloom.llm.components import connected_components
from creditloom.llm.dart_minhash import WeightedSets, compute_signatures
from creditloom.llm.tiles import (
    Tiles,
    filter_multi_member_groups,
    find_spanning_links,
    with_group_totals,
)
from creditloom.llm.words import Words
from creditloom.operators.joins import lookup_join
from creditloom.session import materialize

SKETCHES_PER_SLICE = 1024
TEXT_BYTES_PER_SLICE = 2**20

_SIGNATURE_SIZE = 256
_PAIRS_PER_BATCH = 2**15
_HASH_BITS = 64 - CHUNK_ROWS.bit_length()


def dampened(counts: np.ndarray) -> np.ndarray:
    """Return sublinear weights, ``1 + ln count``, so that one repeated line cannot outweigh the rest of a text."""
    return 1 + np.log(counts)


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate matching settings, including how many of the 256 signature coordinates form an LSH band.

    ``weigh`` maps shingle counts to weights; ``numpy.ones_like`` gives unweighted Jaccard similarity.
    A threshold below 0.8 needs shorter bands to reach the same recall.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    weigh: Callable[[np.ndarray], np.ndarray] = dampened
    band_size: int = 7

    def shingles(self, texts: pa.Array) -> WeightedSets:
        """Return the weighted shingles of each text, ignoring case and punctuation.

        A text that has words, but fewer than ``shingle_words``, yields a single shingle.
        """
        elements, counts, sizes = map(
            np.concatenate, zip(*map(self._count_shingles, text_chunks(texts)))
        )
        return WeightedSets(
            elements, self.weigh(counts.astype(np.float64)), lengths_to_bounds(sizes)
        )

    def _count_shingles(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        words = Words.of(pc.utf8_lower(texts))
        padding = self.shingle_words - 1
        starts = lengths_to_bounds(words.counts + padding)
        padded_hashes = np.zeros(starts[-1] + padding, np.uint64)
        padded_hashes[concat_ranges(starts[:-1], words.counts)] = words.hashes()
        hashes = padded_hashes[: starts[-1]]
        for offset in range(1, self.shingle_words):
            hashes = (
                hashes * GOLDEN_RATIO_64 + padded_hashes[offset : offset + starts[-1]]
            )

        # Put the row index in the high bits so that a single sort groups the repeated shingles of each text.
        counts = np.maximum(words.counts - padding, words.counts > 0)
        hashes = mix64(hashes[concat_ranges(starts[:-1], counts)]) >> (64 - _HASH_BITS)
        keys = np.sort(segment_ids(counts).view(np.uint64) << _HASH_BITS | hashes)
        runs = run_bounds(keys)
        distinct_keys = keys[runs[:-1]]
        sizes = np.bincount(
            (distinct_keys >> _HASH_BITS).view(np.int64), minlength=len(texts)
        )
        return distinct_keys & (2**_HASH_BITS - 1), np.diff(runs), sizes


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each row to a near-duplicate group and return ``doc_id``, ``group_id`` and ``kept``.

    ``group_id`` is the lowest id among transitively linked near duplicates, and ``kept`` is true for that id.

    Texts are compared in full, regardless of length. Null text is treated as empty, and a text without words
    matches only exact duplicates. Rows that share an id count as one document, which can match on any of its texts.
    A row with a null id belongs to no group and is kept. Empty input returns no rows, and columns other than
    ``doc_id`` and ``text`` are ignored.
    """
    grouped = docs.selectExpr("bigint(doc_id) AS id").join(
        _find_duplicate_groups(docs, similarity), "id", "left"
    )
    return grouped.selectExpr(
        "id AS doc_id",
        "coalesce(component, id) AS group_id",
        "coalesce(component = id, true) AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the unmodified rows of ``docs`` that ``find_near_duplicates`` keeps, deduplicated on id and text."""
    drop_col = temp_column_name()
    ids_to_drop = (
        _find_duplicate_groups(docs, similarity)
        .filter("id != component")
        .selectExpr("id AS doc_id", "true AS goes")
    )
    repeated_ids = (
        docs.groupBy("doc_id")
        .count()
        .filter("count > 1")
        .selectExpr("bigint(doc_id)", "false")
    )
    flags = materialize(
        ids_to_drop.union(repeated_ids)
        .groupBy("doc_id")
        .agg(F.max("goes").alias(drop_col))
    )
    unflagged = lookup_join(docs, flags, ["doc_id"]).filter(F.col(drop_col).isNull())
    deduped = lookup_join(
        docs, flags.filter(~F.col(drop_col)), ["doc_id"], "inner"
    ).dropDuplicates(["doc_id", "text"])
    return unflagged.union(deduped).to(docs.schema.toNullable())


def _find_duplicate_groups(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    texts = docs.select(
        F.col("doc_id").cast("long").alias("id"),
        sanitized_text("text").alias("payload"),
    ).dropna()
    sketched = annotate(
        texts,
        "payload",
        partial(_compute_sketches, similarity),
        "sketch binary, low_bits binary",
    )
    sketched = with_columns(
        sketched,
        group="unhex(left(sha2(payload, 256), 32))",
        size="octet_length(payload)",
    )
    sketched = materialize(sketched.drop("payload"))
    exact_duplicates = materialize(
        with_group_totals(
            sketched.select("group", "id"), "n > 1", n="count(*)", other="min(id)"
        )
    )
    unique_docs = materialize(
        sketched.groupBy("group", "sketch", "low_bits", "size").agg(
            F.min("id").alias("id")
        )
    )

    candidates = _find_candidates(unique_docs, similarity)
    candidate_texts = lookup_join(
        texts, candidates.select("id"), ["id"], "inner"
    ).distinct()
    links = find_spanning_links(
        candidates,
        materialize(candidate_texts),
        partial(_link_similar_texts, similarity),
        TEXT_BYTES_PER_SLICE,
    )
    return connected_components(links.union(exact_duplicates.select("id", "other")))


def _find_candidates(unique_docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the documents whose sketch is similar to another's, grouped by connected component."""
    band_size = similarity.band_size
    bands = ", ".join(
        f"xxhash64({pos}, substr(sketch, {pos}, {band_size}))"
        for pos in range(1, _SIGNATURE_SIZE - band_size + 2, band_size)
    )
    buckets = unique_docs.filter("length(sketch) > 0").selectExpr(
        f"explode(array({bands})) AS group", "id"
    )
    members = materialize(filter_multi_member_groups(buckets))
    payloads = unique_docs.selectExpr("id", "low_bits AS payload")
    links = find_spanning_links(
        members,
        payloads,
        partial(_link_similar_sketches, similarity),
        SKETCHES_PER_SLICE,
    )

    # Clamp each load to limit both the rows per slice and the number of slices that a few huge texts create.
    load_expr = f"bigint(least(greatest(max(size), {TEXT_BYTES_PER_SLICE // 512}), {TEXT_BYTES_PER_SLICE // 4}))"
    centralities = members.groupBy("id").agg(*named(centrality="max(centrality)"))
    components = (
        connected_components(links)
        .join(centralities, "id")
        .join(unique_docs.select("id", "size"), "id")
    )
    candidates = components.groupBy("id").agg(
        *named(group="min(component)", centrality="max(centrality)", load=load_expr)
    )
    return materialize(
        with_group_totals(materialize(candidates), "true", group_load="sum(load)")
    )


def _compute_sketches(similarity: SimilarityConfig, texts: pa.Array) -> Columns:
    """Return one byte per signature coordinate for LSH banding, and two more bits of each for pairwise comparison."""
    shingles = similarity.shingles(texts)
    has_words = np.diff(shingles.bounds) > 0
    hashes = compute_signatures(shingles, _SIGNATURE_SIZE)[has_words]
    low_bits = np.packbits(np.concatenate([hashes & 1, hashes & 2], axis=1) > 0, axis=1)
    sketches = (hashes >> 56).astype(np.uint8)
    return [
        to_binary(matrix, lengths_to_bounds(has_words) * matrix.shape[1])
        for matrix in (sketches, low_bits)
    ]


def _link_similar_sketches(
    similarity: SimilarityConfig, low_bits: pa.Array, tiles: Tiles
) -> tuple[np.ndarray, np.ndarray]:
    """Return pairs whose Hamming distance is at most four standard deviations above the mean at the threshold."""
    mismatch_prob = (1 - similarity.threshold) * 3 / 4
    max_distance = _SIGNATURE_SIZE * mismatch_prob + 4 * math.sqrt(
        _SIGNATURE_SIZE * mismatch_prob * (1 - mismatch_prob)
    )
    bit_planes = from_binary(low_bits, "<u8")[0].reshape(len(low_bits), 2, -1).T.copy()
    partner_starts, counts = tiles.partners()
    pairs = []
    for start, stop in pairwise(
        run_bounds(lengths_to_bounds(counts)[:-1] // _PAIRS_PER_BATCH)
    ):
        left = start + segment_ids(counts[start:stop])
        right = concat_ranges(partner_starts[start:stop], counts[start:stop])
        distances = np.zeros(len(left), np.uint16)
        for plane0, plane1 in bit_planes:
            distances += np.bitwise_count(
                plane0[left] ^ plane0[right] | plane1[left] ^ plane1[right]
            )
        pairs.append(
            [left[distances <= max_distance], right[distances <= max_distance]]
        )
    return tuple(np.concatenate(pairs, axis=1))


def _link_similar_texts(
    similarity: SimilarityConfig, texts: pa.Array, tiles: Tiles
) -> tuple[np.ndarray, np.ndarray]:
    """Link texts by exact similarity, skipping pairs already connected or too different in total weight to match."""
    shingles = similarity.shingles(texts)
    threshold = similarity.threshold - 1e-12
    codes = pa.array(shingles.elements).dictionary_encode().indices.to_numpy()
    totals = shingles.totals()
    row_weights = np.zeros(len(codes))
    labels = np.arange(len(texts))
    tile_ids = segment_ids(np.diff(tiles.bounds))
    partner_starts, counts = tiles.partners()
    for row in np.flatnonzero(counts):
        candidates = np.arange(partner_starts[row], partner_starts[row] + counts[row])
        can_match = np.minimum(
            totals[candidates], totals[row]
        ) >= threshold * np.maximum(totals[candidates], totals[row])
        if not len(
            candidates := candidates[can_match & (labels[candidates] != labels[row])]
        ):
            continue
        row_entries, (entries, candidate_idx) = slice(
            *shingles.bounds[row : row + 2]
        ), shingles.entries_of(candidates)
        row_weights[codes[row_entries]] = shingles.weights[row_entries]
        overlap = np.bincount(
            candidate_idx,
            np.minimum(row_weights[codes[entries]], shingles.weights[entries]),
            len(candidates),
        )
        row_weights[codes[row_entries]] = 0
        if len(
            matches := candidates[
                (overlap > 0)
                & (overlap >= threshold * (totals[row] + totals[candidates] - overlap))
            ]
        ):
            tile_labels = labels[
                slice(*tiles.bounds[tile_ids[row] : tile_ids[row] + 2])
            ]
            tile_labels[np.isin(tile_labels, labels[matches])] = labels[row]
    return np.arange(len(texts)), labels
