"""Detect benchmark contamination by n-gram overlap, so that a model is not evaluated on its training data."""

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.functions.sql import quote, with_columns
from creditloom.llm.arrays import lengths_to_bounds, concat_ranges, run_bounds
from creditloom.llm.batches import Columns, annotate, temp_column_name, sanitized_text
from creditloom.llm.words import Words
from creditloom.llm.wu_manber import WuManber
from creditloom.operators.cumulative import running_totals
from creditloom.operators.joins import lookup_join
from creditloom.session import materialize


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    percent: float = 5,
    text: str = "text",
    index_bytes: int = 16 * 2**20,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``hit_words``, ``item_ids`` and ``contaminated`` to every document.

    Each benchmark item (``item_id``, ``text``) is split into n-grams of ``window`` words; a shorter item is a single
    n-gram. Matching ignores case and punctuation (see ``Words``). ``hit_words`` holds the zero-based positions of the
    words covered by any matching n-gram, and ``item_ids`` holds the ids of the matched items as sorted strings. A
    document is contaminated if it has a match and at least ``percent`` percent of its words are covered.

    The index is broadcast, so the corpus is not shuffled. Each index covers ``index_bytes`` of benchmark text, plus
    the item that crosses that limit; a larger benchmark requires one corpus scan per index.

    Null and empty texts have no words, and an empty benchmark matches nothing. Texts are never truncated. Rows are
    evaluated independently, regardless of id. Duplicate item ids are listed once, and an item with a null id still
    matches words but is omitted from ``item_ids``.
    """
    items = benchmark.select(
        F.col("item_id").cast("string"), sanitized_text("text").alias("text")
    )
    first_part, *remaining_parts = _split_benchmark(items, index_bytes)
    annotated_df = _search_benchmark(docs, text, first_part, window)
    if remaining_parts:
        annotated_df = _merge_part_hits(
            remaining_parts, annotated_df, docs, text, window
        )
    result_df = with_columns(
        annotated_df, item_ids="sort_array(item_ids)", n_hit="bigint(size(hit_words))"
    )
    return result_df.withColumn(
        "contaminated",
        (result_df.n_hit > 0) & (100 * result_df.n_hit >= percent * result_df.n_words),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", **options
) -> DataFrame:
    """Drop the rows of ``docs`` flagged by ``find_contamination`` and return the rest unchanged."""
    nested_df = docs.select(
        F.struct("*").alias("doc"), F.col(quote(text)).alias("text")
    )
    return (
        find_contamination(nested_df, benchmark, **options)
        .filter(~F.col("contaminated"))
        .select("doc.*")
    )


@dataclass(frozen=True)
class _Windows:
    """The distinct n-grams of one length. N-gram ``w`` occurs in the items ``items[bounds[w]:bounds[w + 1]]``."""

    matcher: WuManber
    items: np.ndarray
    bounds: np.ndarray


class BenchmarkIndex:
    """An n-gram index over benchmark items, with words dictionary-encoded as integer ids."""

    def __init__(self, item_ids: pa.Array, texts: pa.Array, window: int):
        words = Words.of(texts)
        encoded_ids = item_ids.dictionary_encode()
        encoded_words = words.spelled().dictionary_encode()
        self._vocabulary = encoded_words.dictionary
        self._item_ids = encoded_ids.dictionary
        self._windows = []
        word_ids = encoded_words.indices.to_numpy()
        item_codes = encoded_ids.indices.fill_null(-1).to_numpy()
        lengths = np.minimum(words.counts, window)
        # Build one matcher per pattern length, so a short item does not reduce the Wu-Manber shift for all patterns.
        for length in np.unique(lengths[lengths > 0]):
            rows = np.flatnonzero(lengths == length)
            counts = words.counts[rows] - length + 1
            ngrams = np.lib.stride_tricks.sliding_window_view(word_ids, length)[
                concat_ranges(words.bounds[rows], counts)
            ]
            pairs = np.unique(
                np.column_stack([ngrams, np.repeat(item_codes[rows], counts)]), axis=0
            )
            bounds = run_bounds(*pairs.T[:-1])
            self._windows.append(
                _Windows(WuManber(pairs[bounds[:-1], :-1]), pairs[:, -1].copy(), bounds)
            )

    def search(self, texts: pa.Array) -> Columns:
        """Return the word count, matched word positions and matched item ids for each text."""
        words = Words.of(texts)
        word_ids = (
            pc.index_in(words.spelled(), value_set=self._vocabulary)
            .fill_null(-1)
            .to_numpy()
        )
        is_hit = np.zeros(len(word_ids), bool)
        item_codes = [set() for _ in range(len(texts))]
        for ngrams in self._windows:
            starts, ngram_ids = ngrams.matcher.search(word_ids)
            rows = np.searchsorted(words.bounds, starts, side="right") - 1
            is_within_text = starts + ngrams.matcher.length <= words.bounds[rows + 1]
            for offset in range(ngrams.matcher.length):
                is_hit[starts[is_within_text] + offset] = True
            for row, ngram_id in set(
                zip(rows[is_within_text].tolist(), ngram_ids[is_within_text].tolist())
            ):
                item_codes[row].update(
                    ngrams.items[
                        ngrams.bounds[ngram_id] : ngrams.bounds[ngram_id + 1]
                    ].tolist()
                )

        hits = np.flatnonzero(is_hit)
        hit_bounds = np.searchsorted(hits, words.bounds)
        positions = hits - np.repeat(words.bounds[:-1], np.diff(hit_bounds))
        non_null_codes = [codes - {-1} for codes in item_codes]
        item_ids = self._item_ids.take(
            pa.array([code for codes in non_null_codes for code in codes], pa.int32())
        )
        return (
            words.counts,
            pa.ListArray.from_arrays(hit_bounds, positions),
            pa.ListArray.from_arrays(
                lengths_to_bounds([len(codes) for codes in non_null_codes]), item_ids
            ),
        )


def _split_benchmark(items: DataFrame, index_bytes: int) -> list[DataFrame]:
    size_expr = "octet_length(text) + coalesce(octet_length(item_id), 0) + 8"
    num_parts = math.ceil(
        (items.selectExpr(f"sum({size_expr})").first()[0] or 0) / index_bytes
    )
    if num_parts <= 1:
        return [items]
    cumulative_df = materialize(
        running_totals(
            items.distinct(), [], ["item_id", "text"], {"bytes_so_far": size_expr}
        )
    )
    return [
        cumulative_df.filter(f"(bytes_so_far - 1) div {index_bytes} = {part}")
        for part in range(num_parts)
    ]


def _search_benchmark(
    docs: DataFrame, text: str, items: DataFrame, window: int
) -> DataFrame:
    table = items.toArrow()
    item_ids, texts = (
        table[name].combine_chunks().cast(pa.string()) for name in ("item_id", "text")
    )
    index = docs.sparkSession.sparkContext.broadcast(
        BenchmarkIndex(item_ids, texts, window)
    )
    schema = "n_words long, hit_words array<int>, item_ids array<string>"
    return annotate(
        docs, text, lambda chunk: index.value.search(chunk), schema, chunk_scale=8
    )


def _merge_part_hits(
    parts: list[DataFrame],
    annotated_df: DataFrame,
    docs: DataFrame,
    text: str,
    window: int,
) -> DataFrame:
    """Merge hits from the remaining benchmark parts into ``annotated_df``, joining on the SHA-256 of the text."""
    join_key = temp_column_name()
    extra_hits_col = temp_column_name()
    texts = docs.select(sanitized_text(text).alias("text"))
    scans = [
        _search_benchmark(texts, "text", part, window).filter("size(hit_words) > 0")
        for part in parts
    ]
    # Materialize the scans sequentially, so each executor holds only one index at a time.
    hits = [
        materialize(
            scan.select(F.sha2("text", 256).alias(join_key), "hit_words", "item_ids")
        )
        for scan in scans
    ]
    agg_exprs = [
        F.flatten(F.collect_set(name)).alias(name) for name in ("hit_words", "item_ids")
    ]
    hits_by_text = materialize(
        reduce(DataFrame.union, hits)
        .groupBy(join_key)
        .agg(F.struct(*agg_exprs).alias(extra_hits_col))
    )
    return with_columns(
        lookup_join(
            annotated_df.withColumn(join_key, F.sha2(sanitized_text(text), 256)),
            hits_by_text,
            [join_key],
        ),
        hit_words=f"sort_array(array_union(hit_words, coalesce({extra_hits_col}.hit_words, array())))",
        item_ids=f"array_union(item_ids, coalesce({extra_hits_col}.item_ids, array()))",
    ).drop(join_key, extra_hits_col)
