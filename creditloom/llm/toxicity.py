"""Toxicity classifier: logistic regression over hashed words, stems, bigrams and skip-grams."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.functions.sql import quote
from creditloom.llm import ftrl
from creditloom.llm.arrays import GOLDEN_RATIO_64, segment_ids
from creditloom.llm.batches import Columns, annotate
from creditloom.llm.ftrl import FtrlConfig, SparseRows, SparseWeights
from creditloom.llm.words import Words
from creditloom.operators.joins import lookup_join
from creditloom.session import materialize

THRESHOLD = 0.3
# An example adds less than 1 to a feature's accumulated gradient per epoch, so with this L1 penalty no single
# example can produce a nonzero weight.
TRAINING = FtrlConfig(
    alpha=1.0, beta=1.0, l1=4.0, l2=0.01, epochs=4, max_examples=50_000
)

_HASH_BITS = 22
_BIGRAM_OFFSET = np.uint32(2 ** (_HASH_BITS - 1))
# Bigrams, plus skip-grams with gaps of one and two words. They far outnumber unigrams, so they are down-weighted.
_DISTANCES = (1, 2, 3)
_PAIR_VALUE = np.float32(0.25)
# Byte lengths of the word prefixes used as stems. This avoids per-language stemmers and lets rare inflections
# share a weight.
_STEM_BYTES = (5, 6, 7, 8)
# Scale up the intercept. At the same scale, very common words would act as a proxy for it and inflate the scores
# of short texts.
_INTERCEPT_VALUE = 3


def word_features(texts: pa.Array) -> SparseRows:
    """Extract hashed presence features for the words, stems and word pairs of each text in a chunk.

    Feature 0 is the intercept. Pairs use a separate half of the hash space, so they never collide with words.
    """
    words = Words.of(pc.utf8_lower(texts))
    hashes = words.hashes()
    row_keys = segment_ids(words.counts).astype(np.uint32) << _HASH_BITS
    keys = [
        np.arange(len(texts), dtype=np.uint32) << _HASH_BITS,
        row_keys | (hashes >> (65 - _HASH_BITS)).astype(np.uint32),
    ]
    for word_indices, stem_hashes in map(words.stems, _STEM_BYTES):
        keys.append(
            row_keys[word_indices]
            | (stem_hashes >> (65 - _HASH_BITS)).astype(np.uint32)
        )
    for distance in _DISTANCES:
        pair_hashes = (
            hashes[:-distance] * (2 * distance + 1) + hashes[distance:]
        ) * GOLDEN_RATIO_64 >> (65 - _HASH_BITS)
        keys.append(
            (row_keys[distance:] | _BIGRAM_OFFSET | pair_hashes.astype(np.uint32))[
                row_keys[distance:] == row_keys[:-distance]
            ]
        )
    counts = SparseRows.count(np.concatenate(keys), len(texts), _HASH_BITS)
    values = np.where(counts.features < _BIGRAM_OFFSET, np.float32(1), _PAIR_VALUE)
    values[counts.bounds[:-1]] = _INTERCEPT_VALUE
    return counts._replace(values=values)


def train_toxicity(
    docs: DataFrame, labels: DataFrame, config: FtrlConfig = TRAINING
) -> SparseWeights:
    """Train on the ``text`` of documents whose ``doc_id`` has a ``toxic`` label of 0 or 1 in ``labels``.

    ``config.max_examples`` limits the number of labels used. Other label values and null ids are ignored, ids with
    conflicting labels are treated as toxic, and texts are deduplicated. With no labels, every text scores 0.5.
    """
    valid_df = labels.select("doc_id", F.col("toxic").cast("int")).filter(
        "doc_id IS NOT NULL AND toxic IN (0, 1)"
    )
    sampled_df = valid_df.filter(
        ftrl.is_sampled("doc_id", config.max_examples / max(valid_df.count(), 1))
    )
    doc_labels_df = materialize(
        sampled_df.groupBy("doc_id").agg(F.max("toxic").alias("label"))
    )
    examples = ftrl.materialize_examples(
        lookup_join(docs.select("doc_id", "text"), doc_labels_df, ["doc_id"], "inner")
    )
    return ftrl.train(examples, word_features, (1, 2**_HASH_BITS), config)


def score_toxicity(
    docs: DataFrame, model: SparseWeights, text_col: str = "text"
) -> DataFrame:
    """Add ``toxicity``, the probability that the whole text is toxic.

    Null or empty text gets the intercept-only score. Rows are scored independently, without a shuffle.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: pa.Array) -> Columns:
        return [
            ftrl.probabilities(word_features(texts).times(broadcast_model.value))[:, 0]
        ]

    return annotate(docs, text_col, score, "toxicity double")


def drop_toxic(
    docs: DataFrame,
    model: SparseWeights,
    threshold: float = THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, unchanged. A model with no weights keeps all rows."""
    if not len(model.places):
        return docs
    nested_df = docs.select(
        F.struct("*").alias("doc"), F.col(quote(text_col)).alias("text")
    )
    return (
        score_toxicity(nested_df, model)
        .filter(F.col("toxicity") < threshold)
        .select("doc.*")
    )
