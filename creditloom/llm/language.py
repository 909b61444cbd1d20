"""Language identification using calibrated sparse multinomial logistic regression on TF-IDF character n-grams."""

import sys
import unicodedata
from collections.abc import Iterator
from functools import cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.functions.sql import map_lookup, quote, with_columns
from creditloom.llm import ftrl
from creditloom.llm.arrays import from_binary
from creditloom.llm.batches import (
    Columns,
    annotate,
    map_batches,
    text_chunks,
    sanitized_text,
)
from creditloom.llm.ftrl import FtrlConfig, SparseRows, SparseWeights

UNDETERMINED = "und"
TRAINING = FtrlConfig(
    alpha=2.0,
    beta=0.1,
    l1=0.05,
    l2=0.001,
    epochs=4,
    max_examples=20_000,
    shard_examples=4_000,
)
MAX_LANGUAGES = 256

_BITS, _LONGEST_GRAM = 18, 3
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CALIBRATION_FRACTION = 0.15
_TEMPERATURES = np.geomspace(1 / 8, 8, 97)


class LanguageModel(NamedTuple):
    """A classifier for up to ``MAX_LANGUAGES`` languages, with sparse weights over a fixed number of hashed features."""

    languages: list[str]
    idf: np.ndarray
    weights: SparseWeights
    temperature: float = 1.0

    def logits(self, texts: pa.Array) -> np.ndarray:
        """Return temperature-scaled logits of shape (texts, languages)."""
        return tf_idf(texts, self.idf).times(self.weights) / self.temperature


def train_language_model(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    options: FtrlConfig = TRAINING,
    min_examples: int = 500,
) -> LanguageModel:
    """Train a language classifier on rows with a non-null ``lang_col`` and at least one letter in the text.

    Document frequencies are computed over all those rows. The weights are fitted on a stratified sample of about
    ``options.max_examples`` rows, increased to about ``min_examples`` for each rare language and then deduplicated.
    Part of that sample is held out for temperature calibration.
    """
    labelled = docs.select(
        sanitized_text(text_col).alias("text"),
        F.col(quote(lang_col)).cast("string").alias("label"),
    )
    labelled = labelled.filter("label IS NOT NULL")
    counts = dict(labelled.groupBy("label").count().take(MAX_LANGUAGES + 1))
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"{lang_col} has more than {MAX_LANGUAGES} distinct values")
    labelled = labelled.filter(F.col("text").rlike(r"\p{L}"))
    languages = sorted(counts)

    fractions = {
        lang: max(options.max_examples / sum(counts.values()), min_examples / n)
        for lang, n in counts.items()
    }
    sample = labelled.filter(
        ftrl.is_sampled("text", F.expr(map_lookup("label", fractions, 0.0)))
    )
    label_to_index = {lang: index for index, lang in enumerate(languages)}
    examples = ftrl.materialize_examples(
        with_columns(sample, label=map_lookup("label", label_to_index, 0))
    )
    is_holdout = ftrl.is_sampled("draw", _CALIBRATION_FRACTION)

    idf = _inverse_document_frequencies(labelled)
    shape = (max(len(languages), 1), 2**_BITS)
    weights = ftrl.train(
        examples.filter(~is_holdout), partial(tf_idf, idf=idf), shape, options
    )
    model = LanguageModel(languages, idf, weights)
    return model._replace(
        temperature=_fit_temperature(model, examples.filter(is_holdout))
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the whole text, and ``lang_score``, its probability.

    Texts that are null or have no letters get ``und`` with score 0, as do all texts if the model has no languages.
    Ties go to the language that sorts first. Each row is processed independently, with no shuffle.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> Columns:
        languages = broadcast_model.value.languages
        logits = broadcast_model.value.logits(texts)
        is_known = np.asarray(pc.match_substring_regex(texts, r"\pL")) & bool(languages)
        scores = ftrl.probabilities(logits).max(axis=1) if len(languages) > 1 else 1.0
        predictions = pa.array([*languages, UNDETERMINED]).take(
            np.where(is_known, logits.argmax(axis=1), len(languages))
        )
        return predictions, np.where(is_known, scores, 0.0)

    return annotate(docs, text_col, predict, "lang_pred string, lang_score double")


def gram_counts(texts: pa.Array) -> SparseRows:
    """Count the hashed character n-grams of length 1 to 3 in each text of a chunk.

    Text is lowercased, and anything but letters and combining marks is treated as a space. Every text has feature 0.
    """
    padded = pc.binary_join_element_wise("", pc.utf8_lower(texts), "", " ")
    letters = _build_letter_table().take(
        np.frombuffer(str(from_binary(padded)[0], "utf-8").encode("utf-32-le"), "<u4")
    )
    base_keys = np.arange(len(texts), dtype=np.uint32) << _BITS
    row_keys = np.repeat(base_keys, pc.utf8_length(padded).to_numpy())
    keep_mask = np.append(
        True, (letters[1:] | letters[:-1] != 0) | (row_keys[1:] != row_keys[:-1])
    )
    letters = letters[keep_mask]
    row_keys = row_keys[keep_mask]

    keys = [base_keys]
    hashes = np.ones(len(letters) + 1, np.uint32)
    for offset in range(_LONGEST_GRAM):
        hashes = (
            (hashes[:-1] ^ hashes[:-1] >> 15) + letters[offset:]
        ) * _HASH_MULTIPLIER
        in_same_text = row_keys[offset:] == row_keys[: len(hashes)]
        keys.append(row_keys[offset:] | (hashes >> (32 - _BITS)) * in_same_text)
    return SparseRows.count(np.concatenate(keys), len(texts), _BITS)


def tf_idf(texts: pa.Array, idf: np.ndarray) -> SparseRows:
    """Compute ``(1 + ln count) * idf`` for each n-gram, L2-normalized per text, with feature 0 as the intercept."""
    ngrams = gram_counts(texts)
    values = (1 + np.log(ngrams.values)) * idf[ngrams.features]
    values[ngrams.bounds[:-1]] = 0
    values /= np.repeat(
        np.sqrt(ngrams.sums(values * values)), np.diff(ngrams.bounds)
    ).astype(np.float32)
    values[ngrams.bounds[:-1]] = 0.1
    return ngrams._replace(values=values)


@cache
def _build_letter_table() -> np.ndarray:
    """Build a lookup table that maps letters and marks to their own code points, and all other characters to 0."""
    code_points = range(sys.maxunicode + 1)
    return np.array(
        [cp * (unicodedata.category(chr(cp))[0] in "LM") for cp in code_points],
        np.uint32,
    )


def _inverse_document_frequencies(docs: DataFrame) -> np.ndarray:
    def count_docs_per_feature(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        doc_counts = np.zeros(2**_BITS, np.int64)
        for texts in (
            chunk for batch in batches for chunk in text_chunks(batch["text"])
        ):
            doc_counts += np.bincount(gram_counts(texts).features, minlength=2**_BITS)
        yield np.flatnonzero(doc_counts), doc_counts[doc_counts > 0]

    partial_counts = map_batches(
        docs.select("text"), count_docs_per_feature, "feature long, n long"
    )
    totals = partial_counts.groupBy("feature").agg(F.sum("n").alias("n")).toArrow()
    frequencies = np.zeros(2**_BITS)
    frequencies[totals["feature"].to_numpy()] = totals["n"].to_numpy()
    return (1 + np.log((1 + frequencies[0]) / (1 + frequencies))).astype(np.float32)


def _fit_temperature(model: LanguageModel, examples: DataFrame) -> float:
    """Grid-search for the temperature that minimizes log loss.

    As in Platt scaling, labels are smoothed with a pseudocount of one, to avoid overconfidence when every example
    is classified correctly.
    """
    if len(model.languages) < 2 or not (num_examples := examples.count()):
        return 1.0
    smoothing = 1 / (num_examples + 2)

    def compute_losses(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            logits = np.concatenate(
                [model.logits(texts) for texts in text_chunks(batch["text"])]
            )
            logits -= logits.max(axis=1, keepdims=True)
            target = (1 - smoothing) * logits[
                np.arange(len(logits)), batch["label"]
            ] + smoothing * logits.mean(axis=1)
            yield _TEMPERATURES, [
                (np.log(np.exp(logits / t).sum(axis=1)) - target / t).sum()
                for t in _TEMPERATURES
            ]

    total_losses = (
        map_batches(examples, compute_losses, "temperature double, loss double")
        .groupBy("temperature")
        .sum("loss")
    )
    return min(total_losses.collect(), key=lambda row: (row[1], row[0])).temperature
