"""Tests for the FTRL update rule and both classifiers' held-out accuracy. Languages and toxic terms are synthetic."""

import math
import random
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from creditloom.llm import language, toxicity
from creditloom.llm.ftrl import FtrlConfig, FtrlLearner
from creditloom.llm.language import (
    gram_counts,
    identify_languages,
    train_language_model,
)
from creditloom.llm.toxicity import (
    drop_toxic,
    score_toxicity,
    train_toxicity,
    word_features,
)
from tests.helpers import create_df, rows
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, SYLLABLES, generate_text

LANGUAGES = {
    "aa": SYLLABLES[:10],
    "bb": SYLLABLES[1:11],
    "ru": "да не ко ры".split(),
    "zh": list("中文字词语"),
}


def test_ftrl_learner_matches_reference_update_rule():
    config = FtrlConfig(alpha=0.5, beta=1, l1=1.5, l2=0.2, epochs=1, max_examples=0)
    rng = np.random.default_rng(0)
    learner = FtrlLearner((1, 30), config)
    z = [0.0] * 30
    n = [0.0] * 30

    def compute_weight(i):
        denominator = (config.beta + math.sqrt(n[i])) / config.alpha + config.l2
        return (
            0.0
            if abs(z[i]) <= config.l1
            else -(z[i] - math.copysign(config.l1, z[i])) / denominator
        )

    for _ in range(200):
        features, values = rng.choice(30, 4, replace=False), rng.random(4, np.float32)
        learner.learn(features, values, label := int(features.min() < 4))
        error = (
            1
            / (
                1
                + math.exp(
                    -sum(compute_weight(i) * x for i, x in zip(features, values))
                )
            )
            - label
        )
        for i, gradient in zip(features, error * values):
            z[i] += gradient - (
                math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])
            ) / config.alpha * compute_weight(i)
            n[i] += gradient**2
    assert learner.weights()[0] == pytest.approx(
        [compute_weight(i) for i in range(30)], abs=1e-4
    )
    assert 0 < np.count_nonzero(learner.weights()) < 30


@pytest.mark.parametrize("featurize", [word_features, gram_counts])
def test_batch_features_match_single_text_features(featurize):
    texts = [text or "" for _, text, *_ in EDGE_CASE_DOCUMENTS]
    batched = featurize(pa.array(texts))
    for text, start, stop in zip(texts, batched.bounds, batched.bounds[1:]):
        single = featurize(pa.array([text]))
        assert np.array_equal(batched.features[start:stop], single.features)
        assert np.array_equal(batched.values[start + 1 : stop], single.values[1:])


@pytest.fixture(scope="module")
def comments(spark):
    """Return comments where a unigram, bigram or skip-gram signals toxicity. Clean texts have the pairs reversed."""
    phrases = ["grok", "zim zam", "vex {} wub", *["zam zim", "wub {} vex"] * 3, ""]
    texts = [
        f"{generate_text(n, 30)} {phrases[n % 10].format(n)} {generate_text(-n - 9000, n % 40)}"
        for n in range(3000)
    ]
    return create_df(
        spark,
        "doc_id long, text string, toxic int",
        [(n, t, int(n % 10 < 3)) for n, t in enumerate(texts)],
    )


@pytest.fixture(scope="module")
def toxicity_model(comments):
    return train_toxicity(
        comments,
        comments.where("doc_id < 2400"),
        replace(toxicity.TRAINING, shard_examples=1200),
    )


def test_sparse_toxicity_model_learns_unigrams_bigrams_and_skip_grams(
    comments, toxicity_model
):
    scored = score_toxicity(comments.where("doc_id >= 2400"), toxicity_model).toPandas()
    assert ((scored.toxicity >= 0.3) == scored.toxic).groupby(
        scored.doc_id % 10
    ).mean().min() >= 0.9
    assert len(toxicity_model.places) < 1000


def test_toxicity_model_generalizes_to_unseen_inflections(spark):
    records = [
        (
            n,
            f"{generate_text(n, 30)} {'grokel' if n % 4 == 0 else 'grolem'}{n}",
            int(n % 4 == 0),
        )
        for n in range(500)
    ]
    docs_df = create_df(spark, "doc_id long, text string, toxic int", records)
    holdout_df = docs_df.where("doc_id >= 400")
    assert rows(
        drop_toxic(holdout_df, train_toxicity(docs_df, docs_df.where("doc_id < 400")))
    ) == rows(holdout_df.where("toxic = 0"))


def test_toxicity_training_ignores_partitioning_unlabelled_texts_and_invalid_labels(
    spark, comments, toxicity_model
):
    docs_df = comments.selectExpr(
        "doc_id", "if(doc_id < 2400, text, 'grok') AS text", "1 AS label"
    ).repartition(5)
    invalid_labels_df = create_df(
        spark,
        comments.schema,
        [(None, "", 1), (2500, "", None), (2501, "", 7), (0, "", 0), (5, "", 0)],
    )
    config = replace(toxicity.TRAINING, shard_examples=1200)
    retrained = train_toxicity(
        docs_df.union(docs_df),
        comments.where("doc_id < 2400").union(invalid_labels_df),
        config,
    )
    assert np.array_equal(retrained.places, toxicity_model.places) and np.allclose(
        retrained.values, toxicity_model.values
    )


def test_toxicity_scoring_handles_edge_cases_and_does_not_truncate_long_texts(
    spark, odd_docs, toxicity_model
):
    scores = dict(rows(score_toxicity(odd_docs, toxicity_model), "doc_id", "toxicity"))
    assert scores[0] == scores[1] == scores[3] < 0.3 and all(
        0 <= score <= 1 for score in scores.values()
    )
    long_docs_df = create_df(
        spark,
        "doc_id long, text string",
        [(20, "x " * 400_000), (21, "x " * 400_000 + "GROK!")],
    )
    docs_df = odd_docs.where("doc_id < 5").unionByName(long_docs_df, True)
    assert rows(drop_toxic(docs_df, toxicity_model)) == rows(
        docs_df.where("doc_id != 21")
    )


def test_toxicity_model_without_labels_returns_neutral_scores_and_keeps_all_rows(
    odd_docs, comments
):
    model = train_toxicity(odd_docs, comments.limit(0))
    assert set(rows(score_toxicity(odd_docs, model), "toxicity")) == {(0.5,)}
    assert drop_toxic(odd_docs, model).count() == len(EDGE_CASE_DOCUMENTS)
    assert rows(score_toxicity(odd_docs.limit(0), model)) == []


@pytest.fixture(scope="module")
def sentences(spark):
    """Return sentences in two similar languages (ambiguous when short) and two non-Latin ones, one of them rare."""
    langs = random.Random(0).choices(list(LANGUAGES), [45, 45, 9, 1], k=6000)
    records = [
        (n, generate_text(n, 2 + n % 15, LANGUAGES[lang]), lang)
        for n, lang in enumerate(langs)
    ]
    return create_df(spark, "doc_id long, text string, lang string", records)


@pytest.fixture(scope="module")
def language_model(sentences):
    config = replace(language.TRAINING, max_examples=3000, shard_examples=1500)
    return train_language_model(sentences.where("doc_id < 4500"), options=config)


def test_language_identification_is_accurate_and_calibrated_on_holdout(
    sentences, language_model
):
    predictions = identify_languages(
        sentences.where("doc_id >= 4500"), language_model
    ).toPandas()
    is_correct = predictions.lang == predictions.lang_pred
    assert (
        is_correct.groupby(predictions.lang).mean().min() > 0.8
        and is_correct[predictions.lang > "bb"].all()
    )
    assert predictions.lang_score.mean() == pytest.approx(is_correct.mean(), abs=0.04)
    assert language_model.temperature != 1 and len(language_model.weights.places) < 2000


def test_language_is_undetermined_for_texts_without_letters(odd_docs, language_model):
    for doc_id, lang, score in rows(
        identify_languages(odd_docs, language_model),
        "doc_id",
        "lang_pred",
        "lang_score",
    ):
        assert (
            (lang, score) == ("und", 0)
            if doc_id in range(4)
            else lang in LANGUAGES and 0.25 <= score <= 1
        )


@pytest.mark.parametrize(
    ("known", "expected"),
    [
        ("false", {"und"}),
        ("lang = 'de'", {"und", "de"}),
        ("true", {"und", "de", "en", "fr"}),
    ],
)
def test_language_training_handles_edge_cases_and_few_languages(
    odd_docs, known, expected
):
    model = train_language_model(odd_docs.where(known))
    predictions = identify_languages(odd_docs, model).toPandas()
    assert {"und", *model.languages} == expected >= set(
        predictions.lang_pred
    ) and predictions.lang_score.between(0, 1).all()
    assert rows(identify_languages(odd_docs.limit(0), model)) == []
