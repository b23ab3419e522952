import random
import zlib
from dataclasses import replace
from itertools import combinations, product
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from playledger.llm import toxicity
from playledger.llm.model_files import load_toxicity_model, save_model
from playledger.llm.queries import read_table, toxicity_scores
from playledger.llm.toxicity import (
    ToxicitySettings,
    fit_toxicity,
    hashed_terms,
    score_toxicity,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text

LABEL_SCHEMA = "doc_id long, toxic int"
# Synthetic insults aimed at fictional groups: a word is toxic only when paired with its target group.
TARGET_GROUP_BY_WORD = {"rusty": "robots", "soggy": "merfolk", "tall": None}


def generate_labelled_comments(count):
    rng = random.Random(0)
    for doc_id in range(count):
        word = rng.choice(list(TARGET_GROUP_BY_WORD))
        group = rng.choice(["robots", "merfolk", "gates"])
        yield doc_id, f"{generate_text(doc_id, 6)} {word.title()}, {generate_text(-doc_id, 6)} {group}!", int(
            TARGET_GROUP_BY_WORD[word] == group
        )


ROWS = list(generate_labelled_comments(2400))


def fit(spark, settings=ToxicitySettings()):
    labels = [(doc_id, toxic) for doc_id, _, toxic in ROWS[:2000]]
    labels += [labels[0], (None, 1), (2001, None), (-5, 1), (9000, 0)]
    docs_df = documents(
        spark, [*(row[:2] for row in ROWS), (9000, None), (None, "no id")]
    )
    return fit_toxicity(docs_df, spark.createDataFrame(labels, LABEL_SCHEMA), settings)


def compute_holdout_accuracy(spark, model):
    scores = dict(
        score_toxicity(
            documents(spark, [row[:2] for row in ROWS[2000:]]), model
        ).collect()
    )
    return np.mean(
        [(scores[doc_id] >= 0.5) == toxic for doc_id, _, toxic in ROWS[2000:]]
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit(spark)


def test_learns_pairwise_interactions_that_linear_model_misses(spark, model):
    linear_model = fit(spark, ToxicitySettings(min_texts_for_factors=10**9))
    assert compute_holdout_accuracy(spark, linear_model) < 0.85
    assert compute_holdout_accuracy(spark, model) > 0.98


def test_forward_pass_matches_naive_pairwise_sum(model):
    terms = np.arange(30)
    model = replace(
        model, factors=np.random.default_rng(0).normal(size=model.factors.shape)
    )
    inputs = (model.inputs * model.is_paired)[terms]
    inputs = inputs / max(1, np.linalg.norm(inputs))
    pairwise_sum = sum(
        model.factors[a] @ model.factors[b] * inputs[a] * inputs[b]
        for a, b in combinations(terms, 2)
    )
    expected_logit = (
        model.bias + model.weights[terms] @ model.inputs[terms] + pairwise_sum
    )
    assert model.forward(np.ones(30, int), terms, 2).logits == pytest.approx(
        [model.bias, expected_logit], rel=1e-4
    )


def test_hashed_terms_include_words_and_stems(spark):
    texts = ["Robots, ROBOTS robotic!", "robot", "é1 é1_x", None]
    terms_df = (
        spark.range(1)
        .select(F.explode(F.lit(texts)).alias("text"))
        .select(hashed_terms(ToxicitySettings()))
    )
    first, second, third, null_terms = (set(hashes) for (hashes,) in terms_df.collect())
    words = "robots robotic robot é1 x".encode().split()
    robots, robotic, robot, *other_hashes = (
        xxh64_intdigest(word, 42) >> 40 for word in words
    )
    assert len(first - {robots, robotic, robot}) == 1 and len(first) == 3
    assert (second, third, null_terms) == ({robot}, set(other_hashes), set())


def test_training_step_matches_numerical_gradient(model):
    terms = np.flatnonzero(model.is_paired & (model.inputs > 0.1))[:4]
    initial_model = replace(
        model,
        weights=np.zeros_like(model.weights),
        factors=model.factors.astype(float) / 10,
    )

    def compute_loss(factors):
        logit = (
            replace(initial_model, factors=factors)
            .forward(np.zeros(4, int), terms, 1)
            .logits[0]
        )
        return np.logaddexp(0, -logit) + model.settings.factor_l2 / 2 * np.sum(
            factors[terms] ** 2
        )

    gradient = np.zeros_like(initial_model.factors)
    for index in product(terms, range(model.settings.rank)):
        delta = np.zeros_like(gradient)
        delta[index] = 1e-5
        gradient[index] = (
            compute_loss(initial_model.factors + delta)
            - compute_loss(initial_model.factors - delta)
        ) / 2e-5
    state = np.zeros((len(model.hashes) + 1, 3 + model.settings.rank))
    state[:-1, 3:] = initial_model.factors
    toxicity._train(
        SimpleNamespace(value=initial_model),
        state,
        pa.table({"terms": [model.hashes[terms]], "label": [1]}),
    )
    step = (
        model.settings.factor_rate
        * gradient
        / np.sqrt(0.1 + np.mean(gradient**2, axis=1, keepdims=True))
    )
    assert state[:-1, 3:] == pytest.approx(initial_model.factors - step, abs=1e-5)


def test_number_of_informative_terms_is_not_capped(spark):
    vocabularies = [
        " ".join(f"{i:x}" for i in range(label, 140_000, 2)) for label in (0, 1)
    ]
    docs_df = documents(
        spark, [(n, f"{vocabularies[n % 2]} own{n}") for n in range(24)]
    )
    labels_df = spark.createDataFrame([(n, n % 2) for n in range(24)], LABEL_SCHEMA)
    model = fit_toxicity(docs_df, labels_df, ToxicitySettings(passes=1))
    assert len(model.hashes) > 135_000


def test_scores_edge_case_rows(spark, model):
    long_text = f"robots {'zzz ' * 300_000} rusty"
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "SOGGY merfolk"),
        (50, "soggy robots"),
        (50, "soggy robots"),
        (51, long_text),
    ]
    scored_rows = score_toxicity(documents(spark, rows), model).collect()
    scores = dict(scored_rows)
    assert len(scored_rows) == len(rows) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert scores[0] == scores[1] == pytest.approx(1 / (1 + np.exp(-model.bias)))
    assert {doc_id for doc_id, score in scored_rows if score >= 0.5} == {None, 51}


def test_save_and_load_preserves_scores(spark, model, tmp_path):
    path = str(tmp_path / "toxicity.npz")
    docs_df = documents(spark, [row[:2] for row in ROWS[2000:]])
    save_model(spark, model, path)
    loaded_model = load_toxicity_model(spark, path)
    assert sorted(score_toxicity(docs_df, loaded_model).collect()) == sorted(
        score_toxicity(docs_df, model).collect()
    )


def test_fit_handles_no_labels_or_single_class(spark):
    docs_df = documents(spark, [(1, "calm words"), (2, "more calm words")])
    empty_model = fit_toxicity(
        documents(spark, []), spark.createDataFrame([], LABEL_SCHEMA)
    )
    assert [row.score for row in score_toxicity(docs_df, empty_model).collect()] == [
        0.5,
        0.5,
    ]
    assert score_toxicity(documents(spark, []), empty_model).collect() == []
    single_class_model = fit_toxicity(
        docs_df,
        spark.createDataFrame([(1, 0), (2, 0)], LABEL_SCHEMA),
        ToxicitySettings(passes=1),
    )
    assert all(
        row.score < 0.5 for row in score_toxicity(docs_df, single_class_model).collect()
    )


def test_holdout_recall_and_false_positive_rate_on_sample_data(spark, data_root):
    labels = dict(
        read_table(spark, f"{data_root}/sf0.1", "labels")
        .select("doc_id", "toxic")
        .collect()
    )
    scored_rows = toxicity_scores(spark, f"{data_root}/sf0.1").collect()
    assert len(scored_rows) == read_table(spark, f"{data_root}/sf0.1").count()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scored_rows
    )
    clean_preds, toxic_preds = (
        [
            row.predicted
            for row in scored_rows
            if row.held_out and labels.get(row.doc_id) == y
        ]
        for y in (0, 1)
    )
    assert np.mean(toxic_preds) > 0.85 and np.mean(clean_preds) < 0.01
