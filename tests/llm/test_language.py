import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import regex

from playledger.llm.language import (
    LanguageSettings,
    count_ngrams,
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from playledger.llm.model_files import (
    load_language_model,
    load_toxicity_model,
    save_model,
)
from playledger.llm.queries import document_languages, read_table
from playledger.llm.training import (
    Ftrl,
    fit_with_parameter_mixing,
    sample_by_label,
    text_sampling_hash,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text

# Three synthetic languages.
SYLLABLES = {
    "aa": ("ka", "lo", "mi", "ne"),
    "bb": ("ka", "sch", "ür", "ne"),
    "cc": ("да", "но", "ми", "ка"),
}


def generate_labelled_docs(count, wrong_share=0.0):
    rng = random.Random(count)
    for doc_id in range(count):
        language = rng.choice(["aa", "aa", "bb", "cc"])
        label = (
            rng.choice(sorted(SYLLABLES.keys() - {language}))
            if rng.random() < wrong_share
            else language
        )
        yield doc_id, generate_text(doc_id, 30, SYLLABLES[language]), label


@pytest.fixture(scope="module")
def model(spark):
    rare_ngram_text = f"{generate_text(0, 9000, SYLLABLES['aa'])} q"
    edge_case_rows = [
        (None, None, "aa"),
        (None, "", "bb"),
        (1, "unlabelled", None),
        (2, rare_ngram_text, "aa"),
    ]
    return fit_language_model(
        documents(spark, [*generate_labelled_docs(300), *edge_case_rows])
    )


def test_ngram_counts_match_brute_force():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        generate_text(0, 100_000, SYLLABLES["bb"]),
        "last",
    ]
    ngrams = count_ngrams(pa.array(texts), LanguageSettings(feature_bits=30))
    for row, text in enumerate(texts):
        words = [f" {word} " for word in regex.findall(r"[\p{L}\p{M}]+", text.lower())]
        expected = Counter(
            word[i : i + n]
            for word in words
            for n in range(1, 5)
            for i in range(len(word) - n + 1)
        )
        del expected[" "]
        assert sorted(ngrams.values[ngrams.rows == row]) == sorted(expected.values())


def test_identify_languages_handles_edge_cases(spark, model):
    mostly_cc = f"{generate_text(1, 500, SYLLABLES['aa'])} {generate_text(1, 200_000, SYLLABLES['cc'])}"
    lang_by_text = {None: "und", "": "und", "123 !? 🎲 ́": "und"}
    lang_by_text |= {"LOMI": "aa", "schür": "bb", mostly_cc: "cc", "日本": "aa"}
    rows = [
        *((doc_id, text, "wrong") for doc_id, text in enumerate(lang_by_text)),
        (None, "дано"),
        (None, "дано"),
    ]
    predictions = identify_languages(documents(spark, rows), model).collect()
    assert len(predictions) == len(rows)
    assert {row.doc_id: row.lang_pred for row in predictions} == dict(
        enumerate(lang_by_text.values())
    ) | {None: "cc"}
    scores = {row.doc_id: row.score for row in predictions}
    assert [scores[doc_id] for doc_id in (0, 1, 2, 6)] == [
        0,
        0,
        0,
        pytest.approx(1 / 3),
    ]


def test_elastic_net_zeroes_rare_ngram_weights(model):
    rare_features = count_ngrams(pa.array(["q"]), model.settings).features
    assert model.idf[rare_features].all() and not model.weights[:, rare_features].any()


def test_filters_by_confidence_and_language(spark, model):
    docs = documents(
        spark, list(enumerate(["lomi milo", "schür ürsch", "日本", "123", None]))
    )
    filtered_df = filter_by_language(docs, model)
    assert filtered_df.columns == docs.columns and sorted(
        row.doc_id for row in filtered_df.collect()
    ) == [0, 1]
    assert [
        row.doc_id for row in filter_by_language(docs, model, 0, ["bb"]).collect()
    ] == [1]


def test_model_save_load_round_trip(spark, model, tmp_path):
    path = str(tmp_path / "my models" / "languages.npz")
    texts = pa.array([text for _, text, _ in generate_labelled_docs(50)])
    save_model(spark, model, path)
    loaded = load_language_model(spark, path)
    assert (loaded.settings, loaded.languages) == (model.settings, model.languages)
    assert loaded.predict(texts) == model.predict(texts)
    with pytest.raises(FileExistsError):
        save_model(spark, model, path)
    with pytest.raises(ValueError, match="holds no ToxicityModel"):
        load_toxicity_model(spark, path)


def test_scores_are_calibrated_on_noisy_labels(spark):
    rows = list(generate_labelled_docs(5000, wrong_share=0.25))
    noisy_model = fit_language_model(documents(spark, rows[:4200]))
    predictions = noisy_model.predict(
        pa.array([text for _, text, _ in rows[4200:]])
    ).to_pylist()
    accuracy = np.mean(
        [
            pred["lang_pred"] == label
            for pred, (*_, label) in zip(predictions, rows[4200:])
        ]
    )
    assert noisy_model.temperature != 1 and accuracy > 0.7
    assert np.mean([pred["score"] for pred in predictions]) == pytest.approx(
        accuracy, abs=0.05
    )


def test_tfidf_and_prediction_match_python_reference(spark):
    settings = LanguageSettings(passes=1)
    rows = [
        (n, generate_text(n, 8, ("ka", "lo", "xy"[n % 2])), "ab"[n % 2])
        for n in range(30)
    ]
    fitted = fit_language_model(documents(spark, rows), settings)
    text = "kax kax loy unseen"

    def count_features(text):
        ngrams = count_ngrams(pa.array([text]), settings)
        return dict(zip(ngrams.features.tolist(), ngrams.values.tolist()))

    doc_freq = Counter(
        feature for _, train_text, _ in rows for feature in count_features(train_text)
    )
    tfidf = {
        f: (1 + math.log(n)) * (1 + math.log(31 / (1 + doc_freq[f])))
        for f, n in count_features(text).items()
        if doc_freq[f]
    }
    scale = math.hypot(*tfidf.values()) * fitted.temperature
    exp_logits = [
        math.exp(sum(float(row[f]) * value for f, value in tfidf.items()) / scale)
        for row in fitted.weights
    ]
    expected = (
        0,
        "ab"[exp_logits.index(max(exp_logits))],
        pytest.approx(max(exp_logits) / sum(exp_logits), rel=1e-4),
    )
    assert identify_languages(documents(spark, [(0, text)]), fitted).collect() == [
        expected
    ]


def test_ftrl_minimizes_regularized_loss():
    optimizer = Ftrl(rate=0.3, smoothing=1.0, l1=0.5, l2=0.7)
    z = np.zeros(1)
    n = np.zeros(1)
    grid = np.linspace(-2, 2, 40_001)
    squared_grad_sum = 0
    objective = (
        optimizer.l1 * np.abs(grid)
        + (optimizer.l2 + optimizer.smoothing / optimizer.rate) / 2 * grid**2
    )
    for gradient in (0.2, 0.9, 1.4, -0.3, -2.5, -1.1):
        weight = optimizer.weights(z, n)
        optimizer.update(z, n, weight, np.array([gradient]))
        sigma = (
            math.sqrt(squared_grad_sum + gradient**2) - math.sqrt(squared_grad_sum)
        ) / optimizer.rate
        objective += gradient * grid + sigma / 2 * (grid - weight) ** 2
        squared_grad_sum += gradient**2
        assert optimizer.weights(z, n)[0] == pytest.approx(
            grid[objective.argmin()], abs=1e-4
        )


def test_model_without_labels_predicts_undetermined(spark):
    empty_model = fit_language_model(documents(spark, []))
    assert identify_languages(
        documents(spark, [(1, "lomi")]), empty_model
    ).collect() == [(1, "und", 0)]
    with pytest.warns(UserWarning, match="no document is rejected"):
        assert (
            filter_by_language(documents(spark, [(1, "lomi")]), empty_model).count()
            == 1
        )
    with pytest.raises(ValueError, match="cannot find aa"):
        filter_by_language(
            documents(spark, [(1, "lomi")]), empty_model, languages=["aa"]
        )
    assert identify_languages(documents(spark, []), empty_model).collect() == []


def test_sample_is_bounded_and_deduplicated(spark):
    text_expr = "if(id < 3000, 'copy', string(id)) as text"
    label_expr = "if(id < 3020, 'rare', 'usual') as label"
    docs = spark.range(9000).selectExpr(text_expr, label_expr)
    sample = sample_by_label(docs, docs.select(text_sampling_hash(), "label"), 200)
    counts = Counter(row.label for row in sample.shards.collect())
    assert (
        counts["rare"] == 21
        and 150 < counts["usual"] < 250
        and sample.rates == {"rare": 1, "usual": 200 / 5980}
    )


def test_parameter_mixing_weights_shards_by_size(spark):
    def add_size(state, examples):
        state += len(examples)

    shards = (
        spark.range(0, 3, numPartitions=1)
        .union(spark.range(0, 1, numPartitions=2))
        .toDF("draw")
    )
    assert (
        fit_with_parameter_mixing(
            shards, np.zeros((70_000, 2), np.float32), add_size, passes=2
        )
        == 2 * (9 + 1) / 4
    ).all()


def test_held_out_accuracy_on_sample_documents(spark, data_root):
    labels = dict(
        read_table(spark, f"{data_root}/sf0.01").select("doc_id", "lang").collect()
    )
    predictions = document_languages(spark, f"{data_root}/sf0.01").collect()
    assert {row.doc_id: row.held_out for row in predictions} == {
        i: zlib.crc32(str(i).encode()) % 3 == 1 for i in labels
    }
    assert (
        np.mean(
            [
                row.lang_pred == labels[row.doc_id] and row.score > 0.5
                for row in predictions
                if row.held_out
            ]
        )
        > 0.98
    )
