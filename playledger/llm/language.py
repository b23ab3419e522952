"""Language identification: multinomial logistic regression on TF-IDF character n-grams.

1. Count the document frequency of every hashed n-gram across all labelled texts.
2. Fit sparse weights on a bounded sample using follow-the-regularised-leader (FTRL) with an elastic net penalty.
3. Fit a temperature on a held-out part of the sample, so that scores are calibrated probabilities
   suitable for thresholding.

The model has ``2 ** feature_bits`` weights per language, regardless of corpus size.
"""

import warnings
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.llm.arrays import (
    lengths_to_offsets,
    runs,
    batch_slices,
    strings_to_list,
)
from playledger.llm.tasks import apply_text_kernel, iter_text_slices, sanitize_text
from playledger.llm.training import (
    Ftrl,
    fit_with_parameter_mixing,
    sample_by_label,
    text_sampling_hash,
)
from playledger.shipping import ship_library

UNDETERMINED = "und"
MIN_SCORE = 0.5

_BATCH_CHARACTERS = 1 << 17
_MINIBATCH_SIZE = 8
_TEMPERATURES = np.geomspace(1 / 64, 16, 161)
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageSettings:
    longest_gram: int = 4
    feature_bits: int = 18
    # Sample size cap. It is the same for every language to avoid biasing the model towards the majority class.
    examples_per_language: int = 3000
    # One in this many examples is held out for temperature calibration.
    calibration_folds: int = 5
    passes: int = 3
    optimizer: Ftrl = Ftrl(rate=0.2, smoothing=0.02, l1=0.05, l2=1.0)


class NgramMatrix(NamedTuple):
    """A sparse matrix of texts by hashed n-grams in COO format, sorted by row."""

    row_count: int
    rows: np.ndarray
    features: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    settings: LanguageSettings
    languages: tuple[str, ...]
    # Zero for n-grams that do not occur in any labelled text.
    idf: np.ndarray
    # Shape (languages, features). There is no intercept, so the prior over languages is uniform.
    weights: np.ndarray
    temperature: float = 1.0

    def tf_idf(self, texts: pa.Array) -> NgramMatrix:
        """Return L2-normalized TF-IDF vectors with sublinear term frequency."""
        ngrams = count_ngrams(texts, self.settings)
        values = (1 + np.log(ngrams.values, dtype=np.float32)) * self.idf[
            ngrams.features
        ]
        norms = np.sqrt(np.bincount(ngrams.rows, values**2, len(texts))).astype(
            np.float32
        )
        return ngrams._replace(values=values / np.maximum(norms, 1)[ngrams.rows])

    def logits(self, ngrams: NgramMatrix) -> np.ndarray:
        sums = [
            np.bincount(
                ngrams.rows, row[ngrams.features] * ngrams.values, ngrams.row_count
            )
            for row in self.weights
        ]
        return np.reshape(sums, (len(self.languages), ngrams.row_count)).T

    def predict(self, texts: pa.Array) -> pa.StructArray:
        label_ids = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            probs = _softmax(self.logits(self.tf_idf(texts)) / self.temperature)
            has_letters = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
                zero_copy_only=False
            )
            label_ids[has_letters], scores[has_letters] = probs[has_letters].argmax(
                axis=1
            ), probs[has_letters].max(axis=1)
        labels = pa.array([*self.languages, UNDETERMINED]).take(label_ids)
        return pa.StructArray.from_arrays(
            [labels, pa.array(scores)], ["lang_pred", "score"]
        )


def fit_language_model(
    docs: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageModel:
    """Train on ``text`` and ``lang``, skipping rows with a null ``lang``. If none remain, return an empty model."""
    labelled = docs.filter(F.col("lang").isNotNull()).select(
        F.col("lang").alias("label"), "text"
    )
    sample = sample_by_label(
        labelled,
        labelled.select(text_sampling_hash(), "label"),
        settings.examples_per_language,
    )
    languages = tuple(sample.rates)
    empty_weights = np.zeros((0, 1 << settings.feature_bits), np.float32)
    model = LanguageModel(
        settings,
        languages,
        _inverse_document_frequencies(labelled, settings),
        empty_weights,
    )
    if not languages:
        return model

    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    vector_type = "struct<features:array<int>, values:array<float>>"
    vector = apply_text_kernel(
        lambda texts: _ngrams_to_arrow(broadcast_model.value.tf_idf(texts)),
        "text",
        vector_type,
        _BATCH_CHARACTERS,
    )
    label = F.array_position(F.lit(list(languages)), F.col("label")) - 1
    examples = sample.shards.select(
        "draw", label.alias("label"), vector.alias("vector")
    ).persist()
    is_holdout = F.pmod("draw", F.lit(settings.calibration_folds)) == 0
    state = np.zeros((1 << settings.feature_bits, 2, len(languages)), np.float32)
    train = partial(_train, settings.optimizer)

    def with_weights(state: np.ndarray) -> LanguageModel:
        return replace(
            model, weights=settings.optimizer.weights(state[:, 0], state[:, 1]).T.copy()
        )

    try:
        state = fit_with_parameter_mixing(
            examples.filter(~is_holdout), state, train, settings.passes
        )
        temperature = _fit_temperature(examples.filter(is_holdout), with_weights(state))
    finally:
        examples.unpersist()
    return replace(with_weights(state), temperature=temperature)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, the most likely language ``lang_pred``, and its probability ``score``.

    Predictions use only the text. The result is ``und`` with score 0 if the text is null or has no letters, or if
    the model has no languages. Ties (e.g. when all n-grams are unseen) go to the first language by name.
    """
    return docs.select(
        "doc_id", _prediction_column(docs.sparkSession, model).alias("found")
    ).select("doc_id", "found.*")


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = MIN_SCORE,
    languages: list[str] | None = None,
) -> DataFrame:
    """Keep rows predicted to be in one of ``languages`` with a score of at least ``min_score``, with all columns.

    ``languages`` defaults to all of the model's languages. Rows predicted as ``und`` are always dropped. If the
    model has no languages, warn and return all rows, or raise ``ValueError`` if ``languages`` were requested.
    """
    if not model.languages:
        if languages:
            raise ValueError(
                f"the model knows no language, so it cannot find {', '.join(languages)}"
            )
        warnings.warn(
            "the model knows no language, so no document is rejected; fit it on labelled ones",
            stacklevel=2,
        )
        return docs
    allowed_languages = list(model.languages if languages is None else languages)

    def is_accepted(prediction: Column) -> Column:
        return (
            prediction.lang_pred.isin(allowed_languages)
            & (prediction.lang_pred != UNDETERMINED)
            & (prediction.score >= min_score)
        )

    return docs.filter(is_accepted(_prediction_column(docs.sparkSession, model)))


def count_ngrams(texts: pa.Array, settings: LanguageSettings) -> NgramMatrix:
    """Count the character n-grams of each lowercased, space-padded word. Words are runs of letters and marks."""
    lowercased = [f" {text.lower()}" for text in strings_to_list(texts)]
    code_points = np.frombuffer(
        "".join([*lowercased, " " * settings.longest_gram]).encode("utf-32-le"),
        np.uint32,
    )
    offsets = lengths_to_offsets([len(text) for text in lowercased])
    key_type = np.uint32 if len(texts) << settings.feature_bits < 2**32 else np.uint64
    row_keys = np.arange(len(texts), dtype=key_type) << settings.feature_bits
    keys = np.empty(0, key_type)
    counts = np.empty(0, np.int64)
    for batch in batch_slices(offsets[-1], 2 * _BATCH_CHARACTERS):
        window = code_points[batch.start : batch.stop + settings.longest_gram]
        rows = np.repeat(row_keys, np.diff(np.clip(offsets, batch.start, batch.stop)))
        batch_keys = np.sort(np.concatenate(list(_ngram_keys(window, rows, settings))))
        starts, lengths = runs(batch_keys)
        keys = np.concatenate([keys, batch_keys[starts]])
        counts = np.concatenate([counts, lengths])
        if batch.start:
            keys, inverse = np.unique(keys, return_inverse=True)
            counts = np.bincount(inverse, counts).astype(np.int64)
    rows = keys >> settings.feature_bits
    features = keys & (1 << settings.feature_bits) - 1
    return NgramMatrix(
        len(texts), rows.astype(np.int64), features.astype(np.int64), counts
    )


def _ngram_keys(
    code_points: np.ndarray, rows: np.ndarray, settings: LanguageSettings
) -> Iterator[np.ndarray]:
    """For each n, yield packed (row, feature) keys for n-grams starting in the first ``len(rows)`` code points."""
    count = len(rows)
    in_word = _word_character_mask()[code_points]
    symbols = code_points * in_word + np.uint32(1)
    hashes = np.zeros(count, np.uint32)
    interior_in_word = np.ones(count, bool)
    for offset in range(settings.longest_gram):
        hashes = (
            hashes ^ hashes >> 15 ^ symbols[offset : offset + count]
        ) * _HASH_MULTIPLIER
        if offset < 2:
            is_ngram = in_word[:count] | in_word[offset : offset + count]
        else:
            is_ngram = interior_in_word = (
                interior_in_word & in_word[offset - 1 : offset - 1 + count]
            )
        yield (rows | hashes >> (32 - settings.feature_bits))[is_ngram]


@cache
def _word_character_mask() -> np.ndarray:
    """Return a mask, indexed by code point, that is true for letters and combining marks."""
    mask = np.zeros(0x110000, bool)
    all_characters = (
        np.arange(len(mask), dtype="<u4").tobytes().decode("utf-32-le", "surrogatepass")
    )
    for match in regex.finditer(r"[\p{L}\p{M}]+", all_characters):
        mask[match.start() : match.end()] = True
    return mask


def _inverse_document_frequencies(
    docs: DataFrame, settings: LanguageSettings
) -> np.ndarray:
    """Compute IDF per feature, pre-aggregating in each task. An extra trailing feature holds the document count."""
    feature_count = 1 << settings.feature_bits

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(feature_count + 1, np.int64)
        for batch in batches:
            totals[feature_count] += len(batch)
            for rows in iter_text_slices(batch["text"], _BATCH_CHARACTERS):
                np.add.at(
                    totals, count_ngrams(batch["text"][rows], settings).features, 1
                )
        yield pa.record_batch(
            {"feature": np.flatnonzero(totals), "texts": totals[totals > 0]}
        )

    ship_library(docs.sparkSession)
    partial_counts = docs.select(sanitize_text().alias("text")).mapInArrow(
        count_partition, "feature long, texts long"
    )
    doc_frequencies = (
        partial_counts.groupBy("feature").agg(F.sum("texts").alias("texts")).toArrow()
    )
    totals = np.bincount(
        doc_frequencies["feature"].to_numpy(),
        doc_frequencies["texts"].to_numpy(),
        feature_count + 1,
    )
    return np.where(
        totals > 0, 1 + np.log((1 + totals[feature_count]) / (1 + totals)), 0
    )[:feature_count].astype(np.float32)


def _ngrams_to_arrow(ngrams: NgramMatrix) -> pa.StructArray:
    offsets = np.searchsorted(ngrams.rows, np.arange(ngrams.row_count + 1))
    list_arrays = [
        pa.ListArray.from_arrays(offsets, values)
        for values in (ngrams.features.astype(np.int32), ngrams.values)
    ]
    return pa.StructArray.from_arrays(list_arrays, ["features", "values"])


def _ngrams_from_arrow(vectors: pa.StructArray) -> NgramMatrix:
    features, values = vectors.flatten()
    rows = np.repeat(np.arange(len(vectors)), features.value_lengths().to_numpy())
    return NgramMatrix(
        len(vectors), rows, features.flatten().to_numpy(), values.flatten().to_numpy()
    )


def _train(optimizer: Ftrl, state: np.ndarray, examples: pa.Table) -> None:
    for batch in examples.to_batches(_MINIBATCH_SIZE):
        ngrams = _ngrams_from_arrow(batch["vector"])
        features, columns = np.unique(ngrams.features, return_inverse=True)
        inputs = np.zeros((len(batch), len(features)), np.float32)
        inputs[ngrams.rows, columns] = ngrams.values
        linear_terms = state[features, 0]
        squared_grad_sums = state[features, 1]
        weights = optimizer.weights(linear_terms, squared_grad_sums)
        errors = _softmax(inputs @ weights)
        errors[np.arange(len(batch)), batch["label"].to_numpy()] -= 1
        optimizer.update(linear_terms, squared_grad_sums, weights, inputs.T @ errors)
        state[features, 0], state[features, 1] = linear_terms, squared_grad_sums


def _fit_temperature(examples: DataFrame, model: LanguageModel) -> float:
    """Return the temperature that minimizes log loss on ``examples``, or 1 if there are none.

    As in Platt scaling, labels are smoothed with one pseudo-example. Otherwise, a perfectly classified
    holdout set would drive the temperature to zero.
    """
    broadcast_model = examples.sparkSession.sparkContext.broadcast(model)

    def compute_losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            logits = broadcast_model.value.logits(_ngrams_from_arrow(batch["vector"]))
            logits -= logits.max(axis=1, keepdims=True)
            label_logits = logits[np.arange(len(batch)), batch["label"].to_numpy()]
            normalizers = np.array(
                [
                    np.log(np.exp(logits / temperature).sum(axis=1)).sum()
                    for temperature in _TEMPERATURES
                ]
            )
            yield pa.record_batch(
                {
                    "temperature": _TEMPERATURES,
                    "examples": np.full(len(_TEMPERATURES), len(batch)),
                    "own": normalizers - label_logits.sum() / _TEMPERATURES,
                    "any": normalizers - logits.mean(axis=1).sum() / _TEMPERATURES,
                }
            )

    partial_losses = examples.mapInArrow(
        compute_losses, "temperature double, examples long, own double, any double"
    )
    loss = F.sum("own") + F.sum("any") / F.sum("examples")
    loss_by_temperature = (
        partial_losses.groupBy("temperature")
        .agg(loss.alias("loss"))
        .select("loss", "temperature")
        .collect()
    )
    return min(loss_by_temperature).temperature if loss_by_temperature else 1.0


def _prediction_column(spark: SparkSession, model: LanguageModel) -> Column:
    broadcast_model = spark.sparkContext.broadcast(model)
    prediction_type = "struct<lang_pred:string, score:double>"
    return apply_text_kernel(
        lambda texts: broadcast_model.value.predict(texts),
        "text",
        prediction_type,
        _BATCH_CHARACTERS,
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
