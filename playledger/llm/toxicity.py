"""Toxicity scoring with a factorization machine over hashed terms (Rendle, 2010).

The logit of a text is the sum of a bias, a linear weight per term, and the dot product of the latent factors
of each pair of terms. Pairwise interactions capture what a linear model cannot, such as an insult that is only
hateful together with the mention of a group. They are computed in time linear in the number of terms.

A term's feature value is its smoothed log-count ratio between the classes (Wang and Manning, 2012) rather than 1,
so that a few discriminative words are not diluted in a long text. The number of interactions grows quadratically
with text length, so their feature values are scaled to an L2 norm of at most 1.
"""

import math
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.llm.arrays import batch_slices
from playledger.llm.tasks import sanitize_text
from playledger.llm.training import (
    Ftrl,
    fit_with_parameter_mixing,
    sample_by_label,
    text_sampling_hash,
)
from playledger.shipping import ship_library

_TRAIN_BATCH_SIZE = 16
_INFERENCE_BATCH_SIZE = 512
# Column indices of the training state matrix. The last row holds the state of the bias.
_PULL = 0
_SQUARES = 1
_FACTOR_SQUARES = 2
_FACTORS = slice(3, None)


@dataclass(frozen=True)
class ToxicitySettings:
    # Longer words also emit a prefix of this length as a stem, so that inflected forms share a feature.
    stem_length: int = 5
    # Approximate cap on the number of training examples sampled per class.
    examples_per_class: int = 12_000
    # Number of bits in a term hash, which bounds the model size.
    term_bits: int = 24
    # Pseudo-count for smoothing a term's count ratio, split between the classes by their frequencies.
    ratio_smoothing: float = 30.0
    rank: int = 8
    # Terms with a lower document frequency get a linear weight but no latent factors.
    min_texts_for_factors: int = 20
    passes: int = 5
    optimizer: Ftrl = Ftrl(rate=0.5, smoothing=1.0, l1=2.0, l2=1.0)
    factor_rate: float = 0.6
    factor_l2: float = 0.03


class _ForwardPass(NamedTuple):
    """Forward pass results for a batch of texts. The first three fields have one entry per (text, term) pair."""

    rows: np.ndarray
    terms: np.ndarray
    pair_inputs: np.ndarray
    # Sum of factor * feature value over each text's terms, with shape (rank, number of texts).
    sums: np.ndarray
    logits: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    settings: ToxicitySettings
    # Parallel arrays over the vocabulary: term hash, feature value, has-factors flag, weight and latent factors.
    hashes: np.ndarray
    inputs: np.ndarray
    is_paired: np.ndarray
    weights: np.ndarray
    factors: np.ndarray
    bias: float

    def scores(self, term_hashes: pa.ListArray) -> np.ndarray:
        return _sigmoid(
            self.forward(*self.known_terms(term_hashes), len(term_hashes)).logits
        )

    def known_terms(self, term_hashes: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and vocabulary index of each in-vocabulary term, given lists of distinct hashes."""
        term_ids = (
            pc.index_in(term_hashes.flatten(), value_set=pa.array(self.hashes))
            .fill_null(-1)
            .to_numpy()
        )
        rows = np.repeat(
            np.arange(len(term_hashes)), term_hashes.value_lengths().to_numpy()
        )
        return rows[term_ids >= 0], term_ids[term_ids >= 0]

    def forward(
        self, rows: np.ndarray, term_ids: np.ndarray, num_texts: int
    ) -> _ForwardPass:
        sum_by_text = partial(np.bincount, rows, minlength=num_texts)
        pair_inputs = self.inputs[term_ids] * self.is_paired[term_ids]
        pair_inputs /= np.maximum(1, np.sqrt(sum_by_text(pair_inputs**2)))[rows]
        products = self.factors[term_ids].T * pair_inputs
        sums = np.array([sum_by_text(factor) for factor in products])
        interactions = (
            np.sum(sums**2, axis=0) - sum_by_text(np.sum(products**2, axis=0))
        ) / 2
        logits = (
            self.bias
            + sum_by_text(self.weights[term_ids] * self.inputs[term_ids])
            + interactions
        )
        return _ForwardPass(rows, term_ids, pair_inputs, sums, logits)


def hashed_terms(settings: ToxicitySettings) -> Column:
    """Return the distinct hashes of the lowercased words in ``text`` and of their stems."""
    stem_length = settings.stem_length
    words = F.array_distinct(
        F.regexp_extract_all(F.lower(sanitize_text()), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    )

    def hash_term(*parts: Column) -> Column:
        return F.shiftrightunsigned(F.xxhash64(*parts), 64 - settings.term_bits)

    def hash_words_and_stems(words: Column) -> Column:
        long_words = F.filter(words, lambda word: F.length(word) > stem_length)
        stems = F.transform(
            long_words,
            lambda word: hash_term(word.substr(1, stem_length), F.lit(stem_length)),
        )
        return F.array_union(F.transform(words, lambda word: hash_term(word)), stems)

    return F.transform(F.array(words), hash_words_and_stems)[0]


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Train a toxicity model from ``labels`` with columns ``doc_id`` and ``toxic`` (0 or false for clean text).

    Labels that are null or have no matching document are dropped. Examples are deduplicated by text and label,
    regardless of how many documents contain the text. With no labels, every score is 0.5.
    """
    labels = labels.select(
        "doc_id", F.col("toxic").cast("boolean").cast("int").alias("label")
    )
    text_labels = docs.select("doc_id", text_sampling_hash()).join(
        labels.distinct(), "doc_id"
    )
    sample = sample_by_label(docs, text_labels, settings.examples_per_class)
    examples = sample.shards.select(
        "draw", "label", hashed_terms(settings).alias("terms")
    ).persist()
    try:
        untrained = _init_model(examples, settings)
        state = np.zeros(
            (len(untrained.hashes) + 1, _FACTORS.start + settings.rank), np.float32
        )
        state[:-1, _FACTORS] = untrained.factors
        train = partial(_train, docs.sparkSession.sparkContext.broadcast(untrained))
        model = _model_from_state(
            untrained,
            fit_with_parameter_mixing(examples, state, train, settings.passes),
        )
    finally:
        examples.unpersist()
    # Correct the bias for the logit shift caused by sampling the classes at different rates.
    return replace(
        model,
        bias=model.bias - math.log(sample.rates.get(1, 1) / sample.rates.get(0, 1)),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and ``score``, the probability that the text is toxic. Requires no shuffle.

    The score depends only on the text. A text that is null or has no in-vocabulary term is scored by the bias alone.
    """
    ship_library(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(terms: pa.Array) -> pa.Array:
        return pa.array(
            np.hstack(
                [
                    broadcast_model.value.scores(terms[batch])
                    for batch in batch_slices(len(terms), _INFERENCE_BATCH_SIZE)
                ]
            )
        )

    return docs.select("doc_id", score(hashed_terms(model.settings)).alias("score"))


def _init_model(examples: DataFrame, settings: ToxicitySettings) -> ToxicityModel:
    """Build an untrained model with a pruned vocabulary, its feature values and small random factors.

    In each pass, a text contributes less than the term's feature value to its gradient, and the weight stays zero
    while the accumulated gradient is within the L1 penalty. Terms without factors that can never exceed it are pruned.
    """
    class_counts = dict(examples.groupBy("label").count().collect())
    toxic_count = class_counts.get(1, 0) + 0.5
    clean_count = class_counts.get(0, 0) + 0.5
    prior = settings.ratio_smoothing / (toxic_count + clean_count)
    ratio = (F.sum("label") / toxic_count + prior) / (
        F.sum(1 - F.col("label")) / clean_count + prior
    )
    has_factors = F.col("texts") >= settings.min_texts_for_factors
    vocabulary = (
        examples.select("label", F.explode("terms").alias("hash"))
        .groupBy("hash")
        .agg(
            F.abs(F.log(ratio)).cast("float").alias("input"),
            F.count("*").alias("texts"),
        )
        .filter(
            has_factors
            | (
                F.col("input") * F.col("texts") * settings.passes
                > settings.optimizer.l1
            )
        )
        .select("hash", "input", has_factors)
        .toArrow()
    )
    hashes, inputs, is_paired = (
        column.to_numpy() for column in vocabulary.sort_by("hash").columns
    )
    factors = (
        np.random.default_rng(0).normal(0, 0.1, (len(hashes), settings.rank))
        * is_paired[:, None]
    )
    weights = np.zeros(len(hashes), np.float32)
    bias = math.log(toxic_count / clean_count)
    return ToxicityModel(
        settings, hashes, inputs, is_paired, weights, factors.astype(np.float32), bias
    )


def _model_from_state(untrained: ToxicityModel, state: np.ndarray) -> ToxicityModel:
    """Build a model from the training state. Its factors are a view of ``state``, not a copy."""
    weights = untrained.settings.optimizer.weights(state[:, _PULL], state[:, _SQUARES])
    return replace(
        untrained,
        weights=weights[:-1],
        factors=state[:-1, _FACTORS],
        bias=untrained.bias + weights[-1],
    )


def _train(untrained: Broadcast, state: np.ndarray, examples: pa.Table) -> None:
    """Update ``state`` in place to minimize log loss, using FTRL for the weights and AdaGrad for the factors."""
    model = _model_from_state(untrained.value, state)
    settings = untrained.value.settings
    for batch in examples.to_batches(_TRAIN_BATCH_SIZE):
        output = model.forward(*model.known_terms(batch["terms"]), len(batch))
        errors = _sigmoid(output.logits) - batch["label"].to_numpy()
        term_ids, inverse_indices = np.unique(output.terms, return_inverse=True)
        sum_by_term = partial(np.bincount, inverse_indices, minlength=len(term_ids))

        weighted_errors, factors = (
            errors[output.rows] * output.pair_inputs,
            model.factors[term_ids],
        )
        gradient = np.array(
            [sum_by_term(weighted_errors * sums[output.rows]) for sums in output.sums]
        ).T
        gradient = (
            gradient
            + (settings.factor_l2 - sum_by_term(weighted_errors * output.pair_inputs))[
                :, None
            ]
            * factors
        )
        state[term_ids, _FACTOR_SQUARES] += np.mean(gradient**2, axis=1)
        model.factors[term_ids] -= (
            settings.factor_rate
            * gradient
            / np.sqrt(0.1 + state[term_ids, _FACTOR_SQUARES, None])
        )

        ids_with_bias = np.append(term_ids, -1)
        grad_sum = state[ids_with_bias, _PULL]
        grad_sq_sum = state[ids_with_bias, _SQUARES]
        gradient = np.append(
            sum_by_term(errors[output.rows]) * model.inputs[term_ids], errors.sum()
        )
        settings.optimizer.update(
            grad_sum,
            grad_sq_sum,
            settings.optimizer.weights(grad_sum, grad_sq_sum),
            gradient,
        )
        state[ids_with_bias, _PULL], state[ids_with_bias, _SQUARES] = (
            grad_sum,
            grad_sq_sum,
        )
        weights = settings.optimizer.weights(grad_sum, grad_sq_sum)
        model.weights[term_ids] = weights[:-1]
        model = replace(model, bias=untrained.value.bias + weights[-1])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
