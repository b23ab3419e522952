"""Distributed training of sparse classifiers on a bounded, sharded sample.

Uses iterative parameter mixing (McDonald, Hall and Mann, 2010): in each pass, every shard trains its own
replica of the model and Spark averages the replicas. Only the model is broadcast and collected, never the
examples. Shard assignment and example order are derived from text hashes, so training is deterministic.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.llm.arrays import batch_slices
from playledger.llm.tasks import sanitize_text
from playledger.operators.windows import first_per_key
from playledger.shipping import ship_library
from playledger.sources.folders import materialize

MAX_LABELS = 256
MAX_EXAMPLES = 2_000_000
EXAMPLES_PER_SHARD = 4000

_STATE_CHUNK_SIZE = 1 << 16


class Sample(NamedTuple):
    # Distinct ``label`` and ``text`` rows with their sampling hash ``draw``, one shard per partition.
    shards: DataFrame
    # Fraction of distinct texts sampled for each label, sorted by label.
    rates: dict


def text_sampling_hash() -> Column:
    """Return a deterministic sampling hash of the text, aliased as ``draw``. Duplicate texts share a hash."""
    return F.xxhash64(sanitize_text()).alias("draw")


def sample_by_label(
    docs: DataFrame, labels: DataFrame, examples_per_label: int
) -> Sample:
    """Take a stratified sample of about ``examples_per_label`` distinct texts per label, or all if there are fewer.

    ``labels`` maps each ``text_sampling_hash`` to a ``label``; nulls are dropped. Texts are deduplicated, so
    duplicates neither inflate nor skew the sample. The sampled hashes are bounded in number and broadcast, so only
    sampled texts are shuffled.
    """
    labels = materialize(labels.select("draw", "label").dropna().distinct(), "labels")
    label_counts = dict(labels.groupBy("label").count().take(MAX_LABELS + 1))
    sample_size = sum(min(count, examples_per_label) for count in label_counts.values())
    if len(label_counts) > MAX_LABELS or sample_size > MAX_EXAMPLES:
        raise ValueError(
            f"a model learns at most {MAX_LABELS} labels from at most {MAX_EXAMPLES} examples"
        )
    rates = {
        label: min(1.0, examples_per_label / count)
        for label, count in sorted(label_counts.items())
    }
    rate = (
        F.map_from_arrays(F.lit(list(rates)), F.lit(list(rates.values())))[
            F.col("label")
        ]
        if rates
        else F.lit(0)
    )
    sampled_labels = F.broadcast(labels.filter(F.col("draw") / 2.0**64 + 0.5 <= rate))
    examples = docs.select(text_sampling_hash(), sanitize_text().alias("text")).join(
        sampled_labels, "draw"
    )
    num_shards = max(1, math.ceil(sample_size / EXAMPLES_PER_SHARD))
    distinct_examples = first_per_key(examples, ["draw", "label"], ["text"])
    return Sample(
        distinct_examples.repartitionById(
            num_shards, F.pmod(F.hash("draw"), F.lit(num_shards))
        ),
        rates,
    )


def fit_with_parameter_mixing(
    shards: DataFrame,
    state: np.ndarray,
    train: Callable[[np.ndarray, pa.Table], None],
    passes: int,
) -> np.ndarray:
    """Train for ``passes`` epochs on ``shards``, which must have a ``draw`` column and one shard per partition.

    ``train`` updates a copy of the float32 ``state`` in place, given one shard's examples in random order.
    """
    spark = shards.sparkSession
    ship_library(spark)
    for epoch in range(passes):
        broadcast_state = spark.sparkContext.broadcast(state)
        replicas = shards.mapInArrow(
            partial(_train_shard, broadcast_state, train, epoch),
            "stripe long, size long, cells binary",
        )
        chunks = sorted(
            replicas.groupBy("stripe")
            .applyInArrow(_average_state_chunk, "stripe long, cells binary")
            .collect()
        )
        broadcast_state.destroy()
        if not chunks:
            break
        state = np.frombuffer(
            b"".join(chunk_bytes for _, chunk_bytes in chunks), np.float32
        ).reshape(state.shape)
    return state


class Ftrl(NamedTuple):
    """The FTRL-Proximal (follow-the-regularized-leader) optimizer of McMahan et al., "Ad Click Prediction" (2013).

    Each weight has two accumulators: ``grad_sum``, the adjusted sum of gradients, and ``grad_sq_sum``, the sum of
    squared gradients. With elastic net regularization, a weight is exactly zero while ``abs(grad_sum) <= l1``.
    """

    rate: float
    smoothing: float
    l1: float
    l2: float

    def weights(self, grad_sum: np.ndarray, grad_sq_sum: np.ndarray) -> np.ndarray:
        soft_thresholded = grad_sum - np.clip(grad_sum, -self.l1, self.l1)
        return -soft_thresholded / (
            (self.smoothing + np.sqrt(grad_sq_sum)) / self.rate + self.l2
        )

    def update(
        self,
        grad_sum: np.ndarray,
        grad_sq_sum: np.ndarray,
        weights: np.ndarray,
        gradient: np.ndarray,
    ) -> None:
        previous_norm = np.sqrt(grad_sq_sum)
        grad_sq_sum += gradient**2
        grad_sum += (
            gradient - (np.sqrt(grad_sq_sum) - previous_norm) / self.rate * weights
        )


def _train_shard(
    shared: Broadcast, train: Callable, seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if not (batches := list(batches)):
        return
    examples = pa.Table.from_batches(batches)
    order = np.random.default_rng(seed).permutation(
        np.argsort(examples["draw"].to_numpy())
    )
    state = shared.value.copy()
    train(state, examples.take(order).combine_chunks())
    chunks = [
        state.ravel()[chunk_slice].tobytes()
        for chunk_slice in batch_slices(state.size, _STATE_CHUNK_SIZE)
    ]
    yield pa.record_batch(
        {
            "stripe": range(len(chunks)),
            "size": [len(examples)] * len(chunks),
            "cells": chunks,
        }
    )


def _average_state_chunk(copies: pa.Table) -> pa.Table:
    """Average one state chunk across replicas, weighted by shard size. Sorting makes the rounding deterministic."""
    copies = copies.sort_by([("size", "ascending"), ("cells", "ascending")])
    chunks = [np.frombuffer(chunk.as_buffer(), np.float32) for chunk in copies["cells"]]
    mean = np.average(chunks, axis=0, weights=copies["size"].to_numpy()).astype(
        np.float32
    )
    return pa.table({"stripe": copies["stripe"][:1], "cells": [mean.tobytes()]})
