"""Executor-side logic for ``vector_dedup``: index a shard, or find the links between two shards.

Each node in a shard's graph is a ball: a center vector and the near-duplicates merged into it, all within
half the threshold angle of the center. All vectors in a ball are therefore linked to each other, and the triangle
inequality often decides all pairs between two balls at once. The remaining pairs are verified individually.
"""

import io
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from playledger.llm.arrays import lengths_to_offsets, runs, batch_slices
from playledger.llm.files import new_file
from playledger.llm.hnsw import Graph
from playledger.sources.direct import open_file

# Rounding tolerances for a float32 cosine and for an angle derived from a float64 cosine, respectively.
_COSINE_TOLERANCE = 1e-5
_ANGLE_TOLERANCE = 1e-6
# Flood fill also visits nodes out of range by up to this fraction of the threshold angle, to reach nodes behind them.
_FLOOD_MARGIN = 0.15
_HINTS_PER_QUERY = 4
_VERIFY_BATCH_ELEMENTS = 1 << 19


@dataclass(frozen=True)
class IndexSettings:
    # Number of edges created for each new node; the base layer allows twice as many.
    degree: int = 24
    build_beam: int = 48
    # Initial search beam width, doubled until the audited recall reaches ``min_recall``.
    first_beam: int = 16
    min_recall: float = 0.98
    audit_queries: int = 256
    # Approximate maximum number of vector elements per shard, which bounds task memory.
    shard_components: int = 1 << 22
    min_shards: int = 3


class Balls(NamedTuple):
    centres: np.ndarray
    radii: np.ndarray


class Shard:
    """A shard's distinct vectors, sorted by ball with each center first, and the HNSW graph over the balls."""

    def __init__(self, uri: str) -> None:
        with open_file(uri) as stream, np.load(io.BytesIO(stream.read())) as arrays:
            self.ids, self.copies, self.vectors, self.ball_of, *layers = arrays.values()
        self.norms = np.linalg.norm(self.vectors, axis=1)
        self.starts, self.sizes = runs(self.ball_of)
        self.ball_copies = np.add.reduceat(self.copies, self.starts)
        self.graph = Graph(
            self.vectors[self.starts] / self.norms[self.starts, None], layers
        )
        angles_to_center = _cosines_to_angles(
            self.cosines(np.arange(len(self.ids)), self, self.starts[self.ball_of])
        )
        self.balls = Balls(
            self.graph.points, np.maximum.reduceat(angles_to_center, self.starts)
        )

    def cosines(
        self, rows: np.ndarray, other: "Shard", other_rows: np.ndarray
    ) -> np.ndarray:
        """Return the cosine similarity of each pair of vectors, in double precision."""
        dot_products = np.empty(len(rows))
        for batch in batch_slices(
            len(rows), _VERIFY_BATCH_ELEMENTS // self.vectors.shape[1]
        ):
            dot_products[batch] = np.einsum(
                "pd,pd->p", self.vectors[rows[batch]], other.vectors[other_rows[batch]]
            )
        return dot_products / (self.norms[rows] * other.norms[other_rows])


def write_shard(
    uri: str, rows: pa.Table, threshold: float, settings: IndexSettings
) -> None:
    """Index rows of ``node``, ``copies`` and ``vector`` in pseudorandom ``key`` order and write them to ``uri``."""
    rows = rows.sort_by("key")
    vectors = (
        rows["vector"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
    )
    # Scaling by a power of two is exact, and avoids overflow and underflow when squaring extreme values.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    merge_cosine = math.cos(math.acos(threshold) / 2) + _COSINE_TOLERANCE
    graph, ball_ids = Graph.build(
        _l2_normalize(vectors), settings.degree, settings.build_beam, merge_cosine
    )
    order = np.argsort(ball_ids, kind="stable")
    columns = rows["node"].to_numpy(), rows["copies"].to_numpy(), vectors, ball_ids
    buffer = io.BytesIO()
    np.savez(buffer, *(values[order] for values in columns), *graph.layers)
    with new_file(uri) as stream:
        stream.write(buffer.getbuffer())


class RangeSearch:
    """Finds a shard's candidate balls for each query ball, with the beam width tuned by two recall audits.

    One audit uses a sample of the queries. Since most vectors have no match, the other uses synthetic probes
    placed just within the threshold angle of a ball. Both compare the search against a brute-force scan.
    """

    def __init__(
        self, shard: Shard, queries: Balls, angle: float, settings: IndexSettings
    ) -> None:
        self._graph = shard.graph
        self._balls = shard.balls
        self._queries = queries
        self._angle = angle
        sample = Balls(*(values[: settings.audit_queries] for values in queries))
        audits = [
            (audit, self._count_by_scan(audit))
            for audit in (self._probes(settings.audit_queries), sample)
        ]
        self.beam = settings.first_beam
        while True:
            self.recall = min(
                [
                    1.0,
                    *(
                        self._count_found(audit) / expected
                        for audit, expected in audits
                        if expected
                    ),
                ]
            )
            if self.recall >= settings.min_recall or self.beam >= len(
                self._balls.radii
            ):
                break
            self.beam *= 2

    def best_pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the nearest few in-range balls for each query, as hints for the search in the reverse direction."""
        pairs = []
        for batch in batch_slices(
            len(self._queries.radii), self._graph.queries_at_once(self.beam)
        ):
            rows, balls = self._seeds(self._queries, batch, _HINTS_PER_QUERY)
            pairs.append(np.stack([batch.start + rows, balls]))
        return tuple(np.hstack(pairs))

    def all_pairs(
        self, hint_queries: np.ndarray, hint_balls: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield distinct (query, ball) candidate pairs in bounded batches, including the hinted pairs."""
        return self._pairs(self._queries, hint_queries, hint_balls)

    def _pairs(
        self, queries: Balls, hint_queries: np.ndarray, hint_balls: np.ndarray
    ) -> Iterator[tuple]:
        for batch in batch_slices(
            len(queries.radii), self._graph.queries_at_once(self.beam)
        ):
            rows, balls = self._seeds(queries, batch, self.beam)
            in_batch = (batch.start <= hint_queries) & (hint_queries < batch.stop)
            rows = np.append(rows, hint_queries[in_batch] - batch.start)
            balls = np.append(balls, hint_balls[in_batch])
            batch_queries = Balls(queries.centres[batch], queries.radii[batch])
            is_in_range = partial(
                self._in_reach, batch_queries, self._angle * (1 + _FLOOD_MARGIN)
            )
            for found_rows, found_balls in self._graph.flood(
                len(batch_queries.radii), rows, balls, is_in_range
            ):
                yield batch.start + found_rows, found_balls

    def _seeds(
        self, queries: Balls, batch: slice, top_k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        balls, cosines = (
            result[:, :top_k]
            for result in self._graph.search(queries.centres[batch], self.beam)
        )
        max_angles = (
            self._angle * (1 + _FLOOD_MARGIN)
            + queries.radii[batch, None]
            + self._balls.radii[balls]
        )
        rows, ranks = np.nonzero(cosines >= _cosine_lower_bound(max_angles))
        return rows, balls[rows, ranks]

    def _in_reach(
        self, queries: Balls, angle: float, rows: np.ndarray, balls: np.ndarray
    ) -> np.ndarray:
        cosines = np.einsum(
            "pd,pd->p", queries.centres[rows], self._balls.centres[balls]
        )
        return cosines >= _cosine_lower_bound(
            angle + queries.radii[rows] + self._balls.radii[balls]
        )

    def _probes(self, count: int) -> Balls:
        # The most recently inserted nodes have the fewest edges, so they are the hardest to find.
        centers = self._balls.centres[-count:]
        if centers.shape[1] > 1:
            noise = np.random.default_rng(0).standard_normal(centers.shape)
            orthogonal = _l2_normalize(
                noise - np.sum(noise * centers, axis=1, keepdims=True) * centers
            )
            centers = (
                math.cos(0.99 * self._angle) * centers
                + math.sin(0.99 * self._angle) * orthogonal
            )
        return Balls(centers.astype(np.float32), np.zeros(len(centers)))

    def _count_found(self, queries: Balls) -> int:
        candidates = self._pairs(queries, np.empty(0, np.int64), np.empty(0, np.int64))
        return sum(
            int(self._in_reach(queries, self._angle, rows, balls).sum())
            for rows, balls in candidates
        )

    def _count_by_scan(self, queries: Balls) -> int:
        min_cosine = (
            _cosine_lower_bound(
                self._angle + queries.radii.max() + self._balls.radii.max()
            )
            - _COSINE_TOLERANCE
        )
        count = 0
        for batch in batch_slices(
            len(self._balls.radii), _VERIFY_BATCH_ELEMENTS // queries.centres.size
        ):
            rows, balls = np.nonzero(
                queries.centres @ self._balls.centres[batch].T >= min_cosine
            )
            count += int(
                self._in_reach(queries, self._angle, rows, batch.start + balls).sum()
            )
        return count


class LinkAccumulator:
    """Counts links between two shards, or within one, and unions linked balls without materializing the links."""

    def __init__(self, left: Shard, right: Shard, threshold: float) -> None:
        self._left = left
        self._right = right
        self._threshold = threshold
        self._shards = [left] if left is right else [left, right]
        self._first_ball = {right: len(left.sizes), left: 0}
        self._ball_links = {
            shard: np.zeros_like(shard.ball_copies) for shard in self._shards
        }
        self._links = {shard: np.zeros_like(shard.copies) for shard in self._shards}
        self._root = np.arange(sum(len(shard.sizes) for shard in self._shards))
        if left is right:
            self._links[left] += left.ball_copies[left.ball_of] - left.copies

    def verify(self, left_balls: np.ndarray, right_balls: np.ndarray) -> None:
        left, right = self._left, self._right
        if left is right:
            is_ordered = left_balls < right_balls
            left_balls = left_balls[is_ordered]
            right_balls = right_balls[is_ordered]
        center_angles = _cosines_to_angles(
            left.cosines(left.starts[left_balls], right, right.starts[right_balls])
        )
        margin = (
            left.balls.radii[left_balls]
            + right.balls.radii[right_balls]
            + _ANGLE_TOLERANCE
        )
        all_linked = center_angles + margin <= math.acos(self._threshold)
        maybe_linked = ~all_linked & (
            center_angles - margin <= math.acos(self._threshold)
        )
        np.add.at(
            self._ball_links[left],
            left_balls[all_linked],
            right.ball_copies[right_balls[all_linked]],
        )
        np.add.at(
            self._ball_links[right],
            right_balls[all_linked],
            left.ball_copies[left_balls[all_linked]],
        )
        self._unite(left_balls[all_linked], right_balls[all_linked])
        self._verify_vectors(left_balls[maybe_linked], right_balls[maybe_linked])

    def results(self) -> Iterator[dict[str, np.ndarray]]:
        """Yield each linked vector's id, its link count and the root of its component within this shard pair."""
        center_ids = np.concatenate([shard.ids[shard.starts] for shard in self._shards])
        for shard in self._shards:
            n_links = self._links[shard] + self._ball_links[shard][shard.ball_of]
            roots = center_ids[self._root[self._first_ball[shard] + shard.ball_of]]
            yield {
                "node": shard.ids[n_links > 0],
                "n_links": n_links[n_links > 0],
                "root": roots[n_links > 0],
            }

    def _verify_vectors(self, left_balls: np.ndarray, right_balls: np.ndarray) -> None:
        left, right = self._left, self._right
        offsets = lengths_to_offsets(left.sizes[left_balls] * right.sizes[right_balls])
        for batch in batch_slices(offsets[-1], _VERIFY_BATCH_ELEMENTS // 8):
            flat_indices = np.arange(batch.start, batch.stop)
            pair_ids = np.searchsorted(offsets, flat_indices, "right") - 1
            left_rows, right_rows = np.divmod(
                flat_indices - offsets[pair_ids], right.sizes[right_balls[pair_ids]]
            )
            left_rows = left_rows + left.starts[left_balls[pair_ids]]
            right_rows = right_rows + right.starts[right_balls[pair_ids]]
            is_linked = left.cosines(left_rows, right, right_rows) >= self._threshold
            left_rows = left_rows[is_linked]
            right_rows = right_rows[is_linked]
            np.add.at(self._links[left], left_rows, right.copies[right_rows])
            np.add.at(self._links[right], right_rows, left.copies[left_rows])
            self._unite(left.ball_of[left_rows], right.ball_of[right_rows])

    def _unite(self, left_balls: np.ndarray, right_balls: np.ndarray) -> None:
        """Vectorized union-find: attach larger roots to smaller ones and compress paths until each pair shares a root."""
        edges = np.stack([left_balls, self._first_ball[self._right] + right_balls])
        while (
            edges := self._root[edges][:, self._root[edges[0]] != self._root[edges[1]]]
        ).size:
            np.minimum.at(self._root, edges.max(axis=0), edges.min(axis=0))
            while not np.array_equal(compressed := self._root[self._root], self._root):
                self._root = compressed


def link_shards(
    left_uri: str, right_uri: str, threshold: float, settings: IndexSettings
) -> Iterator[pa.RecordBatch]:
    """Query each of two shards with all balls of the other. A link is missed only if both searches miss it.

    The last row has a null ``node`` and reports the minimum ``recall`` and maximum ``beam`` of the final audits.
    """
    left = Shard(left_uri)
    right = left if left_uri == right_uri else Shard(right_uri)
    angle = math.acos(threshold)
    backward = RangeSearch(left, right.balls, angle, settings)
    forward = (
        backward if left is right else RangeSearch(right, left.balls, angle, settings)
    )
    right_hints, left_hints = backward.best_pairs()
    accumulator = LinkAccumulator(left, right, threshold)
    for left_balls, right_balls in forward.all_pairs(left_hints, right_hints):
        accumulator.verify(left_balls, right_balls)
    audit_metrics = {
        "recall": [min(forward.recall, backward.recall)],
        "beam": [max(forward.beam, backward.beam)],
    }
    yield from pa.concat_tables(
        map(pa.table, [*accumulator.results(), audit_metrics]),
        promote_options="default",
    ).to_batches()


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _cosines_to_angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))


def _cosine_lower_bound(angles: np.ndarray) -> np.ndarray:
    return np.cos(np.minimum(angles, math.pi)) - _COSINE_TOLERANCE
