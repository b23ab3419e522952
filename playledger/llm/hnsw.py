"""A hierarchical navigable small world (HNSW) index over the unit vectors of one shard.

Based on Malkov and Yashunin, "Efficient and robust approximate nearest neighbor search using
Hierarchical Navigable Small World graphs" (2018). Queries and insertions are batched so that the work
is vectorized. Points arrive in random order, so each layer is simply a prefix of the nodes.
"""

from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np

from playledger.llm.arrays import lengths_to_offsets, concat_ranges, runs, batch_slices

# Size limits for temporary arrays, in elements.
_MAX_VISITED_CELLS = 1 << 24
_MAX_GATHERED_CELLS = 1 << 21
_MAX_BATCH_SIZE = 512
_FLOOD_PAIRS = 1 << 11

# Each beam slot is packed into an int64: the distance bits, the node ID, and an "expanded" flag in the lowest bit.
_EMPTY_SLOT = np.int64(np.float32(np.inf).view(np.int32)) << 32 | 0xFFFFFFFF


class Graph:
    """An HNSW graph. ``layers[0]`` contains all nodes; each row of a layer is an adjacency list padded with -1."""

    def __init__(self, points: np.ndarray, layers: list[np.ndarray]) -> None:
        self.points = points.astype(np.float32)
        self.layers = layers

    @classmethod
    def build(
        cls, points: np.ndarray, degree: int, beam: int, merge_cosine: float
    ) -> tuple["Graph", np.ndarray]:
        """Insert all points and return the graph and the node ID of each point.

        A point found to have cosine similarity of at least ``merge_cosine`` to a node is merged into it, so that
        large clusters of near-duplicates cannot trap the search. Each node uses the vector of its first point.
        """
        layer_sizes = [len(points)]
        while layer_sizes[-1] > degree:
            layer_sizes.append(-(-layer_sizes[-1] // degree))
        layers = [
            np.full((size, degree if level else 2 * degree), -1, np.int32)
            for level, size in enumerate(layer_sizes)
        ]
        graph, node_ids, node_count = (
            cls(points, layers),
            np.empty(len(points), np.int64),
            0,
        )
        for batch in batch_slices(len(points), graph.queries_at_once(beam)):
            node_ids[batch] = graph._insert(
                points[batch].astype(np.float32), node_count, degree, beam, merge_cosine
            )
            node_count = max(node_count, node_ids[batch].max() + 1)
        return (
            cls(graph.points[:node_count], [layer[:node_count] for layer in layers]),
            node_ids,
        )

    def queries_at_once(self, beam: int) -> int:
        """Return the maximum query batch size that stays within the memory limits."""
        cells_per_query = max(self.layers[0].shape[1] * self.points.shape[1], 4 * beam)
        return max(
            1,
            min(
                _MAX_BATCH_SIZE,
                _MAX_VISITED_CELLS // len(self.points),
                _MAX_GATHERED_CELLS // cells_per_query,
            ),
        )

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's approximate nearest nodes, closest first, and their cosine similarities.

        Padding has similarity -inf. Uses an exact scan when ``beam`` is at least the number of nodes.
        """
        queries = queries.astype(np.float32)
        if beam >= len(self.points):
            cosines = queries @ self.points.T
            nodes = np.argsort(-cosines, axis=1)
            return nodes, np.take_along_axis(cosines, nodes, axis=1)
        return self._descend(queries, [beam] + [1] * (len(self.layers) - 1))[0]

    def flood(
        self,
        query_count: int,
        rows: np.ndarray,
        nodes: np.ndarray,
        predicate: Callable[..., np.ndarray],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Flood-fill from (query row, node) pairs, yielding and expanding each pair that passes ``predicate`` once.

        This finds an entire neighbourhood even when it is larger than the beam.
        """
        offsets, neighbours = self._both_ways
        node_count = len(self.points)
        visited = np.zeros(query_count * node_count, bool)
        stack = []
        while True:
            pairs = rows * node_count + nodes
            pairs = np.sort(pairs[~visited[pairs]])
            visited[pairs] = True
            rows, nodes = np.divmod(pairs[runs(pairs)[0]], node_count)
            for batch in batch_slices(len(rows), _FLOOD_PAIRS):
                is_match = predicate(rows[batch], nodes[batch])
                stack.append(
                    (
                        rows[batch][is_match].astype(np.int32),
                        nodes[batch][is_match].astype(np.int32),
                    )
                )
            if not stack:
                return
            rows, nodes = stack.pop()
            yield rows, nodes
            degrees = offsets[nodes + 1] - offsets[nodes]
            rows = np.repeat(rows.astype(np.int64), degrees)
            nodes = neighbours[concat_ranges(offsets[nodes], degrees)]

    @cached_property
    def _both_ways(self) -> tuple[np.ndarray, np.ndarray]:
        """The undirected adjacency of the base layer in CSR form: per-node offsets and neighbours."""
        sources, columns = np.nonzero(self.layers[0] >= 0)
        sources, targets = sources.astype(np.int32), self.layers[0][sources, columns]
        sources, targets = np.concatenate([sources, targets]), np.concatenate(
            [targets, sources]
        )
        return (
            lengths_to_offsets(np.bincount(sources, minlength=len(self.points))),
            targets[np.argsort(sources)],
        )

    def _descend(
        self, queries: np.ndarray, beams: list[int]
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Beam-search the layers top-down, using each layer's nearest node as the entry point for the next."""
        entry_points = np.zeros(len(queries), np.int32)
        layer_results = []
        for adjacency, beam in reversed(list(zip(self.layers, beams))):
            layer_results.insert(
                0, self._search_layer(adjacency, queries, entry_points, beam)
            )
            entry_points = layer_results[0][0][:, 0]
        return layer_results

    def _search_layer(
        self,
        adjacency: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        rows = np.arange(len(queries))
        # Each query's first element is a sentinel for the -1 padding and is always marked as visited.
        row_offsets = rows * (len(adjacency) + 1) + 1
        visited = np.zeros(len(queries) * (len(adjacency) + 1), bool)
        visited[row_offsets - 1] = visited[row_offsets + entry_points] = True
        slots = np.full((len(queries), beam), _EMPTY_SLOT)
        slots[:, :1] = self._places(queries, entry_points[:, None])
        while True:
            best_unexpanded = (slots[rows] & 1).argmin(axis=1)
            is_active = slots[rows, best_unexpanded] & 1 == 0
            rows = rows[is_active]
            best_unexpanded = best_unexpanded[is_active]
            if not rows.size:
                return slots.astype(np.int32) >> 1, 2 - (slots >> 32).astype(
                    np.int32
                ).view(np.float32)
            slots[rows, best_unexpanded] |= 1
            neighbours = adjacency[slots[rows, best_unexpanded].astype(np.int32) >> 1]
            flat_indices = row_offsets[rows, None] + neighbours
            new_slots = np.where(
                visited[flat_indices],
                _EMPTY_SLOT,
                self._places(queries[rows], neighbours),
            )
            visited[flat_indices] = True
            slots[rows] = np.sort(np.hstack([slots[rows], new_slots]), axis=1)[:, :beam]

    def _places(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        distances = 2 - np.einsum(
            "qnd,qd->qn", self.points.take(nodes, axis=0), queries
        )
        return distances.view(np.int32).astype(np.int64) << 32 | nodes << 1

    def _insert(
        self,
        batch: np.ndarray,
        first_node: int,
        degree: int,
        beam: int,
        merge_cosine: float,
    ) -> np.ndarray:
        """Insert a batch of points, numbering new nodes from ``first_node``, and return each point's node ID."""
        beams = [
            beam if first_node < len(adjacency) else 1 for adjacency in self.layers
        ]
        empty_result = np.full((len(batch), 1), -1, np.int32), np.full(
            (len(batch), 1), -np.inf
        )
        layer_results = (
            self._descend(batch, beams) if first_node else [empty_result] * len(beams)
        )
        nearest = layer_results[0][0][:, 0]
        nearest_cosine = layer_results[0][1][:, 0]

        # Points in the same batch are not in the graph yet, so compare them pairwise.
        pairwise_cosines = batch @ batch.T
        is_new = nearest_cosine < merge_cosine
        representatives = np.arange(len(batch))
        matches_earlier = np.tril(pairwise_cosines >= merge_cosine, -1)
        for point in np.flatnonzero(is_new & matches_earlier.any(axis=1)):
            if (merge_targets := matches_earlier[point] & is_new).any():
                is_new[point], representatives[point] = False, merge_targets.argmax()
        new_rows = np.flatnonzero(is_new)
        self.points[first_node : first_node + len(new_rows)] = batch[new_rows]

        for adjacency, (candidates, _) in zip(self.layers, layer_results):
            if (layer_rows := new_rows[: max(0, len(adjacency) - first_node)]).size:
                nodes = first_node + np.arange(len(layer_rows))
                batch_neighbours = nodes[
                    np.argsort(
                        -pairwise_cosines[np.ix_(layer_rows, layer_rows)], axis=1
                    )[:, : degree + 1]
                ]
                adjacency[nodes, :degree] = self._select(
                    nodes, np.hstack([candidates[layer_rows], batch_neighbours]), degree
                )
                self._link_back(adjacency, nodes)
        return np.where(is_new, first_node + np.cumsum(is_new) - 1, nearest)[
            representatives
        ]

    def _link_back(self, adjacency: np.ndarray, nodes: np.ndarray) -> None:
        """Add reverse edges for new nodes and prune any adjacency lists that exceed the maximum degree."""
        max_degree = adjacency.shape[1]
        rows, columns = np.nonzero(adjacency[nodes] >= 0)
        sources = nodes[rows]
        targets = adjacency[nodes[rows], columns]
        one_way_edges = np.flatnonzero(
            ~(adjacency[targets] == sources[:, None]).any(axis=1)
        )
        one_way_edges = one_way_edges[np.argsort(targets[one_way_edges], kind="stable")]
        sources = sources[one_way_edges]
        targets = targets[one_way_edges]
        starts, new_edge_counts = runs(targets)
        unique_targets = targets[starts]
        degrees = (adjacency[unique_targets] >= 0).sum(axis=1)
        candidates = np.pad(
            adjacency[unique_targets],
            ((0, 0), (0, new_edge_counts.max(initial=0))),
            constant_values=-1,
        )
        candidates[
            np.repeat(np.arange(len(unique_targets)), new_edge_counts),
            concat_ranges(degrees, new_edge_counts),
        ] = sources
        adjacency[unique_targets] = candidates[:, :max_degree]
        needs_pruning = degrees + new_edge_counts > max_degree
        adjacency[unique_targets[needs_pruning]] = self._select(
            unique_targets[needs_pruning], candidates[needs_pruning], max_degree
        )

    def _select(
        self, base_nodes: np.ndarray, candidates: np.ndarray, limit: int
    ) -> np.ndarray:
        """Select neighbours nearest first, skipping any closer to a selected neighbour than to the base node."""
        selected = np.full((len(base_nodes), limit), -1, np.int32)
        width = candidates.shape[1]
        for batch in batch_slices(
            len(base_nodes),
            _MAX_GATHERED_CELLS // (width * max(width, self.points.shape[1])),
        ):
            is_valid = (candidates[batch] >= 0) & (
                candidates[batch] != base_nodes[batch, None]
            )
            slots = self._places(self.points[base_nodes[batch]], candidates[batch])
            slots = np.sort(np.where(is_valid, slots, _EMPTY_SLOT), axis=1)
            nodes = slots.astype(np.int32) >> 1
            cosines = 2 - (slots >> 32).astype(np.int32).view(np.float32)
            vectors = self.points[nodes]
            occludes = vectors @ vectors.transpose(0, 2, 1) > cosines[:, None, :]
            is_selected = nodes >= 0
            for rank in range(width - 1):
                is_selected[:, rank + 1 :] &= ~(
                    is_selected[:, rank, None] & occludes[:, rank, rank + 1 :]
                )
            position = np.cumsum(is_selected, axis=1) - 1
            rows, ranks = np.nonzero(is_selected & (position < limit))
            selected[batch.start + rows, position[rows, ranks]] = nodes[rows, ranks]
        return selected
