"""Vectorized implementation of ``lattice`` that segments thousands of words in lockstep.

Each step consumes one character of every word. The automaton's transitions, its failure and output links, and the
check for whether two pieces can be adjacent are all array lookups.
"""

from collections.abc import Collection, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa

from playledger.llm.arrays import lengths_to_offsets
from playledger.llm.lattice import PieceLattice, iter_bpe_merges

# Each vectorized step has a fixed overhead, so below this many words it is cheaper to split them individually.
MIN_VECTORIZED_WORDS = 256

_CHARACTER_BITS = 21
# Sentinel piece ID for the start of a word, an unknown character, and the end of an output link chain.
_NO_PIECE = 0


class VectorizedLattice(PieceLattice):
    """Split words in batches, with the same results as calling ``split`` on each."""

    def __init__(
        self,
        scores: Mapping[str, float],
        by_merges: bool,
        user_pieces: Collection[str] = (),
    ) -> None:
        super().__init__(scores, by_merges, user_pieces)
        piece_ids = {
            piece: piece_id for piece_id, piece in enumerate(["", *self._scores])
        }
        self._piece_scores = np.array(
            [self._unknown_score, *self._scores.values()], float
        )
        self._piece_lengths = np.array([1, *map(len, self._scores)])
        self._merges = _MergeTable(self._scores, piece_ids) if by_merges else None
        edges = {
            state << _CHARACTER_BITS | ord(character): child
            for state, transitions in enumerate(self._moves)
            for character, child in transitions.items()
        }
        # A failed lookup returns -1, which selects the root state appended at the end.
        self._edges = pd.Index(list(edges), np.int64)
        self._children = np.array([*edges.values(), 0])
        self._failures = np.array(self._failure)
        self._longest_output = np.array(
            [piece_ids[output[0]] if output else _NO_PIECE for output in self._outputs]
        )
        self._output_links = np.full(len(piece_ids), _NO_PIECE)
        terminal_states = np.fromiter(self._piece_at, np.int64)
        self._output_links[self._longest_output[terminal_states]] = (
            self._longest_output[self._failures[terminal_states]]
        )

    def split_all(
        self, words: list[str], min_batch_size: int = MIN_VECTORIZED_WORDS
    ) -> pa.ListArray:
        """Return the pieces of each word. Unusually long words and those with a frozen piece fall back to ``split``."""
        text = "".join(words)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        offsets = lengths_to_offsets(lengths)
        longest_first = np.argsort(-lengths)
        use_fallback = lengths > (
            lengths[longest_first[min_batch_size - 1]]
            if len(words) >= min_batch_size
            else 0
        )
        if self._frozen:
            use_fallback |= np.fromiter(
                map(bool, map(self._frozen.search, words)), bool, len(words)
            )

        is_boundary = np.zeros(len(text) + 1, bool)
        is_boundary[offsets] = True
        batch_indices = longest_first[~use_fallback[longest_first]]
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        is_boundary[
            self._piece_ends(
                code_points, offsets[batch_indices], lengths[batch_indices]
            )
        ] = True
        for word_idx in np.flatnonzero(use_fallback):
            is_boundary[
                offsets[word_idx]
                + np.cumsum([len(piece) for piece in self.split(words[word_idx])])
            ] = True

        data = text.encode()
        boundaries = np.flatnonzero(is_boundary)
        is_char_start = np.append(np.frombuffer(data, np.uint8) & 0xC0 != 0x80, True)
        byte_offsets = np.flatnonzero(is_char_start)[boundaries].astype(np.int32)
        pieces = pa.StringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(byte_offsets), pa.py_buffer(data)
        )
        return pa.ListArray.from_arrays(np.searchsorted(boundaries, offsets), pieces)

    def _piece_ends(
        self, code_points: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the end offsets in ``code_points`` of the best paths' pieces. Words must be sorted longest first."""
        # Each word has one lattice node before its first character and one after every character.
        start_nodes = lengths_to_offsets(lengths + 1)[:-1]
        n_nodes = lengths.sum() + len(lengths)
        best_scores = np.full(n_nodes, -np.inf)
        last_pieces = np.full(n_nodes, _NO_PIECE)
        best_scores[start_nodes] = 0
        states = np.zeros(len(starts), np.int64)
        for step, active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
        ):
            states = self._advance(states[:active], code_points[starts[:active] + step])
            self._relax(
                best_scores,
                last_pieces,
                start_nodes[:active] + step + 1,
                self._longest_output[states],
            )

        ends, remaining = [starts], lengths
        while (active := np.flatnonzero(remaining)).size:
            starts = starts[active]
            start_nodes = start_nodes[active]
            remaining = remaining[active]
            ends.append(starts + remaining)
            remaining = (
                remaining - self._piece_lengths[last_pieces[start_nodes + remaining]]
            )
        return np.concatenate(ends)

    def _advance(self, states: np.ndarray, code_points: np.ndarray) -> np.ndarray:
        """Return each word's state after its next character, following failure links when no transition exists."""
        next_states = np.empty_like(states)
        pending = np.arange(len(states))
        while pending.size:
            edges = self._edges.get_indexer(
                states << _CHARACTER_BITS | code_points[pending]
            )
            next_states[pending] = self._children[edges]
            unmatched = np.flatnonzero((edges < 0) & (states > 0))
            pending = pending[unmatched]
            states = self._failures[states[unmatched]]
        return next_states

    def _relax(
        self,
        best_scores: np.ndarray,
        last_pieces: np.ndarray,
        nodes: np.ndarray,
        pieces: np.ndarray,
    ) -> None:
        """Update the best paths to ``nodes`` in place, trying each piece on the output link chains from ``pieces``."""
        unknown_nodes = nodes[pieces == _NO_PIECE]
        best_scores[unknown_nodes] = (
            best_scores[unknown_nodes - 1] + self._unknown_score
        )
        while (active := np.flatnonzero(pieces != _NO_PIECE)).size:
            nodes, pieces = nodes[active], pieces[active]
            prev_nodes = nodes - self._piece_lengths[pieces]
            candidate_scores = best_scores[prev_nodes] + self._piece_scores[pieces]
            improved = candidate_scores > best_scores[nodes]
            suffix_pieces = self._output_links[pieces]
            if self._merges:
                improved &= self._merges.stay_apart(last_pieces[prev_nodes], pieces)
                suffix_pieces[improved] = _NO_PIECE
            best_scores[nodes[improved]], last_pieces[nodes[improved]] = (
                candidate_scores[improved],
                pieces[improved],
            )
            pieces = suffix_pieces


class _MergeTable:
    """Lookup table of the merge stages that build each piece of a BPE vocabulary from its characters."""

    def __init__(self, scores: Mapping[str, float], numbers: Mapping[str, int]) -> None:
        first_stages = [0]
        is_formed = [False]
        first_symbols = [0]
        last_symbols = [0]
        next_scores = [-np.inf]
        for piece in scores:
            first_stages.append(len(next_scores))
            for symbols, score in iter_bpe_merges(piece, scores):
                first_symbols.append(numbers[symbols[0]])
                last_symbols.append(numbers[symbols[-1]])
                next_scores.append(score)
            is_formed.append(symbols == [piece])
        self._first_stage, self._is_formed, self._next_score = map(
            np.array, (first_stages, is_formed, next_scores)
        )
        self._first_symbol = np.array(first_symbols)
        self._last_symbol = np.array(last_symbols)
        merge_scores = {
            numbers[piece[:split_at]] << 32 | numbers[piece[split_at:]]: score
            for piece, score in scores.items()
            for split_at in range(1, len(piece))
            if piece[:split_at] in numbers and piece[split_at:] in numbers
        }
        self._joins = pd.Index(list(merge_scores), np.int64)
        self._join_scores = np.array([*merge_scores.values(), -np.inf])

    def stay_apart(
        self, left_pieces: np.ndarray, right_pieces: np.ndarray
    ) -> np.ndarray:
        """Check for each pair that both pieces fully form without a cross-boundary merge ever taking priority."""
        is_compatible = self._is_formed[right_pieces]
        pairs = np.arange(len(is_compatible))
        left = self._first_stage[left_pieces]
        right = self._first_stage[right_pieces]
        while pairs.size:
            left_score = self._next_score[left]
            right_score = self._next_score[right]
            boundary_key = self._last_symbol[left] << 32 | self._first_symbol[right]
            boundary_score = self._join_scores[self._joins.get_indexer(boundary_key)]
            merges_across = (boundary_score > left_score) & (
                boundary_score >= right_score
            )
            is_compatible[pairs[merges_across]] = False
            active = np.flatnonzero(
                ~merges_across & (np.maximum(left_score, right_score) > -np.inf)
            )
            advance_left = (left_score >= right_score)[active]
            pairs = pairs[active]
            left = left[active] + advance_left
            right = right[active] + ~advance_left
        return is_compatible
