"""Single-pass segmentation of a word into its highest-scoring sequence of vocabulary pieces.

An Aho-Corasick automaton scans the word. After each character, its output links enumerate the pieces
ending at that position, and each match updates the position's best score, as in the Viterbi algorithm.
"""

import math
import re
from collections import deque
from collections.abc import Collection, Iterator, Mapping
from functools import lru_cache
from itertools import pairwise

# Penalty that SentencePiece subtracts from the minimum score for an out-of-vocabulary character.
UNKNOWN_PENALTY = 10.0
# Unigram score of a user-defined piece, per byte after the first. Learned scores are negative.
USER_PIECE_BONUS = 0.1

_PAIR_CACHE_SIZE = 1 << 18


class PieceLattice:
    """Segments words using the ``scores`` of a vocabulary's pieces.

    In a unigram vocabulary the scores are log-probabilities, and the best path is the encoding. In a
    BPE vocabulary they only rank merges, so with ``by_merges`` two pieces may be adjacent only if BPE
    encodes their concatenation as those same two pieces. This leaves exactly one valid path, the BPE
    encoding of the whole word: the first merge across a piece boundary would also occur in that pair alone.

    ``user_pieces``, such as chat template markers, have no learned score. In a unigram vocabulary they
    outscore learned pieces. In a BPE vocabulary their leftmost-longest matches are excluded from merging.
    """

    def __init__(
        self,
        scores: Mapping[str, float],
        by_merges: bool,
        user_pieces: Collection[str] = (),
    ) -> None:
        self._scores, self._frozen = dict(scores), None
        if not by_merges:
            self._scores |= {
                piece: USER_PIECE_BONUS * (len(piece.encode()) - 1)
                for piece in user_pieces
            }
        elif user_pieces:
            longest_first = sorted(user_pieces, key=len, reverse=True)
            self._frozen = re.compile(f"({'|'.join(map(re.escape, longest_first))})")
        self._by_merges = by_merges
        self._unknown_score = min(scores.values(), default=0.0) - UNKNOWN_PENALTY
        self._scores = (
            dict.fromkeys("".join(self._scores), self._unknown_score) | self._scores
        )
        self._stay_apart = lru_cache(_PAIR_CACHE_SIZE)(self._merge_apart)
        self._build_trie()
        self._link_suffixes()

    def split(self, word: str) -> list[str]:
        """Split ``word`` into pieces. Unknown characters become their own pieces. Ties prefer the longer last piece."""
        if self._frozen is None:
            return self._best_path(word)
        prefix, *rest = self._frozen.split(word)
        pieces = self._best_path(prefix)
        for user_piece, segment in zip(rest[::2], rest[1::2]):
            pieces += [user_piece, *self._best_path(segment)]
        return pieces

    def _best_path(self, word: str) -> list[str]:
        transitions = self._moves
        failure = self._failure
        outputs = self._outputs
        is_valid_pair = self._stay_apart
        by_merges, neg_inf = self._by_merges, -math.inf
        path_scores, last_pieces, state = [0.0], [""], 0
        for character in word:
            while (next_state := transitions[state].get(character)) is None and state:
                state = failure[state]
            state = next_state or 0
            best_score = neg_inf
            best_piece = character
            output = outputs[state]
            while output:
                piece, neg_length, score, output = output
                if by_merges and not is_valid_pair(last_pieces[neg_length], piece):
                    continue
                if path_scores[neg_length] + score > best_score:
                    best_score = path_scores[neg_length] + score
                    best_piece = piece
                if by_merges:
                    break
            if best_score == neg_inf:
                best_score = path_scores[-1] + self._unknown_score
            path_scores.append(best_score)
            last_pieces.append(best_piece)
        pieces, end = [], len(word)
        while end:
            pieces.append(last_pieces[end])
            end -= len(last_pieces[end])
        return pieces[::-1]

    def _build_trie(self) -> None:
        self._moves: list[dict[str, int]] = [{}]
        self._piece_at: dict[int, str] = {}
        for piece in self._scores:
            state = 0
            for character in piece:
                state = self._moves[state].setdefault(character, len(self._moves))
                if state == len(self._moves):
                    self._moves.append({})
            self._piece_at[state] = piece

    def _link_suffixes(self) -> None:
        """Build each state's failure link and its outputs, a linked list of (piece, -length, score, output link)."""
        self._failure = [0] * len(self._moves)
        self._outputs: list[tuple | None] = [None] * len(self._moves)
        queue = deque(self._moves[0].values())
        while queue:
            state = queue.popleft()
            piece = self._piece_at.get(state)
            output_link = self._outputs[self._failure[state]]
            self._outputs[state] = (
                (piece, -len(piece), self._scores[piece], output_link)
                if piece
                else output_link
            )
            for character, child in self._moves[state].items():
                suffix = self._failure[state]
                while suffix and character not in self._moves[suffix]:
                    suffix = self._failure[suffix]
                self._failure[child] = self._moves[suffix].get(character, 0)
                queue.append(child)

    def _merge_apart(self, left: str, right: str) -> bool:
        """Return whether BPE encodes ``left + right`` as exactly these pieces."""
        *_, (symbols, _) = iter_bpe_merges(left + right, self._scores)
        return symbols == ([left, right] if left else [right])


def iter_bpe_merges(
    text: str, scores: Mapping[str, float]
) -> Iterator[tuple[list[str], float]]:
    """Apply BPE merges to the characters of ``text``, highest score first and leftmost on ties.

    Yields the symbols at each step with the score of the next merge, or negative infinity when none remain.
    """
    symbols = list(text)
    while True:
        pair_scores = [
            scores.get(first + second, -math.inf) for first, second in pairwise(symbols)
        ]
        best_score = max(pair_scores, default=-math.inf)
        yield symbols, best_score
        if best_score == -math.inf:
            return
        index = pair_scores.index(best_score)
        symbols = [
            *symbols[:index],
            symbols[index] + symbols[index + 1],
            *symbols[index + 2 :],
        ]
