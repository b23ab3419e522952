"""Simple-8b encoding of unsigned integers (Anh and Moffat, "Index compression using 64-bit words", 2010).

The top four bits of a word select how many equal-width slots the other sixty bits hold. A slot stores an id
plus one, or zero as an escape code, in which case the id is stored in a separate escape list. This keeps a
rare large id from widening the neighbouring slots, and allows ids wider than sixty bits.

Words never cross a block boundary, and the offsets of each block's first word and first escape are recorded.
This allows packing to be vectorized across blocks, and any block to be unpacked independently.
"""

from typing import NamedTuple

import numpy as np

from playledger.llm.arrays import lengths_to_offsets

# Number of slots per word and slot width in bits, indexed by selector.
SLOTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = (0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60)

IDS_PER_BLOCK = 1024
# The smallest id that is escaped. Smaller ids fit at least four to a word.
ESCAPE_THRESHOLD = (1 << 15) - 1

# A width too large for any slot, inserted after each block to mark the boundary.
_BOUNDARY_SENTINEL = 255


class PackedBlocks(NamedTuple):
    count: int
    words: np.ndarray
    escapes: np.ndarray
    # Offsets into ``words`` and ``escapes`` for each block, plus a final row with the end offsets.
    block_offsets: np.ndarray


def block_count(id_count: int) -> int:
    return -(-id_count // IDS_PER_BLOCK)


def pack(ids: np.ndarray) -> PackedBlocks:
    """Pack non-negative ids greedily, fitting as many as possible into each word."""
    escape_indices = np.flatnonzero(ids >= ESCAPE_THRESHOLD)
    escape_values = ids[escape_indices] - ESCAPE_THRESHOLD
    codes = ids.astype(np.uint16) + np.uint16(1)
    codes[escape_indices] = 0

    block_bounds = np.minimum(
        np.arange(block_count(len(ids)) + 1) * IDS_PER_BLOCK, len(ids)
    )
    widths = np.insert(
        np.frexp(codes.astype(np.float32))[1].astype(np.uint8),
        block_bounds[1:],
        _BOUNDARY_SENTINEL,
    )
    codes = np.insert(codes, block_bounds[1:], 0)
    padded_bounds = block_bounds + np.arange(len(block_bounds))
    best_selectors = _densest_selectors(widths)
    is_word_start = np.zeros(len(codes), bool)
    cursors = padded_bounds[:-1]
    while cursors.size:
        is_word_start[cursors] = True
        cursors = cursors + SLOTS[best_selectors[cursors]]
        cursors = cursors[widths[cursors] != _BOUNDARY_SENTINEL]

    word_starts = np.flatnonzero(is_word_start)
    selectors = best_selectors[word_starts]
    words = np.empty(len(word_starts), np.uint64)
    for selector, word_indices in _group_by_selector(selectors):
        group_words = np.full(len(word_indices), selector << 60, np.uint64)
        group_starts = word_starts[word_indices]
        for slot in range(SLOTS[selector]):
            group_words |= codes[group_starts + slot].astype(np.uint64) << (
                slot * WIDTHS[selector]
            )
        words[word_indices] = group_words
    block_offsets = np.stack(
        [
            np.searchsorted(word_starts, padded_bounds),
            np.searchsorted(escape_indices, block_bounds),
        ],
        axis=1,
    )
    return PackedBlocks(
        len(ids),
        words,
        escape_values.astype(np.min_scalar_type(escape_values.max(initial=0))),
        block_offsets,
    )


def unpack(packed: PackedBlocks, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Return the ids at positions ``[start, stop)``, decoding only the blocks that contain them."""
    stop = packed.count if stop is None else stop
    first_block = start // IDS_PER_BLOCK
    (first_word, first_escape), (end_word, end_escape) = packed.block_offsets[
        [first_block, block_count(stop)]
    ]
    words = packed.words[first_word:end_word]
    selectors = (words >> 60).astype(np.uint8)
    word_starts = lengths_to_offsets(SLOTS[selectors])
    codes = np.empty(word_starts[-1], np.uint64)
    for selector, word_indices in _group_by_selector(selectors):
        group_words = words[word_indices]
        group_starts = word_starts[word_indices]
        width = WIDTHS[selector]
        for slot in range(SLOTS[selector]):
            codes[group_starts + slot] = (group_words >> (slot * width)) & (
                (1 << width) - 1
            )
    escape_indices = np.flatnonzero(codes == 0)
    codes -= 1
    codes[escape_indices] = (
        packed.escapes[first_escape:end_escape].astype(np.uint64) + ESCAPE_THRESHOLD
    )
    return codes[
        start - first_block * IDS_PER_BLOCK : stop - first_block * IDS_PER_BLOCK
    ]


def _densest_selectors(widths: np.ndarray) -> np.ndarray:
    """For each position, return the selector with the most slots that the codes starting there can fill and fit in."""
    best_selectors = np.full(len(widths), len(SLOTS) - 1, np.uint8)
    max_widths = np.append(widths, np.full(SLOTS[0], _BOUNDARY_SENTINEL, np.uint8))
    for selector in reversed(range(len(SLOTS) - 1)):
        extra_slots = SLOTS[selector] - SLOTS[selector + 1]
        max_widths = np.maximum(max_widths[:-extra_slots], max_widths[extra_slots:])
        best_selectors -= max_widths[: len(widths)] <= WIDTHS[selector]
    return best_selectors


def _group_by_selector(selectors: np.ndarray) -> list[tuple[int, np.ndarray]]:
    return [
        (selector, np.flatnonzero(selectors == selector))
        for selector in np.flatnonzero(np.bincount(selectors)).tolist()
    ]
