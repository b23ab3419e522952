"""Vectorized word tokenization for batches of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from playledger.llm.arrays import lengths_to_offsets, to_utf8_buffer

_LETTER, _SEPARATOR, _STOP = range(3)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded tokens of a batch of texts, in their original order.

    For each token, ``numbers`` holds its index in ``vocabulary``, ``rows`` holds the row index of its text,
    and ``opens`` flags whether it starts that text or follows a stop character.
    """

    vocabulary: pa.Array
    numbers: np.ndarray
    rows: np.ndarray
    opens: np.ndarray


def split_words(
    texts: pa.Array, separators: bytes, stop_chars: bytes = b""
) -> TokenizedTexts:
    """Lowercase ASCII letters and split on the ASCII characters in ``separators`` and ``stop_chars``."""
    data, offsets = to_utf8_buffer(pc.ascii_lower(texts))
    data = data.tobytes()
    class_table = bytes(
        _STOP if byte in stop_chars else _SEPARATOR if byte in separators else _LETTER
        for byte in range(256)
    )
    byte_classes = np.frombuffer(data.translate(class_table), np.uint8)
    is_letter = byte_classes == _LETTER

    # True where a byte belongs to the same word as the previous byte.
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_letter[:-1] & is_letter[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_letter & ~continues_word[:-1])
    lengths = np.flatnonzero(is_letter & ~continues_word[1:]) + 1 - starts

    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(lengths)),
        pa.py_buffer(data.translate(None, separators + stop_chars)),
    ]
    words = pa.Array.from_buffers(
        pa.large_string(), len(starts), buffers
    ).dictionary_encode()
    first_word_indices = np.searchsorted(starts, offsets)
    is_segment_start = np.zeros(len(starts) + 1, bool)
    is_segment_start[first_word_indices] = True
    is_segment_start[np.searchsorted(starts, np.flatnonzero(byte_classes == _STOP))] = (
        True
    )
    row_indices = np.repeat(
        np.arange(len(texts), dtype=np.int32), np.diff(first_word_indices)
    )
    return TokenizedTexts(
        words.dictionary.cast(pa.string()),
        words.indices.to_numpy(),
        row_indices,
        is_segment_start[:-1],
    )
