"""Word-level tokenization cache. Most words in a corpus repeat, and a lookup is far cheaper than tokenizing again."""

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from playledger.llm.arrays import batch_slices, strings_to_list, to_utf8_buffer

# Each slice requires a full scan of the cache, so slices are larger here than elsewhere.
CACHE_SLICE_BYTES = 4 << 20
CACHE_CAPACITY_BYTES = 64 << 20

_WORD_BATCH_SIZE = 4096
_TOKEN_IDS_TYPE = pa.list_(pa.int32())


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class WordEncodingCache:
    """Encodes texts word by word and caches the token ids. The cache is cleared when it exceeds ``capacity`` bytes.

    ``find_boundaries`` returns the UTF-8 byte offsets at which a text can be split without changing its ids.
    ``encode_words`` is called with at most ``batch_size`` uncached words at a time.
    """

    def __init__(
        self,
        find_boundaries: Callable[[np.ndarray], np.ndarray],
        encode_words: Callable[[list[str]], list[list[int]] | pa.ListArray],
        capacity: int = CACHE_CAPACITY_BYTES,
        batch_size: int = _WORD_BATCH_SIZE,
    ) -> None:
        self._find_cuts = find_boundaries
        self._encode_words = encode_words
        self._capacity = capacity
        self._at_once = batch_size
        self._forget()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = to_utf8_buffer(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = is_boundary[self._find_cuts(data)] = True
        boundaries = np.flatnonzero(is_boundary).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        words = words.dictionary_encode()
        cache_indices = self._remember(words.dictionary)
        ids = self._ids.take(cache_indices[words.indices.to_numpy()])
        if self._words.nbytes + self._ids.nbytes > self._capacity:
            self._forget()
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.searchsorted(boundaries, offsets)), ids.values
        )

    def _remember(self, distinct_words: pa.Array) -> np.ndarray:
        """Encode and cache any new words, and return the cache index of every input word."""
        matches = pc.index_in(self._words, value_set=distinct_words)
        cache_indices = np.full(len(distinct_words), -1, np.int32)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        missing = np.flatnonzero(cache_indices < 0)
        cache_indices[missing] = len(self._words) + np.arange(len(missing))
        new_words = distinct_words.take(missing)
        ids = [
            pa.array(
                self._encode_words(strings_to_list(new_words[batch])), _TOKEN_IDS_TYPE
            )
            for batch in batch_slices(len(new_words), self._at_once)
        ]
        self._words, self._ids = pa.concat_arrays(
            [self._words, new_words]
        ), pa.concat_arrays([self._ids, *ids])
        return cache_indices

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array(
            [], _TOKEN_IDS_TYPE
        )
