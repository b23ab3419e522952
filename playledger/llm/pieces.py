"""SentencePiece encoding and decoding for unigram and BPE models.

Both run in a single pass with no shuffle. The model file is read on the driver and broadcast to the
executors. Each text is normalized by the model's own normalizer and segmented by a ``VectorizedLattice``.
"""

from collections.abc import Iterable, Iterator
from functools import cached_property, lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from playledger.llm.arrays import lengths_to_offsets, strings_to_list, to_utf8_buffer
from playledger.llm.memo import (
    CACHE_CAPACITY_BYTES,
    CACHE_SLICE_BYTES,
    WordEncodingCache,
)
from playledger.llm.stepped_lattice import VectorizedLattice
from playledger.llm.tasks import iter_text_slices, sanitize_text
from playledger.shipping import ship_library

SPACE_MARK = "\u2581"

# Half the default capacity, since the automaton and its cached merge checks use about as much memory again.
_CODEC_CACHE_BYTES = CACHE_CAPACITY_BYTES // 2
_LATTICE_BATCH_WORDS = 1 << 15
_Piece = ModelProto.SentencePiece
# Piece types that represent their literal text.
_LITERAL_PIECE_TYPES = (_Piece.NORMAL, _Piece.USER_DEFINED)


def encode_pieces(
    docs: DataFrame, model_file: str, best_split: bool = False
) -> DataFrame:
    """Encode each text and return ``doc_id``, ``ids``, ``n_tokens`` and ``round_trip``.

    The ids match SentencePiece's output without BOS and EOS; null or empty texts produce no ids.
    They can differ only for tied unigram paths, where SentencePiece's float32 sums may pick another path.
    ``round_trip`` indicates whether decoding the ids restores the text. It is false when encoding is lossy:
    because of normalization, an unknown character, or a literal U+2581 (SentencePiece's space marker)
    in the text.

    ``best_split`` adds ``best_ids``, the segmentation with the highest total score, with ties preferring the
    longer last piece. For a unigram model this equals ``ids``. For a BPE model it is an alternative
    tokenization of the same text, which greedy merging may miss.
    """
    model_broadcast = _broadcast_model(docs.sparkSession, model_file)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codec = _get_codec(model_broadcast.value)
            for row_slice in iter_text_slices(batch["text"], CACHE_SLICE_BYTES):
                texts = batch["text"][row_slice]
                normalized = codec.normalize(texts)
                ids = codec.model_ids(normalized)
                is_lossless = pc.equal(codec.decode(ids), texts.cast(pa.binary()))
                columns = {
                    "doc_id": batch["doc_id"][row_slice],
                    "ids": ids,
                    "round_trip": is_lossless,
                }
                if best_split:
                    columns["best_ids"] = codec.best_ids(normalized)
                yield pa.record_batch(columns)
                pa.default_memory_pool().release_unused()

    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
    extra_cols = ["best_ids"] if best_split else []
    schema = ", ".join(
        [
            "doc_id long, ids array<int>, round_trip boolean",
            *(f"{name} array<int>" for name in extra_cols),
        ]
    )
    n_tokens = F.size("ids").cast("long").alias("n_tokens")
    return texts.mapInArrow(encode, schema).select(
        "doc_id", "ids", n_tokens, "round_trip", *extra_cols
    )


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """Decode rows of ``doc_id`` and ``ids`` into ``doc_id`` and ``text``.

    A null array decodes to an empty string, and control ids are skipped. Null or out-of-vocabulary ids
    decode as the unknown piece. Byte pieces that are not valid UTF-8 become U+FFFD.
    """
    model_broadcast = _broadcast_model(encoded.sparkSession, model_file)

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        return _get_codec(model_broadcast.value).decode(ids)

    ids = F.coalesce(F.col("ids").cast("array<long>"), F.array())
    return encoded.select(
        "doc_id", sanitize_text(decode(ids).cast("string")).alias("text")
    )


class SentencePieceCodec:
    """Encodes and decodes Arrow arrays with a SentencePiece model."""

    def __init__(self, model_bytes: bytes) -> None:
        model = ModelProto.FromString(model_bytes)
        indexed_pieces = list(enumerate(model.pieces))
        self._normalizer = SentencePieceProcessor(model_proto=model_bytes)
        piece_to_id = {
            entry.piece: piece_id
            for piece_id, entry in indexed_pieces
            if entry.type in _LITERAL_PIECE_TYPES
        }
        byte_to_id = {
            _parse_byte_piece(entry): piece_id
            for piece_id, entry in indexed_pieces
            if entry.type == _Piece.BYTE
        }
        self._spellings = pa.array(list(piece_to_id), pa.string())
        self._unknown_id = self._normalizer.unk_id()
        self._ids = np.array([*piece_to_id.values(), self._unknown_id], np.int32)
        self._byte_ids = np.array(
            [byte_to_id[byte] for byte in sorted(byte_to_id)], np.int32
        )
        self._scores = {
            entry.piece: entry.score
            for entry in model.pieces
            if entry.type == _Piece.NORMAL
        }
        self._user_pieces = piece_to_id.keys() - self._scores.keys()
        self._by_merges = model.trainer_spec.model_type == TrainerSpec.BPE
        self._pieces_span_words = any(
            SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in piece_to_id
        )
        self._may_join = (
            _joinable_byte_pairs(piece_to_id) if byte_to_id else np.ones(1 << 16, bool)
        )
        self._memo = self._new_memo(self._by_merges)
        # A text's first piece drops the normalizer's dummy prefix; these variants fill the second half of the table.
        dummy_prefix = SPACE_MARK if model.normalizer_spec.add_dummy_prefix else ""
        surfaces = [
            _surface_bytes(model, entry, prefix)
            for prefix in ("", dummy_prefix)
            for entry in model.pieces
        ]
        self._surfaces = pa.array(surfaces, pa.binary())
        self._is_visible = np.array(
            [entry.type != _Piece.CONTROL for entry in model.pieces]
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return self.model_ids(self.normalize(texts))

    def normalize(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            [self._normalizer.normalize(text) for text in strings_to_list(texts)],
            pa.string(),
        )

    def model_ids(self, normalized: pa.Array) -> pa.ListArray:
        """Return the token ids that SentencePiece would produce."""
        return self._memo.encode(normalized)

    def best_ids(self, normalized: pa.Array) -> pa.ListArray:
        """Return the token ids of the highest-scoring segmentation, even if BPE merging would not produce it."""
        return self._best_memo.encode(normalized)

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        vocab_size = len(self._is_visible)
        offsets = ids.offsets.to_numpy() - ids.offsets[0].as_py()
        surface_ids = ids.flatten().fill_null(-1).to_numpy()
        surface_ids = np.where(
            (surface_ids >= 0) & (surface_ids < vocab_size),
            surface_ids,
            self._unknown_id,
        )
        visible_indices = np.flatnonzero(np.append(self._is_visible[surface_ids], True))
        first_visible = visible_indices[np.searchsorted(visible_indices, offsets[:-1])]
        surface_ids[first_visible[first_visible < offsets[1:]]] += vocab_size
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, self._surfaces.take(surface_ids)), b""
        )

    @cached_property
    def _best_memo(self) -> WordEncodingCache:
        return self._new_memo(by_merges=False) if self._by_merges else self._memo

    def _new_memo(self, by_merges: bool) -> WordEncodingCache:
        lattice = VectorizedLattice(self._scores, by_merges, self._user_pieces)
        return WordEncodingCache(
            self._cuts,
            lambda words: self._ids_of(lattice.split_all(words)),
            _CODEC_CACHE_BYTES,
            _LATTICE_BATCH_WORDS,
        )

    def _cuts(self, data: np.ndarray) -> np.ndarray:
        """Return the byte offsets that no piece can span."""
        is_boundary = ~self._may_join[data[:-1].astype(np.uint16) << 8 | data[1:]]
        return np.concatenate(
            [np.flatnonzero(is_boundary) + 1, self._word_starts(data)]
        )

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        """Return the start offset of each run of space markers, or no offsets if any piece spans multiple words."""
        if self._pieces_span_words:
            return np.empty(0, np.int64)
        first, second, third = SPACE_MARK.encode()
        marker_offsets = np.flatnonzero(data == first)
        marker_offsets = marker_offsets[
            (data[marker_offsets + 1] == second) & (data[marker_offsets + 2] == third)
        ]
        return marker_offsets[np.diff(marker_offsets, prepend=-4) > 3]

    def _ids_of(self, words: pa.ListArray) -> pa.ListArray:
        """Map each word's pieces to ids. Unknown characters use byte fallback if available, else one unknown id per run."""
        pieces = words.values
        word_offsets = words.offsets.to_numpy()
        vocab_indices = (
            pc.index_in(pieces, value_set=self._spellings).fill_null(-1).to_numpy()
        )
        is_unknown = vocab_indices < 0
        if self._byte_ids.size:
            counts = np.where(is_unknown, pc.binary_length(pieces).to_numpy(), 1)
            ids = np.repeat(self._ids[vocab_indices], counts)
            ids[np.repeat(is_unknown, counts)] = self._byte_ids[
                to_utf8_buffer(pieces.filter(is_unknown))[0]
            ]
        else:
            follows_unknown = np.append(False, is_unknown)
            follows_unknown[word_offsets] = False
            counts = np.where(is_unknown & follows_unknown[:-1], 0, 1)
            ids = np.repeat(self._ids[vocab_indices], counts)
        return pa.ListArray.from_arrays(lengths_to_offsets(counts)[word_offsets], ids)


@lru_cache(maxsize=1)
def _get_codec(model_bytes: bytes) -> SentencePieceCodec:
    """Return the worker's cached codec, so that its automaton and word cache are reused across tasks."""
    return SentencePieceCodec(model_bytes)


def _broadcast_model(spark: SparkSession, model_file: str) -> Broadcast:
    model_bytes = Path(model_file).read_bytes()
    model = ModelProto.FromString(model_bytes)
    if model.trainer_spec.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE):
        raise ValueError(f"{model_file} is neither a unigram nor a BPE model")
    if (
        any(entry.type == _Piece.UNUSED for entry in model.pieces)
        or model.trainer_spec.treat_whitespace_as_suffix
    ):
        raise ValueError(
            f"{model_file}: unused pieces and space suffixes are not supported"
        )
    ship_library(spark)
    return spark.sparkContext.broadcast(model_bytes)


def _joinable_byte_pairs(pieces: Iterable[str]) -> np.ndarray:
    """Return a lookup table of the byte pairs that can occur within a UTF-8 character or a piece."""
    is_joinable = np.zeros((256, 256), bool)
    is_joinable[:, 0x80:0xC0] = True
    for first, second in {
        pair for piece in pieces for pair in pairwise(piece.encode())
    }:
        is_joinable[first, second] = True
    return is_joinable.ravel()


def _parse_byte_piece(entry: _Piece) -> int:
    """Parse the value of a byte piece such as ``<0x0A>``."""
    return int(entry.piece[1:-1], 16)


def _surface_bytes(model: ModelProto, entry: _Piece, strip_prefix: str) -> bytes:
    match entry.type:
        case _Piece.BYTE:
            return bytes([_parse_byte_piece(entry)])
        case _Piece.CONTROL:
            return b""
        case _Piece.UNKNOWN:
            return model.trainer_spec.unk_surface.encode()
    return entry.piece.removeprefix(strip_prefix).replace(SPACE_MARK, " ").encode()
