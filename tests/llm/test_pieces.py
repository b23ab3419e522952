import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from playledger.llm.lattice import USER_PIECE_BONUS, PieceLattice
from playledger.llm.memo import WordEncodingCache, resolve_tokenizer_path
from playledger.llm.pieces import SentencePieceCodec, decode_pieces, encode_pieces
from playledger.llm.queries import SENTENCEPIECE_MODEL_FILE, piece_encodings, read_table
from playledger.llm.stepped_lattice import VectorizedLattice
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text

TEXTS_STRATEGY = st.lists(
    st.text(max_size=30) | st.text("theinsa .,é\n▁日", max_size=60),
    min_size=1,
    max_size=5,
)
# Synthetic special tokens that share a prefix, overlap each other and learned pieces, or contain a space.
SPECIAL_TOKENS = ["<turn>", "<turn>end", "n>e", "ngth2", "[日本]", "a b", "\n\n"]


def make_unigram(model):
    """Convert ``model`` to unigram in place, with synthetic scores that are exact in float32 and often tie."""
    model.trainer_spec.model_type = TrainerSpec.UNIGRAM
    for piece_id, entry in enumerate(model.pieces):
        entry.score = -1 - piece_id * 7919 % 23 / 2


def encode_with_special_tokens(model):
    """Add the special tokens to ``model`` and return our ids and SentencePiece's for texts that use them heavily."""
    for token in SPECIAL_TOKENS:
        score = USER_PIECE_BONUS * (len(token.replace(" ", "▁").encode()) - 1)
        model.pieces.add(
            piece=token.replace(" ", "▁"),
            score=score,
            type=ModelProto.SentencePiece.USER_DEFINED,
        )
    rng = random.Random(0)
    fragments = [
        *SPECIAL_TOKENS,
        "le",
        " ",
        "<",
        ">",
        "the",
        "ing",
        "\n",
        "日",
        "0",
        "turn",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(5000)]
    codec = SentencePieceCodec(model.SerializeToString())
    ids = codec.encode(pa.array(texts))
    assert [text.decode() for text in codec.decode(ids).to_pylist()] == texts
    return ids.to_pylist(), SentencePieceProcessor(
        model_proto=model.SerializeToString()
    ).encode(texts, num_threads=1)


@pytest.fixture(scope="module")
def model_file():
    return resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE)


@pytest.fixture(scope="module", params=["bpe", "unigram", "unigram without bytes"])
def codec_and_library(request, model_file):
    model = ModelProto.FromString(Path(model_file).read_bytes())
    if request.param != "bpe":
        make_unigram(model)
    if request.param == "unigram without bytes":
        model.trainer_spec.byte_fallback = False
        del model.pieces[3:259]
    model_bytes = model.SerializeToString()
    return SentencePieceCodec(model_bytes), SentencePieceProcessor(
        model_proto=model_bytes
    )


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(texts=TEXTS_STRATEGY)
def test_encode_and_decode_match_sentencepiece(codec_and_library, texts):
    codec, reference = codec_and_library
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == reference.encode(texts, num_threads=1)
    assert [text.decode() for text in codec.decode(ids).to_pylist()] == [
        reference.decode(row) for row in ids.to_pylist()
    ]


def test_lattice_finds_highest_scoring_segmentation():
    rng = random.Random(0)
    scores = {
        "".join(rng.choices("abc", k=rng.randint(1, 4))): -rng.randint(1, 9)
        for _ in range(80)
    }

    def compute_best_score(word):
        return max(
            (
                scores[piece] + compute_best_score(word[len(piece) :])
                for piece in scores
                if word.startswith(piece)
            ),
            default=0,
        )

    lattice = PieceLattice(scores, by_merges=False)
    for word in ("".join(rng.choices("abc", k=10)) for _ in range(40)):
        pieces = lattice.split(word)
        assert "".join(pieces) == word and sum(
            map(scores.get, pieces)
        ) == compute_best_score(word)


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(
    scores=st.dictionaries(
        st.text("abé", min_size=1, max_size=4), st.integers(-6, -1), max_size=30
    ),
    words=st.lists(st.text("aabbé日", max_size=14), max_size=12),
    by_merges=st.booleans(),
    user_pieces=st.sampled_from([(), ("b日",)]),
)
def test_vectorized_split_matches_per_word_split(scores, words, by_merges, user_pieces):
    lattice = VectorizedLattice(scores, by_merges, user_pieces)
    for min_batch_size in (1, 3):
        assert lattice.split_all(words, min_batch_size).to_pylist() == [
            lattice.split(word) for word in words
        ]


def test_many_uncached_words_and_a_very_long_word_match_sentencepiece(
    codec_and_library,
):
    codec, reference = codec_and_library
    rng = random.Random(0)
    fragments = [*"etaoinshrdlu   =é日ж\U0001f9ea", "ing", "the", "tion"]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(1000)] + [
        "ab" * 20_000
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == reference.encode(
        texts, num_threads=1
    )


def test_best_split_is_optimal_and_depends_on_model_scores(spark, model_file, tmp_path):
    words = [
        "unbelievable",
        "tokenizers",
        "weekends",
        "thermostat",
        "marmalade",
        "rollbacks",
    ]

    def score_all_splits(word, scores):
        """Return the score of every segmentation of ``word``."""
        prefixes = [
            word[:end] for end in range(1, len(word) + 1) if word[:end] in scores
        ]
        return (
            [
                scores[prefix] + suffix_score
                for prefix in prefixes
                for suffix_score in score_all_splits(word[len(prefix) :], scores)
            ]
            if word
            else [0]
        )

    def encode_and_check_splits(model, filename):
        (tmp_path / filename).write_bytes(model.SerializeToString())
        scores = {entry.piece: entry.score for entry in model.pieces}
        rows = encode_pieces(
            documents(spark, list(enumerate(words))),
            str(tmp_path / filename),
            best_split=True,
        ).collect()
        for row in rows:
            pieces = [model.pieces[piece_id].piece for piece_id in row.best_ids]
            word = f"▁{words[row.doc_id]}"
            assert "".join(pieces) == word and sum(map(scores.get, pieces)) == max(
                score_all_splits(word, scores)
            )
        assert any(row.best_ids != row.ids for row in rows)
        return {row.doc_id: row.best_ids for row in rows}

    model = ModelProto.FromString(Path(model_file).read_bytes())
    baseline = encode_and_check_splits(model, "given")
    for piece_id, entry in enumerate(model.pieces):
        entry.score = -1 - piece_id * 7919 % 101
    assert encode_and_check_splits(model, "rescored") != baseline


def test_cache_encodes_each_word_once_until_full():
    cache_misses = []

    def encode(words):
        cache_misses.extend(words)
        return [list(word.encode()) for word in words]

    cache = WordEncodingCache(
        lambda data: np.flatnonzero(data == 32), encode, capacity=200
    )
    for text in (" a b a", " b a", " " + "c" * 99, " a"):
        assert cache.encode(pa.array(["", text])).to_pylist() == [
            [],
            list(text.encode()),
        ]
    assert cache_misses == [" a", " b", " " + "c" * 99, " a"]


def test_edge_case_rows_round_trip(spark, model_file):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (50, "twice"),
        (50, "twice"),
        (51, generate_text(0, 200_000)),
    ]
    encoded = encode_pieces(documents(spark, rows), model_file, best_split=True).cache()
    reference = SentencePieceProcessor(model_file=model_file)
    assert encoded.count() == len(rows)
    for row in encoded.collect():
        assert row.ids == reference.encode(dict(rows)[row.doc_id] or "")
        assert row.round_trip and row.n_tokens == len(row.ids)
        assert reference.decode(row.best_ids) == reference.decode(row.ids)
    assert dict(decode_pieces(encoded, model_file).collect()) == {
        doc_id: text or "" for doc_id, text in rows
    }


def test_text_containing_whitespace_marker_is_reported_as_lossy(spark, model_file):
    assert (
        not encode_pieces(documents(spark, [(1, "a▁b")]), model_file).first().round_trip
    )


def test_decodes_edge_case_ids(spark, model_file):
    piece_id = SentencePieceProcessor(model_file=model_file).piece_to_id("▁the")
    rows = [
        (0, None),
        (1, []),
        (2, [1, piece_id, piece_id, 2]),
        (3, [None]),
        (4, [2**40, -1]),
        (5, [3 + 0xFF]),
    ]
    decoded = decode_pieces(
        spark.createDataFrame(rows, "doc_id long, ids array<long>"), model_file
    )
    assert dict(decoded.collect()) == {
        0: "",
        1: "",
        2: "the the",
        3: " ⁇ ",
        4: " ⁇  ⁇ ",
        5: "�",
    }


def test_empty_input_returns_no_rows(spark, model_file):
    assert (
        decode_pieces(
            encode_pieces(documents(spark, []), model_file), model_file
        ).collect()
        == []
    )


def test_user_defined_pieces_are_never_merged(model_file):
    actual, expected = encode_with_special_tokens(
        ModelProto.FromString(Path(model_file).read_bytes())
    )
    assert actual == expected


def test_unigram_path_scores_with_user_defined_pieces_match_sentencepiece(model_file):
    model = ModelProto.FromString(Path(model_file).read_bytes())
    make_unigram(model)
    encodings = encode_with_special_tokens(model)
    actual, expected = (
        [sum(model.pieces[piece_id].score for piece_id in ids) for ids in batch]
        for batch in encodings
    )
    assert actual == pytest.approx(expected, abs=1e-5)


def test_rejects_model_with_unused_pieces(spark, model_file, tmp_path):
    model = ModelProto.FromString(Path(model_file).read_bytes())
    model.pieces.add(piece="<mask>", type=ModelProto.SentencePiece.UNUSED)
    (tmp_path / "model").write_bytes(model.SerializeToString())
    with pytest.raises(ValueError, match="unused"):
        encode_pieces(documents(spark, []), str(tmp_path / "model"))


def test_sample_documents_match_sentencepiece(spark, data_root, model_file):
    texts = dict(
        read_table(spark, f"{data_root}/sf0.001").select("doc_id", "text").collect()
    )
    reference = SentencePieceProcessor(model_file=model_file)
    actual = (
        piece_encodings(spark, f"{data_root}/sf0.001")
        .filter("round_trip")
        .select("doc_id", "ids")
    )
    assert dict(actual.collect()) == {
        doc_id: reference.encode(text) for doc_id, text in texts.items()
    }
