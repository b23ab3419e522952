import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from playledger.llm.memo import resolve_tokenizer_path
from playledger.llm.queries import BYTE_TOKENIZER_FILE, packed_tokens, read_table
from playledger.llm.simple8b import IDS_PER_BLOCK, ESCAPE_THRESHOLD, pack, unpack
from playledger.llm.token_files import read_token_files, text_encoder, write_token_files
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text

ROWS = [
    *((-3 * i, text) for i, text in enumerate(EDGE_CASE_TEXTS)),
    *((2**40 - i, generate_text(i, 300)) for i in range(40)),
    (None, "no id"),
    (7, "twice"),
    (7, "twice"),
    (7, "another"),
    (8, generate_text(0, 50_000)),
]


def reference_encoding(rows, end_id=2):
    """Yield the expected (doc_id, start, n_tokens, ids) tuples, tokenizing each text in a single call."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_TOKENIZER_FILE))
    start = 0
    for doc_id, text in sorted(
        rows, key=lambda row: (row[0] is not None, row[0], row[1] or "")
    ):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        yield doc_id, start, len(ids), np.array(ids, "<u4").tobytes()
        start += len(ids)


def collect_token_rows(spark, folder, *token_range):
    return sorted(
        map(tuple, read_token_files(spark, str(folder), *token_range).collect()),
        key=lambda row: row[1],
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("tokens") / "with a space"
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    write_token_files(
        documents(session, ROWS),
        str(output_dir),
        resolve_tokenizer_path(BYTE_TOKENIZER_FILE),
        end_id=2**32 - 1,
    )
    return output_dir


def test_pack_matches_hand_computed_words():
    packed = pack(np.array([4094, 0, 1, 50_000, 2, 4095], np.uint32))
    assert packed.words.tolist() == [
        11 << 60 | 3 << 48 | 0 << 36 | 2 << 24 | 1 << 12 | 4095,
        15 << 60 | 4096,
    ]
    assert packed.escapes.tolist() == [50_000 - ESCAPE_THRESHOLD]
    assert packed.block_offsets.tolist() == [[0, 0], [2, 1]]
    assert (pack(np.full(240 + 120 + 60, 2**63, np.uint64)).words >> 60).tolist() == [
        0,
        1,
        2,
    ]


@pytest.mark.parametrize(
    "count",
    [0, 1, IDS_PER_BLOCK - 1, IDS_PER_BLOCK, IDS_PER_BLOCK + 1, 30 * IDS_PER_BLOCK],
)
def test_pack_round_trips_any_range_and_bit_width(count):
    rng = np.random.default_rng(count)
    shifts = np.repeat(
        rng.choice([0, 3, 20, *range(47, 64)], count), rng.integers(1, 300, count)
    )[:count]
    ids = rng.integers(0, 2**64, count, np.uint64) >> shifts.astype(np.uint64)
    packed = pack(ids)
    assert np.array_equal(unpack(packed), ids)
    for start, stop in np.sort(rng.integers(0, count + 1, (20, 2))):
        assert np.array_equal(unpack(packed, start, stop), ids[start:stop])


@pytest.mark.parametrize("name", [BYTE_TOKENIZER_FILE, "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(name):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    encoder = text_encoder(
        Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8")
    )
    fragments = st.sampled_from(
        [*"ab1.,)é日🎲   \n\t\x1c\x85\xa0  　", "'s", "the", "<|endoftext|>"]
    )

    @settings(max_examples=300, deadline=None, derandomize=True, database=None)
    @given(
        st.lists(st.lists(fragments, max_size=30).map("".join), min_size=1, max_size=4)
    )
    def assert_encodings_match(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert encoder.encode(pa.array(texts)).to_pylist() == expected

    assert_encodings_match()


def test_edge_case_rows_round_trip_in_order(spark, folder):
    assert len(list(folder.glob("*.s8b"))) > 1
    assert collect_token_rows(spark, folder) == list(
        reference_encoding(ROWS, 2**32 - 1)
    )


def test_reads_token_range(spark, folder):
    expected = list(reference_encoding(ROWS, 2**32 - 1))[20:31]
    assert (
        collect_token_rows(spark, folder, expected[0][1], expected[-1][1] + 1)
        == expected
    )


def test_reads_file_with_multiple_frames(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    docs_df = session.range(9).selectExpr(
        "id as doc_id", "repeat(' internationally', 80000) as text"
    )
    assert (
        write_token_files(
            docs_df, str(tmp_path), resolve_tokenizer_path(BYTE_TOKENIZER_FILE), 2
        ).count()
        == 1
    )
    expected = [(doc_id, doc_id * 80_001, 80_001) for doc_id in range(9)]
    assert [row[:3] for row in collect_token_rows(spark, tmp_path)] == expected
    assert [
        row[:3] for row in collect_token_rows(spark, tmp_path, 6 * 80_001 + 1)
    ] == expected[7:]


def test_write_rejects_non_empty_directory(spark, folder):
    with pytest.raises(FileExistsError):
        write_token_files(
            documents(spark, []),
            str(folder),
            resolve_tokenizer_path(BYTE_TOKENIZER_FILE),
            2,
        )


def test_corrupt_file_fails_checksum(spark, tmp_path):
    write_token_files(
        documents(spark, [(1, generate_text(1, 50))]),
        str(tmp_path),
        resolve_tokenizer_path(BYTE_TOKENIZER_FILE),
        2,
    )
    (file,) = tmp_path.glob("*.s8b")
    # Truncate the file to simulate corruption.
    file.write_bytes(file.read_bytes()[:-9])
    with pytest.raises(Exception, match="fails its checksum"):
        collect_token_rows(spark, tmp_path)


def test_empty_input_returns_no_rows(spark, tmp_path):
    write_token_files(
        documents(spark, []),
        str(tmp_path),
        resolve_tokenizer_path(BYTE_TOKENIZER_FILE),
        2,
    )
    assert collect_token_rows(spark, tmp_path) == []


def test_packed_tokens_match_reference_on_sample_data(spark, data_root):
    rows = read_table(spark, f"{data_root}/sf0.001").select("doc_id", "text").collect()
    expected = [
        (*metadata, zlib.crc32(ids)) for *metadata, ids in reference_encoding(rows)
    ]
    assert (
        sorted(map(tuple, packed_tokens(spark, f"{data_root}/sf0.001").collect()))
        == expected
    )
