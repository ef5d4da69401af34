"""Token ids match the reference tokenizer and round-trip through token files unchanged."""

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from demandcast.llm import queries, tokenizing
from demandcast.llm.execution import store
from demandcast.llm.planes import (
    BIT_PLANES,
    BYTE_PLANES,
    ID_DTYPE,
    PlaneReader,
    PlaneWriter,
)
from demandcast.llm.token_files import read_token_files, write_token_files
from demandcast.llm.tokenizing import Encoder, Vocabulary
from tests.llm.corpora import (
    to_multiset,
    make_edge_case_documents,
    generate_text,
    read_rows,
)


@pytest.fixture(scope="module")
def encoder(vocabulary) -> Encoder:
    return Encoder(vocabulary)


def encode_texts(encoder: Encoder, texts: list) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [text_ids.tolist() for text_ids in np.split(ids, offsets[1:])[:-1]]


def build_byte_plane_file(ids: np.ndarray, ids_per_block: int, planes: int) -> bytes:
    stream = pa.BufferOutputStream()
    writer = PlaneWriter(stream, ids_per_block, planes)
    for chunk in np.array_split(ids, 3):
        writer.append(chunk)
    writer.finish()
    return stream.getvalue().to_pybytes()


def test_query_matches_reference_tokenizer(spark, corpus, plain_ids):
    rows = queries.token_file_digests(spark, corpus).collect()
    rows.sort(key=lambda row: row.start)
    assert [row.start for row in rows] == np.cumsum([0, *(r.n_tokens for r in rows)])[
        :-1
    ].tolist()
    sort_keys = [(row.doc_id is None, row.doc_id or 0) for row in rows]
    assert sort_keys == sorted(sort_keys)
    documents = read_rows(corpus, "documents", "doc_id", "text")
    encoded_docs = [
        (doc_id, np.array(plain_ids(text), ID_DTYPE)) for doc_id, text in documents
    ]
    expected = Counter(
        (doc_id, len(ids), zlib.crc32(ids)) for doc_id, ids in encoded_docs
    )
    assert (
        Counter((row.doc_id, row.n_tokens, row.ids_crc32) for row in rows) == expected
    )


def test_bit_plane_directory_ignores_orphan_files_and_rejects_overwrite(
    spark, odd_table, vocabulary, plain_ids, tmp_path
):
    output_dir = tmp_path / "token ids"
    documents_df = odd_table("documents")
    write_token_files(
        documents_df, str(output_dir), vocabulary, block_ids=999, bit_planes=True
    )
    (output_dir / "ids" / "00000000-lost-attempt.planes").write_bytes(b"half a file")
    expected = [
        (row[0], np.array(plain_ids(row[1]), ID_DTYPE).tobytes())
        for row in make_edge_case_documents()
    ]
    assert to_multiset(
        read_token_files(spark, str(output_dir)), "doc_id", "ids"
    ) == Counter(expected)
    with pytest.raises(AnalysisException):
        write_token_files(documents_df, str(output_dir), vocabulary)


def test_heavily_duplicated_row_is_spread_across_files(
    spark, vocabulary, plain_ids, tmp_path
):
    df = spark.range(0, 3000, numPartitions=12).selectExpr(
        "7L AS doc_id", "'two words' AS text"
    )
    documents_df = store(df, "repeats")
    output_dir = str(tmp_path / "ids")
    write_token_files(documents_df, output_dir, vocabulary, input_bytes_per_file=1000)
    ids = np.array(plain_ids("two words"), ID_DTYPE)
    expected = [(7, i * len(ids), ids.tobytes()) for i in range(3000)]
    assert to_multiset(
        read_token_files(spark, output_dir), "doc_id", "start", "ids"
    ) == Counter(expected)
    assert (
        spark.read.parquet(f"{output_dir}/files").count()
        > documents_df.rdd.getNumPartitions() / 2
    )


@settings(deadline=None)
@given(st.lists(st.none() | st.text() | st.text("aZΣİ's1. \n\xa0́가"), max_size=4))
def test_per_word_encoding_matches_full_text_encoding(encoder, plain_ids, texts):
    assert encode_texts(encoder, texts) == [plain_ids(text) for text in texts]


def test_words_are_encoded_when_cache_is_full(vocabulary, plain_ids, monkeypatch):
    monkeypatch.setattr(tokenizing, "MAX_REMEMBERED_WORDS", 50)
    encoder = Encoder(vocabulary)
    for text in (generate_text(seed, 2000) for seed in range(3)):
        assert encode_texts(encoder, [text]) == [plain_ids(text)]


def test_whitespace_preserving_tokenizer_receives_full_texts():
    encoder = Encoder(Vocabulary.load("byte_bpe_50k.json", 70_000))
    extra_space_ids, single_space_ids, null_text_ids = encode_texts(
        encoder, ["a  b\n", "a b", None]
    )
    assert extra_space_ids != single_space_ids and null_text_ids == [70_000]


@pytest.mark.parametrize("planes", [BYTE_PLANES, BIT_PLANES])
@pytest.mark.parametrize("count", [0, 1, 100, 1003])
def test_range_reads_return_written_ids(planes, count):
    ids = np.random.default_rng(count).integers(1 << 32, size=count).astype(ID_DTYPE)
    reader = PlaneReader(pa.BufferReader(build_byte_plane_file(ids, 100, planes)))
    for start, end in ((0, count), (count // 3, count // 2), (count, count)):
        assert (reader.read(start, end - start) == ids[start:end]).all()
    with pytest.raises(ValueError):
        reader.read(count, 1)


def test_plane_files_compress_and_detect_corruption():
    ids = np.random.default_rng(0).integers(1000, size=50_000).astype(ID_DTYPE)
    data = build_byte_plane_file(ids, 1 << 14, BYTE_PLANES)
    assert len(data) < 0.4 * ids.nbytes
    # Both files are deliberately corrupted: one is truncated, the other has a flipped bit.
    with pytest.raises(ValueError, match="not a complete"):
        PlaneReader(pa.BufferReader(data[:-1]))
    with pytest.raises(zstandard.ZstdError):
        PlaneReader(
            pa.BufferReader(data[:50] + bytes([data[50] ^ 1]) + data[51:])
        ).read(0, 1)
