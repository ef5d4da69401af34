"""Packed pieces contain each token once, fill their sequences and follow a valid Hilbert curve."""

import re
import zlib
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from demandcast.llm import queries
from demandcast.llm.packing import (
    assemble_sequences,
    hilbert_keys,
    pack_in_hilbert_order,
)
from demandcast.llm.planes import ID_DTYPE
from demandcast.runtime import create_small_df
from tests.llm.corpora import to_multiset, make_edge_case_documents, read_rows


def test_pieces_reconstruct_every_document_without_gaps(spark, corpus, plain_ids):
    pieces = queries.pack_documents(
        queries.read_table(spark, corpus, "documents")
    ).collect()
    pieces.sort(key=lambda piece: (piece.sequence_id, piece.offset))
    position, ids, actual = 0, [], Counter()
    for piece in pieces:
        assert (piece.sequence_id, piece.offset) == divmod(position, 2048)
        assert piece.start == len(ids) and 0 < piece.length <= 2048 - piece.offset
        assert (
            len(piece.ids) == 4 * piece.length
            and zlib.crc32(piece.ids) == piece.ids_crc32
        )
        position += piece.length
        ids += np.frombuffer(piece.ids, ID_DTYPE).tolist()
        if len(ids) == piece.doc_tokens:
            actual[piece.doc_id, tuple(ids)] += 1
            ids = []
    documents = read_rows(corpus, "documents", "doc_id", "text")
    assert actual == Counter(
        (doc_id, tuple(plain_ids(text))) for doc_id, text in documents
    )
    assert all(prev.curve_key <= curr.curve_key for prev, curr in pairwise(pieces))


def test_layout_is_independent_of_partitioning_and_extra_columns(
    spark, odd_table, odd_corpus
):
    pieces_df = queries.pack_documents(
        odd_table("documents").repartition(9, "source")
    ).drop("ids")
    assert to_multiset(pieces_df) == to_multiset(
        queries.packed_pieces(spark, odd_corpus)
    )


def test_only_last_assembled_sequence_is_padded(odd_table, vocabulary, plain_ids):
    pieces_df = pack_in_hilbert_order(odd_table("documents"), vocabulary, 500)
    sequences = sorted(assemble_sequences(pieces_df, 500, pad_id=70_000).collect())
    ids = np.stack(
        [np.frombuffer(sequence.ids, ID_DTYPE) for sequence in sequences]
    ).ravel()
    num_tokens = sum(len(plain_ids(row[1])) for row in make_edge_case_documents())
    assert (ids[:num_tokens] != 70_000).all() and (ids[num_tokens:] == 70_000).all()
    assert len(ids) - num_tokens < 500 and all(
        sequence.offsets[0] == 0 for sequence in sequences
    )


def test_stored_ids_are_sliced_without_python_udfs(
    spark, vocabulary, plain_ids, capsys
):
    text = "sail harbour wind tide mast " * 5
    documents_df = create_small_df(spark, [(1, text)], "doc_id long, text string")
    pieces_df = pack_in_hilbert_order(documents_df, vocabulary, 4)
    pieces_df.explain()
    assert not re.search("Python|Pandas|InArrow", capsys.readouterr().out)
    ids = plain_ids(text)
    actual = [
        np.frombuffer(piece.ids, ID_DTYPE).tolist()
        for piece in sorted(pieces_df.collect())
    ]
    assert actual == [ids[start : start + 4] for start in range(0, len(ids), 4)]


def test_documents_are_clustered_by_topic(spark, vocabulary):
    topics = (
        "sail harbour wind tide mast",
        "oven flour yeast dough salt",
        "chord tune drum song",
    )
    rng = np.random.default_rng(0)
    rows = [(i, " ".join(rng.choice(topics[i % 3].split(), 200))) for i in range(150)]
    documents_df = create_small_df(spark, rows, "doc_id long, text string")
    pieces_df = pack_in_hilbert_order(documents_df, vocabulary, 10**6)
    topic_ids = [
        piece.doc_id % 3
        for piece in sorted(pieces_df.collect(), key=lambda piece: piece.offset)
    ]
    assert sum(prev != curr for prev, curr in pairwise(topic_ids)) < 15


@pytest.mark.parametrize("dimensions, bits", [(2, 4), (3, 3), (4, 3)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()
