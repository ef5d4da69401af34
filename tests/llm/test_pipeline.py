"""Each stage of the corpus pipeline transforms the output of the previous stage."""

from collections import Counter

import corpus_pipeline
from demandcast.llm.execution import store
from tests.llm.corpora import (
    are_conflicting_columns_preserved,
    make_edge_case_documents,
)


def test_each_stage_handles_edge_case_rows_with_extra_columns(
    spark, odd_table, odd_corpus, plain_ids
):
    df, results = odd_table("documents"), []
    for name, stage in corpus_pipeline.STAGES:
        assert df.dtypes == odd_table(
            "documents"
        ).dtypes and are_conflicting_columns_preserved(df)
        df = store(stage(spark, df, odd_corpus), name)
        results.append(df.collect())
    non_toxic, deduped, passage_deduped, mixed, pieces = results

    original_texts = {row[0]: row[1] for row in make_edge_case_documents()}
    assert {row.doc_id for row in non_toxic} == original_texts.keys() - set(
        range(50, 90)
    )
    dropped_ids = {row.doc_id for row in non_toxic} - {row.doc_id for row in deduped}
    assert dropped_ids == {1, 2, *range(100, 130), 207}

    texts = {row.doc_id: row.text for row in passage_deduped}
    assert len(texts[200].split()) == 57 and not {201, 203} & texts.keys()
    assert all(
        texts[doc_id] == original_texts[doc_id]
        for doc_id in (-6, 0, 5, 202, *range(10, 50))
    )
    assert all(row.n_chars == len(row.text) for row in passage_deduped if row.text)

    assert set(mixed) < set(passage_deduped) and max(Counter(mixed).values()) in (2, 3)
    expected_counts = Counter()
    packed_counts = Counter()
    for row in mixed:
        expected_counts[row.doc_id] += len(plain_ids(row.text))
    for piece in pieces:
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == expected_counts


def test_empty_corpus_produces_no_pieces(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).count() == 0
