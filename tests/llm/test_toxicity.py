"""The recurrent classifier learns from few labels and scores texts without truncation."""

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from demandcast.llm import queries, recurrent
from demandcast.llm.toxicity import drop_toxic, fit_toxicity
from demandcast.llm.window_inputs import WindowedTexts
from tests.llm import corpora
from tests.llm.corpora import (
    TOXIC_WORDS,
    to_multiset,
    are_conflicting_columns_preserved,
    generate_text,
    read_rows,
)


@pytest.fixture(scope="module")
def model(spark, odd_corpus):
    return queries.toxicity_model(spark, odd_corpus)


def held_out(doc_id: int | None) -> bool | None:
    return None if doc_id is None else zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_every_document_is_scored(spark, corpus):
    rows = queries.toxicity_scores(spark, corpus).collect()
    expected = Counter(
        (doc_id, held_out(doc_id))
        for (doc_id,) in read_rows(corpus, "documents", "doc_id")
    )
    assert Counter((row.doc_id, row.held_out) for row in rows) == expected
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )


def test_held_out_accuracy_on_sample_corpus(spark, larger_source):
    labels = dict(read_rows(larger_source, "labels", "doc_id", "toxic"))
    rows = queries.toxicity_scores(spark, larger_source).filter("held_out").collect()
    confusion_matrix = Counter(
        (labels[row.doc_id], row.predicted) for row in rows if row.doc_id in labels
    )
    assert confusion_matrix[1, 1] >= 0.7 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 0] >= 0.95 * (
        confusion_matrix[0, 0] + confusion_matrix[0, 1]
    )


def test_model_is_independent_of_held_out_labels_and_row_order(spark, model, tmp_path):
    tables = corpora.make_edge_case_tables()
    labels = [
        (doc_id, int(not toxic) if held_out(doc_id) else toxic)
        for doc_id, toxic in tables["labels"]
    ]
    modified_corpus = corpora.write_corpus(
        tmp_path, documents=tables["documents"][::-1], labels=labels
    )
    assert (
        queries.toxicity_model(spark, modified_corpus).embeddings == model.embeddings
    ).all()


def test_toxic_words_are_detected_anywhere_in_long_text(model):
    words = generate_text(77, 20_000).split()
    toxic_words = [TOXIC_WORDS[0].upper() + "!", TOXIC_WORDS[3]]
    texts = [
        " ".join([*words[:i], *toxic_words, *words[i:]])
        for i in (0, 23, 31, 9999, 20_000)
    ]
    assert (model.score(pa.array(texts)) > 0.5).all()
    assert (model.score(pa.array([" ".join(words), "", None])) < 0.5).all()


def test_non_toxic_rows_are_kept_with_all_columns(odd_table, model):
    filtered_df = drop_toxic(odd_table("documents"), model)
    assert to_multiset(filtered_df, "doc_id") == Counter(
        row[:1]
        for row in corpora.make_edge_case_documents()
        if row[0] not in range(50, 90)
    )
    assert are_conflicting_columns_preserved(filtered_df)


def test_model_trained_without_toxic_examples_flags_nothing(odd_table):
    model = fit_toxicity(
        odd_table("documents"), odd_table("labels").filter("toxic = 0")
    )
    assert (model.score(pa.array([*TOXIC_WORDS, ""])) < 0.5).all()


@pytest.mark.parametrize("count", [0, 1, 8, 9, 14, 15, 100])
def test_overlapping_windows_cover_every_word(count):
    texts = WindowedTexts(pa.array([" ".join(f"w{i}" for i in range(count))]), 8, 6)
    windows = texts.windows(slice(None))
    assert set(windows.ravel()) - {texts.padding} == set(range(count))
    assert (windows[6:, :-1] == windows[:2, 1:]).all() and windows.shape[1] >= 1


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_params = recurrent.init_network(3, 2, rng)
    network = {
        name: rng.normal(size=values.shape) for name, values in initial_params.items()
    }
    inputs = rng.normal(size=(5, 3, 4))
    labels = np.array([0.0, 1, 1, 0])

    def compute_loss() -> float:
        probability = 0.1 + 0.8 * recurrent.sigmoid(
            recurrent.compute_logits(network, inputs)
        )
        return -np.log(np.where(labels, probability, 1 - probability)).mean()

    network_grads, input_grads = recurrent.compute_gradients(
        network, inputs, labels, flipped=0.1
    )
    for values, gradient in [
        (inputs, input_grads),
        *zip(network.values(), network_grads.values()),
    ]:
        for index in np.ndindex(values.shape):
            base_loss = compute_loss()
            values[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-4
            )
