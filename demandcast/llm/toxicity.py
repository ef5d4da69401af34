"""Toxicity scores from a bidirectional recurrent network over all windows of each document."""

from __future__ import annotations

import pickle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    xxhash64,
)

from demandcast.llm.execution import column, nondeterministic_arrow_udf
from demandcast.llm.window_classifier import (
    ClassifierConfig,
    WindowClassifier,
    fit_classifier,
)
from demandcast.runtime import union_by_name, ensure_parallelism

THRESHOLD = 0.5


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    *,
    sample_per_label: int = 3000,
    sample_bytes_per_label: int = 16 << 20,
    settings: ClassifierConfig = ClassifierConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> WindowClassifier:
    """Train a classifier on a bounded, stratified sample of the documents labelled 0 or 1.

    For each label, full texts are sampled in id hash order, up to ``sample_per_label`` texts and
    ``sample_bytes_per_label`` bytes. Texts are deduplicated and treated as toxic if any of their
    labels is 1. Null ids, texts and labels are excluded. Without toxic examples the model flags
    nothing as toxic. Training runs in a single task, and only the weights are collected to the
    driver.
    """
    doc_id = column(id_column).cast("long").alias("id")
    label = col("label")
    texts = documents.select(doc_id, _valid_text(text_column).alias("text"))
    doc_labels = labels.select(doc_id, column(label_column).cast("int").alias("label"))
    doc_labels = doc_labels.groupBy("id").agg(F.max("label").alias("label"))
    doc_labels = doc_labels.join(texts.select("id").distinct(), "id").withColumn(
        "draw", xxhash64("id")
    )
    strata = (doc_labels.filter(label == value).orderBy("draw") for value in (0, 1))
    sampled_ids = union_by_name(stratum.limit(sample_per_label) for stratum in strata)

    text_bytes = octet_length("text")
    sample = texts.join(broadcast(sampled_ids), "id").filter(
        text_bytes <= sample_bytes_per_label
    )
    sample = sample.groupBy("text").agg(
        F.max("label").alias("label"), F.min("draw").alias("draw")
    )
    cumulative_bytes = F.sum(text_bytes).over(
        Window.partitionBy("label").orderBy("draw", "text")
    )
    sample = sample.withColumn("so_far", cumulative_bytes).filter(
        col("so_far") <= sample_bytes_per_label
    )

    def fit(table: pa.Table) -> pa.Table:
        table = table.sort_by([("draw", "ascending"), ("text", "ascending")])
        model = fit_classifier(
            table["text"].combine_chunks(), table["label"].to_numpy(), settings
        )
        weights = (model.vocabulary, model.embeddings, model.network)
        return pa.table({"weights": [pickle.dumps(weights)]})

    weight_rows = (
        sample.groupBy(lit("sample")).applyInArrow(fit, "weights binary").collect()
    )
    if not weight_rows:
        return fit_classifier(pa.array([], pa.string()), np.empty(0, int), settings)
    return WindowClassifier(settings, *pickle.loads(weight_rows[0].weights))


def score_toxicity(
    documents: DataFrame, model: WindowClassifier, text_column: str = "text"
) -> DataFrame:
    """Add ``score``, the maximum toxicity from 0 to 1 over all windows of each row's text.

    The score depends only on the text, so duplicates get the same score. A null text is scored as
    empty, that is, as one window with no words. Other columns pass through, and empty input
    produces empty output.
    """
    return ensure_parallelism(documents).withColumn(
        "score", _score_column(model, text_column)
    )


def drop_toxic(
    documents: DataFrame,
    model: WindowClassifier,
    threshold: float = THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that ``score_toxicity`` scores below ``threshold``, unchanged."""
    return ensure_parallelism(documents).filter(
        _score_column(model, text_column) < threshold
    )


def _valid_text(text_column: str) -> Column:
    return make_valid_utf8(column(text_column).cast("string"))


def _score_column(model: WindowClassifier, text_column: str) -> Column:
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(texts))

    return nondeterministic_arrow_udf(score, "double")(_valid_text(text_column))
