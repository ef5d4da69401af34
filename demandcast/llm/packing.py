"""Packing documents into training sequences, with similar documents next to each other.

A document's token counts are hashed into a vector, which is projected to a few dimensions. The
documents are range-sorted by the position of that point on a Hilbert curve, laid end to end, and
cut at every multiple of the sequence length. Only the very last sequence needs padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
    substring,
    xxhash64,
)

from demandcast.llm.arrays import splitmix64, to_binary
from demandcast.llm.execution import column, store
from demandcast.llm.ordering import with_prefix_sums
from demandcast.llm.planes import ID_DTYPE
from demandcast.llm.tokenizing import (
    ENCODE_BYTES,
    Encoder,
    Vocabulary,
    make_worker_encoder_factory,
)
from demandcast.llm.words import split_batches
from demandcast.runtime import ensure_parallelism

HASHED_FEATURES = 512
KEY_BITS = 60
_ENCODED_SCHEMA = "doc_id long, tie long, curve_key long, doc_tokens long, ids binary"


def pack_in_hilbert_order(
    documents: DataFrame,
    vocabulary: Vocabulary,
    sequence_length: int,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    dimensions: int = 4,
) -> DataFrame:
    """One row per piece of a document, with its place in the document and in a sequence.

    ``start`` counts the document's ids before the piece and ``offset`` the sequence's. ``ids`` is
    binary, four little-endian bytes per id. A null or empty text is its end id alone, and a long
    one spans consecutive sequences. Ties on the curve go by id and then by the hash of the text.
    Repeated rows and rows with a null id are all packed. Other columns are ignored, and no
    documents give no pieces.
    """
    if sequence_length < 1 or not 2 <= dimensions <= KEY_BITS:
        raise ValueError(
            f"need a positive sequence length and 2 to {KEY_BITS} dimensions"
        )
    encoder = make_worker_encoder_factory(documents.sparkSession, vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, most_bytes=ENCODE_BYTES):
            yield _encode_documents(batch, encoder(), dimensions)

    text = column(text_column).cast("string")
    texts = documents.select(
        column(id_column).cast("long").alias("doc_id"),
        xxhash64(text).alias("tie"),
        text.alias("text"),
    )
    encoded = ensure_parallelism(texts).mapInArrow(encode, _ENCODED_SCHEMA)
    encoded = store(
        encoded.withColumn("serial", monotonically_increasing_id()), "token-ids"
    )
    order = ["curve_key", "doc_id", "tie", "serial"]
    placed = with_prefix_sums(encoded, order, {"position": col("doc_tokens")})
    return _split_at_sequence_boundaries(placed, sequence_length)


def assemble_sequences(
    pieces: DataFrame, sequence_length: int, pad_id: int = 0
) -> DataFrame:
    """Per sequence: its padded ``ids``, and the ``doc_ids`` and ``offsets`` of its pieces."""
    in_order = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    ids = aggregate("pieces.ids", lit(b""), lambda before, piece: concat(before, piece))
    padding = lit(pad_id.to_bytes(ID_DTYPE.itemsize, "little"))
    return (
        pieces.groupBy("sequence_id")
        .agg(in_order.alias("pieces"))
        .select(
            "sequence_id",
            rpad(ids, ID_DTYPE.itemsize * sequence_length, padding).alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Each row's position on the Hilbert curve through a grid with ``bits`` bits per axis.

    The method is from Skilling, "Programming the Hilbert curve" (2004).
    """
    axes = points.T.astype(np.int64)
    for bit in range(bits - 1, 0, -1):
        lower = (1 << bit) - 1
        for axis in axes:
            upper_half = (axis >> bit) & 1 == 1
            exchanged = np.where(upper_half, 0, (axes[0] ^ axis) & lower)
            axes[0] ^= np.where(upper_half, lower, exchanged)
            axis ^= exchanged
    keys = np.zeros(len(points), np.int64)
    for bit in reversed(range(bits)):
        for axis in axes:
            keys = (keys << 1) | ((keys ^ (axis >> bit)) & 1)
    return keys


def _encode_documents(
    documents: pa.RecordBatch, encoder: Encoder, dimensions: int
) -> pa.RecordBatch:
    """Each row's ids and place on the curve. A text that a mix has repeated is encoded once."""
    texts = documents["text"].fill_null("").dictionary_encode()
    ids, bounds = encoder.encode(texts.dictionary)
    bits = KEY_BITS // dimensions
    index = texts.indices.to_numpy()
    return pa.record_batch(
        {
            "doc_id": documents["doc_id"],
            "tie": documents["tie"],
            "curve_key": hilbert_keys(
                _project_to_grid(ids, bounds, dimensions, bits), bits
            )[index],
            "doc_tokens": np.diff(bounds)[index],
            "ids": to_binary(ids.astype(ID_DTYPE), bounds).take(index),
        }
    )


def _project_to_grid(
    ids: np.ndarray, bounds: np.ndarray, dimensions: int, bits: int
) -> np.ndarray:
    """Each document's hashed vector, projected by random signs and spread over the grid."""
    count = len(bounds) - 1
    feature_of = (splitmix64(np.arange(int(ids.max()) + 1)) % HASHED_FEATURES).astype(
        np.int32
    )
    cells = np.repeat(np.arange(count) * HASHED_FEATURES, np.diff(bounds))
    cells += feature_of[ids]
    counts = np.bincount(cells, minlength=count * HASHED_FEATURES).reshape(count, -1)
    # Roots damp the frequent tokens. Whole numbers add up alike in every batch.
    vectors = np.floor(16 * np.sqrt(counts))
    coins = splitmix64(np.arange(1, HASHED_FEATURES * dimensions + 1)) & 1
    projected = vectors @ (2.0 * coins - 1).reshape(HASHED_FEATURES, dimensions)
    projected /= np.linalg.norm(vectors, axis=1, keepdims=True)
    # The projections are about standard normal, which this logistic curve makes about uniform.
    return (((1 << bits) - 1) / (1 + np.exp(-1.7 * projected))).round().astype(np.int64)


def _split_at_sequence_boundaries(placed: DataFrame, sequence_length: int) -> DataFrame:
    """Cut each document wherever a sequence ends.

    This stays in the JVM, as a task that streams all ids to a Python worker and back can stall.
    """
    # Measuring the ids here has them read once per document, and not once per piece.
    last = f"position + octet_length(ids) DIV {ID_DTYPE.itemsize} - 1"
    spanned = expr(
        f"sequence(position DIV {sequence_length}, ({last}) DIV {sequence_length})"
    )
    position = col("position")
    opening = col("sequence_id") * sequence_length
    begin = greatest(position, opening)
    end = least(position + col("doc_tokens"), opening + sequence_length)
    start, length = begin - position, end - begin
    return placed.withColumn("sequence_id", explode(spanned)).select(
        "doc_id",
        start.alias("start"),
        length.alias("length"),
        "doc_tokens",
        "sequence_id",
        (begin - opening).alias("offset"),
        "curve_key",
        substring(
            "ids", start * ID_DTYPE.itemsize + 1, length * ID_DTYPE.itemsize
        ).alias("ids"),
    )
