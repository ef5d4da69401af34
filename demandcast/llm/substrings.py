"""Exact substring deduplication using recompression.

A window is a fixed number of consecutive words. Two Spark passes compare hashes across the corpus:

1. Compare high-level symbols. If a long symbol occurred earlier, all windows inside it are
   duplicates. Every window also has an anchor, a symbol that is produced wherever that window
   occurs. A window with a unique anchor is itself unique, which rules out most of the corpus.
2. Hash the remaining candidate windows in full and compare them.

Barring a collision between hashes of 63 bits or more, this is equivalent to comparing all windows,
but shuffles only about one hash per five words. The texts are shuffled once, to join them with
their duplicate marks.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, xxhash64

from demandcast.functions.columns import quoted
from demandcast.llm import recompression
from demandcast.llm.arrays import (
    lengths_to_offsets,
    from_binary,
    concat_ranges,
    find_run_offsets,
    to_binary,
)
from demandcast.llm.execution import (
    column,
    nondeterministic_arrow_udf,
    estimate_partitions_by_size,
    get_shuffle_partitions,
    sortable_id,
    unpack_rows,
)
from demandcast.llm.occurrences import (
    COVERS,
    LATER,
    MARK_DTYPE,
    OCCURRENCE_DTYPE,
    mark_duplicates,
)
from demandcast.llm.words import TokenizedTexts, iter_text_slices
from demandcast.runtime import ensure_parallelism

STORED_BYTES_PER_BUCKET = 16 << 20
# A symbol this many windows long saves more in the second pass than it costs in the first.
LONG_SYMBOL_WINDOWS = 4
_REMOVAL_SCHEMA = "text string, n_words long, n_removed long, removed array<struct<start: long, end: long>>"


def remove_repeated_passages(
    documents: DataFrame,
    window: int = 20,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs earlier.

    Occurrences are ordered by document id, then by start position. Duplicates are detected on the
    original input. Every row is returned with its deduplicated text, ``n_words``, ``n_removed``
    and ``removed``, the removed word ranges ``[start, end)``. Whitespace following a removed word
    is also removed; the rest of the text is unchanged.

    Null texts and texts shorter than a window are unchanged. Null ids sort last, and ties are
    broken by text hash. Rows with the same id and text are treated as one document and get the
    same result. Other columns pass through, and empty input produces empty output.
    """
    if not 1 <= window <= recompression.MAX_WINDOW:
        raise ValueError(f"a window must have 1 to {recompression.MAX_WINDOW} words")
    keyed = documents.select(
        sortable_id(id_column).alias("doc"),
        _tie_breaker(documents, id_column, text_column).alias("tie"),
        column(text_column).cast("string").alias("text"),
        struct("*").withField(quoted(text_column), lit("")).alias("row"),
    )
    num_buckets = max(
        estimate_partitions_by_size(keyed, STORED_BYTES_PER_BUCKET),
        get_shuffle_partitions(keyed.sparkSession),
    )

    texts = ensure_parallelism(keyed.drop("row"))
    candidate_marks = mark_duplicates(
        texts, partial(_find_symbol_occurrences, window=window), num_buckets
    )
    # Both joins take all columns of ``keyed``, so that the second reuses the first one's shuffle.
    with_candidates = keyed.join(candidate_marks, ["doc", "tie"], "left")
    verified_marks = mark_duplicates(
        with_candidates, partial(_find_candidate_windows, window=window), num_buckets
    )

    def remove_spans(texts: pa.Array, marks: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _remove_marked_spans(texts[chunk], marks[chunk], window)
                for chunk in iter_text_slices(texts)
            ]
        )

    marked = keyed.join(verified_marks, ["doc", "tie"], "left")
    results = marked.select(
        "row",
        nondeterministic_arrow_udf(remove_spans, _REMOVAL_SCHEMA)(
            "text", "marks"
        ).alias("cut"),
    )
    fields = {name: col("cut")[name] for name in ("n_words", "n_removed", "removed")}
    return unpack_rows(results, {text_column: col("cut.text"), **fields})


def _tie_breaker(documents: DataFrame, id_column: str, text_column: str) -> Column:
    """Return the text hash to order duplicate ids, or a cheap-to-shuffle constant if none exist."""
    duplicate_ids = (
        documents.groupBy(sortable_id(id_column).alias("doc"))
        .count()
        .filter("count > 1")
    )
    return (
        lit(0).cast("long")
        if duplicate_ids.isEmpty()
        else xxhash64(column(text_column))
    )


class _WordBatch:
    """A batch's words flattened into one sequence, with separators around each document."""

    def __init__(self, batch: pa.RecordBatch):
        words = TokenizedTexts(batch["text"])
        self._batch, self._words = batch, words
        self.size = len(words.starts) + len(words.bounds)
        self.firsts = words.bounds[:-1] + np.arange(1, batch.num_rows + 1)
        self.counts = words.counts

    def names(self) -> np.ndarray:
        """Return the word hash or separator at each position."""
        return np.insert(
            self._words.hashes() | 1, self._words.bounds, recompression.SEPARATOR
        )

    def names_within(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the word hashes in the given ranges, each of which must be within one document."""
        separator_counts = np.searchsorted(self.firsts, starts, "right")
        return self._words.hashes(concat_ranges(starts - separator_counts, lengths)) | 1

    def occurrences(
        self, positions: np.ndarray, **fields: np.ndarray | int
    ) -> np.ndarray:
        """Build an occurrence record for the run of windows starting at each of ``positions``."""
        doc_idx = np.searchsorted(self.firsts, positions, "right") - 1
        records = np.zeros(len(positions), OCCURRENCE_DTYPE)
        records["start"] = positions - self.firsts[doc_idx]
        for key in ("doc", "tie"):
            records[key] = self._batch[key].to_numpy()[doc_idx]
        for field, values in fields.items():
            records[field] = values
        return records


def _find_symbol_occurrences(rows: pa.RecordBatch, window: int) -> np.ndarray:
    """Return an occurrence per long symbol and per run of consecutive windows sharing an anchor."""
    batch = _WordBatch(rows)
    word_hashes = batch.names()
    symbols = recompression.recompress(word_hashes)
    long_symbols = symbols.take(
        np.flatnonzero(symbols.end - symbols.start >= LONG_SYMBOL_WINDOWS * window)
    )
    window_counts = long_symbols.end - long_symbols.start - window + 1

    anchor_hashes, anchor_occurrences = recompression.find_anchors(
        word_hashes, symbols, window
    )
    positions = concat_ranges(batch.firsts, np.maximum(batch.counts - window + 1, 0))
    run_offsets = find_run_offsets(anchor_occurrences[positions])
    positions = positions[run_offsets[:-1]]
    return np.concatenate(
        [
            batch.occurrences(
                long_symbols.start,
                name=long_symbols.name,
                count=window_counts,
                flags=COVERS,
                check=1,
            ),
            batch.occurrences(
                positions, name=anchor_hashes[positions], count=np.diff(run_offsets)
            ),
        ]
    )


def _find_candidate_windows(rows: pa.RecordBatch, window: int) -> np.ndarray:
    """Return each candidate window with its full hash, and pass confirmed duplicates through."""
    batch = _WordBatch(rows)
    starts, marks = _read_marks(rows["marks"], batch.firsts)
    is_certain = marks["certain"]
    confirmed_mask = _coverage_mask(
        starts[is_certain], marks["count"][is_certain], batch.size
    )
    positions = np.flatnonzero(
        _coverage_mask(starts, marks["count"], batch.size) & ~confirmed_mask
    )
    # Hash only the words covered by candidate windows.
    span_starts, span_ends = _merge_intervals(positions, positions + window)
    span_idx = np.searchsorted(span_starts, positions, "right") - 1
    hash_idx = (
        positions
        + (lengths_to_offsets(span_ends - span_starts)[:-1] - span_starts)[span_idx]
    )
    half_hashes = recompression.hash_window_halves(
        batch.names_within(span_starts, span_ends - span_starts), window
    )
    head, tail = (half[hash_idx] for half in half_hashes)
    window_hashes = recompression.hash_pair(head, tail)
    confirmed_starts, confirmed_ends = _mask_to_intervals(confirmed_mask)
    return np.concatenate(
        [
            batch.occurrences(
                positions, name=window_hashes, check=head >> 32, count=1, flags=COVERS
            ),
            batch.occurrences(
                confirmed_starts,
                count=confirmed_ends - confirmed_starts,
                flags=COVERS | LATER,
            ),
        ]
    )


def _remove_marked_spans(texts: pa.Array, marks: pa.Array, window: int) -> pa.Array:
    words = TokenizedTexts(texts)
    # Pad each document by one position so that spans in adjacent documents are not merged.
    doc_offsets = words.bounds + np.arange(len(texts) + 1)
    mark_starts, marks = _read_marks(marks, doc_offsets[:-1])
    starts, ends = _merge_intervals(
        mark_starts, mark_starts + marks["count"] + window - 1
    )
    span_offsets = np.searchsorted(starts, doc_offsets)
    doc_idx = np.repeat(np.arange(len(texts)), np.diff(span_offsets))

    byte_offsets = np.insert(words.starts, words.bounds[1:], words.text_bounds[1:])
    byte_lengths = byte_offsets[ends] - byte_offsets[starts]
    remaining_bytes = np.delete(
        words.data, concat_ranges(byte_offsets[starts], byte_lengths)
    )
    cleaned_texts = to_binary(
        remaining_bytes,
        words.text_bounds - lengths_to_offsets(byte_lengths)[span_offsets],
    ).view(pa.string())
    spans = pa.record_batch(
        {"start": starts - doc_offsets[doc_idx], "end": ends - doc_offsets[doc_idx]}
    )
    fields = {
        "text": pc.if_else(texts.is_valid(), cleaned_texts, None),
        "n_words": words.counts,
        "n_removed": np.diff(lengths_to_offsets(ends - starts)[span_offsets]),
        "removed": pa.ListArray.from_arrays(
            span_offsets.astype(np.int32), spans.to_struct_array()
        ),
    }
    return pa.record_batch(fields).to_struct_array()


def _read_marks(
    encoded_marks: pa.Array, doc_starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the marks' start positions, offset by ``doc_starts``, and the decoded marks."""
    marks, bounds = from_binary(encoded_marks, MARK_DTYPE)
    return np.repeat(doc_starts, np.diff(bounds)) + marks["start"], marks


def _coverage_mask(starts: np.ndarray, lengths: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of the positions covered by the intervals, which may overlap."""
    boundaries = np.column_stack(_merge_intervals(starts, starts + lengths)).ravel()
    return np.repeat(
        np.arange(len(boundaries) + 1) % 2 == 1,
        np.diff(boundaries, prepend=0, append=size),
    )


def _merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent intervals and return their starts and ends."""
    starts = np.sort(starts, kind="stable")
    ends = np.sort(ends, kind="stable")
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > ends[:-1]
    return starts[is_boundary[:-1]], ends[is_boundary[1:]]


def _mask_to_intervals(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end of each maximal run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]
