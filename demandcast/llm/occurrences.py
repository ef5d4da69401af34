"""Find duplicate fingerprints in a corpus, and their first occurrences, in one Spark pass.

There are several occurrences per sentence, far too many for one row each, so they are shuffled as
compressed arrays, one per batch and fingerprint bucket. Each batch is deduplicated before the
shuffle and sends only a fingerprint's first occurrence to its bucket, which avoids hot-key skew.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from demandcast.llm.arrays import (
    lengths_to_offsets,
    find_run_offsets,
    splitmix64,
    is_run_start,
    to_binary,
)
from demandcast.llm.words import split_batches

# ``name`` and ``check`` form the fingerprint, ``doc`` and ``tie`` identify the document, and
# ``start`` and ``count`` give the span of windows that the occurrence represents.
OCCURRENCE_DTYPE = np.dtype(
    [
        ("name", "<u8"),
        ("check", "<u4"),
        ("doc", "<i8"),
        ("tie", "<i8"),
        ("start", "<i4"),
        ("count", "<i4"),
        ("flags", "u1"),
    ]
)
# COVERS: the fingerprint covers every word of its windows. SHARED: it also occurs elsewhere.
# LATER: it has an earlier occurrence.
COVERS, SHARED, LATER = 1, 2, 4
# A span of windows: confirmed duplicates of earlier ones if ``certain``, otherwise candidates.
MARK_DTYPE = np.dtype([("start", "<i4"), ("count", "<i4"), ("certain", "?")])
_BUFFERED_OCCURRENCES = 1 << 20
# The bucket count grows with the corpus, so the batch size must grow too to avoid tiny payloads.
_OCCURRENCES_PER_PAYLOAD = 1 << 10
_PAYLOAD_SCHEMA = "bucket int, parcel binary"
_EMPTY_OCCURRENCES = np.empty(0, OCCURRENCE_DTYPE)


def mark_duplicates(
    documents: DataFrame,
    find_occurrences: Callable[[pa.RecordBatch], np.ndarray],
    num_buckets: int,
) -> DataFrame:
    """Return duplicate ``marks`` per ``doc`` and ``tie``, based on ``find_occurrences``.

    A fingerprint flagged ``COVERS`` marks its windows as certain in all but its first occurrence.
    Any other duplicated fingerprint marks its windows as uncertain in all of its occurrences.
    """

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        min_size = min(_OCCURRENCES_PER_PAYLOAD * num_buckets, _BUFFERED_OCCURRENCES)
        for records in _rebatch_occurrences(
            map(find_occurrences, split_batches(batches)), min_size
        ):
            yield _build_shuffle_payloads(
                *_flag_and_split_duplicates(records), num_buckets
            )

    def reduce_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Find a bucket's duplicates, compacting the buffer to one occurrence per fingerprint."""
        buffer, num_added = [_EMPTY_OCCURRENCES], 0
        for records in _deserialize_occurrences(batches):
            buffer.append(records)
            num_added += len(records)
            if num_added > max(_BUFFERED_OCCURRENCES, len(buffer[0])):
                first, duplicates = _flag_and_split_duplicates(np.concatenate(buffer))
                buffer, num_added = [first], 0
                yield _build_shuffle_payloads(
                    _EMPTY_OCCURRENCES, duplicates, num_buckets
                )
        first, duplicates = _flag_and_split_duplicates(np.concatenate(buffer))
        yield _build_shuffle_payloads(
            _EMPTY_OCCURRENCES,
            np.concatenate([first[first["flags"] == SHARED], duplicates]),
            num_buckets,
        )

    by_fingerprint_df = documents.mapInArrow(
        map_partition, _PAYLOAD_SCHEMA
    ).repartitionById(num_buckets, col("bucket"))
    by_document_df = by_fingerprint_df.mapInArrow(
        reduce_bucket, _PAYLOAD_SCHEMA
    ).repartitionById(num_buckets, col("bucket"))
    return by_document_df.mapInArrow(
        _build_document_marks, "doc long, tie long, marks binary"
    )


def _rebatch_occurrences(
    chunks: Iterator[np.ndarray], min_size: int
) -> Iterator[np.ndarray]:
    """Yield batches of at least ``min_size`` occurrences. The last batch may be smaller."""
    buffer, size = [], 0
    for chunk in filter(len, chunks):
        buffer.append(chunk)
        size += len(chunk)
        if size >= min_size:
            yield np.concatenate(buffer)
            buffer, size = [], 0
    if buffer:
        yield np.concatenate(buffer)


def _flag_and_split_duplicates(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Flag duplicates in place, and return the first and later occurrences of each fingerprint."""
    unresolved = np.flatnonzero(records["flags"] & LATER == 0)
    by_fingerprint = unresolved[np.argsort(records["name"][unresolved])]
    run_lengths = np.diff(find_run_offsets(records["name"][by_fingerprint]))
    candidates = by_fingerprint[np.repeat(run_lengths > 1, run_lengths)]
    keys = [
        records[field][candidates] for field in ("name", "check", "doc", "tie", "start")
    ]
    order = np.lexsort([~records["flags"][candidates], *reversed(keys)])
    candidates, keys = candidates[order], [key[order] for key in keys]

    # Duplicate input rows report the same position, which counts as a single occurrence.
    is_distinct = is_run_start(*keys)
    keep_mask = np.ones(len(records), bool)
    keep_mask[candidates[~is_distinct]] = False
    candidates, matches_previous = (
        candidates[is_distinct],
        ~is_run_start(*keys[:2])[is_distinct],
    )
    records["flags"][candidates[matches_previous]] |= SHARED | LATER
    records["flags"][candidates[:-1][matches_previous[1:]]] |= SHARED
    is_duplicate = records["flags"] & LATER != 0
    return records.compress(keep_mask & ~is_duplicate), records.compress(is_duplicate)


def _build_document_marks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Aggregate a bucket's occurrences into one row of marks per document."""
    buffer, num_added = [_EMPTY_OCCURRENCES], 0
    for records in _deserialize_occurrences(batches):
        buffer.append(records)
        num_added += len(records)
        if num_added > max(_BUFFERED_OCCURRENCES, len(buffer[0])):
            buffer = [_merge_adjacent_spans(np.concatenate(buffer))]
            num_added = 0
    records = _merge_adjacent_spans(np.concatenate(buffer))
    marks = records[["start", "count", "flags"]].astype(MARK_DTYPE)
    runs = find_run_offsets(records["doc"], records["tie"])
    document_keys = {key: records[key][runs[:-1]] for key in ("doc", "tie")}
    yield pa.record_batch({**document_keys, "marks": to_binary(marks, runs)})


def _merge_adjacent_spans(records: np.ndarray) -> np.ndarray:
    """Sort and deduplicate spans, then merge adjacent ones per document and ``COVERS`` flag."""
    records["flags"] &= COVERS
    keys = [records[field] for field in ("doc", "tie", "flags", "start", "count")]
    order = np.lexsort(keys[::-1])
    order = order[is_run_start(*(key[order] for key in keys))]
    *group_keys, start, count = (key[order] for key in keys)
    runs = find_run_offsets(*group_keys, start - lengths_to_offsets(count)[:-1])
    merged = records.take(order[runs[:-1]])
    merged["count"] = np.diff(lengths_to_offsets(count)[runs])
    return merged


def _build_shuffle_payloads(
    unresolved: np.ndarray, resolved: np.ndarray, num_buckets: int
) -> pa.RecordBatch:
    """Build one payload per bucket, keying ``unresolved`` by fingerprint, ``resolved`` by document."""
    resolved["name"], resolved["check"] = 0, 0
    partition_keys = [
        unresolved["name"] >> 1,
        splitmix64(resolved["doc"] ^ resolved["tie"]),
    ]
    bucket = (np.concatenate(partition_keys) % num_buckets).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    records = np.concatenate([unresolved, resolved]).take(order)
    runs = find_run_offsets(bucket[order])
    payloads = pa.array(
        [_serialize_occurrences(records[start:end]) for start, end in pairwise(runs)],
        "binary",
    )
    return pa.record_batch({"bucket": bucket[order[runs[:-1]]], "parcel": payloads})


def _serialize_occurrences(records: np.ndarray) -> bytes:
    """Transpose into byte planes and compress. All but the fingerprint planes compress well."""
    return zstandard.compress(
        records.view(np.uint8).reshape(len(records), -1).T.tobytes(), 1
    )


def _deserialize_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        for payload in batch["parcel"]:
            planes = np.frombuffer(zstandard.decompress(payload.as_py()), np.uint8)
            yield planes.reshape(OCCURRENCE_DTYPE.itemsize, -1).T.ravel().view(
                OCCURRENCE_DTYPE
            )
