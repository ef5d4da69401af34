"""Write a corpus as binary files of token ids, and read it back.

A token folder contains:

- ``ids/``: one file in the ``planes`` format per range of document ids;
- ``documents/``: a Parquet index of each document's location within its file;
- ``files/``: a Parquet manifest of the files in order, written last as the completion marker.

Each task attempt writes a uniquely named file, and only the attempt that Spark commits is recorded
in the tables. A lost executor therefore leaves at most an orphaned file.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, substring_index, xxhash64

from demandcast.llm.arrays import lengths_to_offsets, find_run_offsets, to_binary
from demandcast.llm.execution import (
    column,
    estimate_partitions_by_size,
    get_shuffle_partitions,
)
from demandcast.llm.planes import BIT_PLANES, BYTE_PLANES, PlaneReader, PlaneWriter
from demandcast.llm.tokenizing import ENCODE_BYTES, Encoder, Vocabulary
from demandcast.llm.words import split_batches
from demandcast.runtime import broadcast_if_small

_DOCUMENT_INDEX_SCHEMA = "doc_id long, file string, offset long, n_tokens long"
_IDS_PER_BATCH = 1 << 20


def write_token_files(
    documents: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_ids: int = 1 << 18,
    bit_planes: bool = False,
    input_bytes_per_file: int = 128 << 20,
) -> None:
    """Write all documents' token ids to a new ``folder``, in ascending document id order.

    A null or empty text produces only the end-of-document id, and a long text may span any number
    of blocks. Null ids sort last, and ties are broken by text hash. Duplicate rows are all
    written, across several files if there are many. Other columns are ignored, and empty input
    produces a folder without token files. ``folder`` must be accessible to both Spark and
    ``pyarrow.fs`` on every executor.
    """
    spark = documents.sparkSession
    planes = BIT_PLANES if bit_planes else BYTE_PLANES

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = split_batches(batches, most_bytes=ENCODE_BYTES)
        if (first_batch := next(batches, None)) is None:
            return
        encoder = Encoder(vocabulary)
        file_name = f"{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}.planes"
        filesystem, path = _resolve_id_folder(folder)
        filesystem.create_dir(path)
        with filesystem.open_output_stream(f"{path}/{file_name}") as stream:
            writer = PlaneWriter(stream, block_ids, planes)
            for batch in chain([first_batch], batches):
                ids, bounds = encoder.encode(batch["text"])
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "file": pa.repeat(file_name, batch.num_rows),
                        "offset": writer.count + bounds[:-1],
                        "n_tokens": np.diff(bounds),
                    }
                )
                writer.append(ids)
            writer.finish()

    texts = documents.select(
        column(id_column).cast("long").alias("doc_id"),
        column(text_column).cast("string").alias("text"),
        # Salt the sort key so that duplicate rows can span range partitions. Unlike a row number,
        # the partition id is stable when a retried task reads its rows in a different order.
        spark_partition_id().alias("origin"),
    )
    sort_keys = [col("doc_id").asc_nulls_last(), xxhash64("text"), col("origin")]
    num_partitions = max(
        estimate_partitions_by_size(texts, input_bytes_per_file),
        spark.sparkContext.defaultParallelism,
    )
    sorted_texts = texts.repartitionByRange(
        num_partitions, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    sorted_texts.mapInArrow(write_partition, _DOCUMENT_INDEX_SCHEMA).write.parquet(
        f"{folder}/documents"
    )

    files = (
        _read_document_index(spark, folder)
        .groupBy("file")
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    file_start = F.sum("n_tokens").over(Window.orderBy("file")) - col("n_tokens")
    files.withColumn("file_start", file_start).write.parquet(f"{folder}/files")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` is binary, four little-endian bytes per id. A corrupt file fails checksum validation.
    """

    def read_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = _resolve_id_folder(folder)
        for batch in batches:
            offsets = batch["offset"].to_numpy()
            run_offsets = find_run_offsets(
                batch["file_start"].to_numpy(), offsets // _IDS_PER_BATCH
            )
            for start, end in pairwise(run_offsets):
                rows = batch[start:end]
                bounds = lengths_to_offsets(rows["n_tokens"].to_numpy())
                with filesystem.open_input_file(f"{path}/{rows['file'][0]}") as file:
                    ids = PlaneReader(file).read(int(offsets[start]), int(bounds[-1]))
                metadata = rows.select(["doc_id", "start", "n_tokens"])
                yield metadata.append_column("ids", to_binary(ids, bounds))

    files = spark.read.parquet(f"{folder}/files").select("file", "file_start")
    num_files = files.count()
    index = _read_document_index(spark, folder).join(
        broadcast_if_small(files, num_files), "file"
    )
    partition_id = substring_index("file", "-", 1).cast("int")
    return (
        index.withColumn("start", col("file_start") + col("offset"))
        .repartitionById(max(num_files, get_shuffle_partitions(spark)), partition_id)
        .sortWithinPartitions("start")
        .mapInArrow(
            read_documents, "doc_id long, start long, n_tokens long, ids binary"
        )
    )


def _read_document_index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_DOCUMENT_INDEX_SCHEMA).parquet(f"{folder}/documents")


def _resolve_id_folder(folder: str) -> tuple[FileSystem, str]:
    """Return the filesystem and path of the ``ids/`` subfolder.

    Spark treats a ``file:`` location as a literal path, whereas Arrow would parse it as a URI.
    """
    if folder.startswith("file:"):
        return LocalFileSystem(), f"/{folder.removeprefix('file:').lstrip('/')}/ids"
    return FileSystem.from_uri(f"{folder}/ids")
