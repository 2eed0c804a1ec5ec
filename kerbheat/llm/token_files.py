"""Write a corpus as bit-packed token files sorted by document id, and read it back.

An output folder contains the token files (see :mod:`kerbheat.llm.packed_ids` for the format) and ``manifest``, a
Parquet table listing each file and its offset in the global token stream. Every task attempt writes to unique file
names and the manifest lists only files from attempts that Spark accepted, so readers never see partial output from a
lost executor.
"""

import math
import os
import re
import uuid
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbheat.llm.batches import (
    SLICE_BYTES,
    to_binary_array,
    lengths_to_offsets,
    slice_by_cost,
    limit_arrow_batch_size,
    slice_texts,
)
from kerbheat.llm.columns import text_column
from kerbheat.llm.packed_ids import (
    DOCUMENT_DTYPE,
    TokenFile,
    required_bits,
    write_token_file,
)
from kerbheat.llm.tokenization import TextEncoder
from kerbheat.plans.lineage import materialise, written
from kerbheat.plans.parallel import get_shuffle_partitions
from kerbheat.sources.storage import list_names, literal_path, qualify_path

_TASK_BYTES = 256 << 20
_IDS_PER_READ = 1 << 20

_MANIFEST_SCHEMA = "file string, task int, start long, n_documents long, n_tokens long, first_doc_id long, last_doc_id long"
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int = 0,
    file_ids: int = 1 << 22,
) -> DataFrame:
    """Tokenize each full text in ``docs`` (doc_id, text), append ``end_id`` and write the ids to a new ``folder``.

    Token ids use the minimum bit width for the vocabulary in ``tokenizer_file``. Documents are sorted by ascending
    ``doc_id`` and written to files of about ``file_ids`` tokens; no document is split across files. Returns the
    manifest.

    A null or empty text is encoded as just ``end_id``. Null document ids sort first. Rows with duplicate ids are all
    kept, in an order that depends only on their texts. Other columns are ignored. Raises ``FileExistsError`` if
    ``folder`` isn't empty.
    """
    spark = docs.sparkSession
    if list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_column().alias("text")
    )
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_partitions = max(
        math.ceil(total_bytes / _TASK_BYTES), spark.sparkContext.defaultParallelism
    )
    sort_keys = ["doc_id", "text_hash", "origin"]
    texts = texts.withColumns(
        {"text_hash": F.xxhash64("text"), "origin": F.spark_partition_id()}
    )
    texts = texts.repartitionByRange(n_partitions, *sort_keys).sortWithinPartitions(
        *sort_keys
    )
    texts = texts.select("doc_id", F.make_valid_utf8("text").alias("text"))
    write_partition = partial(
        _write,
        folder=qualify_path(spark, folder),
        definition=definition,
        end_id=end_id,
        file_ids=file_ids,
    )
    with limit_arrow_batch_size(spark):
        files = materialise(texts.mapInArrow(write_partition, _MANIFEST_SCHEMA))

    task_totals = files.groupBy("task").agg(F.sum("n_tokens").alias("total"))
    task_offsets = task_totals.select(
        "task",
        (F.sum("total").over(Window.orderBy("task")) - F.col("total")).alias("shift"),
    )
    manifest = (
        files.join(task_offsets, "task")
        .withColumn("start", F.col("start") + F.col("shift"))
        .drop("task", "shift")
    )
    return written(manifest, f"{folder}/manifest")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest: each ``file`` with its ``start`` offset, document and token counts, and document id range."""
    return spark.read.parquet(literal_path(f"{folder}/manifest"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` offset, ``n_tokens`` and ``ids`` (little-endian 32-bit integers)."""
    files = (
        read_manifest(spark, folder)
        .select("file", "start")
        .repartition(get_shuffle_partitions(spark))
    )
    return files.mapInArrow(
        partial(_read, folder=qualify_path(spark, folder)), _DOCUMENT_SCHEMA
    )


def _write(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    definition: str,
    end_id: int,
    file_ids: int,
) -> Iterator[pa.RecordBatch]:
    # Disable tokenizer multithreading because Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    (filesystem, path), encoder = _resolve_filesystem(folder), TextEncoder(definition)
    partition_id = TaskContext.get().partitionId()
    bit_width = required_bits(max(encoder.largest_id, end_id))
    token_offset = 0
    filesystem.create_dir(path)
    for file_index, (doc_ids, lengths, token_ids) in enumerate(
        _encode_file_chunks(batches, encoder, end_id, file_ids)
    ):
        documents = np.empty(len(lengths), DOCUMENT_DTYPE)
        documents["doc_id"], documents["no_id"] = doc_ids.fill_null(
            0
        ), doc_ids.is_null().to_numpy(False)
        documents["end"] = np.cumsum(lengths)
        file_name = (
            f"part-{partition_id:06d}-{file_index:05d}-{uuid.uuid4().hex[:12]}.ids"
        )
        with filesystem.open_output_stream(f"{path}/{file_name}") as stream:
            write_token_file(stream, documents, token_ids, bit_width)
        file_stats = {
            "start": [token_offset],
            "n_documents": [len(documents)],
            "n_tokens": [len(token_ids)],
        }
        id_range = {"first_doc_id": doc_ids[:1], "last_doc_id": doc_ids[-1:]}
        yield pa.record_batch(
            {
                "file": [file_name],
                "task": pa.array([partition_id], pa.int32()),
                **file_stats,
                **id_range,
            }
        )
        token_offset += len(token_ids)
        pa.default_memory_pool().release_unused()


def _encode_file_chunks(
    batches: Iterator[pa.RecordBatch], encoder: TextEncoder, end_id: int, file_ids: int
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield the document ids, document lengths and token ids for each output file."""

    def concat_chunks(chunks: list[tuple]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        doc_ids, lengths, token_ids = zip(*chunks)
        return (
            pa.concat_arrays(doc_ids),
            np.concatenate(lengths),
            np.concatenate(token_ids),
        )

    buffer, n_tokens = [], 0
    for batch in batches:
        for chunk in slice_texts(batch["text"], min(SLICE_BYTES, file_ids)):
            token_ids, offsets = encoder.encode(batch["text"][chunk])
            # Copy the document ids with take(); a zero-copy slice would keep the batch's texts in memory.
            doc_ids = batch["doc_id"].take(np.arange(chunk.start, chunk.stop))
            buffer.append(
                (
                    doc_ids,
                    np.diff(offsets) + 1,
                    np.insert(token_ids, offsets[1:], end_id),
                )
            )
            n_tokens += len(token_ids) + len(doc_ids)
            if n_tokens >= file_ids:
                yield concat_chunks(buffer)
                buffer, n_tokens = [], 0
    if buffer:
        yield concat_chunks(buffer)


def _read(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    filesystem, path = _resolve_filesystem(folder)
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        with filesystem.open_input_file(f"{path}/{entry['file']}") as stream:
            token_file = TokenFile(stream)
            lengths = np.diff(token_file.documents["end"], prepend=0)
            for chunk in slice_by_cost(lengths, _IDS_PER_READ):
                documents = token_file.documents[chunk]
                starts = documents["end"] - lengths[chunk]
                token_ids = token_file.ids(
                    int(starts[0]), int(documents["end"][-1])
                ).astype("<u4", copy=False)
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(
                            documents["doc_id"].copy(), mask=documents["no_id"].copy()
                        ),
                        "start": entry["start"] + starts,
                        "n_tokens": lengths[chunk],
                        "ids": to_binary_array(
                            token_ids, lengths_to_offsets(lengths[chunk])
                        ).cast(pa.binary()),
                    }
                )


def _resolve_filesystem(folder: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Return the Arrow filesystem and path for a Hadoop URI. The two URI formats differ only in the S3 scheme."""
    return pyarrow.fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", folder))
