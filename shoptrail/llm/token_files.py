"""Read and write token ids as flat binary files that a trainer can memory-map.

A folder holds shards in ascending ``doc_id`` order. Each shard consists of three files:

- ``NAME.ids``: the concatenated token ids of its documents, as little-endian unsigned integers of 2 or 4 bytes;
- ``NAME.offsets``: each document's start offset in that file, followed by the final end offset, measured in
  tokens and stored as little-endian unsigned 64-bit integers;
- ``NAME.docs``: each document's ``doc_id``, as an Arrow stream.

The Parquet table ``manifest`` lists the shards, each with its ``base``: the total token count of all preceding
shards. Every task attempt writes to unique file names, and only shards in the manifest belong to the corpus,
so failed or retried tasks cannot corrupt it.
"""

import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptrail.llm.documents import select_id_and_text
from shoptrail.llm.encoders import load_encoder
from shoptrail.llm.workers import (
    Batches,
    to_list_array,
    map_batches,
    chunk_by_size,
    rebatch_by_text_size,
)
from shoptrail.operators.skew import get_shuffle_partitions
from shoptrail.sources.files import FileStore

CHUNK_BYTES = 8 << 20
IDS_PER_BATCH = 2 << 20
SHARD_BYTES = 256 << 20
# Each task has its own range of shard numbers, so the numbers are increasing but not consecutive.
SHARDS_PER_TASK = 1_000_000
MANIFEST_SCHEMA = (
    "shard long, name string, id_bytes long, n_documents long, n_tokens long"
)
OFFSET_TYPE = np.dtype("<u8")
DOCS_SCHEMA = pa.schema({"doc_id": pa.int64()})


class _EncodedBatch(NamedTuple):
    """A batch of tokenized documents: their concatenated token ``ids`` and each one's end offset in ``ends``."""

    doc_ids: pa.Array
    ids: np.ndarray
    ends: np.ndarray


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Tokenize each full text, append ``end_id``, write the shards to ``folder`` and return their manifest.

    A task rolls over to a new shard once the current files reach ``shard_bytes``. Documents never span shards.

    ``folder`` must be accessible from all executors and must not already contain a manifest. A null or empty
    text is encoded as just ``end_id``. Every row is written: null ids sort last, and rows with the same id are
    ordered by a hash of their text. Empty input produces an empty manifest.
    """
    spark = documents.sparkSession
    if not 0 <= end_id < 1 << 31:
        raise ValueError("end_id must fit into 31 bits.")
    id_bytes = (
        2 if max(load_encoder(tokenizer_path).id_count - 1, end_id) < 1 << 16 else 4
    )
    folder = FileStore(spark, folder).qualified_folder()

    # Including the source partition id lets identical rows be spread across shards.
    sort_keys = [F.asc_nulls_last("doc_id"), "text_hash", "origin"]
    sorted_docs = (
        select_id_and_text(documents)
        .withColumns(
            {"text_hash": F.xxhash64("text"), "origin": F.spark_partition_id()}
        )
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
    )

    def write_shards(batches: Batches) -> Batches:
        text_batches = rebatch_by_text_size(
            batches, min(CHUNK_BYTES, shard_bytes // 16)
        )
        pending = (
            _encode_batch(batch, tokenizer_path, end_id, id_bytes)
            for batch in text_batches
        )
        for shard_id, first_batch in enumerate(
            pending, TaskContext.get().partitionId() * SHARDS_PER_TASK
        ):
            yield _write_shard(
                chain([first_batch], pending), folder, shard_id, shard_bytes
            )

    # An unpartitioned window is safe here because there is only one row per shard.
    base = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    map_batches(sorted_docs, write_shards, MANIFEST_SCHEMA).withColumn(
        "base", base
    ).write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest in ``folder``, with one row per shard."""
    return spark.read.schema(f"{MANIFEST_SCHEMA}, base long").parquet(
        f"{folder}/manifest"
    )


def read_token_files(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (its token offset in the corpus), ``n_tokens`` and ``ids``.

    ``ids`` is an array or, if ``packed``, a binary value of little-endian unsigned 32-bit integers. Files on a
    mounted file system are memory-mapped; other stores use range reads.
    """
    manifest = read_manifest(spark, folder)
    read_partition = partial(
        _read_shards, folder=FileStore(spark, folder).qualified_folder(), packed=packed
    )
    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}"
    return map_batches(
        manifest.repartition(get_shuffle_partitions(manifest)), read_partition, schema
    )


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    if folder.startswith("file:"):
        return fs.LocalFileSystem(use_mmap=True), folder.removeprefix("file:")
    return fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))


def _encode_batch(
    batch: pa.RecordBatch, tokenizer_path: str, end_id: int, id_bytes: int
) -> _EncodedBatch:
    ids, offsets = load_encoder(tokenizer_path).encode_texts(batch["text"])
    terminated_ids = np.insert(ids.astype(f"<u{id_bytes}"), offsets[1:], end_id)
    return _EncodedBatch(
        batch["doc_id"], terminated_ids, np.cumsum(np.diff(offsets) + 1)
    )


def _write_shard(
    pending: Iterator[_EncodedBatch], folder: str, shard_id: int, shard_bytes: int
) -> pa.RecordBatch:
    """Write one shard from ``pending`` and return its manifest row. Remaining batches are left unconsumed."""
    name = f"shard-{shard_id:012}-{uuid.uuid4().hex}"
    filesystem, root = _resolve_filesystem(folder)
    filesystem.create_dir(root)
    n_documents = n_tokens = 0
    with (
        filesystem.open_output_stream(f"{root}/{name}.ids") as id_file,
        filesystem.open_output_stream(f"{root}/{name}.offsets") as offset_file,
        filesystem.open_output_stream(f"{root}/{name}.docs") as doc_file,
        pa.ipc.new_stream(doc_file, DOCS_SCHEMA) as doc_stream,
    ):
        offset_file.write(np.zeros(1, OFFSET_TYPE))
        for doc_ids, ids, end_offsets in pending:
            id_file.write(ids)
            offset_file.write((n_tokens + end_offsets).astype(OFFSET_TYPE))
            doc_stream.write_batch(pa.record_batch([doc_ids], DOCS_SCHEMA))
            n_documents, n_tokens = n_documents + len(doc_ids), n_tokens + len(ids)
            if id_file.tell() + offset_file.tell() + doc_file.tell() >= shard_bytes:
                break
    row = {
        "shard": shard_id,
        "name": name,
        "id_bytes": ids.itemsize,
        "n_documents": n_documents,
        "n_tokens": n_tokens,
    }
    return pa.RecordBatch.from_pylist([row])


def _read_shards(batches: Batches, folder: str, packed: bool) -> Batches:
    filesystem, root = _resolve_filesystem(folder)
    for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
        shard_path = f"{root}/{shard['name']}"
        id_bytes = shard["id_bytes"]
        with (
            filesystem.open_input_file(f"{shard_path}.ids") as id_file,
            filesystem.open_input_file(f"{shard_path}.offsets") as offset_file,
            filesystem.open_input_file(f"{shard_path}.docs") as doc_file,
        ):
            offsets = np.frombuffer(offset_file.read_buffer(), OFFSET_TYPE).astype(
                np.int64
            )
            doc_ids = pa.ipc.open_stream(doc_file).read_all()["doc_id"].combine_chunks()
            if (id_file.size(), len(offsets) - 1) != (
                id_bytes * shard["n_tokens"],
                shard["n_documents"],
            ):
                raise OSError(
                    f"{shard_path} does not have the size that the manifest states."
                )
            for chunk in chunk_by_size(np.diff(offsets), IDS_PER_BATCH):
                bounds = offsets[chunk.start : chunk.stop + 1]
                id_file.seek(id_bytes * bounds[0])
                ids = np.frombuffer(
                    id_file.read_buffer(id_bytes * (bounds[-1] - bounds[0])),
                    f"<u{id_bytes}",
                )
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids[chunk],
                        "start": shard["base"] + bounds[:-1],
                        "n_tokens": np.diff(bounds),
                        "ids": _id_column(ids, bounds - bounds[0], packed),
                    }
                )


def _id_column(ids: np.ndarray, offsets: np.ndarray, packed: bool) -> pa.Array:
    if not packed:
        return to_list_array(ids.astype(np.int32), offsets)
    buffers = [None, pa.py_buffer(4 * offsets), pa.py_buffer(ids.astype("<u4"))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )
