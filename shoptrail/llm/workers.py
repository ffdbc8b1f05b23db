"""Helpers for running vectorized Python on size-bounded chunks inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from shoptrail.llm.documents import text_or_empty
from shoptrail.workspace import distribute_library

# Per-row overhead added to the text size. It caps the number of short texts in a chunk.
ROW_BYTES = 256

Batches = Iterable[pa.RecordBatch]


def map_batches(df: DataFrame, func: Callable[[Batches], Batches], schema) -> DataFrame:
    """Run a function from this library via ``mapInArrow``. Workers are reused, so each task frees unused memory."""

    def apply_and_release_memory(batches: Batches) -> Batches:
        yield from func(batches)
        pa.default_memory_pool().release_unused()

    distribute_library(df.sparkSession)
    return df.mapInArrow(apply_and_release_memory, schema)


def apply_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int,
) -> Column:
    """Apply ``func`` to ``text`` as an Arrow UDF, in chunks of about ``chunk_bytes``. Texts are never split."""
    distribute_library(spark)

    @F.arrow_udf(return_type)
    def text_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in chunk_texts(texts, chunk_bytes)]
        )

    return text_udf(text_or_empty())


def chunk_texts(texts: pa.Array, limit: int) -> Iterator[slice]:
    """Return slices that group consecutive texts into chunks of about ``limit`` bytes."""
    return chunk_by_size(
        pc.binary_length(texts).to_numpy().astype(np.int64) + ROW_BYTES, limit
    )


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices of rows with a total size of at most ``limit``. An oversized row gets its own slice."""
    offsets = sizes_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def rebatch_by_text_size(batches: Batches, limit: int) -> Batches:
    """Resize batches with a ``text`` column to about ``limit`` bytes each, preserving row order."""
    small_batches = (
        batch[chunk]
        for batch in batches
        for chunk in chunk_texts(batch["text"], limit // 8)
    )
    return coalesce_batches(small_batches, limit)


def coalesce_batches(batches: Batches, limit: int) -> Batches:
    """Merge adjacent batches as long as they fit into ``limit`` bytes."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        if buffer and buffered_bytes + batch.nbytes > limit:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
        buffer.append(batch)
        buffered_bytes += batch.nbytes
    if buffer:
        yield pa.concat_batches(buffer) if buffer[1:] else buffer[0]


def group_consecutive_rows(
    batches: Batches, column: str, limit: int
) -> Iterator[tuple[int, Batches]]:
    """Group consecutive rows by ``column``, yielding each key and its rows in batches of about ``limit`` bytes.

    Groups are streamed, so they can be any size. Each group must be consumed before advancing to the next.
    """

    def split_on_key_change() -> Batches:
        for batch in filter(len, batches):
            boundaries = (
                np.flatnonzero(np.diff(batch[column].to_numpy(zero_copy_only=False)))
                + 1
            )
            yield from (
                batch[start:stop]
                for start, stop in pairwise([0, *boundaries, len(batch)])
            )

    for key, chunks in groupby(
        split_on_key_change(), lambda chunk: chunk[column][0].as_py()
    ):
        yield key, coalesce_batches(chunks, limit)


def sizes_to_offsets(sizes) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def raw_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's bytes, and the offsets of its values in that view."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_list_array(values, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from flat values, with one list per pair of adjacent offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_python_objects(values: pa.Array) -> list:
    """Convert a string or binary array to Python objects. Several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def string_hashes(values: pa.Array) -> np.ndarray:
    """Return a signed 64-bit hash of each string."""
    encoded = to_python_objects(values.cast(pa.large_binary()))
    return np.fromiter(map(xxh3_64_intdigest, encoded), np.uint64, len(values)).view(
        np.int64
    )


def splitmix64_hash(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers to well-distributed unsigned values using the SplitMix64 finalizer."""
    mixed = values.view(np.uint64)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)
