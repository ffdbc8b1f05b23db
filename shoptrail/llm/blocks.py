"""Compact document blocks that are written once and not shuffled afterwards.

Joining every word of a corpus to a lookup table would shuffle several times the corpus size. Instead, each block
requests only its distinct keys, and the responses are shuffled to that block's partition.
"""

import math
import uuid
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.operators.skew import get_shuffle_partitions
from shoptrail.workspace import new_temp_folder


def store_blocks(blocks_df: DataFrame) -> DataFrame:
    """Assign each row a ``block`` id and write the rows to the shared directory, bucketed by that id.

    Materializing keeps block contents stable across later task retries. Bucketing lets joins on
    ``block`` shuffle only the other side.
    """
    spark = blocks_df.sparkSession
    table_name = f"shoptrail_blocks_{uuid.uuid4().hex}"
    writer = blocks_df.withColumn(
        "block", F.monotonically_increasing_id()
    ).write.bucketBy(get_shuffle_partitions(blocks_df), "block")
    writer.saveAsTable(
        table_name,
        format="parquet",
        path=new_temp_folder(spark, "blocks"),
        compression="zstd",
    )
    try:
        return spark.table(table_name)
    finally:
        # The table is external, so this drops only the catalog entry; the returned DataFrame can still read its files.
        spark.sql(f"DROP TABLE {table_name}")


def shard_count(blocks_df: DataFrame, target_shard_size: int) -> int:
    """Return the number of shards needed to split the blocks' total ``size`` into about ``target_shard_size`` each."""
    return math.ceil((blocks_df.agg(F.sum("size")).first()[0] or 1) / target_shard_size)


def cogroup_with_responses(
    blocks_df: DataFrame,
    responses_df: DataFrame,
    process_block: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup on ``block`` and call ``process_block`` with each block's single row and its matching responses."""

    def release_memory_and_process(block: pa.Table, responses: pa.Table) -> pa.Table:
        pa.default_memory_pool().release_unused()
        return process_block(block, responses)

    return (
        blocks_df.groupBy("block")
        .cogroup(responses_df.groupBy("block"))
        .applyInArrow(release_memory_and_process, schema)
    )


def compress_ints(values: np.ndarray) -> bytes:
    """Compress 32-bit integers with zstd after a byte shuffle, which groups their bytes by position."""
    byte_planes = values.astype("<i4").view(np.uint8).reshape(-1, 4).T
    return pa.compress(byte_planes.tobytes(), "zstd", asbytes=True)


def decompress_ints(packed: pa.BinaryScalar, count: int) -> np.ndarray:
    """Decompress ``count`` integers from the output of :func:`compress_ints`."""
    byte_planes = np.frombuffer(
        pa.decompress(packed.as_buffer(), 4 * count, "zstd"), np.uint8
    )
    return byte_planes.reshape(4, count).T.ravel().view("<i4")


def to_single_row_list(values) -> pa.ListArray:
    """Wrap ``values`` in a single-row list array."""
    return pa.ListArray.from_arrays([0, len(values)], values)
