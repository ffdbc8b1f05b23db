"""Session co-occurrence counts for product families, computed without enumerating each session's pairs.

The overlap matrix is ``A.T @ A``, where ``A`` is the session-by-family incidence matrix. Families are hash-partitioned
into blocks, and each task computes the tile for a pair of blocks using only the sessions present in both. A task
emits only the requested entries and the top k entries of each row.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.operators.skew import lookup, get_shuffle_partitions, top_rows
from shoptrail.workspace import materialize, distribute_library

BLOCK_SIZE = 1024
SESSIONS_PER_MATMUL = 2048

_TILE_KEYS = ["block", "other_block"]
_OVERLAP_SCHEMA = "block long, other_block long, slot long, other_slot long, overlap long, is_best boolean"


def session_overlaps(
    session_families: DataFrame,
    requested_pairs: DataFrame,
    top_k: int,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Compute ``(family, other_family, overlap, is_best)`` from distinct ``(session_id, family)`` rows.

    Returns one row for each pair in ``requested_pairs`` with a nonzero overlap, plus rows flagged ``is_best`` for
    each family's ``top_k`` largest overlaps, including its self-overlap. Ties are broken by ascending name.
    """
    families = session_families.select("family").distinct()
    num_blocks = math.ceil(families.count() / block_size) or 1
    slot = F.row_number().over(Window.partitionBy("block").orderBy("family")) - 1
    family_index = materialize(
        families.withColumn(
            "block", F.pmod(F.xxhash64("family"), num_blocks)
        ).withColumn("slot", slot)
    )
    other_index = family_index.toDF("other_family", "other_block", "other_slot")
    tile_size = (family_index.agg(F.max("slot")).first()[0] or 0) + 1

    indexed_pairs = lookup(
        lookup(requested_pairs, family_index, ["family"]), other_index, ["other_family"]
    )
    requested_cells = indexed_pairs.groupBy(*_TILE_KEYS).agg(
        F.collect_list(F.col("slot") * tile_size + F.col("other_slot")).alias("asked")
    )
    inputs = _group_sessions_by_tile(
        lookup(session_families, family_index, ["family"])
    ).unionByName(requested_cells, allowMissingColumns=True)

    def compute_tile(
        tile_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield _compute_tile_overlaps(tile_key, batches, tile_size, top_k)

    distribute_library(session_families.sparkSession)
    entries = (
        inputs.repartition(get_shuffle_partitions(inputs), *_TILE_KEYS)
        .groupBy(*_TILE_KEYS)
        .applyInArrow(compute_tile, _OVERLAP_SCHEMA)
    )
    overlaps = lookup(
        lookup(materialize(entries), family_index, ["block", "slot"]),
        other_index,
        ["other_block", "other_slot"],
    )
    overlaps = overlaps.select("family", "other_family", "overlap", "is_best")
    top_overlaps = top_rows(
        overlaps.filter("is_best"),
        top_k,
        [F.desc("overlap"), F.asc("other_family")],
        per=["family"],
    )
    return overlaps.filter("NOT is_best").unionByName(top_overlaps.drop("position"))


def _group_sessions_by_tile(indexed_sessions: DataFrame) -> DataFrame:
    """Return each session's ``slots`` and ``other_slots`` for every tile it contributes to."""
    block_slots = indexed_sessions.groupBy("session_id", "block").agg(
        F.collect_list("slot").alias("slots")
    )
    session_blocks = block_slots.groupBy("session_id").agg(
        F.collect_list("block").alias("touched")
    )
    return (
        lookup(block_slots, session_blocks, ["session_id"])
        .repartition(get_shuffle_partitions(block_slots), "session_id", "block")
        .withColumn("other_block", F.explode("touched"))
        .join(
            block_slots.toDF("session_id", "other_block", "other_slots"),
            ["session_id", "other_block"],
        )
        .select(*_TILE_KEYS, "slots", "other_slots")
    )


def _compute_tile_overlaps(
    tile_key: tuple, batches: Iterator[pa.RecordBatch], tile_size: int, top_k: int
) -> pa.RecordBatch:
    def to_incidence_matrix(slots: pa.ListArray) -> np.ndarray:
        matrix = np.zeros((len(slots), tile_size), np.float32)
        matrix[pc.list_parent_indices(slots).to_numpy(), slots.flatten().to_numpy()] = 1
        return matrix

    overlaps = np.zeros((tile_size, tile_size), np.int64)
    requested_cells = []
    for batch in batches:
        requested_cells.append(batch["asked"].flatten().to_numpy())
        for start in range(0, len(batch), SESSIONS_PER_MATMUL):
            sessions = batch.slice(start, SESSIONS_PER_MATMUL)
            overlaps += (
                to_incidence_matrix(sessions["slots"]).T
                @ to_incidence_matrix(sessions["other_slots"])
            ).astype(np.int64)

    # Slots are assigned in family name order, so ties are broken by ascending slot.
    top_slots = np.argpartition(
        np.arange(tile_size) - overlaps * tile_size, min(top_k, tile_size) - 1, axis=1
    )[:, :top_k]
    cells = np.concatenate(
        [
            (top_slots + tile_size * np.arange(tile_size)[:, None]).ravel(),
            *requested_cells,
        ]
    )
    entries = {
        name: pa.repeat(value, len(cells)) for name, value in zip(_TILE_KEYS, tile_key)
    }
    entries |= {
        "slot": cells // tile_size,
        "other_slot": cells % tile_size,
        "overlap": overlaps.ravel()[cells],
    }
    return pa.record_batch(
        entries | {"is_best": np.arange(len(cells)) < top_slots.size}
    ).filter(entries["overlap"] > 0)
