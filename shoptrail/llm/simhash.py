"""Near-duplicate detection with SimHash (Charikar 2002): similar texts have fingerprints that differ in few bits."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shoptrail.llm.documents import select_id_and_text, row_key, unique_column_name
from shoptrail.llm.vantage import find_links_within_radius
from shoptrail.llm.workers import to_python_objects, apply_text_udf
from shoptrail.operators.graphs import connected_components
from shoptrail.operators.skew import lookup
from shoptrail.workspace import ScratchFolder, materialize

HASH_SEED = 42
CHUNK_BYTES = 4 << 20
SHINGLES_PER_CHUNK = 50_000


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return a text's SimHash: the bits set in over half of its shingles' XXH64 hashes, including duplicates.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``shingle_words`` words is a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*[islice(words, offset, None) for offset in range(shingle_size)])
    )
    hashes = map(xxh64_intdigest, shingles, repeat(HASH_SEED))
    n_shingles = len(words) - shingle_size + 1
    bit_counts = np.zeros(64, np.int64)
    for _ in range(0, n_shingles, SHINGLES_PER_CHUNK):
        bits = np.unpackbits(
            np.fromiter(islice(hashes, SHINGLES_PER_CHUNK), np.uint64).view(np.uint8)
        )
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > n_shingles).view(np.int64)[0])


def simhash_components(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    shard_size: int = 100_000,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (a signed long) and ``component_id`` for every row.

    Fingerprints within Hamming distance ``max_distance`` are linked, and ``component_id`` is the smallest
    id in the row's connected component. Fingerprints are deduplicated before the search.

    Null, empty and blank texts have fingerprint 0 and are linked like any other. Duplicate rows are preserved,
    and sharing a ``doc_id`` does not link rows. ``component_id`` is null if all ids in the component are null.
    """
    components = _assign_components(documents, shingle_words, max_distance, shard_size)
    group_stats = components.groupBy("group").agg(
        F.min("doc_id").alias("smallest"), F.count("*").alias("members")
    )
    labeled = lookup(components, group_stats.filter(F.col("members") > 1), ["group"])
    return labeled.select(
        "doc_id", "fingerprint", F.coalesce("smallest", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    shard_size: int = 100_000,
) -> DataFrame:
    """Keep exactly one full row per component of :func:`simhash_components`, choosing the smallest ``doc_id``."""
    components = _assign_components(documents, shingle_words, max_distance, shard_size)
    key_col = unique_column_name(documents, "key")
    row_num_col = unique_column_name(documents, "copy")
    first_key = F.min(
        F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "row_key")
    ).row_key
    keys_to_keep = materialize(
        components.groupBy("group").agg(first_key.alias(key_col)).select(key_col)
    )
    # Spark pushes the row number limit down into each task, which reduces duplicate rows before the shuffle.
    numbered = documents.withColumn(key_col, row_key()).withColumn(
        row_num_col, F.row_number().over(Window.partitionBy(key_col).orderBy(key_col))
    )
    return (
        numbered.filter(F.col(row_num_col) == 1)
        .join(keys_to_keep, key_col, "left_semi")
        .drop(key_col, row_num_col)
    )


def _assign_components(
    documents: DataFrame, shingle_words: int, max_distance: int, shard_size: int
) -> DataFrame:
    """Return each row's key, id, fingerprint and ``group``, the minimum fingerprint in its component."""
    spark = documents.sparkSession

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        encoded = to_python_objects(texts.cast(pa.large_binary()))
        return pa.array(
            [fingerprint(text, shingle_words) for text in encoded], pa.int64()
        )

    fingerprint_expr = apply_text_udf(
        spark, compute_fingerprints, "long", CHUNK_BYTES
    ).alias("fingerprint")
    hashed = materialize(
        select_id_and_text(documents).select(
            row_key().alias("row_key"), "doc_id", fingerprint_expr
        )
    )
    with ScratchFolder(spark, "simhash") as scratch:
        components = connected_components(
            find_links_within_radius(hashed, max_distance, shard_size, scratch.keep)
        )
    joined = hashed.join(components, F.col("fingerprint") == F.col("child"), "left")
    return joined.select(
        *hashed.columns, F.coalesce("parent", "fingerprint").alias("group")
    )
