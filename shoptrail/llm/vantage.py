"""Exact all-pairs radius search over 64-bit fingerprints using vantage-point trees.

Each node computes the Hamming distance ``d`` from its points to a vantage point. The inner branch holds points
with ``d <= threshold`` and the outer branch those with ``d > threshold - radius``. By the triangle inequality,
two points within ``radius`` of each other differ in ``d`` by at most ``radius``, so they share a branch and
no cross-branch comparisons are needed.

The upper levels of the tree distribute the points across overlapping shards. The lower levels run inside a task.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.forests import union_trees
from shoptrail.llm.workers import Batches, map_batches, splitmix64_hash
from shoptrail.operators.skew import lookup
from shoptrail.workspace import Materializer

# A shard is split using a tree built from about SAMPLE_POINTS of its points. A branch is not split
# further once it is SPLIT_FACTOR times smaller than the shard.
SAMPLE_POINTS = 4096
SPLIT_FACTOR = 128
VANTAGE_CANDIDATES = 4
# A split must reduce comparisons to below this fraction to justify replicating points across branches.
MAX_SPLIT_COST_RATIO = 0.9
LEAF_POINTS = 384
COMPARISONS_PER_CHUNK = 1 << 20


def find_links_within_radius(
    fingerprints: DataFrame, radius: int, shard_size: int, keep: Materializer
) -> DataFrame:
    """Return ``(child, parent)`` edges with the same connectivity as all fingerprint pairs within ``radius``.

    Each task holds at most about ``shard_size`` fingerprints, and none are collected to the driver.
    """
    if not 0 <= radius < 64 or shard_size < 16:
        raise ValueError(
            "The radius must be from 0 to 63, and a shard must hold at least 16 fingerprints."
        )
    points = keep(
        fingerprints.select("fingerprint")
        .distinct()
        .withColumn("shard", F.lit(0).cast("long"))
    )
    final_shards = []
    while not (
        oversized := keep(
            points.groupBy("shard").count().filter(F.col("count") > shard_size)
        )
    ).isEmpty():
        final_shards.append(
            points.join(oversized, "shard", "left_anti").select(*points.columns)
        )
        points = keep(
            _split_shards(points.join(oversized, "shard"), radius, shard_size)
        )
    shards = reduce(DataFrame.unionByName, final_shards, points).groupBy("shard")
    points_by_shard = shards.agg(F.collect_list("fingerprint").alias("points"))
    return map_batches(
        points_by_shard,
        partial(_search_shards, radius=radius),
        "child long, parent long",
    )


def _split_shards(points: DataFrame, radius: int, shard_size: int) -> DataFrame:
    """Split each shard into smaller ones. All its chunks get the same sample, so they build the same tree."""
    point_hash = F.xxhash64("fingerprint", "shard")
    samples = points.filter(F.pmod(point_hash, F.col("count")) < SAMPLE_POINTS).groupBy(
        "shard"
    )
    samples = samples.agg(F.sort_array(F.collect_list("fingerprint")).alias("guide"))
    chunks = points.groupBy(
        "shard",
        "count",
        F.pmod(point_hash, F.ceil(F.col("count") / shard_size)).alias("chunk"),
    )
    chunks = lookup(
        chunks.agg(F.collect_list("fingerprint").alias("points")),
        samples,
        ["shard"],
        "inner",
    )
    route = partial(_route_chunks, radius=radius, shard_size=shard_size)
    routed = map_batches(chunks, route, "fingerprint long, shard long, branch long")
    return routed.select("fingerprint", F.xxhash64("shard", "branch").alias("shard"))


def _route_chunks(batches: Batches, radius: int, shard_size: int) -> Batches:
    for batch in batches:
        for shard, count, sample, chunk in zip(
            *batch.select(["shard", "count", "guide", "points"]).columns
        ):
            sample = _to_uint64(sample)
            points = _to_uint64(chunk)
            size_ratio = count.as_py() / shard_size
            if _find_best_split(sample, radius):
                branches = leaves(
                    sample,
                    points,
                    radius,
                    len(sample) / min(1.25 * size_ratio, SPLIT_FACTOR),
                )
            else:
                branches = _random_partition_pairs(
                    points.view(np.int64) ^ shard.as_py(), int(3 * size_ratio)
                )
            for branch, indices in enumerate(branches):
                yield pa.record_batch(
                    {
                        "fingerprint": points[indices].view(np.int64),
                        "shard": pa.repeat(shard, len(indices)),
                        "branch": np.full(len(indices), branch),
                    }
                )


def _random_partition_pairs(
    keys: np.ndarray, n_partitions: int
) -> Iterator[np.ndarray]:
    """Return one branch per pair of hash partitions. Fallback for points too dense for a vantage-point split."""
    partition_ids = splitmix64_hash(keys) % n_partitions
    partitions = [
        np.flatnonzero(partition_ids == partition_id)
        for partition_id in range(n_partitions)
    ]
    return map(np.concatenate, combinations(partitions, 2))


def _search_shards(batches: Batches, radius: int) -> Batches:
    for batch in batches:
        for shard in batch["points"]:
            points = np.unique(shard.values.to_numpy())
            roots = find_components_within_radius(points.view(np.uint64), radius)
            is_child = roots != np.arange(len(points))
            yield pa.record_batch(
                {"child": points[is_child], "parent": points[roots[is_child]]}
            )


def find_components_within_radius(points: np.ndarray, radius: int) -> np.ndarray:
    """Return the lowest index in each point's connected component, linking points at most ``radius`` bits apart."""
    children, parents = [], []
    for indices in leaves(points, points, radius, LEAF_POINTS):
        leaf = points[indices]
        roots = np.arange(len(indices))
        chunk_size = max(1, COMPARISONS_PER_CHUNK // len(leaf))
        for start in range(0, len(leaf), chunk_size):
            within_radius = (
                np.bitwise_count(leaf[start : start + chunk_size, None] ^ leaf[start:])
                <= radius
            )
            left, right = np.divmod(
                np.flatnonzero(within_radius), within_radius.shape[1]
            )
            roots = union_trees(roots, left + start, right + start)
        is_child = indices != indices[roots]
        children.append(indices[is_child])
        parents.append(indices[roots[is_child]])
    return union_trees(
        np.arange(len(points)), np.concatenate(children), np.concatenate(parents)
    )


def leaves(
    sample: np.ndarray, points: np.ndarray, radius: int, leaf_size: float
) -> Iterator[np.ndarray]:
    """Build a tree from ``sample`` and yield the indices of the ``points`` routed to each leaf."""
    stack = [(sample, np.arange(len(points)))]
    while stack:
        sample, indices = stack.pop()
        if len(sample) <= leaf_size or not (split := _find_best_split(sample, radius)):
            yield indices
            continue
        vantage, threshold = split
        sample_dists = np.bitwise_count(sample ^ vantage)
        point_dists = np.bitwise_count(points[indices] ^ vantage)
        stack.append(
            (sample[sample_dists <= threshold], indices[point_dists <= threshold])
        )
        stack.append(
            (
                sample[sample_dists > threshold - radius],
                indices[point_dists > threshold - radius],
            )
        )


def _find_best_split(points: np.ndarray, radius: int) -> tuple[np.uint64, int] | None:
    """Return the vantage point and threshold that minimize comparisons, or ``None`` if no split is worthwhile."""
    best_split = None
    best_cost = MAX_SPLIT_COST_RATIO * len(points) ** 2
    for vantage in points[:: len(points) // VANTAGE_CANDIDATES + 1]:
        cumulative_counts = np.cumsum(
            np.bincount(np.bitwise_count(points ^ vantage), minlength=65)
        )
        comparisons = (
            cumulative_counts[radius:] ** 2
            + (len(points) - cumulative_counts[: 65 - radius]) ** 2
        )
        if comparisons[min_index := int(comparisons.argmin())] < best_cost:
            best_split = (vantage, min_index + radius)
            best_cost = comparisons[min_index]
    return best_split


def _to_uint64(fingerprints: pa.ListScalar) -> np.ndarray:
    return fingerprints.values.to_numpy().view(np.uint64)
