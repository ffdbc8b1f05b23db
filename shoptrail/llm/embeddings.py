"""Near-duplicate detection for embeddings using cosine similarity.

Exact duplicates are collapsed into one node. Nodes that share a spherical-cap filter are compared exactly, and
the resulting links define connected components. To count each pair once, however many filters it shares,
low-degree nodes list their neighbors and the high-degree nodes of each component are compared in a second pass.
No step emits all pairs of a large group.
"""

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.measures import fingerprint
from shoptrail.llm.cap_filters import CapFilters
from shoptrail.llm.forests import union_trees
from shoptrail.llm.workers import (
    Batches,
    sizes_to_offsets,
    map_batches,
    splitmix64_hash,
)
from shoptrail.operators.graphs import connected_components
from shoptrail.operators.skew import lookup
from shoptrail.workspace import Materializer, ScratchFolder, materialize

DEFAULT_FILTERS = CapFilters()
VECTORS_PER_CHUNK = 512
# A node with more neighbors than this in one tile is high-degree (is_busy): they are counted but not listed.
MAX_LISTED_NEIGHBORS = 16


def embedding_components(
    embeddings: DataFrame,
    threshold: float = 0.93,
    within: str | None = None,
    filters: CapFilters = DEFAULT_FILTERS,
    tile_size: int = 1024,
) -> DataFrame:
    """Cluster ``embeddings(vec_id, embedding)``, returning ``vec_id``, ``n_links`` and ``component_id`` per row.

    Rows are linked if their double-precision cosine similarity is at least ``threshold`` and they have the same
    value in the ``within`` column. There are no false positives. The default filters have about 99% recall at a
    similarity of 0.93 and nearly 100% for closer pairs; a lower threshold needs more codes. ``component_id`` is
    the smallest ID in the row's connected component.

    A row has no links if its ``within`` value is null or its vector is null, empty, zero or has a null or
    non-finite element. Vectors of different lengths are never linked. Duplicate rows are linked to each
    other, and rows with a null ID are linked like any other.
    """
    if not 0 < threshold < 1:
        raise ValueError("The threshold must lie between 0 and 1.")
    keyed_vectors = _add_vector_keys(embeddings, within)
    duplicate_groups = keyed_vectors.filter(F.isnotnull("key")).groupBy(
        "key", "space", "vector"
    )
    distinct_vectors = duplicate_groups.agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("first_id")
    )

    with ScratchFolder(embeddings.sparkSession, "embeddings") as scratch:
        nodes = scratch.keep(
            distinct_vectors.withColumn("node", F.monotonically_increasing_id())
        )
        compare = partial(
            _compare_in_groups,
            nodes=nodes,
            threshold=threshold,
            tile_size=tile_size,
            keep=scratch.keep,
        )
        matches = scratch.keep(
            compare(_build_candidate_groups(nodes, filters, scratch.keep))
        )
        edges = matches.select(
            F.greatest("node", "root").alias("child"),
            F.least("node", "root").alias("parent"),
        )
        components = connected_components(
            edges.filter(F.col("parent") < F.col("child"))
        )

        linked_nodes = matches.groupBy("node").agg(
            F.bool_or(F.isnull("partners")).alias("is_busy")
        )
        linked_nodes = linked_nodes.join(
            components.withColumnRenamed("child", "node"), "node", "left"
        )
        linked_nodes = linked_nodes.join(
            nodes.select("node", "copies", "first_id"), "node"
        )
        linked_nodes = scratch.keep(
            linked_nodes.withColumn("group", F.coalesce("parent", "node"))
        )
        component_ids = linked_nodes.groupBy("group").agg(
            F.min("first_id").alias("smallest")
        )
        labeled_nodes = lookup(
            linked_nodes.select("node", "group"), component_ids, ["group"]
        )
        results = materialize(
            nodes.join(
                labeled_nodes.join(
                    _count_links(matches, linked_nodes, compare), "node", "left"
                ),
                "node",
                "left",
            )
            .select(
                "key",
                (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                F.coalesce("smallest", "first_id").alias("smallest"),
            )
            .filter(F.col("links") > 0)
        )
    return keyed_vectors.join(results, "key", "left").select(
        "vec_id",
        F.coalesce("links", F.lit(0)).alias("n_links"),
        F.coalesce("smallest", "vec_id").alias("component_id"),
    )


def _add_vector_keys(embeddings: DataFrame, within: str | None) -> DataFrame:
    """Add a blocking key (``space``) and a 128-bit deduplication ``key``, which is null for rows that cannot link."""
    label = F.col(within) if within else F.lit(0)
    vectors = embeddings.select(
        F.col("vec_id").cast("long"),
        F.col("embedding").alias("vector"),
        label.alias("label"),
    )
    is_finite = F.forall("vector", lambda element: F.abs(element) < math.inf)
    is_valid = (
        F.isnotnull("label")
        & is_finite
        & F.exists("vector", lambda element: element != 0)
    )
    blocking_key = F.xxhash64(F.size("vector"), "label")
    dedup_key = F.concat_ws(
        ":",
        F.hex(F.xxhash64(blocking_key, "vector")),
        F.hex(F.xxhash64("vector", blocking_key)),
    )
    return vectors.select(
        "vec_id",
        "vector",
        blocking_key.alias("space"),
        F.when(is_valid, dedup_key).alias("key"),
    )


def _normalize_vectors(vectors: pa.Array) -> np.ndarray:
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.sqrt(np.einsum("ij,ij->i", matrix, matrix))[:, None]


def _build_candidate_groups(
    nodes: DataFrame, filters: CapFilters, keep: Materializer
) -> DataFrame:
    """Return ``(group, node)`` rows for filters matched by multiple nodes, deduplicating identical groups."""
    assign_filters = partial(_assign_to_filters, filters=filters)
    assignments = keep(
        map_batches(
            nodes.select("node", "space", "vector"),
            assign_filters,
            "group long, node long",
        )
    )
    multi_node_groups = keep(
        assignments.groupBy("group").count().filter(F.col("count") > 1).select("group")
    )
    candidates = keep(assignments.join(multi_node_groups, "group", "left_semi"))
    group_fingerprints = candidates.groupBy("group").agg(
        F.array(*map(F.bit_xor, fingerprint("node"))).alias("members")
    )
    return keep(
        candidates.join(
            group_fingerprints.groupBy("members").agg(F.min("group").alias("group")),
            "group",
            "left_semi",
        )
    )


def _assign_to_filters(batches: Batches, filters: CapFilters) -> Batches:
    for batch in batches:
        lengths = batch["vector"].value_lengths().to_numpy()
        for same_length_batch in (
            batch.filter(lengths == length) for length in np.unique(lengths)
        ):
            for start in range(0, len(same_length_batch), VECTORS_PER_CHUNK):
                chunk = same_length_batch.slice(start, VECTORS_PER_CHUNK)
                rows, filter_ids = filters.decode(_normalize_vectors(chunk["vector"]))
                group_ids = splitmix64_hash(
                    filter_ids ^ chunk["space"].to_numpy()[rows]
                ).view(np.int64)
                yield pa.record_batch(
                    {"group": group_ids, "node": chunk["node"].take(rows)}
                )


def _count_links(
    matches: DataFrame,
    linked_nodes: DataFrame,
    compare: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Count each node's ``links``.

    Each pair is either in an endpoint's neighbor list or connects two high-degree nodes of the same component.
    """
    endpoints = linked_nodes.select("node", "copies", "is_busy")
    listed_edges = matches.join(endpoints.filter("NOT is_busy"), "node").select(
        "node", "copies", F.explode("partners").alias("other")
    )
    pairs = lookup(
        listed_edges.distinct(),
        endpoints.toDF("other", "other_copies", "other_is_busy"),
        ["other"],
    )
    endpoint_links = F.stack(
        F.lit(2),
        "node",
        "other_copies",
        "other",
        F.when(F.col("other_is_busy"), F.col("copies")),
    )
    high_degree_links = compare(
        linked_nodes.filter("is_busy").select("group", "node")
    ).select("node", "links")
    return (
        high_degree_links.union(pairs.select(endpoint_links))
        .groupBy("node")
        .agg(F.sum("links").alias("links"))
    )


def _cosine_similarity(left: str, right: str) -> Column:
    def dot(a: str, b: str) -> Column:
        products = F.zip_with(a, b, lambda x, y: x.cast("double") * y)
        return F.aggregate(products, F.lit(0.0), lambda total, product: total + product)

    squared_norm_product = dot(left, left) * dot(right, right)
    return F.when(
        squared_norm_product.between(1e-100, 1e100),
        dot(left, right) / F.sqrt(squared_norm_product),
    ).otherwise(0.0)


def _compare_in_groups(
    members: DataFrame,
    nodes: DataFrame,
    threshold: float,
    tile_size: int,
    keep: Materializer,
) -> DataFrame:
    """Compare ``members(group, node)`` within each group, returning ``(group, node, links, root, partners)``.

    A node's ``links`` sum to the number of rows it is linked to in the group, and the edges to ``root`` have the
    same connectivity as those links. ``partners`` is null if the node has too many neighbors to list.

    Each large group has a core: the nodes within half the threshold angle of a chosen center node. By the
    triangle inequality these are all linked to each other, so a dense cluster of near-duplicates needs no pairwise
    comparisons. Non-core (rim) nodes are compared with every node, in tiles distributed across executors.
    """
    group_stats = members.groupBy("group").agg(
        F.count("*").alias("size"),
        F.min_by("node", F.xxhash64("node", "group")).alias("centre"),
    )
    candidates = lookup(
        members, group_stats.filter(F.col("size") > 1), ["group"], "inner"
    )
    candidates = candidates.join(nodes.select("node", "copies", "vector"), "node")
    centers = nodes.select(
        F.col("node").alias("centre"), F.col("vector").alias("centre_vector")
    )
    in_core = (
        _cosine_similarity("vector", "centre_vector")
        > math.cos(math.acos(threshold) / 2) + 1e-9
    )
    large_groups = candidates.filter(F.col("size") > tile_size).join(centers, "centre")
    large_groups = keep(
        large_groups.select(
            "group", "node", "copies", "vector", "centre", in_core.alias("in_core")
        )
    )

    tile_layout = large_groups.groupBy("group").agg(
        F.ceil(F.count_if(~F.col("in_core")) / tile_size).alias("rim_parts"),
        F.ceil(F.count_if("in_core") / tile_size).alias("core_parts"),
        F.sum(F.when(F.col("in_core"), F.col("copies"))).alias("core_copies"),
    )
    members_with_layout = lookup(large_groups, tile_layout, ["group"], "inner")
    links_in_core = (F.col("core_copies") - F.col("copies")).alias("links")
    core_matches = members_with_layout.filter("in_core").select(
        "group", "node", links_in_core, F.col("centre").alias("root")
    )

    small_groups = candidates.filter(F.col("size") <= tile_size).withColumns(
        {"part": F.lit(0), "other_part": F.lit(0)}
    )
    tile_assignments = _replicate_to_tiles(members_with_layout).unionByName(
        small_groups, allowMissingColumns=True
    )
    low = F.least("part", "other_part").alias("low")
    high = F.greatest("part", "other_part").alias("high")
    tiles = tile_assignments.groupBy("group", low, high)
    tile_members = tiles.agg(
        F.collect_list(F.struct("node", "copies", "vector", "part")).alias("members")
    )
    compare = partial(_compare_tiles, threshold=threshold)
    tile_matches = map_batches(
        tile_members,
        compare,
        "group long, node long, links long, root long, partners array<long>",
    )
    return tile_matches.unionByName(core_matches, allowMissingColumns=True)


def _replicate_to_tiles(members: DataFrame) -> DataFrame:
    """Hash-partition the nodes and replicate each one for every ``other_part`` it must be compared with.

    Non-core partitions are numbered first, followed by core partitions.
    """
    rim_parts = F.col("rim_parts")
    core_parts = F.col("core_parts")
    in_core = F.col("in_core")
    node_hash = F.xxhash64("node")
    partition_id = F.when(in_core, rim_parts + F.pmod(node_hash, core_parts)).otherwise(
        F.pmod(node_hash, rim_parts)
    )
    other_partition_ids = F.sequence(
        F.lit(0), F.when(in_core, rim_parts).otherwise(rim_parts + core_parts) - 1
    )
    return (
        members.filter(rim_parts > 0)
        .withColumn("part", partition_id)
        .withColumn("other_part", F.explode(other_partition_ids))
    )


def _compare_tiles(batches: Batches, threshold: float) -> Batches:
    for batch in batches:
        members, tile_offsets = (
            batch["members"].values,
            batch["members"].offsets.to_numpy(),
        )
        node_ids, copies, partition_ids = (
            members.field(name).to_numpy() for name in ("node", "copies", "part")
        )
        vectors = members.field("vector")
        tiles = zip(
            map(slice, tile_offsets, tile_offsets[1:]),
            batch["low"].to_numpy(),
            batch["high"].to_numpy(),
        )
        summaries = [
            _summarize_links(
                node_ids[tile],
                copies[tile],
                *_find_similar_pairs(
                    vectors[tile], partition_ids[tile], low, high, threshold
                )
            )
            for tile, low, high in tiles
        ]
        link_counts, roots, degrees, neighbors = map(np.concatenate, zip(*summaries))
        is_high_degree = degrees > MAX_LISTED_NEIGHBORS
        neighbor_offsets = sizes_to_offsets(degrees * ~is_high_degree).astype(np.int32)
        neighbor_lists = pa.ListArray.from_arrays(
            neighbor_offsets, neighbors, mask=pa.array(is_high_degree)
        )
        group_ids = np.repeat(batch["group"].to_numpy(), np.diff(tile_offsets))
        columns = {
            "group": group_ids,
            "node": node_ids,
            "links": link_counts,
            "root": roots,
            "partners": neighbor_lists,
        }
        yield pa.record_batch(columns).filter(degrees > 0)


def _find_similar_pairs(
    vectors: pa.Array, partition_ids: np.ndarray, low: int, high: int, threshold: float
) -> tuple[np.ndarray, ...]:
    """Return the unique index pairs that meet ``threshold`` between partitions ``low`` and ``high`` (possibly equal)."""
    unit_vectors = _normalize_vectors(vectors)
    left = np.flatnonzero(partition_ids == low)
    right = np.flatnonzero(partition_ids == high)
    is_similar = unit_vectors[left] @ unit_vectors[right].T >= threshold
    left_idx, right_idx = np.nonzero(
        np.triu(is_similar, 1) if low == high else is_similar
    )
    return left[left_idx], right[right_idx]


def _summarize_links(
    node_ids: np.ndarray, copies: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple:
    """Return a tile's per-node linked row counts, roots and degrees, plus the flattened neighbors of low-degree nodes."""
    src = np.concatenate([left, right])
    dst = np.concatenate([right, left])
    link_counts = np.bincount(src, copies[dst], len(node_ids)).astype(np.int64)
    degrees = np.bincount(src, minlength=len(node_ids))
    is_listed = degrees[src] <= MAX_LISTED_NEIGHBORS
    roots = node_ids[union_trees(np.arange(len(node_ids)), left, right)]
    return (
        link_counts,
        roots,
        degrees,
        node_ids[dst[is_listed][np.argsort(src[is_listed])]],
    )
