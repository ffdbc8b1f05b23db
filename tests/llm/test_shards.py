"""Shards of corpus-wide tables are processed in batches because a hot key receives rows from every block."""

import numpy as np
import pyarrow as pa

from shoptrail.llm import cross_entropy
from shoptrail.llm.workers import group_consecutive_rows


def test_groups_span_batch_boundaries():
    batches = [
        pa.record_batch({"shard": pa.array(shards, pa.int64())})
        for shards in ([1, 1], [], [1, 2, 5], [5], [1])
    ]
    actual = [
        (shard, [len(chunk) for chunk in chunks])
        for shard, chunks in group_consecutive_rows(batches, "shard", 16)
    ]
    assert actual == [(1, [2, 1]), (2, [1]), (5, [2]), (1, [1])]


def test_groups_are_streamed_lazily():
    batches = iter([pa.record_batch({"shard": [7] * 100})] * 1000)
    _, chunks = next(group_consecutive_rows(batches, "shard", 2000))
    assert len(next(chunks)) == 200
    assert len(list(batches)) == 997


def test_count_compression_preserves_64_bit_values():
    compressed = cross_entropy._compress_counts(
        np.array([0, 1, 1 << 62, 300]), np.array([0, 3, 4])
    )
    assert cross_entropy._decompress_counts(
        compressed, np.array([3, 1])
    ).to_pylist() == [[0, 1, 1 << 62], [300]]


def test_sums_counts_across_shard_batches():
    batches = [
        pa.record_batch(
            {
                "keys": [[9, 4], [9]],
                "in_target": [[1, 0], [2]],
                "in_corpus": [[5, 1], [2]],
            }
        ),
        pa.record_batch(
            {"keys": [[1, 9]], "in_target": [[0, 4]], "in_corpus": [[3, 6]]}
        ),
    ]
    keys, totals = cross_entropy._sum_counts_by_key(batches)
    assert list(zip(keys, totals["in_target"], totals["in_corpus"])) == [
        (1, 0, 3),
        (4, 0, 1),
        (9, 7, 13),
    ]
