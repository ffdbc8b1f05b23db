import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoptrail.llm import queries
from shoptrail.llm.cap_filters import CapFilters
from shoptrail.llm.embeddings import embedding_components
from tests.builders import make_df
from tests.compare import assert_same_rows
from tests.llm.corpus import SCHEMAS, write_tables
from tests.llm.graphs import find_connected_components


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_vectors(rng, vectors: np.ndarray, cosine: float) -> np.ndarray:
    """Rotate each unit vector in a random direction so that its cosine similarity to the original is ``cosine``."""
    noise = rng.standard_normal(vectors.shape)
    orthogonal = normalize_vectors(
        noise - (noise * vectors).sum(axis=-1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_list_decoding_matches_exhaustive_search():
    filters = CapFilters(codes=1, words=16, height=2.6, least=5)
    vectors = normalize_vectors(np.random.default_rng(1).standard_normal((200, 64)))
    first, second, third = filters.block_scores(vectors, 0)
    cosines = (
        first[:, :, None, None] + second[:, None, :, None] + third[:, None, None, :]
    ).reshape(200, -1)
    fifth_largest = np.sort(cosines)[:, -5:-4]
    assert 20 < (fifth_largest < filters.rim_cosine(64)).sum() < 180
    expected_mask = cosines >= fifth_largest.clip(max=filters.rim_cosine(64))
    assert sorted(zip(*filters.decode(vectors))) == list(
        zip(*np.nonzero(expected_mask))
    )


@pytest.mark.parametrize("dimensions", [3, 64, 384])
def test_nearly_all_pairs_at_the_threshold_share_a_filter(dimensions):
    rng = np.random.default_rng(dimensions)
    vectors = normalize_vectors(rng.standard_normal((1000, dimensions)))

    def compute_collision_rate(cosine: float) -> float:
        hits, rotated_hits = (
            set(zip(*CapFilters().decode(batch)))
            for batch in (vectors, rotate_vectors(rng, vectors, cosine))
        )
        return len({row for row, _ in hits & rotated_hits}) / len(vectors)

    assert compute_collision_rate(0.93) >= 0.97
    assert compute_collision_rate(0.0) <= 0.001


@pytest.mark.parametrize("tile_size", [1024, 16])
def test_link_counts_and_components_match_brute_force(spark, tile_size):
    rng = np.random.default_rng(3)
    base = normalize_vectors(rng.standard_normal((120, 64)))
    chain = [base[2]]
    for _ in range(20):
        chain.append(rotate_vectors(rng, chain[-1], 0.96))
    tight_cluster = rotate_vectors(rng, base[[0] * 70], 0.997)
    loose_clusters = rotate_vectors(rng, base[[0] * 20 + [1] * 30], 0.965)
    below_threshold = rotate_vectors(rng, base[10:30], 0.9299)
    chain.append(rotate_vectors(rng, loose_clusters[-1], 0.95))
    vectors = np.concatenate(
        [
            base,
            tight_cluster,
            loose_clusters,
            chain,
            below_threshold,
            rotate_vectors(rng, base[30:50], 0.95),
            tight_cluster[:5],
        ]
    )
    vectors = (vectors * rng.choice([1, 4], (len(vectors), 1))).astype(np.float32)
    labels = (rng.random(len(vectors)) < 0.1).astype(int)

    unit_vectors = normalize_vectors(vectors.astype(float))
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    df = make_df(
        spark,
        SCHEMAS["embeddings"],
        zip(range(len(vectors)), vectors.tolist(), labels.tolist()),
    )
    df = df.withColumns(
        {name: F.lit(name) for name in ("node", "group", "key", "vector", "n_links")}
    )
    result = embedding_components(df, within="label", tile_size=tile_size)
    expected = zip(
        range(len(vectors)),
        (adjacency.sum(axis=1) - 1).tolist(),
        find_connected_components(adjacency).tolist(),
    )
    assert_same_rows(result, expected)


def test_invalid_vectors_are_isolated_and_duplicates_are_linked(spark, tmp_path):
    invalid = [None, [], [0.0, 0.0], [1.0, None], [1.0, math.nan], [1.0, math.inf]] * 2
    isolated = [
        *[(n, vector, 1) for n, vector in enumerate(invalid)],
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
    ]
    isolated += [(22, [1.0, 2.0], 2), (23, [1.0, 2.0, 0.0], 1), (24, [-1.0, -2.0], 1)]
    duplicates = [
        (30, [1.0, 2.0], 1),
        (30, [1.0, 2.0], 1),
        (31, [1e30, 2e30], 1),
        (None, [1e-30, 2e-30], 1),
    ]
    result = queries.embedding_duplicates(
        spark, write_tables(tmp_path, embeddings=isolated + duplicates)
    )
    expected = [(n, 0, n, True) for n, *_ in isolated] + [
        (n, 3, 30, n == 30) for n, *_ in duplicates
    ]
    assert_same_rows(result, expected)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert queries.embedding_duplicates(spark, write_tables(tmp_path)).collect() == []
