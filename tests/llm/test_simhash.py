import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from shoptrail.llm import queries
from shoptrail.llm.simhash import drop_near_duplicates, fingerprint, simhash_components
from shoptrail.llm.vantage import (
    find_components_within_radius,
    find_links_within_radius,
    leaves,
)
from shoptrail.workspace import materialize
from tests.builders import make_df
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    with_extra_columns,
    write_tables,
)
from tests.llm.graphs import find_connected_components


def compute_reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def within_hamming_distance(fingerprints: np.ndarray, radius: int) -> np.ndarray:
    return np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= radius


def generate_clustered_fingerprints(count: int, seed: int) -> np.ndarray:
    """Generate random fingerprints plus near-duplicates that differ from earlier ones by a few bits."""
    rng = np.random.default_rng(seed)
    fingerprints = rng.integers(0, 1 << 64, count, np.uint64)
    for i in range(count // 3, count):
        base_fingerprint, flipped_bits = int(fingerprints[rng.integers(i)]), set(
            rng.integers(0, 64, 1 + i % 4).tolist()
        )
        fingerprints[i] = base_fingerprint ^ sum(1 << bit for bit in flipped_bits)
    return np.unique(fingerprints)


@pytest.fixture(scope="module")
def rows():
    word_lists = [generate_text(seed, 600).split() for seed in range(8)]
    near_duplicates = [
        " ".join([*words[:i], "changed", *words[i + 1 :]])
        for words in word_lists
        for i in range(0, 600, 60)
    ]
    duplicates = [near_duplicates[3].upper()] * 30
    long_texts = [generate_text(9, 120_000), "la " * 70_000]
    return [
        *EDGE_CASE_ROWS,
        *enumerate(near_duplicates + duplicates + long_texts),
        (None, "ONE"),
    ]


@pytest.fixture(scope="module")
def expected(rows):
    """Return each row's reference fingerprint and the rows in its connected component."""
    fingerprints = np.array(
        [compute_reference_fingerprint(text) for _, text in rows], np.uint64
    )
    roots = find_connected_components(within_hamming_distance(fingerprints, 2))
    return [
        (int(row_fingerprint), [rows[i] for i in np.flatnonzero(roots == root)])
        for row_fingerprint, root in zip(fingerprints, roots)
    ]


def test_components_match_all_pairs_comparison(spark, tmp_path, rows, expected):
    expected_rows = [
        (
            doc_id,
            f"{row_fingerprint:016x}",
            min(
                (member_id for member_id, _ in component if member_id is not None),
                default=None,
            ),
        )
        for (doc_id, _), (row_fingerprint, component) in zip(rows, expected)
    ]
    assert (
        len({row[2] for row in expected_rows})
        < len({row[1] for row in expected_rows}) - 10
    )
    assert_same_rows(
        queries.simhash_duplicates(spark, write_tables(tmp_path, documents=rows)),
        expected_rows,
    )


def test_deduplication_keeps_one_full_row_per_component(spark, rows, expected):
    representatives = {
        min(component, key=lambda row: (row[0] is None, row[0]))
        for _, component in expected
    }
    assert_same_rows(
        drop_near_duplicates(create_documents_df(spark, rows)),
        with_extra_columns(representatives),
    )


def test_empty_input_returns_no_components(spark):
    assert simhash_components(create_documents_df(spark, [])).collect() == []


def test_fingerprint_bit_is_unset_on_tie():
    common_bits = xxh64_intdigest(b"a b c", 42) & xxh64_intdigest(b"b c d", 42)
    assert fingerprint(b"A b  c\nd", 3) % (1 << 64) == common_bits


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 6])
def test_vp_tree_matches_all_pairs_comparison(radius):
    fingerprints = generate_clustered_fingerprints(3000, seed=radius)
    assert (
        find_components_within_radius(fingerprints, radius)
        == find_connected_components(within_hamming_distance(fingerprints, radius))
    ).all()


def test_vp_tree_prunes_most_comparisons():
    fingerprints = generate_clustered_fingerprints(30_000, seed=1)
    assert (
        sum(len(leaf) ** 2 for leaf in leaves(fingerprints, fingerprints, 2, 100))
        < 0.03 * len(fingerprints) ** 2
    )


def test_overlapping_shards_preserve_connectivity_with_unsplittable_cluster(spark):
    bits = np.uint64(1) << np.arange(40, dtype=np.uint64)
    fingerprints = np.unique(
        np.concatenate(
            [
                generate_clustered_fingerprints(1200, seed=7),
                (bits[:, None] | bits).ravel(),
            ]
        )
    )
    signed_fingerprints = fingerprints.view(np.int64).tolist()
    links = find_links_within_radius(
        make_df(spark, "fingerprint long", zip(signed_fingerprints)),
        2,
        shard_size=150,
        keep=materialize,
    ).collect()

    index = {value: i for i, value in enumerate(signed_fingerprints)}
    actual_adjacency = np.eye(len(fingerprints), dtype=bool)
    expected_adjacency = within_hamming_distance(fingerprints, 2)
    for child, parent in links:
        actual_adjacency[index[child], index[parent]] = actual_adjacency[
            index[parent], index[child]
        ] = True
    assert (
        find_connected_components(actual_adjacency)
        == find_connected_components(expected_adjacency)
    ).all()
    assert len(links) < expected_adjacency.sum() / 2
