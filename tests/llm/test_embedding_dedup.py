"""Test near-duplicate embedding groups against brute-force pairwise cosine similarity."""

import numpy as np

from folhinha.llm.embedding_dedup import EmbeddingDedup
from tests.llm.corpus import brute_force_components, make_df, with_conflicting_columns
from tests.support import collect_sorted_rows

SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>, label INT"


def brute_force_adjacency(vectors, labels):
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return (
        (normalized @ normalized.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(normalized), dtype=bool)
    )


def table(spark, vectors, labels):
    return make_df(
        spark, zip(range(len(vectors)), vectors.tolist(), labels.tolist()), SCHEMA
    )


def test_dense_cluster_and_exact_duplicates_match_brute_force(spark):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(200, 24))
    dense_cluster = centres[0] + 0.15 * rng.normal(size=(150, 24))
    vectors = np.concatenate(
        [centres, dense_cluster, dense_cluster[:20], 3 * centres[1:30]]
    )
    labels = np.arange(len(vectors)) % 7 // 6
    adjacency = brute_force_adjacency(vectors, labels)
    groups = brute_force_components(range(len(vectors)), lambda a, b: adjacency[a, b])
    actual_df = EmbeddingDedup(tile_rows=16).groups(table(spark, vectors, labels))
    assert collect_sorted_rows(actual_df) == [
        (n, adjacency[n].sum(), group, n == group) for n, group in enumerate(groups)
    ]


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(1)
    originals = rng.normal(size=(2500, 64))
    vectors = np.concatenate(
        [originals, originals + 0.39 * rng.normal(size=originals.shape)]
    )
    labels = np.zeros(len(vectors), int)
    expected = brute_force_adjacency(vectors, labels).sum(axis=1)
    groups_df = EmbeddingDedup(sample_rows=2000).groups(table(spark, vectors, labels))
    actual = np.array(collect_sorted_rows(groups_df, "vec_id", "n_links"))[:, 1]
    assert (actual <= expected).all() and 1000 < expected.sum() < 4000
    assert actual.sum() >= 0.98 * expected.sum()


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    singletons = [(vector, 1) for vector in invalid_vectors * 2] + [
        ([1.0, 0.0], None)
    ] * 2
    singletons += [([1.0, 0.0], 2), ([1.0, 0.0, 0.0], 1)]
    duplicates = [
        (7, [1e300, 0.0], 1),
        (7, [1e300, 0.0], 1),
        (5, [1e-300, 0.0], 1),
        (None, [2.0, 0.1], 1),
    ]
    records = duplicates + [
        (100 + n, *singleton) for n, singleton in enumerate(singletons)
    ]
    vectors_df = with_conflicting_columns(
        make_df(spark, records, SCHEMA), "node", "kept", "component"
    )
    assert collect_sorted_rows(EmbeddingDedup().groups(vectors_df)) == [
        (None, 3, 5, False),
        (5, 3, 5, True),
        (7, 3, 5, False),
        (7, 3, 5, False),
        *((100 + n, 0, 100 + n, True) for n in range(len(singletons))),
    ]
