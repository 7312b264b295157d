"""Test near-duplicate embedding detection against a brute-force pairwise comparison."""

import math

import numpy as np
import pytest

from newsledger.llm import embeddings
from newsledger.llm.binary_codes import Codes, Rounded, rotation, l2_normalize
from newsledger.llm.embeddings import link_embeddings
from tests.llm.corpora import find_connected_components
from tests.support import LARGE_INPUT_CONF, assert_rows

RESULT_COLUMNS = "vec_id n_links component_id kept"


def make_vectors_with_cosine(rng, vectors, cosine):
    """Return random unit vectors with the given cosine similarity to ``vectors``, which must be normalized."""
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal = l2_normalize(
        orthogonal - (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def table(spark, vectors):
    return spark.createDataFrame(
        list(enumerate(vectors.tolist())), "vec_id bigint, embedding array<float>"
    )


def brute_force_deduplicate(vectors):
    is_similar = l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.9
    component_ids = find_connected_components(
        range(len(vectors)), np.argwhere(is_similar).tolist()
    )
    return [
        (vec_id, int(is_similar[vec_id].sum()) - 1, min_id, vec_id == min_id)
        for vec_id, min_id in component_ids.items()
    ]


def test_cosine_estimates_are_unbiased_and_within_error_bounds():
    rng = np.random.default_rng(1)
    vectors = l2_normalize(rng.standard_normal((1_000, 100)))
    codes = Codes.of(vectors @ rotation(100, seed=0))
    neighbors = Rounded.of(
        make_vectors_with_cosine(rng, vectors, 0.9) @ rotation(100, seed=0)
    )
    errors = (
        np.diag(codes.estimates(neighbors.levels() * neighbors.steps[:, None])) - 0.9
    )
    assert (
        abs(errors.mean()) < 0.005
        and (np.abs(errors) < codes.margins()).all()
        and codes.margins().max() < 0.3
    )


def test_links_match_brute_force_when_large_cluster_is_segmented(spark):
    rng = np.random.default_rng(2)
    base_vectors = l2_normalize(rng.standard_normal((500, 48)))
    cluster = make_vectors_with_cosine(rng, np.tile(base_vectors[0], (300, 1)), 0.99)
    chain = [base_vectors[1:2]]
    for _ in range(12):
        chain.append(make_vectors_with_cosine(rng, chain[-1], 0.93))
    groups = [
        base_vectors,
        cluster,
        *chain,
        np.tile(cluster[5], (90, 1)),
        3 * base_vectors[2:30],
        make_vectors_with_cosine(rng, base_vectors[30:99], 0.899),
    ]
    vectors = rng.permutation(np.vstack(groups)).astype(np.float32)
    assert_rows(
        link_embeddings(table(spark, vectors), cell_size=64, segment_size=100),
        RESULT_COLUMNS,
        brute_force_deduplicate(vectors),
    )


@pytest.mark.parametrize(
    "settings", [{}, LARGE_INPUT_CONF], ids=["broadcast", "salted"]
)
def test_dense_cluster_is_linked_without_pairwise_expansion(
    spark, configure, monkeypatch, settings
):
    def tiles_spy(encoded_df, split):
        tiles_df = original_tiles(encoded_df, split)
        rows_per_table.append(tiles_df.count() / len(encoded_df.first().cells))
        return tiles_df

    original_tiles = embeddings._tiles
    rows_per_table = []
    rng = np.random.default_rng(4)
    monkeypatch.setattr(embeddings, "_tiles", tiles_spy)
    for name, value in settings.items():
        configure(name, value)
    base_vectors = l2_normalize(rng.standard_normal((60, 48)))
    cluster_specs = [(0, 600, 0.998), (0, 6, 0.95), (0, 6, 0.902), (1, 5, 0.999)]
    clusters = [
        make_vectors_with_cosine(
            rng, np.tile(base_vectors[center_idx], (size, 1)), cosine
        )
        for center_idx, size, cosine in cluster_specs
    ]
    vectors = rng.permutation(
        np.vstack([base_vectors, *clusters, clusters[0][:20]])
    ).astype(np.float32)
    linked_df = link_embeddings(
        table(spark, vectors), recall=1 - 1e-7, cell_size=200, segment_size=40
    )
    assert_rows(linked_df, RESULT_COLUMNS, brute_force_deduplicate(vectors))
    assert rows_per_table[0] < 3 * len(vectors)


def test_recall_at_similarity_threshold(spark):
    rng = np.random.default_rng(3)
    vectors = l2_normalize(rng.standard_normal((1_500, 64)))
    linked_df = link_embeddings(
        table(
            spark, np.vstack([vectors, make_vectors_with_cosine(rng, vectors, 0.9001)])
        ),
        cell_size=100,
    )
    assert (
        linked_df.where("n_links = 1 AND component_id = vec_id % 1500").count()
        >= 0.99 * 3_000
    )


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (None, [1.0, 0.0]),
        (20, [1e300, 0.0]),
        (21, [1e-300, 0.0]),
        (21, [1e-300, 0.0]),
    ]
    rows += [
        (22, [1.0, 0.0, 0.0]),
        (23, [0.0, 1.0]),
        (23, [-1.0, 0.0]),
        (24, [-2.0, 0.1]),
    ]
    expected = [
        *((vec_id, 0, vec_id, True) for vec_id in range(12)),
        (None, 0, None, True),
        (20, 2, 20, True),
    ]
    expected += [(21, 2, 20, False)] * 2 + [
        (22, 0, 22, True),
        (23, 0, 23, True),
        (23, 1, 23, True),
        (24, 1, 23, False),
    ]
    vectors_df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    assert_rows(link_embeddings(vectors_df), RESULT_COLUMNS, expected)
