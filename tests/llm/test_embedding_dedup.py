import numpy as np
import pytest

from bestiary.llm.embedding_dedup import find_embedding_duplicates
from bestiary.llm.lattice import E8_ROOTS, LatticeHash, nearest_lattice_points
from bestiary.session import create_small_df
from tests.builders import rows
from tests.llm.corpus import reference_connected_components

VECTORS_SCHEMA = "vec_id long, embedding array<float>, label int, node string"


def rotate_to_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Return unit vectors with exactly the given cosine similarity to the input unit vectors."""
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal -= (orthogonal * vectors).sum(1, keepdims=True) * vectors
    return cosine * vectors + (1 - cosine**2) ** 0.5 * orthogonal / np.linalg.norm(
        orthogonal, axis=1, keepdims=True
    )


def random_unit_vectors(count: int, rng: np.random.Generator) -> np.ndarray:
    values = rng.normal(size=(count, 64))
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def test_decoder_finds_nearest_lattice_point():
    points = np.random.default_rng(0).uniform(-5, 5, (2_000, 8))
    nearest = nearest_lattice_points(points)
    assert (
        len(E8_ROOTS) == 240
        and (nearest.sum(1) % 2 == 0).all()
        and (nearest % 1 == nearest[:, :1] % 1).all()
    )
    assert ((points - nearest) @ E8_ROOTS.T <= 1 + 1e-9).all()


@pytest.mark.parametrize("corpus_size", [1_000, 10**7])
def test_recall_at_threshold_holds_across_corpus_sizes(corpus_size):
    rng = np.random.default_rng(1)
    hasher = LatticeHash.for_corpus(corpus_size, 0.93, 0.995)
    vectors = random_unit_vectors(600, rng)
    base_cells, neighbor_cells = (
        hasher.cells(batch, np.zeros(600, np.int64))
        for batch in (vectors, rotate_to_cosine(vectors, 0.93, rng))
    )
    assert (base_cells[:, :, :1] == neighbor_cells).any((1, 2)).mean() >= 0.98


def test_link_counts_and_components_match_brute_force(spark, many_tasks):
    rng = np.random.default_rng(2)
    base = random_unit_vectors(150, rng)
    chain = [base[:1]]
    for _ in range(12):
        chain.append(rotate_to_cosine(chain[-1], 0.96, rng))
    dense_cluster = rotate_to_cosine(np.repeat(base[1:2], 120, axis=0), 0.99, rng)
    vectors = np.vstack(
        [
            base,
            *chain,
            dense_cluster,
            base[2:40] * 3,
            rotate_to_cosine(base[40:70], 0.925, rng),
            base[[1] * 9],
        ]
    )
    vectors = vectors[rng.permutation(len(vectors))].astype(np.float32)
    labels = (np.arange(len(vectors)) % 5 == 0).astype(int)
    df = create_small_df(
        spark,
        [(n, vectors[n].tolist(), int(labels[n]), "own") for n in range(len(vectors))],
        VECTORS_SCHEMA,
    )

    normalized = vectors / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    adjacency = (
        (normalized @ normalized.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(vectors), dtype=bool)
    )
    component_ids = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    result_df = find_embedding_duplicates(df, recall=0.99999, tile_rows=32)
    assert rows(result_df) == [
        (n, adjacency[n].sum(), component_ids[n], component_ids[n] == n)
        for n in range(len(vectors))
    ]


def test_end_to_end_recall_with_default_settings(spark):
    rng = np.random.default_rng(3)
    base = random_unit_vectors(1_000, rng)
    vectors = np.vstack([base, rotate_to_cosine(base, 0.9301, rng)])
    df = create_small_df(
        spark,
        [(n, vector.tolist(), 0, "own") for n, vector in enumerate(vectors)],
        VECTORS_SCHEMA,
    )
    duplicates = rows(
        find_embedding_duplicates(df).where("NOT kept"),
        "vec_id",
        "component_id",
        "n_links",
    )
    assert len(duplicates) >= 980 and all(
        row == (row[0], row[0] - 1_000, 1) for row in duplicates
    )


def test_cosine_threshold_is_inclusive(spark):
    # Cosine similarities to the first vector are exactly 0.875 and 0.75, with no rounding error.
    vectors = [[1.0] * 16, [-1.0] + [1.0] * 15, [1.0] * 14 + [-1.0] * 2]
    df = create_small_df(
        spark,
        [(n, vector, 0, "own") for n, vector in enumerate(vectors)],
        VECTORS_SCHEMA,
    )
    assert rows(
        find_embedding_duplicates(df, threshold=0.875), "vec_id", "component_id"
    ) == [(0, 0), (1, 0), (2, 2)]


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ] * 2
    values = [(n, vector, 1) for n, vector in enumerate(invalid_vectors)] + [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (22, [1.0, 0.0, 0.0], 1),
        *[(23, [3e38, 0.0], 1)] * 2,
        (None, [1e-40, 0.0], 1),
    ]
    df = create_small_df(spark, [(*row, "own") for row in values], VECTORS_SCHEMA)
    singletons = [(n, 0, n, True) for n in (*range(12), 20, 21, 22)]
    assert rows(find_embedding_duplicates(df)) == [
        (None, 2, 23, False),
        *singletons,
        *[(23, 2, 23, True)] * 2,
    ]
    assert find_embedding_duplicates(df.limit(0)).count() == 0
