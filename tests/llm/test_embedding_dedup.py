import math

import numpy as np
import pytest

from tests.builders import make_df, collect_rows
from tests.llm import brute_force
from tests.llm.corpora import assert_preserves_extra_columns
from tillbook.llm.embedding_dedup import group_similar_vectors, required_passes

pytestmark = pytest.mark.usefixtures("spark")

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def collect_groups(rows, **kwargs) -> list[tuple]:
    groups = group_similar_vectors(
        make_df(rows, SCHEMA), label_column="label", **kwargs
    )
    return collect_rows(groups, "vec_id", "n_links", "component_id", "kept")


def vector_at_cosine(
    rng: np.random.Generator, vector: np.ndarray, cosine: float
) -> np.ndarray:
    """Return a random unit vector with exactly the given cosine similarity to `vector`."""
    unit = vector / np.linalg.norm(vector)
    orthogonal = rng.standard_normal(len(vector))
    orthogonal -= unit * (orthogonal @ unit)
    return cosine * unit + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


@pytest.mark.usefixtures("any_size")
def test_counts_all_links_in_clusters_much_larger_than_window():
    rng = np.random.default_rng(0)
    tight_centroid, loose_centroid, *vectors = rng.standard_normal((100, 24))
    vectors += [vector_at_cosine(rng, tight_centroid, 0.999) for _ in range(90)]
    vectors += [
        vector_at_cosine(rng, loose_centroid, rng.uniform(0.95, 1)) for _ in range(90)
    ]
    for _ in range(30):
        vectors.append(vector_at_cosine(rng, vectors[-1], 0.96))
    vectors += vectors[150:250:10] * 3
    items = {n: (vector.tolist(), int(n % 9 == 0)) for n, vector in enumerate(vectors)}

    def is_linked(a, b):
        return a[1] == b[1] and brute_force.cosine_similarity(a[0], b[0]) >= 0.93

    components = brute_force.find_components(items, is_linked)
    actual = collect_groups(
        [(n, *item) for n, item in items.items()], window=8, tile_rows=32
    )
    assert actual == [
        (n, degree, min_id, n == min_id) for n, (degree, min_id) in components.items()
    ]


@pytest.mark.usefixtures("any_size")
def test_thousands_of_near_duplicates_just_above_threshold_cluster_with_original():
    rng = np.random.default_rng(2)
    vectors = list(rng.standard_normal((6000, 64)))
    vectors += [
        vector_at_cosine(rng, vectors[0], rng.uniform(0.931, 0.94)) for _ in range(3000)
    ]
    unit_vectors = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    neighbors = [
        np.flatnonzero(row >= 0.93)
        for chunk in np.split(unit_vectors, 9)
        for row in chunk @ unit_vectors.T
    ]
    min_ids = np.arange(len(unit_vectors))
    while (
        min_ids
        != (next_min_ids := np.array([min_ids[indices].min() for indices in neighbors]))
    ).any():
        min_ids = next_min_ids

    actual = collect_groups(
        [(n, vector.tolist(), 0) for n, vector in enumerate(vectors)], tile_rows=512
    )
    assert sum(component != 0 for _, _, component, _ in actual[6000:]) == 0
    assert actual == [
        (n, len(neighbors[n]) - 1, min_ids[n], n == min_ids[n])
        for n in range(len(unit_vectors))
    ]


def test_links_pairs_just_above_threshold_but_not_just_below():
    rng = np.random.default_rng(1)
    rows = []
    for pair, vector in enumerate(rng.standard_normal((2000, 64))):
        neighbor = vector_at_cosine(rng, vector, 0.930001 if pair % 2 else 0.929999)
        rows += [(2 * pair, vector.tolist(), 0), (2 * pair + 1, neighbor.tolist(), 0)]
    linked_pairs = [
        vec_id // 2
        for vec_id, _, _, kept in collect_groups(rows, window=32)
        if not kept
    ]
    assert all(pair % 2 for pair in linked_pairs)
    assert len(linked_pairs) >= 0.99 * 1000


def test_required_passes_increase_with_vector_count():
    passes = [
        required_passes(n_vectors, 0.93, 256, 0.999)
        for n_vectors in (0, 257, 10**4, 10**6, 10**9)
    ]
    assert passes[:2] == [1, 1] and passes[1:] == sorted(set(passes))


def test_invalid_vectors_and_null_labels_are_never_linked():
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    items = [*((vector, 1) for vector in invalid_vectors), ([1.0, 2.0], None)] * 2
    items += [([1.0, 2.0], 1), ([1.0, 2.0], 2), ([1.0, 2.0, 0.0], 1)]
    rows = [(n, *item) for n, item in enumerate(items)]
    assert collect_groups(rows) == [(n, 0, n, True) for n in range(len(rows))]


def test_handles_extreme_magnitudes_duplicates_and_null_ids():
    rows = [(5, [1e300, 1e300], 1), (4, [1e-300, 1e-300], 1), (None, [1.0, 1.0], 1)]
    rows += [(7, [1.0, -1.0], 1)] * 2 + [(None, [-1.0, 0.0], 1)]
    assert collect_groups(rows) == [
        (None, 0, None, True),
        (None, 2, 4, False),
        (4, 2, 4, True),
        (5, 2, 4, False),
        *[(7, 1, 7, True)] * 2,
    ]


def test_handles_empty_input_and_column_conflicts():
    assert collect_groups([]) == []
    input_df = make_df([(1, [1.0, 0.0], 1), (2, [1.0, 0.1], 2)], SCHEMA)
    assert_preserves_extra_columns(group_similar_vectors, input_df)
