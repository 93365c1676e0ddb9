import random

import numpy as np
import pytest

from tests.builders import make_df, collect_rows, collect_values
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_preserves_extra_columns,
    documents,
    apply_random_edits,
    make_documents,
    random_text,
)
from tillbook.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    compute_pivot_distances,
    simhash_groups,
)
from tillbook.operators.components import reduce_to_stars

pytestmark = pytest.mark.usefixtures("spark")


def within_hamming_distance(max_distance: int):
    return lambda a, b: ((a ^ b) % 2**64).bit_count() <= max_distance


def clustered_fingerprints(count: int, max_flips: int) -> list[int]:
    """Generate fingerprints by flipping a few bits of earlier ones, signed like Spark's bigint."""
    rng = random.Random(0)
    values = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(20))]
    while len(values) < count:
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(1, max_flips))
        )
        values.append(rng.choice(values) ^ flip_mask)
    return sorted({(value + 2**63) % 2**64 - 2**63 for value in values})


def test_pivot_distances_give_lower_bound_on_hamming_distance():
    fingerprints = np.array(clustered_fingerprints(200, 9))
    pivot_distances = compute_pivot_distances(fingerprints)
    lower_bound = np.abs(pivot_distances[:, None] - pivot_distances).max(axis=2)
    distance = np.bitwise_count((fingerprints[:, None] ^ fingerprints).view(np.uint64))
    assert (lower_bound <= distance).all()
    assert (lower_bound[distance > 8] > 2).all()


@pytest.mark.parametrize(
    ("bits", "bands", "tile_rows"),
    [(2, None, 1024), (2, 5, 2), (1, None, 3), (3, 6, 1024)],
)
def test_components_match_brute_force_across_band_and_tile_settings(
    bits, bands, tile_rows
):
    fingerprints = clustered_fingerprints(900, bits + 2)
    fingerprints_df = make_df(
        [(value,) for value in fingerprints], "fingerprint bigint"
    )
    edges = np.array(
        link_fingerprints(fingerprints_df, bits, tile_rows, bands).collect()
    )
    components = brute_force.find_components(
        dict(zip(fingerprints, fingerprints)), within_hamming_distance(bits)
    )
    expected = [
        [value, min_value]
        for value, (_, min_value) in components.items()
        if value != min_value
    ]
    assert reduce_to_stars(edges).tolist() == expected


@pytest.mark.usefixtures("any_size")
def test_fingerprints_and_groups_match_brute_force():
    rng = random.Random(0)
    base_texts = [random_text(rng, 400) for _ in range(4)]
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            apply_random_edits(rng, rng.choice(base_texts), rng.randrange(3))
            for _ in range(60)
        ),
        base_texts[0].upper().replace(" ", "\n "),
        random_text(rng, 70_000, vocabulary=4),
    ]
    fingerprints = dict(enumerate(map(brute_force.simhash, texts)))
    components = brute_force.find_components(fingerprints, within_hamming_distance(2))
    assert any(
        fingerprints[doc_id] != fingerprints[min_id]
        for doc_id, (_, min_id) in components.items()
    )

    signed_rows = collect_rows(simhash_groups(make_documents(texts)))
    actual = [(doc_id, value % 2**64, min_id) for doc_id, value, min_id in signed_rows]
    assert actual == [
        (doc_id, fingerprints[doc_id], min_id)
        for doc_id, (_, min_id) in components.items()
    ]
    deduped_rows = collect_rows(drop_near_duplicates(make_documents(texts)))
    assert deduped_rows == [
        (doc_id, texts[doc_id])
        for doc_id, (_, min_id) in components.items()
        if doc_id == min_id
    ]


def test_handles_duplicate_rows_duplicate_ids_and_null_ids():
    input_df = documents(
        (None, "a"), (3, "a"), (3, "a"), (3, "A"), (3, "b"), (None, "c"), (None, "c")
    )
    components = collect_rows(simhash_groups(input_df), "doc_id", "component_id")
    assert components == [(None, None), (None, None), (None, 3), *[(3, 3)] * 4]
    assert sorted(
        map(str.lower, collect_values(drop_near_duplicates(input_df), "text"))
    ) == ["a", "b", "c"]


def test_handles_empty_input_and_column_name_collisions():
    assert (
        simhash_groups(documents()).isEmpty()
        and drop_near_duplicates(documents()).isEmpty()
    )
    assert_preserves_extra_columns(
        drop_near_duplicates, make_documents(["a", "b", "a"])
    )
