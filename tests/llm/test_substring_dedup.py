import random

import numpy as np
import pytest

from tests.builders import collect_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_preserves_extra_columns,
    documents,
    apply_random_edits,
    make_documents,
    random_text,
)
from tillbook.llm import arrays
from tillbook.llm.substring_dedup import remove_repeated_passages, rolling_hashes

pytestmark = pytest.mark.usefixtures("spark")


def test_rolling_hashes_match_polynomial_hash_of_each_window():
    values = [random.Random(seed).getrandbits(64) for seed in range(9)]
    base = 2**63 + 12345
    expected = [
        sum(values[i + k] * base**k for k in range(4)) % 2**64 for i in range(6)
    ]
    assert rolling_hashes(np.array(values, np.uint64), 4, base).tolist() == expected
    assert len(rolling_hashes(np.array(values, np.uint64), 20, base)) == 0


@pytest.mark.parametrize(("window", "slab_bytes"), [(1, 2**20), (4, 1), (20, 500)])
def test_removed_words_match_brute_force(monkeypatch, window, slab_bytes):
    monkeypatch.setattr(arrays, "SLAB_BYTES", slab_bytes)
    rng = random.Random(window)
    passage = random_text(rng, 60)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(random_text(rng, rng.randrange(60), vocabulary=3) for _ in range(20)),
        *(
            f"{random_text(rng, 9)}\n{apply_random_edits(rng, passage, 2)}\tend {n}"
            for n in range(30)
        ),
        "again " * 100,
        random_text(rng, 40_000) * 3,
    ]
    rng.shuffle(texts)
    actual = sorted(
        remove_repeated_passages(
            make_documents(texts), window, bucket_bytes=50_000
        ).collect()
    )

    expected = brute_force.find_duplicate_words(texts, window)
    for row, text, removed in zip(actual, texts, expected, strict=True):
        words = brute_force.words(text)
        assert (row.n_words, row.n_removed) == (len(words), len(removed))
        assert brute_force.words(row.text) == [
            word for i, word in enumerate(words) if i not in removed
        ]
        assert [i for span in row.removed_spans for i in range(*span)] == sorted(
            removed
        )
        assert all(
            a.end < b.start for a, b in zip(row.removed_spans, row.removed_spans[1:])
        )
        assert removed or row.text == text


def test_preserves_whitespace_around_removed_passage():
    deduped_df = remove_repeated_passages(
        documents((-5, "a b c"), (2**62, " x\n\na\tb c  y\nz ")), 3
    )
    assert collect_rows(deduped_df, "text") == [(" x\n\ny\nz ",), ("a b c",)]


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last():
    rows = [
        (None, "a b"),
        (1, "a b"),
        (1, "a b"),
        (2, "c d e"),
        (2, "f c d"),
        (None, "g h"),
    ]
    removed_counts = collect_rows(
        remove_repeated_passages(documents(*rows), 2), "doc_id", "n_removed"
    )
    assert removed_counts == [(None, 0), (None, 2), (1, 0), (1, 0), (2, 0), (2, 2)]


def test_handles_empty_input_and_column_name_collisions():
    assert remove_repeated_passages(documents()).isEmpty()
    input_df = make_documents(["a b c", "a b d"])
    assert_preserves_extra_columns(lambda df: remove_repeated_passages(df, 2), input_df)
