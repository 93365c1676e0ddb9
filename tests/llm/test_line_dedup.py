import random
import uuid
from fractions import Fraction

import numpy as np
import pyarrow as pa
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
from tillbook.llm import arrays, line_dedup
from tillbook.llm.line_dedup import remove_similar_lines
from tillbook.llm.line_filters import are_similar
from tillbook.llm.line_signatures import count_tokens
from tillbook.llm.words import hash_words

pytestmark = pytest.mark.usefixtures("spark")


def generate_borderline_texts(seed: int) -> list[str | None]:
    """Generate texts with clusters of similar lines of varied lengths, many near any threshold."""
    rng = random.Random(seed)
    lines = [random_text(rng, rng.randrange(1, 9), vocabulary=9) for _ in range(300)]
    for length in (5, 10, 30, 100, 600):
        base = random_text(rng, length, vocabulary=2000)
        lines += [
            apply_random_edits(rng, base, rng.randrange(length // 2), 2000)
            for _ in range(80)
        ]
    rng.shuffle(lines)
    return [
        *EDGE_CASE_TEXTS,
        *("\n".join(lines[i : i + 7]) for i in range(0, 700, 7)),
        *EDGE_CASE_TEXTS,
    ]


def assert_equals_brute_force(texts, threshold: str, **kwargs):
    actual = sorted(
        remove_similar_lines(
            make_documents(texts), float(threshold), **kwargs
        ).collect()
    )
    expected = brute_force.find_similar_lines(texts, Fraction(threshold))
    assert [row.removed_lines for row in actual] == expected
    for row, text, removed in zip(actual, texts, map(set, expected)):
        lines = [] if text is None else text.split("\n")
        expected_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
        assert (row.text, row.n_lines) == (text and expected_text, len(lines))


@pytest.mark.parametrize("threshold", ["0.55", "0.8", "1"])
def test_removed_lines_match_brute_force(threshold):
    assert_equals_brute_force(generate_borderline_texts(0), threshold)


@pytest.mark.usefixtures("as_if_large")
def test_small_tiles_slabs_and_token_tables_do_not_affect_results(monkeypatch):
    monkeypatch.setattr(arrays, "SLAB_BYTES", 5000)
    assert_equals_brute_force(
        generate_borderline_texts(1), "0.8", ranked_tokens=5, tile_rows=8
    )


def test_large_cluster_avoids_all_pairs_comparison(monkeypatch):
    candidate_counts = []
    original_verify = line_dedup._LineSimilarityJoin._verified

    def verify_spy(self, candidates):
        candidate_counts.append(candidates.count())
        return original_verify(self, candidates)

    monkeypatch.setattr(line_dedup._LineSimilarityJoin, "_verified", verify_spy)
    base = random_text(random.Random(0), 30)
    deduped_df = remove_similar_lines(
        make_documents([f"{base} own{n}" for n in range(4000)]), tile_rows=16
    )
    assert collect_rows(deduped_df.filter("text != ''"), "doc_id") == [(0,)]
    assert sum(candidate_counts) < 2 * 4000


def count_shuffled_rows(spark, action) -> int:
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", job_group := uuid.uuid4().hex)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = {
        stage for job in jobs for stage in job.stageIds if tracker.getStageInfo(stage)
    }
    return sum(store.lastStageAttempt(stage).shuffleWriteRecords() for stage in stages)


def test_shuffled_row_count_scales_with_lines_not_tokens(spark):
    rng = random.Random(0)
    texts = [random_text(rng, 300, vocabulary=10**6) for _ in range(200)]
    texts.append(apply_random_edits(rng, texts[0], 3))
    shuffled_row_count = count_shuffled_rows(
        spark, lambda: assert_equals_brute_force(texts, "0.8")
    )
    assert len(texts) < shuffled_row_count < 15 * len(texts)


def test_similarity_uses_distinct_tokens_and_inclusive_threshold():
    left = pa.array(
        ["a b c d", "a a\tb\rc  d ", "a b c d", "a b c", "a\N{NO-BREAK SPACE}b", "A"]
    )
    right = pa.array(["a b c d e", "d c b a e e", "a b c d e f", "a b c d", "a b", "a"])
    assert are_similar(left, right, Fraction(4, 5)).tolist() == [True] * 2 + [False] * 4


def test_handles_long_lines_and_large_line_counts():
    rng = random.Random(0)
    long_line = random_text(rng, 30_000, vocabulary=10**6)
    assert_equals_brute_force(
        [long_line, apply_random_edits(rng, long_line, 500), "a b\nc\n\n" * 30_000],
        "0.8",
    )


def test_token_counts_are_exact_for_frequent_tokens_and_upper_bounds_otherwise():
    counts = {"a": 9, "b": 4, "c": 3, "d": 2, "e": 1}
    documents_df = make_documents(
        [token for token, count in counts.items() for _ in range(count)]
    )
    token_hashes = hash_words(pa.array(list(counts)))[0].view(np.int64)
    assert count_tokens(documents_df, limit=3).of(token_hashes).tolist() == [
        9,
        4,
        3,
        3,
        3,
    ]


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last():
    rows = [
        (None, "a"),
        (1, "a\na"),
        (1, "a\na"),
        (2, "c\nd"),
        (2, "c\ne"),
        (None, "g"),
    ]
    removed = collect_rows(
        remove_similar_lines(documents(*rows)), "doc_id", "removed_lines"
    )
    assert removed == [(None, []), (None, [0]), (1, [1]), (1, [1]), (2, []), (2, [0])]


def test_handles_empty_input_empty_texts_and_column_name_collisions():
    assert remove_similar_lines(documents()).isEmpty()
    assert collect_rows(
        remove_similar_lines(make_documents([None, ""])), "n_lines"
    ) == [(0,), (1,)]
    assert_preserves_extra_columns(remove_similar_lines, make_documents(["a\nb", "b"]))
