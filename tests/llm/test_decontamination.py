"""Decontamination tests. All benchmark questions and answers are synthetic."""

import random

import pytest

from tests.builders import make_df, collect_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_preserves_extra_columns,
    documents,
    apply_random_edits,
    make_documents,
    random_text,
)
from tillbook.llm.decontamination import find_contamination

pytestmark = pytest.mark.usefixtures("spark")


def benchmark(*items):
    return make_df(items, "item_id bigint, text string")


@pytest.mark.parametrize(("window", "automaton_bytes"), [(10, 2**20), (3, 1200)])
def test_hits_match_brute_force_with_one_or_more_automata(window, automaton_bytes):
    rng = random.Random(0)
    items = [
        (n, random_text(rng, rng.randrange(2, 40), vocabulary=12)) for n in range(40)
    ]
    items += [(2, items[10][1]), items[3], (None, "two"), (50, "ÉCOLE, école")]
    items += [(51, None), (52, "?")]
    leaks = [apply_random_edits(rng, text, 1, vocabulary=12) for _, text in items[:40]]
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{random_text(rng, 5)} é {leak.upper().replace(' ', ' -- ')}! ñ"
            for leak in leaks
        ),
        "ÉCOLE_école.",
        f"{random_text(rng, 20_000)} {items[10][1]}",
    ]
    result = find_contamination(
        make_documents(texts),
        benchmark(*items),
        window,
        automaton_bytes=automaton_bytes,
    )

    for row, text in zip(sorted(result.collect()), texts, strict=True):
        words = brute_force.normalised_words(text)
        hit_indices, item_ids = brute_force.contamination(text, items, window)
        assert (row.n_words, row.n_hit, row.contaminated) == (
            len(words),
            len(hit_indices),
            bool(hit_indices),
        )
        assert row.item_ids == item_ids
        assert [n for span in row.hit_spans for n in range(*span[:2])] == sorted(
            hit_indices
        )
        for first_word, end_word, start, end in row.hit_spans:
            assert (
                brute_force.normalised_words(text[start:end])
                == words[first_word:end_word]
            )


def test_questions_and_answers_match_whole_words_with_original_text_offsets():
    schema = "name string, question string, answer string"
    items = make_df([("q1", "Who won, then?", "Åsa did")], schema)
    text = "\N{HOT PEPPER} somewho won then; WHO\n won... then?! But Åsa did"
    row = find_contamination(
        make_documents([text]),
        items,
        item_column="name",
        item_text_columns=["question", "answer"],
    ).first()
    assert [text[span.start : span.end] for span in row.hit_spans] == [
        "WHO\n won... then",
        "Åsa did",
    ]
    assert row.item_ids == ["q1"]


def test_handles_empty_input_duplicates_and_column_conflicts():
    input_df = documents((1, "a b"), (1, "a b"), (None, "a"))
    assert find_contamination(documents(), benchmark((1, "a"))).isEmpty()
    assert (
        collect_rows(find_contamination(input_df, benchmark()), "n_hit") == [(0,)] * 3
    )
    assert (
        collect_rows(find_contamination(input_df, benchmark((1, "a"))), "n_hit")
        == [(1,)] * 3
    )
    assert_preserves_extra_columns(
        lambda df: find_contamination(df, benchmark((1, "b"))), input_df
    )
