"""Corpus pipeline tests. The documents injected into the sample data are synthetic."""

import random

import pytest

import corpus_pipeline
from tests.builders import make_df, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_preserves_extra_columns,
    apply_random_edits,
    random_text,
)
from tillbook.llm import bpe
from tillbook.llm.queries import VOCABULARY_FILE, read_table

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
STAGES = dict(corpus_pipeline.STAGES)
FILTER_STAGES = list(STAGES)[:-1]


@pytest.fixture
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


def documents(*rows):
    return make_df(
        [
            (doc_id, text, None, None, text and len(text) or None)
            for doc_id, text in rows
        ],
        SCHEMA,
    )


def test_pipeline_applies_every_stage_and_preserves_clean_documents(
    spark, data_dir, tmp_path
):
    sample_df, labels_df, benchmark_df = (
        read_table(spark, data_dir, name)
        for name in ("documents", "labels", "benchmark")
    )
    high_quality_df = sample_df.join(labels_df.filter("quality = 1"), "doc_id").filter(
        "lang = 'en'"
    )
    words = " ".join(text for (text,) in collect_rows(high_quality_df, "text")).split()
    rng = random.Random(0)
    lines = [" ".join(rng.choices(words, k=120)) for _ in range(6)]
    injected_texts = {
        -6: f"{lines[0]}\n{lines[1]}",
        -5: f"{lines[2]}\n{apply_random_edits(rng, lines[1], 2)}",
        -4: f"{lines[0]} {lines[1]}",
        -3: f"{lines[3]} {benchmark_df.first().text}",
        -2: "!! ".join(lines[4].upper().split()[:30] * 8),
        -1: lines[5],
    }
    tables = {
        "documents": sample_df.union(documents(*injected_texts.items())),
        "labels": labels_df,
    }
    for name, df in (tables | {"benchmark": benchmark_df}).items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))

    tokens_df = corpus_pipeline.run(spark, str(tmp_path))
    decoded_df = bpe.decode(
        tokens_df.filter("doc_id < 0"), bpe.read_ranks(VOCABULARY_FILE)
    )
    texts = {
        doc_id: text.decode()
        for doc_id, text in collect_rows(decoded_df, "doc_id", "decoded")
    }
    assert texts == {-6: injected_texts[-6], -5: lines[2], -1: injected_texts[-1]}
    assert 0.6 < tokens_df.count() / sample_df.count() < 0.9


@pytest.mark.parametrize("name", STAGES)
def test_stage_returns_no_rows_for_empty_input(spark, data_dir, name):
    assert STAGES[name](spark, documents(), data_dir).isEmpty()


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_nulls_edge_case_texts_and_duplicate_rows(spark, data_dir, name):
    texts = [*EDGE_CASE_TEXTS, random_text(random.Random(0), 50_000)]
    rows = [*((-n, text) for n, text in enumerate(texts, 1)), (None, "no id")]
    result_df = STAGES[name](spark, documents(*rows * 2), data_dir)
    assert name not in FILTER_STAGES or result_df.dtypes == documents().dtypes
    blank_duplicate_count = 4
    expected_count = (
        len(rows) - blank_duplicate_count
        if name == "simhash_near_dedup"
        else 2 * len(rows)
    )
    assert len(result_df.collect()) == expected_count


@pytest.mark.parametrize("name", FILTER_STAGES)
def test_stage_preserves_extra_columns(spark, data_dir, name):
    input_df = documents((-1, "a b c"), (-2, "a b c")).selectExpr(
        "*", "7 AS score", "8 AS n_words"
    )
    assert_preserves_extra_columns(
        lambda df: STAGES[name](spark, df, data_dir), input_df
    )
    assert set(
        collect_rows(STAGES[name](spark, input_df, data_dir), "score", "n_words")
    ) == {(7, 8)}
