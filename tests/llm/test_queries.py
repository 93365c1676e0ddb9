"""Tests for the built-in corpus queries on the sample data."""

import hashlib
import struct
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.builders import collect_rows
from tests.comparing import assert_matches_sql
from tests.llm import brute_force
from tillbook.llm import bpe, queries, queries_sql


@pytest.fixture
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture
def texts(spark, data_dir) -> dict[int, str]:
    return dict(
        collect_rows(queries.read_table(spark, data_dir, "documents"), "doc_id", "text")
    )


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.repeated_passages, queries_sql.REPEATED_PASSAGES),
        (queries.repeated_lines, queries_sql.REPEATED_LINES),
        (queries.benchmark_contamination, queries_sql.BENCHMARK_CONTAMINATION),
    ],
    ids=["passages", "lines", "contamination"],
)
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    assert_matches_sql(query(spark, data_dir), sql, data_dir)


@pytest.mark.parametrize("turns_per_piece", [1024, 3])
def test_conversation_digests_match_input_turns(spark, data_dir, turns_per_piece):
    turns_df = queries.read_table(spark, data_dir, "conversations")
    counts, transcripts, answers = Counter(), {}, {}
    for conv_id, _, role, text in collect_rows(
        turns_df, "conv_id", "turn", "role", "text"
    ):
        counts[conv_id] += 1
        transcripts[conv_id] = transcripts.get(conv_id, "") + f"{role}\n{text}\n"
        answers[conv_id] = answers.get(conv_id, "") + (
            text if role == "assistant" else ""
        )
    digests_df = queries.conversation_digests(turns_df, turns_per_piece)
    assert [row[:5] for row in collect_rows(digests_df)] == [
        (n, counts[n], sha256(transcripts[n]), len(answers[n]), sha256(answers[n]))
        for n in counts
    ]


def test_token_digests_match_tiktoken(spark, data_dir, texts):
    ranks = bpe.read_ranks(queries.VOCABULARY_FILE)
    reference_encoder = brute_force.tiktoken_encoder(ranks, bpe.SPLIT_PATTERN)
    expected = [
        (
            doc_id,
            len(ids),
            sha256(struct.pack(f"<{len(ids)}I", *ids)),
            sha256(texts[doc_id]),
        )
        for doc_id, ids in zip(texts, map(reference_encoder, texts.values()))
    ]
    assert collect_rows(queries.token_digests(spark, data_dir)) == expected


def test_near_duplicate_documents_match_brute_force(spark, data_dir, texts):
    fingerprints = {doc_id: brute_force.simhash(text) for doc_id, text in texts.items()}
    components = brute_force.find_components(
        fingerprints, lambda a, b: (a ^ b).bit_count() <= 2
    )
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", min_id)
        for doc_id, (_, min_id) in components.items()
    ]
    assert collect_rows(queries.near_duplicate_documents(spark, data_dir)) == expected


def test_near_duplicate_embeddings_match_brute_force(spark, data_dir):
    rows_by_id = {
        row.vec_id: row
        for row in queries.read_table(spark, data_dir, "embeddings").collect()
    }

    def is_near_duplicate(a, b):
        return (
            a.label == b.label
            and brute_force.cosine_similarity(a.embedding, b.embedding) >= 0.93
        )

    components = brute_force.find_components(rows_by_id, is_near_duplicate)
    expected = sorted(
        (vec_id, count, min_id, vec_id == min_id)
        for vec_id, (count, min_id) in components.items()
    )
    assert collect_rows(queries.near_duplicate_embeddings(spark, data_dir)) == expected


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_held_out_error_rate_is_low_for_both_classes(spark, data_root, scale):
    scores_df = queries.quality_scores(spark, data_root / scale)
    rows = scores_df.join(
        queries.read_table(spark, data_root / scale, "labels"), "doc_id"
    ).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    confusion = Counter((row.quality, row.predicted) for row in rows if row.held_out)
    assert (
        confusion[1, 0] <= 0.01 * confusion[1, 1]
        and confusion[0, 1] <= 0.05 * confusion[0, 0]
    )


def test_scores_ignore_held_out_labels_language_and_source(spark, data_dir):
    documents_df, labels_df = (
        queries.read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    flipped_quality = F.when(queries.is_held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    scores_df = queries.score_quality(
        documents_df.drop("lang", "source"),
        labels_df.withColumn("quality", flipped_quality),
    )
    expected = collect_rows(queries.quality_scores(spark, data_dir), "doc_id", "score")
    assert collect_rows(scores_df, "doc_id", "score") == expected


def test_document_shards_are_balanced_by_byte_size(spark, data_dir, texts):
    rows = sorted(queries.document_shards(spark, data_dir).collect())
    encoded = {doc_id: text.encode() for doc_id, text in texts.items()}
    assert [row[:3] for row in rows] == [
        (doc_id, len(b) + 1, zlib.crc32(b)) for doc_id, b in encoded.items()
    ]
    mean_shard_size = sum(row.size for row in rows) / 8
    for shard in range(8):
        shard_rows = [row for row in rows if row.shard == shard]
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        assert sum(row.size for row in shard_rows) == pytest.approx(
            mean_shard_size, rel=0.1
        )
