"""Queries that run the corpus operators on a data directory with production settings.

Texts and token lists are reported as SHA-256 digests, so that runs can be compared cheaply.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm import bpe
from tillbook.llm.chat import format_conversations
from tillbook.llm.chat_template import ChatTemplate
from tillbook.llm.decontamination import find_contamination
from tillbook.llm.embedding_dedup import group_similar_vectors
from tillbook.llm.frames import to_utf8_bytes
from tillbook.llm.line_dedup import remove_similar_lines
from tillbook.llm.quality import fit_quality_model
from tillbook.llm.sharding import assign_shards
from tillbook.llm.simhash import simhash_groups
from tillbook.llm.substring_dedup import remove_repeated_passages
from tillbook.sources.datasets import dataset_path

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
PASSAGE_WORDS = 20
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2
MIN_COSINE_SIMILARITY = 0.93
MIN_LINE_SIMILARITY = 0.8
BENCHMARK_WINDOW_WORDS = 10
NUM_SHARDS = 8


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from the data directory."""
    return spark.read.parquet(dataset_path(data_dir, name))


def conversation_digests(turns: DataFrame, turns_per_chunk: int = 1024) -> DataFrame:
    """Format conversations, then hash the turns and loss text parsed back from the output.

    A digest can't be computed in parts, so the chunks of a long conversation are concatenated in
    the final aggregation. Single-chunk conversations are hashed in the task that formats them.
    """
    template = ChatTemplate()
    newline = F.lit("\n")
    lines = F.transform(
        "turns", lambda turn: F.concat(turn.role, newline, turn.text, newline)
    )
    loss_texts = F.filter("segments", lambda segment: segment.loss).getField("text")
    chunks = (
        format_conversations(turns, template, turns_per_chunk)
        .withColumn("turns", template.read_turns(F.col("text")))
        .withColumn("transcript", F.array_join(lines, ""))
        .withColumn("trained", template.unescape(F.array_join(loss_texts, "")))
    )

    def aggregate_digest(column: str) -> Column:
        is_single_chunk = F.col("n_pieces") == 1
        part = (
            F.when(is_single_chunk, _sha256(column))
            .otherwise(F.col(column))
            .alias("part")
        )
        joined = F.array_join(
            F.sort_array(F.collect_list(F.struct("piece", part)))["part"], ""
        )
        return F.when(is_single_chunk, joined).otherwise(_sha256(joined))

    aggregations = {
        "n_turns": F.sum(F.size("turns")),
        "turns_sha256": aggregate_digest("transcript"),
        "loss_chars": F.sum(F.length("trained")),
        "loss_sha256": aggregate_digest("trained"),
        "formatted_chars": F.sum(F.length("text")),
    }
    return (
        chunks.groupBy("conv_id", "n_pieces", "problem", "first_bad_turn")
        .agg(*(column.alias(name) for name, column in aggregations.items()))
        .select("conv_id", *aggregations, "problem", "first_bad_turn")
    )


def tokenize(documents: DataFrame) -> DataFrame:
    """Return each document's `token_ids`, token count, and digests of the ids and decoded text."""
    return bpe.round_trip(documents, bpe.read_ranks(VOCABULARY_FILE)).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip every document through byte-level BPE and return token counts and digests."""
    return tokenize(read_table(spark, data_dir, "documents")).drop("token_ids")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages and return each document's word counts and remaining text digest."""
    deduped = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), PASSAGE_WORDS
    )
    single_spaced = F.trim(
        F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return deduped.select(
        "doc_id", "n_words", "n_removed", _sha256(single_spaced).alias("kept_sha256")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    documents = read_table(spark, data_dir, "documents")
    groups = simhash_groups(documents, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's neighbour count and near-duplicate group within its label."""
    embeddings = read_table(spark, data_dir, "embeddings")
    groups = group_similar_vectors(
        embeddings, MIN_COSINE_SIMILARITY, label_column="label"
    )
    return groups.select("vec_id", "n_links", "component_id", "kept")


def is_held_out() -> Column:
    """Return whether `doc_id` is in the one-third holdout set used to evaluate the classifier."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def score_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit the classifier on the labels outside the holdout set and score all documents.

    The size bucket is the only metadata feature. Language and source are excluded to avoid bias.
    """
    size = F.coalesce("n_chars", F.length("text"), F.lit(0))
    documents = documents.withColumn("size_class", F.length(F.bin(size)))
    train_labels = labels.filter(~is_held_out())
    return fit_quality_model(
        documents, train_labels, metadata_columns=["size_class"]
    ).score(documents)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted probability that each document is high quality."""
    documents, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scored = score_quality(documents, labels)
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop near-duplicate lines; return each document's removed lines and remaining text digest."""
    deduped = remove_similar_lines(
        read_table(spark, data_dir, "documents"), MIN_LINE_SIMILARITY
    )
    return deduped.select(
        "doc_id",
        "n_lines",
        F.size("removed_lines").cast("bigint").alias("n_removed"),
        "removed_lines",
        _sha256("text").alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word overlap with the benchmark and the items it matches."""
    documents, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(documents, items, BENCHMARK_WINDOW_WORDS).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        _sha256(F.array_join("item_ids", ",")).alias("items_sha256"),
        "contaminated",
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to shards balanced by byte size, keeping identical texts adjacent."""
    text = to_utf8_bytes("text")
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(text).cast("bigint") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        F.xxhash64(text).alias("text_hash"),
    )
    sharded = assign_shards(records, NUM_SHARDS, F.col("text_hash"), F.col("size"))
    return sharded.drop("text_hash").withColumn("grown_shard", F.lit(None).cast("int"))


def _sha256(text: Column | str) -> Column:
    return F.sha2(to_utf8_bytes(text), 256)
