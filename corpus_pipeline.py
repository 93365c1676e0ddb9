"""Turn a table of documents into training tokens, in five stages.

Each stage takes the Spark session, the output of the previous stage, and the data directory. All
but the last preserve their input columns, regardless of name. Every stage processes full texts of
any length and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm import queries
from tillbook.llm.decontamination import find_contamination
from tillbook.llm.frames import restore, stash_columns
from tillbook.llm.line_dedup import remove_similar_lines
from tillbook.llm.simhash import drop_near_duplicates
from tillbook.scratch import new_scratch_path


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects.

    Null text is scored as empty, and duplicate rows score the same. With no labels, keep all rows.
    """
    labels = queries.read_table(spark, sf_dir, "labels")
    scored_df = queries.score_quality(
        _select_working_columns(docs, "doc_id", "text", "n_chars"), labels
    )
    return restore(scored_df.filter("predicted = 1"), docs, {})


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that are near-duplicates of an earlier line, and recompute `n_chars`.

    No rows are dropped: null text stays null, and duplicate rows get the same result. The next
    stage treats documents left with no words as duplicates of each other.
    """
    deduped_df = remove_similar_lines(
        _select_working_columns(docs, "doc_id", "text"), queries.MIN_LINE_SIMILARITY
    )
    return restore(
        deduped_df,
        docs,
        {"text": F.col("text"), "n_chars": F.length("text").cast("bigint")},
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, the one with the lowest id, per SimHash near-duplicate cluster.

    Duplicate rows share a cluster, as do all texts that are null or have no words. Null ids sort last.
    """
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def drop_contaminated_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark n-gram. Null and empty texts never match."""
    benchmark = queries.read_table(spark, sf_dir, "benchmark")
    flagged_df = find_contamination(
        _select_working_columns(docs, "text"), benchmark, queries.BENCHMARK_WINDOW_WORDS
    )
    return restore(flagged_df.filter("NOT contaminated"), docs, {})


def tokenize_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document into token ids, with digests of the ids and of the decoded text.

    Null and empty texts have no tokens.
    """
    return queries.tokenize(docs.select("doc_id", "text"))


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("benchmark_decontamination", drop_contaminated_documents),
    ("byte_level_bpe", tokenize_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each output to shared scratch storage."""
    docs = queries.read_table(spark, sf_dir, "documents")
    scratch_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{scratch_dir}/{name}")
    return docs


def _select_working_columns(docs: DataFrame, *columns: str) -> DataFrame:
    """Select an operator's input columns, stashing all originals so it can't overwrite them."""
    return stash_columns(docs, **{name: F.col(name) for name in columns})
