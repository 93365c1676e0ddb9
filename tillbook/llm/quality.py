"""Score document quality with a factorisation machine trained on labelled documents."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import (
    nondeterministic_arrow_udf,
    list_array,
    rebatch_by_text_size,
)
from tillbook.llm.factorisation_machine import (
    FactorisationMachine,
    SparseRows,
    fit_factorisation_machine,
    to_sparse_rows,
)
from tillbook.llm.quality_features import (
    FIRST_WORD_FEATURE,
    STATISTICS,
    document_features,
)
from tillbook.scratch import checkpoint

# Clip each statistic to this many standard deviations from its mean.
_MAX_Z_SCORE = 5
_MIN_STDDEV = 0.02

_SAMPLE_ORDER = ("draw", "id", "label")


@dataclass(frozen=True)
class QualityModel:
    """A fitted factorisation machine with its feature extraction and scaling parameters."""

    machine: FactorisationMachine
    means: np.ndarray
    deviations: np.ndarray
    word_buckets: int
    metadata_columns: tuple[str, ...]

    def score(self, documents: DataFrame, *, text_column: str = "text") -> DataFrame:
        """Add a `score` in [0, 1] and a `predicted` label (1 if the score is >= 0.5, else 0).

        Each document is scored independently on its full text, without a shuffle, so duplicate rows
        are preserved and empty input yields empty output. Null text is treated as empty, and null
        metadata as a separate category.
        """

        @nondeterministic_arrow_udf("double")
        def predict_quality(texts: pa.Array, metadata: pa.Array) -> pa.Array:
            scores = [
                self.machine.probabilities(
                    _standardise(rows, self.means, self.deviations)
                )
                for rows in _extract_features(texts, metadata, self.word_buckets)
            ]
            return pa.array(np.concatenate(scores))

        inputs = _input_columns(text_column, self.metadata_columns)
        scored = documents.withColumn("score", predict_quality(*inputs))
        return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    metadata_columns: Sequence[str] = (),
    max_training_rows: int = 8192,
    word_buckets: int = 2**13,
    rank: int = 8,
    seed: int = 0,
) -> QualityModel:
    """Fit a binary classifier on the documents that have a 0 or 1 label in `labels`.

    At most `max_training_rows` labelled documents are sampled by id hash, so the model doesn't
    depend on input partitioning. Only their features are collected to the driver: 8 bytes for each
    of the `word_buckets` that a document uses. `metadata_columns` are treated as categorical, so
    bucket numeric columns first.

    Other label values, null ids and ids without a document are ignored. Each distinct (id, label)
    pair yields one example, using one of the id's texts. With no labels, every score is 0.5.
    """
    inputs = _input_columns(text_column, metadata_columns)
    texts = documents.select(id_column, *inputs).toDF("id", "text", "metadata")
    sample = (
        labels.select(id_column, F.col(label_column).try_cast("double"))
        .toDF("id", "label")
        .filter("label IN (0, 1)")
        .distinct()
        .join(texts.select("id").distinct(), "id")
        .withColumn("draw", F.xxhash64("id", F.lit(seed)))
        .orderBy(*_SAMPLE_ORDER)
        .limit(max_training_rows)
    )

    @nondeterministic_arrow_udf("array<struct<feature: int, value: float>>")
    def featurise(texts: pa.Array, metadata: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            list(map(_to_list_array, _extract_features(texts, metadata, word_buckets)))
        )

    examples = checkpoint(
        texts.join(F.broadcast(sample), "id")
        .distinct()
        .select(
            *_SAMPLE_ORDER,
            F.xxhash64("text", "metadata").alias("variant"),
            featurise("text", "metadata").alias("features"),
        )
    )
    # Deduplicate by id and label so `max_training_rows` holds even if an id has many texts.
    min_variants = examples.groupBy("id", "label").agg(
        F.min("variant").alias("variant")
    )
    table = examples.join(
        F.broadcast(min_variants), min_variants.columns, "left_semi"
    ).toArrow()
    table = table.sort_by([(name, "ascending") for name in _SAMPLE_ORDER])
    features = table["features"].combine_chunks()
    means, stddevs = np.zeros(len(STATISTICS)), np.ones(len(STATISTICS))
    if len(features):
        statistic_rows = to_sparse_rows(pc.list_slice(features, 0, len(STATISTICS)))
        statistics = statistic_rows.value.reshape(len(features), -1)
        means, stddevs = statistics.mean(axis=0), statistics.std(axis=0).clip(
            _MIN_STDDEV
        )
    machine = fit_factorisation_machine(
        lambda indices: _standardise(
            to_sparse_rows(features.take(indices)), means, stddevs
        ),
        table["label"].to_numpy(),
        FIRST_WORD_FEATURE + word_buckets,
        rank,
        seed=seed,
    )
    return QualityModel(machine, means, stddevs, word_buckets, tuple(metadata_columns))


def _input_columns(
    text_column: str, metadata_columns: Sequence[str]
) -> tuple[Column, Column]:
    text = F.make_valid_utf8(F.coalesce(F.col(text_column).cast("string"), F.lit("")))
    hashes = [
        F.xxhash64(F.lit(name), F.col(name).cast("string")) for name in metadata_columns
    ]
    return text, F.array(*hashes).cast("array<bigint>")


def _extract_features(
    texts: pa.Array, metadata: pa.Array, word_buckets: int
) -> Iterator[SparseRows]:
    batch = pa.record_batch({"text": texts, "metadata": metadata})
    return (
        document_features(chunk, word_buckets)
        for chunk in rebatch_by_text_size([batch])
    )


def _standardise(
    rows: SparseRows, means: np.ndarray, stddevs: np.ndarray
) -> SparseRows:
    indices = np.flatnonzero(rows.feature < len(STATISTICS))
    feature_ids = rows.feature[indices]
    values = rows.value.copy()
    z_scores = (values[indices] - means[feature_ids]) / stddevs[feature_ids]
    values[indices] = z_scores.clip(-_MAX_Z_SCORE, _MAX_Z_SCORE)
    return rows._replace(value=values)


def _to_list_array(rows: SparseRows) -> pa.ListArray:
    order = np.argsort(rows.row, kind="stable")
    fields = [
        rows.feature[order].astype(np.int32),
        rows.value[order].astype(np.float32),
    ]
    entries = pa.StructArray.from_arrays(fields, ["feature", "value"])
    return list_array(entries, np.bincount(rows.row, minlength=rows.size))
