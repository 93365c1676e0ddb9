"""Remove passages that occur earlier in the corpus, found by Rabin-Karp hashes of word windows.

1. Each task hashes every window of its documents. A window that repeats within one slab of text is
   settled on the spot, so even a passage that every document has is shuffled once per slab.
2. Windows are shuffled into buckets by hash, packed into parcels of about ten bytes a window. Each
   bucket counts its hashes and reports all but the first window of those that repeat.
3. Each document's repeated windows merge into maximal spans, which are cut out of its text.

One hash picks the bucket, and another, of 64 bits, tells windows apart within it. Buckets multiply
with the corpus, so at any size a window is mistaken for another with a chance under 1 in 10^12.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import arrow_function, objects, opens_run, slabs
from tillbook.llm.frames import DOCUMENT, identify, restore, utf8
from tillbook.llm.words import cut_words, hash_words, merge_spans, word_bounds
from tillbook.scratch import checkpoint

# The bases of the two polynomial hashes. They are odd, and so have inverses modulo 2^64.
_BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)

_WINDOW = np.dtype(
    [
        ("hash", "<u8"),
        ("doc", "<i8"),
        ("variant", "<i8"),
        ("start", "<i4"),
        ("settled", "?"),
    ]
)
_SPANS = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
_SPANS_TYPE = "array<struct<start: int, end: int>>"


def remove_repeated_passages(
    documents: DataFrame,
    window_words: int = 20,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    bucket_bytes: int = 8 * 2**20,
) -> DataFrame:
    """Cut out each word of every window that also starts earlier, here or in an earlier document.

    Words are separated by ASCII whitespace and compare exactly. Windows are judged on the input,
    not on what is left. Returns every row, with the text that remains, the `n_words` it had, the
    `n_removed`, and the `removed_spans` as half-open ranges of word numbers from 0. The whitespace
    after a removed word goes with it. There is one bucket for each `bucket_bytes` of text.

    A null text stays null and has no words, and one shorter than a window stays as it is. Rows that
    are equal in id and text are one document and get the same result. Different texts under one id
    are ordered by their hash, and a null id comes last. No rows give no rows.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    rows = identify(documents, id_column, text_column)
    texts = rows.select(*DOCUMENT, "text")
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(
        text_bytes // bucket_bytes + 1,
        rows.sparkSession.sparkContext.defaultParallelism,
    )

    spans = (
        _parcels(texts, window_words, buckets)
        .repartitionById(buckets, "bucket")
        .groupBy("bucket")
        .applyInArrow(_repeated_windows, "doc bigint, variant bigint, start int")
        .groupBy(*DOCUMENT)
        .agg(F.collect_list("start").alias("starts"))
        .select(*DOCUMENT, _maximal_spans(F.col("starts"), window_words).alias("spans"))
    )
    cut = (
        rows.join(checkpoint(spans), DOCUMENT, "left")
        .withColumn("spans", F.coalesce("spans", F.array().cast(_SPANS_TYPE)))
        .withColumn("cut", _cut(utf8("text"), F.col("spans")))
    )
    results = {
        text_column: F.when(F.isnotnull("text"), F.col("cut.kept").cast("string")),
        "n_words": F.col("cut.n_words"),
        "n_removed": F.expr(
            "aggregate(spans, 0L, (sum, span) -> sum + span.end - span.start)"
        ),
        "removed_spans": F.col("spans"),
    }
    return restore(cut, documents, results)


def rolling_hashes(values: np.ndarray, length: int, base: int) -> np.ndarray:
    """The polynomial hash modulo 2^64 of every run of `length` values, in constant time each.

    It is the difference of two prefix sums, divided by the power of the base at which it starts.
    """

    def powers(factor: int) -> np.ndarray:
        return np.cumprod(np.full(len(values), factor, np.uint64))

    prefix_sums = np.append(np.uint64(0), np.cumsum(values * powers(base)))
    runs = prefix_sums[length:] - prefix_sums[:-length]
    return runs * powers(pow(base, -1, 2**64))[: len(runs)]


def _parcels(texts: DataFrame, length: int, buckets: int) -> DataFrame:
    """The windows of each slab of documents, as one parcel per bucket."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for slab in slabs(batches):
            windows, route = _hash_windows(slab, length)
            if not len(windows):
                continue
            # A settled window only has to reach its document, by way of any bucket.
            settled = windows["settled"] = _is_later_copy(windows)
            route[settled] = windows["doc"][settled].view(np.uint64) * np.uint64(
                _BASES[0]
            )
            windows["hash"][settled] = 0
            bucket = ((route >> np.uint64(32)) % buckets).astype(
                np.min_scalar_type(buckets)
            )
            order = np.argsort(bucket, kind="stable")
            firsts = np.flatnonzero(opens_run(bucket[order]))
            parcels = np.split(windows.take(order), firsts[1:])
            yield pa.record_batch(
                {
                    "bucket": bucket[order[firsts]].astype(np.int32),
                    "count": pa.array(map(len, parcels), pa.int32()),
                    "windows": pa.array(map(_pack, parcels), pa.binary()),
                }
            )

    return texts.mapInArrow(deal, "bucket int, count int, windows binary")


def _hash_windows(slab: pa.RecordBatch, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The windows of the slab's documents, and a second hash of each."""
    words, word_rows = cut_words(slab["text"])
    last_rows = word_rows[length - 1 :]
    firsts = np.flatnonzero(word_rows[: len(last_rows)] == last_rows)
    rows = word_rows[firsts]
    windows = np.zeros(len(firsts), _WINDOW)
    windows["hash"], second_hash = (
        rolling_hashes(half, length, base)[firsts]
        for half, base in zip(hash_words(words), _BASES)
    )
    windows["start"] = firsts - np.searchsorted(word_rows, np.arange(len(slab)))[rows]
    for name in DOCUMENT:
        windows[name] = slab[name].to_numpy()[rows]
    return windows, second_hash


def _is_later_copy(windows: np.ndarray) -> np.ndarray:
    """Whether another of these windows has the same hash and starts earlier."""
    _, group, counts = np.unique(
        windows["hash"], return_inverse=True, return_counts=True
    )
    repeated = np.flatnonzero(counts[group] > 1)
    places = [windows[name] for name in ("start", "variant", "doc")]
    repeated = repeated[np.lexsort([column[repeated] for column in (*places, group)])]
    is_first = opens_run(group[repeated])
    first = repeated[is_first][np.cumsum(is_first) - 1]
    # A repeated row brings the first window twice, and that makes it no later.
    is_later = np.zeros(len(windows), bool)
    is_later[repeated] = np.any(
        [column[repeated] != column[first] for column in places], axis=0
    )
    return is_later


def _pack(windows: np.ndarray) -> bytes:
    """Ids become differences and like bytes are put side by side, so all but the hashes shrink."""
    windows["doc"] = np.diff(windows["doc"], prepend=0)
    planes = windows.view(np.uint8).reshape(len(windows), -1).T
    return pa.compress(np.ascontiguousarray(planes), "zstd", asbytes=True)


def _unpack(count: int, packed: bytes) -> np.ndarray:
    planes = np.frombuffer(
        pa.decompress(packed, count * _WINDOW.itemsize, "zstd"), np.uint8
    )
    windows = planes.reshape(-1, count).T.flatten().view(_WINDOW)
    windows["doc"] = np.cumsum(windows["doc"])
    return windows


def _repeated_windows(parcels: pa.Table) -> pa.Table:
    """For one bucket, the place of each window that repeats an earlier one."""
    unpacked = map(
        _unpack, parcels["count"].to_pylist(), parcels["windows"].to_pylist()
    )
    windows = np.concatenate(list(unpacked))
    settled, counted = (
        windows.compress(windows["settled"] == flag) for flag in (True, False)
    )
    repeats = np.concatenate([settled, counted.compress(_is_later_copy(counted))])
    return pa.table({name: repeats[name].copy() for name in (*DOCUMENT, "start")})


def _maximal_spans(window_starts: Column, length: int) -> Column:
    @arrow_function(_SPANS_TYPE)
    def merge(documents: pa.Array) -> pa.Array:
        all_starts = (document.values.to_numpy() for document in documents)
        spans = [
            list(zip(*merge_spans(starts, starts + length))) for starts in all_starts
        ]
        return pa.array(spans, _SPANS)

    return merge(window_starts)


def _cut(text: Column, word_spans: Column) -> Column:
    """The bytes that are `kept` of a text without the spans, and the `n_words` it had."""

    def cut_one(text: bytes, spans: list[dict]) -> tuple[bytes, int]:
        if not spans:
            return text, len(text.split())
        starts = np.append(word_bounds(text)[0], len(text))
        edges = [
            0,
            *(starts[word] for span in spans for word in span.values()),
            len(text),
        ]
        return (
            b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])),
            len(starts) - 1,
        )

    @arrow_function("kept binary, n_words bigint")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        kind = pa.struct({"kept": pa.binary(), "n_words": pa.int64()})
        return pa.array(list(map(cut_one, objects(texts), spans.to_pylist())), kind)

    return cut(text, word_spans)
