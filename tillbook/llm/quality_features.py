"""Feature extraction for the quality classifier: text statistics, hashed metadata and words."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillbook.llm.arrays import to_object_array, is_run_start
from tillbook.llm.factorisation_machine import SparseRows
from tillbook.llm.words import EncodedWords, encode_words

# The fraction of a text's bytes in each of these classes is used as a statistic.
_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "spaces": b" \t",
    "line_ends": b"\n",
    "stops_and_commas": b".,",
    "other_punctuation": b"!\"'()-:;?",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
    "non_ascii": bytes(range(128, 256)),
}
STATISTICS = (
    "words",
    "word_length",
    "distinct_words",
    "distinct_word_pairs",
    "commonest_word",
    "stuttered_words",
    "letterless_words",
    *_BYTE_CLASSES,
)

# Feature index order: statistics, metadata hash buckets, word hash buckets.
METADATA_BUCKETS = 2**10
FIRST_WORD_FEATURE = len(STATISTICS) + METADATA_BUCKETS


def document_features(batch: pa.RecordBatch, word_buckets: int) -> SparseRows:
    """Extract sparse features from each row's full `text` and `metadata` (a list of hashes)."""
    n_rows = len(batch)
    words = encode_words(pc.ascii_lower(batch["text"]))
    n_words = np.bincount(words.row, minlength=n_rows)
    bucket_by_code = (words.hashes[0] % word_buckets).astype(np.int32)
    rows, buckets, counts = _count_pairs(words.row, bucket_by_code[words.code])

    statistics = _word_statistics(words, n_words) | _byte_statistics(batch["text"])
    row_ids = np.arange(n_rows)
    parts = [
        (row_ids, np.full(n_rows, i), statistics[name])
        for i, name in enumerate(STATISTICS)
    ]
    metadata = (
        len(STATISTICS) + batch["metadata"].flatten().to_numpy() % METADATA_BUCKETS
    )
    parts.append(
        (row_ids.repeat(len(metadata) // n_rows), metadata, np.ones(len(metadata)))
    )
    # Square roots of relative frequencies give a unit L2 norm regardless of text length.
    parts.append((rows, FIRST_WORD_FEATURE + buckets, np.sqrt(counts / n_words[rows])))
    return SparseRows(n_rows, *map(np.concatenate, zip(*parts)))


def _count_pairs(
    rows: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (row, value) pairs and their counts. Values must fit in 32 bits."""
    pairs = np.sort(rows << 32 | values)
    starts = np.flatnonzero(is_run_start(pairs))
    return (
        pairs[starts] >> 32,
        pairs[starts] & 0xFFFFFFFF,
        np.diff(starts, append=len(pairs)),
    )


def _word_statistics(words: EncodedWords, n_words: np.ndarray) -> dict:
    def mean_per_word(
        rows: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(rows, weights, len(n_words)) / np.maximum(n_words, 1)

    word_rows, codes, counts = _count_pairs(words.row, words.code)
    max_counts = np.zeros(len(n_words), np.int64)
    np.maximum.at(max_counts, word_rows, counts)
    lengths = pc.binary_length(words.vocabulary).to_numpy()
    has_letter = np.asarray(pc.match_substring_regex(words.vocabulary, r"\pL"))

    bigram_ends = np.flatnonzero(~is_run_start(words.row))
    first_code = words.code[bigram_ends - 1]
    second_code = words.code[bigram_ends]
    hash1, hash2 = words.hashes.astype(np.uint32)
    bigram_rows = _count_pairs(
        words.row[bigram_ends], hash1[first_code] ^ hash2[second_code]
    )[0]
    return {
        "words": np.log1p(n_words),
        "word_length": np.log1p(mean_per_word(word_rows, counts * lengths[codes])),
        "distinct_words": mean_per_word(word_rows),
        "distinct_word_pairs": mean_per_word(bigram_rows),
        "commonest_word": max_counts / np.maximum(n_words, 1),
        "stuttered_words": mean_per_word(
            words.row[bigram_ends[first_code == second_code]]
        ),
        "letterless_words": mean_per_word(word_rows, counts * ~has_letter[codes]),
    }


def _byte_statistics(texts: pa.Array) -> dict:
    encoded = to_object_array(texts.cast(pa.large_binary()))
    counts = np.array(
        [np.bincount(np.frombuffer(text, np.uint8), None, 256) for text in encoded]
    )
    sizes = np.maximum(counts.sum(axis=1), 1)
    return {
        name: counts[:, list(chars)].sum(axis=1) / sizes
        for name, chars in _BYTE_CLASSES.items()
    }
