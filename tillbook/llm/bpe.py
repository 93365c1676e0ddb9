"""Byte-level BPE encoding and decoding with a given vocabulary of token ranks.

A regex splits the text into pre-tokens, which are resolved in two tiers. Pre-tokens that are
already in the vocabulary are looked up in a minimal perfect hash table. The rest start as a linked
list of bytes, and adjacent parts are merged in rank order using a heap, so even a very long
pre-token takes O(n log n). Each distinct pre-token in a batch is looked up once.
"""

import base64
import os
import struct
from collections.abc import Callable, Iterator, Mapping
from functools import lru_cache
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.arrays import (
    nondeterministic_arrow_udf,
    list_array,
    to_object_array,
    chunk_by_size,
)
from tillbook.llm.frames import restore, stash_columns, to_utf8_bytes
from tillbook.llm.perfect_hash import PerfectHash, build_perfect_hash
from tillbook.llm.pre_tokens import SPLIT_PATTERN, BatchSplitter, make_batch_splitter

# The vocabulary is broadcast, so token ids must stay below this limit.
MAX_VOCABULARY = 2**21

_PRE_TOKEN_CACHE_SIZE = 2**18
# Pre-tokenisation uses about 25 bytes of memory per byte of text.
_BATCH_BYTES = 2**19
_ROUND_TRIP_FIELDS = {
    "token_ids": "array<int>",
    "packed_ids": "binary",
    "decoded": "binary",
}


def read_ranks(file_name: str, directory: str | None = None) -> dict[bytes, int]:
    """Read one Base64 token and its rank per line. `directory` defaults to `$TOKENIZER_DIR`."""
    lines = (
        Path(directory or os.environ["TOKENIZER_DIR"], file_name)
        .read_bytes()
        .splitlines()
    )
    entries = (line.split() for line in lines if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in entries}


def encode(
    documents: DataFrame,
    ranks: Mapping[bytes, int],
    pattern: str = SPLIT_PATTERN,
    *,
    text_column: str = "text",
) -> DataFrame:
    """Tokenise each text in full and add a `token_ids` column. No special tokens are used.

    Rows are encoded independently, without a shuffle, so duplicates are preserved and empty input
    gives empty output. Null and empty texts give an empty array. Invalid UTF-8 is encoded as is.
    """
    vocabulary = _Vocabulary(documents.sparkSession, ranks)
    splitter = make_batch_splitter(pattern)

    @nondeterministic_arrow_udf("array<int>")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode_texts = vocabulary.encoder(splitter)
        return (_unpack_token_ids(encode_texts(texts)) for texts in batches)

    return documents.withColumn("token_ids", encode_udf(to_utf8_bytes(text_column)))


def decode(
    df: DataFrame, ranks: Mapping[bytes, int], *, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode each row's token ids into a binary `decoded` column; cast it to string to get text.

    An empty array gives empty bytes. A null array, or one with a null or unknown id, gives null.
    """
    vocabulary = _Vocabulary(df.sparkSession, ranks)

    @nondeterministic_arrow_udf("binary")
    def decode_udf(id_lists: pa.Array) -> pa.Array:
        return vocabulary.decode(id_lists)

    return df.withColumn("decoded", decode_udf(ids_column))


def round_trip(
    documents: DataFrame,
    ranks: Mapping[bytes, int],
    pattern: str = SPLIT_PATTERN,
    *,
    text_column: str = "text",
) -> DataFrame:
    """Encode and then decode in one Python worker, e.g. to validate a vocabulary on a corpus.

    Adds `token_ids`, `decoded` and `packed_ids` (the ids as little-endian 32-bit integers).
    """
    vocabulary = _Vocabulary(documents.sparkSession, ranks)
    splitter = make_batch_splitter(pattern)

    @nondeterministic_arrow_udf(", ".join(map(" ".join, _ROUND_TRIP_FIELDS.items())))
    def round_trip_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode_texts = vocabulary.encoder(splitter)
        for texts in batches:
            packed = encode_texts(texts)
            id_lists = _unpack_token_ids(packed)
            columns = [id_lists, packed, vocabulary.decode(id_lists)]
            yield pa.StructArray.from_arrays(columns, list(_ROUND_TRIP_FIELDS))

    df = stash_columns(documents, coded=round_trip_udf(to_utf8_bytes(text_column)))
    return restore(
        df, documents, {name: F.col("coded")[name] for name in _ROUND_TRIP_FIELDS}
    )


class _Vocabulary:
    """Broadcast lookup tables: token ranks, their perfect hash table and the id-to-token array."""

    def __init__(self, spark: SparkSession, ranks: Mapping[bytes, int]):
        if not all(bytes([byte]) in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        id_to_token = {rank: token for token, rank in ranks.items()}
        if (
            len(id_to_token) < len(ranks)
            or min(id_to_token) < 0
            or max(id_to_token) >= MAX_VOCABULARY
        ):
            raise ValueError(
                f"ranks must be distinct and from 0 to {MAX_VOCABULARY - 1}"
            )
        broadcast = spark.sparkContext.broadcast
        self.tables = broadcast((dict(ranks), tuple(build_perfect_hash(ranks))))
        self.tokens = broadcast(
            pa.array(map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary())
        )

    def encoder(self, splitter: BatchSplitter) -> Callable[[pa.Array], pa.Array]:
        """Return a function that encodes texts to packed ids, with an LRU cache of pre-tokens."""
        ranks = self.tables.value[0]
        token_lookup = PerfectHash(*self.tables.value[1])

        @lru_cache(_PRE_TOKEN_CACHE_SIZE)
        def encode_pre_token(pre_token: bytes) -> bytes:
            rank = token_lookup.get(pre_token)
            ids = merge_bytes(pre_token, ranks) if rank is None else [rank]
            return struct.pack(f"<{len(ids)}i", *ids)

        def encode_pre_token_lists(pre_tokens: pa.ListArray) -> pa.Array:
            distinct = pre_tokens.values.dictionary_encode()
            packed = pa.array(
                map(encode_pre_token, to_object_array(distinct.dictionary)), pa.binary()
            )
            packed_lists = pa.ListArray.from_arrays(
                pre_tokens.offsets, packed.take(distinct.indices)
            )
            return pc.binary_join(packed_lists, b"")

        def encode_texts(texts: pa.Array) -> pa.Array:
            chunks = chunk_by_size(pc.binary_length(texts).to_numpy(), _BATCH_BYTES)
            packed = [
                encode_pre_token_lists(splitter(to_object_array(texts[chunk])))
                for chunk in chunks
            ]
            return pa.chunked_array(packed, pa.binary()).combine_chunks()

        return encode_texts

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten()
        tokens = self.tokens.value
        in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(tokens)))
        lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        joined = pc.binary_join(
            list_array(tokens.take(pc.if_else(in_range, ids, None)), lengths), b""
        )
        return pc.if_else(id_lists.is_valid(), joined, None)


def _unpack_token_ids(packed: pa.Array) -> pa.ListArray:
    ids = np.frombuffer(b"".join(to_object_array(packed)), "<i4")
    return list_array(ids, pc.binary_length(packed).to_numpy() // ids.itemsize)


def merge_bytes(pre_token: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Apply BPE merges, lowest rank first and leftmost on ties, and return the token ids.

    Each part is identified by its start offset. The heap holds candidate merges as (rank, start,
    end). Entries made stale by an earlier merge are skipped when popped.
    """
    size, get_rank = len(pre_token), ranks.get
    tombstone = size + 1
    next_start = list(range(1, size + 3))
    prev_start = list(range(-1, size))
    heap = [
        (rank, start, start + 2)
        for start in range(size - 1)
        if (rank := get_rank(pre_token[start : start + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, end = heappop(heap)
        middle = next_start[start]
        if next_start[middle] != end:
            continue
        next_start[start], next_start[middle], prev_start[end] = end, tombstone, start
        if start and (rank := get_rank(pre_token[prev_start[start] : end])) is not None:
            heappush(heap, (rank, prev_start[start], end))
        if (
            end < size
            and (rank := get_rank(pre_token[start : next_start[end]])) is not None
        ):
            heappush(heap, (rank, start, next_start[end]))

    ids, start = [], 0
    while start < size:
        ids.append(ranks[pre_token[start : next_start[start]]])
        start = next_start[start]
    return ids
