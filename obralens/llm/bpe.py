"""Shuffle-free byte-level BPE encoding and decoding from a merge ranks file.

Pre-tokens are encoded in two tiers. A minimal perfect hash resolves those already in the
vocabulary. The rest are merged pairwise, lowest rank first, using a heap and a linked list.
"""

import base64
import re
from collections.abc import Mapping
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from obralens.llm.corpus import WorkerCache, with_struct_fields
from obralens.llm.perfect_hash import PerfectHash
from obralens.llm.pieces import (
    SPLIT_PATTERN,
    TOKEN_ID_DTYPE,
    PieceEncoder,
    TokenIds,
    token_ids_type,
)
from obralens.llm.words import to_binary_array, flatten_bytes, lengths_to_offsets

MAX_VOCABULARY_BYTES = 64 * 2**20

PRE_TOKEN_PATTERN = regex.compile(SPLIT_PATTERN)

# Letters and numbers added after Unicode 16, the version tiktoken uses for pre-tokenization.
NEWER_UNICODE_PATTERN = re.compile(
    r"[\u0558\u058B\u058C\u088F\u0C5C\u0CDC\u208F\u209D-\u209F\uA7CE\uA7CF\uA7D2\uA7D4\uA7DD\uA7E2"
    r"\uA7F1\uAB6C\uAB6D\U000107BB-\U000107BF\U00010940-\U00010959\U00010EC5-\U00010EC7"
    r"\U00010ED9-\U00010EEE\U00011B0A\U00011DB0-\U00011DDB\U00011DE0-\U00011DE9\U00011DF1\U0001246F"
    r"\U00012475-\U0001247F\U00012550-\U00012686\U00016EA0-\U00016EB8\U00016EBB-\U00016ED3"
    r"\U00016FF2-\U00016FF6\U000187F8-\U000187FF\U00018CD6-\U00018CDA\U00018D09-\U00018D20"
    r"\U00018D80-\U00018DF2\U00018E00-\U00019191\U000191A0-\U000191D2\U0001B123-\U0001B128"
    r"\U0001B168\U0001D6A6\U0001DF1F-\U0001DF24\U0001DF2B-\U0001DF81\U0001DF90-\U0001DF96"
    r"\U0001DFCD-\U0001DFFF\U0001E6C0-\U0001E6DE\U0001E6E0-\U0001E6E2\U0001E6E4\U0001E6E5"
    r"\U0001E6E7-\U0001E6ED\U0001E6F0-\U0001E6F4\U0001E6FE\U0001E6FF\U0002B73A-\U0002B73F\U0002B81E"
    r"\U0002CEA2-\U0002CEAD\U000323B0-\U00033479\U0003D000-\U0003FC3F]"
)


class BytePairCodec:
    """Encodes and decodes columns using the ranks in a `.tiktoken` file, without special tokens.

    Rows are processed independently and duplicates are preserved. Null text is treated as empty.
    Output columns overwrite existing columns of the same name. With `packed`, token ids are stored
    as binary (see `pieces.token_ids_type`).
    """

    def __init__(self, spark: SparkSession, ranks_path: str) -> None:
        ranks = read_ranks(ranks_path)
        self._vocabulary = WorkerCache(spark, lambda: Vocabulary(ranks))

    def encode(self, documents: DataFrame, packed: bool = False) -> DataFrame:
        """Encode `text` into a `token_ids` column."""
        vocabulary = self._vocabulary

        @arrow_udf(token_ids_type(packed))
        def encode_udf(texts: pa.Array) -> pa.Array:
            return vocabulary.get().encode(texts).to_arrow(packed)

        return documents.withColumn("token_ids", encode_udf("text"))

    def decode(self, documents: DataFrame) -> DataFrame:
        """Decode the `token_ids` array into `decoded` bytes, skipping null and unknown ids."""
        vocabulary = self._vocabulary

        @arrow_udf("binary")
        def decode_udf(id_lists: pa.Array) -> pa.Array:
            lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
            ids = id_lists.flatten().fill_null(-1).to_numpy().astype(np.uint64)
            return vocabulary.get().decode(TokenIds(ids, lengths_to_offsets(lengths)))

        return documents.withColumn("decoded", decode_udf("token_ids"))

    def round_trip(self, documents: DataFrame, packed: bool = False) -> DataFrame:
        """Add `token_ids`, `n_tokens` and `decoded` using a single Python UDF."""
        vocabulary = self._vocabulary

        @arrow_udf(
            f"token_ids {token_ids_type(packed)}, n_tokens bigint, decoded binary"
        )
        def round_trip_udf(texts: pa.Array) -> pa.Array:
            tokens = vocabulary.get().encode(texts)
            return pa.StructArray.from_arrays(
                [
                    tokens.to_arrow(packed),
                    np.diff(tokens.offsets),
                    vocabulary.get().decode(tokens),
                ],
                ["token_ids", "n_tokens", "decoded"],
            )

        return with_struct_fields(documents, round_trip_udf("text"))


class Vocabulary:
    """Worker-side codec that processes one Arrow batch at a time."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self._ranks = ranks
        self._whole_tokens = PerfectHash(pa.array(list(ranks), pa.binary()))
        self._ids = np.array([*ranks.values(), -1])
        by_id = {rank: token for token, rank in ranks.items()}
        self._bytes_by_id = pa.array(
            [by_id.get(rank, b"") for rank in range(max(by_id) + 2)]
        )
        self._pieces = PieceEncoder(self._encode_pieces)

    def encode(self, texts: pa.Array) -> TokenIds:
        """Encode each text into token ids."""
        return self._pieces.encode(texts)

    def decode(self, tokens: TokenIds) -> pa.Array:
        """Decode each text's token ids into bytes."""
        ids = np.minimum(tokens.ids, len(self._bytes_by_id) - 1)
        data, byte_offsets = flatten_bytes(self._bytes_by_id.take(ids))
        return to_binary_array(data, byte_offsets[tokens.offsets])

    def _encode_pieces(self, pieces: list[str]) -> TokenIds:
        splits = [split_pre_tokens(piece) for piece in pieces]
        pre_tokens = [match.encode() for matches in splits for match in matches]
        vocab_ids = self._ids[
            self._whole_tokens.find(pa.array(pre_tokens, pa.binary()))
        ]
        ids, offsets = [], [0]
        for pre_token, vocab_id in zip(pre_tokens, vocab_ids.tolist()):
            ids += [vocab_id] if vocab_id >= 0 else merge_bytes(pre_token, self._ranks)
            offsets.append(len(ids))
        piece_offsets = lengths_to_offsets([len(matches) for matches in splits])
        return TokenIds(np.array(ids, TOKEN_ID_DTYPE), np.array(offsets)[piece_offsets])


def split_pre_tokens(text: str) -> list[str]:
    """Split text into pre-tokens, treating `NEWER_UNICODE_PATTERN` matches as symbols."""
    if text.isascii() or not NEWER_UNICODE_PATTERN.search(text):
        return PRE_TOKEN_PATTERN.findall(text)
    matches = PRE_TOKEN_PATTERN.finditer(NEWER_UNICODE_PATTERN.sub("?", text))
    return [text[match.start() : match.end()] for match in matches]


def merge_bytes(word: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """BPE-encode a pre-token in O(n log n). On equal ranks, the leftmost pair merges first.

    Segments form a doubly linked list indexed by start offset. Each heap entry spans two adjacent
    segments; entries invalidated by an earlier merge are skipped when popped.
    """
    size, get_rank = len(word), ranks.get
    next_start = list(range(1, size + 1))
    prev_start = list(range(-1, size))
    heap = [
        (rank, start, start + 2)
        for start in range(size - 1)
        if (rank := get_rank(word[start : start + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, end = heappop(heap)
        middle = next_start[start]
        if middle >= end or next_start[middle] != end:
            continue
        next_start[start], prev_start[end], next_start[middle] = end, start, size + 1
        if start and (rank := get_rank(word[prev_start[start] : end])) is not None:
            heappush(heap, (rank, prev_start[start], end))
        if end < size and (rank := get_rank(word[start : next_start[end]])) is not None:
            heappush(heap, (rank, start, next_start[end]))

    ids, start = [], 0
    while start < size:
        ids.append(ranks[word[start : next_start[start]]])
        start = next_start[start]
    return ids


def read_vocabulary(path: str) -> bytes:
    """Read a local vocabulary file, raising ValueError if it is too large to broadcast."""
    if Path(path).stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} has over {MAX_VOCABULARY_BYTES:,} bytes")
    return Path(path).read_bytes()


def read_ranks(path: str) -> dict[bytes, int]:
    """Read merge ranks from a file with one base64-encoded token and its rank per line."""
    fields = read_vocabulary(path).split()
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in zip(fields[::2], fields[1::2])
    }
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            f"{path} is not a byte-level vocabulary: some single bytes have no rank"
        )
    return ranks
