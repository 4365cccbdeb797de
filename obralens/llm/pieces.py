"""Tokenise a batch of texts as deduplicated pieces, so that repeated words are encoded once."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from obralens.llm.words import (
    SPACE,
    WHITESPACE,
    to_binary_array,
    flatten_bytes,
    to_list_array,
)

# Pre-tokenisation regex used by GPT-2-style byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# UTF-8 lead bytes of non-ASCII whitespace characters.
MULTIBYTE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"

# Character classes inferred from a single byte. Values >= `SOLID` are never whitespace.
UNSURE, BLANK, SOLID, ALPHANUMERIC, PUNCTUATION = range(5)

MAX_REMEMBERED_BYTES = 24 * 2**20
ENCODED_PIECE_SCHEMA = pa.schema({"piece": pa.binary(), "ids": pa.binary()})

TOKEN_ID_DTYPE = np.dtype("<u4")


class TokenIds(NamedTuple):
    """Flattened token IDs for a batch of texts: text i has `ids[offsets[i]:offsets[i + 1]]`."""

    ids: np.ndarray
    offsets: np.ndarray

    def to_arrow(self, packed: bool = False) -> pa.Array:
        """Convert to an Arrow array matching the Spark type `token_ids_type(packed)`."""
        ids = self.ids.astype(TOKEN_ID_DTYPE, copy=False)
        if packed:
            return to_binary_array(ids, self.offsets * TOKEN_ID_DTYPE.itemsize)
        return to_list_array(ids.view("<i4"), self.offsets)


def token_ids_type(packed: bool) -> str:
    """Return the Spark type of a token ID column. Packed IDs are little-endian uint32 values."""
    return "binary" if packed else "array<int>"


class PieceEncoder:
    """Splits texts at guaranteed `SPLIT_PATTERN` boundaries and encodes only uncached pieces.

    `encode_pieces` must apply the pattern itself, as a piece may contain several pre-tokens. Texts
    containing any of `no_split` are kept as a single piece. Caching does not affect the results.
    """

    def __init__(
        self,
        encode_pieces: Callable[[list[str]], TokenIds],
        no_split: Sequence[str] = (),
    ) -> None:
        self._encode_pieces = encode_pieces
        self._never_cut = no_split
        self._kinds = bytes(map(_classify_byte, range(256)))
        self._remembered: list[pa.RecordBatch] = []

    def encode(self, texts: pa.Array) -> TokenIds:
        """Return the token IDs of each text, treating nulls as empty strings."""
        data, offsets = flatten_bytes(texts)
        split_offsets = self._cuts(texts, data, offsets)
        pieces = to_binary_array(data, split_offsets).dictionary_encode()
        packed, id_offsets = flatten_bytes(
            self._packed_ids(pieces.dictionary).take(pieces.indices)
        )
        text_offsets = id_offsets[np.searchsorted(split_offsets, offsets)]
        return TokenIds(
            packed.view(TOKEN_ID_DTYPE), text_offsets // TOKEN_ID_DTYPE.itemsize
        )

    def _cuts(
        self, texts: pa.Array, data: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        byte_classes = np.frombuffer(data.tobytes().translate(self._kinds), np.uint8)
        is_boundary = np.zeros(len(data) + 1, bool)
        # The last whitespace character before a word starts a pre-token. Unless it is a space, it
        # also forms a pre-token on its own.
        is_last_whitespace = (byte_classes[:-1] == BLANK) & (byte_classes[1:] >= SOLID)
        is_last_whitespace[offsets[(offsets > 0) & (offsets < len(data))] - 1] = False
        is_boundary[:-2] = is_last_whitespace
        is_boundary[1:-1] |= is_last_whitespace & (data[:-1] != SPACE)
        is_boundary[1:-1] |= (byte_classes[:-1] == ALPHANUMERIC) & (
            byte_classes[1:] == PUNCTUATION
        )
        for substring in self._never_cut:
            for text_idx in pc.indices_nonzero(
                pc.match_substring(texts, substring)
            ).to_pylist():
                is_boundary[offsets[text_idx] : offsets[text_idx + 1]] = False
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _packed_ids(self, pieces: pa.Array) -> pa.Array:
        cache = pa.Table.from_batches(self._remembered, ENCODED_PIECE_SCHEMA)
        piece_indices = pc.index_in(cache["piece"], pieces)
        hits = piece_indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(pieces)), hits)
        texts = [
            piece.decode(errors="replace") for piece in np.asarray(pieces.take(misses))
        ]
        new_ids = self._encode_pieces(texts).to_arrow(packed=True)
        self._remember(
            pa.record_batch([pieces.take(misses), new_ids], ENCODED_PIECE_SCHEMA)
        )
        ids = pa.concat_arrays(
            [*cache["ids"].filter(piece_indices.is_valid()).chunks, new_ids]
        )
        return ids.take(np.argsort(np.append(hits, misses)))

    def _remember(self, encoded: pa.RecordBatch) -> None:
        """Cache a batch of encoded pieces, evicting from the middle when over the size limit.

        The oldest batches hold common pieces and the newest hold those for the current topic.
        """
        if len(encoded):
            self._remembered.append(encoded)
        while sum(batch.nbytes for batch in self._remembered) > MAX_REMEMBERED_BYTES:
            del self._remembered[len(self._remembered) // 2]


def _classify_byte(byte: int) -> int:
    if byte in WHITESPACE:
        return BLANK
    if byte < SPACE or byte in MULTIBYTE_SPACE_LEAD_BYTES:
        return UNSURE
    if byte >= 127:
        return SOLID
    return ALPHANUMERIC if chr(byte).isalnum() else PUNCTUATION
