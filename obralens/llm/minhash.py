"""Shingle sets and their tensored MinHash sketches, as Spark columns."""

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from obralens.llm.words import (
    MIX_MULTIPLIERS,
    WHITESPACE,
    Words,
    to_list_array,
    mix64,
    lengths_to_offsets,
    expand_run_lengths,
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if the Jaccard similarity of their shingle sets is at least `threshold`."""

    shingle_words: int = 5
    threshold: Fraction = Fraction(3, 4)

    def holds(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Return whether two sets with the given sizes and overlap meet the Jaccard threshold."""
        numerator, denominator = self.threshold.as_integer_ratio()
        overlap = overlap.cast("bigint")
        return denominator * overlap >= numerator * (size - overlap + other_size)


@dataclass(frozen=True)
class TensoringConfig:
    """LSH tables keyed by pairs of half keys (Andoni and Indyk, 2006; Christiani, SISAP 2019).

    Each text has `n_halves` half keys of `hashes_per_half` minhashes, and each pair forms the key
    for one table. The defaults give 276 tables of 6 minhashes from 72 hashes rather than 1,656.
    """

    n_halves: int = 24
    hashes_per_half: int = 3

    def miss_rate(self, similarity: float) -> float:
        """Return the LSH false negative rate at `similarity` (defaults: 4e-5 at 0.75, 8e-12 at 0.9)."""
        p_match = similarity**self.hashes_per_half
        n = self.n_halves
        return (1 - p_match) ** n + n * p_match * (1 - p_match) ** (n - 1)


def minhash_sketch(
    text: Column | str, shingle_words: int, tensoring: TensoringConfig
) -> Column:
    """Return a struct of `n_shingles`, a 128-bit shingle set `fingerprint` and the `halves` keys."""

    @arrow_udf("n_shingles bigint, fingerprint binary, halves array<bigint>")
    def sketch_udf(texts: pa.Array) -> pa.Array:
        shingles, offsets = _compute_shingle_sets(texts, shingle_words)
        sizes = np.diff(offsets)
        fingerprints = [
            xxhash.xxh3_128_digest(shingles[a:b]) for a, b in pairwise(offsets)
        ]
        half_keys = _compute_half_keys(shingles, offsets[:-1][sizes > 0], tensoring)
        return pa.record_batch(
            {
                "n_shingles": sizes,
                "fingerprint": pa.array(fingerprints, pa.binary()),
                "halves": to_list_array(
                    half_keys.ravel(),
                    lengths_to_offsets(sizes > 0) * tensoring.n_halves,
                ),
            }
        ).to_struct_array()

    return sketch_udf(text)


def shingle_set(text: Column | str, shingle_words: int) -> Column:
    """Return the sorted, distinct 64-bit hashes of a text's shingles."""

    @arrow_udf("array<bigint>")
    def shingle_udf(texts: pa.Array) -> pa.Array:
        return to_list_array(*_compute_shingle_sets(texts, shingle_words))

    return shingle_udf(text)


def _compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    words = Words.of(texts, WHITESPACE)
    # Zero-pad each text so that one shorter than `width` yields a shingle without special handling.
    padded = np.insert(words.hashes(), np.repeat(words.firsts[1:], width), 0)
    windows = np.zeros(max(len(padded) - width, 0), np.uint64)
    for step in range(width):
        windows = windows * MIX_MULTIPLIERS[0] + padded[step : step + len(windows)]

    sizes = np.maximum(words.counts - width + 1, words.counts > 0)
    text_ids, positions = expand_run_lengths(sizes)
    shingles = mix64(
        windows[words.firsts[text_ids] + width * text_ids + positions]
    ).view(np.int64)
    offsets = lengths_to_offsets(sizes)
    for start, end in pairwise(offsets):
        shingles[start:end].sort()
    is_first = (positions == 0) | (shingles != np.roll(shingles, 1))
    return shingles[is_first], lengths_to_offsets(is_first)[offsets]


def _compute_half_keys(
    shingles: np.ndarray, starts: np.ndarray, tensoring: TensoringConfig
) -> np.ndarray:
    """Return one row of half keys per set, seeded by index so different halves do not collide."""
    shape = tensoring.n_halves, tensoring.hashes_per_half
    multipliers = (
        mix64(np.arange(np.prod(shape), dtype=np.uint64)).astype(np.uint32) | 1
    )
    values = shingles.astype(np.uint32)
    permuted, half_keys = np.empty_like(values), []
    for half_index, half_multipliers in enumerate(multipliers.reshape(shape)):
        keys = np.full(len(starts), half_index << 32, np.uint64)
        for multiplier in half_multipliers:
            np.multiply(values, multiplier, out=permuted)
            keys = mix64(keys + np.minimum.reduceat(permuted, starts))
        half_keys.append(keys)
    return np.stack(half_keys, axis=1).view(np.int64)
