"""Executor-side data structures for a probabilistic suffix tree (Ron, Singer and Tishby, 1996).

Each node represents a context: the preceding few tokens, identified by a hash. Its parent is the
same context without the oldest token, and the root is the empty context. The tree is small enough
to replicate to every task. The next-token counts are not, so each task holds only a shard of them.
"""

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from obralens.llm.words import (
    GOLDEN_GAMMA,
    WHITESPACE,
    Words,
    mix64,
    expand_run_lengths,
)

# End-of-text token. It also serves as the context for the first word of a text.
BOUNDARY = np.uint64(1)

ROOT = 0

# Additive smoothing at the root, applied to every count including those of unknown words.
PSEUDO_COUNT = 0.5
# Other nodes use absolute discounting with Witten-Bell weights: subtract `DISCOUNT` from each
# count, and give the parent a backoff weight of `DISCOUNT + NOVELTY` per distinct token seen.
DISCOUNT = 0.8
NOVELTY = 1.0


class Tokens(NamedTuple):
    """Flattened tokens for a batch of texts: each token's hash, text index and position in it."""

    symbols: np.ndarray
    texts: np.ndarray
    places: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Tokens":
        """Split each text on whitespace into lowercase words and append `BOUNDARY`."""
        words = Words.of(texts, WHITESPACE)
        symbols = np.insert(words.hashes(), words.firsts[1:], BOUNDARY)
        return cls(symbols, *expand_run_lengths(words.counts + 1))

    def deepen(
        self, positions: np.ndarray, keys: np.ndarray, depth: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Extend contexts to `depth`, returning the eligible positions, old keys and new keys."""
        has_context = self.places[positions] >= depth - 1
        positions = positions[has_context]
        keys = keys[has_context]
        return positions, keys, mix64(keys + self.symbols[positions - depth])


@dataclass(frozen=True)
class Counts:
    """Sparse counts of how often each symbol follows a node's context."""

    symbols: np.ndarray
    nodes: np.ndarray
    counts: np.ndarray

    @classmethod
    def summed(
        cls, symbols: np.ndarray, nodes: np.ndarray, counts: np.ndarray | None
    ) -> "Counts":
        """Sum counts by (symbol, node), keeping each symbol's pairs contiguous.

        If `counts` is None, each input pair counts as 1.
        """
        codes, unique_symbols = pd.factorize(symbols)
        pairs = codes << 32 | nodes
        if counts is None:
            pairs, sums = np.unique(pairs, return_counts=True)
        else:
            pairs, inverse = np.unique(pairs, return_inverse=True)
            sums = np.bincount(inverse, counts).astype(np.int64)
        return cls(unique_symbols[pairs >> 32], pairs.astype(np.int32), sums)

    @property
    def fields(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The `symbols`, `nodes` and `counts` arrays as a tuple."""
        return self.symbols, self.nodes, self.counts

    def where(self, mask: np.ndarray) -> "Counts":
        """Return the pairs selected by `mask`."""
        return Counts(*(field[mask] for field in self.fields))

    def including(self, other: "Counts") -> "Counts":
        """Return the union with `other`, keeping this instance's counts for shared pairs."""
        missing = other.where(self.of(other.symbols, other.nodes) == 0)
        return Counts(*map(np.append, self.fields, missing.fields))

    def of(self, symbols: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Look up the count of each (symbol, node) pair, returning 0 for missing pairs."""
        index, counts = self._lookup
        return counts[
            index.get_indexer(symbols + nodes.astype(np.uint64) * GOLDEN_GAMMA)
        ]

    @cached_property
    def _lookup(self) -> tuple[pd.Index, np.ndarray]:
        keys = self.symbols + self.nodes.astype(np.uint64) * GOLDEN_GAMMA
        return pd.Index(keys), np.append(self.counts, 0)


@dataclass(frozen=True)
class SuffixTree:
    """A suffix tree stored as parallel arrays indexed by node.

    `totals` counts the tokens that follow each context, and `types` counts the distinct ones.
    """

    keys: np.ndarray
    parents: np.ndarray
    depths: np.ndarray
    totals: np.ndarray
    types: np.ndarray
    retained: np.ndarray

    def states(self, tokens: Tokens) -> np.ndarray:
        """Return the retained node with the longest matching context for each token."""
        states = np.full(len(tokens.symbols), ROOT, np.int32)
        positions = np.arange(len(states))
        keys = np.full(len(states), self.keys[ROOT])
        index, nodes = self._retained_index
        for depth in range(1, len(self.ancestors)):
            positions, _, keys = tokens.deepen(positions, keys, depth)
            matches = index.get_indexer(keys)
            positions = positions[matches >= 0]
            keys = keys[matches >= 0]
            states[positions] = nodes[matches[matches >= 0]]
        return states

    def root_probability(self, counts: np.ndarray, left_out: int = 0) -> np.ndarray:
        """Compute smoothed unigram probabilities from the symbols' training counts."""
        mass = self.totals[ROOT] - left_out + PSEUDO_COUNT * (self.types[ROOT] + 1)
        return (counts - left_out + PSEUDO_COUNT) / mass

    def probability(
        self, counts: Counts, symbols: np.ndarray, states: np.ndarray, left_out: int = 0
    ) -> np.ndarray:
        """Compute P(symbol | state), interpolating each node with its parent from the root down.

        Set `left_out` to 1 for a leave-one-out estimate, which omits one occurrence of each pair.
        """
        probs = self.root_probability(
            counts.of(symbols, np.zeros_like(states)), left_out
        )
        for depth in range(1, len(self.ancestors)):
            idx = np.flatnonzero(self.depths[states] >= depth)
            nodes = self.ancestors[depth][states[idx]]
            observed = counts.of(symbols[idx], nodes) - left_out
            n_types = self.types[nodes]
            backoff_weight = NOVELTY * n_types + DISCOUNT * (
                n_types - left_out * (observed == 0)
            )
            mass = self.totals[nodes] - left_out + NOVELTY * n_types
            probs[idx] = (
                np.maximum(observed - DISCOUNT, 0) + backoff_weight * probs[idx]
            ) / mass
        return probs

    def with_suffixes(self, mask: np.ndarray) -> np.ndarray:
        """Expand a node mask to include all ancestors and the root."""
        expanded_mask = self.depths == 0
        for ancestors in self.ancestors:
            expanded_mask[ancestors[mask]] = True
        return expanded_mask

    @cached_property
    def ancestors(self) -> list[np.ndarray]:
        """Each node's ancestor at every depth (0 to at least 1), or itself if it has none there."""
        levels = [np.arange(len(self.keys))]
        for depth in reversed(range(max(self.depths.max(), 1))):
            nodes = levels[0]
            levels.insert(
                0, np.where(self.depths[nodes] > depth, self.parents[nodes], nodes)
            )
        return levels

    @cached_property
    def _retained_index(self) -> tuple[pd.Index, np.ndarray]:
        return pd.Index(self.keys[self.retained]), np.flatnonzero(self.retained)
