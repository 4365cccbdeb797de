"""Score texts with a word-level probabilistic suffix tree trained on the whole corpus.

Training makes two passes over the texts. The first finds contexts frequent enough to be
candidates. The second counts the tokens following each candidate and writes a sharded counts
table. A candidate is retained if its distribution diverges from its parent's.

Scoring matches each token to its longest retained context. Frequent (context, token) pairs are
scored map-side. Only the remaining pairs are shuffled to their shard, which avoids hot keys.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from obralens.llm.corpus import (
    WorkerCache,
    encode_nullable_id,
    decode_nullable_id,
    configure_corpus_session,
    saved,
)
from obralens.llm.parcels import (
    MESSAGE_SCHEMA,
    Batches,
    Parcel,
    Route,
    deliver,
    shard_of,
)
from obralens.llm.suffix_tree import ROOT, Counts, SuffixTree, Tokens
from obralens.llm.words import mix64
from obralens.operators.joins import salted_join
from obralens.session import get_shuffle_partitions

# Payloads: (symbol, node, count); (symbol, state, doc_id); (doc_id, `SCORE_SCHEMA` partial sums).
COUNT_MESSAGE = Parcel(0, ("u8", "i4", "i8"))
LOOKUP_MESSAGE = Parcel(1, ("u8", "i4", "i8"))
SUBTOTAL_MESSAGE = Parcel(2, ("i8", "i8", "i8", "f8", "f8"))

SCORE_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)

# A task holds one shard's distinct pairs in memory, so the shard count scales with corpus size.
TOKENS_PER_SHARD = 4_000_000


@dataclass(frozen=True)
class TreeGrowthConfig:
    """Thresholds that control which contexts the tree retains.

    max_depth       maximum context length in tokens
    min_share       minimum fraction of all tokens that must follow a context. Bounds the broadcast
                    size: each depth has at most 2 / `min_share` candidates and 1 / `min_share`
                    frequent pairs.
    min_divergence  minimum Kullback-Leibler divergence from the parent context, in nats. Checked
                    on both the raw and the smoothed leave-one-out distributions, to avoid
                    overfitting to sparse counts.
    """

    max_depth: int = 4
    min_share: float = 1e-5
    min_divergence: float = 0.01


@dataclass(frozen=True)
class _BroadcastState:
    """State broadcast to every task: the tree, frequent pair counts and shard routing."""

    tree: SuffixTree
    route: Route
    hot_symbols: np.ndarray
    common: Counts | None = None

    def addresses(self, symbols: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Compute shard keys by symbol, salting hot symbols by preceding token to reduce skew."""
        is_hot = pd.Index(self.hot_symbols).get_indexer(mix64(symbols)) >= 0
        salts = np.where(is_hot, self.tree.ancestors[1][nodes], 0).astype(np.uint64)
        return mix64(symbols + salts)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted suffix tree and its persisted counts table."""

    shared: _BroadcastState
    counts: DataFrame

    @property
    def n_tokens(self) -> int:
        """The number of tokens in the training corpus."""
        return int(self.shared.tree.totals[ROOT])

    def score(self, documents: DataFrame) -> DataFrame:
        """Score the full text of each (`doc_id`, `text`) row, returning a `SCORE_SCHEMA` row each.

        Tokens are whitespace-separated words with A-Z lowercased, plus an end-of-text token. Null
        or empty text has only that token. `n_known` counts tokens seen in training. `score` is the
        text's log10 probability, and `base_score` is its unigram (root-only) equivalent. Rows with
        duplicate ids, including null, are scored independently, which requires shuffling the
        texts. Other columns are ignored.
        """
        texts = documents.select(encode_nullable_id("doc_id").alias("doc_id"), "text")
        has_unique_ids = texts.groupBy("doc_id").count().where("count > 1").isEmpty()
        scores_df = self._by_id(texts) if has_unique_ids else self._by_text(texts)
        return scores_df.withColumn("doc_id", decode_nullable_id("doc_id"))

    def _by_id(self, texts: DataFrame) -> DataFrame:
        """Score texts by `doc_id`, which must be unique as it alone links a token to its row."""
        bind = _make_broadcast_binder(texts, self.shared)
        route = self.shared.route
        lookups_df = route.forward(
            texts.mapInArrow(bind(_emit_lookups), MESSAGE_SCHEMA),
            LOOKUP_MESSAGE,
            SUBTOTAL_MESSAGE,
        )
        subtotals_df = deliver(
            self.counts.unionByName(lookups_df), bind(_resolve_lookups)
        )
        return deliver(
            route.forward(subtotals_df, SUBTOTAL_MESSAGE),
            _merge_subtotals,
            SCORE_SCHEMA,
        )

    def _by_text(self, texts: DataFrame) -> DataFrame:
        """Deduplicate texts by hash, score each once, and join the scores back on that hash."""
        hashed_df = texts.withColumn("text_hash", xxhash64("text"))
        distinct_df = hashed_df["text_hash", "text"].dropDuplicates(["text_hash"])
        scores_df = self._by_id(distinct_df.toDF(*texts.columns))
        hash_scores_df = scores_df.withColumnRenamed("doc_id", "text_hash")
        return salted_join(hashed_df, hash_scores_df, ["text_hash"], "doc_id").select(
            *scores_df.columns
        )


def fit_language_model(
    documents: DataFrame, config: TreeGrowthConfig = TreeGrowthConfig()
) -> LanguageModel:
    """Fit a model on `text`, including duplicates. With empty input, every token is unknown."""
    spark = configure_corpus_session(documents.sparkSession)
    texts = documents.select("text")
    tree = _build_candidate_tree(texts, config)
    n_tokens = tree.totals[ROOT]
    min_count = config.min_share * n_tokens
    n_shards = max(
        get_shuffle_partitions(spark), math.ceil(n_tokens / TOKENS_PER_SHARD)
    )
    # A token's frequency equals that of its depth-1 context, which is keyed by its mixed hash.
    is_hot = (tree.depths == 1) & (
        tree.totals >= max(min_count, n_tokens / n_shards / 8)
    )
    shared = _BroadcastState(tree, Route.to(n_shards), tree.keys[is_hot])

    partial_counts_df = texts.mapInArrow(
        _make_broadcast_binder(texts, shared)(_count_pairs), MESSAGE_SCHEMA
    )
    counts_df = saved(
        deliver(shared.route.forward(partial_counts_df, COUNT_MESSAGE), _merge_counts),
        "suffix-tree",
    )

    frequent_batches = (
        counts_df.mapInArrow(partial(_filter_frequent_pairs, min_count), MESSAGE_SCHEMA)
        .toArrow()
        .to_batches()
    )
    totals, types = _sum_by_node(
        counts_df, shared, lambda _, pairs: [pairs.counts, pairs.counts > 0]
    )
    tree = replace(tree, totals=totals, types=types)
    shared = replace(
        shared, tree=tree, common=Counts(*COUNT_MESSAGE.unpack(frequent_batches))
    )

    divergences = _sum_by_node(counts_df, shared, _compute_divergence_terms).min(axis=0)
    is_divergent = (totals >= min_count) & (
        divergences >= config.min_divergence * totals
    )
    tree = replace(tree, retained=tree.with_suffixes(is_divergent))
    return LanguageModel(replace(shared, tree=tree), counts_df)


def _make_broadcast_binder(df: DataFrame, shared: _BroadcastState) -> Callable:
    """Broadcast `shared` and return a wrapper that binds it as a batch function's first argument."""
    cache = WorkerCache(df.sparkSession, lambda: shared)
    return lambda func: lambda batches: func(cache.get(), batches)


def _build_candidate_tree(texts: DataFrame, config: TreeGrowthConfig) -> SuffixTree:
    """Build a tree from a superset of the contexts meeting `min_share`. Totals are lower bounds.

    Each batch emits only contexts that reach half that threshold locally. A qualifying context is
    thus undercounted by less than half the threshold and keeps more than half, for any batching.
    """
    half_min_share = config.min_share / 2

    def count_contexts(batches: Batches) -> Batches:
        for tokens in (Tokens.of(batch["text"]) for batch in batches):
            positions = np.arange(len(tokens.symbols))
            parents = keys = np.zeros(len(positions), np.uint64)
            for depth in range(config.max_depth + 1):
                codes, unique_keys = pd.factorize(keys)
                totals = np.bincount(codes)
                parent_keys = np.empty_like(unique_keys)
                parent_keys[codes] = parents
                is_frequent = totals >= half_min_share * len(tokens.symbols)
                yield pa.record_batch(
                    {
                        "depth": np.full(len(unique_keys), depth),
                        "key": unique_keys.view(np.int64),
                        "parent": parent_keys.view(np.int64),
                        "total": totals,
                    }
                ).filter(is_frequent)
                extend_mask = is_frequent[codes]
                positions, parents, keys = tokens.deepen(
                    positions[extend_mask], keys[extend_mask], depth + 1
                )

    partial_counts_df = texts.mapInArrow(
        count_contexts, "depth bigint, key bigint, parent bigint, total bigint"
    )
    contexts_df = saved(
        partial_counts_df.groupBy("depth", "key", "parent").agg(
            F.sum("total").alias("total")
        ),
        "contexts",
    )
    n_tokens = contexts_df.where("depth = 0").agg(F.sum("total")).first()[0] or 0
    candidates_df = contexts_df.where(
        (col("depth") > 0) & (col("total") >= half_min_share * n_tokens)
    )
    columns = candidates_df.toArrow().sort_by("key").columns
    depths, keys, parents, totals = map(
        np.append, (0, 0, 0, n_tokens), map(np.asarray, columns)
    )
    parents, retained = pd.Index(keys).get_indexer(parents), np.ones(len(keys), bool)
    return SuffixTree(keys.view(np.uint64), parents, depths, totals, totals, retained)


def _count_pairs(shared: _BroadcastState, batches: Batches) -> Batches:
    tree = shared.tree
    for tokens in (Tokens.of(batch["text"]) for batch in batches):
        states = tree.states(tokens)
        depth_masks = [
            tree.depths[states] >= depth for depth in range(len(tree.ancestors))
        ]
        symbols = np.concatenate([tokens.symbols[mask] for mask in depth_masks])
        nodes = np.concatenate(
            [
                ancestors[states[mask]]
                for ancestors, mask in zip(tree.ancestors, depth_masks)
            ]
        )
        pairs = Counts.summed(symbols, nodes, None)
        shard_keys = shared.addresses(pairs.symbols, pairs.nodes)
        yield shared.route.pack(COUNT_MESSAGE, shard_keys, *pairs.fields)


def _merge_counts(batches: Batches) -> Batches:
    """Merge partial counts incrementally, so memory scales with distinct pairs, not input size."""
    pairs = Counts(*COUNT_MESSAGE.unpack([]))
    for batch in batches:
        pairs = Counts.summed(
            *map(np.append, pairs.fields, COUNT_MESSAGE.unpack([batch]))
        )
    yield COUNT_MESSAGE.pack(np.full(len(pairs.counts), shard_of(batch)), *pairs.fields)


def _iter_shard_counts(batches: Batches) -> Iterator[Counts]:
    for batch in batches:
        for row_idx in range(len(batch)):
            yield Counts(*COUNT_MESSAGE.unpack([batch.slice(row_idx, 1)]))


def _filter_frequent_pairs(least: float, batches: Batches) -> Batches:
    for pairs in _iter_shard_counts(batches):
        frequent_pairs = pairs.where(pairs.counts >= least)
        yield COUNT_MESSAGE.pack(
            np.zeros_like(frequent_pairs.nodes), *frequent_pairs.fields
        )


def _sum_by_node(
    counts_df: DataFrame, shared: _BroadcastState, measure: Callable
) -> np.ndarray:
    """Sum the two per-pair metrics returned by `measure`, grouped by node."""

    def compute_partial_sums(shared: _BroadcastState, batches: Batches) -> Batches:
        for pairs in _iter_shard_counts(batches):
            yield pa.record_batch(
                _sum_by_key(pairs.nodes, measure(shared, pairs)), ["node", "a", "b"]
            )

    sums_df = counts_df.mapInArrow(
        _make_broadcast_binder(counts_df, shared)(compute_partial_sums),
        "node int, a double, b double",
    )
    nodes, *columns = map(
        np.asarray, sums_df.groupBy("node").sum("a", "b").toArrow().columns
    )
    node_sums = np.zeros((2, len(shared.tree.keys)))
    node_sums[:, nodes] = columns
    return node_sums


def _compute_divergence_terms(shared: _BroadcastState, pairs: Counts) -> np.ndarray:
    """Compute each pair's raw and leave-one-out log-likelihood ratios of node versus parent."""
    tree = shared.tree
    counts = pairs.including(shared.common)

    def compute_probs(nodes: np.ndarray) -> np.ndarray:
        raw_probs = counts.of(pairs.symbols, nodes) / tree.totals[nodes]
        return np.array(
            [raw_probs, tree.probability(counts, pairs.symbols, nodes, left_out=1)]
        )

    return pairs.counts * np.log(
        compute_probs(pairs.nodes) / compute_probs(tree.parents[pairs.nodes])
    )


def _emit_lookups(shared: _BroadcastState, batches: Batches) -> Batches:
    for batch in batches:
        tokens = Tokens.of(batch["text"])
        states = shared.tree.states(tokens)
        doc_ids = batch["doc_id"].to_numpy()[tokens.texts]
        is_frequent = shared.common.of(tokens.symbols, states) > 0
        rare_indices = np.flatnonzero(~is_frequent)
        rare_indices = rare_indices[np.argsort(tokens.symbols[rare_indices])]
        fields = tokens.symbols, states, doc_ids
        yield _score_tokens(
            shared, shared.common, *(field[is_frequent] for field in fields)
        )
        symbols, states, doc_ids = (field[rare_indices] for field in fields)
        yield shared.route.pack(
            LOOKUP_MESSAGE, shared.addresses(symbols, states), symbols, states, doc_ids
        )


def _resolve_lookups(shared: _BroadcastState, batches: Batches) -> Batches:
    """Score a shard's lookups. Its counts are one message, so they are all in the first batch."""
    first_batch = next(batches)
    counts = Counts(*COUNT_MESSAGE.unpack([first_batch])).including(shared.common)
    for batch in chain([first_batch], batches):
        yield _score_tokens(shared, counts, *LOOKUP_MESSAGE.unpack([batch]))
        yield _pack_subtotals(shared, *SUBTOTAL_MESSAGE.unpack([batch]))


def _score_tokens(
    shared: _BroadcastState,
    counts: Counts,
    symbols: np.ndarray,
    states: np.ndarray,
    doc_ids: np.ndarray,
) -> pa.RecordBatch:
    tree = shared.tree
    root_counts = counts.of(symbols, np.zeros_like(states))
    probs = tree.root_probability(root_counts), tree.probability(
        counts, symbols, states
    )
    return _pack_subtotals(
        shared,
        *_sum_by_key(
            doc_ids, [np.ones(len(root_counts)), root_counts > 0, *np.log10(probs)]
        ),
    )


def _pack_subtotals(
    shared: _BroadcastState, doc_ids: np.ndarray, *sums: np.ndarray
) -> pa.RecordBatch:
    return shared.route.pack(
        SUBTOTAL_MESSAGE, mix64(doc_ids.view(np.uint64)), doc_ids, *sums
    )


def _merge_subtotals(batches: Batches) -> Batches:
    totals = SUBTOTAL_MESSAGE.unpack([])
    for batch in batches:
        doc_ids, *values = map(np.append, totals, SUBTOTAL_MESSAGE.unpack([batch]))
        totals = _sum_by_key(doc_ids, values)
    names = [field.split()[0] for field in SCORE_SCHEMA.split(",")]
    yield pa.record_batch(
        list(map(np.ndarray.astype, totals, SUBTOTAL_MESSAGE.dtypes)), names
    )


def _sum_by_key(keys: np.ndarray, columns: list[np.ndarray]) -> list[np.ndarray]:
    """Return the distinct keys, followed by each column's per-key sums."""
    codes, unique_keys = pd.factorize(keys)
    return [
        unique_keys,
        *(np.bincount(codes, column).astype(float) for column in columns),
    ]
