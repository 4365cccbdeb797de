"""Tests for the suffix tree language model against a dict-based reference and on held-out text."""

import math
import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from obralens.llm import language_model, parcels, queries
from obralens.llm.language_model import TreeGrowthConfig, fit_language_model
from obralens.llm.suffix_tree import DISCOUNT, NOVELTY
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
    tokenize_words,
)
from tests.support import assert_same_rows, table, collect_sorted_tuples


class ReferenceTree:
    """In-memory reference model that uses None as the start- and end-of-text token."""

    def __init__(self, texts: list[str | None], config: TreeGrowthConfig):
        self.depth = config.max_depth
        self.after = defaultdict(Counter)
        for text in texts:
            for history, token in self.steps(text):
                for start in range(len(history) + 1):
                    self.after[history[start:]][token] += 1
        self.totals = Counter(
            {context: counts.total() for context, counts in self.after.items()}
        )
        self.retained = {()} | {
            context[start:]
            for context, total in self.totals.items()
            if total >= config.min_share * self.totals[()]
            and self.divergence(context) >= config.min_divergence
            for start in range(len(context))
        }

    def steps(self, text: str | None) -> list[tuple]:
        tokens = (None, *tokenize_words(text), None)
        return [
            (tokens[max(i - self.depth, 0) : i], tokens[i])
            for i in range(1, len(tokens))
        ]

    def chance(self, context: tuple, token: str | None, n_held_out: int = 0) -> float:
        count = self.after[context][token] - n_held_out
        total = self.totals[context] - n_held_out
        n_distinct = len(self.after[context])
        if not context:
            return (count + 0.5) / (total + 0.5 * (n_distinct + 1))
        backoff_mass = NOVELTY * n_distinct + DISCOUNT * (
            n_distinct - (n_held_out and not count)
        )
        backoff_count = backoff_mass * self.chance(context[1:], token, n_held_out)
        return (max(count - DISCOUNT, 0) + backoff_count) / (
            total + NOVELTY * n_distinct
        )

    def divergence(self, context: tuple) -> float:
        empirical_kl = leave_one_out_gain = 0
        for token, count in self.after[context].items():
            prob = count / self.totals[context]
            parent = context[1:]
            empirical_kl += prob * math.log(
                prob * self.totals[parent] / self.after[parent][token]
            )
            ratio = self.chance(context, token, 1) / self.chance(parent, token, 1)
            leave_one_out_gain += prob * math.log(ratio)
        return min(empirical_kl, leave_one_out_gain)

    def score(self, text: str | None) -> tuple:
        steps = self.steps(text)
        unigram_score = 0.0
        score = 0.0
        for context, token in steps:
            while context not in self.retained:
                context = context[1:]
            unigram_score += math.log10(self.chance((), token))
            score += math.log10(self.chance(context, token))
        return (
            len(steps),
            sum(token in self.after[()] for _, token in steps),
            unigram_score,
            score,
        )


def patterned(seed: int) -> str:
    """Generate text where `the` is a third of all words and a phrase's first word determines it."""
    rng = random.Random(seed)
    phrases = ("red the big the apple", "blue the big the sea")
    return " ".join(f"{rng.choice(phrases)} w{rng.randrange(300)}" for _ in range(20))


@pytest.mark.parametrize(
    "growth", [TreeGrowthConfig(), TreeGrowthConfig(max_depth=2, min_share=0.02)]
)
def test_scores_match_reference(at_scale, growth):
    train_texts = [*map(patterned, range(60)), *EDGE_CASE_TEXTS, patterned(0)]
    texts = [*train_texts[55:], patterned(99), "never SEEN before", prose(1, 50_000)]
    model = fit_language_model(documents(at_scale, train_texts), growth)
    reference = ReferenceTree(train_texts, growth)
    assert model.shared.tree.retained.sum() == len(reference.retained)
    scores_df = model.score(with_conflicting_columns(documents(at_scale, texts)))
    assert_same_rows(
        collect_sorted_tuples(scores_df),
        [(doc_id, *reference.score(text)) for doc_id, text in enumerate(texts)],
    )


def test_scores_match_reference_with_two_hop_shard_routing(spark, monkeypatch):
    monkeypatch.setattr(language_model, "TOKENS_PER_SHARD", 100)
    monkeypatch.setattr(parcels, "MAX_DIRECT_SHARDS", 8)
    train_texts = [*map(patterned, range(20)), *EDGE_CASE_TEXTS]
    texts = [*train_texts[15:], patterned(99), prose(1, 5_000)]
    model = fit_language_model(documents(spark, train_texts))
    reference = ReferenceTree(train_texts, TreeGrowthConfig())
    assert model.shared.route.shards_per_depot > 1
    scores_df = model.score(documents(spark, texts))
    assert_same_rows(
        collect_sorted_tuples(scores_df),
        [(doc_id, *reference.score(text)) for doc_id, text in enumerate(texts)],
    )


def test_retains_only_informative_contexts_and_probabilities_sum_to_one():
    tree = ReferenceTree(
        list(map(patterned, range(200))), TreeGrowthConfig(min_share=0.01)
    )
    assert ("red", "the", "big", "the") in tree.retained and (
        "the",
        "apple",
    ) not in tree.retained
    for context in tree.retained:
        tokens = [*tree.after[()], "any unknown word"]
        assert sum(tree.chance(context, token) for token in tokens) == pytest.approx(1)


def test_rows_with_duplicate_ids_are_scored_independently(spark):
    train_texts = list(map(patterned, range(10)))
    model = fit_language_model(documents(spark, train_texts))
    reference = ReferenceTree(train_texts, TreeGrowthConfig())
    rows = [
        (None, "red"),
        (None, None),
        *[(-1, "the big")] * 2,
        (-1, train_texts[0]),
        (2, "red"),
    ]
    scores_df = model.score(
        with_conflicting_columns(table(spark, DOCUMENT_SCHEMA, rows))
    )
    assert_same_rows(
        collect_sorted_tuples(scores_df),
        [(doc_id, *reference.score(text)) for doc_id, text in rows],
    )


def test_handles_empty_inputs(spark):
    model = fit_language_model(documents(spark, []))
    docs_df = table(spark, DOCUMENT_SCHEMA, [(None, None), (-1, "a b")])
    assert collect_sorted_tuples(model.score(docs_df)) == [
        (None, 1, 0, 0.0, 0.0),
        (-1, 3, 0, 0.0, 0.0),
    ]
    assert model.score(documents(spark, [])).isEmpty()


def test_sample_counts_are_exact_and_held_out_scores_beat_unigram_baseline(
    spark, sample_dir
):
    columns = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    texts = dict(zip(columns["doc_id"], columns["text"]))
    is_held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 1 for doc_id in texts
    }
    unigram_model = ReferenceTree(
        [texts[doc_id] for doc_id in texts if not is_held_out[doc_id]],
        TreeGrowthConfig(max_depth=0),
    )
    expected = []
    for doc_id, text in texts.items():
        n_tokens, n_known, unigram_score, _ = unigram_model.score(text)
        expected.append(
            (
                doc_id,
                is_held_out[doc_id],
                n_tokens,
                n_known,
                unigram_model.totals[()],
                unigram_score,
            )
        )

    result = collect_sorted_tuples(queries.language_model_scores(spark, sample_dir))
    assert_same_rows([row[:-1] for row in result], expected)
    gains = [
        score - unigram_score
        for _, held_out, *_, unigram_score, score in result
        if held_out
    ]
    assert sum(gain > 0 for gain in gains) >= 0.8 * len(gains)
