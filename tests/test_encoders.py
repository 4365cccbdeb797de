"""Tests for text encoders and nearest-anchor matching."""

from types import SimpleNamespace

import numpy as np
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers, processors

from obralens.learning.encoders import SentenceModel, WordModel
from obralens.operators.vectors import with_nearest_anchor
from obralens.plans import problems
from obralens.queries.portfolio import Portfolio
from obralens.schema import CATEGORY, CODE
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    table,
    collect_sorted_tuples,
)

VECTOR_SCHEMA = "id int, embedding array<double>"
ANCHOR_SCHEMA = "priority int, label string, embedding array<double>"


def test_small_word_model_classifies_without_shuffle(spark, odd_dir):
    portfolio = Portfolio(spark, odd_dir)
    plan = get_physical_plan(portfolio.classifier().classify(portfolio.forms()))
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


@pytest.mark.parametrize("anchors_per_pass", [1, 2, 100])
def test_nearest_anchor_is_independent_of_anchor_batch_size(spark, anchors_per_pass):
    anchors = [
        (1, "zero", [0.0, 0.0]),
        (2, "east", [3.0, 0.0]),
        (3, "north", [0.0, 1.0]),
        (4, "east again", [0.1, 0.0]),
        (5, "longer", [1.0, 0.0, 0.0]),
        (6, "none", None),
    ]
    cases = [
        ([2.0, 0.0], "east", 1.0),
        ([3.0, 4.0], "north", 0.8),
        ([-3.0, -4.0], "east", -0.6),
        ([1.0, 1.0], "east", 0.5**0.5),
        ([0.0, 1.0, 0.0], "longer", 0.0),
    ]
    cases += [
        (invalid_vector, None, None)
        for invalid_vector in (None, [], [0.0, 0.0], [1.0], [1.0, None])
    ]
    vectors_df = table(
        spark, VECTOR_SCHEMA, [(i, case[0]) for i, case in enumerate(cases)]
    )
    matched_df = with_nearest_anchor(
        vectors_df, table(spark, ANCHOR_SCHEMA, anchors), anchors_per_pass
    )
    expected = [(i, *case[1:]) for i, case in enumerate(cases)]
    assert_same_rows(collect_sorted_tuples(matched_df, "id", "nearest.*"), expected)


def test_classifier_uses_only_keywords_without_word_vectors_or_anchors(spark, odd_dir):
    portfolio = Portfolio(spark, odd_dir)
    words_df = portfolio.table("word_vectors")
    anchors_df = portfolio.table("problem_anchors")
    for vectors_df, sentences_df in (
        (words_df.limit(0), anchors_df),
        (words_df, anchors_df.limit(0)),
    ):
        classifier = problems.ProblemClassifier(WordModel(vectors_df), sentences_df)
        classified_df = classifier.classify(portfolio.forms())
        assert collect_sorted_tuples(classified_df.select("decided_by").distinct()) == [
            ("DEFAULT",),
            ("KEYWORD",),
        ]


def test_sentence_model_does_not_truncate_long_texts(spark, tmp_path):
    vocabulary = {"[CLS]": 0, "[SEP]": 1, "obra": 2, "fin": 3}

    class OneHotModel(SentenceModel):
        """Stub that replaces the pretrained network with one-hot token embeddings."""

        def _load(self):
            def run(_, inputs):
                assert inputs["input_ids"].shape[1] <= 6
                return [np.eye(4)[inputs["input_ids"]]]

            tokenizer = Tokenizer(models.WordLevel(vocabulary))
            tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
            tokenizer.post_processor = processors.BertProcessing(
                ("[SEP]", 1), ("[CLS]", 0)
            )
            input_specs = [
                SimpleNamespace(name=name) for name in ("input_ids", "attention_mask")
            ]
            return tokenizer, SimpleNamespace(run=run, get_inputs=lambda: input_specs)

    paths = [tmp_path / "one-hot.onnx", tmp_path / "one-hot.json"]
    for path in paths:
        path.touch()
    model = OneHotModel(spark, *map(str, paths), max_tokens=6, windows_per_call=2)
    texts = ["fin", "obra " * 9 + "fin", " ", None, "fin"]
    encoded_df = model.encode(
        table(spark, "id int, text string", enumerate(texts)), "text", "id"
    )
    short_embedding = [1 / 3, 1 / 3, 0.0, 1 / 3]
    long_embedding = [3 / 16, 3 / 16, 9 / 16, 1 / 16]
    expected = enumerate([short_embedding, long_embedding, None, None, short_embedding])
    assert_same_rows(collect_sorted_tuples(encoded_df, "id", "embedding"), expected)
