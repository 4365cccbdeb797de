"""Score toxicity severity with ordinal regression on word and stem features.

Spark computes each term's document frequency in the labelled data and selects the terms associated
with toxicity. Only those features, for a bounded sample, are collected to the driver for fitting.
Scoring needs no shuffle.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, count, count_if, log, when

from obralens.llm.corpus import configure_corpus_session, saved, with_struct_fields
from obralens.llm.ordinal import OrdinalModel, SparseRows, fit_ordinal
from obralens.llm.words import (
    NOT_ALPHANUMERIC,
    Words,
    hash_spans,
    to_list_array,
    mix64,
    expand_run_lengths,
)
from obralens.operators.ordering import seeded_sample

# Lengths in bytes of the word prefixes used as stems.
STEM_BYTES = (5, 6, 7)

# Smoothing added to the word count, so a single word cannot dominate a very short text.
PRIOR_WORD_COUNT = 100

# The model is sent to every task. Above this many terms, fitting fails instead of truncating.
MAX_TERMS = 1_000_000

SEVERITY_SCHEMA = (
    "expected_severity double, grade int, grade_probabilities array<double>, "
    "toxic_probability double, toxic boolean"
)


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    n_grades      number of grades, from 0 (non-toxic) to `n_grades` - 1
    max_examples  maximum number of labelled documents, sampled by id hash
    strictness    a term is selected only if its G statistic is at least this times log(sample size)
    ridge         L2 regularisation strength
    """

    n_grades: int = 3
    max_examples: int = 40_000
    strictness: float = 1.8
    ridge: float = 0.02


class TermWeights(NamedTuple):
    """Hashes of the selected terms and their log frequency ratios in toxic versus clean texts."""

    hashes: np.ndarray
    log_ratios: np.ndarray

    def features(self, texts: pa.Array) -> SparseRows:
        """Return term counts divided by the square root of text length, to limit length bias.

        Scaling by the log ratio (Wang and Manning, ACL 2012) regularises informative terms less.
        """
        rows, hashes, n_words = _extract_term_occurrences(texts)
        columns = pd.Index(self.hashes).get_indexer(hashes)
        n_terms = len(self.hashes)
        flat_indices, counts = np.unique(
            (rows * n_terms + columns)[columns >= 0], return_counts=True
        )
        rows, columns = np.divmod(flat_indices, n_terms)
        values = (
            counts
            * self.log_ratios[columns]
            / np.sqrt(n_words[rows] + PRIOR_WORD_COUNT)
        )
        return SparseRows(rows, columns, values, (len(texts), n_terms))


@dataclass(frozen=True)
class SeverityModel:
    """The selected terms and the ordinal regression fitted on them."""

    terms: TermWeights
    regression: OrdinalModel

    def score(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Score each full `text`, adding or overwriting the `SEVERITY_SCHEMA` columns.

        `grade` is the most likely grade; ties go to the lower one. `toxic_probability` is
        P(grade > 0), and `toxic` is true if it is at least `threshold`. All rows are kept, including
        duplicates. A text with none of the selected terms, such as null or empty, is never `toxic`.
        """
        configure_corpus_session(documents.sparkSession)

        @arrow_udf(SEVERITY_SCHEMA)
        def predict_severity(texts: pa.Array) -> pa.Array:
            features = self.terms.features(texts)
            exceedance = self.regression.exceedance(features)
            probabilities = -np.diff(exceedance, prepend=1, append=0)
            has_terms = np.bincount(features.rows, minlength=len(texts)) > 0
            return pa.record_batch(
                {
                    "expected_severity": exceedance.sum(axis=1),
                    "grade": probabilities.argmax(axis=1).astype(np.int32),
                    "grade_probabilities": pa.array(
                        list(probabilities), pa.list_(pa.float64())
                    ),
                    "toxic_probability": exceedance[:, 0],
                    "toxic": has_terms & (exceedance[:, 0] >= threshold),
                }
            ).to_struct_array()

        return with_struct_fields(documents, predict_severity("text"))


def fit_to_grades(
    documents: DataFrame, grades: DataFrame, config: TrainingConfig = TrainingConfig()
) -> SeverityModel:
    """Fit a model on the `documents` (`doc_id`, `text`) labelled in `grades` (`doc_id`, `grade`).

    Labels with nulls, out-of-range grades or no matching document are ignored. Examples are
    deduplicated by id and by text, keeping the highest grade and, per id, the maximum text. Without
    both toxic and clean examples, no terms are selected and the model flags nothing as toxic.
    """
    terms, features, labels = _build_training_set(documents, grades, config)
    return SeverityModel(
        terms, fit_ordinal(features, labels, config.n_grades, config.ridge)
    )


def fit_to_flags(
    documents: DataFrame, flags: DataFrame, config: TrainingConfig = TrainingConfig()
) -> SeverityModel:
    """Fit a model as in `fit_to_grades`, but from binary `toxic` labels (0 or 1).

    Toxic examples are ranked by the sum of their term features and binned by quantile into grades
    starting at 1. Severity then measures the amount of toxic language, not its kind.
    """
    grades = flags.select(
        "doc_id", col("toxic").cast("boolean").cast("int").alias("grade")
    )
    terms, features, labels = _build_training_set(documents, grades, config)
    if labels.any():
        feature_sums = features.times(np.ones(len(terms.hashes)))
        bin_edges = np.quantile(
            feature_sums[labels > 0], np.linspace(0, 1, config.n_grades)[1:-1]
        )
        labels = labels * (1 + np.searchsorted(bin_edges, feature_sums))
    return SeverityModel(
        terms, fit_ordinal(features, labels, config.n_grades, config.ridge)
    )


def _build_training_set(
    documents: DataFrame, grades: DataFrame, config: TrainingConfig
) -> tuple[TermWeights, SparseRows, np.ndarray]:
    configure_corpus_session(documents.sparkSession)
    labels = (
        grades.where(
            col("doc_id").isNotNull() & col("grade").between(0, config.n_grades - 1)
        )
        .groupBy("doc_id")
        .agg(F.max("grade").cast("int").alias("grade"))
    )
    sampled_labels = seeded_sample(labels, ["doc_id"], config.max_examples, seed=0)
    examples = saved(
        documents.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "grade")
        .agg(F.max("text").alias("text"))
        .groupBy("text")
        .agg(F.min("doc_id").alias("doc_id"), F.max("grade").alias("grade")),
        "toxicity-examples",
    )
    terms = _select_toxic_terms(examples, config)

    @arrow_udf("array<struct<term: int, value: float>>")
    def extract_features(texts: pa.Array) -> pa.Array:
        rows, columns, values, _ = terms.features(texts)
        pairs = pa.record_batch(
            {"term": np.int32(columns), "value": np.float32(values)}
        )
        return to_list_array(
            pairs.to_struct_array(), np.searchsorted(rows, np.arange(len(texts) + 1))
        )

    table = examples.select(
        "doc_id", "grade", extract_features("text").alias("entries")
    ).toArrow()
    table = table.sort_by("doc_id")
    entries = table["entries"].combine_chunks()
    columns, values = (field.to_numpy() for field in entries.flatten().flatten())
    shape = len(table), len(terms.hashes)
    features = SparseRows(
        entries.value_parent_indices().to_numpy(), columns, values, shape
    )
    return terms, features, table["grade"].to_numpy()


def _select_toxic_terms(examples: DataFrame, config: TrainingConfig) -> TermWeights:
    """Select the terms that are significantly more frequent in toxic examples, using a G-test."""

    def count_document_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text_indices, hashes, _ = _extract_term_occurrences(batch["text"])
            codes, terms = pd.factorize(hashes.view(np.int64))
            codes, text_indices = np.divmod(
                pd.unique(codes * len(batch) + text_indices), len(batch)
            )
            is_toxic = batch["grade"].to_numpy()[text_indices] > 0
            yield pa.record_batch(
                {
                    "term": terms,
                    "toxic": np.bincount(codes[is_toxic], minlength=len(terms)),
                    "clean": np.bincount(codes[~is_toxic], minlength=len(terms)),
                }
            )

    n_toxic, n_examples = examples.agg(count_if(col("grade") > 0), count("*")).first()
    if not 0 < n_toxic < n_examples:
        return TermWeights(np.empty(0, np.uint64), np.empty(0))
    toxic = col("toxic")
    clean = col("clean")
    prior = n_toxic / n_examples
    g_statistic = 2 * (
        _log_likelihood_term(toxic, (toxic + clean) * prior)
        + _log_likelihood_term(clean, (toxic + clean) * (1 - prior))
    )
    selected_terms = (
        examples.mapInArrow(
            count_document_frequencies, "term bigint, toxic bigint, clean bigint"
        )
        .groupBy("term")
        .agg(F.sum(toxic).alias("toxic"), F.sum(clean).alias("clean"))
        .where(toxic / prior > 2 * clean / (1 - prior))
        .where(g_statistic >= config.strictness * math.log(n_examples))
    )
    table = selected_terms.limit(MAX_TERMS + 1).toArrow().sort_by("term")
    if len(table) > MAX_TERMS:
        raise ValueError(
            f"Over {MAX_TERMS:,} terms point to toxic texts; raise the strictness"
        )
    hashes, toxic_counts, clean_counts = map(np.asarray, table.columns)
    ratios = (toxic_counts + 0.5) / prior / ((clean_counts + 0.5) / (1 - prior))
    return TermWeights(hashes.view(np.uint64), np.log(ratios))


def _log_likelihood_term(observed: Column, expected: Column) -> Column:
    return when(observed > 0, observed * log(observed / expected)).otherwise(0.0)


def _extract_term_occurrences(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index and hash of every word and stem, and the word count of each text."""
    words = Words.of(texts, NOT_ALPHANUMERIC)
    text_indices = [expand_run_lengths(words.counts)[0]]
    hashes = [words.hashes()]
    for n_bytes in STEM_BYTES:
        has_stem = words.ends - words.starts > n_bytes
        starts = words.starts[has_stem]
        text_indices.append(text_indices[0][has_stem])
        hashes.append(mix64(hash_spans(words.data, starts, starts + n_bytes)))
    return np.concatenate(text_indices), np.concatenate(hashes), words.counts
