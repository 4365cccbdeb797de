"""Classify reported project problems with keyword rules, falling back to embedding similarity."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    isnull,
    lit,
    lower,
    monotonically_increasing_id,
    sequence,
    size,
    struct,
    transform,
    try_divide,
    when,
)

from obralens.functions.text import OTHER, PROBLEM_KEYWORDS, first_matching_rule, words
from obralens.learning.encoders import Encoder, WordModel
from obralens.operators.joins import lookup_join
from obralens.operators.ordering import top_per_key, top_ranked
from obralens.operators.shaping import build_label_combinations, filter_without_pushdown
from obralens.operators.vectors import EMBEDDING_COLUMN, with_nearest_anchor
from obralens.schema import CATEGORY, PROBLEM
from obralens.sources.storage import checkpoint_reliably

KEYWORD = "KEYWORD"
ANCHOR = "ANCHOR"
DEFAULT = "DEFAULT"

KeywordRules = Mapping[str, Sequence[str]]


def with_keyword_category(
    df: DataFrame, rules: KeywordRules = PROBLEM_KEYWORDS
) -> DataFrame:
    """Add the category of the first rule that matches the cleaned problem text, or null.

    Keywords match as substrings. Matching is case-insensitive but accent-sensitive.
    """
    category = first_matching_rule(col("_lowered"), rules)
    lowercased = df.withColumn("_lowered", lower(PROBLEM))
    return lowercased.withColumn(CATEGORY, category).drop("_lowered")


def count_problem_texts(df: DataFrame) -> DataFrame:
    """Return each distinct non-null problem text with its row count `n`."""
    return (
        df.where(col(PROBLEM).isNotNull()).groupBy(PROBLEM).agg(count("*").alias("n"))
    )


def filter_unclassified(
    df: DataFrame, rules: KeywordRules = PROBLEM_KEYWORDS
) -> DataFrame:
    """Keep rows with a non-null problem text that matches no keyword rule."""
    is_unmatched = col(CATEGORY).isNull() & col(PROBLEM).isNotNull()
    return filter_without_pushdown(with_keyword_category(df, rules), is_unmatched).drop(
        CATEGORY
    )


def get_top_unclassified_texts(df: DataFrame, k: int = 2_000) -> DataFrame:
    """Return the `k` most frequent unmatched texts, where new keywords would add most coverage."""
    return top_ranked(
        filter_unclassified(count_problem_texts(df)), [desc("n"), PROBLEM], k
    )


def suggest_keywords(
    forms: DataFrame,
    min_labelled: int = 5,
    min_precision: float = 0.8,
    per_category: int = 10,
) -> DataFrame:
    """Return the top candidate keywords for each category.

    Candidates match as substrings, as in the keyword rules. `n_labelled` counts the distinct
    keyword-labelled texts containing the word, and `precision` is the fraction in that category.
    Candidates are ranked by `n_gained`, the number of currently unmatched forms they would match.
    """
    texts = with_keyword_category(count_problem_texts(forms))
    texts = checkpoint_reliably(
        texts.withColumn("text_id", monotonically_increasing_id())
    )
    token = explode(array_distinct(words(PROBLEM))).alias("written")
    occurrences = texts.select("text_id", CATEGORY, "n", token)
    substring_matches = checkpoint_reliably(
        _find_substring_matches(occurrences.select("written").distinct())
    )
    word_category_counts = (
        lookup_join(
            occurrences,
            substring_matches,
            ["written"],
            spread_by="text_id",
            how="inner",
        )
        .drop("written")
        .distinct()
        .groupBy("word", CATEGORY)
        .agg(count(CATEGORY).alias("n_labelled"), F.sum("n").alias("n_forms"))
    )
    candidates = word_category_counts.groupBy("word").agg(
        F.min(struct(-col("n_labelled"), CATEGORY))[CATEGORY].alias(CATEGORY),
        F.sum("n_labelled").alias("n_labelled"),
        try_divide(F.max("n_labelled"), F.sum("n_labelled")).alias("precision"),
        F.sum(when(isnull(CATEGORY), col("n_forms"))).alias("n_gained"),
    )
    meets_thresholds = (col("n_labelled") >= min_labelled) & (
        col("precision") >= min_precision
    )
    eligible = candidates.where(meets_thresholds & (col("n_gained") > 0))
    return top_per_key(eligible, [CATEGORY], [desc("n_gained"), "word"], per_category)


def _find_substring_matches(vocabulary: DataFrame) -> DataFrame:
    """Pair each token in `written` with every vocabulary `word` it contains, including itself."""
    vocabulary = checkpoint_reliably(vocabulary)
    token, length = col("written"), col("length")
    # Only try lengths found in the vocabulary: fewer than 2 * sqrt(n) for n total characters.
    lengths = vocabulary.agg(collect_set(F.length(token))).scalar()
    start_positions = sequence(lit(1), F.length(token) - length + 1)
    substrings = array_distinct(
        transform(start_positions, lambda start: token.substr(start, length))
    )
    candidates = (
        vocabulary.withColumn("length", explode(lengths))
        .where(length <= F.length(token))
        .select(token, explode(substrings).alias("word"))
    )
    return lookup_join(
        candidates, vocabulary.toDF("word"), ["word"], spread_by="written", how="inner"
    )


def embed_texts(texts: DataFrame, model: WordModel) -> DataFrame:
    """Return each text with its word count, in-vocabulary word count and embedding."""
    n_words = size(words(PROBLEM)).alias("n_words")
    return model.encode(texts, PROBLEM, PROBLEM).select(
        PROBLEM, n_words, "n_known", EMBEDDING_COLUMN
    )


class KeywordClassifier:
    """Keyword-only classifier, used when no text model is available."""

    def __init__(self, rules: KeywordRules = PROBLEM_KEYWORDS):
        self.rules = rules

    def categorise(self, forms: DataFrame) -> DataFrame:
        """Add each form's category, defaulting to OTRO if no rule matches."""
        return with_keyword_category(forms, self.rules).fillna({CATEGORY: OTHER})


class ProblemClassifier(KeywordClassifier):
    """Keyword classifier that falls back to the nearest anchor sentence (one per category).

    `anchors` has columns `categoria`, `anchor_no` and `anchor_text`. The nearest anchor is used
    regardless of its similarity score unless `min_similarity` is set.
    """

    def __init__(
        self,
        encoder: Encoder,
        anchors: DataFrame,
        rules: KeywordRules = PROBLEM_KEYWORDS,
        min_similarity: float | None = None,
    ):
        super().__init__(rules)
        self.encoder = encoder
        self.anchors = anchors
        self.min_similarity = min_similarity

    def anchor_vectors(self) -> DataFrame:
        """Encode the anchors and return their `priority`, `label` and `embedding`."""
        return self.encoder.encode(self.anchors, "anchor_text", "anchor_no").select(
            col("anchor_no").alias("priority"),
            col("categoria").alias("label"),
            EMBEDDING_COLUMN,
        )

    def match_anchors(self, texts: DataFrame) -> DataFrame:
        """Return each text with its nearest anchor's category and cosine `similarity`."""
        return self._with_nearest(texts, PROBLEM, PROBLEM).select(
            PROBLEM, col("nearest.label").alias(CATEGORY), "nearest.similarity"
        )

    def categorise(self, forms: DataFrame) -> DataFrame:
        """Like `classify`, but add only the category."""
        return self.classify(forms).drop("decided_by", "similarity")

    def classify(self, forms: DataFrame) -> DataFrame:
        """Add a non-null category, the match method (`decided_by`) and a nullable `similarity`."""
        keyword_category = col(CATEGORY)
        similarity = col("nearest.similarity")
        anchor_category = col("nearest.label")
        if self.min_similarity is not None:
            anchor_category = when(similarity >= self.min_similarity, anchor_category)
        decided_by = (
            when(keyword_category.isNotNull(), KEYWORD)
            .when(anchor_category.isNotNull(), ANCHOR)
            .otherwise(DEFAULT)
        )
        df = with_keyword_category(forms, self.rules).withColumn(
            "_residual", when(keyword_category.isNull(), col(PROBLEM))
        )
        return self._with_nearest(df, "_residual", "row_no").select(
            *forms.columns,
            coalesce(keyword_category, anchor_category, lit(OTHER)).alias(CATEGORY),
            decided_by.alias("decided_by"),
            similarity,
        )

    def cutoff_effect(self, forms: DataFrame, cutoff: float = 0.5) -> DataFrame:
        """Count rows per category with and without a similarity threshold for anchor matches."""
        classified = self.classify(forms).select(CATEGORY, "decided_by", "similarity")
        is_below_cutoff = col("similarity") < cutoff
        transitions = classified.groupBy(
            col(CATEGORY).alias("before"),
            when(is_below_cutoff, OTHER).otherwise(col(CATEGORY)).alias("after"),
        ).agg(
            count("*").alias("n"),
            count_if(col("decided_by") == KEYWORD).alias("n_keyword"),
            count("similarity").alias("n_anchor"),
            F.sum("similarity").alias("similarity"),
        )
        unpivoted = transitions.unpivot(
            transitions.columns[2:], ["before", "after"], "side", CATEGORY
        )
        all_categories = build_label_combinations(
            forms.sparkSession, **{CATEGORY: [*self.rules, OTHER]}
        )

        def sum_for_side(col_name: str, side: str = "before"):
            return F.sum(when(col("side") == side, col(col_name)).otherwise(0))

        return (
            unpivoted.unionByName(all_categories, allowMissingColumns=True)
            .groupBy(CATEGORY)
            .agg(
                sum_for_side("n_keyword").alias("n_keyword"),
                sum_for_side("n").alias("n_without_cutoff"),
                sum_for_side("n", "after").alias("n_with_cutoff"),
                try_divide(sum_for_side("similarity"), sum_for_side("n_anchor")).alias(
                    "mean_similarity"
                ),
            )
        )

    def _with_nearest(self, df: DataFrame, text_col: str, spread_by: str) -> DataFrame:
        embeddings = self.encoder.encode(df, text_col, spread_by)
        return with_nearest_anchor(embeddings, self.anchor_vectors())
