"""Alternative anchor matching strategies using TF-IDF or precomputed embeddings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    log,
    monotonically_increasing_id,
    sqrt,
    struct,
    try_divide,
    when,
)

from obralens.functions.text import OTHER, words
from obralens.operators.joins import lookup_join
from obralens.operators.ordering import first_per_key
from obralens.operators.shaping import union_all
from obralens.operators.vectors import (
    EMBEDDING_COLUMN,
    is_finite_nonzero,
    with_nearest_anchor,
)
from obralens.plans.problems import filter_unclassified
from obralens.schema import CATEGORY, PROBLEM
from obralens.sources.storage import checkpoint_reliably

# Cosine similarities equal to this many decimal places are treated as ties.
TIE_DECIMALS = 12


def match_by_tfidf(texts_df: DataFrame, anchors_df: DataFrame) -> DataFrame:
    """Match texts with no keyword category to the nearest anchor by TF-IDF cosine similarity.

    Texts with zero similarity get OTRO. `texts_df` holds all distinct problem texts and also serves
    as the IDF corpus. Texts and anchors are joined on shared terms; no pretrained model is needed.
    """
    # Key exploded words by a surrogate id, since the text can be thousands of words long.
    corpus_df = checkpoint_reliably(
        texts_df.select(PROBLEM, monotonically_increasing_id().alias("text_id"))
    )
    unclassified_df = checkpoint_reliably(filter_unclassified(corpus_df))
    words_df = unclassified_df.select("text_id", explode(words(PROBLEM)).alias("word"))
    term_freq_df = words_df.groupBy("text_id", "word").count()

    # Rows with a null anchor sum to the text's squared norm; the rest sum to anchor dot products.
    tfidf = col("count") * col("rarity")
    dot_products_df = (
        lookup_join(
            term_freq_df,
            checkpoint_reliably(_build_term_weights(corpus_df, anchors_df)),
            ["word"],
            "text_id",
            "inner",
        )
        .groupBy("text_id", "anchor_no", "categoria")
        .agg(F.sum(tfidf * coalesce("anchor_weight", tfidf)).alias("total"))
    )
    total = col("total")
    is_norm_row = isnull("anchor_no")
    ranking_key = struct(
        F.round(total, TIE_DECIMALS), -col("anchor_no"), total, "categoria"
    )
    best_match_df = dot_products_df.groupBy("text_id").agg(
        sqrt(F.max(when(is_norm_row, total))).alias("length"),
        F.max(when(~is_norm_row, ranking_key)).alias("best"),
    )
    return unclassified_df.join(best_match_df, "text_id", "left").select(
        PROBLEM,
        coalesce("best.categoria", lit(OTHER)).alias(CATEGORY),
        coalesce(col("best.total") / col("length"), lit(0.0)).alias("similarity"),
    )


def classify_by_first_examples(embeddings_df: DataFrame) -> DataFrame:
    """Classify embeddings from any encoder, using each label's first valid vector as its anchor.

    `embeddings_df` has `vec_id`, `embedding` and `label`. Ties are broken by the lowest label.
    """
    examples_df = embeddings_df.where(
        isnotnull("label") & is_finite_nonzero(col(EMBEDDING_COLUMN))
    )
    anchors_df = first_per_key(examples_df, ["label"], ["vec_id"]).withColumn(
        "priority", col("label")
    )
    return with_nearest_anchor(embeddings_df, anchors_df).select(
        "vec_id", col("nearest.label").alias("predicted_label"), "nearest.similarity"
    )


def _build_term_weights(corpus_df: DataFrame, anchors_df: DataFrame) -> DataFrame:
    """Return one row per term with positive IDF (`rarity`), plus one per anchor containing it."""
    n_texts = corpus_df.count()
    doc_freq_df = checkpoint_reliably(
        corpus_df.select(explode(array_distinct(words(PROBLEM))).alias("word"))
        .groupBy("word")
        .agg(count("*").alias("n_texts"))
    )
    idf = log((n_texts + 1) / (coalesce("n_texts", lit(0)) + 1))
    tfidf = col("count") * idf
    l2_norm = sqrt(F.sum(tfidf * tfidf).over(Window.partitionBy("anchor_no")))
    anchor_terms_df = (
        anchors_df.select(
            "anchor_no", "categoria", explode(words("anchor_text")).alias("word")
        )
        .groupBy("anchor_no", "categoria", "word")
        .count()
        .join(doc_freq_df, "word", "left")
        .withColumn("anchor_weight", try_divide(tfidf, l2_norm))
    )
    return (
        union_all([doc_freq_df, anchor_terms_df])
        .select("word", idf.alias("rarity"), "anchor_no", "categoria", "anchor_weight")
        .where(col("rarity") > 0)
    )
