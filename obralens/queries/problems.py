"""Classification, embedding and topic discovery queries for free-text problem reports."""

from pyspark.sql import DataFrame, SparkSession

from obralens.learning import matching, models, themes
from obralens.learning.encoders import SentenceModel
from obralens.plans import estimates, problems
from obralens.queries.portfolio import Portfolio
from obralens.schema import CATEGORY, CODE


def problem_keyword_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each form's problem using only the keyword rules.

    One row per form; the category is null if no rule matches. Rules are evaluated in a fixed order
    using case-insensitive, accent-sensitive substring matching.
    """
    forms = Portfolio(spark, data_dir).forms()
    return problems.with_keyword_category(forms).select("row_no", CATEGORY)


def top_unclassified_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2,000 most frequent problem texts with no keyword match.

    `place` is the rank by form count. Reviewing the top entries is the quickest way to find
    missing rules.
    """
    return problems.get_top_unclassified_texts(Portfolio(spark, data_dir).forms())


def keyword_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest new keywords that would match the most unclassified forms.

    Up to ten words per category. A word qualifies if at least 80% of the classified texts
    containing it belong to that category.
    """
    return problems.suggest_keywords(Portfolio(spark, data_dir).forms())


def approx_frequent_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use a sketch to find the most frequent texts with no keyword match in the whole feed.

    Includes every text above 0.2% of the unmatched feed records and none below 0.1%. The count
    error is at most 0.1% of those records, and no text is shuffled.
    """
    return estimates.frequent_problems(Portfolio(spark, data_dir).table("f12b_feed"))


def problem_text_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each distinct problem text with the word model.

    The embedding is the mean vector of all in-vocabulary words in the full text, or null if there
    are none. Compare `n_known` with `n_words` to measure vocabulary coverage.
    """
    portfolio = Portfolio(spark, data_dir)
    return problems.embed_texts(portfolio.problem_texts(), portfolio.word_model())


def problem_nearest_anchor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify texts with no keyword match by their nearest anchor sentence.

    One row per distinct text, regardless of frequency. The nearest anchor is used even if its
    cosine `similarity` is low; texts with no in-vocabulary words are left unmatched.
    """
    portfolio = Portfolio(spark, data_dir)
    return portfolio.classifier().match_anchors(
        problems.filter_unclassified(portfolio.problem_texts())
    )


def problem_sentence_encoding(
    spark: SparkSession, data_dir: str, model_path: str, tokenizer_path: str
) -> DataFrame:
    """Classify texts as in `problem_nearest_anchor`, using a pretrained ONNX sentence model.

    The model and tokenizer files are distributed to the executors, which encode each distinct text
    once. Long texts are encoded in chunks.
    """
    portfolio = Portfolio(spark, data_dir)
    model = SentenceModel(spark, model_path, tokenizer_path)
    classifier = problems.ProblemClassifier(model, portfolio.anchors())
    return classifier.match_anchors(
        problems.filter_unclassified(portfolio.problem_texts())
    )


def problem_category_hybrid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each form's problem by keyword, falling back to the nearest anchor, then OTRO.

    One row per form, with the method in `decided_by`. This is the category stored in silver: cheap
    rules handle the simple cases and the model runs only on the rest.
    """
    portfolio = Portfolio(spark, data_dir)
    classified = portfolio.classifier().classify(portfolio.forms())
    return classified.select("row_no", CODE, CATEGORY, "decided_by")


def problem_similarity_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how a 0.5 cosine similarity threshold on anchor matches changes the categories.

    One row per category, with form counts before and after weak matches are reassigned to OTRO.
    Useful for tuning the pipeline's `--min-similarity` option.
    """
    portfolio = Portfolio(spark, data_dir)
    return portfolio.classifier().cutoff_effect(portfolio.forms())


def embedding_nearest_anchor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label precomputed embeddings by their nearest anchor vector.

    One row per vector in the `embeddings` table; each label's first valid vector is its anchor.
    This supports classification with an external encoder.
    """
    return matching.classify_by_first_examples(
        Portfolio(spark, data_dir).table("embeddings")
    )


def problem_anchor_by_word_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify texts with no keyword match by TF-IDF similarity to the anchors.

    One row per distinct text. Rarer terms get higher weights, and a text that shares no positively
    weighted term with any anchor is OTRO. This is the baseline for evaluating models.
    """
    portfolio = Portfolio(spark, data_dir)
    return matching.match_by_tfidf(portfolio.problem_texts(), portfolio.anchors())


def problem_anchor_refinement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's category before and after iterative anchor refinement.

    One row per distinct text with an embedding. Hand-written anchors differ from real reports, so
    each anchor is updated to the centroid of its assigned texts, for at most ten iterations.
    """
    portfolio = Portfolio(spark, data_dir)
    classifier = portfolio.classifier()
    embeddings = problems.embed_texts(portfolio.problem_texts(), classifier.encoder)
    return themes.refine_anchors(embeddings, classifier.anchor_vectors())


def problem_topic_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster texts with no keyword match into at most twelve topics.

    One row per distinct text with an embedding, with its `topic` and `distance` to the centroid.
    The texts nearest a centroid suggest missing categories or keywords.
    """
    portfolio = Portfolio(spark, data_dir)
    texts = problems.filter_unclassified(portfolio.problem_texts())
    return themes.discover_topics(problems.embed_texts(texts, portfolio.word_model()))


def problem_classifier_trained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each distinct text with a model trained on the keyword-labelled texts.

    One row per text, with the predicted category and its confidence. 20% of the labelled texts are
    held out in the TEST fold, so the model can be evaluated directly from the output.
    """
    return models.classify_by_bag_of_words(Portfolio(spark, data_dir).problem_texts())
