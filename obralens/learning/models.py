"""MLlib models that fit on a training split, hold out a test split, and score all rows."""

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_position,
    col,
    floor,
    get,
    greatest,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    log10,
    when,
    year,
)

from obralens.functions.measures import COMPLETE_PCT, capped
from obralens.functions.text import OTHER, PROBLEM_KEYWORDS, words
from obralens.plans.bronze import row_position
from obralens.plans.problems import with_keyword_category
from obralens.schema import CATEGORY, CODE, PROBLEM
from obralens.sources.storage import checkpoint_reliably

TRAIN = "TRAIN"
TEST = "TEST"
UNLABELLED = "UNLABELLED"
TEST_SPLIT_MODULUS = 5

# Hash dimensions for words and categorical features. Hashing drops no values at any cardinality.
NUM_TEXT_HASH_FEATURES = 2**16
NUM_HASH_FEATURES = 2**12

# Project attributes available without monitoring data.
PROJECT_CATEGORICAL_COLUMNS = (
    "lifecycle",
    "sector",
    "nivel",
    "departamento",
    "funcion",
    "tipo_inversion",
    "marco",
)
PROJECT_AMOUNT_COLUMNS = ("monto_viable", "costo_actualizado")


def classify_by_bag_of_words(texts_df: DataFrame) -> DataFrame:
    """Train a bag-of-words classifier on keyword-derived labels and score all distinct texts.

    The model never sees the rules, so it can use words that co-occur with keywords to classify
    texts that contain no keyword.
    """
    label = array_position(lit(list(PROBLEM_KEYWORDS)), col(CATEGORY)) - 1
    features_df = checkpoint_reliably(
        with_keyword_category(texts_df).select(
            PROBLEM,
            col(CATEGORY).alias("keyword_category"),
            _assign_fold(length(PROBLEM), isnull(CATEGORY)),
            label.alias("label"),
            array_distinct(words(PROBLEM)).alias("words"),
        )
    )
    output_cols = [PROBLEM, "keyword_category", "fold"]
    train_df = _filter_training_rows(features_df)
    if train_df.isEmpty():
        default_prediction = lit(OTHER).alias("predicted_category"), lit(0.0).alias(
            "confidence"
        )
        return features_df.select(*output_cols, *default_prediction)

    stages = [
        HashingTF(
            inputCol="words", outputCol="features", numFeatures=NUM_TEXT_HASH_FEATURES
        ),
        LogisticRegression(
            family="multinomial", regParam=1e-4, standardization=False, maxIter=30
        ),
    ]
    category = get(lit(list(PROBLEM_KEYWORDS)), col("prediction").cast("int"))
    confidence = array_max(vector_to_array(col("probability")))
    scored_df = Pipeline(stages=stages).fit(train_df).transform(features_df)
    return scored_df.select(
        *output_cols,
        category.alias("predicted_category"),
        confidence.alias("confidence"),
    )


def estimate_gap_coverage(projects_df: DataFrame) -> DataFrame:
    """Predict each project's probability of a measurable gap from its size, age and institution.

    If the probabilities separate projects with a gap from those without, coverage is not random
    and the dashboard averages describe a biased sample of the portfolio.
    """
    binned_features = {name: floor(log10(name) * 2) for name in PROJECT_AMOUNT_COLUMNS}
    binned_features["fecha_registro"] = year("fecha_registro")
    features_df = checkpoint_reliably(
        projects_df.select(
            CODE,
            _assign_fold(row_position(projects_df), lit(False)),
            isnotnull("brecha").alias("has_gap"),
            *PROJECT_CATEGORICAL_COLUMNS,
            *(
                value.cast("string").alias(name)
                for name, value in binned_features.items()
            ),
        ).withColumn("label", col("has_gap").cast("double"))
    )
    output_cols = [CODE, "fold", "has_gap"]
    train_df = _filter_training_rows(features_df)
    if train_df.isEmpty():
        return features_df.select(*output_cols, lit(0.5).alias("probability"))

    # Aggregate identical examples into one weighted row so duplicates don't add training cost.
    feature_cols = [*PROJECT_CATEGORICAL_COLUMNS, *binned_features]
    weighted_df = train_df.groupBy(*feature_cols, "label").count()
    stages = [
        FeatureHasher(
            inputCols=feature_cols, outputCol="features", numFeatures=NUM_HASH_FEATURES
        ),
        LogisticRegression(
            family="binomial", weightCol="count", regParam=0.02, maxIter=15
        ),
    ]
    scored_df = Pipeline(stages=stages).fit(weighted_df).transform(features_df)
    return scored_df.select(
        *output_cols, vector_to_array(col("probability"))[1].alias("probability")
    )


def estimate_physical_progress(
    forms_df: DataFrame, knots: Sequence[int] = (25, 50, 75, 95)
) -> DataFrame:
    """Estimate physical progress for the forms that report financial progress.

    Fits a piecewise linear regression on financial progress with the given `knots`, in one pass
    over the forms that report both. Percentages outside [0, 100] are data entry errors and are
    clamped before fitting.
    """
    physical_progress = col("avance_fisico")
    features_df = checkpoint_reliably(
        forms_df.select(
            "row_no",
            "avance_ejecucion",
            capped(physical_progress).alias("avance_fisico"),
        )
    ).where(isnotnull("avance_ejecucion"))
    financial_progress = _clamp_progress(col("avance_ejecucion"))
    hinge_features = {
        f"beyond_{knot}": greatest(financial_progress - knot, lit(0.0))
        for knot in (0, *knots)
    }
    features_df = features_df.select(
        "*", _assign_fold(row_position(features_df), physical_progress.isNull())
    ).withColumns(hinge_features)
    output_cols = ["row_no", "fold", "avance_fisico"]
    train_df = _filter_training_rows(features_df)
    if train_df.isEmpty():
        return features_df.select(
            *output_cols, lit(None).cast("double").alias("estimate")
        )

    stages = [
        VectorAssembler(inputCols=list(hinge_features), outputCol="features"),
        LinearRegression(solver="normal", regParam=0.01),
    ]
    labelled_df = train_df.withColumn("label", _clamp_progress(physical_progress))
    scored_df = Pipeline(stages=stages).fit(labelled_df).transform(features_df)
    return scored_df.select(
        *output_cols, _clamp_progress(col("prediction")).alias("estimate")
    )


def _assign_fold(split_key: Column, is_unlabelled: Column) -> Column:
    is_held_out = split_key % TEST_SPLIT_MODULUS == 0
    return (
        when(is_unlabelled, UNLABELLED)
        .when(is_held_out, TEST)
        .otherwise(TRAIN)
        .alias("fold")
    )


def _filter_training_rows(df: DataFrame) -> DataFrame:
    return df.where(col("fold") == TRAIN)


def _clamp_progress(progress: Column) -> Column:
    return least(greatest(progress, lit(0.0)), lit(COMPLETE_PCT))
