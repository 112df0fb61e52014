"""Product name classifier trained on manual labels as a replacement for the hosted model.

Uses multinomial naive Bayes over hashed word prefixes and character n-grams. Training takes one
pass, the model size is fixed, and abbreviated or misread words retain most of their features.
"""

from datetime import date

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    array_size,
    col,
    concat,
    count,
    count_if,
    exp,
    explode,
    get,
    lit,
    lower,
    max_by,
    regexp_extract,
    regexp_extract_all,
    sqrt,
    transform,
    upper,
    when,
)

from tillroll.functions.amounts import safe_divide
from tillroll.functions.text import fold_case_and_accents
from tillroll.operators.categorize import Categorizer, filter_valid_reviews
from tillroll.schemas import CATEGORIES, FALLBACK_CATEGORY

NUM_FEATURES = 1 << 16
# Sort the fallback category first so it wins ties when the model has no evidence.
_CLASSES = sorted(CATEGORIES, key=lambda category: category != FALLBACK_CATEGORY)
_TOKEN_PATTERNS = (
    r"(?=(\p{L}{4}))",  # character 4-grams
    r"(?<!\p{L})(\p{L}{1,3})",  # word prefixes of up to three letters
    r"(?<!\p{L})(\p{L}{5})",  # five-letter prefixes, to match abbreviations
    r"([0-9]++ ?\p{L}*+)",  # pack sizes
)
# Approximate number of overlapping tokens that carry the same information about a word.
_OVERLAP = 2


def split_reviews(labels: DataFrame, cutoff: date) -> DataFrame:
    """Return the latest ``reviewed`` category and the ``split`` for each reviewed product name.

    The split is ``train`` if the name was first reviewed before ``cutoff``, otherwise ``test``.
    """
    split = when(F.min("labelled_at") < cutoff, "train").otherwise("test")
    latest_category = max_by("category", "label_id")
    reviews_df = filter_valid_reviews(labels)
    return reviews_df.groupBy("product_name").agg(
        split.alias("split"), latest_category.alias("reviewed")
    )


def train(labels: DataFrame, cutoff: date, model_path: str) -> None:
    """Train on valid reviews made before ``cutoff`` and save the model to a new folder."""
    reviews_df = filter_valid_reviews(labels).filter(col("labelled_at") < cutoff)
    # Add an empty name per category to keep class indices aligned when a category has no reviews.
    placeholders_df = labels.sparkSession.range(1).select(
        lit(""), explode(lit(_CLASSES))
    )
    examples_df = reviews_df.select("product_name", "category").union(placeholders_df)
    label = array_position(lit(_CLASSES), col("category")) - 1
    training_df = examples_df.withColumn("label", label)
    NaiveBayes(smoothing=0.02).fit(_with_features(training_df)).save(model_path)


def learned_categorizer(model_path: str) -> Categorizer:
    """Load a saved model as a categorizer that also adds a ``confidence`` score from 0 to 1."""
    model = NaiveBayesModel.load(model_path)

    def categorize(df: DataFrame) -> DataFrame:
        # Apply temperature scaling: overlapping tokens double-count evidence, which would push
        # every probability to 0 or 1.
        max_score = array_max("_scores")
        temperature = sqrt(array_size("_pieces") + 1) * _OVERLAP
        exp_scores = transform(
            "_scores", lambda score: exp((score - max_score) / temperature)
        )
        return (
            model.transform(_with_features(df))
            .withColumn("_scores", vector_to_array(col("rawPrediction")))
            .select(
                *df.columns,
                get(lit(_CLASSES), col("prediction").cast("int")).alias("reply"),
                (1 / aggregate(exp_scores, lit(0.0), lambda acc, x: acc + x)).alias(
                    "confidence"
                ),
            )
        )

    return categorize


def accuracy_report(predictions: DataFrame) -> DataFrame:
    """Report the name count and accuracy against the ``reviewed`` category for each split."""
    n_correct = count_if(col("category") == col("reviewed"))
    return (
        predictions.filter("reviewed IS NOT NULL")
        .groupBy("split")
        .agg(
            count("*").alias("names"),
            safe_divide(n_correct, count("*")).alias("accuracy"),
        )
    )


def _with_features(df: DataFrame) -> DataFrame:
    def tokenize(text: Column) -> Column:
        return concat(
            *(regexp_extract_all(text, lit(pattern)) for pattern in _TOKEN_PATTERNS)
        )

    normalized_name = col("_plain")
    # Count the first word twice: it identifies the product type, while later words name the brand.
    first_word = regexp_extract(normalized_name, r"\p{L}+", 0)
    tokenized_df = df.withColumn(
        "_plain", fold_case_and_accents(lower(upper("product_name")))
    ).withColumn("_pieces", concat(tokenize(normalized_name), tokenize(first_word)))
    hashing_tf = HashingTF(
        inputCol="_pieces", outputCol="features", numFeatures=NUM_FEATURES
    )
    return hashing_tf.transform(tokenized_df)
