"""Train sentiment models on manually labelled reviews."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, SQLTransformer, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    explode,
    length,
    lit,
    log,
    tanh,
)

from staylens.functions.text import words
from staylens.learning.training import fit_and_save, is_held_out
from staylens.operators.conform import union_sources
from staylens.schemas import NEGATIVE, POSITIVE

_MAX_VALENCE = 4

# Unigrams (words, emoticons and emoji) plus bigrams, which capture negations like "not clean".
_TERMS_SQL = r"""
    SELECT *, tokens || transform(tokens, (token, i) -> concat_ws(' ', get(tokens, i - 1), token))
        AS terms
    FROM (
        SELECT *, regexp_extract_all(
            lower(coalesce(comments, '')), r"[:;]-?[()d/]|<3|[\p{L}']+|\p{So}", 0) AS tokens
        FROM __THIS__
    )
"""


def classify_reviews(
    labelled_df: DataFrame,
    unlabelled_df: DataFrame,
    model_folder: str,
    num_buckets: int = 1 << 16,
) -> DataFrame:
    """Return the ``predicted`` sentiment label for every held-out and unlabelled review.

    Naive Bayes over hashed terms trains in a single pass, and the model size depends on
    ``num_buckets`` rather than on the vocabulary.
    """
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCol="sentiments", outputCol="label"),
            SQLTransformer(statement=_TERMS_SQL),
            HashingTF(
                inputCol="terms",
                outputCol="features",
                numFeatures=num_buckets,
                binary=True,
            ),
            NaiveBayes(smoothing=0.3),
        ]
    )
    train_df = labelled_df.filter(~is_held_out("id")).select("comments", "sentiments")
    model = fit_and_save(pipeline, train_df, model_folder, "model")

    test_df = labelled_df.filter(is_held_out("id")).select(
        lit("held_out").alias("origin"),
        "id",
        col("sentiments").alias("actual"),
        "comments",
    )
    reviews = union_sources(
        [
            test_df,
            unlabelled_df.select(lit("unlabelled").alias("origin"), "id", "comments"),
        ]
    )
    predicted_label = lit(None).cast("string")
    if model is not None:
        reviews = model.transform(reviews)
        predicted_label = lit(model.stages[0].labels)[col("prediction").cast("int")]
    return reviews.select("origin", "id", "actual", predicted_label.alias("predicted"))


def suggest_lexicon_additions(
    labelled_df: DataFrame,
    lexicon: DataFrame,
    modifiers: DataFrame,
    min_reviews: int = 10,
    prior_reviews: float = 20.0,
) -> DataFrame:
    """Estimate a ``valence`` for words that are in neither ``lexicon`` nor ``modifiers``.

    A word must occur in at least ``min_reviews`` training reviews. Its valence is derived from the
    log odds ratio of positive to negative labels, smoothed with ``prior_reviews`` pseudo-counts at
    the overall odds so that rare words stay near 0.
    """
    train_df = labelled_df.filter(~is_held_out("id"))
    is_positive, is_negative = (
        col("sentiments") == label for label in (POSITIVE, NEGATIVE)
    )
    num_positive, num_negative = train_df.agg(
        count_if(is_positive), count_if(is_negative)
    ).first()
    positive_rate = (num_positive + 1) / (num_positive + num_negative + 2)

    def smoothed_log_count(label_col: str, base_rate: float) -> Column:
        return log(count_if(label_col) / base_rate + prior_reviews)

    log_odds_ratio = smoothed_log_count("positive", positive_rate) - smoothed_log_count(
        "negative", 1 - positive_rate
    )
    return (
        train_df.select("id", "sentiments", explode(words("comments")).alias("token"))
        .filter(length("token") > 1)
        .groupBy("token", "id")
        .agg(
            bool_or(is_positive).alias("positive"),
            bool_or(is_negative).alias("negative"),
        )
        .groupBy("token")
        .agg(
            count("*").alias("reviews"),
            (_MAX_VALENCE * tanh(log_odds_ratio / 2)).alias("valence"),
        )
        .filter(col("reviews") >= min_reviews)
        .join(lexicon.select("token").union(modifiers.select("token")), "token", "anti")
    )
