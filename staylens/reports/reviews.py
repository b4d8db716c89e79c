"""Review sentiment by location and time, compared with ratings and human-assigned labels."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asc,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    floor,
    row_number,
)

from staylens.functions.measures import truncate_to_month, review_score
from staylens.functions.text import words
from staylens.operators.joins import lookup_join
from staylens.operators.sentiment import SentimentScorer, get_lexicon_valences
from staylens.operators.snapshots import current_listings
from staylens.schemas import NEGATIVE, NEIGHBOURHOOD_COLUMN, POSITIVE
from staylens.study import CITIES

_COUNT_COLUMNS = ("reviews", "positive", "negative")


def count_labels(reviews: DataFrame, *group_cols: Column) -> DataFrame:
    """Count total, positive and negative reviews per listing, ahead of a join to listings."""
    return reviews.groupBy("listing_id", *group_cols).agg(
        count("*").alias("reviews"),
        count_if(col("sentiments") == POSITIVE).alias("positive"),
        count_if(col("sentiments") == NEGATIVE).alias("negative"),
    )


def sentiment_by_neighbourhood_month(
    reviews: DataFrame, listings: DataFrame, markets: Sequence[str] = CITIES
) -> DataFrame:
    """Compute monthly and cumulative positive share minus negative share per neighbourhood."""
    neighbourhoods = current_listings(
        listings, [NEIGHBOURHOOD_COLUMN], markets
    ).na.drop(subset=[NEIGHBOURHOOD_COLUMN])
    running_window = Window.partitionBy("market", NEIGHBOURHOOD_COLUMN).orderBy("month")
    net_positive = col("positive") - col("negative")
    return (
        count_labels(
            reviews.filter(col("date").isNotNull()),
            truncate_to_month("date").alias("month"),
        )
        .join(neighbourhoods, "listing_id")
        .groupBy("market", NEIGHBOURHOOD_COLUMN, "month")
        .agg(*[F.sum(name).alias(name) for name in _COUNT_COLUMNS])
        .withColumn("net_sentiment", net_positive / col("reviews"))
        .withColumn(
            "net_to_date",
            F.sum(net_positive).over(running_window)
            / F.sum("reviews").over(running_window),
        )
    )


def sentiment_versus_rating(
    reviews: DataFrame,
    listings: DataFrame,
    markets: Sequence[str] = CITIES,
    band_width: int = 5,
) -> DataFrame:
    """Compute the positive and negative review shares per market and listing rating band."""
    rated_listings = current_listings(
        listings, ["review_scores_rating"], markets
    ).na.drop()
    rating_band = (
        floor(col("review_scores_rating") / band_width) * band_width
    ).try_cast("int")
    return (
        count_labels(reviews)
        .join(rated_listings, "listing_id")
        .groupBy("market", rating_band.alias("rating_band"))
        .agg(
            count("*").alias("listings"),
            F.sum("reviews").alias("reviews"),
            (F.sum("positive") / F.sum("reviews")).alias("positive_share"),
            (F.sum("negative") / F.sum("reviews")).alias("negative_share"),
        )
    )


def scorer_confusion_matrix(reviews: DataFrame, scorer: SentimentScorer) -> DataFrame:
    """Build the confusion matrix of ground-truth labels against the scorer's predictions.

    On the diagonal, ``share_of_given`` is the recall and ``share_of_scored`` is the precision.
    """

    def normalise_by(label_col: str) -> Column:
        return col("reviews") / F.sum("reviews").over(Window.partitionBy(label_col))

    return (
        scorer.label(reviews.select(col("sentiments").alias("given_label"), "comments"))
        .groupBy("given_label", col("sentiments").alias("scored_label"))
        .agg(count("*").alias("reviews"))
        .withColumn("share_of_given", normalise_by("given_label"))
        .withColumn("share_of_scored", normalise_by("scored_label"))
    )


def top_complaint_words(
    reviews: DataFrame,
    listings: DataFrame,
    lexicon: DataFrame,
    markets: Sequence[str] = CITIES,
    top_n: int = 20,
) -> DataFrame:
    """Return each market's top negative lexicon words by number of negative reviews using them."""
    negative_reviews = reviews.filter(col("sentiments") == NEGATIVE)
    complaints = negative_reviews.select("listing_id", "id", "comments")
    negative_words = get_lexicon_valences(lexicon).filter(col("valence") < 0)
    word_counts = (
        lookup_join(
            complaints, current_listings(listings, markets=markets), "listing_id"
        )
        .select(
            "market", "id", explode(array_distinct(words("comments"))).alias("word")
        )
        .join(negative_words, col("word") == col("token"), "left_semi")
        .groupBy("market", "word")
        .agg(count_distinct("id").alias("reviews"))
    )
    ranked_df = _top_n_per_group(
        word_counts, ["market"], [desc("reviews"), asc("word")], top_n
    )
    return ranked_df.select("market", "position", "word", "reviews")


def top_listings_by_score(
    listings: DataFrame, markets: Sequence[str] = CITIES, top_n: int = 10
) -> DataFrame:
    """Return each neighbourhood's top listings by rating times review count; lower ids win ties."""
    score_cols = ["review_scores_rating", "number_of_reviews"]
    scored_df = current_listings(
        listings, [NEIGHBOURHOOD_COLUMN, *score_cols], markets
    ).select(
        "market",
        NEIGHBOURHOOD_COLUMN,
        col("listing_id").alias("id"),
        review_score(*map(col, score_cols)).alias("score"),
    )
    scored_df = scored_df.filter(col("score").isNotNull())
    ranked_df = _top_n_per_group(
        scored_df, ["market", NEIGHBOURHOOD_COLUMN], [desc("score"), asc("id")], top_n
    )
    return ranked_df.select("market", NEIGHBOURHOOD_COLUMN, "position", "id", "score")


def _top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], top_n: int
) -> DataFrame:
    """Return the first ``top_n`` rows of each group with their ``position``.

    Spark applies the per-group limit before the shuffle.
    """
    position = row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn("position", position).filter(col("position") <= top_n)
