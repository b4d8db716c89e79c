"""Plans for sentiment scoring and review reports on the raw tables."""

from pyspark.sql import DataFrame, SparkSession

from staylens.operators.sentiment import SentimentScorer, collect_idiom_valences
from staylens.reports import reviews
from staylens.session import repartition_small_input
from staylens.sources.raw import RawTables


def score_review_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's rule-based lexicon score, from -1 to 1, and its sentiment label."""
    return _score_reviews(RawTables(spark, data_dir), special_cases=False)


def score_sentiment_special_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score reviews with special-case rules: idioms, 'least', 'never so', 'kind of', all caps."""
    return _score_reviews(RawTables(spark, data_dir), special_cases=True)


def score_colloquial_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score colloquial reviews with special-case rules and the idiom lookup table."""
    raw = RawTables(spark, data_dir)
    lexicon_tables = raw["sentiment_lexicon"], raw["sentiment_modifiers"]
    idioms = collect_idiom_valences(raw["sentiment_idioms"])
    review_texts = repartition_small_input(
        raw["colloquial_reviews"].select("id", "scraped_at", "comments")
    )
    scored = SentimentScorer(*lexicon_tables, special_cases=True, idioms=idioms).score(
        review_texts
    )
    return scored.drop("comments")


def evaluate_sentiment_scorer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of the lexicon scorer's labels against human labels."""
    raw = RawTables(spark, data_dir)
    labelled = repartition_small_input(
        raw["labelled_reviews"].select("sentiments", "comments")
    )
    return reviews.scorer_confusion_matrix(labelled, raw.scorer())


def sentiment_by_neighbourhood_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate review sentiment by neighbourhood and month."""
    raw = RawTables(spark, data_dir)
    return reviews.sentiment_by_neighbourhood_month(
        raw["labelled_reviews"], raw["listings"]
    )


def sentiment_versus_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare review sentiment with the listings' numeric ratings."""
    raw = RawTables(spark, data_dir)
    return reviews.sentiment_versus_rating(raw["labelled_reviews"], raw["listings"])


def top_complaint_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent negative words in each city's negative reviews."""
    raw = RawTables(spark, data_dir)
    return reviews.top_complaint_words(
        raw["labelled_reviews"], raw["listings"], raw["sentiment_lexicon"]
    )


def top_listings_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 listings per neighbourhood by rating times review count."""
    return reviews.top_listings_by_score(RawTables(spark, data_dir)["listings"])


def _score_reviews(raw: RawTables, special_cases: bool) -> DataFrame:
    review_texts = repartition_small_input(
        raw["reviews"].select("id", "scraped_at", "comments")
    )
    return raw.scorer(special_cases).score(review_texts).drop("comments")
