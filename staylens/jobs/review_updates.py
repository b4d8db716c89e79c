"""Incrementally upsert new and edited reviews without rescoring or rewriting the rest."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, sha2, struct, unhex, when

from staylens.functions.parsing import null_if_missing
from staylens.operators.sentiment import SentimentScorer
from staylens.operators.snapshots import latest_by
from staylens.schemas import LABELLED_REVIEW_SCHEMA, REVIEW_SCHEMA
from staylens.sources.scrape_log import ScrapeLog

_STORED_SCHEMA = {
    **LABELLED_REVIEW_SCHEMA,
    "scraped_at": "timestamp",
    "text_hash": "binary",
    "original_hash": "binary",
    "replaces": "timestamp",
}


class CurrentReviews:
    """Merge-on-read table with the latest labelled record for each review id.

    Reviews are large and rarely change, so merges are append-only. Each appended row stores the
    timestamp of the version it supersedes in ``replaces``, and reads filter those versions out.
    A merge never scans the stored text, only ids, timestamps, labels and hashes.
    """

    def __init__(self, spark: SparkSession, path: str, scorer: SentimentScorer) -> None:
        self._log = ScrapeLog(spark, path, _STORED_SCHEMA)
        self._scorer = scorer

    def backfill(self, reviews: DataFrame) -> None:
        """Load the baseline used to classify later reviews as new, edited or unchanged."""
        self._append(reviews, original_hash=col("text_hash"))

    def merge(self, reviews: DataFrame) -> None:
        """Upsert a batch of reviews, ignoring records no newer than the stored version."""
        self._append(reviews, original_hash=col("stored.original_hash"))

    def read(self) -> DataFrame:
        """Return the current reviews with their ``change`` type relative to the backfill."""
        change_type = (
            when(col("original_hash").isNull(), "new")
            .when(col("original_hash") != col("text_hash"), "edited")
            .otherwise("unchanged")
        )
        return self._current().select(
            *LABELLED_REVIEW_SCHEMA, "scraped_at", change_type.alias("change")
        )

    def _current(self) -> DataFrame:
        versions_df = self._log.read()
        superseded_df = versions_df.select(
            "id", col("replaces").alias("scraped_at")
        ).na.drop()
        return versions_df.join(superseded_df, ["id", "scraped_at"], "anti")

    def _append(self, reviews: DataFrame, original_hash: Column) -> None:
        comments = coalesce(null_if_missing(col("comments")), lit(""))
        stored_version = struct(
            "scraped_at", "sentiments", "text_hash", "original_hash"
        ).alias("stored")
        updates_df = (
            latest_by(reviews.select(*REVIEW_SCHEMA, "scraped_at"), "id")
            .withColumn("comments", comments)
            .withColumn("text_hash", unhex(sha2("comments", 256)))
            .join(self._current().select("id", stored_version), "id", "left")
            .filter(
                col("stored").isNull() | (col("scraped_at") > col("stored.scraped_at"))
            )
        )
        is_text_unchanged = col("text_hash").eqNullSafe(col("stored.text_hash"))
        unscored_df = updates_df.withColumn(
            "new_text", when(~is_text_unchanged, col("comments"))
        )
        label = when(is_text_unchanged, col("stored.sentiments")).otherwise(
            col("sentiments")
        )
        self._log.append(
            self._scorer.label(unscored_df, "new_text").withColumns(
                {
                    "sentiments": label,
                    "original_hash": original_hash,
                    "replaces": col("stored.scraped_at"),
                }
            )
        )
