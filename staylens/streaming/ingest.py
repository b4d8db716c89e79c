"""Streaming ingestion jobs that write each row or file exactly once."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, when

from staylens.operators import deliveries
from staylens.operators.sentiment import SentimentScorer
from staylens.schemas import BOOKED, CALENDAR_SCHEMA, AVAILABLE
from staylens.session import cached, create_local_df
from staylens.sources import filesystem
from staylens.sources.scrape_log import ScrapeLog
from staylens.streaming.job import StreamJob

_LEDGER_SCHEMA = (
    "file_id bigint, loaded bigint, rejected bigint, booked bigint, batch bigint"
)


def review_lake(
    reviews: DataFrame, scorer: SentimentScorer, base_dir: str
) -> StreamJob:
    """Label incoming reviews and append them to ``lake``, deduplicated on ``id``, ``scraped_at``.

    A duplicate can arrive arbitrarily late, but it keeps its original scrape time. An anti join
    against the lake's keys for that month therefore replaces unbounded deduplication state.
    """
    dedup_keys = ["id", "scraped_at"]
    schema = {**dict(reviews.dtypes), "sentiments": "string"}
    lake = ScrapeLog(reviews.sparkSession, f"{base_dir}/lake", schema)

    def write_batch(batch_df: DataFrame, _: int) -> None:
        with cached(batch_df):
            new_reviews = batch_df.dropDuplicates(dedup_keys).join(
                lake.scraped_around(batch_df), dedup_keys, "anti"
            )
            lake.append(scorer.label(new_reviews))

    return StreamJob(reviews.writeStream.foreachBatch(write_batch), base_dir, lake.read)


def calendar_files(files: DataFrame, base_dir: str) -> StreamJob:
    """Load incoming calendar files into ``calendar`` and ``quarantine``, tracked in ``ledger``.

    Each batch overwrites its own partition in all three tables, so replays are idempotent. The
    ledger is written last, and files recorded there by an earlier batch are skipped.
    """
    spark = files.sparkSession
    rejection_reason = (
        when(~deliveries.fits_header(), "too_many_fields")
        .when(col("listing_id").isNull(), "bad_listing_id")
        .when(col("date").isNull(), "bad_date")
        .when(
            col("available").isNull() | ~col("available").isin(AVAILABLE, BOOKED),
            "bad_flag",
        )
    )
    is_valid = col("reason").isNull()
    is_rejected = col("row_index").isNotNull() & ~is_valid

    def read_ledger() -> DataFrame:
        if not filesystem.exists(spark, f"{base_dir}/ledger"):
            return create_local_df(spark, [], _LEDGER_SCHEMA)
        return spark.read.schema(_LEDGER_SCHEMA).parquet(f"{base_dir}/ledger")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        def overwrite_partition(df: DataFrame, table_name: str) -> None:
            df.write.parquet(
                f"{base_dir}/{table_name}/batch={batch_id}", mode="overwrite"
            )

        processed_files = read_ledger().filter(col("batch") < batch_id)
        new_files = batch_df.dropDuplicates(["file_id"]).join(
            processed_files, "file_id", "anti"
        )
        records = deliveries.parse_raw_records(new_files, CALENDAR_SCHEMA).select(
            "file_id",
            "row_index",
            "header",
            "fields",
            *deliveries.cast_fields(CALENDAR_SCHEMA),
        )
        with cached(records.withColumn("reason", rejection_reason)) as validated_df:
            overwrite_partition(
                validated_df.filter(is_valid).select(
                    "file_id", "row_index", *CALENDAR_SCHEMA
                ),
                "calendar",
            )
            overwrite_partition(
                validated_df.filter(is_rejected).drop(*CALENDAR_SCHEMA), "quarantine"
            )
            ledger_entries = validated_df.groupBy("file_id").agg(
                count_if(is_valid).alias("loaded"),
                count_if(is_rejected).alias("rejected"),
                count_if(is_valid & (col("available") == BOOKED)).alias("booked"),
            )
            overwrite_partition(ledger_entries, "ledger")

    writer = files.select("file_id", "content").writeStream.foreachBatch(write_batch)
    return StreamJob(writer, base_dir, lambda: read_ledger().drop("batch"))
