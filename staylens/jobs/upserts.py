"""Tables that are updated incrementally, one batch at a time.

Merges are idempotent, batches may arrive out of order, and an interrupted merge loses no data. A
merge writes only its own rows. Call ``log.compact()`` periodically to keep reads fast.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    max_by,
    shiftright,
    struct,
    timestamp_micros,
    when,
    zeroifnull,
)

from staylens.functions.parsing import parse_money
from staylens.operators.conform import missing_to_null
from staylens.operators.snapshots import (
    NIGHT_KEY,
    is_booked,
    latest_by,
    filter_valid_observations,
    encode_scrape_version,
)
from staylens.operators.weeks import week_start
from staylens.reports import marts
from staylens.schemas import BOOKED, AVAILABLE, LISTING_SCHEMA, NEIGHBOURHOOD_COLUMN
from staylens.session import estimate_num_partitions
from staylens.sources.delivery_log import DeliveryLog


class CurrentListings:
    """Table with the latest scraped record for each listing id."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = {**LISTING_SCHEMA, "scraped_at": "timestamp"}
        self.log = DeliveryLog(spark, path, schema, partial(latest_by, key="id"))

    def merge(self, listings: DataFrame) -> None:
        """Upsert listings by id. Only a later scrape overwrites a record, even with nulls."""
        latest_df = latest_by(listings.select(*self.log.schema), "id")
        self.log.append(missing_to_null(latest_df, LISTING_SCHEMA))

    def read(self) -> DataFrame:
        return self.log.read()


class CurrentCalendar:
    """Table with the latest scraped record for each listing and night."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = {
            "listing_id": "bigint",
            "date": "date",
            "available": "string",
            "amount": "double",
            "scraped_at": "timestamp",
        }
        self.log = DeliveryLog(spark, path, schema, _deduplicate_calendar)

    def merge(self, calendar: DataFrame) -> None:
        """Upsert the latest scrape. Ties prefer booked rows, then the highest price."""
        parsed_df = filter_valid_observations(calendar).withColumn(
            "amount", parse_money(col("price"))
        )
        self.log.append(
            _deduplicate_calendar(parsed_df, estimate_num_partitions(calendar))
        )

    def read(self) -> DataFrame:
        return self.log.read()


class NeighbourhoodBookings:
    """Incrementally maintained mart of booked nights per neighbourhood and day."""

    _KEYS = (NEIGHBOURHOOD_COLUMN, "date")

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = {
            NEIGHBOURHOOD_COLUMN: "string",
            "date": "date",
            "c_neighborhood": "bigint",
            "delivery": "string",
            "added": "bigint",
        }
        self.log = DeliveryLog(spark, path, schema, self._newest)

    def add(self, batch_id: str, calendar: DataFrame, listings: DataFrame) -> None:
        """Add a batch of conformed calendar rows to the counts, unless it was already applied.

        Batches are identified by ``batch_id``. Only the affected neighbourhood-days are rewritten.
        """
        delta_df = marts.booked_by_neighbourhood(calendar, listings).toDF(
            *self._KEYS, "added"
        )
        total = zeroifnull(F.max("c_neighborhood")) + F.sum("added")
        updates_df = (
            self.log.unresolved()
            .drop("added")
            .unionByName(delta_df, allowMissingColumns=True)
            .groupBy(*self._KEYS)
            .agg(total.alias("c_neighborhood"), F.sum("added").alias("added"))
            .filter(col("added").isNotNull())
        )
        self.log.append(updates_df.withColumn("delivery", lit(batch_id)), batch_id)

    def read(self, batch_id: str) -> DataFrame:
        """Return the mart with the count ``added`` by ``batch_id``, which must be the latest."""
        added = when(col("delivery") == batch_id, col("added")).otherwise(0)
        return self.log.read().select(
            *self._KEYS, "c_neighborhood", added.alias("added")
        )

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        """Return the latest version per key: the highest count, since counts only increase."""
        latest_version = F.max(struct("c_neighborhood", "delivery", "added")).alias(
            "newest"
        )
        return (
            versions_df.groupBy(*self._KEYS)
            .agg(latest_version)
            .select(*self._KEYS, "newest.*")
        )


def _deduplicate_calendar(rows: DataFrame, tasks: int | None = None) -> DataFrame:
    """Return the latest record for each listing and night.

    Uses two hash aggregates, because a single aggregate over a struct of version and amount would
    sort every row. Both share one shuffle, into ``tasks`` partitions small enough not to spill.
    Partitioning by listing and week helps the shuffle data and the output files compress well.
    """
    version, week = col("stamp"), week_start("date")
    return (
        rows.select(*NIGHT_KEY, encode_scrape_version().alias("stamp"), "amount")
        .repartition(tasks or estimate_num_partitions(rows), "listing_id", week)
        .withColumn("week", week)
        .groupBy(*NIGHT_KEY, "week", version)
        .agg(F.max("amount").alias("amount"))
        .groupBy(*NIGHT_KEY, "week")
        .agg(F.max(version).alias("stamp"), max_by("amount", version).alias("amount"))
        .select(
            *NIGHT_KEY,
            when(is_booked(version), BOOKED).otherwise(AVAILABLE).alias("available"),
            "amount",
            timestamp_micros(shiftright(version, 1)).alias("scraped_at"),
        )
    )
