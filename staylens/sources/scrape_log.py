"""An append-only Parquet table of scraped rows, partitioned by the UTC month of the scrape."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from staylens.functions.measures import truncate_to_month, utc_day
from staylens.schemas import Schema, to_ddl
from staylens.session import create_local_df
from staylens.sources import filesystem


@dataclass(frozen=True)
class ScrapeLog:
    """An append-only table, so a failed write cannot corrupt existing rows.

    An interrupted append may leave partial output. Writers therefore append only rows that are not
    in the table yet, which makes retries idempotent.
    """

    spark: SparkSession
    path: str
    schema: Schema

    def read(self) -> DataFrame:
        return self._scan().drop("scrape_month")

    def scraped_around(self, df: DataFrame) -> DataFrame:
        """Return the stored rows for the scrape months that occur in ``df``."""
        months = [month for (month,) in df.select(_scrape_month()).distinct().collect()]
        return (
            self._scan().filter(col("scrape_month").isin(months)).drop("scrape_month")
        )

    def append(self, df: DataFrame) -> None:
        columns = [col(name).cast(dtype) for name, dtype in self.schema.items()]
        writer = df.select(*columns, _scrape_month()).write
        writer.parquet(self.path, mode="append", partitionBy="scrape_month")

    def _scan(self) -> DataFrame:
        schema = to_ddl({**self.schema, "scrape_month": "date"})
        if not filesystem.exists(self.spark, self.path):
            return create_local_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(self.path)


def _scrape_month() -> Column:
    return truncate_to_month(utc_day("scraped_at")).alias("scrape_month")
