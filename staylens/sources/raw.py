"""The landing zone: one Parquet file or directory per raw table, exactly as it was scraped."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from staylens.operators.conform import weather_reports
from staylens.operators.sentiment import SentimentScorer
from staylens.schemas import RAW_TABLE_SCHEMAS, to_ddl


@dataclass(frozen=True)
class RawTables:
    """Reads the tables at ``<folder>/<name>.parquet`` with their declared schemas."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(to_ddl(RAW_TABLE_SCHEMAS[name])).parquet(
            self.path(name)
        )

    def weather_reports(self) -> DataFrame:
        """Return the union of the Boston and Seattle weather tables."""
        return weather_reports(self["weather_boston"], self["weather_seattle"])

    def scorer(self, special_cases: bool = False) -> SentimentScorer:
        """Build a sentiment scorer from the raw lexicon and modifier tables."""
        lexicon_df = self["sentiment_lexicon"]
        modifiers_df = self["sentiment_modifiers"]
        return SentimentScorer(lexicon_df, modifiers_df, special_cases=special_cases)

    def stream(self, name: str, bytes_per_batch: int = 64 << 30) -> DataFrame:
        """Read the table as a file stream, in micro-batches of bounded size."""
        reader = self.spark.readStream.schema(to_ddl(RAW_TABLE_SCHEMAS[name]))
        # The file stream source rejects a path to a single file but accepts a glob that matches it.
        glob = f"{self.folder}/{{{name}.parquet}}"
        # The default maxFileAge ignores files more than a week older than the newest one seen.
        return reader.options(
            maxBytesPerTrigger=bytes_per_batch, maxFileAge="36500d"
        ).parquet(glob)
