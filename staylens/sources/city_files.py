"""Reader for the directory of CSV exports used as input by the lake and warehouse jobs.

::

    <root>/<city>/listings.csv, calendar.csv, reviews.csv
    <root>/Boston/Boston weather_clean.csv
    <root>/Seattle/seattleWeather_1948-2017.csv
    <root>/transformed_reviews.csv        written by the lake job, read by the warehouse job
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from staylens.operators.conform import union_sources
from staylens.schemas import (
    CALENDAR_SCHEMA,
    LABELLED_REVIEW_SCHEMA,
    LISTING_SCHEMA,
    ROW_INDEX_COLUMN,
    REVIEW_SCHEMA,
    quoted_col,
)
from staylens.session import run_concurrently
from staylens.sources.csv_files import OVERLONG_RECORD_COLUMN, read_csv_text
from staylens.study import CITIES

ENTITY_SCHEMAS = {
    "listings": LISTING_SCHEMA,
    "calendar": CALENDAR_SCHEMA,
    "reviews": REVIEW_SCHEMA,
}

LAKE_FILE = "transformed_reviews.csv"

# Per weather table: the publisher's file name and a mapping of our column names to CSV headers.
WEATHER_FILES = {
    "weather_boston": (
        "Boston/Boston weather_clean.csv",
        {"year": "Year", "month": "Month", "day": "Day", "avg_temp_f": "Avg Temp (F)"},
    ),
    "weather_seattle": (
        "Seattle/seattleWeather_1948-2017.csv",
        {"date": "DATE", "tmax": "TMAX", "tmin": "TMIN"},
    ),
}


@dataclass(frozen=True)
class CityFiles:
    """Read the CSV exports under ``root``, raising ``MissingInput`` eagerly on missing input.

    Fields are read as strings, and records with too many fields are flagged in
    ``OVERLONG_RECORD_COLUMN``. If ``numbered`` is set, an ``index`` column holds each row's
    0-based position in its source file.
    """

    spark: SparkSession
    root: str
    cities: Sequence[str] = CITIES
    numbered: bool = False

    def path(self, city: str, entity: str) -> str:
        return f"{self.root}/{city}/{entity}.csv"

    def text(self, entity: str) -> DataFrame:
        """Read and union all cities' files for an entity, parsing each with its own header."""
        paths = [self.path(city, entity) for city in self.cities]
        read_actions = [
            partial(self._text, path, ENTITY_SCHEMAS[entity]) for path in paths
        ]
        return union_sources(run_concurrently(self.spark, read_actions))

    def lake_text(self) -> DataFrame:
        """Read the labelled reviews written by the lake job."""
        return self._text(f"{self.root}/{LAKE_FILE}", LABELLED_REVIEW_SCHEMA)

    def weather_text(self, table: str) -> DataFrame:
        """Read a weather export and rename its columns to match the raw table's schema."""
        relative_path, headers = WEATHER_FILES[table]
        raw_df = self._text(f"{self.root}/{relative_path}", headers.values())
        renamed_cols = [
            quoted_col(header).alias(name) for name, header in headers.items()
        ]
        return raw_df.select(
            *([ROW_INDEX_COLUMN] if self.numbered else []),
            *renamed_cols,
            OVERLONG_RECORD_COLUMN,
        )

    def _text(self, path: str, required_cols: Collection[str]) -> DataFrame:
        return read_csv_text(
            self.spark,
            path,
            required=list(required_cols),
            numbered=self.numbered,
            keep_overlong=True,
        )
