"""Schemas of the raw inputs and warehouse tables, as ordered name-to-type mappings."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import col

Schema = Mapping[str, str]

# Valid values of the calendar's ``available`` flag.
AVAILABLE = "t"
BOOKED = "f"

# Valid values of a review's ``sentiments`` label.
POSITIVE = "positive"
NEUTRAL = "neutral"
NEGATIVE = "negative"

# Listing attributes stored in the warehouse.
LISTING_SCHEMA: Schema = {
    "id": "bigint",
    "price": "string",
    "neighbourhood_group_cleansed": "string",
    "city": "string",
    "state": "string",
    "market": "string",
    "country": "string",
    "property_type": "string",
    "room_type": "string",
    "accommodates": "bigint",
    "bathrooms": "double",
    "bedrooms": "double",
    "beds": "double",
    "bed_type": "string",
    "square_feet": "double",
    "minimum_nights": "bigint",
    "maximum_nights": "bigint",
    "number_of_reviews": "bigint",
    "review_scores_rating": "double",
}
NEIGHBOURHOOD_COLUMN = "neighbourhood_group_cleansed"

# The nine numeric listing attributes used in the regressions and correlations.
MEASURES = tuple(
    name for name, dtype in LISTING_SCHEMA.items() if dtype != "string" and name != "id"
)

CALENDAR_SCHEMA: Schema = {
    "listing_id": "bigint",
    "date": "date",
    "available": "string",
    "price": "string",
}

REVIEW_SCHEMA: Schema = {
    "listing_id": "bigint",
    "id": "bigint",
    "date": "date",
    "reviewer_id": "bigint",
    "reviewer_name": "string",
    "comments": "string",
}
LABELLED_REVIEW_SCHEMA: Schema = {**REVIEW_SCHEMA, "sentiments": "string"}

# 0-based row index within the source file. Only present when requested at load time.
ROW_INDEX_COLUMN = "index"

# Where and when a row was scraped.
SCRAPE_METADATA_SCHEMA: Schema = {"source_city": "string", "scraped_at": "timestamp"}

RAW_TABLE_SCHEMAS: Mapping[str, Schema] = {
    "listings": {
        **LISTING_SCHEMA,
        "name": "string",
        "description": "string",
        **SCRAPE_METADATA_SCHEMA,
    },
    "calendar_nights": {**CALENDAR_SCHEMA, "date": "string", **SCRAPE_METADATA_SCHEMA},
    "reviews": {**REVIEW_SCHEMA, **SCRAPE_METADATA_SCHEMA},
    "colloquial_reviews": {**REVIEW_SCHEMA, **SCRAPE_METADATA_SCHEMA},
    "labelled_reviews": LABELLED_REVIEW_SCHEMA,
    "csv_files": {
        "file_id": "bigint",
        "source_city": "string",
        "entity": "string",
        "content": "string",
    },
    "weather_boston": {
        "year": "int",
        "month": "int",
        "day": "int",
        "avg_temp_f": "double",
    },
    "weather_seattle": {"date": "string", "tmax": "double", "tmin": "double"},
    "sentiment_lexicon": {"line_no": "bigint", "token": "string", "valence": "double"},
    "sentiment_modifiers": {"token": "string", "kind": "string"},
    "sentiment_idioms": {"phrase": "string", "valence": "double"},
}


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a DDL string for Spark's readers."""
    return ", ".join(
        f"{_quote_identifier(name)} {dtype}" for name, dtype in schema.items()
    )


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name. CSV headers may contain dots, spaces or backticks."""
    return col(_quote_identifier(name))


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
