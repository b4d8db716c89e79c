"""Definitions of the nine data marts: target table, query and input tables."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from staylens.reports import marts
from staylens.sources.warehouse import Warehouse
from staylens.study import DEFAULT_STUDY, Study


@dataclass(frozen=True)
class Mart:
    """A ``query`` over base tables ``inputs``, filtered by the ``Study`` field ``scope``."""

    table: str
    query: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    scope: str | None = None

    def replace(
        self,
        warehouse: Warehouse,
        tables: Mapping[str, DataFrame],
        study: Study = DEFAULT_STUDY,
    ) -> DataFrame:
        """Rebuild the mart from ``tables``, overwrite its table and return the stored result."""
        query_args = [tables[name] for name in self.inputs]
        if self.scope:
            query_args.append(getattr(study, self.scope))
        return warehouse.replace(self.table, self.query(*query_args))


# Existing dashboards depend on these table names.
PRICE_BY_NEIGHBOURHOOD = Mart(
    "data_mart_avg_price_neighborhood_state",
    marts.price_by_neighbourhood,
    inputs=("listings",),
    scope="markets",
)
PRICE_BY_MARKET = Mart(
    "data_mart_avg_price_city",
    marts.price_by_market,
    inputs=("listings",),
    scope="price_markets",
)
SCORE_BY_ROOM_RATIO = Mart(
    "data_mart_score_for_bathrooms_bedrooms_ratio",
    marts.score_by_room_ratio,
    inputs=("listings",),
)
BOOKED_BY_DAY = Mart(
    "data_mart_rising_used_listings_over_time",
    marts.booked_by_day,
    inputs=("calendar",),
    scope="period",
)
BOOKED_BY_NEIGHBOURHOOD = Mart(
    "data_mart_rising_used_listings_in_neighborhoods_over_time",
    marts.booked_by_neighbourhood,
    inputs=("calendar", "listings"),
)
BOOKED_BY_PROPERTY_TYPE = Mart(
    "data_mart_performance_apartments_houses",
    marts.booked_by_property_type,
    inputs=("calendar", "listings"),
    scope="period",
)
BOOKED_BY_WEATHER = Mart(
    "data_mart_performance_measured_by_weather_in_both_cities",
    marts.booked_by_weather,
    inputs=("calendar", "listings", "weather"),
    scope="period",
)
ASKING_PRICE_BY_DAY = Mart(
    "data_mart_development_of_avg_price_in_both_cities",
    marts.asking_price_by_day,
    inputs=("calendar", "listings"),
    scope="markets",
)
SENTIMENT_BY_DAY = Mart(
    "data_mart_sentiment_analysis",
    marts.sentiment_by_day,
    inputs=("reviews", "listings"),
    scope="markets",
)

MARTS = (
    PRICE_BY_NEIGHBOURHOOD,
    PRICE_BY_MARKET,
    SCORE_BY_ROOM_RATIO,
    BOOKED_BY_DAY,
    BOOKED_BY_NEIGHBOURHOOD,
    BOOKED_BY_PROPERTY_TYPE,
    BOOKED_BY_WEATHER,
    ASKING_PRICE_BY_DAY,
    SENTIMENT_BY_DAY,
)
