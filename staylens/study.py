"""Default markets and date ranges for the comparison study."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import lit, sequence


@dataclass(frozen=True)
class Period:
    """An inclusive date range."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(
                f"period ends on {self.last}, before it starts on {self.first}"
            )

    @classmethod
    def parse(cls, text: str) -> "Period":
        """Parse an ISO interval such as ``2016-09-06/2017-01-02``."""
        start, end = text.split("/")
        return cls(date.fromisoformat(start), date.fromisoformat(end))

    def contains(self, date_col: Column) -> Column:
        return date_col.between(self.first, self.last)

    def days(self) -> Column:
        """Return an array column of every date in the period."""
        return sequence(lit(self.first), lit(self.last))


CITIES = ("Boston", "Seattle")

# Listed price comparisons also include a third market that appears in some listings.
PRICE_MARKETS = (*CITIES, "San Francisco")

# The 119 days that both cities' calendars cover.
COMPARISON_PERIOD = Period(date(2016, 9, 6), date(2017, 1, 2))

# The date range for which the warehouse keeps weather reports.
WEATHER_PERIOD = Period(date(2016, 1, 1), date(2018, 1, 1))


@dataclass(frozen=True)
class Study:
    """The markets and date ranges used by a warehouse refresh."""

    markets: Sequence[str] = CITIES
    price_markets: Sequence[str] = PRICE_MARKETS
    period: Period = COMPARISON_PERIOD
    weather_period: Period = WEATHER_PERIOD


DEFAULT_STUDY = Study()
