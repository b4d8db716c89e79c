"""Forecast daily occupancy for each market."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    collect_list,
    datediff,
    explode,
    greatest,
    least,
    lit,
    map_from_entries,
    struct,
    weekday,
)

from staylens.reports.occupancy import daily_occupancy
from staylens.session import materialise
from staylens.study import CITIES, COMPARISON_PERIOD, Period

FORECAST_HISTORY = Period(COMPARISON_PERIOD.first, date(2016, 12, 5))


def forecast_occupancy(
    calendar: DataFrame,
    listings: DataFrame,
    markets: Sequence[str] = CITIES,
    history: Period = FORECAST_HISTORY,
    horizon_days: int = 28,
    half_life_days: float = 21.0,
    damping: float = 0.95,
) -> DataFrame:
    """Return each market's ``forecast`` and ``actual`` occupancy for the days after ``history``.

    The model is a level per weekday plus a shared trend, fitted by weighted least squares with
    weights that halve every ``half_life_days``. The trend is damped by a factor of ``damping`` per
    day ahead, because seasonal trends do not persist.
    """
    forecast_period = Period(
        history.last + timedelta(1), history.last + timedelta(horizon_days)
    )
    occupancy_df = materialise(
        daily_occupancy(
            calendar, listings, markets, Period(history.first, forecast_period.last)
        )
    )
    coefficients_df = _fit_weekday_trends(
        occupancy_df.filter(history.contains(F.col("date"))), history, half_life_days
    )

    days_ahead = datediff("date", lit(history.last))
    damped_days = damping * (1 - F.pow(damping, days_ahead)) / (1 - damping)
    level = coalesce(F.col("levels")[weekday("date")], "mean_level")
    forecast = greatest(lit(0.0), least(lit(1.0), level + F.col("slope") * damped_days))
    return (
        coefficients_df.withColumn("date", explode(forecast_period.days()))
        .join(occupancy_df, ["market", "date"], "left")
        .select(
            "market",
            "date",
            F.col("occupancy").alias("actual"),
            forecast.alias("forecast"),
        )
    )


def _fit_weekday_trends(
    occupancy_df: DataFrame, history: Period, half_life_days: float
) -> DataFrame:
    """Fit each market's daily ``slope`` and weekday levels as of the last day of ``history``."""
    day_offset = datediff("date", lit(history.last))
    weight = F.pow(2.0, day_offset / half_life_days)
    weekday_window = Window.partitionBy("market", weekday("date"))

    def demean(col: Column) -> Column:
        return col - F.sum(weight * col).over(weekday_window) / F.sum(weight).over(
            weekday_window
        )

    x = F.col("x")
    y = F.col("y")
    market_window = Window.partitionBy("market")
    # The + 1 is a ridge penalty that shrinks the slope to zero when no weekday occurs twice.
    slope = F.sum(weight * x * y).over(market_window) / (
        F.sum(weight * x * x).over(market_window) + 1
    )
    level = F.sum(weight * (F.col("occupancy") - F.col("slope") * day_offset)) / F.sum(
        weight
    )
    return (
        occupancy_df.repartition("market")
        .withColumns({"x": demean(day_offset), "y": demean(F.col("occupancy"))})
        .withColumn("slope", slope)
        .groupBy("market", "slope", weekday("date").alias("weekday"))
        .agg(level.alias("level"))
        .groupBy("market", "slope")
        .agg(
            map_from_entries(collect_list(struct("weekday", "level"))).alias("levels"),
            avg("level").alias("mean_level"),
        )
    )
