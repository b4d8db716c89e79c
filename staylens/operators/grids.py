"""Date spines for time series that must not have gaps."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from staylens.study import Period


def build_market_day_grid(
    spark: SparkSession, markets: Sequence[str], period: Period
) -> DataFrame:
    """Return one row per ``market`` and ``date`` in ``period``."""
    markets_df = spark.range(1, numPartitions=1).select(
        explode(lit(list(markets))).alias("market")
    )
    return markets_df.withColumn("date", explode(period.days()))
