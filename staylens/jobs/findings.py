"""Collect data quality metrics during a load and separate out malformed records."""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct, to_json, when, zeroifnull

from staylens.functions.parsing import is_malformed_price
from staylens.schemas import Schema, quoted_col
from staylens.sources.csv_files import (
    OVERLONG_RECORD_COLUMN,
    build_cast_expressions,
    markers_to_null,
)

_RAW_VALUES_COLUMN = "_given_values"


class ValidatedExport:
    """Raw exports cast to typed ``rows``, excluding records that have too many fields.

    Findings are collected during the first action on ``rows`` and are only available after it.
    """

    def __init__(self, text: DataFrame, schema: Schema) -> None:
        numeric_columns = [
            name
            for name, data_type in schema.items()
            if data_type not in ("string", "date")
        ]
        non_null_counts = {"unreadable_numbers": _filled(numeric_columns)}
        if schema.get("date") == "date":
            non_null_counts["malformed_dates"] = _filled(["date"])
        # Parse each value only once: it is unparseable if non-null before the cast and null after.
        pre_cast_counts = struct(
            *[count.alias(name) for name, count in non_null_counts.items()]
        )
        typed_df = markers_to_null(text).withColumns(
            {**build_cast_expressions(schema), _RAW_VALUES_COLUMN: pre_cast_counts}
        )

        fits_header = col(OVERLONG_RECORD_COLUMN).isNull()
        metrics = {"too_many_fields": F.count(OVERLONG_RECORD_COLUMN)}
        for name, post_cast_count in non_null_counts.items():
            metrics[name] = zeroifnull(
                F.sum(
                    when(fits_header, col(_RAW_VALUES_COLUMN)[name] - post_cast_count)
                )
            )
        if "price" in schema:
            metrics["malformed_prices"] = count_if(
                fits_header & is_malformed_price(col("price"))
            )
        self._text, self._counts = text, Observation()
        observed_df = typed_df.observe(
            self._counts, *[metric.alias(name) for name, metric in metrics.items()]
        )
        self.rows = observed_df.filter(fits_header).drop(
            OVERLONG_RECORD_COLUMN, _RAW_VALUES_COLUMN
        )

    def findings(self) -> dict[str, int]:
        return self._counts.get

    def overlong_records(self) -> DataFrame:
        """Return overlong records as ``file, index, fields`` (JSON). Rescans only if any exist."""
        overlong_df = self._text.filter(col(OVERLONG_RECORD_COLUMN).isNotNull()).select(
            f"{OVERLONG_RECORD_COLUMN}.*"
        )
        overlong_df = overlong_df.withColumn("fields", to_json("fields"))
        return (
            overlong_df if self.findings()["too_many_fields"] else overlong_df.limit(0)
        )


def _filled(columns: list[str]) -> Column:
    return sum((quoted_col(name).isNotNull().cast("int") for name in columns), lit(0))
