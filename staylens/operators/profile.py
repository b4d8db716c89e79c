"""Profile a table's columns and missing values in a single pass."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct

from staylens.functions.parsing import is_missing_marker
from staylens.operators.conform import missing_to_null
from staylens.schemas import quoted_col


def profile_table(df: DataFrame) -> DataFrame:
    """Return each column's type, non-null count and how many non-nulls are missing-value markers."""
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            lit(dtype).alias("data_type"),
            count("*").alias("row_count"),
            count(quoted_col(name)).alias("non_null_count"),
            count_if(is_missing_marker(quoted_col(name), dtype)).alias("marker_count"),
        )
        for name, dtype in df.dtypes
    ]
    return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))


def complete_case_losses(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count, per column, the rows where it is missing and the rows where only it is missing.

    ``only_missing_rows`` is how many rows a complete-case analysis gains by excluding the column.
    """
    null_flags_df = missing_to_null(df, columns).select(
        *[quoted_col(name).isNull().alias(name) for name in columns]
    )
    null_flags_df = null_flags_df.withColumn(
        "gap_count", sum(quoted_col(name).cast("int") for name in columns)
    )
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            count_if(quoted_col(name)).alias("missing_rows"),
            count_if(quoted_col(name) & (col("gap_count") == 1)).alias(
                "only_missing_rows"
            ),
            count_if(col("gap_count") == 0).alias("complete_rows"),
        )
        for name in columns
    ]
    return null_flags_df.agg(array(*column_stats).alias("columns")).select(
        inline("columns")
    )
