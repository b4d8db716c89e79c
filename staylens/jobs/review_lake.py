"""Review lake job: union all cities' reviews, label their sentiment and write the lake file."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, lit

from staylens.jobs.findings import ValidatedExport
from staylens.operators.sentiment import SentimentScorer
from staylens.schemas import (
    LABELLED_REVIEW_SCHEMA,
    ROW_INDEX_COLUMN,
    REVIEW_SCHEMA,
    quoted_col,
)
from staylens.session import repartition_small_input
from staylens.sources.city_files import LAKE_FILE, CityFiles
from staylens.sources.csv_files import read_csv, write_csv
from staylens.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class LakeReport:
    """The lake's row count, each column's type and non-null count, and parse error counts."""

    path: str
    rows: int
    columns: Mapping[str, tuple[str, int]]
    findings: Mapping[str, int]


def build_review_lake(
    reader: CityFiles, scorer: SentimentScorer, quarantine: Warehouse | None = None
) -> LakeReport:
    """Overwrite the lake file with all reviews, keeping every column and adding ``sentiments``.

    Reviews are not filtered or deduplicated. Null comments become empty strings and are labelled
    neutral. Reading, counting, scoring and writing happen in a single pass. Records with too many
    fields are counted and dropped; if ``quarantine`` is given, they are written to its
    ``overlong_raw_reviews`` table.
    """
    export = ValidatedExport(
        repartition_small_input(reader.text("reviews")), REVIEW_SCHEMA
    )
    reviews = _fill_missing_comments(
        export.rows.drop(ROW_INDEX_COLUMN) if reader.numbered else export.rows
    )
    metrics = Observation()
    observed_df = reviews.observe(
        metrics,
        F.count("*").alias("rows"),
        array(*[F.count(quoted_col(name)) for name in reviews.columns]).alias(
            "non_null"
        ),
    )
    path = write_csv(scorer.label(observed_df), reader.root, LAKE_FILE)
    if quarantine is not None:
        quarantine.replace("overlong_raw_reviews", export.overlong_records())

    dtypes_with_counts = zip(reviews.dtypes, metrics.get["non_null"], strict=True)
    column_stats = {name: (dtype, count) for (name, dtype), count in dtypes_with_counts}
    report = LakeReport(path, metrics.get["rows"], column_stats, export.findings())
    logger.log(
        logging.WARNING if any(report.findings.values()) else logging.INFO, "%s", report
    )
    return report


def read_review_lake(reader: CityFiles) -> DataFrame:
    """Read the labelled reviews written by ``build_review_lake``."""
    return _fill_missing_comments(
        read_csv(reader.spark, f"{reader.root}/{LAKE_FILE}", LABELLED_REVIEW_SCHEMA)
    )


def _fill_missing_comments(reviews: DataFrame) -> DataFrame:
    return reviews.withColumn("comments", coalesce("comments", lit("")))
