"""The analysis job: two regressions and a correlation matrix over the stored listings."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from staylens.reports.statistics import Regressions
from staylens.schemas import LISTING_SCHEMA, MEASURES
from staylens.session import run_concurrently
from staylens.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class AnalysisResult:
    """The number of listing rows analysed, and the persisted result tables keyed by name."""

    complete_rows: int
    tables: Mapping[str, DataFrame]


def analyse_listings(
    warehouse: Warehouse,
    results_warehouse: Warehouse,
    required_columns: Sequence[str] = tuple(LISTING_SCHEMA),
) -> AnalysisResult:
    """Analyse listings with values in all ``required_columns`` and write the result tables."""
    listings_df = warehouse.read("listings")
    models = Regressions(listings_df, required=required_columns)
    logger.info("%d listing rows are complete", models.moments.n)
    report_builders = {
        "analysis_coefficients": models.coefficients,
        "analysis_fit": models.goodness_of_fit,
        "analysis_residuals": models.residual_summary,
        "analysis_preview": partial(models.preview, order=["id", *MEASURES]),
        "analysis_correlations": models.correlations,
        "analysis_overview": models.overview,
    }

    def write_report(name: str) -> DataFrame:
        return results_warehouse.replace(
            name, report_builders[name]().hint("rebalance")
        )

    written_dfs = run_concurrently(
        listings_df.sparkSession,
        [partial(write_report, name) for name in report_builders],
    )
    return AnalysisResult(
        models.moments.n, dict(zip(report_builders, written_dfs, strict=True))
    )
