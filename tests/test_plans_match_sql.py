"""Check that plans expressible in SQL match their DuckDB reference queries."""

import pytest

from staylens.cli import available_plans
from staylens.plans import sql
from tests.support import assert_matches_sql

PLANS = available_plans()


def assert_plan_matches_sql(tables, name: str) -> None:
    assert_matches_sql(
        PLANS[name](tables.spark, tables.folder), tables.folder, sql.statement(name)
    )


@pytest.mark.parametrize(
    "name", ["price_outliers", "top_complaint_words", "validate_calendar"]
)
def test_plan_matches_sql_with_broadcast_disabled(name, messy, no_broadcast):
    assert_plan_matches_sql(messy, name)
