"""Helpers that stop Spark from re-evaluating expensive expressions.

During predicate pushdown, Spark inlines the filtered column's expression into the filter once per
reference. That is cheap for arithmetic but very expensive for text parsing.
"""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, from_json, lit, transform


def collection_literal(value: list | dict, data_type: str) -> Column:
    """Build an array or map literal of the Spark type ``data_type``.

    ``lit`` makes several JVM calls per element. This makes one in total, and Spark parses the JSON
    only once, during plan optimisation.
    """
    return from_json(lit(json.dumps(value)), data_type)


def compute_once(value: Column) -> Column:
    """Wrap ``value`` so downstream filters do not recompute it. Use at most once per ``select``."""
    return explode(array(value))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, which may reference it repeatedly."""
    return transform(array(value), body)[0]
