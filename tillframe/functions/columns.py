"""Helpers for building column expressions."""

import json
from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. An empty iterable evaluates to true."""
    return reduce(and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. An empty iterable evaluates to false."""
    return reduce(or_, conditions, F.lit(False))


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Build a nested literal, sending it to the JVM in one call instead of one per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type, {"mode": "FAILFAST"})


def bucketize(value: Column, upper_bounds: Mapping[str | int, float]) -> Column:
    """Return the first label whose upper bound is at least ``value``, or null for a null value."""
    return F.coalesce(
        *(F.when(value <= bound, label) for label, bound in upper_bounds.items())
    )
