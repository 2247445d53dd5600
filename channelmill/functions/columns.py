"""General helpers for building Columns."""

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def compute_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column so that downstream filters do not re-evaluate it.

    Spark inlines a plain column's expression into every filter and evaluates each copy separately.
    The single-row generator added here blocks that predicate pushdown at negligible cost.
    """
    return rows.withColumn(name, value).withColumn(name, F.explode(F.array(name)))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once per row even if `body` uses it in a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def json_literal(value: object, data_type: str) -> Column:
    """Build a nested literal from lists and dicts as a single plan node, regardless of size."""
    return F.from_json(F.lit(json.dumps(value)), data_type, {"mode": "FAILFAST"})
