"""Values inside column expressions that are worked out once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with `value` worked out once however often it is used.

    Spark may copy the expression behind a column into a filter or another column, and
    then repeat it for every element of an array function; this keeps it in one place.
    """
    return F.transform(F.array(value), use)[0]
