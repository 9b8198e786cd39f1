"""Null checks and filters."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def all_not_null(*columns: str) -> Column:
    """Check that all ``columns`` are non-null. Unlike ``dropna``, this is pushed down to scans."""
    return reduce(operator.and_, (F.isnotnull(name) for name in columns))


def select_non_null(df: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns``, dropping rows where any of them is null."""
    return df.filter(all_not_null(*columns)).select(*columns)
