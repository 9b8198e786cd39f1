"""Data skipping for scans that are joined to a small set of keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MAX_RANGES = 64


def key_range_filter(keys_df: DataFrame, column: str) -> Column:
    """Build a filter on an integer ``column`` that covers all keys with a bounded number of ranges.

    Parquet checks the filter against the min/max statistics of each row group and page, so a table
    sorted by that column is only read near the keys.
    """
    min_key, max_key = keys_df.agg(F.min(column), F.max(column)).first()
    if min_key is None:
        return F.lit(False)
    shift = ((max_key - min_key) // _MAX_RANGES).bit_length()
    ranges = (
        keys_df.groupBy(F.shiftright(column, shift))
        .agg(F.min(column), F.max(column))
        .collect()
    )
    return F.expr(
        " OR ".join(f"({column} >= {lo} AND {column} <= {hi})" for _, lo, hi in ranges)
    )


def cluster_by_range(df: DataFrame, *columns: str) -> DataFrame:
    """Range-partition and sort ``df`` so that its output files cover disjoint ranges of ``columns``."""
    return df.repartitionByRange(*columns).sortWithinPartitions(*columns)
