"""Loan version history with validity intervals (SCD Type 2), for auditing corrections."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.circulation.feed import STATE_COLUMNS, parse_message_dates
from lendlake.functions.nulls import all_not_null
from lendlake.operators.lineage import materialize
from lendlake.operators.running import with_row_number

_KEY = "book_reader_id"


def build_state_history(loans: DataFrame, feed: DataFrame) -> DataFrame:
    """Build each loan's chronological history from its stored state and the changes in the feed.

    ``valid_from`` is null for the stored state and ``valid_to`` is null for the current version.
    Timestamp ties are broken by the highest message id. Loans without messages skip sorting and
    row numbering, and a loan with very many messages is split across tasks to handle skew.
    """
    feed_states = materialize(
        parse_message_dates(
            feed.filter(all_not_null(_KEY))
            .groupBy(_KEY, F.col("changed_at").alias("valid_from"))
            .agg(F.max(F.struct("message_id", *STATE_COLUMNS)).alias("message"))
            .select(_KEY, "valid_from", *(f"message.{name}" for name in STATE_COLUMNS))
        )
    )
    feed_keys = materialize(feed_states.select(_KEY).distinct())
    states = feed_states.unionByName(
        loans.join(feed_keys, _KEY, "semi"), allowMissingColumns=True
    )
    states = _add_sequence_number(states, "step")
    previous = states.select(_KEY, F.col("step") + 1, F.struct(*STATE_COLUMNS)).toDF(
        _KEY, "step", "before"
    )
    is_change = ~F.equal_null(F.struct(*STATE_COLUMNS), "before")
    changes = (
        states.join(previous, [_KEY, "step"], "left")
        .filter(is_change)
        .drop("step", "before")
    )

    versions = _add_sequence_number(changes, "version_no")
    end_times = versions.selectExpr(
        _KEY, "version_no - 1 AS version_no", "valid_from AS valid_to"
    )
    unchanged = loans.join(feed_keys, _KEY, "anti").withColumn("version_no", F.lit(1))
    return (
        versions.join(end_times, [_KEY, "version_no"], "left")
        .unionByName(unchanged, allowMissingColumns=True)
        .select(
            _KEY,
            F.col("version_no").cast("int"),
            *STATE_COLUMNS,
            "valid_from",
            "valid_to",
        )
    )


def loans_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return a point-in-time snapshot of the loans, including changes made exactly at ``as_of``."""
    has_started = F.col("valid_from").isNull() | (F.col("valid_from") <= as_of)
    not_expired = F.col("valid_to").isNull() | (F.col("valid_to") > as_of)
    return history.filter(has_started & not_expired).select(_KEY, *STATE_COLUMNS)


def _add_sequence_number(states: DataFrame, output_col: str) -> DataFrame:
    return materialize(
        with_row_number(materialize(states), output_col, ["valid_from"], [_KEY])
    )
