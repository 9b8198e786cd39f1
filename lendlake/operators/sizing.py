"""Scale shuffle partition counts with input size to keep per-task memory bounded.

The session's partition count is fixed, and adaptive query execution coalesces partitions by their
compressed size. Rows of ids and dates take about ten times that size in a sort or a hash table.
"""

import math

from pyspark.sql import Column, DataFrame

from lendlake.session import shuffle_partitions

# Target input file bytes per task. Text expands far less in memory than numeric data does.
TASK_BYTES = 4 << 20
_TEXT_FACTOR = 32
# Target hash table keys per task, used when the key count is known.
TASK_KEYS = 250_000
# Jobs of up to this many tasks use the session's partition settings.
_SMALL_JOB_TASKS = 6


def estimate_tasks(*tables: DataFrame) -> int:
    """Estimate the task count from source file sizes, ignoring sources of unknown size."""
    task_estimates = set()
    for table in tables:
        default_size = table.sparkSession._jconf.defaultSizeInBytes()
        sources = table._jdf.queryExecution().analyzed().collectLeaves()
        for source in map(
            sources.apply, range(0 if table.isStreaming else sources.size())
        ):
            if (
                size_bytes := int(str(source.computeStats().sizeInBytes()))
            ) < default_size:
                schema_str = source.schema().catalogString()
                has_text = (
                    ":string" in schema_str
                    or ":binary" in schema_str
                    or ":array" in schema_str
                )
                task_estimates.add(
                    size_bytes / TASK_BYTES / (_TEXT_FACTOR if has_text else 1)
                )
    return math.ceil(sum(task_estimates))


def estimate_tasks_for_keys(num_keys: int) -> int:
    """Estimate the task count from the number of keys, regardless of file compression."""
    return math.ceil(num_keys / TASK_KEYS)


def is_large(tasks: int) -> bool:
    """Return whether the task count is high enough to use size-based partitioning."""
    return tasks > _SMALL_JOB_TASKS


def estimate_partitions(*tables: DataFrame) -> int:
    """Return the larger of the session's shuffle partition count and the estimated task count."""
    return max(shuffle_partitions(tables[0].sparkSession), estimate_tasks(*tables))


def split(df: DataFrame, tasks: int, *keys: Column | str) -> DataFrame:
    """Repartition by ``keys`` for a join, aggregation or window if the input is large."""
    if not is_large(tasks):
        return df
    return df.repartition(max(shuffle_partitions(df.sparkSession), tasks), *keys)
