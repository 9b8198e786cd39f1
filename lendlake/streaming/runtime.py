"""Helpers to read a table as a stream and commit each micro-batch exactly once."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from lendlake import files
from lendlake.operators.lineage import materialize, scratch_scope
from lendlake.schema import SCHEMAS, STORED_TABLES
from lendlake.sources.store import Append, Store
from lendlake.sources.tables import table_path

COMPACT_FROM_FOLDERS = 16
_BEFORE_FIRST_BATCH = -1
_VERSION = "saved_in_version"


@dataclass(frozen=True)
class LiveTable:
    """A merge-on-read table to which each micro-batch writes only its own changes.

    Without a ``key``, the table is append-only. With one, reads return the latest row per key, or
    the sum per key if ``summed`` is set. Small folders are compacted as they accumulate, which
    keeps reads cheap without rewriting the table for every batch.
    """

    name: str
    key: tuple[str, ...] = ()
    summed: bool = False

    def read(self, store: Store) -> DataFrame:
        """Read the current state of the table."""
        return self.resolve(self.history(store))

    def history(self, store: Store) -> DataFrame:
        """Read all stored rows, including superseded ones, for filtering before ``resolve``."""
        return store.read(self.name)

    def resolve(self, history: DataFrame) -> DataFrame:
        """Return the current row for each key in ``history``."""
        return self._fold(history).drop(_VERSION)

    def updated(self, store: Store, changes: DataFrame) -> Append:
        """Build the ``Append`` that applies ``changes`` on commit, compacting folders if needed."""
        if self.key and not self.summed:
            changes = changes.withColumn(
                _VERSION, F.lit(store.version + 1).cast("long")
            )
        if num_to_compact := self._folders_to_merge(store):
            changes = self._fold(
                store.read(self.name, num_to_compact).unionByName(changes)
            )
        return Append(changes, in_place_of=num_to_compact)

    def _fold(self, df: DataFrame) -> DataFrame:
        if not self.key:
            return df
        value_columns = [name for name in df.columns if name not in self.key]
        by_key = df.groupBy(*self.key)
        if self.summed:
            return by_key.agg(*(F.sum(name).alias(name) for name in value_columns))
        return by_key.agg(
            *(F.max_by(name, _VERSION).alias(name) for name in value_columns)
        )

    def _folders_to_merge(self, store: Store) -> int:
        """Return how many of the newest folders to compact.

        Stop before a folder over twice the size of all newer ones combined, to avoid rewriting it.
        """
        folders = store.folders(self.name)
        if len(folders) < COMPACT_FROM_FOLDERS:
            return 0
        sizes = [
            files.size_in_bytes(store.spark, folder) for folder in reversed(folders)
        ]
        cutoffs = (
            count
            for count in range(1, len(sizes))
            if sizes[count] > 2 * sum(sizes[:count])
        )
        return next(cutoffs, len(sizes))


Changes = Mapping[LiveTable, DataFrame]


def read_stream(
    spark: SparkSession, data_dir: str, name: str, max_batch_bytes: int = 1 << 40
) -> DataFrame:
    """Read a table as a stream with its declared schema, picking up files added to its folder."""
    if name in STORED_TABLES and name in Store(spark, data_dir):
        raise ValueError(
            f"{name} is held by the store in {data_dir}, whose rows change and cannot be streamed; "
            "use the batch report, or name the folder in which new files arrive"
        )
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", max_batch_bytes
    )
    # By default, Spark skips files more than a week older than the newest file it has seen.
    reader = reader.option("maxFileAge", "36500d")
    # A glob pattern lets the file source accept a single file as well as a folder.
    path = table_path(data_dir, name)
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def save_batches(
    name: str,
    stream: DataFrame,
    store: Store,
    compute_changes: Callable[[DataFrame, Store], Changes],
    initial: Changes | None = None,
) -> DataStreamWriter:
    """Build a writer that atomically commits each micro-batch's changes with its batch ID.

    Writes are idempotent: a committed batch that Spark replays after a failure is skipped. Tables
    are created up front with any ``initial`` rows. The caller sets a trigger and starts the writer.
    """
    run_id = f"stream {name}"

    def build_appends(changes: Changes, snapshot: Store) -> dict[str, Append]:
        return {
            table.name: table.updated(snapshot, df) for table, df in changes.items()
        }

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            # Consume even a replayed batch in full, so that stateful operators commit their state.
            # Use the caller's session, because the stream's disables adaptive query execution.
            batch = materialize(batch, session=store.spark)
            snapshot = Store(store.spark, store.root)
            if not snapshot.has_run(run_id, batch_id):
                snapshot.commit(
                    build_appends(compute_changes(batch, snapshot), snapshot),
                    run_id,
                    step=batch_id,
                )

    if not store.has_run(run_id, _BEFORE_FIRST_BATCH):
        empty_batch = store.spark.createDataFrame([], stream.schema).limit(0)
        appends = build_appends(compute_changes(empty_batch, store), store)
        schemas = {table: append.rows.schema for table, append in appends.items()}
        store.commit(
            schemas | build_appends(initial or {}, store),
            run_id,
            step=_BEFORE_FIRST_BATCH,
        )
    writer = stream.writeStream.outputMode("update").foreachBatch(commit_batch)
    # A full reload resets the store, so its streams need new checkpoints too.
    start_version = store.notes.get("started_in_version", 0)
    return writer.option(
        "checkpointLocation", f"{store.root}/checkpoints/{start_version}/{name}"
    )


def run_available_now(writer: DataStreamWriter, store: Store) -> Store:
    """Process all available data, stop, and return the latest snapshot of the store."""
    writer.trigger(availableNow=True).start().awaitTermination()
    return Store(store.spark, store.root)
