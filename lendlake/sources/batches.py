"""Track the input files a store has ingested, so that each is processed exactly once."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from lendlake import files
from lendlake.schema import SCHEMAS
from lendlake.sources.store import Store
from lendlake.sources.tables import table_path


@dataclass(frozen=True)
class Batch:
    """A snapshot of the file listing for an input table, such as a delivery.

    Files are identified by path, size and timestamp, so adding marker files or other files to the
    directory does not cause reprocessing. If the sender provides an ``explicit_id``, it is the sole
    idempotency key.
    """

    spark: SparkSession
    table: str
    paths: dict[str, str]
    explicit_id: str = ""
    condition: str = "true"

    @classmethod
    def of(
        cls, spark: SparkSession, data_dir: str, table: str, explicit_id: str = ""
    ) -> "Batch":
        """Create a batch from the table's current files in ``data_dir``."""
        return cls(
            spark,
            table,
            files.list_data_files(spark, table_path(data_dir, table)),
            explicit_id,
        )

    def where(self, condition: str) -> "Batch":
        """Return a separately tracked batch of the rows matching a SQL condition."""
        return replace(self, condition=condition)

    def read(self) -> DataFrame:
        """Read the batch using the table's declared schema."""
        schema = SCHEMAS[self.table]
        if not self.paths:
            return self.spark.createDataFrame([], schema).limit(0)
        return (
            self.spark.read.schema(schema)
            .parquet(*self.paths.values())
            .filter(self.condition)
        )

    def run_ids(self, operation: str) -> list[str]:
        """Return the run IDs to commit with this batch's changes to mark it as processed."""
        source_ids = (
            [self.explicit_id, *self.paths]
            if self.explicit_id
            else self.paths or ["no files"]
        )
        return [self._run_id(operation, source_id) for source_id in source_ids]

    def unseen(self, store: Store, operation: str) -> "Batch | None":
        """Return the subset not yet processed for ``operation``, or None if nothing remains."""
        if all(map(store.has_run, self._deciding_ids(operation))):
            return None
        if self.explicit_id:
            return self
        pending_ids = (
            file_id
            for file_id in self.paths
            if not store.has_run(self._run_id(operation, file_id))
        )
        return replace(
            self, paths={file_id: self.paths[file_id] for file_id in pending_ids}
        )

    def outcome(self, store: Store, operation: str) -> Store:
        """Return the store as of the commit that finished processing this batch."""
        return store.after(*self._deciding_ids(operation))

    def _deciding_ids(self, operation: str) -> list[str]:
        return self.run_ids(operation)[: 1 if self.explicit_id else None]

    def _run_id(self, operation: str, source_id: str) -> str:
        return f"{operation} {source_id} where {self.condition}"
