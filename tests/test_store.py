"""Tests that the store commits tables atomically, retains old versions and never deletes files."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lendlake.schema import SCHEMAS
from lendlake.sources.store import Append, Store
from tests.support import rows


def test_all_versions_are_readable_from_a_new_session(spark, out_dir):
    store = Store(spark, out_dir)
    store.commit({"a": spark.range(1), "b": spark.range(2)})
    store.commit({"a": Append(spark.range(5, 6))})
    store.commit({"a": spark.range(7, 8)}, "last run")

    reopened = Store(spark.newSession(), out_dir)
    assert [rows(reopened.at(n).read("a")) for n in (1, 2, 3)] == [
        [(0,)],
        [(0,), (5,)],
        [(7,)],
    ]
    assert reopened.read("b").count() == 2
    assert reopened.is_last_run("last run") and not reopened.has_run("last run", step=1)


def test_store_opens_at_latest_version_after_each_commit(spark, out_dir):
    for version in range(12):
        store = Store(spark, out_dir)
        assert store.version == version
        store.commit({})


def test_failed_table_write_aborts_entire_commit(spark, out_dir):
    store = Store(spark, out_dir)
    store.commit({"a": spark.range(1)})
    failing_df = spark.range(1).select(F.raise_error("broken").cast("int").alias("id"))
    with pytest.raises(Exception, match="broken"):
        store.commit({"a": spark.range(9), "b": failing_df}, "run")
    reopened = Store(spark, out_dir)
    assert (
        reopened.read("a").count() == 1
        and "b" not in reopened
        and not reopened.has_run("run")
    )


def test_commit_from_stale_writer_is_rejected(spark, out_dir):
    writer = Store(spark, out_dir)
    stale_writer = Store(spark, out_dir)
    writer.commit({"a": spark.range(1)})
    with pytest.raises(FileExistsError):
        stale_writer.commit({"a": spark.range(2)})
    assert Store(spark, out_dir).read("a").count() == 1


def test_append_rejects_schema_mismatch(spark, out_dir):
    store = Store(spark, out_dir)
    store.commit({"a": spark.range(1)})
    with pytest.raises(ValueError, match="cannot append"):
        store.commit({"a": Append(spark.range(1).toDF("other"))})


def test_committing_a_schema_recreates_an_empty_table(spark, out_dir):
    store = Store(spark, out_dir)
    store.commit({"genre": spark.range(3)})
    store.commit({"genre": SCHEMAS["genre"]})
    assert (
        store.read("genre").schema == SCHEMAS["genre"] and store.read("genre").isEmpty()
    )


def test_prepared_table_is_written_once_and_not_visible_until_committed(spark, out_dir):
    store = Store(spark, out_dir)
    prepared = store.prepare("a", spark.range(3))
    assert "a" not in Store(spark, out_dir)
    store.commit({"a": prepared})
    assert (
        store.read("a").count() == 3
        and len(list(Path(out_dir, "tables", "a").iterdir())) == 1
    )


def test_commit_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for _ in range(2):
        Store(spark, str(tmp_path)).commit({"a": spark.range(1)})
    assert (tmp_path / "notes.txt").read_text() == "keep me"
