"""Small-file I/O through the Hadoop FileSystem API, supporting any URI that Spark can write to."""

from hashlib import sha256
from uuid import uuid4

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a URI."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_same_path(spark: SparkSession, path: str, other: str) -> bool:
    """Return whether two paths resolve to the same fully qualified URI."""
    resolved_paths = (
        resolve_hadoop_path(spark, raw_path) for raw_path in (path, other)
    )
    return (
        len({fs.makeQualified(resolved).toString() for fs, resolved in resolved_paths})
        == 1
    )


def list_data_files(spark: SparkSession, path: str) -> dict[str, str]:
    """Recursively list the data files at ``path``, keyed by path, modification time and size."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    data_files = {}
    for status in fs.listStatus(hadoop_path):
        entry = status.getPath().toString()
        if entry.rpartition("/")[2].startswith(("_", ".")):
            continue
        if status.isDirectory():
            data_files |= list_data_files(spark, entry)
        else:
            data_files[f"{entry}@{status.getModificationTime()}+{status.getLen()}"] = (
                entry
            )
    return dict(sorted(data_files.items()))


def fingerprint_files(spark: SparkSession, path: str) -> str:
    """Hash the paths, modification times and sizes of the data files at ``path``."""
    return sha256("\n".join(list_data_files(spark, path)).encode()).hexdigest()


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of a directory's contents."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a text file atomically, raising ``FileExistsError`` instead of overwriting."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)
