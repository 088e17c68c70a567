"""Small-file helpers that use the Hadoop FileSystem API to support any path Spark can read."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_hidden_files(spark: SparkSession, path: str) -> dict[str, tuple[int, int]]:
    """List the hidden files and folders at or under the glob `path` that Spark's readers skip.

    Return a mapping from each path to its size and modification time.
    """
    fs, _ = resolve_hadoop_path(spark, path)

    def glob_status(pattern: str):
        return fs.globStatus(resolve_hadoop_path(spark, pattern)[1]) or ()

    hidden = [
        s for s in glob_status(path) if s.isFile() and s.getPath().getName()[0] in "_."
    ]
    while glob_status(f"{path}/*"):
        hidden += glob_status(f"{path}/[_.]*")
        path += "/[^_.]*"
    return {
        s.getPath().toString(): (s.getLen(), s.getModificationTime()) for s in hidden
    }


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_once(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small file, raising `FileExistsError` if it already exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)
