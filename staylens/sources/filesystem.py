"""File operations that work on any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


class MissingInput(ValueError):
    """Raised when a required file, table or column is missing."""


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def require_complete(spark: SparkSession, path: str) -> None:
    """Raise ``MissingInput`` if the path does not exist or is only partially written."""
    if not exists(spark, path):
        raise MissingInput(f"{path} does not exist")
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.getFileStatus(hadoop_path).isDirectory() or exists(
        spark, f"{path}/_SUCCESS"
    ):
        return
    if exists(spark, f"{path}/_temporary"):
        raise MissingInput(f"{path} is incomplete; run the job that writes it again")


def has_entries(spark: SparkSession, folder: str) -> bool:
    """Return whether the directory exists and is non-empty, without a full listing."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return fs.exists(hadoop_path) and fs.listStatusIterator(hadoop_path).hasNext()


def list_matching_names(spark: SparkSession, glob: str) -> list[str]:
    """Return the base name of every path that matches a glob."""
    fs, hadoop_path = _resolve_hadoop_path(spark, glob)
    return [status.getPath().getName() for status in fs.globStatus(hadoop_path) or ()]


def get_total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file and any missing parent directories."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.createNewFile(hadoop_path)


def qualified(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, for use by programs other than Spark."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write ``content`` to a new small file, creating any missing parent directories."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
