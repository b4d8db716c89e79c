"""Helpers for reading and writing binary files from tasks, on storage shared by all executors."""

import contextlib
import posixpath
import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from staylens.sources import filesystem


def list_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """List the ``path`` and ``length`` of files matching a glob pattern, without opening them."""
    reader = spark.read.format("binaryFile").option("pathGlobFilter", pattern)
    return reader.load(folder).select("path", "length")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified, unescaped path, in the same format as ``list_files``."""
    return unquote(filesystem.qualified(spark, path))


def create_empty_folder(spark: SparkSession, folder: str) -> str:
    """Create a folder and return its URI. Raise ``FileExistsError`` if it is not empty."""
    if filesystem.has_entries(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    uri = qualify_path(spark, folder)
    arrow_fs, path = _resolve_filesystem(uri)
    arrow_fs.create_dir(path)
    return uri


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    arrow_fs, path = _resolve_filesystem(uri)
    return arrow_fs.open_input_file(path)


@contextlib.contextmanager
def create_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, so that task retries are safe."""
    arrow_fs, path = _resolve_filesystem(uri)
    temp_path = f"{posixpath.dirname(path)}/.{uuid.uuid4().hex}"
    with arrow_fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    arrow_fs.move(temp_path, path)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", quote(uri, safe="/:@")))
