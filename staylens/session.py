"""Spark session setup, the shared scratch directory, and caching and parallelism helpers."""

import contextlib
import functools
import io
import math
import re
import tempfile
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from importlib import resources
from importlib.resources.abc import Traversable
from itertools import accumulate
from typing import TypeVar
from urllib.parse import unquote

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from staylens.sources import filesystem

T = TypeVar("T")

# Sorting or grouping this many narrow rows takes about 100 MB.
ROWS_PER_TASK = 750_000

_MAX_CONCURRENT_ACTIONS = 16
_SMALL_INPUT_BYTES_PER_CORE = 8 << 20
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_shipped = weakref.WeakSet()
_shipping = threading.Lock()

_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Calendars compress to about a byte per row, so even small files need several tasks.
    "spark.sql.files.openCostInBytes": "256k",
    # Concurrent writers avoid a sort in tasks that write to only a few partitions.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # A refresh generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Let stages with identical generated code share one class, compiled and JIT-warmed once.
    "spark.sql.codegen.useIdInClassName": "false",
    # Unlike the default INT96, this type has the statistics needed for row group pruning.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site of every expression slows down building large plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a session, or return the active one unchanged. The library works in any session."""
    if active_session := SparkSession.getActiveSession():
        return active_session
    builder = SparkSession.builder.appName("staylens").config(
        map={**_DEFAULT_SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The scratch folder that every executor can reach: ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset. It then gets a temporary folder that lasts
    as long as the Python process.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _get_local_scratch_dir().name


@functools.cache
def _get_local_scratch_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="staylens-", ignore_cleanup_errors=True)


def resolve_output_dir(spark: SparkSession, target: str | None = None) -> str:
    """Return ``target`` if given, otherwise a unique path under the shared scratch directory."""
    return target or f"{get_shared_dir(spark)}/staylens-{uuid.uuid4().hex}"


def materialise(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to Parquet in the shared directory and read it back.

    The result survives executor loss. Unlike a checkpoint, it is columnar and gives Spark accurate
    size statistics for join planning.
    """
    path = resolve_output_dir(frame.sparkSession)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


@contextlib.contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache ``frame`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def repartition_small_input(frame: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before CPU-heavy text processing.

    Large inputs already have enough splits and are returned unchanged.
    """
    num_cores = frame.sparkSession.sparkContext.defaultParallelism
    if frame.inputFiles():
        is_small = is_input_within_size(frame, num_cores * _SMALL_INPUT_BYTES_PER_CORE)
    else:
        is_small = 2 * frame.rdd.getNumPartitions() <= num_cores
    return frame.repartition(num_cores) if is_small else frame


def estimate_num_partitions(frame: DataFrame) -> int:
    """Return a partition count targeting ``ROWS_PER_TASK`` rows each, or fewer to use idle cores.

    Spark sizes tasks by compressed bytes and never adds shuffle partitions as a table grows. A
    calendar row is about 1 byte on disk but 100 in memory, so this uses the row count instead.
    """
    num_cores = frame.sparkSession.sparkContext.defaultParallelism
    fractional_tasks = frame.count() / ROWS_PER_TASK
    # A partition below a quarter of ROWS_PER_TASK is not worth the task overhead.
    return max(
        1, math.ceil(fractional_tasks), min(num_cores, int(4 * fractional_tasks))
    )


def is_input_within_size(frame: DataFrame, max_bytes: int) -> bool:
    """Return whether the input files of ``frame`` total at most ``max_bytes``."""
    file_sizes = (
        filesystem.get_total_bytes(frame.sparkSession, unquote(uri))
        for uri in frame.inputFiles()
    )
    return all(total <= max_bytes for total in accumulate(file_sizes, initial=0))


def get_conf_bytes(spark: SparkSession, key: str) -> int:
    """Return a size config value, such as ``10m``, in bytes."""
    value = spark.conf.get(key).strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", value).groups()
    return int(number) << 10 * "bkmgtp".index(unit)


def prepare_executors(spark: SparkSession) -> None:
    """Make the library importable on executors, and cap the Arrow batch size for long strings."""
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, str(8 << 20))
    with _shipping:
        if spark.sparkContext in _shipped:
            return
        zip_buffer = io.BytesIO()
        zip_path = f"{resolve_output_dir(spark)}.zip"
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for name, module in _iter_modules(
                resources.files(__package__), __package__
            ):
                archive.writestr(name, module.read_bytes())
        filesystem.write_bytes(spark, zip_path, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(filesystem.qualified(spark, zip_path))
        _shipped.add(spark.sparkContext)


def _iter_modules(
    directory: Traversable, prefix: str
) -> Iterator[tuple[str, Traversable]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_modules(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, using Arrow to avoid Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently to improve cluster utilisation."""
    with ThreadPoolExecutor(max_workers=_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
