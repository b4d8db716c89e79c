"""Helpers for running NumPy and Arrow code on executors in batches of bounded size."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from staylens.session import materialise, prepare_executors

CHUNK_BYTES = 1 << 20
CHUNK_ROWS = 4096

Columns = dict[str, object]

_MAX_PENDING_ROWS = 500_000
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to shared storage and clean up its intermediate shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialise(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def release_memory() -> None:
    """Return freed memory to the OS, since reused workers would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def to_valid_utf8(column: str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD so Python can decode it."""
    return coalesce(make_valid_utf8(column), lit("")).alias(column)


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def iter_chunks(
    batches: Iterable[pa.RecordBatch],
    chunk_bytes: int = CHUNK_BYTES,
    column: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with about ``chunk_bytes`` of data in ``column``, never splitting a row."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        effective_sizes = np.maximum(sizes, max(chunk_bytes // CHUNK_ROWS, 1))
        offsets = np.cumsum(effective_sizes, dtype=np.int64) - effective_sizes
        starts = np.flatnonzero(np.diff(offsets // chunk_bytes, prepend=-1))
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)
    release_memory()


def map_chunks(
    df: DataFrame,
    map_fn: Callable[[pa.RecordBatch], Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
    column: str = "text",
) -> DataFrame:
    """Apply ``map_fn`` to each chunk of rows. It must return the ``schema`` columns by name."""
    prepare_executors(df.sparkSession)
    output_schema = arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, chunk_bytes, column):
            yield pa.RecordBatch.from_pydict(map_fn(chunk), output_schema)

    return df.mapInArrow(map_partition, schema)


def sum_by_key(
    texts_df: DataFrame,
    count_fn: Callable[[pa.RecordBatch], tuple],
    key: str,
    total_col: str,
) -> DataFrame:
    """Sum the counts that ``count_fn`` returns for each chunk of text, grouped by 64-bit key.

    Counts are pre-aggregated within each task to avoid emitting a frequent key once per chunk.
    """
    prepare_executors(texts_df.sparkSession)
    ddl = "key long, count long"
    schema = arrow_schema(ddl)

    def pre_aggregate(pending: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        by_key = pa.Table.from_batches(pending, schema).group_by(
            "key", use_threads=False
        )
        sums = by_key.aggregate([("count", "sum")])
        return pa.table([sums["key"], sums["count_sum"]], schema=schema).to_batches()

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for chunk in iter_chunks(batches):
            pending.append(pa.record_batch(list(count_fn(chunk)), schema=schema))
            if sum(map(len, pending)) > _MAX_PENDING_ROWS:
                yield from pre_aggregate(pending)
                pending = []
        yield from pre_aggregate(pending)

    partial_counts_df = texts_df.select("text").mapInArrow(count_partition, ddl)
    return partial_counts_df.groupBy(col("key").alias(key)).agg(
        F.sum("count").alias(total_col)
    )
