"""Parse CSV files of any size into indexed records, with one task per split and a single grammar.

An LF or CRLF outside quotes ends a record, and blank lines are skipped. A quote opens a quoted
field only at the start of a field; elsewhere it is literal text, as is a bare CR.

A task that starts in the middle of a file cannot tell whether it is inside quotes. Each split that
has a successor is therefore first summarised for both cases, and a prefix scan over the summaries
gives every split its actual start state. Records are then assembled in the task that read their
lines, and only the few that cross a split boundary are shuffled. Files too small to justify that
overhead are read as one split each and go through the same assembly in a single pass.

Larger files have a fast path: if no line ends inside quotes, no assembly is needed, so the lines
are indexed as Spark reads them and never pass through Python.
"""

import bisect
import re
from codecs import BOM_UTF8
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    collect_list,
    format_string,
    get,
    length,
    monotonically_increasing_id,
    raise_error,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    when,
    xxhash64,
)

from staylens.functions.csv_text import ends_inside_quotes
from staylens.functions.evaluation import collection_literal
from staylens.session import prepare_executors, get_conf_bytes
from staylens.sources import filesystem

_QUOTED_TEXT_PATTERN = r'(?:[^"]|"")*'
_CLOSING_QUOTE_PATTERN = r'"(?:[^",][^,]*)?'
_UNCLOSED_QUOTE_PATTERN = rf'(?:(?:"{_QUOTED_TEXT_PATTERN}{_CLOSING_QUOTE_PATTERN}|[^",][^,]*)?,)*"{_QUOTED_TEXT_PATTERN}'
# Match a line that ends inside quotes, given that it starts outside or inside quotes respectively.
_ENDS_IN_QUOTES_PATTERNS = (
    rf"\A{_UNCLOSED_QUOTE_PATTERN}\z",
    rf"\A{_QUOTED_TEXT_PATTERN}(?:{_CLOSING_QUOTE_PATTERN},{_UNCLOSED_QUOTE_PATTERN})?\z",
)

_MIN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"
_MAX_SPLIT_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
# Files up to this fraction of the maximum split size (4 MB by default) are read as a single value.
_WHOLE_FILE_FRACTION = 1 / 32
_LINES_PER_BATCH = 20_000
_SAMPLE_LINES = 1_000
_FILE_CHANGED_MESSAGE = "%s or the size of its splits changed while it was being read"
_SPLIT_RANGE_SCHEMA = "struct<first: long, last: long, begun: long, earlier: long>"
_SPLIT_SUMMARY_SCHEMA = "file string, split long, next_split long, inside array<boolean>, records array<long>"
_RECORDS_SCHEMA = "file string, split long, index long, record string"


@dataclass(frozen=True)
class CsvRecords:
    """CSV records as ``file, index, record``. Data records are indexed from 0; headers are -1."""

    lines: DataFrame
    within_splits: DataFrame
    across_splits: DataFrame | None

    def all(self) -> DataFrame:
        if self.across_splits is None:
            return self.within_splits
        return self.within_splits.unionByName(self.across_splits)

    def any_header(self) -> str | None:
        """Return the header of one of the files, avoiding a full scan."""
        first_split_df = self.lines.filter(col("split") == 0).select(
            col("line").cast("string")
        )
        first_row = first_split_df.filter(~col("line").isin("", "\r")).first()
        # Ending a Python task early kills its worker, so return a single-line header directly.
        if first_row and not re.fullmatch(_UNCLOSED_QUOTE_PATTERN, first_row.line):
            return first_row.line.removesuffix("\r")
        for df in (self.within_splits, self.across_splits):
            if df is not None and (header := df.filter(col("index") < 0).first()):
                return header.record
        return None


class _ParserState(NamedTuple):
    """Whether the parser is inside quotes, and how many records have started so far."""

    inside: bool = False
    records: int = 0


def read_records(
    spark: SparkSession, path: str, in_sequence: bool = False
) -> CsvRecords:
    """Read the records of a file, or of all files under a directory recursively.

    ``index`` restarts in each file. With ``in_sequence``, the files are treated as parts of one
    table and the index continues across them in file name order.
    """
    prepare_executors(spark)
    scan_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    text_df = lines_df = _with_split_metadata(scan_df, "line")
    file_size = col("_metadata.file_size")
    is_uncompressed = col("_metadata.file_name").endswith(".csv")
    max_whole_file_bytes = int(
        get_conf_bytes(spark, _MAX_SPLIT_BYTES_KEY) * _WHOLE_FILE_FRACTION
    )
    # Spark applies these filters to the file listing. Compressed size does not bound the text size.
    if scan_df.filter((file_size > max_whole_file_bytes) | ~is_uncompressed).isEmpty():
        files_df = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
        text_df, may_be_split = _with_split_metadata(files_df, "content"), False
    else:
        may_be_split = not scan_df.filter(
            file_size > _pin_split_bytes(spark, path)
        ).isEmpty()
        if (records_df := _try_single_line_records(lines_df, in_sequence)) is not None:
            return CsvRecords(lines_df, records_df, None)
    summaries = []
    if may_be_split or in_sequence:
        to_summarise_df = (
            text_df if in_sequence else text_df.filter(col("next_split").isNotNull())
        )
        # Safe to collect: one summary per split is no more than Spark keeps to schedule the scan.
        summaries = to_summarise_df.mapInArrow(
            _summarise_splits, _SPLIT_SUMMARY_SCHEMA
        ).collect()
    start_states = _SplitStartStates(summaries, in_sequence)
    broadcast_states = spark.sparkContext.broadcast(start_states)

    def assemble(cross_split: bool) -> DataFrame:
        return text_df.mapInArrow(
            lambda batches: _assemble_records(
                batches, broadcast_states.value, cross_split
            ),
            _RECORDS_SCHEMA,
        )

    cross_split_df = None
    if start_states.cut_records:
        fragments = sort_array(collect_list(struct("split", "record"))).getField(
            "record"
        )
        record = array_join(fragments, "\n").alias("record")
        cross_split_df = assemble(cross_split=True).groupBy("file", "index").agg(record)
    return CsvRecords(
        lines_df, assemble(cross_split=False).drop("split"), cross_split_df
    )


def _with_split_metadata(scan_df: DataFrame, column_name: str) -> DataFrame:
    """Select ``value`` as the binary column ``column_name``, plus ``file, split, next_split``."""
    start = col("_metadata.file_block_start")
    end = start + col("_metadata.file_block_length")
    return scan_df.select(
        col("value").cast("binary").alias(column_name),
        col("_metadata.file_path").alias("file"),
        start.alias("split"),
        when(end < col("_metadata.file_size"), end).alias("next_split"),
    )


def _pin_split_bytes(spark: SparkSession, path: str) -> int:
    """Pin the split size and return a file size up to which Spark will not split a file.

    By default the split size depends on the number of available cores. Pinning it gives every scan
    of the files the same splits, even when executors are added or removed.
    """
    min_partitions = (
        spark.conf.get(_MIN_PARTITIONS_KEY, None)
        or spark.sparkContext.defaultParallelism
    )
    spark.conf.set(_MIN_PARTITIONS_KEY, min_partitions)
    bytes_per_split = filesystem.get_total_bytes(spark, path) // (
        2 * int(min_partitions)
    )
    min_split_bytes = max(
        get_conf_bytes(spark, "spark.sql.files.openCostInBytes"), bytes_per_split
    )
    return min(get_conf_bytes(spark, _MAX_SPLIT_BYTES_KEY), min_split_bytes)


def _try_single_line_records(
    lines_df: DataFrame, in_sequence: bool
) -> DataFrame | None:
    """Return the non-blank lines as ``file, index, record``, or None if any record is multiline."""
    line = col("line")
    text = col("line").cast("string")
    has_unclosed_quote = ends_inside_quotes(text)
    # Free-text files usually have a multiline record early on, so a sample can avoid the full scan.
    if any(
        found for (found,) in lines_df.select(has_unclosed_quote).take(_SAMPLE_LINES)
    ):
        return None
    non_blank_df = lines_df.filter(~text.isin("", "\r")).select(
        "line",
        "file",
        "split",
        xxhash64("file", "split").alias("key"),
        spark_partition_id().alias("task"),
        monotonically_increasing_id().alias("row"),
    )
    splits = (
        non_blank_df.groupBy("file", "split", "key", "task")
        .agg(
            F.min("row").alias("first"),
            F.max("row").alias("last"),
            F.max(has_unclosed_quote).alias("open"),
        )
        .collect()
    )
    if not splits or any(split.open for split in splits):
        return None
    without_cr = substring(line, 1, length(line) - 1).cast("string")
    record = when(text.endswith("\r"), without_cr).otherwise(text)
    row_id, split_range = col("row"), col("span")
    record_number = row_id - split_range["first"] + split_range["begun"]
    index = when(
        row_id.between(split_range["first"], split_range["last"]),
        when(record_number > 0, record_number + split_range["earlier"]).otherwise(0)
        - 1,
    ).otherwise(raise_error(format_string(_FILE_CHANGED_MESSAGE, "file")))
    with_range_df = non_blank_df.withColumn(
        "span", _lookup_split_range(splits, in_sequence)
    )
    return with_range_df.select("file", index.alias("index"), record.alias("record"))


def _lookup_split_range(splits: list[Row], in_sequence: bool) -> Column:
    """Look up the ``first`` and ``last`` row ID of each row's split.

    ``begun`` is the number of records before the split in its file, and ``earlier`` is the number
    of data records in preceding part files. The result is null if the row's task did not read that
    split in the previous scan.
    """
    task_ids = range(max(split.task for split in splits) + 1)
    keys_by_task = [[] for _ in task_ids]
    ranges_by_task = [[] for _ in task_ids]
    file_offset = 0
    for _, file_splits in groupby(sorted(splits), attrgetter("file")):
        split_offset = 0
        for split in file_splits:
            split_range = {
                "first": split.first,
                "last": split.last,
                "begun": split_offset,
                "earlier": file_offset,
            }
            keys_by_task[split.task].append(split.key)
            ranges_by_task[split.task].append(split_range)
            split_offset += split.last - split.first + 1
        file_offset += split_offset - 1 if in_sequence else 0
    position = array_position(
        get(collection_literal(keys_by_task, "array<array<long>>"), "task"), col("key")
    )
    return get(
        get(
            collection_literal(ranges_by_task, f"array<array<{_SPLIT_RANGE_SCHEMA}>>"),
            "task",
        ),
        position.cast("int") - 1,
    )


class _LineBatch:
    """Consecutive lines of one split, with the quote state transition of each line."""

    def __init__(self, place: tuple, text: pa.Array):
        self.place, self.text = place, text
        self._filled = ~_to_bool_array(pc.is_in(self.text, pa.array([b"", b"\r"])))
        self._after = np.array([[False], [True]]).repeat(len(text), axis=1)
        quoted_indices = np.flatnonzero(
            _to_bool_array(pc.match_substring(self.text, '"'))
        )
        for end_states, pattern in zip(
            self._after, _ENDS_IN_QUOTES_PATTERNS, strict=True
        ):
            end_states[quoted_indices] = _to_bool_array(
                pc.match_substring_regex(self.text.take(quoted_indices), pattern)
            )

    def follow(
        self, state: _ParserState
    ) -> tuple[np.ndarray, np.ndarray, _ParserState]:
        """Return masks of the lines that start and continue a record, and the final state."""
        if_outside, if_inside = self._after
        # Each line preserves the quote state, toggles it, or resets it to a fixed value.
        toggle_parity = np.logical_xor.accumulate(
            np.append(False, if_outside & ~if_inside)
        )
        is_reset = np.append(True, if_outside == if_inside)
        last_reset = np.maximum.accumulate(
            np.where(is_reset, np.arange(len(is_reset)), 0)
        )
        in_quotes = (np.append(state.inside, if_outside) ^ toggle_parity)[
            last_reset
        ] ^ toggle_parity
        is_start = self._filled & ~in_quotes[:-1]
        return (
            is_start,
            in_quotes[:-1],
            _ParserState(bool(in_quotes[-1]), state.records + int(is_start.sum())),
        )


def _to_bool_array(column: pa.Array) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False)


def _group_by_split(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple, Iterator[_LineBatch]]]:
    """Group a task's lines by ``file, split, next_split``."""

    def iter_batches() -> Iterator[_LineBatch]:
        for batch in filter(len, batches):
            key_changed = [
                pc.not_equal(batch[name][1:], batch[name][:-1])
                for name in ("file", "split")
            ]
            boundaries = [
                0,
                *np.flatnonzero(_to_bool_array(pc.or_(*key_changed))) + 1,
                len(batch),
            ]
            for start, end in pairwise(boundaries):
                yield from _iter_line_batches(batch[start:end])

    return groupby(iter_batches(), attrgetter("place"))


def _iter_line_batches(batch: pa.RecordBatch) -> Iterator[_LineBatch]:
    """Yield line batches from rows of one split, splitting a whole ``content`` as Spark would."""
    split_key = tuple(
        batch[name][0].as_py() for name in ("file", "split", "next_split")
    )
    if "content" in batch.schema.names:
        content = batch["content"][0].as_py().removeprefix(BOM_UTF8).removesuffix(b"\n")
        lines = pc.split_pattern(pa.array([content], pa.binary()), b"\n").flatten()
    else:
        lines = batch["line"].cast(pa.binary())
    for start in range(0, len(lines), _LINES_PER_BATCH):
        yield _LineBatch(split_key, lines[start : start + _LINES_PER_BATCH])


def _summarise_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each split's end state for both start states: outside and inside quotes."""
    for (file, split, next_split), line_batches in _group_by_split(batches):
        states = [_ParserState(inside=False), _ParserState(inside=True)]
        for line_batch in line_batches:
            states = [line_batch.follow(state)[2] for state in states]
        in_quotes, record_counts = zip(*states, strict=True)
        key_columns = {
            "file": [file],
            "split": [split],
            "next_split": pa.array([next_split], pa.int64()),
        }
        yield pa.record_batch(
            {**key_columns, "inside": [in_quotes], "records": [record_counts]}
        )


class _SplitStartStates:
    """The parser state at the start of each split, computed from the preceding split summaries."""

    def __init__(self, summaries: list[Row], in_sequence: bool):
        self.cut_records = False
        self._files = {}
        file_offset = 0
        for file, splits in groupby(sorted(summaries), attrgetter("file")):
            state = _ParserState()
            states = {0: _ParserState()}
            for split in splits:
                records_started = split.records[state.inside]
                state = _ParserState(
                    split.inside[state.inside], state.records + records_started
                )
                if split.next_split:
                    states[split.next_split] = state
                    self.cut_records |= state.inside
            self._files[file] = states, file_offset
            file_offset += max(state.records - 1, 0) if in_sequence else 0

    def of(
        self, file: str, split: int, next_split: int | None
    ) -> tuple[_ParserState, int]:
        """Return the split's start state and the number of data records in preceding part files."""
        states, file_offset = self._files.get(file, ({0: _ParserState()}, 0))
        if next_split and next_split not in states:
            raise RuntimeError(_FILE_CHANGED_MESSAGE % file)
        # A split that falls entirely within one line has no summary and leaves the state unchanged.
        split_starts = list(states)
        return states[split_starts[bisect.bisect(split_starts, split) - 1]], file_offset


def _assemble_records(
    batches: Iterator[pa.RecordBatch],
    start_states: _SplitStartStates,
    cross_split: bool,
) -> Iterator[pa.RecordBatch]:
    """Yield each split's complete records or, with ``cross_split``, its record fragments."""
    for (file, split, next_split), line_batches in _group_by_split(batches):
        start_state, file_offset = start_states.of(file, split, next_split)
        for record_numbers, records, is_incomplete in _iter_record_batches(
            line_batches, start_state
        ):
            is_fragment = (record_numbers < start_state.records) | (
                is_incomplete and next_split is not None
            )
            selected = np.flatnonzero(is_fragment == cross_split)
            index = (
                np.where(record_numbers > 0, record_numbers + file_offset, 0)[selected]
                - 1
            )
            key_columns = pa.repeat(file, len(selected)), pa.repeat(
                split, len(selected)
            )
            columns = [*key_columns, index, records.take(selected).view(pa.string())]
            yield pa.record_batch(columns, ["file", "split", "index", "record"])


def _iter_record_batches(
    line_batches: Iterator[_LineBatch], state: _ParserState
) -> Iterator[tuple[np.ndarray, pa.Array, bool]]:
    """Yield a split's numbered records in batches, flagging an incomplete final record."""
    pending = pa.array([], pa.binary())
    for line_batch in line_batches:
        first_number = state.records - state.inside
        is_start, is_continuation, state = line_batch.follow(state)
        line_indices = np.flatnonzero(is_start | is_continuation)
        lines = pa.concat_arrays([pending, line_batch.text.take(line_indices)])
        offsets = np.flatnonzero(is_start[line_indices]) + len(pending)
        offsets = np.concatenate(
            [[0] * int(is_continuation[0]), offsets, [len(lines)]]
        ).astype(np.int32)
        records = pc.binary_join(pa.ListArray.from_arrays(offsets, lines), b"\n")
        num_complete = len(records) - state.inside
        records, pending = records[:num_complete], records[num_complete:]
        records = pc.if_else(
            pc.ends_with(records, "\r"), pc.binary_slice(records, 0, -1), records
        )
        yield np.arange(first_number, first_number + num_complete), records, False
    if len(pending):
        yield np.array([state.records - 1]), pending, True
