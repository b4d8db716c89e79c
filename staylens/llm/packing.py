"""Pack documents into fixed-capacity training sequences, splitting only oversized documents."""

import math
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    flatten,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from staylens.llm import tokenizer
from staylens.llm.arrays import concat_ranges, to_list_array
from staylens.llm.packing_plan import Run, plan_sequences
from staylens.llm.runtime import Columns, map_chunks, stored, to_valid_utf8
from staylens.session import create_local_df

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
_SLOT_SCHEMA = "length long, first_rank long, end_rank long, first_sequence long, times long, at long"
_MIN_SHARD_ROWS = 128


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 2048,
    groups: int = 256,
    small_share: float = 0.25,
    with_ids: bool = False,
) -> DataFrame:
    """Tokenise the documents and bin-pack their pieces into a near-minimal number of sequences.

    Each document is encoded as its token ids followed by ``end_id``. Only documents longer than
    ``capacity`` are split, into full-length pieces and a remainder. Pieces longer than
    ``small_share`` of the capacity are rounded up within ``groups`` groups of equal cardinality,
    packed by a linear programme over those few sizes, and mapped back to the actual pieces. Small
    pieces, and the few that the programme leaves unassigned, are packed by best-fit decreasing.

    The result has one row per piece: ``doc_id, piece, start, length, ids_crc32`` (computed over the
    ids as little-endian 32-bit integers), ``ids`` if ``with_ids``, ``sequence_id`` and ``offset``.
    A null or empty text is encoded as just ``end_id``. Rows with a null id and duplicate rows are
    packed like any other. Pieces of equal length are ordered by hash and id, so the result does
    not depend on partitioning. Empty input returns no rows.

    Only the length histogram, at most ``capacity`` rows, is collected to the driver.
    """
    spark = docs.sparkSession
    pieces = stored(
        _split_into_pieces(docs, tokenizer_path, end_id, capacity, with_ids)
    )
    histogram = dict(pieces.groupBy("length").count().collect())
    runs = plan_sequences(histogram, capacity, groups, small_share)
    slots = create_local_df(spark, _assign_slots(runs), _SLOT_SCHEMA)
    return (
        _rank_within_length(pieces, histogram)
        .join(broadcast(slots), "length")
        .filter("rank >= first_rank AND rank < end_rank")
        .select(
            *pieces.columns,
            expr("first_sequence + (rank - first_rank) div times").alias("sequence_id"),
            expr("at + (rank - first_rank) % times * length").alias("offset"),
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Build ``sequence_id, ids, doc_ids, offsets`` rows from pieces packed with ``with_ids=True``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            flatten("pieces.ids").alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def _split_into_pieces(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int, with_ids: bool
) -> DataFrame:
    load_tokenizer = tokenizer.broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def tokenize_and_split(chunk: pa.RecordBatch) -> Columns:
        ids, doc_offsets = load_tokenizer().encode(chunk["text"], end_id)
        piece_counts = -(-np.diff(doc_offsets) // capacity)
        row_indices = np.repeat(np.arange(len(chunk)), piece_counts)
        piece_indices = concat_ranges(0, piece_counts)
        piece_offsets = np.append(
            doc_offsets[row_indices] + piece_indices * capacity, len(ids)
        )
        return {
            "doc_id": chunk["doc_id"].take(row_indices),
            "piece": piece_indices,
            "start": piece_indices * capacity,
            "length": np.diff(piece_offsets),
            "ids_crc32": [
                zlib.crc32(piece) for piece in np.split(ids, piece_offsets[1:-1])
            ],
            "ids": to_list_array(ids.view(np.int32), piece_offsets),
        }

    texts = docs.select(col("doc_id").cast("long"), to_valid_utf8())
    schema = f"{_PIECE_SCHEMA}, ids array<int>" if with_ids else _PIECE_SCHEMA
    return map_chunks(texts, tokenize_and_split, schema, tokenizer.CHUNK_BYTES)


def _rank_within_length(pieces: DataFrame, histogram: dict[int, int]) -> DataFrame:
    """Add a zero-based ``rank`` within each length, computed in shards of about sqrt(count) rows."""
    shard_counts = [
        (length, math.ceil(count / max(math.isqrt(count), _MIN_SHARD_ROWS)))
        for length, count in histogram.items()
    ]
    shard_counts = create_local_df(
        pieces.sparkSession, shard_counts, "length long, shards long"
    )
    sharded = pieces.join(broadcast(shard_counts), "length").withColumn(
        "shard", pmod(xxhash64("doc_id", "piece", "ids_crc32"), col("shards"))
    )
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("shard"))
    shard_offsets = (
        sharded.groupBy("length", "shard")
        .count()
        .select("length", "shard", (running_total - col("count")).alias("before"))
    )
    shard_window = Window.partitionBy("length", "shard").orderBy(
        "doc_id", "piece", "ids_crc32"
    )
    return sharded.join(shard_offsets, ["length", "shard"]).withColumn(
        "rank", col("before") + row_number().over(shard_window) - 1
    )


def _assign_slots(runs: list[Run]) -> Iterator[tuple]:
    """Assign each slot in each run a range of ranks among the pieces of that length."""
    next_rank, first_sequence = Counter(), 0
    for run in runs:
        offset = 0
        for length, repeats in run.contents:
            first_rank = next_rank[length]
            next_rank[length] += run.count * repeats
            yield length, first_rank, next_rank[length], first_sequence, repeats, offset
            offset += length * repeats
        first_sequence += run.count
