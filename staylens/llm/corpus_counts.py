"""Compute corpus-wide n-gram counts and join them back to the documents that contain them.

A corpus has about as many distinct n-grams as words, so the counts are too large to broadcast,
and one row per n-gram would be ten times the size of the text. Documents are therefore
hash-partitioned into blocks, and n-gram hashes into the same number of buckets:

1. each block sends every bucket a request with its distinct keys in that bucket and local counts;
2. each bucket sums the counts and responds with the totals in request order, omitting the keys;
3. each block is cogrouped with its responses and computes the results for its documents.

A key is sent to its bucket once per block regardless of its frequency, which avoids skew. Requests
are sorted and delta-encoded, so the round trip shuffles about five bytes per key.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, octet_length, pmod

from staylens.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    find_run_starts,
    value_counts,
)
from staylens.llm.runtime import Columns, arrow_schema, map_chunks, stored
from staylens.session import prepare_executors

MIN_BLOCK_BYTES = 6 << 20

_REQUEST_SCHEMA = (
    "kind int, bucket int, block int, first long, gaps binary, counts binary"
)
_RESPONSE_SCHEMA = "block int, kind int, bucket int, totals binary"


class KeyOccurrences(NamedTuple):
    """The occurrences of one kind of key in a block.

    ``counted`` is an optional mask of the occurrences to count; by default all are counted.
    ``exact`` keys are shuffled with all 64 bits. Other keys are truncated to a length at which
    about one in a million collides with another key and shares its count.
    """

    hashes: np.ndarray
    counted: np.ndarray | None = None
    exact: bool = False


class KeyCounts(NamedTuple):
    """Corpus counts for one ``KeyOccurrences``: occurrence ``i`` has count ``totals[ids[i]]``.

    ``examples`` holds the index of one occurrence of each distinct key.
    """

    ids: np.ndarray
    examples: np.ndarray
    totals: np.ndarray


class DocumentBlock(Protocol):
    """Processing logic for one block of documents. Its keys must not depend on row order."""

    def keys(self) -> Iterator[KeyOccurrences]: ...

    def finish(self, counts: Iterator[KeyCounts]) -> Columns: ...


@dataclass(frozen=True)
class CorpusCounter:
    """Counts keys across a corpus, with the shuffle partitioning tuned to the corpus size."""

    block_bytes: int
    blocks: int
    key_bits: int

    @classmethod
    def sized_for(
        cls,
        docs: DataFrame,
        block_bytes: int | None = None,
        min_block_bytes: int = MIN_BLOCK_BYTES,
    ) -> "CorpusCounter":
        """Create a counter sized for ``docs``. A task needs about 40x ``block_bytes`` of memory.

        As in a two-pass sort, the default block size grows with the square root of the corpus
        size, so that requests stay large enough to amortise the per-row overhead: from
        ``min_block_bytes`` to 6 MB at 100 GB and 200 MB at 100 TB.
        """
        row_bytes = coalesce(octet_length("text"), lit(0)) + 16
        total_bytes = docs.agg(F.sum(row_bytes)).first()[0] or 1
        block_bytes = block_bytes or max(min_block_bytes, math.isqrt(400 * total_bytes))
        num_blocks = max(
            math.ceil(total_bytes / block_bytes), min(total_bytes >> 18, 8)
        )
        return cls(
            block_bytes, num_blocks, min(max(total_bytes.bit_length() + 18, 48), 64)
        )

    def map_blocks(
        self,
        docs: DataFrame,
        make_block: Callable[[pa.Table], DocumentBlock],
        schema: str,
    ) -> DataFrame:
        """Call ``finish`` on each block of ``docs`` with its corpus counts and return the rows."""
        prepare_executors(docs.sparkSession)
        request_schema, response_schema, result_schema = map(
            arrow_schema, (_REQUEST_SCHEMA, _RESPONSE_SCHEMA, schema)
        )

        def build_requests(rows: pa.Table) -> pa.Table:
            return pa.table(
                self._requests(make_block(rows).keys(), rows["block"][0].as_py()),
                request_schema,
            )

        def build_responses(requests: pa.Table) -> pa.Table:
            ids, totals, offsets = _aggregate_requests(requests)
            compressed = _compress_arrays(np.split(totals[ids], offsets[1:-1]))
            routing_columns = requests.select(["block", "kind", "bucket"]).columns
            return pa.table([*routing_columns, compressed], schema=response_schema)

        def finish_block(rows: pa.Table, responses: pa.Table) -> pa.Table:
            block = make_block(rows)
            return pa.table(
                block.finish(self._counts(block.keys(), responses)), result_schema
            )

        blocks_df = docs.withColumn(
            "block", pmod(F.hash("doc_id", "text"), lit(self.blocks))
        )
        requests_df = blocks_df.groupBy("block").applyInArrow(
            build_requests, _REQUEST_SCHEMA
        )
        responses_df = requests_df.groupBy("kind", "bucket").applyInArrow(
            build_responses, _RESPONSE_SCHEMA
        )
        cogrouped = blocks_df.groupBy("block").cogroup(responses_df.groupBy("block"))
        return cogrouped.applyInArrow(finish_block, schema)

    def vocabulary(
        self, docs: DataFrame, extract_keys: Callable[[pa.Array], KeyOccurrences]
    ) -> tuple[int, int]:
        """Return the number of distinct keys in the texts and their total occurrence count."""

        def build_requests(chunk: pa.RecordBatch) -> Columns:
            return self._requests(iter([extract_keys(chunk["text"])]), 0)

        def summarise_bucket(requests: pa.Table) -> pa.Table:
            _, totals, _ = _aggregate_requests(requests)
            return pa.table(
                {"keys": [np.count_nonzero(totals)], "occurrences": [totals.sum()]}
            )

        requests_df = map_chunks(
            docs.select("text"), build_requests, _REQUEST_SCHEMA, 2 * self.block_bytes
        )
        schema = "keys long, occurrences long"
        bucket_stats = stored(
            requests_df.groupBy("bucket").applyInArrow(summarise_bucket, schema)
        )
        num_keys, num_occurrences = bucket_stats.agg(
            F.sum("keys"), F.sum("occurrences")
        ).first()
        return num_keys or 0, num_occurrences or 0

    def _shortened(self, keys: KeyOccurrences) -> tuple[np.ndarray, int]:
        bits = 64 if keys.exact else self.key_bits
        return keys.hashes >> np.uint64(64 - bits), bits

    def _requests(
        self, keys_by_kind: Iterator[KeyOccurrences], block_id: int
    ) -> Columns:
        columns = {name: [] for name in ("kind", "bucket", "first", "gaps", "counts")}
        for kind, keys in enumerate(keys_by_kind):
            hashes, bits = self._shortened(keys)
            distinct, counts = value_counts(hashes)
            if keys.counted is not None:
                counted = np.sort(hashes[keys.counted])
                counts = np.diff(
                    np.searchsorted(counted, distinct), append=len(counted)
                )
            buckets = (distinct >> np.uint64(bits - 32)) * np.uint64(
                self.blocks
            ) >> np.uint64(32)
            starts = find_run_starts(buckets)
            columns["kind"] += [kind] * len(starts)
            columns["bucket"] += buckets[starts].tolist()
            columns["first"] += distinct[starts].view(np.int64).tolist()
            columns["gaps"] += _compress_arrays(
                [np.diff(run) for run in np.split(distinct, starts)[1:]]
            )
            columns["counts"] += _compress_arrays(np.split(counts, starts)[1:])
        return {**columns, "block": [block_id] * len(columns["kind"])}

    def _counts(
        self, keys_by_kind: Iterator[KeyOccurrences], responses: pa.Table
    ) -> Iterator[KeyCounts]:
        responses = responses.sort_by("bucket")
        for kind, keys in enumerate(keys_by_kind):
            compressed = responses["totals"].filter(
                responses["kind"].to_numpy() == kind
            )
            totals = np.concatenate(
                [np.zeros(0, np.uint64), *_decompress_arrays(compressed)]
            )
            yield KeyCounts(
                *_factorize_keys(self._shortened(keys)[0]), totals.view(np.int64)
            )


def _factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the dense rank of each key, and the index of one occurrence per distinct key."""
    order = np.argsort(keys)
    starts = find_run_starts(keys[order])
    ids = np.empty(len(keys), np.int32)
    ids[order] = offsets_to_row_indices(np.append(starts, len(keys)))
    return ids, order[starts].astype(np.int32)


def _aggregate_requests(
    requests: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each requested key's id, the total per id and the request offsets for one bucket."""
    first_keys = requests["first"].to_numpy().view(np.uint64).reshape(-1, 1)
    runs = [
        np.cumsum(np.concatenate(run))
        for run in zip(first_keys, _decompress_arrays(requests["gaps"]))
    ]
    ids, _ = _factorize_keys(np.concatenate(runs))
    totals = np.bincount(
        ids, np.concatenate(list(_decompress_arrays(requests["counts"])))
    )
    return ids, totals.astype(np.int64), lengths_to_offsets([len(run) for run in runs])


def _compress_arrays(arrays: Sequence[np.ndarray]) -> list[bytes]:
    """Compress arrays of 64-bit integers by byte plane, dropping all-zero high-order planes."""
    compressor = zstandard.ZstdCompressor(level=1)
    compressed = []
    for array in arrays:
        byte_width = max((int(array.max(initial=0)).bit_length() + 7) // 8, 1)
        planes = array.view(np.uint8).reshape(-1, 8)[:, :byte_width].T
        compressed.append(
            bytes([byte_width])
            + compressor.compress(np.ascontiguousarray(planes).ravel())
        )
    return compressed


def _decompress_arrays(column: pa.ChunkedArray) -> Iterator[np.ndarray]:
    decompressor = zstandard.ZstdDecompressor()
    for blob in column.to_pylist():
        planes = np.frombuffer(decompressor.decompress(blob[1:]), np.uint8).reshape(
            blob[0], -1
        )
        values = np.zeros((planes.shape[1], 8), np.uint8)
        for byte_index, plane in enumerate(planes):
            values[:, byte_index] = plane
        yield values.view(np.uint64).ravel()
