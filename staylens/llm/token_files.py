"""Write flat token files and count tokens per document by scanning for separators.

A token file contains only little-endian token ids, with a separator id after each document. There
is no index, so document boundaries are found by scanning all blocks of all files in parallel.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    explode,
    lit,
    posexplode,
    sequence,
    size,
    transform,
)

from staylens.llm import tokenizer
from staylens.llm.files import create_file, list_files, create_empty_folder, open_file
from staylens.llm.runtime import arrow_schema, iter_chunks, stored, to_valid_utf8
from staylens.session import prepare_executors

_MANIFEST_SCHEMA = "file string, document long, doc_id long"
_BLOCK_SCHEMA = "file string, first long, found long, last_end long, file_end long, ends array<long>"
_BLOCKS_PER_TASK = 16


@dataclass(frozen=True)
class TokenFormat:
    """Token file format: the document separator id and the number of bytes per id (2 or 4)."""

    separator: int
    token_bytes: int = 2

    @property
    def dtype(self) -> np.dtype:
        return np.dtype(f"<u{self.token_bytes}")


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_path: str, token_format: TokenFormat
) -> DataFrame:
    """Tokenise documents and write one ``.bin`` file per partition to a new or empty folder.

    Returns a ``file, document, doc_id`` manifest mapping each input row to its file and document
    index. Every row is written, including duplicates and rows with a null id. Null text is treated
    as empty. Special token strings are encoded as plain text, so they cannot inject a separator.
    """
    spark = docs.sparkSession
    prepare_executors(spark)
    output_dir = create_empty_folder(spark, folder)
    schema = arrow_schema(_MANIFEST_SCHEMA)
    get_tokenizer = tokenizer.broadcast_tokenizer(
        spark, tokenizer_path, specials_as_text=True
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = iter_chunks(batches, tokenizer.CHUNK_BYTES)
        if (first_chunk := next(chunks, None)) is None:
            return
        filename = f"part-{TaskContext.get().partitionId():06}.bin"
        num_docs = 0
        with create_file(f"{output_dir}/{filename}") as file:
            for chunk in chain([first_chunk], chunks):
                ids, _ = get_tokenizer().encode(chunk["text"], token_format.separator)
                if ids.max() > np.iinfo(token_format.dtype).max:
                    raise ValueError(
                        f"id {ids.max()} does not fit {token_format.token_bytes} bytes"
                    )
                if np.count_nonzero(ids == token_format.separator) != len(chunk):
                    raise ValueError(
                        f"the separator {token_format.separator} is an ordinary token"
                    )
                file.write(ids.astype(token_format.dtype))
                doc_indices = np.arange(num_docs, num_docs := num_docs + len(chunk))
                yield pa.record_batch(
                    [[filename] * len(chunk), doc_indices, chunk["doc_id"]],
                    schema=schema,
                )

    return stored(
        docs.select(col("doc_id").cast("long"), to_valid_utf8()).mapInArrow(
            write_partition, _MANIFEST_SCHEMA
        )
    )


def count_tokens(
    spark: SparkSession,
    folder: str,
    token_format: TokenFormat,
    block_tokens: int = 1 << 22,
    pattern: str = "*.bin",
) -> DataFrame:
    """Return ``file, document, start, n_tokens, terminated`` for each document in a folder.

    ``document`` is the zero-based index within the file, ``start`` is the offset of the first
    token, and ``n_tokens`` excludes the separator. A document may span any number of blocks.
    Consecutive separators delimit an empty document. Tokens after the last separator form a
    document with ``terminated`` set to false. Empty files and folders produce no rows. A file whose
    size is not a multiple of the token size is malformed and raises an error.

    Blocks are scanned independently. A prefix scan over the per-block summaries then gives each
    block the number of preceding documents and the end offset of the last one.
    """
    blocks = stored(
        _find_document_ends(
            list_files(spark, folder, pattern), token_format, block_tokens
        )
    )
    prefix_window = (
        Window.partitionBy("file")
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_stats = blocks.select(
        "file",
        "first",
        coalesce(F.sum("found").over(prefix_window), lit(0)).alias("documents_before"),
        coalesce(F.max("last_end").over(prefix_window), lit(-1)).alias("end_before"),
    )
    starts = transform(array_prepend("ends", col("end_before")), lambda end: end + 1)
    spans = arrays_zip(F.slice(starts, 1, size("ends")).alias("start"), "ends")
    return (
        blocks.join(prefix_stats, ["file", "first"])
        .select(
            "file",
            "documents_before",
            "file_end",
            posexplode(spans).alias("place", "span"),
        )
        .select(
            "file",
            (col("documents_before") + col("place")).alias("document"),
            "span.start",
            (col("span.ends") - col("span.start")).alias("n_tokens"),
            (col("span.ends") < col("file_end")).alias("terminated"),
        )
    )


def _find_document_ends(
    files: DataFrame, token_format: TokenFormat, block_tokens: int
) -> DataFrame:
    """Return the file-relative token offsets of document ends, one row per block that has any."""
    spark = files.sparkSession
    schema = arrow_schema(_BLOCK_SCHEMA)
    prepare_executors(spark)

    def scan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in chain.from_iterable(batch.to_pylist() for batch in batches):
            file_end, trailing_bytes = divmod(block["length"], token_format.token_bytes)
            if trailing_bytes:
                raise ValueError(f"{block['path']} ends inside a token id")
            start = block["offset"] // token_format.token_bytes
            num_tokens = min(block_tokens, file_end - start)
            with open_file(block["path"]) as file:
                content = file.read_at(
                    num_tokens * token_format.token_bytes, block["offset"]
                )
            tokens = np.frombuffer(content, token_format.dtype)
            ends = start + np.flatnonzero(tokens == token_format.separator)
            if start + num_tokens == file_end and tokens[-1] != token_format.separator:
                ends = np.append(ends, file_end)
            if len(ends):
                row = (
                    block["path"].rpartition("/")[2],
                    start,
                    len(ends),
                    ends[-1],
                    file_end,
                    ends,
                )
                yield pa.record_batch([[value] for value in row], schema=schema)

    offsets = sequence(
        lit(0), col("length") - 1, lit(block_tokens * token_format.token_bytes)
    )
    blocks = files.filter("length > 0").withColumn("offset", explode(offsets))
    num_partitions = max(
        blocks.count() // _BLOCKS_PER_TASK, spark.sparkContext.defaultParallelism
    )
    return blocks.repartition(num_partitions, "path", "offset").mapInArrow(
        scan_blocks, _BLOCK_SCHEMA
    )
