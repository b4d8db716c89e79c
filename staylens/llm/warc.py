"""Write WARC archives, make them splittable, and read their records through an index.

An archive compressed as a single gzip stream can only be read sequentially by one task.
``normalise_archives`` does that once, rewriting each record as a separate gzip member and saving
the member offsets in a sidecar index. Any task can then seek directly to any record.
"""

import base64
import gzip
import hashlib
import io
import json
import string
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, length, lit, sha1, when

from staylens.llm.files import (
    create_file,
    qualify_path,
    list_files,
    create_empty_folder,
    open_file,
)
from staylens.llm.runtime import arrow_schema, stored
from staylens.llm.warc_format import (
    RECORD_END,
    CorruptArchiveError,
    build_record,
    parse_fields,
    read_block,
    read_header,
)
from staylens.session import prepare_executors

INDEX_SUFFIX = ".idx"

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_INDEX_SCHEMA = "archive string, offset long, length long, record_type string, record_id string, url string"
_REPORT_SCHEMA = "archive string, records long, bytes long, error string"
_RECORD_SCHEMA = (
    "archive string, offset long, record_type string, record_id string, url string, page_id long, "
    "refers_to long, payload_bytes long, payload_digest string"
)
_BATCH_BYTES = 4 << 20


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    level: int = 6,
) -> DataFrame:
    """Write ``page_id, url, html`` rows as one single-stream gzip archive per partition.

    The payload is the UTF-8 encoded html, or empty if null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the largest ``page_id`` is written as a
    response and the others as revisits of it. Every row produces a record, so duplicate rows
    produce duplicate records. Rows with a null id are always responses. A null url is written as
    ``about:blank``, and empty input produces no files. The folder must be new or empty.

    Returns ``archive, records, bytes, error`` for each file.
    """
    spark = pages.sparkSession
    schema = arrow_schema(_REPORT_SCHEMA)
    prepare_executors(spark)
    output_dir = create_empty_folder(spark, folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = _iter_rows(batches)
        if (first_row := next(rows, None)) is None:
            return
        filename = f"part-{TaskContext.get().partitionId():06}.warc.gz"
        num_records = 0
        compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
        with create_file(f"{output_dir}/{filename}") as file:
            for page in chain([first_row], rows):
                file.write(compressor.compress(_build_page_record(date=date, **page)))
                num_records += 1
            file.write(compressor.flush())
            size = file.tell()
        yield pa.record_batch(
            [[filename], [num_records], [size], [None]], schema=schema
        )

    payload = coalesce(col("html").cast("binary"), lit(b""))
    pages = pages.select(col("page_id").cast("long"), "url", payload.alias("payload"))
    pages = pages.withColumns({"digest": sha1("payload"), "size": length("payload")})
    duplicate_payloads = stored(
        pages.filter(col("size") >= min_revisit_bytes)
        .groupBy("digest", "size")
        .agg(F.max("page_id").alias("last_id"), F.min("page_id").alias("first_id"))
        .filter("first_id < last_id")
    )
    refers_to = when(col("page_id") < col("last_id"), col("last_id"))
    records_df = pages.join(duplicate_payloads, ["digest", "size"], "left")
    records_df = records_df.select(
        "page_id", "url", "payload", refers_to.alias("refers_to")
    )
    return stored(records_df.mapInArrow(write_partition, _REPORT_SCHEMA))


def normalise_archives(
    spark: SparkSession,
    source: str,
    target: str,
    level: int = 6,
    pattern: str = "*.warc.gz",
) -> DataFrame:
    """Rewrite archives with one gzip member per record, into a new or empty target folder.

    Each archive is decompressed in one streaming pass, regardless of its member layout. Headers
    and blocks are preserved byte for byte. Each output archive gets a ``<name>.idx`` sidecar index
    with one JSON line per record.

    Returns ``archive, records, bytes, error`` for each archive. For a corrupt archive, the complete
    records before the corruption are kept and ``error`` describes the problem; otherwise it is null.
    """
    prepare_executors(spark)
    output_dir = create_empty_folder(spark, target)
    schema = arrow_schema(_REPORT_SCHEMA)

    def normalise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for file in _iter_rows(batches):
            yield pa.RecordBatch.from_pylist(
                [_normalise_archive(file["path"], output_dir, level)], schema
            )

    return stored(
        list_files(spark, source, pattern).mapInArrow(
            normalise_partition, _REPORT_SCHEMA
        )
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read a normalised folder's index: ``archive, offset, length, record_type, record_id, url``."""
    reader = spark.read.schema(_INDEX_SCHEMA)
    return reader.json(folder, pathGlobFilter=f"*{INDEX_SUFFIX}", mode="FAILFAST")


def read_records(
    index: DataFrame, folder: str, with_payload: bool = True, split_bytes: int = 1 << 20
) -> DataFrame:
    """Read the records listed in ``index``, which may be filtered, from a normalised folder.

    Returns ``archive, offset, record_type, record_id, url, page_id, refers_to`` (a page id),
    ``payload_bytes, payload_digest`` (base32 SHA-1) and, if ``with_payload`` is set, ``payload``
    (the block without its HTTP header). Size and digest are computed from the payload. Revisit
    records have no payload and report the values they declare for the original. Each
    ``split_bytes`` range of an archive is read sequentially by one task.
    """
    spark = index.sparkSession
    prepare_executors(spark)
    ddl = f"{_RECORD_SCHEMA}, payload binary" if with_payload else _RECORD_SCHEMA
    uri = qualify_path(spark, folder)
    schema = arrow_schema(ddl)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, buffered_bytes = [], 0
        for archive, entries in groupby(_iter_rows(batches), itemgetter("archive")):
            with io.BufferedReader(open_file(f"{uri}/{archive}"), split_bytes) as file:
                for entry in entries:
                    file.seek(entry["offset"])
                    record = zlib.decompress(file.read(entry["length"]), _GZIP_WBITS)
                    records.append(entry | _parse_record(record))
                    if (buffered_bytes := buffered_bytes + len(record)) > _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(records, schema)
                        records, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, schema)

    entries = index.select("archive", "offset", "length")
    # Index entries are far smaller than their records, so Spark must not size tasks by input bytes.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    partitioned_df = entries.repartition(
        num_partitions, "archive", floor(col("offset") / split_bytes)
    )
    return partitioned_df.sortWithinPartitions("archive", "offset").mapInArrow(
        read_partition, ddl
    )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return chain.from_iterable(batch.to_pylist() for batch in batches)


def _payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _build_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    refers_to: int | None,
    date: str,
) -> bytes:
    digest = _payload_digest(payload)

    def build_record_id(page: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page} {digest}').urn}>"

    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": build_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    http_header += b"Content-Length: %d\r\n\r\n" % len(payload)
    if refers_to is None:
        return build_record(fields, http_header + payload)
    fields["WARC-Profile"] = _REVISIT_PROFILE
    fields["WARC-Refers-To"] = build_record_id(refers_to)
    fields["WARC-Refers-To-Page-ID"] = refers_to
    return build_record(fields, http_header)


def _normalise_archive(source_path: str, output_dir: str, level: int) -> dict:
    filename = source_path.rpartition("/")[2]
    num_records, offset, error = 0, 0, None
    # The index is committed last, so it never references a missing archive.
    with (
        create_file(f"{output_dir}/{filename}{INDEX_SUFFIX}") as index,
        create_file(f"{output_dir}/{filename}") as archive,
        open_file(source_path) as compressed,
        gzip.GzipFile(fileobj=compressed, mode="rb") as stream,
    ):
        try:
            while header := read_header(stream):
                fields, compressor = parse_fields(header), zlib.compressobj(
                    level, wbits=_GZIP_WBITS
                )
                chunks = chain([header], read_block(stream, fields), [RECORD_END])
                member = b"".join(
                    [*map(compressor.compress, chunks), compressor.flush()]
                )
                entry = {"archive": filename, "offset": offset, "length": len(member)}
                archive.write(member)
                index.write(
                    json.dumps(entry | _extract_identity_fields(fields)).encode()
                    + b"\n"
                )
                num_records, offset = num_records + 1, offset + len(member)
        except (CorruptArchiveError, EOFError, gzip.BadGzipFile, zlib.error) as exc:
            error = str(exc)
    return {
        "archive": filename,
        "records": num_records,
        "bytes": offset,
        "error": error,
    }


def _extract_identity_fields(fields: dict[str, str]) -> dict:
    return {
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "url": fields.get("warc-target-uri"),
    }


def _parse_record(record: bytes) -> dict:
    stream = io.BytesIO(record)
    fields = parse_fields(read_header(stream))
    http_header = b""
    payload = b"".join(read_block(stream, fields))
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = payload.partition(b"\r\n\r\n")
    if fields.get("warc-type") == "revisit":
        payload = None
        size = _parse_int(parse_fields(http_header).get("content-length"))
        digest = fields.get("warc-payload-digest", "").rpartition(":")[2] or None
    else:
        size = len(payload)
        digest = _payload_digest(payload)
    return _extract_identity_fields(fields) | {
        "page_id": _parse_int(fields.get("warc-page-id")),
        "refers_to": _parse_int(fields.get("warc-refers-to-page-id")),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
    }


def _parse_int(text: str | None) -> int | None:
    return int(text) if text and text.removeprefix("-").isdecimal() else None
