"""Round-trip tests for WARC archives. All pages and corrupt files are synthetic."""

import base64
import gzip
import hashlib
import json

from staylens.llm import warc
from staylens.llm.warc_format import build_record
from staylens.session import create_local_df
from tests.support import assert_rows_equal

PAGES = [
    (1, "http://a.example/", "<p>same</p>"),
    (9, "http://b.example/é ?\r\nWARC-Type: forged", "<p>same</p>"),
    (4, None, "<p>same</p>"),
    (4, None, "<p>same</p>"),
    (None, "http://c.example/", "<p>same</p>"),
    (5, "", None),
    (6, "http://d.example/", ""),
    (-7, "http://e.example/", "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n😊\x00"),
    (8, "http://f.example/", "é" * 3_000_000),
]


def round_trip(spark, tmp_path, pages, **options):
    df = create_local_df(
        spark, pages, "page_id long, url string, html string"
    ).coalesce(2)
    warc.write_archives(
        df.withColumn("payload", df.url), f"{tmp_path}/whole", **options
    )
    warc.normalise_archives(spark, f"{tmp_path}/whole", f"{tmp_path}/split")
    return warc.read_records(
        warc.read_index(spark, f"{tmp_path}/split"), f"{tmp_path}/split"
    )


def test_pages_round_trip_as_response_and_revisit_records(spark, tmp_path):
    revisit_targets, expected = {1: 9, 4: 9, 5: 6}, []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        refers_to = revisit_targets.get(page_id)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_payload = ("revisit", None) if refers_to else ("response", payload)
        expected.append((page_id, len(payload), digest, refers_to, *type_and_payload))
    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "refers_to",
        "record_type",
        "payload",
    )
    assert_rows_equal(round_trip(spark, tmp_path, PAGES).select(*columns), expected)


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    records_df = round_trip(spark, tmp_path, PAGES[:7], min_revisit_bytes=11)
    assert_rows_equal(
        records_df.filter("record_type = 'revisit'").select("page_id"),
        [(1,), (4,), (4,)],
    )


def test_empty_input_returns_no_records(spark, tmp_path):
    assert round_trip(spark, tmp_path, []).count() == 0


def test_normalise_writes_one_gzip_member_per_record_and_reports_corruption(
    spark, tmp_path
):
    records = [
        build_record({"WARC-Type": "resource"}, b"%d\n" % n * n) for n in range(50)
    ]
    records.append(
        b"WARC/1.0\r\nwarc-type:\r\n metadata\r\ncontent-length: 1\r\n\r\nx\r\n\r\n"
    )
    uncompressed = b"".join(records)
    cases = {
        "whole": (gzip.compress(uncompressed), 51, False),
        "cut anywhere": (
            gzip.compress(uncompressed[:777]) + gzip.compress(uncompressed[777:]),
            51,
            False,
        ),
        "short": (gzip.compress(uncompressed[:-5]), 50, True),
        "junk": (gzip.compress(records[0] + b"junk\r\n" + records[1]), 1, True),
        "plain": (uncompressed, 0, True),
    }
    (tmp_path / "in").mkdir()
    for name, (content, _, _) in cases.items():
        (tmp_path / "in" / f"{name}.warc.gz").write_bytes(content)
    report_df = warc.normalise_archives(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    expected = [(count, is_corrupt) for _, count, is_corrupt in cases.values()]
    assert_rows_equal(report_df.selectExpr("records", "error IS NOT NULL"), expected)

    for name, (_, count, _) in cases.items():
        archive = (tmp_path / "out" / f"{name}.warc.gz").read_bytes()
        index = map(
            json.loads,
            (tmp_path / "out" / f"{name}.warc.gz.idx").read_text().splitlines(),
        )
        members = [archive[entry["offset"] :][: entry["length"]] for entry in index]
        assert list(map(gzip.decompress, members)) == records[:count]
        assert b"".join(members) == archive
    metadata_index_df = warc.read_index(spark, f"{tmp_path}/out").filter(
        "record_type = 'metadata'"
    )
    assert_rows_equal(
        warc.read_records(metadata_index_df, f"{tmp_path}/out").select("payload"),
        [(b"x",)] * 2,
    )
