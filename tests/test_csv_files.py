"""Tests for reading and writing CSV files. The malformed and edge-case files are synthetic."""

import csv
import gzip
import random
from datetime import date

import pytest

from staylens.jobs.findings import ValidatedExport
from staylens.session import create_local_df
from staylens.sources.csv_files import (
    OVERLONG_RECORD_COLUMN,
    read_csv,
    read_csv_text,
    write_csv,
)
from staylens.sources.csv_records import read_records
from staylens.sources.filesystem import MissingInput
from tests.messy_tables import EDGE_CASE_STRINGS
from tests.support import assert_rows_equal, get_physical_plan

SPLIT_BYTES_KEY = "spark.sql.files.maxPartitionBytes"

QUOTE_CASES = ['"', '""', '\\"', '"\n"']
WHITESPACE_CASES = ["\t", " ", "\n", "\n\nx\n", "x\r", "a b"]
TEXTS = [*EDGE_CASE_STRINGS, *QUOTE_CASES, *WHITESPACE_CASES, "#x"]


@pytest.fixture
def file(tmp_path):
    def write(content: str, name: str = "file.csv") -> str:
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(content.encode())
        return str(tmp_path / name)

    return write


@pytest.fixture(params=["1g", "512"], ids=["whole", "split"])
def read_text(request, spark, settings):
    """Return a CSV reader, parametrised by split size to cover whole-file and split reads."""
    settings(SPLIT_BYTES_KEY, request.param)
    return lambda path, **options: read_csv_text(spark, path, **options)


def parse_csv_reference(content: str) -> list[list[str]]:
    """Parse CSV text with an independent reference implementation of the same grammar."""
    records = []
    fields = [""]
    state = "start"
    line_start = 0
    for pos, char in enumerate(content + "\n"):
        if state == "quoted":
            state = "closed" if char == '"' else state
            fields[-1] += char.strip('"')
        elif char == '"' and state != "bare":
            fields[-1] += '"' * (state == "closed")
            state = "quoted"
        elif char == ",":
            fields, state = [*fields, ""], "start"
        elif char == "\n":
            records += [fields] * (content[line_start:pos] not in ("", "\r"))
            fields, state, line_start = [""], "start", pos + 1
        elif content[pos : pos + 2] not in ("\r\n", "\r"):
            fields[-1], state = fields[-1] + char, "bare"
    return records


def test_round_trip_preserves_edge_case_strings(spark, tmp_path, read_text):
    rows = [(text, str(i), text) for i, text in enumerate([*TEXTS, "long " * 2_000])]
    df = create_local_df(spark, rows, "a string, i string, b string")
    assert_rows_equal(read_text(write_csv(df, str(tmp_path), "out.csv")), rows)


def test_write_overwrites_existing_file(spark, tmp_path):
    write_csv(spark.range(100), str(tmp_path), "out.csv")
    path = write_csv(spark.range(2), str(tmp_path), "out.csv")
    assert_rows_equal(read_csv(spark, path), [(0,), (1,)])


def test_bare_cr_does_not_terminate_record(file, read_text):
    assert_rows_equal(
        read_text(file("a,b\n1,x\ry\n\n2,z\n")), [("1", "x\ry"), ("2", "z")]
    )


def test_crlf_file_preserves_quoted_line_breaks(file, read_text):
    df = read_text(file('\ufeffa,b\r\n1,"x\r\ny"\r\n\r\n2,"p\nq"\r\n3,z'))
    assert df.columns == ["a", "b"]
    assert_rows_equal(df, [("1", "x\r\ny"), ("2", "p\nq"), ("3", "z")])


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_records_are_numbered_across_splits(spark, tmp_path, settings, line_end):
    settings(SPLIT_BYTES_KEY, "300")
    rng = random.Random(3)
    values = [rng.choice([*TEXTS, "spans,\nsplits\n" * 60]) for _ in range(150)]
    with open(tmp_path / "big.csv", "w", newline="", encoding="utf-8") as out:
        csv.writer(out, lineterminator=line_end).writerows(
            [("n", "text"), *enumerate(values)]
        )
    df = read_csv(spark, f"{tmp_path}/big.csv", {"n": "bigint"}, numbered=True)
    assert df.columns == ["index", "n", "text"]
    assert_rows_equal(df, [(i, i, value) for i, value in enumerate(values)])


def test_reads_multiline_header(file, read_text):
    df = read_text(file('a,"b\nc"\r\n1,2\n'))
    assert (df.columns, df.collect()) == (["a", "b\nc"], [("1", "2")])


def test_large_file_of_single_line_records_is_split_without_shuffle(
    spark, file, settings
):
    settings(SPLIT_BYTES_KEY, "256")
    df = read_csv_text(spark, file("a,b\n" + '1,"$1,250.00"\n' * 200), numbered=True)
    assert "Exchange" not in get_physical_plan(df)
    assert df.rdd.getNumPartitions() > 5
    assert_rows_equal(df, [(index, "1", "$1,250.00") for index in range(200)])


@pytest.mark.parametrize("split_bytes", ["200", "4k"], ids=["split", "packed"])
def test_single_line_records_are_numbered_without_python_udf(
    spark, file, settings, tmp_path, split_bytes
):
    settings(SPLIT_BYTES_KEY, split_bytes)
    settings("spark.sql.files.openCostInBytes", "1")
    lines = ['"$1,250.00"\n', '5" tv\r\n', '"""a"",b"\n\n', "é\rx\r\n\r\n", '""\n']
    rows = []
    for part in range(30):
        content = '\n"a",b\n' + "".join(
            f"{part}.{n},{lines[n % 5]}" for n in range(part)
        )
        file(content, f"parts/{part:02}.csv")
        rows += parse_csv_reference(content)[1:]
    df = read_csv_text(spark, f"{tmp_path}/parts", numbered=True)
    assert "MapInArrow" not in get_physical_plan(df)
    assert_rows_equal(
        df.union(df), [(index, *row) for index, row in enumerate(rows)] * 2
    )


def test_multiline_record_near_end_of_file_is_preserved(spark, file, settings):
    settings(SPLIT_BYTES_KEY, "4k")
    df = read_csv_text(
        spark, file("a\n" + "x\n" * 3_000 + '"y\nz"\nx\n'), numbered=True
    )
    assert_rows_equal(df, enumerate(["x"] * 3_000 + ["y\nz", "x"]))


def test_numbered_read_fails_if_split_size_changes(spark, file, settings):
    settings(SPLIT_BYTES_KEY, "200")
    df = read_csv_text(spark, file("a\n" + "x\n" * 300), numbered=True)
    settings(SPLIT_BYTES_KEY, "300")
    with pytest.raises(Exception, match="changed while it was being read"):
        df.collect()


def test_only_records_crossing_split_boundaries_are_shuffled(spark, file, settings):
    settings(SPLIT_BYTES_KEY, "2000")
    records = read_records(spark, file("a,b\n" + '1,"x\ny\nz!"\n' * 1500))
    assert "Exchange" not in get_physical_plan(records.within_splits)
    assert (
        0 < records.across_splits.count() < records.within_splits.rdd.getNumPartitions()
    )
    assert records.all().count() == 1501


def test_small_multiline_file_is_read_as_single_partition(spark, file):
    path = file("a,b\n" + "".join(f'{n},"x\n\nz"\n' for n in range(30_000)))
    records = read_records(spark, path)
    assert records.across_splits is None
    assert records.within_splits.rdd.getNumPartitions() == 1
    table = read_csv_text(spark, path).toArrow()
    assert table.to_pylist() == [{"a": str(n), "b": "x\n\nz"} for n in range(30_000)]


def test_compressed_file_is_streamed_line_by_line(spark, tmp_path):
    (tmp_path / "file.csv.gz").write_bytes(gzip.compress(b'a,b\n1,"x\ny"\n'))
    df = read_csv_text(spark, f"{tmp_path}/file.csv.gz")
    assert "content#" not in get_physical_plan(df)
    assert_rows_equal(df, [("1", "x\ny")])


def test_unclosed_quote_extends_to_end_of_file(file, read_text):
    unclosed_field = '"' + "x\n" * 400 + "y"
    assert_rows_equal(
        read_text(file(f"\ufeffa,b\n1,{unclosed_field}\n")), [("1", unclosed_field)]
    )


@pytest.mark.parametrize("split_bytes", ["1g", "6"])
def test_mixed_line_endings_and_embedded_quotes_do_not_drop_records(
    spark, file, settings, tmp_path, split_bytes
):
    settings(SPLIT_BYTES_KEY, split_bytes)
    parts = {
        'a,b\n1,5" tv\n2,x\n3,y\n': [("1", '5" tv'), ("2", "x"), ("3", "y")],
        'a,b\r\n1,x\r\n2,y\n3,z\n4,"p\nq"\n': [
            ("1", "x"),
            ("2", "y"),
            ("3", "z"),
            ("4", "p\nq"),
        ],
        "a,b\r\n1,x\n2,y\n3,z\n": [("1", "x"), ("2", "y"), ("3", "z")],
        'a,b\n1,$5.00\r\n2,"p\nq"\r\n': [("1", "$5.00"), ("2", "p\nq")],
        "a,b\n1,x\n  \n2,y\n": [("1", "x"), ("  ", None), ("2", "y")],
    }
    for i, content in enumerate(parts):
        file(content, f"parts/{i}.csv")
    rows = [row for part in parts.values() for row in part]
    assert_rows_equal(read_csv_text(spark, f"{tmp_path}/parts"), rows)
    numbered_df = read_csv_text(spark, f"{tmp_path}/parts", numbered=True)
    assert_rows_equal(numbered_df, [(index, *row) for index, row in enumerate(rows)])


@pytest.mark.parametrize(
    ("split_bytes", "batch_rows"), [("1g", 9999), ("1500", 3), ("170", 1)]
)
def test_random_csv_matches_reference_parser_at_each_split_size(
    spark, file, settings, split_bytes, batch_rows
):
    settings(SPLIT_BYTES_KEY, split_bytes)
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    rng = random.Random(5)

    def random_field() -> str:
        length = rng.choice([0, 2, 9])
        quoted = rng.choices(['""', ",", "\n", "\r\n", "\r", "x", "é"], k=length)
        return rng.choice(
            ["", " ", 'a"b', '5""', "c\rd", *[f'"{"".join(quoted)}"'] * 4]
        )

    line_ends = ["\n", "\r\n", "\n\n", "\r\n\r\n\n"]
    records = [
        f"{random_field()},{random_field()},{random_field()}{rng.choice(line_ends)}"
        for _ in range(200)
    ]
    records[50] = '"' + "y" * 600 + "\n" * 400 + '",,\n'
    content = "\na,b,c\r\n" + "".join(records) + "no,line,end"
    expected = [
        (index, *row) for index, row in enumerate(parse_csv_reference(content)[1:])
    ]
    assert len(expected) == 201
    assert_rows_equal(read_csv_text(spark, file(content), numbered=True), expected)


def test_record_with_too_many_fields_is_not_silently_truncated(file, read_text):
    path = file("a,b\n1,$1,250.00\n2,x\n")
    with pytest.raises(Exception, match="record 0 of .* has too many fields"):
        read_text(path).select("a").collect()
    flagged_df = read_text(path, keep_overlong=True).select(
        "a", f"{OVERLONG_RECORD_COLUMN}.fields"
    )
    assert_rows_equal(flagged_df, [("1", ["1", "$1", "250.00"]), ("2", None)])


def test_field_splitting_uses_whole_stage_codegen(file, read_text):
    df = read_text(file('a,"b"\n"1","x,""y"""\n"2",y,"z,z"\n'), keep_overlong=True)
    assert "* Generate" in get_physical_plan(df)
    expected = [("1", 'x,"y"', None), ("2", "y", ["2", "y", "z,z"])]
    assert_rows_equal(df.select("a", "b", f"{OVERLONG_RECORD_COLUMN}.fields"), expected)


def test_wide_file_can_be_filtered(spark, file):
    columns = [f"c{i}" for i in range(40)]
    df = read_csv_text(spark, file((",".join(columns) + "\n") * 2), keep_overlong=True)
    assert_rows_equal(ValidatedExport(df, {}).rows, [columns])


def test_java_numeric_suffixes_are_not_parsed_as_numbers(spark, file):
    path = file("flat,size\n1D,1e3\n2F,-2\n12d,0.5\n")
    assert_rows_equal(
        read_csv(spark, path), [("1D", 1000.0), ("2F", -2.0), ("12d", 0.5)]
    )
    assert_rows_equal(
        read_csv(spark, path, {"flat": "double"}).select("flat"), [(None,)] * 3
    )


def test_rejects_part_files_with_mismatched_headers(file, tmp_path, read_text):
    file('a,b\n1,"x\ny"\n', "parts/0.csv")
    file("b,a\nx,2\n", "parts/1.csv")
    with pytest.raises(Exception, match="header|FAILED_READ_FILE"):
        read_text(f"{tmp_path}/parts").collect()


def test_declared_types_are_matched_by_column_name(spark, file):
    path = file(
        "note,size,day,id\nNA,1e3,2016-02-29,7.0\n x,NaN,2016-02-30,7.5\nn/a,wide,,8\n"
    )
    df = read_csv(spark, path, {"id": "bigint", "day": "date", "size": "double"})
    expected = [
        (None, 1000.0, date(2016, 2, 29), 7),
        (" x", None, None, None),
        (None, None, None, 8),
    ]
    assert_rows_equal(df, expected)


def test_type_inference_ignores_missing_markers(spark, file):
    df = read_csv(spark, file("n,x.y,word,void\n1,2,3,\nNA,2.5,three,NULL\n"))
    assert [dtype for _, dtype in df.dtypes] == ["bigint", "double", "string", "string"]
    assert_rows_equal(df, [(1, 2.0, "3", None), (None, 2.5, "three", None)])


def test_missing_markers_are_configurable(spark, file):
    assert_rows_equal(
        read_csv(spark, file("country\nNA\n-\n"), markers=["-"]), [("NA",), (None,)]
    )


def test_missing_input_raises_descriptive_error(spark, file, tmp_path):
    with pytest.raises(MissingInput, match="does not exist"):
        read_csv(spark, f"{tmp_path}/absent.csv")
    with pytest.raises(MissingInput, match="no header"):
        read_csv(spark, file(""))
    with pytest.raises(MissingInput, match=r"lacks the columns \['b'\]"):
        read_csv(spark, file("a,B\n"), {"a": "string", "b": "string"})


def test_rejects_partially_written_directory(spark, file, tmp_path):
    file("a\n1\n", "lake/part-0.csv")
    (tmp_path / "lake" / "_temporary").mkdir()
    with pytest.raises(MissingInput, match="incomplete"):
        read_csv(spark, f"{tmp_path}/lake")
