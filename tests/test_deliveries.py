"""Tests for parsing whole CSV files stored in a column. The edge-case files are synthetic."""

from staylens.jobs.intake import CALENDAR_DELIVERY
from staylens.operators.deliveries import parse_typed_records, union_files_by_name
from staylens.plans import deliveries as plans
from staylens.schemas import LISTING_SCHEMA, REVIEW_SCHEMA
from tests.delivered_csv import Delivery, parse_value, load_deliveries
from tests.support import assert_rows_equal, get_physical_plan, create_raw_table


def create_csv_files_df(spark, *contents):
    rows = [{"file_id": i, "content": text} for i, text in enumerate(contents)]
    return create_raw_table(spark, "csv_files", rows)


def test_review_files_are_parsed_without_shuffle(tables):
    expected = [
        (file.file_id, i, *file.typed(record, REVIEW_SCHEMA))
        for file in load_deliveries(tables, "reviews")
        for i, record in file.fitting()
    ]
    result_df = plans.read_review_files(tables.spark, tables.folder)
    assert "Exchange" not in get_physical_plan(result_df)
    assert_rows_equal(result_df, expected)


def test_listing_files_with_missing_columns_are_rejected_and_reported(tables, tmp_path):
    files = load_deliveries(tables, "listings")
    missing_columns = {
        file.file_id: [name for name in LISTING_SCHEMA if name not in file.header]
        for file in files
    }
    expected = [
        (file.file_id, i, *file.typed(record, LISTING_SCHEMA))
        for file in files
        if not missing_columns[file.file_id]
        for i, record in file.fitting()
    ]
    assert_rows_equal(
        plans.read_listing_files(tables.spark, tables.folder, str(tmp_path)), expected
    )
    report_df = tables.spark.read.parquet(f"{tmp_path}/refused_files")
    assert_rows_equal(
        report_df.select("file_id", "absent_columns"),
        [x for x in missing_columns.items() if x[1]],
    )


def test_calendar_files_are_unioned_by_name_and_stored_with_all_columns(
    tables, tmp_path
):
    files = load_deliveries(tables, "calendar")
    expected = [
        (file.file_id, i, file.source_city, *file.typed(record, CALENDAR_DELIVERY))
        for file in files
        for i, record in file.fitting()
    ]
    assert_rows_equal(
        plans.union_calendar_files(tables.spark, tables.folder, str(tmp_path)), expected
    )
    stored_df = tables.spark.read.parquet(f"{tmp_path}/calendar_union")
    assert {name for file in files for name in file.header} <= set(stored_df.columns)


def test_infers_column_types(tables):
    def profile_column(file: Delivery, name: str) -> tuple[str, int]:
        values = [
            v
            for _, record in file.fitting()
            if (v := file.text(record, name)) is not None
        ]
        for dtype in ("bigint", "double"):
            if values and all(
                parse_value(value, dtype) is not None for value in values
            ):
                return dtype, len(values)
        return "string", len(values)

    expected = [
        (file.file_id, file.entity, position, name, *profile_column(file, name))
        for file in load_deliveries(tables)
        for position, name in enumerate(file.header)
    ]
    assert_rows_equal(
        plans.infer_csv_column_types(tables.spark, tables.folder), expected
    )


def test_quarantine_reports_first_rejection_reason_and_preserves_fields(
    tables, tmp_path
):
    rules = [(name, "bigint", "bad_id") for name in ("id", "listing_id", "reviewer_id")]
    rules += [("date", "date", "bad_date"), ("price", "money", "bad_price")]

    def get_rejection_reason(file: Delivery, record: list[str]) -> str | None:
        if len(record) != len(file.header):
            return (
                "too_many_fields"
                if len(record) > len(file.header)
                else "too_few_fields"
            )
        checks = [
            (file.text(record, name), dtype, reason) for name, dtype, reason in rules
        ]
        return next(
            (
                reason
                for text, dtype, reason in checks
                if text and parse_value(text, dtype) is None
            ),
            None,
        )

    expected = [
        (
            file.file_id,
            file.entity,
            i,
            get_rejection_reason(file, record),
            file.header,
            record,
        )
        for file in load_deliveries(tables)
        for i, record in enumerate(file.records)
        if get_rejection_reason(file, record)
    ]
    result_df = plans.quarantine_csv_records(tables.spark, tables.folder, str(tmp_path))
    assert_rows_equal(result_df, [row[:4] for row in expected])
    assert_rows_equal(tables.spark.read.parquet(f"{tmp_path}/quarantine"), expected)


def test_parses_edge_case_files(spark):
    large_field = 'say "so",\n' * 50_000
    files_df = create_csv_files_df(
        spark,
        "",
        "\r\n\n",
        "\na,b\nbare\rcr,end\r",
        'a,b\n \n""\n,\n5" tv,x\n',
        'b,a\n"' + large_field.replace('"', '""') + '",1',
    )
    expected = [
        (2, 0, "bare\rcr", "end\r"),
        (3, 0, " ", None),
        (3, 1, None, None),
        (3, 2, None, None),
        (3, 3, '5" tv', "x"),
        (4, 0, "1", large_field),
    ]
    assert_rows_equal(
        parse_typed_records(files_df, {"a": "string", "b": "string"}), expected
    )


def test_union_preserves_columns_with_name_collisions_and_wide_schemas(spark):
    extra_columns = [f"extra{n:03}" for n in range(600)]
    files_df = create_csv_files_df(
        spark,
        "a,A,file_id\n1,2,3\n",
        f"{','.join(extra_columns)}\n{','.join(extra_columns).upper()}",
    )
    first, second = (
        union_files_by_name(files_df, {"a": "bigint"}).orderBy("file_id").collect()
    )
    assert (first.a, first.extra599, first.other_fields) == (
        1,
        None,
        {"A": "2", "file_id": "3"},
    )
    assert [second[name] for name in extra_columns] == [
        name.upper() for name in extra_columns
    ]
    assert second.other_fields == {}
