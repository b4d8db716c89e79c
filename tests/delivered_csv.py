"""Reference parser for CSV deliveries, using Python's ``csv`` module to verify Spark's output."""

import csv
import io
import re
from dataclasses import dataclass
from datetime import date

from staylens.functions.parsing import MISSING_MARKERS
from staylens.sources.raw import RawTables


@dataclass
class Delivery:
    file_id: int
    source_city: str
    entity: str
    header: list[str]
    records: list[list[str]]

    def text(self, record: list[str], name: str) -> str | None:
        value = dict(zip(self.header, record)).get(name)
        return None if value in MISSING_MARKERS else value

    def fitting(self) -> list[tuple[int, list[str]]]:
        return [
            (i, r) for i, r in enumerate(self.records) if len(r) <= len(self.header)
        ]

    def typed(self, record: list[str], schema) -> list:
        return [
            parse_value(self.text(record, name), dtype)
            for name, dtype in schema.items()
        ]


def load_deliveries(tables: RawTables, entity: str | None = None) -> list[Delivery]:
    deliveries = []
    for row in tables["csv_files"].collect():
        records = [
            record
            for record in csv.reader(io.StringIO(row.content, newline=""))
            if record
        ]
        if entity in (None, row.entity):
            deliveries.append(
                Delivery(*row[:3], records[0] if records else [], records[1:])
            )
    return deliveries


def parse_value(text: str | None, dtype: str):
    if text is None or dtype == "string":
        return text
    if dtype == "bigint":
        is_int64 = re.fullmatch("-?[0-9]+", text) and -(2**63) <= int(text) < 2**63
        return int(text) if is_int64 else None
    if dtype == "double":
        return float(text) if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text) else None
    if dtype == "money":
        return parse_value(re.sub("[$,]", "", text), "double")
    try:
        return (
            date.fromisoformat(text) if re.fullmatch(r"\d{4}-\d\d-\d\d", text) else None
        )
    except ValueError:
        return None
