"""Row-by-row Python reference implementation of the loading rules, used to verify the Spark jobs."""

import csv
import io
import re
import zipfile
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

from spendwright.sources.schemas import SOURCE_COLUMNS

Delivery = tuple[str, datetime]
Deliveries = dict[Delivery, list[dict] | None]


def amount(row: dict) -> Decimal | None:
    text = (row["federal_action_obligation"] or "").strip(" ")
    if re.fullmatch(r"[+-]?[0-9]{1,15}(\.[0-9]+)?", text):
        return Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)
    return None


def net_obligation(rows: list[dict]) -> Decimal:
    return sum(filter(None, map(amount, rows)), Decimal(0))


def evaluate_scope_rules(row: dict) -> tuple[bool, bool]:
    is_core_product = (row["product_or_service_code"] or "")[:2] in (
        "14",
        "15",
        "16",
        "17",
        "18",
        "28",
    )
    return is_core_product, (row["naics_code"] or "").startswith("3364")


def _parse_records(content: bytes) -> list[dict]:
    archive = zipfile.ZipFile(io.BytesIO(content))
    rows = []
    for name in archive.namelist():
        if name.lower().endswith(".csv"):
            reader = csv.DictReader(
                io.StringIO(archive.read(name).decode("utf-8-sig"), newline="")
            )
            if not set(SOURCE_COLUMNS) <= set(reader.fieldnames or []):
                raise ValueError("incomplete header")
            rows += [
                {column: row[column] or None for column in SOURCE_COLUMNS}
                for row in reader
            ]
    return rows


def parse_deliveries(volumes: list[dict]) -> Deliveries:
    """Map each delivery to its records (None if rejected), ordered by file name and fetch time."""
    contents: dict[Delivery, list[bytes]] = {}
    for volume in volumes:
        delivery = volume["file_name"], volume["fetched_at"]
        contents.setdefault(delivery, []).append(volume["content"])

    def parse_delivery(delivery: Delivery) -> list[dict] | None:
        metadata = dict(zip(("_source_file", "_loaded_at"), delivery))
        try:
            return [
                row | metadata
                for content in contents[delivery]
                for row in _parse_records(content)
            ]
        except (zipfile.BadZipFile, ValueError):
            return None

    return {delivery: parse_delivery(delivery) for delivery in sorted(contents)}


def filter_in_scope(rows: list[dict]) -> list[dict]:
    return [row for row in rows if any(evaluate_scope_rules(row))]


def latest_accepted(deliveries: Deliveries) -> dict[str, list[dict]]:
    return {name: rows for (name, _), rows in deliveries.items() if rows is not None}


def reload_files(raw_rows: list[dict], deliveries: Deliveries) -> list[dict]:
    rows_by_file = latest_accepted(deliveries)
    retained_rows = [row for row in raw_rows if row["_source_file"] not in rows_by_file]
    return retained_rows + [
        row for rows in rows_by_file.values() for row in filter_in_scope(rows)
    ]


def _parse_agency(file_name: str, year: int) -> str | None:
    match = re.fullmatch(rf"FY{year}_([0-9]+)_Contracts_Full_[0-9]+\.zip", file_name)
    return match and match[1]


def latest_by_agency(deliveries: Deliveries, year: int) -> dict[str, list[dict] | None]:
    return {
        _parse_agency(name, year): rows
        for (name, _), rows in deliveries.items()
        if _parse_agency(name, year)
    }


def reload_year(raw_rows: list[dict], deliveries: Deliveries, year: int) -> list[dict]:
    for agency, rows in latest_by_agency(deliveries, year).items():
        if rows is not None:
            retained_rows = [
                row
                for row in raw_rows
                if _parse_agency(row["_source_file"], year) != agency
            ]
            raw_rows = retained_rows + filter_in_scope(rows)
    return raw_rows
