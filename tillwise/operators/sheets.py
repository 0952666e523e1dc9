"""Parse sales sheet cells into typed rows and records, and audit the sheet headers."""

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation

from tillwise.functions.sql import columns, literal, with_columns
from tillwise.functions.times import from_date_serial
from tillwise.functions.values import format_plain_decimal
from tillwise.operators.records import (
    FIELD_NAMES,
    FIELDS,
    Field,
    is_serializable,
    to_records,
)
from tillwise.session import materialize

log = logging.getLogger(__name__)

# Alternative header spellings found in the depots' sheets.
COMMON_ALIASES = {
    "Invoice": "InvoiceNo",
    "Price": "UnitPrice",
    "CustomerID": "Customer ID",
    "quantity": "Quantity",
    "Country ": "Country",
}

_NOT_AVAILABLE = literal("n/a")
_EXPECTED_HEADERS = literal([field.header for field in FIELDS])
_IS_DATA = "row_no > 1"


def extract_raw_rows(cells: DataFrame) -> DataFrame:
    """Return ``file_path``, ``row_no`` and the eight raw fields of each data row, keeping nulls."""
    return (
        parse_typed_rows(cells)
        .filter(_IS_DATA)
        .select("file_path", "row_no", *FIELD_NAMES)
    )


def extract_sheet_records(
    cells: DataFrame, aliases: Mapping[str, str] | None = None
) -> DataFrame:
    """Materialize and return the sheets' ``complete_records``, warning about each missing header."""
    header_observation = Observation()
    observed_df = parse_typed_rows(cells, aliases).observe(
        header_observation, *missing_header_counts()
    )
    records_df = materialize(complete_records(observed_df))
    warn_missing_headers(header_observation.get)
    return records_df


def complete_records(typed_df: DataFrame) -> DataFrame:
    """Return ``file_path``, ``row_no`` and the record for each typed row with no empty cells."""
    return to_records(
        typed_df.filter(f"complete AND {_IS_DATA}"), keep=["file_path", "row_no"]
    )


def missing_header_counts() -> list[Column]:
    """Return aggregates over typed rows that count the sheets missing each field's header."""
    count_template = "count_if(array_contains(missing_headers, {}))"
    return columns(
        **{field.name: count_template.format(literal(field.header)) for field in FIELDS}
    )


def warn_missing_headers(counts: Mapping[str, int]) -> None:
    """Log each nonzero count from ``missing_header_counts`` with the default value applied."""
    for field in FIELDS:
        if sheet_count := counts.get(field.name):
            header, default = field.header, field.default
            log.warning(
                "%d sheets lack the header %r and get %r", sheet_count, header, default
            )


def audit_headers(cells: DataFrame) -> DataFrame:
    """Report each workbook's missing and extra headers, and how many rows would be published."""
    typed_df = parse_typed_rows(cells)
    is_publishable = f"{_IS_DATA} AND complete AND {is_serializable(typed_df)}"
    return typed_df.groupBy("file_path").agg(
        *columns(
            readable="every(readable)",
            missing_headers="IF(every(readable), max(missing_headers), array())",
            extra_headers="IF(every(readable), max(extra_headers), array())",
            data_rows=f"IF(every(readable), count_if({_IS_DATA}), 0)",
            kept_rows=f"IF(every(readable), count_if({is_publishable}), 0)",
        )
    )


def parse_typed_rows(
    cells: DataFrame, aliases: Mapping[str, str] | None = None
) -> DataFrame:
    """Parse each row's eight fields and flag whether the row is ``complete``.

    Row 1 lists the missing and extra headers. ``aliases`` maps alternative spellings to the
    canonical header, and applies only to sheets that lack that header.
    """
    if aliases:
        alias_branches = " ".join(
            f"WHEN header = {literal(alias)} AND NOT array_contains(headers, {literal(canonical)}) "
            f"THEN {literal(canonical)}"
            for alias, canonical in aliases.items()
        )
        headers_sql = (
            f"transform(headers, header -> CASE {alias_branches} ELSE header END)"
        )
        cells = with_columns(cells, headers=headers_sql)
    typed_df = with_columns(
        cells, **{field.name: _cell_value_sql(field) for field in FIELDS}
    )

    all_populated = f"""NOT array_contains(transform(headers, (header, i) ->
        header = '' OR get(numbers, i) IS NOT NULL
        OR nullif(get(texts, i), {_NOT_AVAILABLE}) IS NOT NULL), false)"""
    type_checks = (
        f"({field.name} IS NOT NULL OR NOT array_contains(headers, {literal(field.header)}))"
        for field in FIELDS
    )
    missing_sql = (
        f"filter({_EXPECTED_HEADERS}, header -> NOT array_contains(headers, header))"
    )
    extra_sql = (
        f"filter(headers, h -> h != '' AND NOT array_contains({_EXPECTED_HEADERS}, h))"
    )
    return typed_df.select(
        "file_path",
        "row_no",
        "readable",
        *FIELD_NAMES,
        *columns(
            complete=" AND ".join([all_populated, *type_checks]),
            missing_headers=f"IF(row_no = 1, {missing_sql}, NULL)",
            extra_headers=f"IF(row_no = 1, {extra_sql}, NULL)",
        ),
    )


def _cell_value_sql(field: Field) -> str:
    index_sql = f"int(array_position(headers, {literal(field.header)})) - 1"
    number_sql = f"get(numbers, {index_sql})"
    if field.name == "invoice_date":
        return from_date_serial(f"({number_sql} + epoch_shift)")
    if field.name in ("quantity", "unit_price", "customer_id"):
        return number_sql
    return f"coalesce(nullif(get(texts, {index_sql}), {_NOT_AVAILABLE}), {format_plain_decimal(number_sql)})"
