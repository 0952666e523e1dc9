"""Schema, cleaning and JSON serialization for the eight-field transaction record."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from tillwise.functions.sql import (
    columns,
    literal,
    struct,
    with_columns,
    with_columns_evaluated_once,
)
from tillwise.functions.times import format_timestamp_ntz, parse_iso_timestamp
from tillwise.functions.values import is_finite, parse_number, format_plain_decimal

log = logging.getLogger(__name__)


class Field(NamedTuple):
    """A record field's column name, JSON key, spreadsheet header, data type and default value."""

    name: str
    key: str
    header: str
    kind: str
    default: str | int | float


FIELDS = (
    Field("invoice_no", "InvoiceNo", "InvoiceNo", "string", ""),
    Field("stock_code", "StockCode", "StockCode", "string", ""),
    Field("description", "Description", "Description", "string", ""),
    Field("quantity", "Quantity", "Quantity", "int", 0),
    Field("invoice_date", "InvoiceDate", "InvoiceDate", "string", ""),
    Field("unit_price", "UnitPrice", "UnitPrice", "double", 0.0),
    Field("customer_id", "CustomerID", "Customer ID", "string", ""),
    Field("country", "Country", "Country", "string", ""),
)
FIELD_NAMES = tuple(field.name for field in FIELDS)
TOPIC_POSITION_COLUMNS = ("topic_partition", "topic_offset")

# Matches all-null records, which is what malformed messages decode to.
IS_BLANK = f"({' AND '.join(f'{name} IS NULL' for name in FIELD_NAMES)})"

# 32-byte fingerprint that matches only when all fields are equal. Adding 0 normalizes -0.0 to 0.0.
_COMPARISON_STRUCT = struct(
    **{f.name: f.name if f.kind == "string" else f"{f.name} + 0" for f in FIELDS}
)
FINGERPRINT = f"unhex(sha2(to_json({_COMPARISON_STRUCT}), 256))"
# Much cheaper 8-byte hash. Equal records match, but collisions are possible. Null if blank.
RECORD_HASH = f"IF({IS_BLANK}, NULL, xxhash64({_COMPARISON_STRUCT}))"


def drop_incomplete(raw_df: DataFrame) -> DataFrame:
    """Drop rows with a null or NaN in any column, including columns outside the record schema."""
    return raw_df.filter(is_complete(raw_df))


def is_complete(raw_df: DataFrame) -> str:
    """Return a SQL predicate that is true if the row has no missing values."""
    return " AND ".join(
        f"NOT {is_missing}" for is_missing in missing_value_conditions(raw_df).values()
    )


def missing_value_conditions(raw_df: DataFrame) -> dict[str, str]:
    """Map each column to a SQL predicate for null or NaN. Empty strings do not count as missing."""
    return {
        name: (
            f"(`{name}` IS NULL OR isnan(`{name}`))"
            if dtype in ("double", "float")
            else f"(`{name}` IS NULL)"
        )
        for name, dtype in raw_df.dtypes
    }


def with_field_names(raw_df: DataFrame) -> DataFrame:
    """Select the eight record fields from an export, by spreadsheet header or column name.

    Missing columns are logged and set to null, so that ``to_records`` fills in their defaults.
    """
    projection = {}
    for field in FIELDS:
        source = next(
            (name for name in (field.header, field.name) if name in raw_df.columns),
            None,
        )
        if source is None:
            log.warning(
                "No column %r: every record gets %r", field.header, field.default
            )
        projection[field.name] = f"`{source}`" if source else f"{field.kind}(NULL)"
    return raw_df.select(*columns(**projection))


def is_serializable(raw_df: DataFrame) -> str:
    """Return a SQL predicate that is true if the row can be serialized as a message.

    Non-null numbers must be finite, and the quantity must fit in a 32-bit integer.
    """
    dtypes = dict(raw_df.dtypes)
    numeric_exprs = {
        field.name: _to_double(field.name, dtypes[field.name])
        for field in FIELDS
        if field.kind != "string" or dtypes[field.name] == "double"
    }
    checks = {name: is_finite(expr) for name, expr in numeric_exprs.items()}
    quantity = numeric_exprs["quantity"]
    checks["quantity"] = f"{quantity} > {-(2**31) - 1} AND {quantity} < {2**31}"
    return " AND ".join(
        f"({name} IS NULL OR ({check}) IS TRUE)" for name, check in checks.items()
    )


def to_records(raw_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Filter to serializable rows, cast them to the record schema and fill nulls with defaults.

    Quantities are truncated toward zero. The columns in ``keep`` pass through.
    """
    dtypes = dict(raw_df.dtypes)
    field_exprs = {
        field.name: f"coalesce({_cast_field(field, dtypes[field.name])}, {literal(field.default)})"
        for field in FIELDS
    }
    return raw_df.filter(is_serializable(raw_df)).select(*keep, *columns(**field_exprs))


def _to_double(name: str, source_type: str) -> str:
    return parse_number(name) if source_type == "string" else f"double({name})"


def _cast_field(field: Field, source_type: str) -> str:
    if field.kind != "string":
        return f"{field.kind}({_to_double(field.name, source_type)})"
    if source_type == "double":
        return format_plain_decimal(field.name, keep_point=True)
    if source_type == "timestamp":
        return format_timestamp_ntz(f"convert_timezone('UTC', {field.name})")
    return (
        format_timestamp_ntz(field.name)
        if source_type == "timestamp_ntz"
        else f"string({field.name})"
    )


def with_json_keys(records: DataFrame) -> DataFrame:
    """Rename the record columns to the JSON keys used in messages and landed files."""
    return records.withColumnsRenamed({field.name: field.key for field in FIELDS})


def encode_messages(records: DataFrame) -> DataFrame:
    """Serialize each record to a UTF-8 JSON ``payload``."""
    record = struct(**{field.key: field.name for field in FIELDS})
    return records.selectExpr(f"binary(to_json({record})) AS payload")


def with_json_object(
    df: DataFrame, json_expr: str, schema: str, output_col: str
) -> DataFrame:
    """Parse ``json_expr`` into ``output_col`` using the struct or map type ``schema``.

    The result is null unless the input is exactly one complete JSON object. A type mismatch sets
    only the affected field to null.
    """
    # from_json ignores trailing content and cannot distinguish a malformed object from an empty
    # one. Wrapping the input in an array with a trailing sentinel detects both cases. The sentinel
    # holds a hash of the input, so the input cannot forge it and close the array early.
    sentinel = "string(xxhash64(_text))"
    json_array = f"""concat('[', _text, ',{{"_mark":"', {sentinel}, '"}}]')"""
    item_schema = schema.replace("struct<", "struct<_mark: string, ", 1)
    parse_expr = f"from_json({json_array}, 'array<{item_schema}>', map('allowSingleQuotes', 'false'))"
    parsed_df = with_columns(df, _text=json_expr).selectExpr(
        "*", f"{parse_expr} AS _items"
    )
    projection = {
        output_col: f"IF(get(_items, 1)['_mark'] = {sentinel}, _items[0], NULL)"
    }
    return with_columns_evaluated_once(parsed_df, **projection).drop("_text", "_items")


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode each message's ``payload`` into the eight record fields and an ``is_object`` flag.

    No rows are dropped: an empty, malformed or non-object payload yields all-null fields.
    """
    return _decode_json_record(messages, "string(payload)", {})


def decode_landed(lines: DataFrame) -> DataFrame:
    """Decode landed JSON lines into record fields, ``processed_time``, partition and offset."""
    extra_fields = {
        "processed_time": "string",
        **dict.fromkeys(TOPIC_POSITION_COLUMNS, "bigint"),
    }
    decoded = _decode_json_record(lines, "line", extra_fields).drop("line")
    return with_columns(decoded, processed_time=parse_iso_timestamp("processed_time"))


def _decode_json_record(
    df: DataFrame, json_expr: str, extra_fields: dict[str, str]
) -> DataFrame:
    dtypes = {**{field.key: field.kind for field in FIELDS}, **extra_fields}
    schema = ", ".join(f"{key}: {dtype}" for key, dtype in dtypes.items())
    parsed_df = with_json_object(
        df, f"try_validate_utf8({json_expr})", f"struct<{schema}>", "_record"
    )
    return parsed_df.selectExpr(
        "* EXCEPT (_record)",
        *(
            f"{_validate_parsed_field(field, json_expr)} AS {field.name}"
            for field in FIELDS
        ),
        *(f"_record.{name}" for name in extra_fields),
        "_record IS NOT NULL AS is_object",
    )


def _validate_parsed_field(field: Field, json_expr: str) -> str:
    """Return SQL that checks a parsed field against the raw JSON to undo parser coercions."""
    parsed = f"_record.{field.key}"
    key_pattern = rf'"{field.key}"\s*:\s*'
    if field.kind == "double":
        # The parser also accepts spellings such as "+INF" as infinity.
        valid_pattern = literal(key_pattern + '("?-?Infinity|-?[0-9])')
        return f"IF(abs({parsed}) = double('inf') AND {json_expr} NOT RLIKE {valid_pattern}, NULL, {parsed})"
    if field.kind == "string":
        # The parser reformats unquoted decimals: the ID 200031007.0 would become 2.00031007E8.
        is_decimal = f"ascii({parsed}) <= ascii('9') AND contains({parsed}, '.')"
        is_unquoted = f"""NOT contains({json_expr}, concat('"', {parsed}, '"'))"""
        token = f"regexp_extract({json_expr}, {literal(key_pattern + '(-?[0-9][0-9.eE+-]+)')})"
        token_matches = f"string(try_cast({token} AS double)) = {parsed}"
        return f"IF({is_decimal} AND {is_unquoted}, IF({token_matches}, {token}, {parsed}), {parsed})"
    return parsed
