"""Maintenance jobs for the topic and landed data. Reruns overwrite their outputs."""

from pyspark.sql import DataFrame

from tillwise.functions.sql import literal, with_columns
from tillwise.functions.times import utc_day
from tillwise.operators import records
from tillwise.operators.replays import mark_replays
from tillwise.sources.versioned import VersionedTable


def quarantine_incomplete(raw_df: DataFrame, output_path: str) -> VersionedTable:
    """Split raw lines into the 'complete' and 'quarantine' parts.

    Quarantined lines include a comma-separated list of their missing fields in ``missing_columns``.
    """
    conditions = records.missing_value_conditions(raw_df)
    missing_names = ", ".join(
        f"IF({is_missing}, {literal(name)}, NULL)"
        for name, is_missing in conditions.items()
    )
    table = VersionedTable(raw_df.sparkSession, output_path)
    table.replace_parts(
        with_columns(raw_df, missing_columns=f"concat_ws(',', {missing_names})"),
        "IF(missing_columns = '', 'complete', 'quarantine')",
        {
            "complete": raw_df.columns,
            "quarantine": [*raw_df.columns, "missing_columns"],
        },
    )
    return table


def quarantine_messages(messages_df: DataFrame, output_path: str) -> VersionedTable:
    """Assign each message a validation ``status`` and quarantine those that are not 'ok'.

    The 'quarantine' part retains raw payloads for repair. The 'passed' part stores only metadata.
    """
    # A type mismatch decodes to null, so only messages with a null numeric field are reparsed.
    payload_expr = "IF(is_object AND (quantity IS NULL OR unit_price IS NULL), string(payload), NULL)"
    raw_schema = "struct<Quantity: string, UnitPrice: string>"
    decoded_df = records.with_json_object(
        records.decode_messages(messages_df), payload_expr, raw_schema, "sent"
    )
    status = f"""CASE
        WHEN coalesce(length(payload), 0) = 0 THEN 'empty'
        WHEN NOT is_object THEN 'broken'
        WHEN quantity IS NULL AND sent.Quantity IS NOT NULL THEN 'mistyped'
        WHEN unit_price IS NULL AND sent.UnitPrice IS NOT NULL THEN 'mistyped'
        WHEN {" OR ".join(f"{name} IS NULL" for name in records.FIELD_NAMES)} THEN 'incomplete'
        ELSE 'ok' END"""
    metadata_columns = [*records.TOPIC_POSITION_COLUMNS, "status", "payload_bytes"]
    table = VersionedTable(messages_df.sparkSession, output_path)
    table.replace_parts(
        with_columns(
            decoded_df,
            status=status,
            payload_bytes="bigint(coalesce(length(payload), 0))",
        ),
        "IF(status = 'ok', 'passed', 'quarantine')",
        {
            "passed": metadata_columns,
            "quarantine": [*metadata_columns, "sent_at", "payload"],
        },
    )
    return table


def compact(landed_df: DataFrame, output_path: str) -> VersionedTable:
    """Compact landed rows into a few files per ``landed_day``, overwriting affected partitions."""
    table = VersionedTable(landed_df.sparkSession, output_path)
    dated_df = with_columns(landed_df, landed_day=utc_day("processed_time"))
    table.replace_partitions(dated_df, "landed_day")
    return table


def drop_replays(lines_df: DataFrame, output_path: str) -> VersionedTable:
    """Write deduplicated lines with ``replay_count`` to 'kept', and the duplicates to 'replays'."""
    table = VersionedTable(lines_df.sparkSession, output_path)
    table.replace_parts(
        mark_replays(lines_df),
        "IF(is_replay, 'replays', 'kept')",
        {"kept": [*lines_df.columns, "replay_count"], "replays": lines_df.columns},
    )
    return table
