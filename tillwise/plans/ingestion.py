"""Ingestion queries for workbooks, exports, topic messages and landed files."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.jobs import publish, upkeep
from tillwise.operators import sheets
from tillwise.operators.records import FIELD_NAMES, decode_landed, decode_messages
from tillwise.plans import shared_sql as sql
from tillwise.reports import traffic
from tillwise.session import make_scratch_path
from tillwise.sources.landed import extract_archived_lines
from tillwise.sources.tables import (
    BATCH_FILES,
    INVOICE_LINES,
    LANDED_LINES,
    TOPIC_MESSAGES,
    WORKBOOKS,
)
from tillwise.sources.topics import FolderTopic
from tillwise.sources.workbooks import extract_sheet_cells


def workbook_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report workbooks whose headers would silently trigger defaults, and the rows lost in each."""
    workbooks = WORKBOOKS.load(spark, data_dir, spread=True)
    return sheets.audit_headers(extract_sheet_cells(workbooks, tolerate_damage=True))


def normalize_aliased_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract records from all workbooks, resolving common header aliases."""
    workbooks = WORKBOOKS.load(spark, data_dir, spread=True)
    return sheets.extract_sheet_records(
        extract_sheet_cells(workbooks), sheets.COMMON_ALIASES
    )


def publish_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the exported invoice lines to a new topic, then read back and decode the messages."""
    topic = FolderTopic(make_scratch_path(spark, "topic"))
    publish.publish_table(INVOICE_LINES.load(spark, data_dir, spread=True), topic)
    return decode_messages(topic.read(spark)).select(*FIELD_NAMES)


PUBLISH_INVOICE_LINES_SQL = """
SELECT invoice_no, stock_code, description, try_cast(trunc(quantity) AS INTEGER) AS quantity,
    strftime(invoice_date, '%Y-%m-%d %H:%M:%S') AS invoice_date, unit_price,
    customer_id::VARCHAR AS customer_id, country
FROM invoice_lines
WHERE COLUMNS(*) IS NOT NULL AND isfinite(unit_price) AND isfinite(customer_id)
    AND isfinite(quantity) AND trunc(quantity) BETWEEN -2147483648 AND 2147483647"""


def quarantine_incomplete_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine incomplete invoice lines and report line counts and value by missing columns."""
    output = make_scratch_path(spark, "incomplete-lines")
    table = upkeep.quarantine_incomplete(INVOICE_LINES.load(spark, data_dir), output)
    return traffic.summarize_losses_by_missing_columns(table.read())


QUARANTINE_INCOMPLETE_LINES_SQL = """
SELECT concat_ws(',',
        if(invoice_no IS NULL, 'invoice_no', NULL), if(stock_code IS NULL, 'stock_code', NULL),
        if(description IS NULL, 'description', NULL),
        if(isnan(quantity) IS NOT FALSE, 'quantity', NULL),
        if(invoice_date IS NULL, 'invoice_date', NULL),
        if(isnan(unit_price) IS NOT FALSE, 'unit_price', NULL),
        if(isnan(customer_id) IS NOT FALSE, 'customer_id', NULL),
        if(country IS NULL, 'country', NULL)) AS missing_columns,
    count(*) AS line_count, count(*) / sum(count(*)) OVER () AS line_share,
    sum(if(isfinite(quantity * unit_price), quantity * unit_price, 0)) AS purchase_value
FROM invoice_lines GROUP BY 1"""


def message_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count topic messages by schema validation status, quarantining invalid ones for repair."""
    output = make_scratch_path(spark, "message-audit")
    table = upkeep.quarantine_messages(
        TOPIC_MESSAGES.load(spark, data_dir, spread=True), output
    )
    return traffic.summarize_message_quality(table.read())


MESSAGE_QUALITY_AUDIT_SQL = f"""WITH {sql.MESSAGES}
SELECT topic_partition,
    CASE WHEN coalesce(octet_length(payload), 0) = 0 THEN 'empty'
        WHEN doc IS NULL THEN 'broken'
        WHEN (quantity IS NULL AND json_type(doc, '$.Quantity') != 'NULL')
            OR (unit_price IS NULL AND json_type(doc, '$.UnitPrice') != 'NULL') THEN 'mistyped'
        WHEN (invoice_no || stock_code || description || quantity || invoice_date || unit_price
            || customer_id || country) IS NULL THEN 'incomplete'
        ELSE 'ok' END AS status,
    count(*) AS message_count, coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes,
    min(topic_offset) AS first_offset, max(topic_offset) AS last_offset
FROM messages GROUP BY ALL"""


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing offset ranges that the consumer silently skips."""
    return traffic.find_offset_gaps(TOPIC_MESSAGES.load(spark, data_dir))


TOPIC_OFFSET_GAPS_SQL = """
SELECT topic_partition, lag(topic_offset) OVER w + 1 AS first_missing,
    topic_offset - 1 AS last_missing, last_missing - first_missing + 1 AS missing_count,
    lag(sent_at) OVER w AS sent_before, sent_at AS sent_after
FROM topic_messages WINDOW w AS (PARTITION BY topic_partition ORDER BY topic_offset)
QUALIFY missing_count > 0"""


def compact_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact small landed files into a table partitioned by day; return daily control totals."""
    landed = decode_landed(
        extract_archived_lines(BATCH_FILES.load(spark, data_dir, spread=True))
    )
    df = landed.select("file_path", *FIELD_NAMES, "processed_time")
    return traffic.compute_control_totals_by_day(
        upkeep.compact(df, make_scratch_path(spark, "compacted")).read()
    )


COMPACT_LANDED_FILES_SQL = f"""WITH {sql.FILE_LINES}
SELECT {sql.LANDED_DAY} AS landed_day, count(*) AS row_count,
    count(DISTINCT file_path) AS source_files, count(*) FILTER {sql.IS_BLANK} AS blank_rows,
    coalesce(sum(quantity), 0)::BIGINT AS quantity_sum
FROM file_records GROUP BY ALL"""


def drop_replayed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate landed lines by dropping those replayed after a publisher restart."""
    lines = LANDED_LINES.load(spark, data_dir, spread=True)
    table = upkeep.drop_replays(lines, make_scratch_path(spark, "replays"))
    return table.read("kept").select(
        "line_id", "invoice_no", "processed_time", "replay_count"
    )


DROP_REPLAYED_LINES_SQL = f"""
WITH marked AS (
    SELECT *, NOT {sql.IS_BLANK}
        AND processed_time > min(processed_time) OVER (PARTITION BY {sql.RECORD_COLUMNS}) AS is_replay
    FROM landed_lines)
SELECT line_id, invoice_no, processed_time,
    count(*) FILTER (is_replay) OVER (PARTITION BY {sql.RECORD_COLUMNS}) AS replay_count
FROM marked QUALIFY NOT is_replay"""


def landing_lag_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily ingestion health: batch sizes, blank rows and landing lag."""
    return traffic.landing_lag_by_day(LANDED_LINES.load(spark, data_dir))


LANDING_LAG_BY_DAY_SQL = f"""
WITH lagged AS (
    SELECT *, count(*) OVER (PARTITION BY processed_time) AS batch_size,
        (floor(epoch(processed_time)) - epoch({sql.SALE_TIME}))::BIGINT AS seconds
    FROM landed_lines)
SELECT {sql.LANDED_DAY} AS landed_day, count(*) AS row_count,
    count(DISTINCT processed_time) AS batch_count, max(batch_size) AS largest_batch,
    count(*) FILTER {sql.IS_BLANK} AS blank_rows, count(seconds) AS dated_rows,
    count(*) FILTER (seconds > 3600) AS late_rows, median(seconds::DOUBLE) AS median_lag,
    max(seconds) AS max_lag
FROM lagged GROUP BY ALL"""
