"""Tests for reading workbooks, normalizing records and publishing them to a topic."""

import hashlib
import json
from datetime import datetime

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PythonException

from tests.support import brute_force, shop
from tests.support.frames import assert_same_rows, collect_dicts, tuples
from tests.support.workbooks import (
    HEADERS,
    SALE_ROW,
    SALE_RECORD,
    make_sale_row,
    make_workbook,
)
from tillwise.jobs.publish import publish_table, publish_workbooks, sync_workbooks
from tillwise.operators import sheets
from tillwise.plans import ingestion
from tillwise.session import create_local_dataframe
from tillwise.sources.topics import (
    FolderTopic,
    KafkaTopic,
    MissingConnectorError,
    parse_topic,
)
from tillwise.sources.workbooks import read_workbooks, extract_sheet_cells

RAW_SALE = (
    "1001",
    "A1",
    "Blue mug",
    6.0,
    datetime(2024, 1, 5, 8, 30),
    2.5,
    13085.0,
    "France",
)

# Synthetic test files, each corrupted in a different way.
CORRUPT_WORKBOOKS = {
    "empty.xlsx": b"",
    "text.xlsx": b"no archive",
    "cut.xlsx": make_workbook([HEADERS, SALE_ROW])[:-40],
    "late.xlsx": make_workbook(
        [HEADERS, SALE_ROW, make_sale_row(Country=("s", "<v>999</v>"))]
    ),
}


def scan_workbooks(spark, directory, contents):
    return sheets.extract_raw_rows(
        extract_sheet_cells(
            read_workbooks(spark, shop.write_files(directory, contents))
        )
    )


def write_workbooks_table(directory, contents):
    rows = [(path, shop.BASE_TIMESTAMP, content) for path, content in contents.items()]
    return shop.write_tables(directory, workbooks=rows)


def read_published_records(spark, topic):
    return [
        json.loads(row["payload"])
        for row in collect_dicts(topic.read(spark), "payload")
    ]


def test_reads_first_sheet_by_header_from_nested_directories(spark, tmp_path):
    reordered = [["Till", *HEADERS[::-1], "Quantity"], [3, *SALE_ROW[::-1], 99]]
    contents = {
        "a/b c/one+1.xlsx": make_workbook(
            [HEADERS, SALE_ROW, [], [None, ""], SALE_ROW]
        ),
        "two.XLSX": make_workbook(reordered, inline=True),
        "wide.xlsx": make_workbook([[None] * 30 + HEADERS, [None] * 30 + SALE_ROW]),
        "mac.xlsx": make_workbook(
            [HEADERS, make_sale_row(InvoiceDate=SALE_ROW[4] - 1462)], from_1904=True
        ),
        "notes.txt": b"not a workbook",
    }
    row_keys = [(path, 2) for path in list(contents)[:4]] + [("a/b c/one+1.xlsx", 5)]
    assert_same_rows(
        scan_workbooks(spark, tmp_path, contents),
        [(*key, *RAW_SALE) for key in row_keys],
    )


def test_cells_are_parsed_by_column_type(spark, tmp_path):
    rich_text = (
        "<is><r><t>Blue </t></r><r><t>mug_x000D_</t></r><rPh><t>hint</t></rPh></is>"
    )
    cases = [
        ("StockCode", 85123.5, "85123.5"),
        ("StockCode", 1e16, "10000000000000000"),
        ("Description", " Café\t<9> ", " Café\t<9> "),
        ("Description", ("inlineStr", rich_text), "Blue mug\r"),
        ("Description", ("str", "<f>A1</f><v>From a formula</v>"), "From a formula"),
        ("Description", "n/a", None),
        ("Description", ("e", "<v>#REF!</v>"), None),
        ("Quantity", "6", None),
        ("Quantity", -2.9, -2.9),
        ("InvoiceDate", "2024-01-05", None),
        (
            "InvoiceDate",
            ("d", "<v>2024-03-10T02:30:00</v>"),
            datetime(2024, 3, 10, 2, 30),
        ),
        ("Country", None, None),
    ]
    content = make_workbook(
        [HEADERS, *(make_sale_row(**{header: cell}) for header, cell, _ in cases)]
    )
    rows = tuples(scan_workbooks(spark, tmp_path, {"cells.xlsx": content}))
    actual = [
        row[2 + HEADERS.index(case[0])] for row, case in zip(rows, cases, strict=True)
    ]
    assert actual == [expected for _, _, expected in cases]


def test_reads_all_rows_of_large_sheet(spark, tmp_path):
    content = make_workbook(
        [HEADERS, *(make_sale_row(Quantity=n) for n in range(9000))]
    )
    df = scan_workbooks(spark, tmp_path, {"long.xlsx": content})
    assert tuples(df.select("row_no", "quantity")) == [(n + 2, n) for n in range(9000)]


def test_publishes_complete_rows_and_logs_missing_headers(spark, tmp_path, caplog):
    incomplete = [
        make_sale_row(UnitPrice="n/a"),
        make_sale_row(Quantity="six"),
        make_sale_row(Quantity=2**31),
    ]
    with_till = [[*SALE_ROW, till] for till in (None, "n/a", 4)] + [
        [*row, 4] for row in incomplete
    ]
    contents = {
        "till.xlsx": make_workbook([[*HEADERS, "Till"], *with_till]),
        "bare.xlsx": make_workbook([["StockCode", "Price", None], ["B2", 9.5, None]]),
    }
    topic = FolderTopic(str(tmp_path / "topic"))
    assert (
        publish_workbooks(spark, shop.write_files(tmp_path / "in", contents), topic)
        == 2
    )
    defaults = dict.fromkeys(shop.SAMPLE_RECORD, "") | {"Quantity": 0, "UnitPrice": 0.0}
    assert read_published_records(spark, topic) == [
        defaults | {"StockCode": "B2"},
        shop.SAMPLE_RECORD,
    ]
    assert len(caplog.messages) == 7 and "lack the header 'UnitPrice'" in caplog.text


@pytest.mark.parametrize("name", CORRUPT_WORKBOOKS)
def test_corrupt_workbook_fails_job_before_publishing(spark, tmp_path, name):
    contents = {
        "good.xlsx": make_workbook([HEADERS, SALE_ROW]),
        f"depot/{name}": CORRUPT_WORKBOOKS[name],
    }
    input_dir = shop.write_files(tmp_path / "in", contents)
    topic_dir = tmp_path / "topic"
    with pytest.raises(PythonException, match=f"Unreadable workbook depot/{name}"):
        publish_workbooks(spark, input_dir, FolderTopic(str(topic_dir)))
    assert not list(topic_dir.rglob("*.parquet"))


def test_header_audit(spark, tmp_path):
    nonstandard_headers = ["invoiceno", *HEADERS[1:7], "Country ", None, 2024]
    contents = CORRUPT_WORKBOOKS | {
        "plain.xlsx": make_workbook(
            [
                HEADERS,
                SALE_ROW,
                SALE_ROW,
                make_sale_row(Country=None),
                make_sale_row(Quantity=1e10),
            ]
        ),
        "odd.xlsx": make_workbook(
            [nonstandard_headers, [*SALE_ROW, None, "x"], SALE_ROW]
        ),
        "headers.xlsx": make_workbook([HEADERS]),
        "late headers.xlsx": make_workbook([[], HEADERS]),
        "nothing.xlsx": make_workbook([]),
    }
    assert_same_rows(
        ingestion.workbook_header_audit(
            spark, write_workbooks_table(tmp_path, contents)
        ),
        [
            ("plain.xlsx", True, [], [], 4, 2),
            (
                "odd.xlsx",
                True,
                ["InvoiceNo", "Country"],
                ["invoiceno", "Country ", "2024"],
                2,
                1,
            ),
            ("headers.xlsx", True, [], [], 0, 0),
            ("late headers.xlsx", True, HEADERS, [], 1, 1),
            ("nothing.xlsx", True, HEADERS, [], 0, 0),
            *((name, False, [], [], 0, 0) for name in CORRUPT_WORKBOOKS),
        ],
    )


def test_aliases_apply_only_when_canonical_header_is_missing(spark, tmp_path, caplog):
    alias_by_header = {
        canonical: alias for alias, canonical in sheets.COMMON_ALIASES.items()
    }
    aliased_headers = [alias_by_header.get(header, header) for header in HEADERS]
    contents = {
        "aliased.xlsx": make_workbook(
            [aliased_headers, SALE_ROW, make_sale_row(UnitPrice="dear")]
        ),
        "both.xlsx": make_workbook([["Price", *HEADERS], [99, *SALE_ROW]]),
    }
    records_df = ingestion.normalize_aliased_headers(
        spark, write_workbooks_table(tmp_path, contents)
    )
    assert_same_rows(records_df, [(path, 2, *SALE_RECORD) for path in contents])
    assert not caplog.messages


def test_aliased_records_match_reference_reader(spark, filled_tables):
    rows = brute_force.read_sheet_rows(filled_tables, sheets.COMMON_ALIASES)
    expected = [(path, row_no, *record) for path, row_no, _, record in rows if record]
    assert_same_rows(
        ingestion.normalize_aliased_headers(spark, filled_tables), expected
    )


def test_audit_counts_match_reference_reader(spark, filled_tables):
    rows = list(brute_force.read_sheet_rows(filled_tables))
    for audit in collect_dicts(ingestion.workbook_header_audit(spark, filled_tables)):
        is_valid = [
            record is not None
            for path, _, _, record in rows
            if path == audit["file_path"]
        ]
        assert (audit["data_rows"], audit["kept_rows"]) == (
            len(is_valid),
            sum(is_valid),
        )


def test_publish_table_accepts_sheet_headers_and_missing_or_extra_columns(
    spark, tmp_path, caplog
):
    schema = """StockCode string, Description string, Quantity double, InvoiceDate timestamp,
        `Customer ID` double, Country string, Till int"""
    row = (
        "A1",
        "Blue mug",
        -2.9,
        shop.make_timestamp(4, 8.5 * 3600),
        13085.0,
        "France",
    )
    topic = FolderTopic(str(tmp_path))
    assert (
        publish_table(
            create_local_dataframe(spark, [(*row, 1), (*row, None)], schema), topic
        )
        == 1
    )
    assert read_published_records(spark, topic) == [
        shop.SAMPLE_RECORD | {"InvoiceNo": "", "Quantity": -2, "UnitPrice": 0}
    ]
    assert len(caplog.messages) == 2


def test_rerun_republishes_all_rows_at_new_offsets(spark, tmp_path):
    raw_df = spark.range(0, 6, 1, 2).selectExpr("id AS Quantity")
    topic = FolderTopic(str(tmp_path))
    assert [publish_table(raw_df, topic), publish_table(raw_df, topic)] == [6, 6]
    offsets = tuples(topic.read(spark).select("topic_partition", "topic_offset"))
    assert offsets == [
        (partition, offset) for partition in range(2) for offset in range(6)
    ]


def test_write_error_fails_job(spark, tmp_path):
    (tmp_path / "a file").touch()
    topic = FolderTopic(f"{tmp_path}/a file/topic", retry_backoff_ms=0)
    with pytest.raises(Py4JJavaError):
        publish_table(spark.sql("SELECT 1 AS Quantity"), topic)


@pytest.fixture
def outages(monkeypatch):
    """Return a list of errors to inject; each FolderTopic commit raises one until it is empty."""
    errors, original_commit = [], FolderTopic.commit

    def flaky_commit(*args):
        if errors:
            raise errors.pop()
        original_commit(*args)

    monkeypatch.setattr(FolderTopic, "commit", flaky_commit)
    return errors


def test_failed_publish_is_retried_without_duplicates(
    spark, tmp_path, outages, monkeypatch
):
    monkeypatch.delattr("tillwise.operators.sheets.materialize")
    input_dir = shop.write_files(
        tmp_path / "in", {"a.xlsx": make_workbook([HEADERS, SALE_ROW])}
    )
    topic = FolderTopic(str(tmp_path / "topic"), retries=2, retry_backoff_ms=0)
    outages += [OSError("outage")] * 2
    assert publish_workbooks(spark, input_dir, topic) == 1
    assert (
        read_published_records(spark, topic) == [shop.SAMPLE_RECORD]
        and len(list((tmp_path / "topic").iterdir())) == 1
    )


def test_workbook_bytes_are_not_transferred_through_arrow(spark, tmp_path, monkeypatch):
    dataframe_cls = type(spark.range(0))
    transferred_dtypes = set()
    original_map_in_arrow = dataframe_cls.mapInArrow

    def spy_map_in_arrow(df, func, schema):
        result_df = original_map_in_arrow(df, func, schema)
        transferred_dtypes.update(dtype for _, dtype in df.dtypes + result_df.dtypes)
        return result_df

    monkeypatch.setattr(dataframe_cls, "mapInArrow", spy_map_in_arrow)
    content = make_workbook([HEADERS, SALE_ROW])
    topic = FolderTopic(str(tmp_path / "topic"))
    input_dir = shop.write_files(tmp_path / "in", {"a.xlsx": content})
    ledger_df = sync_workbooks(spark, input_dir, str(tmp_path / "ledger"), topic).read()
    digest = hashlib.sha256(content).hexdigest()
    assert tuples(ledger_df.select("sha256", "message_count")) == [(digest, 1)]
    assert publish_workbooks(spark, input_dir, topic) == 1
    assert "string" in transferred_dtypes and "binary" not in transferred_dtypes


def test_sync_publishes_each_distinct_workbook_once(spark, tmp_path, outages):
    topic = FolderTopic(str(tmp_path / "topic"), retries=1, retry_backoff_ms=0)
    workbook_a = make_workbook([HEADERS, SALE_ROW])
    workbook_c = make_workbook([HEADERS, *[make_sale_row(Quantity=2)] * 2])

    def sync(contents, day):
        input_dir = shop.write_files(
            tmp_path / "in", contents, shop.make_timestamp(day)
        )
        ledger_df = sync_workbooks(
            spark, input_dir, str(tmp_path / "ledger"), topic
        ).read()
        metric_cols = ("message_count", "quantity_sum")
        return tuples(ledger_df.select("file_path", "run_no", "copy_of", *metric_cols))

    first_ledger = [("a.xlsx", 1, None, 1, 6), ("b.xlsx", 1, "a.xlsx", 0, 0)]
    assert sync({"b.xlsx": workbook_a, "a.xlsx": workbook_a}, day=5) == first_ledger
    outages += [OSError("outage")] * 2
    with pytest.raises(OSError, match="outage"):
        sync({"_older copy.xlsx": workbook_a, "c.xlsx": workbook_c}, day=1)
    second_ledger = [
        ("_older copy.xlsx", 2, "a.xlsx", 0, 0),
        *first_ledger,
        ("c.xlsx", 2, None, 2, 4),
    ]
    assert sync({}, day=9) == sync({}, day=9) == second_ledger
    assert sorted(
        record["Quantity"] for record in read_published_records(spark, topic)
    ) == [2, 2, 6]
    with pytest.raises(Exception, match="Unreadable workbook cut.xlsx"):
        sync({"cut.xlsx": CORRUPT_WORKBOOKS["cut.xlsx"]}, day=9)


def test_missing_kafka_connector_error_includes_package_name(spark):
    topic = parse_topic("kafka://a:1")
    package = f"spark-sql-kafka-0-10_2.13:{spark.version}"
    with pytest.raises(MissingConnectorError, match=package):
        topic.follow(spark)
    with pytest.raises(MissingConnectorError, match=package):
        publish_table(spark.sql("SELECT 1 AS Quantity"), topic)


def test_kafka_options_and_columns(spark):
    assert parse_topic("kafka://a:1,b:2/sales") == KafkaTopic("a:1,b:2", "sales")
    topic = parse_topic("kafka://a:1")
    write_options = topic.write_options()
    read_options = topic.read_options()
    assert write_options["topic"] == read_options["subscribe"] == "retail-transactions"
    assert (
        write_options["kafka.retries"],
        write_options["kafka.retry.backoff.ms"],
    ) == ("5", "1000")
    assert (read_options["startingOffsets"], read_options["failOnDataLoss"]) == (
        "earliest",
        "false",
    )
    schema = """key binary, value binary, topic string, partition int, offset bigint,
        timestamp timestamp"""
    records_df = create_local_dataframe(
        spark, [(None, b"{}", topic.name, 2, 40, shop.BASE_TIMESTAMP)], schema
    )
    assert tuples(topic.to_messages(records_df)) == [
        shop.make_message(40, "{}", partition=2)
    ]
