"""Tests that WARC archives round-trip, are deterministic and expose only committed files."""

import base64
import gzip
import hashlib
import re

import pytest

from tests.llm.support import make_df, prose, add_conflicting_columns
from tests.support.frames import collect_dicts, tuples
from tillwise.llm.warc import read_archive, write_archive
from tillwise.llm.warc_files import Record, digest, write_shard

PAGES_SCHEMA = "page_id long, url string, html string"
CRAWL_ROWS = [
    (n * 7 - 300, f"http://example.org/{n}", prose(n if n % 3 else 0))
    for n in range(200)
]


def read_archive_bytes(archive_dir):
    return {
        path.name: path.read_bytes() for path in sorted(archive_dir.glob("*.warc.gz"))
    }


@pytest.mark.parametrize("min_revisit_bytes", [0, 10])
def test_edge_case_pages_round_trip(spark, tmp_path, min_revisit_bytes):
    # The second page is crafted to mimic a WARC record boundary.
    edge_case_rows = [
        (2**63 - 1, None, None),
        (
            5000,
            "http://a/\r\nWARC-Type: revisit",
            "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
        ),
        (5001, "", ""),
        (5002, "http://é/", "é😀\x00" * 500_000),
        *[(5003, "http://twin/", "a page that came twice")] * 2,
        (5003, "http://twin/", "the same id with another payload"),
        (None, "http://anonymous/", CRAWL_ROWS[1][2]),
        (None, "http://anonymous/", "nobody else has this"),
    ]
    rows = CRAWL_ROWS + edge_case_rows
    expected = []
    first_id_by_payload = {}
    for page_id, _, html in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        payload = (html or "").encode()
        size_and_digest = (
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        if payload in first_id_by_payload and len(payload) >= min_revisit_bytes:
            expected.append(
                (
                    page_id,
                    "revisit",
                    first_id_by_payload[payload],
                    *size_and_digest,
                    None,
                )
            )
        else:
            first_id_by_payload[payload] = page_id
            expected.append((page_id, "response", None, *size_and_digest, payload))
    pages_df = add_conflicting_columns(
        make_df(spark, rows, schema=PAGES_SCHEMA), "shard payload refers_to content"
    )
    archive_dir = str(tmp_path / "an archive 100%")
    write_archive(
        pages_df, archive_dir, min_revisit_bytes=min_revisit_bytes, shard_bytes=50_000
    )
    assert tuples(read_archive(spark, archive_dir).drop("url")) == tuples(expected)


def test_files_are_sorted_rolled_over_and_deterministic(spark, tmp_path):
    for num_partitions in (1, 6):
        pages_df = make_df(spark, CRAWL_ROWS, num_partitions, PAGES_SCHEMA)
        manifest_df = write_archive(
            pages_df,
            str(tmp_path / str(num_partitions)),
            max_file_bytes=9000,
            shard_bytes=60_000,
        )
    files = read_archive_bytes(tmp_path / "6")
    manifest_rows = collect_dicts(manifest_df, "name")
    assert files == read_archive_bytes(tmp_path / "1")
    assert 1 < len({name.split("-")[1] for name in files}) < len(files)
    assert [(row["name"], row["bytes"], row["sha256"]) for row in manifest_rows] == [
        (name, len(content), hashlib.sha256(content).hexdigest())
        for name, content in files.items()
    ]
    assert max(map(len, files.values())) <= 9000 and not list(tmp_path.rglob("*.open"))
    text = gzip.decompress(b"".join(files.values())).decode()
    assert re.findall(r"\nPage-ID: (\S+)", text) == [str(row[0]) for row in CRAWL_ROWS]
    record_ids = re.findall(r"WARC-Record-ID: (\S+)", text)
    assert len(set(record_ids)) == len(CRAWL_ROWS)
    assert set(re.findall(r"WARC-Refers-To: (\S+)", text)) == {record_ids[0]}


def test_read_ignores_uncommitted_files_and_rejects_corrupt_files(spark, tmp_path):
    pages_df = make_df(spark, CRAWL_ROWS[:5], schema=PAGES_SCHEMA)
    archive_dir = str(tmp_path)
    (tmp_path / "pages-000009-0000.warc.gz").write_bytes(b"left by a job that failed")
    with pytest.raises(FileNotFoundError):
        read_archive(spark, archive_dir)
    write_archive(pages_df, archive_dir)
    assert read_archive(spark, archive_dir).count() == 5
    with pytest.raises(FileExistsError):
        write_archive(pages_df, archive_dir)
    # Deliberately corrupt the archive so that the block digest check fails.
    warc_path = tmp_path / "pages-000000-0000.warc.gz"
    warc_path.write_bytes(
        gzip.compress(
            gzip.decompress(warc_path.read_bytes()).replace(b" the ", b" teh ")
        )
    )
    with pytest.raises(Exception, match="pages-000000-0000.warc.gz.*block digest"):
        read_archive(spark, archive_dir).count()


def test_shard_write_can_be_retried_after_task_failure(tmp_path):
    def generate_records(fail_at_id=None):
        for page_id, url, html in CRAWL_ROWS[:30]:
            if page_id == fail_at_id:
                raise ConnectionError("executor lost")
            payload = html.encode()
            yield Record(
                page_id, url, "response", None, len(payload), digest(payload), payload
            )

    def attempt_write(output_dir, records):
        output_dir.mkdir(exist_ok=True)
        return list(
            write_shard(f"file:{output_dir}", 0, records, "2024-01-01T00:00:00Z", 5000)
        )

    with pytest.raises(ConnectionError):
        attempt_write(
            tmp_path / "rough", generate_records(fail_at_id=CRAWL_ROWS[20][0])
        )
    partial_output = read_archive_bytes(tmp_path / "rough")
    assert attempt_write(tmp_path / "rough", generate_records()) == attempt_write(
        tmp_path / "smooth", generate_records()
    )
    assert read_archive_bytes(tmp_path / "rough") == read_archive_bytes(
        tmp_path / "smooth"
    )
    assert (
        partial_output
        and partial_output.items() < read_archive_bytes(tmp_path / "smooth").items()
    )


def test_empty_table(spark, tmp_path):
    assert write_archive(
        make_df(spark, [], schema=PAGES_SCHEMA), str(tmp_path)
    ).isEmpty()
    assert read_archive(spark, str(tmp_path)).isEmpty()
