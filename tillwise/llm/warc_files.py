"""Read and write WARC 1.1 records and files within a single task. Each record is a gzip member."""

import base64
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import count
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa

from tillwise.tasks.stores import FileStore

RESPONSE, REVISIT = "response", "revisit"

_VERSION_LINE = b"WARC/1.1\r\n"
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)
_URI_PUNCTUATION = "%:/?#[]@!$&'()*+,;="
_GZIP_LEVEL = 4


class Record(NamedTuple):
    """An archived page. A revisit record omits the payload but stores its size and digest."""

    page_id: int | None
    url: str
    record_type: str
    refers_to: int | None
    payload_bytes: int
    payload_digest: str
    payload: bytes | None


class ManifestEntry(NamedTuple):
    """A manifest row describing one WARC file."""

    name: str
    records: int
    bytes: int
    sha256: str
    first_page_id: int | None
    last_page_id: int | None


def digest(content: bytes) -> str:
    """Return the SHA-1 digest in uppercase base32, the format used in WARC headers."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def compress_record(record: Record, date: str) -> bytes:
    """Serialize a record as a gzip member.

    Headers depend only on the arguments, so the output is deterministic.
    """

    def make_record_id(record_type: str, page_id: int | None) -> str:
        name = f"{record_type} {page_id} {record.payload_digest} {date}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    block = b"%b%d%b%b" % (
        _HTTP_HEAD,
        record.payload_bytes,
        _BLANK_LINE,
        record.payload or b"",
    )
    is_revisit = record.record_type == REVISIT
    headers = {
        "WARC-Type": record.record_type,
        "WARC-Record-ID": make_record_id(record.record_type, record.page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(record.url, _URI_PUNCTUATION) or "about:blank",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": (
            make_record_id(RESPONSE, record.refers_to) if is_revisit else None
        ),
        "WARC-Payload-Digest": f"sha1:{record.payload_digest}",
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Page-ID": record.page_id,
        "Refers-To-Page-ID": record.refers_to,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header_text = "\r\n".join(
        f"{name}: {value}" for name, value in headers.items() if value is not None
    )
    serialized = b"".join(
        [_VERSION_LINE, header_text.encode(), _BLANK_LINE, block, _BLANK_LINE]
    )
    return zlib.compress(serialized, _GZIP_LEVEL, wbits=31)


def write_shard(
    folder: str, shard: int, records: Iterable[Record], date: str, max_file_bytes: int
) -> Iterator[ManifestEntry]:
    """Write records in order, rolling over to a new file before exceeding ``max_file_bytes``.

    Each file is written to a temporary path and renamed when complete. Writes are idempotent: every
    attempt at a shard produces the same bytes and file names, so completion order does not matter.
    """
    store = FileStore(folder)
    members = ((record.page_id, compress_record(record, date)) for record in records)
    pending = next(members, None)
    for file_index in count():
        if pending is None:
            return
        file_name = f"pages-{shard:06d}-{file_index:04d}.warc.gz"
        temp_path = store.path(f".{file_name}.{uuid.uuid4().hex}.open")
        first_id = pending[0]
        checksum = hashlib.sha256()
        num_records = 0
        size = 0
        with store.system.open_output_stream(
            temp_path, compression=None, buffer_size=2**20
        ) as file:
            while pending and (
                not num_records or size + len(pending[1]) <= max_file_bytes
            ):
                last_id, member = pending
                file.write(member)
                checksum.update(member)
                num_records, size, pending = (
                    num_records + 1,
                    size + len(member),
                    next(members, None),
                )
        store.system.move(temp_path, store.path(file_name))
        yield ManifestEntry(
            file_name, num_records, size, checksum.hexdigest(), first_id, last_id
        )


def read_file(folder: str, file_name: str, expected_records: int) -> Iterator[Record]:
    """Stream a file's records. Raise ``OSError`` with its name on a digest or count mismatch."""
    store, num_records = FileStore(folder), 0
    try:
        with store.system.open_input_stream(
            store.path(file_name), compression="gzip"
        ) as file:
            stream = io.BufferedReader(file, 2**20)
            while first_line := stream.readline():
                if first_line != _VERSION_LINE:
                    raise ValueError("a record does not start with the WARC version")
                yield _parse_record(stream)
                num_records += 1
        if num_records != expected_records:
            raise ValueError(f"it holds {num_records} records, not {expected_records}")
    except (OSError, KeyError, ValueError, pa.ArrowException) as error:
        raise OSError(f"Cannot read the archive {file_name}: {error}") from error


def _parse_record(stream: BinaryIO) -> Record:
    headers = {}
    while line := stream.readline().rstrip():
        name, _, value = line.decode().partition(": ")
        headers[name] = value
    block = stream.read(int(headers["Content-Length"]))
    if (
        stream.read(4) != _BLANK_LINE
        or headers["WARC-Block-Digest"] != f"sha1:{digest(block)}"
    ):
        raise ValueError("a record does not match its block digest")
    http_head, _, payload = block.partition(_BLANK_LINE)
    record_type = headers["WARC-Type"]
    payload_digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    if record_type == RESPONSE and digest(payload) != payload_digest:
        raise ValueError("a payload does not match its digest")
    page_id, refers_to = (
        int(headers[name]) if name in headers else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    size = int(http_head.removeprefix(_HTTP_HEAD))
    response_body = payload if record_type == RESPONSE else None
    return Record(
        page_id,
        headers["WARC-Target-URI"],
        record_type,
        refers_to,
        size,
        payload_digest,
        response_body,
    )
