"""Write pages as sharded, byte-for-byte reproducible WARC archives, and read them back.

Pages are range-partitioned and sorted by id into shards of similar byte size. Each task writes one
shard as files with a capped compressed size. Among pages with identical payloads, the one with the
smallest id becomes a response record and the rest become revisit records. Deduplication uses only
digests, so payloads are shuffled just once. Files are written under temporary names, and an archive
is visible only after Spark commits its manifest, so failed or retried tasks do not affect readers.

Null html becomes an empty payload. A null or empty URL is written as ``about:blank``, and invalid
URI characters are percent-encoded. Every row produces a record: duplicate rows become revisits,
and null ids sort last. Rows with the same id, including null, are ordered by payload digest and may
span several shards. Empty input produces an archive with no files. Pages are never truncated, and
other columns are ignored.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    collect_set,
    conv,
    count,
    explode,
    floor,
    length,
    lit,
    pmod,
    sha2,
    substring,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwise.llm.batches import MAX_BATCH_BYTES, limit_arrow_batch_size
from tillwise.llm.columns import salt, encode_utf8
from tillwise.llm.warc_files import (
    RESPONSE,
    REVISIT,
    Record,
    digest,
    read_file,
    write_shard,
)
from tillwise.session import materialize
from tillwise.sources.files import HadoopFolder

MANIFEST = "manifest"
MANIFEST_SCHEMA = """name string, records long, bytes long, sha256 string, first_page_id long,
    last_page_id long"""
RECORD_SCHEMA = """page_id long, url string, record_type string, refers_to long, payload_bytes long,
    payload_digest string, payload binary"""

# Default shard count, provided that the uncompressed shard size stays within these bounds.
_TARGET_SHARD_COUNT = 64
_SHARD_BYTES_BOUNDS = (2**20, 2**33)
_HEADER_BYTES = 500
_SAMPLES_PER_SHARD = 32


def write_archive(
    pages: DataFrame,
    folder: str,
    date: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 0,
    max_file_bytes: int = 10**9,
    shard_bytes: int | None = None,
) -> DataFrame:
    """Archive ``page_id``, ``url`` and ``html`` in a new folder, and return its manifest.

    ``date`` is the capture time written to every record. Payloads under ``min_revisit_bytes`` are
    never deduplicated. A file exceeds ``max_file_bytes`` only if it holds one oversized record. The
    folder must be accessible to PyArrow on the executors. An existing archive is never overwritten.
    """
    spark = pages.sparkSession
    target = HadoopFolder(spark, folder)
    if target.exists(f"{MANIFEST}/_SUCCESS"):
        raise FileExistsError(f"{folder} already holds an archive")
    target.create()
    limit_arrow_batch_size(spark)

    payload = encode_utf8(col("html"))
    encoded_pages = pages.select(
        col("page_id").cast("long").alias("page_id"),
        unhex(sha2(payload, 256)).alias("content"),
        encode_utf8(col("url")).alias("url"),
        payload.alias("payload"),
    )
    index = materialize(
        encoded_pages.select("page_id", "content", length("payload").alias("bytes"))
    )
    # Revisit markers share a shuffle with the pages, and each sorts immediately before its page.
    markers = _find_revisits(index.where(col("bytes") >= min_revisit_bytes))
    sorted_rows = _partition_by_range(
        encoded_pages.unionByName(markers, allowMissingColumns=True),
        *_compute_range_bounds(index, shard_bytes),
    ).sortWithinPartitions("shard", asc_nulls_last("page_id"), "content", "url")

    root = target.root
    schema = to_arrow_schema(StructType.fromDDL(MANIFEST_SCHEMA))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for shard, shard_rows in groupby(rows, itemgetter("shard")):
            records = _build_records(shard_rows, min_revisit_bytes)
            yield _to_record_batch(
                list(write_shard(root, shard, records, date, max_file_bytes)), schema
            )

    sorted_rows.mapInArrow(write_partition, MANIFEST_SCHEMA).repartition(1).write.mode(
        "append"
    ).json(target.path(MANIFEST))
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest, with one row per file. Raise if the folder has no committed archive."""
    source = HadoopFolder(spark, folder)
    if not source.exists(f"{MANIFEST}/_SUCCESS"):
        raise FileNotFoundError(f"{folder} holds no complete archive")
    return spark.read.schema(MANIFEST_SCHEMA).json(source.path(MANIFEST))


def read_archive(
    spark: SparkSession, folder: str, with_payloads: bool = True
) -> DataFrame:
    """Read the records from the files listed in the manifest, verifying their digests.

    ``payload`` is null for revisits, and for all records if ``with_payloads`` is false.
    """
    manifest = read_manifest(spark, folder)
    root = HadoopFolder(spark, folder).root
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for entry in (row for batch in batches for row in batch.to_pylist()):
            for record in read_file(root, entry["name"], entry["records"]):
                buffer.append(
                    record if with_payloads else record._replace(payload=None)
                )
                buffered_bytes += _HEADER_BYTES + len(buffer[-1].payload or b"")
                if buffered_bytes >= MAX_BATCH_BYTES:
                    yield _to_record_batch(buffer, schema)
                    buffer, buffered_bytes = [], 0
        if buffer:
            yield _to_record_batch(buffer, schema)

    num_files, total_bytes = manifest.agg(count("*"), F.sum("bytes")).first()
    num_tasks = min(
        num_files,
        max(2 * spark.sparkContext.defaultParallelism, (total_bytes or 0) // 2**27),
    )
    return manifest.repartition(max(1, num_tasks)).mapInArrow(
        read_partition, RECORD_SCHEMA
    )


def _find_revisits(index: DataFrame) -> DataFrame:
    """Return ``page_id``, ``content`` and ``refers_to`` for pages duplicating a lower id's payload.

    The join is salted to avoid skew, since one payload, such as an error page, may dominate a crawl.
    """
    salted = index.withColumn("salt", salt(col("page_id")))
    originals = (
        salted.groupBy("content")
        .agg(
            F.min("page_id").alias("refers_to"),
            count("*").alias("pages"),
            collect_set("salt").alias("salts"),
        )
        .where("pages > 1")
        .select("content", "refers_to", explode("salts").alias("salt"))
    )
    duplicates = salted.join(originals, ["content", "salt"]).where(
        "NOT page_id <=> refers_to"
    )
    return duplicates.select("page_id", "content", "refers_to")


def _compute_range_bounds(
    index: DataFrame, shard_bytes: int | None
) -> tuple[Column, list[float]]:
    """Return the range partition key and the shard boundaries.

    Boundaries come from a deterministic hash-based sample weighted by page size. Spark's built-in
    range partitioner samples randomly, so its shards would differ between runs.
    """
    weight = F.sum(col("bytes").cast("long") + _HEADER_BYTES)
    total_bytes, max_id = index.agg(weight, F.max("page_id")).first()
    if shard_bytes is None:
        shard_bytes = int(
            np.clip((total_bytes or 0) // _TARGET_SHARD_COUNT, *_SHARD_BYTES_BOUNDS)
        )
    range_key = _range_key(max_id or 0)
    stride = max(1, shard_bytes // _SAMPLES_PER_SHARD)
    sample_count = floor(
        (col("weight") + pmod(xxhash64("place"), lit(stride))) / stride
    )
    key_weights = index.groupBy(range_key.alias("place")).agg(weight.alias("weight"))
    sample = key_weights.select("place", sample_count.alias("tickets")).where(
        "tickets > 0"
    )
    keys, counts = (
        column.to_numpy() for column in sample.toArrow().sort_by("place").columns
    )
    boundary_ranks = np.arange(_SAMPLES_PER_SHARD, counts.sum(), _SAMPLES_PER_SHARD)
    return (
        range_key,
        np.unique(
            keys[np.searchsorted(counts.cumsum(), boundary_ranks, "right")]
        ).tolist(),
    )


def _range_key(max_id: int) -> Column:
    """Build a key that is non-decreasing in sort order: the id plus the digest as a fraction."""
    fraction = conv(F.hex(substring("content", 1, 4)), 16, 10).cast("double") / 2**32
    return coalesce(col("page_id").cast("double"), lit(max_id + 1.0)) + fraction


def _partition_by_range(
    df: DataFrame, range_key: Column, bounds: list[float]
) -> DataFrame:
    """Add each row's range index as ``shard`` and repartition to one partition per shard."""
    if not bounds:
        return df.withColumn("shard", lit(0)).repartition(1)
    bucketizer = Bucketizer(
        splits=[-math.inf, *bounds, math.inf], inputCol="place", outputCol="shard"
    )
    keyed = df.withColumn("place", range_key)
    bucketed = bucketizer.transform(keyed).withColumn("shard", col("shard").cast("int"))
    return bucketed.drop("place").repartitionById(len(bounds) + 1, "shard")


def _build_records(rows: Iterable[dict], min_revisit_bytes: int) -> Iterator[Record]:
    """Build WARC records from sorted rows in which a revisit marker precedes each duplicate page."""
    duplicate_key, original_id = None, None
    for row in rows:
        page_id, payload = row["page_id"], row["payload"]
        if payload is None:
            duplicate_key = (page_id, row["content"])
            original_id = row["refers_to"]
            continue
        url = row["url"].decode(errors="replace")
        size_and_digest = (len(payload), digest(payload))
        if (page_id, row["content"]) == duplicate_key:
            yield Record(page_id, url, REVISIT, original_id, *size_and_digest, None)
        else:
            yield Record(page_id, url, RESPONSE, None, *size_and_digest, payload)
            if len(payload) >= min_revisit_bytes:
                duplicate_key = (page_id, row["content"])
                original_id = page_id


def _to_record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(list(map(list, zip(*rows))), schema=schema)
