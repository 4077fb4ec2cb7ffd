"""Write web pages to WARC archives and read archives sequentially.

Tasks stream the files through PyArrow, which supports shared file systems, HDFS and common object stores.
"""

from __future__ import annotations

import math
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, sha2, struct, unhex, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from wardline.llm.corpus import decodable_text, text_or_empty
from wardline.llm.shuffles import with_group_aggregate
from wardline.llm.tasks import ship_library, split_batches
from wardline.llm.warc_records import (
    Record,
    parse_int_field,
    encode_record,
    read_records,
    format_sha1_digest,
)
from wardline.sources.files import StoragePath
from wardline.sources.workspace import materialize

BATCH_BYTES = 4 << 20
ROW_OVERHEAD_BYTES = 1 << 10
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"

RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to_record": pa.string(),
        "page_id": pa.int64(),
        "refers_to": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path to a PyArrow file system and path."""
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe="/:@"))


def _record_id(key: dict) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, repr(list(key.values())))}>"


def _encode_page_record(page: dict, duplicate_index: int, date: str) -> bytes:
    """Encode a page as a response or revisit record. `duplicate_index` is 0 for a row's first occurrence."""
    key = page["key"]
    original_key = page["original"]
    payload = page["payload"]
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(key | {"copy": duplicate_index, "date": date}),
        "WARC-Date": date,
        "WARC-Target-URI": page["url"] or "about:blank",
        "WARC-Payload-Digest": format_sha1_digest(payload),
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": key["page_id"],
    }
    http_header = HTTP_HEADER.format(len(payload)).encode()
    if original_key is None or original_key == key and not duplicate_index:
        return encode_record(fields, http_header + payload)
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(original_key | {"copy": 0, "date": date}),
        "Refers-To-Page-ID": original_key["page_id"],
    }
    return encode_record(fields | revisit_fields, http_header)


def _write_archive(
    folder: str, date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write a partition to a hidden temp file and rename it when complete. Task retries write identical bytes."""
    filesystem, directory = _resolve_filesystem(folder)
    name = f"pages-{TaskContext.get().partitionId():05d}.warc.gz"
    temp_path = f"{directory}/.{name}.{uuid.uuid4().hex}"
    n_records = 0
    duplicate_index = 0
    previous_key = None
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=BATCH_BYTES
    ) as archive:
        for batch in split_batches(batches, "payload", BATCH_BYTES):
            for page in batch.to_pylist():
                duplicate_index, previous_key = (
                    duplicate_index + 1 if page["key"] == previous_key else 0
                ), page["key"]
                archive.write(_encode_page_record(page, duplicate_index, date))
            n_records += len(batch)
        n_bytes = archive.tell()
    if n_records:
        filesystem.move(temp_path, f"{directory}/{name}")
        yield pa.record_batch(
            {
                "archive": [f"{folder}/{name}"],
                "n_records": [n_records],
                "n_bytes": [n_bytes],
            }
        )
    else:
        filesystem.delete_file(temp_path)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 128 << 20,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per row to a new or empty `folder`, and return `archive`, `n_records` and `n_bytes`.

    The payload is `html` encoded as UTF-8, or empty if null. Payloads of at least `min_revisit_bytes` are
    deduplicated: the page with the highest `page_id` is stored as a response and the rest as revisits of it.
    `archive_bytes` is the approximate payload limit per archive. A null id sorts lowest and is omitted from the
    header, a missing URL is written as `about:blank`, and duplicate rows are treated like any duplicate payload.
    Pages are never truncated, other columns are ignored, and empty input produces an empty folder.
    """
    spark = pages.sparkSession
    target = StoragePath(spark, folder)
    if any(target.names()):
        raise FileExistsError(f"{folder} is not empty")
    filesystem, directory = _resolve_filesystem(target.qualified())
    filesystem.create_dir(directory)
    ship_library(spark)
    payload = text_or_empty("html").cast("binary")
    url = decodable_text("url")
    digest = unhex(sha2(payload, 256)).alias("digest")
    key = struct(
        col("page_id").cast("long").alias("page_id"),
        xxhash64(url).alias("url_hash"),
        digest,
    )
    keyed_pages = pages.select(
        key.alias("key"), url.alias("url"), payload.alias("payload")
    )

    payload_sizes = materialize(
        keyed_pages.select("key", "key.digest", length("payload").alias("size"))
    )
    dedup_candidates = payload_sizes.where(col("size") >= min_revisit_bytes)
    originals = with_group_aggregate(
        dedup_candidates, "digest", "original", F.max, col("key"), spread=col("key")
    )
    total_bytes = payload_sizes.select(F.sum("size")).first()[0] or 0
    parallelism = min(total_bytes // BATCH_BYTES, spark.sparkContext.defaultParallelism)
    n_archives = max(math.ceil(total_bytes / archive_bytes), parallelism, 1)

    originals = (
        originals.select("key", "original").repartition(n_archives, "key").distinct()
    )
    sorted_pages = (
        keyed_pages.repartition(n_archives, "key")
        .join(originals, "key", "left")
        .sortWithinPartitions("key")
    )
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(_write_archive, target.qualified(), date)
    return materialize(
        sorted_pages.mapInArrow(
            write_partition, "archive string, n_records long, n_bytes long"
        )
    )


def _record_to_row(archive_path: str, record: Record) -> dict:
    fields = record.fields
    return {
        "archive": archive_path,
        "offset": record.offset,
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "refers_to_record": fields.get("warc-refers-to"),
        "page_id": parse_int_field(fields.get("page-id")),
        "refers_to": parse_int_field(fields.get("refers-to-page-id")),
        "url": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "payload_bytes": record.payload_bytes,
        "payload_digest": fields.get("warc-payload-digest"),
        "payload": record.payload,
        "error": record.error,
    }


def _read_archive(
    path: str, keep_payloads: bool, strict: bool
) -> Iterator[pa.RecordBatch]:
    filesystem, file_path = _resolve_filesystem(path)
    rows, buffered_bytes = [], 0
    with filesystem.open_input_file(file_path) as stream:
        for record in read_records(stream, keep_payloads):
            if strict and record.error:
                raise ValueError(
                    f"{path} is damaged at byte {record.offset}: {record.error}"
                )
            rows.append(_record_to_row(path, record))
            buffered_bytes += ROW_OVERHEAD_BYTES + len(rows[-1]["payload"] or b"")
            if buffered_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


def read_archives(
    spark: SparkSession, path: str, keep_payloads: bool = True, strict: bool = True
) -> DataFrame:
    """Read the `.warc.gz` files under `path` into one `RECORD_SCHEMA` row per record.

    Each file is streamed by a single task. The gzip checksum, framing and both digests of every record are
    verified, even when payloads are discarded. In `strict` mode a corrupt record fails the job; otherwise it
    produces a row with `error` set and reading resumes at the next gzip member. A revisit has a null payload but
    reports the size and digest of the original. Missing fields are null, and an empty file or folder has no rows.
    """
    ship_library(spark)
    archive_paths = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    ).select("path")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive_path in batch["path"].to_pylist():
                yield from _read_archive(archive_path, keep_payloads, strict)

    return archive_paths.mapInArrow(read_partition, from_arrow_schema(RECORD_SCHEMA))
