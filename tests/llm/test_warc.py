import base64
import gzip
import hashlib
import io
import random
import tracemalloc

import pytest

from tests.compare import assert_rows_equal
from tests.llm.samples import edge_case_rows, read_table_rows
from wardline.llm import queries
from wardline.llm.warc import read_archives, write_archives
from wardline.llm.warc_records import (
    CHUNK_BYTES,
    encode_record,
    read_records,
    format_sha1_digest,
)

PAGE_SCHEMA = "page_id long, url string, html string, payload string"
VALID_RECORD = encode_record({"WARC-Type": "resource"}, b"a block")


def make_modified_record(old, new):
    return gzip.compress(gzip.decompress(VALID_RECORD).replace(old, new))


def test_blocks_are_framed_by_length_regardless_of_content():
    blocks = [
        b"",
        b"\r\n\r\nWARC/1.1\r\n\r\n",
        VALID_RECORD,
        random.Random(0).randbytes(200_000),
        bytes(3_000_000),
    ]
    gzip_members = [encode_record({"WARC-Type": "resource"}, block) for block in blocks]
    records = list(read_records(io.BytesIO(b"".join(gzip_members))))
    assert [record.payload for record in records] == blocks
    assert [record.offset for record in records] == [
        len(b"".join(gzip_members[:i])) for i in range(len(gzip_members))
    ]


def test_large_record_is_verified_with_bounded_memory():
    payload = bytes(40 * CHUNK_BYTES)
    headers = {
        "Content-Type": "application/http",
        "WARC-Payload-Digest": format_sha1_digest(payload),
    }
    archive = b"".join(
        encode_record(headers, b"HTTP/1.1 200 OK\r\n\r\n" + payload + suffix)
        for suffix in (b"", b"!")
    )
    tracemalloc.start()
    intact, corrupt = read_records(io.BytesIO(archive), keep_payloads=False)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (intact.payload, intact.payload_bytes, intact.error) == (
        None,
        len(payload),
        None,
    )
    assert "warc-payload-digest" in corrupt.error and peak_bytes < 10 * CHUNK_BYTES


# The corrupt records are synthetic test data.
@pytest.mark.parametrize(
    ("damaged", "complaint"),
    [
        (make_modified_record(b"a block", b"A block"), "warc-block-digest"),
        (
            encode_record({"WARC-Payload-Digest": "sha256:00"}, b"a block"),
            "warc-payload-digest",
        ),
        (make_modified_record(b"Length: 7", b"Length: 6"), "Content-Length"),
        (make_modified_record(b"Length: 7", b"Length: 99999999999"), "Content-Length"),
        (make_modified_record(b"Length: 7", b"Length: x"), "Content-Length"),
        (gzip.compress(b"no record"), "not a WARC record"),
        (gzip.compress(b"WARC/1.1\r\nunfinished"), "does not end"),
        (
            encode_record({"Content-Type": "application/http"}, bytes(2 * CHUNK_BYTES)),
            "HTTP header",
        ),
        (VALID_RECORD[:-8] + bytes(8), "check"),
        (VALID_RECORD[:40], ""),
        (b"stray bytes", "header"),
    ],
)
def test_reader_resumes_after_corrupt_record(damaged, complaint):
    before, corrupt, after = read_records(
        io.BytesIO(VALID_RECORD + damaged + VALID_RECORD)
    )
    assert before.payload == after.payload == b"a block"
    assert complaint in corrupt.error and corrupt.payload is None


def test_truncated_archive_raises_in_strict_mode(spark, tmp_path):
    (tmp_path / "cut.warc.gz").write_bytes(VALID_RECORD + VALID_RECORD[:-20])
    errors = [
        record.error
        for record in read_archives(spark, str(tmp_path), strict=False).collect()
    ]
    assert errors == [None, "the archive ends inside a gzip member"]
    with pytest.raises(Exception, match=f"damaged at byte {len(VALID_RECORD)}"):
        read_archives(spark, str(tmp_path)).collect()


def test_edge_case_pages_round_trip(spark, frame, tmp_path):
    pages = [
        (page_id, f"http://example.org/{page_id}", html, "extra")
        for page_id, html in edge_case_rows()
    ]
    pages += [
        (1, None, "same", None),
        (3, "http://a/\r\nPage-ID: 9", "same", None),
        (None, "", "same", None),
    ]
    output_dir = tmp_path / "web archives"
    manifest = write_archives(
        frame(pages, PAGE_SCHEMA),
        str(output_dir),
        min_revisit_bytes=1,
        archive_bytes=50_000,
    ).collect()
    filenames = {row.archive.split("/")[-1] for row in manifest}
    assert (
        len(manifest) > 1 and {path.name for path in output_dir.iterdir()} == filenames
    )
    assert all(
        gzip.decompress(path.read_bytes()).startswith(b"WARC/1.1\r\n")
        for path in output_dir.iterdir()
    )

    records = {
        record.record_id: record
        for record in read_archives(spark, str(output_dir)).collect()
    }
    restored = [
        (record.page_id, bytes(records[record.refers_to_record or record_id].payload))
        for record_id, record in records.items()
    ]
    assert_rows_equal(
        restored, [(page_id, (html or "").encode()) for page_id, _, html, _ in pages]
    )
    revisits = [
        (record.page_id, record.refers_to)
        for record in records.values()
        if record.record_type == "revisit"
    ]
    assert_rows_equal(revisits, [(1, 3), (None, 3), (903, 903)])
    with pytest.raises(FileExistsError):
        write_archives(frame(pages, PAGE_SCHEMA), str(output_dir))


def test_empty_input_produces_no_records(spark, frame, tmp_path):
    assert write_archives(frame([], PAGE_SCHEMA), str(tmp_path / "new")).count() == 0
    assert read_archives(spark, str(tmp_path / "new")).count() == 0


def test_job_lists_every_page(spark, medium_dir):
    pages = [
        (page_id, html.encode())
        for page_id, html in read_table_rows(medium_dir, "pages", "page_id", "html")
    ]
    max_id_by_html = {html: page_id for page_id, html in sorted(pages)}
    expected = [
        (i, len(html), base64.b32encode(hashlib.sha1(html).digest()).decode())
        + (
            ("response", None)
            if max_id_by_html[html] == i
            else ("revisit", max_id_by_html[html])
        )
        for i, html in pages
    ]
    assert_rows_equal(queries.archived_pages(spark, medium_dir), expected)
