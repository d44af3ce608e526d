import gzip
import io
import random
from collections import Counter
from datetime import UTC, datetime

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tests.llm.support import best_id, documents, edge_case_rows
from tests.support import bag, create_df, collect_dicts
from tillhouse.llm.warc import PAGE_ID, read_warc, write_warc
from tillhouse.llm.warc_format import (
    GZIP_MAGIC,
    CorruptArchive,
    compress_record,
    read_records_in_range,
    sha1_base32,
)

CAPTURED_AT = datetime(2025, 1, 2, 3, 4, 5, tzinfo=UTC)
PAGES_SCHEMA = "page_id bigint, url string, html string"


def make_gzip_member(block: bytes, level: int = 6) -> bytes:
    return compress_record({"WARC-Type": "resource"}, block, level)


def read_in_ranges(archive: bytes, range_bytes: int) -> list[bytes]:
    file, size = io.BytesIO(archive), len(archive)
    return [
        record.block
        for offset in range(0, size, range_bytes)
        for record in read_records_in_range(file, size, offset, offset + range_bytes)
    ]


@pytest.mark.parametrize("step", [1, 7, 100, 10**6])
def test_each_record_is_read_once_despite_gzip_headers_in_payloads(step):
    # Level 0 stores payloads uncompressed, exposing their magic bytes and complete nested records to the reader.
    blocks = [
        b"plain",
        b"",
        GZIP_MAGIC * 9,
        gzip.compress(b"no record"),
        make_gzip_member(b"inner") * 3,
        b"\r\n\r\n",
    ]
    assert (
        read_in_ranges(
            b"".join(make_gzip_member(block, level=0) for block in blocks), step
        )
        == blocks
    )


def test_nested_archive_is_read_as_single_record():
    rng = random.Random(10)
    blocks = [
        b"before",
        b"".join(make_gzip_member(rng.randbytes(3000)) for _ in range(80)),
        b"after",
    ]
    assert (
        read_in_ranges(
            b"".join(make_gzip_member(block, level=0) for block in blocks), 20_000
        )
        == blocks
    )


@pytest.mark.parametrize("step", [50, 10**6])
def test_truncated_member_raises_at_any_position(step):
    members = [make_gzip_member(b"record %d" % i) for i in range(4)]
    for corrupt_index in range(len(members)):
        with pytest.raises(CorruptArchive):
            read_in_ranges(
                b"".join(
                    member[:-9] if i == corrupt_index else member
                    for i, member in enumerate(members)
                ),
                step,
            )


def test_edge_case_pages_round_trip_with_small_byte_ranges(spark, tmp_path):
    rows = edge_case_rows()
    archive_dir = str(tmp_path / "odd name")
    # Synthetic URL that attempts CRLF header injection.
    url = F.when(F.col("doc_id") > 905, "http://example.org/é\r\nWARC-Type: metadata")
    pages_df = (
        documents(spark, rows)
        .withColumn("url", url)
        .withColumnsRenamed({"doc_id": "page_id", "text": "html"})
    )
    write_warc(pages_df, archive_dir, CAPTURED_AT, min_revisit_bytes=1)

    expected = Counter()
    for page_id, html in rows:
        payload = (html or "").encode()
        is_revisit = payload and page_id != best_id(
            (other_id for other_id, other_html in rows if other_html == html), max
        )
        type_and_payload = ("revisit", None) if is_revisit else ("response", payload)
        expected[page_id, *type_and_payload, len(payload), sha1_base32(payload)] += 1
    records_df = read_warc(spark, archive_dir, range_bytes=1000)
    columns = ["record_type", "payload", "payload_bytes", "payload_digest"]
    assert (
        bag(
            records_df.select(
                F.col("headers")[PAGE_ID.lower()].cast("bigint"), *columns
            )
        )
        == expected
    )

    all_headers = [
        dict(row["headers"]) for row in collect_dicts(records_df.select("headers"))
    ]
    response_ids = {
        headers["warc-record-id"]
        for headers in all_headers
        if headers["warc-type"] == "response"
    }
    assert all(
        headers["warc-refers-to"] in response_ids
        for headers in all_headers
        if headers["warc-type"] == "revisit"
    )
    expected_urls = {
        "about:blank",
        "http://example.org/%C3%A9%0D%0AWARC-Type:%20metadata",
    }
    assert {headers["warc-target-uri"] for headers in all_headers} == expected_urls


def test_writes_standard_gzip_and_raises_on_overwrite_or_truncation(spark, tmp_path):
    pages_df = create_df(spark, PAGES_SCHEMA, [(1, "http://example.org/", "<p>é</p>")])
    archive_dir = tmp_path / "archives"
    write_warc(pages_df, str(archive_dir), CAPTURED_AT)
    [file] = archive_dir.iterdir()
    content = gzip.decompress(file.read_bytes())
    assert (
        content.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
        and b"WARC-Date: 2025-01-02T03:04:05Z" in content
    )
    assert content.endswith("Content-Length: 9\r\n\r\n<p>é</p>\r\n\r\n".encode())

    with pytest.raises(FileExistsError):
        write_warc(pages_df, str(archive_dir), CAPTURED_AT)
    file.write_bytes(file.read_bytes()[:-3])
    with pytest.raises(PythonException, match=f"{file.name}.*cut off"):
        read_warc(spark, str(archive_dir)).collect()
