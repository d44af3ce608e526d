"""Write web pages to WARC archives, and read archives of any size in parallel.

The reader needs no index. It splits files into byte ranges. Each task scans its range for the gzip magic bytes,
validates each candidate offset by decoding it, and reads the records that start inside the range.

Tasks open the files through `pyarrow.fs`, so the folder must be on a shared mount, HDFS, S3, GCS or Azure.
"""

import io
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.llm.arrays import tuples_to_batches, batches_to_tuples
from tillhouse.llm.warc_format import (
    CorruptArchive,
    Record,
    compress_record,
    format_message,
    parse_message,
    read_records_in_range,
    sha1_base32,
)
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.files import Folder

# Extension headers for a page's ID and for the ID of the page that a revisit record refers to.
PAGE_ID = "WARC-Page-ID"
REFERS_TO_PAGE_ID = "WARC-Refers-To-Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URL_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
_BUFFER_BYTES = 2**20
_LEAST_RANGE_BYTES = 2**16
_MOST_RANGE_BYTES = 128 * 2**20
_RANGES_PER_TASK = 4
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "url": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
    }
)


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    compression_level: int = 3,
) -> None:
    """Write one WARC record per `(page_id, url, html)` row to `folder`, which must not exist yet.

    The payload is the UTF-8 encoded HTML, or empty if `html` is null. Identical payloads of at least
    `min_revisit_bytes` are deduplicated: rows with the largest `page_id` are stored as `response` records, and
    the rest, including those with null IDs, as `revisit` records. URLs are percent-encoded, and a null URL
    becomes "about:blank". Duplicate rows each get a record, extra columns are ignored, and empty input
    produces an empty folder.

    Each task writes one temporary file and renames it on completion, so task retries do not duplicate output.
    """
    output_folder = Folder(pages.sparkSession, folder)
    if output_folder.exists():
        raise FileExistsError(f"{folder} exists already.")
    output_folder.make_subfolder("")

    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    url = F.make_valid_utf8(F.col("url").cast("string"))
    payloads = pages.select(
        F.col("page_id").cast("bigint"), url.alias("url"), payload.alias("payload")
    )
    # Deduplicate on SHA-256, because SHA-1, which the format calls for, has known collisions.
    payloads = payloads.withColumn("content", F.unhex(F.sha2("payload", 256)))
    by_hash = payloads.where(F.octet_length("payload") >= min_revisit_bytes).groupBy(
        "content"
    )
    originals = by_hash.agg(
        F.max("page_id").alias("original_id"), F.count("*").alias("copies")
    ).where("copies > 1")
    records = lookup_join(payloads, originals, ["content"]).select(
        "page_id", "url", "payload", "original_id"
    )

    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    write_partition = partial(
        _write_archive, folder=output_folder.path, date=date, level=compression_level
    )
    records.mapInArrow(write_partition, "path string").write.format("noop").mode(
        "append"
    ).save()


def read_warc(
    spark: SparkSession, folder: str, range_bytes: int | None = None
) -> DataFrame:
    """Read the records of all `*.warc.gz` files in `folder`, splitting the files into ranges of `range_bytes`.

    By default, ranges are sized to keep all cores busy, up to 128 MiB. Corrupt data raises an error. The columns are
    `path`, `offset`, `record_type`, `url`, `headers` (with lowercase names), `payload` (the content after any HTTP
    headers), `payload_bytes` and `payload_digest` (Base32 SHA-1). The last two are computed from the payload.
    Revisit records have no payload, so these values come from their headers and describe the original.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(folder)
        .where("length > 0")
    )
    total_bytes = files.agg(F.sum("length")).first()[0] or 0
    num_tasks = max(
        total_bytes // (_RANGES_PER_TASK * _MOST_RANGE_BYTES) + 1,
        spark.sparkContext.defaultParallelism,
    )
    range_bytes = range_bytes or max(
        total_bytes // (_RANGES_PER_TASK * num_tasks), _LEAST_RANGE_BYTES
    )
    start_offsets = F.sequence(F.lit(0), F.col("length") - 1, F.lit(range_bytes))
    ranges = files.select("path", "length", F.explode(start_offsets).alias("start"))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        readers = (
            _read_range(path, size, start, start + range_bytes)
            for path, size, start in batches_to_tuples(batches)
        )
        return tuples_to_batches(chain.from_iterable(readers), _RECORD_SCHEMA)

    return ranges.repartition(num_tasks).mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def _write_archive(
    batches: Iterator[pa.RecordBatch], folder: str, date: str, level: int
) -> Iterator[pa.RecordBatch]:
    gzip_members = (
        compress_record(*_build_page_record(*page, date), level)
        for page in batches_to_tuples(batches)
    )
    if (first_member := next(gzip_members, None)) is None:
        return
    fs, root = _resolve_filesystem(folder)
    tmp_path = f"{root}/_{uuid.uuid4().hex}.draft"
    path = f"{root}/part-{TaskContext.get().partitionId():06d}.warc.gz"
    with fs.open_output_stream(
        tmp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as archive:
        archive.writelines(chain([first_member], gzip_members))
    fs.move(tmp_path, path)
    yield pa.record_batch({"path": [path]})


def _build_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original_id: int | None,
    date: str,
) -> tuple[dict, bytes]:
    digest = sha1_base32(payload)
    is_revisit = original_id not in (None, page_id)
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page_id, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe=_URL_PUNCTUATION) if url else "about:blank",
        "WARC-Payload-Digest": f"sha1:{digest}",
        PAGE_ID: page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        refers_to = _record_id(original_id, digest, date)
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": refers_to,
            REFERS_TO_PAGE_ID: original_id,
        }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    return headers, format_message(
        "HTTP/1.1 200 OK", http_headers, b"" if is_revisit else payload
    )


def _record_id(page_id: int | None, digest: str, date: str) -> str:
    """Return a deterministic record ID, so a revisit can reference the original without reading it."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}/{date}').urn}>"


def _read_range(path: str, size: int, start: int, stop: int) -> Iterator[tuple]:
    fs, fs_path = _resolve_filesystem(path)
    with io.BufferedReader(fs.open_input_file(fs_path), _BUFFER_BYTES) as archive:
        try:
            yield from (
                (path, *_record_to_row(record))
                for record in read_records_in_range(archive, size, start, stop)
            )
        except CorruptArchive as error:
            raise CorruptArchive(f"{path}: {error}") from error


def _record_to_row(record: Record) -> tuple:
    headers = record.headers
    record_type = record.headers.get("warc-type")
    is_http = headers.get("content-type", "").startswith("application/http")
    http_headers, payload = (
        parse_message(record.block) if is_http else ({}, record.block)
    )
    if record_type == "revisit":
        length = http_headers.get("content-length", "")
        digest = headers.get("warc-payload-digest", "")
        payload_fields = (
            None,
            int(length) if length.isdecimal() else None,
            digest.removeprefix("sha1:") or None,
        )
    else:
        payload_fields = payload, len(payload), sha1_base32(payload)
    return (
        record.offset,
        record_type,
        headers.get("warc-target-uri"),
        headers,
        *payload_fields,
    )


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style path (not percent-encoded, "s3a" scheme for S3) to a PyArrow filesystem and path."""
    if path.startswith(("/", "file:")):
        return LocalFileSystem(), re.sub("^file:/+", "/", path)
    return FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", path), safe=":/@"))
