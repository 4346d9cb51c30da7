"""Read and write folders of Zstandard-compressed WARC archives. Each archive is processed by a single task."""

import io
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, min_by, sha2, struct
from pyspark.sql.pandas.types import from_arrow_schema

from milewright.llm.batches import slice_by_bytes
from milewright.llm.documents import text_or_empty
from milewright.llm.groups import join_groups
from milewright.llm.warc_format import (
    Record,
    encode_record,
    read_archive,
    sha1_base32,
    write_archive,
)
from milewright.operators.joins import lookup_join
from milewright.sources import filesystem
from milewright.sources.scratch import materialize

PAGE_ID_FIELD = "WARC-Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BATCH_BYTES = 2**22
_BATCH_RECORDS = 2000
_PAYLOAD_COLUMNS = ("payload", "payload_bytes", "payload_digest")
_RECORDS_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "frame_bytes": pa.int64(),
        "fault": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "http_header": pa.binary(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
    }
)


def read_records(
    spark: SparkSession,
    folder: str,
    payloads: bool = True,
    whole_bytes: int = 2**25,
    max_record_bytes: int = 2**30,
) -> DataFrame:
    """Recursively read a folder's ``.warc.zst`` files into one row per frame, with its ``archive`` and ``offset``.

    A frame that is corrupt, holds an invalid record or decompresses to more than ``max_record_bytes`` produces a row
    with an error in ``fault`` and no content, and reading continues with the next frame. If ``payloads`` is False,
    payloads are omitted but their sizes and digests are still returned.

    Archives of up to ``whole_bytes`` are loaded by Spark's ``binaryFile`` source. Larger ones are streamed through the
    matching PyArrow filesystem, so there is no limit on archive size.
    """
    files_df = spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.warc.zst", recursiveFileLookup=True
    )
    uri = col("_metadata.file_path").alias("uri")
    small_files_df = files_df.where(col("length") <= whole_bytes).select(uri, "content")
    large_files_df = files_df.where(col("length") > whole_bytes).select(
        uri, lit(None).cast("binary")
    )
    decode = partial(
        _decode_archives, payloads=payloads, max_record_bytes=max_record_bytes
    )
    return small_files_df.union(large_files_df).mapInArrow(
        decode, from_arrow_schema(_RECORDS_SCHEMA)
    )


def resolve_revisits(records_df: DataFrame) -> DataFrame:
    """Fill in each revisit record's payload from the response it refers to. ``records_df`` should be materialized.

    The response's header fields are added as ``original``. If the response is missing from ``records_df``, both
    ``original`` and the payload are null.
    """
    is_revisit = col("record_type").eqNullSafe("revisit")
    revisits_df = records_df.where(is_revisit).withColumn(
        "target", col("fields")["warc-refers-to"]
    )
    responses_df = records_df.where(col("record_type") == "response").withColumnRenamed(
        "record_id", "target"
    )
    content = min_by(
        struct(col("fields").alias("original"), *_PAYLOAD_COLUMNS),
        struct("archive", "offset"),
    )
    originals_df = responses_df.join(
        revisits_df.select("target").distinct(), "target", "left_semi"
    )
    originals_df = (
        originals_df.groupBy("target")
        .agg(content.alias("content"))
        .select("target", "content.*")
    )
    resolved_df = lookup_join(
        revisits_df.drop(*_PAYLOAD_COLUMNS), originals_df, ["target"]
    ).drop("target")
    return records_df.where(~is_revisit).unionByName(
        resolved_df, allowMissingColumns=True
    )


def archive_pages(
    pages_df: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    date: datetime | None = None,
) -> int:
    """Write one WARC record per page to a new folder and return the number of archives written.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest ``page_id`` is
    written as a response and the rest as revisits that refer to it. Null IDs sort lowest, and rows tied for the highest
    ID are all responses. A null ``url`` is written as ``about:blank``. Each archive is written to a temporary file and
    renamed once complete, so task retries are safe.
    """
    spark = pages_df.sparkSession
    if filesystem.exists(spark, folder):
        raise FileExistsError(f"{folder} exists already.")
    filesystem.touch(spark, f"{folder}/_STARTED")
    payloads_df = pages_df.select(
        "page_id", "url", text_or_empty("html").cast("binary").alias("payload")
    )
    payloads_df = payloads_df.withColumn("content", sha2("payload", 256))
    groups_df = payloads_df.where(F.length("payload") >= min_revisit_bytes).groupBy(
        "content"
    )
    groups_df = groups_df.agg(
        F.max("page_id").alias("original_id"), count("*").alias("pages")
    )
    joined_df = join_groups(
        payloads_df,
        materialize(groups_df.where(col("pages") > 1)),
        "content",
        "pages",
        "left",
    )

    fs, path = filesystem.resolve_path(spark, folder)
    timestamp = (
        (date or datetime.now()).astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write = partial(
        _write_partition,
        folder_uri=fs.makeQualified(path).toUri().toASCIIString(),
        date=timestamp,
    )
    archive_count = joined_df.mapInArrow(write, "archive string").count()
    filesystem.touch(spark, f"{folder}/_SUCCESS")
    return archive_count


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", uri), safe="%/:@"))


def _open_archive(uri: str, content: bytes | None) -> BinaryIO:
    if content is not None:
        return io.BytesIO(content)
    fs, path = _resolve_filesystem(uri)
    return io.BufferedReader(fs.open_input_file(path), _BATCH_BYTES)


def _decode_archives(
    batches: Iterator[pa.RecordBatch], payloads: bool, max_record_bytes: int
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for uri, content in (
        (uri.as_py(), content.as_py())
        for batch in batches
        for uri, content in zip(*batch.columns)
    ):
        with _open_archive(uri, content) as archive:
            for offset, length, record in read_archive(archive, max_record_bytes):
                row = (
                    _record_to_row(record, payloads)
                    if isinstance(record, Record)
                    else {"fault": str(record)}
                )
                rows.append(
                    {"archive": uri, "offset": offset, "frame_bytes": length, **row}
                )
                buffered_bytes += len(row.get("payload") or b"")
                if buffered_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_RECORDS:
                    yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)


def _record_to_row(record: Record, payloads: bool) -> dict:
    return {
        "record_type": record.fields["warc-type"],
        "record_id": record.fields["warc-record-id"],
        "fields": record.fields,
        "http_header": record.http_header,
        "payload": record.payload if payloads else None,
        "payload_bytes": len(record.payload),
        "payload_digest": sha1_base32(record.payload),
    }


def _write_partition(
    batches: Iterator[pa.RecordBatch], folder_uri: str, date: str
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["payload"], _BATCH_BYTES)
    )
    records = (
        _encode_page_record(page, date)
        for chunk in chunks
        for page in chunk.to_pylist()
    )
    if first_record := next(records, None):
        fs, folder = _resolve_filesystem(folder_uri)
        tmp_path = f"{folder}/_draft-{uuid.uuid4().hex}"
        name = f"part-{TaskContext.get().partitionId():06d}.warc.zst"
        with fs.open_output_stream(
            tmp_path, compression=None, buffer_size=_BATCH_BYTES
        ) as out:
            write_archive(chain([first_record], records), out)
        fs.move(tmp_path, f"{folder}/{name}")
        yield pa.record_batch({"archive": [name]})


def _encode_page_record(page: dict, date: str) -> bytes:
    def make_record_id(page_id: int | None) -> str:
        return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, page['content'] + str(page_id))}>"

    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": make_record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20\x7f]",
            lambda match: quote(match[0]),
            page["url"] or "about:blank",
        ),
        "WARC-Payload-Digest": f"sha1:{sha1_base32(page['payload'])}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page["page_id"] is not None:
        fields[PAGE_ID_FIELD] = str(page["page_id"])
    http_header = _HTTP_HEADER % len(page["payload"])
    if page["original_id"] in (None, page["page_id"]):
        return encode_record(fields, http_header + page["payload"])
    fields |= {"WARC-Type": "revisit", "WARC-Profile": _REVISIT_PROFILE}
    return encode_record(
        fields | {"WARC-Refers-To": make_record_id(page["original_id"])}, http_header
    )
