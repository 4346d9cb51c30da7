"""Test WARC round trips, and error handling on hand-built, corrupted archives."""

import base64
import hashlib
import io
import struct
from collections import Counter

import pytest
import zstandard

from milewright.llm.warc import archive_pages, read_records, resolve_revisits
from milewright.llm.warc_format import (
    CorruptRecordError,
    Record,
    decode_record,
    read_archive,
)
from milewright.sources.scratch import materialize
from tests.llm.corpora import prose, with_conflicting_columns
from tests.support import make_df, collect_rows, collect_sorted_tuples


def record(number):
    block = prose(number, 60).encode()
    header = f"WARC/1.0\r\nWARC-Type: resource\r\nwarc-record-id:\r\n <urn:n:{number}>\r\nWARC-Date: 2024-05-06T07:08Z"
    digest = f"\r\nWARC-Block-Digest: sha256:{hashlib.sha256(block).hexdigest()}\r\nContent-Length: {len(block)}"
    return (header + digest).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def make_frames(compress_dictionary=False):
    """Return a Zstandard dictionary frame followed by four compressed records."""
    dictionary = zstandard.train_dictionary(
        4096, [record(number) for number in range(100)]
    )
    dict_bytes = (
        zstandard.compress(dictionary.as_bytes())
        if compress_dictionary
        else dictionary.as_bytes()
    )
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    return [
        struct.pack("<II", 0x184D2A5D, len(dict_bytes)) + dict_bytes,
        *(compressor.compress(record(n)) for n in range(4)),
    ]


def read_record_ids(frames, max_record_bytes=10**6):
    entries = (
        entry
        for _, _, entry in read_archive(io.BytesIO(b"".join(frames)), max_record_bytes)
    )
    return [
        int(entry.fields["warc-record-id"][7:-1]) if isinstance(entry, Record) else None
        for entry in entries
    ]


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        make_df(spark, rows, "page_id long, url string, html string").repartition(2)
    )


@pytest.mark.parametrize("whole_bytes", [0, 2**25], ids=["streamed", "fetched"])
def test_pages_round_trip_with_deduplicated_payloads(
    spark, tmp_path, either_limits, whole_bytes
):
    rows = [
        (n, f"https://a.example/{n}", prose(n % 30 if n % 3 else 0, 200, "cc"))
        for n in range(120)
    ]
    rows += [
        (200, None, None),
        (201, "x\r\nWARC-Type: y", ""),
        (202, "é", "\r\n\r\nWARC/1.1\r\n" * 200_000),
    ]
    rows += [(None, "", rows[0][2]), (203, "twice", "same"), (203, "twice", "same")]
    last_id_by_payload = {
        html or "": page_id for page_id, _, html in rows if page_id is not None
    }
    folder = str(tmp_path / "new archives")
    assert archive_pages(make_pages_df(spark, rows), folder) == len(
        list((tmp_path / "new archives").glob("*.warc.zst"))
    )
    records = collect_rows(
        resolve_revisits(
            materialize(read_records(spark, folder, whole_bytes=whole_bytes))
        )
    )

    def get_page_id(fields):
        return int(fields["warc-page-id"]) if "warc-page-id" in (fields or {}) else None

    actual = [
        (
            get_page_id(row["fields"]),
            row["payload"].decode(),
            get_page_id(row["original"]),
        )
        for row in records
    ]
    expected = [
        (
            page_id,
            html or "",
            (
                None
                if last_id_by_payload[html or ""] == page_id
                else last_id_by_payload[html or ""]
            ),
        )
        for page_id, _, html in rows
    ]
    assert Counter(actual) == Counter(expected)
    assert all(
        base64.b32decode(row["payload_digest"]) == hashlib.sha1(row["payload"]).digest()
        for row in records
    )
    assert any(
        path.read_bytes()[:4] == b"\x5d\x2a\x4d\x18"
        for path in tmp_path.glob("*/*.warc.zst")
    )


def test_small_payloads_are_not_deduplicated_and_existing_folder_is_rejected(
    spark, tmp_path
):
    pages_df = make_pages_df(
        spark, [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")]
    )
    archive_pages(pages_df, str(tmp_path / "new"), min_revisit_bytes=3)
    type_counts_df = (
        read_records(spark, str(tmp_path / "new")).groupBy("record_type").count()
    )
    assert collect_sorted_tuples(type_counts_df) == [("response", 3), ("revisit", 1)]
    with pytest.raises(FileExistsError):
        archive_pages(pages_df, str(tmp_path / "new"))


def test_corrupt_data_is_reported_as_a_row_with_its_offset(spark, tmp_path):
    dictionary, first_record, *_ = make_frames()
    (tmp_path / "a.warc.zst").write_bytes(dictionary + b"junk!" + first_record)
    assert collect_sorted_tuples(
        read_records(spark, str(tmp_path)),
        "offset",
        "frame_bytes",
        "fault",
        "record_id",
    ) == [
        (len(dictionary), 5, "not a Zstandard frame", None),
        (len(dictionary) + 5, len(first_record), None, "<urn:n:0>"),
    ]


def test_reader_accepts_raw_compressed_or_no_dictionary_and_skips_extension_frames():
    extension = struct.pack("<II", 0x184D2A50, 3) + b"abc"
    assert (
        read_record_ids(make_frames())
        == read_record_ids([*make_frames(True)[:3], extension, *make_frames(True)[3:]])
        == [0, 1, 2, 3]
    )
    assert (
        read_record_ids([zstandard.compress(record(7))]) == [7]
        and read_record_ids([]) == []
    )


def test_corrupt_frame_does_not_affect_other_records():
    # The corruption is synthetic.
    frames = make_frames()
    bit_flipped = frames[2][:-9] + bytes([frames[2][-9] ^ 1]) + frames[2][-8:]
    for corrupt_frame in (bit_flipped, frames[2][:20]):
        assert read_record_ids([*frames[:2], corrupt_frame, *frames[3:]]) == [
            0,
            None,
            2,
            3,
        ]
    assert read_record_ids([*frames[:4], frames[4][:-1]]) == [0, 1, 2, None]
    assert read_record_ids(frames[1:]) == [None] * 4
    assert read_record_ids(
        [zstandard.compress(bytes(10**7)), zstandard.compress(record(1))]
    ) == [None, 1]


@pytest.mark.parametrize(
    "old, new, fault",
    [
        (b"WARC/1.0", b"WARC/9.0", "unknown version"),
        (b"WARC-Type: resource", b"WARC-Type resource", "malformed header line"),
        (b"2024-05-06T", b"yesterday", "warc-date"),
        (b"warc-record-id", b"other", "warc-record-id"),
        (b"Content-Length: ", b"Content-Length: -", "malformed content-length"),
        (b"Content-Length: ", b"Content-Length: 1", "wrong content-length"),
        (b".\r\n\r\n", b".\r\n\r\n" + record(2), "wrong content-length"),
        (b".\r\n\r\n", b"!\r\n\r\n", "wrong warc-block-digest"),
    ],
)
def test_decode_record_validates_headers_lengths_and_digests(old, new, fault):
    with pytest.raises(CorruptRecordError, match=fault):
        decode_record(record(1).replace(old, new))
