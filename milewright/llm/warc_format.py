"""Encode and decode WARC 1.1 records and the Zstandard framing that the IIPC specifies for ``.warc.zst`` archives.

An archive may start with a skippable frame containing a dictionary, which may itself be compressed. Each record that
follows is one Zstandard frame compressed with that dictionary. Other skippable frames are extensions.
"""

import base64
import hashlib
import re
import struct
from collections.abc import Iterable, Iterator, Mapping
from itertools import chain
from typing import BinaryIO, NamedTuple

import zstandard

# Magic numbers at the start of a frame, as four little-endian bytes.
_DICTIONARY_MAGIC = struct.pack("<I", 0x184D2A5D)
_SKIPPABLE_MAGICS = {struct.pack("<I", 0x184D2A50 + variant) for variant in range(16)}
_FRAME_MAGIC = zstandard.FRAME_HEADER

_BLANK_LINE = b"\r\n\r\n"
_FIELD = re.compile(r"([!#$%&'*+.^_`|~0-9A-Za-z-]+):([^\r\n]*)")
# Required header fields and the pattern each value must match.
_MANDATORY_FIELDS = {
    "warc-type": re.compile(r"\S+"),
    "warc-record-id": re.compile(r"<\S+:\S+>"),
    "warc-date": re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?"),
    "content-length": re.compile(r"[0-9]{1,18}"),
}

_DICTIONARY_BYTES = 2**16
_SAMPLE_BYTES = 2**21
_READ_BYTES = 2**12


class CorruptRecordError(ValueError):
    """Raised when a frame does not contain exactly one valid record."""


class Record(NamedTuple):
    """A parsed WARC record, with lowercased field names and the block split into optional HTTP header and payload."""

    fields: dict[str, str]
    http_header: bytes | None
    payload: bytes


def sha1_base32(data: bytes) -> str:
    """Return the Base32-encoded SHA-1 hash, the conventional WARC payload digest."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def encode_record(fields: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a WARC record, adding the ``Content-Length`` field."""
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items()),
        f"Content-Length: {len(block)}",
    ]
    return b"".join(["\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE])


def decode_record(data: bytes) -> Record:
    """Parse one record and validate its version, header fields, content length, terminator and digests."""
    header, _, body = data.partition(_BLANK_LINE)
    version, *lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split(
        "\r\n"
    )
    if version not in ("WARC/1.0", "WARC/1.1"):
        raise CorruptRecordError("unknown version")
    if not all(matches := [_FIELD.fullmatch(line) for line in lines]):
        raise CorruptRecordError("malformed header line")
    fields = {match[1].lower(): match[2].strip(" \t") for match in matches}
    for name, pattern in _MANDATORY_FIELDS.items():
        if not pattern.fullmatch(fields.get(name, "")):
            raise CorruptRecordError(f"missing or malformed {name}")
    length = int(fields["content-length"])
    if body[length:] != _BLANK_LINE:
        raise CorruptRecordError("wrong content-length")
    record = Record(fields, None, body[:length])
    _check_digest(record, "warc-block-digest")
    if fields.get("content-type", "").lower().startswith("application/http"):
        http_header, _, payload = record.payload.partition(_BLANK_LINE)
        record = Record(fields, http_header, payload)
    if fields["warc-type"] != "revisit" and not fields.keys() & {
        "warc-truncated",
        "warc-segment-number",
    }:
        _check_digest(record, "warc-payload-digest")
    return record


def write_archive(records: Iterable[bytes], out: BinaryIO) -> None:
    """Write a compression dictionary trained on the first records, followed by one frame per record.

    The dictionary is omitted if there are too few records to train it.
    """
    records = iter(records)
    sample = []
    sampled_bytes = 0
    while sampled_bytes < _SAMPLE_BYTES and (record := next(records, None)):
        sample.append(record)
        sampled_bytes += len(record)
    try:
        dictionary = zstandard.train_dictionary(_DICTIONARY_BYTES, sample, k=200, d=8)
        compressed_dict = zstandard.ZstdCompressor(write_checksum=True).compress(
            dictionary.as_bytes()
        )
        out.write(
            _DICTIONARY_MAGIC
            + struct.pack("<I", len(compressed_dict))
            + compressed_dict
        )
    except zstandard.ZstdError:
        dictionary = None
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    for record in chain(sample, records):
        out.write(compressor.compress(record))


def read_archive(
    archive: BinaryIO, max_record_bytes: int
) -> Iterator[tuple[int, int, Record | CorruptRecordError]]:
    """Yield each frame's offset, length and record or error. After a corrupt frame, resume at the next one."""
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    while magic := archive.read(4):
        try:
            if magic not in _SKIPPABLE_MAGICS:
                data = _read_frame(archive, magic, decompressor, max_record_bytes)
                yield offset, archive.tell() - offset, _try_decode_record(data)
            elif (
                content := _read_skippable_frame(archive, max_record_bytes)
            ) and magic == _DICTIONARY_MAGIC:
                decompressor = _build_decompressor(content)
        except (CorruptRecordError, zstandard.ZstdError) as error:
            _seek_next_frame(archive, offset + 1)
            yield offset, archive.tell() - offset, CorruptRecordError(str(error))
        offset = archive.tell()


def _try_decode_record(data: bytes) -> Record | CorruptRecordError:
    try:
        return decode_record(data)
    except CorruptRecordError as error:
        return error


def _check_digest(record: Record, name: str) -> None:
    algorithm, _, expected = record.fields.get(name, "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, record.payload).digest()
        if expected.rstrip("=") not in (
            digest.hex(),
            base64.b32encode(digest).decode().lower().rstrip("="),
        ):
            raise CorruptRecordError(f"wrong {name}")


def _read_skippable_frame(archive: BinaryIO, max_bytes: int) -> bytes:
    size = int.from_bytes(size_field := archive.read(4), "little")
    if (
        len(size_field) < 4
        or size > max_bytes
        or len(content := archive.read(size)) < size
    ):
        raise CorruptRecordError("cut or oversized skippable frame")
    return content


def _build_decompressor(dictionary: bytes) -> zstandard.ZstdDecompressor:
    if dictionary.startswith(_FRAME_MAGIC):
        dictionary = zstandard.ZstdDecompressor().decompressobj().decompress(dictionary)
    return zstandard.ZstdDecompressor(
        dict_data=zstandard.ZstdCompressionDict(dictionary)
    )


def _read_frame(
    archive: BinaryIO,
    magic: bytes,
    decompressor: zstandard.ZstdDecompressor,
    max_bytes: int,
) -> bytes:
    """Decompress the frame whose magic number was just read, leaving the stream positioned at the end of the frame."""
    if magic != _FRAME_MAGIC:
        raise CorruptRecordError("not a Zstandard frame")
    decoder = decompressor.decompressobj()
    data = bytearray(decoder.decompress(magic))
    while not decoder.eof:
        if not (chunk := archive.read(_READ_BYTES)):
            raise CorruptRecordError("cut frame")
        data += decoder.decompress(chunk)
        if len(data) > max_bytes:
            raise CorruptRecordError("oversized record")
    archive.seek(archive.tell() - len(decoder.unused_data))
    return bytes(data)


def _seek_next_frame(archive: BinaryIO, start: int) -> None:
    archive.seek(start)
    window = b""
    while chunk := archive.read(_READ_BYTES):
        window = window[-3:] + chunk
        if (magic_idx := window.find(_FRAME_MAGIC)) >= 0:
            archive.seek(archive.tell() - len(window) + magic_idx)
            return
