"""Decompress landed files and decode their bytes to text, including JSON encoded as UTF-16 or UTF-32."""

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    concat,
    decode,
    lit,
    make_valid_utf8,
    substring,
    unhex,
    when,
)

# Placeholder content for a file that cannot be read. Both feeds turn it into a single unreadable row.
REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"

# A ``select`` of ``decode_file_text`` built under this config replaces malformed UTF-16 and UTF-32 instead of failing,
# even after the config is reset.
LENIENT_DECODING_CONF = {"spark.sql.legacy.codingErrorAction": "true"}

# Arrow codec for each file extension. The gzip codec also reads zlib streams.
_CODECS = {"gz": "gzip", "deflate": "gzip", "bz2": "bz2", "zst": "zstd"}
_CHUNK_BYTES = 2**20


def is_compressed(file_name: Column) -> Column:
    """Check whether a file has a supported compression extension."""
    return file_name.rlike(rf"(?i)\.(?:{'|'.join(_CODECS)})\z")


def unpacked(file_name: Column, data: Column, max_bytes: int) -> Column:
    """Decompress a file, returning ``REPLACEMENT_CHAR`` as bytes if it is corrupt or expands beyond ``max_bytes``.

    This runs in Python because Spark's built-in codecs fail the whole batch on a corrupt file. The helper is a nested
    function so it is serialized with the task.
    """

    def decompress(name: str, data: bytes) -> bytes:
        stream = pa.CompressedInputStream(
            pa.BufferReader(data), _CODECS[name.rpartition(".")[2].lower()]
        )
        decompressed = bytearray()
        try:
            while len(decompressed) <= max_bytes and (
                chunk := stream.read(_CHUNK_BYTES)
            ):
                decompressed += chunk
        except OSError:
            return REPLACEMENT_CHAR.encode()
        return (
            decompressed
            if len(decompressed) <= max_bytes
            else REPLACEMENT_CHAR.encode()
        )

    @arrow_udf("binary")
    def decompress_udf(names: pa.Array, contents: pa.Array) -> pa.Array:
        return pa.array(
            map(decompress, names.to_pylist(), contents.to_pylist()), pa.binary()
        )

    return decompress_udf(file_name, data)


def decode_file_text(data: Column, is_json: bool) -> Column:
    """Decode a file's uncompressed bytes to text, replacing invalid byte sequences.

    JSON starts with ASCII or a byte-order mark, so its encoding can be detected from the first four bytes.
    """
    utf8_text = make_valid_utf8(data.cast("string"))
    if not is_json:
        return utf8_text
    prefix_hex = F.hex(substring(data, 1, 4))
    return (
        when(prefix_hex.rlike("^(0000|FFFE0000)"), decode(data, "UTF-32"))
        .when(
            prefix_hex.like("__000000"),
            decode(concat(unhex(lit("FFFE0000")), data), "UTF-32"),
        )
        .when(prefix_hex.rlike("^(00|FEFF|FFFE)"), decode(data, "UTF-16"))
        .when(prefix_hex.like("__00%"), decode(data, "UTF-16LE"))
        .otherwise(utf8_text)
    )
