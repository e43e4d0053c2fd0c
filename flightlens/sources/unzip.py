"""Decompresses zip archives inside Spark tasks, because Spark has no zip codec.

This module is shipped to the executors with each job and imports nothing from the rest of the package.
"""

import io
import lzma
import posixpath
import struct
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa

# Columns that replace `zip_bytes`. `text` holds whole lines joined by LF, numbered from `first_line_no`.
BLOCK_FIELDS = (
    pa.field("status", pa.string()),
    pa.field("header_line", pa.string()),
    pa.field("first_line_no", pa.int64()),
    pa.field("text", pa.string()),
)

# Exceptions that `zipfile` raises for corrupt, encrypted or unsupported archives.
_DAMAGE = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def _decode(lines: bytes) -> str:
    return (
        lines.replace(b"\r\n", b"\n")
        .removesuffix(b"\n")
        .decode("utf-8", errors="replace")
    )


def _iter_blocks(
    file_path: str, zip_bytes: bytes | None, block_bytes: int
) -> Iterator[dict]:
    """Yield the text blocks of an archive, or a single block without text if it has no readable data lines."""
    member_name = posixpath.splitext(posixpath.basename(file_path))[0] + ".csv"
    # The checksum is only verified at EOF, and no line of a corrupt member may be emitted. Until then, buffer
    # the blocks with LZ4, which is many times faster to decompress than reading the member a second time.
    buffered_blocks = []
    try:
        with zipfile.ZipFile(io.BytesIO(zip_bytes or b"")).open(member_name) as member:
            common_fields = {"status": "ok", "header_line": _decode(member.readline())}
            while block := member.read(block_bytes) + member.readline():
                buffered_blocks.append(
                    (pa.compress(block, "lz4", asbytes=True), len(block))
                )
    except KeyError:
        yield {"status": "no_member"}
        return
    except _DAMAGE:
        yield {"status": "corrupt"}
        return

    line_no = 0
    for compressed_block, uncompressed_size in buffered_blocks:
        text = _decode(
            pa.decompress(compressed_block, uncompressed_size, "lz4", asbytes=True)
        )
        yield common_fields | {"first_line_no": line_no, "text": text}
        line_no += text.count("\n") + 1
    if not buffered_blocks:
        yield common_fields


def inflate(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Decompress batches of archives into batches of blocks, holding about one uncompressed block at a time."""
    for batch in batches:
        metadata_batch = batch.drop_columns("zip_bytes")
        schema = pa.schema([*metadata_batch.schema, *BLOCK_FIELDS])
        rows, buffered_size = [], 0
        for metadata, zip_bytes in zip(metadata_batch.to_pylist(), batch["zip_bytes"]):
            for block in _iter_blocks(
                metadata["file_path"], zip_bytes.as_py(), block_bytes
            ):
                rows.append(metadata | block)
                buffered_size += len(block.get("text", ""))
                if buffered_size >= block_bytes:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)
