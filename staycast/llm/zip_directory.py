"""Read the central directory of a ZIP file, including ZIP64 extensions, using byte-range reads."""

import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa

STORED, DEFLATED = 0, 8
READ_BYTES = 1 << 20


class ArchiveError(ValueError):
    """Raised when an archive or record cannot be read."""


@dataclass(frozen=True)
class _RecordFormat:
    signature: bytes
    layout: str

    @property
    def size(self) -> int:
        return struct.calcsize(self.layout)

    def parse(self, data: bytes, offset: int) -> tuple[int, ...]:
        if not data.startswith(self.signature, offset) or offset + self.size > len(
            data
        ):
            raise ArchiveError(f"a record {self.signature.hex()} is missing or cut off")
        return struct.unpack_from(self.layout, data, offset)[1:]

    def read(self, file: pa.NativeFile, offset: int) -> tuple[int, ...]:
        return self.parse(file.read_at(self.size, min(offset, file.size())), 0)


# Signatures and struct layouts of the ZIP records. Fields the reader does not need are skipped as padding.
_EOCD = _RecordFormat(b"PK\x05\x06", "<4sH4xHIIH")
_ZIP64_EOCD_LOCATOR = _RecordFormat(b"PK\x06\x07", "<4s4xQ4x")
_ZIP64_EOCD = _RecordFormat(b"PK\x06\x06", "<4s12xI12xQQQ")
_CENTRAL_HEADER = _RecordFormat(b"PK\x01\x02", "<4s4xHH8xIIHHH8xI")
_LOCAL_HEADER = _RecordFormat(b"PK\x03\x04", "<4s22xHH")
_ZIP64_EXTRA = 0x0001
_SEE_ZIP64 = 0xFFFFFFFF
_MAX_COMMENT = 0xFFFF
_ENCRYPTED_FLAG, _UTF8_FLAG = 0x0001, 0x0800


@dataclass(frozen=True)
class ZipMember:
    """A ZIP entry. ``start`` and ``size`` give the byte range of its raw, possibly compressed, data in the file."""

    name: str
    method: int
    start: int
    size: int


def iter_members(file: pa.NativeFile) -> Iterator[ZipMember]:
    count, size, start = _locate_directory(file)
    directory, pos = file.read_at(size, start), 0
    for _ in range(count):
        (
            flags,
            method,
            compressed_size,
            uncompressed_size,
            name_size,
            extra_size,
            comment_size,
            header_offset,
        ) = _CENTRAL_HEADER.parse(directory, pos)
        name_pos = pos + _CENTRAL_HEADER.size
        name = directory[name_pos : name_pos + name_size].decode(
            "utf-8" if flags & _UTF8_FLAG else "cp437", "replace"
        )
        extra = directory[name_pos + name_size : name_pos + name_size + extra_size]
        pos = name_pos + name_size + extra_size + comment_size
        if flags & _ENCRYPTED_FLAG:
            raise ArchiveError(f"{name} is encrypted")
        _, compressed_size, header_offset = _apply_zip64_extra(
            [uncompressed_size, compressed_size, header_offset], extra
        )
        # The name and extra field lengths in the local header may differ from those in the central directory.
        yield ZipMember(
            name,
            method,
            header_offset
            + _LOCAL_HEADER.size
            + sum(_LOCAL_HEADER.read(file, header_offset)),
            compressed_size,
        )


def iter_member_chunks(file: pa.NativeFile, member: ZipMember) -> Iterator[bytes]:
    """Yield the uncompressed content of a stored or deflated member in chunks."""
    if member.method not in (STORED, DEFLATED):
        raise ArchiveError(f"{member.name} uses compression method {member.method}")
    inflater = zlib.decompressobj(-zlib.MAX_WBITS)
    stop = member.start + member.size
    for start in range(member.start, stop, READ_BYTES):
        chunk = file.read_at(min(READ_BYTES, stop - start), start)
        yield inflater.decompress(chunk) if member.method == DEFLATED else chunk


def _locate_directory(file: pa.NativeFile) -> tuple[int, int, int]:
    """Return the central directory's entry count, size and offset, from the EOCD record whose comment ends at EOF."""
    tail_start = max(
        file.size() - _EOCD.size - _MAX_COMMENT - _ZIP64_EOCD_LOCATOR.size, 0
    )
    tail = file.read_at(file.size() - tail_start, tail_start)
    eocd_pos = tail.rfind(
        _EOCD.signature, 0, max(len(tail) - _EOCD.size + len(_EOCD.signature), 0)
    )
    while eocd_pos >= 0 and eocd_pos + _EOCD.size + _EOCD.parse(tail, eocd_pos)[
        -1
    ] != len(tail):
        eocd_pos = tail.rfind(_EOCD.signature, 0, eocd_pos)
    if eocd_pos < 0:
        raise ArchiveError("no end of central directory")
    disk, count, size, start, _ = _EOCD.parse(tail, eocd_pos)

    locator_pos = eocd_pos - _ZIP64_EOCD_LOCATOR.size
    if locator_pos >= 0 and tail.startswith(_ZIP64_EOCD_LOCATOR.signature, locator_pos):
        disk, count, size, start = _ZIP64_EOCD.read(
            file, *_ZIP64_EOCD_LOCATOR.parse(tail, locator_pos)
        )
    if disk or start + size > file.size():
        raise ArchiveError("the central directory lies outside the file")
    return count, size, start


def _apply_zip64_extra(fields: list[int], extra: bytes) -> list[int]:
    """Replace 0xFFFFFFFF sentinels in a central header's sizes and offset with the ZIP64 extra field values."""
    zip64_data = b""
    while len(extra) >= 4:
        header_id, size = struct.unpack_from("<HH", extra)
        zip64_data = extra[4 : 4 + size] if header_id == _ZIP64_EXTRA else zip64_data
        extra = extra[4 + size :]
    if len(zip64_data) < 8 * fields.count(_SEE_ZIP64):
        raise ArchiveError("a ZIP64 extra field is missing")
    values = iter(struct.unpack_from(f"<{fields.count(_SEE_ZIP64)}Q", zip64_data))
    return [next(values) if field == _SEE_ZIP64 else field for field in fields]
