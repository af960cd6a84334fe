"""Reader and writer for the Zstandard seekable format: independent frames followed by a seek table of their sizes.

The seek table is stored in a skippable frame, so any Zstandard decoder can read the file sequentially.
"""

import struct
from itertools import accumulate
from typing import BinaryIO

import xxhash
import zstandard

# The format's magic numbers, and the descriptor flag indicating that entries include a checksum.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80

_HEADER = "<II"
_ENTRY = "<III"
_FOOTER = "<IBI"


class CorruptBundleError(ValueError):
    """Raised when a file is truncated or was modified after it was written."""


class SeekableWriter:
    """Groups records into frames of about ``frame_bytes``. No record spans two frames."""

    def __init__(self, stream: BinaryIO, frame_bytes: int, level: int = 3):
        self.written = 0
        self._stream = stream
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(level)
        self._frame = bytearray()
        self._entries: list[bytes] = []

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and its offset in the decompressed frame."""
        location = len(self._entries), len(self._frame)
        self._frame += record
        if len(self._frame) >= self._frame_bytes:
            self._end_frame()
        return location

    def finish(self) -> None:
        """Flush the last frame and append the seek table."""
        if self._frame:
            self._end_frame()
        table = b"".join(self._entries) + struct.pack(
            _FOOTER, len(self._entries), _CHECKSUM_FLAG, _SEEKABLE_MAGIC
        )
        self._stream.write(struct.pack(_HEADER, _SKIPPABLE_MAGIC, len(table)) + table)

    def _end_frame(self) -> None:
        compressed = self._compressor.compress(self._frame)
        self._stream.write(compressed)
        self.written += len(compressed)
        self._entries.append(
            struct.pack(
                _ENTRY, len(compressed), len(self._frame), _checksum(self._frame)
            )
        )
        self._frame.clear()


class SeekableReader:
    """Provides random access to a file's frames, loading only the seek table up front."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        table_end = stream.seek(0, 2) - struct.calcsize(_FOOTER)
        n_frames, descriptor, magic = struct.unpack(
            _FOOTER, self._read(table_end, struct.calcsize(_FOOTER))
        )
        if (magic, descriptor) != (_SEEKABLE_MAGIC, _CHECKSUM_FLAG):
            raise CorruptBundleError(
                "the file does not end with a seek table with checksums"
            )
        table_bytes = n_frames * struct.calcsize(_ENTRY)
        self._entries = list(
            struct.iter_unpack(_ENTRY, self._read(table_end - table_bytes, table_bytes))
        )
        self._starts = list(
            accumulate((entry[0] for entry in self._entries), initial=0)
        )

    def __len__(self) -> int:
        return len(self._entries)

    def frame(self, index: int) -> bytes:
        """Return a frame's decompressed content after verifying its checksum."""
        compressed_size, decompressed_size, checksum = self._entries[index]
        try:
            content = zstandard.decompress(
                self._read(self._starts[index], compressed_size), decompressed_size
            )
        except zstandard.ZstdError as error:
            raise CorruptBundleError(f"frame {index} cannot be decompressed") from error
        if _checksum(content) != checksum:
            raise CorruptBundleError(f"frame {index} fails its checksum")
        return content

    def _read(self, offset: int, size: int) -> bytes:
        if offset < 0:
            raise CorruptBundleError("the file is too short for its seek table")
        self._stream.seek(offset)
        return self._stream.read(size)


def _checksum(content: bytes | bytearray) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF
