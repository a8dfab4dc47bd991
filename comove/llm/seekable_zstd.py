"""Zstandard's seekable format: independent frames, followed by a skippable frame that lists their sizes.

Any Zstandard decoder can read these files sequentially. The seek table allows random access to individual frames.
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa
import zstandard

from comove.llm.ragged import lengths_to_offsets

# Magic numbers from the format specification.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1

_UINT32_PAIR_FORMAT = "<II"
# Footer fields: frame count, flags and magic number.
_FOOTER_FORMAT = "<IBI"
_CHECKSUM_FLAG = 0x80


class SeekableWriter:
    def __init__(self, stream: pa.NativeFile, level: int):
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._entries = []

    def add_frame(self, content: bytes) -> int:
        """Compress and write one frame, and return its index."""
        frame = self._compressor.compress(content)
        self._stream.write(frame)
        self._entries.append(struct.pack(_UINT32_PAIR_FORMAT, len(frame), len(content)))
        return len(self._entries) - 1

    def add_seek_table(self) -> None:
        seek_table = b"".join(self._entries) + struct.pack(
            _FOOTER_FORMAT, len(self._entries), 0, SEEKABLE_MAGIC
        )
        self._stream.write(
            struct.pack(_UINT32_PAIR_FORMAT, SKIPPABLE_MAGIC, len(seek_table))
            + seek_table
        )


class SeekableReader:
    def __init__(self, stream: pa.NativeFile):
        footer_size = struct.calcsize(_FOOTER_FORMAT)
        footer_offset = stream.size() - footer_size
        n_frames, flags, magic = (
            struct.unpack(_FOOTER_FORMAT, stream.read_at(footer_size, footer_offset))
            if footer_offset >= 0
            else (0, 0, None)
        )
        if magic != SEEKABLE_MAGIC:
            raise ValueError("The file is cut off, or has no seek table.")
        n_fields = 3 if flags & _CHECKSUM_FLAG else 2
        seek_table = stream.read_at(
            4 * n_fields * n_frames, footer_offset - 4 * n_fields * n_frames
        )
        self._starts = lengths_to_offsets(np.frombuffer(seek_table, "<u4")[::n_fields])
        self._stream = stream
        self._decompressor = zstandard.ZstdDecompressor()

    def __len__(self) -> int:
        return len(self._starts) - 1

    def frame(self, index: int) -> bytes:
        start, end = self._starts[index : index + 2]
        return self._decompressor.decompress(self._stream.read_at(end - start, start))
