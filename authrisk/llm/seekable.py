"""The Zstandard seekable format: independent frames followed by a seek table that standard decoders skip."""

import struct
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
import zstandard

# Magic numbers for the skippable frame that holds the seek table, and for the table's footer.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1

# Header: magic, skippable frame size. Entry: compressed size, decompressed size. Footer: frame count, flags, magic.
_HEADER, _ENTRY, _FOOTER = "<II", "<II", "<IBI"
_HEADER_BYTES, _ENTRY_BYTES, _FOOTER_BYTES = map(
    struct.calcsize, (_HEADER, _ENTRY, _FOOTER)
)


def compress_frame(content: bytes, level: int) -> bytes:
    """Compress `content` into one independent frame with a content checksum."""
    return zstandard.ZstdCompressor(level=level, write_checksum=True).compress(content)


def build_seek_table(frame_sizes: list[tuple[int, int]]) -> bytes:
    """Build the seek table that follows the last frame from each frame's (compressed, decompressed) size."""
    entries = b"".join(struct.pack(_ENTRY, *entry) for entry in frame_sizes)
    table = entries + struct.pack(_FOOTER, len(frame_sizes), 0, SEEKABLE_MAGIC)
    return struct.pack(_HEADER, SKIPPABLE_MAGIC, len(table)) + table


@dataclass(frozen=True)
class SeekableFile:
    """An open seekable file, with the start offset of each frame and the end offset of the last one."""

    file: pa.NativeFile
    offsets: list[int]

    @classmethod
    def of(cls, file: pa.NativeFile) -> "SeekableFile":
        """Read the seek table at the end of `file`. Raises `ValueError` if it is missing or does not match the file."""
        footer_offset = file.size() - _FOOTER_BYTES
        if footer_offset < _HEADER_BYTES:
            raise ValueError("the file is too short for a seek table")
        n_frames, flags, magic = struct.unpack(
            _FOOTER, file.read_at(_FOOTER_BYTES, footer_offset)
        )
        entries_offset = footer_offset - n_frames * _ENTRY_BYTES
        if (flags, magic) != (0, SEEKABLE_MAGIC) or entries_offset < _HEADER_BYTES:
            raise ValueError("the file does not end in a seek table")
        entries = struct.iter_unpack(
            _ENTRY, file.read_at(footer_offset - entries_offset, entries_offset)
        )
        offsets = list(
            accumulate((compressed_size for compressed_size, _ in entries), initial=0)
        )
        if offsets[-1] != entries_offset - _HEADER_BYTES:
            raise ValueError("the seek table does not fit the file")
        return cls(file, offsets)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def frame(self, index: int) -> bytes:
        """Read and decompress only the frame at `index`."""
        start, end = self.offsets[index : index + 2]
        return zstandard.decompress(self.file.read_at(end - start, start))
