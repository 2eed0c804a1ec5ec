"""Token file format: ids bit-packed at a fixed width, in independently readable blocks.

All numbers are little-endian. A file contains, in order:

1. a header: the signature ``KHIDS1\\0\\0``, bits per id, ids per block, document count, id count (8 bytes each);
2. one record per document: its id, a null flag for the id, and its exclusive end token offset (8, 1 and 8 bytes);
3. the byte offset of each block in the file, followed by the end offset of the last block (8 bytes each);
4. the blocks. Id ``i`` of a block starts at bit ``i * bits``, counted from the lowest bit of the first byte.
"""

import struct
from typing import BinaryIO

import numpy as np

IDS_PER_BLOCK = 4096
DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("no_id", "?"), ("end", "<i8")])

_SIGNATURE = b"KHIDS1\0\0"
_HEADER_FORMAT = "<8sQQQQ"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_OFFSET_DTYPE = np.dtype("<i8")
_LANES = 8


def required_bits(max_id: int) -> int:
    """Return the minimum bit width needed to store ids up to ``max_id``."""
    return max(1, max_id.bit_length())


def pack_bits(ids: np.ndarray, bits: int) -> bytes:
    """Pack ``ids`` at ``bits`` bits each. Eight ids fill whole bytes, so packing is vectorized over eight lanes."""
    if not 1 <= bits <= 32 or int(ids.max(initial=0)) >> bits:
        raise ValueError(
            f"the ids don't fit into {bits} bits, or that isn't between 1 and 32"
        )
    packed = np.zeros((-(-len(ids) // _LANES), bits), np.uint8)
    for lane in range(_LANES):
        byte_offset, shift = divmod(lane * bits, 8)
        values = ids[lane::_LANES].astype(np.uint64) << shift
        for byte in range(-(-(shift + bits) // 8)):
            packed[: len(values), byte_offset + byte] |= (values >> 8 * byte).astype(
                np.uint8
            )
    return packed.ravel()[: -(-len(ids) * bits // 8)].tobytes()


def unpack_bits(packed: bytes, bits: int, count: int) -> np.ndarray:
    """Unpack the first ``count`` ids from the output of :func:`pack_bits`."""
    num_groups = -(-count // _LANES)
    padded = packed.ljust(num_groups * bits + bits + 8, b"\0")
    ids = np.empty((num_groups, _LANES), np.uint32)
    for lane in range(_LANES):
        byte_offset, shift = divmod(lane * bits, 8)
        ids[:, lane] = (
            np.ndarray(num_groups, "<u8", padded, byte_offset, bits) >> shift
        ) & ((1 << bits) - 1)
    return ids.ravel()[:count]


def write_token_file(
    stream: BinaryIO, documents: np.ndarray, ids: np.ndarray, bits: int
) -> None:
    """Write ``ids`` and their ``documents`` (an array of ``DOCUMENT_DTYPE``) to ``stream`` as a token file."""
    packed = pack_bits(ids, bits)
    num_blocks = -(-len(ids) // IDS_PER_BLOCK)
    data_offset = (
        _HEADER_BYTES + documents.nbytes + (num_blocks + 1) * _OFFSET_DTYPE.itemsize
    )
    offsets = data_offset + np.minimum(
        np.arange(num_blocks + 1) * (IDS_PER_BLOCK * bits // 8), len(packed)
    )
    header = struct.pack(
        _HEADER_FORMAT, _SIGNATURE, bits, IDS_PER_BLOCK, len(documents), len(ids)
    )
    for section in (
        header,
        documents.tobytes(),
        offsets.astype(_OFFSET_DTYPE).tobytes(),
        packed,
    ):
        stream.write(section)


class TokenFile:
    """Random-access reader for a token file in a seekable ``stream``. Depends only on NumPy."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        signature, self.bits, self._block_ids, num_docs, self.n_ids = struct.unpack(
            _HEADER_FORMAT, self._take(_HEADER_BYTES)
        )
        if signature != _SIGNATURE:
            raise ValueError("this is not a token file")
        self.documents = np.frombuffer(
            self._take(num_docs * DOCUMENT_DTYPE.itemsize), DOCUMENT_DTYPE
        )
        num_blocks = -(-self.n_ids // self._block_ids)
        self._offsets = np.frombuffer(
            self._take((num_blocks + 1) * _OFFSET_DTYPE.itemsize), _OFFSET_DTYPE
        )

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the ids in the range ``[start, end)``, reading only the blocks that contain them."""
        if not 0 <= start <= end <= self.n_ids:
            raise IndexError(
                f"{start}..{end} is not within the file's {self.n_ids} ids"
            )
        first_block, skip_count = divmod(start, self._block_ids)
        start_byte, end_byte = self._offsets[
            [first_block, -(-end // self._block_ids)]
        ].tolist()
        self._stream.seek(start_byte)
        return unpack_bits(
            self._take(end_byte - start_byte), self.bits, skip_count + end - start
        )[skip_count:]

    def document(self, index: int) -> np.ndarray:
        """Return the token ids of the document at the zero-based ``index``."""
        end_offsets = self.documents["end"]
        return self.ids(
            int(end_offsets[index - 1]) if index else 0, int(end_offsets[index])
        )

    def _take(self, size: int) -> bytes:
        data = self._stream.read(size)
        if len(data) < size:
            raise ValueError("the token file is cut short")
        return data
