"""Compact binary serialization for the arrays that tasks exchange through Spark's shuffle.

One row per word would make the shuffle several times larger than the corpus. Instead, all data
sent from one text block to one shard is serialized as a single value.
"""

import struct

import numpy as np
import pyarrow as pa
import zstandard

from probelake.llm.arrays import byte_lengths, sizes_to_offsets

# Per-array header: length, bytes stored per value, whether the array is delta-encoded (used for
# sorted arrays), and if so its first value.
_HEADER_FORMAT = "<QB?q"


def pack(*arrays: np.ndarray) -> bytes:
    """Serialize integer arrays as zstd-compressed byte planes, delta-encoding sorted arrays."""
    compressor = zstandard.ZstdCompressor(level=1).compressobj()
    chunks = []
    for array in arrays:
        values = np.ascontiguousarray(array, "<i8")
        base = 0
        if is_sorted := len(values) > 0 and (values[1:] >= values[:-1]).all():
            values, base = np.diff(values, prepend=values[0]), values[0]
        width = (int(values.view("<u8").max(initial=0)).bit_length() + 7) // 8
        chunks.append(
            compressor.compress(
                struct.pack(_HEADER_FORMAT, len(values), width, is_sorted, base)
            )
        )
        for plane in values.view(np.uint8).reshape(-1, 8).T[:width]:
            chunks.append(compressor.compress(plane.tobytes()))
            chunks.append(compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*chunks, compressor.flush()])


def unpack(payload: bytes) -> list[np.ndarray]:
    """Deserialize the output of `pack` into int64 arrays."""
    data = zstandard.ZstdDecompressor().decompressobj().decompress(payload)
    arrays, offset = [], 0
    while offset < len(data):
        length, width, is_sorted, base = struct.unpack_from(
            _HEADER_FORMAT, data, offset
        )
        offset += struct.calcsize(_HEADER_FORMAT)
        values = np.zeros(length, "<i8")
        for plane in values.view(np.uint8).reshape(-1, 8).T[:width]:
            plane[:] = np.frombuffer(data, np.uint8, length, offset)
            offset += length
        arrays.append(base + values.cumsum() if is_sorted else values)
    return arrays


def pack_texts(texts: pa.Array) -> bytes:
    """Serialize and compress an array of non-null strings."""
    content = "".join(texts.to_numpy(zero_copy_only=False)).encode()
    return pack(byte_lengths(texts), np.frombuffer(content, np.uint8))


def texts_from_arrays(lengths: np.ndarray, content: np.ndarray) -> pa.Array:
    """Rebuild a string array from the two arrays unpacked from a `pack_texts` payload."""
    buffers = map(pa.py_buffer, (sizes_to_offsets(lengths), content.astype(np.uint8)))
    return pa.LargeStringArray.from_buffers(len(lengths), *buffers)
