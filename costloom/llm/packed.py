"""Serialize arrays to compact byte strings, so one Spark row can hold many values that stay opaque to the JVM."""

import numpy as np
import pyarrow as pa
import zstandard

from costloom.llm.texts import sizes_to_offsets, utf8_bytes

_HEADER_BYTES = 8


def pack(values: np.ndarray) -> bytes:
    """Serialize integers at the minimum byte width, grouping bytes by significance before zstd compression."""
    values = np.ascontiguousarray(values, "<i8").reshape(-1, 1)
    byte_width = int(values.view("<u8").max(initial=1)).bit_length() + 7 >> 3
    return bytes([byte_width]) + zstandard.compress(
        np.ascontiguousarray(values.view(np.uint8).T[:byte_width]).tobytes(), 1
    )


def unpack(packed: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    values = np.zeros((byte_planes.shape[1], 8), np.uint8)
    for byte_idx, plane in enumerate(byte_planes):
        values[:, byte_idx] = plane
    return values.view("<i8").ravel()


def pack_strings(strings: pa.Array) -> bytes:
    data, offsets = utf8_bytes(strings)
    packed_sizes = pack(np.diff(offsets))
    return (
        len(packed_sizes).to_bytes(_HEADER_BYTES)
        + packed_sizes
        + zstandard.compress(data.tobytes(), 1)
    )


def unpack_strings(packed: bytes) -> pa.LargeBinaryArray:
    data_start = _HEADER_BYTES + int.from_bytes(packed[:_HEADER_BYTES])
    offsets = sizes_to_offsets(unpack(packed[_HEADER_BYTES:data_start]))
    data = zstandard.decompress(packed[data_start:])
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )
