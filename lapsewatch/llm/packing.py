"""Compact serialisation of small-integer columns, so millions of values can be shuffled as one binary value."""

from collections.abc import Sequence

import numpy as np
import zstandard


def pack_columns(columns: Sequence[np.ndarray]) -> bytes:
    """Serialise equal-length integer columns by zigzag-encoding them and compressing each byte plane separately."""
    columns = [(column << 1 ^ column >> 63).view(np.uint64) for column in columns]
    widths = [
        max(1, (int(column.max(initial=0)).bit_length() + 7) // 8) for column in columns
    ]
    compressor = zstandard.ZstdCompressor(level=1).compressobj()
    parts = [bytes([len(widths), *widths])]
    for column, width in zip(columns, widths):
        for plane in (
            column.astype("<u8", copy=False).view(np.uint8).reshape(-1, 8).T[:width]
        ):
            parts.append(compressor.compress(plane.copy()))
            parts.append(compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*parts, compressor.flush()])


def unpack_columns(packed: bytes) -> list[np.ndarray]:
    """Deserialise the output of ``pack_columns``."""
    widths = packed[1 : 1 + packed[0]]
    payload = packed[1 + packed[0] :]
    decompressed = zstandard.ZstdDecompressor().decompressobj().decompress(payload)
    planes = np.frombuffer(decompressed, np.uint8).reshape(sum(widths), -1)
    value_bytes = np.zeros((len(widths), planes.shape[1], 8), np.uint8)
    for plane, (col_idx, byte_idx) in zip(
        planes, ((i, j) for i, width in enumerate(widths) for j in range(width))
    ):
        value_bytes[col_idx, :, byte_idx] = plane
    columns = value_bytes.view("<u8")[:, :, 0]
    return [(column >> 1 ^ -(column & 1)).view(np.int64) for column in columns]


def pack_matrix(matrix: np.ndarray) -> bytes:
    """Serialise a matrix with a few long rows of large but frequently repeated 64-bit integers, such as hashes."""
    return bytes([len(matrix)]) + zstandard.compress(matrix.tobytes(), level=-3)


def unpack_matrix(packed: bytes) -> np.ndarray:
    """Deserialise the output of ``pack_matrix``."""
    return np.frombuffer(zstandard.decompress(packed[1:]), np.int64).reshape(
        packed[0], -1
    )
