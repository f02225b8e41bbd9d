"""Golomb coding of sorted integers with a power-of-two divisor (Rice coding).

The deltas between n random values below u take about log2(u / n) + 1.5 bits each. Remainders and unary quotients
are stored in separate streams, so encoding and decoding each take only a few vectorized operations.
"""

import struct

import numpy as np

# Header fields: value count and remainder bit width.
_HEADER_FORMAT = "<IB"


def encode_sorted(values: np.ndarray) -> bytes:
    """Encode unsigned 64-bit values that are sorted in ascending order, preserving duplicates."""
    deltas = np.diff(values, prepend=np.uint64(0)).astype("<u8")
    mean_delta = int(values[-1]) // len(values) if len(values) else 0
    bit_width = max(mean_delta.bit_length() - 1, 0)
    remainders = np.unpackbits(
        deltas.view(np.uint8).reshape(-1, 8), axis=1, count=bit_width, bitorder="little"
    )
    unary_ends = np.cumsum((deltas >> bit_width).astype(np.int64) + 1)
    unary = np.zeros(unary_ends[-1] if len(unary_ends) else 0, bool)
    unary[unary_ends - 1] = True
    return (
        struct.pack(_HEADER_FORMAT, len(values), bit_width)
        + np.packbits(remainders).tobytes()
        + np.packbits(unary).tobytes()
    )


def decode_sorted(encoded: bytes) -> np.ndarray:
    count, bit_width = struct.unpack_from(_HEADER_FORMAT, encoded)
    payload = np.frombuffer(encoded, np.uint8, offset=struct.calcsize(_HEADER_FORMAT))
    remainder_bytes = -(-count * bit_width // 8)
    bits = np.zeros((count, 64), np.uint8)
    bits[:, :bit_width] = np.unpackbits(
        payload[:remainder_bytes], count=count * bit_width
    ).reshape(count, bit_width)
    remainders = np.packbits(bits, bitorder="little").view("<u8")
    quotients = (
        np.diff(
            np.flatnonzero(np.unpackbits(payload[remainder_bytes:]).view(bool)),
            prepend=-1,
        )
        - 1
    )
    return np.cumsum(
        (quotients.astype(np.uint64) << bit_width) | remainders, dtype=np.uint64
    )
