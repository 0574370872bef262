"""Bit-plane and byte-plane compression for blocks of 32-bit ids."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import zstandard

ID_TYPE = np.dtype("<u4")
PLANE_BITS = (1, 8)


class PlaneCodec:
    """Transposes a block so that each plane holds the same bit or byte of every id.

    Entropy varies widely between planes: high-order planes are nearly constant and low-order planes
    nearly random. Each is compressed separately with Zstandard, least significant first.
    """

    def __init__(self, plane_bits: int, level: int = 1):
        self._in_bits = plane_bits == 1
        self._compress = zstandard.ZstdCompressor(level, write_checksum=True).compress
        self._decompress = zstandard.ZstdDecompressor().decompress

    def pack(self, ids: np.ndarray) -> list[bytes]:
        columns = ids.astype(ID_TYPE).view(np.uint8).reshape(-1, ID_TYPE.itemsize)
        if self._in_bits:
            columns = np.packbits(
                np.unpackbits(columns, axis=1, bitorder="little"),
                axis=0,
                bitorder="little",
            )
        return [
            self._compress(plane.tobytes()) for plane in np.ascontiguousarray(columns.T)
        ]

    def unpack(self, planes: Sequence[bytes], n_ids: int) -> np.ndarray:
        columns = np.column_stack(
            [np.frombuffer(self._decompress(plane), np.uint8) for plane in planes]
        )
        if self._in_bits:
            bits = np.unpackbits(columns, axis=0, count=n_ids, bitorder="little")
            columns = np.packbits(bits, axis=1, bitorder="little")
        return columns.ravel().view(ID_TYPE)
