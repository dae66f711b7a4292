"""Arrays packed into single values, so that tasks exchange few rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def pack(x: np.ndarray) -> bytes:
    """Integers or floats of 64 bits, with their like bytes together, compressed."""
    x = np.ascontiguousarray(x, np.float64 if np.asarray(x).dtype.kind == "f" else np.int64)
    return len(x).to_bytes(8, "little") + pa.Codec("zstd", 1).compress(x.view(np.uint8).reshape(-1, 8).T.tobytes(), asbytes=True)


def unpack(x: bytes, kind: type = np.int64) -> np.ndarray:
    n = int.from_bytes(x[:8], "little")
    planes = np.frombuffer(pa.Codec("zstd").decompress(x[8:], 8 * n, asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, n).T).view(kind).ravel()


def unpack_all(column: pa.ChunkedArray, kind: type = np.int64) -> np.ndarray:
    """The arrays of all rows, one after the other."""
    return np.concatenate([np.zeros(0, kind), *(unpack(x.as_py(), kind) for x in column)])
