"""Pack arrays into one compressed binary value to cut shuffle size to a few bytes per n-gram."""

from __future__ import annotations

import io

import numpy as np
import pyarrow as pa


def pack_arrays(*arrays: np.ndarray) -> bytes:
    """Serialize arrays, compressing byte planes separately because their distributions differ."""
    buffer, codec = io.BytesIO(), pa.Codec("zstd")
    for values in arrays:
        buffer.write(len(values).to_bytes(4))
        planes = (
            np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
        )
        for plane in np.ascontiguousarray(planes):
            compressed = codec.compress(plane, asbytes=True)
            buffer.write(len(compressed).to_bytes(4) + compressed)
    return buffer.getvalue()


def unpack_arrays(packed: bytes, *dtypes: type) -> list[np.ndarray]:
    """Deserialize the output of `pack_arrays`, given the dtype of each array."""
    buffer = io.BytesIO(packed)
    codec = pa.Codec("zstd")
    arrays = []
    for dtype in map(np.dtype, dtypes):
        length = int.from_bytes(buffer.read(4))
        values = np.empty((length, dtype.itemsize), np.uint8)
        for plane in values.T:
            compressed = buffer.read(int.from_bytes(buffer.read(4)))
            plane[:] = np.frombuffer(codec.decompress(compressed, length), np.uint8)
        arrays.append(values.view(dtype).ravel())
    return arrays
