"""Compact binary serialization of arrays, and shipping the library to executors that read them."""

import io
import struct
import zipfile
from collections.abc import Iterator
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from linkrank.plans.checkpoints import get_checkpoint_dir
from linkrank.sources.filesystem import write_temp_file

# Header fields: dtype, row count, column count and uncompressed size in bytes.
_HEADER = struct.Struct("<3sqqq")

# Minimum row count at which it pays to compress each byte plane as a separate frame.
MIN_ROWS_PER_FRAME = 500

_shipped_contexts = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on the executors, once per application."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    if sc in _shipped_contexts or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module_path in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    sc.addPyFile(
        write_temp_file(spark, get_checkpoint_dir(spark), ".zip", buffer.getvalue())
    )
    _shipped_contexts.add(sc)


def pack(matrix: np.ndarray) -> bytes:
    """Compress a matrix losslessly. Bytes are grouped by significance, as these tend to be similar."""
    if matrix.itemsize == 1 or not matrix.size:
        chunks = [matrix]
    elif matrix.dtype == np.float64:
        chunks = list(_encode_deduplicated(matrix))
    else:
        chunks = [
            plane
            for column in matrix.T
            for plane in _to_byte_planes(np.ascontiguousarray(column))
        ]
    chunks = [chunk.tobytes() for chunk in chunks]
    if len(matrix) < MIN_ROWS_PER_FRAME:
        chunks = [b"".join(chunks)]
    header = _HEADER.pack(
        matrix.dtype.str.encode(), *matrix.shape, sum(map(len, chunks))
    )
    return b"".join(
        [header, *(pa.compress(chunk, "zstd", asbytes=True) for chunk in chunks)]
    )


def unpack(packed: pa.BinaryScalar) -> np.ndarray:
    """Decompress a matrix produced by :func:`pack`. The result may be read-only."""
    buffer = packed.as_buffer()
    dtype, n_rows, n_columns, n_bytes = _HEADER.unpack_from(buffer)
    dtype = np.dtype(dtype.decode())
    data = np.frombuffer(
        pa.decompress(buffer[_HEADER.size :], n_bytes, "zstd"), np.uint8
    )
    if dtype.itemsize == 1 or not n_bytes:
        return data.view(dtype).reshape(n_rows, n_columns)
    if dtype == np.float64:
        return _decode_deduplicated(data, n_rows, n_columns)
    return np.column_stack(
        [_from_byte_planes(chunk, dtype) for chunk in np.split(data, n_columns)]
    )


def _encode_deduplicated(matrix: np.ndarray) -> Iterator[np.ndarray]:
    """Yield a first-occurrence bitmask, duplicates' dictionary codes and XOR-encoded unique rows."""
    row_type = pa.binary(matrix[0].nbytes)
    buffer = pa.py_buffer(np.ascontiguousarray(matrix))
    rows = pa.Array.from_buffers(row_type, len(matrix), [None, buffer])
    codes = rows.dictionary_encode().indices.to_numpy()
    is_first = np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
    yield np.packbits(is_first)
    yield from _to_byte_planes(codes[~is_first])
    yield from _xor_encode(matrix.compress(is_first, axis=0))


def _decode_deduplicated(data: np.ndarray, n_rows: int, n_columns: int) -> np.ndarray:
    """Decode a matrix encoded by :func:`_encode_deduplicated`."""
    is_first, data = _read_bitmask(data, n_rows)
    codes = np.cumsum(is_first, dtype=np.int32) - 1
    n_unique = np.count_nonzero(is_first)
    planes, data = np.split(data, [codes.itemsize * (n_rows - n_unique)])
    codes[~is_first] = _from_byte_planes(planes, codes.dtype)
    return _xor_decode(data, n_unique, n_columns).take(codes, axis=0)


def _read_bitmask(data: np.ndarray, n_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Read one bit per row from the start of ``data``, and return the mask and remaining bytes."""
    mask_bytes, remaining = np.split(data, [(n_rows + 7) // 8])
    return np.unpackbits(mask_bytes, count=n_rows).view(bool), remaining


def _xor_encode(matrix: np.ndarray) -> Iterator[np.ndarray]:
    """Yield each column's non-NaN bitmask and its values XORed with the row's previous non-NaN value."""
    prev_bits = np.zeros(len(matrix), np.int64)
    for column in np.ascontiguousarray(matrix.T):
        is_valid = ~np.isnan(column)
        bits = np.where(is_valid, column.view(np.int64), prev_bits)
        yield np.packbits(is_valid)
        yield from _to_byte_planes((bits ^ prev_bits)[is_valid])
        prev_bits = bits


def _xor_decode(data: np.ndarray, n_rows: int, n_columns: int) -> np.ndarray:
    """Decode a matrix encoded by :func:`_xor_encode`."""
    columns = np.full((n_columns, n_rows), np.nan)
    bits = np.zeros(n_rows, np.int64)
    for column in columns:
        is_valid, data = _read_bitmask(data, n_rows)
        planes, data = np.split(data, [8 * np.count_nonzero(is_valid)])
        bits[slice(None) if is_valid.all() else is_valid] ^= _from_byte_planes(
            planes, bits.dtype
        )
        np.copyto(column, bits.view(np.float64), where=is_valid)
    return np.ascontiguousarray(columns.T)


def _to_byte_planes(column: np.ndarray) -> np.ndarray:
    """Return a view of a contiguous column's bytes, indexed by significance and then by row."""
    return column.view(np.uint8).reshape(len(column), column.itemsize).T


def _from_byte_planes(data: np.ndarray, dtype: np.dtype) -> np.ndarray:
    column = np.zeros(len(data) // dtype.itemsize, dtype)
    for target, plane in zip(
        _to_byte_planes(column), data.reshape(dtype.itemsize, len(column))
    ):
        if plane.max(initial=0):
            target[:] = plane
    return column


def pack_sorted(values: np.ndarray) -> bytes:
    """Compress ascending integers using delta encoding."""
    return pack(np.diff(values, prepend=values.dtype.type(0))[:, None])


def unpack_sorted(packed: pa.BinaryScalar) -> np.ndarray:
    """Decompress integers produced by :func:`pack_sorted`."""
    return np.cumsum(unpack(packed))
