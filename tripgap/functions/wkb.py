"""Conversions between WKB LineStrings and point arrays.

Validation uses native column expressions. Spark has no built-in function to reinterpret bytes as doubles,
so encoding and decoding use vectorized Arrow UDFs.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, concat, conv, length, substring, when

_HEADER_BYTES = 9
_POINT_BYTES = 16
_LINE_STRING = 2
_LITTLE_ENDIAN = 1
_HEADER_DTYPE = np.dtype([("order", "u1"), ("kind", "<u4"), ("count", "<u4")])

# Hex patterns for the 2D LineString prefix and for a double whose exponent bits are all set (NaN or infinity).
_LITTLE_ENDIAN_START = "0102000000"
_LITTLE_ENDIAN_NOT_FINITE = ".{12}F.[7F]F"
_BIG_ENDIAN_START = "0000000002"
_BIG_ENDIAN_NOT_FINITE = "[7F]FF"


def line_validation_error(wkb: Column) -> Column:
    """Return an error code, or null if ``wkb`` is exactly one 2D LineString of two or more finite points."""
    size = length(wkb)
    prefix = F.hex(substring(wkb, 1, 5))
    is_little_endian = prefix == _LITTLE_ENDIAN_START
    swapped = concat(*[substring(wkb, position, 1) for position in (9, 8, 7, 6)])
    count = conv(
        F.hex(when(is_little_endian, swapped).otherwise(substring(wkb, 6, 4))), 16, 10
    ).cast("long")
    expected_size = count * _POINT_BYTES + _HEADER_BYTES

    def has_double(pattern: str) -> Column:
        return F.hex(wkb).rlike(rf"\A.{{{2 * _HEADER_BYTES}}}(?:.{{16}})*?{pattern}")

    return (
        when(wkb.isNull(), "missing")
        .when(size < _HEADER_BYTES, "cut_short")
        .when(~prefix.isin(_LITTLE_ENDIAN_START, _BIG_ENDIAN_START), "not_a_line")
        .when(size < expected_size, "cut_short")
        .when(size > expected_size, "surplus_bytes")
        .when(size < _HEADER_BYTES + 2 * _POINT_BYTES, "too_few_points")
        .when(is_little_endian & has_double(_LITTLE_ENDIAN_NOT_FINITE), "not_finite")
        .when(~is_little_endian & has_double(_BIG_ENDIAN_NOT_FINITE), "not_finite")
    )


def _concat_bytes(values: pa.Array) -> np.ndarray:
    """Concatenate the values of a binary array into one byte array. The input must not contain nulls."""
    list_array = pa.LargeListArray.from_arrays([0, len(values)], values)
    return np.frombuffer(
        pc.binary_join(list_array, pa.scalar(b"", values.type))[0].as_buffer(), np.uint8
    )


def _decode(wkb: pa.Array) -> pa.Array:
    """Decode a batch of WKB values into point arrays. Each value must be null or a valid LineString."""
    lines = wkb.drop_null()
    counts = (
        pc.binary_length(wkb).fill_null(_HEADER_BYTES).to_numpy() - _HEADER_BYTES
    ) // _POINT_BYTES
    is_big_endian = _concat_bytes(pc.binary_slice(lines, 0, 1)) != _LITTLE_ENDIAN
    coords = (
        _concat_bytes(pc.binary_replace_slice(lines, 0, _HEADER_BYTES, b""))
        .view("<f8")
        .reshape(-1, 2)
    )
    coords = np.where(
        np.repeat(is_big_endian, counts[counts > 0])[:, None], coords.byteswap(), coords
    )
    points = pa.StructArray.from_arrays(
        [coords[:, 0], coords[:, 1]], names=["lng", "lat"]
    )
    offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, points, mask=wkb.is_null())


def _encode(lines: pa.Array) -> pa.Array:
    counts = pc.list_value_length(lines).fill_null(0).to_numpy()
    header = np.empty(len(lines), _HEADER_DTYPE)
    header["order"], header["kind"], header["count"] = (
        _LITTLE_ENDIAN,
        _LINE_STRING,
        counts,
    )
    coords = np.column_stack(
        [axis.to_numpy() for axis in lines.flatten().flatten()]
    ).astype("<f8")

    def split(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
        offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data.tobytes())]
        return pa.Array.from_buffers(pa.binary(), len(sizes), buffers)

    headers = split(header, np.full(len(lines), _HEADER_BYTES))
    bodies = split(coords, counts * _POINT_BYTES)
    return pc.if_else(
        lines.is_valid(), pc.binary_join_element_wise(headers, bodies, b""), None
    )


def decode_line(wkb: Column) -> Column:
    """Decode a WKB LineString in either byte order into points. Return null if ``line_validation_error`` rejects it."""
    return arrow_udf(_decode, "array<struct<lng:double,lat:double>>")(
        when(line_validation_error(wkb).isNull(), wkb)
    )


def encode_line(line: Column) -> Column:
    """Encode a point array as a little-endian 2D WKB LineString without an SRID."""
    return arrow_udf(_encode, "binary")(line)
