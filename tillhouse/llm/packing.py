"""Serialize Arrow arrays into one compressed binary value, several times smaller to shuffle than plain rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tillhouse.llm.arrays import (
    to_list_array,
    unpack_list_array,
    counts_to_offsets,
    unpack_string_array,
)

_NUMBERS, _LISTS, _STRINGS = range(3)


def pack(*columns: pa.Array) -> bytes:
    """Serialize and compress numeric, numeric list or string arrays. The arrays must not contain nulls."""
    header, byte_planes = [], []
    for column in columns:
        for kind, values in _flatten_column(column):
            header += [kind, ord(values.dtype.char), len(values)]
            # Byte shuffle: group bytes by their position in each value, so that similar high bytes compress together.
            byte_planes.append(
                np.ascontiguousarray(values)
                .view(np.uint8)
                .reshape(-1, values.itemsize)
                .T.tobytes()
            )
    uncompressed = b"".join(
        [np.array([len(header), *header], "<u4").tobytes(), *byte_planes]
    )
    return len(uncompressed).to_bytes(4, "little") + pa.compress(
        uncompressed, "zstd", asbytes=True
    )


def unpack(payload: bytes) -> list[pa.Array]:
    uncompressed = np.frombuffer(
        pa.decompress(payload[4:], int.from_bytes(payload[:4], "little"), "zstd"),
        np.uint8,
    )
    pos = 4 + 4 * int(uncompressed[:4].view("<u4")[0])
    columns = []
    for kind, type_code, count in (
        uncompressed[4:pos].view("<u4").reshape(-1, 3).tolist()
    ):
        dtype = np.dtype(chr(type_code))
        byte_planes = uncompressed[pos : (pos := pos + count * dtype.itemsize)].reshape(
            dtype.itemsize, count
        )
        values = np.ascontiguousarray(byte_planes.T).reshape(-1).view(dtype)
        if kind == _NUMBERS:
            columns.append(pa.array(values))
        elif kind == _LISTS:
            columns.append(to_list_array(columns.pop(), counts_to_offsets(values)))
        else:
            offsets = pa.py_buffer(counts_to_offsets(values).astype(np.int32))
            columns.append(
                pa.StringArray.from_buffers(count, offsets, columns.pop().buffers()[1])
            )
    return columns


def pack_batch(batch: pa.RecordBatch) -> pa.Array:
    """Serialize a batch with any schema, including nulls, to a byte array that ``pack`` accepts."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as writer:
        writer.write_batch(batch)
    return pa.array(np.frombuffer(sink.getvalue(), np.uint8))


def unpack_batch(packed: pa.Array) -> pa.RecordBatch:
    return pa.ipc.open_stream(packed.to_numpy().tobytes()).read_next_batch()


def _flatten_column(column: pa.Array) -> list[tuple[int, np.ndarray]]:
    """Flatten a column to numeric arrays: its values, followed by the row lengths for lists and strings."""
    if pa.types.is_list(column.type):
        values, offsets = unpack_list_array(column)
        return [
            (_NUMBERS, values.to_numpy()),
            (_LISTS, np.diff(offsets).astype(np.int32)),
        ]
    if pa.types.is_primitive(column.type):
        return [(_NUMBERS, column.to_numpy())]
    data, offsets = unpack_string_array(column)
    return [(_NUMBERS, data), (_STRINGS, np.diff(offsets).astype(np.int32))]
