"""Message values decoded one at a time: by the library, and by a plain reader to compare it with."""

from __future__ import annotations

import struct

import pyarrow as pa

from tickforge.sources.codec import CONTRACT, EMPTY, FIRST_MS, LAST_MS, MAX_SYMBOL_CHARS, UNDECODABLE, decode_values


def decode_value(value: bytes | None, registered: dict[int, list]) -> tuple[int | None, str | None, dict | None]:
    """``(schema_id, reject_reason, fields)`` as the library decodes them."""
    (row,) = decode_values(pa.array([value], pa.binary()), registered).to_pylist()
    schema_id, reason, time = (row.pop(name) for name in ("schema_id", "reject_reason", "event_ms"))
    return schema_id, reason, None if reason in (EMPTY, UNDECODABLE) else row | {"timestamp": time}


class _Malformed(Exception):
    pass


def _read_varint(buf: bytes, pos: int) -> tuple[int, int]:
    result = 0
    shift = 0
    while True:
        if pos >= len(buf) or shift > 63:
            raise _Malformed
        b = buf[pos]
        pos += 1
        result |= (b & 0x7F) << shift
        if not b & 0x80:
            break
        shift += 7
    if result >> 64:
        raise _Malformed
    return (result >> 1) ^ -(result & 1), pos


def _read_value(buf: bytes, pos: int, kind: str | tuple):
    if isinstance(kind, tuple):
        index, pos = _read_varint(buf, pos)
        if not 0 <= index < len(kind):
            raise _Malformed
        return kind[index], pos
    if kind == "long" or kind == "int":
        return _read_varint(buf, pos)
    if kind == "double":
        if pos + 8 > len(buf):
            raise _Malformed
        return struct.unpack_from("<d", buf, pos)[0], pos + 8
    if kind == "string" or kind == "bytes":
        n, pos = _read_varint(buf, pos)
        if n < 0 or pos + n > len(buf):
            raise _Malformed
        raw = buf[pos : pos + n]
        if kind == "string":
            try:
                return raw.decode("utf-8"), pos + n
            except UnicodeDecodeError as exc:
                raise _Malformed from exc
        return raw, pos + n
    if kind == "float":
        if pos + 4 > len(buf):
            raise _Malformed
        return struct.unpack_from("<f", buf, pos)[0], pos + 4
    if kind == "boolean":
        if pos >= len(buf) or buf[pos] > 1:
            raise _Malformed
        return bool(buf[pos]), pos + 1
    return None, pos


def decode_body(buf: bytes, fields: list[tuple[str, str | tuple, int | None]]) -> dict:
    """Decode exactly one record from ``buf``; raise when bytes are left over."""
    pos = 5
    out = {}
    for name, kind, null_at in fields:
        if null_at is not None:
            branch, pos = _read_varint(buf, pos)
            if branch not in (0, 1):
                raise _Malformed
            if branch == null_at:
                out[name] = None
                continue
        out[name], pos = _read_value(buf, pos, kind)
    if pos != len(buf):
        raise _Malformed
    return out


def read_value(value: bytes | None, registered: dict[int, list]) -> tuple[int | None, str | None, dict | None]:
    """``(schema_id, reject_reason, fields)`` of one framed message value."""
    if value is None or len(value) == 0:
        return None, EMPTY, None
    if len(value) < 5 or value[0] != 0:
        return None, UNDECODABLE, None
    schema_id = int.from_bytes(value[1:5], "big", signed=True)
    fields = registered.get(schema_id)
    if fields is None:
        return schema_id, UNDECODABLE, None
    try:
        record = decode_body(value, fields)
    except _Malformed:
        return schema_id, UNDECODABLE, None
    if not FIRST_MS <= (record.get("timestamp") or 0) <= LAST_MS:
        return schema_id, UNDECODABLE, None
    symbol = record.get("symbol")
    if symbol is not None and len(symbol) > MAX_SYMBOL_CHARS:
        return schema_id, CONTRACT, record
    return schema_id, None, record
