"""Messages whose numbers no table can hold are rejected one by one.  All values are made up."""

from __future__ import annotations

import pytest

from tickforge.sources.codec import parse_record_schema

from .one_message import decode_value

SCHEMA = '{"type": "record", "name": "tick", "fields": [{"name": "symbol", "type": "string"}, {"name": "timestamp", "type": "long"}]}'


def varint(n: int) -> bytes:
    n, out = n << 1, b""
    while n > 127:
        out, n = out + bytes([n & 127 | 128]), n >> 7
    return out + bytes([n])


@pytest.mark.parametrize(
    "time, reason",
    [(varint(1_704_880_800_120), None), (varint(1_704_880_800_120_000_000), "undecodable"), (b"\xff" * 9 + b"\x7f", "undecodable")],
)
def test_time_out_of_range(time, reason):
    message = b"\0\0\0\0\1\6AAA" + time
    assert decode_value(message, {1: parse_record_schema(SCHEMA)})[1] == reason
