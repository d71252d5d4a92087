"""The framed Avro codec: golden bytes, every reject reason, and round trips.

The ticks and the malformed, truncated or mis-framed message values below are
made up for the tests."""

from __future__ import annotations

import json
import math
import random
import struct

import pyarrow as pa
import pytest
from pyspark.sql import types as T

from tickforge.sources import codec

from .one_message import decode_value, read_value

TICK_SCHEMA = json.dumps(
    {
        "type": "record",
        "name": "Tick",
        "fields": [
            {"name": "symbol", "type": "string"},
            {"name": "timestamp", "type": "long"},
            {"name": "price", "type": "double"},
            {"name": "volume", "type": "long"},
            {"name": "change", "type": "double"},
            {"name": "change_percent", "type": "double"},
            {"name": "open", "type": ["null", "double"], "default": None},
            {"name": "high", "type": ["null", "double"], "default": None},
            {"name": "low", "type": ["null", "double"], "default": None},
            {"name": "prev_close", "type": ["null", "double"], "default": None},
        ],
    }
)
TICK_V2 = json.loads(TICK_SCHEMA)
TICK_V2["fields"].append({"name": "venue", "type": ["null", "string"], "default": None})
REGISTERED = {1: codec.parse_record_schema(TICK_SCHEMA), 3: codec.parse_record_schema(json.dumps(TICK_V2))}

# One tick and its framed encoding, part by part (header, then each field).
GOLDEN_HEX = (
    "0000000001"
    "06414141"
    "f08584ad9e63"
    "0000000000605940"
    "d00f"
    "000000000000f83f"
    "000000000000f83f"
    "00"
    "020000000000805940"
    "00"
    "020000000000005940"
)
GOLDEN_TICK = {
    "symbol": "AAA",
    "timestamp": 1704880800120,
    "price": 101.5,
    "volume": 1000,
    "change": 1.5,
    "change_percent": 1.5,
    "open": None,
    "high": 102.0,
    "low": None,
    "prev_close": 100.0,
}


def _batch(rows):
    names = [n for n, _, _ in codec.TICK_FIELDS]
    types = {"symbol": pa.string(), "timestamp": pa.int64(), "volume": pa.int64()}
    return pa.RecordBatch.from_arrays(
        [pa.array([r[n] for r in rows], types.get(n, pa.float64())) for n in names], names=names
    )


def test_golden_encoding():
    out = codec.encode_batch(_batch([GOLDEN_TICK]), 1)
    assert out.column("value")[0].as_py().hex() == GOLDEN_HEX
    assert out.column("key")[0].as_py() == b"AAA"


def test_golden_decoding():
    schema_id, reason, rec = decode_value(bytes.fromhex(GOLDEN_HEX), REGISTERED)
    assert (schema_id, reason) == (1, None)
    assert rec == GOLDEN_TICK


@pytest.mark.parametrize(
    "value, reason",
    [
        (None, "empty"),
        (b"", "empty"),
        (b"\x00\x00\x00", "undecodable"),
        (b"\x01" + bytes.fromhex(GOLDEN_HEX)[1:], "undecodable"),
        (b"\x00\x00\x00\x00\x09" + bytes.fromhex(GOLDEN_HEX)[5:], "undecodable"),
        (bytes.fromhex(GOLDEN_HEX)[:-3], "undecodable"),
        (bytes.fromhex(GOLDEN_HEX) + b"\x00", "undecodable"),
    ],
)
def test_reject_reasons(value, reason):
    assert decode_value(value, REGISTERED)[1] == reason


def test_symbol_limit_counts_characters_not_bytes():
    # Ten multi-byte letters fit; eleven ASCII letters break the contract.
    ten = dict(GOLDEN_TICK, symbol="ÄÖÜÉÈÀÇÑÅØ")
    eleven = dict(GOLDEN_TICK, symbol="ABCDEFGHIJK")
    values = codec.encode_batch(_batch([ten, eleven]), 1).column("value").to_pylist()
    assert decode_value(values[0], REGISTERED)[1] is None
    sid, reason, rec = decode_value(values[1], REGISTERED)
    assert reason == "contract" and rec["symbol"] == "ABCDEFGHIJK"


def test_second_schema_version_with_extra_field():
    body = bytes.fromhex(GOLDEN_HEX)[5:]
    with_venue = b"\x00" + (3).to_bytes(4, "big") + body + b"\x02\x06XEA"
    without = b"\x00" + (3).to_bytes(4, "big") + body + b"\x00"
    for v in (with_venue, without):
        sid, reason, rec = decode_value(v, REGISTERED)
        assert (sid, reason, rec["price"]) == (3, None, 101.5)
    assert decode_value(b"\x00" + (3).to_bytes(4, "big") + body, REGISTERED)[1] == "undecodable"


def test_doubles_are_copied_bit_for_bit():
    tick = dict(GOLDEN_TICK, price=float("nan"), change=float("inf"), change_percent=-0.0, high=float("-inf"))
    value = codec.encode_batch(_batch([tick]), 1).column("value")[0].as_py()
    _, reason, rec = decode_value(value, REGISTERED)
    assert reason is None
    assert math.isnan(rec["price"]) and rec["change"] == float("inf") and rec["high"] == float("-inf")
    assert struct.pack("<d", rec["change_percent"]) == struct.pack("<d", -0.0)


def test_large_and_negative_longs_round_trip():
    for ts, vol in [(0, 0), (-1, -1), (codec.LAST_MS, 2**63 - 1), (codec.FIRST_MS, -(2**63))]:
        tick = dict(GOLDEN_TICK, timestamp=ts, volume=vol)
        value = codec.encode_batch(_batch([tick]), 1).column("value")[0].as_py()
        rec = decode_value(value, REGISTERED)[2]
        assert (rec["timestamp"], rec["volume"]) == (ts, vol)


def test_damaged_messages_are_judged_as_one_by_one():
    draw = random.Random(7)
    session = {"type": "enum", "name": "Session", "symbols": ["PRE", "REGULAR"]}
    odd = [("symbol", ["string", "null"]), ("timestamp", "long"), ("flag", "boolean"), ("low", "float"), ("x", "bytes"), ("s", session)]
    layouts = REGISTERED | {2: codec.parse_record_schema(json.dumps({"fields": [{"name": n, "type": t} for n, t in odd]}))}
    venue = bytes.fromhex(GOLDEN_HEX)[5:] + b"\x02\x06X\xc3\xa9"
    whole = [bytes.fromhex(GOLDEN_HEX), b"\0\0\0\0\3" + venue, b"\0\0\0\0\2\0\4AB\2\1" + struct.pack("<f", 1.5) + b"\2\xff\2"]
    values = [None, b"", *whole, b"\0\0\0\0\1\x16ABCDEFGHIJK" + whole[0][9:]]
    for _ in range(3000):
        value = bytearray(draw.choice(whole))
        for _ in range(draw.randint(1, 3)):
            value[draw.randrange(len(value))] = draw.choice([0, 1, 2, 3, 4, 127, 128, 255])
        values.append(bytes(value[: draw.choice([None, None, draw.randrange(len(value))])]))
    rows = codec.decode_values(pa.array(values, pa.binary()), layouts).to_pylist()
    for value, row in zip(values, rows, strict=True):
        schema_id, reason, fields = read_value(value, layouts)
        row["timestamp"] = row.pop("event_ms")
        want = {name: (fields or {}).get(name) for name in row} | {"schema_id": schema_id, "reject_reason": reason}
        assert repr(row) == repr(want), value
    assert len({row["reject_reason"] for row in rows}) == 4


def test_decode_messages_in_spark(spark):
    values = [bytes.fromhex(GOLDEN_HEX), None, b"\x07", bytes.fromhex(GOLDEN_HEX)[:-1]]
    rows = [(b"AAA", v, "market.ticks", 0, i, None) for i, v in enumerate(values)]
    schema = T.StructType(
        [
            T.StructField("key", T.BinaryType()),
            T.StructField("value", T.BinaryType()),
            T.StructField("topic", T.StringType()),
            T.StructField("partition", T.IntegerType()),
            T.StructField("offset", T.LongType()),
            T.StructField("timestamp", T.TimestampType()),
        ]
    )
    df = spark.createDataFrame(rows, schema)
    got = {r["offset"]: (r["reject_reason"], r["symbol"]) for r in codec.decode_messages(df, REGISTERED).collect()}
    assert got == {0: (None, "AAA"), 1: ("empty", None), 2: ("undecodable", None), 3: ("undecodable", None)}
