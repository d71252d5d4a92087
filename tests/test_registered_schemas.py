"""Every registered tick schema is either understood or reported at once."""

import json
import struct

import pytest

from tickforge.sources.codec import parse_record_schema, registered_tick_schemas
from tickforge.sources.tables import TICK_SUBJECT

from .one_message import decode_value, read_value


def _schema(*fields) -> str:
    return json.dumps({"type": "record", "name": "Tick", "fields": [{"name": n, "type": t} for n, t in fields]})


def test_null_may_come_last_in_a_union_and_enums_are_read():
    session = {"type": "enum", "name": "Session", "symbols": ["PRE", "REGULAR"]}
    registered = {7: parse_record_schema(_schema(("symbol", "string"), ("open", ["double", "null"]), ("session", session)))}
    head = b"\x00" + (7).to_bytes(4, "big") + b"\x04AB"
    set_open = head + b"\x00" + struct.pack("<d", 1.5) + b"\x02"
    for value, open_price, at in ((set_open, 1.5, "REGULAR"), (head + b"\x02\x00", None, "PRE")):
        assert read_value(value, registered) == (7, None, {"symbol": "AB", "open": open_price, "session": at})
        schema_id, reason, fields = decode_value(value, registered)
        assert (schema_id, reason, fields["symbol"], fields["open"]) == (7, None, "AB", open_price)
    named = {7: parse_record_schema(_schema(("symbol", session)))}
    assert decode_value(b"\x00" + (7).to_bytes(4, "big") + b"\x02", named)[2]["symbol"] == "REGULAR"
    for damaged in (head + b"\x01\x00", head + b"\x04\x00", head + b"\x02\x04"):
        assert decode_value(damaged, registered)[1] == "undecodable"


def test_a_schema_that_cannot_be_read_stops_the_job(spark):
    nested = _schema(("symbol", "string"), ("levels", {"type": "array", "items": "double"}))
    table = spark.createDataFrame([(9, TICK_SUBJECT, nested)], "schema_id int, subject string, schema_json string")
    with pytest.raises(ValueError, match="schema 9"):
        registered_tick_schemas(table)
