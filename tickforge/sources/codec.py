"""Framed Avro tick messages: encode and decode as Arrow-batched Spark maps.

Wire format of a message value: one magic byte ``0``, the writer schema id
as a 4-byte big-endian integer, then the Avro binary encoding of one record
of that schema.  Tick records are flat: strings, longs and doubles, and
optional fields as ``["null", T]`` unions.

Spark's ``from_avro``/``to_avro`` need an extra package and cannot say *why*
a value is rejected, so both directions run as ``mapInArrow`` over Arrow
record batches: Spark partitions and schedules the work, and each task reads
or writes one field of all its messages at a time, straight from and into
their buffers.  Doubles are read and written bit for bit (NaN and infinities
included).

Reject reasons, first match:

* ``empty``       - value NULL or zero bytes
* ``undecodable`` - shorter than 5 bytes, magic byte not 0, schema id not
  registered for the tick subject, or the body is not exactly one record
* ``contract``    - decoded symbol longer than 10 characters (the raw table's
  limit); decoded fields are still returned for inspection
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickforge.sources.tables import MESSAGES, TICK_SUBJECT

# The batch functions below run in Python workers.  Shipping this module by
# value means executors need only pyarrow and numpy, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_SYMBOL_CHARS = 10

# Reject reasons, in the order they are checked.
EMPTY, UNDECODABLE, CONTRACT = "empty", "undecodable", "contract"

# Tick record fields in wire order: (name, avro type, optional).
TICK_FIELDS = [
    ("symbol", "string", False),
    ("timestamp", "long", False),
    ("price", "double", False),
    ("volume", "long", False),
    ("change", "double", False),
    ("change_percent", "double", False),
    ("open", "double", True),
    ("high", "double", True),
    ("low", "double", True),
    ("prev_close", "double", True),
]

DECODED_FIELDS = [
    T.StructField("schema_id", T.IntegerType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("event_ms", T.LongType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("change", T.DoubleType()),
    T.StructField("change_percent", T.DoubleType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("prev_close", T.DoubleType()),
    T.StructField("reject_reason", T.StringType()),
]
DECODED = T.StructType(list(MESSAGES.fields) + DECODED_FIELDS)
# Decoded output columns whose record field has another name.
_SOURCES = {"event_ms": "timestamp"}


PRIMITIVES = ("string", "bytes", "long", "int", "double", "float", "boolean", "null")


def parse_record_schema(schema_json: str) -> list[tuple[str, str | tuple, int | None]]:
    """Flat Avro record schema text to ``[(field, type, place of null in its union or None)]``.

    The type of an enum is the tuple of its symbols.  Raises ``ValueError``
    for nested types and for unions other than null and one type.
    """
    fields = []
    for f in json.loads(schema_json)["fields"]:
        t, null_at = f["type"], None
        if isinstance(t, list):
            if len(t) != 2 or t.count("null") != 1:
                raise ValueError(f"unsupported union for field {f['name']}: {t}")
            null_at = t.index("null")
            t = t[1 - null_at]
        if isinstance(t, dict):
            t = tuple(t["symbols"]) if t.get("type") == "enum" else t.get("type")
        if not isinstance(t, tuple) and t not in PRIMITIVES:
            raise ValueError(f"unsupported type for field {f['name']}: {t}")
        fields.append((f["name"], t, null_at))
    return fields


# The years 1 to 9999 in epoch milliseconds.
FIRST_MS, LAST_MS = -62_135_596_800_000, 253_402_300_799_999


def _buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of a binary array, and where each value starts and ends in them; a null is empty."""
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int32)[values.offset : values.offset + len(values) + 1].astype(np.int64)
    held = values.is_valid().to_numpy(zero_copy_only=False)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data, bounds[:-1], np.where(held, bounds[1:], bounds[:-1])


def _spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The places ``start, start + 1, ...`` of all runs one after the other."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(lengths.sum())


def _binary(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    offsets = np.append(0, np.cumsum(lengths)).astype(np.int32)
    found = np.ascontiguousarray(data[_spread(starts, lengths)])
    return pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(found)])


class _Reader:
    """Reads many records of one schema side by side, a field at a time.

    ``pos`` is where each record's next field starts.  ``good`` turns false
    for records that end too early or hold what the schema does not allow;
    what is read of them from then on means nothing.
    """

    def __init__(self, data: np.ndarray, pos: np.ndarray, end: np.ndarray):
        self.data = np.append(data, np.zeros(8, np.uint8))  # so that reading past the end stays inside
        self.pos, self.end = pos.copy(), end
        self.good = np.ones(len(pos), bool)

    def skip(self, lengths: np.ndarray | int, where: np.ndarray) -> np.ndarray:
        """Move over so many bytes where asked, and return where they start."""
        fits = (lengths >= 0) & (lengths <= self.end - self.pos)
        self.good &= fits | ~where
        start = self.pos
        self.pos = np.where(where & fits, start + lengths, start)
        return np.minimum(start, len(self.data) - 8)

    def varint(self, where: np.ndarray) -> np.ndarray:
        number = np.zeros(len(self.pos), np.uint64)
        more = where
        for shift in range(0, 64, 7):
            byte = self.data[self.skip(1, more)]
            number |= np.where(more, (byte & 0x7F).astype(np.uint64) << np.uint64(shift), np.uint64(0))
            if shift == 63:
                self.good &= (byte < 2) | ~more
            more = more & (byte > 0x7F)
            if not more.any():
                break
        return (number >> np.uint64(1)).view(np.int64) ^ -(number & np.uint64(1)).view(np.int64)

    def fixed(self, kind: str, where: np.ndarray) -> np.ndarray:
        size = np.dtype(kind).itemsize
        return self.data[self.skip(size, where)[:, None] + np.arange(size)].view(kind)[:, 0]

    def text(self, where: np.ndarray, utf8: bool) -> pa.Array:
        lengths = self.varint(where)
        starts = self.skip(lengths, where)
        found = _binary(self.data, starts, np.where(where & self.good, lengths, 0))
        if not utf8:
            return found
        try:
            return found.cast(pa.string())
        except pa.ArrowInvalid:  # rare: find the values at fault one by one
            self.good &= np.array([_is_utf8(v) for v in found.to_pylist()])
            return pc.if_else(pa.array(self.good), found, b"").cast(pa.string())

    def field(self, kind: str | tuple, where: np.ndarray) -> np.ndarray | pa.Array:
        if isinstance(kind, tuple):
            index = self.varint(where)
            known = (index >= 0) & (index < len(kind))
            self.good &= known | ~where
            return pa.array(kind, pa.string()).take(pa.array(np.where(known, index, 0)))
        if kind in ("string", "bytes"):
            return self.text(where, kind == "string")
        if kind in ("double", "float"):
            return self.fixed("<f8" if kind == "double" else "<f4", where)
        if kind == "boolean":
            value = self.fixed("u1", where)
            self.good &= (value < 2) | ~where
            return value
        return self.varint(where) if kind in ("long", "int") else np.zeros(len(where))

    def record(self, fields: list[tuple[str, str | tuple, int | None]]) -> dict[str, tuple[np.ndarray | pa.Array, np.ndarray]]:
        """Values of each field and where they are set.  Every record must end with its last field."""
        found = {}
        for name, kind, null_at in fields:
            held = self.good
            if null_at is not None:
                branch = self.varint(held)
                self.good = self.good & ((branch == 0) | (branch == 1))
                held = self.good & (branch != null_at)
            found[name] = self.field(kind, held), held & (kind != "null")
        self.good = self.good & (self.pos == self.end)
        return found


def _is_utf8(value: bytes) -> bool:
    try:
        value.decode()
        return True
    except UnicodeDecodeError:
        return False


def decode_values(values: pa.Array, registered: dict[int, list]) -> pa.RecordBatch:
    """The columns of :data:`DECODED_FIELDS` for an array of message values.

    A tick whose time no timestamp can hold is undecodable too: converting it
    would fail the whole batch.
    """
    data, start, end = _buffers(values)
    n = len(values)
    numbers = {f.name: np.zeros(n, np.int64 if f.dataType == T.LongType() else float) for f in DECODED_FIELDS[2:-1]}
    held = {name: np.zeros(n, bool) for name in numbers}
    symbols, symbol_at = [pa.nulls(1, pa.string())], np.zeros(n, np.int64)
    decoded = np.zeros(n, bool)

    framed = np.flatnonzero(end - start >= 5)
    framed = framed[data[start[framed]] == 0]
    ids = np.zeros(n, np.int32)
    ids[framed] = data[start[framed][:, None] + np.arange(1, 5)].view(">i4")[:, 0]
    for schema_id, fields in registered.items():
        rows = framed[ids[framed] == schema_id]
        reader = _Reader(data, start[rows] + 5, end[rows])
        found = reader.record(fields)
        good = reader.good
        if "timestamp" in found:
            time, known = found["timestamp"]
            good = good & (~known | (time >= FIRST_MS) & (time <= LAST_MS))
        decoded[rows] = good
        for name in numbers:
            if (source := _SOURCES.get(name, name)) in found:
                value, known = found[source]
                numbers[name][rows], held[name][rows] = value, known & good
        if "symbol" in found:
            value, known = found["symbol"]
            symbol_at[rows] = np.where(known & good, sum(map(len, symbols)) + np.arange(len(rows)), 0)
            symbols.append(value)

    symbol = pa.concat_arrays(symbols).take(pa.array(symbol_at))
    long = pc.greater(pc.utf8_length(symbol), MAX_SYMBOL_CHARS).fill_null(False).to_numpy(zero_copy_only=False)
    reason = np.select([end == start, ~decoded, long], [0, 1, 2], 3)
    columns = {name: pa.array(value, mask=~held[name]) for name, value in numbers.items()}
    columns["schema_id"] = pa.array(ids, mask=~np.isin(np.arange(n), framed))
    columns["symbol"] = symbol
    columns["reject_reason"] = pa.array([EMPTY, UNDECODABLE, CONTRACT, None]).take(pa.array(reason))
    names = [f.name for f in DECODED_FIELDS]
    return pa.RecordBatch.from_arrays([columns[name] for name in names], names)


def _decode_batches(registered: dict[int, list]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = decode_values(batch.column("value"), registered)
            arrays = [*(batch.column(name) for name in MESSAGES.names), *found.columns]
            yield pa.RecordBatch.from_arrays(arrays, DECODED.names)

    return run


def registered_tick_schemas(wire_schemas: DataFrame, subject: str = TICK_SUBJECT) -> dict[int, list]:
    """Field layouts of the schemas registered for ``subject``, by schema id.

    The registry holds one row per schema version, so collecting it is small.
    Raises ``ValueError`` for a schema that cannot be read: leaving it out
    would reject all of its messages.
    """
    found = {}
    for row in wire_schemas.filter(F.col("subject") == subject).select("schema_id", "schema_json").collect():
        try:
            found[int(row["schema_id"])] = parse_record_schema(row["schema_json"])
        except (ValueError, KeyError, TypeError) as error:
            raise ValueError(f"schema {row['schema_id']} of {subject} cannot be read: {error}") from error
    return found


def decode_messages(messages: DataFrame, registered: dict[int, list]) -> DataFrame:
    """Message rows plus decoded tick fields, ``schema_id`` and ``reject_reason``.

    Works on batch and streaming DataFrames alike (a stateless map).
    """
    msgs = messages.select(*[F.col(f.name).cast(f.dataType) for f in MESSAGES.fields])
    return msgs.mapInArrow(_decode_batches(registered), DECODED)


# --- encoding -------------------------------------------------------------------


def _zigzag(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers as Avro writes them, and the bytes that each takes."""
    number = (values << 1 ^ values >> 63).view(np.uint64)
    return number, 1 + sum((number >> np.uint64(shift) > 0).astype(np.int64) for shift in range(7, 64, 7))


class _Writer:
    """Writes many records side by side into one buffer, a field at a time."""

    def __init__(self, sizes: np.ndarray):
        self.offsets = np.append(0, np.cumsum(sizes))
        self.data = np.zeros(self.offsets[-1], np.uint8)
        self.pos = self.offsets[:-1].copy()

    def fixed(self, rows: np.ndarray, where: np.ndarray | slice = slice(None)) -> None:
        """Append a row of bytes to each record, or to those chosen."""
        self.data[self.pos[where][:, None] + np.arange(rows.shape[1])] = rows[where]
        self.pos[where] += rows.shape[1]

    def varint(self, number: np.ndarray, sizes: np.ndarray) -> None:
        for i in range(sizes.max(initial=0)):
            where = np.flatnonzero(sizes > i)
            byte = (number[where] >> np.uint64(7 * i)).astype(np.uint8) & 0x7F
            self.data[self.pos[where] + i] = byte | (sizes[where] > i + 1) * np.uint8(0x80)
        self.pos += sizes

    def text(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> None:
        self.data[_spread(self.pos, lengths)] = data[_spread(starts, lengths)]
        self.pos += lengths


def encode_batch(batch: pa.RecordBatch, schema_id: int) -> pa.RecordBatch:
    """Encode tick rows (``TICK_FIELDS`` names) into framed message values: lengths first, then every field of all rows."""
    keys = batch.column("symbol").cast(pa.binary())
    data, start, end = _buffers(keys)
    longs = {name: _zigzag(batch.column(name).to_numpy(zero_copy_only=False)) for name in ("timestamp", "volume")}
    length = _zigzag(end - start)
    held = {name: batch.column(name).is_valid().to_numpy(zero_copy_only=False) for name, _, optional in TICK_FIELDS if optional}
    doubles = sum(kind == "double" and not optional for _, kind, optional in TICK_FIELDS)
    fixed = 5 + 8 * doubles + len(held)
    out = _Writer(fixed + length[1] + end - start + sum(size for _, size in longs.values()) + 8 * sum(held.values()))

    header = np.frombuffer(b"\x00" + int(schema_id).to_bytes(4, "big", signed=True), np.uint8)
    out.fixed(np.tile(header, (batch.num_rows, 1)))
    for name, kind, optional in TICK_FIELDS:
        if kind == "string":
            out.varint(*length)
            out.text(data, start, end - start)
        elif kind == "long":
            out.varint(*longs[name])
        else:
            values = batch.column(name).fill_null(0.0).to_numpy(zero_copy_only=False).astype("<f8")
            if optional:
                out.fixed(2 * held[name][:, None].astype(np.uint8))
            out.fixed(values.view(np.uint8).reshape(-1, 8), held[name] if optional else slice(None))
    return pa.RecordBatch.from_arrays([keys, _binary(out.data, out.offsets[:-1], np.diff(out.offsets))], ["key", "value"])


ENCODED = T.StructType(
    [T.StructField("key", T.BinaryType()), T.StructField("value", T.BinaryType())]
)


def encode_ticks(ticks: DataFrame, schema_id: int = 1) -> DataFrame:
    """Encode tick rows as ``(key, value)`` messages keyed by UTF-8 symbol.

    ``ticks`` has the wire columns of :data:`TICK_FIELDS` (``timestamp`` as
    epoch milliseconds); rows must carry every required field - callers filter
    with :func:`encodable` first and report the rest.
    """
    cols = ticks.select(
        F.col("symbol").cast("string"),
        F.col("timestamp").cast("long"),
        F.col("price").cast("double"),
        F.col("volume").cast("long"),
        F.col("change").cast("double"),
        F.col("change_percent").cast("double"),
        F.col("open").cast("double"),
        F.col("high").cast("double"),
        F.col("low").cast("double"),
        F.col("prev_close").cast("double"),
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield encode_batch(b, schema_id)

    return cols.mapInArrow(run, ENCODED)


def encodable():
    """Predicate: every required wire field is present."""
    cond = F.lit(True)
    for name, _, optional in TICK_FIELDS:
        if not optional:
            cond = cond & F.col(name).isNotNull()
    return cond
