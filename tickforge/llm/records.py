"""Tokenized documents as length-delimited binary records, with an offset index.

Each record is

    length of the payload        8 bytes, little-endian
    masked CRC-32 of the length  4 bytes
    payload                      a flag byte, the document's id (8 bytes), its token ids
    masked CRC-32 of the payload 4 bytes
    newline                      1 byte

Flag bit 0 says that the id is set, bit 1 that token ids take four bytes
instead of two.  A checksum is masked so that records may hold records.  Files
follow one another in the order of ids.  The index, a Parquet table, gives the
file, offset and length of every record, so a reader can visit them in any
order, and what the file was found to hold there when it was read back.  Both are written by Spark's own writers: a task that is lost or runs
twice leaves no half-written file behind.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickforge.llm.common import read_table, short_batches
from tickforge.llm.tokens import default_tokenizer, in_blocks, word_tokenizer
from tickforge.session import run_folder

END_ID = 2
HAS_ID, WIDE = 1, 2
HEAD, TAIL = 12, 5


def masked_crc(data: bytes) -> bytes:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8 & 0xFFFFFFFF).to_bytes(4, "little")


def frame(doc_id: int | None, ids: bytes) -> bytes:
    """The record of one document; ``ids`` are packed 32-bit token ids.  The newline is the writer's."""
    tokens = np.frombuffer(ids, "<u4")
    wide = len(tokens) > 0 and int(tokens.max()) > 0xFFFF
    flags = HAS_ID * (doc_id is not None) | WIDE * wide
    payload = struct.pack("<Bq", flags, doc_id or 0) + (ids if wide else tokens.astype("<u2").tobytes())
    length = len(payload).to_bytes(8, "little")
    return length + masked_crc(length) + payload + masked_crc(payload)


def unframe(data: bytes, offset: int) -> tuple[int | None, np.ndarray, int]:
    """Id and token ids of the record at ``offset``, and where the next one begins.  Raises if it is damaged."""
    length = data[offset : offset + 8]
    end = offset + HEAD + int.from_bytes(length, "little")
    payload = data[offset + HEAD : end]
    if masked_crc(length) != data[offset + 8 : offset + HEAD] or masked_crc(payload) != data[end : end + 4]:
        raise ValueError(f"damaged record at offset {offset}")
    flags, doc_id = struct.unpack_from("<Bq", payload)
    tokens = np.frombuffer(payload, "<u4" if flags & WIDE else "<u2", offset=9)
    return doc_id if flags & HAS_ID else None, tokens.astype("<u4"), end + TAIL


def _framed(path: str, end_id: int):
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(path)
        for batch in batches:
            ids = iter(batch.column("id").to_pylist())
            for block in in_blocks(batch.column("text").to_pylist()):
                records = [frame(next(ids), tokens + end) for tokens in tokenizer.encode(block)]
                yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], ["record"])
        tokenizer.forget()

    return run


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every record of whole files, in file order."""
    for batch in batches:
        for path, data in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist(), strict=True):
            rows, offset, start = [], 0, 0
            while offset < len(data):
                doc_id, tokens, after = unframe(data, offset)
                rows.append((path, offset, after - offset, doc_id, start, len(tokens), zlib.crc32(tokens.tobytes())))
                offset, start = after, start + len(tokens)
            columns = list(zip(*rows, strict=True)) or [()] * 7
            types = [pa.string(), *[pa.int64()] * 6]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], DIGEST)


DIGEST = ["file", "offset", "length", "doc_id", "start", "n_tokens", "ids_crc32"]
_TYPES = "file string, offset long, length long, doc_id long, start long, n_tokens long, ids_crc32 long"


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.format("binaryFile").load(f"{folder}/records").select("path", "content")


def write_records(
    docs: DataFrame, folder: str, tokenizer: str | None = None, end_id: int = END_ID, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Write ``folder/records`` and ``folder/index`` in ascending order of the (integer) id, null first.

    Every document ends with ``end_id``; a null or empty text is that id
    alone.  Rows that repeat an id are records of their own.  Only the two
    named columns are read.
    """
    spark = docs.sparkSession
    ordered = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    ordered = ordered.repartitionByRange("id").sortWithinPartitions("id")
    framed = ordered.transform(short_batches).mapInArrow(_framed(tokenizer or default_tokenizer(), end_id), "record binary")
    framed.select(F.col("record").cast("string")).write.text(f"{folder}/records", lineSep="\n")
    _files(spark, folder).mapInArrow(_digests, _TYPES).write.parquet(f"{folder}/index")


def read_digests(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record: ``doc_id, start, n_tokens, ids_crc32``, as read back from the files, all checksums verified.

    ``start`` counts the token ids of all records before it.
    """
    index = spark.read.parquet(f"{folder}/index")
    number = F.regexp_extract("file", r"part-(\d+)", 1).cast("long")
    before = Window.orderBy(number).rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    files = index.groupBy("file").agg(F.sum("n_tokens").alias("total"))
    files = files.select("file", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))
    return index.join(files, "file").select("doc_id", (F.col("start") + F.col("base")).alias("start"), "n_tokens", "ids_crc32")


def read_shuffled(spark: SparkSession, folder: str, seed: int = 0) -> DataFrame:
    """``doc_id, ids`` of every record, each file's records visited in a random order given by ``seed``."""
    visits = F.array_sort(F.collect_list(F.struct(F.xxhash64(F.lit(seed), "file", "offset").alias("draw"), "offset")))
    order = spark.read.parquet(f"{folder}/index").groupBy("file").agg(visits.alias("visits"))
    files = _files(spark, folder).join(order, F.col("path") == F.col("file")).select("content", F.col("visits.offset").alias("offsets"))

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data, offsets in zip(batch.column("content").to_pylist(), batch.column("offsets").to_pylist(), strict=True):
                ids, tokens = zip(*(unframe(data, at)[:2] for at in offsets), strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(tokens, pa.list_(pa.int64()))], ["doc_id", "ids"])

    return files.mapInArrow(visit, "doc_id long, ids array<long>")


def document_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the whole documents table as token records and read them back."""
    folder = run_folder(spark, "token_records")
    write_records(read_table(spark, tables_dir, "documents"), folder)
    return read_digests(spark, folder)
