"""Pack tokenized documents into training sequences by best-two-fit.

Sequences are filled one at a time: greedily with the longest documents that
still fit, then the smallest document placed is swapped for two others that
fill the gap it leaves more tightly.

Only lengths matter for that, and there are no more of them than a sequence
has tokens.  So the corpus is first reduced to the number of pieces of each
length, and a sequence's recipe is repeated for as long as these numbers allow
the same choice.  Every repeat uses up some length, so there are at most as
many recipes as lengths, however large the corpus.  Pieces then find their
place by their rank among the pieces of their length.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickforge.llm.common import read_table, running_total, short_batches, spread, stored
from tickforge.llm.tokens import default_tokenizer, in_blocks, word_tokenizer

CAPACITY = 4096
END_ID = 1


def recipes(counts: dict[int, int], capacity: int) -> Iterator[tuple[dict[int, int], int]]:
    """Fill sequences from ``counts`` (pieces by length): the lengths in one sequence, and how often to repeat it."""
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    while left.any():
        # at[g]: the longest length left that is at most g.
        at = np.maximum.accumulate(np.where(left > 0, np.arange(capacity + 1), 0))
        took: Counter = Counter()
        gap = capacity
        length = int(at[gap])
        while length:
            n = min(gap // length, int(left[length]))
            took[length] += n
            gap -= n * length
            length = int(at[min(gap, length - 1)])
        if gap:
            _swap_smallest(took, left, at, gap)
        yield dict(took), (repeats := min(int(left[x]) // n for x, n in took.items()))
        for x, n in took.items():
            left[x] -= n * repeats


def _swap_smallest(took: Counter, left: np.ndarray, at: np.ndarray, gap: int) -> None:
    """Replace the smallest length by the two free ones that fill its place and the gap best, if they fill more."""
    small = min(took)
    room = gap + small
    free = left.copy()
    for length, n in took.items():
        free[length] -= n
    first = np.flatnonzero(free[: room + 1] > 0)
    usable = np.maximum.accumulate(np.where(free > 0, np.arange(len(free)), 0))
    second = usable[np.minimum(room - first, first)]
    alone = (second == first) & (free[first] < 2)
    second[alone] = usable[first[alone] - 1]
    total = np.where(second > 0, first + second, 0)
    if len(first) and total.max() > small:
        best = int(total.argmax())
        took[small] -= 1
        took += Counter()
        for length in (int(first[best]), int(second[best])):
            took[length] += 1


def _places(counts: dict[int, int], capacity: int) -> list[tuple]:
    """Where the pieces of each length go, as runs of ranks."""
    used: Counter = Counter()
    out, sequence = [], 0
    for took, repeats in recipes(counts, capacity):
        offset = 0
        for length, n in sorted(took.items(), reverse=True):
            out.append((length, used[length], used[length] + n * repeats, n, sequence, offset))
            used[length] += n * repeats
            offset += n * length
        sequence += repeats
    return out


def _pieces(path: str, capacity: int, end_id: int):
    """Each document's token ids, cut into pieces of at most ``capacity``."""
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(path)
        for batch in batches:
            source, piece, start, length, crc, row = [], [], [], [], [], 0
            for block in in_blocks(batch.column("text").to_pylist()):
                for ids in tokenizer.encode(block):
                    ids += end
                    for i, at in enumerate(range(0, len(ids), 4 * capacity)):
                        part = ids[at : at + 4 * capacity]
                        source.append(row)
                        piece.append(i)
                        start.append(at // 4)
                        length.append(len(part) // 4)
                        crc.append(zlib.crc32(part))
                    row += 1
            columns = [batch.column("id").take(pa.array(source, pa.int64())), pa.array(piece, pa.int32())]
            columns += [pa.array(c, pa.int64()) for c in (start, length, crc)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "piece", "start", "length", "ids_crc32"])
        tokenizer.forget()

    return run


def pack_documents(
    docs: DataFrame,
    tokenizer: str | None = None,
    capacity: int = CAPACITY,
    end_id: int = END_ID,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per piece: ``id_col, piece, start, length, ids_crc32, sequence_id, offset``.

    A document's ids end with ``end_id``; a null or empty text is that id
    alone.  Only documents longer than ``capacity`` are cut.  Within a
    sequence, pieces lie gapless from offset 0.  Rows that repeat an id are
    packed one by one.  Only the two named columns are read; an empty table
    gives an empty result.  ``tokenizer`` is a tokenizer file that every
    worker can read.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = T.StructType([docs.schema["id"]]).add("piece", "integer").add("start", "long").add("length", "long").add("ids_crc32", "long")
    pieces = stored(docs.transform(short_batches).mapInArrow(_pieces(tokenizer or default_tokenizer(), capacity, end_id), schema), "pieces")

    counts = {r.length: r.n for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    places = spark.createDataFrame(
        _places(counts, capacity), "length long, first long, after long, each long, sequence long, place long"
    )
    draw = F.xxhash64("id", "piece", "ids_crc32")
    ranked = pieces.withColumn("draw", draw).withColumn("bucket", F.pmod("draw", F.lit(spread(sum(counts.values())))))
    ranked = running_total(ranked, ["length"], "bucket", [F.col("draw"), F.col("id"), F.col("piece")], F.lit(1), "rank")
    # At most `capacity` recipes of a few lengths each: a bounded table.
    placed = ranked.join(F.broadcast(places), "length").filter("rank >= first and rank < after").withColumn("nth", F.expr("rank - first"))
    return placed.select(
        F.col("id").alias(id_col),
        "piece",
        "start",
        "length",
        "ids_crc32",
        F.expr("sequence + nth div each").alias("sequence_id"),
        F.expr("place + nth % each * length").alias("offset"),
    )


def document_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole documents table packed into sequences of 4096 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"))
