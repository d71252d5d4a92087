"""Near duplicates: a Jaccard join over word n-grams, cut vertically.

All n-grams have one global order, rare before common.  The order is cut into
fragments; the overlap of two documents is counted in each fragment on its
own and the counts are summed per pair.

Only pairs that can reach the threshold are counted.  Two sets that do share
an n-gram early in the order (within the first quarter of each, at a threshold
of 0.75), so documents meet in the lists of their early n-grams.  A list does
not pair all its documents: each is paired with the list's leader, the one
with the fewest rarer n-grams of its own, which in a family of copies is the
original.  Links join most documents into components at once.  Then every
remaining pair of a list whose two documents are still in different components
is counted too, so no link between components is missed.  Of lists that hold the
same documents, one is enough for that.

How common an n-gram is comes from counting all n-grams of all documents in a
table of fixed size.  Different n-grams may share a counter: that makes an
order less sharp but never changes a result.  The order follows the counts in
fine steps, so what a group of loosely similar documents has in common comes
after each one's own n-grams even where most counters are well filled, and the
group does not meet in its early lists.

A set is known by the sum of its n-grams' hashes, which each task finds from
the text alone.  Its outline, one or two bits for each n-gram, tells how far two
sets lie apart at least; n-grams are compared only where this leaves a link
possible.  So whole texts stay where they are, and few n-grams travel.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickforge.llm.common import read_table, row_key, short_batches, stored
from tickforge.llm.components import components
from tickforge.llm.shingles import mix, shingle_sets
from tickforge.operators.joins import matching_rows, unmatched_rows

COUNTER_BITS = 22
# Counters travel in pieces of so many, small enough for a thousand pieces to fit in a worker.
CHUNK = 1 << 12
# The order tells counts apart in so many steps per doubling.
STEPS = 16
FRAGMENTS = 8
# Lists are told apart by so many bits of their n-gram's hash.  Two that fall together only offer more pairs to count.
LIST_BITS = 40
# A list of more documents than this is dealt into parts.
PART_ROWS = 4096


def _texts(batch: pa.RecordBatch, column: str) -> list[bytes]:
    return [t or b"" for t in batch.column(column).cast(pa.binary()).to_pylist()]


def _long_batch(**columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(v, pa.int64()) for v in columns.values()], list(columns))


def _set_hash(s: np.ndarray) -> int:
    return int(s.sum(dtype=np.uint64).astype(np.int64))


def _outline(s: np.ndarray) -> np.ndarray:
    """For each of at least as many bits as ``s`` has n-grams, whether an odd number of n-grams falls on it.

    An n-gram that only one of two sets holds changes one bit, so sets differ in at least as many n-grams as bits.
    """
    bits = max(64, 1 << (len(s) - 1).bit_length())
    odd = np.bincount((s & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view(np.int64)


def _describe(words: int, id_type: pa.DataType):
    """Per document its set's hash, size and outline; per task its n-gram counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(1 << COUNTER_BITS, np.uint32)
        names = ["id", "node", "n", "outline", "chunk", "counts"]
        longs = pa.list_(pa.int64())
        for batch in batches:
            nodes, sizes, outlines = [], [], []
            for s in shingle_sets(_texts(batch, "text"), words):
                nodes.append(_set_hash(s))
                sizes.append(len(s))
                outlines.append(_outline(s) if len(s) else None)
                np.add.at(counters, _counter(s), np.uint32(1))
            found = [pa.array(nodes, pa.int64()), pa.array(sizes, pa.int64()), pa.array(outlines, longs)]
            none = [pa.nulls(len(nodes), pa.int64()), pa.nulls(len(nodes), pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *found, *none], names)
        filled = [i for i in range(0, len(counters), CHUNK) if counters[i : i + CHUNK].any()]
        for i in filled:
            part = counters[i : i + CHUNK]
            part = part.astype(np.uint8) if part.max() < 256 else part
            one = [pa.nulls(1, t) for t in (id_type, pa.int64(), pa.int64(), longs)]
            yield pa.RecordBatch.from_arrays([*one, pa.array([i // CHUNK]), pa.array([part.tobytes()], pa.binary())], names)

    return run


def _counter(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def _add_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for chunk, blob in zip(batch.column("chunk").to_pylist(), batch.column("counts").to_pylist(), strict=True):
            part = np.frombuffer(blob, np.uint8 if len(blob) == CHUNK else np.uint32)
            total[chunk] = total.get(chunk, 0) + part.astype(np.int64)
    for chunk, counts in total.items():
        columns = [pa.array([chunk], pa.int64()), pa.array([int(counts.sum())], pa.int64()), pa.array([counts.tobytes()])]
        yield pa.RecordBatch.from_arrays(columns, ["chunk", "total", "counts"])


def _levels(mean: float):
    """Per piece of the counters, how many steps above the mean each is, compressed: few are above it by much."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = (np.frombuffer(blob, np.int64) for blob in batch.column("counts").to_pylist())
            levels = ((STEPS * np.log2(np.maximum(c / mean, 1))).astype(np.uint16) for c in counts)
            packed = pa.array([zlib.compress(x.tobytes(), 1) for x in levels], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("chunk"), packed], ["chunk", "levels"])

    return run


def _commonness(counts: DataFrame) -> tuple[np.ndarray, float]:
    """Per counter, how many steps above the mean it is; the mean.

    Tasks add up the counts and work out the steps.  The driver receives only these, in a table of fixed size.
    """
    summed = stored(counts.repartition("chunk").mapInArrow(_add_counts, "chunk long, total long, counts binary"), "ngram_counts")
    total = summed.agg(F.sum("total")).first()[0] or 0
    mean = max(1.0, total / (1 << COUNTER_BITS))
    table = np.zeros(1 << COUNTER_BITS, np.uint16)
    for chunk, packed in summed.mapInArrow(_levels(mean), "chunk long, levels binary").toLocalIterator():
        table[chunk * CHUNK : (chunk + 1) * CHUNK] = np.frombuffer(zlib.decompress(packed), np.uint16)
    return table, mean


def _first(n: np.ndarray | int, part: float | int, of: int) -> int:
    """How many n-grams to look at so that two sets sharing ``part / of`` of ``n`` must meet."""
    return n - -(-n * part // of) + 1


def _postings(words: int, percent: int, common, mean: float):
    """Each set's early n-grams with their place in its order, once per task.  A list in one piece is part 0; dealt parts count from 1."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            keys, parts, who, ranks, sizes = [], [], [], [], []
            for s in shingle_sets(_texts(batch, "text"), words):
                node = _set_hash(s)
                if not len(s) or node in seen:
                    continue
                seen.add(node)
                level = common.value[_counter(s)]
                early = np.argsort(level, kind="stable")[: _first(len(s), percent, 100)]
                keys.append(s[early] >> np.uint64(64 - LIST_BITS))
                lists = np.ceil(mean * 2.0 ** ((level[early] + 1.0) / STEPS) / PART_ROWS) * (level[early] >= STEPS)
                dealt = int(mix(np.array([node]).view(np.uint64))[0] >> np.uint64(11)) % np.maximum(lists, 1).astype(np.int64)
                parts.append(np.where(lists > 1, dealt + 1, 0))
                who.append(np.full(len(early), node))
                ranks.append(np.arange(len(early)))
                sizes.append(np.full(len(early), len(s)))
                if len(keys) == 256:
                    yield _joined(keys, parts, who, ranks, sizes)
                    keys, parts, who, ranks, sizes = [], [], [], [], []
            if keys:
                yield _joined(keys, parts, who, ranks, sizes)

    return run


def _joined(keys, parts, who, ranks, sizes) -> pa.RecordBatch:
    key = np.concatenate(keys).view(np.int64)
    return _long_batch(
        key=key, part=np.concatenate(parts), node=np.concatenate(who), rank=np.concatenate(ranks), n=np.concatenate(sizes)
    )


LISTED = ["key", "part", "node", "rank", "n"]
LED = [*LISTED, "lead", "lead_rank", "lead_n"]


def _shared_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From postings sorted by list and rank, name each list's leader and drop lists of one document.

    A document alone in a dealt part stays, as the part's leader: other parts may hold more documents with its n-gram.
    """
    rest = {c: np.zeros(0, np.int64) for c in LISTED}

    def emit(rows: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
        # Several tasks may have met the same set.
        again = np.zeros(len(rows["key"]), bool)
        again[1:] = np.all([np.diff(rows[c]) == 0 for c in ("key", "part", "node")], axis=0)
        rows = {c: v[~again] for c, v in rows.items()}
        new = np.ones(len(rows["key"]) + 1, bool)
        new[1:-1] = (np.diff(rows["key"]) != 0) | (np.diff(rows["part"]) != 0)
        at = np.flatnonzero(new)
        lengths = np.diff(at)
        lead = np.repeat(at[:-1], lengths)
        keep = np.repeat(lengths > 1, lengths) | (rows["part"] > 0)
        if keep.any():
            led = {f"lead{s}": rows[c][lead][keep] for s, c in (("", "node"), ("_rank", "rank"), ("_n", "n"))}
            yield _long_batch(**{c: v[keep] for c, v in rows.items()}, **led)

    for batch in batches:
        if not batch.num_rows:
            continue
        rows = {c: np.concatenate([rest[c], batch.column(c).to_numpy()]) for c in LISTED}
        last = (rows["key"] == rows["key"][-1]) & (rows["part"] == rows["part"][-1])
        open_from = int(np.argmax(last))
        rest = {c: v[open_from:] for c, v in rows.items()}
        if open_from:
            yield from emit({c: v[:open_from] for c, v in rows.items()})
    if len(rest["key"]):
        yield from emit(rest)


def _segments(words: int, common):
    """Each document's set in fragments, cut at the same places of the global order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for node, s in zip(batch.column("node").to_pylist(), shingle_sets(_texts(batch, "text"), words), strict=True):
                place = s // np.uint64((1 << 64) // (FRAGMENTS - 1) + 1)
                place[common.value[_counter(s)] >= STEPS] = FRAGMENTS - 1
                rows += [(node, f, s[place == f].view(np.int64)) for f in np.unique(place).tolist()]
            node, fragment, grams = zip(*rows, strict=True) if rows else ((), (), ())
            columns = [pa.array(node, pa.int64()), pa.array(fragment, pa.int64()), pa.array(grams, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["node", "fragment", "grams"])

    return run


def _can_link(percent: int, a: tuple[str, str], b: tuple[str, str]) -> Column:
    """Whether two documents that share no earlier n-gram can still overlap enough; given rank and size of each."""
    most = F.least(F.col(a[1]) - F.col(a[0]), F.col(b[1]) - F.col(b[0]))
    return (100 + percent) * most >= percent * (F.col(a[1]) + F.col(b[1]))


def _pair(a: str, b: str) -> list[Column]:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def _apart(a: str, b: str) -> Column:
    """In how many n-grams two sets differ at least, by their outlines; the longer one is folded to the other's length."""
    length = F.least(F.size(a), F.size(b))
    fold = lambda x: F.when(
        F.size(x) > length, F.zip_with(F.slice(x, 1, length), F.slice(x, length + 1, length), lambda p, q: p.bitwiseXOR(q))
    ).otherwise(F.col(x))
    return F.aggregate(F.zip_with(fold(a), fold(b), lambda p, q: F.bit_count(p.bitwiseXOR(q))), F.lit(0), lambda total, n: total + n)


def _split_lists(placed: DataFrame) -> DataFrame:
    """``key, main`` of the lists that hold several components; ``main`` is the component of the list's first document.

    Lists of the same documents offer the same pairs.  Of these lists only the earliest in the order stays: if a pair's
    first shared n-gram has one of them, it is that one.
    """
    split = placed.groupBy("key").agg(
        F.min(F.struct("rank", "node", "root")).alias("top"),
        F.min("root").alias("low"),
        F.max("root").alias("high"),
        F.bit_xor(F.xxhash64("node")).alias("members"),
        F.count("*").alias("size"),
    )
    earliest = split.filter("low <> high").groupBy("members", "size").agg(F.min(F.struct("top", "key")).alias("first"))
    return earliest.select("first.key", F.col("first.top.root").alias("main"))


class _Counter:
    """Counts the overlaps of given pairs, fragment by fragment."""

    def __init__(self, docs: DataFrame, nodes: DataFrame, words: int, percent: int, common):
        self.docs, self.nodes, self.words, self.percent, self.common = docs, nodes, words, percent, common

    def _possible(self, pairs: DataFrame) -> DataFrame:
        """The pairs whose outlines allow a link, with the size of both sets together."""
        a, b = (self.nodes.select(F.col("node").alias(x), F.col("n").alias(f"n_{x}"), F.col("outline").alias(f"outline_{x}")) for x in "ab")
        sizes = F.col("n_a") + F.col("n_b")
        enough = (100 + self.percent) * (sizes - _apart("outline_a", "outline_b")) >= 2 * self.percent * sizes
        return pairs.join(a, "a").join(b, "b").filter(enough).select("a", "b", sizes.alias("sizes"))

    def links(self, pairs: DataFrame) -> DataFrame:
        """The pairs that reach the threshold."""
        able = stored(self._possible(pairs.distinct()), "near_pairs")
        ends = able.select(F.col("a").alias("node")).union(able.select("b")).distinct()
        wanted = stored(ends.join(self.nodes.select("id", "node"), "node"), "near_nodes")
        texts = matching_rows(self.docs, wanted, "id").select("node", "text").transform(short_batches)
        cut = stored(texts.mapInArrow(_segments(self.words, self.common), "node long, fragment long, grams array<long>"), "near_segments")
        a, b = (cut.select(F.col("node").alias(x), "fragment", F.col("grams").alias(f"grams_{x}")) for x in "ab")
        shared = F.size(F.array_intersect("grams_a", "grams_b")).alias("shared")
        partial = able.join(a, "a").join(b, ["b", "fragment"]).select("a", "b", "sizes", "fragment", shared)
        # A repeated row brings the same segment again: count it once.
        once = partial.groupBy("a", "b", "sizes", "fragment").agg(F.max("shared").alias("shared"))
        both = once.groupBy("a", "b", "sizes").agg(F.sum("shared").alias("both"))
        return stored(both.filter((100 + self.percent) * F.col("both") >= self.percent * F.col("sizes")).select("a", "b"), "near_links")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 75) -> DataFrame:
    """One row per input row: ``id_col, n_shingles, component_id``.

    Two documents link when the Jaccard similarity of their sets of
    ``words``-grams is at least ``percent`` in a hundred; ``component_id`` is
    the smallest id reachable over links.  Null or blank texts have an empty
    set and link with nothing, not even each other.  Documents with equal sets
    are always one component.  Rows may repeat an id only with the same text.
    A row with a null id belongs to the component of the rows with its very
    set, if any, and links with nothing else.  Only the two named columns are
    read.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = docs.schema["id"].dataType
    described = T.StructType([T.StructField("id", id_type)]).add("node", "long").add("n", "long").add("outline", T.ArrayType(T.LongType())).add("chunk", "long").add("counts", "binary")
    arrow_type = docs.select("id").limit(0).toArrow().schema.field("id").type
    found = stored(docs.transform(short_batches).mapInArrow(_describe(words, arrow_type), described), "ngram_sets")
    sets = found.filter("chunk is null").select("id", "node", "n", "outline")
    levels, mean = _commonness(found.filter("chunk is not null").select("chunk", "counts"))
    common = spark.sparkContext.broadcast(levels)

    named = sets.filter("n > 0 and id is not null")
    nodes = stored(named.groupBy("node").agg(F.min("id").alias("id"), F.first("n").alias("n"), F.first("outline").alias("outline")), "ngram_nodes")
    texts = docs.filter("id is not null").select("text")
    lists = (
        texts.transform(short_batches).mapInArrow(_postings(words, percent, common, mean), ", ".join(f"{c} long" for c in LISTED))
        .repartition("key", "part")
        .sortWithinPartitions("key", "part", "rank", "node")
        .mapInArrow(_shared_lists, ", ".join(f"{c} long" for c in LED))
    )
    lists = stored(lists, "ngram_lists")

    count = _Counter(docs, nodes, words, percent, common)
    to_leader = lists.filter("node <> lead").filter(_can_link(percent, ("rank", "n"), ("lead_rank", "lead_n"))).select(*_pair("node", "lead"))
    heads = lists.filter("part > 0 and node = lead").select("key", "node", "rank", "n")
    top = heads.groupBy("key").agg(F.min(F.struct("rank", "node", "n")).alias("top"), F.count("*").alias("parts")).filter("parts > 1")
    between_parts = heads.join(top, "key").filter("node <> top.node").select("node", F.col("top.node").alias("lead")).select(*_pair("node", "lead"))
    links = count.links(to_leader.union(between_parts))
    joined = components(links)

    placed = stored(lists.join(joined, "node", "left").select("key", "node", "rank", "n", F.coalesce("root", "node").alias("root")), "ngram_placed")
    apart = placed.join(_split_lists(placed), "key")
    outside = apart.filter("root <> main").select("key", *(F.col(c).alias(f"x_{c}") for c in ("node", "rank", "n", "root")))
    rest = (
        outside.join(apart, "key")
        .filter("x_root <> root and (root = main or x_node < node)")
        .filter(_can_link(percent, ("x_rank", "x_n"), ("rank", "n")))
        .select(*_pair("x_node", "node"))
    )
    more = count.links(rest)
    if not more.isEmpty():
        joined = components(links.union(more))

    named = nodes.select("id", "node").join(joined, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = named.groupBy("root").agg(F.min("id").alias("component_id"))
    component = named.join(smallest, "root").select("node", "component_id")
    return sets.join(component, "node", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 75) -> DataFrame:
    """The rows of ``docs``, unchanged, but of each component only the one with the smallest id, null before all others.

    An id may name several texts: of these, only the linked ones go.
    """
    row = row_key(id_col, text_col).alias("row")
    found = near_duplicates(docs.select(row, F.col(text_col).alias("text")), "row", "text", words, percent)
    gone = stored(found.filter("row <> component_id").select("row").distinct(), "near_copies")
    return unmatched_rows(docs.select(row, F.struct("*").alias("doc")), gone, "row").select("doc.*")


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the smallest id of its group of near duplicates."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
