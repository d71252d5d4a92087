"""Ranked search for words, reading impact lists only as far as a ranking needs.

A term is a run of characters other than ASCII punctuation, white space and
control characters; only A-Z are lower-cased.  A document's impact for a term
grows with its occurrences and falls with the document's length and with the
number of documents that hold the term.

Documents are dealt into blocks.  For each term a block has a list of its
documents, highest impact first.  The lists of a query are read side by side,
and each document met is looked up in all of them, which also tells its
position there.  A list's best position is the last one before which none is
unseen.  No document that is still unseen can score more than the impacts at
the best positions together, so reading stops once that sum is below the
``k``-th best score.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.llm.common import read_table, stored
from tickforge.llm.search import Best, best_matches, packed, rows_per_batch

BLOCK_POSTINGS, BLOCK_QUERIES = 250_000, 500
# Texts are cut into terms in pieces of this many bytes, so that a long one fits in memory.
PIECE = 1 << 20
_KEPT = {*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)}
_CLEAN = bytes(b if b in _KEPT else 0x20 for b in range(256)).lower()


def term_counts(text: str) -> Counter:
    """How often a text holds each of its terms, as UTF-8."""
    data, counts, start = text.encode().translate(_CLEAN), Counter(), 0
    while start < len(data):
        end = data.find(b" ", start + PIECE)
        end = len(data) if end < 0 else end
        counts.update(data[start:end].split())
        start = end
    return counts


def _postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for every term of a text, and one with an empty term for all of its terms together."""
    for batch in batches:
        heads, terms, times = [], [], []
        for row, doc_id, text in zip(*(batch.column(c).to_pylist() for c in ("row", "id", "text")), strict=True):
            counts = term_counts(text or "")
            if total := counts.total():
                heads.append((row, doc_id, total, len(counts) + 1))
                terms += [b"", *counts]
                times += [total, *counts.values()]
            if len(terms) > BLOCK_POSTINGS:
                yield _batch(heads, terms, times)
                heads, terms, times = [], [], []
        yield _batch(heads, terms, times)


def _batch(heads: list[tuple], terms: list[bytes], times: list[int]) -> pa.RecordBatch:
    *columns, sizes = np.array(heads, np.int64).reshape(-1, 4).T
    columns = [*(np.repeat(c, sizes) for c in columns), pa.array(terms, pa.binary()), pa.array(times, pa.int64())]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["row", "doc_id", "n", "term", "tf"])


POSTINGS = "row long, doc_id long, n long, term binary, tf long"


def postings(texts: DataFrame) -> DataFrame:
    """``row, doc_id, n, term, tf`` of a table with the columns ``id`` and ``text``; ``row`` tells rows with one id apart."""
    return texts.withColumn("row", F.monotonically_increasing_id()).mapInArrow(_postings, POSTINGS)


def impacts(found: DataFrame) -> DataFrame:
    """``row, doc_id, term, impact`` from the postings of some terms and those of the empty one."""
    n_docs, n_terms = found.filter(F.col("term") == b"").agg(F.count("*"), F.sum("tf")).first()
    held = found.filter(F.col("term") != b"")
    rare = F.floor(1000 * F.log((2 * F.lit(n_docs) + 2) / (2 * F.count("*") + 1)))
    weights = stored(held.groupBy("term").agg(rare.alias("weight")), "term_weights")
    length = f"(75 + (25 * n * {n_docs}L) div {n_terms or 1}L)"
    impact = F.expr(f"weight * ((1000000000 * tf) div (1000 * tf + 12 * {length}))")
    return held.join(weights, "term").select("row", "doc_id", "term", impact.alias("impact"))


class ImpactList:
    """The documents of a block that hold a term, highest impact first."""

    def __init__(self, docs: np.ndarray, impacts: np.ndarray):
        order = np.argsort(-impacts, kind="stable")
        self.docs, self.impacts = docs[order], impacts[order]
        self.place = np.argsort(self.docs)
        self.by_doc = self.docs[self.place]

    def positions(self, docs: np.ndarray) -> np.ndarray:
        """Where each of ``docs`` stands in the list; -1 for those that are not in it."""
        at = np.minimum(np.searchsorted(self.by_doc, docs), len(self.docs) - 1)
        return np.where(self.by_doc[at] == docs, self.place[at], -1)


def best_position_search(lists: list[tuple[ImpactList, int]], n_docs: int, k: int, floor: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Documents and scores, among them all of the ``k`` best that reach ``floor``.

    ``lists`` has each term's list and how often the query holds the term.
    """
    met = np.zeros(n_docs, bool)
    seen = [np.zeros(len(found.docs) + 1, bool) for found, _ in lists]
    top = np.zeros(0, np.int64)
    start, depth = 0, 16
    while True:
        docs = np.unique(np.concatenate([found.docs[start : start + depth] for found, _ in lists]))
        docs = docs[~met[docs]]
        met[docs] = True
        scores, bound = np.zeros(len(docs), np.int64), 0
        for (found, times), known in zip(lists, seen, strict=True):
            at = found.positions(docs)
            held = at >= 0
            scores[held] += times * found.impacts[at[held]]
            known[at[held]] = True
            best = int(known.argmin()) - 1
            if best < len(found.docs) - 1:  # what a list read to its end can add is nothing
                bound += times * int(found.impacts[best])
        yield docs, scores
        top = np.sort(np.append(top, scores))[-k:]
        start, depth = start + depth, 2 * depth
        kth = max(floor, int(top[0])) if len(top) == k else floor
        if bound < kth or all(start >= len(found.docs) for found, _ in lists):
            return


class Block:
    """The impact lists of one block of documents, made when a query asks for them."""

    def __init__(self, row: dict):
        rows, doc_ids, terms, values = (
            row[c].values.to_numpy(zero_copy_only=False) for c in ("row", "id", "term", "impact")
        )
        _, first, self.docs = np.unique(rows, return_index=True, return_inverse=True)
        self.doc_ids, self.values = doc_ids[first], values
        order = np.argsort(terms, kind="stable")
        names, starts = np.unique(terms[order], return_index=True)
        self.terms = dict(zip(names.tolist(), np.split(order, starts[1:]), strict=True))
        self.lists: dict[int, ImpactList] = {}

    def list_of(self, term: int) -> ImpactList:
        if term not in self.lists:
            held = self.terms[term]
            self.lists[term] = ImpactList(self.docs[held], self.values[held])
        return self.lists[term]


def _search(row: dict, best: Best) -> None:
    block = Block(row)
    for i, asked in enumerate(row["terms"].as_py()):
        lists = [(block.list_of(t["number"]), t["times"]) for t in asked if t["number"] in block.terms]
        if lists:
            for docs, scores in best_position_search(lists, len(block.doc_ids), best.k, best.floor(i)):
                able = scores >= max(best.floor(i), 1)
                best.add(i, scores[able], block.doc_ids[docs[able]])


def ranked_documents(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` best documents of each item, equal scores by ascending id.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``; other columns are ignored.  Null texts are empty, and rows whose
    id is null take no part in the ranking or the counts.  Documents that
    score 0 are left out, as are items without any other.  Documents that
    repeat an id each count; an item id that repeats stands for its smallest text.
    """
    asked = items.filter("item_id is not null").groupBy(F.col("item_id").cast("long").alias("id")).agg(F.min("text").alias("text"))
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text").filter("id is not null")
    with rows_per_batch(docs.sparkSession, 500):
        item_terms = stored(postings(asked), "item_terms")
        terms = stored(item_terms.select("term").distinct().withColumn("number", F.monotonically_increasing_id()), "terms")
        found = stored(postings(texts).join(terms.select("term"), "term", "left_semi"), "postings")
    asked_terms = item_terms.filter(F.col("term") != b"").join(terms, "term").groupBy(F.col("doc_id").alias("query_id"))
    queries = asked_terms.agg(F.collect_list(F.struct("number", F.col("tf").alias("times"))).alias("terms"))
    numbered = impacts(found).join(terms, "term").select("row", F.col("doc_id").alias("id"), F.col("number").alias("term"), "impact")
    blocks = F.pmod(F.xxhash64("row"), F.lit(1 + found.count() // BLOCK_POSTINGS)).alias("block")
    dealt = numbered.groupBy(blocks).agg(*(F.collect_list(c).alias(c) for c in numbered.columns)).drop("block")
    best = best_matches(packed(queries, BLOCK_QUERIES), dealt, k, _search)
    return best.select(F.col("query_id").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")


def benchmark_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return ranked_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
