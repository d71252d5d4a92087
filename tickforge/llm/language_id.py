"""Language identification that labels the spans of mixed-language texts.

Every word gets a score per language from its letter trigrams.  The script of
a word first narrows the languages it can belong to.  A Viterbi pass then finds
the best labelling of all words of a text, where each change of language costs
a penalty, so single odd words don't break a span.  The text's language is the
one that covers most of its letters.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickforge.llm.common import read_table, short_batches

# First code points of the ranges that tell scripts apart; 0 is Latin, -1 no script.
SCRIPT_RANGES = [
    (0x0000, 0), (0x0250, -1), (0x0370, 1), (0x0400, 2), (0x0530, 3), (0x0590, 4), (0x0600, 5), (0x0700, -1),
    (0x0750, 5), (0x0780, -1), (0x0900, 6), (0x0980, 7), (0x0A00, -1), (0x0B80, 8), (0x0C00, -1), (0x0E00, 9),
    (0x0E80, -1), (0x10A0, 10), (0x1100, 11), (0x1200, 12), (0x13A0, -1), (0x1E00, 0), (0x1F00, 1), (0x2000, -1),
    (0x3040, 13), (0x3100, -1), (0x3400, 14), (0xA000, -1), (0xAC00, 11), (0xD7B0, -1), (0x20000, 14), (0x30000, -1),
]
SCRIPTS = 15
GRAM_BITS = 16
SWITCH_COST = 12.0
UNDETERMINED = "und"
BLOCK_BYTES = 1 << 18

_FROM = np.array([a for a, _ in SCRIPT_RANGES])
_SCRIPT = np.array([s for _, s in SCRIPT_RANGES])
_LETTER = np.zeros(256, np.uint8)
_LETTER[ord("a") : ord("z") + 1] = range(ord("a"), ord("z") + 1)
_LETTER[0x80:] = range(0x80, 0x100)


@dataclass
class Words:
    """The letter runs of a block of texts."""

    grams: np.ndarray  # trigram around every byte of the block
    first: np.ndarray  # where each word begins
    last: np.ndarray  # and ends
    script: np.ndarray
    bounds: np.ndarray  # index of each text's first word


# Quotes, dashes and other marks beyond ASCII, by their length in UTF-8.  They separate words, as ASCII marks do.
MARKS = [
    (re.compile(rb"\xc2[\x80-\xbf]"), b"  "),
    (re.compile(rb"\xe2[\x80\x81].|\xe3\x80[\x80-\x84\x88-\x9f]|\xef\xbc[\x81-\x8f\x9a-\xa0]", re.DOTALL), b"   "),
]


def find_words(texts: list[bytes]) -> Words:
    block = b" ".join(texts).lower()
    for marks, space in MARKS:
        block = marks.sub(space, block)
    raw = np.frombuffer(block, np.uint8)
    code = np.zeros(len(raw) + 2, np.uint32)
    code[1:-1] = _LETTER[raw]
    grams = ((code[:-2] << 16 | code[1:-1] << 8 | code[2:]) * np.uint32(0x9E3779B1)) >> np.uint32(32 - GRAM_BITS)
    edges = np.diff((code > 0).astype(np.int8))
    first, last = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    script = np.zeros(len(first), np.int64)
    # The first letter beyond ASCII tells the script; a word without one is Latin.
    lead = np.flatnonzero(raw >= 0xC2)
    if len(lead):
        b = np.zeros(len(raw) + 3, np.int64)
        b[: len(raw)] = raw
        x, y, z, u = (b[lead + i] for i in range(4))
        point = np.where(
            x < 0xE0,
            (x & 31) << 6 | y & 63,
            np.where(x < 0xF0, (x & 15) << 12 | (y & 63) << 6 | z & 63, (x & 7) << 18 | (y & 63) << 12 | (z & 63) << 6 | u & 63),
        )
        word = np.searchsorted(first, lead, "right") - 1
        word, at = np.unique(word, return_index=True)
        script[word] = _SCRIPT[np.searchsorted(_FROM, point[at], "right") - 1]
    bounds = np.searchsorted(first, np.cumsum([0, *(len(t) + 1 for t in texts)]))
    return Words(grams, first, last, script, bounds)


@dataclass
class LanguageModel:
    languages: list[str]
    scores: np.ndarray  # trigram x language: log-likelihood against the languages' mean
    scripts: np.ndarray  # script x language: whether the language is written so

    def word_scores(self, words: Words) -> np.ndarray:
        total = np.zeros((len(words.grams) + 1, len(self.languages)))
        np.cumsum(self.scores[words.grams], axis=0, out=total[1:], dtype=np.float64)
        scores = total[words.last] - total[words.first]
        allowed = self.scripts[words.script]
        scores[~allowed & allowed.any(axis=1, keepdims=True)] -= 10 * SWITCH_COST
        scores[~allowed.any(axis=1)] = 0
        return scores


def best_labels(scores: np.ndarray, bounds: np.ndarray, cost: float = SWITCH_COST) -> np.ndarray:
    """Each word's language on the best path through its text (``bounds``: where texts begin)."""
    labels = np.zeros(len(scores), np.int64)
    mixed = []
    for k, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
        if a == b:
            continue
        # No stretch of words favours another language by a change's cost: one label is best.
        own = scores[a:b]
        best = int(own.sum(axis=0).argmax())
        run = np.zeros((b - a + 1, own.shape[1]))
        np.cumsum(own - own[:, best : best + 1], axis=0, out=run[1:])
        labels[a:b] = best
        if (run - np.minimum.accumulate(run, axis=0)).max() > cost:
            mixed.append(k)
    if mixed:
        _viterbi(scores, bounds, np.array(mixed), cost, labels)
    return labels


def _viterbi(scores: np.ndarray, bounds: np.ndarray, texts: np.ndarray, cost: float, labels: np.ndarray) -> None:
    """All ``texts`` step through their words side by side, the longest first."""
    lengths = bounds[texts + 1] - bounds[texts]
    order = np.argsort(-lengths, kind="stable")
    start, lengths = bounds[texts][order], lengths[order]
    running = np.searchsorted(-lengths, -np.arange(lengths[0]), "left")  # texts longer than t
    value = np.zeros((len(texts), scores.shape[1]))
    changed = np.zeros(scores.shape, bool)
    source = np.zeros(len(scores), np.int64)
    for t, n in enumerate(running):
        at = start[:n] + t
        best = value[:n].argmax(axis=1)
        top = value[np.arange(n), best][:, None] - cost
        changed[at] = top > value[:n]
        source[at] = best
        value[:n] = np.maximum(value[:n], top) + scores[at]
    state = value.argmax(axis=1)
    for t in range(len(running) - 1, -1, -1):
        n = running[t]
        at = start[:n] + t
        labels[at] = state[:n]
        state[:n] = np.where(changed[at, state[:n]], source[at], state[:n])


def _blocks(texts: list[bytes]) -> Iterator[list[bytes]]:
    block, size = [], 0
    for text in texts:
        block.append(text)
        size += len(text)
        if size > BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trigram and script counts by language; scripts are numbered after the trigrams."""
    for batch in batches:
        texts, langs = batch.column("text").cast(pa.binary()).to_pylist(), np.array(batch.column("lang").to_pylist())
        for lang in np.unique(langs):
            for block in _blocks([texts[i] for i in np.flatnonzero(langs == lang)]):
                words = find_words(block)
                inside = np.repeat(words.first, words.last - words.first)
                counts = np.bincount(words.grams[inside + _steps(words.last - words.first)], minlength=1 << GRAM_BITS)
                counts = np.r_[counts, np.bincount(words.script[words.script >= 0], minlength=SCRIPTS)]
                feature = np.flatnonzero(counts)
                columns = [pa.array([str(lang)] * len(feature)), pa.array(feature, pa.int64()), pa.array(counts[feature], pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "feature", "n"])


def _steps(lengths: np.ndarray) -> np.ndarray:
    """0, 1, ... up to each length, one after the other."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def train_languages(labelled: DataFrame, per_language: int = 2000) -> LanguageModel:
    """Learn from ``text`` and ``lang``; rows that lack either are left out.

    About ``per_language`` texts of each language are drawn by their hash,
    the same ones in every run.  The model's size depends on the number of
    languages alone.
    """
    usable = labelled.select("text", "lang").filter("text is not null and lang is not null")
    sizes = {r.lang: r.n for r in usable.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((1 << GRAM_BITS, 0), np.float32), np.zeros((SCRIPTS + 1, 0), bool))
    share = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, per_language / n))))
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / (1 << 20)
    counted = usable.filter(draw < share[F.col("lang")]).transform(short_batches).mapInArrow(_count_grams, "lang string, feature long, n long")
    table = counted.groupBy("lang", "feature").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(((1 << GRAM_BITS) + SCRIPTS, len(languages)))
    column = np.searchsorted(languages, table.column("lang").to_pylist()) if table.num_rows else []
    counts[table.column("feature").to_numpy(), column] = table.column("n").to_numpy()
    grams, scripts = counts[: 1 << GRAM_BITS] + 0.5, counts[1 << GRAM_BITS :]
    scores = np.log(grams / grams.sum(axis=0))
    used = scripts >= 0.01 * np.maximum(scripts.sum(axis=0), 1)
    nowhere = np.zeros((1, len(languages)), bool)  # script -1
    return LanguageModel(languages, (scores - scores.mean(axis=1, keepdims=True)).astype(np.float32), np.vstack([used, nowhere]))


def label_texts(model: LanguageModel, texts: list[bytes]) -> Iterator[tuple[str, float, list[dict], float]]:
    """Language, score and spans of each text, and the part of its letters that belongs to any language."""
    for block in _blocks(texts):
        words = find_words(block)
        labels = best_labels(model.word_scores(words), words.bounds) if model.languages else None
        known = model.scripts[words.script].any(axis=1)
        at = 0
        for k, text in enumerate(block):
            yield _label(model, text, words, labels, known, k, at)
            at += len(text) + 1


def _label(model: LanguageModel, text: bytes, words: Words, labels: np.ndarray, known: np.ndarray, k: int, at: int) -> tuple:
    """The ``k``-th text of a block, which begins at byte ``at``."""
    a, b = words.bounds[k], words.bounds[k + 1]
    if a == b or not model.languages or not (text.lower() != text.upper() or any(map(str.isalpha, text.decode()))):
        return UNDETERMINED, 0.0, [], 0.0
    own, letters = labels[a:b], (words.last - words.first)[a:b]
    best = int(np.bincount(own, letters).argmax())
    counted = letters * known[a:b]
    score = float(counted[own == best].sum() / letters.sum())
    cut = np.r_[0, np.flatnonzero(np.diff(own)) + 1, b - a]
    spans, chars, seen = [], 0, 0
    for i, j in zip(cut[:-1], cut[1:], strict=True):
        start, end = words.first[a + i] - at, words.last[a + j - 1] - at
        chars += len(text[seen:start].decode())
        length = len(text[start:end].decode())
        spans.append({"start": chars, "end": chars + length, "lang": model.languages[own[i]]})
        chars, seen = chars + length, end
    return model.languages[best], score, spans, float(counted.sum() / letters.sum())


def _texts(batch: pa.RecordBatch, column: str) -> list[bytes]:
    return [t or b"" for t in batch.column(column).cast(pa.binary()).to_pylist()]


SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("lang", pa.string())]))


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``id_col, lang_pred, score, spans``.

    ``score`` is the part of the text's letters that belongs to ``lang_pred``.
    ``spans`` labels stretches of the text, in code points.  A null text or
    one without letters is ``und`` with score 0, and so is every text if the
    model has learned no language.  Letters of a script that no learned
    language uses count for no language.  Only the two named columns are read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(label_texts(shared.value, _texts(batch, "text")))
            lang, score, spans, _ = zip(*found, strict=True) if found else ((), (), (), ())
            columns = [batch.column("id"), pa.array(lang, pa.string()), pa.array(score, pa.float64()), pa.array(spans, SPANS)]
            yield pa.RecordBatch.from_arrays(columns, [id_col, "lang_pred", "score", "spans"])

    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = T.StructType([T.StructField(id_col, docs.schema["id"].dataType)]).add("lang_pred", "string").add("score", "double")
    span = T.StructType().add("start", "long").add("end", "long").add("lang", "string")
    return docs.transform(short_batches).mapInArrow(run, schema.add("spans", T.ArrayType(span)))


def keep_identified(docs: DataFrame, model: LanguageModel, least_share: float = 0.5, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, unchanged, whose text has at least ``least_share`` of its letters in learned languages, one or several."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = label_texts(shared.value, _texts(batch, text_col))
            yield batch.filter(pa.array([lang != UNDETERMINED and share >= least_share for lang, _, _, share in found], pa.bool_()))

    return docs.transform(short_batches).mapInArrow(run, docs.schema)


def held_out(id_col: str = "doc_id"):
    """A third of all documents, chosen by id, that training never sees."""
    return F.crc32(F.col(id_col).cast("string")) % 3 == 1


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the documents that are not held out."""
    docs = read_table(spark, tables_dir, "documents")
    found = identify_languages(docs, train_languages(docs.filter(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "spans")
