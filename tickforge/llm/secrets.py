"""Find secrets in texts and tell live-looking ones from widely copied examples.

A worker finds candidates by pattern.  Their hashes are then counted over the
whole corpus by distinct repositories and owners: a value that several owners
or many repositories have is an example out of some manual; a rarer one looks
live.  Long random-looking tokens match no pattern of their own and count as
secrets only if they look live.
"""

from __future__ import annotations

import hashlib
import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickforge.llm.common import read_table, short_batches, stored

# In the order in which spans at the same place are listed.
KINDS = ["assign", "access", "hex", "token"]
ASSIGN = re.compile(rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE)
ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
HEX = re.compile(rb"[0-9a-f]{32,}")
TOKEN = re.compile(rb"[A-Za-z0-9_-]{24,}")
# Characters that every assignment has, to skip most texts at once.
NAMES = re.compile(rb"pass|secret|token|api", re.IGNORECASE)


def _entropy(value: bytes) -> float:
    return -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values())


def _random_looking(value: bytes) -> bool:
    kinds = (value.lower() != value, value.upper() != value, any(48 <= c < 58 for c in value))
    return all(kinds) and _entropy(value) >= 4.0


def find_candidates(text: bytes) -> list[tuple[int, int, int, bytes]]:
    """``(start, kind, end, secret value)`` in UTF-8 bytes, in order; kinds as in ``KINDS``."""
    found = []
    if NAMES.search(text):
        found += [(m.start(), 0, m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end(), m[0]) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end(), m[0]) for m in HEX.finditer(text)]
    found.sort()
    # Up to each span, how far the spans reach: a token is free if those that start before its end reach no further than its start.
    starts, reach = [0, *(start for start, *_ in found)], [0, *accumulate((end for _, _, end, _ in found), max)]
    found += [
        (m.start(), 3, m.end(), m[0])
        for m in TOKEN.finditer(text)
        if _random_looking(m[0]) and reach[max(bisect_left(starts, m.end()) - 1, 0)] <= m.start()
    ]
    return sorted(found)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, digests, spans = [], [], []
        for text in batch.column("text").cast(pa.binary()).to_pylist():
            own, chars, seen = [], 0, 0
            for start, kind, end, value in find_candidates(text or b""):
                # Spans count code points; what lies before the last start has been counted.
                chars, seen = chars + len(text[seen:start].decode()), start
                own.append({"start": chars, "kind": kind, "end": chars + end - start, "value": hashlib.sha256(value).hexdigest()[:32]})
            base = [s for s in own if s["kind"] < 3]
            counts.append([sum(s["kind"] == k for s in base) for k in range(3)])
            listed = ",".join(f"{KINDS[s['kind']]}:{s['start']}:{s['end']}" for s in base)
            digests.append(hashlib.sha256(listed.encode()).hexdigest())
            spans.append(own)
        columns = [pa.array([c[k] for c in counts], pa.int64()) for k in range(3)]
        columns += [pa.array(digests, pa.string()), pa.array(spans, SPANS)]
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], *columns], ["id", "repository", "owner", *FOUND])


SPANS = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64()), ("value", pa.string())]))
FOUND = ["n_assign", "n_access", "n_hex", "base_sha256", "found"]


def find_secrets(
    docs: DataFrame,
    repository: str = "doc_id",
    owner: str = "source",
    id_col: str = "doc_id",
    text_col: str = "text",
    example_owners: int = 2,
    example_repositories: int = 10,
) -> DataFrame:
    """One row per input row: ``id_col, n_assign, n_access, n_hex, base_sha256, spans, n_live, n_example, spread``.

    ``spans`` lists every secret as kind:start:end in code points, end
    exclusive; ``base_sha256`` is the digest of this list without the
    ``token`` kind.  ``spread`` tells, for each of ``spans``, how many distinct
    ``owners`` and ``repositories`` have its value.  A value with at least
    ``example_owners`` owners or ``example_repositories`` repositories counts
    as an example, any other as live.  A repository is told by its owner and
    name.  Null owners are one owner.  A null text has no secrets.  Rows that
    repeat an id keep their own results.  Only the named columns are read; an
    empty table gives an empty result.
    """
    columns = {"id": id_col, "repository": repository, "owner": owner, "text": text_col}
    docs = docs.select(*(F.col(c).alias(name) for name, c in columns.items()))
    span = T.StructType().add("start", "long").add("kind", "integer").add("end", "long").add("value", "string")
    schema = T.StructType(docs.schema.fields[:3])
    for name in FOUND[:3]:
        schema = schema.add(name, "long")
    schema = schema.add("base_sha256", "string").add("found", T.ArrayType(span))
    scanned = stored(docs.transform(short_batches).mapInArrow(_scan, schema).withColumn("row", F.monotonically_increasing_id()), "secret_candidates")

    spans = scanned.filter(F.size("found") > 0).select("row", "repository", "owner", F.explode("found").alias("s")).select("row", "repository", "owner", "s.*")
    # Reduce to distinct places before counting, so a value copied everywhere never meets in one task.
    places = spans.groupBy("value", "owner", "repository").count()
    owners = places.groupBy("value", "owner").agg(F.count("*").alias("repositories"))
    spread = owners.groupBy("value").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))
    live = (F.col("owners") < example_owners) & (F.col("repositories") < example_repositories)
    judged = spans.join(spread, "value").withColumn("live", live).filter("kind < 3 or live")
    texts = F.transform(F.array_sort("all"), lambda s: F.concat_ws(":", F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1), s["start"], s["end"]))
    counts = F.transform(F.array_sort("all"), lambda s: F.struct(s["owners"].alias("owners"), s["repositories"].alias("repositories")))
    per_row = (
        judged.groupBy("row")
        .agg(
            F.collect_list(F.struct("start", "kind", "end", "owners", "repositories")).alias("all"),
            F.count_if("live").alias("n_live"),
            F.count_if(~F.col("live")).alias("n_example"),
        )
        .select("row", F.array_join(texts, ",").alias("spans"), "n_live", "n_example", counts.alias("spread"))
    )
    return scanned.join(per_row, "row", "left").select(
        F.col("id").alias(id_col),
        *FOUND[:4],
        F.coalesce("spans", F.lit("")).alias("spans"),
        *(F.coalesce(c, F.lit(0)).alias(c) for c in ("n_live", "n_example")),
        F.coalesce("spread", F.array()).alias("spread"),
    )


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document; a document is a repository of its own and its source the owner."""
    return find_secrets(read_table(spark, tables_dir, "documents"))
