"""Document fingerprints that compare texts of very unequal length.

A fingerprint keeps every shingle hash below a fixed fraction of the hash
range, so its size follows the text's.  Two fingerprints are samples of the
same part of the range: the share of common hashes estimates how much of one
text the other contains, and the union of fingerprints is the fingerprint of
the texts together.  Short texts would keep next to nothing, so they keep their
smallest hashes beyond the fraction; each fingerprint says up to where it is
complete, and a comparison looks no further than both are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickforge.llm.common import short_batches
from tickforge.llm.shingles import shingle_sets

FRACTION = 1 / 8
LEAST = 64
_ALL = (1 << 64) - 1


def sketch(hashes: np.ndarray, fraction: float = FRACTION, least: int = LEAST) -> bytes:
    """Big-endian 64-bit numbers: the hash up to which it is complete, then the hashes kept, in order."""
    limit = int(fraction * 2**64) - 1
    n = max(int(np.searchsorted(hashes, np.uint64(limit), "right")), min(least, len(hashes)))
    upto = _ALL if n == len(hashes) else max(limit, int(hashes[n - 1]))
    return np.concatenate([np.array([upto], np.uint64), hashes[:n]]).astype(">u8").tobytes()


def _common(a: bytes, b: bytes) -> tuple[int, int, int]:
    """Hashes in both, in ``a`` and in ``b``, as far as both are complete.  A text without words equals itself alone."""
    if len(a) == 8:
        return int(a == b), 1, 1
    x, y = np.frombuffer(a, ">u8").astype(np.uint64), np.frombuffer(b, ">u8").astype(np.uint64)
    upto = min(x[0], y[0])
    x, y = (s[1 : 1 + np.searchsorted(s[1:], upto, "right")] for s in (x, y))
    return len(np.intersect1d(x, y, assume_unique=True)), len(x), len(y)


@F.pandas_udf(T.DoubleType())
def likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    """Estimated Jaccard similarity of two fingerprints' texts; 1 for two texts without words."""
    found = (_common(x, y) for x, y in zip(a, b, strict=True))
    return pd.Series([both / max(1, m + n - both) for both, m, n in found], dtype=float)


@F.pandas_udf(T.DoubleType())
def containment(a: pd.Series, b: pd.Series) -> pd.Series:
    """Estimated part of the first text's shingles that the second has; 0 for a text without words, unless both are."""
    found = (_common(x, y) for x, y in zip(a, b, strict=True))
    return pd.Series([both / max(1, m) for both, m, _ in found], dtype=float)


@F.pandas_udf(T.BinaryType())
def merged(a: pd.Series, b: pd.Series) -> pd.Series:
    """The fingerprint of two texts together."""

    def union(x: bytes, y: bytes) -> bytes:
        s, t = np.frombuffer(x, ">u8").astype(np.uint64), np.frombuffer(y, ">u8").astype(np.uint64)
        upto = min(s[0], t[0])
        both = np.union1d(s[1:], t[1:])
        return np.concatenate([[upto], both[both <= upto]]).astype(">u8").tobytes()

    return pd.Series([union(x, y) for x, y in zip(a, b, strict=True)], dtype=object)


def fingerprint_texts(df: DataFrame, texts: dict[str, str], words: int = 5) -> DataFrame:
    """Replace each text column named in ``texts`` by its fingerprint, a binary column of the given name.

    Other columns pass through; a new name must not be among them.  A null
    text counts as empty, and texts that differ only in the case of A-Z or in
    white space have equal fingerprints.  An empty table gives an empty result.
    """
    others = [c for c in df.columns if c not in texts]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(c) for c in others]
            for c in texts:
                raw = [t or b"" for t in batch.column(c).cast(pa.binary()).to_pylist()]
                columns.append(pa.array([sketch(s) for s in shingle_sets(raw, words)], pa.binary()))
            yield pa.RecordBatch.from_arrays(columns, [*others, *texts.values()])

    schema = T.StructType([df.schema[c] for c in others] + [T.StructField(c, T.BinaryType()) for c in texts.values()])
    return df.transform(short_batches).mapInArrow(run, schema)
