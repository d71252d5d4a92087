"""Commits: small files that name the folders in which stored tables lie.

New data always goes to new folders.  A commit then adds one small file under
``<root>/_commits`` that names the folders of every table of the root, and
readers follow the newest.  The file appears under its name in one step, so a
reader sees all of a change or nothing, a writer that dies loses no stored
row, and no marker of the Parquet writer is needed.

One writer at a time may change a root.  Folders that a run has made and then
replaced are removed at its next commit but one, when readers had time to move
on.  What earlier runs have left behind is named by no commit and can be
removed whenever nobody reads it.
"""

from __future__ import annotations

import json
import uuid
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_made: set[str] = set()
_replaced: dict[str, list[list[str]]] = defaultdict(list)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    at = jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), at, jvm


def _newest(spark: SparkSession, root: str) -> tuple[int, dict]:
    fs, folder, jvm = _fs(spark, f"{root}/_commits")
    names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
    number = max((int(n.removesuffix(".json")) for n in names if n.endswith(".json")), default=0)
    if not number:
        return 0, {}
    stream = fs.open(jvm.org.apache.hadoop.fs.Path(folder, f"{number:010d}.json"))
    try:
        return number, json.loads(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def table(spark: SparkSession, root: str, name: str) -> dict | None:
    """``schema`` and ``folders`` (below ``root``) of a stored table, or None."""
    return _newest(spark, root)[1].get(name)


def new_folder(root: str, name: str) -> str:
    """A folder below ``root`` for new data of a table."""
    folder = f"{name}/v={uuid.uuid4().hex}"
    _made.add(f"{root}/{folder}")
    return folder


def commit(spark: SparkSession, root: str, tables: dict[str, tuple[T.StructType, list[str]]]) -> None:
    """Let these tables consist of these folders from now on; the root's other tables stay as they are."""
    number, before = _newest(spark, root)
    after = before | {name: {"schema": schema.jsonValue(), "folders": folders} for name, (schema, folders) in tables.items()}
    fs, written, jvm = _fs(spark, f"{root}/_commits/{uuid.uuid4().hex}.new")
    stream = fs.create(written)
    stream.write(bytearray(json.dumps(after).encode()))
    stream.close()
    final = jvm.org.apache.hadoop.fs.Path(written.getParent(), f"{number + 1:010d}.json")
    if fs.exists(final) or not fs.rename(written, final):
        raise RuntimeError(f"another writer has changed {root}; repeat the change")
    _remove_replaced(spark, root, _folders(before) - _folders(after))


def _folders(tables: dict) -> set[str]:
    return {folder for entry in tables.values() for folder in entry["folders"]}


def _remove_replaced(spark: SparkSession, root: str, gone: set[str]) -> None:
    own = [f"{root}/{f}" for f in gone if any(f"{root}/{f}/".startswith(f"{made}/") for made in _made)]
    _replaced[root].append(own)
    if len(_replaced[root]) > 2:
        for folder in _replaced[root].pop(0):
            fs, path, _ = _fs(spark, folder)
            fs.delete(path, True)


def read(spark: SparkSession, root: str, name: str, folders: list[str] | None = None) -> DataFrame | None:
    """A stored table, or only some of its folders; None if there is no such table."""
    found = table(spark, root, name)
    if found is None:
        return None
    schema = T.StructType.fromJson(found["schema"])
    paths = [f"{root}/{f}" for f in (found["folders"] if folders is None else folders)]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", root).parquet(*paths).select(schema.names)
