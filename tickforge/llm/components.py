"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickforge.llm.common import stored


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Re-attach neighbours to the smallest node near them.

    With ``larger``, every node hands its larger neighbours to the smallest
    node it sees; without, it hands over its smaller neighbours and itself.
    Both keep the components and flatten them.
    """
    if larger:
        seen = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        seen = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = seen.groupBy("a").agg(F.min("b").alias("root")).withColumn("root", F.least("a", "root"))
    joined = seen.join(least, "a")
    if larger:
        moved = joined.filter("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("root").alias("b")).union(
            least.select("a", F.col("root").alias("b"))
        )
    return moved.filter("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (columns ``a, b``) but the roots.

    ``root`` is the smallest node reachable.  The number of passes grows with
    the logarithm of the graph's size; each pass is written to shared storage.
    """
    edges = stored(links.filter("a <> b").select("a", "b").distinct(), "components")
    state = None
    while True:
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state or now[0] == 0:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now
        edges = stored(_star(_star(edges, larger=True), larger=False), "components")
