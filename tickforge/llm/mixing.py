"""Mix sources to target weights along a curriculum.

Each source has a weight that may change over training.  The area under its
schedule is its weight in the mix; dividing the wanted number of words by
these weights gives every source a target.  Within a source, documents follow
one another in a random but fixed order until the target is reached, starting
over once if it exceeds the source.  The running share of the target is then
looked up backwards in the running area of the schedule: that is the moment of
training, from 0 to 1, at which the document is read.  Sorting by it gives the
training order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickforge.llm.common import WORD, read_table, row_key, running_total, spread, stored
from tickforge.operators.joins import small_side

# Relative weights at evenly spaced moments of training.  Sources take these in
# turn; the areas are 3, 1 and 2: one grows, one fades, one stays.
SCHEDULES = [[2.0, 3.0, 4.0], [1.5, 1.0, 0.5], [2.0]]
MAX_REPEATS = 2


def _segments(schedule: Column) -> Column:
    """The straight pieces of a schedule, each with the area before it."""
    last = F.greatest(F.size(schedule) - 1, F.lit(1))
    piece = F.transform(
        F.sequence(F.lit(0), last - 1),
        lambda i: F.struct(
            (i / last).alias("start"),
            (F.lit(1.0) / last).alias("length"),
            F.get(schedule, i).alias("a"),
            F.coalesce(F.get(schedule, i + 1), F.get(schedule, i)).alias("b"),
        ),
    )
    area = lambda p: (p["a"] + p["b"]) / 2 * p["length"]
    return F.transform(
        piece,
        lambda p: F.struct(
            p["start"].alias("start"), p["length"].alias("length"), p["a"].alias("a"), p["b"].alias("b"), area(p).alias("area"),
            F.aggregate(F.filter(piece, lambda q: q["start"] < p["start"]), F.lit(0.0), lambda s, q: s + area(q)).alias("before"),
        ),
    )


def _moment(segments: Column, weight: Column, share: Column) -> Column:
    """When the running area of the schedule reaches ``share`` of all of it."""
    wanted = share * weight
    piece = F.element_at(F.filter(segments, lambda p: p["before"] <= wanted), -1)
    part = F.least(F.try_divide(wanted - piece["before"], piece["area"]), F.lit(1.0))
    a, b = piece["a"], piece["b"]
    within = F.try_divide(part * (a + b), a + F.sqrt(a * a + (b * b - a * a) * part))
    return piece["start"] + piece["length"] * F.coalesce(within, F.lit(0.0))


def source_targets(sources: DataFrame, percent: int, schedules: list[list[float]]) -> DataFrame:
    """Words to take from each source.

    ``sources`` has ``source`` and ``source_size``.  All targets together are
    ``percent`` of all sizes, shared by weight.  No target exceeds
    ``MAX_REPEATS`` times its source: what is left over goes to the other
    sources by weight, until none is above.  There is one row per source.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(schedules)
    choices = F.array(*(F.array(*map(F.lit, s)) for s in schedules))
    pieces = sources.withColumn("segments", _segments(F.get(choices, turn)))
    weight = F.aggregate("segments", F.lit(0.0), lambda s, p: s + p["area"])
    weighted = stored(pieces.withColumn("weight", weight).withColumn("most", F.col("source_size") * MAX_REPEATS), "mix_sources")

    total = (weighted.agg(F.sum("source_size")).first()[0] or 0) * percent / 100
    rate = 0.0
    while True:
        full = F.col("most") <= F.col("weight") * rate
        capped, open_weight = weighted.agg(F.sum(F.when(full, F.col("most"))), F.sum(F.when(~full, F.col("weight")))).first()
        new_rate = (total - (capped or 0)) / open_weight if open_weight else rate
        if new_rate <= rate:
            return weighted.withColumn("target", F.least(F.col("most").cast("double"), F.col("weight") * rate))
        rate = new_rate


def mix_sources(
    docs: DataFrame,
    percent: int = 150,
    schedules: list[list[float]] = SCHEDULES,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """One row per input row, in training order: ``id_col, size, source_size, target, taken, passes``.

    ``size`` counts words; a null text has none.  A null source is a source of
    its own, the last.  ``taken`` is how many words the mix reads from the
    document, repeats counted: all of it once, twice or never, and part of it
    where a source reaches its target.  ``passes`` lists each reading with its
    ``words`` and its ``moment`` in training.  Reruns agree.  Rows that repeat
    an id are mixed one by one.  Only the named columns are read; an empty
    table gives an empty result.
    """
    size = F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long")
    sizes = stored(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), size.alias("size")), "document_sizes")
    sources = source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), percent, schedules)
    sources = small_side(stored(sources.withColumn("number", F.monotonically_increasing_id()), "mix_targets"))

    row = sizes.join(sources.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of", "source", "most")
    row = row.withColumn("draw", F.xxhash64(F.lit("order"), "id")).withColumn("bucket", F.pmod("draw", F.lit(spread(sizes.count()))))
    row = running_total(row, ["number"], "bucket", [F.col("draw"), F.col("id"), F.col("size")], F.col("size"), "before")

    def reading(i: Column) -> Column:
        start = i * F.col("source_size") + F.col("before")
        words = F.greatest(F.lit(0), F.least(F.col("size"), F.round("target").cast("long") - start))
        share = F.coalesce(F.try_divide(start + words / 2, F.col("target")), F.lit(0.0))
        return F.struct(words.alias("words"), _moment(F.col("segments"), F.col("weight"), share).alias("moment"))

    passes = F.filter(F.transform(F.sequence(F.lit(0), F.lit(MAX_REPEATS - 1)), reading), lambda p: p["words"] > 0)
    return (
        row.withColumn("passes", passes)
        .withColumn("taken", F.aggregate("passes", F.lit(0).cast("long"), lambda s, p: s + p["words"]))
        .orderBy(F.get("passes", F.lit(0))["moment"].asc_nulls_last(), "id")
        .select(F.col("id").alias(id_col), "size", "source_size", "target", "taken", "passes")
    )


def mixed_documents(
    docs: DataFrame,
    percent: int = 150,
    schedules: list[list[float]] = SCHEDULES,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """The texts that the mix reads, whole and in training order: rows of ``docs``, repeated or left out.

    The text at which a source reaches its target is read if at least half of
    it fits.  Ids may be null or name several texts; rows equal in id and text
    are read alike.  All columns stay as they are, whatever their names.  An
    empty table gives an empty result.
    """
    row = row_key(id_col, text_col).alias("row")
    mix = mix_sources(docs.select(row, F.col(text_col).alias("text"), F.col(source_col).alias("source")), percent, schedules, "row")
    whole = F.filter("passes", lambda p: p["words"] * 2 >= F.col("size"))
    passes = mix.select("row", whole.alias("passes")).groupBy("row").agg(F.max("passes").alias("passes"))
    read = stored(passes.select("row", F.explode("passes.moment").alias("moment")), "mix_readings")
    texts = docs.select(row, F.struct("*").alias("doc"))
    return texts.join(small_side(read), "row").orderBy("moment", "row").select("doc.*")


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole documents table mixed to one and a half times its size."""
    return mix_sources(read_table(spark, tables_dir, "documents"))
