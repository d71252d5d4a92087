"""Render multi-party dialogues for training, once from each speaker's side.

In each rendering one speaker is the assistant; the others are users with
their names.  The mask marks what the assistant says, the only text a model is
trained on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickforge.llm.common import read_table, stored
from tickforge.operators.joins import small_side

START, END = "<|im_start|>", "<|im_end|>\n"
# Speakers whose turns set the scene: never an assistant, the same in every rendering.
SCENE = "system"


def _rendered(turns: Column, speaker: Column) -> Column:
    """Each turn as its heading, its text with the end mark, and whether it is the speaker's."""

    def one(t: Column) -> Column:
        own = t["speaker"].eqNullSafe(speaker)
        role = F.when(own, "assistant").when(t["speaker"] == SCENE, SCENE)
        role = role.otherwise(F.concat(F.lit("user name="), F.coalesce(t["speaker"], F.lit("unknown"))))
        head = F.concat(F.lit(START), role, F.lit("\n"))
        return F.struct(head.alias("head"), F.concat(F.coalesce(t["text"], F.lit("")), F.lit(END)).alias("body"), own.alias("own"))

    return F.transform(turns, one)


def _mask(parts: Column) -> Column:
    """Start and end, in code points, of every body that is the speaker's."""
    state = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def step(s: Column, p: Column) -> Column:
        start = s["at"] + F.char_length(p["head"])
        end = start + F.char_length(p["body"])
        spans = F.when(p["own"], F.array_append(s["spans"], F.struct(start.alias("start"), end.alias("end")))).otherwise(s["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    return F.aggregate(parts, state, step, lambda s: s["spans"])


def _speakers(names: Column) -> Column:
    return F.array_distinct(F.filter(names, lambda s: s != SCENE))


def _with_parts(turns: DataFrame, part_turns: int) -> DataFrame:
    """Add ``part``: 0, and one more after every ``part_turns`` turns of a dialogue; and ``long``: whether it has several.

    All turns are sorted across tasks, so that a dialogue may span several.
    Only dialogues of more than one part need their turns' positions.
    """
    order = ["conv", "turn", "speaker", "text"]
    # The last key deals equal turns to several tasks too.
    dealt = turns.withColumn("tie", F.monotonically_increasing_id()).repartitionByRange(*order, "tie").sortWithinPartitions(*order)
    rows = stored(dealt.drop("tie").withColumn("row", F.monotonically_increasing_id()), "sorted_turns")
    task = F.shiftright("row", 33)
    pieces = rows.groupBy("conv", task.alias("task")).agg(F.count("*").alias("n"), F.min("row").alias("first"))
    whole = Window.partitionBy("conv")
    earlier = whole.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).withColumn("all", F.sum("n").over(whole))
    long = stored(pieces.filter(F.col("all") > part_turns).select(F.col("conv").alias("of"), "task", "first", "before"), "long_dialogues")
    placed = rows.join(small_side(long), F.col("conv").eqNullSafe(F.col("of")) & (task == F.col("task")), "left")
    part = F.floor((F.col("row") - F.col("first") + F.col("before")) / part_turns)
    return placed.select(*order, F.coalesce(part, F.lit(0)).alias("part"), F.col("first").isNotNull().alias("long"))


def rotate_perspectives(
    turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", speaker_col: str = "role", text_col: str = "text", part_turns: int = 256
) -> DataFrame:
    """One row per dialogue part and speaker of the dialogue: ``conv_col, part, speaker, text, mask``.

    A dialogue of more than ``part_turns`` turns is rendered in parts of that
    many, numbered from 0, so none has to fit in memory whole.  Every part is
    rendered for every speaker of the whole dialogue and begins with the
    ``system`` turns of the parts before it.  Turns follow their number, then
    speaker and text; a null number comes first.  Repeated turns stay.  A null
    text is an empty turn; a null speaker is a user called unknown and gets no
    rendering.  A dialogue in which nobody but ``system`` speaks gives no row.
    Only the named columns are read.
    """
    named = turns.select(
        F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"), F.col(speaker_col).alias("speaker"), F.col(text_col).alias("text")
    )
    turn = F.struct("turn", "speaker", "text")
    placed = _with_parts(named, part_turns)
    parts = placed.groupBy("conv", "part").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    scene = F.array_sort(F.collect_list(F.when(F.col("speaker") == SCENE, F.struct("part", turn.alias("turn")))))
    whole = placed.filter("long").groupBy(F.col("conv").alias("of")).agg(F.collect_set("speaker").alias("names"), scene.alias("scene"))
    parts = parts.join(whole, F.col("conv").eqNullSafe(F.col("of")), "left")
    earlier = F.transform(F.filter("scene", lambda s: s["part"] < F.col("part")), lambda s: s["turn"])
    parts = parts.select(
        "conv", "part", F.coalesce(F.concat(earlier, "turns"), "turns").alias("turns"), _speakers(F.coalesce("names", "turns.speaker")).alias("speakers")
    )
    rendered = parts.withColumn("speaker", F.explode("speakers")).withColumn("parts", _rendered(F.col("turns"), F.col("speaker")))
    text = F.array_join(F.transform("parts", lambda p: F.concat(p["head"], p["body"])), "")
    return rendered.select(F.col("conv").alias(conv_col), "part", "speaker", text.alias("text"), _mask(F.col("parts")).alias("mask"))


def conversation_perspectives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation from the side of each of its speakers."""
    return rotate_perspectives(read_table(spark, tables_dir, "conversations"))
