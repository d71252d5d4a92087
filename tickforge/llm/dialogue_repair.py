"""Cheapest repair of damaged conversations.

A sound conversation is a system turn or none, then pairs of a user and an
assistant turn.  Turns are kept, given the other role, deleted or inserted.
The steps from one turn to the next form a graph whose edges weigh one whole
number each: its high digits carry the edit's cost, and the digit at the edit's
place in the audit string carries its letter, with zeros after the last edit.
The path of least weight is thus the cheapest repair and, of several, the one
whose audit string comes first; no other rule is needed.

Conversations may have any number of turns.  Sorting and faults are left to
Spark, one character stands for a turn while edits are chosen, and texts are
read one at a time.  Long conversations are worked out in runs of turns from
the last to the first.  A later run hands on only its costs: edges that leave
a node differ in their letters, so ties are always decided before its letters
would count.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickforge.llm.common import stored
from tickforge.llm.search import rows_per_batch

LETTERS = " DIKR"  # edits in ASCII order; a letter's digit is its place
BITS = 3  # of one digit
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5
# Turns of a run.
RUN = 6

# The roles that may follow, and the state they lead to: before any turn, after a system, a user and an assistant turn.
NEXT = [{"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2}]
ENDS = (0, 3)
ROLES = {"u": "user", "a": "assistant"}

# A turn's character while edits are chosen: the initial of its role, o for any other, or a capital if it is truncated.
DEAD = "x"  # blank or a duplicate
INITIALS, FAULTS = "suao", ("none", "truncated", "blank", "duplicate")
CODES = "abcdefghijklmnop"  # one for each initial and fault
_INITIAL = str.maketrans(CODES, "".join(i * 4 for i in INITIALS))
_FATE = str.maketrans(CODES, "".join(i + i.upper() + DEAD * 2 for i in INITIALS))


def _steps(turn: str, state: int) -> Iterator[tuple[str, int, int]]:
    """``letter, cost, next state`` of what can be done with a turn."""
    yield "D", DELETE, state
    if turn != DEAD:
        role, fault = turn.lower(), TRUNCATED * turn.isupper()
        if role in NEXT[state]:
            yield "K", KEEP + fault, NEXT[state][role]
        yield "R", REROLE + fault, _given(state)[1]


def _given(state: int) -> tuple[str, int]:
    """The one role of a user or an assistant that may follow, and the state after it."""
    return next((role, to) for role, to in NEXT[state].items() if role in ROLES)


@lru_cache(maxsize=100_000)
def _run(turns: str, state: int, after: tuple[int, ...], last: bool) -> tuple[int, str, int]:
    """Cost, audit string and final state of the best path through a run, given what each final state costs after it.

    Insertions come before a turn, and at the end of the last run.  Deleting
    every turn is always possible, so more insertions than that costs are
    never worth while.
    """
    inserts = (DELETE * len(turns) + max(after) - min(after)) // INSERT + 2
    width = len(turns) + inserts

    def weight(cost: int, letter: str, place: int) -> int:
        return (cost << BITS * width) + (LETTERS.index(letter) << BITS * (width - 1 - place))

    def reach(layer: dict, node: tuple[int, int], found: int) -> None:
        layer[node] = min(found, layer.get(node, found))

    # A node is the number of edits made and the state; the nodes of a layer have read the same number of turns.
    layer = {(0, state): 0}
    for i in range(len(turns) + 1):
        if i < len(turns) or last:
            for place in range(i, i + inserts):
                for at in [at for p, at in layer if p == place]:
                    reach(layer, (place + 1, _given(at)[1]), layer[place, at] + weight(INSERT, "I", place))
        if i < len(turns):
            read: dict[tuple[int, int], int] = {}
            for (place, at), so_far in layer.items():
                for letter, cost, to in _steps(turns[i], at) if place < width else ():
                    reach(read, (place + 1, to), so_far + weight(cost, letter, place))
            layer = read
    ends = ENDS if last else range(len(NEXT))
    best, at = min((found + weight(after[at], " ", 0), at) for (_, at), found in layer.items() if at in ends)
    digits = (best >> BITS * place & 7 for place in reversed(range(width)))
    return best >> BITS * width, "".join(LETTERS[d] for d in digits if d), at


def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and audit string of the best repair; ``turns`` has a character a turn."""
    runs = [turns[i : i + RUN] for i in range(0, len(turns), RUN)] or [""]
    last = len(runs) - 1
    # What each state costs after a run, less a part that all states share.
    after, shared = [(0,) * len(NEXT)], 0
    for i in range(last, 0, -1):
        costs = [_run(runs[i], state, after[-1], i == last)[0] for state in range(len(NEXT))]
        after.append(tuple(c - min(costs) for c in costs))
        shared += min(costs)
    total = shared + _run(runs[0], 0, after[-1], last == 0)[0]
    audit, state = [], 0
    for i, run in enumerate(runs):
        _, letters, state = _run(run, state, after[last - i], i == last)
        audit.append(letters)
    return total, "".join(audit)


def _summary(turns: str) -> tuple:
    initials = turns.translate(_INITIAL)
    illegal = max(len(turns) - 1, 0) - sum(initials.count(pair) for pair in ("su", "ua", "au"))
    faults = [sum(turns.count(c) for c in CODES[fault::4]) for fault in (2, 3, 1)]
    return *faults, illegal, *cheapest_edits(turns.translate(_FATE))


SUMMARY = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
_COLUMNS = [c.split()[0] for c in SUMMARY.split(", ")]
_TYPES = [*[pa.int64()] * 7, pa.string()]


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation from its turns in order."""
    current, codes, gaps, previous = None, bytearray(), 0, None
    for batch in batches:
        rows = []
        for conv_id, turn, code in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "code")), strict=True):
            if conv_id != current:
                if codes:
                    rows.append((current, gaps, *_summary(codes.decode())))
                current, codes, gaps, previous = conv_id, bytearray(), 0, None
            codes += code.encode()
            gaps += 0 if previous is None or turn == previous else turn - previous - 1
            previous = turn
        yield _batch(rows, _COLUMNS, _TYPES)
    if codes:
        yield _batch([(current, gaps, *_summary(codes.decode()))], _COLUMNS, _TYPES)


def _batch(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The turns that stay; each conversation's audit string comes before its turns."""
    audit, at, state, place = "", 0, 0, 0
    for batch in batches:
        rows = []
        for conv_id, found, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "audit", "role", "text")), strict=True):
            if found is not None:
                audit, at, state, place = found, 0, 0, 0
            else:
                letter, at = audit[at], at + 1
                if letter == "K":
                    state = NEXT[state][role[0]]
                elif letter == "R":
                    initial, state = _given(state)
                    role = ROLES[initial]
                if letter != "D":
                    rows.append((conv_id, place, role, text, letter))
                    place += 1
            while audit[at : at + 1] == "I":
                initial, state = _given(state)
                rows.append((conv_id, place, ROLES[initial], "", "I"))
                at, place = at + 1, place + 1
        yield _batch(rows, ["conv_id", "place", "role", "text", "edit"], [pa.int64(), pa.int64(), *[pa.string()] * 3])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, digest, names, types = None, None, ["conv_id", "repaired_sha256"], [pa.int64(), pa.string()]
    for batch in batches:
        rows = []
        for conv_id, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text")), strict=True):
            if conv_id != current:
                if digest:
                    rows.append((current, digest.hexdigest()))
                current, digest = conv_id, hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(f"{role}:{text}".encode())
        yield _batch(rows, names, types)
    if digest:
        yield _batch([(current, digest.hexdigest())], names, types)


def _turns(conversations: DataFrame) -> DataFrame:
    filled = [F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")]
    rows = conversations.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), *filled)
    return rows.filter("conv_id is not null").withColumn("digest", F.md5("text"))


def find_repairs(conversations: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, its faults, and the ``cost`` and ``audit`` string of its best repair.

    A turn is ``blank``, or a ``duplicate`` of an earlier one of the same role
    and text, or ``truncated``, which means that it does not end in ``.``,
    ``!`` or ``?``; only the first of these that holds counts.  ``illegal`` counts
    neighbours whose roles may not follow each other, and ``gaps`` the missing
    turn numbers.

    Turns go by number, null first, then role and text.  A null role or text
    is one blank; rows with a null ``conv_id`` take no part.  Other columns are ignored.
    """
    same = Window.partitionBy("conv_id", "role", "digest").orderBy("turn")
    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    fault = (
        F.when(last == "", FAULTS.index("blank"))
        .when(F.row_number().over(same) > 1, FAULTS.index("duplicate"))
        .when(~last.isin(".", "!", "?"), FAULTS.index("truncated"))
        .otherwise(FAULTS.index("none"))
    )
    initial = F.instr(F.lit(INITIALS[:3]), F.left("role", F.lit(1)))
    kind = F.when((F.col("role") == "") | (initial == 0), len(INITIALS) - 1).otherwise(initial - 1)
    coded = _turns(conversations).withColumn("last", last).withColumn("code", F.substring(F.lit(CODES), kind * 4 + fault + 1, F.lit(1)))
    order = ["conv_id", "turn", "role", "digest", "code"]
    return coded.select(*order).repartition("conv_id").sortWithinPartitions(*order).mapInArrow(_summaries, SUMMARY)


def repaired_turns(conversations: DataFrame, repairs: DataFrame) -> DataFrame:
    """``conv_id, place, role, text, edit`` of all turns after the repairs that :func:`find_repairs` found.

    ``edit`` is K for a turn that was kept, R for one whose role was changed
    and I for an inserted one without text.  The rows of a conversation lie
    together and in order.
    """
    turns = _turns(conversations).withColumn("audit", F.lit(None).cast("string"))
    audits = repairs.select("conv_id", "audit")
    both = turns.unionByName(audits, allowMissingColumns=True)
    ordered = both.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), "turn", "role", "digest")
    return ordered.mapInArrow(_repaired, "conv_id long, place long, role string, text string, edit string")


def repair_digests(conversations: DataFrame) -> DataFrame:
    """:func:`find_repairs` with ``repaired_sha256``, of the repaired ``role:text`` lines; of no text if no turn stays."""
    repairs = stored(find_repairs(conversations), "repairs")
    with rows_per_batch(conversations.sparkSession, 1000):
        digests = stored(repaired_turns(conversations, repairs).mapInArrow(_digests, "conv_id long, repaired_sha256 string"), "digests")
    return repairs.join(digests, "conv_id", "left").fillna({"repaired_sha256": hashlib.sha256().hexdigest()})
