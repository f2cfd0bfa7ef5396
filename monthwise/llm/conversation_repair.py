"""Cheapest repair of damaged conversations: the fewest edits after which roles take turns."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from itertools import count
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Costs of the edits, by their initials in ASCII order: Delete, Insert, Keep, Rerole.
DELETE, INSERT, KEEP, REROLE = 2, 5, 0, 1
#: Added for a truncated turn that is not deleted.
TRUNCATED = 5
#: Turns searched at a time.  A longer conversation goes on from every state that a stretch can end in.
STRETCH = 16

#: What the last role leaves open: nothing yet, after a system turn, after a user, after an assistant.
#: Conversations may end at the start or after an assistant: ``(s?(ua)+)?`` in initials.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
ENDS = (START, ASSISTANT)
GOOD_PAIRS = ("su", "ua", "au")
#: The largest long; turn numbers can lie further apart.
MOST = 2**63 - 1

DIGEST = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


class Turn(NamedTuple):
    role: str
    text: str
    fault: str | None  # blank, duplicate, truncated or none

    @property
    def may_stay(self) -> bool:
        return self.fault not in ("blank", "duplicate")


def next_role(state: int) -> str:
    """The only role, apart from an opening system turn, that may follow."""
    return "assistant" if state == USER else "user"


def reachable(turns: Sequence[Turn], state: int, end: int) -> bool:
    """Whether any edits lead from ``state`` to ``end``: the start and the system turn's state are never entered again."""
    if end >= USER or end == state:
        return True
    return end == SYSTEM and state == START and any(t.role[:1] == "s" and t.may_stay for t in turns)


def cheapest(turns: Sequence[Turn], state: int, ends: Sequence[int], last: bool) -> tuple[int, str]:
    """Least cost and edits that lead from ``state`` through ``turns`` to one of ``ends``; of equal ones the ASCII-least.

    Iterative deepening A*: a depth-first search tries the edits in ASCII order within a cost
    bound that rises by one until a path fits.  What the turns ahead cost at least is never
    spent, and a state that failed with as much left to spend is not entered again.  Only the
    ``last`` stretch may insert after its final turn.  One of ``ends`` must be ``reachable``.
    """
    n = len(turns)
    ahead = [0] * (n + 1)
    for i in range(n - 1, -1, -1):
        ahead[i] = ahead[i + 1] + (DELETE if turns[i].fault else 0 if turns[i].role[:1] in ("s", "u", "a") else REROLE)
    failed: dict[tuple[int, int], int] = {}

    def search(i: int, at: int, left: int) -> str | None:
        if i == n and at in ends:
            return ""
        if ahead[i] > left or failed.get((i, at), -1) >= left or (i == n and not last):
            return None
        other = FOLLOWS[at, next_role(at)[0]]
        steps = [("D", DELETE, i + 1, at)] if i < n else []
        steps.append(("I", INSERT, i, other))
        if i < n and turns[i].may_stay:
            more = TRUNCATED if turns[i].fault else 0
            if (kept := FOLLOWS.get((at, turns[i].role[:1]))) is not None:
                steps.append(("K", KEEP + more, i + 1, kept))
            steps.append(("R", REROLE + more, i + 1, other))
        for edit, price, j, to in steps:
            if price <= left and (rest := search(j, to, left - price)) is not None:
                return edit + rest
        failed[i, at] = left
        return None

    return next((bound, path) for bound in count(ahead[0]) if (path := search(0, state, bound)) is not None)


class Path(NamedTuple):
    """The best way to repair all turns so far and end in one state."""

    cost: int
    rank: int  # place among the live paths in ASCII order of their edits
    edits: tuple  # (edits of earlier stretches, edits of this one)
    text: object  # running digest of the repaired turns
    empty: bool


class Conversation:
    """Counts and repairs of one conversation, fed turn by turn."""

    def __init__(self, stretch: int):
        self.stretch, self.waiting = stretch, []
        self.paths = {START: Path(0, 0, (), hashlib.sha256(), True)}
        self.counts = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.illegal, self.before, self.first, self.latest, self.distinct = 0, None, None, None, 0

    def add(self, number: int | None, turn: Turn) -> None:
        """The next turn; turns come in the order of their numbers, missing ones first."""
        if len(self.waiting) == self.stretch:
            self.advance(False)
        self.waiting.append(turn)
        if turn.fault:
            self.counts[turn.fault] += 1
        if self.before is not None and self.before + turn.role[:1] not in GOOD_PAIRS:
            self.illegal += 1
        self.before = turn.role[:1]
        if number is not None and number != self.latest:
            self.distinct += 1
            self.first = number if self.first is None else self.first
            self.latest = number

    def advance(self, last: bool) -> None:
        """Searches the waiting turns from every live path and keeps the best to each state they can end in.

        Every stretch but the last ends with an edit of its final turn, so no path's edits are the
        beginning of another's, and their order is settled where they first differ.
        """
        found = {}
        for ends in (ENDS,) if last else ((START,), (SYSTEM,), (USER,), (ASSISTANT,)):
            ways = [(state, path, *cheapest(self.waiting, state, ends, last)) for state, path in self.paths.items()
                    if last or reachable(self.waiting, state, ends[0])]
            if ways:
                found[ends[0]] = min(ways, key=lambda w: (w[1].cost + w[2], w[1].rank, w[3]))
        order = sorted((path.rank, edits) for _, path, _, edits in found.values())
        self.paths = {end: self.repaired(path, state, cost, edits, order.index((path.rank, edits)))
                      for end, (state, path, cost, edits) in found.items()}
        self.waiting = []

    def repaired(self, path: Path, state: int, cost: int, edits: str, rank: int) -> Path:
        """``path`` continued through the waiting turns by ``edits``."""
        digest, empty, turns = path.text.copy(), path.empty, iter(self.waiting)
        for edit in edits:
            turn = Turn("", "", None) if edit == "I" else next(turns)
            if edit == "D":
                continue
            role = turn.role if edit == "K" else next_role(state)
            digest.update(f"{'' if empty else chr(10)}{role}:{turn.text}".encode())
            state, empty = FOLLOWS[state, role[0]], False
        return Path(path.cost + cost, rank, (path.edits, edits), digest, empty)

    def result(self) -> tuple:
        """gaps, blank, duplicate, truncated, illegal, cost, audit, repaired_sha256."""
        self.advance(True)
        (best,) = self.paths.values()
        parts, edits = [], best.edits
        while edits:
            edits, part = edits
            parts.append(part)
        gaps = 0 if self.first is None else min(self.latest - self.first + 1 - self.distinct, MOST)
        return (gaps, *self.counts.values(), self.illegal, best.cost, "".join(reversed(parts)), best.text.hexdigest())


def with_faults(turns: DataFrame) -> DataFrame:
    """``turns(conv_id, turn, role, text)`` in order within partitions, each conversation in one, with the first ``fault`` of each.

    blank: no character but white space; duplicate: role and text were seen earlier in the
    conversation; truncated: the last character is not a full stop, exclamation or question mark.
    """
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    fault = (F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank").when(seen, "duplicate")
             .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*+\z"), "truncated"))
    # both orders are local sorts after one exchange, and the turns of a conversation are only streamed
    return turns.repartition("conv_id").withColumn("fault", fault).sortWithinPartitions("conv_id", "turn", "role", "text", F.col("fault").eqNullSafe("duplicate"))


def repaired_conversations(turns: DataFrame, conversations: DataFrame, stretch: int = STRETCH) -> DataFrame:
    """Faults and the cheapest repair of every one of ``conversations(conv_id)``, given their ``turns``.

    ``turns`` has conv_id, turn, role and text; other columns are left out.  Turns are taken in
    the order of ``turn``, missing ones first, then by role and text.  A missing role or text
    counts as empty.  Edits keep a turn (cost 0), give it the user or assistant role (1), delete
    it (2; the only choice for blank and duplicate turns) or insert an empty turn (5); a truncated
    turn that stays costs 5 more.  Afterwards user and assistant take turns, an assistant ends,
    and a system turn may open.

    Columns: conv_id; gaps (turn numbers missing between the first and the last); blank,
    duplicate, truncated (turns by first fault); illegal (neighbours whose roles may not follow
    each other); cost; audit (initials of the edits, the ASCII-least of equal cost);
    repaired_sha256 (of the repaired ``role:text`` lines).  A conversation without turns has
    zeros, no edits and the digest of the empty string.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    rows = with_faults(turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]))
    names = ["conv_id", *DIGEST, "audit", "repaired_sha256"]

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, key, done = None, None, []

        def packed() -> pa.RecordBatch:
            kinds = [id_kind, *[pa.int64()] * len(DIGEST), pa.string(), pa.string()]
            return pa.RecordBatch.from_arrays([pa.array([row[i] for row in done], kind) for i, kind in enumerate(kinds)], names)

        for batch in batches:
            id_kind = batch.schema.field("conv_id").type
            for conv_id, number, role, text, fault in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "role", "text", "fault")), strict=True):
                if current is None or conv_id != key:
                    if current is not None:
                        done.append((key, *current.result()))
                    current, key = Conversation(stretch), conv_id
                current.add(number, Turn(role, text, fault))
            if done:
                yield packed()
                done = []
        if current is not None:
            done = [(key, *current.result())]
            yield packed()

    schema = f"conv_id {kind}, " + ", ".join(f"{c} long" for c in DIGEST) + ", audit string, repaired_sha256 string"
    found = rows.mapInArrow(repair, schema).withColumnRenamed("conv_id", "of")
    nothing = F.sha2(F.lit("").cast("binary"), 256)
    every = conversations.select("conv_id").distinct()
    return every.join(found, F.col("conv_id").eqNullSafe(F.col("of")), "left").select(
        "conv_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in DIGEST],
        F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", nothing).alias("repaired_sha256"))
