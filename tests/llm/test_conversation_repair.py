import hashlib
import heapq
import random

from pyspark.sql import functions as F

from monthwise.llm.conversation_repair import ASSISTANT, START, SYSTEM, USER, Conversation, Turn, repaired_conversations

NOTHING = hashlib.sha256(b"").hexdigest()


def shortest(turns):
    """Cheapest repair by a uniform-cost search over all edits."""
    heap, done = [(0, "", 0, START, ())], set()
    while True:
        cost, edits, i, state, out = heapq.heappop(heap)
        if (i, state) in done:
            continue
        done.add((i, state))
        if i == len(turns) and state in (START, ASSISTANT):
            return cost, edits, hashlib.sha256("\n".join(out).encode()).hexdigest()
        role, other = ("assistant", ASSISTANT) if state == USER else ("user", USER)
        heapq.heappush(heap, (cost + 5, edits + "I", i, other, (*out, f"{role}:")))
        if i == len(turns):
            continue
        turn = turns[i]
        heapq.heappush(heap, (cost + 2, edits + "D", i + 1, state, out))
        if turn.fault in ("blank", "duplicate"):
            continue
        more = 5 if turn.fault else 0
        heapq.heappush(heap, (cost + more + 1, edits + "R", i + 1, other, (*out, f"{role}:{turn.text}")))
        if turn.role[:1] == role[0] or (turn.role[:1] == "s" and state == START):
            then = SYSTEM if turn.role[:1] == "s" else other
            heapq.heappush(heap, (cost + more, edits + "K", i + 1, then, (*out, f"{turn.role}:{turn.text}")))


def test_search_equals_uniform_cost_search():
    # made-up turns, damaged at random
    dice = random.Random(5)
    for _ in range(1500):
        turns = [Turn(dice.choice(["user", "assistant", "user", "assistant", "system", "tool", ""]), str(dice.randrange(99)),
                      dice.choice([None] * 6 + ["blank", "duplicate", "truncated"])) for _ in range(dice.randrange(12))]
        for stretch in (1, 3, 16):
            found = Conversation(stretch)
            for i, turn in enumerate(turns):
                found.add(i, turn)
            assert found.result()[-3:] == shortest(turns)


def test_counts_and_audit(spark):
    # made-up chat turns
    rows = [(1, 1, "system", "Be kind."), (1, 2, "user", "Hello?"), (1, 3, "assistant", "Yes."),
            (2, 1, "user", "Hello?"), (2, 1, "user", "Hello?"), (2, 4, "user", "no stop"), (2, 6, "assistant", "Fine!\n"), (2, 7, "assistant", " \t"),
            (3, None, None, None), (3, None, "user", "Hm."), (None, 1, "user", "Lost.")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    ids = spark.createDataFrame([(i,) for i in (1, 2, 2, 3, 4, None)], "conv_id long")
    found = {row[0]: tuple(row)[1:] for row in repaired_conversations(turns, ids).collect()}

    def digest(*lines):
        return hashlib.sha256("\n".join(lines).encode()).hexdigest()

    assert found[1] == (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be kind.", "user:Hello?", "assistant:Yes."))
    assert found[2] == (3, 1, 1, 1, 3, 6, "KDDKD", digest("user:Hello?", "assistant:Fine!\n"))
    assert found[3] == (0, 1, 0, 0, 1, 4, "DD", NOTHING)
    assert found[4] == (0, 0, 0, 0, 0, 0, "", NOTHING)
    assert found[None][-2:] == ("D", NOTHING)
    assert len(found) == 5


def test_long_conversation_and_other_columns(spark):
    turns = spark.range(20_001).select(F.lit("x").alias("conv_id"), F.col("id").alias("turn"), F.lit(0).alias("fault"), F.lit(0).alias("seen"),
                                       F.when(F.col("id") % 2 == 0, "user").otherwise("assistant").alias("role"), F.concat("id", F.lit(".")).alias("text"))
    (row,) = repaired_conversations(turns, turns).collect()
    assert (row.cost, row.audit) == (2, "K" * 20_000 + "D")


def test_no_turns_and_no_conversations(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repaired_conversations(turns, turns).count() == 0
    (row,) = repaired_conversations(turns, spark.range(1).withColumnRenamed("id", "conv_id")).collect()
    assert tuple(row) == (0, 0, 0, 0, 0, 0, 0, "", NOTHING)
