"""Conversation repair against a search through all lists of edits. All turns here are made up for the tests."""

import hashlib
import heapq
import random

import pytest

from stratum.llm import conversation_repair as repair

TURNS = "conv_id long, turn long, role string, text string"


def least_edits(kinds):
    """Cheapest and then alphabetically first edits, by trying them in that order until one list is right."""
    queue = [(0, "", 0, "")]
    while queue:
        cost, edits, at, roles = heapq.heappop(queue)
        body = roles.removeprefix("s")
        if at == len(kinds) and (not roles or body and body == "ua" * (len(body) // 2)):
            return cost, edits
        if not ("ua" * 9).startswith(body):
            continue
        if len(edits) < len(kinds) + 3:
            for role in "ua":
                heapq.heappush(queue, (cost + 3, edits + "I", at, roles + role))
        if at < len(kinds):
            initial, fault = "sua?"[kinds[at] // 4], kinds[at] % 4
            heapq.heappush(queue, (cost + 4, edits + "D", at + 1, roles))
            if fault not in (repair.BLANK, repair.DUPLICATE):
                extra = 3 * (fault == repair.CUT)
                for role in "ua":
                    heapq.heappush(queue, (cost + 3 + extra, edits + "R", at + 1, roles + role))
                if initial != "?" and (initial != "s" or not roles):
                    heapq.heappush(queue, (cost + extra, edits + "K", at + 1, roles + initial))


def test_edits_equal_trying_all_lists():
    rng = random.Random(8)
    for _ in range(250):
        kinds = bytes(rng.choice([0, 4, 4, 8, 8, 12, 3, 5, 6, 7, 9, 11]) for _ in range(rng.randint(0, 5)))
        assert repair.cheapest_edits(kinds)[0] == least_edits(kinds)[1]


def test_long_conversation_is_repaired():
    edits, _ = repair.cheapest_edits(bytes([4, 8] * 5000 + [8] + [4, 8] * 5000))
    assert edits == "K" * 10000 + "IK" + "K" * 10000


@pytest.fixture(scope="module")
def conversations(spark):
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),
            (2, 0, "user", "Why?"), (2, 2, "user", "Why not?"), (2, None, None, None),
            (3, 5, "assistant", "Yes."), (3, 5, "assistant", "Yes."), (3, 8, "user", " \n"),
            (4, 0, "user", "x " * 100_000 + "cut"), (4, 1, "assistant", "End."),
            (None, 1, "user", "A."), (None, 2, "assistant", "B.")]
    return spark.createDataFrame(rows, TURNS)


def test_report_and_repaired_turns(conversations):
    edits = repair.plan_edits(conversations)
    report = {row["conv_id"]: tuple(row)[1:] for row in repair.conversation_report(edits).collect()}
    # gaps, blank, duplicate, truncated, illegal, cost, audit
    assert report == {1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (1, 1, 0, 0, 2, 7, "DKR"), 3: (2, 1, 1, 0, 1, 11, "IKDD"),
                      4: (0, 0, 0, 1, 0, 3, "KK")}
    turns = repair.repaired_turns(conversations, edits).where("conv_id in (2, 3)").orderBy("conv_id", "step").collect()
    assert [(r["conv_id"], r["role"], r["text"]) for r in turns] == [
        (2, "user", "Why?"), (2, "assistant", "Why not?"), (3, "user", ""), (3, "assistant", "Yes.")]


def test_hashes_follow_the_order_of_turns(conversations):
    edits = repair.plan_edits(conversations)
    hashes = dict(repair.conversation_hashes(repair.repaired_turns(conversations, edits)).collect())
    assert hashes[1] == hashlib.sha256(b"system:Be brief.\nuser:Hi!\nassistant:Hello.").hexdigest()
    assert hashes[3] == hashlib.sha256(b"user:\nassistant:Yes.").hexdigest()


def test_conversation_over_many_batches_and_empty_table(spark):
    rows = [(1, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.") for i in range(200)]
    rows += [(2, 0, "user", "Q?"), (2, 1, "assistant", "A.")]
    size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "16")
    try:
        report = repair.conversation_report(repair.plan_edits(spark.createDataFrame(rows, TURNS))).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
    assert {(row["conv_id"], row["audit"]) for row in report} == {(1, "K" * 200), (2, "KK")}
    assert repair.plan_edits(spark.createDataFrame([], TURNS)).count() == 0
