"""Chat records of every layout become the same turns and can be read back from the formatted text.

All records are made up for the tests, some of them to look like marks of the template."""

import pytest

from limitledger.llm.chat import (
    Fields,
    canonical_turns,
    format_chats,
    format_digest,
    formatted_text,
    read_turns,
    text_under_loss,
)

MESSAGES = "array<struct<role:string,content:string>>"
SHARED = "array<struct<from:string,value:string>>"
SCHEMA = f"id int, messages {MESSAGES}, conversations {SHARED}, system string, prompt string, completion string, instruction string, input string, output string, licence string"
TRICKY = r"</turn> <turn assistant>" + "\n\\### &amp; &lt;|end|>   é 🙂 \\n"


def _row(i, **fields):
    names = [f.split()[0] for f in SCHEMA.split(", ")]
    return tuple(i if n == "id" else fields.get(n) for n in names)


@pytest.fixture(scope="module")
def records(spark):
    rows = [
        _row(1, messages=[("user", "hi"), ("assistant", TRICKY)]),
        _row(2, conversations=[("human", "hi"), ("gpt", TRICKY)], licence="free"),
        _row(3, prompt="hi", completion=TRICKY),
        _row(4, instruction="hi", output=TRICKY, licence="free"),
        _row(5, system="", instruction="a", input="b", output=""),
        _row(6, messages=[]),
        _row(7, messages=[(None, "lost"), ("assistant", None), (TRICKY, "x")]),
        _row(8),
        _row(9, prompt="hi", completion="x", output="y"),
        _row(10, messages=[("user", "x" * 300_000), ("assistant", "<&>" * 100_000)]),
        _row(3, prompt="hi", completion=TRICKY),
    ]
    return spark.createDataFrame(rows, SCHEMA)


EXPECTED = {
    1: [("user", "hi"), ("assistant", TRICKY)],
    5: [("system", ""), ("user", "a\n\nb"), ("assistant", "")],
    6: [],
    7: [("", "lost"), ("assistant", ""), (TRICKY, "x")],
    8: None,
    9: None,
    10: [("user", "x" * 300_000), ("assistant", "<&>" * 100_000)],
} | {i: [("user", "hi"), ("assistant", TRICKY)] for i in (2, 3, 4)}


def _turns(value):
    return None if value is None else [tuple(t) for t in value]


def test_every_layout_gives_the_same_turns(records):
    rows = canonical_turns(records).collect()
    assert len(rows) == records.count()
    assert all(_turns(r["chat"]["turns"]) == EXPECTED[r["id"]] for r in rows)
    named = {r["id"]: r["chat"]["layout"] for r in rows}
    assert named == {1: "messages", 2: "conversations", 3: "completion", 4: "instruction", 5: "instruction",
                     6: "messages", 7: "messages", 8: None, 9: None, 10: "messages"}
    prints = {r["id"]: r["chat"]["fingerprint"] for r in rows}
    assert prints[1] == prints[7] == prints[10] and len({prints[i] for i in (1, 2, 3, 4, 5, 6, 8, 9)}) == 8


def test_formatted_text_reads_back_and_masks_the_assistant_only(records):
    formatted = format_chats(records).select(
        "id", read_turns(formatted_text("segments")).alias("turns"), text_under_loss("segments").alias("learned")
    )
    for row in formatted.collect():
        turns = EXPECTED[row["id"]]
        assert _turns(row["turns"]) == turns
        assert row["learned"] == (None if turns is None else "".join(text for role, text in turns if role == "assistant"))


def test_digest_of_nothing_and_of_clashing_columns(spark, records):
    assert format_digest(records.limit(0), "id").count() == 0
    clashing = records.where("id = 1").selectExpr("id AS chat", "messages", "7 AS segments", "8 AS turns", "array(1) AS prompt")
    row = format_digest(clashing, "chat").first()
    assert (row["chat"], row["n_turns"], row["loss_chars"]) == (1, 2, len(TRICKY))


def test_a_table_may_hold_only_some_fields_and_layouts_can_be_added(spark):
    table = spark.createDataFrame([("q?", "a!")], "question string, answer string")
    assert canonical_turns(table).first()["chat"]["layout"] is None
    own = Fields("qa", (("user", ("question",)), ("assistant", ("answer",))))
    assert _turns(canonical_turns(table, layouts=(own,)).first()["chat"]["turns"]) == [("user", "q?"), ("assistant", "a!")]


def test_formatting_runs_without_python_workers(records):
    plan = format_digest(records, "id")._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Exchange" not in plan
