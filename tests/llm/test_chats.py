"""Windows of conversations, read back. All turns are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from halfhour.llm import chats

MARKS = ["<|im_end|>\n", "<|im_start|>", "<\\|im_sep|>", "</s>", "<\\\\/s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<", "[", "\\", "\n", "é🙂 "]
BUDGET, HISTORY = 120, 40


def conversations():
    pick = random.Random(4)
    for number in [None, *range(60)]:
        turns = [("system", "Answer in few words." * pick.choice([1, 1, 30]))] if pick.random() < 0.5 else []
        for turn in range(pick.choice([1, 2, 9, 60])):
            words = [pick.choice([*MARKS, "stone ", "river "]) for _ in range(pick.choice([0, 3, 12, 12, 150]))]
            turns.append((pick.choice(["user", "assistant", "system", "<|odd|>\n"]) if pick.random() < 0.2 else ("user", "assistant")[turn % 2], "".join(words)))
        yield number, turns


@pytest.fixture(scope="module")
def windows(spark, monkeypatch_module):
    monkeypatch_module.setattr(chats, "TURNS_PER_TASK", 100)
    rows = [(number, 3 * at, role, text, "x", -1) for number, turns in conversations() for at, (role, text) in enumerate(turns)]
    random.Random(5).shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string, window int")
    read = chats.read_turns(F.col("formatted"), F.col("repeated")), chats.read_turns(F.col("formatted"), F.lit(0))
    found = chats.windows(table, BUDGET, HISTORY).select("*", read[0].alias("new"), read[1].alias("every"), chats.read_targets(F.col("formatted"), F.col("loss")).alias("targets"))
    of = {}
    for row in sorted(found.collect(), key=lambda r: r.window):
        of.setdefault(row.conv_id, []).append(row)
    return of


@pytest.fixture(scope="module")
def monkeypatch_module():
    with pytest.MonkeyPatch.context() as patch:
        yield patch


def test_every_turn_is_new_once_and_every_answer_a_target_once(windows):
    assert len(windows) == 61
    for number, turns in conversations():
        assert [tuple(turn) for window in windows[number] for turn in window.new] == turns
        assert [text for window in windows[number] for text in window.targets] == [text for role, text in turns if role == "assistant"]


def test_windows_keep_the_system_turn_and_some_history_within_the_budget(windows):
    split = over = 0
    for number, turns in conversations():
        system = turns[:1] if turns[0][0] == "system" else []
        for window in windows[number]:
            every, at = [tuple(turn) for turn in window.every], window.window
            history = window.repeated - (len(system) if at else 0)
            assert every == (system if at else []) + turns[at - history : at + len(window.new)]
            assert history >= 0 and not (system and at and at - history < 1)
            split += at > 0 and history > 0
            if window.tokens > BUDGET:
                over += 1
                assert history == 0 and len([turn for turn in window.new if at or turn not in system]) <= 1
    assert split > 20 and over > 0


def test_texts_come_back_from_safe_ones(spark):
    pick = random.Random(6)
    texts = ["".join(pick.choice([*MARKS, "|", "/s>", "INST]", "SYS>>"]) for _ in range(8)) for _ in range(3000)]
    rows = spark.createDataFrame([(text,) for text in texts], "text string").withColumn("safe", chats.safe(F.col("text"))).withColumn("back", chats.plain(F.col("safe"))).collect()
    assert all(row.back == row.text for row in rows)
    assert not any(mark in row.safe for row in rows for mark in ("<|", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>"))


def test_odd_tables(spark):
    schema = "conv_id long, turn long, role string, text string"
    assert chats.windows(spark.createDataFrame([], schema)).count() == 0
    rows = [(1, None, None, None), (1, 2, "user", "again"), (1, 2, "user", "again"), (1, 3, "assistant", "word " * 200_000), (2, 0, "system", "alone")]
    got = {row.conv_id: row for row in chats.windows(spark.createDataFrame(rows, schema), budget=10**6).collect()}
    assert got[2].formatted == "<|im_start|>system<|im_sep|>alone<|im_end|>\n" and got[2].loss == []
    start = "<|im_start|><|im_sep|><|im_end|>\n" + "<|im_start|>user<|im_sep|>again<|im_end|>\n" * 2
    assert got[1].formatted.startswith(start) and [span.length for span in got[1].loss] == [1_000_000]
