"""All chat turns and control marks in these tests are made up."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tradelens.llm import chat_format, jobs
from tradelens.llm.chat_format import canonical_turns, escape, format_chats, learnt_text, read_turns, training_text, unescape

RECORDS = [
    ("messages", '{"messages": [{"role": "user", "content": "hi"}, {"role": "assistant", "content": null}]}', [("user", "hi"), ("assistant", "")]),
    ("messages", '{"system": "be brief", "messages": []}', [("system", "be brief")]),
    (
        "speakers",
        '{"conversations": [{"from": "human", "value": "a"}, {"from": "gpt", "value": "b"}, {"from": "tool", "value": "c"}]}',
        [("user", "a"), ("assistant", "b"), ("tool", "c")],
    ),
    ("instruction", '{"instruction": "add", "output": "3"}', [("user", "add"), ("assistant", "3")]),
    (
        "instruction",
        '{"instruction": "add", "input": "1 2", "output": "3", "system": "s", "source": "x"}',
        [("system", "s"), ("user", "add\n\n1 2"), ("assistant", "3")],
    ),
    ("prompt", '{"prompt": "p", "completion": "c"}', [("user", "p"), ("assistant", "c")]),
    ("question", '{"question": "", "answer": "c"}', [("user", ""), ("assistant", "c")]),
    (None, '{"prompt": "no completion"}', None),
    (None, '{"prompt": "p", "completion": "c", "answer": "of two layouts"}', None),
    (None, "{}", None),
]


def test_each_layout_gives_its_turns(spark, scratch_dir):
    spark.createDataFrame([(text,) for _, text, _ in RECORDS], "value string").write.text(f"{scratch_dir}/records")
    records = spark.read.json(f"{scratch_dir}/records")
    found = [(row.layout, row.turns and [tuple(turn) for turn in row.turns]) for row in canonical_turns(records).collect()]
    assert sorted(found, key=repr) == sorted([(layout, turns) for layout, _, turns in RECORDS], key=repr)


def odd_texts(count):
    rng = random.Random(11)
    parts = ["<", "[", "\\", "|", "/", "s>", "INST]", "<|im_end|>", "<|im_start|>", "</s>", "[/INST]", "\n", "é", "🙂", "$1"]
    return ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(count)]


def test_control_marks_are_escaped_and_come_back(spark):
    texts = [*odd_texts(2000), "", "<" * 5000 + "|"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    escaped = rows.select("text", escape(F.col("text")).alias("safe")).withColumn("back", unescape(F.col("safe")))
    for row in escaped.collect():
        assert row.back == row.text
        assert not any(mark in row.safe for mark in ("<|", "<s>", "</s>", "[INST]", "[/INST]"))


def expected_digests(turns):
    turns = [(role or "", text or "") for role, text in turns]
    learnt = "".join(text for role, text in turns if role == "assistant")
    said = "".join(f"{role}\n{text}\n" for role, text in turns)
    return len(turns), hashlib.sha256(said.encode()).hexdigest(), len(learnt), hashlib.sha256(learnt.encode()).hexdigest()


def test_conversations_read_back_as_they_were(spark):
    texts = [*odd_texts(300), None, "long " * 50_000]
    roles = ["user", "assistant", "system", None, "<|im_sep|>assistant"]
    talks = {key: [(roles[((key or 0) + i) % 5], texts.pop()) for i in range(5)] for key in [None, *range(1, 50)]}
    rows = [(key, turn, role, text, "x") for key, talk in talks.items() for turn, (role, text) in enumerate(talk)]
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, messages string")
    found = {row.conv_id: tuple(row)[1:5] for row in jobs.format_conversations(table).collect()}
    assert found == {key: expected_digests(talk) for key, talk in talks.items()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_given_conversations(spark, data_dir, folder):
    table = spark.read.parquet(f"{data_dir}/{folder}/conversations.parquet")
    talks = {}
    order = lambda row: tuple((value is not None, value) for value in (row.turn, row.role, row.text))
    for row in sorted(table.collect(), key=order):
        talks.setdefault(row.conv_id, []).append((row.role, row.text))
    found = {row.conv_id: tuple(row)[1:5] for row in jobs.format_conversations(table).collect()}
    assert found == {key: expected_digests(talk) for key, talk in talks.items()}


def test_repeated_turns_stay_and_the_mask_covers_answers_only(spark):
    rows = spark.createDataFrame([(1, 0, "user", "q"), (1, 1, "assistant", "a"), (1, 1, "assistant", "a")], "conv_id int, turn int, role string, text string")
    made = format_chats(chat_format.gather_messages(rows))
    row = made.select(training_text(F.col("pieces")).alias("text"), learnt_text(F.col("pieces")).alias("learnt")).first()
    assert row.learnt == "aa"
    assert row.text == "<|im_start|>user<|im_sep|>q<|im_end|>\n" + 2 * "<|im_start|>assistant<|im_sep|>a<|im_end|>\n"


def test_empty_tables_and_plain_columns_only(spark):
    rows = spark.createDataFrame([], "conv_id int, turn int, role string, text string")
    assert jobs.format_conversations(rows).count() == 0
    assert canonical_turns(spark.range(1)).first().turns is None
    assert spark.range(1).select(read_turns(F.lit("")).alias("turns")).first().turns == []
    assert "Python" not in jobs.format_conversations(rows)._jdf.queryExecution().toString()
