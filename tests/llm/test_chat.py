"""Formatting conversations and reading them back; the chat turns are made up for the test."""

import hashlib
import random

from milpa.llm.chat import CHAT, conversation_digests, formatted_conversations, read_turns

SCHEMA = "conv_id long, turn long, role string, text string"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_texts_survive_whatever_they_hold(spark):
    random.seed(9)
    bits = [CHAT.begin, CHAT.divide, CHAT.end, *CHAT.foreign, "\\", "\\\\", "<", "|", "im_end|>", "[", "\n", "$1", "é😀", "x",
            "\\n", "<|", "/INST]"]
    rows = []
    for conv in range(150):
        for turn in range(random.randrange(1, 6)):
            text = random.choice([None, "".join(random.choices(bits, k=random.randrange(12)))])
            rows.append((conv, turn, random.choice(["user", "assistant", "system", None, "to<|im_sep|>ol"]), text))
    rows.append((900, 0, "assistant", "long " * 100_000))
    shuffled = random.sample(rows, len(rows))
    frame = spark.createDataFrame(shuffled, SCHEMA).selectExpr("*", "'clash' turns", "1 segments")
    found = {r.conv_id: r for r in conversation_digests(frame).collect()}
    for conv, r in found.items():
        turns = [(role or "", text or "") for c, _, role, text in rows if c == conv]
        learned = "".join(text for role, text in turns if role == "assistant")
        assert r.n_turns == len(turns)
        assert r.turns_sha256 == digest("".join(f"{role}\n{text}\n" for role, text in turns))
        assert (r.loss_chars, r.loss_sha256) == (len(learned), digest(learned))


def test_order_of_roles_and_loss(spark):
    talks = {1: ["user", "assistant"], 2: ["system", "user", "assistant", "user"], 3: ["assistant"], 4: ["user", "user"],
             5: ["user", "system"], 6: [None], 7: ["user", "assistant", "tool", "user"]}
    rows = [(conv, i, role, f"text {i}") for conv, roles in talks.items() for i, role in enumerate(roles)]
    out = formatted_conversations(spark.createDataFrame(rows, SCHEMA))
    found = {r.conv_id: r for r in out.select("*", read_turns(out.formatted).alias("turns")).collect()}
    assert [conv for conv in talks if found[conv].valid] == [1, 2]
    assert found[1].formatted == "<|im_start|>user<|im_sep|>text 0<|im_end|><|im_start|>assistant<|im_sep|>text 1<|im_end|>"
    assert [s.text for s in found[2].segments if s.loss] == ["text 2"]
    assert [t.role for t in found[7].turns] == ["user", "assistant", "tool", "user"]


def test_missing_numbers_and_repeated_rows(spark):
    rows = [(1, None, "user", "last"), (1, 2, "user", "b"), (1, 2, "user", "a"), (1, 2, "user", "a"), (None, 1, "user", "x")]
    out = formatted_conversations(spark.createDataFrame(rows, SCHEMA))
    found = {r.conv_id: [t.text for t in r.turns] for r in out.select("conv_id", read_turns(out.formatted).alias("turns")).collect()}
    assert found == {1: ["a", "a", "b", "last"], None: ["x"]}
    assert conversation_digests(spark.createDataFrame([], SCHEMA)).count() == 0
