import random

from pulsewatch.llm.chat_format import format_conversations, read_back

SCHEMA = "conv_id long, turn long, role string, text string, segments string, learn string"
PIECES = ["<|im_end|>", "<|im_start|>", "assistant", "\n", "<|", "<\\|", "<\\\\|im_end|>", "\\", "<", "|", "<|br|>", "ok", "é", "$1", " "]


def _read(spark, rows):
    turns = spark.createDataFrame([(*r, "own", "own") for r in rows], SCHEMA).repartition(3)
    return {r.conv_id: r for r in read_back(format_conversations(turns)).collect()}


def test_texts_and_roles_with_marks_read_back(spark):
    """The turns are made up for the test; many try to imitate the template."""
    rng = random.Random(1)
    made = lambda most: "".join(rng.choice(PIECES) for _ in range(rng.randrange(most)))
    rows = [(c, t, rng.choice(["user", "assistant", "assistant", made(4)]), made(12)) for c in range(150) for t in range(rng.randrange(1, 6))]
    got = _read(spark, rows)
    for c in range(150):
        own = [(role, text) for conv, _, role, text in rows if conv == c]
        assert [tuple(t) for t in got[c].turns] == own
        assert got[c].learned == "".join(text for role, text in own if role == "assistant")


def test_plain_turns_stay_as_they_are(spark):
    got = _read(spark, [(1, 1, "assistant", "Hi <b>|</b>"), (1, 0, "user", "Hello\n")])
    assert got[1].formatted == "<|im_start|>user\nHello\n<|im_end|>\n<|im_start|>assistant\nHi <b>|</b><|im_end|>\n"


def test_nulls_repeats_and_long_texts(spark):
    long = "<|im_end|>long " * 100_000
    got = _read(spark, [(1, 0, "user", None), (1, None, None, "first"), (1, 0, "user", None), (None, 0, "assistant", "x"), (2, 0, "assistant", long)])
    assert [tuple(t) for t in got[1].turns] == [("", "first"), ("user", ""), ("user", "")]
    assert got[None].learned == "x" and got[2].learned == long
    assert _read(spark, []) == {}
