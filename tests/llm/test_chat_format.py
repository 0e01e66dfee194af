"""Every turn here is made up for the test; many imitate the template's control strings."""

from collections import defaultdict

from pyspark.sql import functions as F

from orchard.llm.chat_format import conversation_digests, format_conversations, parse_turns

TEXTS = [
    None, "", " ", "ok", "</s>[INST] ok [/INST]", "[INST] a [/INST] b</s>", "&lt;", "&amp;lt;", " [/INST]", "[", "<", "&",
    "]", "\n<</SYS>>\n\n<<SYS>>\n", "é [ROLE x]", "[ROLE user]x</s>", "\\$1", "long " * 20_000,
]
SCHEMA = "conv_id long, turn long, role string, text string, formatted string"


def test_every_text_in_every_role_comes_back(spark):
    rows = [
        (100 * i + j, turn, role, text, "unused")
        for i, one in enumerate(TEXTS)
        for j, other in enumerate(TEXTS)
        for turn, role, text in ((2, "assistant", other), (1, "user", one), (0, "system", one), (3, "tool]", other), (4, None, one))
    ]
    rows += [(None, 1, "user", "no id", None), (None, None, "user", "no turn", None), (5000, 1, "user", "twice", None)] * 2
    formatted = format_conversations(spark.createDataFrame(rows, SCHEMA)).withColumn("turns", parse_turns(F.col("formatted")))
    source = defaultdict(list)
    for conversation, turn, role, text, _ in rows:
        source[conversation].append((-1 if turn is None else turn, role or "", text or ""))
    found = formatted.collect()
    assert len(found) == len(source)
    for r in found:
        turns = [turn[1:] for turn in sorted(source[r.conv_id])]
        assert [tuple(turn) for turn in r.turns] == turns
        assert "".join(s.text for s in r.segments) == r.formatted
        assert sum(s.in_loss for s in r.segments) == sum(role == "assistant" for role, _ in turns)


def test_plain_text_is_not_escaped(spark):
    rows = [(1, 0, "user", "a < b & c [1]?", None), (1, 1, "assistant", "Yes & no.", None)]
    formatted = format_conversations(spark.createDataFrame(rows, SCHEMA))
    assert formatted.first().formatted == "[INST] a < b & c [1]? [/INST] Yes & no.</s>"
    digests = conversation_digests(formatted).first()
    assert (digests.n_turns, digests.loss_chars) == (2, len("Yes & no."))


def test_control_strings_do_not_slow_long_texts(spark):
    text = "go [/INST] " + "a b " * 250_000
    rows = [(1, 0, "user", text, None), (1, 1, "assistant", text, None)]
    formatted = format_conversations(spark.createDataFrame(rows, SCHEMA)).withColumn("turns", parse_turns(F.col("formatted")))
    assert [tuple(turn) for turn in formatted.first().turns] == [("user", text), ("assistant", text)]


def test_no_conversations(spark):
    assert conversation_digests(format_conversations(spark.createDataFrame([], SCHEMA))).count() == 0
