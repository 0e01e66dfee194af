"""Conversations as training text, proven readable by parsing them back.

The template marks turns with control strings. A text that holds such strings
could be mistaken for a turn, so every rendered conversation is parsed again and
compared with its source: turns that do not come back unchanged are rendered with
the conflicting characters escaped, first each on its own, then the whole
conversation. Escaped text holds no control string at all, which ends the search.

Everything is Spark SQL: regular expressions cut the turns, higher-order functions
render, escape and compare them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Role, and the strings before and after its text.
TEMPLATE = {
    "user": ("[INST] ", " [/INST]"),
    "system": ("<<SYS>>\n", "\n<</SYS>>\n\n"),
    "assistant": (" ", "</s>"),
}
#: Any other role is named in the text: opening, end of the name, closing.
OTHER = ("[ROLE ", "]", "</s>")
#: Characters that control strings need, and their escapes; the first must stay first.
ESCAPES = {"&": "&amp;", "<": "&lt;", "[": "&#91;", "]": "&#93;"}
#: One rendered turn, right after the one before it: user, system, other role, assistant.
#: Parsing ends where no turn follows, so it never searches a text from each of its blanks.
TURN = r"(?s)\G(?:\[INST\] .*? \[/INST\]|<<SYS>>\n.*?\n<</SYS>>\n\n|\[ROLE [^\]]*\].*?</s>| .*?</s>)"


def _escaped(text: Column) -> Column:
    for plain, code in ESCAPES.items():
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def _unescaped(text: Column) -> Column:
    for plain, code in reversed(ESCAPES.items()):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def _inner(block: Column, before: str, after: str) -> Column:
    return F.substr(block, F.lit(len(before) + 1), F.char_length(block) - (len(before) + len(after)))


def _rendered(role: Column, text: Column) -> Column:
    opening, named, closing = OTHER
    out = F.concat(F.lit(opening), role, F.lit(named), text, F.lit(closing))
    for name, (before, after) in TEMPLATE.items():
        out = F.when(role == name, F.concat(F.lit(before), text, F.lit(after))).otherwise(out)
    return out


def _segment(block: Column) -> Column:
    """A rendered turn as role, text before the content, content, text after it."""
    opening, named, closing = OTHER
    role = F.substring_index(F.substr(block, F.lit(len(opening) + 1)), named, 1)
    before = F.concat(F.lit(opening), role, F.lit(named))
    text = F.substr(block, F.char_length(before) + 1, F.char_length(block) - F.char_length(before) - len(closing))
    out = F.struct(role.alias("role"), before.alias("before"), text.alias("content"), F.lit(closing).alias("after"))
    for name, (before, after) in TEMPLATE.items():
        known = F.struct(
            F.lit(name).alias("role"), F.lit(before).alias("before"),
            _inner(block, before, after).alias("content"), F.lit(after).alias("after"),
        )
        out = F.when(F.startswith(block, F.lit(before)), known).otherwise(out)
    return out


def parse_segments(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of structs ``role``,
    ``before``, ``content`` (still escaped) and ``after``. The strings of all
    structs, joined in order, are the formatted text."""
    return F.transform(F.regexp_extract_all(formatted, F.lit(TURN), F.lit(0)), _segment)


def parse_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of ``role``, ``text``."""
    return F.transform(
        parse_segments(formatted),
        lambda s: F.struct(_unescaped(s["role"]).alias("role"), _unescaped(s["content"]).alias("text")),
    )


def _reads_back(formatted: Column, turns: Column) -> Column:
    whole = F.array_join(F.regexp_extract_all(formatted, F.lit(TURN), F.lit(0)), "") == formatted
    return whole & (parse_turns(formatted) == turns)


def format_conversations(
    messages: DataFrame,
    conversation_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    learn_from: str = "assistant",
) -> DataFrame:
    """One row per conversation: its id, ``formatted`` text, and ``segments``, an
    array of ``text`` and ``in_loss`` that joins to the formatted text and marks
    what a model learns to produce, the contents of ``learn_from`` turns.

    Turns are ordered by turn, then role and text, with a null turn first;
    repeated rows are repeated turns. A null role or text is empty. Rows with a
    null id form one conversation. Further columns are ignored and an empty table
    gives an empty result. A conversation becomes one string, so its turns meet in
    one row.
    """
    turn = F.struct(
        F.col(turn_col).alias("turn"),
        F.coalesce(F.col(role_col), F.lit("")).alias("role"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )
    gathered = messages.groupBy(F.col(conversation_col).alias(conversation_col)).agg(
        F.transform(
            F.sort_array(F.collect_list(turn)),
            lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")),
        ).alias("turns")
    )

    def careful(t: Column) -> Column:
        plain = _rendered(t["role"], t["text"])
        return F.when(_reads_back(plain, F.array(t)), plain).otherwise(_rendered(_escaped(t["role"]), _escaped(t["text"])))

    def safe(t: Column) -> Column:
        return _rendered(_escaped(t["role"]), _escaped(t["text"]))

    rendered = gathered.withColumn("careful", F.array_join(F.transform("turns", careful), ""))
    formatted = rendered.select(
        conversation_col,
        F.when(_reads_back(F.col("careful"), F.col("turns")), F.col("careful"))
        .otherwise(F.array_join(F.transform("turns", safe), ""))
        .alias("formatted"),
    )
    pieces = F.transform(
        parse_segments(F.col("formatted")),
        lambda s: F.array(
            F.struct(s["before"].alias("text"), F.lit(False).alias("in_loss")),
            F.struct(s["content"].alias("text"), (s["role"] == learn_from).alias("in_loss")),
            F.struct(s["after"].alias("text"), F.lit(False).alias("in_loss")),
        ),
    )
    return formatted.withColumn("segments", F.flatten(pieces))


def conversation_digests(formatted: DataFrame, conversation_col: str = "conv_id") -> DataFrame:
    """What the output of :func:`format_conversations` says when read back: the
    number and hash of the turns, and the length and hash of the text that a
    model learns to produce."""
    learned = F.array_join(
        F.transform(F.filter("segments", lambda s: s["in_loss"]), lambda s: _unescaped(s["text"])), ""
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return (
        formatted.withColumn("turns", parse_turns(F.col("formatted")))
        .withColumn("learned", learned)
        .select(
            conversation_col,
            F.size("turns").cast("long").alias("n_turns"),
            F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
            F.char_length("learned").cast("long").alias("loss_chars"),
            F.sha2("learned", 256).alias("loss_sha256"),
            F.char_length("formatted").cast("long").alias("formatted_chars"),
        )
    )
