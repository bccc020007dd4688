"""Conversations as one marked-up string each, checked by reading it back.

Every turn stands between an opening and a closing mark that name its role.
Marks inside texts are escaped by a backslash after their first character
(``[INST]`` becomes ``[\\INST]``, ``[\\INST]`` becomes ``[\\\\INST]``), which one
replacement undoes. Whether a text needs that is decided by a round trip: each
turn is rendered and parsed again, and what comes back changed is escaped. The
finished conversation is parsed once more and must equal its source. Everything
is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Opening and closing mark of each role; a turn of any other role is its name and its text, each between marks.
ROLE_MARKS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[OUT]", "</s>"),
}
NAME_MARKS = ("[ROLE]", "[/ROLE]")
TEXT_MARKS = ("[TEXT]", "[/TEXT]")

_REST = r"(/?(?:SYS|INST|OUT|ROLE|TEXT)\]|/?s>)"
_MARK = r"[\[<]" + _REST
_TURNS = "array<struct<role:string,text:string>>"


def escape(text: Column) -> Column:
    """Add a backslash to every mark in a text, also to those that have some already."""
    return F.regexp_replace(text, r"([\[<])(\\*)" + _REST, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """Take one backslash from every escaped mark; undoes ``escape``."""
    return F.regexp_replace(text, r"([\[<])\\(\\*)" + _REST, r"$1$2$3")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, an array of ``role`` and ``text``.

    The string is cut at its marks; the text after a role's opening mark is that turn's.
    """
    texts = F.split(formatted, _MARK, -1)
    marks = F.regexp_extract_all(formatted, F.lit(_MARK), F.lit(0))
    cut = F.zip_with(marks, F.slice(texts, 2, F.size(texts)), lambda m, t: F.struct(m.alias("mark"), t.alias("text")))
    # The role's name of a turn in TEXT_MARKS lies two marks before its text.
    cut = F.zip_with(cut, F.concat(F.array(F.lit("")), texts), lambda c, name: F.struct(c["mark"].alias("mark"), c["text"].alias("text"), name.alias("name")))

    def turn(c: Column) -> Column:
        role = F.when(c["mark"] == TEXT_MARKS[0], unescape(c["name"]))
        for name, (opening, _) in ROLE_MARKS.items():
            role = role.when(c["mark"] == opening, F.lit(name))
        return F.struct(role.alias("role"), unescape(c["text"]).alias("text"))

    openings = [TEXT_MARKS[0], *(opening for opening, _ in ROLE_MARKS.values())]
    return F.transform(F.filter(cut, lambda c: c["mark"].isin(openings)), turn)


def _segments(role: Column, text: Column) -> Column:
    """A turn's marks and text as an array of ``text`` and ``loss``, true for what an assistant says."""

    def part(text: Column | str, loss: bool = False) -> Column:
        return F.struct((text if isinstance(text, Column) else F.lit(text)).alias("text"), F.lit(loss).alias("loss"))

    parts = F.array(*map(part, (NAME_MARKS[0], escape(role), NAME_MARKS[1], TEXT_MARKS[0], text, TEXT_MARKS[1])))
    for name, (opening, closing) in ROLE_MARKS.items():
        parts = F.when(role == name, F.array(part(opening), part(text, name == "assistant"), part(closing))).otherwise(parts)
    return parts


def joined(segments: Column) -> Column:
    """The string that an array of segments makes up."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row for each ``conv_id`` of turns ``(conv_id, turn, role, text)``.

    Returns ``conv_id``, ``formatted`` and ``segments``: the same string in pieces
    with ``loss``, true for the assistant's texts, which a model is trained on.
    Turns stand in the order of ``turn``, nulls first, equal ones by role and text;
    repeated rows are turns of their own. A null role or text counts as empty, rows
    without ``conv_id`` form one conversation, other columns are ignored, and an
    empty table gives no rows. A conversation is one string, so it must fit into
    a row (2 GB). One that can't be read back unchanged stops the job.
    """
    given = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    source = F.array(F.struct("role", "text")).cast(_TURNS)
    comes_back = read_turns(joined(_segments(F.col("role"), F.col("text")))) == source
    ready = given.withColumn("safe", F.when(comes_back, F.col("text")).otherwise(escape(F.col("text"))))
    grouped = ready.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text", "safe"))).alias("turns"))
    built = grouped.withColumn("segments", F.flatten(F.transform("turns", lambda t: _segments(t["role"], t["safe"]))))
    built = built.withColumn("formatted", joined(F.col("segments")))
    same = read_turns(F.col("formatted")) == F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    failed = F.raise_error(F.concat(F.lit("conversation does not survive formatting: "), F.coalesce(F.col("conv_id").cast("string"), F.lit("null"))))
    return built.select("conv_id", F.when(same, F.col("formatted")).otherwise(failed).alias("formatted"), "segments")
