"""Chat formatting: one training example for each reply of an assistant.

Every assistant turn becomes an example of its own. All turns before it are
context, and only its text is trainable, marked by an offset and a length in
code points. A conversation that does not end with an assistant turn gets one
more example with all its turns and nothing trainable, so that no turn is lost.

A turn is written as ``### Role: text</turn>`` and a line break. Inside texts
and roles a backslash splits each of these marks, and backslashes are
doubled, so marks in a text never look like marks of the template and every
text can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from claimguard.llm.text import bind

TRAINED_ROLE = "assistant"
HEAD, AFTER_ROLE, END = "### ", ": ", "</turn>"


def escape(text: Column) -> Column:
    """The text with the template's marks split by a backslash."""
    for mark, split in (("\\", "\\\\"), (END, "<\\/turn>"), (HEAD, "##\\# "), (AFTER_ROLE, ":\\ ")):
        text = F.replace(text, F.lit(mark), F.lit(split))
    return text


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def gathered(rows: DataFrame, value: Column) -> DataFrame:
    """``conv_id`` and ``t``, the sorted values of each conversation. Rows with a
    null ``conv_id`` belong to none and stay apart, each on its own."""
    known = rows.filter("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list(value)).alias("t"))
    return known.unionByName(rows.filter("conv_id IS NULL").select("conv_id", F.array(value).alias("t")))


def format_conversations(turns: DataFrame) -> DataFrame:
    """Examples ``conv_id``, ``example`` (from 0), ``formatted``,
    ``loss_start`` (code points before the trainable text) and ``loss_length``.

    Turns are taken in order of ``turn``, equal ones by role and text. A null
    text or role counts as empty; repeated rows are turns of their own. Each row
    with a null ``conv_id`` is a conversation of its own. Other columns are ignored.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    per_conv = gathered(turns, F.struct("turn", role.alias("role"), text.alias("text"))).select(
        "conv_id",
        F.transform("t", lambda t: F.struct(
            (t.role == TRAINED_ROLE).alias("trained"),
            F.concat(F.lit(HEAD), escape(t.role), F.lit(AFTER_ROLE)).alias("head"),
            escape(t.text).alias("body"))).alias("t"))
    last = F.size("t") - 1
    ends = F.filter(F.sequence(F.lit(0), last), lambda i: (i == last) | F.get("t", i).trained)
    example = per_conv.select("conv_id", "t", F.posexplode(ends).alias("example", "at"))
    tail = F.get("t", F.col("at"))
    before = F.array_join(F.transform(F.slice("t", F.lit(1), F.col("at")), lambda t: F.concat(t.head, t.body, F.lit(END + "\n"))), "")
    return example.select(
        "conv_id", "example", tail.trained.alias("_trained"), F.concat(before, tail.head).alias("_before"), tail.body.alias("_body")
    ).select(
        "conv_id", "example", F.concat("_before", "_body", F.lit(END + "\n")).alias("formatted"),
        F.length("_before").cast("bigint").alias("loss_start"),
        F.when(F.col("_trained"), F.length("_body")).otherwise(0).cast("bigint").alias("loss_length"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text as an array of (role, text)."""
    parts = F.split(formatted, END + "\n")
    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), lambda p: bind(
        F.locate(AFTER_ROLE, p), lambda at: F.struct(
            unescape(F.substring(p, F.lit(len(HEAD) + 1), at - len(HEAD) - 1)).alias("role"),
            unescape(F.substring(p, at + len(AFTER_ROLE), F.length(p))).alias("text"))))


def trainable_text(formatted: Column, start: Column, length: Column) -> Column:
    """The unescaped text under an example's loss mask."""
    return unescape(F.substring(formatted, (start + 1).cast("int"), length.cast("int")))
