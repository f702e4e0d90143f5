"""Chat conversations as training examples, one for each assistant turn.

An example holds the whole conversation up to and including one reply, in a
template that marks turns; only that reply is trainable. Control strings inside
texts are escaped, and ``read_turns`` undoes it, so no text can fake a turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
_NEW_LINE = "<|nl|>"  # in a role; the header ends at the first line break
REPLIES = "assistant"


def escape(text: Column) -> Column:
    """Put one more backslash between each ``<`` and ``|``, so that no control string is left."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def format_examples(conversations: DataFrame) -> DataFrame:
    """Expand every assistant turn of ``conv_id``, ``turn``, ``role``, ``text`` into an example.

    Returns ``conv_id``, ``example`` (from 0), ``last`` (whether it is the
    conversation's last), ``prompt`` (all turns before the reply and the reply's
    header) and ``reply`` (the trainable text, escaped, without its end mark).
    Turns after the last reply make a final example with a null reply, so no
    turn is lost. Nulls in role and text count as empty, and a null conv_id is one
    conversation. Turns are ordered by turn, role and text; repeated rows stay.
    """
    role = F.coalesce("role", F.lit(""))
    turns = conversations.select(
        "conv_id",
        F.struct(
            "turn", role.alias("role"), F.coalesce("text", F.lit("")).alias("text"),
        ).alias("t"),
    )
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    parts = F.transform(
        "t",
        lambda t: F.struct(
            F.concat(F.lit(START), F.replace(escape(t["role"]), F.lit("\n"), F.lit(_NEW_LINE)), F.lit("\n")).alias("head"),
            escape(t["text"]).alias("body"),
            (t["role"] == REPLIES).alias("trains"),
        ),
    )
    joined = whole.select("conv_id", parts.alias("parts")).withColumn(
        "at", F.filter(F.sequence(F.lit(1), F.size("parts")), lambda i: F.get("parts", i - 1)["trains"] | (i == F.size("parts")))
    )
    before = F.array_join(
        F.transform(F.slice("parts", F.lit(1), F.col("i") - 1), lambda p: F.concat(p["head"], p["body"], F.lit(END))), ""
    )
    own = F.get("parts", F.col("i") - 1)
    return joined.select("conv_id", "parts", F.size("at").alias("n"), F.posexplode("at").alias("example", "i")).select(
        "conv_id",
        "example",
        (F.col("example") == F.col("n") - 1).alias("last"),
        F.concat(before, own["head"], F.when(own["trains"], "").otherwise(F.concat(own["body"], F.lit(END)))).alias("prompt"),
        F.when(own["trains"], own["body"]).alias("reply"),
    )


def example_text(prompt: Column, reply: Column) -> Column:
    """The whole formatted text of an example."""
    return F.concat(prompt, F.coalesce(F.concat(reply, F.lit(END)), F.lit("")))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text, as an array of (role, text)."""
    marked = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda p: p != "")
    return F.transform(
        marked,
        lambda p: F.struct(
            unescape(F.replace(F.substring_index(p, "\n", 1), F.lit(_NEW_LINE), F.lit("\n"))).alias("role"),
            unescape(
                F.substring(p, F.instr(p, "\n") + 1, F.length(p) - F.instr(p, "\n") - len(END))
            ).alias("text"),
        ),
    )
