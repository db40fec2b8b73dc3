"""Chat formatting that is proved by reading the text back.

Every turn is rendered plainly and parsed again.  Where the parser doesn't recover just that
turn, because its text holds control strings, the text is escaped.  All steps are
column expressions, so nothing leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mirrorcheck.llm.text import column

START, END = "<|im_start|>", "<|im_end|>"
#: The role whose texts a model learns to write.
LEARNED = "assistant"


def escape(text: Column) -> Column:
    r"""Put one more backslash between ``<`` and ``|`` wherever only backslashes stand between them."""
    return F.regexp_replace(text, r"<(\\*+)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, r"<\\(\\*+)\|", r"<$1|")


def _escape_role(role: Column) -> Column:
    """A role is one line without control strings."""
    return F.replace(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")), F.lit("<"), F.lit("%3C"))


def _unescape_role(role: Column) -> Column:
    return F.replace(F.replace(F.replace(role, F.lit("%0A"), F.lit("\n")), F.lit("%3C"), F.lit("<")), F.lit("%25"), F.lit("%"))


def _render(role: Column, text: Column) -> Column:
    return F.concat(F.lit(START), role, F.lit("\n"), text, F.lit(END + "\n"))


def _turns(formatted: Column) -> Column:
    """What follows each start string."""
    return F.filter(F.split(formatted, r"<\|im_start\|>"), lambda _, number: number > 0)


def parse(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of role, text and ``in_loss``; null where it breaks the grammar.

    A turn is the start string, a role, a line end, a text without control strings, the
    end string and a line end.
    """
    turns = F.transform(_turns(formatted), lambda turn: F.split(turn, r"<\|im_end\|>"))
    whole = F.startswith(formatted, F.lit(START)) & F.forall(turns, lambda t: (F.size(t) == 2) & (F.element_at(t, -1) == "\n") & t[0].contains("\n"))

    def read(turn: Column) -> Column:
        role = F.substring_index(turn[0], "\n", 1)
        text = F.substr(turn[0], F.length(role) + 2)
        return F.struct(_unescape_role(role).alias("role"), unescape(text).alias("text"), (_unescape_role(role) == LEARNED).alias("in_loss"))

    return F.when(formatted == "", F.transform(turns, read)).when(whole, F.transform(turns, read))


def loss_mask(formatted: Column) -> Column:
    """Runs of characters of a formatted conversation: their number and whether they count for the loss."""

    def runs(turn: Column) -> Column:
        role = F.substring_index(turn, "\n", 1)
        head, tail = F.length(role) + len(START) + 1, len(END) + 1
        run = lambda chars, learned: F.struct(chars.cast("int").alias("chars"), learned.alias("in_loss"))
        return F.array(run(head, F.lit(False)), run(F.length(turn) + len(START) - head - tail, _unescape_role(role) == LEARNED), run(F.lit(tail), F.lit(False)))

    return F.flatten(F.transform(_turns(formatted), runs))


def format_conversations(turns: DataFrame, key: str = "conv_id", order: str = "turn") -> DataFrame:
    """One text for each conversation, with the mask of what a model learns from it.

    ``turns`` has a row for each turn with ``key``, ``order``, ``role`` and ``text``.  Returns
    ``key``, ``formatted``, ``mask`` (see :func:`loss_mask`) and ``round_trips``, whether the parser
    recovers all turns.  Null roles and texts are empty.  Turns with a null ``order`` come
    first, and turns with the same order are sorted by role and text; repeated rows are repeated
    turns.  A conversation is one row, so all its turns meet in one task.  Other columns are ignored.
    """
    rows = turns.select(F.col(key).alias("key"), F.col(order).alias("order"), F.coalesce(column(turns, "role", "string"), F.lit("")).alias("role"), F.coalesce(column(turns, "text", "string"), F.lit("")).alias("text"))
    plain = _render(F.col("role"), F.col("text"))
    back = parse(plain)
    same = (back["role"] == F.array("role")) & (back["text"] == F.array("text"))
    # A text without any of these characters is always read back as it is.
    simple = ~F.contains("text", F.lit("<")) & ~F.col("role").rlike("[%<\n]")
    rendered = F.when(simple | F.coalesce(same, F.lit(False)), plain).otherwise(_render(_escape_role(F.col("role")), escape(F.col("text"))))
    grouped = rows.withColumn("rendered", rendered).groupBy("key").agg(F.sort_array(F.collect_list(F.struct("order", "role", "text", "rendered"))).alias("turns"))
    formatted = grouped.select("key", "turns", F.array_join("turns.rendered", "").alias("formatted"))
    read = parse(F.col("formatted"))
    whole = F.coalesce((read["role"] == F.col("turns.role")) & (read["text"] == F.col("turns.text")), F.lit(False))
    return formatted.select(F.col("key").alias(key), "formatted", loss_mask(F.col("formatted")).alias("mask"), whole.alias("round_trips"))


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Add ``turns``, what the parser reads in ``formatted``; see :func:`parse`."""
    return formatted.withColumn("turns", parse(F.col("formatted")))


def learned_texts(formatted: Column, mask: Column) -> Column:
    """What ``mask`` counts for the loss in each turn of a formatted conversation, without escapes."""

    def under(turn: Column, number: Column) -> Column:
        turn = F.concat(F.lit(START), turn)
        runs = [F.get(mask, number * 3 + k) for k in range(3)]
        firsts = [F.lit(1), runs[0]["chars"] + 1, runs[0]["chars"] + runs[1]["chars"] + 1]
        return unescape(F.concat(*(F.when(run["in_loss"], F.substr(turn, first, run["chars"])).otherwise("") for run, first in zip(runs, firsts))))

    return F.transform(_turns(formatted), under)


def conversation_digests(formatted: DataFrame, key: str = "conv_id") -> DataFrame:
    """Checksums of all turns as the parser reads them back, and of all text under the loss mask.

    ``round_trips`` says whether the parser recovered the source.
    """
    turns = read_conversations(formatted.select(key, "formatted", "mask", "round_trips"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    turns = turns.withColumn("learned", F.array_join(learned_texts(F.col("formatted"), F.col("mask")), ""))
    return turns.select(
        key, F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"), F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"), "round_trips",
    )
