"""Chat conversations as one training text with per-segment loss flags.

A template names the marks around a turn, the roles whose text is learnt, and which
role may follow which. Turn order is checked by walking those transitions as a finite
state machine. Marks inside texts are escaped, so a formatted text can be read back.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Every mark begins with ``opener`` and a letter; texts have ``opener`` doubled at its end."""

    opener: str = "<|"
    turn: str = "<|turn|>"
    text: str = "<|text|>"
    end: str = "<|end|>"
    learnt_roles: tuple[str, ...] = ("assistant",)
    #: Roles that may come after each role; ``""`` stands for the beginning.
    next_roles: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})

    def __post_init__(self) -> None:
        marks = (self.turn, self.text, self.end)
        if len(set(marks)) < 3 or len(self.opener) < 2 or len(set(self.opener)) < 2 or not all(
                m.startswith(self.opener) and m[len(self.opener):][:1].isalpha()
                and m.count(self.opener) == 1 for m in marks):
            raise ValueError("marks must differ and begin with the opener and a letter")

    def escape(self, text: Column) -> Column:
        return F.replace(text, F.lit(self.opener), F.lit(self.opener + self.opener[-1]))

    def unescape(self, text: Column) -> Column:
        return F.replace(text, F.lit(self.opener + self.opener[-1]), F.lit(self.opener))

    def valid_order(self, turns: Column) -> Column:
        """Whether the roles of ``turns`` follow the transitions from the beginning on."""
        allowed = F.lit([f"{a}>{b}" for a, after in self.next_roles.items() for b in after])
        last = F.aggregate(turns, F.lit(""), lambda state, turn: F.when(
            F.array_contains(allowed, F.concat(state, F.lit(">"), turn["role"])), turn["role"]))
        return last.isNotNull()


def format_chats(rows: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """One row per conversation of ``rows`` (conv_id, turn, role, text; a row per turn).

    Returns conv_id, valid_order, and segments: an array of (text, loss) whose texts joined
    give the formatted conversation. Turns are ordered by turn, then role and text, nulls
    first; equal rows are turns of their own. A null role or text is empty. Conversations in
    invalid order are formatted like the others and flagged. Rows with a null conv_id form
    one conversation. Other columns are ignored.
    """
    template = template or ChatTemplate()
    blank = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
    turns = rows.select("conv_id", F.struct("turn", blank("role"), blank("text")).alias("turn"))
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    parts = lambda turn: F.array(
        segment(F.concat(F.lit(template.turn), template.escape(turn["role"]), F.lit(template.text)), F.lit(False)),
        segment(template.escape(turn["text"]), turn["role"].isin(*template.learnt_roles)),
        segment(F.lit(template.end), F.lit(False)))
    return (turns.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
                 .select("conv_id", template.valid_order(F.col("turns")).alias("valid_order"),
                         F.flatten(F.transform("turns", parts)).alias("segments")))


def read_chats(chats: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """Read formatted conversations back: conv_id, valid_order, formatted, turns (role, text), learnt.

    ``turns`` come from the formatted text alone; ``learnt`` joins the unescaped texts under
    the loss flags.
    """
    template = template or ChatTemplate()
    pattern = lambda mark: f"\\Q{mark}\\E"
    read = lambda piece: F.struct(
        template.unescape(F.split(piece, pattern(template.text), 2)[0]).alias("role"),
        template.unescape(F.split(F.split(piece, pattern(template.text), 2)[1], pattern(template.end), 2)[0])
        .alias("text"))
    texts = lambda segments: F.transform(segments, lambda s: s["text"])
    learnt = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: template.unescape(s["text"]))
    return (chats.select("conv_id", "valid_order", F.array_join(texts(F.col("segments")), "").alias("formatted"),
                         F.array_join(learnt, "").alias("learnt"))
                 .withColumn("turns", F.transform(
                     F.filter(F.split("formatted", pattern(template.turn)), lambda _, k: k > 0), read)))


def chat_digests(rows: DataFrame) -> DataFrame:
    """Format the conversations of ``rows`` and report what can be read back from each."""
    line = lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))
    return read_chats(format_chats(rows)).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", line), "").cast("binary"), 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"),
        F.sha2(F.col("learnt").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "valid_order")
