"""Format conversations as training windows of limited length, cut between turns.

A running sum of turn tokens tells where the next turn would go over the budget.
The following window then starts with the conversation's system turn and the
latest turns that fit a smaller history budget. Repeated turns are context
only: the loss mask covers each assistant text once, in the window where the
turn is new.

A turn is written as ``<|im_start|>role``, a line break, the text and
``<|im_end|>``. Inside texts and roles a backslash goes between ``<`` and ``|``
(one more where there are some already), so no text can end a turn or begin
one, and reading back takes it out again.

Tokens are counted before turns are gathered, and long conversations are split
into stretches of ``STRETCH`` turns. Each stretch also gets the system turn and
the turns just before it, so stretches are formatted apart from each other.

Edge cases: a NULL text or role is empty; turns are ordered by turn, a NULL turn
like turn 0 but before it, and equal ones by role, system and user first, then by
text; a turn that does not fit together with the system turn gets a window with
only these two, whose ``tokens`` then exceed the budget; rows without a conv_id form one conversation; an empty table
gives no rows.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.packing import default_tokenizer, word_ids

WINDOW_TOKENS = 2048
HISTORY_TOKENS = 256
#: Tokens that the marks around a turn have at least.
MARK_TOKENS = 8
#: Turn numbers that one task formats together.
STRETCH = 1024
START, END = "<|im_start|>", "<|im_end|>\n"
TURN = re.compile(r"<\|im_start\|>(.*)\n((?s:.*?))<\|im_end\|>\n")
WINDOWS = "conv_id long, window long, text string, loss array<struct<start: long, end: long>>, repeated int, tokens long"


def escape(text: str) -> str:
    """Keep control strings from forming inside a text."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def escape_role(role: str) -> str:
    """A role on one line."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_role(role: str) -> str:
    """Undo ``escape_role``."""
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def opening(role: str) -> str:
    """What stands before the text of a turn."""
    return f"{START}{escape_role(role)}\n"


@dataclass
class _Turn:
    role: str
    text: str
    until: int  # tokens of the conversation up to and including this turn
    tokens: int


@dataclass
class _Stretch:
    """The open window of a stretch of one conversation and the turns that the next window may repeat."""

    conv_id: int | None
    number: int
    window: int = 0
    until: int = 0
    head: int = 0  # tokens of repeated turns in the open window
    system: _Turn | None = None
    repeated: list[_Turn] = field(default_factory=list)
    new: list[_Turn] = field(default_factory=list)
    recent: deque[_Turn] = field(default_factory=deque)

    def remember(self, role: str, text: str, tokens: int, history: int) -> _Turn:
        """Count a turn and keep it for windows to come."""
        self.until += tokens
        turn = _Turn(role, text, self.until, tokens)
        if role == "system" and (not self.system or text == self.system.text):
            self.system = turn
        else:
            self.recent.append(turn)
        while self.recent and self.until - self.recent[0].until + self.recent[0].tokens > history:
            self.recent.popleft()
        return turn

    def add(self, role: str, text: str, tokens: int, budget: int, history: int) -> Iterator[dict]:
        """Put a turn into the open window, or into the next one if it has no room."""
        if self.new and self.head + self.until + tokens - (self.new[0].until - self.new[0].tokens) > budget:
            yield self.close()
        if not self.new:
            kept = [self.system] if self.system else []
            room = min(history, budget - tokens - sum(t.tokens for t in kept))
            self.repeated = kept + [t for t in self.recent if self.until - t.until + t.tokens <= room]
            self.head = sum(t.tokens for t in self.repeated)
        self.new.append(self.remember(role, text, tokens, history))

    def close(self) -> dict:
        """The open window as a row; the next one starts without turns."""
        parts, loss, at = [], [], 0
        for i, turn in enumerate(self.repeated + self.new):
            head, text = opening(turn.role), escape(turn.text)
            if turn.role == "assistant" and i >= len(self.repeated) and text:
                loss.append({"start": at + len(head), "end": at + len(head) + len(text)})
            parts += [head, text, END]
            at += len(head) + len(text) + len(END)
        window = (self.number << 32) + self.window
        row = {"conv_id": self.conv_id, "window": window, "text": "".join(parts), "loss": loss, "repeated": len(self.repeated)}
        row["tokens"] = sum(t.tokens for t in self.repeated + self.new)
        self.window, self.new = self.window + 1, []
        return row


def _schema() -> pa.Schema:
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    return pa.schema([("conv_id", pa.int64()), ("window", pa.int64()), ("text", pa.string()), ("loss", pa.list_(span)), ("repeated", pa.int32()), ("tokens", pa.int64())])


def _stretches(turns: DataFrame, before: int) -> DataFrame:
    """Add ``stretch`` and ``context``: each stretch's own turns, the ``before`` turns ahead of it and the system turn."""
    turn = F.coalesce("turn", F.lit(0))
    own = F.floor(turn / STRETCH)
    with_next = F.when(F.pmod(turn, F.lit(STRETCH)) >= STRETCH - before, F.array(own, own + 1)).otherwise(F.array(own))
    rows = turns.select("*", F.posexplode(with_next).alias("context", "stretch"))
    first = (
        turns.where("role = 'system'")
        .groupBy("conv_id")
        .agg(F.min(F.struct("turn", "role", "text")).alias("system"))
        .select(F.col("conv_id").alias("of"), "system", F.floor(F.coalesce("system.turn", F.lit(0)) / STRETCH).alias("since"))
    )
    later = turns.select("conv_id", own.alias("stretch")).where("stretch > 0").distinct()
    systems = later.join(first, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("stretch") > F.col("since")))
    return rows.unionByName(systems.select("conv_id", "system.*", F.lit(2).alias("context"), "stretch"))


def format_windows(
    conversations: DataFrame, budget: int = WINDOW_TOKENS, history: int = HISTORY_TOKENS, tokenizer: str | None = None
) -> DataFrame:
    """One row per window: conv_id, window, text, loss (character spans trained on), repeated (turns that are context), tokens.

    ``window`` rises through a conversation, with a gap after each stretch.
    Turns are streamed in order, and only the open window is held.
    """
    path = tokenizer or default_tokenizer()

    @F.pandas_udf("int")
    def tokens(roles: pd.Series, texts: pd.Series) -> pd.Series:
        known, marks = word_ids(path), {}
        for role in roles.unique():
            marks[role] = len(known.encode([opening(role) + END])[0]) // 4 - 1  # without the id that ends a text
        counted = known.encode([escape(t) for t in texts])
        return pd.Series([marks[role] + len(ids) // 4 - 1 for role, ids in zip(roles, counted)], dtype="int32")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_ = None
        for batch in batches:
            ready = []
            for conv_id, stretch, context, role, text, n in zip(*(c.to_pylist() for c in batch.columns)):
                if open_ is None or (open_.conv_id, open_.number) != (conv_id, stretch):
                    ready += [open_.close()] if open_ and open_.new else []
                    open_ = _Stretch(conv_id, stretch)
                if context:
                    open_.remember(role, text, n, history)
                else:
                    ready += open_.add(role, text, n, budget, history)
            yield pa.RecordBatch.from_pylist(ready, _schema())
        if open_ and open_.new:
            yield pa.RecordBatch.from_pylist([open_.close()], _schema())

    turns = conversations.select(
        F.col("conv_id").cast("long"),
        F.col("turn").cast("long"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    rows = _stretches(turns, min(STRETCH, history // MARK_TOKENS)).withColumn("tokens", tokens("role", "text"))
    place = F.when(F.col("role") == "system", 0).when(F.col("role") == "user", 1).otherwise(2)
    ordered = rows.repartition("conv_id", "stretch").sortWithinPartitions("conv_id", "stretch", F.desc("context"), "turn", place, "role", "text")
    return ordered.select("conv_id", "stretch", "context", "role", "text", "tokens").mapInArrow(run, WINDOWS)


def read_turns(text: str) -> Iterator[tuple[str, str, int]]:
    """Role, text and the text's start for each turn of a formatted window."""
    for turn in TURN.finditer(text):
        yield unescape_role(turn[1]), unescape(turn[2]), turn.start(2)
