"""Chat conversations as training text that parses back to what was said.

A turn is rendered between control strings of its role. The rendered text is
parsed again by a strict parser, and a turn that does not come back as it was
is escaped: a backslash goes after the bracket of every control string in it,
and one more where some stand already. Parsing takes one backslash away again,
so any text survives, control strings included.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CONTROL = r"/?(?:INST\]|s>|ROLE)"
PLAIN_CONTROL = re.compile(rf"[\[<]{CONTROL}")
ESCAPABLE = re.compile(rf"([\[<])(\\*{CONTROL})")
ESCAPED = re.compile(rf"([\[<])\\(\\*{CONTROL})")
MARKS = {"user": ("[INST] ", " [/INST]"), "assistant": ("<s>", "</s>")}
OTHER = re.compile(r'\[ROLE ("(?:[^"\\]|\\.)*")\] ', re.DOTALL)


def marks(role: str) -> tuple[str, str]:
    """The control strings before and after a turn of ``role``."""
    return MARKS.get(role) or (f"[ROLE {json.dumps(role)}] ", " [/ROLE]")


def unescape(body: str) -> str:
    """The text of a rendered body or of a part of one."""
    return ESCAPED.sub(r"\1\2", body)


def parse(rendered: str) -> list[tuple[str, str, int, int]] | None:
    """(role, text, start, length) of every turn; None if it isn't well formed.

    Start and length span the turn's body as rendered, without control strings.
    """
    turns, at = [], 0
    while at < len(rendered):
        for role, (before, after) in MARKS.items():
            if rendered.startswith(before, at):
                break
        else:
            if not (header := OTHER.match(rendered, at)):
                return None
            role, before, after = json.loads(header[1]), header[0], " [/ROLE]"
        start = at + len(before)
        end = rendered.find(after, start)
        if end < 0 or PLAIN_CONTROL.search(rendered, start, end):
            return None
        turns.append((role, unescape(rendered[start:end]), start, end - start))
        at = end + len(after)
    return turns


def render(role: str, text: str) -> str:
    """A turn as training text, escaped if it would not parse back to itself."""
    before, after = marks(role)
    body = text
    for _ in range(2):
        rendered = before + body + after
        found = parse(rendered)
        if found and len(found) == 1 and found[0][:2] == (role, text):
            return rendered
        body = ESCAPABLE.sub(r"\1\\\2", text)
    raise ValueError(f"a turn of role {role!r} does not survive its template")


def format_turns(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """(conversation, rendered, loss_start, loss_length): one row per turn, in order.

    The rendered turns of a conversation, joined as they are, are its training
    text; the loss covers the bodies of assistant turns (length 0 elsewhere).
    A conversation stays in one partition, sorted by turn (then role and text),
    and is streamed: no more than a batch of turns is held, however long it is.
    Null roles and texts are empty ones. An empty table stays empty.
    """
    rows = turns.select(
        F.col(conversation).alias("c"), F.col(turn).alias("n"), F.coalesce(role, F.lit("")).alias("r"), F.coalesce(text, F.lit("")).alias("t")
    )
    kind = rows.schema["c"].dataType.simpleString()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rendered, starts, lengths = [], [], []
            for r, t in zip(batch.column("r").to_pylist(), batch.column("t").to_pylist(), strict=True):
                rendered.append(render(r, t))
                before, after = marks(r)
                starts.append(len(before))
                lengths.append(len(rendered[-1]) - len(before) - len(after) if r == "assistant" else 0)
            columns = [batch.column("c"), pa.array(rendered, pa.string()), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=[conversation, "rendered", "loss_start", "loss_length"])

    ordered = rows.repartition("c").sortWithinPartitions("c", "n", "r", "t")
    return ordered.mapInArrow(write, f"`{conversation}` {kind}, rendered string, loss_start long, loss_length long")
