"""Rebuild conversations from event logs and render them as training text.

A log holds messages, streamed pieces, edits and regenerations. The events of
a conversation are brought together, sorted by sequence and folded, one message
at a time, into what each turn finally said. Each turn is rendered with markers
for its role, and marker strings inside texts are escaped reversibly. Only one
message is held in memory at a time, however long a conversation is.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.llm.arrow_rows import batches_of, rows_of

TURN_START = "<|turn|>"
TURN_END = "<|end|>"
# Strings that steer common chat templates.
CONTROLS = (TURN_START, TURN_END, "<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "<<SYS>>", "<</SYS>>", "[INST]", "[/INST]")
_HEADS = "".join(sorted({re.escape(c[0]) for c in CONTROLS}))
_TAILS = "|".join(re.escape(c[1:]) for c in CONTROLS)
_ESCAPE = re.compile(rf"([{_HEADS}])(\\*)(?={_TAILS})")
_UNESCAPE = re.compile(rf"([{_HEADS}])\\(\\*)(?={_TAILS})")

LOSS_ROLES = frozenset({"assistant"})


def escape(text: str) -> str:
    """Put a backslash after the first character of every control string."""
    return _ESCAPE.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _UNESCAPE.sub(r"\1\2", text)


def render_turn(role: str, text: str) -> tuple[str, int | None, int | None]:
    """The turn's training text, and the range of it that the loss covers, if any."""
    name = escape(role.replace("\\", "\\\\").replace("\n", "\\n"))
    head, body = f"{TURN_START}{name}\n", escape(text)
    loss = (len(head), len(head) + len(body)) if role in LOSS_ROLES else (None, None)
    return f"{head}{body}{TURN_END}\n", *loss


def parse_turn(formatted: str) -> tuple[str, str]:
    """Role and text of a rendered turn."""
    name, _, body = formatted.removeprefix(TURN_START).partition("\n")
    role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(name))
    return role, unescape(body.removesuffix(f"{TURN_END}\n"))


def fold_events(events: Iterable[tuple[str, str | None, str | None]]) -> tuple[str, str]:
    """Role and text of a message after its events (kind, role, text), in order.

    ``message`` and ``edit`` set the text, ``delta`` appends to it and
    ``regenerate`` discards it. The last role named holds. Nulls are empty.
    """
    role, parts = "", []
    for kind, speaker, text in events:
        role = speaker if speaker is not None else role
        if kind not in ("message", "delta", "edit", "regenerate"):
            raise ValueError(f"unknown event kind {kind!r}")
        if kind != "delta":
            parts = []
        if kind != "regenerate":
            parts.append(text or "")
    return role, "".join(parts)


def render_conversations(events: DataFrame) -> DataFrame:
    """One row for each turn: conv_id, turn_no (from 0), formatted, loss_start, loss_end.

    ``events`` has conv_id, message (orders and tells apart a conversation's
    messages), seq (orders a message's events), kind, role and text; other
    columns are ignored. A conversation's training text is its ``formatted``
    texts in order; the loss covers the code points from loss_start to loss_end
    of a turn and is null for turns that are not trained on. A null conv_id is a
    conversation of its own.
    """
    ordered = (
        events.select("conv_id", "message", "seq", "kind", "role", "text")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "message", "seq", "kind", "role", "text")
        .select("conv_id", F.xxhash64("message").alias("message"), "kind", "role", "text")
    )
    schema = pa.schema(
        [("conv_id", pa.int64()), ("turn_no", pa.int64()), ("formatted", pa.string()), ("loss_start", pa.int64()), ("loss_end", pa.int64())]
    )

    def turns(rows: Iterator[tuple]) -> Iterator[tuple]:
        number, last = -1, object()
        for (conv, _), group in groupby(rows, key=lambda r: r[:2]):
            number = number + 1 if conv == last else 0
            last = conv
            yield conv, number, *render_turn(*fold_events(r[2:] for r in group))

    return ordered.mapInArrow(lambda batches: batches_of(turns(rows_of(batches)), schema), "conv_id long, turn_no long, formatted string, loss_start long, loss_end long")


def read_back(rendered: DataFrame) -> DataFrame:
    """Parse rendered turns again: per conversation its turns, loss text and length.

    Digests are lower-case hex SHA-256: ``turns_sha256`` of role, line break,
    text, line break for each turn; ``loss_sha256`` of all text that the loss
    covers, unescaped.
    """
    ordered = rendered.repartition("conv_id").sortWithinPartitions("conv_id", "turn_no")
    names = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars")
    schema = pa.schema([(n, pa.string() if "sha" in n else pa.int64()) for n in names])

    def conversations(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv, group in groupby(rows, key=lambda r: r[0]):
            turns, loss, n, loss_chars, chars = hashlib.sha256(), hashlib.sha256(), 0, 0, 0
            for _, _, formatted, start, end in group:
                turns.update("{}\n{}\n".format(*parse_turn(formatted)).encode())
                trained = unescape(formatted[start:end]) if start is not None else ""
                loss.update(trained.encode())
                n, loss_chars, chars = n + 1, loss_chars + len(trained), chars + len(formatted)
            yield conv, n, turns.hexdigest(), loss_chars, loss.hexdigest(), chars

    spark_schema = ", ".join(f"{n} {'string' if 'sha' in n else 'long'}" for n in names)
    return ordered.mapInArrow(lambda batches: batches_of(conversations(rows_of(batches)), schema), spark_schema)
