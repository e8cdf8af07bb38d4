"""Chat formatting that reads back exactly.

A conversation becomes ``<|im_start|>role``, a line break, the text and
``<|im_end|>`` with a line break, turn after turn. Each rendered turn is parsed
again and compared with its source. Text that doesn't come back, because it
holds a control string or looks like an escaped one, is escaped until it does.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"
# Strings that common chat templates and tokenizers read as control tokens.
CONTROL_STRINGS = (
    TURN_START,
    TURN_END,
    "<|endoftext|>",
    "<|startoftext|>",
    "<s>",
    "</s>",
    "<<SYS>>",
    "<</SYS>>",
    "[INST]",
    "[/INST]",
)
LEARNED_ROLE = "assistant"
# In an escaped role, a line break is a backslash and n, and a backslash is two.
ROLE_ESCAPE = re.compile(r"\\n|\\\\")

# An escaped control string has backslashes after its first character.
CONTROL = re.compile("|".join(re.escape(s) for s in CONTROL_STRINGS))
ESCAPABLE = re.compile("|".join(rf"{re.escape(s[0])}\\*{re.escape(s[1:])}" for s in CONTROL_STRINGS))


def escape(text: str) -> str:
    """One more backslash in every control string, escaped or not."""
    return ESCAPABLE.sub(lambda found: f"{found[0][0]}\\{found[0][1:]}", text)


def unescape(text: str) -> str:
    """One backslash less in every escaped control string."""
    return ESCAPABLE.sub(lambda found: found[0][0] + found[0][1:].removeprefix("\\"), text)


def parse(formatted: str) -> list[tuple[str, str, int, int]]:
    """The turns of formatted text: role, text, and where the raw text begins and ends.

    Raises ValueError where the text doesn't follow the grammar.
    """
    turns, at = [], 0
    while at < len(formatted):
        line = formatted.find("\n", at)
        begin = at + len(TURN_START)
        control = CONTROL.search(formatted, line + 1)
        if not formatted.startswith(TURN_START, at) or line < begin or control is None:
            raise ValueError(f"no turn at character {at}")
        role, end = formatted[begin:line], control.start()
        if CONTROL.search(role) or control[0] != TURN_END or formatted[control.end() : control.end() + 1] != "\n":
            raise ValueError(f"control string inside the turn at character {at}")
        turns.append((unescape(ROLE_ESCAPE.sub(lambda found: "\n" if found[0] == "\\n" else "\\", role)), unescape(formatted[line + 1 : end]), line + 1, end))
        at = control.end() + 1
    return turns


def render_turn(role: str, text: str) -> tuple[str, int, int]:
    """A turn that parses back to ``role`` and ``text``, and where its raw text begins and ends."""
    name, body = role, text
    while True:
        rendered = f"{TURN_START}{name}\n{body}{TURN_END}\n"
        try:
            turns = parse(rendered)
        except ValueError:
            turns = []
        if len(turns) == 1 and turns[0][:2] == (role, text):
            return rendered, turns[0][2], turns[0][3]
        before = name, body
        if turns and turns[0][1] == text or name == role and role != escape_role(role):
            name = escape_role(role)
        else:
            body = escape(body)
        if (name, body) == before:
            raise ValueError(f"no escaping brings back the turn of {role!r}")


def escape_role(role: str) -> str:
    """A role on one line, without control strings."""
    return escape(role).replace("\\", "\\\\").replace("\n", "\\n")


def render_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = zip(batch.column("role").to_pylist(), batch.column("text").to_pylist(), strict=True)
        rendered = [(*render_turn(role or "", text or ""), role == LEARNED_ROLE) for role, text in rows]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("conv_id"),
                batch.column("turn"),
                pa.array([text for text, *_ in rendered], pa.string()),
                pa.array([begin if learned else None for _, begin, _, learned in rendered], pa.int32()),
                pa.array([end if learned else None for _, _, end, learned in rendered], pa.int32()),
            ],
            names=["conv_id", "turn", "formatted", "loss_begin", "loss_end"],
        )


def format_conversations(turns: DataFrame) -> DataFrame:
    """Render the turns (conv_id, turn, role, text) of all conversations.

    One row per turn: conv_id, turn, formatted, and the characters of
    ``formatted`` under the loss mask (null but for assistant turns). The rows
    of a conversation, by turn, are its text; a conversation of any length is
    never held in one piece. Null roles and texts are empty; rows that share a
    turn number are ordered by their text. Other columns are ignored.
    """
    schema = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, turn {turns.schema['turn'].dataType.simpleString()}"
    return (
        turns.select("conv_id", "turn", "role", "text")
        .repartitionByRange("conv_id", "turn")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .mapInArrow(render_batches, f"{schema}, formatted string, loss_begin int, loss_end int")
    )


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Parse formatted turns: conv_id, turn, role, text, learned (the text under the loss mask), formatted_chars."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, begin, end in zip(*(batch.column(c).to_pylist() for c in ("formatted", "loss_begin", "loss_end")), strict=True):
                ((role, content, _, _),) = parse(text)
                rows.append((role, content, None if begin is None else unescape(text[begin:end]), len(text)))
            columns = list(zip(*rows, strict=True)) or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("conv_id"),
                    batch.column("turn"),
                    *(pa.array(column, pa.string()) for column in columns[:3]),
                    pa.array(columns[3], pa.int64()),
                ],
                names=["conv_id", "turn", "role", "text", "learned", "formatted_chars"],
            )

    schema = ", ".join(f"{c} {formatted.schema[c].dataType.simpleString()}" for c in ("conv_id", "turn"))
    return formatted.select("conv_id", "turn", "formatted", "loss_begin", "loss_end").mapInArrow(
        read, f"{schema}, role string, text string, learned string, formatted_chars long"
    )


def conversation_digests(read: DataFrame) -> DataFrame:
    """Digests of what was read back, one row per conversation, to compare with its source.

    conv_id, n_turns, turns_sha256 (role, line break, text, line break of each
    turn), loss_chars and loss_sha256 (all text under the loss mask), and
    formatted_chars. The turns of a conversation are streamed, not gathered.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import hashlib

        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        state, schema = None, None

        def ended() -> pa.RecordBatch:
            key, n, turns, chars, loss, size = state
            return pa.RecordBatch.from_pydict(
                dict(zip(names, ([key], [n], [turns.hexdigest()], [chars], [loss.hexdigest()], [size]), strict=True)), schema=schema
            )

        done: list[pa.RecordBatch] = []
        for batch in batches:
            schema = pa.schema(
                [
                    ("conv_id", batch.schema.field("conv_id").type),
                    *((name, pa.string() if "sha" in name else pa.int64()) for name in names[1:]),
                ]
            )
            for key, role, text, learned, size in zip(
                *(batch.column(c).to_pylist() for c in ("conv_id", "role", "text", "learned", "formatted_chars")), strict=True
            ):
                if state is None or state[0] != key:
                    if state is not None:
                        done.append(ended())
                    state = [key, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                state[1] += 1
                state[2].update(f"{role}\n{text}\n".encode())
                state[3] += len(learned or "")
                state[4].update((learned or "").encode())
                state[5] += size
            if done:
                yield pa.Table.from_batches(done).combine_chunks().to_batches()[0]
                done = []
        if state is not None:
            yield ended()

    return (
        read.repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .mapInArrow(
            digest,
            f"conv_id {read.schema['conv_id'].dataType.simpleString()}, n_turns long, turns_sha256 string, loss_chars long, "
            "loss_sha256 string, formatted_chars long",
        )
    )
