"""Formatting of conversations for training, with the place of every turn found by rendering.

The template is a black box: a function from a list of messages to a string.
Each conversation is rendered turn by turn.  If an output starts with the one
before it, the rest is the new turn.  If it does not, the template rewrites
history when turns are added, and its turns have no fixed place; the
conversation is then marked with the first turn that did so.

Where the text lies inside its turn is found the same way: two renderings of
the turn with different stand-in texts share all that comes before and after.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from functools import cache, lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Message = dict[str, str]
Template = Callable[[list[Message]], str]

TURN_START, TURN_END = "### ", "</turn>\n"
#: Two texts that differ in their first and in their last character.
_STAND_INS = ("a-b", "c-d")


def escaped(text: str) -> str:
    r"""``text`` with ``\`` before each ``\``, ``#`` and the slash of ``</``, so that it holds no control string."""
    return re.sub(r"[\\#]|(?<=<)/", r"\\\g<0>", text)


@lru_cache(64)
def _escaped_role(role: str) -> str:
    return re.sub("[:\n]", r"\\\g<0>", escaped(role))


def unescaped(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


@cache
def _marked(role: str, text: str) -> str:
    return TURN_START + _escaped_role(role) + ": " + escaped(text) + TURN_END


def marked_turns(messages: list[Message]) -> str:
    """The default template: ``### role: text</turn>`` per message, one after another.

    Turns are remembered, as each is rendered again with every turn after it.
    A single message begins another conversation, so the last one's are forgotten.
    """
    if len(messages) == 1:
        _marked.cache_clear()
    return "".join([_marked(m["role"], m["text"]) for m in messages])


def read_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Role and text of each turn that ``marked_turns`` wrote."""
    for turn in formatted.split(TURN_END)[:-1]:
        role, text = re.match(r"### ((?:[^\\:]|\\.)*): (.*)", turn, re.DOTALL).groups()
        yield unescaped(role), unescaped(text)


def _shared_start(a: str, b: str) -> int:
    """Length of the common beginning, by halving the range in doubt."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle - 1)
    return low


def located(messages: list[Message], template: Template) -> tuple[str, list[tuple[int, int]], list[tuple[int, int]], int | None]:
    """The rendered conversation, the span of each turn and of each text, and the turn that rewrote history."""
    done, turns, texts = "", [], []
    for n in range(1, len(messages) + 1):
        output = template(messages[:n])
        if not output.startswith(done):
            return template(messages), [], [], n - 1
        one, other = (template([*messages[: n - 1], {**messages[n - 1], "text": s}]) for s in _STAND_INS)
        before = _shared_start(one, other)
        after = _shared_start(one[before:][::-1], other[before:][::-1])
        turns.append((len(done), len(output)))
        texts.append((before, len(output) - after))
        done = output
    return done, turns, texts, None


def formatted(turns: DataFrame, template: Template = marked_turns, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted``, ``turns``, ``loss`` and ``rewritten_at``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; a null role or
    text counts as empty.  Rows go by turn, those without a number first, and
    rows with equal numbers by role and text; repeated rows stay.  Rows without
    a ``conv_id`` form one conversation.  ``turns`` (role, start, end) and
    ``loss`` (start, end: the texts of ``trained_role``) are spans of code
    points, both empty if the template rewrites history.
    """
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", text("role"), text("text")))).alias("messages"))
    fields = "formatted STRING, turns ARRAY<STRUCT<role: STRING, start: INT, end: INT>>, loss ARRAY<STRUCT<start: INT, end: INT>>, rewritten_at INT"

    def run(batches):
        for pdf in batches:
            rows = []
            for messages in pdf["messages"]:
                messages = [{"role": m["role"], "text": m["text"]} for m in messages]
                output, spans, texts, rewritten = located(messages, template)
                rows.append((
                    output,
                    [{"role": m["role"], "start": a, "end": b} for m, (a, b) in zip(messages, spans)],
                    [{"start": a, "end": b} for m, (a, b) in zip(messages, texts) if m["role"] == trained_role],
                    rewritten,
                ))
            columns = dict(zip(("formatted", "turns", "loss", "rewritten_at"), zip(*rows)))
            out = pdf[["conv_id"]].assign(**{name: list(values) for name, values in columns.items()})
            yield out.astype({"rewritten_at": "Int32"}) if rows else out

    return grouped.mapInPandas(run, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, {fields}")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Per conversation, digests of its turns and of the trained text, both read back from the formatted string."""

    def read(text, loss):
        parts = list(read_turns(text))
        trained = "".join(unescaped(text[s["start"] : s["end"]]) for s in loss)
        digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
        return len(parts), digest("".join(f"{r}\n{t}\n" for r, t in parts)), len(trained), digest(trained), len(text)

    def run(batches):
        names = ["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        for pdf in batches:
            rows = [read(t, s) for t, s in zip(pdf["formatted"], pdf["loss"])]
            yield pdf[["conv_id"]].assign(**{n: [r[i] for r in rows] for i, n in enumerate(names)})

    out = formatted(turns)
    fields = "n_turns BIGINT, turns_sha256 STRING, loss_chars BIGINT, loss_sha256 STRING, formatted_chars BIGINT"
    return out.select("conv_id", "formatted", "loss").mapInPandas(run, f"conv_id {out.schema['conv_id'].dataType.simpleString()}, {fields}")
