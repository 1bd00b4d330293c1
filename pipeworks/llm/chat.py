"""Chat transcripts rebuilt from conversation events and rendered for training.

An event log (conversation, sequence, message, kind, role, text) holds four kinds:
``message`` starts a message, ``delta`` adds streamed text to it, ``edit`` replaces its text
and ``regenerate`` discards what was streamed so far. Messages keep the place at which they
first appeared.

The template marks turns as ``<|im_start|>role``, a line break, the text and ``<|im_end|>``.
Inside roles and texts, ``<|`` gets a backslash (and ``<\\|`` one more, and so on), so control
strings in a text cannot end its turn, and reading the transcript back gives the exact text.

Null texts and roles are empty. Events with equal sequence numbers are taken in the order of
their kind, role and text.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, BREAK, END = "<|im_start|>", "<|br|>", "<|im_end|>\n"
OPENING, ESCAPED = re.compile(r"<(\\*)\|"), re.compile(r"<\\(\\*)\|")
LEARNED_ROLE = "assistant"
TURN = re.compile(re.escape(START) + r"([^\n]*)\n(.*?)" + re.escape(END), re.DOTALL)


def final_messages(events: DataFrame) -> DataFrame:
    """Rows (conversation, sequence, message, role, text): each message as its events left it."""
    event = F.struct("sequence", "kind", "role", F.coalesce("text", F.lit("")).alias("text"))
    log = events.groupBy("conversation", "message").agg(F.array_sort(F.collect_list(event)).alias("log"))
    fresh = F.transform("log", lambda e, i: F.when(e["kind"] != "delta", i + 1).otherwise(1))
    current = F.slice("log", F.array_max(fresh), F.size("log"))
    return log.select(
        "conversation",
        F.col("log")[0]["sequence"].alias("sequence"),
        "message",
        F.coalesce(F.array_max(F.col("log")["role"]), F.lit("")).alias("role"),
        F.array_join(current["text"], "").alias("text"),
    )


def _escape(text: str) -> str:
    return OPENING.sub(r"<\\\1|", text)


def _unescape(text: str) -> str:
    return ESCAPED.sub(r"<\1|", text)


def render(turns: list[dict]) -> tuple[str, list[tuple[int, int]]]:
    """A transcript of turns (role, text), and where the texts to learn from lie in it."""
    parts, spans, at = [], [], 0
    for turn in turns:
        head = START + _escape(turn["role"]).replace("\n", BREAK) + "\n"
        body = _escape(turn["text"])
        if turn["role"] == LEARNED_ROLE:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), spans


def read_turns(transcript: str) -> list[tuple[str, str]]:
    """The (role, text) turns that ``render`` was given."""
    return [(_unescape(r.replace(BREAK, "\n")), _unescape(t)) for r, t in TURN.findall(transcript)]


def transcripts(events: DataFrame) -> DataFrame:
    """Rows (conversation, formatted, loss_spans); spans are code points, end exclusive."""

    @F.arrow_udf("struct<formatted:string,loss_spans:array<struct<start:long,stop:long>>>")
    def rendered(conversations: pa.Array) -> pa.Array:
        rows = [render(turns) for turns in conversations.to_pylist()]
        span = pa.struct([("start", pa.int64()), ("stop", pa.int64())])
        spans = [[{"start": a, "stop": b} for a, b in found] for _, found in rows]
        return pa.StructArray.from_arrays(
            [pa.array([text for text, _ in rows], pa.string()), pa.array(spans, pa.list_(span))],
            ["formatted", "loss_spans"],
        )

    turns = F.array_sort(F.collect_list(F.struct("sequence", "message", "role", "text")))
    whole = final_messages(events).groupBy("conversation").agg(turns.alias("turns"))
    return whole.select("conversation", rendered("turns").alias("out")).select("conversation", "out.*")


def transcript_digest(formatted: Column, loss_spans: Column) -> Column:
    """What a transcript holds when it is read back: counts and hashes of turns and learned text."""

    @F.arrow_udf(
        "struct<n_turns:long,turns_sha256:string,loss_chars:long,loss_sha256:string,formatted_chars:long>"
    )
    def digest(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, own in zip(texts.to_pylist(), spans.to_pylist(), strict=True):
            turns = read_turns(text)
            learned = "".join(_unescape(text[s["start"] : s["stop"]]) for s in own)
            said = "".join(f"{role}\n{words}\n" for role, words in turns)
            out.append(
                {
                    "n_turns": len(turns),
                    "turns_sha256": hashlib.sha256(said.encode()).hexdigest(),
                    "loss_chars": len(learned),
                    "loss_sha256": hashlib.sha256(learned.encode()).hexdigest(),
                    "formatted_chars": len(text),
                }
            )
        names = ("n_turns", "loss_chars", "formatted_chars")
        fields = ("n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars")
        kinds = [(f, pa.int64() if f in names else pa.string()) for f in fields]
        return pa.array(out, pa.struct(kinds))

    return digest(formatted, loss_spans)
