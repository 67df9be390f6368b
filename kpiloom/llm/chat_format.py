"""Conversations as training texts with a loss mask, and back.

A chat template (``chat_template``) renders each conversation. The default one marks every
turn, escapes marks inside texts, and lets a model learn what assistants say. ``read_chats``
takes texts of the default template apart again, so that nothing is lost on the way.

Turns are ordered by number, those without one first, and equal ones by role and text. NULL
roles and texts are empty. Repeated rows are turns of their own. Rows without a conversation
id form one conversation. An empty table gives an empty result; other columns are ignored. One
conversation becomes one text, so it must fit into a task's memory.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiloom.llm.chat_template import compile_template, unescape

CHAT = (
    "{% for turn in turns %}<|im_start|>{{ turn.role | escape }}<|im_sep|>"
    "{% if turn.role == 'assistant' %}{% generation %}{{ turn.text | escape }}{% endgeneration %}"
    "{% else %}{{ turn.text | escape }}{% endif %}<|im_end|>{% endfor %}"
)
TURN = re.compile(r"<\|im_start\|>(.*?)<\|im_sep\|>(.*?)<\|im_end\|>", re.DOTALL)
SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
TURNS = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
#: Conversations handled at once.
ROWS = 64


def format_chats(
    turns: DataFrame, template: str = CHAT, key: str = "conv_id", order: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """``key``, ``formatted`` and ``learned`` (spans of ``formatted`` under the loss mask, in code points, end
    exclusive) for every conversation."""
    compile_template(template)  # a faulty template stops the job before it starts

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        write = compile_template(template)
        for batch in batches:
            for start in range(0, len(batch), ROWS):
                part = batch.slice(start, ROWS)
                done = [write(turns=turns) for turns in part.column(1).to_pylist()]
                spans = [[{"start": a, "end": b} for a, b in learned] for _, learned in done]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array([t for t, _ in done], pa.string()), pa.array(spans, SPANS)], ["key", "formatted", "learned"])

    filled = lambda name, column: F.coalesce(turns[column].cast("string"), F.lit("")).alias(name)
    turn = F.struct(turns[order].alias("turn"), filled("role", role), filled("text", text))
    whole = turns.select(turns[key].alias("key"), turn.alias("turn")).groupBy("key").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    columns = f"key {dict(turns.dtypes)[key]}, formatted string, learned array<struct<start: long, end: long>>"
    return whole.mapInArrow(render, columns).withColumnRenamed("key", key)


def read_chats(chats: DataFrame, key: str = "conv_id") -> DataFrame:
    """``key``, ``turns`` (role and text of each) and ``learned`` (texts under the loss mask) of conversations
    that the default template formatted."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), ROWS):
                part = batch.slice(start, ROWS)
                texts, spans = part.column(1).to_pylist(), part.column(2).to_pylist()
                turns = [[{"role": unescape(r), "text": unescape(t)} for r, t in TURN.findall(text)] for text in texts]
                learned = [[unescape(text[s["start"] : s["end"]]) for s in some] for text, some in zip(texts, spans, strict=True)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(turns, TURNS), pa.array(learned, pa.list_(pa.string()))], ["key", "turns", "learned"])

    columns = f"key {dict(chats.dtypes)[key]}, turns array<struct<role: string, text: string>>, learned array<string>"
    return chats.select(chats[key], "formatted", "learned").mapInArrow(read, columns).withColumnRenamed("key", key)


def digest_chats(chats: DataFrame, key: str = "conv_id") -> DataFrame:
    """Numbers and digests of what can be read back from formatted conversations, to compare them with their source.

    ``turns_sha256`` is of role, line break, text, line break for every turn; ``loss_sha256`` and
    ``loss_chars`` are of all text under the loss mask, joined.
    """
    back = read_chats(chats.withColumn(key, F.struct(chats[key].alias("key"), F.length("formatted").cast("long").alias("chars"))), key)
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.array_join("learned", "")
    return back.select(
        F.col(f"{key}.key").alias(key), F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"), F.col(f"{key}.chars").alias("formatted_chars"),
    )
