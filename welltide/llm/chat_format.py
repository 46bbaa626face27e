"""Format conversations for training, with a mask of the text to learn from.

A turn is written as ``<|turn|>role<|text|>text<|end|>``.  Control strings
inside roles and texts, those of this template and common ones of others, get a
backslash after their first character; one that already has backslashes there
gets one more, so that reading takes away exactly what writing added.

Each Arrow batch is put together as columns: the lengths of all pieces give
their offsets, the offsets give an index of source bytes, and one gather fills
the buffer that becomes the result's string column.  No conversation is held as
a whole: a long one continues in further rows, ordered by ``part``.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
LEARNED_ROLE = "assistant"
# What follows the first character of a control string: <|turn|>, <|text|>, <|end|>, <s>, </s>, [INST], [/INST].
_REST = r"\|(?:turn|text|end)\|>|/?s>|/?INST\]"
ESCAPE = rf"([<\[])(\\*)(?={_REST})"
UNESCAPE = re.compile(rf"([<\[])\\(\\*)(?={_REST})")
# Pieces longer than this are copied as a slice instead of byte by byte through the index.
LONG_PIECE = 1 << 14
FORMATTED = "conv_id long, part long, n_turns long, text string, loss array<struct<start: long, length: long>>"


def escape(c: Column | str) -> Column:
    return F.regexp_replace(F.coalesce(c, F.lit("")), ESCAPE, r"$1\\$2")


def unescape(text: str) -> str:
    return UNESCAPE.sub(r"\1\2", text)


def assemble(source: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate pieces of ``source``, given by their starts and lengths, in one new buffer."""
    offsets = np.cumsum(lengths) - lengths
    out = np.empty(int(lengths.sum()), np.uint8)
    short = np.where(lengths <= LONG_PIECE, lengths, 0)
    within = np.arange(int(short.sum())) - np.repeat(np.cumsum(short) - short, short)
    out[np.repeat(offsets, short) + within] = source[np.repeat(starts, short) + within]
    for i in np.flatnonzero(lengths > LONG_PIECE):
        out[offsets[i]:offsets[i] + lengths[i]] = source[starts[i]:starts[i] + lengths[i]]
    return out


def _strings(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and bytes of a string column."""
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    return offsets, np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)


def format_batch(conv: np.ndarray, roles: pa.Array, texts: pa.Array) -> tuple[np.ndarray, pa.Array, pa.Array]:
    """Format escaped turns that lie in order.

    Returns the row at which each conversation begins, its formatted text and
    the byte spans of its learned texts.
    """
    marks = np.frombuffer((TURN + TEXT + END).encode(), np.uint8)
    (role_at, role_data), (text_at, text_data) = _strings(roles), _strings(texts)
    source = np.concatenate([marks, role_data, text_data])
    n = len(conv)
    starts, lengths = np.empty((n, 5), np.int64), np.empty((n, 5), np.int64)
    for i, (start, length) in enumerate((
            (0, len(TURN)), (len(marks) + role_at[:-1], np.diff(role_at)), (len(TURN), len(TEXT)),
            (len(marks) + len(role_data) + text_at[:-1], np.diff(text_at)), (len(TURN) + len(TEXT), len(END)))):
        starts[:, i], lengths[:, i] = start, length
    out = assemble(source, starts.ravel(), lengths.ravel())
    ends = np.cumsum(lengths.ravel()).reshape(n, 5)
    first = np.flatnonzero(np.r_[True, conv[1:] != conv[:-1]])
    begins = np.r_[0, ends[:, 4]][first]
    formatted = pa.Array.from_buffers(pa.large_string(), len(first),
                                      [None, pa.py_buffer(np.r_[begins, len(out)].astype(np.int64)), pa.py_buffer(out)])
    own = np.searchsorted(first, np.arange(n), "right") - 1
    learned = np.flatnonzero(np.array(roles.to_pylist(), object) == LEARNED_ROLE)
    spans = pa.StructArray.from_arrays([pa.array(ends[learned, 2] - begins[own[learned]]), pa.array(lengths[learned, 3])],
                                       ["start", "length"])
    loss = pa.ListArray.from_arrays(np.searchsorted(learned, np.r_[first, n]).astype(np.int32), spans)
    return first, formatted, loss


def format_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Format every conversation, its turns in order.

    Returns conv_id, ``part`` (orders the rows of one conversation), n_turns,
    ``text`` and ``loss``: the byte spans of the assistant's texts in it.  Rows
    with equal turns follow each other by role and text; a null turn comes
    first, null roles and texts are empty.  Repeated rows are turns of their own.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId() << 32
        for batch in batches:
            if not batch.num_rows:
                continue
            conv = batch.column(0).to_numpy(zero_copy_only=False)
            first, text, loss = format_batch(conv, batch.column(1), batch.column(2))
            rows = np.diff(np.r_[first, len(conv)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(first)), pa.array(part + np.arange(len(first))), pa.array(rows),
                 text.cast(pa.string()), loss], ["conv_id", "part", "n_turns", "text", "loss"])
            part += len(first)

    rows = turns.select(F.coalesce(F.col(conv_col).cast("long"), F.lit(-(1 << 63))).alias("conv_id"), F.col(turn_col).alias("turn"),
                        escape(role_col).alias("role"), escape(text_col).alias("text"))
    # Ranges of conversation and turn: one with very many turns is spread over several tasks.
    ordered = rows.repartitionByRange("conv_id", "turn").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select("conv_id", "role", "text").mapInArrow(write, FORMATTED)


def read_turns(text: str) -> list[tuple[str, str]]:
    """Role and text of each turn in a formatted text."""
    turns = [t.removesuffix(END).split(TEXT, 1) for t in text.split(TURN)[1:]]
    return [(unescape(role), unescape(said)) for role, said in turns]


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back and digest their turns and the text under the loss mask.

    Returns conv_id, n_turns, turns_sha256 (role, line feed, text, line feed
    of each turn), loss_chars, loss_sha256 and formatted_chars, in code points.
    The rows of a conversation stream through one task, as a digest needs its
    input in order; only one of them is in memory.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = None

        def done() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([{
                "conv_id": now, "n_turns": n_turns, "turns_sha256": said.hexdigest(), "loss_chars": loss_chars,
                "loss_sha256": learned.hexdigest(), "formatted_chars": chars}])

        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                if row["conv_id"] != now:
                    if now is not None:
                        yield done()
                    now, n_turns, loss_chars, chars = row["conv_id"], 0, 0, 0
                    said, learned = hashlib.sha256(), hashlib.sha256()
                turns = read_turns(row["text"])
                said.update("".join(f"{role}\n{text}\n" for role, text in turns).encode())
                n_turns, chars, data = n_turns + len(turns), chars + len(row["text"]), row["text"].encode()
                for span in row["loss"]:
                    text = unescape(data[span["start"]:span["start"] + span["length"]].decode())
                    learned.update(text.encode())
                    loss_chars += len(text)
        if now is not None:
            yield done()

    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return ordered.mapInArrow(digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                      "loss_sha256 string, formatted_chars long")
