"""Conversations as training texts, with the spans that a model learns to write.

A turn becomes ``<turn>role``, a new line, its text and ``</turn>``.  A backslash breaks up
such marks inside texts, so a reader gets back every turn exactly.

A batch of turns is put together column by column: the sizes of all headers, texts and
endings give each its place, and every column is copied there at once.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pricestruct.functions.shipping import ship_module

ship_module(__name__)

START, END = "<turn>", "</turn>\n"
TURN = re.compile(r"<turn>([^\n]*)\n(.*?)</turn>\n", re.DOTALL)
BREAK_UP = (r"<(\\*)(/?turn)", r"<\\\1\2")
MEND = re.compile(r"<\\(\\*/?turn)")
ROLE_MARKS = {"%": "%25", "\n": "%0A", "<": "%3C"}     # what a header can't hold, and how it is written there
SCATTER = 1 << 22      # bytes placed by index in one go
LONG = 1 << 16         # longer texts are copied as a whole

SCHEMA = "conv_id long, n_turns long, formatted string, loss_spans array<struct<start: long, end: long>>"


def header(role: str) -> str:
    return START + "".join(ROLE_MARKS.get(c, c) for c in role) + "\n"


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) pairs of a formatted conversation."""
    turns = []
    for role, text in TURN.findall(formatted):
        for mark, written in reversed(ROLE_MARKS.items()):
            role = role.replace(written, mark)
        turns.append((role, MEND.sub(r"<\1", text)))
    return turns


def read_loss(formatted: str, spans) -> list[str]:
    """The texts under the loss mask."""
    return [MEND.sub(r"<\1", formatted[s["start"]:s["end"]]) for s in spans]


def raw(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and bytes of a string column without nulls."""
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    return offsets, np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)


def copy_column(out: np.ndarray, places: np.ndarray, offsets: np.ndarray, data: np.ndarray) -> None:
    """Copy every string of a column to its place in ``out``."""
    sizes = np.diff(offsets)
    long = sizes > LONG
    for i in np.flatnonzero(long):
        out[places[i]:places[i] + sizes[i]] = data[offsets[i]:offsets[i + 1]]
    rows = np.flatnonzero(~long)
    ends = np.cumsum(sizes[rows])
    for some in np.split(rows, np.searchsorted(ends, np.arange(SCATTER, ends[-1] if len(ends) else 0, SCATTER))):
        size = sizes[some]
        within = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        out[np.repeat(places[some], size) + within] = data[np.repeat(offsets[some], size) + within]


def text_column(table: pa.Table, name: str) -> pa.Array:
    """A string column in one piece, null read as the empty text."""
    column = pc.fill_null(table[name].cast(pa.string()), "").combine_chunks()
    return pa.concat_arrays(column.chunks) if isinstance(column, pa.ChunkedArray) else column


def assemble(table: pa.Table, learned: str) -> pa.RecordBatch:
    """Format the whole conversations of ``table``, whose rows are in order."""
    roles = text_column(table, "role").dictionary_encode()
    headers = pa.array([header(r) for r in roles.dictionary.to_pylist()], pa.string()).take(roles.indices)
    texts = pc.replace_substring_regex(text_column(table, "text"), *BREAK_UP)
    endings = pa.array([END], pa.string()).take(pa.array(np.zeros(len(texts), np.int32)))
    parts = [raw(c) for c in (headers, texts, endings)]

    sizes = np.stack([np.diff(offsets) for offsets, _ in parts], axis=1)
    places = np.concatenate([[0], np.cumsum(sizes)])
    buffer = pa.allocate_buffer(int(places[-1]))
    out = np.frombuffer(buffer, np.uint8)
    for i, (offsets, data) in enumerate(parts):
        copy_column(out, places[i:-1:3], offsets, data)

    first = np.flatnonzero(table["first"].to_numpy())
    bounds = np.append(first, len(texts))
    formatted = pa.StringArray.from_buffers(len(first), pa.py_buffer(places[3 * bounds].astype(np.int32)), buffer)

    # the same places once more, in characters and counted from the conversation's start
    chars = np.stack([pc.utf8_length(c).to_numpy() for c in (headers, texts, endings)], axis=1).astype(np.int64)
    ends = np.cumsum(chars).reshape(-1, 3)
    before = np.repeat((ends[first, 0] - chars[first, 0]), np.diff(bounds))
    under = np.flatnonzero(pc.equal(text_column(table, "role"), learned).to_numpy(zero_copy_only=False))
    spans = pa.StructArray.from_arrays([pa.array((ends[:, i] - before)[under]) for i in (0, 1)], ["start", "end"])
    return pa.RecordBatch.from_arrays(
        [pc.take(table["conv_id"], pa.array(first)).combine_chunks().cast(pa.int64()), pa.array(np.diff(bounds)), formatted,
         pa.ListArray.from_arrays(pa.array(np.searchsorted(under, bounds).astype(np.int32)), spans)],
        ["conv_id", "n_turns", "formatted", "loss_spans"])


def whole_conversations(batches):
    """Deal sorted rows out anew, so that no conversation is cut in two."""
    held = []
    for batch in batches:
        table = pa.Table.from_batches([batch])
        starts = np.flatnonzero(table["first"].to_numpy())
        if len(starts):
            held.append(table.slice(0, starts[-1]))
            if sum(map(len, held)):
                yield pa.concat_tables(held)
            table, held = table.slice(starts[-1]), []
        held.append(table)
    if sum(map(len, held)):
        yield pa.concat_tables(held)


def format_conversations(conversations: DataFrame, learned: str = "assistant") -> DataFrame:
    """One training text for each conversation, its rows ordered by turn.

    ``conversations`` has conv_id, turn, role and text; other columns are ignored.  A null
    text or role counts as empty, and rows without a conv_id form one conversation.  Rows of
    the same turn are ordered by role and text, rows without a turn come last.

    Returns conv_id, n_turns, formatted and loss_spans: where, in characters of ``formatted``,
    the texts of the role ``learned`` are.  A conversation has to fit in one row.
    """
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_last("turn"), "role", "text")
    rows = conversations.select("conv_id", "turn", "role", "text").withColumn("first", F.row_number().over(order) == 1)
    # the window leaves each conversation in one partition, its rows together and in order
    return rows.select("conv_id", "role", "text", "first").mapInArrow(
        lambda batches: (assemble(t, learned) for t in whole_conversations(batches)), SCHEMA)
