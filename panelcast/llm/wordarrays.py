"""Texts as NumPy arrays: word positions and word keys of a whole Arrow column at once.

A word is a run of bytes other than space, tab, line feed, vertical tab,
form feed and carriage return; A-Z count as a-z.  No Python object is made
per word, so a task's memory is a small multiple of ``SLICE_BYTES`` (or of
its longest text).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 21

_BYTES = np.arange(256)
IS_SPACE = (_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D))
LOWERED = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 32, _BYTES).astype(np.uint8)
_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)[LOWERED]
_VALUES[IS_SPACE] = 0
_BASE = 0x9E3779B97F4A7C15
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64, at least ``n`` of them."""
    if len(_powers["up"]) < n:
        size = max(n, SLICE_BYTES)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[name] = np.multiply.accumulate(table)
    return _powers["up"], _powers["down"]


def mix(keys: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit keys (in place where it can)."""
    keys = keys ^ (keys >> np.uint64(32))
    keys *= np.uint64(0xD6E8FEB86659FD93)
    keys ^= keys >> np.uint64(32)
    keys *= np.uint64(0xD6E8FEB86659FD93)
    keys ^= keys >> np.uint64(32)
    return keys


@dataclass
class Words:
    """Words of several texts: ``starts``/``ends`` in ``data``, ``keys``, and each text's first word in ``first``."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    keys: np.ndarray
    first: np.ndarray


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column (null: empty) and the offsets of its texts."""
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, column.offset * 8)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def words_of(column: pa.Array) -> Words:
    data, offsets = text_bytes(column)
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(data, offsets, none, none, none.astype(np.uint64), np.zeros(len(offsets), np.int64))
    solid = ~IS_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    begins = solid.copy()
    begins[1:] &= ~solid[:-1] | edge[1:-1]
    closes = solid.copy()
    closes[:-1] &= ~solid[1:] | edge[1:-1]
    starts = np.flatnonzero(begins)
    ends = np.flatnonzero(closes) + 1
    keys = np.zeros(len(starts), np.uint64)
    at = 0
    while at < len(starts):  # a few words at a time, so that the arrays of 64-bit values stay small
        to = max(int(np.searchsorted(starts, starts[at] + SLICE_BYTES // 2)), at + 1)
        begin, end = starts[at], ends[to - 1]
        up, down = _power_tables(end - begin)
        own = starts[at:to] - begin
        keys[at:to] = np.add.reduceat(_VALUES[data[begin:end]] * up[:end - begin], own) * down[own]
        at = to
    return Words(data, offsets, starts, ends, mix(keys), np.searchsorted(starts, offsets))


def sliced(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into pieces of about ``SLICE_BYTES`` of text, one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        column = batch.column(batch.schema.get_field_index(text))
        _, offsets = text_bytes(column)
        at = 0
        while at < batch.num_rows:
            to = int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, "right")) - 1
            to = min(max(to, at + 1), batch.num_rows)
            yield batch.slice(at, to - at)
            at = to
