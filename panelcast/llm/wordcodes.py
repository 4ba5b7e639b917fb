"""Exact word numbers of whole Arrow text columns.

Within one column, equal words have equal numbers and different words
different ones.  Which bytes separate words is an argument.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from panelcast.llm.wordarrays import IS_SPACE, LOWERED, text_bytes

_BYTES = np.arange(256)
#: Bytes that are no part of a run of letters: all of ASCII but A-Z and a-z.
NO_LETTER = (_BYTES < 0x80) & ~((_BYTES | 32 >= 0x61) & (_BYTES | 32 <= 0x7A))


@dataclass
class CodedWords:
    """Words at ``starts`` to ``ends`` of ``data`` with their ``codes`` (places in ``terms``); ``first`` word of each text."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    codes: np.ndarray
    terms: pa.Array


def string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Texts that lie one after another in UTF-8 bytes."""
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data)))


def code_words(column: pa.Array, gaps: np.ndarray = IS_SPACE, lower: bool = False) -> CodedWords:
    """Words of a string column (null: none) between the bytes that ``gaps`` marks; ``lower`` turns A-Z into a-z."""
    data, offsets = text_bytes(column)
    if lower:
        data = LOWERED[data]
    solid = np.zeros(len(data) + 2, bool)
    solid[1:-1] = ~gaps[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(solid[1:-1] & (~solid[:-2] | edge[:-1]))
    ends = np.flatnonzero(solid[1:-1] & (~solid[2:] | edge[1:])) + 1
    places = np.concatenate([[0], np.cumsum(ends - starts)])
    words = string_array(data[solid[1:-1]], places).dictionary_encode()
    return CodedWords(data, offsets, starts, ends, np.searchsorted(starts, offsets), words.indices.to_numpy(), words.dictionary)
