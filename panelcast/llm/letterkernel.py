"""Letters that two words or neighbouring words share in order, gaps allowed.

A feature is a run of four letters in order with up to three other characters
in between; every letter left out lowers its weight.  Digits and signs within a
word are passed over.  The edges of a word count as letters, so that words of
two or three letters have features too.  Three or more neighbours of one letter
each are one word, which reads ``i d i o t`` as it is meant.  Two neighbouring words also have features that reach from one into the
other, the space between them being a gap.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa

from panelcast.llm.wordarrays import LOWERED, Words, mix, words_of

LETTERS, SPAN, DECAY = 4, 7, 0.5
CODES = 1 << 5 * LETTERS
CHUNK_WORDS = 20_000
_BYTE = np.arange(256)
_EDGE = 31
#: Letters a-z are 1 to 26, the second bytes of accented letters 27 to 30, anything else is only a gap.
CODE = np.where((LOWERED >= 97) & (LOWERED <= 122), LOWERED - 96, np.where((_BYTE >= 0x80) & (_BYTE < 0xC0), 27 + _BYTE % 4, 0)).astype(np.int32)
SIGNS = bytes(np.flatnonzero(CODE == 0).tolist())
_STEPS = [(0, *rest) for rest in itertools.combinations(range(1, SPAN), LETTERS - 1)]
#: Features over a space: places of the letters before (negative) and after it, and the weight.
_CROSSINGS = [([s - gap for s in steps], DECAY ** (steps[-1] - LETTERS + 1))
              for steps in _STEPS for gap in range(1, steps[-1]) if gap not in steps]
_REACH = SPAN - 2


def spelled_words(column: pa.Array) -> Words:
    """Words of a text column; three or more neighbours of one letter each are one word."""
    words = words_of(column)
    if len(words.starts) < 3:
        return words
    letters = np.concatenate([[0], np.cumsum(CODE[words.data] > 0, dtype=np.int32)])
    single = letters[words.ends] - letters[words.starts] == 1
    linked = np.zeros(len(single), bool)
    linked[1:] = single[1:] & single[:-1]
    linked[words.first[:-1][words.first[:-1] < len(single)]] = False
    run = np.cumsum(~linked) - 1
    long = np.bincount(run) >= 3
    if not long.any():
        return words
    head = np.flatnonzero(~(linked & long[run]))
    place = np.arange(len(single)) - np.maximum.accumulate(np.where(linked, 0, np.arange(len(single))))
    keys = np.add.reduceat(words.keys * (2 * place + 1).astype(np.uint64), head)
    keys = np.where(long[run[head]], mix(keys), words.keys[head])
    starts = words.starts[head]
    return Words(words.data, words.offsets, starts, words.ends[np.append(head[1:], len(single)) - 1], keys, np.searchsorted(starts, words.offsets))


def distinct_words(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """First occurrence of each distinct word, and for every word the number of its distinct one."""
    _, at, which = np.unique(words.keys, return_index=True, return_inverse=True)
    return at, which


def neighbours(words: Words) -> np.ndarray:
    """Positions of the words that another word of the same text follows."""
    last = np.ones(len(words.starts) + 1, bool)
    last[:-1] = False
    last[words.first[1:] - 1] = True  # an empty first text marks the spare last place
    return np.flatnonzero(~last[:-1])


def _inside(words: Words, at: np.ndarray):
    """Yield ``(word, feature, weight)`` of the words at positions ``at``, one gap pattern at a time."""
    length = words.ends[at] - words.starts[at] + 2
    owner = np.repeat(np.arange(len(at)), length)
    inside = np.arange(len(owner)) - np.repeat(np.cumsum(length) - length, length)
    edge = (inside == 0) | (inside == length[owner] - 1)
    letters = np.full(len(owner), _EDGE, np.int32)
    letters[~edge] = CODE[words.data[(words.starts[at][owner] + inside - 1)[~edge]]]
    solid = np.flatnonzero(letters)
    owner, letters = owner[solid], letters[solid]
    left = np.cumsum(np.bincount(owner, minlength=len(at)))[owner] - np.arange(len(owner))
    for steps in _STEPS:
        start = np.flatnonzero(left > steps[-1])
        code = letters[start]
        for s in steps[1:]:
            code = code << 5 | letters[start + s]
        yield owner[start], code, DECAY ** (steps[-1] - LETTERS + 1)


def _across(words: Words, left: np.ndarray):
    """Yield ``(feature, whether it exists, weight)`` for each of the words ``left`` and the word after it."""
    near = {}
    for k in range(1, _REACH + 1):
        for place, at, there in ((-k, words.ends[left] - k, words.ends[left] - k >= words.starts[left]),
                                 (k, words.starts[left + 1] + k - 1, words.starts[left + 1] + k <= words.ends[left + 1])):
            near[place] = np.where(there, CODE[words.data[np.clip(at, 0, len(words.data) - 1)]], 0)
    some = {place: x > 0 for place, x in near.items()}
    for (a, b, c, d), weight in _CROSSINGS:
        yield ((near[a] << 5 | near[b]) << 5 | near[c]) << 5 | near[d], some[a] & some[b] & some[c] & some[d], weight


def features(words: Words, at: np.ndarray, joined: np.ndarray):
    """Yield ``(unit, feature, weight)``; a unit is the word at a position, where ``joined`` with the word after it."""
    two = np.flatnonzero(joined)
    unit = np.concatenate([np.arange(len(at)), two])
    for owner, code, weight in _inside(words, np.concatenate([at, at[two] + 1])):
        yield unit[owner], code, weight
    if len(two):
        for code, full, weight in _across(words, at[two]):
            yield two[full], code[full], weight


def word_parts(table: np.ndarray, words: Words, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum of the features' values in ``table`` and squared length of each word."""
    total, norm = np.zeros(len(at)), np.zeros(len(at))
    for i in range(0, len(at), CHUNK_WORDS):  # bounds the memory of the letter arrays
        part = slice(i, i + CHUNK_WORDS)
        size = len(at[part])
        for owner, code, weight in _inside(words, at[part]):
            total[part] += weight * np.bincount(owner, table[code], size)
            norm[part] += weight**2 * np.bincount(owner, minlength=size)
    return total, norm


def pair_scores(table: np.ndarray, words: Words, left: np.ndarray, which: np.ndarray, total: np.ndarray, norm: np.ndarray) -> np.ndarray:
    """Scores of the words ``left`` together with the word after each; ``total`` and ``norm`` are those of the distinct words."""
    score = np.zeros(len(left))
    for i in range(0, len(left), CHUNK_WORDS):
        own = left[i:i + CHUNK_WORDS]
        one, two = which[own], which[own + 1]
        value, length = total[one] + total[two], norm[one] + norm[two]
        for code, full, weight in _across(words, own):
            value += weight * table[code]  # zero for what is no feature
            length += weight**2 * full
        score[i:i + CHUNK_WORDS] = value / np.sqrt(np.maximum(length, 1e-9))
    return score


def landmark_kernel(words: Words, at: np.ndarray, joined: np.ndarray, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Kernel of the units with those numbered ``marks``, and the landmarks' rows of ``(feature, landmark, value)``."""
    rows, codes, values = [], [], []
    norm = np.zeros(len(marks))
    for owner, code, weight in features(words, at[marks], joined[marks]):
        rows.append(owner)
        codes.append(code)
        values.append(np.full(len(code), weight))
        norm += weight**2 * np.bincount(owner, minlength=len(marks))
    rows, codes = np.concatenate(rows), np.concatenate(codes)
    values = np.concatenate(values) / np.sqrt(np.maximum(norm, 1e-9))[rows]
    known, column = np.unique(codes, return_inverse=True)
    dense = np.zeros((len(known), len(marks)))
    np.add.at(dense, (column, rows), values)
    place = np.full(CODES, -1, np.int32)
    place[known] = np.arange(len(known))
    kernel, norm = np.zeros((len(at), len(marks))), np.zeros(len(at))
    for owner, code, weight in features(words, at, joined):
        norm += weight**2 * np.bincount(owner, minlength=len(at))
        hit = np.flatnonzero(place[code] >= 0)
        np.add.at(kernel, owner[hit], weight * dense[place[code[hit]]])
    return kernel / np.sqrt(np.maximum(norm, 1e-9))[:, None], np.stack([codes, rows, values], 1)
