"""Pack tokenised documents into as few fixed-length sequences as possible.

The token counts of all pieces form a histogram with at most ``capacity``
lengths.  On it, a configuration linear program (how many sequences use
which combination of lengths) is solved by multiplicative weights: each pass
prices the lengths by how little of them is covered, finds the most valuable
combination by a knapsack recurrence, and takes it a whole number of times.
What is left is placed by best fit, first into the gaps of chosen
combinations.  Only the histogram and the chosen combinations pass through
the driver; documents find their places by their rank within their length.
"""

from __future__ import annotations

import bisect
import functools
import itertools
import os
import re
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.llm.inputs import read_table
from panelcast.llm.wordarrays import sliced
from panelcast.llm.wordcodes import code_words
from panelcast.session import stable

CAPACITY = 4096
END_ID = 1
CACHED_WORDS = 200_000
_LETTERS = "a-zA-Z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u00FF"
_PART = re.compile(rf"[{_LETTERS}]+(?=[\x20\x09-\x0D.,!?;:|]|\Z)|[^\x20\x09-\x0D]+")
_PLAIN = re.compile(rf"[{_LETTERS}]+")


class WordIds:
    """Ids of texts under a tokenizer that drops white space and never joins a letter with a stop after it.

    Each distinct word between white space is encoded once, and a text's ids are its words' ids in a row.
    Words are kept as long as they are among the last ``CACHED_WORDS`` or so that were asked for.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.closes = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closes[[i for word, i in vocabulary.items() if word.endswith("</w>")]] = True
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in encoded]

    def _encode_parts(self, parts: list[str]) -> dict[str, bytes]:
        plain = list(filter(_PLAIN.fullmatch, parts))
        new = {}
        for i in range(0, len(plain), 1000):
            ids, = self._encode([" ".join(plain[i:i + 1000])])
            cuts = (4 * np.flatnonzero(self.closes[np.frombuffer(ids, "<u4")]) + 4).tolist()
            new.update(zip(plain[i:i + 1000], map(ids.__getitem__, map(slice, [0, *cuts], cuts)), strict=True))
        others = [part for part in parts if part not in new]
        new.update(zip(others, self._encode(others), strict=True))
        return new

    def words(self, words: list[str]) -> list[bytes]:
        """Ids of distinct words as little-endian 32-bit numbers."""
        if len(self.recent) > CACHED_WORDS // 2:
            self.older, self.recent = self.recent, {}
        found = list(map(self.recent.get, words))
        missing = [i for i, ids in enumerate(found) if ids is None]
        new = []
        for i in missing:
            found[i] = ids = self.older.get(words[i])
            if ids is None:
                new.append(i)
        split = {i: tuple(_PART.findall(words[i])) for i in new if not _PLAIN.fullmatch(words[i])}
        parts = self._encode_parts(list({words[i] for i in new if i not in split}.union(*split.values())))
        for i in new:
            found[i] = b"".join(map(parts.__getitem__, split[i])) if i in split else parts[words[i]]
        self.recent.update(zip(map(words.__getitem__, missing), map(found.__getitem__, missing), strict=True))
        return found

    def texts(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a whole column of texts in a row, each text closed by the end id, and where each text begins."""
        words = code_words(column)
        ids = [*self.words(words.terms.to_numpy(zero_copy_only=False).tolist()), np.uint32(END_ID).tobytes()]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        codes = np.insert(words.codes, words.first[1:], len(ids) - 1)
        begins, lengths = (np.cumsum(sizes) - sizes)[codes], sizes[codes]
        ends = np.cumsum(lengths)
        tokens = np.frombuffer(b"".join(ids), "<u4")[np.repeat(begins - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)]
        closes = words.first[1:] + np.arange(1, len(words.first))
        return tokens, np.concatenate([[0], ends[closes - 1]])


@functools.lru_cache(1)
def word_ids(path: str) -> WordIds:
    return WordIds(path)


def cut_pieces(documents: DataFrame, tokenizer: str, capacity: int = CAPACITY, key: str = "doc_id", text: str = "text",
               keep_ids: bool = False) -> DataFrame:
    """Pieces of at most ``capacity`` tokens: ``key, piece, start, length, ids_crc32`` and, if asked for, ``ids``.

    A null text is empty and still gives one piece, its end id.
    """
    def cut(batches):
        for batch in sliced(batches, "text"):
            row, piece, start, length, crc, tokens = [], [], [], [], [], []
            ids, begins = word_ids(tokenizer).texts(batch.column(1))
            for i, (begin, end) in enumerate(itertools.pairwise(begins.tolist())):
                for k, at in enumerate(range(begin, end, capacity)):
                    part = ids[at:min(at + capacity, end)]
                    row.append(i)
                    piece.append(k)
                    start.append(at - begin)
                    length.append(len(part))
                    crc.append(zlib.crc32(part))
                    if keep_ids:
                        tokens.append(part.view("<i4"))
            columns = [batch.column(0).take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()),
                       *(pa.array(x, pa.int64()) for x in (start, length, crc))]
            names = [key, "piece", "start", "length", "ids_crc32"]
            if keep_ids:
                columns.append(pa.array(tokens, pa.list_(pa.int32())))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names=names)

    plain = documents.select(F.col(key), F.col(text).cast("string").alias("text"))
    kind = plain.schema[key].dataType.simpleString()
    extra = ", ids array<int>" if keep_ids else ""
    return plain.mapInArrow(cut, f"`{key}` {kind}, piece int, start long, length long, ids_crc32 long{extra}")


def best_combination(prices: np.ndarray, lengths: np.ndarray, capacity: int) -> dict[int, int]:
    """Lengths (with repeats) of the largest total price that fit the capacity: the unbounded knapsack."""
    best = np.zeros(capacity + 1)
    took = np.zeros(capacity + 1, np.int64)
    reach = np.searchsorted(lengths, np.arange(capacity + 1), "right")
    for room in range(int(lengths[0]), capacity + 1):
        fits = lengths[:reach[room]]
        value = best[room - fits] + prices[:len(fits)]
        k = int(value.argmax())
        best[room], took[room] = value[k], fits[k]
        if best[room - 1] >= best[room]:
            best[room], took[room] = best[room - 1], 0
    chosen: dict[int, int] = {}
    room = capacity
    while room > 0:
        if took[room]:
            chosen[int(took[room])] = chosen.get(int(took[room]), 0) + 1
        room -= int(took[room]) or 1
    return chosen


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY, passes: int = 120, rate: float = 2.0) -> list[tuple[int, list]]:
    """Sequences as groups ``(how many, [(length, items in each, first rank of the length), ...])``.

    Every item of the histogram ``counts`` (length: items) has one place, and no sequence exceeds
    the capacity.  ``passes`` bounds the combinations of the linear program, ``rate`` is the learning
    rate of its weights.
    """
    lengths = np.array(sorted(counts), np.int64)
    total = np.array([counts[int(x)] for x in lengths], np.int64)
    left = total.copy()
    at = {int(x): i for i, x in enumerate(lengths)}
    groups: list[tuple[int, list]] = []
    for _ in range(passes if len(lengths) else 0):
        open_ = left >= 4
        if left.sum() <= 0.1 * total.sum() or not open_.any():
            break
        uncovered = left / total
        prices = lengths * np.exp(rate * (uncovered - uncovered[open_].mean()))
        chosen = best_combination(prices[open_], lengths[open_], capacity)
        chosen = {x: min(n, int(left[at[x]]) // 2) for x, n in chosen.items()}
        times = min(int(left[at[x]]) // n for x, n in chosen.items()) // 2
        items = []
        for x, n in chosen.items():
            items.append((x, n, int(total[at[x]] - left[at[x]])))
            left[at[x]] -= n * times
        groups.append((times, items))
    # Best fit of the rest, longest first: groups by the gap that each of their sequences has.
    gaps: dict[int, list] = {}
    for times, items in groups:
        gaps.setdefault(capacity - sum(x * n for x, n, _ in items), []).append((times, items))
    order = sorted(gaps)

    def add(gap: int, group) -> None:
        if gap not in gaps or not gaps[gap]:
            if gap not in gaps:
                gaps[gap] = []
            if (k := bisect.bisect_left(order, gap)) == len(order) or order[k] != gap:
                order.insert(k, gap)
        gaps[gap].append(group)

    for i in range(len(lengths) - 1, -1, -1):
        size, rest = int(lengths[i]), int(left[i])
        while rest:
            k = bisect.bisect_left(order, size)
            if k == len(order):
                each = min(capacity // size, rest)
                times = rest // each
                add(capacity - each * size, (times, [(size, each, int(total[i]) - rest)]))
                rest -= each * times
                continue
            gap = order[k]
            times, items = gaps[gap].pop()
            if not gaps[gap]:
                order.pop(k)
            each = min(gap // size, max(1, rest // times))
            used = min(times, rest // each)
            if used < times:
                add(gap, (times - used, [(x, n, first + n * used) for x, n, first in items]))
            add(gap - each * size, (used, [*items, (size, each, int(total[i]) - rest)]))
            rest -= each * used
    return [group for same in gaps.values() for group in same]


def _place_table(counts: dict[int, int], groups) -> dict[str, np.ndarray]:
    """Where runs of equal-length items go, by the items' position in the order (length, rank)."""
    before = dict(zip(sorted(counts), np.cumsum([0, *(counts[x] for x in sorted(counts))])[:-1].tolist(), strict=True))
    rows, sequence = [], 0
    for times, items in groups:
        offset = 0
        for size, each, first in items:
            rows.append((before[size] + first, each, sequence, offset, size))
            offset += size * each
        sequence += times
    table = np.array(sorted(rows), np.int64).reshape(-1, 5)
    return {"before": before, **dict(zip(("at", "each", "sequence", "offset", "size"), table.T.copy(), strict=True))}


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY, rows_per_bucket: int = 20_000) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that carry ``length`` (1 to ``capacity``).

    Equal lengths are ranked in buckets of about ``rows_per_bucket`` rows, each starting after the
    rows of earlier buckets, so that one frequent length is never one task's work.
    """
    columns = pieces.columns
    total = pieces.count()
    buckets = max(1, total // rows_per_bucket)
    order = [c for c in columns if c != "ids"]
    spread = pieces.withColumn("bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)).cast("int"))
    sizes = spread.groupBy("length", "bucket").agg(F.count("*").alias("rows"))
    starts = sizes.withColumn("skipped", F.sum("rows").over(
        Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1))).drop("rows")
    counts = {r["length"]: r["rows"] for r in sizes.groupBy("length").agg(F.sum("rows").alias("rows")).collect()}
    # Rounding can cost more than the linear program gains, as on a few coarse lengths: then best fit alone is shorter.
    plans = [plan_sequences(counts, capacity, passes) for passes in (120, 0)]
    places = _place_table(counts, min(plans, key=lambda groups: sum(times for times, _ in groups)))
    ranked = spread.withColumn("rank", F.row_number().over(Window.partitionBy("length", "bucket").orderBy(*order)) - 1)
    ranked = ranked.join(starts, ["length", "bucket"]).select(
        *columns, (F.col("rank") + F.coalesce("skipped", F.lit(0))).cast("long").alias("rank"))

    def place(batches):
        for batch in batches:
            size = batch.column(batch.schema.get_field_index("length")).to_numpy()
            rank = batch.column(batch.schema.get_field_index("rank")).to_numpy()
            position = rank + np.array([places["before"][x] for x in size.tolist()], np.int64)
            run = np.searchsorted(places["at"], position, "right") - 1
            step, inside = np.divmod(position - places["at"][run], places["each"][run])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(batch.schema.get_field_index(c)) for c in columns),
                 pa.array(places["sequence"][run] + step), pa.array(places["offset"][run] + inside * places["size"][run])],
                names=[*columns, "sequence_id", "offset"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.mapInArrow(place, f"{schema}, sequence_id long, offset long")


def tokenizer_path(path: str | None = None) -> str:
    """The tokenizer file: the argument, or the word vocabulary in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_documents(documents: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY, key: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """Tokenise, cut and pack documents: one row per piece with its place."""
    return pack_pieces(stable(cut_pieces(documents, tokenizer_path(tokenizer), capacity, key, text)), capacity)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences."""
    return pack_documents(read_table(spark, folder, "documents"))
