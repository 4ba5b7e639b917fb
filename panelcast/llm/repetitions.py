"""Find stretches of words that repeat with a fixed period, and texts without the repeats.

A run is a stretch of words in which words ``period`` apart are equal, with at
least two periods and ``LEAST_WORDS`` words, that cannot be made longer.

Periods are searched by octave, from ``P`` up to ``2 P``.  A run of such a
period holds a boundary, a multiple of ``P``, with the word one period further
still inside.  So each boundary is compared with the places ``P`` to ``2 P``
words further on: how far do the texts agree from there forwards and backwards?
Both together must reach one period.

A text is one tile as long as it is short.  A long one is cut into
overlapping tiles for each octave (octaves with equal tiles share them), which
are solved anywhere.  What they find is brought together by text and period:
intervals that share at least a period are parts of one run.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.inputs import sized
from panelcast.llm.wordarrays import IS_SPACE, mix, sliced
from panelcast.llm.wordcodes import CodedWords, code_words, string_array
from panelcast.session import stable

LEAST_WORDS = 12
TILE_WORDS = 1 << 13
LONG_BYTES = 1 << 16
_PAIRS = 1 << 20
_RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


class Agreement:
    """How many words agree from two places of a text on: exact names of all stretches of 1, 2, 4, ... words."""

    def __init__(self, codes: np.ndarray, longest: int):
        self.names = [codes.astype(np.int64)]
        while 2 << len(self.names) <= 2 * longest:
            names, step = self.names[-1], 1 << len(self.names) - 1
            pairs = names.copy()
            pairs[:-step] = names[:-step] * (len(codes) + 1) + names[step:] + 1
            self.names.append(np.unique(pairs, return_inverse=True)[1])

    def forwards(self, a: np.ndarray, b: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Equal words from ``a`` and from the later ``b`` on, up to ``end``."""
        far = b.copy()
        for k in range(len(self.names) - 1, -1, -1):
            names, last = self.names[k], len(self.names[k]) - 1
            same = (far + (1 << k) <= end) & (names[np.minimum(far - b + a, last)] == names[np.minimum(far, last)])
            far += same.astype(np.int64) << k
        return far - b

    def backwards(self, a: np.ndarray, b: np.ndarray, start: np.ndarray) -> np.ndarray:
        """Equal words before ``a`` and before the later ``b``, down to ``start``."""
        far = a.copy()
        for k in range(len(self.names) - 1, -1, -1):
            names, step = self.names[k], 1 << k
            same = (far - step >= start) & (names[np.maximum(far - step, 0)] == names[np.maximum(far - a + b - step, 0)])
            far -= same.astype(np.int64) << k
        return a - far


def smallest_periods(runs: np.ndarray) -> np.ndarray:
    """Of rows ``tile, start, end, period`` that fill one interval, that of the smallest period: the others are its multiples."""
    runs = runs[np.lexsort(runs.T[::-1])]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:, :3] != runs[:-1, :3]).any(axis=1)
    return runs[new]


def tile_runs(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray, octaves: range = range(40)) -> np.ndarray:
    """Rows ``tile, start, end, period`` of all runs inside the tiles ``starts`` to ``ends`` with a period in the octaves.

    A run can show up again, in higher octaves, with a multiple of its period.
    """
    longest = int((ends - starts).max(initial=0))
    if longest < LEAST_WORDS:
        return np.zeros((0, 4), np.int64)
    agree = Agreement(codes, longest)
    pairs = agree.names[1]
    found = [np.zeros((0, 4), np.int64)]
    for k in octaves:
        octave = 1 << k
        if 2 * octave > longest:
            break
        bounds = np.maximum((ends - starts) // octave, 0)  # boundaries with a word one period further
        tile = np.repeat(np.arange(len(starts)), bounds)
        bound = starts[tile] + octave * (np.arange(len(tile)) - np.repeat(np.cumsum(bounds) - bounds, bounds))
        step = max(1, _PAIRS // octave)
        mine = []
        for at in range(0, len(tile), step):
            t = np.repeat(tile[at:at + step], octave)
            a = np.repeat(bound[at:at + step], octave)
            b = a + np.tile(np.arange(octave, 2 * octave), len(tile[at:at + step]))
            low, high = starts[t], ends[t]
            # Of the words that agree, at least six in a row, two lie on one side of the boundary.
            near = (b + 2 <= high) & (pairs[a] == pairs[np.minimum(b, len(pairs) - 1)])
            near |= (a - 2 >= low) & (b <= high) & (pairs[a - 2] == pairs[np.minimum(b - 2, len(pairs) - 1)])
            t, a, b, low, high = (x[near] for x in (t, a, b, low, high))
            period = b - a
            start, end = a - agree.backwards(a, b, low), b + agree.forwards(a, b, high)
            runs = end - start >= np.maximum(2 * period, LEAST_WORDS)
            mine.append(np.stack([t[runs], start[runs], end[runs], period[runs]], axis=1))
        found.append(smallest_periods(np.concatenate(mine)))
    return np.concatenate(found)


def may_repeat(words: CodedWords) -> np.ndarray:
    """Texts in which four words in a row occur twice, as in every run (and a few others, where keys collide)."""
    row = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first)).astype(np.uint64)
    codes = words.codes.astype(np.uint64)
    grams = codes[:-3] << np.uint64(1)
    for k in range(1, 4):
        grams = mix(grams + codes[k:len(codes) - 3 + k])
    keys = np.sort((grams & np.uint64((1 << 40) - 1)) | row[:-3] << np.uint64(40))
    again = np.zeros(len(words.first) - 1, bool)
    again[(keys[1:][keys[1:] == keys[:-1]] >> np.uint64(40)).astype(np.int64)] = True
    return again


def text_runs(words: CodedWords) -> np.ndarray:
    """Rows ``text, start, end, period`` (in words of the text) of all runs of whole texts."""
    rows = np.flatnonzero(may_repeat(words))
    sizes = np.diff(words.first)[rows]
    ends = np.cumsum(sizes)
    taken = np.repeat(words.first[rows] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)
    runs = smallest_periods(tile_runs(words.codes[taken], ends - sizes, ends))
    runs[:, 1:3] -= (ends - sizes)[runs[:, :1]]
    runs[:, 0] = rows[runs[:, 0]]
    return runs


def _marked(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Places that lie inside any of the intervals."""
    steps = np.zeros(size + 1, np.int32)
    np.add.at(steps, starts, 1)
    np.add.at(steps, ends, -1)
    return np.cumsum(steps[:-1]) > 0


def without_repeats(words: CodedWords, runs: np.ndarray) -> pa.Array:
    """The texts without the words that a run repeats (all after its first period), one space between words."""
    first = words.first[runs[:, 0]]
    kept = ~_marked(len(words.starts), first + runs[:, 1] + runs[:, 3], first + runs[:, 2])
    keep = _marked(len(words.data), words.starts[kept], words.ends[kept])
    places = np.flatnonzero(kept)
    row = np.searchsorted(words.first, places, "right") - 1
    inner = words.ends[places[:-1]][row[1:] == row[:-1]]  # the white space after words with another one to follow
    keep[inner] = True
    data = words.data.copy()
    data[inner] = 0x20
    sizes = np.concatenate([[0], np.cumsum(keep)])
    return string_array(data[keep], sizes[words.offsets]).cast(pa.string())


def run_lists(texts: int, runs: np.ndarray) -> pa.Array:
    """The runs of each text as a list, by start, then period."""
    runs = runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]
    fields = [pa.array(runs[:, 1]), pa.array(runs[:, 2] - runs[:, 1]), pa.array(runs[:, 3])]
    places = np.searchsorted(runs[:, 0], np.arange(texts + 1))
    return pa.ListArray.from_arrays(pa.array(places, pa.int32()), pa.StructArray.from_arrays(fields, fields=list(_RUN)))


def _solve_texts(batches):
    for batch in sliced(batches, "text"):
        words = code_words(batch.column(1))
        runs = text_runs(words)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(np.diff(words.first)), run_lists(batch.num_rows, runs), without_repeats(words, runs)],
            names=["key", "n_words", "runs", "collapsed"])


def cut_tiles(size: int, tile_words: int = TILE_WORDS) -> list[tuple[int, int, range]]:
    """Tiles ``start, end, octaves`` of a text of so many words.

    Tiles of an octave overlap by two of its longest periods, and more than the fewest words of a run.
    """
    last = max(size // 2, 1).bit_length()
    tiles: dict[tuple[int, int], list[int]] = {}
    for k in range(last):
        width = max(tile_words, 16 << k)
        shared = max(tile_words // 4, 4 << k, LEAST_WORDS)
        at = 0
        while True:
            end = min(at + width, size)
            tiles.setdefault((at, end), []).append(k)
            if end == size:
                break
            at = end - shared
    return [(a, b, range(ks[0], ks[-1] + 1)) for (a, b), ks in tiles.items()]


def long_text_runs(texts: DataFrame, tile_words: int = TILE_WORDS) -> DataFrame:
    """``digest, runs`` of the texts ``digest, text`` that hold any run, solved tile by tile."""
    def explode(batches):
        for batch in sliced(batches, "text"):
            words = code_words(batch.column(1))
            for i in np.flatnonzero(may_repeat(words)).tolist():
                codes = words.codes[words.first[i]:words.first[i + 1]].astype("<i4")
                tiles = cut_tiles(len(codes), tile_words)
                for at, end, octaves in tiles:
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(i, 1), pa.array([at]), pa.array([octaves.start]), pa.array([octaves.stop]),
                         pa.array([codes[at:end].tobytes()])], names=["digest", "at", "first_octave", "end_octave", "codes"])

    def solve(batches):
        for batch in batches:
            for i, (_, at, low, high, codes) in enumerate(zip(*(c.to_pylist() for c in batch.columns), strict=True)):
                codes = np.unique(np.frombuffer(codes, "<i4"), return_inverse=True)[1]
                runs = tile_runs(codes, np.array([0]), np.array([len(codes)]), range(low, high))
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(batch.column(0)[i], len(runs)), *(pa.array(x) for x in (runs[:, 1] + at, runs[:, 2] + at, runs[:, 3]))],
                    names=["digest", "start", "end", "period"])

    tiles = texts.select("digest", "text").mapInArrow(explode, "digest string, at long, first_octave long, end_octave long, codes binary")
    spread = tiles.sparkSession.conf.get("spark.sql.shuffle.partitions")
    parts = tiles.repartition(int(spread), "digest", "at", "first_octave").mapInArrow(solve, "digest string, start long, end long, period long")
    parts = parts.distinct()
    before = Window.partitionBy("digest", "period").orderBy("start", "end")
    reached = F.max("end").over(before.rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.withColumn("new", F.coalesce((F.col("start") > reached - F.col("period")).cast("int"), F.lit(1)))
    parts = parts.withColumn("run", F.sum("new").over(before))
    runs = parts.groupBy("digest", "period", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    runs = runs.groupBy("digest", "start", "end").agg(F.min("period").alias("period"))
    run = F.struct("start", (F.col("end") - F.col("start")).alias("length"), "period")
    return runs.groupBy("digest").agg(F.sort_array(F.collect_list(run)).alias("runs"))


def _collapse_texts(batches):
    for batch in sliced(batches, "text"):
        words = code_words(batch.column(1))
        lists = batch.column(2)
        found = [(i, r["start"], r["start"] + r["length"], r["period"]) for i, runs in enumerate(lists.to_pylist()) for r in runs or ()]
        runs = np.array(found, np.int64).reshape(-1, 4)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(np.diff(words.first)), run_lists(batch.num_rows, runs), without_repeats(words, runs)],
            names=["key", "n_words", "runs", "collapsed"])


def find_repetitions(documents: DataFrame, key: str = "doc_id", text: str = "text", long_bytes: int = LONG_BYTES,
                     tile_words: int = TILE_WORDS) -> DataFrame:
    """Runs of every text, and the text without its repeats: ``key, n_words, runs, collapsed``.

    ``runs`` lists ``start`` (number of the word, from 0), ``length`` and smallest ``period`` in words, by
    start, then period.  ``collapsed`` keeps each run's first period and joins the words by one space.
    Texts over ``long_bytes`` bytes are cut into tiles.

    Words lie between white space (space, tab, line feed, vertical tab, form feed, return), and differ
    with case.  Null, empty and blank texts have no runs and collapse to empty text.  Repeated rows give
    repeated results.  An empty table gives an empty one.  Other columns, whatever their names, are not read.
    """
    plain = documents.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    kind = plain.schema["key"].dataType.simpleString()
    schema = f"key {kind}, n_words long, runs {_RUNS}, collapsed string"
    is_long = F.coalesce(F.octet_length("text") > long_bytes, F.lit(False))
    short = plain.where(~is_long).mapInArrow(_solve_texts, schema)
    long = plain.where(is_long).withColumn("digest", F.sha2("text", 256))
    runs = sized(long_text_runs(long, tile_words))
    long = long.join(runs, "digest", "left").select("key", "text", "runs").mapInArrow(_collapse_texts, schema)
    return short.unionByName(long).withColumnRenamed("key", key)


def _digest(value: Column) -> Column:
    return F.sha2(value.cast("binary"), 256)


def summarize_repetitions(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each text: how many runs, the longest one (ties: the first, then the shortest period), and digests.

    ``runs_sha256`` stands for all runs, written as lines ``start,length,period``, and ``collapsed_sha256``
    for the text without its repeats.
    """
    found = find_repetitions(documents, key, text)
    ranked = F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period")))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    rows = found.select(F.col(key), F.size("runs").cast("long").alias("n_runs"), F.array_max(ranked).alias("best"),
                        _digest(F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))).alias("runs_sha256"),
                        _digest(F.col("collapsed")).alias("collapsed_sha256"))
    return rows.select(key, "n_runs", (-F.col("best.start")).alias("start"), F.col("best.length").alias("length"),
                       (-F.col("best.period")).alias("period"), F.expr("(1000 * best.length) div -best.period").alias("exponent_milli"),
                       "runs_sha256", "collapsed_sha256")
