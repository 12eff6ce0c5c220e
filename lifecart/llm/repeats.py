"""Stretches of a text that say the same few words over and over.

A run is a stretch of words with period q: each word equals the one q words before it.  Periods
are searched by octaves, from a power of two up to the next.  For every octave the text is cut
into overlapping tiles of a few times its largest period.  Around the boundary in a tile's middle, Z-functions to
both sides tell how far each period reaches.  Fragments of the same period are stitched where
they overlap by a period or more.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lifecart.llm.storage import stored

SPREAD = np.uint64(0x9E3779B97F4A7C15)
#: A run repeats its period so often, and has so many words, at least.
TIMES, LEAST = 4, 6
#: The first 0 to 8 bytes of a number.
MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)


def word_numbers(text: bytes) -> np.ndarray:
    """Each word's number; equal words have equal numbers."""
    words, numbers = text.split(), defaultdict(count().__next__)
    return np.fromiter(map(numbers.__getitem__, words), np.int32, len(words))


def tiles(words: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(octave, start, boundary) of the tiles in which a run of the octave may cross the boundary.

    Boundaries are two octave lengths apart.  A run is long enough to have one that is followed
    by a few words which stand there again a period later; other tiles are left out.
    """
    octave, grams, width = 1, words.astype(np.uint64), 1
    while max(LEAST, TIMES * octave) <= len(words):
        while width < min(octave + 1, TIMES):
            grams, width = (grams[:-1] * SPREAD ^ grams[:-1] >> np.uint64(29)) + words[width:].astype(np.uint64), width + 1
        step = 2 * octave
        rows = np.append(grams, np.zeros(-len(grams) % step, np.uint64)).reshape(-1, step)
        for boundary in (np.flatnonzero((rows[:, octave:] == rows[:, :1]).any(1)) * step).tolist():
            yield octave, max(0, boundary - step), boundary
        octave *= 2


def says_again(text: bytes) -> bool:
    """Whether some four words in a row stand in the text three times, as in every run.

    Words are told apart by length and by their first and last eight bytes.  That may find too
    much, but never misses a run.
    """
    padded = b" " + text + b" " * 9
    data = np.frombuffer(padded, np.uint8)[:len(text) + 2]
    white = (data == 32) | (data - np.uint8(9) < 5)
    edges = np.flatnonzero(white[1:] != white[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    if len(starts) < LEAST:
        return False
    eight = np.ndarray(len(text) + 2, "<u8", padded, strides=(1,))
    sizes = ends - starts
    within = MASKS[np.minimum(sizes, 8)]
    words = ((eight[starts] & within) * SPREAD ^ eight[np.maximum(starts, ends - 8)] & within) * SPREAD + sizes.astype(np.uint64)
    grams = words
    for width in range(1, 4):
        grams = (grams[:-1] * SPREAD ^ grams[:-1] >> np.uint64(29)) + words[width:]
    grams = np.sort(grams)
    return bool((grams[2:] == grams[:-2]).any())


def may_repeat(batches: Iterator[pa.RecordBatch], wanted: bool = True) -> Iterator[pa.RecordBatch]:
    """The rows whose ``text`` may have runs, or those that have none for sure."""
    for whole in batches:
        for at in range(0, len(whole), 100):
            batch = whole.slice(at, 100)
            yield batch.filter(pa.array([says_again(text.as_py()) == wanted for text in batch["text"]], pa.bool_()))


def common_starts(words: list[int]) -> list[int]:
    """The Z-function: how many words from each place on equal those from the start on."""
    found, low, high = [len(words)] + [0] * (len(words) - 1), 0, 0
    for i in range(1, len(words)):
        same = min(found[i - low], high - i) if i < high else 0
        while i + same < len(words) and words[same] == words[i + same]:
            same += 1
        found[i] = same
        if i + same > high:
            low, high = i, i + same
    return found


def fragments(words: list[int], boundary: int, octave: int) -> list[tuple[int, int, int]]:
    """(period, start, end) of the octave's periods around the boundary of a tile.

    A period is left out where a shorter one covers the same words, as it then is no run's
    smallest period.
    """
    ahead = min(2 * octave, len(words) - boundary)
    after = common_starts(words[boundary:])
    before = common_starts([*words[:boundary][::-1], -1, *words[:boundary + ahead][::-1]])
    kept = []
    for period in range(1, ahead):
        start = boundary - before[boundary + 1 + ahead - period]
        end = boundary + period + after[period]
        if end - start >= 2 * period and not any(a <= start and end <= b and end - start >= period + other for other, a, b in kept):
            kept.append((period, start, end))
    return [found for found in kept if found[0] >= octave]


def tile_fragments(texts: DataFrame) -> DataFrame:
    """(name, period, start, end) of the fragments in all tiles of the texts (name, text)."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in may_repeat(batches):
            rows, places, parts = [], [], []
            for row, text in enumerate(batch.column(1)):
                words = word_numbers(text.as_py())
                for octave, start, boundary in tiles(words):
                    rows.append(row)
                    places.append((octave, start, boundary))
                    parts.append(words[start:boundary + TIMES * (octave + 1)])
            octaves, starts, boundaries = (pa.array(c, pa.int32()) for c in (zip(*places) if places else [()] * 3))
            yield pa.record_batch([batch.column(0).take(pa.array(rows, pa.int32())), octaves, starts, boundaries, pa.array(parts, pa.list_(pa.int32()))],
                                  names=["name", "octave", "start", "boundary", "words"])

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = [], []
            for row, (octave, start, boundary, words) in enumerate(zip(*(c.to_pylist() for c in batch.columns[1:]))):
                for period, first, last in fragments(words, boundary - start, octave):
                    rows.append(row)
                    found.append((period, start + first, start + last))
            columns = zip(*found) if found else [()] * 3
            yield pa.record_batch([batch.column(0).take(pa.array(rows, pa.int32())), *(pa.array(c, pa.int32()) for c in columns)],
                                  names=["name", "period", "start", "end"])

    return (texts.mapInArrow(cut, "name binary, octave int, start int, boundary int, words array<int>")
            .mapInArrow(solve, "name binary, period int, start int, end int"))


def stitched(found: DataFrame) -> DataFrame:
    """(name, runs): each text's runs, made of the fragments that overlap by a period or more."""
    once = found.groupBy("name", "period", "start").agg(F.max("end").alias("end"))
    by_start = Window.partitionBy("name", "period").orderBy("start")
    reached = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(F.col("start") > reached - F.col("period"), 1).otherwise(0)
    runs = (once.withColumn("opens", opens).withColumn("run", F.sum("opens").over(by_start))
            .groupBy("name", "period", "run").agg(F.min("start").alias("start"), (F.max("end") - F.min("start")).alias("length"))
            .where((F.col("length") >= LEAST) & (F.col("length") >= TIMES * F.col("period"))))
    fields = F.struct(*(F.col(name).cast("bigint").alias(name) for name in ("start", "length", "period")))
    return runs.groupBy("name").agg(F.array_sort(F.collect_list(fields)).alias("runs"))


def without_repeats(words: list[bytes], runs: list[dict[str, int]]) -> bytes:
    """The words joined by spaces; of each run only the first period stays."""
    kept = np.ones(len(words), bool)
    for run in runs:
        kept[run["start"] + run["period"]:run["start"] + run["length"]] = False
    return b" ".join([words[i] for i in np.flatnonzero(kept).tolist()] if runs else words)


def collapse_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, runs, collapsed): the runs of every document, and its words without repetition.

    ``runs`` has start, length and smallest period in words, by start, then period.  A run has at
    least four periods and six words, and no neighbouring word continues it.  Words are what
    ASCII white space separates; ``collapsed`` has them joined by one space, without those that
    some run repeats.  A null text is empty.  Rows are told apart by their text, so repeated keys
    keep their own results.  Only texts that may have runs are joined with them; the others, most
    of an ordinary corpus, stay where they are read.
    """
    body = F.coalesce(F.col(text), F.lit("")).cast("binary")
    texts = docs.select(F.col(key).alias("key"), F.unhex(F.md5(body)).alias("name"), body.alias("text"))
    runs = stored(stitched(tile_fragments(texts.select("name", "text"))), "runs")

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bodies = [without_repeats(body.as_py().split(), found.as_py() or []) for body, found in zip(batch.column(1), batch.column(2))]
            yield pa.record_batch([batch.column(0), batch.column(2), pa.array(bodies, pa.binary())], names=["key", "runs", "collapsed"])

    kind = docs.schema[key].dataType.simpleString()
    shape = f"key {kind}, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed binary"
    joined = texts.mapInArrow(may_repeat, f"key {kind}, name binary, text binary").join(runs, "name", "left")
    plain = texts.select("key", "text", F.lit(None).cast(runs.schema["runs"].dataType).alias("runs"))
    found = (joined.select("key", "text", "runs").mapInArrow(collapse, shape)
             .union(plain.mapInArrow(lambda batches: collapse(may_repeat(batches, False)), shape)))
    return found.select(F.col("key").alias(key), F.coalesce("runs", F.array()).alias("runs"), F.col("collapsed").cast("string").alias("collapsed"))
