"""Long strings of bytes that stand more than once in a corpus, found with suffix arrays.

A suffix array sorts all places of a text by what follows; equal strings then lie side by side.
One array can't hold a corpus, so places are dealt into groups first: every string of the wanted
length goes where the least hash of its parts points, which is the same wherever it stands.
Groups whose texts are all equal need no sorting, and groups of one text have no repeats.  The
rest are cut out and sorted in two stages: suffixes smaller than their successors directly, all
others by scanning the buckets.  A group of very many texts is dealt again by longer parts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lifecart.llm.passages import sliding
from lifecart.llm.storage import stored

SPREAD = np.uint64(0x9E3779B97F4A7C15)
#: Texts of a group that are sorted together; bytes that one suffix array holds, if groups allow.
CROWD, SORTED = 64, 1 << 17
#: Rows whose texts are hashed at once.
ROWS = 200


def mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    mixed = a * SPREAD
    mixed += b
    mixed ^= mixed >> np.uint64(32)
    return mixed


def regions(data: np.ndarray, ends: np.ndarray, length: int, part: int) -> tuple[np.ndarray, ...]:
    """(least, whole, text, start, windows) of the texts that end at ``ends`` in ``data``.

    A window is a string of ``length`` bytes, a region a row of windows that have the last place
    of the least hash of ``part`` bytes in common; so no two windows of a region are equal.
    ``whole`` is a hash of all bytes under the region.
    """
    if len(data) < length:
        return (np.empty(0, np.uint64),) * 2 + (np.empty(0, np.int64),) * 3
    grams = sliding((data.astype(np.uint64) + np.uint64(1)) * SPREAD, part, mix)
    spread = length - part + 1
    least = sliding(grams, spread, np.minimum)
    begins = np.append(0, ends[:-1])
    edges = np.zeros(len(data) + 1, np.int64)
    fits = ends - begins >= length
    np.add.at(edges, begins[fits], 1)
    np.add.at(edges, ends[fits] - length + 1, -1)
    inside = np.cumsum(edges)[:len(least)] > 0
    opens = np.append(True, (least[1:] != least[:-1]) | ~inside[:-1]) | (grams[spread - 1:] == least)
    opens[begins[fits]] = True
    breaks = np.flatnonzero(opens | ~inside)
    start, windows = breaks[inside[breaks]], np.diff(np.append(breaks, len(least)))[inside[breaks]]
    whole = windows.astype(np.uint64)
    for at in (start, start + windows - 1):
        for offset in (*range(0, length - part, part), length - part):
            whole = mix(whole, grams[at + offset])
    text = np.searchsorted(ends, start, "right")
    return least[start], whole, text, start - begins[text], windows


def find_regions(texts: DataFrame, length: int, part: int) -> DataFrame:
    """(least, whole, row, start, windows) of the texts (row, text)."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for many in batches:
            for first in range(0, len(many), ROWS):
                batch = many.slice(first, ROWS)
                bodies = batch.column(1).to_pylist()
                data, ends = np.frombuffer(b"".join(bodies), np.uint8), np.cumsum([len(body) for body in bodies])
                least, whole, text, start, windows = regions(data, ends, length, part)
                yield pa.record_batch([pa.array(least.view(np.int64)), pa.array(whole.view(np.int64)), batch.column(0).take(pa.array(text)),
                                       pa.array(start), pa.array(windows.astype(np.int32))], names=["least", "whole", "row", "start", "windows"])

    return texts.mapInArrow(scan, f"least bigint, whole bigint, row {texts.schema['row'].dataType.simpleString()}, start bigint, windows int")


def smaller_than_next(data: np.ndarray) -> np.ndarray:
    """For every suffix, whether it sorts before the one that starts a byte later."""
    rises = np.append(data[:-1] < data[1:], False)
    turns = np.append(data[:-1] != data[1:], True)
    places = np.where(turns, np.arange(len(data)), len(data))
    return rises[np.minimum.accumulate(places[::-1])[::-1]]


def suffix_order(data: np.ndarray, depth: int) -> np.ndarray:
    """All places in ``data``, sorted by the ``depth`` bytes that follow at least.

    Suffixes smaller than their successors are sorted directly.  Each other one comes in its
    bucket, the suffixes with the same first byte, in the order in which a scan of the sorted
    suffixes meets its successor.
    """
    smaller = smaller_than_next(data)
    direct = np.flatnonzero(smaller)
    padded = np.append(data, np.zeros(depth, np.uint8))
    strings = np.ndarray(len(data), f"S{depth}", padded, strides=(1,))
    direct = direct[strings[direct].argsort(kind="stable")]
    bounds = np.searchsorted(data[direct], np.arange(257))
    waiting = [[] for _ in range(256)]
    waiting[data[-1]].append(np.array([len(data) - 1]))
    order = []
    for byte in range(256):
        bucket, wave = [], np.concatenate(waiting[byte]) if waiting[byte] else direct[:0]
        while len(wave):
            bucket.append(wave)
            before = wave[wave > 0] - 1
            wave = before[data[before] == byte]
        found = np.concatenate([*bucket, direct[bounds[byte]:bounds[byte + 1]]])
        order.append(found)
        before = found[found > 0] - 1
        before = before[data[before] > byte]
        before = before[np.argsort(data[before], kind="stable")]
        for part in np.split(before, np.flatnonzero(np.diff(data[before])) + 1) if len(before) else ():
            waiting[data[part[0]]].append(part)
    return np.concatenate(order)


def common_prefixes(data: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """How many bytes each place in ``order`` has in common with the next, up to ``most``."""
    padded = np.append(data, np.zeros(most + 8, np.uint8))
    words = np.ndarray(len(data) + most, "<u8", padded, strides=(1,))
    shared, left = np.full(max(0, len(order) - 1), most), np.arange(len(order) - 1)
    for at in range(0, most, 8):
        unlike = words[order[left] + at] ^ words[order[left + 1] + at]
        ended = unlike != 0
        low = unlike[ended]
        shared[left[ended]] = np.minimum(most, at + np.bitwise_count((low & -low) - np.uint64(1)).astype(np.int64) // 8)
        left = left[~ended]
    return shared


def repeated(texts: list[bytes], length: int) -> Iterator[tuple[int, int, int]]:
    """(text, start, windows): rows of windows that stand elsewhere in the texts too."""
    data, sizes = np.frombuffer(b"".join(texts), np.uint8), np.array([len(text) for text in texts])
    begins = np.cumsum(sizes) - sizes
    text = np.repeat(np.arange(len(texts)), sizes)
    fits = np.arange(len(data)) + length <= (begins + sizes)[text]
    order = suffix_order(data, length)
    order = order[fits[order]]
    same = common_prefixes(data, order, length) >= length
    found = np.zeros(len(data) + 1, bool)
    found[order[:-1][same]] = found[order[1:][same]] = True
    opens = found & ~np.append(False, found[:-1])
    closes = found[:-1] & (~found[1:] | opens[1:])
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    yield from zip(text[starts].tolist(), (starts - begins[text[starts]]).tolist(), (ends - starts).tolist())


def sort_groups(pieces: DataFrame, length: int) -> DataFrame:
    """(row, start, windows): what is repeated within the groups of the pieces (least, row, at, text)."""
    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for least, *row in zip(*(column.to_pylist() for column in batch.columns)):
                if size > SORTED and least != last:
                    yield found(rows)
                    rows, size = [], 0
                rows.append(row)
                last, size = least, size + len(row[2])
        if rows:
            yield found(rows)

    def found(rows: list[list]) -> pa.RecordBatch:
        marks = [(rows[text][0], rows[text][1] + start, windows) for text, start, windows in repeated([row[2] for row in rows], length)]
        return pa.RecordBatch.from_pylist([dict(zip(fields.names, mark)) for mark in marks], fields)

    shape = f"row {pieces.schema['row'].dataType.simpleString()}, start bigint, windows int"
    fields = to_arrow_schema(StructType.fromDDL(shape))
    return pieces.repartition("least").sortWithinPartitions("least").mapInArrow(sort, shape)


def cut_out(texts: DataFrame, places: DataFrame, length: int) -> DataFrame:
    """(least, texts, row, at, text): the bytes under each place (least, texts, row, start, windows)."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for many in batches:
            for first in range(0, len(many), ROWS):
                batch = many.slice(first, ROWS)
                rows, found = [], []
                for row, (text, places) in enumerate(zip(*batch.columns[1:])):
                    text = text.as_py()
                    for place in places.as_py():
                        rows.append(row)
                        found.append((place["least"], place["texts"], place["start"], text[place["start"]:place["start"] + place["windows"] - 1 + length]))
                least, crowd, start, parts = zip(*found) if found else [()] * 4
                yield pa.record_batch([pa.array(least, pa.int64()), pa.array(crowd, pa.int64()), batch.column(0).take(pa.array(rows, pa.int32())),
                                       pa.array(start, pa.int64()), pa.array(parts, pa.binary())], names=["least", "texts", "row", "at", "text"])

    listed = places.groupBy("row").agg(F.collect_set(F.struct("least", "texts", "start", "windows")).alias("places"))
    shape = f"least bigint, texts bigint, row {texts.schema['row'].dataType.simpleString()}, at bigint, text binary"
    return texts.join(listed, "row").select("row", "text", "places").mapInArrow(cut, shape)


def repeated_windows(texts: DataFrame, length: int, parts: list[int]) -> DataFrame:
    """(row, start, windows): all strings of ``length`` bytes in the texts (row, text) that stand there more than once.

    Groups are counted into tables of their own, as Spark splits a hot group in a join of two plain
    tables.  The texts pass through one shuffle, in which all unlike groups are cut out; crowded
    groups are then dealt again from these pieces.
    """
    found = find_regions(texts, length, parts[0])
    shared = found.groupBy("least").agg(F.count(F.lit(1)).alias("n"), (F.min("whole") == F.max("whole")).alias("same")).where("n > 1").drop("n")
    places = stored(found.join(stored(shared, "repeated-parts"), "least"), "repeated-places")
    unlike = places.where("NOT same")
    wholes = stored(unlike.groupBy("least", "whole").agg(F.count(F.lit(1)).alias("n"), F.first(F.struct("row", "start", "windows")).alias("place")),
                    "repeated-texts")
    copies = unlike.join(wholes.where("n > 1").select("least", "whole"), ["least", "whole"], "left_semi")
    groups = wholes.groupBy("least").agg(F.count(F.lit(1)).alias("texts"), F.min("n").alias("fewest")).where("fewest = 1")
    single = stored(wholes.join(stored(groups, "repeated-counts"), "least").select("least", "place.*", "texts"), "repeated-groups")
    pieces = stored(cut_out(texts, single, length), "repeated-pieces")
    marks = [places.where("same"), copies, sort_groups(pieces.where(F.col("texts") <= CROWD).drop("texts"), length)]
    crowded = pieces.where(F.col("texts") > CROWD)
    if not crowded.isEmpty():
        again = repeated_windows(crowded.select(F.struct("row", "at").alias("row"), "text"), length, parts[1:])
        marks.append(again.select("row.row", (F.col("row.at") + F.col("start")).alias("start"), "windows"))
    columns = [mark.select("row", "start", "windows") for mark in marks]
    return reduce(DataFrame.union, columns)


def cut_repeats(docs: DataFrame, length: int = 400, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, spans, kept): every document's bytes without those that are repeated.

    A byte is repeated if it lies in a string of ``length`` bytes of its document that also starts
    anywhere else, in the same document or another, overlapping or not.  All copies go, the
    first one too.  ``spans`` has start and end of the separate stretches that went, in bytes of
    the UTF-8 text; ``kept`` has the bytes that are left, which may end inside a character.  A
    null text is empty.  Rows are told apart by key and text; equal rows are copies of each other.
    """
    body = F.coalesce(F.col(text), F.lit("")).cast("binary")
    texts = docs.select(F.struct(F.col(key).alias("key"), F.xxhash64(body).alias("hash")).alias("row"), body.alias("text"))
    parts = [length * 8 // 25 or 1, length * 93 // 100 or 1, length]
    found = repeated_windows(texts, length, parts)
    spans = found.groupBy("row").agg(F.collect_set(F.struct("start", (F.col("start") + F.col("windows") + length - 1).alias("end"))).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, kept = [], []
            for text, listed in zip(*batch.columns[1:]):
                text, at, parts, merged = text.as_py(), 0, [], []
                for start, end in sorted((span["start"], span["end"]) for span in listed.as_py() or ()):
                    if merged and start <= merged[-1]["end"]:
                        merged[-1]["end"] = max(end, merged[-1]["end"])
                    else:
                        merged.append({"start": start, "end": end})
                for span in merged:
                    parts.append(text[at:span["start"]])
                    at = span["end"]
                spans.append(merged)
                kept.append(b"".join([*parts, text[at:]]))
            yield pa.record_batch([batch.column(0), pa.array(spans, batch.schema.field("spans").type), pa.array(kept, pa.binary())], names=["row", "spans", "kept"])

    shape = f"row {texts.schema['row'].dataType.simpleString()}, spans array<struct<start:bigint,end:bigint>>, kept binary"
    return texts.join(spans, "row", "left").select("row", "text", "spans").mapInArrow(cut, shape).select(F.col("row.key").alias(key), "spans", "kept")
