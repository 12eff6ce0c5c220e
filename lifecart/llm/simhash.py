"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

A document's fingerprint is 64 majority votes over the hashes of its word shingles; documents
are linked when their fingerprints differ in few bits.  All links are found exactly: a
vantage-point tree splits the space of fingerprints by Hamming distance into shards, and a
fingerprint that lies within the linking distance of a shard's border is sent to both sides.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifecart.llm.components import connected_components
from lifecart.llm.storage import stored

SEED = 42


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of UTF-8 text: A-Z lower-cased, words split at ASCII white space.

    A text of fewer words than ``shingle`` is one shingle; a text without words gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        grams, n = [b" ".join(words)], 1
    else:
        grams, n = map(b" ".join, zip(*(words[i:] for i in range(shingle)))), len(words) - shingle + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, grams, repeat(SEED)), np.uint64, n)
    votes = np.unpackbits(hashes.view(np.uint8).reshape(n, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, bits): each document's fingerprint as a signed 64-bit number; a null text has 0."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.fromiter((fingerprint(t.as_py() or b"", shingle)
                                for t in batch.column(1)), np.uint64, len(batch))
            yield pa.record_batch([batch.column(0), pa.array(bits.view(np.int64))], names=[key, "bits"])

    chosen = docs.select(F.col(key), F.col(text).cast("binary"))
    return chosen.mapInArrow(scan, f"`{key}` {docs.schema[key].dataType.simpleString()}, bits bigint")


def distances(points: np.ndarray, to: np.ndarray | np.uint64) -> np.ndarray:
    return np.bitwise_count(points ^ to)


def divide(points: np.ndarray, reach: int) -> tuple[np.uint64, int] | None:
    """A vantage point and the radius that splits ``points`` most evenly, border copies counted.

    The vantage point is the one farthest from the first point.  None if no radius leaves both
    sides clearly smaller than the whole.
    """
    vantage = points[np.argmax(distances(points, points[0]))]
    upto = np.cumsum(np.bincount(distances(points, vantage), minlength=65 + reach))
    inside, outside = upto[reach:reach + 64], len(points) - upto[:64]
    larger = np.maximum(inside, outside)
    radius = int(np.argmin(larger))
    return (vantage, radius) if larger[radius] < 0.9 * len(points) else None


def grow_tree(sample: np.ndarray, reach: int, leaf: int) -> tuple:
    """Vantage-point tree over a sample: (vantage, radius, inside, outside), or () for a leaf."""
    cut = divide(sample, reach) if len(sample) > leaf else None
    if cut is None:
        return ()
    apart = distances(sample, cut[0])
    return (*cut, grow_tree(sample[apart <= cut[1] + reach], reach, leaf),
            grow_tree(sample[apart > cut[1]], reach, leaf))


def shards_of(points: np.ndarray, tree: tuple, reach: int) -> Iterator[tuple[int, np.ndarray]]:
    """(leaf number, positions of its points).

    If either of two points within ``reach`` of each other lies inside a radius, the other lies
    within radius + ``reach`` by the triangle inequality; so every linked pair meets in a leaf.
    """
    stack = [(tree, np.arange(len(points)), 1)]
    while stack:
        node, rows, name = stack.pop()
        if not node:
            yield name, rows
        elif len(rows):
            apart = distances(points[rows], node[0])
            stack += [(node[2], rows[apart <= node[1] + reach], 2 * name), (node[3], rows[apart > node[1]], 2 * name + 1)]


def local_groups(points: np.ndarray, reach: int, leaf: int = 1024, block: int = 64) -> np.ndarray:
    """For each distinct point the smallest position that it is linked with, directly or not.

    Large sets are split further by vantage points; what is left is compared block by block.
    Groups are merged as links appear, so the links themselves are never held.
    """
    group = np.arange(len(points))
    for _, rows in shards_of(points, grow_tree(points, reach, leaf), reach):
        for at in range(0, len(rows), block):
            near = distances(points[rows[at:]][None, :], points[rows[at:at + block]][:, None]) <= reach
            for i in np.flatnonzero(near.sum(axis=1) > 1):
                found = np.unique(group[rows[at:][near[i]]])
                if len(found) > 1:
                    group[np.isin(group, found)] = found[0]
    return group


def group_near_duplicates(docs: DataFrame, shingle: int = 3, reach: int = 3, key: str = "doc_id",
                          text: str = "text", sample: int = 100_000, shard: int = 32_768) -> DataFrame:
    """(key, fingerprint, component_id): each document's group of near-duplicates.

    ``fingerprint`` is 16 hex digits.  ``component_id`` is the smallest key that can be reached
    through fingerprints that differ in at most ``reach`` bits, the document's own key included.
    Documents that share a fingerprint count once in the search, so thousands of copies cost no
    more than one.  The tree that routes fingerprints is built from at most ``sample`` of them
    (chosen by hash); it only decides where they are compared, never which are.  A null or empty
    text has fingerprint 0 and is linked like any other.  An empty table gives no rows.
    """
    marks = stored(fingerprints(docs, shingle, key, text), "fingerprints")
    distinct = marks.groupBy("bits").agg(F.min(key).alias("first"))
    total = marks.select("bits").distinct().count()
    chosen = marks.select("bits").distinct().orderBy(F.xxhash64("bits"), "bits").limit(sample).toArrow()
    points = chosen.column(0).to_numpy().astype(np.int64).view(np.uint64)
    tree = grow_tree(points, reach, max(64, len(points) * shard // max(total, 1)))

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column(0).to_numpy().view(np.uint64)
            for name, rows in shards_of(found, tree, reach):
                part = batch.take(pa.array(rows))
                yield pa.record_batch([pa.array(np.full(len(rows), name)), *part.columns], names=["shard", "bits", "first"])

    def link(table: pa.Table) -> pa.Table:
        table = table.sort_by("first")
        first = table.column("first").combine_chunks()
        group = local_groups(table.column("bits").to_numpy().view(np.uint64), reach)
        tied = np.flatnonzero(group != np.arange(len(group)))
        return pa.table({"a": first.take(pa.array(tied)), "b": first.take(pa.array(group[tied]))})

    kind = docs.schema[key].dataType.simpleString()
    edges = (distinct.mapInArrow(route, f"shard bigint, bits bigint, first {kind}")
             .groupBy("shard").applyInArrow(link, f"a {kind}, b {kind}"))
    reached = connected_components(edges, "a", "b")
    roots = (distinct.join(reached, F.col("first") == F.col("node"), "left")
             .select("bits", F.coalesce("component", "first").alias("component_id")))
    return marks.join(roots, "bits").select(
        key, F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, groups: DataFrame, key: str = "doc_id") -> DataFrame:
    """The documents of which ``groups`` names the key as the first of its group.

    A repeated key keeps all of its rows.
    """
    first = groups.where(F.col(key) == F.col("component_id")).select(key).distinct()
    return docs.join(first, key, "left_semi").select(*docs.columns)
