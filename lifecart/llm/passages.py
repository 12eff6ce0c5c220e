"""Passages that documents share, found by collinear chaining.

Documents are compared through seeds: hashes of a few words in a row, of which every stretch of
text keeps one at least.  Seeds that two documents share are chained where they follow each
other in both; gaps cost, and a Fenwick tree finds each seed's best predecessor.  The words
along a chain are then aligned, which gives the passage's borders and its similarity.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lifecart.llm.storage import stored

#: Words in a seed, and seeds in a row of which one at least is kept.
SEED_WORDS, WINDOW = 5, 12
SPREAD = np.uint64(0x9E3779B97F4A7C15)
#: Marks an anchor that stands for a whole stretch; the position in the source is below it.
WHOLE = 1 << 31


def word_hashes(text: bytes) -> np.ndarray:
    """One hash per word of a UTF-8 text, A-Z in lower case, split at ASCII white space."""
    words = text.lower().split()
    return np.fromiter(map(crc32, words), np.uint64, len(words))


def sliding(values: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """``best`` of every ``width`` values in a row."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values, have = best(values[:-step], values[step:]), have + step
    return values


def runs_of_words(words: np.ndarray, width: int) -> np.ndarray:
    """One hash for every ``width`` words in a row."""
    grams = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for i in range(width):
        grams = grams * SPREAD + words[i:i + len(grams)]
    return (grams ^ grams >> np.uint64(31)) * SPREAD


def seeds(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, word positions) of a text's seeds, at every place where they stand.

    A seed is kept if it is the least of some ``WINDOW`` in a row; so equal stretches keep equal
    seeds wherever they stand.
    """
    grams = runs_of_words(word_hashes(text), SEED_WORDS)
    if not len(grams):
        return grams, np.empty(0, np.int64)
    width = min(WINDOW, len(grams))
    least = np.pad(sliding(grams, width, np.minimum), width - 1)
    kept = np.flatnonzero(sliding(least, width, np.maximum) == grams)
    return grams[kept], kept


def stretches(text: bytes, shared: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, word positions) of the stretches of ``least`` words to look up as a whole.

    ``shared`` has the places of all seeds that other documents have too, those of crowded seeds
    as -1 - place.  A stretch is looked up if it has a crowded seed, unless it also has a seed of
    its own: then no other document holds it.
    """
    words = word_hashes(text)
    grams, crowded = runs_of_words(words, least), -1 - shared[shared < 0]
    if not len(grams):
        return grams, np.empty(0, np.int64)
    edges = np.zeros(len(grams) + 1, np.int64)
    np.add.at(edges, np.clip(crowded + SEED_WORDS - least, 0, len(grams)), 1)
    np.add.at(edges, np.clip(crowded + 1, 0, len(grams)), -1)
    wanted, small = np.cumsum(edges)[:-1] > 0, runs_of_words(words, SEED_WORDS)
    inside = least - SEED_WORDS - WINDOW + 2
    if inside > 0:
        own = ~np.isin(sliding(small, WINDOW, np.minimum), small[np.where(shared < 0, -1 - shared, shared)])
        own = np.append(0, np.cumsum(own))
        wanted &= own[inside:] == own[:-inside]
    at = np.flatnonzero(wanted)
    return grams[at], at


def seed_table(docs: DataFrame, find: Callable[..., tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """(seed, doc, at, more, again): one row per seed and batch of documents.

    ``docs`` has the key first; ``find`` gets the other columns and returns hashes and places.
    ``doc`` and ``at`` are a seed's first place by key; ``more`` holds its first place in each
    other document of the batch, so a seed that very many documents share reaches the shuffle in
    few rows.  ``again`` has its later places, with the number of their document in the batch.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            whole = whole.take(pa.compute.sort_indices(whole.column(0)))
            for start in range(0, len(whole), 4000):
                batch = whole.slice(start, 4000)
                found = [find(*values) for values in zip(*batch.columns[1:])]
                hashes, at = (np.concatenate(x) for x in zip(*found))
                order = np.argsort(hashes, kind="stable")
                hashes, at = hashes[order].view(np.int64), at[order].astype(np.int32)
                row = np.repeat(np.arange(len(found)), [len(h) for h, _ in found])[order]
                opens = np.diff(hashes, prepend=hashes[:1] - 1) != 0
                fresh = opens | (np.diff(row, prepend=-1) != 0)
                first, number = np.flatnonzero(opens), np.cumsum(fresh)
                number -= np.repeat(number[first], np.diff(np.append(first, len(hashes))))
                doc, bounds = batch.column(0).take(pa.array(row)), np.append(first, len(hashes))

                def lists(rows: np.ndarray, **fields: pa.Array) -> pa.Array:
                    ends = np.append(0, np.cumsum(rows))[bounds]
                    values = pa.StructArray.from_arrays([*fields.values()], [*fields]).filter(pa.array(rows))
                    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)

                rows, places = pa.array(first), pa.array(at)
                yield pa.record_batch([pa.array(hashes[first]), doc.take(rows), places.take(rows), lists(fresh & ~opens, doc=doc, at=places),
                                       lists(~fresh, i=pa.array(number.astype(np.int32)), at=places)], names=["seed", "doc", "at", "more", "again"])

    kind = docs.schema[0].dataType.simpleString()
    return docs.mapInArrow(scan, f"seed bigint, doc {kind}, at int, more array<struct<doc:{kind},at:int>>, again array<struct<i:int,at:int>>")


def shared_places(table: DataFrame) -> DataFrame:
    """(doc, at, first, before, crowded): every place of the seeds that several documents have.

    ``first`` is the seed's first place of all, ``before`` the first one in the document before.
    A seed is crowded if these two may not be all the places to compare with: more than three
    documents have it, or one has it several times.
    """
    whole = Window.partitionBy("seed")
    by_seed = whole.orderBy("doc", "at")
    here = F.struct("doc", "at")
    last = F.when(F.size("more") > 0, F.element_at("more", -1)).otherwise(here)
    linked = table.select("more", "again", here.alias("here"), F.first(here).over(by_seed).alias("first"), F.lag(last).over(by_seed).alias("before"),
                          F.sum(F.size("more") + 1).over(whole).alias("docs"), F.max(F.size("again")).over(whole).alias("repeats"))
    rows = linked.where("docs > 1").select("first", ((F.col("docs") > 3) | (F.col("repeats") > 0)).alias("crowded"), "again",
                                           F.concat(F.array("before"), F.array("here"), "more").alias("row"))
    places = F.concat(F.transform(F.slice("row", 2, F.size("row")), lambda place, i: F.struct(i.alias("i"), place["at"].alias("at"))), "again")
    found = F.transform(places, lambda place: F.struct(F.get("row", place["i"] + 1)["doc"].alias("doc"), place["at"].alias("at"),
                                                       F.get("row", place["i"]).alias("before")))
    return rows.select("first", "crowded", F.explode(found).alias("place")).select("place.*", "first", "crowded")


def shared_seeds(docs: DataFrame, least: int) -> DataFrame:
    """(doc, source, anchors): the seeds that a document shares with an earlier one.

    Each place of a seed is joined to the seed's first place and to the one before it, not to
    all others, so the result grows with the places.  Where that may miss a document, stretches
    of ``least`` words are looked up as well: the first place of such a stretch holds all of it,
    however common its parts are.  An anchor is the word position in the document and, in its
    lower half, the one in the source; a stretch has ``WHOLE`` added.  ``docs`` has the columns
    _key and _text.
    """
    places = stored(shared_places(seed_table(docs, lambda body: seeds(body.as_py() or b""))), "seeds")
    shared = (places.groupBy("doc").agg(F.collect_list(F.expr("IF(crowded, -1 - at, at)")).alias("shared"))
              .where(F.exists("shared", lambda at: at < 0)))
    around = shared.join(docs, F.col("doc") == F.col("_key")).select("_key", "_text", "shared")
    whole = shared_places(seed_table(around, lambda body, at: stretches(body.as_py() or b"", at.values.to_numpy(), least)))

    anchor = F.shiftleft(F.col("at").cast("long"), 32) + F.col("source.at")
    pairs = (places.select("doc", "at", F.explode(F.array_distinct(F.array("first", "before"))).alias("source")).select("doc", "source", anchor.alias("anchor"))
             .union(whole.select("doc", "at", F.col("first").alias("source")).select("doc", "source", anchor + F.lit(WHOLE))))
    return (pairs.where("source.doc < doc").groupBy("doc", F.col("source.doc").alias("source"))
            .agg(F.collect_list("anchor").alias("anchors")).where(f"size(anchors) > 1 OR anchors[0] & {WHOLE} != 0"))


class Fenwick:
    """Largest value, and what it belongs to, among the first so many places."""

    def __init__(self, size: int):
        self.best = [(float("-inf"), -1)] * (size + 1)

    def put(self, place: int, value: float, item: int) -> None:
        place += 1
        while place < len(self.best):
            self.best[place] = max(self.best[place], (value, item))
            place += place & -place

    def upto(self, place: int) -> tuple[float, int]:
        found = self.best[0]
        while place:
            found = max(found, self.best[place])
            place -= place & -place
        return found


def chains(x: np.ndarray, y: np.ndarray, gap: float = 0.1, reach: int = 48) -> list[np.ndarray]:
    """Chains of anchors (x, y), sorted by x: rows (x start, x end, y start), rising in both.

    Anchors on one diagonal with small gaps count as one run.  A run's score is its length and
    the best score of the runs that end before it in both documents, less ``gap`` for each word
    skipped in either.  Every run is in one chain.
    """
    breaks = np.flatnonzero((np.diff(y - x) != 0) | (np.diff(x) > reach)) + 1
    start, end = np.append(0, breaks), np.append(breaks, len(x)) - 1
    runs = np.stack([x[start], x[end], y[start]], 1)
    if len(runs) == 1:
        return [runs]
    x0, x1, y0 = runs.T.tolist()
    y1 = (y[end]).tolist()
    ranks = np.sort(y1)
    tree, waiting, score, before = Fenwick(len(runs)), iter(np.argsort(x1, kind="stable").tolist() + [-1]), [0.0] * len(runs), [-1] * len(runs)
    ready = next(waiting)
    for i in range(len(runs)):
        while ready >= 0 and x1[ready] < x0[i]:
            tree.put(int(np.searchsorted(ranks, y1[ready])), score[ready] + gap * (x1[ready] + y1[ready]), ready)
            ready = next(waiting)
        value, j = tree.upto(int(np.searchsorted(ranks, y0[i])))
        gain = value - gap * (x0[i] + y0[i])
        score[i], before[i] = x1[i] - x0[i] + SEED_WORDS + max(gain, 0.0), j if gain > 0 else -1
    used, found = set(), []
    for i in np.argsort(score)[::-1].tolist():
        chain = []
        while i >= 0 and i not in used:
            used.add(i)
            chain.append(i)
            i = before[i]
        if chain:
            found.append(runs[chain[::-1]])
    return found


def equal_runs(x: np.ndarray, y: np.ndarray, least: int) -> list[np.ndarray]:
    """Chains of one run each that cover all stretches of ``least`` equal words at (x, y).

    Repeated phrases are equal at many distances; of these the runs that reach furthest are taken.
    """
    order = np.lexsort((x, y - x))
    x, y = x[order], y[order]
    opens = np.flatnonzero((np.diff(y - x, prepend=-WHOLE) != 0) | (np.diff(x, prepend=-WHOLE) > least))
    runs = np.stack([x[opens], x[np.append(opens, len(x))[1:] - 1] + least - SEED_WORDS, y[opens]], 1)
    kept, covered, best = [], -SEED_WORDS, None
    for run in runs[np.argsort(runs[:, 0], kind="stable")]:
        if best is not None and run[0] > covered + SEED_WORDS:
            kept.append(best[None])
            covered, best = best[1], None
        if run[1] > covered and (best is None or run[1] > best[1]):
            best = run
    return kept + ([best[None]] if best is not None else [])


def chain_pairs(pairs: DataFrame, least: int) -> DataFrame:
    """(doc, source, runs, start, end): chains that may cover ``least`` words."""
    around = 2 * (WINDOW + SEED_WORDS)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, runs, bounds = [], [], []
            for row, anchors in enumerate(batch.column(2)):
                both = np.sort(anchors.values.to_numpy())
                x, y, whole = both >> 32, both & WHOLE - 1, both & WHOLE != 0
                found = [chain for chain in (chains(x[~whole], y[~whole]) if not whole.all() else [])
                         if chain[-1, 1] - chain[0, 0] + SEED_WORDS + around >= least]
                known = np.concatenate([np.empty((0, 3), np.int64), *found])
                for run in equal_runs(x[whole], y[whole], least):
                    same = known[known[:, 2] - known[:, 0] == run[0, 2] - run[0, 0]]
                    if not ((same[:, 0] <= run[0, 0] + around) & (same[:, 1] >= run[0, 1] - around)).any():
                        found.append(run)
                for chain in found:
                    rows.append(row)
                    runs.append(chain.ravel())
                    bounds.append((int(chain[0, 0]), int(chain[-1, 1]) + SEED_WORDS))
            starts, ends = zip(*bounds) if bounds else ((), ())
            picked = pa.array(rows, pa.int32())
            yield pa.record_batch([batch.column(0).take(picked), batch.column(1).take(picked), pa.array(runs, pa.list_(pa.int64())),
                                   pa.array(starts, pa.int32()), pa.array(ends, pa.int32())],
                                  names=["doc", "source", "runs", "start", "end"])

    kind = pairs.schema["doc"].dataType.simpleString()
    return pairs.mapInArrow(link, f"doc {kind}, source {kind}, runs array<bigint>, start int, end int")


def align(a: np.ndarray, b: np.ndarray, runs: np.ndarray, around: int = 64) -> tuple[np.ndarray, np.ndarray]:
    """(positions in ``b``, matches) for the words of ``a`` from ``around`` before a chain to after.

    Between two runs the alignment changes from one diagonal to the next where most words match.
    Positions before the first word or after the last of ``b`` never match.
    """
    start, end = max(0, int(runs[0, 0]) - around), min(len(a), int(runs[-1, 1]) + SEED_WORDS + around)
    x = np.arange(start, end)
    place = x + (runs[0, 2] - runs[0, 0])

    def equal(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        there = (y >= 0) & (y < len(b))
        return there & (a[x] == b[np.where(there, y, 0)]) if len(b) else there

    for (_, last, _), (first, _, other) in zip(runs, runs[1:]):
        between, shift = np.arange(last, first + 1), other - first
        before, after = equal(between, place[between - start]), equal(between, between + shift)
        gain = np.append(0, np.cumsum(before)) + np.append(np.cumsum(after[::-1])[::-1], 0)
        turn = int(last + gain.argmax()) - start
        place[turn:] = x[turn:] + shift
    return place, equal(x, place)


def similar_stretches(matches: np.ndarray, similarity: float, least: int) -> list[tuple[int, int]]:
    """Separate stretches of ``least`` words or more of which the share ``similarity`` matches.

    Each is the best-scoring stretch where a match counts 1 and a difference as much as makes
    the wanted share come to 0; so no stretch ends in words that do not belong to it.
    """
    found, parts = [], [(0, len(matches))]
    weight = np.where(matches, 1.0, -similarity / (1 - similarity) if similarity < 1 else -np.inf)
    while parts:
        low, high = parts.pop()
        if high - low < least:
            continue
        if matches[low:high].all():
            found.append((low, high))
            continue
        total = np.append(0.0, np.cumsum(weight[low:high]))
        floor = np.minimum.accumulate(total)
        end = int((total - floor).argmax())
        start = int(np.flatnonzero(total[:end + 1] == floor[end])[-1])
        if end - start >= least:
            found.append((low + start, low + end))
        if end > start:
            parts += [(low, low + start), (low + end, high)]
    return sorted(found)


def shared_passages(docs: DataFrame, least: int = 50, similarity: float = 0.8, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Passages that a document shares with one of smaller key.

    Columns: key, start, words (its place in the document, counted in words), source_id,
    source_start, similarity (share of its words that the source has in the same order),
    text_hash (which text the place is in, where rows repeat a key).
    Passages have ``least`` words or more; similar ones count like equal ones.  The document
    with the smallest key that has a passage appears as the source only, so cutting what is
    listed leaves one copy.  A passage that lies inside another one listed is left out.  Passages
    repeated inside one document only do not count; null texts are empty.  Rows that repeat a key
    are compared with other keys only.
    """
    kind = docs.schema[key].dataType.simpleString()
    bodies = docs.select(F.col(key).alias("_key"), F.col(text).cast("binary").alias("_text"))
    found = chain_pairs(shared_seeds(bodies, least), least)
    around = 64

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Leave of the document's text only what lies around the chain."""
        for whole in batches:
            for at in range(0, len(whole), 1000):
                batch = whole.slice(at, 1000)
                parts, firsts = [], []
                for start, end, body in zip(*(batch.column(c).to_pylist() for c in ("start", "end", "_text"))):
                    firsts.append(max(0, start - around))
                    parts.append(b" ".join((body or b"").split()[firsts[-1]:end + around]))
                yield pa.record_batch([*(batch.column(c) for c in ("doc", "source", "runs", "text_hash")), pa.array(firsts, pa.int32()), pa.array(parts, pa.binary())],
                                      names=["doc", "source", "runs", "text_hash", "first", "part"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 1000):
                batch, rows, spans = whole.slice(at, 1000), [], []
                name, hashes = None, np.empty(0, np.uint64)
                sources = batch.column("source").to_pylist()
                for row, (runs, first, part, body) in enumerate(zip(*(batch.column(c) for c in ("runs", "first", "part", "_text")))):
                    if sources[row] != name:
                        name, hashes = sources[row], word_hashes(body.as_py() or b"")
                    first, chain = first.as_py(), runs.values.to_numpy().reshape(-1, 3) - [first.as_py(), first.as_py(), 0]
                    place, matches = align(word_hashes(part.as_py()), hashes, chain, around)
                    begin = max(0, int(chain[0, 0]) - around)
                    for start, end in similar_stretches(matches, similarity, least):
                        rows.append(row)
                        spans.append((first + begin + start, end - start, int(place[start]), float(matches[start:end].mean())))
                columns = zip(*spans) if spans else [()] * 4
                picked = pa.array(rows, pa.int32())
                starts, sizes, places, shares = (pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.float64())))
                yield pa.record_batch([batch.column("doc").take(picked), starts, sizes, batch.column("source").take(picked), places, shares,
                                       batch.column("text_hash").take(picked)], names=[key, "start", "words", "source_id", "source_start", "similarity", "text_hash"])

    parts = found.join(bodies, F.col("doc") == F.col("_key")).withColumn("text_hash", F.xxhash64("_text")).mapInArrow(
        cut, f"doc {kind}, source {kind}, runs array<bigint>, text_hash bigint, first int, part binary")
    verified = parts.join(bodies, F.col("source") == F.col("_key")).mapInArrow(
        compare, f"`{key}` {kind}, start bigint, words bigint, source_id {kind}, source_start bigint, similarity double, text_hash bigint")
    end = F.col("start") + F.col("words")
    earlier = (Window.partitionBy(key, "text_hash").orderBy("start", F.desc("words"), F.desc("similarity"), "source_id", "source_start")
               .rowsBetween(Window.unboundedPreceding, -1))
    return verified.withColumn("_end", F.max(end).over(earlier)).where(F.col("_end").isNull() | (end > F.col("_end"))).drop("_end")


def cut_passages(docs: DataFrame, passages: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without the listed passages; their other columns, of any name, stay as they are.

    Where rows repeat a key, each loses the passages found in its own text.
    """
    names = docs.columns
    free = "_" * (1 + max(map(len, names)))
    spans = (passages.groupBy(F.col(key).alias(f"{free}key"), F.col("text_hash").alias(f"{free}text"))
             .agg(F.collect_set(F.struct("start", (F.col("start") + F.col("words")).alias("end"))).alias(free)))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [body if not spans else without(body or "", [(s["start"], s["end"]) for s in spans])
                     for body, spans in zip(batch.column(text).to_pylist(), batch.column(free).to_pylist())]
            yield pa.record_batch([pa.array(texts, pa.string()) if name == text else batch.column(name) for name in names], names=names)

    same = (F.col(key) == F.col(f"{free}key")) & (F.xxhash64(F.col(text).cast("binary")) == F.col(f"{free}text"))
    return docs.join(spans, same, "left").select(*names, free).mapInArrow(cut, docs.schema)


def without(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without the words of the spans and the white space after each."""
    starts = [m.start() for m in re.finditer(r"[^ \t-\r]+", text)] + [len(text)]
    kept, at = [], 0
    for start, end in sorted(spans):
        if starts[min(end, len(starts) - 1)] > at:
            kept.append(text[at:max(at, starts[start])])
            at = starts[min(end, len(starts) - 1)]
    return "".join([*kept, text[at:]])
