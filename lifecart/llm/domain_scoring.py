"""Cross-entropy difference: how much more a text resembles a target corpus than the background.

Two bigram models share one vocabulary and differ only in what they have counted: the target
documents, or all of them.  Each word's loss under both is compared.  Counts are exact.  A
document's own words are left out of both models, so none scores well for being in the target.

Documents are handled in blocks of a few megabytes.  A block sends each of its distinct words
and word pairs ("grams", known by 64-bit hashes) once, cut into slices of the range of hashes.
Whoever holds a slice adds up the counts of all blocks and sends each block the sums that it
asked for.  So lists of documents are never shuffled, and a word in every document costs no more
than one number per block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifecart.llm.storage import stored

#: Bytes of text in a block (a longer text is a block of its own), and grams in a slice.
BLOCK_BYTES, SLICE_GRAMS = 8_000_000, 1_000_000
#: Weight of a word's own share of the corpus against the counts of the pairs that it ends.
PRIOR = 8.0
SPREAD = np.uint64(0x9E3779B97F4A7C15)


def packed(values: np.ndarray) -> bytes:
    return zstandard.compress(values.tobytes())


def unpacked(data: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), kind)


def coded_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(words in each text, codes, hashes): all words in order, as places in the list of hashes.

    Words are split at ASCII white space, A-Z in lower case.  Code 0, the empty word, stands
    before the first word of each text that has any.
    """
    parts = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = pc.list_flatten(parts)
    real = pc.not_equal(words, "")
    sizes = np.bincount(pc.list_parent_indices(parts).filter(real).to_numpy(), minlength=len(texts))
    found = words.filter(real).dictionary_encode()
    starts = (np.cumsum(sizes) - sizes)[sizes > 0]
    hashes = [xxhash.xxh3_64_intdigest(word) for word in ["", *found.dictionary.to_pylist()]]
    return sizes, np.insert(found.indices.to_numpy() + 1, starts, 0).astype(np.int32), np.array(hashes, np.uint64)


def grams(codes: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(sorted hashes of the distinct grams, each one's place before sorting, each word's pair).

    Unsorted, the words come first, by code, and then the pairs.  Hashes of words are odd.
    """
    ends = np.flatnonzero(codes)
    pairs, pair = np.unique(codes[ends - 1].astype(np.int64) * len(hashes) + codes[ends], return_inverse=True)
    before, word = np.divmod(pairs, len(hashes))
    mixed = hashes[before] * SPREAD + hashes[word]
    mixed = (mixed ^ mixed >> np.uint64(31)) * SPREAD
    both = np.concatenate([hashes | np.uint64(1), mixed & ~np.uint64(1)])
    order = np.argsort(both)
    return both[order], order, pair


def text_blocks(docs: DataFrame) -> DataFrame:
    """(block, keys, sizes, codes, hashes, grams, words) of documents with the columns key and text.

    ``sizes`` has the words of each text; ``grams`` and ``words`` are the block's counts, and
    ``words`` has the empty word before each text too.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            texts = pc.fill_null(batch.column(1), "")
            piece = np.cumsum(pc.binary_length(texts).to_numpy().astype(np.int64)) // BLOCK_BYTES
            starts = np.flatnonzero(np.diff(piece, prepend=-1))
            for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(batch)]):
                sizes, codes, hashes = coded_words(texts.slice(start, end - start))
                lists = [pa.ListArray.from_arrays(pa.array([0, end - start], pa.int32()), values)
                         for values in (batch.column(0).slice(start, end - start), pa.array(sizes.astype(np.int32)))]
                yield pa.record_batch([pa.array([block]), *lists, pa.array([packed(codes)]), pa.array([packed(hashes)]),
                                       pa.array([len(grams(codes, hashes)[0])]), pa.array([len(codes)])],
                                      names=["block", "keys", "sizes", "codes", "hashes", "grams", "words"])
                block += 1

    kind = docs.schema[0].dataType.simpleString()
    return docs.mapInArrow(scan, f"block bigint, keys array<{kind}>, sizes array<int>, codes binary, hashes binary, grams bigint, words bigint")


def target_marks(blocks: DataFrame, target: DataFrame) -> DataFrame:
    """(block, marks, target_words): one bit for each text of a block, set for targets.

    ``target`` has the column key.  Only keys are shuffled for this, and a bit a document is so
    little that Spark can mostly send all marks to the blocks instead of moving those.
    """
    def mark(group: pa.Table) -> pa.Table:
        bits, words = np.zeros(pc.max(group["at"]).as_py() + 1, bool), group["words"].to_numpy()
        bits[group["at"].to_numpy()] = True
        return pa.table({"block": group["block"].slice(0, 1), "marks": [np.packbits(bits).tobytes()], "target_words": [int((words + (words > 0)).sum())]})

    texts = blocks.select("block", F.posexplode(F.arrays_zip("keys", "sizes")).alias("at", "text"))
    texts = texts.select("block", "at", F.col("text.keys").alias("key"), F.col("text.sizes").cast("bigint").alias("words"))
    return texts.join(target, "key", "left_semi").groupBy("block").applyInArrow(mark, "block bigint, marks binary, target_words bigint")


def marked(marks: bytes | None, texts: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(marks or b"\0", np.uint8), count=texts).astype(bool)


def gram_slices(blocks: DataFrame, slices: int) -> DataFrame:
    """(slice, block, hashes, target, total): a block's grams of one slice and their counts in it."""
    bounds = np.arange(slices, dtype=np.uint64) * np.uint64((2**64 - 1) // slices)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, marks, sizes, codes, hashes in zip(*batch.columns):
                codes, hashes = unpacked(codes.as_py(), np.int32), unpacked(hashes.as_py(), np.uint64)
                found, order, pair = grams(codes, hashes)
                sizes = sizes.values.to_numpy()
                target = np.repeat(marked(marks.as_py(), len(sizes)), sizes + (sizes > 0))
                counts = []
                for chosen in (target, np.ones_like(target)):
                    words = np.bincount(codes[chosen], minlength=len(hashes))
                    pairs = np.bincount(pair[chosen[codes > 0]], minlength=len(found) - len(hashes))
                    counts.append(np.concatenate([words, pairs])[order].astype(np.int32))
                edges = np.append(np.searchsorted(found, bounds), len(found))
                parts = [(i, slice(a, b)) for i, (a, b) in enumerate(zip(edges, edges[1:])) if b > a]
                yield pa.record_batch(
                    [pa.array([i for i, _ in parts], pa.int32()), pa.array([block.as_py()] * len(parts), pa.int64()),
                     pa.array([packed(np.diff(found[part], prepend=np.uint64(0))) for _, part in parts], pa.binary()),
                     *(pa.array([packed(count[part]) for _, part in parts], pa.binary()) for count in counts)],
                    names=["slice", "block", "hashes", "target", "total"])

    return blocks.select("block", "marks", "sizes", "codes", "hashes").mapInArrow(
        cut, "slice int, block bigint, hashes binary, target binary, total binary")


def added_up(group: pa.Table) -> pa.Table:
    """The counts of one slice over all blocks, for each block those of its own grams."""
    hashes = [np.cumsum(unpacked(data, np.uint64), dtype=np.uint64) for data in group["hashes"].to_pylist()]
    known, place = np.unique(np.concatenate(hashes), return_inverse=True)
    edges = np.cumsum([len(part) for part in hashes])[:-1]
    sums = []
    for name in ("target", "total"):
        counts = np.concatenate([unpacked(data, np.int32) for data in group[name].to_pylist()])
        sums.append([packed(part) for part in np.split(np.bincount(place, counts).astype(np.int64)[place], edges)])
    words = [int((known & np.uint64(1)).sum())] + [0] * (len(hashes) - 1)
    return pa.table({"slice": group["slice"], "block": group["block"], "target": pa.array(sums[0], pa.binary()),
                     "total": pa.array(sums[1], pa.binary()), "words": pa.array(words, pa.int64())})


def mean_losses(codes: np.ndarray, pair: np.ndarray, seen: np.ndarray, own: np.ndarray, total: int, words: int) -> np.ndarray:
    """Each text's mean loss in bits per word under one model that has not counted the text.

    ``seen`` has the model's counts of the block's words and then of its pairs; ``own`` tells
    whose words are among them, ``total`` and ``words`` the size of the corpus and vocabulary.
    """
    text, ends = np.cumsum(codes == 0) - 1, np.flatnonzero(codes)

    def others(gram: np.ndarray, row: np.ndarray, counts: np.ndarray) -> np.ndarray:
        _, place, times = np.unique(gram.astype(np.int64) * len(own) + row, return_inverse=True, return_counts=True)
        return counts[gram] - times[place] * own[row]

    names = int(codes.max()) + 1
    word, row = others(codes, text, seen[:names]), text[ends]
    left = total - np.bincount(text) * own
    share = (word[ends] + 0.5) / (left[row] + 0.5 * words)
    chance = (others(pair, row, seen[names:]) + PRIOR * share) / (word[ends - 1] + PRIOR)
    return np.bincount(row, -np.log2(chance)) / np.bincount(row)


def score_domain(docs: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_words, target_loss, background_loss, score): losses in bits per word.

    ``target`` names the keys of the target documents; the background is all documents.  Neither
    model counts the document that it scores.  ``score`` is the target's loss less the
    background's: the lower, the closer to the target.  A text without words has 0 in every
    column; a null text is such a text.  Rows that repeat a key are scored each by itself.
    """
    blocks = stored(text_blocks(docs.select(key, text)), "word-blocks")
    marks = stored(target_marks(blocks, target.select(F.col(key).alias("key"))), "target-marks")
    blocks = blocks.join(marks, "block", "left")
    size = blocks.agg(*(F.coalesce(F.sum(name), F.lit(0)) for name in ("grams", "target_words", "words"))).first()
    sums = stored(gram_slices(blocks, size[0] // SLICE_GRAMS + 1).groupBy("slice").applyInArrow(
        added_up, "slice int, block bigint, target binary, total binary, words bigint"), "gram-counts")
    words = sums.agg(F.coalesce(F.sum("words"), F.lit(0))).first()[0]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, marks, sizes, codes, hashes, parts in zip(*batch.columns):
                codes, sizes = unpacked(codes.as_py(), np.int32), sizes.values.to_numpy()
                losses = np.zeros((2, len(sizes)))
                if len(codes):
                    _, order, pair = grams(codes, unpacked(hashes.as_py(), np.uint64))
                    own = marked(marks.as_py(), len(sizes))[sizes > 0]
                    for model, (name, mine) in enumerate((("target", own), ("total", np.ones_like(own)))):
                        seen = np.empty(len(order), np.int64)
                        seen[order] = np.concatenate([unpacked(part[name].as_py(), np.int64) for part in parts])
                        losses[model, sizes > 0] = mean_losses(codes, pair, seen, mine, size[model + 1], words)
                yield pa.record_batch([keys.values, pa.array(sizes.astype(np.int64)), *map(pa.array, (*losses, losses[0] - losses[1]))],
                                      names=[key, "n_words", "target_loss", "background_loss", "score"])

    answers = sums.groupBy("block").agg(F.array_sort(F.collect_list(F.struct("slice", "target", "total"))).alias("parts"))
    kind = docs.schema[key].dataType.simpleString()
    return (blocks.join(answers, "block").select("keys", "marks", "sizes", "codes", "hashes", "parts")
            .mapInArrow(score, f"`{key}` {kind}, n_words bigint, target_loss double, background_loss double, score double"))
