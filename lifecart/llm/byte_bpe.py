"""Byte-level BPE: encode texts to token ids and decode ids to bytes.

Texts are cut into words, and each distinct word is counted over the whole corpus.  The words
that recur are encoded once, after one shuffle of distinct words, and their ids are joined back
at the places where they stand.  A word too rare for that table is encoded where it is found,
which moves less data than sending its places to a table and back.
"""

from __future__ import annotations

import base64
import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifecart.llm.storage import stored

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Unicode white space, as the split pattern understands it.
SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
#: A word with the white space character before it, or the white space that is left over.  The
#: split pattern never has a match across these borders.
WORD = re.compile(f"[{SPACE}]?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])")


def read_ranks(lines: list[bytes]) -> dict[bytes, int]:
    """Token bytes and ids from the lines of a rank file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(None, lines))}


def encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def count_words(docs: DataFrame, text: str, batch_words: int = 400_000) -> DataFrame:
    """(word, times) over all documents; each task adds up its own words before the shuffle."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for body in batch.column(0):
                seen.update(WORD.findall(body.as_py() or ""))
                if len(seen) > batch_words:
                    yield table(seen)
                    seen.clear()
        yield table(seen)

    def table(seen: Counter) -> pa.RecordBatch:
        return pa.record_batch([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], names=["word", "times"])

    return (docs.select(text).mapInArrow(count, "word string, times bigint")
            .groupBy("word").agg(F.sum("times").alias("times")))


def recurring_words(words: DataFrame, most: int) -> DataFrame:
    """The words that occur oftener than some count, the lowest that leaves ``most`` at most."""
    sizes = {row["times"]: row["words"] for row in
             words.groupBy(F.least("times", F.lit(100_000)).alias("times")).agg(F.count(F.lit(1)).alias("words")).collect()}
    kept, cut = 0, None
    for times in sorted(sizes, reverse=True):
        if kept + sizes[times] > most:
            break
        kept, cut = kept + sizes[times], times
    return words.where(F.lit(False) if cut is None else F.col("times") >= cut)


def encode_words(words: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """(word, ids) for distinct words."""
    shared = words.sparkSession.sparkContext.broadcast(ranks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoding(shared.value)
        for batch in batches:
            ids = [coder.encode_ordinary(word) for word in batch.column(0).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(ids, pa.list_(pa.int32()))], names=["word", "ids"])

    return words.select("word").mapInArrow(encode, "word string, ids array<int>")


def encode_documents(docs: DataFrame, ranks: dict[bytes, int], key: str = "doc_id", text: str = "text",
                     table_words: int = 100_000) -> DataFrame:
    """(key, ids): every document's token ids, without special tokens.

    ``table_words`` bounds the table of recurring words, which every task receives.  A null or
    empty text has no ids.  Rows that repeat a key are encoded each for itself.
    """
    context = docs.sparkSession.sparkContext
    frequent = encode_words(recurring_words(stored(count_words(docs, text), "words"), table_words), ranks).toArrow()
    table, shared = context.broadcast(frequent), context.broadcast(ranks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, frequent = encoding(shared.value), table.value.column("ids").combine_chunks()
        places = dict(zip(table.value.column("word").to_pylist(), range(len(frequent))))
        known, ids = places.copy(), frequent
        for whole in batches:
            for at in range(0, len(whole), 400):
                batch = whole.slice(at, 400)
                words = [WORD.findall(body.as_py() or "") for body in batch.column(1)]
                flat = list(chain.from_iterable(words))
                if rare := {*flat}.difference(known):
                    known.update(zip(rare, range(len(ids), len(ids) + len(rare))))
                    ids = pa.concat_arrays([ids, pa.array([coder.encode_ordinary(word) for word in rare], ids.type)])
                joined = ids.take(pa.array(np.fromiter(map(known.__getitem__, flat), np.int32, len(flat))))
                ends = joined.offsets.to_numpy()[np.cumsum([0, *map(len, words)])]
                yield pa.record_batch([batch.column(0), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), joined.values)], names=[key, "ids"])
                if len(known) > 2 * table_words:
                    known, ids = places.copy(), frequent

    return docs.select(key, text).mapInArrow(encode, f"`{key}` {docs.schema[key].dataType.simpleString()}, ids array<int>")


def decode_documents(encoded: DataFrame, ranks: dict[bytes, int], ids: str = "ids", into: str = "bytes") -> DataFrame:
    """Add the bytes that ``ids`` stand for, by a join with the table of token bytes.

    The table is the vocabulary, which does not grow with the data.  No ids give no bytes.
    """
    names = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        names[rank] = token
    shared = encoded.sparkSession.sparkContext.broadcast(pa.array(names, pa.binary()))
    place = encoded.columns.index(ids)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 400):
                batch = whole.slice(at, 400)
                lists = batch.column(place)
                tokens = shared.value.take(lists.flatten())
                starts = np.frombuffer(tokens.buffers()[1], np.int32, len(tokens) + 1, 4 * tokens.offset)
                ends = starts[np.cumsum([0, *lists.value_lengths().fill_null(0).to_pylist()])]
                texts = pa.Array.from_buffers(pa.binary(), len(batch), [None, pa.py_buffer(ends.tobytes()), tokens.buffers()[2]])
                yield pa.record_batch([*batch.columns, texts], names=[*batch.schema.names, into])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(decode, f"{schema}, `{into}` binary")


def round_trip(docs: DataFrame, ranks: dict[bytes, int], key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: key, n_tokens, and checksums of its ids and of the decoded bytes."""
    decoded = decode_documents(encode_documents(docs, ranks, key, text), ranks)
    return decoded.select(
        key, F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"))
