"""Pack tokenised documents into sequences by power-of-two decomposition.

A document of n tokens is cut into pieces whose lengths are powers of two, the longest first
and none above the sequence limit.  Each piece is a sequence of its own, and sequences of equal
length form a bucket from which a trainer draws its batches.  So no sequence crosses documents
and none is padded.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lifecart.llm.storage import numbered, stored

#: How the word tokenizer cuts lower-cased text.
WORD_PATTERN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")


def byte_letters() -> dict[int, int]:
    """The letters that stand for bytes in a byte-level vocabulary: printable Latin-1 characters
    for themselves, and those from U+0100 on for the other bytes in order."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in plain]
    return {b: b for b in plain} | {b: 256 + i for i, b in enumerate(others)}


class WordEncoder:
    """Token ids of whole texts; each distinct word is encoded once and then remembered.

    The tokenizer lower-cases, drops white space and never joins words, so a text's ids are its
    words' ids in a row.  ``limit`` bounds how many words are remembered at a time.
    """

    def __init__(self, definition: str, limit: int = 600_000):
        self.model = Tokenizer.from_str(definition).model
        self.letters, self.limit = byte_letters(), limit
        self.words: dict[str, bytes] = {"": b""}
        self.pieces: dict[str, bytes] = {}

    def piece(self, piece: str) -> bytes:
        if piece not in self.pieces:
            letters = piece if piece.isascii() and piece.isprintable() else piece.encode().decode("latin-1").translate(self.letters)
            self.pieces[piece] = b"".join([t.id.to_bytes(4, "little") for t in self.model.tokenize(letters)])
        return self.pieces[piece]

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit numbers."""
        words, known = text.replace("\n", " ").split(" "), self.words
        if len(known) > self.limit:
            known.clear()
            self.pieces.clear()
        for word in {*words}.difference(known):
            small = word.lower() if word.isascii() else "".join(map(str.lower, unicodedata.normalize("NFC", word)))
            known[word] = self.piece(small) if small.isalpha() else b"".join(map(self.piece, WORD_PATTERN.findall(small)))
        return b"".join(map(known.__getitem__, words))


@lru_cache(maxsize=1)
def word_encoder(definition: str) -> WordEncoder:
    """One encoder for all tasks of a worker process."""
    return WordEncoder(definition)


def binary_lengths(n: int, limit: int) -> list[int]:
    """``n`` as a sum of powers of two, the longest first, none above ``limit``."""
    return [limit] * (n // limit) + [1 << b for b in range(limit.bit_length() - 2, -1, -1) if n % limit >> b & 1]


def cut_documents(docs: DataFrame, tokenizer: str, end_id: int = 1, limit: int = 2048,
                  key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece: key, start, length, doc_tokens, ids.

    ``ids`` holds little-endian unsigned 32-bit numbers; ``tokenizer`` is a tokenizer definition
    as JSON text.  ``end_id`` closes every document, so an empty or null text gives one piece
    of one token.  Rows that repeat a key are cut each for itself.
    """
    if limit < 1 or limit & (limit - 1):
        raise ValueError("the limit must be a power of two")
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer)
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(definition.value)
        for whole in batches:
            for at in range(0, len(whole), 1000):
                batch = whole.slice(at, 1000)
                rows, starts, lengths, totals, pieces = [], [], [], [], []
                for row, body in enumerate(batch.column(1)):
                    ids = encoder.encode(body.as_py() or "") + end
                    start = 0
                    for length in binary_lengths(len(ids) // 4, limit):
                        rows.append(row)
                        starts.append(start)
                        lengths.append(length)
                        totals.append(len(ids) // 4)
                        pieces.append(ids[4 * start:4 * (start + length)])
                        start += length
                yield pa.record_batch([batch.column(0).take(pa.array(rows, pa.int32())), pa.array(starts, pa.int64()),
                                       pa.array(lengths, pa.int64()), pa.array(totals, pa.int64()), pa.array(pieces, pa.binary())],
                                      names=[key, "start", "length", "doc_tokens", "ids"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(cut, f"`{key}` {kind}, start bigint, length bigint, doc_tokens bigint, ids binary")


def number_sequences(pieces: DataFrame, key: str = "doc_id") -> DataFrame:
    """Add sequence_id and offset: equal lengths have consecutive ids from 0, the longest first.

    ``offset`` is 0 throughout, as a sequence holds one piece.  ``pieces`` is read twice.
    """
    first = {row["length"]: row["rows"] for row in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("rows")).collect()}
    start, starts = 0, []
    for length in sorted(first, reverse=True):
        starts += [F.lit(length), F.lit(start).cast("long")]
        start += first[length]
    placed = numbered(pieces, ["length"], F.col(key), [key, "start"], "_slot")
    base = F.element_at(F.create_map(*starts), F.col("length")) if starts else F.lit(0).cast("long")
    return placed.withColumns({"sequence_id": (base + F.col("_slot")).cast("long"), "offset": F.lit(0).cast("long")}).drop("_slot")


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 1, limit: int = 2048,
                   key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece with its place: key, start, length, ids_crc32, doc_tokens, sequence_id, offset.

    The checksum stands for the ids, which ``cut_documents`` returns.  An empty table gives no
    rows.
    """
    pieces = cut_documents(docs, tokenizer, end_id, limit, key, text).select(
        key, "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return number_sequences(stored(pieces, "pieces"), key).select(
        key, "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
