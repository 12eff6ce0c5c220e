"""Assign rows to shards by jump consistent hashing, with built-in functions only.

A key always lands in the same shard for a given shard count.  When shards are appended, a key
either stays where it is or moves into one of the new shards, so only the share of rows that
the new shards must hold is moved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lifecart.llm.storage import numbered

#: A draw is a whole number from 1 to this one.
DRAWS = 2**31


def jump_shard(key: Column, shards: int) -> Column:
    """Shard 0 .. ``shards`` - 1 of ``key``.

    From bucket b the key jumps to floor((b + 1) / r), where r in (0, 1] is drawn from the hash
    of the key and b; the last bucket below ``shards`` is its shard.  The draws do not depend on
    the shard count, which makes the assignment consistent.  Every jump goes up by one at least,
    so ``shards`` steps are always enough; steps after the last jump change nothing.  A null key
    hashes like any other value.
    """
    if shards < 1:
        raise ValueError("there must be one shard at least")

    def jump(at: Column) -> Column:
        draw = F.shiftrightunsigned(F.xxhash64(key, at), 33) + 1
        return F.floor((at + 1) * F.lit(float(DRAWS)) / draw).cast("long")

    def step(state: Column, _: Column) -> Column:
        ahead = state["ahead"]
        return F.when(ahead >= shards, state).otherwise(
            F.struct(ahead.alias("shard"), jump(ahead).alias("ahead")))

    start = F.struct(F.lit(0).cast("long").alias("shard"), jump(F.lit(0).cast("long")).alias("ahead"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(shards)), start, step,
                       lambda state: state["shard"].cast("int"))


def shard_documents(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: key, size, text_crc32, law, shard, slot, grown_shard.

    ``size`` is the text's UTF-8 bytes plus 8 for the key; a null text has no bytes and the
    checksum of the empty text.  ``slot`` numbers the rows of a shard from 0 without gaps.
    ``grown_shard`` is the shard with one more shard.  Only the key and the shard count decide,
    so documents with equal texts are spread like any others and no shard turns hot.  Rows that
    repeat a key share its shard and get slots of their own.  An empty table gives no rows.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    placed = docs.select(
        F.col(key).alias("_key"),
        (F.octet_length(body) + F.lit(8)).cast("long").alias("size"),
        F.crc32(body.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        jump_shard(F.col(key), shards).alias("shard"),
        jump_shard(F.col(key), shards + 1).alias("grown_shard"))
    slots = numbered(placed, ["shard"], F.col("_key"), ["_key", "size", "text_crc32"], "slot")
    return slots.select(F.col("_key").alias(key), "size", "text_crc32", "law", "shard",
                        F.col("slot").cast("long").alias("slot"), "grown_shard")
