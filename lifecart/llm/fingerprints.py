"""Document fingerprints as Merkle trees over sections, paragraphs and passages.

Equal roots mean equal texts.  Where roots differ, the branches that differ lead to the edits,
and the share of text under equal leaves tells how alike two documents are.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SENTENCE = re.compile(r"[^.!?]*[.!?]+\s*|[^.!?]+")
#: Longer sentences are cut from their start into passages of so many characters.
LONGEST = 48


def passages(paragraph: str) -> list[str]:
    found = []
    for sentence in SENTENCE.findall(paragraph):
        found += [sentence] if len(sentence) <= LONGEST else [sentence[i:i + LONGEST] for i in range(0, len(sentence), LONGEST)]
    return found


def leaf(passage: str) -> int:
    """A 32-bit hash of the passage, followed by its length in the lowest byte."""
    return xxhash.xxh32_intdigest(passage.encode("utf-8", "surrogatepass")) << 8 | len(passage)


def node(children: list[str]) -> str:
    return hashlib.blake2b(",".join(children).encode(), digest_size=8).hexdigest()


class MerkleTree:
    """The tree of one text: sections end at an empty line, paragraphs at a line's end.

    An empty text is one section with one paragraph without leaves.
    """

    def __init__(self, text: str):
        self.paragraphs = [[[leaf(p) for p in passages(line)] for line in section.split("\n")] for section in text.split("\n\n")]
        self.leaves = Counter(x for section in self.paragraphs for line in section for x in line)
        self.size = sum((x & 255) * n for x, n in self.leaves.items())
        self.lines = [["".join(map("%010x".__mod__, line)) for line in section] for section in self.paragraphs]
        self.sections = [node([node([line]) for line in section]) for section in self.lines]
        self.root = node([*self.sections, hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()])

    def __str__(self) -> str:
        """The root, then the leaves of all paragraphs: sections end in ";", paragraphs in "/"."""
        return f"{self.root}:{';'.join(map('/'.join, self.lines))}"

    def likeness(self, other: MerkleTree) -> float:
        """The share of both texts that lies under leaves they have in common, 0 to 1."""
        if self.root == other.root:
            return 1.0
        return 2 * sum((x & 255) * n for x, n in (self.leaves & other.leaves).items()) / max(self.size + other.size, 1)

    def edits(self, other: MerkleTree) -> list[tuple[int, int]]:
        """(section, paragraph) of the paragraphs that ``other`` lacks; equal branches are skipped."""
        if self.root == other.root:
            return []
        known, lines = {*other.sections}, {line for section in other.lines for line in section}
        return [(i, j) for i, name in enumerate(self.sections) if name not in known
                for j, line in enumerate(self.lines[i]) if line not in lines]


def edited(text: str, following: str) -> str:
    """``text`` with its last quarter replaced by as much of the start of ``following``."""
    quarter = len(text) // 4
    return text[:len(text) - quarter] + following[:quarter]


COLUMNS = ("n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
           "near_edited double, near_next double")


def compare(text: str, tree: MerkleTree, following: str, next_tree: MerkleTree) -> tuple:
    new = edited(text, following)
    new_tree = MerkleTree(new)
    return (len(text), hashlib.sha256(new.encode()).hexdigest(), str(tree), str(new_tree),
            tree.likeness(new_tree), tree.likeness(next_tree))


def table(keys: list[pa.Scalar], found: list[tuple], key: str, kind: pa.DataType) -> pa.RecordBatch:
    types = (pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64())
    names = [column.split()[0] for column in COLUMNS.split(", ")]
    columns = zip(*found) if found else [()] * len(types)
    return pa.record_batch([pa.array([k.as_py() for k in keys], kind), *(pa.array(c, t) for c, t in zip(columns, types))], names=[key, *names])


def compare_neighbours(docs: DataFrame, key: str = "doc_id", text: str = "text", parts: int | None = None) -> DataFrame:
    """Each document's fingerprint beside those of an edited copy and of the next document.

    Columns: key, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next.
    The next document is the next by key (equal keys by a hash of the text), after the last the first; its
    start replaces the document's last quarter in the edited copy.  Documents are sorted across
    ``parts`` partitions (default: Spark's shuffle partitions), so each meets its successor
    where it lies; only the first and last of each partition are paired afterwards.  A null text
    is empty; two empty texts are alike.  A single document follows itself.
    """
    kind = docs.schema[key].dataType.simpleString()
    parts = parts or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (docs.select(key, F.coalesce(text, F.lit("")).alias("_text"))
               .repartitionByRange(parts, F.col(key), F.xxhash64("_text")).sortWithinPartitions(F.col(key), F.xxhash64("_text"), F.col("_text")))

    def inside(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for whole in batches:
            for at in range(0, len(whole), 500):
                keys, found = [], []
                for name, body in zip(*whole.slice(at, 500).columns):
                    now = (body.as_py(), MerkleTree(body.as_py()))
                    if last:
                        keys.append(last[0])
                        found.append(compare(*last[1], *now))
                    last = (name, now)
                yield table(keys, found, key, whole.schema.types[0])

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = last = None
        for batch in batches:
            if len(batch):
                first, last = first or batch.slice(0, 1), batch.slice(len(batch) - 1)
        if last:
            part = pa.array([TaskContext.get().partitionId()], pa.int32())
            yield pa.record_batch([part, *last.columns, first.column(1)], names=["part", key, "_text", "first"])

    def across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [compare(a.as_py(), MerkleTree(a.as_py()), b.as_py(), MerkleTree(b.as_py())) for a, b in zip(*batch.columns[1:])]
            yield table(list(batch.column(0)), found, key, batch.schema.types[0])

    edges = ordered.mapInArrow(ends, f"part int, `{key}` {kind}, _text string, first string")
    by_part = Window.orderBy("part")
    start = F.first("first").over(by_part.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    paired = edges.select(key, "_text", F.coalesce(F.lead("first").over(by_part), start).alias("next"))
    shape = f"`{key}` {kind}, {COLUMNS}"
    return ordered.mapInArrow(inside, shape).union(paired.mapInArrow(across, shape))
