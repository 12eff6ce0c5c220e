"""Text quality by a generalised additive model with pairwise interactions.

Each feature of a text has a lookup table over its bins, and so have the strongest pairs of
features.  The tables are learned by boosting: shallow trees on one feature or one pair at a
time, in turn.  A score is the sum of the entries that a text's bins select.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = ("characters", "words", "word_length", "distinct_words", "repeated_words", "letters", "capitals",
            "digits", "marks", "bare_marks", "distinct_lines", "marked_words", "line_words")

#: The class of each UTF-8 byte: 0 space, 1 small letter or part of a wide character, 2 capital,
#: 3 digit, 4 mark.
CLASSES = np.array([0 if b <= 32 or b == 127 else 1 if b > 127 or chr(b).islower() else 2 if chr(b).isupper()
                    else 3 if chr(b).isdigit() else 4 for b in range(256)], np.uint8)


def describe(text: bytes) -> tuple[float, ...]:
    """The features of a whole UTF-8 text; shares of nothing are 0."""
    words, lines = text.split(), text.splitlines()
    n, size = max(len(words), 1), max(len(text), 1)
    _, small, capital, digit, mark = np.bincount(CLASSES[np.frombuffer(text, np.uint8)], minlength=5).tolist()
    ends = b"".join([w[-1:] for w in words])
    return (np.log1p(len(text)), np.log1p(len(words)), sum(map(len, words)) / n, len({*words}) / n,
            sum(map(bytes.__eq__, words, words[1:])) / n, (small + capital) / size, capital / max(small + capital, 1),
            digit / size, mark / size, sum(map(words.count, (b"|", b"-", b"*", b"#"))) / n,
            len({*lines}) / max(len(lines), 1), int((CLASSES[np.frombuffer(ends, np.uint8)] == 4).sum()) / n,
            np.log1p(n / max(len(lines), 1)))


class AdditiveModel:
    """Lookup tables for features and pairs of features, on the log-odds scale."""

    def __init__(self, bins: int = 32, rounds: int = 150, rate: float = 0.1, pairs: int = 6, shrink: float = 2.0):
        self.bins, self.rounds, self.rate, self.most_pairs, self.shrink = bins, rounds, rate, pairs, shrink

    def binned(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(edges, x[:, i], side="right") for i, edges in enumerate(self.edges)])

    def fit(self, x: np.ndarray, y: np.ndarray) -> AdditiveModel:
        """Learn from features ``x`` and labels 0 or 1; without rows every score is one half."""
        steps = np.linspace(0, 1, self.bins + 1)[1:-1]
        self.edges = [np.unique(np.quantile(x[:, i], steps)) if len(x) else np.empty(0) for i in range(x.shape[1])]
        self.base = float(np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5)))
        self.tables, self.pairs = np.zeros((x.shape[1], self.bins + 1)), {}
        at, score = self.binned(x), np.full(len(y), self.base)
        for _ in range(self.rounds):
            for i, table in enumerate(self.tables):
                tree = self.line_tree(*self.slopes(at[i], score, y, self.bins + 1))
                table += tree
                score += tree[at[i]]
        coarse = at * 8 // (self.bins + 1)
        cells = {(i, j): coarse[i] * 8 + coarse[j] for i, j in combinations(range(len(at)), 2)}
        gain = {pair: np.abs(self.square_tree(*self.slopes(cell, score, y, 64))[cell]).sum() for pair, cell in cells.items()}
        self.pairs = {pair: np.zeros(64) for pair in sorted(gain, key=gain.get, reverse=True)[:self.most_pairs]}
        for _ in range(self.rounds // 2):
            for pair, table in self.pairs.items():
                tree = self.square_tree(*self.slopes(cells[pair], score, y, 64))
                table += tree
                score += tree[cells[pair]]
        return self

    @staticmethod
    def slopes(cell: np.ndarray, score: np.ndarray, y: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-score))
        return np.bincount(cell, y - p, size), np.bincount(cell, p * (1 - p), size)

    def line_tree(self, g: np.ndarray, h: np.ndarray) -> np.ndarray:
        """A tree of two levels over ordered bins: the best cut, then the best cut of each side."""
        def cut(a: int, b: int) -> int:
            left_g, left_h = np.cumsum(g[a:b])[:-1], np.cumsum(h[a:b])[:-1]
            right_g, right_h = g[a:b].sum() - left_g, h[a:b].sum() - left_h
            gain = left_g**2 / (left_h + self.shrink) + right_g**2 / (right_h + self.shrink)
            return a + 1 + int(gain.argmax()) if b - a > 1 else b

        middle, tree = cut(0, len(g)), np.zeros(len(g))
        for a, b in ((0, middle), (middle, len(g))):
            inner = cut(a, b)
            for c, d in ((a, inner), (inner, b)):
                tree[c:d] = self.rate * g[c:d].sum() / (h[c:d].sum() + self.shrink)
        return tree

    def square_tree(self, g: np.ndarray, h: np.ndarray) -> np.ndarray:
        """A tree that cuts a square of 8 by 8 cells once each way, where the four parts gain most."""
        def parts(x: np.ndarray) -> np.ndarray:
            low = x.reshape(8, 8).cumsum(0).cumsum(1)
            a, rows, columns = low[:-1, :-1], low[:-1, -1:], low[-1:, :-1]
            return np.stack([a, rows - a, columns - a, low[-1, -1] - rows - columns + a])

        value = parts(g) / (parts(h) + self.shrink)
        i, j = np.unravel_index((value * parts(g)).sum(0).argmax(), (7, 7))
        tree = np.empty((8, 8))
        for part, area in enumerate(((slice(i + 1), slice(j + 1)), (slice(i + 1), slice(j + 1, 8)),
                                     (slice(i + 1, 8), slice(j + 1)), (slice(i + 1, 8), slice(j + 1, 8)))):
            tree[area] = self.rate * value[part, i, j]
        return tree.ravel()

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        at = self.binned(x)
        total = self.base + sum(table[row] for table, row in zip(self.tables, at))
        coarse = at * 8 // (self.bins + 1)
        for (i, j), table in self.pairs.items():
            total = total + table[coarse[i] * 8 + coarse[j]]
        return 1 / (1 + np.exp(-total))


def features(docs: DataFrame, key: str = "doc_id", text: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """(key, *keep, features array<double>); a null text counts as empty."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [describe(body.as_py() or b"") for body in batch.column(0)]
            yield pa.record_batch([*batch.columns[1:], pa.array(found, pa.list_(pa.float64()))], names=[key, *keep, "features"])

    shape = "".join(f"`{c}` {docs.schema[c].dataType.simpleString()}, " for c in (key, *keep))
    return docs.select(F.col(text).cast("binary"), key, *keep).mapInArrow(scan, f"{shape}features array<double>")


def held_out(key: str | Column) -> Column:
    """A quarter of all keys, never learned from: crc32 of the key as text leaves 2 over 4."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", key: str = "doc_id", text: str = "text",
          rows: int = 20_000) -> AdditiveModel:
    """Fit the model on at most ``rows`` labelled documents, chosen by hash, none held out.

    Labels that are null are ignored.  The chosen labels are few enough to send to every task,
    so the documents are not shuffled.
    """
    chosen = (labels.where(F.col(label).isin(0, 1) & ~held_out(key)).select(key, F.col(label).cast("int").alias("_label"))
              .orderBy(F.xxhash64(key), key, "_label").limit(rows))
    seen = features(docs.select(key, text).join(F.broadcast(chosen), key), key, text, ("_label",)).toPandas()
    seen = seen.sort_values([key, "_label"])
    x = np.array(seen["features"].tolist(), np.float64).reshape(len(seen), len(FEATURES))
    return AdditiveModel().fit(x, seen["_label"].to_numpy(np.float64))


def score_documents(docs: DataFrame, model: AdditiveModel, accept: float = 0.7, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, held_out, score, predicted): predicted is 1 if the score reaches ``accept``.

    Only the text decides a score.  Null and empty texts get the score of an empty text; rows
    that repeat a key are scored each for itself.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array([describe(body.as_py() or b"") for body in batch.column(1)], np.float64).reshape(len(batch), len(FEATURES))
            yield pa.record_batch([batch.column(0), pa.array(shared.value.score(x), pa.float64())], names=[key, "score"])

    scored = docs.select(key, F.col(text).cast("binary")).mapInArrow(score, f"`{key}` {docs.schema[key].dataType.simpleString()}, score double")
    return scored.select(key, held_out(key).alias("held_out"), "score", (F.col("score") >= accept).cast("int").alias("predicted"))


def keep_accepted(docs: DataFrame, model: AdditiveModel, accept: float = 0.7, text: str = "text") -> DataFrame:
    """The documents whose score reaches ``accept``, with all their columns."""
    shared, place = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index(text)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bodies = batch.column(place).cast(pa.binary())
            x = np.array([describe(body.as_py() or b"") for body in bodies], np.float64).reshape(len(batch), len(FEATURES))
            yield batch.filter(pa.array(shared.value.score(x) >= accept))

    return docs.mapInArrow(keep, docs.schema)
