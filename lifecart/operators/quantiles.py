"""Exact order statistics (value at a given rank) without gathering a column in one task.

Values are encoded as exact integers (days as they are, money in cents:
``value * 10**scale``).  Selection narrows the value range by histogram
passes: each pass counts rows per bucket of the current range (a grouped
count with map-side partial aggregation), the driver finds the bucket that
holds the wanted rank, and the next pass looks only inside that bucket.  A
pass returns at most ``max_buckets`` rows per wanted rank, and the number of
passes is log base ``max_buckets`` of the value range (two to four for days
and money), so neither the driver nor any task ever holds more than a
constant number of rows, however many rows or distinct values there are.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class RankRequest:
    """The value of ``column`` at 1-based ``rank`` of the ascending order, nulls first."""
    name: str
    column: str
    rank: int
    scale: int = 0


def nearest_rank(q: float, n: int) -> int:
    """Position ceil(q * n), at least 1, computed exactly (0.6 * 5 is 3, not 4)."""
    return max(1, math.ceil(Fraction(str(q)) * n))


def _encode(column: str, scale: int):
    c = F.col(column)
    if scale:
        c = c * F.lit(10 ** scale)
    return c.cast("bigint")


def _decode(value: int | None, scale: int):
    if value is None:
        return None
    return Decimal(value).scaleb(-scale) if scale else int(value)


def _prepare(df: DataFrame, columns: Sequence[tuple[str, int]]):
    """Persist the encoded columns and read row count, non-null count, min and max of each."""
    keys = {c: f"_k{i}" for i, c in enumerate(sorted(set(columns)))}
    data = df.select(*[_encode(c, s).alias(k) for (c, s), k in keys.items()]).persist(
        StorageLevel.MEMORY_AND_DISK)
    aggs = [F.count(F.lit(1)).alias("n")]
    for k in keys.values():
        aggs += [F.count(k).alias(f"{k}_nn"), F.min(k).alias(f"{k}_lo"), F.max(k).alias(f"{k}_hi")]
    return data, keys, data.agg(*aggs).first()


def _select(data: DataFrame, keys, stats, requests: Sequence[RankRequest],
            max_buckets: int) -> dict[str, object]:
    n = int(stats["n"])
    out: dict[str, object] = {}
    # pending: request -> [key, low end of the current range, bucket width, rank left]
    pending = {}
    for r in requests:
        k = keys[(r.column, r.scale)]
        nulls = n - int(stats[f"{k}_nn"])
        if n == 0 or r.rank > n or r.rank <= nulls:
            out[r.name] = None
            continue
        lo, hi = int(stats[f"{k}_lo"]), int(stats[f"{k}_hi"])
        width = max(1, -(-(hi - lo + 1) // max_buckets))
        pending[r] = [k, lo, width, r.rank - nulls]
    while pending:
        items = list(pending.items())
        parts = []
        for i, (_, (k, lo, width, _)) in enumerate(items):
            inside = (F.col(k) >= lo) & (F.col(k) < F.lit(lo) + F.lit(width) * max_buckets)
            parts.append(F.when(inside, F.struct(
                F.lit(i).alias("item"),
                F.floor((F.col(k) - F.lit(lo)) / F.lit(width)).cast("bigint").alias("bucket"))))
        hist = (data.select(F.explode(F.array_compact(F.array(*parts))).alias("h"))
                .groupBy("h.item", "h.bucket").agg(F.count(F.lit(1)).alias("rows"))
                .collect())
        counts: dict[int, list[tuple[int, int]]] = {}
        for row in hist:
            counts.setdefault(row["item"], []).append((row["bucket"], row["rows"]))
        for i, (req, state) in enumerate(items):
            k, lo, width, left = state
            for bucket, rows in sorted(counts.get(i, [])):
                if left <= rows:
                    break
                left -= rows
            start = lo + bucket * width
            if width == 1:
                out[req.name] = _decode(start, req.scale)
                del pending[req]
            else:
                pending[req] = [k, start, max(1, -(-width // max_buckets)), left]
    return out


def values_at_ranks(df: DataFrame, requests: Sequence[RankRequest],
                    max_buckets: int = 4096) -> tuple[int, dict[str, object]]:
    """Return (row count, {request name: value}); a rank that falls on a null gives None."""
    data, keys, stats = _prepare(df, [(r.column, r.scale) for r in requests])
    try:
        return int(stats["n"]), _select(data, keys, stats, requests, max_buckets)
    finally:
        data.unpersist()


def nearest_rank_values(df: DataFrame, specs: Sequence[tuple[str, str, float, int]],
                        max_buckets: int = 4096) -> tuple[int, dict[str, object]]:
    """Nearest-rank percentiles: for each (name, column, q, scale) the value at position
    ceil(q * n) of the ascending order with nulls first, n counting every row."""
    data, keys, stats = _prepare(df, [(c, s) for _, c, _, s in specs])
    try:
        n = int(stats["n"])
        wanted = [RankRequest(name, c, nearest_rank(q, n), s) for name, c, q, s in specs]
        return n, _select(data, keys, stats, wanted, max_buckets)
    finally:
        data.unpersist()


def interpolated_percentiles(df: DataFrame, column: str, qs: Sequence[float], scale: int = 0,
                             max_buckets: int = 4096) -> list[float | None]:
    """Percentiles of the non-null values with linear interpolation between neighbouring
    ranks (the rule of Spark's ``percentile`` and ``median``), computed exactly as above."""
    data, keys, stats = _prepare(df, [(column, scale)])
    try:
        k = keys[(column, scale)]
        n, m = int(stats["n"]), int(stats[f"{k}_nn"])
        if m == 0:
            return [None for _ in qs]
        nulls = n - m
        wanted, plan = [], []
        for i, q in enumerate(qs):
            pos = float(q) * (m - 1)
            lower, higher = math.floor(pos), math.ceil(pos)
            wanted += [RankRequest(f"{i}_lo", column, nulls + lower + 1, scale),
                       RankRequest(f"{i}_hi", column, nulls + higher + 1, scale)]
            plan.append((pos, lower, higher))
        got = _select(data, keys, stats, wanted, max_buckets)
        out = []
        for i, (pos, lower, higher) in enumerate(plan):
            a, b = float(got[f"{i}_lo"]), float(got[f"{i}_hi"])
            out.append(a if lower == higher else (higher - pos) * a + (pos - lower) * b)
        return out
    finally:
        data.unpersist()


def _double_bucket(v, lo: float, width: float, max_buckets: int):
    return F.least(F.floor((v - F.lit(lo)) / F.lit(width)), F.lit(max_buckets - 1)).cast("bigint")


def double_percentiles(df: DataFrame, column: str, qs: Sequence[float],
                       max_buckets: int = 4096) -> list[float | None]:
    """Interpolated percentiles (Spark's ``percentile`` rule) of a double column's non-null
    values, exact for any doubles.

    Each pass buckets the current value range and also records every bucket's
    smallest and largest value; the next pass keeps only the rows of the chosen
    bucket (by repeating the earlier bucket tests, so rounding cannot move a row
    between passes) and spreads them over that bucket's own [min, max].  A bucket
    holding one distinct value ends the search; each pass shrinks the range by at
    least ``max_buckets``.
    """
    data = df.select(F.col(column).cast("double").alias("_v")).where(
        F.col("_v").isNotNull()).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        stats = data.agg(F.count(F.lit(1)).alias("m"), F.min("_v").alias("lo"),
                         F.max("_v").alias("hi")).first()
        m = int(stats["m"])
        if m == 0:
            return [None for _ in qs]
        plan, ranks = [], {}
        for i, q in enumerate(qs):
            pos = float(q) * (m - 1)
            lower, higher = math.floor(pos), math.ceil(pos)
            ranks[f"{i}_lo"], ranks[f"{i}_hi"] = lower + 1, higher + 1
            plan.append((pos, lower, higher))
        found: dict[str, float] = {}
        # pending: name -> (earlier bucket tests, range low, range high, rank left)
        pending = {name: ([], float(stats["lo"]), float(stats["hi"]), r) for name, r in ranks.items()}
        v = F.col("_v")
        while pending:
            for name in [k for k, (_, lo, hi, _) in pending.items() if lo == hi]:
                found[name] = pending.pop(name)[1]
            if not pending:
                break
            items = list(pending.items())
            parts = []
            for i, (_, (tests, lo, hi, _)) in enumerate(items):
                keep = F.lit(True)
                for plo, pw, pb in tests:
                    keep = keep & (_double_bucket(v, plo, pw, max_buckets) == pb)
                keep = keep & (v >= lo) & (v <= hi)
                width = (hi - lo) / max_buckets
                parts.append(F.when(keep, F.struct(
                    F.lit(i).alias("item"),
                    _double_bucket(v, lo, width, max_buckets).alias("bucket"), v.alias("v"))))
            hist = (data.select(F.explode(F.array_compact(F.array(*parts))).alias("h"))
                    .groupBy("h.item", "h.bucket")
                    .agg(F.count(F.lit(1)).alias("rows"), F.min("h.v").alias("lo"),
                         F.max("h.v").alias("hi"))
                    .collect())
            counts: dict[int, list] = {}
            for row in hist:
                counts.setdefault(row["item"], []).append(
                    (row["bucket"], row["rows"], row["lo"], row["hi"]))
            for i, (name, (tests, lo, hi, left)) in enumerate(items):
                for bucket, rows, blo, bhi in sorted(counts.get(i, [])):
                    if left <= rows:
                        break
                    left -= rows
                width = (hi - lo) / max_buckets
                pending[name] = (tests + [(lo, width, bucket)], float(blo), float(bhi), left)
        out = []
        for i, (pos, lower, higher) in enumerate(plan):
            a, b = found[f"{i}_lo"], found[f"{i}_hi"]
            out.append(a if lower == higher else (higher - pos) * a + (pos - lower) * b)
        return out
    finally:
        data.unpersist()
