"""Column -> Column builders for the business rules.

Every rule is a Catalyst expression (no Python UDF), so it stays inside
whole-stage code generation.  Thresholds are parameters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_diff(end: ColumnLike, start: ColumnLike) -> Column:
    """Calendar-day difference end - start (time of day ignored, null-propagating)."""
    return F.datediff(F.to_date(col(end)), F.to_date(col(start)))


def later_flag(a: ColumnLike, b: ColumnLike) -> Column:
    """1 if a > b, 0 if not, null if either is null."""
    a, b = col(a), col(b)
    return F.when(a.isNull() | b.isNull(), F.lit(None).cast("int")).when(a > b, 1).otherwise(0)


def delayed_flag(delivered: ColumnLike, estimated: ColumnLike, grain: str = "timestamp") -> Column:
    """Delivery later than estimated.  ``grain='timestamp'`` compares full times (so a
    same-day late delivery counts); ``grain='date'`` compares calendar dates."""
    if grain == "date":
        return later_flag(F.to_date(col(delivered)), F.to_date(col(estimated)))
    return later_flag(delivered, estimated)


def low_score_flag(score: ColumnLike, threshold: int = 2) -> Column:
    """1 if score <= threshold, 0 if higher, null without a score."""
    s = col(score)
    return F.when(s.isNull(), F.lit(None).cast("int")).when(s <= threshold, 1).otherwise(0)


def delay_bucket(is_delayed: ColumnLike, delay_days: ColumnLike) -> Column:
    """on_time / delay_1_3 (same-day late included) / delay_4_7 / delay_8_14 / delay_15_plus."""
    d, days = col(is_delayed), col(delay_days)
    return (F.when(d == 0, "on_time")
            .when(d == 1, F.when(days <= 3, "delay_1_3").when(days <= 7, "delay_4_7")
                  .when(days <= 14, "delay_8_14").otherwise("delay_15_plus")))


DELAY_BUCKETS: tuple[str, ...] = ("on_time", "delay_1_3", "delay_4_7", "delay_8_14", "delay_15_plus")


def lifecycle_stage(recency_days: ColumnLike, order_count: ColumnLike, new_days: int = 30,
                    active_days: int = 90, risk_days: int = 180) -> Column:
    r, n = col(recency_days), col(order_count)
    return (F.when((r <= new_days) & (n == 1), "new_customer").when(r <= active_days, "active_customer")
            .when(r <= risk_days, "at_risk").otherwise("churned"))


def value_segment(total_payment: ColumnLike, p20: ColumnLike, p80: ColumnLike) -> Column:
    """high_value at or above p80, mid_value at or above p20, else (null included) low_value."""
    t = col(total_payment)
    return F.when(t >= col(p80), "high_value").when(t >= col(p20), "mid_value").otherwise("low_value")


def recency_score(recency: ColumnLike, p20, p40, p60, p80) -> Column:
    r = col(recency)
    return (F.when(r <= col(p20), 5).when(r <= col(p40), 4).when(r <= col(p60), 3)
            .when(r <= col(p80), 2).otherwise(1))


def frequency_score(order_count: ColumnLike) -> Column:
    n = col(order_count)
    return (F.when(n == 1, 1).when(n == 2, 2).when(n.between(3, 4), 3).when(n.between(5, 9), 4)
            .otherwise(5))


def monetary_score(total: ColumnLike, p20, p40, p60, p80) -> Column:
    t = col(total)
    return (F.when(t <= col(p20), 1).when(t <= col(p40), 2).when(t <= col(p60), 3)
            .when(t <= col(p80), 4).otherwise(5))


def largest_first(amount: str, name: str) -> Column:
    """Least for the largest amount; ties go to the smallest name, null first, and null amounts last."""
    return F.struct(F.col(amount).isNull().alias("none"), (-F.col(amount)).alias("less"), name)


def position_in(c: ColumnLike, values: Sequence[str]) -> Column:
    """1-based position of c in a fixed list (0 when absent) - a custom sort order."""
    return F.array_position(F.array(*[F.lit(v) for v in values]), col(c)).cast("int")


def lookup(c: ColumnLike, mapping: dict) -> Column:
    """Value map as a literal map expression (no join)."""
    pairs = []
    for k, v in mapping.items():
        pairs.extend([F.lit(k), F.lit(v)])
    return F.create_map(*pairs)[col(c)]


def first_match(rules: Sequence[tuple[Column, object]], default=None) -> Column:
    """Rule cascade: the value of the first true condition, else ``default``."""
    expr = None
    for cond, value in rules:
        v = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(cond, v) if expr is None else expr.when(cond, v)
    if default is not None:
        expr = expr.otherwise(default if isinstance(default, Column) else F.lit(default))
    return expr


_EXACT = "decimal(24,4)"


def exact_ratio(num: ColumnLike, den: ColumnLike, digits: int, factor: int = 1) -> Column:
    """round(factor * num / den, digits) in exact decimal arithmetic (14 decimals before
    rounding, half away from zero), as double; null when den is 0 or null."""
    n = col(num).cast(_EXACT)
    if factor != 1:
        n = n * F.lit(factor)
    q = F.try_divide(n, col(den).cast(_EXACT))
    return F.round(q, digits).cast("double")


def pct(num: ColumnLike, den: ColumnLike, digits: int = 2) -> Column:
    """100 * num / den rounded half away from zero."""
    return exact_ratio(num, den, digits, factor=100)


def mean_exact(c: ColumnLike, digits: int) -> Column:
    """Aggregate: mean of non-null values rounded in exact decimal arithmetic (double result)."""
    v = col(c)
    return exact_ratio(F.sum(v.cast(_EXACT)), F.count(v), digits)


def money(c: Column) -> Column:
    """Round to cents, typed decimal(20,2)."""
    return F.round(c, 2).cast("decimal(20,2)")


def has_text(c: ColumnLike) -> Column:
    """Not null and contains a character other than space."""
    v = col(c)
    return v.isNotNull() & (F.length(F.trim(v)) > 0)
