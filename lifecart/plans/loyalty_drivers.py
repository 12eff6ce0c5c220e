"""Does good service bring first-time buyers back?

People who get their order late may also be those who buy bulky goods or live far away.  So two
logistic models of a second purchase within 90 days are compared on the same delivered first
orders.  The first knows what was ordered, by whom and when; the second also knows how the order
went.  If service matters, the second fits better than chance allows, and its odds ratios say how
much each thing counts, all else being equal.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifecart.functions.stats import chi2_sf
from lifecart.operators.glm import LogitFit, fit_logistic
from lifecart.operators.quantiles import double_percentiles
from lifecart.plans.repeat import rate_groups


@dataclass(frozen=True)
class Effect:
    """Something that may bring people back; ``step`` says what one unit more of it means."""

    name: str
    step: str
    value: str


#: Known when the order is placed.
ORDER = (
    Effect("basket_value", "twice the amount paid", "log2(greatest(1, coalesce(double(payment_amount), 0)))"),
    Effect("basket_size", "twice as many items", "log2(greatest(1, coalesce(item_count, 0)))"),
    Effect("shipping_share", "ten more percent of the goods' price for shipping", "10 * shipping"),
    Effect("pay_later", "twice as many installments", "log2(greatest(1, coalesce(max_installments, 0)))"),
    Effect("weekend", "ordered on Saturday or Sunday", "int(weekday(first_purchase_datetime) >= 5)"),
)
#: Known once the order has arrived.
SERVICE = (
    Effect("late", "arrived later than promised", "is_delayed"),
    Effect("stars_missing", "one star less in the review", "coalesce(5 - review_score, 0)"),
    Effect("unrated", "no review", "int(review_score IS NULL)"),
    Effect("wrote", "wrote a comment", "coalesce(has_review_comment, 0)"),
)
#: Compared within these groups only: where people live, what they buy, the season.
WITHIN = ("region", "category_group", "season")


def repeat_features(frame: DataFrame) -> DataFrame:
    """First orders with the groups of the rate table and every effect as a number.

    An unknown shipping share counts as the median one, so that it pulls the effect to neither side.
    """
    share = F.try_divide(F.col("freight_amount").cast("double"), F.col("item_amount").cast("double"))
    (median,) = double_percentiles(frame.select(share.alias("share")), "share", (0.5,))
    known = rate_groups(frame).withColumn("shipping", F.coalesce(share, F.lit(median).cast("double")))
    return known.withColumns({effect.name: F.expr(effect.value).cast("double") for effect in ORDER + SERVICE} | {
        "region": F.coalesce("customer_state", F.lit("unknown")),
        "season": F.concat_ws("-", F.year("first_purchase_datetime"), F.quarter("first_purchase_datetime"))}).drop("shipping")


def compare_models(features: DataFrame) -> tuple[LogitFit, LogitFit]:
    """The fits without and with service, both on the orders whose delivery is known."""
    known = features.where("late IS NOT NULL").select("repeat_90d", *WITHIN, *(e.name for e in ORDER + SERVICE))
    known.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        order, service = ([effect.name for effect in group] for group in (ORDER, SERVICE))
        return tuple(fit_logistic(known, "repeat_90d", names, WITHIN, "HC1", skip_constant=True) for names in (order, order + service))
    finally:
        known.unpersist()


def service_matters(without: LogitFit, with_service: LogitFit) -> tuple[float, int, float]:
    """(gain, added terms, chance): how likely the better fit of the larger model would be by luck."""
    gain, added = 2 * (with_service.loglik - without.loglik), len(with_service.terms) - len(without.terms)
    return gain, added, chi2_sf(gain, added) if added else 1.0


def driver_table(spark: SparkSession, fits: tuple[LogitFit, LogitFit]) -> DataFrame:
    """One row per effect, and one for service as a whole.

    ``before_service`` is the odds ratio as long as nobody asks how the order went; the others are
    those of the full model.  The row "service" has no ratio, its p-value is that of the comparison.
    """
    alone, full = ({row["term"]: row for row in fit.rows()} for fit in fits)
    rows = []
    for group, effects in (("order", ORDER), ("service", SERVICE)):
        for effect in effects:
            if effect.name in full:
                found = full[effect.name]
                rows.append((group, effect.name, effect.step, alone.get(effect.name, {}).get("odds_ratio"),
                             *(found[field] for field in ("odds_ratio", "ci_low", "ci_high", "p_value")), fits[1].n_obs))
    rows.append(("comparison", "service", "all of service together", None, None, None, None, service_matters(*fits)[2], fits[1].n_obs))
    return spark.createDataFrame(rows, "known_from string, effect string, step string, before_service double, odds_ratio double, "
                                       "ci_low double, ci_high double, p_value double, orders bigint")


def odds_ratio_plot(drivers: DataFrame) -> DataFrame:
    """The bars of a plot on a logarithmic axis, strongest effect first.

    ``reading`` is what the interval allows to say: it holds 1, lies above or lies below.
    """
    reading = F.when(F.col("ci_low") > 1, "brings people back").when(F.col("ci_high") < 1, "keeps people away").otherwise("can't tell")
    strength = F.abs(F.log("odds_ratio")) / math.log(2)
    return (drivers.where("odds_ratio IS NOT NULL")
            .select("effect", "step", "odds_ratio", "ci_low", "ci_high", reading.alias("reading"), strength.alias("doublings"))
            .orderBy(F.desc("doublings"), "effect"))
