"""Runnable jobs: one function per report, each taking (spark, data_dir).

``data_dir`` is the folder holding the raw tables as ``<table>.parquet``.
Jobs that must persist results (private/public outputs, versioned targets,
stream state) write under the shared work folder (``lifecart.output.dir`` or
``spark.checkpoint.dir``), see :mod:`lifecart.sinks.outputs`.
"""

from __future__ import annotations

import hashlib
import os
from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifecart.plans import campaign as camp
from lifecart.plans import catalog as cat
from lifecart.plans import cohort as coh
from lifecart.plans import delivery as dlv
from lifecart.plans import experiment as exp
from lifecart.plans import incremental as inc
from lifecart.plans import insights, logistics
from lifecart.plans import loyalty
from lifecart.plans import loyalty_drivers as drivers
from lifecart.plans import orders as ords
from lifecart.plans import pipeline
from lifecart.plans import quality as dq
from lifecart.plans import reports as rep
from lifecart.plans import repeat as rpt
from lifecart.plans import segments as seg
from lifecart.plans import validation as val
from lifecart.plans.customers import FEATURE_COLUMNS
from lifecart.plans.sellers import seller_performance
from lifecart.plans.shop import Shop, StoredShop
from lifecart.sinks import outputs
from lifecart.sources import tables as src
from lifecart.sources.schemas import TABLE_NAMES
from lifecart.streaming import streams


def _state_dir(spark: SparkSession, data_dir: str, name: str) -> str:
    """Per-data-set folder for targets and stream checkpoints under the work folder."""
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return os.path.join(outputs.work_dir(spark), "state", tag, name)


class _Study:
    """Shop plus the study-level frames several reports share."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.shop = Shop(spark, data_dir)
        self.spark = spark

    @property
    def value_tiers(self) -> DataFrame:
        s = self.shop
        return seg.value_lifecycle(s.base_money, s.money_thresholds)

    @property
    def delivery_sample(self) -> DataFrame:
        s = self.shop
        return dlv.delivery_sample(s.order_mart, self.value_tiers)

    @property
    def cohort(self) -> DataFrame:
        return coh.cohort_retention(self.shop.person_orders, self.shop.dates)

    def first_frame(self, mature_only: bool = True) -> DataFrame:
        s = self.shop
        return rpt.first_order_frame(s.person_orders, s.dates, s.order_mart, 90, mature_only)

    @property
    def targets(self) -> DataFrame:
        return camp.campaign_targets(self.shop.segments)


class _StoredStudy(_Study):
    """For reports that share many frames: the orders are put together and stored once."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.shop = StoredShop(spark, data_dir)
        self.spark = spark

    @property
    def value_tiers(self) -> DataFrame:
        return self.shop.segments


# ---------------------------------------------------------------- loading and quality
def load_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return src.load_raw_tables(spark, data_dir, _state_dir(spark, data_dir, "raw"))


def schema_contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return src.schema_contract_check(spark, data_dir)


def review_dedup_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the de-duplicated reviews and the audit of dropped rows; return the kept rows."""
    raw = Shop(spark, data_dir).raw_reviews
    folder = _state_dir(spark, data_dir, "reviews")
    outputs.write_table(ords.dropped_reviews(raw), os.path.join(folder, "review_dedup_audit"))
    return outputs.write_table(ords.dedup_reviews(raw), os.path.join(folder, "order_reviews_dedup"))


def review_dedup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return ords.dropped_reviews(Shop(spark, data_dir).raw_reviews)


def _tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    s = Shop(spark, data_dir)
    return {n: s.table(n) for n in TABLE_NAMES}


def dq_key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return dq.key_uniqueness(t["shop_orders"], t["products"], t["sellers"], t["customers"],
                             t["order_reviews"])


def dq_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return dq.null_profile(_tables(spark, data_dir))


def dq_value_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return dq.value_distribution(t["shop_orders"], t["order_payments"], t["order_reviews"])


def dq_time_inversions(spark: SparkSession, data_dir: str) -> DataFrame:
    return dq.time_inversions(Shop(spark, data_dir).orders)


def dq_value_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return dq.value_ranges(t["order_items"], t["order_payments"], t["products"])


def dq_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return dq.orphans(t["shop_orders"], t["customers"], t["order_items"], t["order_payments"],
                      t["order_reviews"], t["products"], t["category_translation"])


def dq_multiplicity_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return dq.multiplicity_histograms(t["order_items"], t["order_payments"], t["order_reviews"])


def dq_multi_review_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return dq.multi_review_orders(Shop(spark, data_dir).raw_reviews)


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return dq.quality_report(spark, _tables(spark, data_dir))


# ---------------------------------------------------------------- order grain
def order_item_agg(spark: SparkSession, data_dir: str) -> DataFrame:
    return Shop(spark, data_dir).item_agg.drop("category_prices")


def order_payment_agg(spark: SparkSession, data_dir: str) -> DataFrame:
    return Shop(spark, data_dir).payment_agg.drop("type_payments")


def order_review_agg(spark: SparkSession, data_dir: str) -> DataFrame:
    return Shop(spark, data_dir).review_agg


def order_mart(spark: SparkSession, data_dir: str, collation: str | None = None) -> DataFrame:
    """One row per order; ``collation`` (e.g. UNICODE_CI_AI) makes spellings equal in joins and groups."""
    return Shop(spark, data_dir, collation=collation).order_mart


def order_delivery_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return Shop(spark, data_dir).delivery_metrics


def analysis_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return Shop(spark, data_dir).dates


def order_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ords.status_counts(Shop(spark, data_dir).orders)


def monthly_delivered_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Shop(spark, data_dir)
    return ords.monthly_delivered_revenue(s.orders, s.payment_agg)


def incremental_order_mart_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge current order facts into the versioned target left by earlier runs."""
    s = Shop(spark, data_dir)
    return inc.incremental_merge(spark, s.orders, s.customers,
                                 _state_dir(spark, data_dir, "order_facts"))


# ---------------------------------------------------------------- customers
def customer_base_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return Shop(spark, data_dir).base_features


def customer_favorite_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return Shop(spark, data_dir).favorite_category.drop("_share_exact")


def customer_favorite_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return Shop(spark, data_dir).favorite_payment


def customer_experience_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return Shop(spark, data_dir).experience


def customer_features(spark: SparkSession, data_dir: str, collation: str | None = None) -> DataFrame:
    """One row per person; ``collation`` as for :func:`order_mart`."""
    return Shop(spark, data_dir, collation=collation).features.select(*FEATURE_COLUMNS)


def quantile_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    return Shop(spark, data_dir).money_thresholds


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Shop(spark, data_dir)
    return seg.rfm_scores(s.base_money, s.money_thresholds)


def value_lifecycle_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return _Study(spark, data_dir).value_tiers


def behavior_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Shop(spark, data_dir)
    return seg.behavior_segment(s.stored_features, s.thresholds)


def experience_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return seg.experience_segment(Shop(spark, data_dir).experience)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the segment table, check the counts add up, and return it."""
    s = Shop(spark, data_dir)
    out = outputs.write_private(s.segments.select(*seg.SEGMENT_COLUMNS), "customer_segments")
    n, persons = out.agg(F.count(F.lit(1)), F.countDistinct("customer_unique_id")).first()
    dist = seg.segment_distribution(out).groupBy("dimension").agg(F.sum("customer_count").alias("n"))
    if n != persons or dist.where(F.col("n") != n).limit(1).count():
        raise ValueError("segment counts do not add up to the customer count")
    return out


def segment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return seg.segment_distribution(Shop(spark, data_dir).segments)


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.segment_summary(Shop(spark, data_dir).segments)


def segment_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Shop(spark, data_dir)
    return rep.segment_dashboard(rep.segment_summary(s.segments), s.stored_features)


def customer_overview_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Shop(spark, data_dir)
    return rep.overview_metrics(s.stored_features, s.segments, s.orders)


def one_time_vs_repeat(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.one_time_vs_repeat(Shop(spark, data_dir).features)


def payment_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.payment_histogram(Shop(spark, data_dir).base_money)


def high_value_churned_list(spark: SparkSession, data_dir: str) -> DataFrame:
    out = rep.high_value_churned_list(Shop(spark, data_dir).segments)
    return outputs.write_private(out, "high_value_churned_list")


def high_value_churned_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.high_value_churned_profile(
        rep.high_value_churned_list(Shop(spark, data_dir).segments))


def approx_monthly_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Shop(spark, data_dir)
    return rep.approx_monthly_active(s.orders, s.customers)


def approx_payment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.approx_payment_quantiles(Shop(spark, data_dir).payments)


# ---------------------------------------------------------------- cohorts
def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cohort table, check month-0 rates and the observation window, return it."""
    st = _Study(spark, data_dir)
    out = outputs.write_private(st.cohort, "cohort_retention")
    bad = out.crossJoin(F.broadcast(st.shop.dates)).agg(
        F.count_if((F.col("month_index") == 0) & (F.col("retention_rate") != 1)).alias("m0"),
        F.count_if(F.col("activity_month") > F.col("last_full_month")).alias("late")).first()
    if bad["m0"] or bad["late"]:
        raise ValueError(f"cohort table failed its checks: {bad.asDict()}")
    return out


def mature_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return coh.mature_retention(_Study(spark, data_dir).cohort)


def cohort_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return coh.cohort_matrix(_Study(spark, data_dir).cohort)


def cohort_export(spark: SparkSession, data_dir: str) -> DataFrame:
    out = coh.cohort_export(_Study(spark, data_dir).cohort)
    return outputs.write_public(out, "cohort_export", rep.PUBLIC_ORDER["cohort_export"])


def m1_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return coh.m1_trend(_Study(spark, data_dir).cohort)


def cohort_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    st = _Study(spark, data_dir)
    return coh.cohort_reconciliation(st.cohort, st.shop.person_orders, st.shop.dates)


# ---------------------------------------------------------------- delivery
def delivery_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return _Study(spark, data_dir).delivery_sample


def delivery_core_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return dlv.core_comparison(_Study(spark, data_dir).delivery_sample)


def delivery_by_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    return dlv.by_bucket(_Study(spark, data_dir).delivery_sample)


def delivery_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return dlv.by_state(_Study(spark, data_dir).delivery_sample)


def delivery_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return dlv.by_category(_Study(spark, data_dir).delivery_sample)


def top_category_delay_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return dlv.top_category_delay(_Study(spark, data_dir).delivery_sample)


def delivery_high_value_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return dlv.high_value_comparison(_Study(spark, data_dir).delivery_sample)


def delivery_contingency(spark: SparkSession, data_dir: str) -> DataFrame:
    return dlv.contingency(_Study(spark, data_dir).delivery_sample)


def delivery_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    return dlv.chi_square(spark, _Study(spark, data_dir).delivery_sample)


def delivery_rank_sum_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return dlv.rank_sum_test(spark, _Study(spark, data_dir).delivery_sample)


def delivery_logit_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return dlv.logit_model(spark, _Study(spark, data_dir).delivery_sample)


def delivery_statistics_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return dlv.statistics_summary(spark, _Study(spark, data_dir).delivery_sample)


def delivery_two_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    out = dlv.two_grain(_Study(spark, data_dir).delivery_sample)
    return outputs.write_public(out, "delivery_two_grain", rep.PUBLIC_ORDER["delivery_two_grain"])


def category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    out = dlv.category_performance(Shop(spark, data_dir).order_mart)
    return outputs.write_public(out, "category_performance", rep.PUBLIC_ORDER["category_performance"])


# ---------------------------------------------------------------- repeat purchase
def first_order_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    frame = _Study(spark, data_dir).first_frame()
    chk = rpt.sample_checks(frame).first()
    if chk["rows"] != chk["persons"] or chk["bad_labels"] or chk["negative_gaps"]:
        raise ValueError(f"first-order sample failed its checks: {chk.asDict()}")
    return rpt.first_order_sample(frame)


def repeat_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return drivers.repeat_features(_Study(spark, data_dir).first_frame())


def repeat_segment_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return rpt.segment_rates(rpt.rate_groups(_Study(spark, data_dir).first_frame()))


def segment_rate_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return rpt.segment_rate_reconciliation(repeat_segment_rates(spark, data_dir))


def repeat_driver_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """What brings first-time buyers back: odds ratios without and with knowledge of the service."""
    return drivers.driver_table(spark, drivers.compare_models(repeat_features(spark, data_dir)))


def odds_ratio_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return drivers.odds_ratio_plot(repeat_driver_models(spark, data_dir))


def repeat_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return rpt.repeat_overview(_Study(spark, data_dir).first_frame())


# ---------------------------------------------------------------- experiments
def _arms(st: _Study) -> DataFrame:
    return exp.hash_split(st.shop.person_orders)


def ab_hash_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return _arms(_Study(spark, data_dir))


def ab_balance_table(spark: SparkSession, data_dir: str) -> DataFrame:
    st = _Study(spark, data_dir)
    return exp.balance_table(_arms(st), st.shop.base_money, st.shop.experience)


def ab_sample_size(spark: SparkSession, data_dir: str) -> DataFrame:
    rate = rpt.observed_repeat_rate(_Study(spark, data_dir).first_frame()).first()["rate"]
    return exp.sample_size(spark, float(rate or 0.0))


def _conversions(st: _Study) -> DataFrame:
    firsts = rpt.first_orders(st.shop.person_orders, st.shop.dates)
    return exp.conversion_frame(firsts, _arms(st))


def ab_two_proportion_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return exp.two_proportion_test(spark, _conversions(_Study(spark, data_dir)))


def cmh_repeat_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return exp.cmh_test(spark, _conversions(_Study(spark, data_dir)))


def kaplan_meier_second_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    st = _Study(spark, data_dir)
    return exp.kaplan_meier(rpt.first_orders(st.shop.person_orders, st.shop.dates))


def log_rank_second_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Does the time to a second purchase differ between the two hash arms?"""
    st = _Study(spark, data_dir)
    return exp.log_rank_test(spark, rpt.first_orders(st.shop.person_orders, st.shop.dates),
                             _arms(st))


# ---------------------------------------------------------------- campaigns
def campaign_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the customer-level campaign list to the private folder after its checks."""
    st = _Study(spark, data_dir)
    targets = st.targets.select(*camp.TARGET_COLUMNS)
    out = outputs.write_private(targets, "campaign_targets")
    chk = camp.campaign_checks(out, st.shop.base_money).first()
    if chk["rows"] != chk["persons"] or chk["ghosts"]:
        raise ValueError(f"campaign list failed its checks: {chk.asDict()}")
    return out


def campaign_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    st = _Study(spark, data_dir)
    return outputs.write_private(camp.campaign_schedule(st.targets, st.shop.dates),
                                 "campaign_schedule")


def campaign_delta_export(spark: SparkSession, data_dir: str, cutoff: datetime | None = None) -> DataFrame:
    """Changes of the campaign list since ``cutoff``, by default 30 days before the analysis date.

    The earlier list is made from the orders delivered and the reviews written until then.  The
    changes go to the private folder once they are shown to lead from that list to today's.
    """
    now = Shop(spark, data_dir)
    if cutoff is None:
        cutoff = datetime.combine(now.dates.first()["analysis_date"] - timedelta(days=30), time())
    then = Shop(spark, data_dir, {
        "shop_orders": now.orders.where(F.col("order_delivered_customer_date") < F.lit(cutoff).cast("timestamp_ntz")),
        "order_reviews": now.raw_reviews.where(F.col("review_creation_date") < F.lit(cutoff).cast("timestamp_ntz"))})
    # lines and payments of the earlier orders are the same, only their reviews are fewer
    then.order_facts = ords.with_reviews(now.order_facts.where(F.col("delivered_datetime") < F.lit(cutoff).cast("timestamp_ntz")),
                                         then.review_agg)
    earlier, current = (outputs.write_private(camp.reasons(shop.segments), "campaign_reasons") for shop in (then, now))
    changes = outputs.write_private(camp.campaign_changes(earlier, current), "campaign_changes")
    if not camp.campaign_changes(camp.with_changes(earlier, changes), current).isEmpty():
        raise ValueError("the earlier campaign list and its changes don't give the current one")
    return changes


def campaign_sample_per_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    return camp.sample_per_rule(_Study(spark, data_dir).targets)


def campaign_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    out = camp.campaign_summary(_Study(spark, data_dir).targets)
    return outputs.write_public(out, "campaign_summary", rep.PUBLIC_ORDER["campaign_summary"])


# ---------------------------------------------------------------- assortment, complaints and supply
def category_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of categories that the same people buy, with their lift."""
    return insights.category_affinity(Shop(spark, data_dir).category_spend)


def low_score_review_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of review comments with how often they come with one or two stars."""
    return insights.low_score_terms(Shop(spark, data_dir).reviews)


def local_seller_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city, the delivered orders and how many of them a seller of the same city served."""
    s = Shop(spark, data_dir)
    return insights.local_supply(s.orders, s.customers, s.items, s.table("sellers"))


# ---------------------------------------------------------------- reconciliation
def mart_grain_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    st = _StoredStudy(spark, data_dir)
    return val.mart_grain_checks(st.shop, st.targets)


def amount_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Shop(spark, data_dir)
    return val.amount_reconciliation(s.item_agg, s.payment_agg, s.items, s.payments)


def feature_mart_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Shop(spark, data_dir)
    return val.feature_mart_reconciliation(s.base_money, s.person_orders, s.payments, s.dates)


def _public_outputs(st: _Study) -> dict[str, DataFrame]:
    s = st.shop
    summary = rep.segment_summary(s.segments)
    return {
        "segment_dashboard": rep.segment_dashboard(summary, s.features),
        "cohort_export": coh.cohort_export(st.cohort),
        "delivery_two_grain": dlv.two_grain(st.delivery_sample),
        "category_performance": dlv.category_performance(s.order_mart),
        "campaign_summary": camp.campaign_summary(st.targets),
        "customer_overview_metrics": rep.overview_metrics(s.features, s.segments, s.orders),
    }


def dashboard_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    st = _StoredStudy(spark, data_dir)
    pub = _public_outputs(st)
    return val.dashboard_reconciliation(pub["segment_dashboard"], pub["customer_overview_metrics"],
                                        seg.segment_distribution(st.shop.segments))


def public_export_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every public aggregate for identifier columns; write those that pass."""
    pub = _public_outputs(_StoredStudy(spark, data_dir))
    report = val.public_export_guard(spark, pub)
    for name, df in pub.items():
        if not outputs.id_columns(df):
            outputs.write_public(df, name, rep.PUBLIC_ORDER[name])
    return report


def cross_engine_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures from the marts against the same figures from the raw tables."""
    st = _Study(spark, data_dir)
    s = st.shop
    return val.headline_reconciliation(s.order_mart, s.base_money, st.delivery_sample, st.cohort,
                                       s.orders, s.customers, s.payments, s.raw_reviews)


def mart_value_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rates within range, unique cohort cells, a complete delivery sample, well-formed ids."""
    st = _StoredStudy(spark, data_dir)
    return val.mart_value_checks(st.shop.features, st.cohort, st.delivery_sample,
                                 st.shop.delivery_metrics, st.targets)


# ---------------------------------------------------------------- sellers
def seller_delivery_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Shop(spark, data_dir)
    return seller_performance(s.orders, s.table("order_items"), s.review_agg, s.table("sellers"))


# ---------------------------------------------------------------- logistics
def delivery_delay_by_seller_state_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Shop(spark, data_dir)
    return logistics.delay_by_route(s.orders, s.items, s.table("sellers"), s.customers)


def delay_by_seller_handover(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Shop(spark, data_dir)
    return logistics.delay_by_handover(s.orders, s.items, s.review_agg)


def customer_distance_to_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Shop(spark, data_dir)
    return logistics.seller_distances(s.orders, s.items, s.customers, s.table("sellers"),
                                      s.table("geolocation"), s.review_agg)


# ---------------------------------------------------------------- loyalty
def cohort_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    st = _Study(spark, data_dir)
    return loyalty.cohort_lifetime_value(st.cohort, st.shop.person_orders, st.shop.payment_agg)


def lifecycle_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Shop(spark, data_dir)
    return loyalty.lifecycle_migration(s.person_orders, s.dates)


def repeat_rate_by_acquisition_month(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Shop(spark, data_dir)
    bought = s.person_orders.where(F.col("purchase_date").isNotNull())
    return loyalty.repeat_rate_by_month(rpt.first_orders(bought, s.dates))


# ---------------------------------------------------------------- catalogue
def geolocation_zip_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.zip_centroids(Shop(spark, data_dir).table("geolocation"))


def category_name_translation(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Shop(spark, data_dir)
    return cat.translate_categories(s.products, s.table("category_translation"))


# ---------------------------------------------------------------- streaming
def order_status_stream_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _state_dir(spark, data_dir, "order_latest")
    return streams.order_latest_stream(spark, src.table_path(data_dir, "shop_orders"),
                                       os.path.join(d, "target"), os.path.join(d, "checkpoint"))


def review_stream_daily_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _state_dir(spark, data_dir, "review_daily")
    return streams.review_daily_stream(spark, src.table_path(data_dir, "order_reviews"),
                                       os.path.join(d, "target"), os.path.join(d, "checkpoint"))


def enrollment_stream_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _state_dir(spark, data_dir, "enrollment")
    return streams.enrollment_stream(spark, src.table_path(data_dir, "shop_orders"),
                                     Shop(spark, data_dir).customers,
                                     os.path.join(d, "target"), os.path.join(d, "checkpoint"))


# ---------------------------------------------------------------- whole refresh
def lifecycle_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    return pipeline.refresh(spark, data_dir, _state_dir(spark, data_dir, "refresh"))


def single_stage_run(spark: SparkSession, data_dir: str, stage: str = "cohort") -> DataFrame:
    """Run one stage of the batch on what earlier stages have stored for the same tables."""
    return pipeline.run_stage(spark, data_dir, _state_dir(spark, data_dir, "refresh"), stage)
