"""The whole batch in named stages: raw tables, quality, marts, segments, studies, campaigns, exports.

Every table of a stage is written under the run folder and read back before anything else uses it.
That cuts the lineage between stages (a lost executor recomputes at most one table, from written
input), shared marts are computed once for all consumers, and a single stage can run alone on what
earlier stages have stored.  Beside each table lies a note of the raw files that it was made from. A
table counts as stored only if these are still the same; one whose writing was broken off has no note.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from lifecart.plans import campaign as camp
from lifecart.plans import cohort as coh
from lifecart.plans import delivery as dlv
from lifecart.plans import loyalty_drivers as drivers
from lifecart.plans import orders as ords
from lifecart.plans import quality as dq
from lifecart.plans import repeat as rpt
from lifecart.plans import reports as rep
from lifecart.plans import validation as val
from lifecart.plans.shop import Shop
from lifecart.sinks import outputs
from lifecart.sources.schemas import TABLE_NAMES
from lifecart.sources.tables import input_manifest, load_raw_tables, read_parquet_if_present


class Results(Shop):
    """The marts and every further table of the batch, each defined from the ones before it."""

    @property
    def stored_features(self) -> DataFrame:
        """The batch stores every mart anyway."""
        return self.features

    @cached_property
    def order_facts(self) -> DataFrame:
        """With all columns, as the order mart is stored from them."""
        return outputs.write_private(ords.order_facts(self.orders, self.customers, self.item_agg, self.payment_agg,
                                                      self.review_agg), "order_facts_build")

    @cached_property
    def order_mart(self) -> DataFrame:
        return self.order_facts.drop(*ords.DETAILS)

    @cached_property
    def data_quality_report(self) -> DataFrame:
        return dq.quality_report(self.spark, {t: self.table(t) for t in TABLE_NAMES})

    @cached_property
    def cohort_retention(self) -> DataFrame:
        return coh.cohort_retention(self.person_orders, self.dates)

    @cached_property
    def cohort_retention_long(self) -> DataFrame:
        return coh.cohort_export(self.cohort_retention)

    @cached_property
    def cohort_retention_matrix(self) -> DataFrame:
        return coh.percent_matrix(self.cohort_retention_long)

    @cached_property
    def delivery_sample(self) -> DataFrame:
        return dlv.delivery_sample(self.order_mart, self.segments)

    @cached_property
    def delivery_statistics_summary(self) -> DataFrame:
        return dlv.statistics_summary(self.spark, self.delivery_sample)

    @cached_property
    def first_order_features(self) -> DataFrame:
        return drivers.repeat_features(rpt.first_order_frame(self.person_orders, self.dates, self.order_mart))

    @cached_property
    def repeat_segment_rates(self) -> DataFrame:
        return rpt.segment_rates(self.first_order_features)

    @cached_property
    def repeat_driver_summary(self) -> DataFrame:
        return drivers.driver_table(self.spark, drivers.compare_models(self.first_order_features))

    @cached_property
    def campaign_targets(self) -> DataFrame:
        return camp.campaign_targets(self.segments)

    @cached_property
    def campaign_schedule(self) -> DataFrame:
        return camp.campaign_schedule(self.campaign_targets, self.dates)

    @cached_property
    def segment_dashboard(self) -> DataFrame:
        return rep.segment_dashboard(rep.segment_summary(self.segments), self.features)

    @cached_property
    def cohort_export(self) -> DataFrame:
        return self.cohort_retention_long

    @cached_property
    def delivery_two_grain(self) -> DataFrame:
        return dlv.two_grain(self.delivery_sample)

    @cached_property
    def category_performance(self) -> DataFrame:
        return dlv.category_performance(self.order_mart)

    @cached_property
    def campaign_summary(self) -> DataFrame:
        return camp.campaign_summary(self.campaign_targets)

    @cached_property
    def customer_overview_metrics(self) -> DataFrame:
        return rep.overview_metrics(self.features, self.segments, self.orders)

    @cached_property
    def mart_grain_checks(self) -> DataFrame:
        return val.mart_grain_checks(self, self.campaign_targets)

    @cached_property
    def mart_value_checks(self) -> DataFrame:
        return val.mart_value_checks(self.features, self.cohort_retention, self.delivery_sample,
                                     self.delivery_metrics, self.campaign_targets)

    @cached_property
    def headline_reconciliation(self) -> DataFrame:
        return val.headline_reconciliation(self.order_mart, self.features, self.delivery_sample, self.cohort_retention,
                                           self.orders, self.customers, self.payments, self.raw_reviews)


#: Stages in order, with the attributes of ``Results`` that each one stores.
STAGES: dict[str, tuple[str, ...]] = {
    "load_data": TABLE_NAMES,
    "validate_data": ("data_quality_report",),
    "build_order_mart": ("reviews", "item_agg", "payment_agg", "review_agg", "order_mart"),
    "build_customer_mart": ("dates", "person_orders", "features"),
    "segmentation": ("thresholds", "segments"),
    "cohort": ("cohort_retention_long", "cohort_retention_matrix"),
    "delivery": ("delivery_sample", "delivery_statistics_summary"),
    "repeat_purchase_90d": ("first_order_features", "repeat_segment_rates", "repeat_driver_summary"),
    "campaign": ("campaign_targets", "campaign_schedule"),
    "export": tuple(rep.PUBLIC_ORDER),
    "validate_marts": ("mart_grain_checks", "mart_value_checks", "headline_reconciliation"),
}

#: Stored tables that are named otherwise than their attribute.
STORED_AS = {"reviews": "order_reviews_dedup", "item_agg": "order_item_agg", "payment_agg": "order_payment_agg",
             "review_agg": "order_review_agg", "dates": "analysis_date", "features": "customer_features",
             "thresholds": "quantile_thresholds", "segments": "customer_segments"}

#: Where a stored table's folder says what it was made from.
INPUT_NOTE = "_input"

#: Tables that are also written as one ordered file with a header for the public folder.
PUBLIC_FILES = rep.PUBLIC_ORDER | {"cohort_retention_long": ["cohort_month", "month_index"],
                                   "cohort_retention_matrix": ["cohort_month"]}


def table_folder(run_dir: str, attribute: str) -> str:
    return os.path.join(run_dir, STORED_AS.get(attribute, attribute))


def input_state(spark: SparkSession, data_dir: str) -> str:
    """All raw tables' files as one text; it changes when any of them is replaced."""
    return " ".join(f"{r.table_name}:{r.files}:{r.bytes}:{r.checksum}" for r in input_manifest(spark, data_dir).orderBy("table_name").collect())


def note_input(spark: SparkSession, folder: str, state: str) -> None:
    """Write beside the table in ``folder`` what it was made from; replacing the table drops the note."""
    (spark.createDataFrame([(folder, state)], "folder string, input string").coalesce(1)
     .write.mode("overwrite").parquet(os.path.join(folder, INPUT_NOTE)))


def valid_folders(spark: SparkSession, run_dir: str, state: str) -> set[str]:
    """Folders of the stored tables that were made from the input as it is now."""
    found = [read_parquet_if_present(spark, os.path.join(run_dir, *tables, INPUT_NOTE)) for tables in (("*",), ("raw", "*"))]
    return {r.folder for notes in found if notes is not None for r in notes.where(notes["input"] == state).collect()}


def stored_results(spark: SparkSession, data_dir: str, run_dir: str, stage: str, state: str) -> Results:
    """What the stages before ``stage`` have stored for this input; the rest is built when needed."""
    earlier = list(STAGES)[:list(STAGES).index(stage)]
    valid = valid_folders(spark, run_dir, state)
    raw = {t: os.path.join(run_dir, "raw", t) for t in TABLE_NAMES if earlier}
    results = Results(spark, data_dir, {t: spark.read.parquet(path) for t, path in raw.items() if path in valid})
    for attribute in (a for s in earlier[1:] for a in STAGES[s]):
        if table_folder(run_dir, attribute) in valid:
            setattr(results, attribute, spark.read.parquet(table_folder(run_dir, attribute)))
    return results


def store_stage(results: Results, run_dir: str, stage: str, state: str) -> list[tuple[str, int | None, str]]:
    """Write the tables of one stage, made from the input ``state``; (table, rows, status) for each."""
    if stage == "load_data":
        report = [tuple(r) for r in load_raw_tables(results.spark, results.data_dir, os.path.join(run_dir, "raw")).collect()]
        for name, _, status in report:
            if status == "ok":
                note_input(results.spark, os.path.join(run_dir, "raw", name), state)
        return report
    report = []
    for attribute in STAGES[stage]:
        stored = outputs.write_table(getattr(results, attribute), table_folder(run_dir, attribute))
        note_input(results.spark, table_folder(run_dir, attribute), state)
        setattr(results, attribute, stored)
        if attribute in PUBLIC_FILES:
            outputs.write_public(stored, attribute, PUBLIC_FILES[attribute])
        report.append((STORED_AS.get(attribute, attribute), stored.count(), "ok"))
    if stage == "campaign":
        outputs.write_private(results.campaign_targets.select(*camp.TARGET_COLUMNS), "campaign_targets")
    return report


def run_stage(spark: SparkSession, data_dir: str, run_dir: str, stage: str = "cohort") -> DataFrame:
    """Run one stage alone and count the rows of the tables that it writes.

    Tables of other stages stay as they are, also where this stage has to build what they lack.
    """
    if stage not in STAGES:
        raise ValueError(f"unknown stage {stage!r}; there are {', '.join(STAGES)}")
    state = input_state(spark, data_dir)
    report = store_stage(stored_results(spark, data_dir, run_dir, stage, state), run_dir, stage, state)
    return spark.createDataFrame([row[:2] for row in report], "table_name string, row_count bigint")


def refresh(spark: SparkSession, data_dir: str, run_dir: str) -> DataFrame:
    """Run every stage; stops after loading if a raw table is missing or can't be read."""
    state = input_state(spark, data_dir)
    report = [("load_data", *row) for row in store_stage(Results(spark, data_dir), run_dir, "load_data", state)]
    if all(status == "ok" for *_, status in report):
        raw = {t: spark.read.parquet(os.path.join(run_dir, "raw", t)) for t in TABLE_NAMES}
        results = Results(spark, data_dir, raw)
        for stage in list(STAGES)[1:]:
            report += [(stage, *row) for row in store_stage(results, run_dir, stage, state)]
    return spark.createDataFrame(
        [(step, *row) for step, row in enumerate(report, 1)],
        "step int, stage string, table_name string, rows bigint, status string").orderBy("step")
