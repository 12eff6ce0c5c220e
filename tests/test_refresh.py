"""The whole batch run on the odd tables: every step succeeds and the outputs agree."""

import os

import pytest

from lifecart import jobs
from lifecart.plans.pipeline import STAGES, input_state, note_input, run_stage, table_folder, valid_folders
from lifecart.plans.shop import Shop
from lifecart.sinks import outputs
from lifecart.sources.schemas import TABLE_NAMES
from lifecart.sources.tables import read_table


@pytest.fixture(scope="module")
def report(spark, odd_dir):
    return jobs.lifecycle_refresh(spark, odd_dir).collect()


def test_refresh_runs_every_step(report):
    assert report, "the run reports its steps"
    assert {r["status"] for r in report} == {"ok"}
    assert {r["stage"] for r in report} == set(STAGES)
    rows = {r["table_name"]: r["rows"] for r in report if r["rows"] is not None}
    assert rows["customer_segments"] == rows["customer_features"]
    assert rows["order_mart"] == rows["shop_orders"]


def test_refresh_public_files_carry_no_identifiers(spark, report):
    public = os.path.join(outputs.work_dir(spark), "outputs", "public")
    names = sorted(os.listdir(public))
    assert "campaign_summary" in names and "segment_dashboard" in names
    for name in names:
        df = spark.read.option("header", True).option("recursiveFileLookup", True).csv(os.path.join(public, name))
        assert not outputs.id_columns(df), name


def test_one_stage_runs_alone(spark, sf001, tmp_path):
    cells = jobs.cohort_retention(spark, sf001)
    months = cells.where("month_index = 0").count()
    for _ in range(2):
        written = run_stage(spark, sf001, str(tmp_path / "run"))
        assert [tuple(r) for r in written.collect()] == [
            ("cohort_retention_long", cells.count()), ("cohort_retention_matrix", months)]
    assert sorted(os.listdir(tmp_path / "run")) == ["cohort_retention_long", "cohort_retention_matrix"]
    matrix = spark.read.parquet(str(tmp_path / "run" / "cohort_retention_matrix"))
    last = cells.agg({"month_index": "max"}).first()[0]
    assert matrix.columns == ["cohort_month", *(f"M{i}" for i in range(last + 1))]
    assert matrix.where("M0 = 100").count() == months


def test_unknown_stage_writes_nothing(spark, sf001, tmp_path):
    with pytest.raises(ValueError):
        run_stage(spark, sf001, str(tmp_path / "run"), "cohorts")
    assert not (tmp_path / "run").exists()


def test_changed_tables_lead_to_rebuilt_marts(spark, odd_dir, tmp_path):
    """Between two runs the orders are replaced under the same path, by fewer of them."""
    data, run = tmp_path / "data", str(tmp_path / "run")
    for name in TABLE_NAMES:
        read_table(spark, odd_dir, name).write.parquet(str(data / f"{name}.parquet"))

    def rows(stage):
        return {r.table_name: r.row_count for r in run_stage(spark, str(data), run, stage).collect()}

    everyone = rows("build_customer_mart")["customer_features"]
    note = input_state(spark, str(data))
    assert valid_folders(spark, run, note) == {table_folder(run, a) for a in STAGES["build_customer_mart"]}
    # stored marts are read as they are: a mart made up here shows up in the next stage
    mart = spark.read.parquet(table_folder(run, "features")).limit(everyone // 2).collect()
    schema = spark.read.parquet(table_folder(run, "features")).schema
    spark.createDataFrame(mart, schema).write.mode("overwrite").parquet(table_folder(run, "features"))
    assert rows("segmentation")["customer_segments"] == everyone, "a table without a note isn't used"
    note_input(spark, table_folder(run, "features"), note)
    assert rows("segmentation")["customer_segments"] == everyone // 2

    orders = read_table(spark, odd_dir, "shop_orders")
    orders.where("order_id < '8'").write.mode("overwrite").parquet(str(data / "shop_orders.parquet"))
    assert valid_folders(spark, run, input_state(spark, str(data))) == set()
    segments = rows("segmentation")["customer_segments"]
    assert segments == Shop(spark, str(data)).features.count() != everyone // 2
