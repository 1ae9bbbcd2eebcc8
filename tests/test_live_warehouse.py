"""Snapshots, corrected workbooks and merged loads, on small deliveries."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import reports
from ledgerline.plans import warehouse
from ledgerline.plans.pipeline import LoadableInputs, Pipeline
from ledgerline.sources.sheets import DeliveredSheets, as_delivery
from sheet_builders import write_tables
from test_golden import accounts_rows, cost_rows, product_rows, sales_rows, spend_rows

LEDGER = ("sales_rows", "cost_rows", "brand_spend_rows")


def bag(df):
    return Counter(map(tuple, df.collect()))


def deliver(spark, folder, costs=None):
    tables = {
        "pl_accounts": accounts_rows(), "product_master": product_rows(), "sales_rows": sales_rows(),
        "cost_rows": costs or cost_rows(), "brand_spend_rows": spend_rows(),
    }
    return DeliveredSheets(spark, write_tables(spark, str(folder), tables))


@pytest.fixture
def sheets(spark, tmp_path):
    return deliver(spark, tmp_path / "deliveries")


def test_readers_see_one_of_two_loads_whole(spark, sheets, tmp_path):
    """While two loads of different inputs publish again and again, no reader meets a mix."""
    half = [r for k, r in enumerate(cost_rows()) if k % 2 or r.get("row_index") is None]
    inputs = [sheets, deliver(spark, tmp_path / "other", half)]
    states = []
    counted = ["staging.stg_data", "ods.ods_data", "dds.fact_tbl"]
    for given in inputs:
        run = warehouse.Warehouse(spark)
        warehouse.build(spark, given, run)
        states.append({r[0]: r[1] for r in run.counts(counted).collect()})
    assert states[0] != states[1]
    with ThreadPoolExecutor(2) as pool:
        loads = [pool.submit(warehouse.build, spark, given) for given in inputs]
        seen = []
        while not all(load.done() for load in loads):
            seen.append({r[0]: r[1] for r in warehouse.Warehouse(spark).counts(counted).collect()})
        for load in loads:
            load.result()
    assert seen and all(state in states for state in seen)
    view = spark.table(warehouse.MART_VIEW).count()
    assert view == spark.table("dds.fact_tbl").count() in [state["dds.fact_tbl"] for state in states]


def arriving(sheets, change=lambda rows: rows):
    rows = [as_delivery(t, sheets.rows(t)) for t in LEDGER]
    return change(rows[0].unionByName(rows[1]).unionByName(rows[2]))


def test_costs_booked_to_the_placeholder_are_no_sales(spark, tmp_path):
    costs = cost_rows()
    row = next(r for r in costs if r.get("gl_code_sap") and r.get("sku_code"))
    odd = deliver(spark, tmp_path, [*(r for r in costs if r is not row), row | {"gl_code_sap": "Sales code"}])
    pipeline = Pipeline(LoadableInputs.from_sheets(odd))
    run = warehouse.Warehouse(spark)
    warehouse.build(spark, odd, run)
    columns = warehouse.FACT_COLUMNS
    for _ in range(2):
        assert bag(run.table("ods.ods_data").select(*columns)) == bag(pipeline.ods_ledger.select(*columns))
        assert bag(run.table("dds.fact_tbl").select(*columns)) == bag(pipeline.fact().select(*columns))
        periods = run.partitions("dds.fact_tbl")
        warehouse.rebuild_periods(spark, run, run.staging_inputs(), periods)


def test_stored_reports_equal_the_view(spark, sheets):
    run = warehouse.Warehouse(spark)
    warehouse.build(spark, sheets, run)
    for view in warehouse.TOTAL_REPORTS:
        direct = getattr(reports, view.split(".")[1])(run.mart())
        assert bag(spark.table(view).select(*direct.columns)) == bag(direct)
    cube = run.cube()
    pairs = cube.groupBy("time_level", "product_level").agg(F.sum("n_rows").alias("n")).collect()
    assert len(pairs) == 12 and {r.n for r in pairs} == {run.mart().count()}
