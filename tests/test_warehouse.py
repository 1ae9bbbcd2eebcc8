"""Warehouse loads: reruns replace, the view matches the fact, periods are replaced alone."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import warehouse
from ledgerline.plans.jobs import pnl_fact_job
from ledgerline.sources.sheets import DeliveredSheets
from sheet_builders import write_tables
from test_golden import accounts_rows, cost_rows, product_rows, sales_rows, spend_rows


@pytest.fixture(scope="module")
def golden_folder(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("wh-golden"))
    return write_tables(
        spark,
        folder,
        {
            "pl_accounts": accounts_rows(),
            "product_master": product_rows(),
            "sales_rows": sales_rows(),
            "cost_rows": cost_rows(),
            "brand_spend_rows": spend_rows(),
        },
    )


def test_build_twice_gives_the_same_tables(spark, golden_folder):
    sheets = DeliveredSheets(spark, golden_folder)
    first = {r["object_name"]: r["n_rows"] for r in warehouse.build(spark, sheets, validity_as_of="2025-01-01 00:00:00").collect()}
    second = {r["object_name"]: r["n_rows"] for r in warehouse.build(spark, sheets, validity_as_of="2025-01-01 00:00:00").collect()}
    assert first == second
    assert first["dds.fact_tbl"] == 46 == first["data_mart.data_mart"]
    assert first["ods.ods_data"] == 35
    assert first["dds.dim_calendar"] == 12
    assert first["staging.stg_data"] == 29
    assert first["ods.pl_struct"] == 12


def test_view_rows_equal_fact_rows(spark, golden_folder):
    sheets = DeliveredSheets(spark, golden_folder)
    warehouse.build(spark, sheets)
    view = spark.table(warehouse.MART_VIEW)
    assert view.count() == spark.table("dds.fact_tbl").count()
    brands = {r["short_brand"] for r in view.where(F.col("sku_code") == 101).collect()}
    assert brands == {"Alpha"}


def test_missing_line_fails_before_publishing(spark, golden_folder, tmp_path):
    rows = [r for r in accounts_rows() if r.get("pl_structure_level_1") != "Gross Profit"]
    broken = write_tables(spark, str(tmp_path), {"pl_accounts": rows})
    for t in ("product_master", "sales_rows", "cost_rows", "brand_spend_rows"):
        spark.read.parquet(f"{golden_folder}/{t}.parquet").write.parquet(f"{broken}/{t}.parquet")
    before = spark.table("dds.fact_tbl").count() if spark.catalog.tableExists("dds.fact_tbl") else None
    with pytest.raises(ValueError, match="Gross Profit"):
        warehouse.build(spark, DeliveredSheets(spark, broken))
    if before is not None:
        assert spark.table("dds.fact_tbl").count() == before


def test_overwrite_periods_replaces_only_those(spark, golden_folder):
    sheets = DeliveredSheets(spark, golden_folder)
    warehouse.build(spark, sheets)
    july_before = spark.table("dds.fact_tbl").where("month = 7").count()
    out = warehouse.overwrite_periods(spark, sheets, [(2023, 1), (2023, 2)])
    expected = pnl_fact_job(spark, golden_folder).where("year = 2023 AND month IN (1, 2)")
    assert sorted(map(tuple, out.collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr)
    assert spark.table("dds.fact_tbl").where("month = 7").count() == july_before
    # Rebuilding July from inputs with no July rows leaves July empty.
    empty_july = sheets.loadable("sales_rows").where("month <> 7")
    inputs = warehouse.LoadableInputs.from_sheets(sheets)
    inputs.raw = inputs.raw.where("month <> 7")
    warehouse.rebuild_periods(spark, warehouse.Warehouse(spark), inputs, [(2023, 7)])
    assert spark.table("dds.fact_tbl").where("month = 7").count() == 0
    assert spark.table("ods.ods_data").where("month = 7").count() == 0
    assert empty_july.count() > 0


def test_build_counts_follow_their_definitions(spark, data_dir, tmp_path):
    """On data with nulls, repeats and conflicts every object holds the rows its definition names."""
    from compare import duck_connection
    from ledgerline.reference_sql import reference_sql

    folder = str(data_dir / "odd")
    got = {r["object_name"]: r["n_rows"] for r in warehouse.build(spark, DeliveredSheets(spark, folder)).collect()}
    con = duck_connection(folder)
    prelude = reference_sql("clean_accounts").rsplit("SELECT gl_code_sap", 1)[0]

    def n(cte):
        return con.execute(prelude + f"SELECT count(*) FROM {cte}").fetchone()[0]

    assert got == {
        "staging.pl_struct": n("acc_load"),
        "staging.prod": n("prod_load"),
        "staging.stg_data": n("raw"),
        "staging.stg_ap_brand": n("spend_load"),
        "ods.pl_struct": n("accounts"),
        "ods.prod": n("products"),
        "ods.ods_data": n("ods"),
        "dds.dim_pl": n("accounts"),
        "dds.dim_prods": n("products"),
        "dds.fact_tbl": n("fact"),
        "dds.dim_calendar": 12,
        "data_mart.data_mart": n("fact"),
    }


@pytest.mark.parametrize("table", ["ods.ods_data", "dds.fact_tbl"])
def test_large_tables_are_written_without_moving_rows(spark, scratch_dir, table):
    wh = warehouse.Warehouse(spark, scratch_dir)
    cells = ["'4000' AS gl_code_sap", "1.5 AS amount", "101 AS sku_code", "'a.xlsx' AS source", "2023 AS year", "id % 3 AS month"]
    wh.replace(table, spark.range(0, 60, numPartitions=2).selectExpr(*cells))
    stored = wh.table(table)
    assert stored.count() == 60
    # Each of the two tasks wrote its own rows of each of the three months.
    assert stored.select("month", F.input_file_name()).distinct().count() == 6
