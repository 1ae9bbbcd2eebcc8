"""Loads that overlap, inputs that change within a session, and workbooks that arrive in parts."""

from __future__ import annotations

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal

import pytest

from ledgerline.plans import jobs
from sheet_builders import write_tables
from test_golden import accounts_rows, cost_rows, product_rows, sales_rows, spend_rows


@pytest.fixture
def folder(spark, tmp_path):
    tables = {
        "pl_accounts": accounts_rows(), "product_master": product_rows(), "sales_rows": sales_rows(),
        "cost_rows": cost_rows(), "brand_spend_rows": spend_rows(),
    }
    return write_tables(spark, str(tmp_path / "deliveries"), tables)


def bag(df):
    return Counter(map(tuple, df.collect()))


def test_overlapping_loads_return_what_they_return_alone(spark, folder):
    loads = [jobs.load_staging_job, jobs.load_ods_job, lambda s, f: jobs.overwrite_periods_job(s, f, 2023)]
    alone = [bag(load(spark, folder)) for load in loads]
    with ThreadPoolExecutor(3) as pool:
        together = list(pool.map(lambda load: bag(load(spark, folder)), loads))
    assert together == alone


def test_new_deliveries_count_in_a_running_session(spark, folder):
    """Planning keeps nothing, so a replaced file is read anew."""
    spark.conf.set("ledgerline.broadcast.maxEstimatedBytes", "0")
    try:
        before = bag(jobs.brand_month_sales_job(spark, folder))
        path = f"{folder}/sales_rows.parquet"
        rows = spark.read.parquet(path)
        doubled = [row.asDict() | {"sales": None if row.sales is None else row.sales * 2} for row in rows.collect()]
        spark.createDataFrame(doubled, rows.schema).write.mode("overwrite").parquet(path)
        after = bag(jobs.brand_month_sales_job(spark, folder))
    finally:
        spark.conf.unset("ledgerline.broadcast.maxEstimatedBytes")
    twice = Counter(tuple(v * 2 if isinstance(v, Decimal) else v for v in row) for row in before)
    assert before and after == twice
