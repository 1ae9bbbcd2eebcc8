"""Physical plans: no Python in the hot path, filters reach the scan, one pass per grain."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerline.operators.joins import DEFAULT_BROADCAST_BYTES, estimated_bytes
from ledgerline.plans.jobs import pnl_fact_job
from ledgerline.plans.pipeline import Pipeline
from ledgerline.plans.warehouse import period_filter
from ledgerline.schemas import SHAPES
from ledgerline.sources.sheets import body_rows


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_plan_is_all_jvm(spark, data_dir):
    plan = _plan(pnl_fact_job(spark, str(data_dir / "sf0.001")))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in plan


def test_line_totals_are_one_aggregation(spark, data_dir):
    pipeline = Pipeline.from_folder(spark, str(data_dir / "sf0.001"))
    plan = pipeline.aligned._jdf.queryExecution().optimizedPlan().toString()
    assert "Join Outer" not in plan and "FullOuter" not in plan


def test_period_filter_reaches_the_scan(spark, data_dir):
    from ledgerline.plans.pipeline import LoadableInputs
    from ledgerline.sources.sheets import DeliveredSheets

    folder = str(data_dir / "sf0.001")
    sheets = DeliveredSheets(spark, folder, keep=period_filter([(2023, 1)]))
    df = LoadableInputs.from_sheets(sheets).raw
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [" in plan and "EqualNullSafe(year,2023)" in plan


def test_narrow_jobs_read_only_their_columns(spark, data_dir):
    from ledgerline.plans.jobs import unknown_skus_job

    plan = _plan(unknown_skus_job(spark, str(data_dir / "sf0.001")))
    schemas = [line for line in plan.split("\n") if "cost_rows" in line and "ReadSchema" in line]
    assert schemas and all("loaded_at" not in line and "year" not in line for line in schemas)


def test_few_workbooks_with_many_rows_are_cut_without_a_shuffle_of_the_rows(spark):
    shape = SHAPES["sales_rows"]
    cells = [F.lit(None).cast(f.dataType).alias(f.name) for f in shape.schema.fields if f.name not in ("file_name", "row_index")]
    rows = spark.range(1_500_000).selectExpr("concat('Sales ', id % 3, '.xlsx') AS file_name", "id div 3 + 1 AS row_index").select("*", *cells)
    body = body_rows(rows, shape)
    plan = _plan(body)
    assert estimated_bytes(rows) > DEFAULT_BROADCAST_BYTES
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert body.count() == 1_500_000 - 3 * shape.footer_rows


def test_shuffle_fallback_gives_the_same_fact(spark, data_dir):
    """With broadcasts ruled out, every join shuffles and the result is unchanged."""
    import collections

    folder = str(data_dir / "odd")
    expected = collections.Counter(map(tuple, pnl_fact_job(spark, folder).collect()))
    spark.conf.set("ledgerline.broadcast.maxEstimatedBytes", "-1")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        df = pnl_fact_job(spark, folder)
        plan = _plan(df)
        got = collections.Counter(map(tuple, df.collect()))
    finally:
        for key in ("ledgerline.broadcast.maxEstimatedBytes",
                    "spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"):
            spark.conf.unset(key)
    assert "SortMergeJoin" in plan
    assert got == expected
