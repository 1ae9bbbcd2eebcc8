"""Account-level allocation and SKU margin trend, against results worked out by hand."""

from __future__ import annotations

from decimal import Decimal as D

from ledgerline.operators import allocation, reports, statement


def test_allocation_by_account(spark):
    money = "decimal(18,2)"
    spend = spark.createDataFrame(
        [("s", 1, "7000", "Alpha", 2024, 1, D(90)), ("s", 2, "7000", "Alpha", 2024, 1, D(10)),
         ("s", 3, "7100", "Alpha", 2024, 1, D(5)), ("s", 4, "7000", None, 2024, 1, D(7)), ("s", 5, "7100", "Alpha", 2024, 1, None)],
        f"source string, row_index long, gl_code_sap string, short_brand string, year int, month int, amount {money}",
    )
    pairs = spark.createDataFrame(
        [("s", 1, D(60)), ("s", 1, D(30)), ("s", 2, D(10)), ("s", 5, None)],
        "spend_source string, spend_row_index long, amount decimal(38,6)",
    )
    got = {(r.short_brand, r.gl_code_sap): (r.booked, r.allocated, r.lost) for r in allocation.allocation_by_account(spend, pairs).collect()}
    assert got == {("Alpha", "7000"): (100, 100, 0), ("Alpha", "7100"): (5, 0, 5), (None, "7000"): (7, 0, 7)}


def test_sku_margin_trend(spark):
    rows = [
        (2023, 12, 1, D(50), D(100)), (2024, 1, 1, D(40), D(120)), (2024, 3, 1, D(10), D(0)), (2024, 4, 1, D(10), D(20)),
        (2024, 13, 1, D(1), D(2)), (2024, 2, 2, None, D(9)),
    ]
    subtotals = spark.createDataFrame(rows, "year int, month int, sku_code int, gross_profit decimal(38,6), nsv decimal(38,6)")
    got = {(r.year, r.month): tuple(r)[5:] for r in reports.sku_margin_trend(subtotals).collect()}
    assert got == {
        (2023, 12): (D("0.5"), None, None, None),
        (2024, 1): (D("0.333333"), D(-10), D("-0.166667"), True),
        (2024, 3): (None, None, None, None),
        (2024, 4): (D("0.5"), D(0), None, None),
        (2024, 13): (D("0.5"), None, None, None),
    }


def test_contribution_bridge(spark):
    lines = ["gross_sales", "duties", "discounts", "selling_cost", "cogs", "logistics", "a_and_p"]
    row = lambda year, month, sku, sales, duties: (year, month, sku, D(sales), D(duties), *[D(1)] * 5)
    aligned = spark.createDataFrame(
        [row(2022, 1, 1, 100, 10), row(2022, 2, 1, 20, 5), row(2023, 1, 1, 150, 40), row(2022, 1, 2, 30, 0), row(2023, 5, 3, 65, 0),
         (2023, 1, 4, D(9), None, *[D(1)] * 5), row(2025, 1, 1, 7, 0)],
        "year int, month int, sku_code int, " + ", ".join(f"{c} decimal(38,6)" for c in lines),
    )
    products = spark.createDataFrame([(1, "Alpha"), (2, "Alpha")], "sku_code long, short_brand string")
    total = statement.subtotal_exprs("conventional")["ST Contribution"]
    rows = reports.contribution_bridge(aligned, total, products).collect()
    assert {(r.short_brand, r.year, r.driver): r.effect for r in rows} == {
        ("Alpha", 2023, "Gross sales"): 30, ("Alpha", 2023, "Duties"): -25, ("Alpha", 2023, "Dropped SKUs"): -25,
        **{("Alpha", 2023, line): 1 for line in ("Discounts", "Selling Cost", "COGS", "Logistics", "A&P")},
        (None, 2023, "New SKUs"): 60,
    }
    assert len(rows) == 9


def test_pnl_restatement(spark):
    schema = "short_brand string, year int, month int, pl_structure_level_1 string, amount decimal(38,6)"
    kept = [("Alpha", 2024, 1, "COGS", D(5)), ("Alpha", None, 1, "COGS", None)]
    before = spark.createDataFrame([*kept, ("Alpha", 2024, 1, "NSV", D("1.005")), (None, 2024, 1, None, D(3))], schema)
    after = spark.createDataFrame(
        [*kept, ("Alpha", 2024, 1, "NSV", D("1.004")), ("Alpha", 2024, 1, "Duties", D(0)), ("Alpha", None, 1, "COGS", D(2)),
         ("Alpha", 2024, 2, "COGS", D(8))],
        schema,
    )
    assert {tuple(r) for r in reports.pnl_restatement(before, after).collect()} == {
        ("Alpha", 2024, 1, "NSV", D("1.01"), D("1.00"), D("-0.01")),
        ("Alpha", 2024, 1, "Duties", None, D("0.00"), D("0.00")),
        (None, 2024, 1, None, D("3.00"), None, D("-3.00")),
        ("Alpha", None, 1, "COGS", None, D("2.00"), D("2.00")),
    }
    assert reports.pnl_restatement(before, before).count() == 0


def test_forecast_is_the_median_of_known_months(spark):
    months = [("A", 2023, 12, 10), ("A", 2023, 11, 20), ("A", 2023, 10, 9999), ("A", 2023, 9, 30), ("A", 2023, 8, 40), ("A", 2024, 1, 777)]
    months += [("A", 2023, 13, 888), ("B", 2020, 1, 5), ("C", 2024, 3, 5)]
    frame = spark.createDataFrame([(b, y, m, D(v)) for b, y, m, v in months], "short_brand string, year int, month int, brand_total decimal(28,2)")
    rows = {(r.short_brand, r.year, r.month): r.forecast for r in reports.forecast_brand_sales(frame, (2023, 12), months=3).collect()}
    # A lacks July, which counts as 0: the middle of 0, 10, 20, 30, 40 and 9999 is 25.
    assert rows == {(brand, 2024, m): value for brand, value in (("A", 25.0), ("B", 0.0)) for m in (1, 2, 3)}
