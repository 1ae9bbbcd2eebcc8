"""Checks and reports over a small delivery, against results worked out by hand.

The sales workbook is loaded twice, which must not change anything but the report of replays.
"""

from __future__ import annotations

from decimal import Decimal

import pytest

from ledgerline.operators.audits import unusual_postings
from ledgerline.plans import jobs
from sheet_builders import write_tables
from test_golden import accounts_rows, cost_rows, product_rows, sales_rows, spend_rows

SALES, SPEND = "Sales.xlsx", "A&P by Brand.xlsx"
N = None

EXPECTED = {
    "footer_control_totals": [
        ("sales_rows", SALES, 7, 1700, 1700, True), ("brand_spend_rows", SPEND, 5, 260, 260, True),
        ("cost_rows", "Duties & Discounts.xlsx", 10, 125, 125, True), ("cost_rows", "Selling Costs.xlsx", 4, 100, 100, True),
        ("cost_rows", "COGS.xlsx", 4, 480, 480, True), ("cost_rows", "Logistics.xlsx", 4, 61, 61, True),
    ],
    # Seven sales and three footer rows, each there twice.
    "replayed_deliveries": [("sales_rows", SALES, 2, 10)],
    # All were loaded in March 2023: two months after January, and four before July.
    "late_arrivals": [
        ("sales_rows", 2023, 1, 2, 6, 1600), ("sales_rows", 2023, 7, -4, 1, 100), ("cost_rows", 2023, 1, 2, 18, 716),
        ("cost_rows", 2023, 7, -4, 4, 50), ("brand_spend_rows", 2023, 1, 2, 4, 200), ("brand_spend_rows", 2023, 2, 1, 1, 60),
    ],
    "type_violations": [("sales_rows", SALES, 7, "sku_code", "bad_sku")],
    "unknown_skus": [("sales_rows", "SKU_999", 999, 1, 70), ("sales_rows", "n/a", N, 1, 30), ("cost_rows", "999", 999, 2, 10)],
    "unallocated_brand_spend": [
        (SPEND, 4, "7000", "Gamma", 2023, 1, 10, "zero_total"), (SPEND, 5, "7000", "Beta", 2023, 2, 60, "no_sales"),
    ],
    "brand_spend_coverage": [
        ("Alpha", 2023, 1, 150, 150, 2, 2), ("Beta", 2023, 1, 40, 40, 1, 1), ("Gamma", 2023, 1, 10, N, 1, 1), ("Beta", 2023, 2, 60, N, 1, 0),
    ],
    # SKU 999 has a sale, a duty, a discount and the NSV of these.
    "star_orphans": [("product", N, 1), ("product", "999", 4), ("account", "9999", 1)],
    "top_skus_by_contribution": [(2023, 1, 101, 185), (2023, 2, 102, 125)],
    "subtotal_coverage": [(2023, 1, 5, 5, 3, 2, 2, 2), (2023, 7, 1, 1, 1, 1, 0, 0)],
    # Brand, month, SKUs; the seven lines; the four subtotals; and how many SKUs reach each of these.
    "brand_pnl_statement": [
        ("Alpha", 2023, 1, 2, 1000, 50, 30, 70, 350, 40, 150, 920, -850, 540, -390, 2, 2, 2, 2),
        ("Beta", 2023, 1, 1, 500, 25, N, 20, 100, 10, 40, N, N, N, N, 0, 0, 0, 0),
        ("Gamma", 2023, 1, 1, 0, N, N, N, N, N, 0, N, N, N, N, 0, 0, 0, 0),
        ("Alpha", 2023, 7, 1, 100, 5, 5, 10, 30, N, N, 90, -80, N, N, 1, 1, 0, 0),
    ],
    # Costs of other months at their share of sales: in July, logistics 100 * 25 / 600 and A&P 100 * 90 / 600.
    "accrue_missing_costs": [
        (2023, 1, 101, 600, 30, 30, 40, 200, 25, 90, 540, 500, 275, 185, 0), (2023, 1, 102, 400, 20, 0, 30, 150, 15, 60, 380, 350, 185, 125, 0),
        (2023, 7, 101, 100, 5, 5, 10, 30, 4.17, 15, 90, 80, 45.83, 30.83, 2), (2023, 1, 201, 500, 25, N, 20, 100, 10, 40, N, N, N, N, 0),
        (2023, 1, 301, 0, N, N, N, N, N, 0, N, N, N, N, 0), (2023, 1, 999, 70, 7, 3, N, N, N, N, 60, N, N, N, 0),
    ],
    "trace_contribution": [
        (2023, 1, sku, table, file, row, code, line, effect)
        for sku, parts in {
            101: ((1, 600), (1, -30), (6, -20), (7, -10), (1, -40), (1, -200), (1, -25), (1, -60), (2, -30)),
            102: ((2, 400), (2, -20), (8, 0), (2, -30), (2, -150), (2, -15), (1, -40), (2, -20)),
        }.items()
        for (row, effect), (table, file, code, line) in zip(
            parts,
            [
                ("sales_rows", SALES, "4000", "Gross sales"), ("cost_rows", "Duties & Discounts.xlsx", "4100", "Duties"),
                *[("cost_rows", "Duties & Discounts.xlsx", "4200", "Discounts")] * (2 if sku == 101 else 1),
                ("cost_rows", "Selling Costs.xlsx", "5000", "Selling Cost"), ("cost_rows", "COGS.xlsx", "6000", "COGS"),
                ("cost_rows", "Logistics.xlsx", "6100", "Logistics"), ("brand_spend_rows", SPEND, "7000", "A&P"), ("brand_spend_rows", SPEND, "7100", "A&P"),
            ],
            strict=True,
        )
    ],
    "unusual_postings": [],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    tables = {
        "pl_accounts": accounts_rows(), "product_master": product_rows(), "sales_rows": sales_rows() * 2,
        "cost_rows": cost_rows(), "brand_spend_rows": spend_rows(),
    }
    return write_tables(spark, str(tmp_path_factory.mktemp("by-hand")), tables)


@pytest.mark.parametrize("name", EXPECTED)
def test_report(spark, folder, name):
    plain = lambda v: v if not isinstance(v, Decimal) else int(v) if v == int(v) else float(v)
    found = [tuple(map(plain, row)) for row in getattr(jobs, f"{name}_job")(spark, folder).collect()]
    assert sorted(found, key=repr) == sorted(EXPECTED[name], key=repr)


def test_mistyped_amounts_stand_out(spark):
    amounts = [("a", 1, 10), ("a", 2, -12), ("a", 3, 14), ("a", 4, -1300), ("a", 5, 0), ("a", 6, None), ("b", 1, 1300), ("b", 2, 1299)]
    rows = [(N, N if amount is N else Decimal(amount), 2023, 1, "SKU_7" if file == "a" else "8", file, row) for file, row, amount in amounts]
    schema = "gl_code_sap string, amount decimal(18,2), year int, month int, sku_raw string, source string, row_index long"
    found = unusual_postings({"cost_rows": spark.createDataFrame(rows, schema)}, 100)
    # Half of the row's four amounts lie below 12 and 14: the usual amount is 13.
    assert [(r.source, r.row_index, r.sku_code, r.amount, r.typical_amount) for r in found.collect()] == [("a", 4, 7, -1300, 13)]
