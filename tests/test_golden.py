"""A hand-checkable warehouse: every expected value below was worked out by hand."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.plans.pipeline import Pipeline
from sheet_builders import money, with_footer, write_tables

D = Decimal


def accounts_rows():
    rows = [
        ("4000", "Gross sales", "Revenue", "Domestic"),
        ("4100", "Duties", "Deductions", "Excise"),
        ("4200", "Discounts", "Deductions", "Trade"),
        ("1", "NSV", None, None),
        ("5000", "Selling Cost", "Selling", "Commission"),
        ("2", "3NSV", None, None),
        ("6000", "COGS", "Production", "Materials"),
        ("6100", "Logistics", "Supply", "Freight"),
        ("3", "Gross Profit", None, None),
        ("7000", "A&P", "Marketing", "Media"),
        ("7100", "A&P", "Marketing", "Promotion"),
        ("4", "ST Contribution", None, None),
        (None, "Memo", None, None),
    ]
    keys = ["gl_code_sap", "pl_structure_level_1", "pl_structure_level_2", "pl_structure_level_3"]
    return with_footer("pl_accounts", "PL Structure.xlsx", [dict(zip(keys, r)) for r in rows])


def product_rows():
    rows = [(101, "Alpha", "Core"), (102, "Alpha", "Growth"), (201, "Beta", "Core"), (301, "Gamma", "Tail")]
    return [
        {"sku_code": s, "short_brand": b, "portfolio_type": p, "file_name": "Products.xlsx", "row_index": i}
        for i, (s, b, p) in enumerate(rows, start=1)
    ]


def sales_rows():
    rows = [
        ("SKU_101", 1, 600), ("SKU-102", 1, 400), ("201", 1, 500), ("SKU_101", 7, 100),
        ("301", 1, 0), ("SKU_999", 1, 70), ("n/a", 1, 30),
    ]
    return with_footer(
        "sales_rows",
        "Sales.xlsx",
        [{"sku_code": s, "year": 2023, "month": m, "sales": money(v)} for s, m, v in rows],
    )


def cost_rows():
    def file(name, code, rows):
        return with_footer(
            "cost_rows",
            name,
            [{"gl_code_sap": code, "sku_code": s, "year": 2023, "month": m, "amount": money(v)} for s, m, v in rows],
        )

    duties = [("101", 1, 30), ("102", 1, 20), ("201", 1, 25), ("101", 7, 5), ("999", 1, 7)]
    discounts = [("101", 1, 20), ("101", 1, 10), ("102", 1, None), ("101", 7, 5), ("999", 1, 3)]
    dd = with_footer(
        "cost_rows",
        "Duties & Discounts.xlsx",
        [{"gl_code_sap": "4100", "sku_code": s, "year": 2023, "month": m, "amount": money(v)} for s, m, v in duties]
        + [{"gl_code_sap": "4200", "sku_code": s, "year": 2023, "month": m, "amount": money(v)} for s, m, v in discounts],
    )
    selling = file("Selling Costs.xlsx", "5000", [("101", 1, 40), ("102", 1, 30), ("201", 1, 20), ("101", 7, 10)])
    cogs = file("COGS.xlsx", "6000", [("101", 1, 200), ("102", 1, 150), ("201", 1, 100), ("101", 7, 30)])
    logistics = with_footer(
        "cost_rows",
        "Logistics.xlsx",
        [{"gl_code_sap": "6100", "sku_code": s, "year": 2023, "month": m, "amount": money(v)}
         for s, m, v in [("101", 1, 25), ("102", 1, 15), ("201", 1, 10)]]
        + [{"gl_code_sap": "9999", "sku_code": "101", "year": 2023, "month": 1, "amount": money(11)}],
    )
    return dd + selling + cogs + logistics


def spend_rows():
    rows = [("7000", "Alpha", 1, 100), ("7100", "Alpha", 1, 50), ("7000", "Beta", 1, 40),
            ("7000", "Gamma", 1, 10), ("7000", "Beta", 2, 60)]
    return with_footer(
        "brand_spend_rows",
        "A&P by Brand.xlsx",
        [{"gl_code_sap": c, "short_brand": b, "year": 2023, "month": m, "amount": money(v)} for c, b, m, v in rows],
    )


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("golden"))
    write_tables(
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
    return Pipeline.from_folder(spark, folder)


def _subtotals(pipeline, formulas):
    rows = pipeline.subtotals(formulas).collect()
    return {(r["subtotal"], r["sku_code"], r["month"]): (r["gl_code_sap"], r["amount"]) for r in rows}


def test_allocation(golden):
    rows = golden.pairs.select("gl_code_sap", "short_brand", "sku_code", "month", "amount").collect()
    got = sorted((r[0], r[1], r[2], r[3], r[4]) for r in rows)
    assert got == sorted(
        [
            ("7000", "Alpha", 101, 1, D("60.000000")),
            ("7000", "Alpha", 102, 1, D("40.000000")),
            ("7100", "Alpha", 101, 1, D("30.000000")),
            ("7100", "Alpha", 102, 1, D("20.000000")),
            ("7000", "Beta", 201, 1, D("40.000000")),
            ("7000", "Gamma", 301, 1, None),
        ],
        key=lambda r: (r[0], r[1], r[2], r[3], r[4] is None),
    )


def test_subtotals_as_written(golden):
    got = _subtotals(golden, "as_written")
    assert got == {
        ("NSV", 101, 1): ("1", D("540")),
        ("NSV", 102, 1): ("1", D("380")),
        ("NSV", 101, 7): ("1", D("90")),
        ("NSV", 999, 1): ("1", D("60")),
        ("3NSV", 101, 1): ("2", D("-500")),
        ("3NSV", 102, 1): ("2", D("-350")),
        ("3NSV", 101, 7): ("2", D("-80")),
        ("Gross Profit", 101, 1): ("3", D("325")),
        ("Gross Profit", 102, 1): ("3", D("215")),
        ("ST Contribution", 101, 1): ("4", D("-235")),
        ("ST Contribution", 102, 1): ("4", D("-155")),
    }


def test_subtotals_conventional(golden):
    got = {k: v[1] for k, v in _subtotals(golden, "conventional").items()}
    assert got[("3NSV", 101, 1)] == D("500")
    assert got[("Gross Profit", 101, 1)] == D("275")
    assert got[("Gross Profit", 102, 1)] == D("185")
    assert got[("ST Contribution", 101, 1)] == D("185")
    assert got[("ST Contribution", 102, 1)] == D("125")
    assert len(got) == 11


def test_ledger_and_fact_counts(golden):
    assert golden.ods_ledger.count() == 35
    assert golden.fact().count() == 46
    assert golden.mart().count() == 46


def test_sales_account_resolved(golden):
    codes = {r["source"]: r["gl_code_sap"] for r in golden.ods_ledger.where(F.col("source") == "Sales.xlsx").collect()}
    assert codes == {"Sales.xlsx": "4000"}


def test_absent_line_is_not_zero(golden):
    wide = {(r["sku_code"], r["month"]): r for r in golden.wide.collect()}
    assert wide[(201, 1)]["discounts"] is None
    assert wide[(201, 1)]["nsv"] is None
    # a line whose only amount is null totals 0
    assert wide[(102, 1)]["discounts"] == D("0")
    # the zero-total allocation books a null amount, which the A&P line counts as 0
    assert wide[(301, 1)]["a_and_p"] == D("0")
