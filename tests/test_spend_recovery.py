"""Whole-cent allocation, brand suggestions and the P&L by dated products, on small rows worked out by hand."""

from __future__ import annotations

import random
from decimal import Decimal

from ledgerline.operators.brands import nearest_texts, suggest_brands
from ledgerline.operators.cents import allocate_to_cents
from ledgerline.operators.reports import pnl_by_dated_products

D = Decimal


def test_cents_go_to_the_largest_losses(spark):
    spend = [("7000", D("1.00"), 2024, 1, "A", "spend", 1), ("7000", D("-0.05"), 2024, 1, "A", "spend", 2), ("7000", None, 2024, 1, "A", "spend", 3)]
    sales = [("b", 2, D(1)), ("b", 1, D(1)), ("a", 9, D(1)), ("c", 1, None)]
    shares = [(source, row, 5, "A", 2024, 1, amount, D(3)) for source, row, amount in sales]
    found = allocate_to_cents(
        spark.createDataFrame(spend, "gl_code_sap string, amount decimal(18,2), year int, month int, short_brand string, source string, row_index long"),
        spark.createDataFrame(shares, "source string, row_index long, sku_code int, short_brand string, year int, month int, amount decimal(18,2), brand_total decimal(28,2)"),
    )
    got = {(r.spend_row_index, r.sales_source, r.sales_row_index): r.amount for r in found.collect()}
    parts = lambda row, *amounts: dict(zip([(row, "a", 9), (row, "b", 1), (row, "b", 2), (row, "c", 1)], amounts, strict=True))
    third = D("0.33")
    assert got == (
        parts(1, third + D("0.01"), third, third, None) | parts(2, D("-0.01"), D("-0.02"), D("-0.02"), None) | parts(3, *[None] * 4)
    )


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_nearest_texts_equal_brute_force(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcé ") for _ in range(rng.randrange(12)))
    known = {word(): rng.randrange(3) for _ in range(80)}
    wanted = {word() for _ in range(150)} | {"x" * 40, ""}
    found = nearest_texts(
        spark.createDataFrame([(w,) for w in wanted], "text string"),
        spark.createDataFrame([(k, k.upper(), n) for k, n in known.items()], "text string, brand string, n_rows long"),
    )
    best = lambda w: min((edits(w, k), -n, k.upper().encode()) for k, n in known.items())
    assert {(r.text, r.brand, r.distance) for r in found.collect()} == {(w, best(w)[2].decode(), best(w)[0]) for w in wanted}


def test_suggestions_ignore_case_and_outer_spaces(spark):
    months = [("Corvalex", 5), ("corvalex", 5), ("Zeta", 1)]
    spend = [("CORVALEX ", D(2)), ("CORVALEX ", None), ("Zeto", None), ("Zeta", D(1)), (None, D(9))]
    lost, sold = "short_brand string, amount decimal(18,2)", "short_brand string, n_rows long"
    found = suggest_brands(spark.createDataFrame(spend, lost), spark.createDataFrame(months, sold))
    assert {tuple(r) for r in found.collect()} == {("CORVALEX ", "Corvalex", 0, 2, D(2)), ("Zeto", "Zeta", 1, 1, None)}
    alone = suggest_brands(spark.createDataFrame(spend[:1], lost), spark.createDataFrame([], sold))
    assert [tuple(r) for r in alone.collect()] == [("CORVALEX ", None, None, 1, D(2))]


def test_products_count_under_the_portfolio_of_the_month(spark):
    history = spark.sql(
        "SELECT * FROM VALUES (1L, 'A', 'Core', timestamp_ntz '2023-01-01', timestamp_ntz '2024-01-01'),"
        " (1L, 'A', 'Tail', timestamp_ntz '2024-01-01', timestamp_ntz '9999-01-01')"
        " AS t(sku_code, short_brand, portfolio_type, st_date_portfolio, end_date_portfolio)"
    )
    rows = [("4000", 2022, 12), ("4000", 2023, 12), ("4000", 2024, 1), ("4000", 2024, 1), ("x", 2024, 1), (None, None, None), ("4000", 2024, 13)]
    fact = spark.createDataFrame([(c, D(1), y, m, 1) for c, y, m in rows], "gl_code_sap string, amount decimal(38,6), year int, month int, sku_code int")
    accounts = spark.createDataFrame([("4000", "Gross sales")], "gl_code_sap string, pl_structure_level_1 string")
    found = {(r.portfolio_type, r.year, r.month, r.pl_structure_level_1): r.n_rows for r in pnl_by_dated_products(fact, history, accounts).collect()}
    line = "Gross sales"
    assert found == {
        (None, 2022, 12, line): 1, ("Core", 2023, 12, line): 1, ("Tail", 2024, 1, line): 2, ("Tail", 2024, 1, None): 1,
        (None, None, None, None): 1, (None, 2024, 13, line): 1,
    }


def test_cents_take_three_shuffles(spark):
    spend = spark.range(2).selectExpr(
        "'7000' AS gl_code_sap", "CAST(1 AS DECIMAL(18,2)) AS amount", "2024 AS year", "1 AS month", "'A' AS short_brand", "'spend' AS source", "id AS row_index"
    )
    shares = spark.range(9).selectExpr(
        "'sales' AS source", "id AS row_index", "5 AS sku_code", "'A' AS short_brand", "2024 AS year", "1 AS month",
        "CAST(1 AS DECIMAL(18,2)) AS amount", "CAST(9 AS DECIMAL(28,2)) AS brand_total",
    )
    plan = allocate_to_cents(spend, shares)._jdf.queryExecution().executedPlan().toString()
    # The parts' counts by range, those of each spend row, and the parts themselves.
    assert plan.count("Exchange hashpartitioning") == 3
