"""Formula sets as data: validation, custom sets and failures on missing accounts."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from ledgerline.operators import statement
from ledgerline.operators.dimensions import account_lookup, clean_accounts
from ledgerline.operators.statement import Subtotal


def _aligned(spark):
    cols = ", ".join(f"{c} decimal(38,6)" for c in statement.LINE_COLUMN_NAMES)
    rows = [(2024, 1, 1, Decimal(100), Decimal(10), Decimal(5), Decimal(20), Decimal(30), Decimal(4), Decimal(7)),
            (2024, 1, 2, Decimal(50), None, Decimal(1), Decimal(2), Decimal(3), Decimal(4), Decimal(5))]
    return spark.createDataFrame(rows, f"year int, month int, sku_code int, {cols}")


def _accounts(spark, lines):
    rows = [(str(i), line, None, None, "PL.xlsx", i) for i, line in enumerate(lines, start=1)]
    df = spark.createDataFrame(
        rows,
        "gl_code_sap string, pl_structure_level_1 string, pl_structure_level_2 string, "
        "pl_structure_level_3 string, file_name string, row_index bigint",
    )
    return account_lookup(clean_accounts(df))


def test_subtotal_needs_one_booking_target():
    with pytest.raises(ValueError):
        Subtotal("X", (("+", "cogs"),))
    with pytest.raises(ValueError):
        Subtotal("X", (("+", "cogs"),), code="9", line="COGS")
    with pytest.raises(ValueError):
        Subtotal("X", (("*", "cogs"),), code="9")


def test_unknown_operand_is_rejected():
    with pytest.raises(ValueError, match="unknown operand"):
        statement.subtotal_exprs([Subtotal("X", (("+", "Gross Margin"),), code="9")])


def test_custom_formula_set(spark):
    margin = (
        Subtotal("Net", (("+", "gross_sales"), ("-", "duties")), code="N1"),
        Subtotal("Margin", (("+", "Net"), ("-", "cogs")), line="Margin line"),
    )
    lookup = _accounts(spark, ["Margin line"])
    rows = statement.subtotal_rows(spark, _aligned(spark), lookup, margin).collect()
    got = {(r["subtotal"], r["sku_code"]): (r["gl_code_sap"], r["amount"]) for r in rows}
    # SKU 2 has no duties, so neither subtotal exists for it.
    assert got == {("Net", 1): ("N1", Decimal("90")), ("Margin", 1): ("1", Decimal("60"))}


def test_missing_line_fails_the_job(spark):
    lookup = _accounts(spark, ["Gross sales", "Gross Profit", "ST Contribution"])
    with pytest.raises(PySparkException, match="3NSV"):
        statement.subtotal_rows(spark, _aligned(spark), lookup, "as_written").collect()
    # NSV is booked to a fixed code and needs no account line.
    nsv = statement.subtotal_rows(spark, _aligned(spark), lookup, "as_written", ["NSV"]).collect()
    assert [(r["sku_code"], r["amount"]) for r in nsv] == [(1, Decimal("85"))]
