"""Estimates for late costs, the origin of each contribution, and postings that look mistyped."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.columns import normalize_sku
from ledgerline.operators.joins import broadcast_if_small
from ledgerline.operators.ledger import resolve_placeholder
from ledgerline.operators.statement import pnl_wide, subtotal_exprs
from ledgerline.schemas import FACT_AMOUNT, GRAIN, LINE_COLUMN_NAMES, LINE_NAMES

COST_COLUMNS = [c for c in LINE_COLUMN_NAMES if c != "gross_sales"]


def _proportion(amount: Column, part: Column, whole: Column) -> Column:
    """amount * part / whole, worked out exactly and rounded half away from zero to 2 decimals; null if whole is 0."""
    number = lambda value, unit, digits: (value * unit).cast(f"decimal({digits},0)")
    # In cents and millionths of a cent's hundredfold: sales have two decimals, cost lines up to six.
    product = number(amount, 100, 17) * number(part, 1_000_000, 20)
    divisor = F.abs(number(whole, 100, 20)) * 10_000
    divisor = F.when(divisor != 0, divisor)
    left = F.pmod(F.abs(product), divisor)
    cents = ((F.abs(product) - left) / divisor).cast("decimal(30,0)") + F.when(2 * left >= divisor, 1).otherwise(0)
    return (cents * F.signum(product).cast("int") * F.signum(whole).cast("int") / 100).cast(FACT_AMOUNT)


def accrue_missing_costs(aligned: DataFrame) -> DataFrame:
    """The P&L of each SKU and month with sales; cost lines that are missing are estimated from its other months.

    An estimate keeps the line's ratio to gross sales over all months of the SKU that have both.
    Subtotals follow the conventional formulas; ``n_estimated`` counts the estimated lines.
    """
    selling = aligned.where("gross_sales IS NOT NULL")
    known = selling.groupBy("sku_code").agg(
        *(F.sum(c).alias(f"_{c}") for c in COST_COLUMNS),
        *(F.sum(F.when(F.col(c).isNotNull(), F.col("gross_sales"))).alias(f"_sales_{c}") for c in COST_COLUMNS),
    )
    rows = selling.join(known, "sku_code", "left")
    estimate = {c: _proportion(F.col("gross_sales"), F.col(f"_{c}"), F.col(f"_sales_{c}")) for c in COST_COLUMNS}
    missing = [F.when(F.col(c).isNull() & estimate[c].isNotNull(), 1).otherwise(0) for c in COST_COLUMNS]
    rows = rows.withColumn("n_estimated", reduce(Column.__add__, missing)).withColumns({c: F.coalesce(F.col(c), e) for c, e in estimate.items()})
    return pnl_wide(rows, "conventional", "n_estimated")


def trace_contribution(
    sheets: dict[str, DataFrame], pairs: DataFrame, sales_account: DataFrame, accounts: DataFrame, aligned: DataFrame
) -> DataFrame:
    """The workbook rows that each SKU's monthly conventional ST Contribution is made of, with their effects.

    ``sheets`` maps sales_rows and cost_rows to raw ledger rows; spend rows come from the allocation
    ``pairs``, once for each SKU.  The effects of a SKU and month add up to its contribution.
    """
    columns = ["table_name", "source", "row_index", "gl_code_sap", *GRAIN, "amount"]
    parts = [
        resolve_placeholder(rows, sales_account).withColumns({"table_name": F.lit(table), "sku_code": normalize_sku("sku_raw")}).select(*columns)
        for table, rows in sheets.items()
    ]
    spend = pairs.groupBy("spend_source", "spend_row_index", "gl_code_sap", *GRAIN).agg(F.sum("amount").alias("amount")).select(
        F.lit("brand_spend_rows").alias("table_name"), F.col("spend_source").alias("source"),
        F.col("spend_row_index").alias("row_index"), "gl_code_sap", *GRAIN, "amount",
    )
    lines = accounts.where(F.col("pl_structure_level_1").isin(LINE_NAMES)).select("gl_code_sap", F.col("pl_structure_level_1").alias("line"))
    reached = aligned.where(subtotal_exprs("conventional")["ST Contribution"].isNotNull()).select(*GRAIN)
    amount = F.coalesce("amount", F.lit(0))
    return (
        reduce(DataFrame.unionByName, [*parts, spend])
        .join(broadcast_if_small(lines), "gl_code_sap").join(reached, GRAIN, "left_semi")
        .select(
            *GRAIN, "table_name", "source", "row_index", "gl_code_sap", "line",
            F.when(F.col("line") == "Gross sales", amount).otherwise(-amount).cast(FACT_AMOUNT).alias("effect"),
        )
    )


def unusual_postings(sheets: dict[str, DataFrame], factor: int) -> DataFrame:
    """Ledger rows of at least ``factor`` times the amount that their sheet, account and SKU usually carry.

    The usual amount is the exact median of the absolute amounts, zeros and nulls left out.  It is
    found over counts of equal amounts, so a SKU with very many rows is no larger than its distinct amounts.
    """
    group = ["table_name", "gl_code_sap", "sku_code"]
    rows = reduce(
        DataFrame.unionByName,
        [df.withColumns({"table_name": F.lit(t), "sku_code": normalize_sku("sku_raw"), "size": F.abs("amount")}) for t, df in sheets.items()],
    ).where("size > 0")
    counts = rows.groupBy(*group, "size").agg(F.count(F.lit(1)).alias("n"))
    upto = F.sum("n").over(Window.partitionBy(*group).orderBy("size"))
    ranked = counts.withColumns({"upto": upto, "total": F.sum("n").over(Window.partitionBy(*group))})
    # The middle row, or the two around the middle, counted from 1.
    holds = lambda place: (F.col("upto") >= place) & (F.col("upto") - F.col("n") < place)
    lower, upper = F.expr("(total + 1) div 2"), F.expr("total div 2 + 1")
    typical = ranked.groupBy(*group).agg(
        ((F.max(F.when(holds(lower), F.col("size"))) + F.max(F.when(holds(upper), F.col("size")))) / 2).cast("decimal(20,3)").alias("typical_amount")
    )
    same = [F.col(f"r.{c}").eqNullSafe(F.col(f"t.{c}")) for c in group]
    found = rows.alias("r").join(broadcast_if_small(typical).alias("t"), reduce(Column.__and__, same))
    return found.where(F.col("size") >= factor * F.col("typical_amount")).select(
        "r.table_name", "source", "row_index", "r.gl_code_sap", "r.sku_code", "year", "month", "amount", "typical_amount"
    )
