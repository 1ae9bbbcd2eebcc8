"""The P&L statement: classification, line totals and derived subtotals.

The seven line totals are one ``groupBy(year, month, sku_code)`` with a
conditional sum per line (one shuffle, map-side combined), instead of seven
aggregations joined side by side.  A line with no rows at a grain sums to
NULL, exactly like the padding of an outer join, and NULL propagates through
the subtotal arithmetic, so a subtotal exists only where all its operands do.

A formula set is data: an ordered list of ``Subtotal`` entries, each a signed
list of line columns or earlier subtotals, booked either to a fixed account
code or to the code of a P&L line looked up in the chart of accounts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.dimensions import line_codes
from ledgerline.operators.joins import bounded_broadcast, broadcast_if_small
from ledgerline.schemas import FACT_AMOUNT, GRAIN, LINE_COLUMNS, LINE_COLUMN_NAMES, LINE_NAMES


@dataclass(frozen=True)
class Subtotal:
    """One derived P&L line: name, signed operands and where it is booked."""

    name: str
    terms: tuple[tuple[str, str], ...]
    code: str | None = None
    line: str | None = None

    def __post_init__(self):
        if (self.code is None) == (self.line is None):
            raise ValueError(f"subtotal {self.name!r} needs exactly one of code or line")
        for sign, _ in self.terms:
            if sign not in ("+", "-"):
                raise ValueError(f"subtotal {self.name!r}: sign must be '+' or '-', got {sign!r}")


# The default subtotals as specified.  3NSV, Gross Profit and ST Contribution have
# unusual signs: their operands are in an order that conventional accounting reverses.
AS_WRITTEN = (
    Subtotal("NSV", (("+", "gross_sales"), ("-", "duties"), ("-", "discounts")), code="1"),
    Subtotal("3NSV", (("+", "selling_cost"), ("-", "NSV")), line="3NSV"),
    Subtotal("Gross Profit", (("+", "logistics"), ("-", "cogs"), ("-", "3NSV")), line="Gross Profit"),
    Subtotal("ST Contribution", (("+", "a_and_p"), ("-", "Gross Profit")), line="ST Contribution"),
)

# The same subtotals with conventional accounting signs (costs stored positive).
CONVENTIONAL = (
    Subtotal("NSV", (("+", "gross_sales"), ("-", "duties"), ("-", "discounts")), code="1"),
    Subtotal("3NSV", (("+", "NSV"), ("-", "selling_cost")), line="3NSV"),
    Subtotal("Gross Profit", (("+", "3NSV"), ("-", "cogs"), ("-", "logistics")), line="Gross Profit"),
    Subtotal("ST Contribution", (("+", "Gross Profit"), ("-", "a_and_p")), line="ST Contribution"),
)

FORMULA_SETS = {"as_written": AS_WRITTEN, "conventional": CONVENTIONAL}

# Column names of the four standard subtotals in wide reports.
SUBTOTAL_COLUMNS = [
    ("NSV", "nsv"),
    ("3NSV", "three_nsv"),
    ("Gross Profit", "gross_profit"),
    ("ST Contribution", "st_contribution"),
]


def formula_set(name_or_formulas) -> tuple[Subtotal, ...]:
    if isinstance(name_or_formulas, str):
        return FORMULA_SETS[name_or_formulas]
    return tuple(name_or_formulas)


def classify_ledger(ledger: DataFrame, accounts_clean: DataFrame) -> DataFrame:
    """Ledger rows whose code is in the chart, with the three P&L levels attached."""
    accounts = broadcast_if_small(
        accounts_clean.select(
            "gl_code_sap", "pl_structure_level_1", "pl_structure_level_2", "pl_structure_level_3"
        )
    )
    return ledger.join(accounts, "gl_code_sap", "inner").select(
        "gl_code_sap",
        "amount",
        "year",
        "month",
        "sku_code",
        "source",
        "pl_structure_level_1",
        "pl_structure_level_2",
        "pl_structure_level_3",
    )


def _line_rows(classified: DataFrame) -> DataFrame:
    return classified.where(
        F.col("year").isNotNull()
        & F.col("month").isNotNull()
        & F.col("sku_code").isNotNull()
        & F.col("pl_structure_level_1").isin(LINE_NAMES)
    )


def line_totals(classified: DataFrame) -> DataFrame:
    """Total of each of the seven lines per grain; null amounts count as 0."""
    return (
        _line_rows(classified)
        .groupBy(*GRAIN, F.col("pl_structure_level_1").alias("line"))
        .agg(F.sum(F.coalesce(F.col("amount"), F.lit(0))).cast(FACT_AMOUNT).alias("total"))
    )


def aligned_lines(classified: DataFrame) -> DataFrame:
    """The seven line totals side by side per grain; an absent line stays null."""
    level = F.col("pl_structure_level_1")
    sums = [
        F.sum(F.when(level == F.lit(name), F.coalesce(F.col("amount"), F.lit(0))))
        .cast(FACT_AMOUNT)
        .alias(column)
        for name, column in LINE_COLUMNS
    ]
    return _line_rows(classified).groupBy(*GRAIN).agg(*sums)


def subtotal_exprs(formulas) -> dict[str, Column]:
    """Column expression of every subtotal over the aligned line columns."""
    exprs: dict[str, Column] = {}
    for subtotal in formula_set(formulas):
        value = None
        for sign, operand in subtotal.terms:
            if operand in exprs:
                term = exprs[operand]
            elif operand in LINE_COLUMN_NAMES:
                term = F.col(operand)
            else:
                raise ValueError(f"subtotal {subtotal.name!r}: unknown operand {operand!r}")
            if value is None:
                value = term if sign == "+" else -term
            else:
                value = value + term if sign == "+" else value - term
        if value is None:
            raise ValueError(f"subtotal {subtotal.name!r} has no operands")
        exprs[subtotal.name] = value.cast(FACT_AMOUNT)
    return exprs


def subtotal_codes(spark: SparkSession, formulas, lookup: DataFrame, names: list[str]) -> DataFrame:
    """(key = subtotal name, gl_code_sap) for the named subtotals.

    Fixed codes come from the formula; line codes from the account lookup,
    and a line missing from the chart fails the job.
    """
    chosen = [s for s in formula_set(formulas) if s.name in names]
    fixed = [(s.name, s.code) for s in chosen if s.code is not None]
    looked_up = [(s.name, s.line) for s in chosen if s.line is not None]
    frames = []
    if fixed:
        frames.append(spark.createDataFrame(fixed, "key string, gl_code_sap string"))
    if looked_up:
        frames.append(line_codes(spark, lookup, looked_up).select("key", "gl_code_sap"))
    codes = frames[0]
    for extra in frames[1:]:
        codes = codes.unionByName(extra)
    return bounded_broadcast(codes)


def subtotal_rows(
    spark: SparkSession,
    aligned: DataFrame,
    lookup: DataFrame,
    formulas="as_written",
    names: list[str] | None = None,
) -> DataFrame:
    """Subtotal rows (subtotal, gl_code_sap, amount, year, month, sku_code).

    Only the named subtotals are returned (all by default); earlier ones are
    still evaluated where later ones depend on them.
    """
    exprs = subtotal_exprs(formulas)
    wanted = list(exprs) if names is None else [n for n in exprs if n in names]
    stacked = F.explode(
        F.array(*[F.struct(F.lit(n).alias("subtotal"), exprs[n].alias("amount")) for n in wanted])
    )
    rows = (
        aligned.select(*GRAIN, stacked.alias("_s"))
        .select("_s.subtotal", "_s.amount", *GRAIN)
        .where(F.col("amount").isNotNull())
    )
    codes = subtotal_codes(spark, formulas, lookup, wanted)
    joined = rows.join(codes, rows["subtotal"] == codes["key"], "inner")
    return joined.select("subtotal", "gl_code_sap", "amount", *GRAIN)


def subtotal_ledger_rows(subtotals: DataFrame) -> DataFrame:
    """Subtotal rows in ledger shape (gl_code_sap, amount, year, month, sku_code)."""
    return subtotals.select("gl_code_sap", "amount", *GRAIN)


def pnl_fact(ledger: DataFrame, subtotals: DataFrame) -> DataFrame:
    """Every conformed ledger row plus the subtotal rows (source null on those)."""
    detail = ledger.select(
        "gl_code_sap",
        F.col("amount").cast(FACT_AMOUNT).alias("amount"),
        "year",
        "month",
        "sku_code",
        "source",
    )
    derived = subtotals.select(
        "gl_code_sap",
        "amount",
        "year",
        "month",
        "sku_code",
        F.lit(None).cast("string").alias("source"),
    )
    return detail.unionByName(derived)


def pnl_wide(aligned: DataFrame, formulas="as_written", *more: str) -> DataFrame:
    """One statement row per grain: seven lines, the four standard subtotals and any ``more`` columns."""
    exprs = subtotal_exprs(formulas)
    return aligned.select(
        *GRAIN,
        *LINE_COLUMN_NAMES,
        *[exprs[name].alias(column) for name, column in SUBTOTAL_COLUMNS],
        *more,
    )


def formula_comparison(aligned: DataFrame, left="as_written", right="conventional") -> DataFrame:
    """Each existing subtotal under two formula sets side by side."""
    a, b = subtotal_exprs(left), subtotal_exprs(right)
    names = [n for n in a if n in b]
    stacked = F.explode(
        F.array(
            *[
                F.struct(F.lit(n).alias("subtotal"), a[n].alias("as_written"), b[n].alias("conventional"))
                for n in names
            ]
        )
    )
    return (
        aligned.select(*GRAIN, stacked.alias("_s"))
        .select(*GRAIN, "_s.subtotal", "_s.as_written", "_s.conventional")
        .where(F.col("as_written").isNotNull() | F.col("conventional").isNotNull())
    )


def subtotal_values(aligned: DataFrame, formulas="conventional") -> DataFrame:
    """The four standard subtotals of each SKU and month under one formula set, null where absent."""
    exprs = subtotal_exprs(formulas)
    return aligned.select(*GRAIN, *(exprs[name].cast(FACT_AMOUNT).alias(column) for name, column in SUBTOTAL_COLUMNS))


def subtotal_coverage(wide: DataFrame) -> DataFrame:
    """Per period: grains, grains with gross sales, and grains reaching each subtotal."""
    return wide.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("n_grains"),
        F.count("gross_sales").alias("n_gross_sales"),
        F.count("nsv").alias("n_nsv"),
        F.count("three_nsv").alias("n_three_nsv"),
        F.count("gross_profit").alias("n_gross_profit"),
        F.count("st_contribution").alias("n_st_contribution"),
    )
