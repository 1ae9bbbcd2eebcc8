"""The conformed (ODS) ledger: resolved sales account, integer SKUs, allocated A&P."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.columns import normalize_sku
from ledgerline.schemas import LEDGER_AMOUNT

ODS_COLUMNS = ["gl_code_sap", "amount", "year", "month", "sku_code", "source"]


def resolve_placeholder(raw: DataFrame, sales_account: DataFrame) -> DataFrame:
    """Replace the sales placeholder code with the resolved Gross sales account.

    ``sales_account`` is the one-row (placeholder, gl_code_sap) frame; it is
    joined by broadcast on the code, so only placeholder rows pick it up.
    """
    code = sales_account.select(
        F.col("placeholder").alias("_placeholder"), F.col("gl_code_sap").alias("_resolved_code")
    )
    joined = raw.join(F.broadcast(code), raw["gl_code_sap"] == code["_placeholder"], "left")
    return joined.withColumn(
        "gl_code_sap", F.coalesce(F.col("_resolved_code"), F.col("gl_code_sap"))
    ).drop("_placeholder", "_resolved_code")


def conform_raw(raw: DataFrame, sales_account: DataFrame) -> DataFrame:
    """Raw ledger rows in ODS shape: resolved account, integer SKU, wide amount."""
    resolved = resolve_placeholder(raw, sales_account)
    return resolved.select(
        "gl_code_sap",
        F.col("amount").cast(LEDGER_AMOUNT).alias("amount"),
        "year",
        "month",
        normalize_sku("sku_raw").alias("sku_code"),
        "source",
    )


def allocated_rows(pairs: DataFrame) -> DataFrame:
    """Allocated A&P as ledger rows; they have no source file."""
    return pairs.select(
        "gl_code_sap",
        "amount",
        "year",
        "month",
        "sku_code",
        F.lit(None).cast("string").alias("source"),
    )


def ods_ledger(raw: DataFrame, sales_account: DataFrame, pairs: DataFrame) -> DataFrame:
    """Every raw ledger row, conformed, followed by the allocated A&P rows.

    Nothing is dropped for null periods, unknown SKUs or unmapped codes, and
    repeated lines stay repeated.
    """
    return conform_raw(raw, sales_account).unionByName(allocated_rows(pairs))
