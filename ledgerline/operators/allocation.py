"""Brand A&P allocation: spread each brand's monthly spend over its SKUs by sales.

Plan shape, chosen for skew (one SKU may carry a large share of all rows):

* brand-month sales totals are a hash aggregation with map-side combine, then
  joined back to the sales rows, instead of a window that would put a whole
  brand-month in one task;
* spend rows meet the sales rows in an equi-join on (brand, year, month); the
  spend side is broadcast when its size check passes, otherwise the join
  shuffles and adaptive execution splits hot brand-months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.columns import normalize_sku
from ledgerline.operators.joins import broadcast_if_small
from ledgerline.schemas import LEDGER_AMOUNT, SALES_PLACEHOLDER, TOTAL_MONEY

BRAND_MONTH = ["short_brand", "year", "month"]


def sales_rows_of(raw: DataFrame) -> DataFrame:
    """Sales rows of the raw ledger (those booked to the placeholder), SKU normalised."""
    return raw.where(F.col("gl_code_sap") == F.lit(SALES_PLACEHOLDER)).select(
        "source",
        "row_index",
        normalize_sku("sku_raw").alias("sku_code"),
        "year",
        "month",
        "amount",
    )


def sales_with_brand(raw: DataFrame, products_clean: DataFrame) -> DataFrame:
    """Sales rows whose SKU is in the product dimension, with brand and portfolio."""
    sales = sales_rows_of(raw)
    products = broadcast_if_small(
        products_clean.select(
            F.col("sku_code").alias("_product_sku"), "short_brand", "portfolio_type"
        )
    )
    joined = sales.join(products, sales["sku_code"].cast("long") == products["_product_sku"], "inner")
    return joined.select(
        "source", "row_index", "sku_code", "year", "month", "amount", "short_brand", "portfolio_type"
    )


def _keyed(matched: DataFrame) -> DataFrame:
    return matched.where(
        F.col("short_brand").isNotNull() & F.col("year").isNotNull() & F.col("month").isNotNull()
    )


def brand_totals(matched: DataFrame) -> DataFrame:
    """Sum of matched sales per brand and month: the allocation denominators."""
    return (
        _keyed(matched)
        .groupBy(*BRAND_MONTH)
        .agg(F.sum("amount").cast(TOTAL_MONEY).alias("brand_total"))
    )


def brand_month_sales(matched: DataFrame) -> DataFrame:
    """Brand-month totals with their row and distinct-SKU counts."""
    return (
        _keyed(matched)
        .groupBy(*BRAND_MONTH)
        .agg(
            F.sum("amount").cast(TOTAL_MONEY).alias("brand_total"),
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("sku_code").alias("n_skus"),
        )
    )


def sales_share(matched: DataFrame) -> DataFrame:
    """Each keyed sales row with its brand-month total and its share of it.

    The share is a double and is not clamped; it is null when the amount or
    the total is null or the total is zero.
    """
    totals = broadcast_if_small(brand_totals(matched))
    rows = _keyed(matched).join(totals, BRAND_MONTH, "inner")
    amount = F.col("amount").cast("double")
    total = F.col("brand_total").cast("double")
    share = F.when(total != 0, amount / total)
    return rows.select(
        "source",
        "row_index",
        "sku_code",
        "short_brand",
        "year",
        "month",
        "amount",
        "brand_total",
        share.alias("share"),
    )


def spend_rows(spend_loadable: DataFrame) -> DataFrame:
    """Loadable brand spend rows in ledger column names."""
    return spend_loadable.select(
        "gl_code_sap",
        "amount",
        "year",
        "month",
        "short_brand",
        F.col("file_name").alias("source"),
        "row_index",
    )


def spend_and_sales(spend: DataFrame, shares: DataFrame) -> DataFrame:
    """One row per (spend row, sales row) of the same brand and month, with both amounts and the brand's total."""
    s = spend.select(
        "gl_code_sap",
        F.col("amount").alias("spend_amount"),
        *BRAND_MONTH,
        F.col("source").alias("spend_source"),
        F.col("row_index").alias("spend_row_index"),
    )
    r = shares.select(
        F.col("source").alias("sales_source"),
        F.col("row_index").alias("sales_row_index"),
        "sku_code",
        *BRAND_MONTH,
        F.col("amount").alias("sales_amount"),
        "brand_total",
    )
    return r.join(broadcast_if_small(s), BRAND_MONTH, "inner")


def allocation_pairs(spend: DataFrame, shares: DataFrame) -> DataFrame:
    """One row per (spend row, sales row) of the same brand and month.

    amount = spend * sales / brand total, multiplied before dividing and
    rounded half away from zero to 6 decimals; null when an input is null or
    the total is zero.  Keeps short_brand for brand-level reports.
    """
    amount = F.try_divide(F.col("spend_amount") * F.col("sales_amount"), F.col("brand_total"))
    return spend_and_sales(spend, shares).select(
        "gl_code_sap",
        "sku_code",
        "year",
        "month",
        amount.cast(LEDGER_AMOUNT).alias("amount"),
        "spend_source",
        "spend_row_index",
        "sales_source",
        "sales_row_index",
        "short_brand",
    )


def allocate_brand_spend(pairs: DataFrame) -> DataFrame:
    """Allocated A&P rows with the spend and sales rows they come from."""
    return pairs.drop("short_brand")


def _per_spend_row(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy(
        F.col("spend_source").alias("source"), F.col("spend_row_index").alias("row_index")
    ).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("amount").alias("_n_amounts"),
        F.sum("amount").alias("allocated_total"),
    )


def unallocated_brand_spend(spend: DataFrame, pairs: DataFrame) -> DataFrame:
    """Spend rows that reach no SKU with a non-null amount, with the first reason."""
    per_row = _per_spend_row(pairs)
    joined = spend.join(per_row, ["source", "row_index"], "left")
    null_key = F.col("short_brand").isNull() | F.col("year").isNull() | F.col("month").isNull()
    reason = (
        F.when(null_key, F.lit("null_key"))
        .when(F.col("amount").isNull(), F.lit("null_amount"))
        .when(F.col("n_rows").isNull(), F.lit("no_sales"))
        .otherwise(F.lit("zero_total"))
    )
    return joined.where(F.coalesce(F.col("_n_amounts"), F.lit(0)) == 0).select(
        "source",
        "row_index",
        "gl_code_sap",
        "short_brand",
        "year",
        "month",
        "amount",
        reason.alias("reason"),
    )


def allocation_reconciliation(spend: DataFrame, pairs: DataFrame) -> DataFrame:
    """Each matched spend row against the sum of its SKU allocations."""
    per_row = _per_spend_row(pairs)
    joined = spend.join(per_row, ["source", "row_index"], "inner")
    total = F.col("allocated_total").cast("decimal(38,6)")
    return joined.select(
        "source",
        "row_index",
        "short_brand",
        "year",
        "month",
        "amount",
        total.alias("allocated_total"),
        "n_rows",
        (total - F.col("amount")).cast("decimal(38,6)").alias("difference"),
    )


def allocation_by_account(spend: DataFrame, pairs: DataFrame) -> DataFrame:
    """Booked spend per brand, month and account, split into what reached SKUs and what was lost."""
    rows = spend.join(_per_spend_row(pairs), ["source", "row_index"], "left")
    lost = F.coalesce(F.col("_n_amounts"), F.lit(0)) == 0
    total = lambda value, kind: F.coalesce(F.sum(value), F.lit(0)).cast(kind)
    return rows.groupBy(*BRAND_MONTH, "gl_code_sap").agg(
        total(F.col("amount"), TOTAL_MONEY).alias("booked"),
        total(F.col("allocated_total"), "decimal(38,6)").alias("allocated"),
        total(F.when(lost, F.col("amount")), TOTAL_MONEY).alias("lost"),
    )


def brand_spend_coverage(spend: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per brand and month: spend booked, A&P that reached SKUs, and how many SKUs."""
    keyed = spend.where(
        F.col("short_brand").isNotNull() & F.col("year").isNotNull() & F.col("month").isNotNull()
    )
    booked = keyed.groupBy(*BRAND_MONTH).agg(
        F.sum("amount").cast(TOTAL_MONEY).alias("spend"),
        F.count(F.lit(1)).alias("n_spend_rows"),
    )
    reached = pairs.groupBy(*BRAND_MONTH).agg(
        F.sum("amount").cast("decimal(38,6)").alias("allocated"),
        F.count_distinct("sku_code").alias("n_skus"),
    )
    joined = booked.join(reached, BRAND_MONTH, "left")
    return joined.select(
        *BRAND_MONTH,
        "spend",
        "allocated",
        "n_spend_rows",
        F.coalesce(F.col("n_skus"), F.lit(0)).cast("long").alias("n_skus"),
    )
