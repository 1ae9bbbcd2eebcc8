"""Dimensions: chart of accounts, products, account lookups, validity and calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.columns import half_year, quarter
from ledgerline.operators.joins import bounded_broadcast
from ledgerline.schemas import OPEN_END, SALES_PLACEHOLDER

ACCOUNT_LEVELS = ["pl_structure_level_1", "pl_structure_level_2", "pl_structure_level_3"]


def _single_content(keyed: DataFrame, key: str, content: list[str], order: list[str]) -> DataFrame:
    """Collapse rows per key; keys whose rows carry different contents are dropped.

    Identical rows (nulls equal to nulls) count once; the first in ``order``
    is kept.  Runs as one hash aggregation with map-side combine, so a key
    repeated many times does not gather its rows in one task.
    """
    content_struct = F.struct(*[F.col(c) for c in content])
    first = F.min(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in content])).alias("_first")
    grouped = keyed.groupBy(key).agg(
        first,
        F.min(content_struct).alias("_lo"),
        F.max(content_struct).alias("_hi"),
    )
    return grouped.where(F.col("_lo").eqNullSafe(F.col("_hi"))).select(
        key, *[F.col(f"_first.{c}").alias(c) for c in order + content]
    )


def clean_accounts(accounts_loadable: DataFrame) -> DataFrame:
    """Coded accounts, one row per code; codes with conflicting rows are left out.

    Codes stay exactly as written (spaces and case included); an empty string
    is a code.  Returns gl_code_sap, the three levels, row_index and file_name
    (sheet order for lookups).
    """
    coded = accounts_loadable.where(F.col("gl_code_sap").isNotNull())
    one = _single_content(coded, "gl_code_sap", ACCOUNT_LEVELS, ["file_name", "row_index"])
    return one.select("gl_code_sap", *ACCOUNT_LEVELS, "row_index", "file_name")


def clean_products(products_loadable: DataFrame) -> DataFrame:
    """Product dimension: one row per SKU, null and conflicting SKUs quarantined."""
    keyed = products_loadable.where(F.col("sku_code").isNotNull())
    one = _single_content(keyed, "sku_code", ["short_brand", "portfolio_type"], ["file_name", "row_index"])
    return one.select("sku_code", "short_brand", "portfolio_type")


def account_lookup(accounts_clean: DataFrame) -> DataFrame:
    """Each P&L line's booking code: its account first in sheet order."""
    return (
        accounts_clean.where(F.col("pl_structure_level_1").isNotNull())
        .groupBy("pl_structure_level_1")
        .agg(F.min(F.struct("file_name", "row_index", "gl_code_sap")).alias("_first"))
        .select("pl_structure_level_1", F.col("_first.gl_code_sap").alias("gl_code_sap"))
    )


def line_codes(spark: SparkSession, lookup: DataFrame, lines: list[tuple[str, str]]) -> DataFrame:
    """Codes for (key, P&L line) pairs; the job fails when a line has no account.

    The pairs are a parameter list, so the result is small by construction.
    """
    wanted = spark.createDataFrame(lines, "key string, pl_structure_level_1 string")
    joined = wanted.join(lookup, "pl_structure_level_1", "left")
    code = F.when(
        F.col("gl_code_sap").isNull(),
        F.raise_error(F.concat(F.lit("chart of accounts has no account for line "), F.col("pl_structure_level_1"))),
    ).otherwise(F.col("gl_code_sap"))
    return bounded_broadcast(joined.select("key", "pl_structure_level_1", code.cast("string").alias("gl_code_sap")))


def resolve_sales_account(spark: SparkSession, lookup: DataFrame) -> DataFrame:
    """One row: the sales placeholder and the Gross sales account replacing it."""
    codes = line_codes(spark, lookup, [(SALES_PLACEHOLDER, "Gross sales")])
    return codes.select(F.col("key").alias("placeholder"), "gl_code_sap")


def product_validity(products_clean: DataFrame, as_of: str | None = None) -> DataFrame:
    """Stamp every product with [as_of, open end); as_of defaults to the local time now."""
    start = F.localtimestamp() if as_of is None else F.lit(as_of).cast(T.TimestampNTZType())
    return products_clean.select(
        "sku_code",
        "short_brand",
        "portfolio_type",
        start.alias("st_date_portfolio"),
        F.lit(OPEN_END).cast(T.TimestampNTZType()).alias("end_date_portfolio"),
    )


def next_product_history(history: DataFrame, products_clean: DataFrame, delivered: str) -> DataFrame:
    """The product history after a full delivery of the product dimension.

    Open rows whose product is missing or differs end at ``delivered``, where
    new and changed products start.  A row that would start and end at the same
    time, because a delivery was corrected on its own date, is left out.
    """
    at, end = F.lit(delivered).cast(T.TimestampNTZType()), F.lit(OPEN_END).cast(T.TimestampNTZType())
    content = ["short_brand", "portfolio_type"]
    version = lambda side, start, stop: F.struct(
        F.col(f"{side}.sku_code").alias("sku_code"), *(F.col(f"{side}.{c}").alias(c) for c in content),
        start.alias("st_date_portfolio"), stop.alias("end_date_portfolio"),
    )
    is_open = F.col("end_date_portfolio") == end
    started = F.col("h.st_date_portfolio")
    both = history.where(is_open).alias("h").join(products_clean.alias("p"), F.col("h.sku_code") == F.col("p.sku_code"), "full")
    known, delivers = F.col("h.sku_code").isNotNull(), F.col("p.sku_code").isNotNull()
    same = known & delivers
    for c in content:
        same = same & F.col(f"h.{c}").eqNullSafe(F.col(f"p.{c}"))
    versions = F.array(
        F.when(same, version("h", started, end)),
        F.when(~same & known & (started < at), version("h", started, at)),
        F.when(~same & delivers, version("p", at, end)),
    )
    current = both.select(F.explode(F.filter(versions, lambda v: v.isNotNull())).alias("_v")).select("_v.*")
    return history.where(~is_open).unionByName(current)


def calendar_dim(spark: SparkSession) -> DataFrame:
    """Months 1 to 12 with their half-year and quarter."""
    months = spark.range(1, 13).select(F.col("id").cast("int").alias("month"))
    return months.select("month", half_year("month").alias("half_year"), quarter("month").alias("quarter"))
