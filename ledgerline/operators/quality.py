"""Data-quality checks run before loading: keys, types, footers, replays, lateness."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.columns import normalize_sku, text_key, too_long, utc_year_month_index, valid_month
from ledgerline.operators.joins import broadcast_if_small, broadcast_summary
from ledgerline.schemas import SHAPES, TOTAL_MONEY
from ledgerline.sources.sheets import row_numbers

# Dimension keys and the columns that make up a key's content.
DIMENSION_KEYS = {
    "product_master": ("sku_code", ["short_brand", "portfolio_type"]),
    "pl_accounts": ("gl_code_sap", ["pl_structure_level_1", "pl_structure_level_2", "pl_structure_level_3"]),
}


def key_violations(loadable: dict[str, DataFrame]) -> DataFrame:
    """Null keys, conflicting keys and duplicated keys of the two dimensions.

    ``loadable`` maps 'product_master' and 'pl_accounts' to their loadable rows.
    """
    parts = []
    for table, (key, content) in DIMENSION_KEYS.items():
        rows = loadable[table]
        nulls = (
            rows.where(F.col(key).isNull())
            .groupBy()
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .where(F.col("n_rows") > 0)
            .select(
                F.lit(table).alias("table_name"),
                F.lit(None).cast("string").alias("key_value"),
                F.lit("null").alias("kind"),
                "n_rows",
            )
        )
        body = F.struct(*[F.col(c) for c in content])
        repeated = (
            rows.where(F.col(key).isNotNull())
            .groupBy(key)
            .agg(
                F.count(F.lit(1)).alias("n_rows"),
                F.min(body).alias("_lo"),
                F.max(body).alias("_hi"),
            )
            .where(F.col("n_rows") > 1)
            .select(
                F.lit(table).alias("table_name"),
                text_key(key).alias("key_value"),
                F.when(F.col("_lo").eqNullSafe(F.col("_hi")), F.lit("duplicate"))
                .otherwise(F.lit("conflict"))
                .alias("kind"),
                "n_rows",
            )
        )
        parts += [nulls, repeated]
    return reduce(DataFrame.unionByName, parts)


def _table_violations(table: str, body: DataFrame) -> DataFrame:
    shape = SHAPES[table]
    checks = [
        F.when(too_long(c), F.struct(F.lit(c).alias("column_name"), F.lit("over_length").alias("rule")))
        for c in shape.text_columns
    ]
    if table in ("sales_rows", "cost_rows"):
        checks.append(
            F.when(
                F.col("sku_code").isNotNull() & normalize_sku("sku_code").isNull(),
                F.struct(F.lit("sku_code").alias("column_name"), F.lit("bad_sku").alias("rule")),
            )
        )
    if "month" in body.columns:
        checks.append(
            F.when(
                F.col("month").isNotNull() & ~valid_month("month"),
                F.struct(F.lit("month").alias("column_name"), F.lit("bad_month").alias("rule")),
            )
        )
    found = F.filter(F.array(*checks), lambda x: x.isNotNull())
    return body.select(
        F.lit(table).alias("table_name"), "file_name", "row_index", F.explode(found).alias("_v")
    ).select("table_name", "file_name", "row_index", "_v.column_name", "_v.rule")


def type_violations(bodies: dict[str, DataFrame]) -> DataFrame:
    """One row per offending cell and rule over the body rows of each table."""
    return reduce(DataFrame.unionByName, [_table_violations(t, b) for t, b in bodies.items()])


def footer_control_totals(table: str, rows: DataFrame) -> DataFrame:
    """Each file's body total against the grand total written in its footer."""
    shape = SHAPES[table]
    amount = F.col(shape.amount_column)
    distinct = rows.distinct()
    last = broadcast_if_small(row_numbers(rows, ["file_name"]).select("file_name", "_last_row_index"))
    marked = distinct.join(last, "file_name")
    in_body = F.col("row_index") <= F.col("_last_row_index") - shape.footer_rows
    per_file = marked.groupBy("file_name").agg(
        F.count(F.when(in_body, F.lit(1))).alias("n_body_rows"),
        F.coalesce(F.sum(F.when(in_body, F.coalesce(amount, F.lit(0)))), F.lit(0)).cast(TOTAL_MONEY).alias("body_total"),
        F.max(F.when(F.col("row_index") == F.col("_last_row_index") - 1, amount)).alias("footer_total"),
    )
    return per_file.select(
        F.lit(table).alias("table_name"),
        "file_name",
        "n_body_rows",
        "body_total",
        "footer_total",
        F.coalesce(F.col("footer_total") == F.col("body_total"), F.lit(False)).alias("matches"),
    )


def replayed_deliveries(table: str, rows: DataFrame) -> DataFrame:
    """Files in which some row occurs more than once with every column equal.

    Such rows share their row number, so only rows of files that repeat a number are compared.
    """
    repeating = row_numbers(rows, ["file_name"]).where("_rows > _distinct").select(F.col("file_name").alias("_file"))
    listed = broadcast_summary(repeating, rows, "file_name")
    copies = rows.join(listed, F.col("file_name").eqNullSafe(F.col("_file")), "left_semi").groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_file = copies.groupBy("file_name").agg(
        F.max("_copies").alias("copies"), F.count(F.lit(1)).alias("n_rows")
    )
    return per_file.where(F.col("copies") > 1).select(
        F.lit(table).alias("table_name"), "file_name", "copies", "n_rows"
    )


def late_arrivals(table: str, body: DataFrame) -> DataFrame:
    """Rows and amounts per period by months between the period and the load (UTC)."""
    shape = SHAPES[table]
    lag = (utc_year_month_index("loaded_at") - (F.col("year") * 12 + F.col("month"))).cast("int")
    return (
        body.select("year", "month", lag.alias("lag_months"), F.col(shape.amount_column).alias("_amount"))
        .groupBy("year", "month", "lag_months")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.sum("_amount").cast(TOTAL_MONEY).alias("amount"))
        .select(F.lit(table).alias("table_name"), "year", "month", "lag_months", "n_rows", "amount")
    )


def unknown_skus(table: str, loadable: DataFrame, products: DataFrame) -> DataFrame:
    """Raw SKU spellings whose normalised SKU is null or not a product, with counts."""
    shape = SHAPES[table]
    rows = loadable.select(
        F.col("sku_code").alias("sku_raw"),
        normalize_sku("sku_code").alias("sku_code"),
        F.col(shape.amount_column).alias("_amount"),
    )
    known = broadcast_if_small(products.select(F.col("sku_code").alias("_known_sku")))
    unknown = rows.join(known, rows["sku_code"].cast("long") == known["_known_sku"], "left_anti")
    return unknown.groupBy("sku_raw").agg(
        F.max("sku_code").alias("sku_code"),
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("_amount").cast(TOTAL_MONEY).alias("amount"),
    ).select(F.lit(table).alias("table_name"), "sku_raw", "sku_code", "n_rows", "amount")
