"""Reports over the ledger, the fact table and the reporting view."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.columns import half_year, quarter, text_key, valid_month
from ledgerline.operators.joins import bounded_broadcast, broadcast_if_small
from ledgerline.schemas import FACT_AMOUNT, LINE_COLUMN_NAMES, LINE_COLUMNS

# Statement columns of the per-SKU statement, summed in the brand statement.
SUBTOTAL_NAMES = ["nsv", "three_nsv", "gross_profit", "st_contribution"]
STATEMENT_COLUMNS = LINE_COLUMN_NAMES + SUBTOTAL_NAMES

MART_COLUMNS = [
    "gl_code_sap",
    "amount",
    "year",
    "month",
    "sku_code",
    "source",
    "short_brand",
    "portfolio_type",
    "pl_structure_level_1",
    "pl_structure_level_2",
    "pl_structure_level_3",
    "half_year",
    "quarter",
]


def mart_rows(fact: DataFrame, products: DataFrame, accounts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Every fact row with product, account and calendar attributes (left joins).

    Each key column appears once; rows without a dimension match keep null
    attributes and are never dropped.
    """
    p = broadcast_if_small(
        products.select(F.col("sku_code").alias("_p_sku"), "short_brand", "portfolio_type")
    )
    a = broadcast_if_small(
        accounts.select(
            F.col("gl_code_sap").alias("_a_code"),
            "pl_structure_level_1",
            "pl_structure_level_2",
            "pl_structure_level_3",
        )
    )
    c = bounded_broadcast(calendar.select(F.col("month").alias("_c_month"), "half_year", "quarter"))
    joined = (
        fact.join(p, fact["sku_code"].cast("long") == p["_p_sku"], "left")
        .join(a, F.col("gl_code_sap") == a["_a_code"], "left")
        .join(c, F.col("month") == c["_c_month"], "left")
    )
    return joined.select(*MART_COLUMNS)


def _amount_report(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(
        F.sum("amount").cast(FACT_AMOUNT).alias("amount"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def month_totals(mart: DataFrame) -> DataFrame:
    """Monthly totals per P&L line for all products, each portfolio and each brand.

    Rows are added up per brand and portfolio first, so the three levels read few rows.
    """
    line = ["year", "month", "pl_structure_level_1"]
    base = _amount_report(mart, [*line, "portfolio_type", "short_brand"])
    level = lambda name, value: F.struct(F.lit(name).alias("product_level"), value.cast("string").alias("product"))
    levels = F.array(level("all", F.lit(None)), *(level(c, F.col(c)) for c in ("portfolio_type", "short_brand")))
    rows = base.select(*line, "amount", "n_rows", F.explode(levels).alias("_l")).select(*line, "_l.*", "amount", "n_rows")
    return _added_up(rows, [*line, "product_level", "product"])


def _added_up(totals: DataFrame, keys: list[str]) -> DataFrame:
    return totals.groupBy(*keys).agg(F.sum("amount").cast(FACT_AMOUNT).alias("amount"), F.sum("n_rows").alias("n_rows"))


def pnl_cube(totals: DataFrame) -> DataFrame:
    """Totals of every pair of a time level and a product level, from monthly totals."""
    times = {"year": F.lit(None).cast("int"), "half_year": half_year("month"), "quarter": quarter("month"), "month": F.col("month")}
    levels = F.array(*(F.struct(F.lit(name).alias("time_level"), period.alias("period")) for name, period in times.items()))
    keys = ["year", "product_level", "product", "pl_structure_level_1"]
    rows = totals.select(*keys, "amount", "n_rows", F.explode(levels).alias("_t")).select("_t.*", *keys, "amount", "n_rows")
    return _added_up(rows, ["time_level", "year", "period", *keys[1:]])


def pnl_by_brand_month(mart: DataFrame) -> DataFrame:
    return _amount_report(mart, ["short_brand", "year", "month", "pl_structure_level_1"])


def pnl_by_quarter(mart: DataFrame) -> DataFrame:
    return _amount_report(mart, ["year", "quarter", "pl_structure_level_1"])


def pnl_by_half_year(mart: DataFrame) -> DataFrame:
    return _amount_report(mart, ["year", "half_year", "pl_structure_level_1"])


def pnl_by_portfolio(mart: DataFrame) -> DataFrame:
    return _amount_report(mart, ["portfolio_type", "year", "pl_structure_level_1"])


def pnl_by_dated_products(fact: DataFrame, history: DataFrame, accounts: DataFrame) -> DataFrame:
    """The P&L by the brand and portfolio that each product belonged to on the first day of the month.

    ``history`` holds versions of products with intervals that don't overlap, so no fact row is doubled;
    rows without a valid version keep null attributes.  Facts are added up per SKU and account first.
    """
    grain = ["year", "month", "sku_code", "gl_code_sap"]
    versions = broadcast_if_small(
        history.select(F.col("sku_code").alias("_sku"), "short_brand", "portfolio_type", "st_date_portfolio", "end_date_portfolio")
    )
    lines = broadcast_if_small(accounts.select(F.col("gl_code_sap").alias("_code"), "pl_structure_level_1"))
    dated = valid_month("month") & F.col("year").between(1, 9999)
    first_day = F.when(dated, F.make_date("year", "month", F.lit(1))).cast("timestamp_ntz")
    valid = (F.col("st_date_portfolio") <= F.col("_day")) & (F.col("_day") < F.col("end_date_portfolio"))
    rows = (
        _amount_report(fact, grain).withColumn("_day", first_day)
        .join(versions, (F.col("sku_code").cast("long") == F.col("_sku")) & valid, "left")
        .join(lines, F.col("gl_code_sap") == F.col("_code"), "left")
    )
    return _added_up(rows, ["short_brand", "portfolio_type", "year", "month", "pl_structure_level_1"])


def pnl_by_account_level(mart: DataFrame) -> DataFrame:
    return _amount_report(
        mart, ["year", "pl_structure_level_1", "pl_structure_level_2", "pl_structure_level_3"]
    )


def ledger_source_totals(ledger: DataFrame) -> DataFrame:
    """Rows and amounts per source file and account (allocated rows: null source)."""
    return ledger.groupBy("source", "gl_code_sap").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("amount").cast(FACT_AMOUNT).alias("amount"),
    )


def unmapped_ledger_accounts(ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    """Ledger amounts on codes missing from the chart (null codes included)."""
    codes = broadcast_if_small(accounts.select("gl_code_sap"))
    unmapped = ledger.join(codes, "gl_code_sap", "left_anti")
    return unmapped.groupBy("gl_code_sap").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("amount").cast(FACT_AMOUNT).alias("amount"),
    )


def top_skus_by_contribution(subtotals: DataFrame, k: int = 10) -> DataFrame:
    """Per year, the k SKUs with the largest conventional ST Contribution.

    Ties go to the smaller SKU.  The rank filter lets Spark keep only each
    task's top k per year before the shuffle (window group limit).
    """
    per_sku = (
        subtotals.where("st_contribution IS NOT NULL AND year IS NOT NULL")
        .groupBy("year", "sku_code")
        .agg(F.sum("st_contribution").cast(FACT_AMOUNT).alias("st_contribution"))
    )
    order = Window.partitionBy("year").orderBy(F.col("st_contribution").desc(), F.col("sku_code").asc())
    ranked = per_sku.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select(
        "year", F.col("rank").cast("int").alias("rank"), "sku_code", "st_contribution"
    )


def sku_margin_trend(subtotals: DataFrame) -> DataFrame:
    """Each SKU's monthly Gross Profit and its share of NSV, with the change since the month before.

    A change is null where the SKU has no row in the month directly before, and for months
    outside the calendar.  A SKU has a row a month at most, so its history fits one task.
    """
    number = F.when(valid_month("month"), F.col("year").cast("long") * 12 + F.col("month"))
    rows = subtotals.where("gross_profit IS NOT NULL").select(
        "year", "month", "sku_code", "gross_profit", "nsv", number.alias("_month"),
        F.when(F.col("nsv") != 0, F.try_divide("gross_profit", "nsv").cast(FACT_AMOUNT)).alias("margin"),
    )
    history = Window.partitionBy("sku_code").orderBy("_month")
    follows = F.lag("_month").over(history) == F.col("_month") - 1
    change = lambda name: F.when(follows, F.col(name) - F.lag(name).over(history)).cast(FACT_AMOUNT)
    changed = rows.withColumns({"gross_profit_change": change("gross_profit"), "margin_change": change("margin")})
    return changed.withColumn("margin_falls", F.col("margin_change") < 0).drop("_month").select(
        "year", "month", "sku_code", "gross_profit", "nsv", "margin", "gross_profit_change", "margin_change", "margin_falls"
    )


def contribution_bridge(aligned: DataFrame, st_contribution: Column, products: DataFrame) -> DataFrame:
    """What changed each brand's ST Contribution against the year before: (short_brand, year, driver, effect).

    SKUs with rows in one of the two years only count whole, as new or dropped;
    for the others each P&L line has its own effect.  ``st_contribution`` is the
    conventional subtotal over the line columns.  A brand's effects sum to its
    change.  Years without a year before them have no rows.
    """
    measures = [*LINE_COLUMN_NAMES, "_total"]
    # Each month counts for its own year and, negated, for the next one.
    years = F.array(
        F.struct(F.col("year").cast("long").alias("year"), F.lit(1).alias("sign")),
        F.struct((F.col("year").cast("long") + 1).alias("year"), F.lit(-1).alias("sign")),
    )
    changes = (
        aligned.withColumn("_total", st_contribution).where("_total IS NOT NULL")
        .select("sku_code", *measures, F.explode(years).alias("_y"))
        .groupBy("sku_code", F.col("_y.year").alias("year"))
        .agg(
            F.max("_y.sign").alias("_now"), F.min("_y.sign").alias("_before"),
            *(F.sum(F.when(F.col("_y.sign") > 0, F.col(m)).otherwise(-F.col(m))).cast(FACT_AMOUNT).alias(m) for m in measures),
        )
    )
    compared = changes.groupBy("year").agg(F.max("_now").alias("_n"), F.min("_before").alias("_b")).where("_n > _b")
    p = broadcast_if_small(products.select(F.col("sku_code").alias("_p_sku"), "short_brand"))
    per_brand = (
        changes.join(compared, "year", "left_semi")
        .join(p, F.col("sku_code").cast("long") == F.col("_p_sku"), "left")
        .groupBy("short_brand", "year", "_now", "_before")
        .agg(*(F.sum(m).cast(FACT_AMOUNT).alias(m) for m in measures))
    )
    effect = lambda driver, value: F.struct(F.lit(driver).alias("driver"), value.cast(FACT_AMOUNT).alias("effect"))
    lines = [effect(name, F.col(c) if c == "gross_sales" else -F.col(c)) for name, c in LINE_COLUMNS]
    drivers = (
        F.when(F.col("_now") > F.col("_before"), F.array(*lines))
        .when(F.col("_now") > 0, F.array(effect("New SKUs", F.col("_total"))))
        .otherwise(F.array(effect("Dropped SKUs", F.col("_total"))))
    )
    return per_brand.select("short_brand", F.col("year").cast("int").alias("year"), F.explode(drivers).alias("_d")).select(
        "short_brand", "year", "_d.driver", "_d.effect"
    )


def pnl_restatement(before: DataFrame, after: DataFrame) -> DataFrame:
    """Amounts that changed in periods already reported, per brand, month and P&L line.

    Compares two states of the reporting view.  Periods without rows ``before``
    are new, not restated, and left out.  Amounts are rounded to cents once summed.
    """
    period, line = ["year", "month"], ["short_brand", "year", "month", "pl_structure_level_1"]
    cents = lambda seen: F.round(F.sum(F.when(seen, F.col("amount"))), 2).cast("decimal(38,2)")
    rows = before.select(*line, "amount", F.lit(True).alias("_old")).unionByName(
        after.select(*line, "amount", F.lit(False).alias("_old"))
    )
    groups = rows.groupBy(*line).agg(
        cents(F.col("_old")).alias("amount_before"), cents(~F.col("_old")).alias("amount_after"), F.max("_old").alias("_old")
    )
    reported = groups.withColumn("_reported", F.max("_old").over(Window.partitionBy(*period))).where("_reported")
    change = F.coalesce("amount_after", F.lit(0)) - F.coalesce("amount_before", F.lit(0))
    return reported.where("NOT amount_before <=> amount_after").select(
        *line, "amount_before", "amount_after", change.cast("decimal(38,2)").alias("change")
    )


def star_orphans(fact: DataFrame, products: DataFrame, accounts: DataFrame) -> DataFrame:
    """Fact rows whose product, account or month has no dimension row, by kind and value."""
    p = broadcast_if_small(products.select(F.col("sku_code").alias("_p_sku"), F.lit(True).alias("_has_p")))
    a = broadcast_if_small(accounts.select(F.col("gl_code_sap").alias("_a_code"), F.lit(True).alias("_has_a")))
    flagged = fact.join(p, fact["sku_code"].cast("long") == p["_p_sku"], "left").join(
        a, F.col("gl_code_sap") == a["_a_code"], "left"
    )
    kinds = F.array(
        F.when(
            F.col("_has_p").isNull(),
            F.struct(F.lit("product").alias("kind"), text_key("sku_code").alias("key_value")),
        ),
        F.when(
            F.col("_has_a").isNull(),
            F.struct(F.lit("account").alias("kind"), F.col("gl_code_sap").alias("key_value")),
        ),
        F.when(
            ~F.coalesce(valid_month("month"), F.lit(False)),
            F.struct(F.lit("calendar").alias("kind"), text_key("month").alias("key_value")),
        ),
    )
    orphans = flagged.select(F.explode(F.filter(kinds, lambda x: x.isNotNull())).alias("_o"))
    return orphans.groupBy("_o.kind", "_o.key_value").agg(F.count(F.lit(1)).alias("n_rows"))


def forecast_brand_sales(brand_months: DataFrame, last: tuple[int, int], months: int = 6, window: int = 6) -> DataFrame:
    """Each brand's expected gross sales in the ``months`` after the ``last`` known (year, month).

    The forecast is the median of the last ``window`` known months, so a mistyped amount doesn't move it.
    Months without sales count as 0.  Later sales are never read.
    """
    end = last[0] * 12 + last[1]
    number = F.col("year").cast("long") * 12 + F.col("month")
    known = brand_months.where(valid_month("month") & (number <= end))
    totals = [F.coalesce(F.sum(F.when(number == end - k, F.col("brand_total"))), F.lit(0)).cast("double") for k in range(window)]
    brands = known.groupBy("short_brand").agg(F.array_sort(F.array(*totals)).alias("sorted"))
    middle = (F.get("sorted", F.lit((window - 1) // 2)) + F.get("sorted", F.lit(window // 2))) / 2
    following = F.explode(F.sequence(F.lit(end), F.lit(end + months - 1)))
    return brands.select("short_brand", middle.alias("forecast"), following.alias("_m")).select(
        "short_brand", F.expr("int(_m div 12)").alias("year"), F.expr("int(_m % 12 + 1)").alias("month"), "forecast"
    )


def brand_pnl_statement(wide: DataFrame, products: DataFrame) -> DataFrame:
    """Per brand and month: the statement columns summed over the brand's SKUs.

    Starts from the per-SKU statement (lines and as-written subtotals), keeps
    SKUs of the product dimension, and sums each column over the brand's
    SKUs (null when no SKU has it).  A subtotal sum covers only the SKUs that
    reach that subtotal; ``n_skus`` and ``n_<subtotal>`` say how many do.
    """
    p = broadcast_if_small(products.select(F.col("sku_code").alias("_p_sku"), "short_brand"))
    rows = wide.join(p, wide["sku_code"].cast("long") == p["_p_sku"], "inner")
    sums = [F.sum(c).cast(FACT_AMOUNT).alias(c) for c in STATEMENT_COLUMNS]
    counts = [F.count(c).alias(f"n_{c}") for c in SUBTOTAL_NAMES]
    return rows.groupBy("short_brand", "year", "month").agg(
        F.count(F.lit(1)).alias("n_skus"), *sums, *counts
    )
