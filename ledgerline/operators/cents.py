"""Allocate brand spend in whole cents, so that each spend row is booked in full.

Every sales row first gets its exact part rounded down.  The cents that are then left of a
spend row go, one each, to the rows that lost most by rounding (largest remainder).

No task gathers a brand's month to rank its rows.  Rows are counted by narrow ranges of what
they lost, and only rows of the same range are numbered one by one.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.allocation import spend_and_sales

#: Ranges that the losses of a spend row are counted by.
RANGES = 65_536


def allocate_to_cents(spend: DataFrame, shares: DataFrame) -> DataFrame:
    """A&P allocations in cents that add up to each spend row.

    Rows, keys and nulls are those of the exact allocation.  Equal losses are served in order of
    the sales file's name, then of the row in it.
    """
    cents = lambda name, digits: (F.col(name) * 100).cast(f"decimal({digits},0)")
    # A negative total turns both signs, so that every part is rounded towards minus infinity.
    sign = F.when(F.col("brand_total") < 0, -1).otherwise(1)
    exact = spend_and_sales(spend, shares).withColumns(
        {
            "whole": F.when(F.col("brand_total") != 0, F.abs(cents("brand_total", 28))),
            "product": (cents("spend_amount", 18) * cents("sales_amount", 18) * sign).cast("decimal(38,0)"),
        }
    )
    lost = F.pmod("product", "whole")
    parts = exact.withColumn("lost", lost).withColumns(
        {
            "down": ((F.col("product") - F.col("lost")) / F.col("whole")).cast("decimal(32,0)"),
            "range": F.floor(F.col("lost").cast("double") / F.col("whole").cast("double") * RANGES),
        }
    )

    row = ["spend_source", "spend_row_index", "spend_amount"]
    ranges = parts.where("down IS NOT NULL").groupBy(*row, "range").agg(F.count(F.lit(1)).alias("n"), F.sum("down").alias("down"))
    earlier = Window.partitionBy(*row).orderBy(F.desc("range")).rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.select(
        *row, "range", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before_range"),
        (cents("spend_amount", 18) - F.sum("down").over(Window.partitionBy(*row))).alias("left_over"),
    )
    # The join and this window share their keys, so the parts are shuffled once.
    inside = Window.partitionBy(*row, "range").orderBy(F.desc("lost"), "sales_source", "sales_row_index")
    place = F.col("before_range") + F.row_number().over(inside)
    amount = (F.col("down") + F.when(place <= F.col("left_over"), 1).otherwise(0)) * F.lit(Decimal("0.01"))
    return parts.join(starts, [*row, "range"], "left").select(
        "gl_code_sap", "sku_code", "year", "month", amount.cast("decimal(24,2)").alias("amount"),
        "spend_source", "spend_row_index", "sales_source", "sales_row_index",
    )
