"""Product history and replaced workbooks, on small deliveries worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import warehouse
from ledgerline.schemas import OPEN_END
from test_golden import  spend_rows


def test_product_history_closes_and_opens_versions(spark):
    wh = warehouse.Warehouse(spark)
    wh.empty("ods.prod_history", "ods.prod_deliveries")

    def deliver(date, *products):
        frame = spark.createDataFrame(products, "sku_code long, short_brand string, portfolio_type string")
        found = warehouse.record_products(spark, frame, date, wh).withColumns(
            {c: F.col(c).cast("string") for c in ("st_date_portfolio", "end_date_portfolio")}
        )
        return {(r[0], r[2], r[3][:10], r[4]) for r in found.collect()}

    first, second, third = "2023-01-01", "2024-01-01", "2025-01-01"
    deliver(first, (1, "A", None), (2, "A", "Core"), (3, "A", "Core"))
    deliver(second, (1, "A", None), (2, "A", "Tail"))
    expected = {
        (1, None, first, OPEN_END), (2, "Core", first, f"{second} 00:00:00"), (2, "Tail", second, OPEN_END),
        (3, "Core", first, f"{second} 00:00:00"), (3, "Core", third, OPEN_END),
    }
    last = [(1, "A", None), (2, "A", "Tail"), (3, "A", "Core")]
    assert deliver(third, *last) == expected
    assert deliver(third, *last) == expected
    with pytest.raises(ValueError, match="deliveries after"):
        deliver(second, *last)
    deliver("2027-01-01", *last)
    with pytest.raises(ValueError, match="deliveries after"):
        deliver("2026-01-01", *last[:1])  # also if the last delivery changed nothing
