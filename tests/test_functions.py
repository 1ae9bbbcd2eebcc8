"""Scalar helpers: SKU normalisation and calendar attributes."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerline.functions.columns import half_year, normalize_sku, quarter


def test_normalize_sku(spark):
    # Each raw spelling with the SKU it must give.
    cases = [
        ("SKU_101", 101), ("SKU-102", 102), ("103", 103), ("SKU_007", 7), ("A1-SKU_22", 1),
        ("104.0", 104), ("n/a", None), ("99999999999", None), (None, None), (" 101 ", 101),
        ("sku_101", 101), ("SKU_000000101", 101), ("B2-SKU_22", 2), ("", None),
        ("１０１", None), ("SKU_2147483647", 2147483647), ("SKU_2147483648", None),
    ]
    df = spark.createDataFrame(cases, "raw string, expected int")
    got = df.select("expected", normalize_sku("raw").alias("got")).collect()
    assert all(r["got"] == r["expected"] for r in got), got


def test_calendar_attributes(spark):
    df = spark.createDataFrame([(m,) for m in [None, 0, 1, 3, 4, 6, 7, 9, 10, 12, 13]], "month int")
    got = {r["month"]: (r["h"], r["q"]) for r in df.select("month", half_year("month").alias("h"), quarter("month").alias("q")).collect()}
    assert got[1] == (1, 1) and got[3] == (1, 1) and got[4] == (1, 2) and got[6] == (1, 2)
    assert got[7] == (2, 3) and got[9] == (2, 3) and got[10] == (2, 4) and got[12] == (2, 4)
    assert got[0] == (None, None) and got[13] == (None, None) and got[None] == (None, None)


def test_calendar_dim(spark):
    from ledgerline.operators.dimensions import calendar_dim

    rows = calendar_dim(spark).orderBy("month").collect()
    assert [r["month"] for r in rows] == list(range(1, 13))
    assert [r["quarter"] for r in rows] == [1, 1, 1, 2, 2, 2, 3, 3, 3, 4, 4, 4]
    assert calendar_dim(spark).where(F.col("half_year") == 2).count() == 6
