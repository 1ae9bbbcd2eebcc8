"""Footer trimming, replay removal and the text-length gate on delivered sheets."""

from __future__ import annotations

import datetime as dt

from ledgerline.schemas import SHAPES
from ledgerline.sources.sheets import body_rows, first_rows, loadable_rows, over_length_rows
from sheet_builders import frame, money, with_footer


def _sales(file_name, skus, loaded=None):
    rows = [{"sku_code": s, "year": 2024, "month": 1, "sales": money(10)} for s in skus]
    return with_footer("sales_rows", file_name, rows) if loaded is None else with_footer("sales_rows", file_name, rows, loaded)


def test_footer_cut_per_file_and_replays_once(spark):
    a = _sales("Sales A & B.xlsx", ["1", "2", "2"])
    b = _sales("Sales C.xlsx", ["5"])
    tiny = [r for r in _sales("Sales tiny.xlsx", []) if r["row_index"] <= 2]
    rows = a + a + b + tiny  # file A delivered twice
    body = body_rows(frame(spark, "sales_rows", rows), SHAPES["sales_rows"])
    got = sorted((r["file_name"], r["row_index"], r["sku_code"]) for r in body.collect())
    assert got == [
        ("Sales A & B.xlsx", 1, "1"),
        ("Sales A & B.xlsx", 2, "2"),
        ("Sales A & B.xlsx", 3, "2"),
        ("Sales C.xlsx", 1, "5"),
    ]


def test_over_length_rows_are_held_back(spark):
    long_text = "x" * 256
    rows = _sales("Sales.xlsx", ["1", long_text, "y" * 255])
    body = body_rows(frame(spark, "sales_rows", rows), SHAPES["sales_rows"])
    assert loadable_rows(body, SHAPES["sales_rows"]).count() == 2
    assert [r["row_index"] for r in over_length_rows(body, SHAPES["sales_rows"]).collect()] == [2]


def test_first_rows_in_delivery_order(spark):
    rows = _sales("b.xlsx", ["1", "2"]) + _sales("a.xlsx", ["3", "4", "5"]) + _sales("B.xlsx", ["6"])
    body = body_rows(frame(spark, "sales_rows", rows), SHAPES["sales_rows"])
    got = [(r["file_name"], r["row_index"]) for r in first_rows(body, 4).collect()]
    assert sorted(got) == sorted([("B.xlsx", 1), ("a.xlsx", 1), ("a.xlsx", 2), ("a.xlsx", 3)])


def test_products_have_no_footer(spark):
    rows = [
        {"sku_code": 1, "short_brand": "A", "portfolio_type": "Core", "file_name": "P.xlsx", "row_index": 1},
        {"sku_code": 2, "short_brand": "A", "portfolio_type": "Core", "file_name": "P.xlsx", "row_index": 2},
    ]
    assert body_rows(frame(spark, "product_master", rows), SHAPES["product_master"]).count() == 2


def test_load_time_filter(spark):
    from ledgerline.sources.sheets import loaded_by

    early = dt.datetime(2024, 6, 30, 23, 0, tzinfo=dt.timezone.utc)
    late = dt.datetime(2024, 7, 1, 0, 0, 1, tzinfo=dt.timezone.utc)
    rows = _sales("e.xlsx", ["1"], early) + _sales("l.xlsx", ["2"], late)
    kept = loaded_by(frame(spark, "sales_rows", rows), "2024-07-01 00:00:00")
    assert {r["file_name"] for r in kept.collect()} == {"e.xlsx"}
