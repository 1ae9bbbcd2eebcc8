"""Key checks and product cleaning on small hand-built sheets with odd rows."""

from __future__ import annotations

from ledgerline.operators.dimensions import clean_accounts, clean_products
from ledgerline.operators.quality import key_violations, replayed_deliveries
from sheet_builders import frame


def _products(spark):
    rows = [
        (1, "Alpha", "Core"),
        (2, "Alpha", None),
        (2, "Alpha", None),          # the same row listed twice: a duplicate
        (3, "Beta", "Core"),
        (3, "Beta ", "Core"),        # trailing space: a different brand, so a conflict
        (None, "Gamma", "Tail"),     # no SKU
        (None, "Gamma", "Tail"),
    ]
    return frame(
        spark,
        "product_master",
        [
            {"sku_code": s, "short_brand": b, "portfolio_type": p, "file_name": "P.xlsx", "row_index": i}
            for i, (s, b, p) in enumerate(rows, start=1)
        ],
    )


def _accounts(spark):
    rows = [
        ("4000", "Gross sales", "Revenue", None),
        ("4000", "Gross sales", "Revenue", None),
        ("6030 ", "COGS", None, None),
        ("6030", "COGS", None, None),
        ("", "Memo", None, None),
        (None, "Memo", None, None),
        ("6090", "cogs", None, None),
        ("6090", "COGS", None, None),
    ]
    keys = ["gl_code_sap", "pl_structure_level_1", "pl_structure_level_2", "pl_structure_level_3"]
    return frame(
        spark,
        "pl_accounts",
        [{**dict(zip(keys, r)), "file_name": "PL.xlsx", "row_index": i} for i, r in enumerate(rows, start=1)],
    )


def test_key_violations(spark):
    got = {
        (r["table_name"], r["key_value"], r["kind"]): r["n_rows"]
        for r in key_violations({"product_master": _products(spark), "pl_accounts": _accounts(spark)}).collect()
    }
    assert got == {
        ("product_master", None, "null"): 2,
        ("product_master", "2", "duplicate"): 2,
        ("product_master", "3", "conflict"): 2,
        ("pl_accounts", None, "null"): 1,
        ("pl_accounts", "4000", "duplicate"): 2,
        ("pl_accounts", "6090", "conflict"): 2,
    }


def test_clean_dimensions_quarantine_bad_keys(spark):
    products = {r["sku_code"]: (r["short_brand"], r["portfolio_type"]) for r in clean_products(_products(spark)).collect()}
    assert products == {1: ("Alpha", "Core"), 2: ("Alpha", None)}
    accounts = {r["gl_code_sap"]: r["row_index"] for r in clean_accounts(_accounts(spark)).collect()}
    # codes kept exactly as written; the first of two identical rows is kept; an empty code is a code
    assert accounts == {"4000": 1, "6030 ": 3, "6030": 4, "": 5}


def test_only_rows_of_replayed_files_are_compared(spark):
    columns = "file_name string, row_index long, amount int"
    rows = spark.createDataFrame([("once", 1, 5), ("once", 2, 5), ("twice", 1, 5), ("twice", 2, None), ("twice", 2, None)], columns)
    found = replayed_deliveries("cost_rows", rows)
    assert [tuple(r) for r in found.collect()] == [("cost_rows", "twice", 2, 2)]
    assert "LeftSemi" in found._jdf.queryExecution().optimizedPlan().toString()
