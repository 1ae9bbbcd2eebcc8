"""Declared schemas, sheet shapes and the P&L vocabulary.

Input tables hold the rows of delivered workbooks as a loader reads them: the
first sheet of each workbook, header removed, every remaining row kept in
sheet order (footers included), tagged with ``file_name`` and ``row_index``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
LEDGER_AMOUNT = T.DecimalType(24, 6)
FACT_AMOUNT = T.DecimalType(38, 6)
TOTAL_MONEY = T.DecimalType(28, 2)

# Longest text a warehouse text column accepts (columns are varchar(255)).
MAX_TEXT_LENGTH = 255

# Account code that raw sales rows carry until the Gross sales account is looked up.
SALES_PLACEHOLDER = "Sales code"

# The seven P&L lines that are totalled per SKU and month, with the column each
# becomes when the lines are put side by side.  Names are exact and case-sensitive.
LINE_COLUMNS = [
    ("Gross sales", "gross_sales"),
    ("Duties", "duties"),
    ("Discounts", "discounts"),
    ("Selling Cost", "selling_cost"),
    ("COGS", "cogs"),
    ("Logistics", "logistics"),
    ("A&P", "a_and_p"),
]
LINE_NAMES = [name for name, _ in LINE_COLUMNS]
LINE_COLUMN_NAMES = [column for _, column in LINE_COLUMNS]

GRAIN = ["year", "month", "sku_code"]

# Open end of every product validity interval.
OPEN_END = "9999-01-01 01:01:24"


PRODUCT_MASTER = T.StructType(
    [
        T.StructField("sku_code", T.LongType()),
        T.StructField("short_brand", T.StringType()),
        T.StructField("portfolio_type", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("row_index", T.LongType()),
    ]
)

PL_ACCOUNTS = T.StructType(
    [
        T.StructField("gl_code_sap", T.StringType()),
        T.StructField("pl_structure_level_1", T.StringType()),
        T.StructField("pl_structure_level_2", T.StringType()),
        T.StructField("pl_structure_level_3", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("row_index", T.LongType()),
    ]
)

SALES_ROWS = T.StructType(
    [
        T.StructField("sku_code", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("sales", MONEY),
        T.StructField("file_name", T.StringType()),
        T.StructField("row_index", T.LongType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

COST_ROWS = T.StructType(
    [
        T.StructField("gl_code_sap", T.StringType()),
        T.StructField("sku_code", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("amount", MONEY),
        T.StructField("file_name", T.StringType()),
        T.StructField("row_index", T.LongType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

BRAND_SPEND_ROWS = T.StructType(
    [
        T.StructField("gl_code_sap", T.StringType()),
        T.StructField("short_brand", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("amount", MONEY),
        T.StructField("file_name", T.StringType()),
        T.StructField("row_index", T.LongType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)


@dataclass(frozen=True)
class SheetShape:
    """How one kind of delivered sheet is laid out."""

    table: str
    schema: T.StructType
    footer_rows: int
    amount_column: str | None
    # Sheet header text for each column, used when reading workbooks.
    headers: dict[str, str]

    @property
    def text_columns(self) -> list[str]:
        """String cells that must fit the warehouse's text limit (file_name aside)."""
        return [
            f.name
            for f in self.schema.fields
            if isinstance(f.dataType, T.StringType) and f.name != "file_name"
        ]


# Footer rows per sheet: a blank row, the grand total and a note on ledger and
# spend sheets; two trailing rows on the chart of accounts; none on products.
SHAPES = {
    "product_master": SheetShape(
        "product_master",
        PRODUCT_MASTER,
        0,
        None,
        {"sku_code": "SKU Code", "short_brand": "Short Brand", "portfolio_type": "Portfolio Type"},
    ),
    "pl_accounts": SheetShape(
        "pl_accounts",
        PL_ACCOUNTS,
        2,
        None,
        {
            "gl_code_sap": "GL Code SAP",
            "pl_structure_level_1": "PL Structure - Level 1",
            "pl_structure_level_2": "PL Structure - Level 2",
            "pl_structure_level_3": "PL Structure - Level 3",
        },
    ),
    "sales_rows": SheetShape(
        "sales_rows",
        SALES_ROWS,
        3,
        "sales",
        {"sku_code": "SKU Code", "year": "Year", "month": "Month", "sales": "Sales"},
    ),
    "cost_rows": SheetShape(
        "cost_rows",
        COST_ROWS,
        3,
        "amount",
        {
            "gl_code_sap": "GL Code SAP",
            "sku_code": "SKU Code",
            "year": "Year",
            "month": "Month",
            "amount": "Sum",
        },
    ),
    "brand_spend_rows": SheetShape(
        "brand_spend_rows",
        BRAND_SPEND_ROWS,
        3,
        "amount",
        {
            "gl_code_sap": "GL Code SAP",
            "short_brand": "Short Brand",
            "year": "Year",
            "month": "Month",
            "amount": "Sum",
        },
    ),
}

LEDGER_TABLES = ["sales_rows", "cost_rows", "brand_spend_rows"]
SHEET_TABLES = ["product_master", "pl_accounts", "sales_rows", "cost_rows", "brand_spend_rows"]
