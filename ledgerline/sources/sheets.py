"""Delivered sheet rows: reading, footer trimming, replay removal and extracts.

A delivered table holds every row of every workbook of one kind, footers
included, and whole files may have been loaded twice.  ``body_rows`` turns it
into data rows: footers are cut per file by position and rows equal in every
column count once.  ``loadable_rows`` further drops rows with a text cell over
the warehouse's limit.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.columns import fits_text_limit, utc_instant
from ledgerline.operators.joins import broadcast_summary
from ledgerline.schemas import LEDGER_TABLES, SALES_PLACEHOLDER, SHAPES, SheetShape


def read_sheet_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read one delivered table (Parquet) with its declared schema, never inferred."""
    shape = SHAPES[table]
    return spark.read.schema(shape.schema).parquet(f"{folder.rstrip('/')}/{table}.parquet")


def loaded_by(rows: DataFrame, as_of: str | None) -> DataFrame:
    """Rows whose file was loaded at or before ``as_of`` (a UTC timestamp text)."""
    if as_of is None or "loaded_at" not in rows.columns:
        return rows
    return rows.where(F.col("loaded_at") <= utc_instant(as_of))


def row_numbers(rows: DataFrame, keys: list[str], **totals: Column) -> DataFrame:
    """Per key: rows, distinct row numbers, the last one, and sums of ``totals``; copies of a row share its number.

    Distinct numbers are counted with bitmaps, which tasks combine before anything is shuffled.
    """
    bits = F.bitmap_construct_agg(F.bitmap_bit_position("row_index"))
    parts = rows.groupBy(*keys, F.bitmap_bucket_number("row_index").alias("_bucket")).agg(
        F.count(F.lit(1)).alias("_rows"), F.bitmap_count(bits).alias("_distinct"), F.max("row_index").alias("_last"),
        *(total.alias(name) for name, total in totals.items()),
    )
    return parts.groupBy(*keys).agg(
        F.sum("_rows").alias("_rows"), F.sum("_distinct").alias("_distinct"), F.max("_last").alias("_last_row_index"),
        *(F.max(name).alias(name) if name == "loaded_at" else F.sum(name).alias(name) for name in totals),
    )


def body_rows(rows: DataFrame, shape: SheetShape, keep: Column | None = None) -> DataFrame:
    """Data rows of every file: footers cut per file by position, replayed copies once.

    A file loaded twice repeats its rows with every column equal, and rows
    that share a file and row index are always such copies.  A summary with a
    row per file tells where its footer starts and whether any row number
    repeats.  Only rows of files with copies are shuffled to keep one of each;
    their key is (file_name, row_index), so unused columns are pruned at the
    scan, and copies of one row never gather a hot SKU or a large file.
    The summary is broadcast unless there are very many workbooks.

    ``keep`` restricts the returned rows (for example to some periods), while
    footers and copies are still judged on every row of each file.
    """
    files = broadcast_summary(row_numbers(rows, ["file_name"]), rows, "file_name")
    data = (rows if keep is None else rows.where(keep)).join(files, "file_name")
    data = data.where(F.col("row_index") <= F.col("_last_row_index") - shape.footer_rows)
    once = data.where("_rows = _distinct").select(*rows.columns)
    copied = data.where("_rows > _distinct").select(*rows.columns)
    return once.unionByName(copied.dropDuplicates(["file_name", "row_index"]))


def loadable_rows(body: DataFrame, shape: SheetShape) -> DataFrame:
    """Body rows whose text cells (file_name aside) all fit the warehouse limit."""
    return body.where(fits_text_limit(shape.text_columns))


def over_length_rows(body: DataFrame, shape: SheetShape) -> DataFrame:
    """Body rows held back from loading because a text cell is too long."""
    return body.where(~fits_text_limit(shape.text_columns))


def first_rows(body: DataFrame, n: int) -> DataFrame:
    """The first ``n`` body rows in delivery order (file name, then row index).

    Planned as a top-k: each task keeps its own first ``n`` rows and only
    those reach the final merge.
    """
    return body.orderBy(F.col("file_name").asc(), F.col("row_index").asc()).limit(n)


class DeliveredSheets:
    """The five delivered tables of one folder, with their body and loadable rows.

    ``as_of`` keeps only ledger and spend rows loaded at or before that UTC
    time; products and accounts are taken whole.  ``keep`` (a condition on
    year and month) restricts the ledger and spend body rows, for rebuilding
    some periods only.  Derived frames are built once per instance so that a
    job reusing them plans identical subtrees, which Spark computes once
    (exchange reuse).
    """

    def __init__(self, spark: SparkSession, folder: str, as_of: str | None = None, keep: Column | None = None):
        self.spark = spark
        self.folder = folder
        self.as_of = as_of
        self.keep = keep
        self._frames: dict[tuple[str, str], DataFrame] = {}

    def _memo(self, kind: str, table: str, build) -> DataFrame:
        key = (kind, table)
        if key not in self._frames:
            self._frames[key] = build()
        return self._frames[key]

    def rows(self, table: str) -> DataFrame:
        return self._memo(
            "rows", table, lambda: loaded_by(read_sheet_table(self.spark, self.folder, table), self.as_of)
        )

    def body(self, table: str) -> DataFrame:
        keep = self.keep if table in LEDGER_TABLES else None
        return self._memo("body", table, lambda: body_rows(self.rows(table), SHAPES[table], keep))

    def loadable(self, table: str) -> DataFrame:
        return self._memo("loadable", table, lambda: loadable_rows(self.body(table), SHAPES[table]))


# ---------------------------------------------------------------- extracts


def extract_products(body: DataFrame) -> DataFrame:
    """Product master rows with the warehouse column names; nothing cleaned."""
    return body.select("sku_code", "short_brand", "portfolio_type", "file_name", "row_index")


def extract_accounts(body: DataFrame) -> DataFrame:
    """Chart-of-accounts rows, footers cut, codes kept exactly as written."""
    return body.select(
        "gl_code_sap",
        "pl_structure_level_1",
        "pl_structure_level_2",
        "pl_structure_level_3",
        "file_name",
        "row_index",
    )


def extract_costs(body: DataFrame) -> DataFrame:
    """Cost rows as raw ledger rows tagged with their source file."""
    return body.select(
        "gl_code_sap",
        "amount",
        "year",
        "month",
        F.col("sku_code").alias("sku_raw"),
        F.col("file_name").alias("source"),
        "row_index",
    )


def extract_sales(body: DataFrame) -> DataFrame:
    """Sales rows as raw ledger rows booked to the sales placeholder account."""
    return body.select(
        F.lit(SALES_PLACEHOLDER).alias("gl_code_sap"),
        F.col("sales").alias("amount"),
        "year",
        "month",
        F.col("sku_code").alias("sku_raw"),
        F.col("file_name").alias("source"),
        "row_index",
    )


def extract_brand_spend(body: DataFrame) -> DataFrame:
    """Brand A&P rows tagged with their source file; brands exactly as given."""
    return body.select(
        "gl_code_sap",
        "amount",
        "year",
        "month",
        "short_brand",
        F.col("file_name").alias("source"),
        "row_index",
    )


def raw_ledger(cost_loadable: DataFrame, sales_loadable: DataFrame) -> DataFrame:
    """Cost rows followed by sales rows, stacked by column name (the staging ledger)."""
    return extract_costs(cost_loadable).unionByName(extract_sales(sales_loadable))


# Common shape of the three ledger sheets, in which they arrive together.
DELIVERY_COLUMNS = [
    ("table_name", "string"),
    ("file_name", "string"),
    ("row_index", "bigint"),
    ("loaded_at", "timestamp"),
    ("gl_code_sap", "string"),
    ("sku_code", "string"),
    ("short_brand", "string"),
    ("year", "int"),
    ("month", "int"),
    ("amount", "decimal(18,2)"),
]


def as_delivery(table: str, rows: DataFrame) -> DataFrame:
    """Rows of one ledger sheet in the common shape; columns that the sheet lacks are null."""
    shape = SHAPES[table]
    given = {"table_name": F.lit(table), "amount": F.col(shape.amount_column)}
    given |= {name: F.col(name) for name in shape.schema.fieldNames() if name != shape.amount_column}
    return rows.select(*(given.get(name, F.lit(None)).cast(kind).alias(name) for name, kind in DELIVERY_COLUMNS))


def from_delivery(deliveries: DataFrame, table: str) -> DataFrame:
    """Rows of one ledger sheet back in that sheet's own columns."""
    shape = SHAPES[table]
    source = lambda name: "amount" if name == shape.amount_column else name
    rows = deliveries.where(F.col("table_name") == table)
    return rows.select(*(F.col(source(f.name)).cast(f.dataType).alias(f.name) for f in shape.schema.fields))


def workbook_versions(deliveries: DataFrame) -> DataFrame:
    """What tells versions of a workbook apart: (table_name, file_name, loaded_at, n_rows, content, copied).

    ``content`` adds up a hash of every row, so the order of rows and a second copy of all of them don't matter.
    ``copied`` says whether any row comes more than once.
    """
    cells = [name for name, _ in DELIVERY_COLUMNS if name not in ("table_name", "file_name", "loaded_at")]
    content = F.sum(F.xxhash64(*cells).cast("decimal(20,0)"))
    found = row_numbers(deliveries, ["table_name", "file_name"], loaded_at=F.max("loaded_at"), content=content)
    copies = F.expr("_rows div _distinct").cast("decimal(18,0)")
    return found.select(
        "table_name", "file_name", "loaded_at", F.col("_distinct").alias("n_rows"),
        F.try_divide("content", copies).cast("decimal(38,0)").alias("content"), F.expr("_rows > _distinct AS copied"),
    )


def footer_trim_report(sheets: DeliveredSheets, tables: list[str]) -> DataFrame:
    """(table_name, file_name, row_index) of every body row of the given tables."""
    parts = [
        sheets.body(t).select(F.lit(t).alias("table_name"), "file_name", "row_index") for t in tables
    ]
    return reduce(DataFrame.unionByName, parts)
