"""The warehouse: staging, ODS and star layers plus the reporting view.

Layers are databases of Parquet tables stored under one root folder (by default the
session's warehouse directory).  A load writes new folders and publishes all its tables in
one step, as the next snapshot (see ``snapshots``).  Until then nobody else sees any of it,
and whoever reads through ``Warehouse`` sees one snapshot whole.  A load that has read what
another one replaced in the meantime runs again.

For SQL, every table is a view of its newest version, such as ``dds.fact_tbl``; these views
follow one after the other.  ``data_mart.data_mart`` joins tables of a single snapshot.

The ledger and fact tables are partitioned by (year, month): a refresh replaces only the
periods it touched.  Folders that no snapshot needs any more stay on disk, since a running
query may still read them; remove old ones when no query from before the last load runs.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable, Iterable
from functools import reduce
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import dimensions, quality, reports, statement
from ledgerline.operators.joins import estimated_bytes
from ledgerline.plans.pipeline import LoadableInputs, Pipeline
from ledgerline.plans.snapshots import Partition, Snapshot, SnapshotFolder, TableVersion
from ledgerline.schemas import LEDGER_TABLES, SHAPES, SHEET_TABLES
from ledgerline.session import warehouse_root
from ledgerline.sources.sheets import (
    DeliveredSheets,
    as_delivery,
    extract_brand_spend,
    extract_costs,
    extract_sales,
    over_length_rows,
    workbook_versions,
)

# Full loads are staged in bundles of workbooks, so that a correction rewrites one bundle only.
BUNDLE_BYTES = 16 << 30

RAW_LEDGER_COLUMNS = ["gl_code_sap", "amount", "year", "month", "sku_raw", "source", "row_index"]

TEXT = "VARCHAR(255)"

# Table -> (column DDL in storage order, partition columns).  Partition
# columns come last, as Spark stores them.
TABLES: dict[str, tuple[list[tuple[str, str]], list[str]]] = {
    "staging.pl_struct": (
        [
            ("gl_code_sap", TEXT),
            ("pl_structure_level_1", TEXT),
            ("pl_structure_level_2", TEXT),
            ("pl_structure_level_3", TEXT),
            ("file_name", "STRING"),
            ("row_index", "BIGINT"),
        ],
        [],
    ),
    "staging.prod": (
        [
            ("sku_code", "BIGINT"),
            ("short_brand", TEXT),
            ("portfolio_type", TEXT),
            ("file_name", "STRING"),
            ("row_index", "BIGINT"),
        ],
        [],
    ),
    # Staged rows are partitioned by load (a replayed load replaces only its
    # own files) and written sorted by period, so that a refresh reading a few
    # periods skips the other row groups by their min/max statistics.
    "staging.stg_data": (
        [
            ("gl_code_sap", TEXT),
            ("amount", "DECIMAL(18,2)"),
            ("year", "INT"),
            ("month", "INT"),
            ("sku_raw", TEXT),
            ("source", "STRING"),
            ("row_index", "BIGINT"),
            ("table_name", "STRING"),
            ("load_id", "STRING"),
        ],
        ["load_id"],
    ),
    "staging.stg_ap_brand": (
        [
            ("gl_code_sap", TEXT),
            ("amount", "DECIMAL(18,2)"),
            ("year", "INT"),
            ("month", "INT"),
            ("short_brand", TEXT),
            ("source", "STRING"),
            ("row_index", "BIGINT"),
            ("load_id", "STRING"),
        ],
        ["load_id"],
    ),
    # The version of each workbook that staging holds: its load time, rows and content hash.
    "staging.loaded_files": (
        [
            ("table_name", "STRING"),
            ("file_name", "STRING"),
            ("loaded_at", "TIMESTAMP"),
            ("n_rows", "BIGINT"),
            ("content", "DECIMAL(38,0)"),
            ("load_id", "STRING"),
        ],
        ["load_id"],
    ),
    # Streamed sheet rows as they arrived, footers included: a workbook may come in several batches.
    "staging.arrived_rows": (
        [
            ("table_name", "STRING"),
            ("file_name", "STRING"),
            ("row_index", "BIGINT"),
            ("loaded_at", "TIMESTAMP"),
            ("gl_code_sap", "STRING"),
            ("sku_code", "STRING"),
            ("short_brand", "STRING"),
            ("year", "INT"),
            ("month", "INT"),
            ("amount", "DECIMAL(18,2)"),
            ("load_id", "STRING"),
        ],
        ["load_id"],
    ),
    "staging.rejected_rows": (
        [
            ("table_name", "STRING"),
            ("file_name", "STRING"),
            ("row_index", "BIGINT"),
            ("column_name", "STRING"),
            ("rule", "STRING"),
        ],
        [],
    ),
    "ods.pl_struct": (
        [
            ("gl_code_sap", TEXT),
            ("pl_structure_level_1", TEXT),
            ("pl_structure_level_2", TEXT),
            ("pl_structure_level_3", TEXT),
            ("row_index", "BIGINT"),
            ("file_name", "STRING"),
        ],
        [],
    ),
    "ods.prod": (
        [
            ("sku_code", "BIGINT"),
            ("short_brand", TEXT),
            ("portfolio_type", TEXT),
            ("st_date_portfolio", "TIMESTAMP_NTZ"),
            ("end_date_portfolio", "TIMESTAMP_NTZ"),
        ],
        [],
    ),
    "ods.ods_data": (
        [
            ("gl_code_sap", TEXT),
            ("amount", "DECIMAL(24,6)"),
            ("sku_code", "INT"),
            ("source", "STRING"),
            ("year", "INT"),
            ("month", "INT"),
        ],
        ["year", "month"],
    ),
    "ods.prod_history": (
        [
            ("sku_code", "BIGINT"),
            ("short_brand", TEXT),
            ("portfolio_type", TEXT),
            ("st_date_portfolio", "TIMESTAMP_NTZ"),
            ("end_date_portfolio", "TIMESTAMP_NTZ"),
        ],
        [],
    ),
    "ods.prod_deliveries": ([("delivered", "TIMESTAMP_NTZ")], []),
    "ods.rejected_keys": (
        [("table_name", "STRING"), ("key_value", "STRING"), ("kind", "STRING"), ("n_rows", "BIGINT")],
        [],
    ),
    "dds.dim_pl": (
        [
            ("gl_code_sap", TEXT),
            ("pl_structure_level_1", TEXT),
            ("pl_structure_level_2", TEXT),
            ("pl_structure_level_3", TEXT),
            ("row_index", "BIGINT"),
            ("file_name", "STRING"),
        ],
        [],
    ),
    "dds.dim_prods": (
        [
            ("sku_code", "BIGINT"),
            ("short_brand", TEXT),
            ("portfolio_type", TEXT),
            ("st_date_portfolio", "TIMESTAMP_NTZ"),
            ("end_date_portfolio", "TIMESTAMP_NTZ"),
        ],
        [],
    ),
    "dds.dim_calendar": ([("month", "INT"), ("half_year", "INT"), ("quarter", "INT")], []),
    "dds.fact_tbl": (
        [
            ("gl_code_sap", TEXT),
            ("amount", "DECIMAL(38,6)"),
            ("sku_code", "INT"),
            ("source", "STRING"),
            ("year", "INT"),
            ("month", "INT"),
        ],
        ["year", "month"],
    ),
    # Totals of each month, from which all longer periods add up.
    "dds.pnl_totals": (
        [
            ("product_level", "STRING"),
            ("product", TEXT),
            ("pl_structure_level_1", TEXT),
            ("amount", "DECIMAL(38,6)"),
            ("n_rows", "BIGINT"),
            ("year", "INT"),
            ("month", "INT"),
        ],
        ["year", "month"],
    ),
}

# Views for SQL over the stored totals: their key columns and the product level they add up.
TOTAL_REPORTS = {
    "data_mart.pnl_by_quarter": ("year, quarter", "all"),
    "data_mart.pnl_by_half_year": ("year, half_year", "all"),
    "data_mart.pnl_by_portfolio": ("product AS portfolio_type, year", "portfolio_type"),
    "data_mart.pnl_by_brand_month": ("product AS short_brand, year, month", "short_brand"),
}
TOTAL_ROWS = """
SELECT {keys}, pl_structure_level_1, CAST(sum(amount) AS DECIMAL(38,6)) AS amount, sum(n_rows) AS n_rows
FROM {totals} LEFT JOIN {calendar} USING (month) WHERE product_level = '{level}' GROUP BY ALL
"""

# Columns each task sorts its rows by before writing (see the staging tables).
CLUSTER_BY = {
    "staging.stg_data": ["year", "month"],
    "staging.stg_ap_brand": ["year", "month"],
    "staging.arrived_rows": ["file_name"],
}

# Tables as large as the deliveries: each task writes its rows where they are, a file for each of its periods.
WRITTEN_IN_PLACE = ["ods.ods_data", "dds.fact_tbl"]

#: What partition folders are called where the value is null.
EMPTY_PARTITION = "__HIVE_DEFAULT_PARTITION__"

DATABASES = ["staging", "ods", "dds", "data_mart"]
MART_VIEW = "data_mart.data_mart"

STAGING_OBJECTS = ["staging.pl_struct", "staging.prod", "staging.stg_data", "staging.stg_ap_brand"]
ODS_OBJECTS = ["ods.pl_struct", "ods.prod", "ods.ods_data"]
STAR_OBJECTS = ["dds.dim_pl", "dds.dim_prods", "dds.fact_tbl", "dds.dim_calendar"]

# Lines whose account codes the build books to; all must exist in the chart.
REQUIRED_LINES = ["Gross sales", "3NSV", "Gross Profit", "ST Contribution"]

MART_ROWS = """
SELECT f.gl_code_sap, f.amount, f.year, f.month, f.sku_code, f.source,
       p.short_brand, p.portfolio_type,
       a.pl_structure_level_1, a.pl_structure_level_2, a.pl_structure_level_3,
       c.half_year, c.quarter
FROM {fact} f
LEFT JOIN {products} p ON f.sku_code = p.sku_code
LEFT JOIN {accounts} a ON f.gl_code_sap = a.gl_code_sap
LEFT JOIN {calendar} c ON f.month = c.month
"""
FACT_COLUMNS = ["gl_code_sap", "amount", "year", "month", "sku_code", "source"]
MART_TABLES = {
    "fact": "dds.fact_tbl", "products": "dds.dim_prods", "accounts": "dds.dim_pl", "calendar": "dds.dim_calendar",
}

Period = tuple[int | None, int | None]
T = TypeVar("T")

#: How often a load starts again because another one changed what it had read.
LOAD_ATTEMPTS = 10
#: Snapshots whose tables stay in the catalog for queries that still read them.
KEPT_SNAPSHOTS = 50
#: Held while this process takes a snapshot's number, since local file systems check and rename in two steps.
PUBLISHING = threading.Lock()


def _ddl(table: str) -> str:
    """Column types as Parquet files hold them."""
    return ", ".join(f"{name} {ddl.replace(TEXT, 'STRING')}" for name, ddl in TABLES[table][0])


def partition_filter(names: list[str], values: list[tuple]) -> Column:
    """Boolean column selecting the given partitions, nulls matching nulls.

    Written as plain comparisons so that it reaches the Parquet scan.
    """
    matches = lambda row: reduce(Column.__and__, [F.col(n).eqNullSafe(F.lit(v)) for n, v in zip(names, row, strict=True)])
    return reduce(Column.__or__, map(matches, values), F.lit(False))


class Warehouse:
    """One run's view of the layers: the snapshot it started from and what it has written itself."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or warehouse_root(spark)).rstrip("/")
        self.snapshots = SnapshotFolder(spark, f"{self.root}/_snapshots")
        self._base: Snapshot | None = None
        self._loading = self._depends = False
        self._own: dict[str, DataFrame] = {}
        # What the load replaces: each table's new folders, and the old partitions to leave out (None: all).
        self._changes: dict[str, tuple[dict[Partition, str], set[Partition] | None]] = {}

    def new_folder(self, table: str) -> str:
        db, name = table.split(".")
        return f"{self.root}/{db}.db/{name}/{uuid.uuid4().hex[:12]}"

    # ------------------------------------------------------------ loads

    def load(self, work: Callable[[], T], stream: tuple[str, int] | None = None) -> T | None:
        """Run ``work`` and publish all that it writes in one step; loads inside another join it.

        ``work`` starts from the newest snapshot, and starts again if another load changes what it has
        read.  ``stream`` names a stream and its batch, which is skipped if it was published before.
        """
        if self._loading:
            return work()
        for _ in range(LOAD_ATTEMPTS):
            self._base, self._depends = self.snapshots.newest(), False
            self._own.clear()
            self._changes.clear()
            if stream and self._base.progress.get(stream[0], -1) >= stream[1]:
                return None
            self._loading = True
            try:
                result = work()
                if self._publish(dict([stream]) if stream else {}):
                    return result
            finally:
                self._loading = False
        raise RuntimeError(f"other loads kept changing the same tables; gave up after {LOAD_ATTEMPTS} attempts")

    def _publish(self, progress: dict[str, int]) -> bool:
        """Publish the changes on top of the newest snapshot; False if they were made from an older one."""
        while self._changes or progress:
            newest = self.snapshots.newest()
            if self._depends and newest.number != self._base.number:
                return False
            tables = dict(newest.tables)
            for table in TABLES:
                new, replaced = self._changes.get(table, ({}, set()))
                if table in self._changes or table not in tables:
                    held = tables[table].folders if table in tables and replaced is not None else {}
                    folders = {p: f for p, f in held.items() if p not in replaced} | new
                    tables[table] = TableVersion(uuid.uuid4().hex[:12], folders)
            following = Snapshot(newest.number + 1, tables, newest.progress | progress)
            changed = [t for t in TABLES if t not in newest.tables or tables[t].id != newest.tables[t].id]
            self._create_databases()
            for table in changed:
                self._catalog_table(table, tables[table])
            with PUBLISHING:
                added = self.snapshots.add(following)
            if added:
                self._base, self._depends = following, False
                self._own.clear()
                self._changes.clear()
                self._show(changed)
                self._forget(following.number - KEPT_SNAPSHOTS)
                break
            for table in changed:
                self.spark.sql(f"DROP TABLE IF EXISTS {table}_{tables[table].id}")
        return True

    def _forget(self, number: int) -> None:
        """Drop the catalog's tables for versions that ended with an old snapshot; their folders stay."""
        if number < 1:
            return
        old, after = self.snapshots.read(number), self.snapshots.read(number + 1)
        for table, version in old.tables.items():
            if after.tables[table].id != version.id:
                self.spark.sql(f"DROP TABLE IF EXISTS {table}_{version.id}")

    def _show(self, changed: list[str]) -> None:
        """Let the views for SQL follow the newest snapshot."""
        shown = None
        while shown is None or shown.number != self.snapshots.newest().number:
            shown = self.snapshots.newest()
            names = {table: self._catalog_table(table, shown.tables[table]) for table in {*changed, *MART_TABLES.values()}}
            with PUBLISHING:
                for table in changed:
                    self.spark.sql(f"CREATE OR REPLACE VIEW {table} AS SELECT * FROM {names[table]}")
                if set(changed) & set(MART_TABLES.values()):
                    rows = MART_ROWS.format(**{name: names[table] for name, table in MART_TABLES.items()})
                    self.spark.sql(f"CREATE OR REPLACE VIEW {MART_VIEW} AS {rows}")
                if "dds.pnl_totals" in changed:
                    for view, (keys, level) in TOTAL_REPORTS.items():
                        rows = TOTAL_ROWS.format(keys=keys, level=level, totals=names["dds.pnl_totals"], calendar=names["dds.dim_calendar"])
                        self.spark.sql(f"CREATE OR REPLACE VIEW {view} AS {rows}")

    def _create_databases(self) -> None:
        for db in DATABASES:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{self.root}/{db}.db'")

    def _catalog_table(self, table: str, version: TableVersion) -> str:
        """The catalog's table for one version, made if this catalog lacks it."""
        name = f"{table}_{version.id}"
        if self.spark.catalog.tableExists(name):
            return name
        columns, partitions = TABLES[table]
        types = dict(columns)
        shape = ", ".join(f"{column} {ddl}" for column, ddl in columns)
        parts = f" PARTITIONED BY ({', '.join(partitions)})" if partitions else ""
        folder = version.folders.get((), self.new_folder(table))
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({shape}) USING parquet{parts} LOCATION '{folder}'")
        if partitions and version.folders:
            value = lambda c, v: "null" if v is None else str(v) if types[c] == "INT" else f"'{v}'"
            spec = lambda p: ", ".join(f"{c}={value(c, v)}" for c, v in zip(partitions, p, strict=True))
            added = " ".join(f"PARTITION ({spec(p)}) LOCATION '{place}'" for p, place in version.folders.items())
            self.spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {added}")
        return name

    # ------------------------------------------------------------ writing

    def _write(self, table: str, df: DataFrame) -> tuple[dict[Partition, str], DataFrame]:
        """Write ``df`` (columns matched by name) to a new folder; returns its partitions' folders and the rows."""
        columns, partitions = TABLES[table]
        shaped = df.select(*[F.col(name).cast(ddl.replace(TEXT, "string")).alias(name) for name, ddl in columns])
        if table in CLUSTER_BY:
            # Partition columns first, so the writer needs no further sort.
            shaped = shaped.sortWithinPartitions(*partitions, *CLUSTER_BY[table])
        elif partitions and table not in WRITTEN_IN_PLACE:
            # Large periods split and small ones share a task, so no task writes a file for every period.
            shaped = shaped.hint("rebalance", *partitions)
        path = self.new_folder(table)
        shaped.write.partitionBy(*partitions).parquet(path)
        written = self.spark.read.schema(_ddl(table)).parquet(path)
        if not partitions:
            return {(): path}, written
        folder = lambda values: "/".join(f"{n}={EMPTY_PARTITION if v is None else v}" for n, v in zip(partitions, values, strict=True))
        found = [tuple(row) for row in written.select(*partitions).distinct().collect()]
        return {p: f"{path}/{folder(p)}" for p in found}, written

    def replace(self, table: str, df: DataFrame) -> None:
        """Replace the whole table."""
        folders, self._own[table] = self._write(table, df)
        self._changes[table] = (folders, None)

    def replace_partitions(self, table: str, df: DataFrame, also: Iterable[Partition] = ()) -> DataFrame:
        """Replace the partitions that ``df`` has rows for, and remove those in ``also`` that it hasn't.

        Returns the rows as written.
        """
        before = self._rows(table)
        folders, written = self._write(table, df)
        replaced = {*folders, *also}
        earlier, left_out = self._changes.get(table, ({}, set()))
        folders = {p: f for p, f in earlier.items() if p not in replaced} | folders
        self._changes[table] = (folders, None if left_out is None else left_out | replaced)
        self._own[table] = before.where(~partition_filter(TABLES[table][1], sorted(replaced, key=repr))).unionByName(written)
        return written

    def empty(self, *tables: str) -> None:
        """Remove every row of the tables."""
        self.load(lambda: [self.replace(table, self.spark.createDataFrame([], _ddl(table))) for table in tables])

    # ------------------------------------------------------------ reading

    def _rows(self, table: str, snapshot: Snapshot | None = None) -> DataFrame:
        if snapshot is None and table in self._own:
            return self._own[table]
        if snapshot is None:
            self._base = self._base or self.snapshots.newest()
        version = (snapshot or self._base).tables.get(table)
        if version is None:
            return self.spark.createDataFrame([], _ddl(table))
        self._create_databases()
        return self.spark.table(self._catalog_table(table, version))

    def table(self, table: str) -> DataFrame:
        """The rows this run gave the table, or else those it had when the run started."""
        self._depends |= table not in self._own
        return self._rows(table)

    def current(self, table: str) -> DataFrame:
        """The rows the table has now."""
        return self._rows(table, self.snapshots.newest())

    def partitions(self, table: str) -> list[Partition]:
        """The table's partitions when the run started."""
        self._base = self._base or self.snapshots.newest()
        return sorted(self._base.tables[table].folders, key=repr) if table in self._base.tables else []

    def mart(self) -> DataFrame:
        """The reporting view's rows over this run's star tables."""
        return self.spark.sql(MART_ROWS, **{name: self._rows(table) for name, table in MART_TABLES.items()})

    def replace_totals(self, periods: list[Period] | None = None) -> None:
        """Renew the stored totals of some periods, or of all."""
        rows = self.mart()
        if periods is None:
            self.replace("dds.pnl_totals", reports.month_totals(rows))
        else:
            self.replace_partitions("dds.pnl_totals", reports.month_totals(rows.where(period_filter(periods))), also=periods)

    def cube(self) -> DataFrame:
        """The P&L totals of every reporting level, added up from the stored months."""
        return reports.pnl_cube(self.table("dds.pnl_totals"))

    def counts(self, objects: list[str]) -> DataFrame:
        """object_name and n_rows of each object, as this run has left it."""
        parts = [
            (self.mart() if name == MART_VIEW else self._rows(name))
            .groupBy().agg(F.count(F.lit(1)).alias("n_rows"))
            .select(F.lit(name).alias("object_name"), "n_rows")
            for name in objects
        ]
        return reduce(DataFrame.unionByName, parts)

    # ------------------------------------------------------------ staging view

    def staging_inputs(self) -> LoadableInputs:
        """Loadable rows as held in staging (every load id)."""
        staged = self.table("staging.stg_data")
        raw = staged.select(*RAW_LEDGER_COLUMNS)
        spend = self.table("staging.stg_ap_brand").select(
            "gl_code_sap", "short_brand", "year", "month", "amount",
            F.col("source").alias("file_name"), "row_index",
        )
        return LoadableInputs(
            self.spark,
            self.table("staging.prod"),
            self.table("staging.pl_struct"),
            raw,
            spend,
            staged.where(F.col("table_name") == "sales_rows").select(*RAW_LEDGER_COLUMNS),
        )


def staged_rows(loadable: dict[str, DataFrame], load_id: Callable[[str], Column]) -> dict[str, DataFrame]:
    """Loadable rows of the three ledger sheets as the staging tables hold them.

    ``load_id`` gives the load of each row from the column that names its workbook.
    """
    ledger = [
        extract(loadable[table]).withColumn("table_name", F.lit(table))
        for table, extract in (("cost_rows", extract_costs), ("sales_rows", extract_sales))
    ]
    tables = {
        "staging.stg_data": reduce(DataFrame.unionByName, ledger),
        "staging.stg_ap_brand": extract_brand_spend(loadable["brand_spend_rows"]),
    }
    return {table: rows.withColumn("load_id", load_id("source")) for table, rows in tables.items()}


def load_staging(spark: SparkSession, sheets: DeliveredSheets, warehouse: Warehouse | None = None) -> DataFrame:
    """Load the loadable sheet rows into staging; over-long rows go to quarantine."""
    wh = warehouse or Warehouse(spark)
    bundles = 1 + sum(estimated_bytes(sheets.rows(t)) for t in LEDGER_TABLES) // BUNDLE_BYTES
    bundle = lambda file: F.format_string("full-%06d", F.pmod(F.xxhash64(file), F.lit(bundles)))

    def work() -> None:
        wh.replace("staging.pl_struct", sheets.loadable("pl_accounts"))
        wh.replace("staging.prod", sheets.loadable("product_master"))
        for table, rows in staged_rows({t: sheets.loadable(t) for t in LEDGER_TABLES}, bundle).items():
            wh.replace(table, rows)
        rows = reduce(DataFrame.unionByName, [as_delivery(t, sheets.rows(t)) for t in LEDGER_TABLES])
        wh.replace("staging.loaded_files", workbook_versions(rows).withColumn("load_id", bundle("file_name")))
        wh.replace("staging.arrived_rows", wh.current("staging.arrived_rows").limit(0))
        rejected = quality.type_violations(
            {t: over_length_rows(sheets.body(t), SHAPES[t]) for t in SHEET_TABLES}
        ).where(F.col("rule") == "over_length")
        wh.replace("staging.rejected_rows", rejected)

    wh.load(work)
    return wh.counts(STAGING_OBJECTS)


def require_lines(pipeline: Pipeline, lines: list[str] = REQUIRED_LINES) -> None:
    """Fail before writing anything when the chart lacks a looked-up line."""
    found = {
        r["pl_structure_level_1"]
        for r in pipeline.lookup.where(F.col("pl_structure_level_1").isin(lines)).collect()
    }
    missing = [line for line in lines if line not in found]
    if missing:
        raise ValueError(f"chart of accounts has no account for line(s): {', '.join(missing)}")


def load_ods(
    spark: SparkSession,
    warehouse: Warehouse | None = None,
    validity_as_of: str | None = None,
) -> DataFrame:
    """Load the ODS layer from staging: key check, clean dimensions, conformed ledger."""
    wh = warehouse or Warehouse(spark)

    def work() -> None:
        pipeline = Pipeline(wh.staging_inputs(), as_of=validity_as_of)
        require_lines(pipeline, ["Gross sales"])
        load_clean_masters(wh, pipeline)
        wh.replace("ods.ods_data", pipeline.ods_ledger)

    wh.load(work)
    return wh.counts(ODS_OBJECTS)


def load_clean_masters(wh: Warehouse, pipeline: Pipeline) -> None:
    """Load the ODS products and accounts; keys that break their rules go to quarantine."""
    masters = {"product_master": pipeline.inputs.products, "pl_accounts": pipeline.inputs.accounts}
    wh.replace("ods.rejected_keys", quality.key_violations(masters))
    wh.replace("ods.pl_struct", pipeline.accounts)
    wh.replace("ods.prod", pipeline.product_validity())


def ods_pipeline(spark: SparkSession, wh: Warehouse) -> Pipeline:
    """A pipeline whose ledger and dimensions are the stored ODS tables."""
    return Pipeline(
        wh.staging_inputs(),
        accounts=wh.table("ods.pl_struct"),
        products=wh.table("ods.prod").select("sku_code", "short_brand", "portfolio_type"),
        ledger=wh.table("ods.ods_data").select(*FACT_COLUMNS),
    )


def load_star_masters(wh: Warehouse) -> None:
    """Load the star's products, accounts and calendar."""
    wh.replace("dds.dim_pl", wh.table("ods.pl_struct"))
    wh.replace("dds.dim_prods", wh.table("ods.prod"))
    wh.replace("dds.dim_calendar", dimensions.calendar_dim(wh.spark))


def stored_fact(pipeline: Pipeline, formulas) -> DataFrame:
    """The fact rows to store.  Only subtotals, which tasks hold by SKU, are gathered by period first."""
    subtotals = pipeline.subtotals(formulas).hint("rebalance", "year", "month")
    return statement.pnl_fact(pipeline.ods_ledger, subtotals)


def load_star(spark: SparkSession, warehouse: Warehouse | None = None, formulas="as_written") -> DataFrame:
    """Load the star schema from the ODS layer and the calendar."""
    wh = warehouse or Warehouse(spark)

    def work() -> None:
        pipeline = ods_pipeline(spark, wh)
        require_lines(pipeline, REQUIRED_LINES[1:])
        load_star_masters(wh)
        wh.replace("dds.fact_tbl", stored_fact(pipeline, formulas))
        wh.replace_totals()

    wh.load(work)
    return wh.counts(STAR_OBJECTS)


def build(
    spark: SparkSession,
    sheets: DeliveredSheets,
    warehouse: Warehouse | None = None,
    validity_as_of: str | None = None,
    formulas="as_written",
) -> DataFrame:
    """Sources -> staging -> ODS -> star -> reporting view, in one run, published in one step."""
    wh = warehouse or Warehouse(spark)
    require_lines(Pipeline(LoadableInputs.from_sheets(sheets)))

    def work() -> None:
        load_staging(spark, sheets, wh)
        load_ods(spark, wh, validity_as_of)
        load_star(spark, wh, formulas)

    wh.load(work)
    return wh.counts(STAGING_OBJECTS + ODS_OBJECTS + STAR_OBJECTS + [MART_VIEW])


def period_filter(periods: list[Period]) -> Column:
    """Boolean column selecting the given (year, month) periods, nulls matching nulls."""
    return partition_filter(["year", "month"], periods)


def rebuild_periods(
    spark: SparkSession,
    wh: Warehouse,
    inputs: LoadableInputs,
    periods: list[Period],
    formulas="as_written",
    totals: bool = True,
) -> DataFrame:
    """Recompute the ODS ledger and fact rows of ``periods`` and replace only those partitions.

    Every stage is period-local (allocation is per brand and month, subtotals
    per SKU and month), so the inputs are cut to the periods before any
    shuffle.  The fact is derived from the ledger just written, and a period
    left without rows is removed from both tables.  Returns the new fact rows.

    Without ``totals`` the caller renews the stored totals.
    """
    keep = period_filter(periods)
    scoped = LoadableInputs(
        spark,
        inputs.products,
        inputs.accounts,
        inputs.raw.where(keep),
        inputs.spend.where(keep),
        None if inputs.sales is None else inputs.sales.where(keep),
    )

    def work() -> DataFrame:
        pipeline = Pipeline(scoped)
        require_lines(pipeline)
        ledger = wh.replace_partitions("ods.ods_data", pipeline.ods_ledger.where(keep), also=periods)
        star = Pipeline(scoped, ledger=ledger.select(*FACT_COLUMNS))
        fact = wh.replace_partitions("dds.fact_tbl", stored_fact(star, formulas).where(keep), also=periods)
        if totals:
            wh.replace_totals(periods)
        return fact.select(*FACT_COLUMNS)

    return wh.load(work)


def overwrite_periods(
    spark: SparkSession,
    sheets: DeliveredSheets,
    periods: list[tuple[int, int]],
    warehouse: Warehouse | None = None,
    formulas="as_written",
) -> DataFrame:
    """Rebuild the given periods of the ledger and fact tables from the delivered sheets.

    Returns the fact rows of those periods as this run stored them.
    """
    wh = warehouse or Warehouse(spark)
    scoped = DeliveredSheets(sheets.spark, sheets.folder, sheets.as_of, keep=period_filter(periods))
    return rebuild_periods(spark, wh, LoadableInputs.from_sheets(scoped), periods, formulas)


def record_products(spark: SparkSession, products: DataFrame, delivered: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Continue the stored product history with a full delivery of the product dimension.

    ``delivered`` is the delivery's date; deliveries come in order, and
    repeating the last one changes nothing.  Returns the whole history.
    """
    wh = warehouse or Warehouse(spark)
    date = F.lit(delivered).cast("timestamp_ntz")

    def work() -> None:
        deliveries = wh.table("ods.prod_deliveries")
        if not deliveries.where(F.col("delivered") > date).isEmpty():
            raise ValueError(f"the product history already holds deliveries after {delivered}")
        wh.replace("ods.prod_history", dimensions.next_product_history(wh.table("ods.prod_history"), products, delivered))
        wh.replace("ods.prod_deliveries", deliveries.unionByName(spark.range(1).select(date.alias("delivered"))).distinct())

    wh.load(work)
    return wh.table("ods.prod_history")
