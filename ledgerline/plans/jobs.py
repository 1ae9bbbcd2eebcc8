"""Runnable jobs: each takes a session and the folder of delivered tables.

Every function reads the five delivered tables found in ``folder``
(``product_master``, ``pl_accounts``, ``sales_rows``, ``cost_rows``,
``brand_spend_rows``; one Parquet dataset each) and returns a DataFrame.
Jobs that write the warehouse do so in the session's warehouse directory and
return what they wrote.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.columns import normalize_sku
from ledgerline.operators import allocation, audits, brands, cents, dimensions, quality, reports, statement
from ledgerline.plans import warehouse
from ledgerline.plans.pipeline import LoadableInputs, Pipeline, subtotal_only
from ledgerline.schemas import LEDGER_TABLES, SHEET_TABLES
from ledgerline.sources import sheets as sheet_ops
from ledgerline.sources.sheets import DeliveredSheets

# Stamp used by the validity job so that its output is reproducible; pass
# ``as_of=None`` to ``product_validity`` to stamp the current local time.
VALIDITY_STAMP = "2025-01-01 00:00:00"
# Load time at which ``pnl_as_of`` shows the fact table (UTC).
HISTORY_AS_OF = "2024-07-01 00:00:00"
# Month after which sales are forecast.
LAST_KNOWN_MONTH = (2024, 6)
# Rows shown by the preview job.
PREVIEW_ROWS = 7
# Periods rebuilt by ``overwrite_periods``: the twelve months of one year.
REBUILD_YEAR = 2023


def _pipeline(spark: SparkSession, folder: str, loaded_as_of: str | None = None) -> Pipeline:
    return Pipeline.from_folder(spark, folder, loaded_as_of)


def _dimension_accounts(accounts_clean: DataFrame) -> DataFrame:
    return accounts_clean.select(
        "gl_code_sap", "pl_structure_level_1", "pl_structure_level_2", "pl_structure_level_3", "row_index"
    )


# ---------------------------------------------------------------- dimensions


def clean_accounts_job(spark: SparkSession, folder: str) -> DataFrame:
    return _dimension_accounts(_pipeline(spark, folder).accounts)


def clean_products_job(spark: SparkSession, folder: str) -> DataFrame:
    return _pipeline(spark, folder).products


def account_lookup_job(spark: SparkSession, folder: str) -> DataFrame:
    return _pipeline(spark, folder).lookup


def resolve_sales_account_job(spark: SparkSession, folder: str) -> DataFrame:
    return _pipeline(spark, folder).sales_account


def product_validity_job(spark: SparkSession, folder: str, as_of: str | None = VALIDITY_STAMP) -> DataFrame:
    """Product dimension stamped valid from ``as_of`` (None: the local time now) to the open end."""
    return _pipeline(spark, folder).product_validity(as_of)


def calendar_job(spark: SparkSession, folder: str) -> DataFrame:
    return dimensions.calendar_dim(spark)


# ---------------------------------------------------------------- checks


def key_violations_job(spark: SparkSession, folder: str) -> DataFrame:
    sheets = DeliveredSheets(spark, folder)
    return quality.key_violations({t: sheets.loadable(t) for t in ("product_master", "pl_accounts")})


def type_violations_job(spark: SparkSession, folder: str) -> DataFrame:
    sheets = DeliveredSheets(spark, folder)
    return quality.type_violations({t: sheets.body(t) for t in SHEET_TABLES})


def normalize_sku_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct raw SKU spelling in sales and cost sheets with its integer SKU."""
    sheets = DeliveredSheets(spark, folder)
    texts = (
        sheets.body("sales_rows")
        .select(F.col("sku_code").alias("sku_raw"))
        .unionByName(sheets.body("cost_rows").select(F.col("sku_code").alias("sku_raw")))
        .distinct()
    )
    return texts.select("sku_raw", normalize_sku("sku_raw").alias("sku_code"))


def unknown_skus_job(spark: SparkSession, folder: str) -> DataFrame:
    """Raw SKU spellings matching no product, per sheet kind, with row counts and amounts."""
    sheets = DeliveredSheets(spark, folder)
    products = Pipeline(LoadableInputs.from_sheets(sheets)).products
    return reduce(
        DataFrame.unionByName,
        [quality.unknown_skus(t, sheets.loadable(t), products) for t in ("sales_rows", "cost_rows")],
    )


def footer_control_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each ledger and spend file's body total against the grand total in its footer."""
    sheets = DeliveredSheets(spark, folder)
    return reduce(
        DataFrame.unionByName, [quality.footer_control_totals(t, sheets.rows(t)) for t in LEDGER_TABLES]
    )


def replayed_deliveries_job(spark: SparkSession, folder: str) -> DataFrame:
    sheets = DeliveredSheets(spark, folder)
    return reduce(
        DataFrame.unionByName, [quality.replayed_deliveries(t, sheets.rows(t)) for t in LEDGER_TABLES]
    )


def late_arrivals_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and amounts per period by months between the period and the load."""
    sheets = DeliveredSheets(spark, folder)
    return reduce(DataFrame.unionByName, [quality.late_arrivals(t, sheets.body(t)) for t in LEDGER_TABLES])


# ---------------------------------------------------------------- extracts


def footer_trim_job(spark: SparkSession, folder: str) -> DataFrame:
    return sheet_ops.footer_trim_report(DeliveredSheets(spark, folder), SHEET_TABLES)


def extract_products_job(spark: SparkSession, folder: str) -> DataFrame:
    return sheet_ops.extract_products(DeliveredSheets(spark, folder).body("product_master"))


def extract_accounts_job(spark: SparkSession, folder: str) -> DataFrame:
    return sheet_ops.extract_accounts(DeliveredSheets(spark, folder).body("pl_accounts"))


def extract_costs_job(spark: SparkSession, folder: str) -> DataFrame:
    return sheet_ops.extract_costs(DeliveredSheets(spark, folder).body("cost_rows"))


def extract_sales_job(spark: SparkSession, folder: str) -> DataFrame:
    return sheet_ops.extract_sales(DeliveredSheets(spark, folder).body("sales_rows"))


def extract_brand_spend_job(spark: SparkSession, folder: str) -> DataFrame:
    return sheet_ops.extract_brand_spend(DeliveredSheets(spark, folder).body("brand_spend_rows"))


def first_rows_job(spark: SparkSession, folder: str, table: str = "sales_rows", n: int = PREVIEW_ROWS) -> DataFrame:
    """Preview: the first ``n`` body rows of ``table`` by file name, then row index."""
    return sheet_ops.first_rows(DeliveredSheets(spark, folder).body(table), n)


def raw_ledger_job(spark: SparkSession, folder: str) -> DataFrame:
    return LoadableInputs.from_sheets(DeliveredSheets(spark, folder)).raw


# ---------------------------------------------------------------- allocation


def sales_with_brand_job(spark: SparkSession, folder: str) -> DataFrame:
    return _pipeline(spark, folder).matched_sales


def brand_month_sales_job(spark: SparkSession, folder: str) -> DataFrame:
    return allocation.brand_month_sales(_pipeline(spark, folder).matched_sales)


def sales_share_job(spark: SparkSession, folder: str) -> DataFrame:
    return _pipeline(spark, folder).shares


def allocate_brand_spend_job(spark: SparkSession, folder: str) -> DataFrame:
    return allocation.allocate_brand_spend(_pipeline(spark, folder).pairs)


def allocate_to_cents_job(spark: SparkSession, folder: str) -> DataFrame:
    """A&P allocations in whole cents that add up to each spend row."""
    p = _pipeline(spark, folder)
    return cents.allocate_to_cents(p.spend, p.shares)


def suggest_brands_job(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest known brand for every brand spelling whose spend finds no sales."""
    p = _pipeline(spark, folder)
    return brands.suggest_brands(p.spend, allocation.brand_month_sales(p.matched_sales))


def unallocated_brand_spend_job(spark: SparkSession, folder: str) -> DataFrame:
    p = _pipeline(spark, folder)
    return allocation.unallocated_brand_spend(p.spend, p.pairs)


def allocation_reconciliation_job(spark: SparkSession, folder: str) -> DataFrame:
    p = _pipeline(spark, folder)
    return allocation.allocation_reconciliation(p.spend, p.pairs)


def allocation_by_account_job(spark: SparkSession, folder: str) -> DataFrame:
    """Booked, allocated and lost A&P per brand, month and account."""
    p = _pipeline(spark, folder)
    return allocation.allocation_by_account(p.spend, p.pairs)


def brand_spend_coverage_job(spark: SparkSession, folder: str) -> DataFrame:
    p = _pipeline(spark, folder)
    return allocation.brand_spend_coverage(p.spend, p.pairs)


# ---------------------------------------------------------------- ledger and statement


def ods_ledger_job(spark: SparkSession, folder: str) -> DataFrame:
    return _pipeline(spark, folder).ods_ledger


def classify_ledger_job(spark: SparkSession, folder: str) -> DataFrame:
    return _pipeline(spark, folder).classified


def line_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    return statement.line_totals(_pipeline(spark, folder).classified)


def aligned_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    return _pipeline(spark, folder).aligned


def nsv_job(spark: SparkSession, folder: str) -> DataFrame:
    return subtotal_only(_pipeline(spark, folder).subtotals("as_written", ["NSV"]), "NSV")


def three_nsv_job(spark: SparkSession, folder: str) -> DataFrame:
    return subtotal_only(_pipeline(spark, folder).subtotals("as_written", ["3NSV"]), "3NSV")


def gross_profit_job(spark: SparkSession, folder: str) -> DataFrame:
    return subtotal_only(_pipeline(spark, folder).subtotals("as_written", ["Gross Profit"]), "Gross Profit")


def st_contribution_job(spark: SparkSession, folder: str) -> DataFrame:
    return subtotal_only(
        _pipeline(spark, folder).subtotals("as_written", ["ST Contribution"]), "ST Contribution"
    )


def pnl_fact_job(spark: SparkSession, folder: str) -> DataFrame:
    return _pipeline(spark, folder).fact("as_written")


def pnl_fact_conventional_job(spark: SparkSession, folder: str) -> DataFrame:
    return _pipeline(spark, folder).fact("conventional")


def pnl_as_of_job(spark: SparkSession, folder: str, as_of: str = HISTORY_AS_OF) -> DataFrame:
    """The fact table as it stood at a past load time: only files loaded by ``as_of`` (UTC) count."""
    return _pipeline(spark, folder, loaded_as_of=as_of).fact("as_written")


def formula_comparison_job(spark: SparkSession, folder: str) -> DataFrame:
    return _pipeline(spark, folder).comparison


def pnl_wide_job(spark: SparkSession, folder: str) -> DataFrame:
    return _pipeline(spark, folder).wide


def subtotal_coverage_job(spark: SparkSession, folder: str) -> DataFrame:
    return statement.subtotal_coverage(_pipeline(spark, folder).wide)


def custom_subtotals_job(spark: SparkSession, folder: str, formulas=statement.CONVENTIONAL) -> DataFrame:
    """Subtotal rows under any formula set (a sequence of ``statement.Subtotal``)."""
    return _pipeline(spark, folder).subtotals(formulas)


# ---------------------------------------------------------------- reports


def top_skus_by_contribution_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per year, the ten SKUs with the largest conventional ST Contribution."""
    return reports.top_skus_by_contribution(statement.subtotal_values(_pipeline(spark, folder).aligned))


def forecast_brand_sales_job(spark: SparkSession, folder: str, last: tuple[int, int] = LAST_KNOWN_MONTH) -> DataFrame:
    """Each brand's expected gross sales in the six months after ``last``."""
    return reports.forecast_brand_sales(brand_month_sales_job(spark, folder), last)


def accrue_missing_costs_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each SKU's monthly P&L, with missing cost lines estimated from its other months."""
    return audits.accrue_missing_costs(_pipeline(spark, folder).aligned)


def _ledger_sheets(sheets: DeliveredSheets) -> dict[str, DataFrame]:
    """Raw ledger rows of sales and costs, by table."""
    extracts = {"sales_rows": sheet_ops.extract_sales, "cost_rows": sheet_ops.extract_costs}
    return {table: extract(sheets.loadable(table)) for table, extract in extracts.items()}


def trace_contribution_job(spark: SparkSession, folder: str) -> DataFrame:
    """The workbook rows that each SKU's monthly ST Contribution is made of."""
    sheets = DeliveredSheets(spark, folder)
    p = Pipeline(LoadableInputs.from_sheets(sheets))
    return audits.trace_contribution(_ledger_sheets(sheets), p.pairs, p.sales_account, p.accounts, p.aligned)


def unusual_postings_job(spark: SparkSession, folder: str, factor: int = 100) -> DataFrame:
    """Ledger rows far beyond what their SKU and account usually carry."""
    return audits.unusual_postings(_ledger_sheets(DeliveredSheets(spark, folder)), factor)


def sku_margin_trend_job(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly conventional Gross Profit and margin per SKU, against the month before."""
    return reports.sku_margin_trend(statement.subtotal_values(_pipeline(spark, folder).aligned))


def contribution_bridge_job(spark: SparkSession, folder: str) -> DataFrame:
    """What changed each brand's conventional ST Contribution against the year before."""
    p = _pipeline(spark, folder)
    contribution = statement.subtotal_exprs("conventional")["ST Contribution"]
    return reports.contribution_bridge(p.aligned, contribution, p.products)


def pnl_restatement_job(spark: SparkSession, folder: str, as_of: str = HISTORY_AS_OF) -> DataFrame:
    """What files loaded after ``as_of`` (UTC) changed in the months reported by then."""
    return reports.pnl_restatement(_pipeline(spark, folder, loaded_as_of=as_of).mart(), _pipeline(spark, folder).mart())


def ledger_source_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.ledger_source_totals(_pipeline(spark, folder).ods_ledger)


def unmapped_ledger_accounts_job(spark: SparkSession, folder: str) -> DataFrame:
    p = _pipeline(spark, folder)
    return reports.unmapped_ledger_accounts(p.ods_ledger, p.accounts)


def star_orphans_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows whose product, account or month has no dimension row, by kind and value."""
    p = _pipeline(spark, folder)
    return reports.star_orphans(p.fact(), p.products, p.accounts)


def pnl_by_brand_month_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.pnl_by_brand_month(_pipeline(spark, folder).mart())


def pnl_by_quarter_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.pnl_by_quarter(_pipeline(spark, folder).mart())


def pnl_by_half_year_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.pnl_by_half_year(_pipeline(spark, folder).mart())


def pnl_by_portfolio_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.pnl_by_portfolio(_pipeline(spark, folder).mart())


def pnl_by_account_level_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.pnl_by_account_level(_pipeline(spark, folder).mart())


def brand_pnl_statement_job(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly P&L statement per brand: lines and subtotals summed over the brand's SKUs."""
    p = _pipeline(spark, folder)
    return reports.brand_pnl_statement(p.wide, p.products)


def mart_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    """Reporting-view rows computed without writing the warehouse."""
    return _pipeline(spark, folder).mart()




# ---------------------------------------------------------------- warehouse loads


def load_staging_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load staging from the delivered sheets; returns row counts per staging table."""
    return warehouse.load_staging(spark, DeliveredSheets(spark, folder))


def load_ods_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load staging, then the ODS layer from it; returns row counts per ODS table."""
    run = warehouse.Warehouse(spark)

    def work() -> None:
        warehouse.load_staging(spark, DeliveredSheets(spark, folder), run)
        warehouse.load_ods(spark, run, VALIDITY_STAMP)

    run.load(work)
    return run.counts(warehouse.ODS_OBJECTS)


def load_star_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load staging and ODS, then the star schema; returns row counts per star table."""
    run = warehouse.Warehouse(spark)
    warehouse.build(spark, DeliveredSheets(spark, folder), run, VALIDITY_STAMP)
    return run.counts(warehouse.STAR_OBJECTS)


def warehouse_build_job(spark: SparkSession, folder: str) -> DataFrame:
    """Full build: staging, ODS, star and the reporting view; row counts per object."""
    return warehouse.build(spark, DeliveredSheets(spark, folder), validity_as_of=VALIDITY_STAMP)


def data_mart_job(spark: SparkSession, folder: str) -> DataFrame:
    """Full build, then the rows of the published reporting view."""
    run = warehouse.Warehouse(spark)
    warehouse.build(spark, DeliveredSheets(spark, folder), run, VALIDITY_STAMP)
    return run.mart()


def pnl_cube_job(spark: SparkSession, folder: str) -> DataFrame:
    """Full build, then the totals of every reporting level from the stored months."""
    run = warehouse.Warehouse(spark)
    warehouse.build(spark, DeliveredSheets(spark, folder), run, VALIDITY_STAMP)
    return run.cube()


def overwrite_periods_job(spark: SparkSession, folder: str, year: int = REBUILD_YEAR) -> DataFrame:
    """Rebuild the twelve months of ``year`` in the ledger and fact tables."""
    periods = [(year, m) for m in range(1, 13)]
    return warehouse.overwrite_periods(spark, DeliveredSheets(spark, folder), periods)
