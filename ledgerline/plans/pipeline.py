"""The P&L pipeline wired end to end over one set of inputs.

``Pipeline`` builds each intermediate DataFrame once and hands the same object
to every consumer, so a job that needs, say, the conformed ledger both as
detail rows and as the input of the line totals plans one subtree that Spark
computes once.  Nothing here runs a job.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import allocation, dimensions, ledger, reports, statement
from ledgerline.sources.sheets import DeliveredSheets, extract_costs, extract_sales


class LoadableInputs:
    """Loadable rows of the five sheets, from delivered tables or from staging."""

    def __init__(
        self,
        spark: SparkSession,
        products: DataFrame,
        accounts: DataFrame,
        raw: DataFrame,
        spend: DataFrame,
        sales: DataFrame | None = None,
    ):
        self.spark = spark
        self.products = products
        self.accounts = accounts
        self.raw = raw
        self.spend = spend
        # The sales part of ``raw`` when it is known separately (raw-ledger shape).
        self.sales = sales

    @classmethod
    def from_sheets(cls, sheets: DeliveredSheets) -> "LoadableInputs":
        sales = extract_sales(sheets.loadable("sales_rows"))
        return cls(
            sheets.spark,
            sheets.loadable("product_master"),
            sheets.loadable("pl_accounts"),
            extract_costs(sheets.loadable("cost_rows")).unionByName(sales),
            sheets.loadable("brand_spend_rows"),
            sales,
        )


class Pipeline:
    """Every stage of the warehouse build as a lazily planned DataFrame.

    ``accounts``, ``products`` and ``ledger`` replace the clean chart of
    accounts, the product dimension and the conformed ledger with stored
    copies (for example the ODS tables), so later stages read those instead
    of recomputing them from the inputs.
    """

    def __init__(
        self,
        inputs: LoadableInputs,
        as_of: str | None = None,
        accounts: DataFrame | None = None,
        products: DataFrame | None = None,
        ledger: DataFrame | None = None,
    ):
        self.inputs = inputs
        self.spark = inputs.spark
        self.validity_as_of = as_of
        self._subtotals: dict = {}
        self._facts: dict = {}
        for name, given in (("accounts", accounts), ("products", products), ("ods_ledger", ledger)):
            if given is not None:
                self.__dict__[name] = given

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, loaded_as_of: str | None = None) -> "Pipeline":
        return cls(LoadableInputs.from_sheets(DeliveredSheets(spark, folder, loaded_as_of)))

    # dimensions
    @cached_property
    def accounts(self) -> DataFrame:
        return dimensions.clean_accounts(self.inputs.accounts)

    @cached_property
    def products(self) -> DataFrame:
        return dimensions.clean_products(self.inputs.products)

    @cached_property
    def lookup(self) -> DataFrame:
        return dimensions.account_lookup(self.accounts)

    @cached_property
    def sales_account(self) -> DataFrame:
        return dimensions.resolve_sales_account(self.spark, self.lookup)

    @cached_property
    def calendar(self) -> DataFrame:
        return dimensions.calendar_dim(self.spark)

    def product_validity(self, as_of: str | None = None) -> DataFrame:
        return dimensions.product_validity(self.products, as_of or self.validity_as_of)

    # allocation
    @cached_property
    def matched_sales(self) -> DataFrame:
        sales = self.inputs.sales if self.inputs.sales is not None else self.inputs.raw
        return allocation.sales_with_brand(sales, self.products)

    @cached_property
    def shares(self) -> DataFrame:
        return allocation.sales_share(self.matched_sales)

    @cached_property
    def spend(self) -> DataFrame:
        return allocation.spend_rows(self.inputs.spend)

    @cached_property
    def pairs(self) -> DataFrame:
        return allocation.allocation_pairs(self.spend, self.shares)

    # ledger and statement
    @cached_property
    def ods_ledger(self) -> DataFrame:
        return ledger.ods_ledger(self.inputs.raw, self.sales_account, self.pairs)

    @cached_property
    def classified(self) -> DataFrame:
        return statement.classify_ledger(self.ods_ledger, self.accounts)

    @cached_property
    def aligned(self) -> DataFrame:
        return statement.aligned_lines(self.classified)

    def subtotals(self, formulas="as_written", names: list[str] | None = None) -> DataFrame:
        key = (formulas if isinstance(formulas, str) else tuple(formulas), tuple(names or ()))
        if key not in self._subtotals:
            self._subtotals[key] = statement.subtotal_rows(
                self.spark, self.aligned, self.lookup, formulas, names
            )
        return self._subtotals[key]

    def fact(self, formulas="as_written") -> DataFrame:
        key = formulas if isinstance(formulas, str) else tuple(formulas)
        if key not in self._facts:
            self._facts[key] = statement.pnl_fact(self.ods_ledger, self.subtotals(formulas))
        return self._facts[key]

    def mart(self, formulas="as_written") -> DataFrame:
        return reports.mart_rows(self.fact(formulas), self.products, self.accounts, self.calendar)

    @cached_property
    def comparison(self) -> DataFrame:
        return statement.formula_comparison(self.aligned)

    @cached_property
    def wide(self) -> DataFrame:
        return statement.pnl_wide(self.aligned)


def subtotal_only(subtotals: DataFrame, name: str) -> DataFrame:
    """One subtotal's rows in ledger shape."""
    return subtotals.where(F.col("subtotal") == name).select(
        "gl_code_sap", "amount", "year", "month", "sku_code"
    )
