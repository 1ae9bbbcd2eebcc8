"""ledgerline: a product-level profit-and-loss warehouse built on Spark.

The package reads delivered spreadsheet rows (sales, costs, brand advertising
spend, the product master and the chart of accounts), conforms them into one
ledger, spreads each brand's advertising & promotion (A&P) spend over its SKUs
in proportion to sales, derives the P&L subtotals per SKU and month, and
publishes a staging / ODS / star-schema warehouse with a reporting view.

Every transform is a ``DataFrame -> DataFrame`` function; only the modules in
``ledgerline.sources`` and ``ledgerline.plans`` touch storage.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
