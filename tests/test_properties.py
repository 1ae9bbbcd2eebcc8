"""Laws of the allocation and the subtotals on generated inputs."""

from __future__ import annotations

from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerline.operators import allocation, statement
from ledgerline.schemas import SALES_PLACEHOLDER

BRANDS = ["Alpha", "Beta", "Gamma "]

amounts = st.decimals(min_value=Decimal("-500"), max_value=Decimal("100000"), places=2)
sales_st = st.lists(
    st.tuples(st.integers(1, 6), st.integers(1, 3), st.one_of(st.none(), amounts)), min_size=1, max_size=25
)
spend_st = st.lists(
    st.tuples(st.sampled_from(BRANDS), st.integers(1, 3), st.one_of(st.none(), amounts)), min_size=1, max_size=8
)


def _frames(spark, sales, spend):
    products = spark.createDataFrame(
        [(i, BRANDS[i % 3], "Core") for i in range(1, 7)], "sku_code bigint, short_brand string, portfolio_type string"
    )
    raw = spark.createDataFrame(
        [(SALES_PLACEHOLDER, amt, 2024, m, f"SKU_{sku}", "Sales.xlsx", i) for i, (sku, m, amt) in enumerate(sales)],
        "gl_code_sap string, amount decimal(18,2), year int, month int, sku_raw string, source string, row_index bigint",
    )
    spend_rows = spark.createDataFrame(
        [("7000", amt, 2024, m, b, "A&P.xlsx", i) for i, (b, m, amt) in enumerate(spend)],
        "gl_code_sap string, amount decimal(18,2), year int, month int, short_brand string, file_name string, row_index bigint",
    )
    return products, raw, allocation.spend_rows(spend_rows)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(sales=sales_st, spend=spend_st)
def test_allocations_add_up_to_the_spend(spark, sales, spend):
    products, raw, spend_df = _frames(spark, sales, spend)
    shares = allocation.sales_share(allocation.sales_with_brand(raw, products))
    pairs = allocation.allocation_pairs(spend_df, shares)
    recon = allocation.allocation_reconciliation(spend_df, pairs).collect()
    shares_rows = shares.collect()
    for r in recon:
        group = [s for s in shares_rows if (s["short_brand"], s["year"], s["month"]) == (r["short_brand"], r["year"], r["month"])]
        total = group[0]["brand_total"]
        if r["amount"] is not None and total not in (None, Decimal(0)) and all(s["amount"] is not None for s in group):
            assert abs(r["difference"]) <= Decimal("0.0000005") * r["n_rows"]
    # shares of a complete, non-zero group add up to one
    by_group = {}
    for s in shares_rows:
        by_group.setdefault((s["short_brand"], s["month"]), []).append(s)
    for rows in by_group.values():
        if rows[0]["brand_total"] not in (None, Decimal(0)) and all(x["amount"] is not None for x in rows):
            assert abs(sum(x["share"] for x in rows) - 1.0) < 1e-9


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(sales=sales_st, spend=spend_st)
def test_allocation_ignores_partitioning(spark, sales, spend):
    products, raw, spend_df = _frames(spark, sales, spend)
    one = allocation.allocation_pairs(spend_df, allocation.sales_share(allocation.sales_with_brand(raw, products)))
    many = allocation.allocation_pairs(
        spend_df.repartition(5), allocation.sales_share(allocation.sales_with_brand(raw.repartition(7), products))
    )
    assert sorted(map(tuple, one.collect()), key=repr) == sorted(map(tuple, many.collect()), key=repr)


line_values = st.one_of(st.none(), st.decimals(min_value=Decimal("-1e6"), max_value=Decimal("1e6"), places=2))


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=st.lists(st.tuples(*[line_values] * 7), min_size=1, max_size=10))
def test_formula_identities(spark, rows):
    cols = ", ".join(f"{c} decimal(38,6)" for c in ["gross_sales", "duties", "discounts", "selling_cost", "cogs", "logistics", "a_and_p"])
    aligned = spark.createDataFrame(
        [(2024, 1, i, *r) for i, r in enumerate(rows)], f"year int, month int, sku_code int, {cols}"
    )
    comp = statement.formula_comparison(aligned).join(aligned.select("sku_code", "logistics"), "sku_code")
    for r in comp.collect():
        aw, conv, lg = r["as_written"], r["conventional"], r["logistics"]
        if r["subtotal"] == "NSV":
            assert aw == conv
        elif r["subtotal"] == "3NSV":
            assert aw == -conv
        elif r["subtotal"] == "Gross Profit":
            assert aw == conv + 2 * lg
        else:
            assert aw == -conv - 2 * lg
    # a subtotal exists exactly where all of its operands do
    wide = statement.pnl_wide(aligned).where(F.col("nsv").isNotNull()).count()
    assert wide == sum(1 for r in rows if None not in r[:3])
