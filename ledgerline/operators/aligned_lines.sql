SELECT year, month, sku_code, gross_sales, duties, discounts, selling_cost, cogs, logistics, a_and_p FROM aligned
