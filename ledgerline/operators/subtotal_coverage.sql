SELECT a.year, a.month, count(*) AS n_grains, count(a.gross_sales) AS n_gross_sales,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM subtotals s WHERE s.subtotal = 'NSV' AND s.year = a.year AND s.month = a.month AND s.sku_code = a.sku_code)) AS n_nsv,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM subtotals s WHERE s.subtotal = '3NSV' AND s.year = a.year AND s.month = a.month AND s.sku_code = a.sku_code)) AS n_three_nsv,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM subtotals s WHERE s.subtotal = 'Gross Profit' AND s.year = a.year AND s.month = a.month AND s.sku_code = a.sku_code)) AS n_gross_profit,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM subtotals s WHERE s.subtotal = 'ST Contribution' AND s.year = a.year AND s.month = a.month AND s.sku_code = a.sku_code)) AS n_st_contribution
FROM aligned a GROUP BY a.year, a.month
