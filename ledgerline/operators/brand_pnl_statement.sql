SELECT p.short_brand, a.year, a.month, count(*) AS n_skus,
       CAST(sum(a.gross_sales) AS DECIMAL(38,6)) AS gross_sales, CAST(sum(a.duties) AS DECIMAL(38,6)) AS duties,
       CAST(sum(a.discounts) AS DECIMAL(38,6)) AS discounts, CAST(sum(a.selling_cost) AS DECIMAL(38,6)) AS selling_cost,
       CAST(sum(a.cogs) AS DECIMAL(38,6)) AS cogs, CAST(sum(a.logistics) AS DECIMAL(38,6)) AS logistics,
       CAST(sum(a.a_and_p) AS DECIMAL(38,6)) AS a_and_p,
       CAST(sum(n.amount) AS DECIMAL(38,6)) AS nsv, CAST(sum(t.amount) AS DECIMAL(38,6)) AS three_nsv,
       CAST(sum(g.amount) AS DECIMAL(38,6)) AS gross_profit, CAST(sum(s.amount) AS DECIMAL(38,6)) AS st_contribution,
       count(n.amount) AS n_nsv, count(t.amount) AS n_three_nsv, count(g.amount) AS n_gross_profit,
       count(s.amount) AS n_st_contribution
FROM aligned a
JOIN products p ON a.sku_code = p.sku_code
LEFT JOIN (SELECT * FROM subtotals WHERE subtotal = 'NSV') n ON a.year = n.year AND a.month = n.month AND a.sku_code = n.sku_code
LEFT JOIN (SELECT * FROM subtotals WHERE subtotal = '3NSV') t ON a.year = t.year AND a.month = t.month AND a.sku_code = t.sku_code
LEFT JOIN (SELECT * FROM subtotals WHERE subtotal = 'Gross Profit') g ON a.year = g.year AND a.month = g.month AND a.sku_code = g.sku_code
LEFT JOIN (SELECT * FROM subtotals WHERE subtotal = 'ST Contribution') s ON a.year = s.year AND a.month = s.month AND a.sku_code = s.sku_code
GROUP BY p.short_brand, a.year, a.month
