SELECT a.year, a.month, a.sku_code, a.gross_sales, a.duties, a.discounts, a.selling_cost, a.cogs, a.logistics, a.a_and_p,
       n.amount AS nsv, t.amount AS three_nsv, g.amount AS gross_profit, s.amount AS st_contribution
FROM aligned a
LEFT JOIN (SELECT * FROM subtotals WHERE subtotal = 'NSV') n ON a.year = n.year AND a.month = n.month AND a.sku_code = n.sku_code
LEFT JOIN (SELECT * FROM subtotals WHERE subtotal = '3NSV') t ON a.year = t.year AND a.month = t.month AND a.sku_code = t.sku_code
LEFT JOIN (SELECT * FROM subtotals WHERE subtotal = 'Gross Profit') g ON a.year = g.year AND a.month = g.month AND a.sku_code = g.sku_code
LEFT JOIN (SELECT * FROM subtotals WHERE subtotal = 'ST Contribution') s ON a.year = s.year AND a.month = s.month AND a.sku_code = s.sku_code
