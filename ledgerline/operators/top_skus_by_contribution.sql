SELECT year, CAST(rank AS INTEGER) AS rank, sku_code, st_contribution FROM (
  SELECT year, sku_code, st_contribution,
         row_number() OVER (PARTITION BY year ORDER BY st_contribution DESC, sku_code ASC) AS rank
  FROM (SELECT year, sku_code, CAST(sum(conv) AS DECIMAL(38,6)) AS st_contribution
        FROM subtotals WHERE subtotal = 'ST Contribution' AND year IS NOT NULL GROUP BY year, sku_code) t
) r WHERE rank <= 10
