SELECT b.short_brand, b.year, b.month, b.spend, r.allocated, b.n_spend_rows, coalesce(r.n_skus, 0) AS n_skus
FROM (
  SELECT short_brand, year, month, CAST(sum(amount) AS DECIMAL(28,2)) AS spend, count(*) AS n_spend_rows
  FROM spend WHERE short_brand IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL GROUP BY ALL
) b LEFT JOIN (
  SELECT short_brand, year, month, CAST(sum(amount) AS DECIMAL(38,6)) AS allocated, count(DISTINCT sku_code) AS n_skus
  FROM pairs GROUP BY ALL
) r ON b.short_brand = r.short_brand AND b.year = r.year AND b.month = r.month
