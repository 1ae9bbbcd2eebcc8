SELECT table_name, sku_raw, max(sku_code) AS sku_code, count(*) AS n_rows, CAST(sum(amount) AS DECIMAL(28,2)) AS amount
FROM (
  SELECT 'sales_rows' AS table_name, sku_code AS sku_raw,
         TRY_CAST(NULLIF(regexp_extract(sku_code, '([0-9]+)', 1), '') AS INTEGER) AS sku_code, sales AS amount FROM sales_load
  UNION ALL
  SELECT 'cost_rows', sku_code, TRY_CAST(NULLIF(regexp_extract(sku_code, '([0-9]+)', 1), '') AS INTEGER), amount FROM cost_load
) r
WHERE sku_code IS NULL OR sku_code NOT IN (SELECT sku_code FROM products)
GROUP BY table_name, sku_raw
