SELECT kind, key_value, count(*) AS n_rows FROM (
  SELECT 'product' AS kind, CAST(sku_code AS VARCHAR) AS key_value FROM fact f
  WHERE sku_code IS NULL OR NOT EXISTS (SELECT 1 FROM products p WHERE p.sku_code = f.sku_code)
  UNION ALL
  SELECT 'account', gl_code_sap FROM fact f
  WHERE gl_code_sap IS NULL OR NOT EXISTS (SELECT 1 FROM accounts a WHERE a.gl_code_sap = f.gl_code_sap)
  UNION ALL
  SELECT 'calendar', CAST(month AS VARCHAR) FROM fact WHERE month IS NULL OR month NOT BETWEEN 1 AND 12
) o GROUP BY kind, key_value
