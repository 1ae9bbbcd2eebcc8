SELECT sku_raw, TRY_CAST(NULLIF(regexp_extract(sku_raw, '([0-9]+)', 1), '') AS INTEGER) AS sku_code
FROM (SELECT sku_code AS sku_raw FROM sales_body UNION SELECT sku_code FROM cost_body) t
