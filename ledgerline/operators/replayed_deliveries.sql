SELECT table_name, file_name, max(copies) AS copies, count(*) AS n_rows FROM (
  SELECT 'sales_rows' AS table_name, file_name, count(*) AS copies FROM src_sales
  GROUP BY sku_code, year, month, sales, file_name, row_index, loaded_at
  UNION ALL SELECT 'cost_rows', file_name, count(*) FROM src_cost
  GROUP BY gl_code_sap, sku_code, year, month, amount, file_name, row_index, loaded_at
  UNION ALL SELECT 'brand_spend_rows', file_name, count(*) FROM src_spend
  GROUP BY gl_code_sap, short_brand, year, month, amount, file_name, row_index, loaded_at
) t GROUP BY table_name, file_name HAVING max(copies) > 1
