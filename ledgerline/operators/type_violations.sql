SELECT table_name, file_name, row_index, column_name, rule FROM (
  SELECT 'product_master' AS table_name, file_name, row_index, 'short_brand' AS column_name, 'over_length' AS rule FROM prod_body WHERE length(short_brand) > 255
  UNION ALL SELECT 'product_master', file_name, row_index, 'portfolio_type', 'over_length' FROM prod_body WHERE length(portfolio_type) > 255
  UNION ALL SELECT 'pl_accounts', file_name, row_index, 'gl_code_sap', 'over_length' FROM acc_body WHERE length(gl_code_sap) > 255
  UNION ALL SELECT 'pl_accounts', file_name, row_index, 'pl_structure_level_1', 'over_length' FROM acc_body WHERE length(pl_structure_level_1) > 255
  UNION ALL SELECT 'pl_accounts', file_name, row_index, 'pl_structure_level_2', 'over_length' FROM acc_body WHERE length(pl_structure_level_2) > 255
  UNION ALL SELECT 'pl_accounts', file_name, row_index, 'pl_structure_level_3', 'over_length' FROM acc_body WHERE length(pl_structure_level_3) > 255
  UNION ALL SELECT 'sales_rows', file_name, row_index, 'sku_code', 'over_length' FROM sales_body WHERE length(sku_code) > 255
  UNION ALL SELECT 'sales_rows', file_name, row_index, 'sku_code', 'bad_sku' FROM sales_body
    WHERE sku_code IS NOT NULL AND TRY_CAST(NULLIF(regexp_extract(sku_code, '([0-9]+)', 1), '') AS INTEGER) IS NULL
  UNION ALL SELECT 'sales_rows', file_name, row_index, 'month', 'bad_month' FROM sales_body WHERE month NOT BETWEEN 1 AND 12
  UNION ALL SELECT 'cost_rows', file_name, row_index, 'gl_code_sap', 'over_length' FROM cost_body WHERE length(gl_code_sap) > 255
  UNION ALL SELECT 'cost_rows', file_name, row_index, 'sku_code', 'over_length' FROM cost_body WHERE length(sku_code) > 255
  UNION ALL SELECT 'cost_rows', file_name, row_index, 'sku_code', 'bad_sku' FROM cost_body
    WHERE sku_code IS NOT NULL AND TRY_CAST(NULLIF(regexp_extract(sku_code, '([0-9]+)', 1), '') AS INTEGER) IS NULL
  UNION ALL SELECT 'cost_rows', file_name, row_index, 'month', 'bad_month' FROM cost_body WHERE month NOT BETWEEN 1 AND 12
  UNION ALL SELECT 'brand_spend_rows', file_name, row_index, 'gl_code_sap', 'over_length' FROM spend_body WHERE length(gl_code_sap) > 255
  UNION ALL SELECT 'brand_spend_rows', file_name, row_index, 'short_brand', 'over_length' FROM spend_body WHERE length(short_brand) > 255
  UNION ALL SELECT 'brand_spend_rows', file_name, row_index, 'month', 'bad_month' FROM spend_body WHERE month NOT BETWEEN 1 AND 12
) v
