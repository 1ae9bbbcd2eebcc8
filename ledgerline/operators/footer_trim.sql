SELECT 'product_master' AS table_name, file_name, row_index FROM prod_body
UNION ALL SELECT 'pl_accounts', file_name, row_index FROM acc_body
UNION ALL SELECT 'sales_rows', file_name, row_index FROM sales_body
UNION ALL SELECT 'cost_rows', file_name, row_index FROM cost_body
UNION ALL SELECT 'brand_spend_rows', file_name, row_index FROM spend_body
