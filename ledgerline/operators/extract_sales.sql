SELECT 'Sales code' AS gl_code_sap, sales AS amount, year, month, sku_code AS sku_raw, file_name AS source, row_index FROM sales_body
