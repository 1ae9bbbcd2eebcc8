SELECT sku_code, year, month, sales, file_name, row_index, loaded_at FROM sales_body ORDER BY file_name, row_index LIMIT 7
