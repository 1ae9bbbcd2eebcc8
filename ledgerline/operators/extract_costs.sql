SELECT gl_code_sap, amount, year, month, sku_code AS sku_raw, file_name AS source, row_index FROM cost_body
