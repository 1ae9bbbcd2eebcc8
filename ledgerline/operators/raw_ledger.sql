SELECT gl_code_sap, amount, year, month, sku_raw, source, row_index FROM raw
