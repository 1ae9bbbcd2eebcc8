SELECT gl_code_sap, sku_code, year, month, amount, spend_source, spend_row_index, sales_source, sales_row_index FROM pairs
