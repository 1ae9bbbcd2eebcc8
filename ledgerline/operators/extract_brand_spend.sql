SELECT gl_code_sap, amount, year, month, short_brand, file_name AS source, row_index FROM spend_body
