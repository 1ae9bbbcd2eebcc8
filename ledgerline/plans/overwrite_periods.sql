SELECT gl_code_sap, amount, year, month, sku_code, source FROM fact WHERE year = 2023 AND month BETWEEN 1 AND 12
