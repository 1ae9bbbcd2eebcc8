SELECT gl_code_sap, amount, year, month, sku_code, source FROM ods
