SELECT subtotal, gl_code_sap, conv AS amount, year, month, sku_code FROM subtotals
