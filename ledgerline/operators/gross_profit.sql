SELECT gl_code_sap, amount, year, month, sku_code FROM subtotals WHERE subtotal = 'Gross Profit'
