SELECT year, month, sku_code, subtotal, amount AS as_written, conv AS conventional FROM subtotals
