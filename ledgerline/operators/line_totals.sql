SELECT year, month, sku_code, line, total FROM line_totals
