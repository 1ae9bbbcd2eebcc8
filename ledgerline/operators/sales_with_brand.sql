SELECT source, row_index, sku_code, year, month, amount, short_brand, portfolio_type FROM matched
