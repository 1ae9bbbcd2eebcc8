SELECT source, row_index, sku_code, short_brand, year, month, amount, brand_total, share FROM shares
