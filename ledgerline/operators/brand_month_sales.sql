SELECT short_brand, year, month, brand_total, n_rows, n_skus FROM totals
