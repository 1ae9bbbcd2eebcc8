SELECT sku_code, short_brand, portfolio_type, file_name, row_index FROM prod_body
