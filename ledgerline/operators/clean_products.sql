SELECT sku_code, short_brand, portfolio_type FROM products
