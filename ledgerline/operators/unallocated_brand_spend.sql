SELECT s.source, s.row_index, s.gl_code_sap, s.short_brand, s.year, s.month, s.amount,
       CASE WHEN s.short_brand IS NULL OR s.year IS NULL OR s.month IS NULL THEN 'null_key'
            WHEN s.amount IS NULL THEN 'null_amount'
            WHEN p.n IS NULL THEN 'no_sales'
            ELSE 'zero_total' END AS reason
FROM spend s LEFT JOIN (
  SELECT spend_source, spend_row_index, count(*) AS n, count(amount) AS n_amounts FROM pairs GROUP BY ALL
) p ON s.source = p.spend_source AND s.row_index = p.spend_row_index
WHERE coalesce(p.n_amounts, 0) = 0
