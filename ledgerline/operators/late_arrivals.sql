SELECT table_name, year, month, lag_months, count(*) AS n_rows, CAST(sum(amount) AS DECIMAL(28,2)) AS amount FROM (
  SELECT 'sales_rows' AS table_name, year, month, sales AS amount, loaded_at FROM sales_body
  UNION ALL SELECT 'cost_rows', year, month, amount, loaded_at FROM cost_body
  UNION ALL SELECT 'brand_spend_rows', year, month, amount, loaded_at FROM spend_body
) t, LATERAL (SELECT CAST(12 * year(timezone('UTC', loaded_at)) + month(timezone('UTC', loaded_at)) - (12 * year + month) AS INTEGER) AS lag_months) l
GROUP BY table_name, year, month, lag_months
