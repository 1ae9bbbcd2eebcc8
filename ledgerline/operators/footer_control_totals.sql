SELECT table_name, file_name,
       count(*) FILTER (WHERE row_index <= last_row - 3) AS n_body_rows,
       CAST(coalesce(sum(coalesce(amount, 0)) FILTER (WHERE row_index <= last_row - 3), 0) AS DECIMAL(28,2)) AS body_total,
       max(amount) FILTER (WHERE row_index = last_row - 1) AS footer_total,
       coalesce(max(amount) FILTER (WHERE row_index = last_row - 1)
                = CAST(coalesce(sum(coalesce(amount, 0)) FILTER (WHERE row_index <= last_row - 3), 0) AS DECIMAL(28,2)), FALSE) AS matches
FROM (
  SELECT 'sales_rows' AS table_name, d.file_name, d.row_index, d.sales AS amount, l.last_row
  FROM (SELECT DISTINCT * FROM src_sales) d JOIN sales_last l ON d.file_name = l.file_name
  UNION ALL
  SELECT 'cost_rows', d.file_name, d.row_index, d.amount, l.last_row
  FROM (SELECT DISTINCT * FROM src_cost) d JOIN cost_last l ON d.file_name = l.file_name
  UNION ALL
  SELECT 'brand_spend_rows', d.file_name, d.row_index, d.amount, l.last_row
  FROM (SELECT DISTINCT * FROM src_spend) d JOIN spend_last l ON d.file_name = l.file_name
) t GROUP BY table_name, file_name
