SELECT s.source, s.row_index, s.short_brand, s.year, s.month, s.amount,
       CAST(p.allocated_total AS DECIMAL(38,6)) AS allocated_total, p.n AS n_rows,
       CAST(p.allocated_total - s.amount AS DECIMAL(38,6)) AS difference
FROM spend s JOIN (
  SELECT spend_source, spend_row_index, count(*) AS n, sum(amount) AS allocated_total FROM pairs GROUP BY ALL
) p ON s.source = p.spend_source AND s.row_index = p.spend_row_index
