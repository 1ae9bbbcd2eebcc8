, exact AS (
  SELECT *, CASE WHEN den < 0 THEN -num ELSE num END AS n, nullif(abs(den), 0) * 10000 AS d,
         ((n % d) + d) % d AS lost
  FROM pair_cents
),
rounded AS (
  SELECT *, (n - lost) // d AS down FROM exact
),
placed AS (
  SELECT *,
         row_number() OVER (PARTITION BY spend_source, spend_row_index
                            ORDER BY lost DESC NULLS LAST, sales_source, sales_row_index) AS place,
         sum(n) OVER (PARTITION BY spend_source, spend_row_index) // d
           - sum(down) OVER (PARTITION BY spend_source, spend_row_index) AS left_over
  FROM rounded
)
SELECT gl_code_sap, sku_code, year, month,
       CAST(CAST(down + CASE WHEN place <= left_over THEN 1 ELSE 0 END AS DECIMAL(24,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(24,2)) AS amount,
       spend_source, spend_row_index, sales_source, sales_row_index
FROM placed
