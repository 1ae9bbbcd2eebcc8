-- Shared definitions for the DuckDB reference queries: body and loadable rows
-- of each delivered table, clean dimensions, the allocation, the conformed
-- ledger, the line totals and the subtotals.  Every reference query is this
-- prelude followed by its own final SELECT.  {ledger_filter} restricts the
-- ledger and spend tables by load time (TRUE when unrestricted).
WITH
src_sales AS (SELECT * FROM sales_rows WHERE {ledger_filter}),
src_cost AS (SELECT * FROM cost_rows WHERE {ledger_filter}),
src_spend AS (SELECT * FROM brand_spend_rows WHERE {ledger_filter}),
sales_last AS (SELECT file_name, max(row_index) AS last_row FROM src_sales GROUP BY file_name),
sales_body AS (
  SELECT DISTINCT s.sku_code, s.year, s.month, s.sales, s.file_name, s.row_index, s.loaded_at
  FROM src_sales s JOIN sales_last l ON s.file_name = l.file_name
  WHERE s.row_index <= l.last_row - 3
),
cost_last AS (SELECT file_name, max(row_index) AS last_row FROM src_cost GROUP BY file_name),
cost_body AS (
  SELECT DISTINCT c.gl_code_sap, c.sku_code, c.year, c.month, c.amount, c.file_name, c.row_index, c.loaded_at
  FROM src_cost c JOIN cost_last l ON c.file_name = l.file_name
  WHERE c.row_index <= l.last_row - 3
),
spend_last AS (SELECT file_name, max(row_index) AS last_row FROM src_spend GROUP BY file_name),
spend_body AS (
  SELECT DISTINCT b.gl_code_sap, b.short_brand, b.year, b.month, b.amount, b.file_name, b.row_index, b.loaded_at
  FROM src_spend b JOIN spend_last l ON b.file_name = l.file_name
  WHERE b.row_index <= l.last_row - 3
),
acc_last AS (SELECT file_name, max(row_index) AS last_row FROM pl_accounts GROUP BY file_name),
acc_body AS (
  SELECT DISTINCT a.gl_code_sap, a.pl_structure_level_1, a.pl_structure_level_2, a.pl_structure_level_3,
         a.file_name, a.row_index
  FROM pl_accounts a JOIN acc_last l ON a.file_name = l.file_name
  WHERE a.row_index <= l.last_row - 2
),
prod_body AS (SELECT DISTINCT sku_code, short_brand, portfolio_type, file_name, row_index FROM product_master),
sales_load AS (SELECT * FROM sales_body WHERE coalesce(length(sku_code) <= 255, TRUE)),
cost_load AS (
  SELECT * FROM cost_body
  WHERE coalesce(length(gl_code_sap) <= 255, TRUE) AND coalesce(length(sku_code) <= 255, TRUE)
),
spend_load AS (
  SELECT * FROM spend_body
  WHERE coalesce(length(gl_code_sap) <= 255, TRUE) AND coalesce(length(short_brand) <= 255, TRUE)
),
acc_load AS (
  SELECT * FROM acc_body
  WHERE coalesce(length(gl_code_sap) <= 255, TRUE) AND coalesce(length(pl_structure_level_1) <= 255, TRUE)
    AND coalesce(length(pl_structure_level_2) <= 255, TRUE) AND coalesce(length(pl_structure_level_3) <= 255, TRUE)
),
prod_load AS (
  SELECT * FROM prod_body
  WHERE coalesce(length(short_brand) <= 255, TRUE) AND coalesce(length(portfolio_type) <= 255, TRUE)
),
acc_versions AS (
  SELECT DISTINCT gl_code_sap, pl_structure_level_1, pl_structure_level_2, pl_structure_level_3
  FROM acc_load WHERE gl_code_sap IS NOT NULL
),
acc_single AS (SELECT gl_code_sap FROM acc_versions GROUP BY gl_code_sap HAVING count(*) = 1),
accounts AS (
  SELECT gl_code_sap, pl_structure_level_1, pl_structure_level_2, pl_structure_level_3, row_index, file_name
  FROM (
    SELECT *, row_number() OVER (PARTITION BY gl_code_sap ORDER BY file_name, row_index) AS rn
    FROM acc_load WHERE gl_code_sap IN (SELECT gl_code_sap FROM acc_single)
  ) WHERE rn = 1
),
prod_versions AS (
  SELECT DISTINCT sku_code, short_brand, portfolio_type FROM prod_load WHERE sku_code IS NOT NULL
),
products AS (
  SELECT sku_code, min(short_brand) AS short_brand, min(portfolio_type) AS portfolio_type
  FROM prod_versions GROUP BY sku_code HAVING count(*) = 1
),
lookup AS (
  SELECT pl_structure_level_1, gl_code_sap FROM (
    SELECT pl_structure_level_1, gl_code_sap,
           row_number() OVER (PARTITION BY pl_structure_level_1 ORDER BY file_name, row_index) AS rn
    FROM accounts WHERE pl_structure_level_1 IS NOT NULL
  ) WHERE rn = 1
),
raw AS (
  SELECT gl_code_sap, amount, year, month, sku_code AS sku_raw, file_name AS source, row_index FROM cost_load
  UNION ALL
  SELECT 'Sales code', sales, year, month, sku_code, file_name, row_index FROM sales_load
),
sales_norm AS (
  SELECT file_name AS source, row_index,
         TRY_CAST(NULLIF(regexp_extract(sku_code, '([0-9]+)', 1), '') AS INTEGER) AS sku_code,
         year, month, sales AS amount
  FROM sales_load
),
matched AS (
  SELECT s.source, s.row_index, s.sku_code, s.year, s.month, s.amount, p.short_brand, p.portfolio_type
  FROM sales_norm s JOIN products p ON s.sku_code = p.sku_code
),
keyed AS (SELECT * FROM matched WHERE short_brand IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL),
totals AS (
  SELECT short_brand, year, month, CAST(sum(amount) AS DECIMAL(28,2)) AS brand_total,
         count(*) AS n_rows, count(DISTINCT sku_code) AS n_skus
  FROM keyed GROUP BY short_brand, year, month
),
shares AS (
  SELECT k.source, k.row_index, k.sku_code, k.short_brand, k.year, k.month, k.amount, t.brand_total,
         CASE WHEN t.brand_total <> 0 THEN CAST(k.amount AS DOUBLE) / CAST(t.brand_total AS DOUBLE) END AS share
  FROM keyed k JOIN totals t ON k.short_brand = t.short_brand AND k.year = t.year AND k.month = t.month
),
spend AS (
  SELECT gl_code_sap, amount, year, month, short_brand, file_name AS source, row_index FROM spend_load
),
pair_cents AS (
  SELECT sp.gl_code_sap, sh.sku_code, sh.year, sh.month, sh.short_brand,
         sp.source AS spend_source, sp.row_index AS spend_row_index,
         sh.source AS sales_source, sh.row_index AS sales_row_index,
         CAST(sp.amount * 100 AS HUGEINT) * CAST(sh.amount * 100 AS HUGEINT) * 10000 AS num,
         CAST(sh.brand_total * 100 AS HUGEINT) AS den
  FROM shares sh JOIN spend sp
    ON sh.short_brand = sp.short_brand AND sh.year = sp.year AND sh.month = sp.month
),
pairs AS (
  SELECT gl_code_sap, sku_code, year, month,
         CAST(CAST(CASE WHEN den <> 0 THEN sign(num) * sign(den) * ((abs(num) * 2 + abs(den)) // (2 * abs(den))) END
              AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(24,6)) AS amount,
         spend_source, spend_row_index, sales_source, sales_row_index, short_brand
  FROM pair_cents
),
ods AS (
  SELECT CASE WHEN r.gl_code_sap = 'Sales code'
              THEN (SELECT gl_code_sap FROM lookup WHERE pl_structure_level_1 = 'Gross sales')
              ELSE r.gl_code_sap END AS gl_code_sap,
         CAST(r.amount AS DECIMAL(24,6)) AS amount, r.year, r.month,
         TRY_CAST(NULLIF(regexp_extract(r.sku_raw, '([0-9]+)', 1), '') AS INTEGER) AS sku_code,
         r.source
  FROM raw r
  UNION ALL
  SELECT gl_code_sap, amount, year, month, sku_code, CAST(NULL AS VARCHAR) FROM pairs
),
classified AS (
  SELECT o.gl_code_sap, o.amount, o.year, o.month, o.sku_code, o.source,
         a.pl_structure_level_1, a.pl_structure_level_2, a.pl_structure_level_3
  FROM ods o JOIN accounts a ON o.gl_code_sap = a.gl_code_sap
),
line_totals AS (
  SELECT year, month, sku_code, pl_structure_level_1 AS line,
         CAST(sum(coalesce(amount, 0)) AS DECIMAL(38,6)) AS total
  FROM classified
  WHERE year IS NOT NULL AND month IS NOT NULL AND sku_code IS NOT NULL
    AND pl_structure_level_1 IN ('Gross sales', 'Duties', 'Discounts', 'Selling Cost', 'COGS', 'Logistics', 'A&P')
  GROUP BY year, month, sku_code, pl_structure_level_1
),
grains AS (SELECT DISTINCT year, month, sku_code FROM line_totals),
aligned AS (
  SELECT g.year, g.month, g.sku_code,
         gs.total AS gross_sales, du.total AS duties, di.total AS discounts, sc.total AS selling_cost,
         cg.total AS cogs, lg.total AS logistics, ap.total AS a_and_p
  FROM grains g
  LEFT JOIN (SELECT * FROM line_totals WHERE line = 'Gross sales') gs
    ON g.year = gs.year AND g.month = gs.month AND g.sku_code = gs.sku_code
  LEFT JOIN (SELECT * FROM line_totals WHERE line = 'Duties') du
    ON g.year = du.year AND g.month = du.month AND g.sku_code = du.sku_code
  LEFT JOIN (SELECT * FROM line_totals WHERE line = 'Discounts') di
    ON g.year = di.year AND g.month = di.month AND g.sku_code = di.sku_code
  LEFT JOIN (SELECT * FROM line_totals WHERE line = 'Selling Cost') sc
    ON g.year = sc.year AND g.month = sc.month AND g.sku_code = sc.sku_code
  LEFT JOIN (SELECT * FROM line_totals WHERE line = 'COGS') cg
    ON g.year = cg.year AND g.month = cg.month AND g.sku_code = cg.sku_code
  LEFT JOIN (SELECT * FROM line_totals WHERE line = 'Logistics') lg
    ON g.year = lg.year AND g.month = lg.month AND g.sku_code = lg.sku_code
  LEFT JOIN (SELECT * FROM line_totals WHERE line = 'A&P') ap
    ON g.year = ap.year AND g.month = ap.month AND g.sku_code = ap.sku_code
),
nsv_w AS (
  SELECT year, month, sku_code, gross_sales - duties - discounts AS amount FROM aligned
  WHERE gross_sales IS NOT NULL AND duties IS NOT NULL AND discounts IS NOT NULL
),
tnsv_w AS (
  SELECT a.year, a.month, a.sku_code, a.selling_cost - n.amount AS amount, n.amount - a.selling_cost AS conv
  FROM aligned a JOIN nsv_w n ON a.year = n.year AND a.month = n.month AND a.sku_code = n.sku_code
  WHERE a.selling_cost IS NOT NULL
),
gp_w AS (
  SELECT a.year, a.month, a.sku_code, a.logistics - a.cogs - t.amount AS amount,
         t.conv - a.cogs - a.logistics AS conv
  FROM aligned a JOIN tnsv_w t ON a.year = t.year AND a.month = t.month AND a.sku_code = t.sku_code
  WHERE a.cogs IS NOT NULL AND a.logistics IS NOT NULL
),
st_w AS (
  SELECT a.year, a.month, a.sku_code, a.a_and_p - g.amount AS amount, g.conv - a.a_and_p AS conv
  FROM aligned a JOIN gp_w g ON a.year = g.year AND a.month = g.month AND a.sku_code = g.sku_code
  WHERE a.a_and_p IS NOT NULL
),
subtotals AS (
  SELECT 'NSV' AS subtotal, '1' AS gl_code_sap, CAST(amount AS DECIMAL(38,6)) AS amount,
         CAST(amount AS DECIMAL(38,6)) AS conv, year, month, sku_code FROM nsv_w
  UNION ALL
  SELECT '3NSV', (SELECT gl_code_sap FROM lookup WHERE pl_structure_level_1 = '3NSV'),
         CAST(amount AS DECIMAL(38,6)), CAST(conv AS DECIMAL(38,6)), year, month, sku_code FROM tnsv_w
  UNION ALL
  SELECT 'Gross Profit', (SELECT gl_code_sap FROM lookup WHERE pl_structure_level_1 = 'Gross Profit'),
         CAST(amount AS DECIMAL(38,6)), CAST(conv AS DECIMAL(38,6)), year, month, sku_code FROM gp_w
  UNION ALL
  SELECT 'ST Contribution', (SELECT gl_code_sap FROM lookup WHERE pl_structure_level_1 = 'ST Contribution'),
         CAST(amount AS DECIMAL(38,6)), CAST(conv AS DECIMAL(38,6)), year, month, sku_code FROM st_w
),
fact AS (
  SELECT gl_code_sap, CAST(amount AS DECIMAL(38,6)) AS amount, year, month, sku_code, source FROM ods
  UNION ALL
  SELECT gl_code_sap, amount, year, month, sku_code, CAST(NULL AS VARCHAR) FROM subtotals
),
fact_conventional AS (
  SELECT gl_code_sap, CAST(amount AS DECIMAL(38,6)) AS amount, year, month, sku_code, source FROM ods
  UNION ALL
  SELECT gl_code_sap, conv, year, month, sku_code, CAST(NULL AS VARCHAR) FROM subtotals
),
calendar AS (
  SELECT m AS month, CASE WHEN m <= 6 THEN 1 ELSE 2 END AS half_year, (m + 2) // 3 AS quarter
  FROM range(1, 13) t(m)
),
mart AS (
  SELECT f.gl_code_sap, f.amount, f.year, f.month, f.sku_code, f.source,
         p.short_brand, p.portfolio_type,
         a.pl_structure_level_1, a.pl_structure_level_2, a.pl_structure_level_3,
         CAST(c.half_year AS INTEGER) AS half_year, CAST(c.quarter AS INTEGER) AS quarter
  FROM fact f
  LEFT JOIN products p ON f.sku_code = p.sku_code
  LEFT JOIN accounts a ON f.gl_code_sap = a.gl_code_sap
  LEFT JOIN calendar c ON f.month = c.month
)
