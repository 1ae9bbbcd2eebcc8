SELECT 'product_master' AS table_name, CAST(NULL AS VARCHAR) AS key_value, 'null' AS kind, count(*) AS n_rows
FROM prod_load WHERE sku_code IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'pl_accounts', NULL, 'null', count(*) FROM acc_load WHERE gl_code_sap IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'product_master', CAST(l.sku_code AS VARCHAR),
       CASE WHEN max(v.n_versions) > 1 THEN 'conflict' ELSE 'duplicate' END, count(*)
FROM prod_load l JOIN (SELECT sku_code, count(*) AS n_versions FROM prod_versions GROUP BY sku_code) v
  ON l.sku_code = v.sku_code
GROUP BY l.sku_code HAVING count(*) > 1
UNION ALL
SELECT 'pl_accounts', l.gl_code_sap,
       CASE WHEN max(v.n_versions) > 1 THEN 'conflict' ELSE 'duplicate' END, count(*)
FROM acc_load l JOIN (SELECT gl_code_sap, count(*) AS n_versions FROM acc_versions GROUP BY gl_code_sap) v
  ON l.gl_code_sap = v.gl_code_sap
GROUP BY l.gl_code_sap HAVING count(*) > 1
