SELECT gl_code_sap, count(*) AS n_rows, CAST(sum(amount) AS DECIMAL(38,6)) AS amount
FROM ods o WHERE NOT EXISTS (SELECT 1 FROM accounts a WHERE a.gl_code_sap = o.gl_code_sap)
GROUP BY gl_code_sap
