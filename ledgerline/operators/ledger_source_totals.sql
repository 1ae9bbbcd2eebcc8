SELECT source, gl_code_sap, count(*) AS n_rows, CAST(sum(amount) AS DECIMAL(38,6)) AS amount FROM ods GROUP BY source, gl_code_sap
