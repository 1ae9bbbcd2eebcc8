SELECT short_brand, year, month, pl_structure_level_1, CAST(sum(amount) AS DECIMAL(38,6)) AS amount, count(*) AS n_rows FROM mart GROUP BY short_brand, year, month, pl_structure_level_1
