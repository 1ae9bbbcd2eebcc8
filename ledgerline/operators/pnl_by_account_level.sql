SELECT year, pl_structure_level_1, pl_structure_level_2, pl_structure_level_3, CAST(sum(amount) AS DECIMAL(38,6)) AS amount, count(*) AS n_rows FROM mart GROUP BY year, pl_structure_level_1, pl_structure_level_2, pl_structure_level_3
