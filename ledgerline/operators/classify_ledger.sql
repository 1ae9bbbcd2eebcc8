SELECT gl_code_sap, amount, year, month, sku_code, source, pl_structure_level_1, pl_structure_level_2, pl_structure_level_3 FROM classified
