SELECT gl_code_sap, pl_structure_level_1, pl_structure_level_2, pl_structure_level_3, row_index FROM accounts
