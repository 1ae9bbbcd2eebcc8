SELECT gl_code_sap, pl_structure_level_1, pl_structure_level_2, pl_structure_level_3, file_name, row_index FROM acc_body
