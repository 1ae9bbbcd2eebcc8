SELECT pl_structure_level_1, gl_code_sap FROM lookup
