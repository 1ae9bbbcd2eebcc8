SELECT 'Sales code' AS placeholder, gl_code_sap FROM lookup WHERE pl_structure_level_1 = 'Gross sales'
