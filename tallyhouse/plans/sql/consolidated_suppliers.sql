SELECT * FROM main_suppliers
UNION ALL BY NAME
(SELECT * EXCLUDE (kind) FROM branch_contacts WHERE kind = 'supplier' ORDER BY id LIMIT 1)
