SELECT * FROM main_customers
UNION ALL BY NAME
(SELECT * EXCLUDE (kind) FROM branch_contacts WHERE kind = 'customer' ORDER BY id LIMIT 1)
