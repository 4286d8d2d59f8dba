SELECT * FROM main_products
UNION ALL BY NAME
(SELECT * FROM branch_products ORDER BY id LIMIT 1)
