SELECT * FROM main_orders
UNION ALL BY NAME
SELECT * REPLACE (customerid::VARCHAR AS customerid) FROM branch_orders
