SELECT *, 'main' AS source FROM main_order_details
UNION ALL BY NAME
SELECT *, 'branch' AS source FROM branch_order_details
